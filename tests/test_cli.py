import pytest

from ledgerscore.cli import main
from ledgerscore.models.logistic import LOGISTIC
from ledgerscore.models.storage import load_model
from ledgerscore.sources.ledger import read_ledger
from ledgerscore.streaming.payments import LiveDailyVolume
from tests.builders import (
    make_export_line,
    with_row_seq,
    make_payment,
    collect_sorted_rows,
    write_export,
    write_rows,
)
from tests.comparison import assert_same_rows


def test_ingested_exports_can_be_scored(spark, small_dir, tmp_path, capsys):
    write_export(
        tmp_path / "in",
        "b.csv",
        [make_export_line(amount=5), make_export_line(amount=-9000)],
    )
    write_export(
        tmp_path / "in",
        "a.csv",
        [make_export_line(amount=amount) for amount in range(5)],
    )
    assert main(["ingest", f"{tmp_path}/in", f"{tmp_path}/ledger"]) == 0
    ledger_dir = capsys.readouterr().out.strip()
    assert (
        main(
            [
                "score",
                f"{ledger_dir}/payments.parquet",
                small_dir,
                f"{tmp_path}/scores",
                "--family",
                LOGISTIC,
            ]
        )
        == 0
    )
    scores_df = spark.read.parquet(
        f"{capsys.readouterr().out.strip()}/predictions.parquet"
    )
    assert_same_rows(
        scores_df,
        load_model(spark, small_dir, LOGISTIC).score(
            read_ledger(spark, f"{tmp_path}/in", "csv")
        ),
    )


def test_stream_command_exits_after_processing_available_data(spark, tmp_path):
    write_rows(
        tmp_path / "in" / "first.parquet",
        "payments",
        with_row_seq([make_payment(), make_payment()]),
    )
    assert main(["stream-volume", f"{tmp_path}/in", f"{tmp_path}/out"]) == 0
    assert collect_sorted_rows(
        LiveDailyVolume(spark, f"{tmp_path}/out").read(), "n_rows"
    ) == [(2,)]


def test_missing_input_prints_one_line_error_and_exits_nonzero(spark, tmp_path, capsys):
    assert main(["train", f"{tmp_path}/absent", f"{tmp_path}/out"]) == 1
    assert capsys.readouterr().err == f"error: No CSV exports at {tmp_path}/absent\n"


def test_unknown_feature_is_a_usage_error():
    with pytest.raises(SystemExit, match="2"):
        main(["matrix", "in", "out", "--exclude", "shoe_size"])
