"""Test the training jobs' holdout performance and saved artifacts."""

import numpy as np
import pytest

from ledgerscore.errors import MissingInputError, QualityCheckError
from ledgerscore.models.segments import Segments
from ledgerscore.models.storage import load_encoder
from ledgerscore.operators.customers import customer_features
from ledgerscore.operators.rfm import aggregate_customer_activity
from ledgerscore.plans.features import build_model_matrix, check_matrix
from ledgerscore.plans.registry import ModelRegistry, register_saved_runs
from ledgerscore.plans.scoring import score_with_version
from ledgerscore.plans.segmentation import label_exports, label_ledger
from ledgerscore.runtime import create_small_df
from ledgerscore.schema import CATEGORICAL_FEATURES, FEATURES, NUMERIC_FEATURES
from ledgerscore.sources.ledger import read_ledger
from ledgerscore.sources.tables import read_table
from tests.brute_force import pairwise_auc
from tests.builders import (
    make_data_folder,
    make_export_line,
    make_ledger,
    with_row_seq,
    make_payment,
    read_rows,
    collect_sorted_rows,
    utc,
    write_archive_as_files,
    write_export,
)
from tests.comparison import assert_same_rows

MIN_AUC = 0.75
HOURS = {"A": "23:00", "C": "00:00", "E": "00:00"}


@pytest.fixture(scope="module")
def exports(medium_dir, tmp_path_factory):
    return write_archive_as_files(
        tmp_path_factory.mktemp("exports"), read_rows(medium_dir, "payment_lines")
    )


@pytest.fixture(scope="module")
def small_tables(spark, small_dir):
    return read_table(spark, small_dir, "payments"), read_table(
        spark, small_dir, "risk_labels"
    )


def holdout_auc(predictions, probability_col):
    holdout = predictions[predictions.subset == "test"]
    for label in (0, 1):
        assert (
            abs(
                (holdout.is_high_risk == label).sum()
                - 0.3 * (predictions.is_high_risk == label).sum()
            )
            <= 1
        )
    assert predictions[probability_col].between(0, 1).all()
    return pairwise_auc(holdout.is_high_risk, holdout[probability_col])


def test_matrix_is_labelled_encoded_scaled_and_reproducible_from_saved_state(
    spark, exports, tmp_path
):
    version = build_model_matrix(spark, exports, str(tmp_path))
    payments = read_ledger(spark, exports, "csv")
    matrix = version.read("matrix").toPandas().set_index("customer_id").sort_index()
    raw_features = (
        customer_features(payments).toPandas().set_index("customer_id").sort_index()
    )

    assert matrix.index.equals(raw_features.index) and set(matrix.is_high_risk) == {
        0,
        1,
    }
    np.testing.assert_allclose(matrix[list(NUMERIC_FEATURES)].mean(), 0, atol=1e-9)
    np.testing.assert_allclose(matrix[list(NUMERIC_FEATURES)].var(ddof=0), 1)
    label = matrix.is_high_risk
    for name in CATEGORICAL_FEATURES:
        n_pos, n_neg = (
            flag.groupby(raw_features[name], dropna=False).transform("sum")
            for flag in (label, 1 - label)
        )
        smoothing = 0.5 * ((n_pos == 0) | (n_neg == 0))
        odds_ratio = (
            (n_pos + smoothing)
            / label.sum()
            / ((n_neg + smoothing) / (1 - label).sum())
        )
        np.testing.assert_allclose(matrix[name], np.log(odds_ratio), atol=1e-12)

    rebuilt_df = load_encoder(spark, version.folder).transform(
        customer_features(payments)
    )
    relabelled_df = Segments.load(spark, version.folder).assign(
        aggregate_customer_activity(payments)
    )
    assert_same_rows(
        rebuilt_df, version.read("matrix").select("customer_id", *FEATURES)
    )
    assert (
        dict(collect_sorted_rows(relabelled_df, "customer_id", "is_high_risk"))
        == label.to_dict()
    )


def test_single_class_matrix_has_null_woe(spark, tmp_path):
    write_export(
        tmp_path / "in",
        "a.csv",
        [make_export_line(customer_id="A"), make_export_line(customer_id="B")],
    )
    matrix = build_model_matrix(
        spark, str(tmp_path / "in"), str(tmp_path / "out")
    ).read("matrix")
    assert (
        collect_sorted_rows(
            matrix, "amount", "product_id", "txn_year", "cluster_no", "is_high_risk"
        )
        == [(0, None, 2024, 0, 1)] * 2
    )


@pytest.mark.parametrize(
    ("rows", "complaint"),
    [
        ([("A", 1.0, 0), ("A", -1.0, 1)], "one row per customer"),
        ([("A", 0.0, 2)], "labels"),
        ([("A", 0.5, 0)], "centred"),
    ],
)
def test_invalid_matrix_fails_quality_check(spark, rows, complaint):
    with pytest.raises(QualityCheckError, match=complaint):
        check_matrix(
            create_small_df(
                spark, rows, "customer_id string, amount double, is_high_risk int"
            )
        )


def test_new_exports_are_labelled_without_refitting_segments(spark, tmp_path):
    days = {"quiet": "01", "middling": "21", "recent": "29"}
    payments = make_ledger(
        spark,
        [
            make_payment(customer_id=name, start_time=f"2024-03-{day}")
            for name, day in days.items()
        ],
    )
    version = label_ledger(payments, f"{tmp_path}/segments")
    saved_segments = Segments.load(spark, version.folder)
    times = {"quiet": "2024-04-09", "newcomer": "2023-03-30"}
    write_export(
        tmp_path / "in",
        "a.csv",
        [make_export_line(customer_id=name, start_time=times[name]) for name in times],
    )
    labels = label_exports(
        spark, f"{tmp_path}/in", version.folder, f"{tmp_path}/labels"
    ).read("labels")
    assert collect_sorted_rows(
        labels, "customer_id", "recency", "cluster_no", "is_high_risk"
    ) == [
        ("newcomer", 366, 2, 1),
        ("quiet", -10, 0, 0),
    ]
    assert Segments.load(
        spark, version.folder
    ) == saved_segments and saved_segments.means == (13, 1, 100)
    with pytest.raises(MissingInputError, match="model_segments"):
        label_exports(
            spark, f"{tmp_path}/in", f"{tmp_path}/labels", f"{tmp_path}/labels"
        )
