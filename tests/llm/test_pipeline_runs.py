"""Test pipeline checkpointing and resumption using stub stages."""

import pytest
from pyspark.errors import PySparkException

import corpus_pipeline
from tests.llm.corpora import make_documents, collect_rows, collect_sorted_by_id


@pytest.fixture
def data_dir(spark, tmp_path):
    make_documents(spark, list("abcde")).write.parquet(
        str(tmp_path / "data" / "documents.parquet")
    )
    return str(tmp_path / "data")


def make_filter_stages(on_stage_start, **conditions):
    def make_stage(name):
        return lambda spark, docs, sf_dir: on_stage_start(name) or docs.filter(
            conditions[name]
        )

    return [(name, make_stage(name)) for name in conditions]


def test_deletes_previous_checkpoint_after_writing_next(
    spark, data_dir, tmp_path, monkeypatch
):
    checkpoint_dir = tmp_path / "shared"
    checkpoint_counts = []
    for module in ("ledgerscore.runtime", "ledgerscore.llm.corpus"):
        monkeypatch.setattr(
            f"{module}.shared_folder", lambda spark: str(checkpoint_dir)
        )

    def record_checkpoint_count(_):
        checkpoint_counts.append(len(list(checkpoint_dir.rglob("_SUCCESS"))))

    stages = make_filter_stages(
        record_checkpoint_count,
        a="doc_id > 0",
        b="doc_id > 1",
        c="doc_id > 2",
        d="doc_id > 3",
    )
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    assert collect_rows(corpus_pipeline.run(spark, data_dir)) == [
        {"doc_id": 4, "text": "e"}
    ]
    record_checkpoint_count("end")
    assert checkpoint_counts == [0, 1, 1, 1, 1]


def test_resumes_from_failed_stage(spark, data_dir, tmp_path, monkeypatch):
    output_dir, started_stages = tmp_path / "out", []
    failing_condition = "assert_true(doc_id < 4, 'crash') IS NULL"
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        make_filter_stages(started_stages.append, a="doc_id > 0", b=failing_condition),
    )
    with pytest.raises(PySparkException, match="crash"):
        corpus_pipeline.run_and_save(spark, data_dir, str(output_dir))
    assert [path.name for path in output_dir.glob("*.parquet")] == ["a.parquet"]

    stages = make_filter_stages(
        started_stages.append, a="doc_id > 0", b="doc_id > 2", c="false", d="true"
    )
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    report = corpus_pipeline.run_and_save(spark, data_dir, str(output_dir))
    assert started_stages == ["a", "b", "b", "c", "d"]
    assert report.collect() == [("a", 5, 4), ("b", 4, 2), ("c", 2, 0), ("d", 0, 0)]
    assert [
        row["text"]
        for row in collect_sorted_by_id(
            spark.read.parquet(str(output_dir / "b.parquet"))
        )
    ] == ["d", "e"]
