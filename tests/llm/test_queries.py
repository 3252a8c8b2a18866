"""Tests for the named corpus queries on the provided tables, and for the pipeline on synthetic documents."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from ledgerscore.llm import queries, queries_sql
from ledgerscore.llm.corpus import fit_on_sample, stash
from tests.brute_force import pairwise_auc
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    make_documents,
    collect_sorted_by_id,
    preserves_input_columns,
    generate_text,
    make_documents_with_conflicts,
)


def join_with_table(result_df, folder, table_name):
    return result_df.toPandas().merge(
        pq.read_table(f"{folder}/{table_name}.parquet").to_pandas(), on="doc_id"
    )


def write_side_tables(folder, toxicity_labels, benchmark_texts):
    labels = {
        "doc_id": pa.array(toxicity_labels, pa.int64()),
        "toxic": pa.array(toxicity_labels.values(), pa.int32()),
    }
    items = {
        "item_id": pa.array(range(len(benchmark_texts)), pa.int64()),
        "text": pa.array(benchmark_texts, pa.string()),
    }
    pq.write_table(pa.table(labels), folder / "labels.parquet")
    pq.write_table(pa.table(items), folder / "benchmark.parquet")


@pytest.mark.parametrize(
    "query",
    [queries.repeated_passages, queries.deduplicated_lines, queries.archived_pages],
)
def test_corpus_query_matches_reference_sql(spark, medium_dir, query):
    with duckdb.connect() as connection:
        for table_name in ("documents", "pages"):
            connection.read_parquet(f"{medium_dir}/{table_name}.parquet").create_view(
                table_name
            )
        expected = connection.sql(
            getattr(queries_sql, query.__name__.upper())
        ).to_arrow_table()
    assert_same_rows(query(spark, medium_dir), expected)


def test_toxicity_auc_and_accuracy_on_held_out_documents(spark, large_dir):
    held_out = join_with_table(
        queries.compute_toxicity_scores(spark, large_dir), large_dir, "labels"
    ).query("held_out")
    assert (
        pairwise_auc(held_out.toxic, held_out.score) > 0.95
        and (held_out.predicted == held_out.toxic).mean() > 0.97
    )


def test_language_accuracy_on_held_out_documents(spark, medium_dir):
    held_out = join_with_table(
        queries.predict_languages(spark, medium_dir), medium_dir, "documents"
    ).query("held_out")
    assert len(held_out) > 200 and (held_out.lang_pred == held_out.lang).mean() > 0.97


def test_quality_filter_matches_labels_for_documents_passing_base_rules(
    spark, medium_dir
):
    quality_df = queries.evaluate_document_quality(spark, medium_dir).select(
        "doc_id", "base_failed", "kept"
    )
    retention_rate = (
        join_with_table(quality_df, medium_dir, "labels")
        .query("not base_failed")
        .groupby("quality")
        .kept.mean()
    )
    assert retention_rate[1] > 0.98 and retention_rate[0] < 0.2


def test_each_document_is_assigned_to_exactly_one_shard(spark, small_dir):
    assignments = join_with_table(
        queries.write_and_list_shards(spark, small_dir), small_dir, "documents"
    )
    assert sorted(assignments.doc_id) == list(range(200))
    assert (assignments.n_bytes == assignments.text.str.encode("utf-8").str.len()).all()


def test_exact_duplicates_share_fingerprint_and_component(spark, medium_dir):
    groups = join_with_table(
        queries.find_near_duplicate_groups(spark, medium_dir), medium_dir, "documents"
    )
    assert (
        groups.fingerprint.str.fullmatch("[0-9a-f]{16}").all()
        and (groups.component_id <= groups.doc_id).all()
    )
    assert (groups.groupby("text")[["fingerprint", "component_id"]].nunique() == 1).all(
        axis=None
    )


def test_documents_containing_benchmark_items_are_flagged_as_contaminated(
    spark, medium_dir
):
    results = join_with_table(
        queries.find_benchmark_matches(spark, medium_dir).drop("matches"),
        medium_dir,
        "documents",
    )
    items = [
        " ".join(text.split())
        for text in pq.read_table(f"{medium_dir}/benchmark.parquet")["text"].to_pylist()
    ]
    contains_item = results.text.map(
        lambda text: any(item in " ".join(text.split()) for item in items)
    )
    assert (
        contains_item.any()
        and results.contaminated[contains_item].all()
        and results.contaminated[~contains_item].mean() < 0.005
    )


def test_sample_is_stratified_and_respects_limits_without_truncating_texts(spark):
    docs = make_documents(spark, [f"{i:010}" for i in range(1000)])
    labels = docs.selectExpr("doc_id", "int(doc_id < 100) AS label")
    count_limited, byte_limited = (
        fit_on_sample(docs, labels, vars, 80, max_bytes, seed=1)
        for max_bytes in (10**6, 305)
    )
    assert len(count_limited["texts"]) == 80 and 25 < sum(count_limited["labels"]) < 55
    assert byte_limited["texts"] == count_limited["texts"][:30] and count_limited[
        "class_sizes"
    ] == {0: 900, 1: 100}


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    rows = [
        (i, generate_text(i, 60) + " fizzwit grumblewart" * (i < 40))
        for i in range(160)
    ]
    benchmark_item = generate_text(500, 30)
    footer = "\nfirst footer line\nsecond footer line"
    rows += [
        (200, generate_text(200, 60) + footer),
        (201, generate_text(201, 60) + footer),
        (202, generate_text(200, 60) + footer),
    ]
    rows += [
        (210, generate_text(210, 3000)),
        (211, generate_text(210, 3000) + " ba"),
        rows[50],
        (220, None),
        (221, ""),
    ]
    rows += [
        (230, f"{generate_text(230, 60)} {benchmark_item}"),
        (None, generate_text(240, 60)),
    ]
    write_side_tables(tmp_path, {i: int(i < 40) for i in range(160)}, [benchmark_item])
    char_counts = [len(text) if text else None for _, text in rows]
    languages = pa.nulls(len(rows), pa.string())
    docs = make_documents_with_conflicts(
        spark, rows, "toxicity", "matches", n_chars=char_counts, lang=languages
    )
    input_dtypes = docs.dtypes
    doc_ids = [doc_id for doc_id, _ in rows]
    removed_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = stash(stage(spark, docs, str(tmp_path)))
        results = collect_sorted_by_id(docs)
        for row in results:
            doc_ids.remove(row["doc_id"])
        removed_ids_by_stage.append(sorted(doc_ids))
        doc_ids = [row["doc_id"] for row in results]
    assert removed_ids_by_stage == [list(range(40)), [202], [50, 211, 221], [230], []]
    assert all(row["lossless"] for row in results) and preserves_input_columns(
        results, "toxicity", "matches"
    )
    assert [row["n_chars"] for row in results if row["doc_id"] == 201] == [
        len(generate_text(201, 60))
    ]


def test_pipeline_handles_empty_tables(spark, tmp_path):
    write_side_tables(tmp_path, {}, [])
    make_documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    encoded_df = corpus_pipeline.run(spark, str(tmp_path))
    assert encoded_df.isEmpty() and encoded_df.columns == [
        "doc_id",
        "piece_ids",
        "n_pieces",
        "lossless",
    ]
