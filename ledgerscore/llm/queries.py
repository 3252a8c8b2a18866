"""Named queries built on the corpus operators. Each takes a SparkSession and a data folder.

The folder contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, toxic), ``benchmark``
(item_id, text) and ``pages`` (page_id, url, html), each stored as ``<name>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscore.llm import (
    decontamination,
    fertility,
    language,
    lines,
    pieces,
    sharding,
    simhash,
    substrings,
    toxicity,
    warc,
)
from ledgerscore.llm.corpus import create_session_temp_dir, get_tokenizer_path
from ledgerscore.sources import files
from ledgerscore.sources.tables import table_path

PIECE_MODEL = "piece_bpe_32k.model"
N_SHARDS = 64

_BYTES_PER_TASK = 2 * 1024 * 1024
_SMALL_TABLE_BYTES = 128 * 1024 * 1024


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table ``name`` from a data folder without enforcing a schema.

    A small single-file table often has one row group, which Spark cannot split, so it is repartitioned for parallelism.
    """
    path = files.require_path(spark, table_path(folder, name), f"{name} table")
    df = spark.read.parquet(path)
    size_bytes = files.size(spark, path) if files.count_input_files(df) == 1 else 0
    n_partitions = min(
        size_bytes // _BYTES_PER_TASK, spark.sparkContext.defaultParallelism
    )
    return (
        df.repartition(n_partitions)
        if n_partitions > 1 and size_bytes < _SMALL_TABLE_BYTES
        else df
    )


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, equals ``fold``. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def sample_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Sample a SentencePiece segmentation for each document and report whether it decodes to the original text."""
    docs = read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    return pieces.encode_pieces(
        docs, pieces.load_pieces(get_tokenizer_path(PIECE_MODEL))
    ).drop("text")


def compute_toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity using a network trained with one of five folds held out."""
    docs = read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    is_held_out = in_fold(5, 0)
    model = toxicity.fit_toxicity(
        docs, read_corpus_table(spark, folder, "labels").filter(~is_held_out)
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        "n_windows",
        "worst_window_start",
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated passages of 35+ words and return per-document word counts and a hash of the remaining words."""
    deduplicated_df = substrings.remove_repeated_passages(
        read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    )
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"\s\s+|[\x09-\x0D]", " ")
    )
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def find_near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the first document in its near-duplicate group."""
    groups = simhash.group_near_duplicates(
        read_corpus_table(spark, folder, "documents")
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def write_and_list_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents to 64 shards, then read back each document's slot, shard and text size in bytes."""
    docs = read_corpus_table(spark, folder, "documents")
    path = f"{create_session_temp_dir(spark, 'shards')}/documents"
    sharding.write_shards(
        docs, sharding.ShardTable.fill(sharding.generate_shard_names(N_SHARDS)), path
    )
    sharded_df = sharding.read_shards(spark, path, docs.schema)
    return sharded_df.selectExpr(
        "doc_id", "slot", "shard", "bigint(coalesce(octet_length(text), 0)) AS n_bytes"
    )


def predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language using SVMs trained with one of four folds held out."""
    docs = read_corpus_table(spark, folder, "documents")
    is_held_out = in_fold(4, 2)
    model = language.fit_language_model(docs.filter(~is_held_out))
    predictions = language.identify_languages(docs.select("doc_id", "text"), model)
    score = F.col("lang_score").alias("score")
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", score, "family_pred"
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate lines, keeping first occurrences, and return each text with its total and removed line counts."""
    docs = read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    return lines.remove_repeated_lines(docs).drop("removed_runs")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages to WARC files, then read back and verify the records."""
    archives = warc.write_archives(
        read_corpus_table(spark, folder, "pages"),
        create_session_temp_dir(spark, "archives"),
    )
    records = warc.read_archives(archives, with_payloads=False)
    return records.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "problem",
    )


def evaluate_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's counts, tokeniser fertility and quality filter results."""
    quality_df = fertility.evaluate_quality(
        read_corpus_table(spark, folder, "documents"),
        fertility.load_public_vocabularies(),
    )
    return quality_df.select(
        "doc_id",
        *fertility.COUNTS,
        "base_failed",
        "kept",
        "outliers",
        "script",
        "fertility",
    )


def find_benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Check each document for benchmark contamination and list the matching items."""
    docs = read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    items = decontamination.to_completion_items(
        read_corpus_table(spark, folder, "benchmark")
    )
    return decontamination.find_contamination(docs, items).drop("text")
