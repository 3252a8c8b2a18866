"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages except the last
preserve their input columns, and all accept an empty DataFrame.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscore.llm import decontamination, lines, pieces, simhash, toxicity
from ledgerscore.llm.corpus import Materializer, brief_stash, stash, get_tokenizer_path
from ledgerscore.llm.queries import PIECE_MODEL, read_corpus_table
from ledgerscore.runtime import create_small_df
from ledgerscore.session import build_session
from ledgerscore.sources import files
from ledgerscore.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity classifier on the labels table and drop documents scoring >= 0.5. Keep null and empty texts."""
    return toxicity.drop_toxic(
        docs, toxicity.fit_toxicity(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines and runs of lines, keeping the first occurrence, and recompute ``n_chars``.

    Documents emptied by deduplication are dropped. Texts that were already null or blank are kept, as are duplicate rows.
    """
    deduped_df = lines.drop_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster. Null and blank texts form a single cluster."""
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table. Keep null and empty texts."""
    benchmark_items = decontamination.to_completion_items(
        read_corpus_table(spark, sf_dir, "benchmark")
    )
    return decontamination.drop_contaminated(docs, benchmark_items)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with a sampled SentencePiece tokenization. Null text yields null ids; empty text yields no ids."""
    return pieces.encode_pieces(
        docs, pieces.load_pieces(get_tokenizer_path(PIECE_MODEL))
    ).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", delete_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet.

    Each output is deleted as soon as the next is written, so the shared directory holds at most two at a time.
    """

    def run_stages(stages: list, materialize: Materializer) -> DataFrame:
        if not stages:
            return read_corpus_table(spark, sf_dir, "documents")
        *upstream_stages, (_, stage) = stages
        with brief_stash(spark) as materialize_temp:
            return materialize(
                stage(spark, run_stages(upstream_stages, materialize_temp), sf_dir)
            )

    return run_stages(STAGES, stash)


def run_and_save(spark: SparkSession, sf_dir: str, folder: str) -> DataFrame:
    """Like ``run``, but save each output to ``<folder>/<stage>.parquet`` and return input and output row counts per stage.

    Each table is written to a staging directory and renamed once complete, and stages with existing output are skipped.
    Rerunning therefore resumes after a crash, and different input data requires a different ``folder``.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    row_counts = []
    for name, stage in STAGES:
        path = table_path(folder, name)
        if not files.exists(spark, path):
            with files.folder_for_a_while(spark, folder, ".draft") as staging_dir:
                stage(spark, docs, sf_dir).write.parquet(table_path(staging_dir, name))
                files.rename(spark, table_path(staging_dir, name), path)
        input_df, docs = docs, spark.read.parquet(path)
        row_counts.append((name, input_df.count(), docs.count()))
    return create_small_df(
        spark, row_counts, "stage string, n_given bigint, n_kept bigint"
    )


def main() -> None:
    """Run the pipeline from the command line and print per-stage row counts."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data", help="folder with the Parquet tables documents, labels and benchmark"
    )
    parser.add_argument(
        "output",
        help="folder for one table per stage; name it again to resume an interrupted run",
    )
    args = parser.parse_args()
    run_and_save(build_session(), args.data, args.output).show()


if __name__ == "__main__":
    main()
