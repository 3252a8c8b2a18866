"""Join helpers for skewed keys and selective key lookups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscore.runtime import broadcast_if_small, get_shuffle_partitions

ROWS_PER_SALT = 100_000
HOT_KEYS_PER_PARTITION = 4
MAX_LISTED_KEYS = 200


def filter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``rows`` on all columns of ``keys``. Small ID sets use an ``IN`` filter to allow data skipping."""
    if len(keys.columns) == 1 and keys.dtypes[0][1] in ("bigint", "string"):
        key_rows = keys.take(MAX_LISTED_KEYS + 1)
        if len(key_rows) <= MAX_LISTED_KEYS:
            return rows.filter(
                F.col(keys.columns[0]).isin([key for (key,) in key_rows])
            )
    return rows.join(broadcast_if_small(keys), keys.columns, "left_semi").select(
        *rows.columns
    )


def join_skewed_keys(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    size: str,
    row_id: str,
    how: str = "inner",
) -> DataFrame:
    """Run a salted inner or left join to ``lookup``, which has one row per key.

    Its ``size`` column holds each key's row count in ``rows``. Only hot keys are salted, and only their lookup
    rows are replicated. The hot key list is bounded, and no key outside it can dominate a shuffle partition.
    """
    n_partitions = get_shuffle_partitions(rows.sparkSession)
    n_salts = F.least(
        F.ceil(F.col(size) / ROWS_PER_SALT),
        F.lit(HOT_KEYS_PER_PARTITION * n_partitions),
    )
    skewed_keys = lookup.filter(F.col(size) > ROWS_PER_SALT).orderBy(F.desc(size), key)
    hot_keys = F.broadcast(
        skewed_keys.limit(HOT_KEYS_PER_PARTITION * n_partitions).select(
            key, n_salts.alias("n_salts")
        )
    )
    n_buckets = F.coalesce("n_salts", F.lit(1))
    salted = rows.join(hot_keys, key, "left").withColumn(
        "salt", F.pmod(F.xxhash64(row_id), n_buckets)
    )
    replicated = lookup.join(hot_keys, key, "left").withColumn(
        "salt", F.explode(F.sequence(F.lit(0), n_buckets - 1))
    )
    return (
        salted.drop("n_salts")
        .join(replicated.drop("n_salts"), [key, "salt"], how)
        .drop("salt")
    )
