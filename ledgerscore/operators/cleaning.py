"""Payment validation, reporting on dropped rows, and duplicate detection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerscore.functions.numeric import finite_or_null, is_finite, percent
from ledgerscore.runtime import fits_broadcast, materialize
from ledgerscore.schema import FIELD_NAMES, FIELDS


def is_valid_payment() -> Column:
    """Return whether a payment has a customer ID, a timestamp and a finite amount."""
    return F.isnotnull("customer_id") & F.isnotnull("start_time") & is_finite("amount")


def clean_payments(payments: DataFrame) -> DataFrame:
    """Keep valid payments and recompute ``txn_value``, since source values may include fees or be signed."""
    return payments.filter(is_valid_payment()).withColumn("txn_value", F.abs("amount"))


def summarize_cleaning_losses(payments: DataFrame) -> DataFrame:
    """Count payments, customers, and customers with no valid payment for each combination of missing fields."""
    missing_flags = {
        "no_customer": F.isnull("customer_id"),
        "no_time": F.isnull("start_time"),
        "no_amount": finite_or_null("amount").isNull(),
    }
    # Encode the missing fields as a bitmask, where 0 means valid. One counter per bitmask value gives
    # one row per customer after a single shuffle.
    bitmask = sum(
        flag.cast("int") * 2**bit for bit, flag in enumerate(missing_flags.values())
    )
    counters = F.array(
        *(F.expr(f"count_if(kind = {mask})") for mask in range(2 ** len(missing_flags)))
    )
    customers = (
        payments.withColumn("kind", bitmask)
        .groupBy("customer_id")
        .agg(counters.alias("counts"))
    )
    exploded_df = customers.selectExpr(
        "customer_id", "counts[0] = 0 AS is_lost", "posexplode(counts) AS (kind, n)"
    )
    mask_counts = (
        exploded_df.filter("n > 0")
        .groupBy("kind")
        .agg(
            F.sum("n").alias("n_rows"),
            F.count("customer_id").alias("n_customers"),
            F.count_if(F.col("is_lost") & F.isnotnull("customer_id")).alias(
                "n_lost_customers"
            ),
        )
    )
    summary_df = mask_counts.selectExpr(
        "sum(n_rows) AS all_rows", "collect_list(struct(*)) AS kinds"
    )
    return summary_df.select("all_rows", F.inline("kinds")).select(
        *(
            (F.bit_get("kind", F.lit(bit)) == 1).alias(name)
            for bit, name in enumerate(missing_flags)
        ),
        "n_rows",
        percent("n_rows", "all_rows").alias("row_percent"),
        "n_customers",
        "n_lost_customers",
    )


def find_duplicate_payments(payments: DataFrame) -> DataFrame:
    """Find duplicate transaction IDs. One version indicates exact duplicates; several indicate corrections.

    Grouping by all fields first spreads the rows of a skewed ID across tasks. Before that, an ID-only pass finds
    the hashes of duplicate IDs. If these can be broadcast, other rows are filtered out before the full-row shuffle.
    """
    hashed_df = payments.filter(F.isnotnull("transaction_id")).withColumn(
        "id_hash", F.xxhash64("transaction_id")
    )
    duplicate_hashes = materialize(
        hashed_df.groupBy("id_hash").count().filter("count > 1").select("id_hash")
    )
    if fits_broadcast(duplicate_hashes):
        hashed_df = hashed_df.join(
            F.broadcast(duplicate_hashes), "id_hash", "left_semi"
        )
    nan_as_null = {
        name: F.nanvl(name, F.lit(None))
        for name, _, dtype in FIELDS
        if dtype == "double"
    }
    versions = (
        hashed_df.withColumns(nan_as_null)
        .groupBy(*FIELD_NAMES)
        .agg(
            F.count("*").alias("n"),
            F.min("row_seq").alias("first_seq"),
            F.max("row_seq").alias("last_seq"),
        )
    )
    transactions = versions.groupBy("transaction_id").agg(
        F.sum("n").alias("n_rows"),
        F.count("*").alias("n_versions"),
        F.min("first_seq").alias("first_row_seq"),
        F.max("last_seq").alias("last_row_seq"),
        F.max_by(finite_or_null("amount"), "last_seq").alias("last_amount"),
    )
    return transactions.filter("n_rows > 1")
