"""Customer-level aggregations of payments.

Each aggregation cleans its input and runs a single ``groupBy`` with map-side partial aggregation, so even
a skewed customer shuffles only one row per task. A customer's *last* payment is the one with the highest
``row_seq``, a sortable column that records input order; it is not necessarily the latest by event time.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, TimestampType

from ledgerscore.functions.calendar import time_parts, utc_date, weekday_name
from ledgerscore.operators.cleaning import clean_payments
from ledgerscore.operators.joins import join_skewed_keys
from ledgerscore.runtime import materialize
from ledgerscore.schema import (
    CATEGORICAL_FEATURES,
    FEATURES,
    FIELD_NAMES,
    LABEL,
    NUMERIC_FEATURES,
)

# Aggregates map column names to SQL strings so that user-defined ones can be saved with a model.
# Constant amounts are special-cased because merging partial standard deviations introduces floating-point error.
AMOUNT_AGGREGATES = {
    "total_amount": "sum(amount)",
    "average_amount": "avg(amount)",
    "txn_count": "count(*)",
    "std_amount": "if(min(amount) = max(amount), 0D, stddev_samp(amount))",
}
ACTIVITY_AGGREGATES = {
    "latest_time": "max(start_time)",
    "frequency": "count(*)",
    "monetary": "sum(txn_value)",
}

_FIXED_WIDTH = (NumericType, TimestampType)


def summarize_customers(
    payments: DataFrame,
    aggregates: Mapping[str, str] | None = None,
    last: Sequence[str] = (),
    keys: Sequence[str] = ("customer_id",),
) -> DataFrame:
    """Aggregate valid payments to one row per key, with the last payment's ``last`` columns and SQL ``aggregates``.

    Spark uses hash aggregation only if every aggregation buffer field is fixed-width. Otherwise it falls back
    to sort aggregation, where buffering one struct is cheaper than buffering separate columns.
    """
    aggregates = aggregates or {}
    last = [name for name in last if name not in keys]
    agg_exprs = [F.expr(f"{sql} AS `{name}`") for name, sql in aggregates.items()]
    grouped = clean_payments(payments).groupBy(*keys)
    if not last or all(
        isinstance(payments.schema[name].dataType, _FIXED_WIDTH)
        for name in (*last, "row_seq")
    ):
        return grouped.agg(
            *(F.expr(f"max_by({name}, row_seq) AS {name}") for name in last), *agg_exprs
        )
    last_payment = F.expr(f"max_by(struct({', '.join(last)}), row_seq) AS last_payment")
    return grouped.agg(last_payment, *agg_exprs).select(
        *keys, "last_payment.*", *aggregates
    )


def customer_features(
    payments: DataFrame,
    aggregates: Mapping[str, str] | None = None,
    keys: Sequence[str] = ("customer_id",),
) -> DataFrame:
    """Compute each customer's 17 features before encoding and scaling, followed by any extra ``aggregates``."""
    aggregates = aggregates or {}
    last_columns = [
        "amount",
        "start_time",
        *CATEGORICAL_FEATURES,
        "country_code",
        "fraud_result",
    ]
    customers = summarize_customers(
        payments, {**AMOUNT_AGGREGATES, **aggregates}, last_columns, keys
    )
    zero_filled = {
        name: F.zeroifnull(name) for name in ("country_code", "fraud_result")
    }
    return customers.withColumns(_last_payment_measures() | zero_filled).select(
        *keys, *FEATURES, *aggregates
    )


def customer_measures(payments: DataFrame) -> DataFrame:
    """Compute the nine numeric features, which require only four ledger columns."""
    customers = summarize_customers(
        payments, AMOUNT_AGGREGATES, last=["amount", "start_time"]
    )
    return customers.withColumns(_last_payment_measures()).select(
        "customer_id", *NUMERIC_FEATURES
    )


def last_categories(
    payments: DataFrame, keys: Sequence[str] = ("customer_id",)
) -> DataFrame:
    """Return the five categorical features from each customer's last payment."""
    return summarize_customers(payments, last=CATEGORICAL_FEATURES, keys=keys)


def last_payments(payments: DataFrame) -> DataFrame:
    """Return each customer's last payment. ``is_latest`` is false if it arrived after one with a later event time."""
    customers = summarize_customers(
        payments, {"latest_time": "max(start_time)"}, ["row_seq", *FIELD_NAMES]
    )
    return customers.selectExpr(
        "row_seq", *FIELD_NAMES, "start_time = latest_time AS is_latest"
    )


def with_labels(
    customers: DataFrame, labels: DataFrame, how: str = "inner"
) -> DataFrame:
    """Attach the risk label. Both sides have one row per customer and grow with the data, so none is broadcast."""
    return customers.join(labels.select("customer_id", LABEL), "customer_id", how)


def enrich_payments(payments: DataFrame, labels: DataFrame) -> DataFrame:
    """Enrich each valid payment with date parts and its customer's amount aggregates and label."""
    customers = materialize(
        with_labels(summarize_customers(payments, AMOUNT_AGGREGATES), labels, "left")
    )
    projected = clean_payments(payments).select(
        "row_seq", "customer_id", "amount", "start_time"
    )
    joined = join_skewed_keys(
        projected, customers, key="customer_id", size="txn_count", row_id="row_seq"
    )
    date = utc_date("start_time")
    date_parts = {
        **time_parts("start_time"),
        "txn_date": date,
        "weekday_name": weekday_name(date),
    }
    return joined.withColumns(date_parts).select(
        "row_seq", "customer_id", "amount", *date_parts, *AMOUNT_AGGREGATES, LABEL
    )


def _last_payment_measures() -> dict[str, Column]:
    return {"abs_amount": F.abs("amount"), **time_parts("start_time")}
