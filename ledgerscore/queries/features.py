"""Customer feature engineering queries, and drift monitoring for stored encodings."""

from pyspark.sql import DataFrame, SparkSession

from ledgerscore.models.encoder import CODES, WOE, build_category_map
from ledgerscore.models.scaling import Scaling
from ledgerscore.models.storage import load_encoder
from ledgerscore.operators import binning, categories, encoding
from ledgerscore.operators.customers import (
    customer_measures,
    last_categories,
    with_labels,
)
from ledgerscore.runtime import materialize, new_scratch_path
from ledgerscore.schema import CATEGORICAL_FEATURES, LABEL, NUMERIC_FEATURES
from ledgerscore.sources.exports import parse_archived_records, get_well_formed_payments
from ledgerscore.sources.requests import (
    parse_and_validate_requests,
    extract_request_payments,
)
from ledgerscore.sources.tables import read_table, read_tables
from ledgerscore.sources.versions import publish


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the ordinal encoding of the category values in customers' last payments."""
    codes = encoding.category_codes(
        last_categories(read_table(spark, data_dir, "payments"))
    )
    return publish(
        spark, new_scratch_path(spark, "category-codes"), model_codes=codes
    ).read("model_codes")


def encode_category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode customer categories in the exports with codes fitted on the ledger. Unseen values map to -1."""
    codes = encoding.category_codes(
        last_categories(read_table(spark, data_dir, "payments"))
    )
    exported_payments = get_well_formed_payments(
        parse_archived_records(read_table(spark, data_dir, "payment_lines"))
    )
    return build_category_map(codes, CODES).apply(
        last_categories(exported_payments), CATEGORICAL_FEATURES
    )


def woe_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and save the weight of evidence (WoE) of every category value among labelled customers."""
    woe_df = encoding.woe_table(_read_categories_and_labels(spark, data_dir))
    return publish(
        spark, new_scratch_path(spark, "weights-of-evidence"), model_woe=woe_df
    ).read("model_woe")


def information_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the five categorical features by information value for the high-risk label."""
    return encoding.information_value(_read_categories_and_labels(spark, data_dir))


def woe_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every customer's categorical features with WoE values fitted on labelled customers."""
    customers = materialize(_read_categories_and_labels(spark, data_dir))
    woe_map = build_category_map(encoding.woe_table(customers), WOE)
    return woe_map.apply(customers, CATEGORICAL_FEATURES).select(
        "customer_id", *CATEGORICAL_FEATURES, LABEL
    )


def monotonic_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each numeric feature into the most quantile bins (up to 20) that keep the risk rate strictly monotonic."""
    numeric_features = customer_measures(read_table(spark, data_dir, "payments"))
    return binning.monotonic_bins(
        with_labels(numeric_features, read_table(spark, data_dir, "risk_labels")),
        NUMERIC_FEATURES,
    )


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the nine numeric features across customers, saving means and standard deviations for scoring."""
    numeric_features = materialize(
        customer_measures(read_table(spark, data_dir, "payments"))
    )
    scaling = Scaling.fit(numeric_features, NUMERIC_FEATURES)
    publish(spark, new_scratch_path(spark, "scaling"), scaling=scaling.to_table(spark))
    return scaling.apply(numeric_features)


def apply_stored_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the stored encoding and scaling to produce the 17 inputs per customer that the stored models use."""
    return load_encoder(spark, data_dir).inputs(read_table(spark, data_dir, "payments"))


def unseen_category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report category values missing from the stored WoE table, with counts of affected payments and customers."""
    return categories.unseen_categories(
        *read_tables(spark, data_dir, "payments", "model_woe")
    )


def request_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure categorical feature drift in scoring requests, using the ledger's customers as the baseline."""
    request_payments = extract_request_payments(
        parse_and_validate_requests(read_table(spark, data_dir, "score_requests"))
    )
    live_categories = last_categories(
        request_payments, keys=["request_id", "customer_id"]
    )
    return categories.category_drift(
        last_categories(read_table(spark, data_dir, "payments")), live_categories
    )


def _read_categories_and_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the categories of each customer's last payment and the customer's label (null if unlabelled)."""
    payments, labels = read_tables(spark, data_dir, "payments", "risk_labels")
    return with_labels(last_categories(payments), labels, "left")
