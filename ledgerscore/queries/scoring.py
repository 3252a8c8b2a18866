"""Scoring queries based on the stored models and on logged probabilities."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscore.models.forest import FOREST, Forest
from ledgerscore.models.logistic import LOGISTIC
from ledgerscore.models.storage import load_model
from ledgerscore.operators.reports import add_row_number
from ledgerscore.plans import portfolio, registry, scoring
from ledgerscore.runtime import materialize, new_scratch_path
from ledgerscore.sources.requests import (
    parse_and_validate_requests,
    deduplicate_requests,
)
from ledgerscore.sources.tables import read_table, read_tables, table_path

RUNS_PER_LOAD = 4
PINNED_VERSION = 1


def score_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every customer's probability, credit score and risk band using the stored logistic model."""
    payments_path = table_path(data_dir, "payments")
    output_path = new_scratch_path(spark, "scores")
    return scoring.score_ledger(
        spark, payments_path, data_dir, output_path, LOGISTIC
    ).read("predictions")


def score_customers_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every customer's probability, credit score and risk band using the stored random forest."""
    payments_path = table_path(data_dir, "payments")
    output_path = new_scratch_path(spark, "scores")
    return scoring.score_ledger(
        spark, payments_path, data_dir, output_path, FOREST
    ).read("predictions")


def score_registered_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the accepted runs' saved models, then write and return customer scores using the pinned version."""
    payments_path = table_path(data_dir, "payments")
    output_path = new_scratch_path(spark, "scores")
    registry_path = _build_registry(spark, data_dir).path
    version = scoring.score_with_version(
        spark, payments_path, registry_path, output_path, PINNED_VERSION
    )
    return version.read("predictions")


def review_registered_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each registered version on current labels and count risk band changes from the pinned version."""
    payments, labels = read_tables(spark, data_dir, "payments", "risk_labels")
    return registry.review_versions(
        _build_registry(spark, data_dir), payments, labels, PINNED_VERSION
    )


def attribute_forest_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each customer's probability from the stored forest into a base rate and signed feature contributions."""
    return portfolio.compute_forest_attributions(
        read_table(spark, data_dir, "payments"), load_model(spark, data_dir, FOREST)
    )


def score_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population stability index (PSI) of request scores against ledger customer scores, by decile."""
    model = load_model(spark, data_dir, LOGISTIC)
    payments, requests = read_tables(spark, data_dir, "payments", "score_requests")
    live_scores = scoring.score_request_customers(
        deduplicate_requests(parse_and_validate_requests(requests)), model
    )
    return portfolio.compute_score_drift(model.score(payments), live_scores)


def answer_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return one response per logged request, with either a score or a rejection reason."""
    requests = read_table(spark, data_dir, "score_requests")
    model = load_model(spark, data_dir, LOGISTIC)
    return scoring.read_responses(
        scoring.answer_requests(requests, model, new_scratch_path(spark, "replies"))
    )


def answer_requests_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return responses like ``answer_requests``, using the stored random forest."""
    requests = read_table(spark, data_dir, "score_requests")
    model = load_model(spark, data_dir, FOREST)
    return scoring.read_responses(
        scoring.answer_requests(requests, model, new_scratch_path(spark, "replies"))
    )


def compare_stored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate customers by logistic and forest risk band to show the impact of switching models."""
    model = load_model(spark, data_dir, LOGISTIC)
    forest = Forest.from_table(read_table(spark, data_dir, "model_trees"))
    return portfolio.compare_bands(
        read_table(spark, data_dir, "payments"), model.encoder, model.classifier, forest
    )


def score_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's top three features by risk contribution, using the stored logistic model."""
    return portfolio.compute_score_reasons(
        read_table(spark, data_dir, "payments"), load_model(spark, data_dir, LOGISTIC)
    )


def explain_request_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three features by risk contribution per request and customer, using the stored logistic model."""
    payments, requests = read_tables(spark, data_dir, "payments", "score_requests")
    model = load_model(spark, data_dir, LOGISTIC)
    return portfolio.compute_request_reasons(
        deduplicate_requests(parse_and_validate_requests(requests)), payments, model
    )


def risk_band_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payment and customer counts and total and risk-weighted amounts by risk band and product category."""
    return portfolio.summarize_portfolio_by_band(
        read_table(spark, data_dir, "payments"), load_model(spark, data_dir, LOGISTIC)
    )


def publish_credit_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the credit score and risk band of every logged probability."""
    predictions = read_table(spark, data_dir, "run_predictions")
    return scoring.publish_credit_scores(
        predictions, new_scratch_path(spark, "scores")
    ).read("predictions")


def upsert_current_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all predictions into a stored table in batches of runs, and return each customer's current score."""
    predictions = read_table(spark, data_dir, "run_predictions")
    table_dir = new_scratch_path(spark, "current-scores")
    runs = materialize(
        add_row_number(read_table(spark, data_dir, "training_runs"), "place", "run_id")
    )
    for batch_start in range(1, runs.count() + 1, RUNS_PER_LOAD):
        batch_runs = runs.filter(
            F.col("place").between(batch_start, batch_start + RUNS_PER_LOAD - 1)
        )
        scoring.upsert_current_scores(predictions, batch_runs, table_dir)
    return scoring.get_current_scores_table(spark, table_dir).read()


def _build_registry(spark: SparkSession, data_dir: str) -> registry.ModelRegistry:
    runs, predictions, labels = read_tables(
        spark, data_dir, "training_runs", "run_predictions", "risk_labels"
    )
    return registry.register_saved_runs(
        runs, predictions, labels, data_dir, new_scratch_path(spark, "registry")
    )
