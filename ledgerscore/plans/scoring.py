"""Jobs that compute credit scores from ledgers, requests and logged probabilities."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscore.functions.numeric import finite_or_null, is_finite
from ledgerscore.models.risk_model import (
    SCORE_COLUMNS,
    SCORE_SCHEMA,
    RiskModel,
    with_scores,
)
from ledgerscore.models.storage import load_model
from ledgerscore.operators.joins import filter_by_keys
from ledgerscore.plans.registry import ModelRegistry
from ledgerscore.runtime import broadcast_if_small, cached, run_concurrently
from ledgerscore.schema import FEATURES, FIELD_NAMES, FIELDS, REQUIRED_FIELDS, Field
from ledgerscore.sources.ledger import read_ledger
from ledgerscore.sources.requests import (
    OK,
    parse_and_validate_requests,
    get_rejected_requests,
    extract_request_payments,
    prune_for_shuffle,
)
from ledgerscore.sources.versions import KeyedTable, Version, VersionedFolder, publish

RESPONSES_SCHEMA = (
    f"request_id bigint, status string, customer_id string, {SCORE_SCHEMA}"
)


def score_ledger(
    spark: SparkSession,
    payments_path: str,
    model_path: str,
    output_path: str,
    family: str | None = None,
) -> Version:
    """Score every customer in a Parquet ledger with the model saved at ``model_path``; see ``load_model``."""
    return score_payments(
        read_ledger(spark, payments_path),
        load_model(spark, model_path, family),
        output_path,
    )


def score_payments(payments: DataFrame, model: RiskModel, output_path: str) -> Version:
    """Publish every customer's probability, score and risk band as ``predictions``."""
    return publish(
        payments.sparkSession, output_path, predictions=model.score(payments)
    )


def score_with_version(
    spark: SparkSession,
    payments_path: str,
    registry_path: str,
    output_path: str,
    model_version: int,
) -> Version:
    """Score a Parquet ledger with a pinned registry version and publish ``predictions`` with model lineage columns."""
    entry = ModelRegistry(spark, registry_path).entry(model_version)
    scores = load_model(spark, entry.model_path).score(
        read_ledger(spark, payments_path)
    )
    lineage_columns = {
        "model_version": F.lit(model_version),
        "run_id": F.lit(entry.run_id).cast("bigint"),
        "model_family": F.lit(entry.model_family),
    }
    predictions = scores.withColumns(lineage_columns).select(
        "customer_id", *lineage_columns, *SCORE_COLUMNS
    )
    return publish(spark, output_path, predictions=predictions)


def score_request_customers(requests: DataFrame, model: RiskModel) -> DataFrame:
    """Score each customer in each accepted request, using only their items in that request.

    Requests must be validated and deduplicated.
    """
    extra_aggregates = {"n_items": "count(*)", "last_item_no": "max(row_seq)"}
    return model.score(
        extract_request_payments(requests),
        keys=["request_id", "customer_id"],
        also=extra_aggregates,
    )


def build_responses(requests: DataFrame, model: RiskModel) -> DataFrame:
    """Build one response per validated, deduplicated request.

    A response is either a rejection or the score of the customer whose last item appears earliest in the request.
    """
    response = F.min_by(F.struct("customer_id", *SCORE_COLUMNS), "last_item_no").alias(
        "answer"
    )
    responses = (
        score_request_customers(requests, model).groupBy("request_id").agg(response)
    )
    rejected = requests.filter(F.col("status") != OK).select("request_id", "status")
    accepted = responses.select("request_id", F.lit(OK).alias("status"), "answer.*")
    return accepted.unionByName(rejected, allowMissingColumns=True)


def answer_requests(
    requests: DataFrame,
    model: RiskModel,
    output_path: str,
    fields: Sequence[Field] = FIELDS,
) -> Version:
    """Publish the responses to a request log as JSON Lines (see ``read_responses``), plus the ``refused`` table."""
    spark = requests.sparkSession
    with cached(
        _prune_item_fields(
            prune_for_shuffle(parse_and_validate_requests(requests, fields)), model
        )
    ) as validated:
        deduplicated = validated.dropDuplicates(["request_id"])
        with VersionedFolder(spark, output_path).new_version() as version:
            # Any scan that runs before the cache is populated parses the requests itself. Writing the rejected
            # requests takes a single scan, so it warms the cache while the responses are only being planned.
            responses, _ = run_concurrently(
                spark,
                lambda: build_responses(deduplicated, model),
                lambda: version.write(
                    refused=get_rejected_requests(validated).distinct()
                ),
            )
            responses.write.json(f"{version.folder}/replies.json")
    return version


def read_responses(version: Version) -> DataFrame:
    """Read the responses written by ``answer_requests``."""
    return version.spark.read.json(
        f"{version.folder}/replies.json", RESPONSES_SCHEMA, mode="FAILFAST"
    )


def publish_credit_scores(predictions: DataFrame, output_path: str) -> Version:
    """Publish scores and risk bands for logged probabilities as ``predictions``, one row per run and customer."""
    deduplicated = predictions.groupBy("run_id", "customer_id").agg(
        F.max(finite_or_null("probability")).alias("probability")
    )
    scores = with_scores(deduplicated, F.col("probability")).drop("probability")
    return publish(predictions.sparkSession, output_path, predictions=scores)


def get_current_scores_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table that stores each customer's score from their most recently started run."""
    schema = f"customer_id string, run_id bigint, started_at timestamp, {SCORE_SCHEMA}"
    return KeyedTable(
        spark, path, schema, keys=["customer_id"], newest_by=["started_at", "run_id"]
    )


def upsert_current_scores(
    predictions: DataFrame, runs: DataFrame, table_path: str
) -> KeyedTable:
    """Upsert finite predictions from ``runs`` into the current scores. Loads are idempotent and order-independent."""
    table = get_current_scores_table(predictions.sparkSession, table_path)
    table.upsert(get_latest_scores(predictions, runs))
    return table


def get_latest_scores(predictions: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each customer's latest score among ``runs``. Predictions from other runs are skipped at scan time."""
    valid_predictions = filter_by_keys(predictions, runs.select("run_id")).filter(
        is_finite("probability")
    )
    candidates = valid_predictions.join(
        broadcast_if_small(runs.select("run_id", "started_at")), "run_id"
    )
    latest = candidates.groupBy("customer_id").agg(
        F.max(F.struct("started_at", "run_id", "probability")).alias("newest")
    )
    return with_scores(latest.select("customer_id", "newest.*"), F.col("probability"))


def _prune_item_fields(requests: DataFrame, model: RiskModel) -> DataFrame:
    """Prune ``items`` to the fields the model reads, since Spark cannot prune nested fields through a cache.

    Custom aggregates may read any field, so pruning is skipped for models that use them.
    """
    if model.encoder.aggregates:
        return requests
    projection = ", ".join(
        f"item.{name} AS {name}"
        for name in FIELD_NAMES
        if name in REQUIRED_FIELDS + FEATURES
    )
    return requests.withColumn(
        "items", F.expr(f"transform(items, item -> struct({projection}))")
    )
