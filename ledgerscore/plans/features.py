"""Build a labelled customer table and a model matrix from unlabelled payments."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscore.errors import QualityCheckError
from ledgerscore.functions.calendar import time_parts
from ledgerscore.models.clustering import SegmentFitter
from ledgerscore.models.encoder import DEFAULT_FEATURE_CONFIG, FeatureConfig
from ledgerscore.models.segments import Segments
from ledgerscore.models.storage import save_encoder
from ledgerscore.operators.customers import (
    ACTIVITY_AGGREGATES,
    AMOUNT_AGGREGATES,
    customer_features,
    summarize_customers,
)
from ledgerscore.runtime import materialize, run_concurrently
from ledgerscore.schema import FIELD_NAMES, FIELDS, LABEL, NUMERIC_FEATURES, Field
from ledgerscore.sources.ledger import read_ledger
from ledgerscore.sources.versions import Version, VersionedFolder, publish

CENTRING_TOLERANCE = 1e-6


def build_customer_table(
    payments: DataFrame, output_path: str, segments: Segments | None = None
) -> Version:
    """Publish ``customers``: each customer's latest payment, its time parts, their amount aggregates and label.

    Labels come from ``segments`` if provided, otherwise from segments fitted to these payments.
    In both cases the segments are also published as ``model_segments``.
    """
    spark = payments.sparkSession
    customers = summarize_customers(
        payments, {**AMOUNT_AGGREGATES, **ACTIVITY_AGGREGATES}, last=FIELD_NAMES
    )
    if segments is None:
        customers = materialize(customers)
        segments = SegmentFitter(customers).fit().segments
    time_columns = time_parts("start_time")
    customer_table = (
        segments.assign(customers)
        .withColumns(time_columns)
        .select(
            *FIELD_NAMES,
            *time_columns,
            *AMOUNT_AGGREGATES,
            F.col("cluster_no").cast("int"),
            LABEL,
        )
    )
    return publish(
        spark,
        output_path,
        customers=customer_table,
        model_segments=segments.to_table(spark),
    )


def label_by_segment(
    payments: DataFrame, config: FeatureConfig = DEFAULT_FEATURE_CONFIG
) -> tuple[DataFrame, Segments]:
    """Return customer features with ``cluster_no`` and the label, plus the fitted segments. Scans payments once."""
    customers = materialize(
        customer_features(payments, {**config.aggregates, **ACTIVITY_AGGREGATES})
    )
    segments = SegmentFitter(customers).fit().segments
    return segments.assign(customers), segments


def build_model_matrix(
    spark: SparkSession,
    exports_path: str,
    output_path: str,
    config: FeatureConfig = DEFAULT_FEATURE_CONFIG,
    fields: Sequence[Field] = FIELDS,
) -> Version:
    """Publish the labelled, encoded and scaled ``matrix`` for a folder of CSV exports, if it passes ``check_matrix``.

    The fitted state is saved in the version's folder, for ``Segments.load`` and ``load_encoder``.
    """
    labelled, segments = label_by_segment(
        read_ledger(spark, exports_path, "csv", fields), config
    )
    encoder = config.fit(labelled)
    # The encoder was fitted on this data, so a category only lacks a weight if there is a single class.
    # In that case it is encoded as null.
    strict_encoder = replace(
        encoder, categories=replace(encoder.categories, default=None)
    )
    matrix = strict_encoder.transform(labelled).select(
        "customer_id", *encoder.features, F.col("cluster_no").cast("int"), LABEL
    )
    with VersionedFolder(spark, output_path).new_version() as version:
        run_concurrently(
            spark,
            lambda: version.write(
                matrix=matrix, model_segments=segments.to_table(spark)
            ),
            lambda: save_encoder(encoder, version.folder),
        )
        check_matrix(version.read("matrix"))
    return version


def check_matrix(matrix: DataFrame) -> None:
    """Fail unless the matrix has one row per customer, labels of 0 or 1 and measures centred on zero."""
    checks = {
        "one row per customer": "count(*) = count(DISTINCT customer_id)",
        "labels of 0 or 1": f"count(*) = count_if({LABEL} IN (0, 1))",
        **{
            f"{name} centred on zero": f"abs(coalesce(avg({name}), 0)) <= {CENTRING_TOLERANCE}"
            for name in NUMERIC_FEATURES
            if name in matrix.columns
        },
    }
    results = matrix.selectExpr(*checks.values()).first()
    if failed := [
        expectation for expectation, passed in zip(checks, results) if not passed
    ]:
        raise QualityCheckError(f"The model matrix does not have {', '.join(failed)}")
