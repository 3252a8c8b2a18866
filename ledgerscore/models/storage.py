"""Save and load models as folders of Parquet tables, which are auditable and independent of library versions.

``model_features``  each feature's mean and scale, plus the weights and intercept of a logistic model
``model_woe``       the weights of evidence, or ``model_codes`` for a model that uses dictionary encoding
``model_trees``     the nodes of a random forest
``model_settings``  the model family, the encoding and any custom aggregates
``model_stages``    custom stages, in Spark ML's native format

Custom aggregates and stages are executable code, so only load models from trusted sources.
"""

import json
import math
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ledgerscore.errors import InvalidModelError
from ledgerscore.models.encoder import CODES, WOE, FeatureEncoder, build_category_map
from ledgerscore.models.forest import FOREST, Forest
from ledgerscore.models.logistic import INTERCEPT, LOGISTIC, LogisticModel
from ledgerscore.models.risk_model import Classifier, RiskModel
from ledgerscore.models.scaling import Scaling
from ledgerscore.runtime import create_small_df
from ledgerscore.schema import FEATURES
from ledgerscore.sources import files
from ledgerscore.sources.tables import (
    SCHEMAS,
    collect_parameters,
    collect_table,
    read_table,
    table_path,
    write_tables,
)

FAMILIES = (LOGISTIC, FOREST)

_CATEGORY_TABLES = {WOE: ("model_woe", "woe"), CODES: ("model_codes", "code")}
_STAGES = "model_stages"


class _ModelSettings(NamedTuple):
    model_family: str | None
    features: list[str] = list(FEATURES)
    encoding: str = WOE
    aggregates: str = "{}"
    has_stages: bool = False


def save_model(model: RiskModel, folder: str) -> None:
    """Save all artifacts needed for scoring. ``folder`` must not already contain a model."""
    _save_artifacts(model.encoder, model.classifier, folder)


def save_encoder(encoder: FeatureEncoder, folder: str) -> None:
    """Save an encoder without a classifier."""
    _save_artifacts(encoder, None, folder)


def load_model(
    spark: SparkSession, folder: str, family: str | None = None
) -> RiskModel:
    """Load a model, raising an error if any artifact is missing or invalid.

    Pass ``family`` to load tables without ``model_settings``. Such tables must use the standard
    features with WoE encoding, and may contain a model of either family.
    """
    settings = _read_settings(spark, folder, required=family is None)
    family = family or settings.model_family
    if family not in FAMILIES:
        raise InvalidModelError(
            f"{folder} holds no classifier of a known family ({', '.join(FAMILIES)})"
        )
    feature_rows = _read_features(spark, folder, settings)
    encoder = _read_encoder(spark, folder, settings, feature_rows)
    if family == LOGISTIC:
        return _build_logistic_model(
            encoder,
            {name: row.weight for name, row in feature_rows.items()},
            f"The model at {folder}",
        )
    return _build_forest_model(
        encoder, read_table(spark, folder, "model_trees"), f"The forest at {folder}"
    )


def load_run_model(
    spark: SparkSession, folder: str, encoder: FeatureEncoder, run_id: int, family: str
) -> RiskModel:
    """Load the classifier for ``run_id`` from the ``run_weights`` or ``run_trees`` table, both shared across runs."""
    run_filter = F.col("run_id") == run_id
    description = f"Run {run_id} at {folder}"
    if family == LOGISTIC:
        weights_df = (
            read_table(spark, folder, "run_weights")
            .filter(run_filter)
            .select("feature", "weight")
        )
        return _build_logistic_model(
            encoder, dict(collect_parameters(weights_df, description)), description
        )
    return _build_forest_model(
        encoder,
        read_table(spark, folder, "run_trees").filter(run_filter).drop("run_id"),
        description,
    )


def load_encoder(spark: SparkSession, folder: str) -> FeatureEncoder:
    """Load the encoder from a model folder."""
    settings = _read_settings(spark, folder, required=False)
    return _read_encoder(
        spark, folder, settings, _read_features(spark, folder, settings)
    )


def _build_logistic_model(
    encoder: FeatureEncoder,
    stored_weights: Mapping[str, float | None],
    description: str,
) -> RiskModel:
    weights = {
        name: stored_weights.get(name) for name in (*encoder.features, INTERCEPT)
    }
    if missing := [
        name for name, weight in weights.items() if weight is None or math.isnan(weight)
    ]:
        raise InvalidModelError(f"{description} has no weight for {missing}")
    intercept = weights.pop(INTERCEPT)
    return RiskModel(encoder, LogisticModel(weights, intercept))


def _build_forest_model(
    encoder: FeatureEncoder, nodes_df: DataFrame, description: str
) -> RiskModel:
    forest = Forest.from_table(nodes_df)
    if unknown := set(forest.features) - set(encoder.features):
        raise InvalidModelError(
            f"{description} splits on the unknown features {sorted(unknown)}"
        )
    return RiskModel(encoder, forest)


def _save_artifacts(
    encoder: FeatureEncoder, classifier: Classifier | None, folder: str
) -> None:
    spark = encoder.categories.table.sparkSession
    write_tables(spark, folder, _build_model_tables(spark, encoder, classifier))
    if encoder.stages:
        encoder.stages.save(f"{folder}/{_STAGES}")


def _build_model_tables(
    spark: SparkSession, encoder: FeatureEncoder, classifier: Classifier | None
) -> dict[str, DataFrame]:
    scaling = encoder.scaling
    weights = classifier.weights if isinstance(classifier, LogisticModel) else {}
    feature_rows = [
        (name, scaling.means[name], scaling.spreads[name], weights.get(name))
        for name in encoder.features
    ]
    if isinstance(classifier, LogisticModel):
        feature_rows.append((INTERCEPT, 0.0, 1.0, classifier.intercept))
    settings = _ModelSettings(
        classifier.family if classifier else None,
        list(encoder.features),
        encoder.encoding,
        json.dumps(dict(encoder.aggregates)),
        encoder.stages is not None,
    )
    category_table, value_col = _CATEGORY_TABLES[encoder.encoding]
    tables = {
        "model_settings": create_small_df(spark, [settings], SCHEMAS["model_settings"]),
        "model_features": create_small_df(
            spark, feature_rows, SCHEMAS["model_features"]
        ),
        category_table: encoder.categories.table.withColumnRenamed("value", value_col),
    }
    if isinstance(classifier, Forest):
        tables["model_trees"] = classifier.to_table()
    return tables


def _read_settings(spark: SparkSession, folder: str, required: bool) -> _ModelSettings:
    if not required and not files.exists(spark, table_path(folder, "model_settings")):
        return _ModelSettings(model_family=None)
    rows = collect_table(spark, folder, "model_settings")
    if len(rows) != 1:
        raise InvalidModelError(
            f"Expected one row of settings at {folder}, not {len(rows)}"
        )
    return _ModelSettings(*rows[0])


def _read_features(
    spark: SparkSession, folder: str, settings: _ModelSettings
) -> dict[str, Row]:
    feature_rows = {
        row.feature: row for row in collect_table(spark, folder, "model_features")
    }

    def has_valid_scaling(name: str) -> bool:
        return (
            name in feature_rows
            and feature_rows[name].mean_value is not None
            and (feature_rows[name].spread or 0) > 0
        )

    if missing := [name for name in settings.features if not has_valid_scaling(name)]:
        raise InvalidModelError(
            f"The model at {folder} has no mean and positive spread for {missing}"
        )
    if undefined := set(feature_rows) - {*settings.features, INTERCEPT}:
        raise InvalidModelError(
            f"The model at {folder} has no settings that define {sorted(undefined)}"
        )
    return feature_rows


def _read_encoder(
    spark: SparkSession,
    folder: str,
    settings: _ModelSettings,
    feature_rows: Mapping[str, Row],
) -> FeatureEncoder:
    category_table, _ = _CATEGORY_TABLES[settings.encoding]
    stages_path = f"{folder}/{_STAGES}"
    return FeatureEncoder(
        categories=build_category_map(
            read_table(spark, folder, category_table), settings.encoding
        ),
        scaling=Scaling(
            means={name: feature_rows[name].mean_value for name in settings.features},
            spreads={name: feature_rows[name].spread for name in settings.features},
        ),
        encoding=settings.encoding,
        aggregates=json.loads(settings.aggregates),
        stages=(
            PipelineModel.load(files.require_path(spark, stages_path, "custom stages"))
            if settings.has_stages
            else None
        ),
    )
