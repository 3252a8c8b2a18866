"""Versioned registry of models that passed the acceptance threshold."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ledgerscore.errors import MissingInputError
from ledgerscore.functions.numeric import rounded_sort_key
from ledgerscore.functions.risk import RISK_BANDS
from ledgerscore.models.risk_model import RiskModel
from ledgerscore.models.storage import (
    load_encoder,
    load_model,
    load_run_model,
    save_model,
)
from ledgerscore.operators.customers import customer_features, with_labels
from ledgerscore.operators.reports import desc_nulls_last, add_row_number
from ledgerscore.runtime import map_concurrently, materialize, create_small_df
from ledgerscore.schema import LABEL
from ledgerscore.sources import files
from ledgerscore.sources.tables import collect_parameters
from ledgerscore.sources.versions import Version, VersionedFolder, publish

# A model is accepted if its ROC-AUC on held-out customers is strictly above this threshold.
ACCEPTANCE_AUC = 0.65

HYPERPARAMETERS = ("penalty", "c_value", "n_trees", "max_depth")

_ENTRIES_SCHEMA = "model_version int, run_id bigint, model_family string, roc_auc double, model_path string"


@dataclass(frozen=True)
class ModelRegistry:
    """An append-only table of model versions, with one row per accepted training run regardless of data volume."""

    spark: SparkSession
    path: str

    def entries(self) -> DataFrame:
        """Return all registered versions."""
        return VersionedFolder(self.spark, self.path).read_all(
            "entries", _ENTRIES_SCHEMA
        )

    def register(
        self,
        runs: DataFrame,
        acceptance_auc: float = ACCEPTANCE_AUC,
        model_loader: Callable[[Row], RiskModel] | None = None,
    ) -> DataFrame:
        """Assign the next version numbers to accepted runs that are not yet registered, oldest run first.

        ``runs`` must have ``run_id``, ``model_family``, ``started_at``, ``roc_auc`` and ``model_path``. It is
        returned with ``accepted`` and ``model_version`` added. If ``model_loader`` is provided, the registry stores
        its own copy of each model, committed together with the entry.
        """
        log = VersionedFolder(self.spark, self.path)
        # Get the commit number before reading, so the later of two concurrent writers fails and no version is reused.
        commit_number = log.next_number()
        registered = self.entries()
        evaluated_runs = runs.withColumn(
            "accepted", F.coalesce(F.col("roc_auc") > acceptance_auc, F.lit(False))
        )
        new_runs = evaluated_runs.filter("accepted").join(
            registered, "run_id", "left_anti"
        )
        if not new_runs.isEmpty():
            last_version = registered.agg(F.zeroifnull(F.max("model_version"))).scalar()
            entries = add_row_number(new_runs, "place", "started_at", "run_id").select(
                (last_version + F.col("place")).alias("model_version"),
                *registered.columns[1:],
            )
            with log.new_version(commit_number) as version:
                version.write(
                    entries=(
                        self._with_copies(entries, model_loader, version)
                        if model_loader
                        else entries
                    )
                )
        return evaluated_runs.join(
            self.entries().select("run_id", "model_version"), "run_id", "left"
        )

    def load(self, model_version: int | None = None) -> RiskModel:
        """Load the model selected by ``entry``."""
        return load_model(self.spark, self.entry(model_version).model_path)

    def entry(self, model_version: int | None = None) -> Row:
        """Return the entry for ``model_version``, defaulting to the one with the highest ROC-AUC."""
        entries = self.entries().filter(F.isnotnull("model_path"))
        if model_version is not None:
            entries = entries.filter(F.col("model_version") == model_version)
        selected = entries.orderBy(F.desc("roc_auc"), "model_version").first()
        if selected is None:
            requested = (
                "model" if model_version is None else f"model version {model_version}"
            )
            raise MissingInputError(
                f"No {requested} with saved files is registered at {self.path}"
            )
        return selected

    def _with_copies(
        self,
        entries: DataFrame,
        model_loader: Callable[[Row], RiskModel],
        staged_version: Version,
    ) -> DataFrame:
        runs = collect_parameters(entries, "The list of runs to register")
        map_concurrently(
            self.spark,
            lambda run: save_model(
                model_loader(run), f"{staged_version.folder}/run-{run.run_id}"
            ),
            runs,
        )
        folder = files.to_absolute_path(
            self.spark,
            VersionedFolder(self.spark, self.path)
            .version(staged_version.number)
            .folder,
        )
        return create_small_df(
            self.spark,
            [(*run[:-1], f"{folder}/run-{run.run_id}") for run in runs],
            _ENTRIES_SCHEMA,
        )


def register_saved_runs(
    runs: DataFrame,
    predictions: DataFrame,
    labels: DataFrame,
    models_path: str,
    registry_path: str,
) -> ModelRegistry:
    """Like ``register_logged_runs``, but copy the accepted runs' models into the registry for use in scoring.

    ``models_path`` contains the classifiers, in the layout ``load_run_model`` expects, and their shared encoder.
    """
    spark = runs.sparkSession
    registry = ModelRegistry(spark, registry_path)
    encoder = load_encoder(spark, models_path)
    return registry


def _score_by_version(
    registry: ModelRegistry, payments: DataFrame, pinned_version: int
) -> DataFrame:
    """Return the ``band`` number and ``probability`` for each model version and customer.

    The probability is a rounded sort key, for detecting ties. Versions with the same aggregates share a ledger scan.
    """
    spark = registry.spark
    entries = collect_parameters(registry.entries(), f"The registry at {registry.path}")
    if not entries:
        return create_small_df(
            spark,
            [],
            "model_version int, customer_id string, probability double, band bigint",
        )
    versions = sorted({pinned_version, *(entry.model_version for entry in entries)})
    models = dict(zip(versions, map_concurrently(spark, registry.load, versions)))
    aggregates_by_version = {
        version: tuple(model.encoder.aggregates.items())
        for version, model in models.items()
    }
    features = {
        aggregates: materialize(customer_features(payments, dict(aggregates)))
        for aggregates in set(aggregates_by_version.values())
    }
    scores = [
        model.predict(features[aggregates_by_version[version]]).select(
            F.lit(version).alias("model_version"),
            "customer_id",
            rounded_sort_key("risk_probability", 12).alias("probability"),
            F.array_position(F.lit(list(RISK_BANDS)), F.col("risk_category")).alias(
                "band"
            ),
        )
        for version, model in models.items()
    ]
    return reduce(DataFrame.unionByName, scores)
