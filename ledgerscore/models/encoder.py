"""Feature encoding: ``FeatureConfig`` defines the model inputs, and ``FeatureEncoder`` holds the fitted state."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscore.functions.numeric import finite_or_null
from ledgerscore.models.category_map import CategoryMap
from ledgerscore.models.scaling import Scaling
from ledgerscore.operators.customers import customer_features
from ledgerscore.operators.encoding import (
    UNKNOWN_CATEGORY_CODE,
    category_codes,
    woe_table,
)
from ledgerscore.runtime import run_concurrently
from ledgerscore.schema import (
    CATEGORICAL_FEATURES,
    FEATURES,
    FIELD_NAMES,
    LABEL,
    PASSTHROUGH_FEATURES,
)

WOE = "woe"
CODES = "codes"
ENCODINGS = (WOE, CODES)


def build_category_map(lookup_df: DataFrame, encoding: str) -> CategoryMap:
    """Build a category map from a weight of evidence (WoE) or code table. Unseen values get WoE 0 or the unknown code."""
    return (
        CategoryMap.of(lookup_df, "woe", 0.0)
        if encoding == WOE
        else CategoryMap.of(lookup_df, "code", UNKNOWN_CATEGORY_CODE)
    )


@dataclass(frozen=True)
class FeatureEncoder:
    """Fitted preprocessing for a classifier. Each customer is encoded independently of the rest of the batch."""

    categories: CategoryMap
    scaling: Scaling
    encoding: str = WOE
    aggregates: Mapping[str, str] = field(default_factory=dict)
    stages: PipelineModel | None = None

    @property
    def features(self) -> tuple[str, ...]:
        """The names of the model's inputs."""
        return tuple(self.scaling.means)

    def summarize(
        self,
        payments: DataFrame,
        keys: Sequence[str] = ("customer_id",),
        also: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Compute the required features and the extra SQL aggregates in ``also`` per key. Supports streaming input."""
        return customer_features(payments, {**self.aggregates, **(also or {})}, keys)

    def transform(self, customers: DataFrame) -> DataFrame:
        """Encode and scale the features, preserving other columns. Missing custom values are imputed with the mean."""
        if self.stages:
            customers = self.stages.transform(customers)
        means = self.scaling.means
        imputed = {
            name: F.coalesce(finite_or_null(name), F.lit(means[name]))
            for name in self.features
            if name not in FEATURES
        }
        categorical_cols = [
            name for name in CATEGORICAL_FEATURES if name in self.features
        ]
        return self.scaling.apply(
            self.categories.apply(customers.withColumns(imputed), categorical_cols)
        )

    def inputs(
        self,
        payments: DataFrame,
        keys: Sequence[str] = ("customer_id",),
        also: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Run ``summarize`` and ``transform`` in one step. Aggregates in ``also`` must not read categorical columns.

        With an inline lookup and no custom stages or aggregates, string categories are encoded before
        grouping. Numeric aggregation buffers let Spark use hash aggregation instead of sorting.
        """
        if self.stages or self.aggregates or not self.categories.is_inline:
            return self.transform(self.summarize(payments, keys, also))
        str_cols = [
            name
            for name, dtype in payments.dtypes
            if name in CATEGORICAL_FEATURES and dtype == "string"
        ]
        customers = self.summarize(
            self.categories.apply(payments, str_cols), keys, also
        )
        return self.scaling.apply(
            self.categories.apply(
                customers,
                [name for name in CATEGORICAL_FEATURES if name not in str_cols],
            )
        )


@dataclass(frozen=True)
class FeatureConfig:
    """Configuration of the model inputs. Defaults to the 17 standard features with WoE-encoded categories.

    ``aggregates`` maps custom feature names to SQL aggregates over a customer's valid payments.
    ``stages`` are Spark ML estimators or transformers fitted on the customer table; they may modify
    existing features or add those listed in ``stage_outputs``. Custom features are standardised.
    """

    encoding: str = WOE
    exclude: Sequence[str] = ()
    aggregates: Mapping[str, str] = field(default_factory=dict)
    stages: Sequence[Estimator | Transformer] = ()
    stage_outputs: Sequence[str] = ()

    def __post_init__(self):
        custom_features = {*self.aggregates, *self.stage_outputs}
        if self.encoding not in ENCODINGS:
            raise ValueError(
                f"encoding must be one of {ENCODINGS}, not {self.encoding!r}"
            )
        if conflicts := custom_features & {*FEATURES, *FIELD_NAMES, LABEL}:
            raise ValueError(
                f"Added features cannot take the names {sorted(conflicts)}"
            )
        if unknown := set(self.exclude) - {*FEATURES, *custom_features}:
            raise ValueError(f"Cannot exclude the unknown features {sorted(unknown)}")

    @property
    def features(self) -> tuple[str, ...]:
        """The names of the model's inputs."""
        return tuple(
            name
            for name in (*FEATURES, *self.aggregates, *self.stage_outputs)
            if name not in self.exclude
        )

    def fit(self, labelled_df: DataFrame) -> FeatureEncoder:
        """Fit the stages, category encoding and scaling using only the given customers."""
        stages = (
            Pipeline(stages=list(self.stages)).fit(labelled_df) if self.stages else None
        )
        transformed_df = stages.transform(labelled_df) if stages else labelled_df
        cols_to_scale = [
            name
            for name in self.features
            if name not in CATEGORICAL_FEATURES + PASSTHROUGH_FEATURES
        ]
        cleaned_df = transformed_df.withColumns(
            {
                name: finite_or_null(name)
                for name in cols_to_scale
                if name not in FEATURES
            }
        )
        build_lookup = woe_table if self.encoding == WOE else category_codes
        categories, scaling = run_concurrently(
            labelled_df.sparkSession,
            lambda: build_category_map(build_lookup(transformed_df), self.encoding),
            lambda: Scaling.fit(cleaned_df, cols_to_scale),
        )
        return FeatureEncoder(
            categories,
            scaling.covering(self.features),
            self.encoding,
            self.aggregates,
            stages,
        )


DEFAULT_FEATURE_CONFIG = FeatureConfig()
