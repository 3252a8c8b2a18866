"""Z-score scaling with the population stddev. MLlib's scaler uses the sample stddev and only accepts vectors."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerscore.functions.columns import sql_double, with_sql_columns
from ledgerscore.runtime import create_small_df


@dataclass(frozen=True)
class Scaling:
    """Standardisation parameters: a mean and a positive scale (``spreads``) per column."""

    means: Mapping[str, float]
    spreads: Mapping[str, float]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "Scaling":
        """Compute means and standard deviations in one pass. A constant column (min equals max) scales to exactly 0."""
        stat_exprs = [
            f"if(min(`{name}`) < max(`{name}`), array(avg(`{name}`), stddev_pop(`{name}`)), array(min(`{name}`), 1D))"
            for name in columns
        ]
        stats = (
            dict(zip(columns, df.selectExpr(*stat_exprs).first())) if columns else {}
        )
        return cls(
            means={name: mean or 0.0 for name, (mean, _) in stats.items()},
            spreads={name: stddev or 1.0 for name, (_, stddev) in stats.items()},
        )

    def covering(self, columns: Sequence[str]) -> "Scaling":
        """Return a scaling for exactly ``columns``. Columns that were not fitted pass through unchanged."""
        return Scaling(
            means={name: self.means.get(name, 0.0) for name in columns},
            spreads={name: self.spreads.get(name, 1.0) for name in columns},
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Standardise each column as ``(value - mean) / spread``."""
        scaled_exprs = {
            name: f"(`{name}` - {sql_double(mean)}) / {sql_double(self.spreads[name])}"
            for name, mean in self.means.items()
        }
        return with_sql_columns(df, scaled_exprs)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the parameters as a DataFrame of ``feature``, ``mean_value`` and ``spread``."""
        rows = [(name, mean, self.spreads[name]) for name, mean in self.means.items()]
        return create_small_df(
            spark, rows, "feature string, mean_value double, spread double"
        )
