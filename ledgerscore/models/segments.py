"""Customer segmentation by recency, frequency and monetary value (RFM).

The ledger does not record defaults, so membership of the segment that has been inactive the longest
is used as a proxy risk label.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscore.errors import InvalidModelError
from ledgerscore.functions.columns import sql_double
from ledgerscore.operators.rfm import timestamp_literal, with_recency
from ledgerscore.runtime import create_small_df
from ledgerscore.schema import LABEL, RFM
from ledgerscore.sources.tables import collect_table

Point = tuple[float, float, float]


def distance_sql(centroid: Sequence[str], scales: Point) -> str:
    """Build SQL for the squared distance to a centroid given as SQL expressions, dividing each axis by its scale."""
    scaled_diffs = [
        f"({axis} - {coord}) / {sql_double(scale)}"
        for axis, coord, scale in zip(RFM, centroid, scales)
    ]
    return " + ".join(f"pow({diff}, 2)" for diff in scaled_diffs)


def nearest_sql(distances: Mapping[int, str]) -> str:
    """Build SQL for the ID of the nearest cluster. Ties go to the lowest ID."""
    if len(distances) < 2:
        return f"bigint({next(iter(distances), 'NULL')})"
    *other_ids, last_id = sorted(distances)
    branches = " ".join(
        f"WHEN {distances[cluster_id]} THEN {cluster_id}L" for cluster_id in other_ids
    )
    return f"CASE least({', '.join(distances.values())}) {branches} ELSE {last_id}L END"


@dataclass(frozen=True)
class Segments:
    """Centroids by cluster ID in original units (days, payment count, amount), with the scaling used to fit them.

    Recency is relative to ``snapshot``, given in epoch microseconds. ``means`` is only used to express
    centroids as z-scores and may be missing from stored segments.
    """

    snapshot: int | None
    centres: Mapping[int, Point]
    high_risk: frozenset[int]
    spreads: Point
    means: Point | tuple[None, None, None] = (None, None, None)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Segments":
        """Load segments from the ``model_segments`` table in ``folder``."""
        rows = collect_table(
            spark, folder, "model_segments", snapshot=F.unix_micros("snapshot_time")
        )
        if not rows or not all((rows[0][f"{axis}_spread"] or 0) > 0 for axis in RFM):
            raise InvalidModelError(
                f"Expected at least one segment and positive spreads at {folder}"
            )
        return cls(
            snapshot=rows[0].snapshot,
            centres={
                row.cluster_no: tuple(row[f"{axis}_centre"] for axis in RFM)
                for row in rows
            },
            high_risk=frozenset(row.cluster_no for row in rows if row.high_risk),
            spreads=tuple(rows[0][f"{axis}_spread"] for axis in RFM),
            means=tuple(rows[0][f"{axis}_mean"] for axis in RFM),
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the ``model_segments`` table, with one row per segment."""
        stat_cols = [
            f"{axis}_{stat}" for stat in ("centre", "spread", "mean") for axis in RFM
        ]
        schema = ", ".join(
            [
                "cluster_no bigint",
                "high_risk boolean",
                *(f"{name} double" for name in stat_cols),
            ]
        )
        rows = [
            (idx, idx in self.high_risk, *centroid, *self.spreads, *self.means)
            for idx, centroid in self.centres.items()
        ]
        snapshot_time = timestamp_literal(self.snapshot).alias("snapshot_time")
        return create_small_df(spark, rows, schema).select(
            "cluster_no", "high_risk", snapshot_time, *stat_cols
        )

    def nearest(self) -> Column:
        """Return the ID of the cluster nearest to each row's ``recency``, ``frequency`` and ``monetary``."""
        distances = {
            idx: distance_sql([*map(sql_double, centroid)], self.spreads)
            for idx, centroid in self.centres.items()
        }
        return F.expr(nearest_sql(distances))

    def assign(self, activity_df: DataFrame) -> DataFrame:
        """Add ``recency``, ``cluster_no`` and the risk label to customer activity, without a shuffle."""
        assigned_df = with_recency(activity_df, self.snapshot).withColumn(
            "cluster_no", self.nearest()
        )
        return assigned_df.withColumn(
            LABEL, F.col("cluster_no").isin(*self.high_risk).cast("int")
        )
