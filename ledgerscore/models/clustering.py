"""K-means customer segmentation, fitted from scratch or warm-started from previous centroids."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscore.functions.columns import sql_double
from ledgerscore.models.scaling import Scaling
from ledgerscore.models.segments import Point, Segments, distance_sql, nearest_sql
from ledgerscore.models.training_set import feature_vector, in_fixed_order
from ledgerscore.operators.rfm import (
    SNAPSHOT_OFFSET_DAYS,
    compute_snapshot_micros,
    with_recency,
)
from ledgerscore.runtime import cached, fit_concurrently, materialize, run_concurrently
from ledgerscore.schema import DEFAULT_SEED, RFM

N_SEGMENTS = 3
MAX_ITERATIONS = 300

# Initialisation favours a few extreme outliers. On typical ledgers one run in five therefore ends with
# two singleton clusters and all other customers in the high-risk segment, so keep the best of several runs.
N_STARTS = 5

# Convergence threshold on centroid movement, in standard deviations.
TOLERANCE = 1e-3

# Floating-point rounding tolerances for a squared distance and a relative change, respectively.
SAME_POINT_TOLERANCE = 1e-24
SUM_TOLERANCE = 1e-13


class ClusterStats(NamedTuple):
    """Statistics for the customers assigned to one centroid. ``inertia`` sums their squared distances to it."""

    n_customers: int
    mean: Point
    inertia: float
    largest_distance: float


@dataclass(frozen=True)
class SegmentFit:
    """Fitted segments, with statistics for each non-empty segment."""

    segments: Segments
    members: Mapping[int, ClusterStats]


class SegmentFitter:
    """Fits segments to customer RFM features, computing the snapshot time and scaling once for all fits.

    ``activity`` is read three times, so it should be materialised. Iterations read a copy of just three columns.
    """

    def __init__(self, activity: DataFrame, offset_days: int = SNAPSHOT_OFFSET_DAYS):
        self._spark = activity.sparkSession
        self._snapshot, self._n_points = run_concurrently(
            self._spark,
            lambda: compute_snapshot_micros(activity, offset_days),
            activity.count,
        )
        customers = in_fixed_order(
            with_recency(activity, self._snapshot), self._n_points, light_passes=True
        )
        self._points = materialize(customers.select(*RFM))
        self._scaling = Scaling.fit(self._points, RFM)
        self._means = tuple(self._scaling.means.values())
        self._spreads = tuple(self._scaling.spreads.values())

    def fit(
        self,
        n_segments: int = N_SEGMENTS,
        seed: int = DEFAULT_SEED,
        n_starts: int = N_STARTS,
    ) -> SegmentFit:
        """Fit segments, numbered from 0 by ascending recency. Return fewer only if there are fewer distinct points."""
        if not self._n_points:
            return self._conclude({}, {})
        vectors = self._scaling.apply(self._points).select(feature_vector(RFM))

        def fit_kmeans(run_seed: int) -> KMeansModel:
            # The block solver fails if there are fewer distinct points than clusters.
            kmeans = KMeans(
                k=n_segments,
                seed=run_seed,
                maxIter=MAX_ITERATIONS,
                tol=TOLERANCE,
                solver="row",
            )
            return kmeans.fit(vectors)

        models = fit_concurrently(self._spark, fit_kmeans, range(seed, seed + n_starts))
        # Round the cost so that floating-point noise does not break ties between equivalent runs.
        best = min(
            models,
            key=lambda model: round(model.summary.trainingCost / self._n_points, 9),
        )
        unscaled = [
            tuple((centroid * self._spreads + self._means).tolist())
            for centroid in best.clusterCenters()
        ]
        centroids, stats = self._fill_up(dict(enumerate(unscaled)), n_segments)
        ids_by_recency = sorted(stats, key=centroids.get)
        return self._conclude(
            {new_id: centroids[old_id] for new_id, old_id in enumerate(ids_by_recency)},
            {new_id: stats[old_id] for new_id, old_id in enumerate(ids_by_recency)},
        )

    def refit(self, initial_centroids: Mapping[int, Point]) -> SegmentFit:
        """Refit on the current customers, warm-starting from previous centroids to keep segment ids stable."""
        with cached(self._points):
            centroids = self._settle(initial_centroids)
            return self._conclude(centroids, self._members(centroids))

    def _conclude(
        self, centroids: Mapping[int, Point], stats: Mapping[int, ClusterStats]
    ) -> SegmentFit:
        """Build the result, flagging the segment with the highest mean recency (lowest id on ties) as high risk."""
        high_risk = sorted(
            stats, key=lambda cluster_id: (-stats[cluster_id].mean[0], cluster_id)
        )[:1]
        return SegmentFit(
            Segments(
                self._snapshot,
                centroids,
                frozenset(high_risk),
                self._spreads,
                self._means,
            ),
            stats,
        )

    def _fill_up(
        self, centroids: Mapping[int, Point], n_segments: int
    ) -> tuple[Mapping[int, Point], dict[int, ClusterStats]]:
        """Reinitialise clusters that MLlib left missing or empty at the point farthest from its nearest centroid."""
        while True:
            stats = self._members(centroids)
            if len(stats) >= n_segments or all(
                cluster.largest_distance <= SAME_POINT_TOLERANCE
                for cluster in stats.values()
            ):
                return centroids, stats
            farthest_first = self._placed(centroids).orderBy(F.desc("distance"), *RFM)
            farthest_point = tuple(map(float, farthest_first.select(*RFM).first()))
            centroids = self._settle(
                dict(
                    enumerate([*(centroids[i] for i in sorted(stats)), farthest_point])
                )
            )

    def _settle(self, centroids: Mapping[int, Point]) -> Mapping[int, Point]:
        """Run Lloyd's algorithm and return the centroids of the last assignment. MLlib's KMeans has no warm start.

        Once the centroids converge, cluster assignments no longer change. Empty clusters keep their centroid.
        """
        for _ in range(MAX_ITERATIONS - 1):
            means = {
                cluster_id: cluster.mean
                for cluster_id, cluster in self._members(centroids).items()
            }
            if all(
                np.allclose(mean, centroids[i], rtol=SUM_TOLERANCE, atol=0)
                for i, mean in means.items()
            ):
                break
            centroids = {**centroids, **means}
        return centroids

    def _members(self, centroids: Mapping[int, Point]) -> dict[int, ClusterStats]:
        mean_sql = "array(" + ", ".join(f"avg({column})" for column in RFM) + ")"
        aggregates = map(
            F.expr, ("count(*)", mean_sql, "sum(distance)", "max(distance)")
        )
        rows = self._placed(centroids).groupBy("cluster_no").agg(*aggregates).collect()
        return {
            cluster_id: ClusterStats(size, tuple(mean), *distances)
            for cluster_id, size, mean, *distances in rows
        }

    def _placed(self, centroids: Mapping[int, Point]) -> DataFrame:
        """Assign each point to its nearest centroid, adding ``cluster_no`` and the squared ``distance``.

        The coordinates are passed as a single array value rather than separate literals. This keeps the
        generated code identical across iterations, so it is compiled only once.
        """
        arrays_sql = ", ".join(
            "array(" + ", ".join(map(sql_double, centroid)) + ")"
            for centroid in centroids.values()
        )
        distance_columns = {
            cluster_id: f"distance_{i}" for i, cluster_id in enumerate(centroids)
        }
        distance_exprs = [
            distance_sql(
                [f"centres[{i}][{axis}]" for axis in range(len(RFM))], self._spreads
            )
            + f" AS {name}"
            for i, name in enumerate(distance_columns.values())
        ]
        min_distance_sql = f"array_min(array({', '.join(distance_columns.values())}))"
        return (
            self._points.selectExpr(
                *RFM, f"explode(array(array({arrays_sql}))) AS centres"
            )
            .selectExpr(*RFM, *distance_exprs)
            .selectExpr(
                *RFM,
                f"{nearest_sql(distance_columns)} AS cluster_no",
                f"{min_distance_sql} AS distance",
            )
        )
