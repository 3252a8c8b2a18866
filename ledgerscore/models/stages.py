"""A fitted feature step for ``FeatureRecipe.stages``, which also shows how to write one that can be saved."""

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscore.functions.numeric import finite_or_null


class OutlierCapperModel(
    Model, HasInputCols, DefaultParamsReadable, DefaultParamsWritable
):
    """Pulls values beyond the learned bounds back to them. State held in parameters is saved without further code."""

    bounds = Param(
        Params._dummy(),
        "bounds",
        "lowest and highest value per column",
        TypeConverters.toListListFloat,
    )

    @keyword_only
    def __init__(
        self,
        *,
        inputCols: list[str] | None = None,
        bounds: list[list[float]] | None = None
    ):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        capped = {
            name: F.when(finite_or_null(name) < low, low)
            .when(finite_or_null(name) > high, high)
            .otherwise(F.col(name))
            for name, (low, high) in zip(
                self.getInputCols(), self.getOrDefault(self.bounds)
            )
        }
        return dataset.withColumns(capped)


class OutlierCapper(
    Estimator, HasInputCols, DefaultParamsReadable, DefaultParamsWritable
):
    """Learns where the two tails of some columns begin, so that a few huge customers cannot flatten all z-scores."""

    tailShare = Param(
        Params._dummy(),
        "tailShare",
        "share of the values in each tail",
        TypeConverters.toFloat,
    )

    @keyword_only
    def __init__(self, *, inputCols: list[str] | None = None, tailShare: float = 0.01):
        super().__init__()
        self._setDefault(tailShare=0.01)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> OutlierCapperModel:
        share = self.getOrDefault(self.tailShare)
        columns = self.getInputCols()
        tails = dataset.agg(
            *(
                F.percentile_approx(finite_or_null(name), [share, 1 - share])
                for name in columns
            )
        ).first()
        bounds = {name: pair for name, pair in zip(columns, tails) if pair}
        return OutlierCapperModel(inputCols=list(bounds), bounds=list(bounds.values()))
