"""An additive model of categorical features, with its parameters stored as tables.

A prediction is the global mean plus one effect per factor, such as the zone or the customer.
Customer cardinality is too high for an MLlib coefficient vector, which must fit on one machine.
Instead, each effect is fitted with an aggregation and applied with a join.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.times import hour_of_day
from orderlake.operators.skew import salted_join
from orderlake.sources.tables import Table


@dataclass(frozen=True)
class Factor:
    """A categorical feature with an additive effect on the target.

    Each level's effect is shrunk with a pseudocount of ``prior_rows`` zero-residual rows, so rare
    levels stay near zero. Unseen levels have no effect, and null is treated as a separate level.
    """

    name: str
    level: Callable[[], Column]
    prior_rows: float

    def label(self) -> Column:
        """Return the level as a non-null string for use as a join key."""
        return F.concat_ws("=", F.lit(self.name), self.level().cast("string"))


def zone_level() -> Column:
    """Return the zone, trimmed and lower-cased."""
    return F.lower(F.trim("zone"))


def hour_level() -> Column:
    """Return the UTC hour in which the order was placed."""
    return hour_of_day("order_ts")


def amount_level() -> Column:
    """Bin the amount on a log scale, two bins per doubling. Non-positive amounts map to null."""
    return F.floor(2 * F.log2("amount"))


@dataclass(frozen=True)
class EffectsModel:
    """An additive effects model stored under ``path``."""

    spark: SparkSession
    path: str
    factors: Sequence[Factor]

    def fit(self, df: DataFrame, target: Column, default: float) -> None:
        """Fit each factor to the residuals of the preceding factors and save the model.

        Scans ``df`` once per factor. If ``df`` is empty, the model predicts ``default``.
        """
        self._mean().replace(
            df.agg(F.coalesce(F.avg(target), F.lit(default)).alias("mean"))
        )
        for index, factor in enumerate(self.factors):
            effect = F.sum(target - F.col("prediction")) / (
                F.count("*") + factor.prior_rows
            )
            by_level = self._apply(df, self.factors[:index]).groupBy(
                factor.label().alias("level")
            )
            self._effects(factor).replace(by_level.agg(effect.alias("effect")))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column using the saved model."""
        return self._apply(df, self.factors)

    def _mean(self) -> Table:
        return Table(self.spark, f"{self.path}/mean", "mean double")

    def _effects(self, factor: Factor) -> Table:
        return Table(
            self.spark, f"{self.path}/{factor.name}", "level string, effect double"
        )

    def _apply(self, df: DataFrame, factors: Sequence[Factor]) -> DataFrame:
        df = df.withColumn("prediction", F.lit(self._mean().read().first()["mean"]))
        for factor in factors:
            with_level = df.withColumn("level", factor.label())
            df = (
                salted_join(with_level, self._effects(factor).read(), ["level"], "left")
                .withColumn("prediction", F.col("prediction") + F.zeroifnull("effect"))
                .drop("level", "effect")
            )
        return df
