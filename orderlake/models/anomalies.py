"""Unsupervised anomaly detection for orders.

The model is one histogram per feature. An order's score is the sum over its features of the
surprisal, in bits, of a value at least as extreme as its own, following Li et al., "ECOD:
unsupervised outlier detection using empirical cumulative distribution functions", 2022. Bins are
logarithmic and unbounded, so the model stays small while still distinguishing extreme values.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.sources.tables import Table

_BINS_PER_DOUBLING = 8
_SHARE_BINS = 64


def _log_bin(value: Column) -> Column:
    """Return the signed log-scale bin of an integer. Only zero maps to bin 0."""
    return F.signum(value) * F.floor(_BINS_PER_DOUBLING * F.log2(1 + F.abs(value)))


def _trait_bins() -> dict[str, Column]:
    """Return each feature's bin expression. Higher bins are more anomalous; nulls are ignored."""
    amount_bin = _log_bin(F.round(100 * F.col("amount")))
    # Smooth with a few non-refunded orders so a refunded first order doesn't inflate the rate.
    order_count = F.col("customer_orders")
    smoothed_refund_rate = (
        F.col("customer_refund_share") * order_count / (order_count + 3)
    )
    bins = {
        "large_amount": amount_bin,
        "small_amount": -amount_bin,
        "missing_amount": F.isnull("amount"),
        "card_burst": _log_bin(F.col("card_window_orders")),
        "card_crowd": _log_bin(F.col("card_window_customers")),
        "customer_burst": _log_bin(F.col("customer_window_orders")),
        "refund_habit": F.col("refunded") * smoothed_refund_rate * _SHARE_BINS,
    }
    return {name: value.cast("int") for name, value in bins.items()}


def _model_table(spark: SparkSession, model_path: str) -> Table:
    return Table(
        spark, f"{model_path}/surprise", "trait string, bin int, surprise double"
    )


def train(features: DataFrame, model_path: str) -> None:
    """Compute the surprisal of every observed feature bin in a single scan and save the model."""
    bins = _trait_bins()
    binned = features.withColumns(bins).unpivot([], list(bins), "trait", "bin").dropna()
    feature_window = Window.partitionBy("trait")
    tail_count = F.sum("count").over(feature_window.orderBy(F.desc("bin")))
    surprisal = F.log2((F.sum("count").over(feature_window) + 1) / (tail_count + 1))
    model = (
        binned.groupBy("trait", "bin")
        .count()
        .select("trait", "bin", surprisal.alias("surprise"))
    )
    _model_table(features.sparkSession, model_path).replace(model)


def score(features: DataFrame, model_path: str) -> DataFrame:
    """Return each order's ``anomaly_score`` and its top contributing feature, ``main_reason``."""
    model = _model_table(features.sparkSession, model_path).read().collect()
    surprisals = {
        name: _lookup_surprisal(
            bin_index, {row.bin: row.surprise for row in model if row.trait == name}
        )
        for name, bin_index in _trait_bins().items()
    }
    contributions = [
        F.struct(bits.alias("bits"), F.lit(name).alias("trait"))
        for name, bits in surprisals.items()
    ]
    return features.select(
        "order_id",
        sum(surprisals.values()).alias("anomaly_score"),
        F.greatest(*contributions)["trait"].alias("main_reason"),
    )


def _lookup_surprisal(bin_index: Column, surprisals: dict[int, float]) -> Column:
    """Look up the surprisal of the nearest observed bin at or above ``bin_index``.

    Above the highest observed bin, extrapolate by one bit per doubling.
    """
    if not surprisals:
        return F.lit(0.0)
    max_bin, backfilled = max(surprisals), []
    for index in range(max_bin, min(surprisals) - 1, -1):
        backfilled.append(surprisals[index] if index in surprisals else backfilled[-1])
    lookup = F.split(F.lit(" ".join(map(str, backfilled))), " ").cast("array<double>")
    extrapolated = backfilled[0] + (bin_index - max_bin) / _BINS_PER_DOUBLING
    lookup_value = F.zeroifnull(F.get(lookup, max_bin - bin_index))
    return F.when(bin_index > max_bin, extrapolated).otherwise(lookup_value)
