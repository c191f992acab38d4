"""Evaluation metrics for binary classifiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.windows import with_running_total


def compute_auc(df: DataFrame, score_col: str, label_col: str) -> DataFrame:
    """Return one row with the ``positives`` and ``negatives`` counts and the exact ROC ``auc``.

    The AUC is the fraction of positive-negative pairs in which the positive scores higher, with
    ties counting as half. It is null unless both classes are present.
    """
    histogram = df.groupBy(score_col).agg(
        F.count_if(label_col).alias("positives"),
        F.count_if(~F.col(label_col)).alias("negatives"),
    )
    cumulative = with_running_total(histogram, [], [score_col], F.col("negatives"))
    concordant_pairs = F.col("positives") * (
        F.col("running_total") - F.col("negatives") / 2
    )
    positives = F.zeroifnull(F.sum("positives"))
    negatives = F.zeroifnull(F.sum("negatives"))
    return cumulative.agg(
        positives.alias("positives"),
        negatives.alias("negatives"),
        F.try_divide(
            F.sum(concordant_pairs), positives.cast("double") * negatives
        ).alias("auc"),
    )
