"""A random forest fraud classifier trained on orders labelled by analysts."""

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.models.behaviour import FEATURES
from orderlake.models.metrics import compute_auc
from orderlake.operators.fraud import verdicts
from orderlake.sources.frames import create_single_row_df
from orderlake.sources.scratch import ScratchDir
from orderlake.sources.tables import Table

_ROWS_PER_TASK = 500_000
_MIN_TASKS = 4


def _with_feature_vector(features: DataFrame) -> DataFrame:
    return features.withColumn("features", array_to_vector(F.array(*FEATURES)))


def _training_metadata_table(spark: SparkSession, model_path: str) -> Table:
    return Table(spark, f"{model_path}/training")


def train(
    features: DataFrame, reviews: DataFrame, model_path: str, seed: int = 0
) -> None:
    """Fit the classifier to the orders in ``features`` that have a review verdict, and save it.

    Each training run needs its own ``model_path``. With no labelled orders, every score is 0.
    """
    spark = features.sparkSession
    with ScratchDir(spark, "fraud-training") as scratch:
        examples, row_count = scratch.keep_counted(
            features.join(verdicts(reviews), "order_id")
        )
        _training_metadata_table(spark, model_path).replace(
            create_single_row_df(spark, examples=F.lit(row_count))
        )
        if not row_count:
            return
        # Trees sample rows by position, so fix the partitioning and sort order for reproducibility.
        examples = examples.repartition(
            max(_MIN_TASKS, row_count // _ROWS_PER_TASK), "order_id"
        )
        labelled = examples.sortWithinPartitions("order_id").withColumn(
            "label", F.col("is_fraud").cast("double")
        )
        forest = RandomForestClassifier(
            numTrees=50, maxDepth=6, minInstancesPerNode=3, seed=seed
        )
        forest.fit(_with_feature_vector(labelled)).save(f"{model_path}/forest")


def score(features: DataFrame, model_path: str) -> DataFrame:
    """Return each order's ``fraud_score``, from 0 to 1, using the saved model."""
    if (
        not _training_metadata_table(features.sparkSession, model_path)
        .read()
        .first()
        .examples
    ):
        return features.select("order_id", F.lit(0.0).alias("fraud_score"))
    model = RandomForestClassificationModel.load(f"{model_path}/forest")
    # A model trained without fraud examples has only one class in its probability vector.
    fraud_prob = F.zeroifnull(F.get(vector_to_array(F.col("probability")), 1))
    return model.transform(_with_feature_vector(features)).select(
        "order_id", fraud_prob.alias("fraud_score")
    )


def quality_log_table(spark: SparkSession, model_path: str) -> Table:
    """Return the table of evaluation metrics stored alongside the model."""
    return Table(spark, f"{model_path}/quality")


def record_quality(scores: DataFrame, reviews: DataFrame, model_path: str) -> None:
    """Log the AUC of held-out order scores, evaluated against the review verdicts."""
    metrics = compute_auc(
        scores.join(verdicts(reviews), "order_id"), "fraud_score", "is_fraud"
    )
    log_table = quality_log_table(scores.sparkSession, model_path)
    log_table.append(metrics.withColumn("measured_at", F.current_timestamp()))
