"""Churn classifier: a random forest over a customer's orders, spend and segment.

Churn is defined by recency, so recency is excluded from the features. The segment still depends on it, which
inflates accuracy; pass ``features`` without ``cluster`` to avoid this target leakage.
"""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.numeric import is_finite, ratio_or_zero
from tillcast.models.segmentation import assign_segments
from tillcast.settings import SEED

FEATURES = ("frequency", "monetary", "avg_order_value", "cluster")
CLASSES = (0, 1)
NUM_TREES = 100
TREE_DEPTH = 5
TEST_PCT = 20


def is_test_customer(seed: int = SEED) -> Column:
    """Return whether a customer is in the test set. Hashing the ID keeps the split stable as the data grows."""
    return F.pmod(F.xxhash64("customer_id", F.lit(seed)), 100) < TEST_PCT


def fit_churn(
    segments_df: DataFrame, features: Sequence[str] = FEATURES, seed: int = SEED
) -> PipelineModel:
    """Train the ``churn`` classifier on the customers outside the test set."""
    # Declaring both classes keeps the classifier binary even if the training set contains only one.
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(CLASSES)}}
    train_df = segments_df.filter(~is_test_customer(seed)).withMetadata(
        "churn", label_metadata
    )
    forest = RandomForestClassifier(
        labelCol="churn", numTrees=NUM_TREES, maxDepth=TREE_DEPTH, seed=seed
    )
    return Pipeline(
        stages=[VectorAssembler(inputCols=list(features), outputCol="features"), forest]
    ).fit(train_df)


def score_churn(model: PipelineModel, segments_df: DataFrame) -> DataFrame:
    """Add ``churn_probability`` and ``predicted_churn``."""
    probability = vector_to_array(F.col("probability"))[1]
    scored_df = model.transform(segments_df).select(
        *segments_df.columns, probability.alias("churn_probability")
    )
    return scored_df.withColumn(
        "predicted_churn", (F.col("churn_probability") > 0.5).cast("int")
    )


def score_profiles(
    segment_model: PipelineModel, churn_model: PipelineModel, profiles_df: DataFrame
) -> DataFrame:
    """Segment and score manually entered profiles. Rows that fail validation get status ``invalid`` and no score."""
    is_valid = (F.col("recency") >= 0) & (F.col("frequency") >= 1)
    for amount_col in ("monetary", "avg_order_value"):
        is_valid &= is_finite(amount_col) & (F.col(amount_col) >= 0)
    checked_df = profiles_df.withColumn(
        "status", F.when(is_valid, "scored").otherwise("invalid")
    )
    scored_df = score_churn(
        churn_model,
        assign_segments(segment_model, checked_df.filter(F.col("status") == "scored")),
    )
    return scored_df.unionByName(
        checked_df.filter(F.col("status") == "invalid"), allowMissingColumns=True
    )


def classification_report(scored_df: DataFrame, is_test: Column) -> DataFrame:
    """Return one row per class with precision, recall, F1 and overall accuracy on the test set."""

    def count_class(label: int) -> Column:
        is_actual = F.col("churn") == label
        is_predicted = F.col("predicted_churn") == label
        return F.struct(
            F.lit(label).alias("churn"),
            F.count_if(is_actual).alias("customers"),
            F.count_if(is_test & is_actual).alias("test_customers"),
            F.count_if(is_test & is_predicted).alias("predicted"),
            F.count_if(is_test & is_actual & is_predicted).alias("correct"),
        )

    accuracy = ratio_or_zero(
        F.count_if(is_test & (F.col("churn") == F.col("predicted_churn"))),
        F.count_if(is_test),
    )
    counts_df = scored_df.agg(
        F.array(*map(count_class, CLASSES)).alias("classes"), accuracy.alias("accuracy")
    )
    return counts_df.select(F.inline("classes"), "accuracy").select(
        "churn",
        "customers",
        "test_customers",
        "predicted",
        "correct",
        ratio_or_zero("correct", "predicted").alias("class_precision"),
        ratio_or_zero("correct", "test_customers").alias("class_recall"),
        ratio_or_zero(
            2 * F.col("correct"), F.col("predicted") + F.col("test_customers")
        ).alias("f1"),
        "accuracy",
    )
