"""Customer analytics: purchase behaviour, segments and churn."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.errors import DataQualityError
from tillcast.models import churn, segmentation
from tillcast.models.training import repartition_deterministically
from tillcast.operators import customers
from tillcast.plans.inputs import read_sales
from tillcast.session import checkpoint, run_concurrently
from tillcast.settings import CHURN_AFTER_DAYS
from tillcast.sources.outputs import OutputFolder
from tillcast.sources.tables import read_table

SAVED_SEARCH = "17"

SEGMENT_MODEL = "segment_model"
CHURN_MODEL = "churn_model"
SEGMENTS_TABLE = "customer_segments"
SEGMENTS_SCHEMA = "customer_id bigint, recency int, frequency bigint, monetary double, avg_order_value double, churn int, cluster int"


def customer_rfm(
    spark: SparkSession, data_dir: str, *, churn_after_days: int = CHURN_AFTER_DAYS
) -> DataFrame:
    """Compute each customer's recency, frequency, monetary value (RFM), average order value and churn flag."""
    return customers.compute_rfm(read_sales(spark, data_dir), churn_after_days)


def customer_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer KPIs: customer counts, churn rate and mean RFM values."""
    return customers.headline(customer_rfm(spark, data_dir))


def customer_search(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run :func:`find_customers` for the dashboard's saved search."""
    return find_customers(spark, data_dir, output_dir, text=SAVED_SEARCH)


def find_customers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    text: str = "",
    shown: int = 500
) -> DataFrame:
    """Export all customers whose ID contains ``text`` as CSV and return the first ``shown`` matches."""
    matches = customers.filter_by_id_substring(
        customer_rfm(spark, data_dir), text
    ).drop("avg_order_value")
    OutputFolder.at(spark, output_dir).write_csv("customer_matches", matches)
    matches_with_total = matches.withColumn(
        "total_matches", matches.agg(F.count("*")).scalar()
    )
    return matches_with_total.orderBy("customer_id").limit(shown)


def customer_segmentation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    segments: int = segmentation.NUM_SEGMENTS
) -> DataFrame:
    """Cluster customers into segments by their RFM features.

    Saves the scaler and cluster centres as ``segment_model``, for scoring new customers later, and
    writes ``customer_segments`` as CSV.
    """
    outputs = OutputFolder.at(spark, output_dir)
    rfm = customer_rfm(spark, data_dir)
    if rfm.isEmpty():
        empty_segments = rfm.withColumn("cluster", F.lit(0))
        outputs.write_csv(SEGMENTS_TABLE, empty_segments)
        return empty_segments
    model = segmentation.fit_segments(rfm, segments)
    segmented = segmentation.assign_segments(model, rfm)
    run_concurrently(
        spark,
        lambda: outputs.write_model(SEGMENT_MODEL, model),
        lambda: outputs.write_csv(SEGMENTS_TABLE, segmented),
    )
    return segmented


def segment_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarise each customer segment's size, churn and mean RFM values."""
    return customers.describe_segments(
        _assign_current_segments(data_dir, OutputFolder.at(spark, output_dir))
    )


def churn_model_training(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    features: Sequence[str] = churn.FEATURES
) -> DataFrame:
    """Train the churn classifier on the stored segments, save it, and evaluate it on the test set.

    The segments are first refreshed from the ledger, or created if ``output_dir`` has none. Evaluation uses the
    reloaded model, so the report describes what later jobs will score with. The segment depends on recency, which
    defines churn; exclude ``cluster`` from ``features`` to avoid this target leakage.
    """
    outputs = OutputFolder.at(spark, output_dir)
    if outputs.is_complete(SEGMENT_MODEL):
        outputs.write_csv(SEGMENTS_TABLE, _assign_current_segments(data_dir, outputs))
    segments = _read_stored_segments(data_dir, outputs)
    if not segments.isEmpty():
        _train_churn_model(outputs, segments, features)
    return churn.classification_report(
        _with_churn_scores(outputs, segments), churn.is_test_customer()
    )


def churn_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score every customer in the current ledger with the saved models, training them only if missing or stale."""
    outputs = OutputFolder.at(spark, output_dir)
    scored = _with_churn_scores(outputs, _assign_current_segments(data_dir, outputs))
    return scored.select("customer_id", "churn", "churn_probability", "predicted_churn")


def score_churn_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign a segment and a churn score to manually entered customer profiles, using the saved models.

    Models missing from ``output_dir`` are first trained on the ledger; requests are never used as training data.
    """
    outputs = OutputFolder.at(spark, output_dir)
    churn_model = _load_or_train_churn_model(
        outputs, _read_stored_segments(data_dir, outputs)
    )
    requests = read_table(spark, data_dir, "churn_requests")
    scored = churn.score_profiles(
        outputs.read_model(SEGMENT_MODEL), churn_model, requests
    )
    return scored.select(
        "request_id", "status", "cluster", "churn_probability", "predicted_churn"
    )


def _assign_current_segments(data_dir: str, outputs: OutputFolder) -> DataFrame:
    """Assign the current ledger's customers to segments with the saved model, fitting it if missing."""
    if not outputs.is_complete(SEGMENT_MODEL):
        return customer_segmentation(outputs.spark, data_dir, outputs.path)
    return segmentation.assign_segments(
        outputs.read_model(SEGMENT_MODEL), customer_rfm(outputs.spark, data_dir)
    )


def _read_stored_segments(data_dir: str, outputs: OutputFolder) -> DataFrame:
    if not (outputs.is_complete(SEGMENTS_TABLE) and outputs.is_complete(SEGMENT_MODEL)):
        customer_segmentation(outputs.spark, data_dir, outputs.path)
    return outputs.read_csv(SEGMENTS_TABLE, SEGMENTS_SCHEMA)


def _train_churn_model(
    outputs: OutputFolder, segments: DataFrame, features: Sequence[str] = churn.FEATURES
) -> None:
    train_count = segments.filter(~churn.is_test_customer()).count()
    if not train_count:
        raise DataQualityError("The ledger has no customers to learn churn from")
    repartitioned = checkpoint(
        repartition_deterministically(segments, "customer_id", train_count)
    )
    outputs.write_model(CHURN_MODEL, churn.fit_churn(repartitioned, features))


def _load_or_train_churn_model(
    outputs: OutputFolder, segments: DataFrame
) -> PipelineModel:
    """Load the classifier, training it first unless it is newer than the segment model whose cluster IDs it uses."""
    if outputs.completed_at(CHURN_MODEL) <= outputs.completed_at(SEGMENT_MODEL):
        _train_churn_model(outputs, segments)
    return outputs.read_model(CHURN_MODEL)


def _with_churn_scores(outputs: OutputFolder, segments: DataFrame) -> DataFrame:
    if segments.isEmpty():
        return segments.withColumns(
            {"churn_probability": F.lit(0.0), "predicted_churn": F.lit(0)}
        )
    return churn.score_churn(_load_or_train_churn_model(outputs, segments), segments)
