"""Upserting uploads of restated demand into the daily demand table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.operators.daily_demand import PRODUCT_DAY
from tillcast.operators.grouping import gather
from tillcast.operators.joins import MAX_BROADCAST_ROWS, salted_lookup_join
from tillcast.operators.validation import FAULTS


def with_validation_results(
    uploads: DataFrame, validation_results: DataFrame, *keep: str
) -> DataFrame:
    """Deduplicate uploaded rows, adding each row's count (``copies``) and its upload's ``passed`` and ``faults``."""
    failed_checks = F.array_compact(
        F.array(*(F.when(F.col(name) > 0, name) for name in FAULTS))
    )
    deduplicated = uploads.groupBy(*uploads.columns).agg(F.count("*").alias("copies"))
    lookup = validation_results.select(
        "upload_id", "passed", failed_checks.alias("faults"), *keep
    )
    # Every upload has a validation result, but an inner join would let Spark broadcast the uploaded rows.
    return salted_lookup_join(
        deduplicated, lookup, "upload_id", spread_by=uploads.columns, how="left"
    )


def upsert_uploads(
    history: DataFrame, accepted_uploads: DataFrame, affected_keys: DataFrame
) -> DataFrame:
    """Return one row per affected product-day, from the accepted upload with the highest ID or else from the history.

    Keys no longer in either source get a null ``change_type``. ``affected_keys`` should be checkpointed. It is counted
    explicitly because Spark would estimate its size from the history's files and could broadcast millions of rows.
    """
    sources = history.withColumn("in_history", F.lit(True)).unionByName(
        accepted_uploads, allowMissingColumns=True
    )
    sources = sources.dropna(subset=PRODUCT_DAY)
    row_count = affected_keys.count()
    if row_count <= MAX_BROADCAST_ROWS:
        sources = sources.join(
            F.broadcast(affected_keys), list(PRODUCT_DAY), "left_semi"
        )
    else:
        row_count = max(row_count, history.count())
    versions = sources.unionByName(
        affected_keys.withColumn("is_touched", F.lit(True)), allowMissingColumns=True
    )
    is_uploaded = F.count("upload_id") > 0
    in_history = F.count("in_history") > 0
    change_type = (
        F.when(is_uploaded & in_history, "updated")
        .when(is_uploaded, "inserted")
        .when(in_history, "kept")
    )
    by_product_day = gather(versions, row_count, *PRODUCT_DAY).groupBy(*PRODUCT_DAY)
    latest = by_product_day.agg(
        F.coalesce(F.max_by("demand", "upload_id"), F.max("demand"))
        .cast("double")
        .alias("demand"),
        F.max("upload_id").alias("upload_id"),
        change_type.alias("change_type"),
        F.max("is_touched").alias("is_touched"),
    )
    return latest.filter("is_touched").drop("is_touched")
