"""Training job metadata: the model manifest and run log entries."""

import platform
from collections.abc import Mapping
from datetime import date, timedelta

import numpy
import pyspark
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import tillcast
from tillcast.functions.columns import literal_struct
from tillcast.sources import schemas
from tillcast.sources.tables import create_empty_df


def model_manifest(
    spark: SparkSession,
    run_id: str,
    cutoff: date,
    horizon: int,
    validation_days: int,
    **sections: Column,
) -> DataFrame:
    """Build a single-row nested manifest for auditing a model: date ranges, software versions and ``sections``."""
    timeline = {
        "validation_start": cutoff - timedelta(days=validation_days - 1),
        "training_end": cutoff,
        "holdout_start": cutoff + timedelta(days=1),
        "holdout_end": cutoff + timedelta(days=horizon),
    }
    software_versions = {
        "tillcast": tillcast.__version__,
        "python": platform.python_version(),
        "pyspark": pyspark.__version__,
        "numpy": numpy.__version__,
    }
    return spark.range(1, numPartitions=1).select(
        F.lit(run_id).alias("run_id"),
        F.current_timestamp().alias("created_at"),
        F.lit(horizon).alias("forecast_horizon"),
        literal_struct(timeline).alias("timeline"),
        *(section.alias(name) for name, section in sections.items()),
        literal_struct(software_versions).alias("software"),
    )


def build_run_reports(
    results: DataFrame,
    experiment: str,
    cutoff: date,
    horizon: int,
    hyperparameters: Mapping[str, Column],
    val_metrics: Mapping[str, Column],
    holdout_metrics: Mapping[str, Column],
) -> DataFrame:
    """Convert ``results``, which must have ``run_id`` and ``model_name`` columns, to the run log's report schema."""

    def to_struct_array(
        prefix: str, values: Mapping[str, Column], value_type: str
    ) -> Column:
        pairs = (
            F.struct(
                F.lit(name).alias("name"), values[name].cast(value_type).alias("value")
            )
            for name in values
        )
        return F.array(*pairs).cast(
            f"array<struct<{prefix}_name: string, {prefix}_value: {value_type}>>"
        )

    reports = results.select(
        "run_id",
        "model_name",
        F.lit(experiment).alias("experiment"),
        F.localtimestamp().alias("started_at"),
        F.lit(False).alias("is_deleted"),
        F.lit(horizon).alias("forecast_horizon"),
        F.lit(cutoff).alias("training_end_date"),
        to_struct_array("param", hyperparameters, "string").alias("hyperparameters"),
        to_struct_array("metric", val_metrics, "double").alias("val_metrics"),
        to_struct_array("metric", holdout_metrics, "double").alias("holdout_metrics"),
    )
    return create_empty_df(results.sparkSession, schemas.FORECAST_RUNS).unionByName(
        reports, allowMissingColumns=True
    )
