"""Experiment tracking: the run log, run comparisons within experiments, and manifests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.text import safe_partition_value
from tillcast.operators import runs
from tillcast.sources.outputs import OutputFolder
from tillcast.sources.run_log import append_runs, read_run_log
from tillcast.sources.tables import read_table

MANIFESTS_TABLE = "best_run_manifests"
MANIFEST_SCHEMA = (
    "experiment string, run_id string, folder_name string, model_name string, forecast_horizon int, "
    "training_end_date date, parameter_count int, val_mae double, holdout_mae double, "
    "params map<string, string>, metrics map<string, double>, tags map<string, string>"
)

# File systems limit name length. Longer names are truncated and include a hash to avoid collisions.
MAX_FOLDER_NAME_LENGTH = 200


def log_forecast_runs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the parameters, tags and metrics of training runs to the run log, and return the log.

    The log and its experiments are created on first use. Runs that are already logged are skipped.
    """
    outputs = OutputFolder.at(spark, output_dir)
    append_runs(outputs, read_table(spark, data_dir, "forecast_runs"))
    return read_run_log(outputs)


def run_log_overview(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    experiment: str | None = None
) -> DataFrame:
    """Update the run log, and list each run with its name, model and main error metrics.

    Includes tuning and retraining runs logged to the same ``output_dir``.
    """
    outputs = OutputFolder.at(spark, output_dir)
    append_runs(outputs, read_table(spark, data_dir, "forecast_runs"))
    return runs.summarise_log(read_run_log(outputs, experiment))


def experiment_run_comparison(
    spark: SparkSession, data_dir: str, *, experiment: str | None = None
) -> DataFrame:
    """List active runs with their error metrics and rank per experiment, optionally filtered to one experiment."""
    forecast_runs = read_table(spark, data_dir, "forecast_runs")
    return runs.compare_runs(
        forecast_runs
        if experiment is None
        else forecast_runs.filter(F.col("experiment") == experiment)
    )


def best_run_manifests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a JSON manifest to the folder of each experiment's best run, then read back and return the manifests."""
    outputs = OutputFolder.at(spark, output_dir)
    manifests = runs.best_run_manifests(read_table(spark, data_dir, "forecast_runs"))
    truncated_name = F.concat(F.lit("run_"), safe_partition_value("run_id"))
    folder = F.when(
        F.length("folder_name") > MAX_FOLDER_NAME_LENGTH, truncated_name
    ).otherwise(F.col("folder_name"))
    outputs.write_json(
        MANIFESTS_TABLE, manifests.withColumn("folder", folder), partition_by=["folder"]
    )
    return outputs.read_json(MANIFESTS_TABLE, MANIFEST_SCHEMA).drop(
        "folder", "params", "metrics", "tags"
    )
