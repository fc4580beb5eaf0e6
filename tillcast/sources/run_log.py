"""The run log: an append-only table of parameters, tags and metrics, partitioned by experiment."""

from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.text import safe_partition_value
from tillcast.operators.runs import log_entries
from tillcast.sources.outputs import OutputFolder

RUN_LOG_TABLE = "run_log"
RUN_LOG_SCHEMA = "run_id string, experiment string, kind string, entry_name string, text_value string, number_value double"
PARTITION_COLUMN = "experiment_folder"

# Appends to the same table share a staging directory, so concurrent appends must be serialized.
_APPEND_LOCK = Lock()


def read_run_log(folder: OutputFolder, experiment: str | None = None) -> DataFrame:
    """Read log entries, optionally filtered by experiment. A missing log or experiment returns no rows."""
    log_df = folder.read_table(
        RUN_LOG_TABLE, f"{RUN_LOG_SCHEMA}, {PARTITION_COLUMN} string"
    )
    if experiment is not None:
        log_df = log_df.filter(
            F.col(PARTITION_COLUMN) == safe_partition_value(F.lit(experiment))
        )
    return log_df.drop(PARTITION_COLUMN)


def append_runs(folder: OutputFolder, runs_df: DataFrame) -> None:
    """Append the runs that have not been logged yet.

    Runs are exploded into entries only after the last shuffle, so each run is written to a single file. An
    interrupted write leaves each run either complete or missing, and the next call appends the missing runs.
    """
    with _APPEND_LOCK:
        new_runs_df = runs_df.join(
            read_run_log(folder).select("run_id").distinct(), "run_id", "left_anti"
        )
        entries_df = log_entries(
            new_runs_df, safe_partition_value("experiment").alias(PARTITION_COLUMN)
        )
        entries_df.write.mode("append").partitionBy(PARTITION_COLUMN).parquet(
            folder.location(RUN_LOG_TABLE)
        )
