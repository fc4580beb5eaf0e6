"""Output folder management for a job's tables, extracts and records."""

import hashlib
import logging
import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.ml import PipelineModel
from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.text import (
    FOLDER_DIGEST_LENGTH,
    FOLDER_LABEL_LENGTH,
    UNSAFE_CHARACTER,
)
from tillcast.session import get_shared_dir
from tillcast.sources import files
from tillcast.sources.tables import Schema, create_empty_df, create_literal_df

log = logging.getLogger(__name__)

# Marker file that identifies a tillcast output folder.
OWNER_MARKER = "_TILLCAST"

# Use RFC 4180 quoting without trimming whitespace, so any string round-trips unchanged.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# With the default nullValue, the reader would also convert quoted empty strings to null.
CSV_READ_OPTIONS = {
    **CSV_OPTIONS,
    "multiLine": "true",
    "nullValue": "\0null\0",
    "mode": "FAILFAST",
}


def new_run_id() -> str:
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def run_folder_name(run_id: str) -> str:
    """Return a sanitized folder name for a run. Modified IDs get a hash suffix to avoid collisions."""
    label = re.sub(UNSAFE_CHARACTER, "_", run_id)[:FOLDER_LABEL_LENGTH]
    if label != run_id:
        label += (
            "-" + hashlib.sha256(run_id.encode()).hexdigest()[:FOLDER_DIGEST_LENGTH]
        )
    return f"run_{label}"


@dataclass(frozen=True)
class OutputFolder:
    """Named outputs under a base path. Writing an output overwrites it without affecting the others."""

    spark: SparkSession
    path: str

    @classmethod
    def at(cls, spark: SparkSession, path: str | None) -> "OutputFolder":
        """Open the output folder at ``path``, or create one in the cluster's shared directory if ``path`` is None.

        Reruns overwrite outputs, so a non-empty folder without the owner marker is rejected.
        """
        if path is None:
            path = f"{get_shared_dir(spark).rstrip('/')}/tillcast/{new_run_id()}"
            log.info("No output folder was given; writing to %s", path)
        folder = cls(spark, str(path).rstrip("/"))
        if not files.exists(spark, folder.location(OWNER_MARKER)):
            if files.exists(spark, folder.path) and not files.is_empty_folder(
                spark, folder.path
            ):
                raise FileExistsError(
                    f"{path} holds other files; name a new or empty output folder"
                )
            files.create_marker(spark, folder.location(OWNER_MARKER))
        return folder

    def location(self, name: str) -> str:
        return f"{self.path}/{name}"

    def for_run(self, run_id: str) -> "OutputFolder":
        """Return the dedicated subfolder for ``run_id``."""
        return OutputFolder(self.spark, self.location(run_folder_name(run_id)))

    def is_complete(self, name: str) -> bool:
        return files.is_complete(self.spark, self.location(name))

    def completed_at(self, name: str) -> int:
        return files.completed_at(self.spark, self.location(name))

    def write_table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write ``df`` as Parquet and return the stored table to avoid recomputation."""
        self._replacing(df, partition_by).parquet(
            self.location(name), compression="zstd"
        )
        return self.read_table(name, df.schema)

    def replace_partitions(
        self, name: str, df: DataFrame, partition_column: str
    ) -> DataFrame:
        """Overwrite only the partitions present in ``df`` and return the full stored table."""
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(partition_column).parquet(self.location(name))
        return self.read_table(name, df.schema).select(*df.columns)

    def write_csv(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Write ``df`` as CSV with headers. Sort order is preserved across the numbered part files."""
        self._replacing(df, partition_by).options(**CSV_OPTIONS).csv(
            self.location(name)
        )

    def write_json(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Write each row as a JSON record, including null fields."""
        self._replacing(df, partition_by).option("ignoreNullFields", "false").json(
            self.location(name)
        )

    def write_model(self, name: str, model: MLWritable) -> None:
        """Save an MLlib model. Saving takes multiple writes, so a success marker is added at the end."""
        model.write().overwrite().save(self.location(name))
        files.create_marker(self.spark, self.location(f"{name}/{files.SUCCESS_MARKER}"))

    def read_model(self, name: str) -> PipelineModel:
        return PipelineModel.load(self.location(name))

    def read_table(self, name: str, schema: Schema) -> DataFrame:
        return self._read("parquet", name, schema)

    def read_csv(self, name: str, schema: Schema) -> DataFrame:
        return self._read("csv", name, schema, **CSV_READ_OPTIONS)

    def read_json(self, name: str, schema: Schema) -> DataFrame:
        """Read JSON records, dropping any that are corrupt or do not match the schema."""
        return self._read(
            "json", name, schema, mode="DROPMALFORMED", ignoreCorruptFiles="true"
        )

    def read_from_runs(self, file_format: str, name: str, schema: str) -> DataFrame:
        """Read a CSV or JSON output from every run that has committed it, adding a ``run_folder`` column."""
        locations = files.list_committed_folders(self.spark, self.path, f"run_*/{name}")
        if not locations:
            return create_empty_df(self.spark, f"{schema}, run_folder string")
        options = CSV_READ_OPTIONS if file_format == "csv" else {"mode": "FAILFAST"}
        df = (
            self.spark.read.format(file_format)
            .schema(schema)
            .options(**options)
            .load(locations)
        )
        return df.withColumn(
            "run_folder", F.element_at(F.split("_metadata.file_path", "/"), -3)
        )

    def step(self, name: str, build_df: Callable[[], DataFrame]) -> DataFrame:
        """Return the stored result of a resumable step, calling ``build_df`` only if the step has not completed."""
        if self.is_complete(name):
            log.info("Step %s is already finished in %s", name, self.path)
            return self.spark.read.parquet(self.location(name))
        return self.write_table(name, build_df())

    def pin_settings(self, name: str, settings: Mapping[str, object]) -> None:
        """Persist a resumable job's settings, and raise ValueError if it is resumed with different ones."""
        requested_settings = {
            setting: str(value) for setting, value in settings.items()
        }
        schema = ", ".join(f"{setting} string" for setting in requested_settings)
        if not self.is_complete(name):
            self.write_json(
                name, create_literal_df(self.spark, [requested_settings], schema)
            )
            return
        stored_settings = self.read_json(name, schema).first().asDict()
        if stored_settings != requested_settings:
            raise ValueError(
                f"{self.path} was started with {stored_settings} and cannot be resumed with {requested_settings}"
            )

    def _replacing(self, df: DataFrame, partition_by: Sequence[str]):
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        return writer.partitionBy(*partition_by) if partition_by else writer

    def _read(
        self, file_format: str, name: str, schema: Schema, **options: str
    ) -> DataFrame:
        """Read an output with an explicit schema, returning an empty DataFrame if it does not exist."""
        if not files.exists(self.spark, self.location(name)):
            return create_empty_df(self.spark, schema)
        return (
            self.spark.read.format(file_format)
            .schema(schema)
            .options(**options)
            .load(self.location(name))
        )
