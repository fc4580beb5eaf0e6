"""Input table readers. Each table is a single file or a folder of files at ``<data_dir>/<name>.parquet``."""

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DataType, NumericType, StructField, StructType

from tillcast.errors import DataQualityError
from tillcast.functions.columns import ColumnOrName
from tillcast.sources import files, schemas

Schema = StructType | str


def as_struct(schema: Schema) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    return files.exists(spark, table_path(data_dir, name))


def require_columns(df: DataFrame, required: Iterable[str], name: str) -> None:
    missing_columns = [column for column in required if column not in df.columns]
    if missing_columns:
        raise DataQualityError(
            f"{name} lacks required columns: {', '.join(missing_columns)}"
        )


def read_as_stored(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using the schema inferred from its files."""
    if not has_table(spark, data_dir, name):
        raise FileNotFoundError(f"Input table not found: {table_path(data_dir, name)}")
    return spark.read.parquet(table_path(data_dir, name))


def _cast_to_declared_type(field: StructField, stored_type: DataType) -> ColumnOrName:
    """Cast a column to its declared type; values that cannot be cast become null.

    Measures keep their stored numeric type so that validation can still detect fractional and infinite values.
    """
    both_numeric = isinstance(stored_type, NumericType) and isinstance(
        field.dataType, NumericType
    )
    is_measure = both_numeric and not field.name.endswith("_id")
    if (
        is_measure
        or stored_type == field.dataType
        or isinstance(stored_type, ArrayType)
    ):
        return field.name
    return F.col(field.name).try_cast(field.dataType).alias(field.name)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table's declared columns. Fails fast on missing columns, reading only a Parquet footer."""
    raw_df = read_as_stored(spark, data_dir, name)
    declared_schema = as_struct(schemas.TABLES[name])
    require_columns(raw_df, declared_schema.names, name)
    return raw_df.select(
        *(
            _cast_to_declared_type(field, raw_df.schema[field.name].dataType)
            for field in declared_schema
        )
    )


def mistyped_columns(spark: SparkSession, data_dir: str, name: str) -> list[str]:
    """Return the columns that :func:`read_table` casts because their stored and declared types differ."""
    stored_types = dict(read_as_stored(spark, data_dir, name).dtypes)
    return [
        column
        for column, read_type in read_table(spark, data_dir, name).dtypes
        if read_type != stored_types[column]
    ]


def read_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream with its declared schema. Fails if its files are missing a column."""
    if not files.is_empty_folder(spark, table_path(data_dir, name)):
        require_columns(
            read_as_stored(spark, data_dir, name),
            as_struct(schemas.TABLES[name]).names,
            name,
        )
    reader = spark.readStream.schema(schemas.TABLES[name])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if files.is_folder(spark, table_path(data_dir, name)):
        return reader.parquet(table_path(data_dir, name))
    # The streaming file source accepts a single file only through a glob pattern.
    return reader.parquet(table_path(data_dir, "{" + name + "}"))


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: Schema
) -> DataFrame:
    """Create a small DataFrame from in-memory settings or results. Columns missing from a row are null."""
    struct = as_struct(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct)), struct
    )


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    return create_literal_df(spark, [], schema)
