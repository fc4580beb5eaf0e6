"""Column expressions and DataFrame transformations shared by corpus operators. None uses Python UDFs."""

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.functions.columns import ColumnOrName
from tillcast.session import checkpoint

# In Java regex, \S matches anything except a space and the control characters from tab to carriage return.
WORD_PATTERN = r"\S+"

NARROW_ROWS_PER_TASK = 100_000
CACHED_PLAN_PARTITIONING_KEY = (
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
)


def words(text: ColumnOrName, pattern: str = WORD_PATTERN) -> Column:
    """Split text into words, returning an empty array for null."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), 0)


def once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if ``func`` reads it in a loop over an array."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def with_struct_fields(df: DataFrame, struct_column: Column) -> DataFrame:
    """Append the fields of ``struct_column`` as columns, dropping any existing columns with the same names."""
    field_names = df.select(struct_column).schema[0].dataType.names
    nested_df = df.select(
        row_as_struct(df.drop(*field_names)).alias("row"),
        F.inline(F.array(struct_column)),
    )
    return nested_df.select("row.*", *field_names)


def row_as_struct(df: DataFrame) -> Column:
    """Pack all columns into a struct to avoid name collisions with an operator's temporary columns."""
    return F.struct(
        *(F.col("`" + name.replace("`", "``") + "`") for name in df.columns)
    )


def set_conf_if_unset(spark: SparkSession, key: str, value: int | bool) -> None:
    """Set a Spark config value unless it is already set on the session."""
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, value)


def checkpoint_compacted(
    df: DataFrame, rows_per_task: int = NARROW_ROWS_PER_TASK
) -> DataFrame:
    """Coalesce ``df`` based on its row count and checkpoint it, avoiding small files.

    A plain checkpoint writes one file per task. The few rows left in the final iterations of a loop would then
    need as many files and read tasks as the full corpus.
    """
    set_conf_if_unset(df.sparkSession, CACHED_PLAN_PARTITIONING_KEY, True)
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # Avoid coalescing to one partition: Spark may skip the next shuffle and run that step in a single task.
        return checkpoint(df.coalesce(df.count() // rows_per_task + 2))
    finally:
        df.unpersist()


def deduplicate_by_key(
    df: DataFrame, key: str, content_column: str, ids: DataFrame | None = None
) -> DataFrame:
    """Keep one row per ``key``, breaking ties by a hash of ``content_column``. All rows with a null key are kept.

    Keys are checked for duplicates first, so a table with unique keys is not shuffled. Pass ``ids`` to run
    that check on a DataFrame that is cheaper to read.
    """
    has_key = F.col(key).isNotNull()
    if (df if ids is None else ids).filter(has_key).groupBy(key).count().filter(
        F.col("count") > 1
    ).count() == 0:
        return df
    row_number = F.row_number().over(
        Window.partitionBy(key).orderBy(F.xxhash64(content_column))
    )
    ranked_df = df.filter(has_key).select(
        row_as_struct(df).alias("row"), row_number.alias("place")
    )
    return (
        ranked_df.filter(F.col("place") == 1).select("row.*").union(df.filter(~has_key))
    )
