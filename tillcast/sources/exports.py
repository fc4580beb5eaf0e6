"""Strict parsing of CSV exports submitted by branch shops.

Spark's CSV reader tolerates malformed quoting and parses numbers leniently. Neither is acceptable for a
ledger, so lines are validated against the RFC 4180 grammar and values against an exact format.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField

from tillcast.functions.numeric import finite_or_null
from tillcast.operators.ranking import with_group_row_number
from tillcast.sources import schemas
from tillcast.sources.tables import as_struct

# Matches a quoted or unquoted field. Possessive quantifiers keep matching linear on lines of any length.
CSV_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'

# Accepted format for each non-string column.
VALUE_PATTERNS = {
    "quantity": r"-?[0-9]+",
    "invoice_date": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}",
    "price": r"-?[0-9]+(?:\.[0-9]+)?",
    "customer_id": r"[0-9]+(?:\.0)?",
}

HEADER_LINE = 1


def read_export_files(spark: SparkSession, location: str) -> DataFrame:
    """Read CSV files from a folder or glob pattern into the ``invoice_exports`` schema.

    Large files are read in blocks, and lines are numbered without moving a whole file into a single task.
    """
    lines_df = spark.read.text(location).select(
        F.monotonically_increasing_id().alias("line_id"),
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("value").alias("line_text"),
    )
    numbered_df = with_group_row_number(
        lines_df, "file_name", ["block_start", "line_id"]
    ).withColumnRenamed("place", "line_no")
    return numbered_df.select(*as_struct(schemas.INVOICE_EXPORTS).names)


def _split_quoted_fields(text: Column) -> Column:
    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    return F.transform(
        F.regexp_extract_all(
            F.concat(text, F.lit(",")), F.lit(f"({CSV_FIELD_PATTERN}),"), 1
        ),
        unquote,
    )


def _parse_field(field: StructField, text: Column) -> Column:
    """Parse ``text`` as the field's type, returning null if it is empty, malformed or out of range."""
    if field.name not in VALUE_PATTERNS:
        return F.when(text != "", text)
    cast_input = (
        F.substring_index(text, ".", 1) if field.dataType == LongType() else text
    )
    value = F.when(
        text.rlike(rf"\A{VALUE_PATTERNS[field.name]}\z"),
        cast_input.try_cast(field.dataType),
    )
    return finite_or_null(value) if field.dataType == DoubleType() else value


def split_export_lines(exports_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split export lines into parsed records, with the eight ledger columns added, and malformed lines.

    A valid record has exactly eight fields and valid quoting. Empty, malformed or out-of-range values
    become null without invalidating the record. Headers are excluded from both results.
    """
    schema_fields = as_struct(schemas.INVOICE_LINES).fields
    lines_df = exports_df.filter(F.col("line_no") != HEADER_LINE)
    text = F.col("line_text")
    is_well_formed = text.rlike(
        rf"\A{CSV_FIELD_PATTERN}(?:,{CSV_FIELD_PATTERN}){{{len(schema_fields) - 1}}}\z"
    )
    raw_values = F.when(text.contains('"'), _split_quoted_fields(text)).otherwise(
        F.split(text, ",")
    )
    parsed_columns = (
        _parse_field(field, F.get("fields", index)).alias(field.name)
        for index, field in enumerate(schema_fields)
    )
    parsed_df = (
        lines_df.filter(is_well_formed)
        .withColumn("fields", raw_values)
        .select(*exports_df.columns, *parsed_columns)
    )
    return parsed_df, lines_df.filter(~is_well_formed)
