"""Small helpers for building column expressions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return F.col(column) if isinstance(column, str) else column


def explode_named_values(
    name_column: str, value_column: str, values: Mapping[str, Column]
) -> Column:
    """Explode named values into (name, value) rows. Unlike ``unpivot``, this preserves partitioning."""
    entries = [
        F.struct(F.lit(name).alias(name_column), value.alias(value_column))
        for name, value in values.items()
    ]
    return F.inline(F.array(*entries))


def literal_struct(values: Mapping[str, object]) -> Column:
    return F.struct(*(F.lit(value).alias(name) for name, value in values.items()))


def as_struct_subquery(df: DataFrame) -> Column:
    """Convert a single-row DataFrame to a struct-valued scalar subquery, for nesting in another result."""
    return df.select(F.struct("*")).scalar()


def as_array_subquery(df: DataFrame) -> Column:
    """Convert a DataFrame to a scalar subquery that returns a sorted array of structs.

    Intended for small, fixed-size results, such as one row per model.
    """
    return df.agg(F.sort_array(F.collect_list(F.struct("*")))).scalar()
