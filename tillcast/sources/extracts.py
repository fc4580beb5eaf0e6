"""CSV extracts of predictions, partitioned by model, for use in dashboards and spreadsheets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.numeric import finite_or_null
from tillcast.functions.text import safe_partition_value
from tillcast.sources.outputs import OutputFolder

EXTRACTS_TABLE = "predictions"
EXTRACT_SCHEMA = "model_name string, stock_code string, forecast_date date, actual_demand double, predicted_demand double"
PARTITION_COLUMN = "model"


def write_extracts(folder: OutputFolder, predictions_df: DataFrame) -> None:
    """Overwrite the folder's extracts, replacing non-finite values with null and deduplicating rows."""
    extract_df = predictions_df.select(
        "model_name",
        "stock_code",
        "forecast_date",
        *(
            finite_or_null(name).alias(name)
            for name in ("actual_demand", "predicted_demand")
        ),
    )
    folder.write_csv(
        EXTRACTS_TABLE,
        extract_df.distinct().withColumn(
            PARTITION_COLUMN, safe_partition_value("model_name")
        ),
        [PARTITION_COLUMN],
    )


def read_extracts(folder: OutputFolder, models: Sequence[str]) -> DataFrame:
    """Read the extracts for ``models``, pruning all other partitions. Models without an extract add no rows."""
    partition_filter = F.col(PARTITION_COLUMN).isin(
        [safe_partition_value(F.lit(model)) for model in models]
    )
    return (
        folder.read_csv(EXTRACTS_TABLE, f"{EXTRACT_SCHEMA}, {PARTITION_COLUMN} string")
        .filter(partition_filter)
        .drop(PARTITION_COLUMN)
    )
