"""Profile the raw ledger before cleaning, so that the results reflect the data as ingested."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.dates import DAY_NAMES, to_date, format_year_month, month_start
from tillcast.functions.numeric import null_to_zero, percent, total
from tillcast.functions.text import trim_space
from tillcast.operators.cleaning import (
    CANCELLATION_PREFIX,
    reorder_for_shuffle,
    deduplicate_lines,
)
from tillcast.operators.daily_demand import fill_missing_days, trailing_mean
from tillcast.operators.distributions import describe_distribution, value_counts
from tillcast.operators.grouping import (
    aggregate_by_each,
    gather,
    count_rows_and_find_hot_keys,
)
from tillcast.operators.kpis import ALL
from tillcast.operators.ranking import top_k
from tillcast.session import checkpoint

QUANTITY_PERCENTS = (25, 50, 75, 90, 95, 99)
ACTIVITY_PERCENTS = (10, 25, 50, 75, 90, 95)

# Steady products sell on at least STEADY_DAYS days, sparse products on fewer than SPARSE_DAYS.
STEADY_DAYS, SPARSE_DAYS = 200, 30

# Maximum order-line quantity shown in the histogram, and the number of bins.
ORDINARY_QUANTITY, BINS = 50, 50

BEST_SELLERS = 10

# Number of salt buckets used to spread a hot item's invoice count across tasks.
INVOICE_SHARES = 64

# Outliers lie more than this many interquartile ranges below Q1 or above Q3.
FENCE_WIDTH = 1.5


def _is_cancellation() -> Column:
    return F.coalesce(
        trim_space("invoice").startswith(CANCELLATION_PREFIX), F.lit(False)
    )


def _is_valid() -> Column:
    return (F.col("quantity") > 0) & (F.col("price") > 0) & ~_is_cancellation()


def filter_valid_lines(lines: DataFrame) -> DataFrame:
    """Filter to valid sales lines and trim their IDs. Duplicates and service codes are retained."""
    return lines.filter(_is_valid()).withColumns(
        {name: trim_space(name) for name in ("invoice", "stock_code")}
    )


def column_profile(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return one row per column with null and distinct counts, the most frequent string, and statistics for ``measures``."""
    columns = df.columns
    string_columns = [name for name, data_type in df.dtypes if data_type == "string"]
    column_name = F.coalesce(*(F.when(F.grouping(name) == 0, name) for name in columns))
    # A grouping set leaves all other columns null, so each row has at most one non-null value.
    frequencies = (
        df.groupingSets([[name] for name in columns], *columns)
        .agg(column_name.alias("column_name"), F.count("*").alias("rows"))
        .select(
            "column_name",
            "rows",
            F.coalesce(
                *(F.when(F.col(name).isNotNull(), True) for name in columns),
                F.lit(False),
            ).alias("present"),
            F.coalesce(*string_columns, F.lit(None).cast("string")).alias("text"),
            F.coalesce(*measures, F.lit(None)).cast("double").alias("number"),
        )
    )
    # Non-measure columns reduce to one row each. Measures keep their value counts for the statistics below.
    counts = checkpoint(
        frequencies.groupBy("column_name", "number").agg(
            F.sum("rows").alias("rows"),
            total(F.when(~F.col("present"), F.col("rows"))).alias("missing"),
            F.count_if("present").alias("distinct"),
            F.min(
                F.when(
                    F.col("text").isNotNull(),
                    F.struct((-F.col("rows")).alias("rank"), "text"),
                )
            ).alias("top"),
        )
    )
    value, row_count = F.col("number"), F.col("rows")
    non_null_count = F.sum(F.when(value.isNotNull(), row_count))
    means = counts.groupBy("column_name").agg(
        (F.sum(value * row_count) / non_null_count).alias("mean")
    )
    sum_of_squares = F.sum(row_count * F.pow(value - F.col("mean"), 2))
    placeholder_rows = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(columns)).alias("column_name")
    )
    padded_counts = counts.join(F.broadcast(means), "column_name").unionByName(
        placeholder_rows, allowMissingColumns=True
    )
    return padded_counts.groupBy("column_name").agg(
        total("missing").alias("missing_count"),
        percent(total("missing"), F.sum("rows")).alias("missing_pct"),
        total("distinct").alias("distinct_values"),
        F.min("top")["text"].alias("top_value"),
        (-F.min("top")["rank"]).alias("top_count"),
        F.max("mean").alias("mean_value"),
        F.sqrt(F.try_divide(sum_of_squares, non_null_count - 1)).alias("std_value"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
    )


def _flag_counts() -> list[Column]:
    is_negative = F.col("quantity") < 0
    flags = {
        "cancellation_rows": _is_cancellation(),
        "negative_quantity_rows": is_negative,
        "negative_without_cancellation": is_negative & ~_is_cancellation(),
        "zero_price_rows": F.col("price") == 0,
        "negative_price_rows": F.col("price") < 0,
    }
    return [
        total("copies").alias("total_rows"),
        total(F.col("copies") - 1).alias("duplicate_rows"),
        *(
            total(F.when(flag, F.col("copies"))).alias(name)
            for name, flag in flags.items()
        ),
    ]


def quality_flags(lines: DataFrame) -> DataFrame:
    """Return one row counting duplicates, cancellations, negative quantities and non-positive prices."""
    return deduplicate_lines(lines, lines.count(), F.count("*").alias("copies")).agg(
        *_flag_counts()
    )


def flags_and_best_sellers(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Compute :func:`quality_flags` and :func:`best_sellers` from one scan by counting the flags per item.

    The lines are shuffled once. Each item's lines are colocated, so they compress well and aggregate to one row.
    Only lines whose description is null or a hot key, as found by a preliminary count, are salted.
    An item's lines on one invoice share a salt bucket, so distinct invoice counts can be summed across buckets.
    """
    row_count, hot_keys = count_rows_and_find_hot_keys(lines, F.col("description"))
    needs_salt = F.col("description").isNull() | F.col("description").isin(hot_keys)
    salt = F.hash(
        trim_space("stock_code"), F.pmod(F.hash(trim_space("invoice")), INVOICE_SHARES)
    )
    salted = reorder_for_shuffle(
        lines.withColumn("share", F.when(needs_salt, salt).otherwise(0))
    )
    partitioned = gather(salted, row_count, "description", "share")
    deduplicated = partitioned.groupBy(salted.columns).agg(F.count("*").alias("copies"))
    item_lines = deduplicated.withColumn(
        "item", F.when(_is_valid(), trim_space("stock_code"))
    )
    keys = ["item", "description", "share"]
    # Count only the first line per invoice and item. This sort uses less memory than a distinct count.
    invoice_window = Window.partitionBy(trim_space("invoice"), *keys).orderBy(
        "invoice_date"
    )
    numbered = item_lines.withColumn("line_no", F.row_number().over(invoice_window))
    invoice_count = F.count(F.when(F.col("line_no") == 1, F.col("invoice"))).alias(
        "invoices"
    )
    units = F.sum(F.when(_is_valid(), F.col("quantity") * F.col("copies"))).alias(
        "units"
    )
    partial_totals = numbered.groupBy(keys).agg(units, invoice_count, *_flag_counts())
    sums = (F.sum(name).alias(name) for name in partial_totals.columns[len(keys) :])
    items = checkpoint(
        partial_totals.groupBy(F.col("item").alias("stock_code"), "description").agg(
            *sums
        )
    )
    flags = items.drop("stock_code", "description", "units", "invoices")
    return flags.agg(*(total(name).alias(name) for name in flags.columns)), _top_items(
        items.drop(*flags.columns)
    )


def counts_in_one_pass(
    valid_lines: DataFrame,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Compute :func:`volume_by_day`, :func:`active_day_counts` and :func:`quantity_counts` in one scan."""
    product_days, quantities = aggregate_by_each(
        valid_lines.withColumns(
            {"sale_date": to_date("invoice_date"), "value": F.col("quantity")}
        ),
        [("stock_code", "sale_date"), ("value",)],
        F.sum("quantity").alias("units"),
        F.count("*").alias("line_count"),
    )
    activity = active_day_counts(product_days, days=F.count("sale_date"))
    return (
        volume_by_day(product_days),
        activity,
        quantities.select("value", F.col("line_count").alias("rows")),
    )


def headline(
    flags: DataFrame, volume: DataFrame, product_counts: DataFrame
) -> DataFrame:
    """Summarise the ledger's valid sales in one row, from its quality flags, volume and product counts."""
    calendar_days = null_to_zero(
        F.datediff(F.max("sale_date"), F.min("sale_date")) + 1
    ).cast("bigint")
    summary = volume_by_day(volume).agg(
        total("line_count").alias("valid_rows"),
        total("units").alias("total_units"),
        F.min("sale_date").alias("first_date"),
        F.max("sale_date").alias("last_date"),
        calendar_days.alias("calendar_days"),
        F.count("sale_date").alias("trading_days"),
    )
    return summary.withColumn("raw_rows", flags.select("total_rows").scalar()).select(
        "raw_rows",
        "valid_rows",
        percent("valid_rows", "raw_rows").alias("valid_pct"),
        "total_units",
        product_counts.agg(total("rows")).scalar().alias("products"),
        "first_date",
        "last_date",
        "calendar_days",
        "trading_days",
        (F.col("calendar_days") - F.col("trading_days")).alias("closed_days"),
    )


def quantity_counts(valid_lines: DataFrame) -> DataFrame:
    return value_counts(valid_lines, "quantity")


def _rename_summary_columns(stats: DataFrame, size: str, suffix: str) -> DataFrame:
    renames = {name: f"{name}_{suffix}" for name in ("mean", "std", "min", "max")}
    return stats.withColumnsRenamed({"size": size, **renames})


def quantity_distribution(counts: DataFrame) -> DataFrame:
    """Return one row with exact percentiles, IQR fences and the outlier count, from checkpointed :func:`quantity_counts`."""
    fence_offset = FENCE_WIDTH * (F.col("p75") - F.col("p25"))
    fences = {
        "lower_fence": F.col("p25") - fence_offset,
        "upper_fence": F.col("p75") + fence_offset,
    }
    stats = _rename_summary_columns(
        describe_distribution(counts, QUANTITY_PERCENTS), "line_count", "quantity"
    )
    summary = checkpoint(stats.withColumns(fences))
    lower, upper = (
        summary.select(fence).scalar() for fence in ("lower_fence", "upper_fence")
    )
    outlier_count = counts.filter(~F.col("value").between(lower, upper)).agg(
        total("rows")
    )
    return summary.withColumn("outliers", outlier_count.scalar())


def quantity_histogram(
    counts: DataFrame, max_quantity: int = ORDINARY_QUANTITY, bins: int = BINS
) -> DataFrame:
    """Count lines of up to ``max_quantity`` units in equal-width bins over their range, including empty bins."""
    # Quantities are positive integers, so the collected list has at most ``max_quantity`` entries.
    filtered_counts = counts.filter(F.col("value") <= max_quantity)
    summary = filtered_counts.agg(
        F.min("value").alias("lowest"),
        (F.max("value") - F.min("value")).alias("spread"),
        F.collect_list(F.struct("value", "rows")).alias("counts"),
    ).filter(F.col("lowest").isNotNull())
    min_value = F.col("lowest")
    value_range = F.col("spread")
    bin_no = F.col("bin_no")

    def get_bin_edge(index: Column) -> Column:
        # If there is only one distinct quantity, use a one-unit range centred on it.
        return F.when(value_range == 0, min_value - 0.5 + index / bins).otherwise(
            min_value + index * value_range / bins
        )

    def get_bin_index(value: Column) -> Column:
        raw_index = F.call_function("div", (value - min_value) * bins, value_range)
        return F.when(value_range == 0, bins // 2).otherwise(
            F.least(raw_index, F.lit(bins - 1))
        )

    bin_entries = F.filter(
        "counts", lambda entry: get_bin_index(entry["value"]) == bin_no
    )
    return summary.withColumn(
        "bin_no", F.explode(F.sequence(F.lit(0), F.lit(bins - 1)))
    ).select(
        "bin_no",
        get_bin_edge(bin_no).alias("bin_start"),
        get_bin_edge(bin_no + 1).alias("bin_end"),
        F.aggregate(
            bin_entries, F.lit(0).cast("bigint"), lambda acc, entry: acc + entry["rows"]
        ).alias("line_count"),
    )


def estimated_quantity_percentiles(
    valid_lines: DataFrame, percentiles: Sequence[int], rank_error: float
) -> DataFrame:
    """Estimate order-line quantity percentiles per month and overall, using mergeable sketches in one scan."""
    # Reserve half of the error budget for merging the per-task sketches.
    estimates = F.percentile_approx(
        "quantity",
        [percentile / 100 for percentile in percentiles],
        round(2 / rank_error),
    )
    groups = (
        valid_lines.select(month_start("invoice_date").alias("month"), "quantity")
        .rollup("month")
        .agg(
            (F.grouping("month") == 1).alias("overall"),
            F.count("*").alias("line_count"),
            estimates.alias("quantity"),
        )
        .filter(F.col("overall") | F.col("month").isNotNull())
    )
    return groups.select(
        F.coalesce(format_year_month("month"), F.lit(ALL)).alias("sale_month"),
        "line_count",
        F.inline(
            F.arrays_zip(F.lit(list(percentiles)).alias("percentile_no"), "quantity")
        ),
    ).select("sale_month", "percentile_no", "line_count", "quantity")


def line_volume(valid_lines: DataFrame) -> DataFrame:
    """Project each line to ``sale_date``, ``units`` and ``line_count`` for the volume aggregations below."""
    return valid_lines.select(
        to_date("invoice_date").alias("sale_date"),
        F.col("quantity").alias("units"),
        F.lit(1).alias("line_count"),
    )


def _volume_by(volume: DataFrame, period: Column) -> DataFrame:
    return volume.groupBy(period).agg(
        *(F.sum(name).alias(name) for name in ("units", "line_count"))
    )


def volume_by_day(volume: DataFrame) -> DataFrame:
    """Aggregate volume to one row per day. Undated lines are grouped under a null date."""
    return _volume_by(volume, F.col("sale_date"))


def _filter_dated(volume: DataFrame) -> DataFrame:
    return volume.filter(F.col("sale_date").isNotNull())


def daily_volume(volume: DataFrame, trend_days: int = 7) -> DataFrame:
    """Return zero-filled daily units and line counts with a trailing mean. The windows process only one row per day."""
    return fill_missing_days(
        volume_by_day(_filter_dated(volume)), [], "sale_date", ["units", "line_count"]
    ).withColumns(
        {
            "is_trading_day": F.col("line_count") > 0,
            f"trailing_mean_{trend_days}": trailing_mean(
                "units", trend_days, [], "sale_date"
            ),
        }
    )


def weekday_volume(volume: DataFrame) -> DataFrame:
    """Sum units and line counts for all seven days of the week (Monday = 0)."""
    weekdays = volume.sparkSession.range(1, numPartitions=1).select(
        F.posexplode(F.lit(list(DAY_NAMES))).alias("day_of_week", "day_name")
    )
    weekday_totals = _volume_by(
        _filter_dated(volume), F.weekday("sale_date").alias("day_of_week")
    )
    return weekdays.join(weekday_totals, "day_of_week", "left").fillna(
        {"units": 0, "line_count": 0}
    )


def monthly_volume(volume: DataFrame) -> DataFrame:
    return _volume_by(
        _filter_dated(volume), month_start("sale_date").alias("month_start")
    )


def active_day_counts(valid_lines: DataFrame, days: Column | None = None) -> DataFrame:
    """Count products by number of active days. Products with only undated lines have zero active days.

    ``days`` is the aggregate expression that counts a product's active days. The default distinct count
    needs an extra shuffle, which can be avoided if the input already has one row per product-day.
    """
    day_count = F.count_distinct(to_date("invoice_date")) if days is None else days
    by_product = valid_lines.filter(F.col("stock_code").isNotNull()).groupBy(
        "stock_code"
    )
    return value_counts(by_product.agg(day_count.alias("days")), "days")


def product_activity(counts: DataFrame) -> DataFrame:
    """Summarise the distribution of :func:`active_day_counts` in one row. The date range bounds its cardinality."""
    stats = describe_distribution(
        counts.filter(F.col("value") > 0),
        ACTIVITY_PERCENTS,
        total(F.when(F.col("value") >= STEADY_DAYS, F.col("rows"))).alias(
            "steady_products"
        ),
        total(F.when(F.col("value") < SPARSE_DAYS, F.col("rows"))).alias(
            "sparse_products"
        ),
        few_values=True,
    )
    return _rename_summary_columns(stats, "products", "days")


def best_sellers(valid_lines: DataFrame, count: int = BEST_SELLERS) -> DataFrame:
    """Return the top items by units sold and by invoice count. The ``ranking`` column identifies each list."""
    by_item = valid_lines.groupBy("stock_code", "description")
    return _top_items(
        by_item.agg(
            F.sum("quantity").alias("units"),
            F.count_distinct("invoice").alias("invoices"),
        ),
        count,
    )


def _top_items(items: DataFrame, count: int = BEST_SELLERS) -> DataFrame:
    items = items.filter(
        F.col("stock_code").isNotNull() & F.col("description").isNotNull()
    )
    by_units, by_invoices = (
        top_k(items, count, [F.desc(measure), "stock_code", "description"]).select(
            F.lit(measure).alias("ranking"), "*"
        )
        for measure in ("units", "invoices")
    )
    return by_units.unionByName(by_invoices)
