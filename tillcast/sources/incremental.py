"""Incremental Parquet tables with idempotent batch writes.

Each batch is written to its own ``batch_no=N`` folder, partitioned by month, and depends only on its input and earlier
batches. It ends by writing an index of the active segments (sets of data files) for each month. Replaying a batch
after a failure therefore produces the same table, and readers ignore uncommitted batches.

A batch reads only the previous index and the segments of the affected months, so its cost does not grow with the
rest of the table. Small segments are compacted as they accumulate. Superseded ones stay on disk but are no longer read.
"""

import json
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import reduce
from itertools import pairwise
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.dates import to_date
from tillcast.session import cached, checkpoint
from tillcast.sources import files
from tillcast.sources.outputs import OutputFolder
from tillcast.sources.tables import as_struct, create_empty_df

INDEX = "_index.json"

# Metadata columns stored with every row. Spark pushes date filters down to Parquet, but not timestamp_ntz filters.
DAY_COLUMN = "row_day"
MONTH_COLUMN = "row_month"
VERSION_COLUMN = "row_batch"
UNDATED_MONTH = 0

# Compact this many same-level segments into one at the next level, limiting segments per month and write amplification.
MERGE_PIECES = 8

# A batch's dates are merged into at most this many ranges when scanning existing rows.
MAX_DAY_RANGES = 32

# Maps each month partition to its segments, oldest first, as (relative path, compaction level) pairs.
Index = dict[str, list[tuple[str, int]]]
Days = Sequence[date | None]


def collect_distinct_dates(rows: DataFrame, time_column: str) -> list[date | None]:
    """Collect the distinct dates in ``rows``, with None for nulls. Returns one value per date regardless of row count."""
    return [row[0] for row in rows.select(to_date(time_column)).distinct().collect()]


def build_date_filter(days: Days, date_column: str) -> Column:
    """Build a predicate from a bounded number of literal ranges that matches null dates and a superset of ``days``."""
    days = sorted(day for day in days if day)
    gaps = [
        (earlier, later)
        for earlier, later in pairwise(days)
        if later - earlier > timedelta(days=1)
    ]
    largest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_DAY_RANGES - 1]
    )
    starts = days[:1] + [later for _, later in largest_gaps]
    ends = [earlier for earlier, _ in largest_gaps] + days[-1:]
    range_predicates = (
        f"{date_column} BETWEEN DATE '{start}' AND DATE '{end}'"
        for start, end in zip(starts, ends)
    )
    return F.expr(" OR ".join([f"{date_column} IS NULL", *range_predicates]))


def _month_partition_dir(day: date | None) -> str:
    return f"{MONTH_COLUMN}={100 * day.year + day.month if day else UNDATED_MONTH}"


@dataclass(frozen=True)
class BatchedTable:
    """An output table written in batches numbered from 0. Without a ``time_column``, all rows are undated."""

    folder: OutputFolder
    name: str
    schema: str
    time_column: str | None

    def next_batch(self) -> int:
        """Return the next batch number, which equals the number of committed batches."""
        return len(
            files.list_committed_folders(
                self.folder.spark, self.folder.location(self.name)
            )
        )

    def read(
        self, before_batch: int | None = None, days: Days | None = None
    ) -> DataFrame:
        """Read the latest snapshot, or the one preceding ``before_batch``. Pruning by ``days`` may retain other dates."""
        index = self._index(self.next_batch() if before_batch is None else before_batch)
        months = (
            index.keys()
            if days is None
            else index.keys() & set(map(_month_partition_dir, days))
        )
        rows = self._read_pieces(
            f"{segment}/{month}" for month in months for segment, _ in index[month]
        )
        if days is not None:
            rows = rows.filter(build_date_filter(days, DAY_COLUMN))
        if any(len(index[month]) > 1 for month in months):
            rows = self._current(rows)
        return rows.select(*self._columns)

    def write(self, batch_no: int, rows: DataFrame) -> DataFrame:
        """Write or replay the latest batch and return the written rows."""
        if self.folder.is_complete(f"{self.name}/batch_no={batch_no + 1}"):
            raise RuntimeError(
                f"{self.folder.location(self.name)} already has batches after {batch_no}"
            )
        spark = self.folder.spark
        batch_dir = f"batch_no={batch_no}"
        index = self._index(batch_no)
        day = (
            to_date(self.time_column) if self.time_column else F.lit(None).cast("date")
        )
        versioned_df = rows.select(
            *self._columns, day.alias(DAY_COLUMN), F.lit(batch_no).alias(VERSION_COLUMN)
        )
        written_df = self._write_piece(f"{batch_dir}/new", versioned_df)
        for month in files.list_subfolders(spark, self._location(f"{batch_dir}/new")):
            index.setdefault(month, []).append((f"{batch_dir}/new", 0))
        self._merge_pieces(index, f"{batch_dir}/merged")
        files.write_text(
            spark, self._location(f"{batch_dir}/{INDEX}"), json.dumps(index)
        )
        files.create_marker(
            spark, self._location(f"{batch_dir}/{files.SUCCESS_MARKER}")
        )
        return written_df.select(*self._columns)

    @property
    def _columns(self) -> list[str]:
        return as_struct(self.schema).names

    def _current(self, rows: DataFrame) -> DataFrame:
        """Resolve row versions across segments. The base implementation keeps all rows."""
        return rows

    def _location(self, part: str) -> str:
        return self.folder.location(f"{self.name}/{part}")

    def _index(self, before_batch: int) -> Index:
        location = self._location(f"batch_no={before_batch - 1}/{INDEX}")
        return (
            json.loads(files.read_text(self.folder.spark, location))
            if before_batch
            else {}
        )

    def _merge_pieces(self, index: Index, target_segment: str) -> None:
        source_paths = []
        for month, segments in index.items():
            while (
                len(segments) >= MERGE_PIECES
                and (level := segments[-1][1]) == segments[-MERGE_PIECES][1]
            ):
                source_paths += [
                    f"{segment}/{month}"
                    for segment, _ in segments[-MERGE_PIECES:]
                    if segment != target_segment
                ]
                segments[-MERGE_PIECES:] = [(target_segment, level + 1)]
        if source_paths:
            self._write_piece(
                target_segment, self._current(self._read_pieces(source_paths))
            )

    def _write_piece(self, segment: str, rows: DataFrame) -> DataFrame:
        month = F.coalesce(
            100 * F.year(DAY_COLUMN) + F.month(DAY_COLUMN), F.lit(UNDATED_MONTH)
        )
        sorted_df = rows.withColumn(MONTH_COLUMN, month).sortWithinPartitions(
            MONTH_COLUMN, DAY_COLUMN
        )
        return self.folder.write_table(
            f"{self.name}/{segment}", sorted_df, [MONTH_COLUMN]
        )

    def _read_pieces(self, pieces: Iterable[str]) -> DataFrame:
        spark = self.folder.spark
        schema = f"{self.schema}, {DAY_COLUMN} date, {VERSION_COLUMN} int"
        locations = [self._location(segment) for segment in pieces]
        return (
            spark.read.schema(schema).parquet(*locations)
            if locations
            else create_empty_df(spark, schema)
        )


@dataclass(frozen=True)
class DeduplicatedTable(BatchedTable):
    """A table that deduplicates rows across batches, regardless of how late duplicates arrive.

    Incoming rows are checked against the table itself, so there is no unbounded streaming state and
    no watermark to drop late rows. Duplicates share the same date, so the lookup is pruned by date.
    """

    identity: Sequence[str]

    def append(self, batch_no: int, rows: DataFrame) -> DataFrame:
        """Append and return the rows not present in earlier batches. ``rows`` must already be distinct."""
        if batch_no == 0:
            return self.write(batch_no, rows)
        with cached(rows):
            incoming_df = rows.alias("arriving")
            existing_df = self.read(
                batch_no, collect_distinct_dates(rows, self.time_column)
            ).alias("stored")
            join_condition = reduce(
                and_,
                (
                    F.col(f"arriving.{c}").eqNullSafe(F.col(f"stored.{c}"))
                    for c in self.identity
                ),
            )
            # Semi-join first so Spark can broadcast a small batch and avoid shuffling the existing rows.
            duplicates_df = existing_df.join(incoming_df, join_condition, "left_semi")
            return self.write(
                batch_no, incoming_df.join(duplicates_df, join_condition, "left_anti")
            )


@dataclass(frozen=True)
class KeyedTable(BatchedTable):
    """A table with one row per key. Each batch upserts changed rows, and reads return the latest version.

    The ``time_column``, if any, must be one of the ``keys``.
    """

    keys: Sequence[str]

    def add(self, batch_no: int, increments_df: DataFrame) -> None:
        """Add ``increments_df``, which must have one row per key, to the stored values."""
        if batch_no > 0:
            days = (
                collect_distinct_dates(increments_df, self.time_column)
                if self.time_column
                else None
            )
            existing_df = self.read(batch_no, days).join(
                increments_df, list(self.keys), "left_semi"
            )
            sum_exprs = (
                F.sum(name).alias(name)
                for name in self._columns
                if name not in self.keys
            )
            increments_df = (
                existing_df.unionByName(increments_df)
                .groupBy(*self.keys)
                .agg(*sum_exprs)
            )
        self.write(batch_no, increments_df)

    def _current(self, rows: DataFrame) -> DataFrame:
        latest_exprs = (
            F.max_by(name, VERSION_COLUMN).alias(name)
            for name in rows.columns
            if name not in self.keys
        )
        return rows.groupBy(*self.keys).agg(*latest_exprs)


def content_digest(rows: DataFrame) -> Column:
    """Build an order-independent checksum aggregate that detects inserts, deletes and updates in a group of ``rows``."""
    return F.concat_ws(
        ":", F.count("*"), F.sum(F.xxhash64(*rows.columns).cast("decimal(38, 0)"))
    ).alias("digest")


class AppliedParts(KeyedTable):
    """Tracks the input partitions a job has processed, with their content digests at processing time.

    A job writes this table last, so an attempt that fails earlier is retried with the same batch number.
    """

    @classmethod
    def at(cls, folder: OutputFolder, name: str) -> "AppliedParts":
        return cls(folder, name, "part string, digest string", None, ["part"])

    def pending(self, partitions_df: DataFrame) -> DataFrame:
        """Return the input partitions that are new or whose digest has changed since they were processed."""
        return checkpoint(
            partitions_df.join(self.read(), ["part", "digest"], "left_anti")
        )
