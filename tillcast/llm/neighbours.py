"""Approximate nearest neighbour search using multiple shifted Hilbert curves.

Vectors and queries are range-partitioned by Hilbert key to rank them along each curve. A query's candidates are
the vectors within a rank window around it on any curve. Candidates are reranked by exact Euclidean distance.

The required window size depends on the data: small for vectors near a low-dimensional manifold, and a large
fraction of the curve for isotropic noise. The window is therefore calibrated by computing brute-force ground truth
for a sample of queries and choosing the smallest size that meets the target recall.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.numeric import is_finite
from tillcast.llm.arrays import from_matrix, to_matrix, to_numpy
from tillcast.llm.frames import deduplicate_by_key
from tillcast.llm.hilbert import ShiftedCurves
from tillcast.session import checkpoint
from tillcast.sources.tables import create_empty_df, create_literal_df

log = logging.getLogger(__name__)

# Each task compares one curve segment (a "stretch") with one block of queries at a time.
STRETCH_VECTORS = 2048
BLOCK_QUERIES = 512

FOUND = "query_id bigint, vec_id bigint, score double"

# Floating-point error bound for distances computed by matrix multiplication, relative to the squared norms.
ROUNDING_MARGIN = 1e-12


@dataclass(frozen=True)
class CurveSearchConfig:
    """Search settings for ``curves`` Hilbert curves of ``axes`` dimensions, fitted on ``fit_rows`` sampled vectors.

    ``window`` is the window half-width. If unset, it is calibrated to ``recall`` on ``recall_queries`` sampled queries.
    """

    curves: int = 8
    axes: int = 10
    fit_rows: int = 4096
    recall: float = 0.96
    recall_queries: int = 256
    window: int | None = None
    seed: int = 0

    def __post_init__(self):
        if (
            min(self.curves, self.axes, self.fit_rows, self.recall_queries) < 1
            or not 0 < self.recall <= 1
        ):
            raise ValueError(f"Not a usable search: {self}")


def _clean_vectors(df: DataFrame) -> DataFrame:
    is_valid = F.forall("embedding", lambda value: is_finite(value)) & F.exists(
        "embedding", lambda value: value != 0
    )
    valid_df = df.select(F.col("vec_id").cast("long"), "embedding").filter(
        F.col("vec_id").isNotNull() & is_valid
    )
    return deduplicate_by_key(valid_df, "vec_id", "embedding", ids=df)


def _sample(df: DataFrame, rows: int) -> pa.Table:
    return df.orderBy(F.xxhash64("vec_id"), "vec_id").limit(rows).toArrow()


def _search_knn(
    queries: pa.Table, vectors: pa.Table, k: int, window: int | None = None
) -> pa.RecordBatch:
    """Find each query's ``k`` nearest ``vectors``, optionally limited to those within ``window`` of its rank."""
    dim = len(vectors["embedding"][0])
    query_matrix, vector_matrix = (
        to_matrix(table["embedding"], dim).astype(np.float64)
        for table in (queries, vectors)
    )
    query_ids = to_numpy(queries["vec_id"])
    vec_ids = to_numpy(vectors["vec_id"])
    candidate_mask = query_ids[:, None] != vec_ids
    if window is not None:
        candidate_mask &= (
            np.abs(to_numpy(queries["rank"])[:, None] - to_numpy(vectors["rank"]))
            <= window
        )

    squared_norms = np.einsum("ij,ij->i", vector_matrix, vector_matrix)
    neighbour_ids, scores = [], []
    for query, approx_scores, is_candidate in zip(
        query_matrix, squared_norms - 2 * query_matrix @ vector_matrix.T, candidate_mask
    ):
        candidates = np.flatnonzero(is_candidate)
        if len(candidates) > k:
            margin = ROUNDING_MARGIN * (squared_norms[candidates] + query @ query)
            candidates = candidates[
                ~(
                    approx_scores[candidates] - margin
                    > np.partition(approx_scores[candidates] + margin, k - 1)[k - 1]
                )
            ]
        distances = np.sqrt(np.square(vector_matrix[candidates] - query).sum(axis=1))
        top_k = np.lexsort([vec_ids[candidates], distances])[:k]
        neighbour_ids.append(vec_ids[candidates[top_k]])
        scores.append(distances[top_k])
    repeated_ids = np.repeat(query_ids, [len(ids) for ids in neighbour_ids])
    return pa.record_batch(
        {
            "query_id": repeated_ids,
            "vec_id": np.hstack(neighbour_ids),
            "score": np.hstack(scores),
        }
    )


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = F.dense_rank().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return (
        candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(F.col("rank") <= k)
        .distinct()
    )


def _compute_curve_ranks(
    vectors: DataFrame, queries: DataFrame, curves: ShiftedCurves, n_vectors: int
) -> DataFrame:
    """Rank vectors and queries on each curve by the number of preceding vectors, and assign queries a ``block``."""

    def compute_curve_keys(embeddings: pa.Array) -> pa.Array:
        return from_matrix(
            curves.keys(to_matrix(embeddings, curves.directions.shape[1]))
        )

    def rank_within_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows_seen = vectors_seen = 0
        for batch in batches:
            is_vector = to_numpy(batch["is_vector"])
            local_rank = vectors_seen + np.cumsum(is_vector) - is_vector
            block = (rows_seen + np.arange(len(batch)) - local_rank) // BLOCK_QUERIES
            rows_seen = rows_seen + len(batch)
            vectors_seen = vectors_seen + is_vector.sum()
            yield batch.append_column("ahead", pa.array(local_rank)).append_column(
                "block", pa.array(block)
            )

    combined = vectors.withColumn("is_vector", F.lit(True)).union(
        queries.withColumn("is_vector", F.lit(False))
    )
    keys = checkpoint(
        combined.withColumn(
            "keys", F.arrow_udf(compute_curve_keys, "array<bigint>")("embedding")
        ).drop("embedding")
    )
    sort_cols = "curve", "key", "is_vector", "vec_id"
    entries = keys.select(
        "vec_id", "is_vector", F.posexplode("keys").alias("curve", "key")
    )
    sorted_entries = entries.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )
    with_partition_id = sorted_entries.select(
        "curve", "vec_id", "is_vector", F.spark_partition_id().alias("part")
    )
    schema = "curve int, vec_id bigint, is_vector boolean, part int, ahead bigint, block bigint"
    local_ranks = checkpoint(
        with_partition_id.mapInArrow(rank_within_partition, schema)
    )

    partition_sizes = sorted(
        local_ranks.groupBy("part").agg(F.count_if("is_vector")).collect()
    )
    offsets = accumulate((size for _, size in partition_sizes), initial=0)
    offset_rows = [
        {"part": partition_id, "start": offset}
        for (partition_id, _), offset in zip(partition_sizes, offsets)
    ]
    with_offsets = local_ranks.join(
        F.broadcast(
            create_literal_df(
                vectors.sparkSession, offset_rows, "part int, start bigint"
            )
        ),
        "part",
    )
    rank = F.col("start") + F.col("ahead") - F.col("curve").cast("long") * n_vectors
    return with_offsets.select(
        "curve",
        "vec_id",
        "is_vector",
        rank.alias("rank"),
        F.struct("part", "block").alias("block"),
    )


def _calibrate_window(
    vectors: DataFrame,
    queries: DataFrame,
    ranks: DataFrame,
    k: int,
    search: CurveSearchConfig,
) -> int:
    """Return the smallest window half-width that achieves ``search.recall`` on a sample of queries."""
    sample = _sample(queries, search.recall_queries)

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (_search_knn(sample, batch, k) for batch in batches if len(batch))

    ground_truth = _select_top_k(
        vectors.mapInArrow(search_brute_force, FOUND), k
    ).select("query_id", "vec_id")
    query_ranks = (
        ranks.filter(~F.col("is_vector"))
        .select("curve", "vec_id", "rank")
        .toDF("curve", "query_id", "centre")
    )
    window_centres = query_ranks.join(F.broadcast(ground_truth), "query_id")
    pair_ranks = ranks.filter("is_vector").join(
        F.broadcast(window_centres), ["curve", "vec_id"]
    )
    min_gaps = pair_ranks.groupBy("query_id", "vec_id").agg(
        F.min(F.abs(F.col("rank") - F.col("centre"))).alias("gap")
    )
    gaps = sorted(row.gap for row in min_gaps.collect())
    return gaps[math.ceil(search.recall * len(gaps)) - 1] if gaps else 0


def _search_windows(
    vectors: DataFrame,
    queries: DataFrame,
    ranks: DataFrame,
    k: int,
    window: int,
    n_vectors: int,
) -> DataFrame:
    """Join each curve segment with the query blocks whose windows overlap it, then rerank by exact distance."""
    entries = F.collect_list(F.struct("vec_id", "rank", "embedding"))
    rank = F.col("rank")
    ranked_vectors = ranks.filter("is_vector").join(vectors, "vec_id")
    segments = ranked_vectors.groupBy(
        "curve", F.floor(rank / STRETCH_VECTORS).alias("stretch")
    )
    window_bounds = F.greatest(rank - window, F.lit(0)), F.least(
        rank + window, F.lit(n_vectors - 1)
    )
    segment_id = F.explode(
        F.sequence(*(F.floor(bound / STRETCH_VECTORS) for bound in window_bounds))
    )
    ranked_queries = (
        ranks.filter(~F.col("is_vector"))
        .join(queries, "vec_id")
        .withColumn("stretch", segment_id)
    )
    query_blocks = ranked_queries.groupBy("curve", "stretch", "block").agg(
        entries.alias("queries")
    )
    block_pairs = query_blocks.join(
        segments.agg(entries.alias("vectors")), ["curve", "stretch"]
    ).select("queries", "vectors")

    def rerank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in zip(*batch.columns):
                yield _search_knn(
                    *(pa.Table.from_struct_array(block.values) for block in pair),
                    k,
                    window,
                )

    return block_pairs.mapInArrow(rerank, FOUND)


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    search: CurveSearchConfig = CurveSearchConfig(),
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query.

    Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score`` (the distance). Only ``vec_id`` and
    ``embedding`` are read from either input. A query never matches the vector with the same id, and ties are broken
    by the smaller id. If a query has ``k`` or fewer candidates, all of them are returned.

    Rows with a null id are dropped, as are embeddings that are null, all zero, contain a null or non-finite value,
    or differ from the most common dimension in ``vectors``. Rows are deduplicated by id.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    # Among identical vectors, only the k + 1 with the smallest ids can appear in a result, so drop the rest.
    duplicate_rank = F.row_number().over(
        Window.partitionBy("embedding").orderBy("vec_id")
    )
    vectors = checkpoint(
        _clean_vectors(vectors)
        .withColumn("copy", duplicate_rank)
        .filter(F.col("copy") <= k + 1)
        .drop("copy")
    )
    dim_counts = vectors.groupBy(F.size("embedding").alias("length")).count()
    dim, n_vectors = dim_counts.orderBy(F.desc("count"), "length").first() or (0, 0)
    has_expected_dim = F.size("embedding") == dim
    vectors = vectors.filter(has_expected_dim)
    queries = checkpoint(_clean_vectors(queries).filter(has_expected_dim))
    if queries.count() == 0:
        return _select_top_k(create_empty_df(vectors.sparkSession, FOUND), k)

    sample = to_matrix(_sample(vectors, search.fit_rows)["embedding"], dim)
    ranks = _compute_curve_ranks(
        vectors,
        queries,
        ShiftedCurves.fit(sample, search.curves, search.axes, search.seed),
        n_vectors,
    )
    window = max(
        search.window or _calibrate_window(vectors, queries, ranks, k, search), k + 1
    )
    log.info(
        "Searching %d of %d vectors on either side, along %d curves",
        window,
        n_vectors,
        search.curves,
    )
    return _select_top_k(
        _search_windows(vectors, queries, ranks, k, window, n_vectors), k
    )
