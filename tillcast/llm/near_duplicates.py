"""Near-duplicate detection using an inverted index join on MinHash signatures.

Each distinct shingle set is indexed by the (coordinate, value) pairs of its signature, called tokens. Two sets form
a candidate pair if they share enough posting lists, and every candidate is verified against the full shingle sets.

- **Prefix filtering.** Sets with enough matches must share one of their rarest tokens, so only those posting lists
  are joined. The long lists are skipped: matches on their tokens are found by comparing the two signatures.
- **Tiling.** Any remaining long list is split into blocks, and each task receives at most two blocks.
- **Rounds.** A long list is first compared against its most typical member only, then within random bands that
  grow until one covers the whole list. Similarly, each posting initially emits only its top few candidates. Each
  round skips pairs that are already connected. A large cluster of near duplicates therefore costs a few comparisons
  per member, while every candidate edge between components is still checked.
"""

from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.arrays import chunk_by_weight, flatten
from tillcast.llm.components import LINKS, connected_components
from tillcast.llm.frames import checkpoint_compacted, deduplicate_by_key, row_as_struct
from tillcast.llm.minhash import (
    CANDIDATE_SCHEMA,
    SKETCH_SCHEMA,
    SimilarityConfig,
    TileCandidateGenerator,
)
from tillcast.llm.texts import map_texts
from tillcast.operators.joins import salted_lookup_join, broadcast_or_salted_join
from tillcast.session import checkpoint
from tillcast.sources.tables import create_empty_df

BLOCK_POSTINGS = 256
POSTINGS_AT_ONCE = 1 << 14
PREFIXES_PER_TASK = 1 << 12

# Candidate limit per posting in the first round, and the per-round growth factor for that limit and the band size.
FIRST_PARTNERS, GROWTH = 4, 8


def _apply_prefix_filter(
    shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the sets that may have a match, each with its ``prefix`` limited to tokens shared with another set."""
    postings = shingle_sets.select("doc_id", F.explode("tokens").alias("token"))
    shared_tokens = checkpoint_compacted(
        postings.groupBy("token").count().filter(F.col("count") > 1)
    )
    with_counts = salted_lookup_join(
        postings, shared_tokens, "token", ["doc_id"], "inner", counts=shared_tokens
    )
    by_set = with_counts.repartition("doc_id").groupBy("doc_id")
    ranked = by_set.agg(
        F.sort_array(F.collect_list(F.struct("count", "token")))["token"].alias(
            "rarest_first"
        ),
        F.sum("count").alias("typicality"),
    )
    # Tokens unique to a set are the rarest, so they account for the remainder of its prefix.
    prefix_length = F.size("rarest_first") - similarity.min_matches + 1
    prefixes = (
        ranked.filter(prefix_length > 0)
        .withColumn("prefix", F.slice("rarest_first", 1, prefix_length))
        .drop("rarest_first")
    )
    return prefixes.join(
        shingle_sets.select("doc_id", "n_shingles", "short_values", "parity"), "doc_id"
    )


def _with_component_ids(rows: DataFrame, components: DataFrame) -> DataFrame:
    labelled = broadcast_or_salted_join(rows, components, "doc_id")
    return labelled.withColumn("component_id", F.coalesce("component_id", "doc_id"))


def _find_multi_component_lists(postings: DataFrame) -> DataFrame:
    """Return the posting lists that span multiple components, with their ``count`` and main (largest) component."""
    component_stats = postings.groupBy("token", "component_id").agg(
        F.count("*").alias("size"), F.max("typicality").alias("best")
    )
    largest = F.max(F.struct("size", "best", "component_id"))
    lists = component_stats.groupBy("token").agg(
        F.sum("size").alias("count"),
        largest["component_id"].alias("main_id"),
        largest["size"].alias("main_size"),
    )
    return lists.filter(F.col("main_size") < F.col("count"))


def _is_long_posting_list() -> Column:
    return F.col("count") > BLOCK_POSTINGS


def _band_count(round_no: int) -> Column:
    """Return a posting list's band count for this round, based on its postings outside the main component."""
    n_other_postings = F.col("count") - F.col("main_size")
    return (
        F.ceil(n_other_postings / (BLOCK_POSTINGS * GROWTH ** (round_no - 1)))
        if round_no
        else F.lit(1)
    )


def _tiles(postings: DataFrame, lists: DataFrame, round_no: int) -> DataFrame:
    """Group postings into block pairs to compare. A long list's main component occupies each band's last blocks."""
    is_long = _is_long_posting_list()
    n_bands = _band_count(round_no)
    is_main = is_long & (F.col("component_id") == F.col("main_id"))
    n_other_blocks = F.ceil(
        (F.col("count") - F.col("main_size")) / (n_bands * BLOCK_POSTINGS)
    )
    n_main_blocks = F.when(
        is_long, F.ceil(F.col("main_size") / (n_bands * BLOCK_POSTINGS))
    ).otherwise(0)
    band = F.pmod(F.xxhash64("doc_id", F.lit(round_no)), n_bands).alias("band")

    def hash_to_block(n_blocks: Column) -> Column:
        return F.pmod(F.xxhash64("doc_id"), n_blocks)

    block = F.when(is_main, n_other_blocks + hash_to_block(n_main_blocks)).otherwise(
        hash_to_block(n_other_blocks)
    )
    first_partner = F.when(
        is_long & ~is_main & F.lit(round_no == 0), n_other_blocks
    ).otherwise(0)
    last_partner = n_other_blocks - 1 + F.when(is_main, 0).otherwise(n_main_blocks)
    with_list_stats = broadcast_or_salted_join(
        postings, lists, "token", ["doc_id"], "inner", counts=lists
    )
    paired = with_list_stats.withColumn("block", block).withColumn(
        "partner", F.explode(F.sequence(first_partner, last_partner))
    )
    block_pair = F.least("block", "partner").alias("first_block"), F.greatest(
        "block", "partner"
    ).alias("second_block")
    posting = F.struct(
        "doc_id",
        "component_id",
        "block",
        "n_shingles",
        "prefix",
        "short_values",
        "parity",
    )
    return paired.groupBy("token", band, *block_pair).agg(
        F.collect_list(posting).alias("postings")
    )


def _generate_candidate_pairs(
    tiles: DataFrame, similarity: SimilarityConfig, max_partners: int
) -> DataFrame:
    def generate_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_by_weight(
                flatten(batch["postings"])[1], POSTINGS_AT_ONCE
            ):
                yield from TileCandidateGenerator(batch[chunk], similarity).candidates(
                    max_partners
                )

    return tiles.mapInArrow(generate_candidates, CANDIDATE_SCHEMA)


def _confirmed(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the pairs whose full shingle sets meet the similarity threshold. Only candidate texts are shuffled."""
    doc_counts = checkpoint_compacted(
        pairs.select(F.explode(F.array("doc_id", "other_id")).alias("doc_id"))
        .groupBy("doc_id")
        .count()
    )
    texts = broadcast_or_salted_join(texts, doc_counts, "doc_id", how="semi")
    # Salt the join to handle skew: the most typical member of a large cluster is the other_id of many pairs.
    other_texts = texts.toDF("other_id", "other_text")
    other_counts = doc_counts.toDF("other_id", "count")
    with_other_text = salted_lookup_join(
        pairs, other_texts, "other_id", ["doc_id"], "inner", other_counts
    )
    is_linked = map_texts(
        similarity.are_linked,
        "text",
        "boolean",
        beside=[F.make_valid_utf8("other_text")],
    )
    evaluated_pairs = with_other_text.join(texts, "doc_id").select(
        "doc_id", "other_id", is_linked.alias("linked")
    )
    return checkpoint_compacted(evaluated_pairs).filter("linked").drop("linked")


def _cluster_shingle_sets(
    shingle_sets: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Cluster distinct shingle sets and return the ``component_id`` of each set connected to a smaller id."""
    prefixes = checkpoint_compacted(
        _apply_prefix_filter(shingle_sets, similarity), PREFIXES_PER_TASK
    )
    texts = checkpoint(
        broadcast_or_salted_join(texts, prefixes.select("doc_id"), "doc_id", how="semi")
    )
    postings = prefixes.withColumn("token", F.explode("prefix"))
    components = create_empty_df(shingle_sets.sparkSession, LINKS)
    pending = postings.withColumn("component_id", F.col("doc_id"))
    for round_no in count():
        lists = checkpoint_compacted(_find_multi_component_lists(pending))
        if lists.isEmpty():
            break
        tiles = _tiles(pending, lists, round_no)
        candidates = checkpoint_compacted(
            _generate_candidate_pairs(
                tiles, similarity, FIRST_PARTNERS * GROWTH**round_no
            )
        )
        pairs = candidates.drop("token").dropna()
        if (
            not pairs.isEmpty()
            and not (edges := _confirmed(pairs, texts, similarity)).isEmpty()
        ):
            components = connected_components(components.union(edges))

        partially_compared = lists.filter(
            _band_count(round_no) > 1 if round_no else _is_long_posting_list()
        )
        pending_tokens = (
            candidates.filter(F.col("doc_id").isNull())
            .select("token")
            .union(partially_compared.select("token"))
        )
        if pending_tokens.isEmpty():
            break
        pending = broadcast_or_salted_join(
            postings,
            checkpoint_compacted(pending_tokens.distinct()),
            "token",
            ["doc_id"],
            "semi",
            lists,
        )
        pending = _with_component_ids(pending, components)
    return components


def _compute_components(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute :func:`near_duplicate_components` for documents already deduplicated by id."""
    texts = docs.select(F.col("doc_id").cast("long"), "text").filter(
        F.col("doc_id").isNotNull()
    )
    sketched = texts.select(
        "doc_id", map_texts(similarity.sketch, "text", SKETCH_SCHEMA).alias("sketch")
    )
    has_shingles = F.col("n_shingles") > 0
    digest = F.when(has_shingles, F.col("digest"))
    sketches = checkpoint(
        sketched.select("doc_id", "sketch.*").withColumn("digest", digest)
    )

    # Use the smallest doc_id as the representative for documents with identical shingle sets.
    by_digest = sketches.filter(has_shingles).groupBy("digest")
    duplicate_sets = checkpoint_compacted(
        by_digest.agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("count")
        ).filter("count > 1")
    )
    members = broadcast_or_salted_join(
        sketches,
        duplicate_sets.drop("count"),
        "digest",
        ["doc_id"],
        counts=duplicate_sets,
    )
    members = members.withColumn("first_id", F.coalesce("first_id", "doc_id"))

    components = _cluster_shingle_sets(
        members.filter(has_shingles & (F.col("doc_id") == F.col("first_id"))),
        texts,
        similarity,
    )
    labelled = broadcast_or_salted_join(
        members,
        components.withColumnRenamed("doc_id", "first_id"),
        "first_id",
        ["doc_id"],
    )
    component_id = F.coalesce("component_id", "first_id")
    is_canonical = component_id == F.col("doc_id")
    return labelled.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_canonical.alias("kept"),
    )


def near_duplicate_components(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per ``doc_id`` with ``n_shingles``, ``component_id`` (the smallest connected id) and ``kept``.

    Only ASCII letters are lowercased. A text with fewer words than the shingle size forms a single shingle.
    Null and blank texts have no shingles and never match. Rows are deduplicated by id, and rows with a null id
    are dropped. Only ``doc_id`` and ``text`` are read.
    """
    return _compute_components(
        deduplicate_by_key(docs.select("doc_id", "text"), "doc_id", "text"), similarity
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows kept by :func:`near_duplicate_components` plus rows with a null id, preserving all columns."""
    docs = deduplicate_by_key(docs, "doc_id", "text")
    duplicate_ids = checkpoint_compacted(
        _compute_components(docs, similarity).filter(~F.col("kept")).select("doc_id")
    )
    rows = docs.select("doc_id", row_as_struct(docs).alias("row"))
    return broadcast_or_salted_join(rows, duplicate_ids, "doc_id", how="anti").select(
        "row.*"
    )
