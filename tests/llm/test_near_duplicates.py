import random
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    query_documents,
    generate_text,
    split,
)
from tests.support import assert_same_rows, create_df, settings
from tillcast.llm import components, jobs, jobs_sql, near_duplicates
from tillcast.llm.components import connected_components
from tillcast.llm.minhash import SimilarityConfig
from tillcast.llm.near_duplicates import drop_near_duplicates, near_duplicate_components


def brute_force_components(texts, shingle_size, threshold_pct):
    tokenized = [split((text or "").encode().lower().decode()) for text in texts]
    starts = [
        range(max(len(words) - shingle_size + 1, bool(words))) for words in tokenized
    ]
    shingles = [
        {tuple(words[i : i + shingle_size]) for i in offsets}
        for words, offsets in zip(tokenized, starts)
    ]
    labels = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if shingles[i] and 100 * len(shingles[i] & shingles[j]) >= threshold_pct * len(
            shingles[i] | shingles[j]
        ):
            low, high = sorted([labels[i], labels[j]])
            labels = [low if label == high else label for label in labels]
    return [
        (doc_id, len(shingles[doc_id]), label, label == doc_id)
        for doc_id, label in enumerate(labels)
    ]


def mutate_text(text, n_edits, rng):
    words = split(text)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def test_job_matches_sql(spark, small):
    assert_same_rows(
        jobs.near_duplicate_groups(spark, small),
        query_documents(small, jobs_sql.NEAR_DUPLICATE_GROUPS),
    )


def test_groups_near_threshold_match_brute_force_with_small_tiles(
    spark, monkeypatch, no_broadcasts
):
    monkeypatch.setattr(near_duplicates, "BLOCK_POSTINGS", 12)
    rng = random.Random(0)
    texts = [generate_text(seed, 90) for seed in range(3)]
    for _ in range(200):
        texts.append(mutate_text(rng.choice(texts), rng.randrange(5), rng))
    boundary_texts = [
        " ".join(f"t{index}" for index in range(length)) for length in (22, 19, 16)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        "TWO words",
        "É a",
        "é a",
    ]
    rng.shuffle(texts)
    assert_same_rows(
        near_duplicate_components(documents(spark, texts), SimilarityConfig(3, 85)),
        brute_force_components(texts, 3, 85),
    )


def test_large_group_has_bounded_comparisons_per_document(spark, monkeypatch):
    rng = random.Random(1)
    base_text = generate_text(0, 200)
    candidate_counts = []
    original_confirmed = near_duplicates._confirmed

    def confirmed_spy(candidates, *args):
        candidate_counts.append(candidates.count())
        return original_confirmed(candidates, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed", confirmed_spy)
    groups = near_duplicate_components(
        documents(
            spark,
            [mutate_text(base_text, 1, rng) for _ in range(1500)] + [base_text] * 1500,
        )
    )
    assert_same_rows(groups.groupBy("component_id").count(), [(0, 3000)])
    assert sum(candidate_counts) < 5 * 1500


def test_transitively_linked_group_has_bounded_posting_replication(spark, monkeypatch):
    rng = random.Random(2)
    base_words = split(generate_text(0, 130))
    replication_factors = []
    original_tiles = near_duplicates._tiles

    def tiles_spy(postings, posting_lists, round_no):
        tiles = original_tiles(postings, posting_lists, round_no)
        replication_factors.append(
            tiles.agg(F.sum(F.size("postings"))).first()[0]
            / posting_lists.agg(F.sum("count")).first()[0]
        )
        return tiles

    monkeypatch.setattr(near_duplicates, "_tiles", tiles_spy)
    monkeypatch.setattr(near_duplicates, "BLOCK_POSTINGS", 16)
    texts = [
        mutate_text(" ".join(base_words[start % 30 :][:100]), 1, rng)
        for start in range(1200)
    ]
    groups = near_duplicate_components(documents(spark, texts))
    assert_same_rows(groups.groupBy("component_id").count(), [(0, 1200)])
    assert max(replication_factors) <= 16


def test_deduplication_preserves_columns_and_handles_edge_case_rows(spark):
    long_text = generate_text(0, 200_000)
    rows = [
        (-3, long_text),
        (4, long_text + " more"),
        (5, "a b"),
        (5, "a b"),
        (6, "A B"),
    ]
    rows += [(None, "a b"), (7, None), (8, "")]
    docs = create_df(spark, rows, DOCS_SCHEMA).withColumns(
        {"kept": F.lit("k"), "row": F.lit(1)}
    )
    deduplicated_df = drop_near_duplicates(docs).select("doc_id", "kept", "row")
    assert_same_rows(
        deduplicated_df, [(doc_id, "k", 1) for doc_id in (-3, 5, None, 7, 8)]
    )
    assert near_duplicate_components(documents(spark, [])).count() == 0


def test_minhash_match_counts_have_binomial_mean_and_std():
    config = SimilarityConfig(shingle_words=1)
    texts = [
        " ".join(f"{pair}-{word}" for word in range(start, start + 90))
        for pair in range(500)
        for start in (0, 10)
    ]
    signatures = (
        config.sketch(pa.array(texts))
        .field("tokens")
        .flatten()
        .to_numpy()
        .reshape(500, 2, -1)
    )
    matches = (signatures[:, 0] == signatures[:, 1]).sum(axis=1)
    assert matches.mean() == pytest.approx(
        64 * 0.8, abs=0.5
    ) and matches.std() == pytest.approx(3.2, abs=0.4)
    assert matches.min() >= config.min_matches == 34


def test_connected_components_of_chain_and_star_graphs_across_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(components, "LINKS_AT_ONCE", 30)
    chain = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(100, 300)),
        (7, 7),
        (500, 501),
        (501, 500),
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = connected_components(
            create_df(spark, edges, "a int, b int").repartition(8)
        )
    members = {0: range(1, 60), 100: [*range(101, 300), 999], 500: [501]}
    assert_same_rows(
        actual,
        [
            (node, component_id)
            for component_id, nodes in members.items()
            for node in nodes
        ],
    )
