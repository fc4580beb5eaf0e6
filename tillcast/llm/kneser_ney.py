"""Per-language character n-gram models with interpolated Kneser-Ney smoothing, estimated in Spark.

An n-gram key packs its character hashes into 64 bits, so masking gives its suffix and shifting gives its context.
A model stores two sorted key arrays per order, which tasks query by binary search. Models too large for a task
stay in a Spark table. Neither representation prunes any n-grams.
"""

import unicodedata
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.llm.arrays import (
    distinct,
    lengths_to_offsets,
    row_sums,
    run_offsets,
    to_numpy,
)
from tillcast.llm.frames import checkpoint_compacted
from tillcast.llm.texts import code_points, map_characters
from tillcast.sources.tables import create_literal_df

ORDER = 4
SYMBOL_BITS = 15

# A run of non-letters collapses to one boundary symbol. Symbol 0 pads the start of a text.
BOUNDARY_SYMBOL = 1
LETTER_SYMBOLS = (1 << SYMBOL_BITS) - 2

DISCOUNT_RANGE = (0.1, 0.9)

SortedMap = tuple[np.ndarray, np.ndarray]


def _encode_character(character: str) -> int:
    is_letter = unicodedata.category(character)[0] in "LM"
    return (
        2 + ord(character.lower()[0]) % LETTER_SYMBOLS if is_letter else BOUNDARY_SYMBOL
    )


def _ngram_suffix(keys, order: int):
    return keys % (1 << SYMBOL_BITS * order)


def ngram_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the key of the n-gram ending at each symbol, and per-text offsets. Texts without letters have no keys."""
    codes, offsets = code_points(texts)
    symbols = map_characters(codes, _encode_character, np.uint16)
    has_letter = row_sums(map_characters(codes, str.isalpha, bool), offsets) > 0
    follows_letter = np.append(False, symbols != BOUNDARY_SYMBOL)
    follows_letter[offsets] = False
    keep_mask = ((symbols != BOUNDARY_SYMBOL) | follows_letter[:-1]) & np.repeat(
        has_letter, np.diff(offsets)
    )

    symbols = symbols[keep_mask].astype(np.int64)
    offsets = lengths_to_offsets(row_sums(keep_mask, offsets))
    keys = symbols.copy()
    for lag in range(1, ORDER):
        keys[lag:] |= symbols[:-lag] << SYMBOL_BITS * lag
    for order in range(1, ORDER):
        leading_indices = offsets[:-1][np.diff(offsets) >= order] + order - 1
        keys[leading_indices] = _ngram_suffix(keys[leading_indices], order)
    return keys, offsets


def _lookup(table: SortedMap, keys: np.ndarray, default: float) -> np.ndarray:
    sorted_keys, values = table
    if not len(sorted_keys):
        return np.full(len(keys), default)
    indices = np.searchsorted(sorted_keys, keys).clip(max=len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == keys, values[indices], default)


@dataclass(frozen=True)
class CharacterModel:
    """Discounted n-gram probabilities (``shares``) and context backoff weights (``leftovers``), by order from 1."""

    shares: Sequence[SortedMap]
    leftovers: Sequence[SortedMap]

    def probabilities(self, keys: np.ndarray) -> np.ndarray:
        """Return the probability of each n-gram's last symbol given its context."""
        result = np.full(len(keys), 1 / (LETTER_SYMBOLS + 1))
        for order, (discounted_probs, backoff_weights) in enumerate(
            zip(self.shares, self.leftovers), start=1
        ):
            ngrams = _ngram_suffix(keys, order)
            result = (
                _lookup(discounted_probs, ngrams, 0.0)
                + _lookup(backoff_weights, ngrams >> SYMBOL_BITS, 1.0) * result
            )
        return result


@dataclass(frozen=True)
class ModelTable:
    """Models stored in a Spark DataFrame. Iteration yields language names, as it does for a mapping of models.

    ``entries`` has one row per ``lang``, ``order`` and ``key``, with the n-gram's discounted probability
    (``share``) and its context's backoff weight (``leftover``).
    """

    languages: Sequence[str]
    entries: DataFrame

    def __iter__(self) -> Iterator[str]:
        return iter(self.languages)

    def __len__(self) -> int:
        return len(self.languages)

    def probabilities(self, keys: DataFrame) -> DataFrame:
        """Return each distinct ``key`` with the conditional ``probabilities`` of its last symbol, one per language.

        N-grams are deduplicated at each order, so the number of rows per join key is bounded by the alphabet size.
        """
        keys = checkpoint_compacted(keys.select("key").distinct())
        key = F.col("key")
        context = F.shiftright(key, SYMBOL_BITS).alias("context")
        lang_index = (F.array_position(F.lit(list(self)), F.col("lang")) - 1).cast(
            "int"
        )

        def build_language_map(
            df: DataFrame, group_col: str, value_col: str
        ) -> DataFrame:
            return df.groupBy(group_col).agg(
                F.map_from_entries(
                    F.collect_list(F.struct(lang_index, value_col))
                ).alias(value_col)
            )

        def interpolate(lower_order_prob, index):
            discounted_prob, backoff_weight = (
                F.try_element_at(name, index) for name in ("share", "leftover")
            )
            return (
                F.coalesce(discounted_prob, F.lit(0.0))
                + F.coalesce(backoff_weight, F.lit(1.0)) * lower_order_prob
            )

        uniform = F.array_repeat(F.lit(1 / (LETTER_SYMBOLS + 1)), len(self))
        result = None
        for order in range(1, ORDER + 1):
            entries = self.entries.filter(F.col("order") == order)
            discounted_probs = build_language_map(entries, "key", "share")
            backoff_weights = build_language_map(
                entries.select("lang", context, "leftover").distinct(),
                "context",
                "leftover",
            )
            ngrams = keys.select(_ngram_suffix(key, order).alias("key")).distinct()
            ngrams = ngrams.select(
                key, context, _ngram_suffix(key, order - 1).alias("shorter")
            )
            if result is None:
                ngrams = ngrams.withColumn("probabilities", uniform)
            else:
                ngrams = ngrams.join(
                    result.withColumnRenamed("key", "shorter"), "shorter"
                )
            joined = ngrams.join(backoff_weights, "context", "left").join(
                discounted_probs, "key", "left"
            )
            result = joined.select(
                key, F.transform("probabilities", interpolate).alias("probabilities")
            )
        return result


Models = Mapping[str, CharacterModel] | ModelTable


def bits_per_symbol(
    probabilities: Iterable[np.ndarray], indices: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return bits per symbol as a text-by-model matrix. ``indices`` locates each n-gram in a model's probabilities."""
    sums = [
        row_sums(np.take(-np.log2(model_probs), indices), offsets, float)
        for model_probs in probabilities
    ]
    bits = np.column_stack(sums) if sums else np.zeros((len(offsets) - 1, 0))
    return bits / np.maximum(np.diff(offsets), 1)[:, None]


def cross_entropies(
    models: Iterable[CharacterModel], texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return bits per symbol as a text-by-model matrix, and the symbol count of each text."""
    keys, offsets = ngram_keys(texts)
    ngrams, indices = distinct(keys)
    probabilities = (model.probabilities(to_numpy(ngrams)) for model in models)
    return bits_per_symbol(probabilities, indices, offsets), np.diff(offsets)


def _count_all_orders(counts: DataFrame) -> DataFrame:
    """Count the n-grams of every order. Lower orders use continuation counts (distinct preceding symbols)."""
    counts_by_order = [counts.withColumn("order", F.lit(ORDER))]
    for order in range(ORDER - 1, 0, -1):
        by_suffix = counts_by_order[-1].groupBy(
            "lang", _ngram_suffix(F.col("key"), order).alias("key")
        )
        counts_by_order.append(by_suffix.count().withColumn("order", F.lit(order)))
    # Window partitions are bounded: a context has at most one n-gram per symbol.
    context_window = Window.partitionBy(
        "lang", "order", F.shiftright("key", SYMBOL_BITS)
    )
    ngrams = reduce(DataFrame.unionByName, counts_by_order)
    return ngrams.withColumns(
        {
            "total": F.sum("count").over(context_window),
            "kinds": F.count("*").over(context_window),
        }
    )


def _estimate_discount(n_singletons: int, n_doubletons: int) -> float:
    return float(
        np.clip(n_singletons / max(n_singletons + 2 * n_doubletons, 1), *DISCOUNT_RANGE)
    )


def estimate_models(counts: DataFrame, max_ngrams: int) -> Models:
    """Estimate one model per language from the ``count`` of each ``lang`` and ``key``, sorted by language name.

    No n-grams are pruned. The models are collected to the driver if they have at most ``max_ngrams`` entries in
    total, and are otherwise returned as a ``ModelTable``.
    """
    ngrams = checkpoint_compacted(_count_all_orders(counts))
    count = F.col("count")
    total = F.col("total")
    counts_of_counts = F.count_if(count == 1).alias("once"), F.count_if(
        count == 2
    ).alias("twice")
    order_stats = (
        ngrams.groupBy("lang", "order")
        .agg(F.count("*").alias("size"), *counts_of_counts)
        .collect()
    )
    discounts = [
        {
            "lang": row.lang,
            "order": row.order,
            "discount": _estimate_discount(row.once, row.twice),
        }
        for row in order_stats
    ]
    discounts = create_literal_df(
        counts.sparkSession, discounts, "lang string, order int, discount double"
    )
    discounted_prob = (count - F.col("discount")) / total
    backoff_weight = F.col("discount") * F.col("kinds") / total
    discounted = ngrams.join(F.broadcast(discounts), ["lang", "order"])
    entries = discounted.select(
        "lang",
        "order",
        "key",
        discounted_prob.alias("share"),
        backoff_weight.alias("leftover"),
    )

    languages = sorted({row.lang for row in order_stats})
    if sum(row.size for row in order_stats) > max_ngrams:
        return ModelTable(languages, entries)
    table = entries.toArrow().sort_by("key")

    def build_lookups(lang: str, order: int) -> tuple[SortedMap, SortedMap]:
        rows = table.filter((pc.field("lang") == lang) & (pc.field("order") == order))
        keys, discounted_probs, backoff_weights = (
            to_numpy(rows[name]) for name in ("key", "share", "leftover")
        )
        context_starts = run_offsets(keys >> SYMBOL_BITS)[:-1]
        return (keys, discounted_probs), (
            keys[context_starts] >> SYMBOL_BITS,
            backoff_weights[context_starts],
        )

    return {
        lang: CharacterModel(
            *zip(*(build_lookups(lang, order + 1) for order in range(ORDER)))
        )
        for lang in languages
    }
