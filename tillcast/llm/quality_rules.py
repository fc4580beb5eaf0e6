"""Rule-based quality filtering using only Spark built-in functions.

The first two rules check length and repetition. The third compares two multinomials over hashed n-grams, one
estimated on trusted documents and one on the whole corpus (following Xie et al., 2023). It rejects documents whose
n-grams are on average clearly less likely in the trusted set. Only the bucket counts are shuffled or collected.
"""

import json
import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.frames import once, with_struct_fields, words
from tillcast.operators.joins import broadcast_or_salted_join

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3
SYMBOL_PATTERN = r"[#*$%&|<>]"

# Punctuation runs are separate tokens, so markup is counted the same way regardless of the adjacent word.
TOKEN_PATTERN = r"[a-zA-Z0-9\x{80}-\x{10FFFF}]+|\p{Punct}+"

BUCKETS = 1 << 14
MAX_BUCKETS = 1 << 20

# In nats per n-gram. Typical text scores about 0 when the corpus resembles the trusted documents.
MIN_LOG_RATIO = -0.2


def _token_hashes(text: str) -> Column:
    return F.transform(words(text, TOKEN_PATTERN), lambda token: F.hash(token))


def _ngram_buckets(
    token: Column, next_token: Column, buckets: int
) -> tuple[Column, Column]:
    """Return a token's unigram and bigram hash buckets. ``next_token`` is null at the end of the text."""
    return F.pmod(token, buckets), F.pmod(F.hash(token, next_token), buckets)


def fit_log_ratios(
    docs: DataFrame, trusted_ids: DataFrame, buckets: int = BUCKETS, prior: float = 1.0
) -> list[float]:
    """Compute the log ratio of each bucket's probability in the ``trusted_ids`` documents to that in all ``docs``.

    Every n-gram of every row is counted. Trusted counts are smoothed towards the corpus distribution with ``prior``
    pseudocounts per bucket, so with no trusted documents all log ratios are 0 and this rule rejects nothing.
    """
    if not 0 < buckets <= MAX_BUCKETS or prior <= 0:
        raise ValueError(f"buckets must be from 1 to {MAX_BUCKETS}, and prior positive")
    trusted = trusted_ids.select("doc_id", F.lit(True).alias("trusted")).distinct()
    flagged = broadcast_or_salted_join(docs.select("doc_id", "text"), trusted, "doc_id")

    def to_bigrams(hashes: Column) -> Column:
        return F.arrays_zip(hashes, F.slice(hashes, 2, F.size(hashes)))

    tokens = flagged.select(
        "trusted",
        F.inline(once(_token_hashes("text"), to_bigrams)).alias("token", "following"),
    )
    bucket_ids = F.array(*_ngram_buckets(F.col("token"), F.col("following"), buckets))
    ngrams = tokens.select("trusted", F.explode(bucket_ids).alias("bucket"))
    counts = (
        ngrams.groupBy("bucket")
        .agg(F.count("*").alias("raw"), F.count("trusted").alias("target"))
        .collect()
    )

    raw_total = sum(row.raw for row in counts)
    target_total = sum(row.target for row in counts)
    log_ratios = [0.0] * buckets
    for bucket, raw_count, target_count in counts:
        raw_prob = raw_count / raw_total
        target_prob = (target_count + prior * buckets * raw_prob) / (
            target_total + prior * buckets
        )
        log_ratios[bucket] = round(math.log(target_prob / raw_prob), 6)
    return log_ratios


def mean_log_ratio(text: str, log_ratios: Sequence[float]) -> Column:
    """Return the mean of ``log_ratios`` over a text's n-grams, or 0 if it has none."""
    # The JSON is parsed once during query planning. Building a literal from the list would need a JVM call per bucket.
    lookup = F.from_json(F.lit(json.dumps(list(log_ratios))), "array<double>")

    def compute_mean(hashes: Column) -> Column:
        def score_token(token: Column, index: Column) -> Column:
            unigram, bigram = _ngram_buckets(
                token, F.get(hashes, index + 1), len(log_ratios)
            )
            return F.get(lookup, unigram) + F.get(lookup, bigram)

        total = F.aggregate(
            F.transform(hashes, score_token), F.lit(0.0), lambda acc, ratio: acc + ratio
        )
        return total / F.greatest(2 * F.size(hashes), F.lit(1))

    return once(_token_hashes(text), compute_mean)


def _filter_duplicated_values(
    values: Column, equal: Callable[[Column, Column], Column]
) -> Column:
    """Sort ``values`` and keep the elements that are ``equal`` to an adjacent element."""

    def keep_duplicates(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda x, i: equal(x, F.get(ordered, i - 1))
            | equal(x, F.get(ordered, i + 1)),
        )

    return once(F.sort_array(values), keep_duplicates)


def _count_repeated_words(all_words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once in the text.

    Sorting integers is several times faster than sorting strings, so n-grams are first sorted by a key with the hash
    in the high 32 bits and the position in the low 32. Only n-grams with equal hashes are then compared exactly.
    """

    def ngram_at(start: Column) -> list[Column]:
        return [F.get(all_words, start + offset) for offset in range(REPEAT_WINDOW)]

    keys = F.transform(
        all_words,
        lambda _, start: F.shiftleft(F.xxhash64(*ngram_at(start)), 32) + start,
    )
    candidates = _filter_duplicated_values(
        keys, lambda left, right: F.shiftright(left.bitwiseXOR(right), 32) == 0
    )
    starts = F.transform(candidates, lambda key: key.bitwiseAND(0xFFFFFFFF).cast("int"))
    # An n-gram truncated by the end of the text has a unique word count, so it cannot match another.
    ngrams = F.transform(
        starts,
        lambda i: F.struct(
            F.concat_ws(" ", *ngram_at(i)).alias("text"), i.alias("start")
        ),
    )
    repeated = _filter_duplicated_values(
        ngrams, lambda left, right: left["text"] == right["text"]
    )
    positions = F.transform(
        repeated,
        lambda ngram: F.sequence(ngram["start"], ngram["start"] + (REPEAT_WINDOW - 1)),
    )
    return F.size(F.array_distinct(F.flatten(positions)))


def _count_duplicate_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    return once(lines, lambda values: F.size(values) - F.size(F.array_distinct(values)))


def apply_quality_rules(
    docs: DataFrame, log_ratios: Sequence[float], threshold: float = MIN_LOG_RATIO
) -> DataFrame:
    """Add quality metrics and pass/fail flags to every row of ``docs``, replacing columns with the same names.

    - ``n_words``, ``word_chars``, ``n_symbols``: counts of words, word characters and markup characters.
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: number of words covered by a trigram that occurs more than once in the text.
    - ``base_failed``: the text has fewer than 50 words, or more than half of them are in repeated trigrams.
    - ``kept``: the base rules pass, and ``log_ratio`` (:func:`mean_log_ratio`) is at least ``threshold``.

    Null text is treated as empty, so all its metrics are 0 and it fails. Each row is evaluated independently.
    """
    text = F.coalesce("text", F.lit(""))

    def compute_metrics(all_words: Column) -> Column:
        counts = {
            "n_words": F.size(all_words),
            "word_chars": F.length(F.concat_ws("", all_words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": _count_duplicate_lines(text),
            "n_repeat_words": _count_repeated_words(all_words),
        }
        score = mean_log_ratio("text", log_ratios).alias("log_ratio")
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items()), score
        )

    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    failed = (F.col("n_words") < MIN_WORDS) | too_repetitive
    with_metrics = with_struct_fields(docs, once(words("text"), compute_metrics))
    return with_metrics.withColumns(
        {"base_failed": failed, "kept": ~failed & (F.col("log_ratio") >= threshold)}
    )
