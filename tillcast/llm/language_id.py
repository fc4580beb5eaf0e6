"""Language identification: predict the language whose character model gives a text the lowest cross-entropy.

Confidence scores and the rejection threshold are calibrated on a held-out tenth of the training texts, using
models fitted on the rest. The final models are fitted on all training texts.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.errors import DataQualityError
from tillcast.llm.arrays import chunk_by_weight, from_matrix, to_numpy, to_struct_array
from tillcast.llm.frames import checkpoint_compacted
from tillcast.llm.kneser_ney import Models, estimate_models, ngram_keys
from tillcast.llm.model_scoring import SLICE_BYTES, with_scores
from tillcast.session import checkpoint, run_concurrently

UNDETERMINED = "und"
MAX_NGRAMS = 2_000_000
MAX_LANGUAGES = 2_000
CALIBRATION_ONE_IN = 10
TEMPERATURES = (1.0, 2.0, 4.0, 8.0, 16.0, 32.0, 64.0, 128.0, 256.0)

# Below roughly this many symbols, sampling noise affects a text's cross-entropy more than its topic does.
LENGTH_SHRINKAGE_SYMBOLS = 200
EXCESS_ENTROPY_STEP = 0.002

COUNTS_SCHEMA = "lang string, set_aside boolean, key bigint, count bigint"
PREDICTION_SCHEMA = (
    "struct<lang_pred: string, score: double, cross_entropy: double, rejected: boolean>"
)


def _excess_entropy(entropy, baseline_entropy, n_symbols):
    """Return the relative excess cross-entropy over the baseline, shrunk for short texts. Takes arrays or columns."""
    return (entropy / baseline_entropy - 1) * (
        n_symbols / (n_symbols + LENGTH_SHRINKAGE_SYMBOLS)
    ) ** 0.5


@dataclass(frozen=True)
class Calibration:
    """The softmax temperature, baseline bits per symbol by language, and excess-entropy rejection threshold."""

    temperature: float = 1.0
    usual_entropy: Mapping[str, float] = field(default_factory=dict)
    max_surprise: float = math.inf


@dataclass(frozen=True)
class LanguageIdentifier:
    models: Models
    calibration: Calibration


def _predict_languages(
    languages: Sequence[str],
    calibration: Calibration,
    entropies: np.ndarray,
    n_symbols: np.ndarray,
) -> pa.Array:
    """Return a ``PREDICTION_SCHEMA`` struct for each text."""
    is_scorable = (n_symbols > 0) & bool(languages)
    min_entropy = entropies.min(axis=1, initial=np.inf)
    best_index = np.where(
        is_scorable, entropies.argmin(axis=1) if languages else 0, len(languages)
    )
    odds = np.exp2(
        (min_entropy[:, None] - entropies)
        * n_symbols[:, None]
        / calibration.temperature
    ).sum(axis=1)
    baselines = np.array(
        [calibration.usual_entropy.get(lang, np.nan) for lang in (*languages, None)]
    )
    return to_struct_array(
        lang_pred=pa.array([*languages, UNDETERMINED]).take(best_index),
        score=is_scorable / np.maximum(odds, 1),
        cross_entropy=pa.array(min_entropy, mask=~is_scorable),
        rejected=~is_scorable
        | (
            _excess_entropy(min_entropy, baselines[best_index], n_symbols)
            > calibration.max_surprise
        ),
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for group in (
            pa.table(batch)
            .group_by(["lang", "set_aside"], use_threads=False)
            .aggregate([])
            .to_pylist()
        ):
            in_group = pc.and_(
                *(pc.equal(batch[name], value) for name, value in group.items())
            )
            texts = batch["text"].filter(in_group)
            for chunk in chunk_by_weight(
                to_numpy(pc.binary_length(texts)), SLICE_BYTES
            ):
                keys, counts = pc.value_counts(ngram_keys(texts[chunk])[0]).flatten()
                group_columns = {
                    name: pa.repeat(value, len(keys)) for name, value in group.items()
                }
                yield pa.record_batch(group_columns | {"key": keys, "count": counts})


def _calibrate(examples: DataFrame, models: Models, reject_share: float) -> Calibration:
    """Fit the calibration on all ``examples``, which must have been held out when fitting ``models``."""
    if not models:
        return Calibration()

    def pack_scores(entropies: np.ndarray, n_symbols: np.ndarray) -> pa.Array:
        return to_struct_array(entropies=from_matrix(entropies), n_symbols=n_symbols)

    known_lang_examples = examples.filter(F.col("lang").isin(*models)).select(
        "lang", "text"
    )
    scored = with_scores(
        known_lang_examples,
        models,
        pack_scores,
        "struct<entropies: array<double>, n_symbols: bigint>",
    )
    scores = checkpoint(scored.drop("text"))
    true_lang_entropy = F.element_at(
        "entropies", F.array_position(F.lit(list(models)), F.col("lang")).cast("int")
    )
    scores = scores.filter(F.col("n_symbols") > 0).withColumn("own", true_lang_entropy)
    true_lang_entropy, n_symbols = F.col("own"), F.col("n_symbols")

    def sum_squared_errors(temperature: float):
        odds = F.transform(
            "entropies",
            lambda entropy: F.pow(
                2.0, (true_lang_entropy - entropy) * n_symbols / temperature
            ),
        )
        return F.sum(
            (1 - 1 / F.aggregate(odds, F.lit(0.0), lambda acc, x: acc + x)) ** 2
        )

    errors = F.array(*map(sum_squared_errors, TEMPERATURES)).alias("errors")
    lang_stats = (
        scores.groupBy("lang")
        .agg(F.round(F.avg(true_lang_entropy), 6).alias("usual"), errors)
        .collect()
    )
    if not lang_stats:
        return Calibration()
    temperature = TEMPERATURES[
        np.argmin(np.sum([row.errors for row in lang_stats], axis=0).round(9))
    ]
    baselines = {row.lang: row.usual for row in lang_stats}

    baseline_entropy = F.map_from_arrays(
        F.lit(list(baselines)), F.lit(list(baselines.values()))
    )[F.col("lang")]
    bucket = F.ceil(
        _excess_entropy(true_lang_entropy, baseline_entropy, n_symbols)
        / EXCESS_ENTROPY_STEP
    )
    buckets, counts = np.transpose(sorted(scores.groupBy(bucket).count().collect()))
    # Conformal quantile: a new text in a known language exceeds it with probability at most reject_share.
    index = np.searchsorted(np.cumsum(counts), (counts.sum() + 1) * (1 - reject_share))
    return Calibration(
        temperature,
        baselines,
        buckets[index] * EXCESS_ENTROPY_STEP if index < len(buckets) else math.inf,
    )


def fit_language_identifier(
    docs: DataFrame, reject_share: float = 0.005, max_ngrams: int = MAX_NGRAMS
) -> LanguageIdentifier:
    """Fit one model per ``lang`` on the full ``text`` of ``docs``. Rows where either is null are ignored.

    ``reject_share`` bounds the false rejection rate for known languages. If there are too few calibration texts
    to guarantee that bound, the rejection threshold is disabled. Models with at most ``max_ngrams`` entries in
    total are sent to the tasks. Larger models stay in Spark and give the same predictions, at the cost of
    checkpointing and shuffling the texts. More than ``MAX_LANGUAGES`` distinct labels raise a
    ``DataQualityError`` before any model is collected.
    """
    if not 0 <= reject_share < 1:
        raise ValueError("reject_share must be at least 0 and below 1")
    # Split on a hash of the text so that duplicates land in the same split.
    held_out = F.pmod(F.xxhash64("text"), CALIBRATION_ONE_IN) == 0
    examples = docs.select(
        F.col("lang").cast("string"), "text", held_out.alias("set_aside")
    ).dropna()
    grouped_counts = examples.mapInArrow(_count_ngrams, COUNTS_SCHEMA).groupBy(
        "lang", "key"
    )
    train_count = F.sum(F.when(~F.col("set_aside"), F.col("count")))
    counts = checkpoint_compacted(
        grouped_counts.agg(F.sum("count").alias("all"), train_count.alias("fitting"))
    )
    if counts.select("lang").distinct().count() > MAX_LANGUAGES:
        raise DataQualityError(
            f"lang has over {MAX_LANGUAGES} values, too many to be languages"
        )

    def fit_models(count_col: str) -> Models:
        return estimate_models(
            counts.select("lang", "key", F.col(count_col).alias("count")).dropna(),
            max_ngrams,
        )

    models, calibration_models = run_concurrently(
        docs.sparkSession, lambda: fit_models("all"), lambda: fit_models("fitting")
    )
    return LanguageIdentifier(
        models,
        _calibrate(examples.filter("set_aside"), calibration_models, reject_share),
    )


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Add language predictions to ``docs`` based only on ``text``, replacing any columns with the same names.

    ``lang_pred`` is the most likely language (ties go to the first by name), ``score`` is its probability among
    the known languages and ``cross_entropy`` is its bits per symbol. ``rejected`` flags texts that fit even that
    language poorly. Null texts, texts without letters, and all texts when there are no models are labelled
    ``und``, scored 0 and rejected.
    """
    scorer = partial(
        _predict_languages, list(identifier.models), identifier.calibration
    )
    return with_scores(docs, identifier.models, scorer, PREDICTION_SCHEMA)
