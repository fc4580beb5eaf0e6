"""Score texts with character models, either in task memory or by joining to a model table.

A model table is queried once per distinct n-gram. The probabilities are joined to the text batches that contain
the n-gram, so a task only holds what its own batch needs. Both strategies produce the same scores.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillcast.llm.arrays import run_offsets, to_matrix, to_numpy
from tillcast.llm.frames import row_as_struct
from tillcast.llm.kneser_ney import (
    Models,
    ModelTable,
    bits_per_symbol,
    cross_entropies,
    ngram_keys,
)
from tillcast.llm.texts import map_texts
from tillcast.session import checkpoint

SLICE_BYTES = 2 << 20

# A batch receives one probability per distinct n-gram and language, so more languages mean smaller batches.
BATCH_PROBABILITIES = 8 << 20

# Maps a text-by-model cross-entropy matrix and per-text symbol counts to one struct per text.
Scorer = Callable[[np.ndarray, np.ndarray], pa.Array]


def _broadcast_first_number(texts: pa.Array, numbers: pa.Array) -> pa.Array:
    return numbers.take(np.zeros(len(texts), int))


def _extract_batch_ngrams(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in parts:
        for start, end in pairwise(run_offsets(to_numpy(part["batch"])).tolist()):
            keys = pc.unique(ngram_keys(part["text"][start:end])[0])
            yield pa.record_batch(
                {"batch": pa.repeat(part["batch"][start], len(keys)), "key": keys}
            )


def _score_by_join(
    docs: DataFrame, models: ModelTable, scorer: Scorer, result_type: str
) -> DataFrame:
    """Score ``docs`` by joining to the model table. Returns each input as a ``row`` struct with its ``result``."""
    n_languages = len(models)

    def score_batch(texts: pa.Table, ngram_probs: pa.Table) -> pa.Table:
        keys, offsets = ngram_keys(texts["text"].combine_chunks())
        indices = to_numpy(pc.index_in(keys, ngram_probs["key"].combine_chunks()))
        entropies = bits_per_symbol(
            to_matrix(ngram_probs["probabilities"], n_languages).T, indices, offsets
        )
        return pa.table(
            {"number": texts["number"], "result": scorer(entropies, np.diff(offsets))}
        )

    docs_with_ids = docs.select(
        row_as_struct(docs).alias("row"),
        F.monotonically_increasing_id().alias("number"),
    )
    batch_id = map_texts(
        _broadcast_first_number,
        "row.text",
        "bigint",
        min(SLICE_BYTES, BATCH_PROBABILITIES // n_languages),
        ["number"],
    )
    # Checkpoint so that every downstream branch sees the same row ids and batch ids.
    batched_docs = checkpoint(docs_with_ids.withColumn("batch", batch_id))
    texts = batched_docs.select(
        "batch", "number", F.make_valid_utf8("row.text").alias("text")
    )

    batch_ngrams = texts.mapInArrow(_extract_batch_ngrams, "batch bigint, key bigint")
    ngram_probs = batch_ngrams.join(models.probabilities(batch_ngrams), "key")
    cogrouped = texts.groupBy("batch").cogroup(ngram_probs.groupBy("batch"))
    return batched_docs.join(
        cogrouped.applyInArrow(score_batch, f"number bigint, result {result_type}"),
        "number",
    )


def with_scores(
    docs: DataFrame, models: Models, scorer: Scorer, result_type: str
) -> DataFrame:
    """Add the fields that ``scorer`` returns for each ``text`` to ``docs``, replacing columns with the same names."""
    field_names = StructType.fromDDL(result_type).names
    if isinstance(models, ModelTable):
        columns = {name: F.col("row")[name] for name in docs.columns} | {
            name: F.col("result")[name] for name in field_names
        }
        scored = _score_by_join(docs, models, scorer, result_type)
        return scored.select(*(column.alias(name) for name, column in columns.items()))
    result = map_texts(
        lambda texts: scorer(*cross_entropies(models.values(), texts)),
        "text",
        result_type,
        SLICE_BYTES,
    )
    return docs.withColumns({name: result[name] for name in field_names})
