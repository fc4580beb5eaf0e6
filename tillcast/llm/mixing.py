"""Temperature mixing: flatten the sources' token shares, and fill each source's part of a token budget.

A source's weight is its share raised to an exponent between 0 (all sources alike) and 1 (as found), normalised.
Its documents are hashed into blocks, and it is read block by block in a new permutation for every epoch, until
its budget is spent. All that a document needs to know is where its source stops, so no text is shuffled.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.columns import ColumnOrName, as_column
from tillcast.llm.arrays import to_numpy
from tillcast.llm.frames import row_as_struct, words
from tillcast.operators.joins import broadcast_or_salted_join
from tillcast.session import checkpoint

BISECTION_STEPS = 50
RESULT_COLUMNS = ("n_tokens", "source_weight", "epoch", "mix_position")


@dataclass(frozen=True)
class MixTarget:
    """What the mix should look like.

    ``entropy`` is that of the weights, as a share of the most that so many sources can have. ``max_epochs`` is
    how often any source may be repeated, and wins where the two conflict. ``budget`` is the size of the mix, as
    a multiple of the corpus's tokens. At 1, only a source that weighs less than its share loses documents.
    """

    entropy: float = 0.98
    max_epochs: float = 2.0
    budget: float = 1.0

    def __post_init__(self):
        if not 0 <= self.entropy <= 1 or not 0 < self.budget <= self.max_epochs:
            raise ValueError(
                "entropy must be from 0 to 1, and budget positive and at most max_epochs"
            )


def _bisect(holds: Callable[[float], bool], sure: float, wanted: float) -> float:
    """The value nearest to ``wanted`` at which a monotone condition holds, given that it holds at ``sure``."""
    if holds(wanted):
        return wanted
    for _ in range(BISECTION_STEPS):
        middle = (sure + wanted) / 2
        sure, wanted = (middle, wanted) if holds(middle) else (sure, middle)
    return sure


def solve_exponent(sizes: np.ndarray, counts: np.ndarray, target: MixTarget) -> float:
    """The exponent for ``counts[i]`` sources of ``sizes[i]`` tokens each: the least flattening that will do."""
    shares = sizes / (sizes @ counts)

    def weights(exponent: float) -> np.ndarray:
        return shares**exponent / (shares**exponent @ counts)

    def is_even_enough(exponent: float) -> bool:
        return -(
            weights(exponent) * np.log(weights(exponent))
        ) @ counts >= target.entropy * np.log(counts.sum())

    def repeats_little_enough(exponent: float) -> bool:
        return (target.budget * weights(exponent) / shares).max() <= target.max_epochs

    return max(
        _bisect(is_even_enough, sure=0.0, wanted=1.0),
        _bisect(repeats_little_enough, sure=1.0, wanted=0.0),
    )


def _plan_source_sampling(drawn: DataFrame, target: MixTarget) -> DataFrame:
    """Per source: its weight, its blocks, its whole epochs, and the tokens that the epoch after them must give."""
    totals = drawn.groupBy("source_key").agg(
        F.sum("n_tokens").alias("size"), F.count("*").alias("documents")
    )
    sources = checkpoint(totals)
    # Distinct sizes add up to no more than the corpus, so there are fewer than the root of twice its tokens.
    histogram = sources.groupBy("size").count().toArrow().sort_by("size")
    sizes = to_numpy(histogram["size"]).astype(float)
    counts = to_numpy(histogram["count"])
    exponent = solve_exponent(sizes, counts, target) if len(sizes) else 1.0

    weight = F.pow("size", exponent) / float(sizes**exponent @ counts)
    budget = F.round(weight * target.budget * float(sizes @ counts)).cast("long")
    return sources.select(
        "source_key",
        weight.alias("source_weight"),
        # About as many blocks as documents in a block, so that neither list is long enough to burden a task.
        F.pow(2, F.ceil(F.log2("documents") / 2)).cast("long").alias("blocks"),
        F.floor(budget / F.col("size")).cast("int").alias("last_epoch"),
        (budget % F.col("size")).alias("wanted"),
    )


def _epoch_position(epoch: Column, seed: int) -> Column:
    """Where a document is read in an epoch: its block's turn, plus a fraction for its order within the block."""
    blocks = F.col("blocks")
    factor, shift = (
        F.pmod(F.xxhash64(F.lit(seed), "source_key", epoch, F.lit(use)), blocks)
        for use in (0, 1)
    )
    # An odd factor permutes the numbers below a power of two.
    turn = F.pmod(factor.bitwiseOR(1) * F.pmod("draw", blocks) + shift, blocks)
    return turn + F.shiftrightunsigned("draw", 32) / float(1 << 32)


def _compute_last_epoch_cutoffs(
    drawn: DataFrame, plan: DataFrame, seed: int
) -> DataFrame:
    """Per source, the place in its last epoch from which on documents are left out."""
    placed = broadcast_or_salted_join(drawn, plan, "source_key", ["draw"], "inner")
    placed = placed.withColumn(
        "place", _epoch_position(F.col("last_epoch"), seed)
    ).withColumn("turn", F.floor("place"))

    def with_start(rows: DataFrame, order: str, *carried: str) -> DataFrame:
        totals = rows.groupBy("source_key", order, *carried).agg(
            F.sum("n_tokens").alias("n_tokens")
        )
        so_far = F.sum("n_tokens").over(Window.partitionBy("source_key").orderBy(order))
        return totals.withColumn("start", so_far - F.col("n_tokens"))

    turns = with_start(placed, "turn", "wanted").withColumn(
        "rest", F.col("wanted") - F.col("start")
    )
    last_turn = turns.filter(F.col("rest").between(0, F.col("n_tokens") - 1)).select(
        "source_key", "turn", "rest"
    )
    last_block = with_start(
        placed.join(last_turn, ["source_key", "turn"]), "place", "turn", "rest"
    )
    left_out = F.col("start") + F.col("n_tokens") / 2 > F.col("rest")
    stop = F.min(F.when(left_out, F.col("place")).otherwise(F.col("turn") + 1))
    return last_block.groupBy("source_key").agg(stop.alias("stop"))


def mix_sources(
    docs: DataFrame,
    target: MixTarget = MixTarget(),
    tokens: ColumnOrName | None = None,
    seed: int = 0,
) -> DataFrame:
    """The mix: each row of ``docs`` once for every epoch that reads it, which may be none.

    ``tokens`` is a row's size, by default its number of words. Each source meets its budget to within half a
    document. The result has these columns more, in place of any of the same names: ``n_tokens``,
    ``source_weight``, ``epoch`` (from 0) and ``mix_position`` (from 0 to 1). Sorted by the last, every stretch
    of the mix holds the sources in about their weights.

    A null source is a source of its own. Rows without tokens, null texts among them, fill no budget and are left
    out. Rows that agree in source, id and size are taken or left together. The same ``seed`` gives the same mix
    however the rows are partitioned.
    """
    n_tokens = (F.size(words("text")) if tokens is None else as_column(tokens)).cast(
        "long"
    )
    source_key = F.to_json(F.struct("source")).alias("source_key")
    row = row_as_struct(docs.drop(*RESULT_COLUMNS)).alias("row")
    # As a generator, the size is computed once and not again for the filter on it.
    sized = docs.select(
        row, source_key, F.explode(F.array(n_tokens)).alias("n_tokens")
    ).filter(F.col("n_tokens") > 0)
    rows = sized.withColumn("draw", F.xxhash64(F.lit(seed), "row.doc_id", "n_tokens"))

    drawn = checkpoint(rows.drop("row"))
    plan = _plan_source_sampling(drawn, target)
    stops = checkpoint(
        plan.join(_compute_last_epoch_cutoffs(drawn, plan, seed), "source_key")
    )

    copies = broadcast_or_salted_join(rows, stops, "source_key", ["draw"], "inner")
    copies = copies.withColumn("epoch", F.explode(F.sequence(F.lit(0), "last_epoch")))
    epoch, last_epoch, blocks, stop = map(
        F.col, ("epoch", "last_epoch", "blocks", "stop")
    )
    place = _epoch_position(epoch, seed)
    read = copies.filter((epoch < last_epoch) | (place < stop))
    mix = read.withColumn(
        "mix_position", (epoch * blocks + place) / (last_epoch * blocks + stop)
    )
    return mix.select("row.*", *RESULT_COLUMNS)
