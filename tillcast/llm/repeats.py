"""Substring deduplication: remove passages that also occur in a document with a smaller id.

Each document is split into fixed-size blocks of about half the minimum repeat length, so every repeat contains a
full block of its source. The blocks are indexed, and every rolling window of that length probes the index. The
words around each hit are then compared, and the matches are merged into maximal exact repeats.

The texts are shuffled once, into shards. The index is partitioned into the same number of buckets, and each step
sends one row of arrays from a shard to a bucket or back:

1. Each shard sends its distinct window hashes, flagging those that are blocks.
2. Each bucket returns the anchors: blocks that match a window in another document.
3. The shard sends the deduplicated excerpts around its anchors.
4. The bucket extends the hits word by word and returns the earliest source of each match.
5. The shard merges consecutive matches and removes them from the text.

Document pairs are never materialised. A passage shared by many documents reaches a bucket once per shard. To avoid
skew, the excerpts of such a hot anchor are distributed across all buckets by a hash of their own content.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillcast.llm.arrays import (
    distinct,
    first_occurrence_indices,
    flatten,
    from_matrix,
    lengths_to_offsets,
    ranges,
    lengths_to_row_indices,
    row_sums,
    run_offsets,
    to_list_array,
    to_numpy,
    to_struct_array,
)
from tillcast.llm.frames import row_as_struct
from tillcast.llm.texts import Words, from_utf8_bytes, window_hashes
from tillcast.session import get_shuffle_partitions

MIN_WORDS = 50
SHARD_BYTES = 6 << 20

# A probe packs 30 bits of a window hash with these two flags. The high 32 bits of the hash select the bucket.
IS_BLOCK, IN_SEVERAL_DOCUMENTS = 1, 2
FLAG_BITS = 2

# An anchor is hot if it occurs in multiple documents in each of at least this many shards.
HOT_SHARDS = 16
IS_HOT = 1

ROUTE = "sender int, receiver int"
PROBES = f"{ROUTE}, probes array<int>"
ANCHORS = f"{ROUTE}, anchors array<int>"
# A message from a shard to itself, mapping each unsent duplicate excerpt to the identical one that was sent.
COPIES = "copies struct<places: array<int>, originals: array<int>, lengths: array<int>>"
EXCERPTS = f"{ROUTE}, places array<int>, doc_ids array<bigint>, first_words array<int>, excerpts string, {COPIES}"
MATCHES = f"{ROUTE}, places array<int>, lengths array<int>, source_ids array<bigint>, source_words array<int>, {COPIES}"
MATCH_COLUMNS = ("places", "lengths", "source_ids", "source_words")
RESULTS = (
    "n_words bigint, n_removed bigint, "
    "repeats array<struct<first_word: int, n_words: int, source_id: bigint, source_word: int>>"
)


def _pack_messages(
    sender: tuple, receivers: np.ndarray, **columns: np.ndarray
) -> pa.Table:
    """Build one row per receiver, containing its slice of each column. ``receivers`` must be sorted."""
    offsets = run_offsets(receivers)
    route = {
        "sender": np.full(len(offsets) - 1, sender[0].as_py()),
        "receiver": receivers[offsets[:-1]],
    }
    payload = {name: to_list_array(values, offsets) for name, values in columns.items()}
    return pa.table(
        {name: values.astype(np.int32) for name, values in route.items()} | payload
    )


def _unpack_messages(messages: pa.Table, name: str) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a column across all messages, returning the values and the sender of each."""
    values, counts = flatten(messages[name])
    return to_numpy(values), np.repeat(to_numpy(messages["sender"]), counts)


def _find_first_matching_windows(
    word_ids: np.ndarray, starts: np.ndarray, width: int
) -> np.ndarray:
    """Return the index in ``starts`` of each window's first occurrence. Hash matches are verified word by word."""
    hashes = window_hashes(word_ids.astype(np.uint64), width)
    earliest = np.zeros(len(starts), np.int64)
    unresolved = np.arange(len(starts))
    while len(unresolved):
        group_ids = distinct(hashes[starts[unresolved]])[1]
        earliest[unresolved] = unresolved[first_occurrence_indices(group_ids)][
            group_ids
        ]
        window_starts = starts[unresolved]
        candidate_starts = starts[earliest[unresolved]]
        is_collision = np.zeros(len(unresolved), bool)
        for offset in range(width):
            is_collision |= (
                word_ids[offset:][window_starts] != word_ids[offset:][candidate_starts]
            )
        unresolved = unresolved[is_collision]
    return earliest


class _Shard:
    """A shard's documents in deterministic order, so word positions are stable across steps and task retries."""

    def __init__(self, table: pa.Table):
        rows = table["row"].combine_chunks()
        keys = pa.table({name: rows.field(name) for name in ("doc_id", "text")})
        self.rows = rows.take(
            pc.sort_indices(keys, [("doc_id", "ascending"), ("text", "ascending")])
        )
        self.has_id = to_numpy(self.rows.field("doc_id").is_valid())
        self.doc_ids = to_numpy(self.rows.field("doc_id").fill_null(0)).astype(np.int64)
        self.words = Words.of(self.rows.field("text"))

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        counts = np.maximum(self.words.counts - width + 1, 0) * self.has_id
        return ranges(self.words.offsets[:-1], counts), counts

    def locate(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Convert shard-level word positions to row indices and word positions within those rows."""
        rows = np.searchsorted(self.words.offsets, places, side="right") - 1
        return rows, (places - self.words.offsets[rows]).astype(np.int32)

    def text_without(self, is_removed: np.ndarray) -> pa.Array:
        """Return the texts without the words flagged in ``is_removed`` and their trailing whitespace."""
        words, texts = self.words, self.rows.field("text")
        ends = np.append(words.starts[1:], len(words.data))[: len(is_removed)]
        ends = np.minimum(ends, np.repeat(words.byte_offsets[1:], words.counts))
        deltas = np.zeros(len(words.data) + 1, np.int8)
        deltas[words.starts[is_removed]] += 1
        deltas[ends[is_removed]] -= 1
        sizes = np.diff(words.byte_offsets) - row_sums(
            (ends - words.starts) * is_removed, words.offsets
        )
        remaining = from_utf8_bytes(
            words.data[np.cumsum(deltas[:-1], dtype=np.int8) == 0],
            lengths_to_offsets(sizes),
        )
        return pc.if_else(texts.is_valid(), remaining.cast(texts.type), texts)


@dataclass(frozen=True)
class _AnchorSearch:
    """The five deduplication steps. A passage is a window of ``min_words`` words, identified by its start position."""

    min_words: int
    buckets: int

    @property
    def block_words(self) -> int:
        return (self.min_words + 1) // 2

    def _keys(self, word_hashes: np.ndarray, width: int) -> np.ndarray:
        """Return one key per window, with the bucket in the high 32 bits and the unflagged probe in the low 32."""
        hashes = window_hashes(word_hashes, width)
        return (
            (hashes >> 32) % self.buckets << 32 | hashes << FLAG_BITS & 0xFFFFFFFF
        ).view(np.int64)

    def send_probes(self, sender: tuple, table: pa.Table) -> pa.Table:
        shard = _Shard(table)
        starts, counts = shard.windows(self.block_words)
        keys = self._keys(shard.words.hashes(), self.block_words)[starts]
        order = np.argsort(keys)
        group_starts = run_offsets(keys[order])[:-1]
        rows = lengths_to_row_indices(counts).astype(np.int32)[order]
        is_block = np.logical_or.reduceat(
            (ranges(0, counts) % self.block_words == 0)[order], group_starts
        )
        is_multi_doc = np.minimum.reduceat(rows, group_starts) != np.maximum.reduceat(
            rows, group_starts
        )
        probes = (
            keys[order[group_starts]]
            | is_block * IS_BLOCK
            | is_multi_doc * IN_SEVERAL_DOCUMENTS
        )
        return _pack_messages(sender, probes >> 32, probes=probes.astype(np.int32))

    def probe_index(self, bucket: tuple, messages: pa.Table) -> pa.Table:
        probes, senders = _unpack_messages(messages, "probes")
        keys = probes >> FLAG_BITS
        index = pa.array(keys[probes & IS_BLOCK > 0])
        blocks = to_numpy(pc.index_in(keys, index).fill_null(-1))
        hits = np.flatnonzero(blocks >= 0)
        blocks = blocks[hits]
        n_shards = np.bincount(blocks)[blocks]
        n_multi_doc_shards = np.bincount(
            blocks, probes[hits] & IN_SEVERAL_DOCUMENTS > 0
        )[blocks]
        # A block always matches itself, so require a hit from another shard or document.
        is_shared = (n_shards > 1) | (n_multi_doc_shards > 0)
        anchors = keys[hits] << FLAG_BITS | (
            n_multi_doc_shards >= HOT_SHARDS
        ) * np.int32(IS_HOT)
        return _pack_messages(
            bucket, senders[hits][is_shared], anchors=anchors[is_shared]
        )

    def _routes(
        self, shard: _Shard, messages: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the passages that contain an anchor, and their routing keys. Identical passages share a key.

        The key is the passage's smallest non-hot anchor, falling back to the hash of the passage itself.
        """
        flagged, buckets = _unpack_messages(messages, "anchors")
        probes = flagged.astype(np.int64) & 0xFFFFFFFF & -(1 << FLAG_BITS)
        buckets = buckets.astype(np.int64)
        order = np.lexsort([buckets, probes, flagged & IS_HOT])
        anchors = (buckets << 32 | probes)[order]
        n_cold = np.count_nonzero(flagged & IS_HOT == 0)

        word_hashes = shard.words.hashes()
        hits = pc.index_in(self._keys(word_hashes, self.block_words), pa.array(anchors))
        anchor_ranks = to_numpy(hits.fill_null(len(anchors)))
        min_ranks = anchor_ranks.copy()
        for offset in range(1, self.min_words - self.block_words + 1):
            np.minimum(
                min_ranks[:-offset], anchor_ranks[offset:], out=min_ranks[:-offset]
            )
        passages = shard.windows(self.min_words)[0]
        passages = passages[min_ranks[passages] < len(anchors)]
        selected_ranks = min_ranks[passages]
        routes = anchors[selected_ranks]
        is_hot = selected_ranks >= n_cold
        if is_hot.any():
            routes[is_hot] = self._keys(word_hashes, self.min_words)[passages[is_hot]]
        return passages.astype(np.int32), routes

    def send_excerpts(
        self, sender: tuple, table: pa.Table, messages: pa.Table
    ) -> pa.Table:
        """Send each distinct excerpt (a run of overlapping passages with the same routing key) to its bucket."""
        shard = _Shard(table)
        passages, routes = self._routes(shard, messages)
        runs = run_offsets(routes, passages - np.arange(len(passages)))
        order = np.argsort(routes[runs[:-1]] >> 32, kind="stable")
        starts = passages[runs[order]]
        buckets = routes[runs[order]] >> 32
        lengths = np.diff(runs)[order]
        n_words = lengths + self.min_words - 1
        excerpt_words = to_list_array(
            shard.words.strings().take(ranges(starts, n_words)),
            lengths_to_offsets(n_words),
        )

        # Identical excerpts share a routing key, so the first occurrence is in the document with the smallest id.
        excerpts, excerpt_ids = distinct(pc.binary_join(excerpt_words, " "))
        sent = first_occurrence_indices(excerpt_ids)
        rows, first_words = shard.locate(starts[sent])
        doc_ids = shard.doc_ids[rows]
        out = _pack_messages(
            sender,
            buckets[sent],
            places=starts[sent],
            doc_ids=doc_ids,
            first_words=first_words,
        )
        out = out.append_column(
            "excerpts",
            pc.binary_join(to_list_array(excerpts, run_offsets(buckets[sent])), "\n"),
        )

        originals = starts[sent][excerpt_ids]
        fields = {
            "places": starts,
            "originals": originals,
            "lengths": lengths.astype(np.int32),
        }
        copies = to_struct_array(
            **{
                name: from_matrix(col[starts != originals][None])
                for name, col in fields.items()
            }
        )
        copies_message = _pack_messages(
            sender, np.array([sender[0].as_py()])
        ).append_column("copies", copies)
        return pa.concat_tables([out, copies_message], promote_options="default")

    def extend_hits(self, bucket: tuple, messages: pa.Table) -> pa.Table:
        starts, senders = _unpack_messages(messages, "places")
        doc_ids = _unpack_messages(messages, "doc_ids")[0]
        first_words = _unpack_messages(messages, "first_words")[0]
        excerpts = flatten(pc.split_pattern(messages["excerpts"], "\n"))[0]
        words, n_words = flatten(pc.split_pattern(excerpts, " "))

        order = np.lexsort([first_words, doc_ids])
        counts = n_words[order] - self.min_words + 1
        excerpt = np.repeat(order, counts)
        offset = ranges(0, counts).astype(np.int32)
        earliest = _find_first_matching_windows(
            distinct(words)[1],
            lengths_to_offsets(n_words)[excerpt] + offset,
            self.min_words,
        )

        matched = np.flatnonzero(earliest != np.arange(len(earliest)))
        source = earliest[matched]
        runs = run_offsets(
            excerpt[matched],
            excerpt[source],
            source - matched,
            matched - np.arange(len(matched)),
        )
        order = np.argsort(senders[excerpt[matched[runs[:-1]]]], kind="stable")
        matched = matched[runs[order]]
        source = source[runs[order]]
        matches = _pack_messages(
            bucket,
            senders[excerpt[matched]],
            places=starts[excerpt[matched]] + offset[matched],
            lengths=np.diff(runs)[order].astype(np.int32),
            source_ids=doc_ids[excerpt[source]],
            source_words=first_words[excerpt[source]] + offset[source],
        )
        copies_message = messages.select(["sender", "receiver", "copies"]).drop_null()
        return pa.concat_tables([matches, copies_message], promote_options="default")

    def cut(self, table: pa.Table, messages: pa.Table) -> pa.Table:
        shard = _Shard(table)
        counts = shard.words.counts
        word_doc_ids = np.repeat(shard.doc_ids, counts)
        source_ids = word_doc_ids.copy()
        source_words = ranges(0, counts).astype(np.int32)
        positions, lengths, doc_ids, first_words = (
            _unpack_messages(messages, name)[0] for name in MATCH_COLUMNS
        )
        source_ids[ranges(positions, lengths)] = np.repeat(doc_ids, lengths)
        source_words[ranges(positions, lengths)] = ranges(first_words, lengths)
        positions, originals, lengths = (
            to_numpy(flatten(field)[0]) for field in messages["copies"].flatten()
        )
        for sources in (source_ids, source_words):
            sources[ranges(positions, lengths)] = sources[ranges(originals, lengths)]

        passages = np.flatnonzero(source_ids < word_doc_ids)
        runs = run_offsets(
            passages - np.arange(len(passages)),
            source_ids[passages],
            source_words[passages] - passages,
        )
        starts = passages[runs[:-1]]
        lengths = (np.diff(runs) + self.min_words - 1).astype(np.int32)
        rows, first_words = shard.locate(starts)
        repeats = to_struct_array(
            first_word=first_words,
            n_words=lengths,
            source_id=source_ids[starts],
            source_word=source_words[starts],
        )
        repeat_ends = np.zeros(len(word_doc_ids), np.int64)
        repeat_ends[starts] = starts + lengths
        is_removed = np.maximum.accumulate(repeat_ends) > np.arange(len(repeat_ends))

        columns = dict(zip(shard.rows.type.names, shard.rows.flatten())) | {
            "text": shard.text_without(is_removed),
            "n_words": counts,
            "n_removed": row_sums(is_removed, shard.words.offsets),
            "repeats": to_list_array(
                repeats, np.searchsorted(rows, np.arange(len(counts) + 1))
            ),
        }
        return pa.table(columns)


def remove_repeats(
    docs: DataFrame, min_words: int = MIN_WORDS, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove spans of at least ``min_words`` words that also occur in a document with a smaller ``doc_id``.

    All rows are returned. Words are compared exactly, on the original texts. Each span is removed with its trailing
    whitespace, and the rest of ``text`` is unchanged. Adds ``n_words`` (before removal), ``n_removed`` and
    ``repeats``, replacing columns with the same names. A repeat is a maximal span whose passages all first occur in
    one contiguous span of one source document.

    Null text stays null and has no words. Rows with the same id are not deduplicated against each other, nor is a
    document against itself. Rows with a null id keep their text and are never used as a source.

    Each task needs about 40 times ``shard_bytes`` of memory. Larger shards pack more probes into each shuffled row,
    so increase it with corpus size as far as executor memory allows. It does not affect the result.
    """
    if min_words < 1 or shard_bytes < 1:
        raise ValueError("min_words and shard_bytes must be positive")
    result_schema = StructType.fromDDL(RESULTS)
    docs = docs.drop(*result_schema.names)
    n_partitions = get_shuffle_partitions(docs.sparkSession)
    n_rows, n_bytes = docs.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    n_shards = max(
        math.ceil((n_bytes or 0) / shard_bytes), min(n_partitions, n_rows), 1
    )

    def group_by(df: DataFrame, key_col: str = "receiver") -> GroupedData:
        return df.repartitionById(n_partitions, key_col).groupBy(key_col)

    shard_id = F.pmod(F.xxhash64("doc_id", "text"), n_shards).cast("int")
    shards = group_by(
        docs.select(shard_id.alias("shard"), row_as_struct(docs).alias("row")), "shard"
    )
    search = _AnchorSearch(min_words, n_shards)
    probes = group_by(
        shards.applyInArrow(lambda key, rows: search.send_probes(key, rows), PROBES)
    )
    anchors = group_by(
        probes.applyInArrow(lambda key, msgs: search.probe_index(key, msgs), ANCHORS)
    )
    anchored = shards.cogroup(anchors)
    excerpts = group_by(
        anchored.applyInArrow(
            lambda key, rows, msgs: search.send_excerpts(key, rows, msgs), EXCERPTS
        )
    )
    matches = group_by(
        excerpts.applyInArrow(lambda key, msgs: search.extend_hits(key, msgs), MATCHES)
    )
    schema = StructType(docs.schema.fields + result_schema.fields)
    return shards.cogroup(matches).applyInArrow(
        lambda rows, msgs: search.cut(rows, msgs), schema
    )
