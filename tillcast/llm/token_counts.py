"""Exact token counts that are updated incrementally on edits, without re-encoding whole documents.

A byte-level BPE tokenizer first splits text into pre-tokens and encodes each independently. A document is therefore
stored as segments of whole pre-tokens, indexed by a segment tree of character and token counts. An edit looks up the
affected segments in the tree, re-encodes only those, and updates the sums in their ancestors.
"""

import base64
from collections.abc import Iterable
from functools import cached_property
from pathlib import Path

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.columns import ColumnOrName
from tillcast.llm.texts import map_texts
from tillcast.operators.joins import salted_lookup_join

# The pre-tokenization pattern of the GPT-2 family of vocabularies.
PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Matches a character that always ends a pre-token, given the next character and regardless of any other context.
SAFE_BOUNDARY_PATTERN = regex.compile(r"\S(?=[ \n])|[\p{L}\p{N}](?=\p{P})")

SEGMENT_CHARS = 256

TREE_SCHEMA = "struct<chars: array<int>, tokens: array<int>>"
TREE_ARROW_TYPE = pa.struct(
    {"chars": pa.list_(pa.int32()), "tokens": pa.list_(pa.int32())}
)
EDIT_RESULT_SCHEMA = (
    f"struct<text: string, count_tree: {TREE_SCHEMA}, reencoded_chars: bigint>"
)
EDIT_RESULT_ARROW_TYPE = pa.struct(
    {"text": pa.string(), "count_tree": TREE_ARROW_TYPE, "reencoded_chars": pa.int64()}
)


class TokenCounter:
    """Counts tokens using a ``.tiktoken`` rank file, which is read on the driver."""

    def __init__(self, path: str):
        entries = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in entries}

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "counter",
            pat_str=PRE_TOKEN_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )

    def count_each(self, texts: Iterable[str]) -> list[int]:
        return [len(tokens) for tokens in map(self._encoding.encode_ordinary, texts)]


def _split_segments(text: str, min_chars: int) -> list[str]:
    """Split ``text`` at safe boundaries into segments of at least ``min_chars``; the last may be shorter."""
    segments, start = [], 0
    while start < len(text):
        boundary = SAFE_BOUNDARY_PATTERN.search(text, start + min_chars - 1)
        end = boundary.end() if boundary else len(text)
        segments.append(text[start:end])
        start = end
    return segments


def _build_segment_tree(leaves: list[int]) -> list[int]:
    """Build a sum tree rooted at index 1: node ``n`` sums ``2n`` and ``2n + 1``, and leaves fill the second half."""
    capacity = 1 << max(len(leaves) - 1, 0).bit_length()
    nodes = [0] * capacity + leaves + [0] * (capacity - len(leaves))
    for node in range(capacity - 1, 0, -1):
        nodes[node] = nodes[2 * node] + nodes[2 * node + 1]
    return nodes


class SegmentedText:
    """A text with a segment tree of its character and token counts."""

    def __init__(
        self,
        text: str,
        tree: dict | None,
        counter: TokenCounter,
        segment_chars: int = SEGMENT_CHARS,
    ):
        """Reuse ``tree`` if it matches the text's length; otherwise encode the whole text."""
        self.text = text
        self.counter = counter
        self.segment_chars = segment_chars
        self.encoded_chars = 0
        if tree and tree["chars"][1] == len(text):
            self.chars = tree["chars"]
            self.tokens = tree["tokens"]
        else:
            self.chars, self.tokens = map(
                _build_segment_tree, self._encode(text, segment_chars)
            )

    @property
    def tree(self) -> dict:
        return {"chars": self.chars, "tokens": self.tokens}

    @property
    def n_tokens(self) -> int:
        return self.tokens[1]

    def replace(self, start: int, length: int, replacement: str) -> None:
        """Replace ``length`` characters at ``start`` with ``replacement``, clamping the range to the text."""
        start = min(max(start, 0), len(self.text))
        end = min(start + max(length, 0), len(self.text))
        # Include one character of context on each side so that the region's boundaries remain safe.
        first_leaf, region_start = self._leaf_at(start - 1)
        last_leaf, last_start = self._leaf_at(min(end, len(self.text) - 1))
        region = (
            self.text[region_start:start]
            + replacement
            + self.text[end : last_start + self.chars[last_leaf]]
        )
        self.text = self.text[:start] + replacement + self.text[end:]

        num_leaves = last_leaf - first_leaf + 1
        fits_in_place = len(region) <= 2 * self.segment_chars * num_leaves
        segment_counts = self._encode(
            region,
            len(region) // num_leaves + 1 if fits_in_place else self.segment_chars,
        )
        for nodes, values in zip((self.chars, self.tokens), segment_counts):
            if len(values) <= num_leaves:
                self._set_leaves(
                    nodes, first_leaf, values + [0] * (num_leaves - len(values))
                )
            else:
                # A segment has tokens if and only if it has characters, so both trees drop the same empty leaves.
                spliced = (
                    nodes[len(nodes) // 2 : first_leaf]
                    + values
                    + nodes[last_leaf + 1 :]
                )
                nodes[:] = _build_segment_tree([value for value in spliced if value])

    def replace_all(self, edits: Iterable[tuple[int, int, str]]) -> None:
        """Apply a batch of replacements whose offsets all refer to the text before this call."""
        original_length, cursor = len(self.text), 0
        for start, length, replacement in sorted(
            {edit for edit in edits if 0 <= edit[0] <= original_length}
        ):
            edit_start = max(start, cursor)
            cursor = min(max(start + length, cursor), original_length)
            self.replace(
                edit_start + len(self.text) - original_length,
                cursor - edit_start,
                replacement,
            )

    def _encode(self, text: str, min_chars: int) -> tuple[list[int], list[int]]:
        self.encoded_chars += len(text)
        segments = _split_segments(text, min_chars)
        return [len(segment) for segment in segments], self.counter.count_each(segments)

    def _leaf_at(self, offset: int) -> tuple[int, int]:
        """Return the leaf containing ``offset`` and its segment's start. Negative offsets map to the first leaf."""
        node, start = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if offset >= start + self.chars[node]:
                node, start = node + 1, start + self.chars[node]
        return node, start

    @staticmethod
    def _set_leaves(nodes: list[int], first: int, values: list[int]) -> None:
        last = first + len(values) - 1
        nodes[first : last + 1] = values
        while first > 1:
            first, last = first // 2, last // 2
            for node in range(first, last + 1):
                nodes[node] = nodes[2 * node] + nodes[2 * node + 1]


def _root_count(tree: Column) -> Column:
    return tree["tokens"][1].cast("long")


def count_tokens(
    docs_df: DataFrame, counter: TokenCounter, segment_chars: int = SEGMENT_CHARS
) -> DataFrame:
    """Add ``n_tokens`` and the ``count_tree`` used by :func:`apply_edits` to every document.

    Existing columns with these names are overwritten. Null and empty texts have 0 tokens, and special token strings
    are encoded as ordinary text.
    """

    def build_trees(texts: pa.Array) -> pa.Array:
        documents = (
            SegmentedText(text or "", None, counter, segment_chars)
            for text in texts.to_pylist()
        )
        return pa.array([document.tree for document in documents], TREE_ARROW_TYPE)

    tree = map_texts(build_trees, "text", TREE_SCHEMA)
    return docs_df.withColumns({"count_tree": tree, "n_tokens": _root_count(tree)})


def with_edits(docs_df: DataFrame, edits_df: DataFrame) -> DataFrame:
    """Left join each document to its edits, collected into the ``edits`` array that :func:`apply_edits` expects.

    ``edits_df`` has ``doc_id``, ``edit_no``, ``start``, ``length`` and ``replacement``. Edits are deduplicated by
    document and start offset, keeping the highest ``edit_no``, then the longest. This bounds the array at one edit
    per offset, even for a hot key. Out-of-range edits are ignored, and an existing ``edits`` column is overwritten.
    """
    latest_edit = F.max(F.struct("edit_no", "length", "replacement")).alias("latest")
    latest_df = edits_df.groupBy("doc_id", "start").agg(latest_edit)
    sizes_df = docs_df.groupBy("doc_id").agg(
        F.coalesce(F.max(F.length("text")), F.lit(0)).alias("size")
    )
    valid_df = salted_lookup_join(
        latest_df, sizes_df, "doc_id", ["start"], "inner"
    ).filter(F.col("start").between(0, F.col("size")))
    edits_array = F.collect_list(
        F.struct("start", "latest.length", "latest.replacement")
    ).alias("edits")
    return docs_df.drop("edits").join(
        valid_df.groupBy("doc_id").agg(edits_array), "doc_id", "left"
    )


def apply_edits(
    counted_df: DataFrame,
    edits: ColumnOrName,
    counter: TokenCounter,
    segment_chars: int = SEGMENT_CHARS,
) -> DataFrame:
    """Apply edits to documents, updating ``text``, ``count_tree`` and ``n_tokens`` and adding ``reencoded_chars``.

    ``edits`` is an array of ``start``, ``length`` and ``replacement``. Offsets are zero-based character positions in
    the text as last counted, as produced by a diff or span search, so edit order does not matter. Overlapping edits
    replace the union of their ranges. Rows are processed independently, without a shuffle.

    Duplicate edits apply once, and edits that start before 0 or past the end of the text are ignored. A null length
    is 0 and a null replacement is empty. A null text is treated as empty, and stays null if the result is empty.
    """

    def normalize_edit(edit: Column) -> Column:
        return F.struct(
            F.coalesce(edit["start"].cast("long"), F.lit(-1)).alias("start"),
            F.greatest(edit["length"].cast("long"), F.lit(0)).alias("length"),
            F.coalesce(F.make_valid_utf8(edit["replacement"]), F.lit("")).alias(
                "replacement"
            ),
        )

    def edit_row(
        text: str | None, tree: dict | None, row_edits: list[dict] | None
    ) -> dict:
        document = SegmentedText(text or "", tree, counter, segment_chars)
        document.replace_all(tuple(edit.values()) for edit in row_edits or ())
        edited_text = document.text if text or document.text else text
        return {
            "text": edited_text,
            "count_tree": document.tree,
            "reencoded_chars": document.encoded_chars,
        }

    def edit_batch(*columns: pa.Array) -> pa.Array:
        return pa.array(
            list(map(edit_row, *(column.to_pylist() for column in columns))),
            EDIT_RESULT_ARROW_TYPE,
        )

    edited = map_texts(
        edit_batch,
        "text",
        EDIT_RESULT_SCHEMA,
        beside=("count_tree", F.transform(edits, normalize_edit)),
    )
    result_columns = {name: edited[name] for name in EDIT_RESULT_ARROW_TYPE.names}
    return counted_df.withColumns(
        result_columns | {"n_tokens": _root_count(edited["count_tree"])}
    )
