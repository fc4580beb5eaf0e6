import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import split
from tests.support import assert_same_rows, create_df
from tillcast.llm.frames import checkpoint_compacted, deduplicate_by_key
from tillcast.llm.texts import Words, code_points

text_batches = st.lists(
    st.none() | st.text("aaaaab \t\n\x0b\x00é 😀", max_size=40), max_size=8
)


@settings(deadline=None, database=None)
@given(text_batches)
def test_sliced_batch_splits_into_words_with_consistent_collision_free_hashes(texts):
    words = Words.of(pa.array(["left out", *texts], pa.string())[1:])
    expected = [word for text in texts for word in split(text)]
    assert words.strings().to_pylist() == expected
    assert words.counts.tolist() == [len(split(text)) for text in texts]
    hashes = words.hashes().tolist()
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


@settings(deadline=None, database=None)
@given(text_batches)
def test_code_points_round_trip(texts):
    codes, offsets = code_points(pa.array(texts, pa.string()))
    assert ["".join(map(chr, codes[a:b])) for a, b in zip(offsets, offsets[1:])] == [
        text or "" for text in texts
    ]


def test_deduplicate_by_key_preserves_rows_with_null_keys(spark):
    rows = [(1, "a", 0), (1, "a", 0), (2, "b", 0), (None, "c", 0), (None, "c", 0)]
    assert_same_rows(
        deduplicate_by_key(
            create_df(spark, rows, "k int, v string, row int"), "k", "v"
        ),
        rows[1:],
    )


def test_compacted_partition_count_scales_with_rows_and_is_at_least_two(spark):
    small_df, large_df = (
        checkpoint_compacted(spark.range(n, numPartitions=20), rows_per_task=100)
        for n in (3, 800)
    )
    assert [(df.count(), df.rdd.getNumPartitions()) for df in (small_df, large_df)] == [
        (3, 2),
        (800, 10),
    ]
