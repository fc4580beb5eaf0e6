from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_TEXTS, generate_text, split, stored
from tests.support import create_df, collect_rows

COPY, NEAR_COPY, QUOTING = 10_000, 10_001, 10_002
WORKING_COLUMNS = "label quality statistics count kept piece row rest given shard n_removed draw n_tokens".split()


@pytest.fixture(scope="module")
def stages(spark, small, tmp_path_factory):
    """Run the pipeline on the sample corpus plus synthetic documents. Return the input and each stage's output."""
    docs, high_quality_ids = stored(small, "documents"), {
        row["doc_id"] for row in stored(small, "labels") if row["quality"]
    }
    source_doc, filler_doc = [
        row
        for row in docs
        if row["doc_id"] in high_quality_ids and len(split(row["text"])) > 400
    ][:2]
    text_with_quote = " ".join(
        [*reversed(split(filler_doc["text"])), *split(source_doc["text"])[100:160]]
    )
    injected_texts = [
        source_doc["text"],
        source_doc["text"] + " More.",
        text_with_quote,
        *EDGE_CASE_TEXTS,
    ]
    docs += [
        source_doc | {"doc_id": COPY + n, "text": text, "n_chars": len(text or "")}
        for n, text in enumerate(injected_texts)
    ]
    docs += [docs[5], dict.fromkeys(source_doc)]
    docs = [row | {"score": 1, "n_words": 2, "epoch": 3, "rest": 4} for row in docs]

    data_dir = tmp_path_factory.mktemp("corpus")
    pq.write_table(pa.Table.from_pylist(docs), data_dir / "documents.parquet")
    (data_dir / "labels.parquet").symlink_to(f"{small}/labels.parquet")
    corpus_pipeline.run(spark, str(data_dir), str(data_dir / "out"))
    return [
        docs,
        *(
            pq.read_table(data_dir / "out" / name).to_pylist()
            for name, _ in corpus_pipeline.PIPELINE_STAGES
        ),
    ]


def ids(rows):
    return {row["doc_id"] for row in rows}


def test_each_stage_consumes_previous_stage_output(stages):
    assert all(ids(after) <= ids(before) for before, after in zip(stages, stages[1:]))
    for rows in stages[1:-1]:
        assert list(rows[0]) == list(stages[0][0])
        assert {
            (row["score"], row["n_words"], row["epoch"], row["rest"]) for row in rows
        } == {(1, 2, 3, 4)}


def test_quality_filter_agrees_with_labels(stages, small):
    for label in (0, 1):
        labelled_ids = ids(
            row for row in stored(small, "labels") if row["quality"] == label
        )
        assert len(labelled_ids & ids(stages[1])) / len(labelled_ids) == pytest.approx(
            label, abs=0.07
        )


def test_removes_duplicates_and_repeated_passages(stages):
    assert {COPY, NEAR_COPY} <= ids(stages[1]) - ids(stages[2])
    before, after = ({row["doc_id"]: row for row in rows} for rows in stages[2:4])
    assert split(after[QUOTING]["text"]) == split(before[QUOTING]["text"])[:-60]
    assert after[QUOTING]["n_chars"] == len(after[QUOTING]["text"])
    assert sum(row == before[doc_id] for doc_id, row in after.items()) > 0.9 * len(
        before
    )


def test_mix_meets_budget_and_is_fully_tokenized(stages):
    before, after = (
        sum(len(split(row["text"])) for row in rows) for rows in stages[3:5]
    )
    assert after / before == pytest.approx(1.0, abs=0.02)
    assert len(stages[5]) == len(stages[4]) and all(
        row["round_trip"] and row["token_ids"] for row in stages[5]
    )


@pytest.mark.parametrize("stage", dict(corpus_pipeline.PIPELINE_STAGES))
def test_each_stage_handles_edge_case_rows_and_column_name_collisions(
    spark, tiny, stage
):
    long_text = generate_text(0, 150_000)
    rows = [
        (COPY + n, text, None, None, None)
        for n, text in enumerate([*EDGE_CASE_TEXTS, long_text, long_text])
    ]
    rows += [rows[3], (None, "no id", "en", "web", 5), (None,) * 5]
    input_df = create_df(
        spark, rows, f"{DOCS_SCHEMA}, lang string, source string, n_chars bigint"
    )
    docs = input_df.withColumns(dict.fromkeys(WORKING_COLUMNS, F.lit("mine")))

    result = dict(corpus_pipeline.PIPELINE_STAGES)[stage](spark, docs, tiny)

    output_counts = Counter(row[0] for row in collect_rows(result.select("doc_id")))
    dropped_counts = Counter(row[0] for row in rows) - output_counts
    long_duplicate_id = COPY + len(EDGE_CASE_TEXTS) + 1
    if stage == "source_mix":
        assert {COPY, COPY + 1, COPY + 2} <= dropped_counts.keys() and output_counts
    else:
        expected = {
            "near_duplicates": [long_duplicate_id, COPY + 3],
            "repeated_passages": [long_duplicate_id],
        }
        assert (
            dropped_counts == Counter(expected.get(stage))
            and output_counts.total() == len(rows) - dropped_counts.total()
        )
    if stage != "sentencepiece":
        assert result.dtypes == docs.dtypes
        assert set(collect_rows(result.select(*WORKING_COLUMNS))) == {
            ("mine",) * len(WORKING_COLUMNS)
        }


def test_no_documents(spark, tiny, tmp_path):
    for name in ("documents", "labels"):
        pq.write_table(
            pq.read_table(f"{tiny}/{name}.parquet").slice(0, 0),
            tmp_path / f"{name}.parquet",
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
