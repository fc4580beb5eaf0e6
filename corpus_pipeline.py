"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes the Spark session, the previous stage's output, and the data directory. Every stage except the last
preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm.frames import row_as_struct
from tillcast.llm.inputs import PIECE_MODEL_FILE, read_corpus_table, tokenizer_file
from tillcast.llm.mixing import mix_sources
from tillcast.llm.near_duplicates import drop_near_duplicates
from tillcast.llm.piece_model import PieceModel
from tillcast.llm.pieces import encode_documents
from tillcast.llm.quality_classifier import drop_low_quality, fit_quality_model
from tillcast.llm.repeats import remove_repeats
from tillcast.sources.outputs import OutputFolder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on ``labels``. Keep all documents if there are no labels."""
    return drop_low_quality(
        docs, fit_quality_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% five-word shingle similarity, keeping each group's lowest ID and all texts with no words."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words that also occur in a document with a lower ID.

    Modified documents get an updated ``n_chars``, or are dropped if no words remain. All other rows are unchanged,
    including those with null or empty text.
    """
    deduplicated_df = remove_repeats(
        docs.select("doc_id", "text", row_as_struct(docs.drop("text")).alias("rest"))
    )
    is_modified = F.col("n_removed") > 0
    columns = {name: F.col("rest")[name] for name in docs.columns} | {
        "text": F.col("text")
    }
    if "n_chars" in columns:
        columns["n_chars"] = F.when(is_modified, F.length("text")).otherwise(
            columns["n_chars"]
        )
    retained_df = deduplicated_df.filter(
        ~is_modified | (F.col("n_removed") < F.col("n_words"))
    )
    return retained_df.select(*(column.alias(name) for name, column in columns.items()))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, returning one row per sample. Drop texts with no words."""
    return mix_sources(
        docs.select("doc_id", "text", "source", row_as_struct(docs).alias("given"))
    ).select("given.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with SentencePiece token IDs, with a round-trip decoding check. Null text yields null IDs."""
    return encode_documents(
        docs, PieceModel.load(tokenizer_file(PIECE_MODEL_FILE))
    ).drop("text")


PIPELINE_STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_duplicates", keep_one_of_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result to ``output_dir`` as Parquet for the next stage to read."""
    outputs = OutputFolder.at(spark, output_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        docs = outputs.write_table(name, stage(spark, docs, sf_dir))
    return docs
