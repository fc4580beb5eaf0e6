"""Helpers for reading corpus tables and locating tokenizer files."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm.frames import set_conf_if_unset
from tillcast.llm.texts import BATCH_BYTES
from tillcast.sources.tables import read_as_stored, require_columns

REQUIRED_COLUMNS = {
    "documents": ("doc_id", "text"),
    "labels": ("doc_id", "quality"),
    "embeddings": ("vec_id", "embedding"),
}

PIECE_MODEL_FILE = "piece_bpe_32k.model"
RANK_FILE = "byte_bpe_50k.tiktoken"

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read all columns of a corpus table, failing if a required column is missing.

    Python processing holds several off-heap copies of each text batch, so the Arrow batch size is set below
    Spark's default unless it is already configured on the session.
    """
    set_conf_if_unset(spark, ARROW_BATCH_BYTES_KEY, BATCH_BYTES)
    df = read_as_stored(spark, data_dir, table_name)
    require_columns(df, REQUIRED_COLUMNS[table_name], table_name)
    return df


def tokenizer_file(name: str) -> str:
    """Return the path to a vocabulary file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise FileNotFoundError(
            f"Pass the path of a vocabulary, or set TOKENIZER_DIR to the folder that holds {name}"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def assign_fold(num_folds: int) -> Column:
    """Assign each document to a fold using the CRC32 of its ID, so other tools can reproduce the split."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
