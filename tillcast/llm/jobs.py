"""Corpus jobs. Each job applies one operator to a full table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm.frames import words
from tillcast.llm.inputs import (
    PIECE_MODEL_FILE,
    RANK_FILE,
    assign_fold,
    read_corpus_table,
    tokenizer_file,
)
from tillcast.llm.language_id import fit_language_identifier, identify_languages
from tillcast.llm.minhash import SimilarityConfig
from tillcast.llm.mixing import MixTarget, mix_sources
from tillcast.llm.near_duplicates import near_duplicate_components
from tillcast.llm.neighbours import CurveSearchConfig, nearest_neighbours
from tillcast.llm.piece_model import PieceModel
from tillcast.llm.pieces import encode_documents
from tillcast.llm.quality_classifier import (
    KEEP_THRESHOLD,
    classify_quality,
    fit_quality_model,
)
from tillcast.llm.quality_rules import (
    MIN_LOG_RATIO,
    apply_quality_rules,
    fit_log_ratios,
)
from tillcast.llm.repeats import SHARD_BYTES, remove_repeats
from tillcast.llm.revisits import resolve_revisits
from tillcast.llm.token_counts import TokenCounter, count_tokens
from tillcast.llm.warc import parse_records, read_archives


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = KEEP_THRESHOLD
) -> DataFrame:
    """Score the quality of every document. One fifth are flagged ``held_out`` to evaluate the classifier."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = assign_fold(5) == 0
    model = fit_quality_model(
        docs.filter(~held_out), read_corpus_table(spark, data_dir, "labels")
    )
    return classify_quality(docs, model, threshold).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def quality_rule_verdicts(
    spark: SparkSession, data_dir: str, threshold: float = MIN_LOG_RATIO
) -> DataFrame:
    """Check every document's length, repetition and similarity to the documents labelled as high quality."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    positive_labels = read_corpus_table(spark, data_dir, "labels").filter(
        F.col("quality") == 1
    )
    return apply_quality_rules(
        docs, fit_log_ratios(docs, positive_labels), threshold
    ).drop("text")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document. One third are ``held_out`` from training to evaluate the models."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = assign_fold(3) == 1
    identifier = fit_language_identifier(docs.filter(~held_out))
    return identify_languages(
        docs.select("doc_id", held_out.alias("held_out"), "text"), identifier
    ).drop("text")


def near_duplicate_groups(
    spark: SparkSession,
    data_dir: str,
    similarity: SimilarityConfig = SimilarityConfig(shingle_words=3, min_percent=85),
) -> DataFrame:
    """Assign every document to a near-duplicate group and mark the smallest id in each group as kept."""
    return near_duplicate_components(
        read_corpus_table(spark, data_dir, "documents"), similarity
    )


def repeated_passages(
    spark: SparkSession,
    data_dir: str,
    min_words: int = 13,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Count the words in each document that duplicate an earlier document, and hash the remaining words."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    digest = F.sha2(F.array_join(words("text"), " "), 256).alias("kept_sha256")
    return remove_repeats(docs, min_words, shard_bytes).select(
        "doc_id", "n_words", "n_removed", digest
    )


def source_mix(
    spark: SparkSession, data_dir: str, target: MixTarget = MixTarget(), seed: int = 0
) -> DataFrame:
    """Sample a training mix whose source distribution is flattened to a target entropy."""
    return mix_sources(
        read_corpus_table(spark, data_dir, "documents"), target, seed=seed
    )


def piece_ids(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Encode every document with a SentencePiece model, and check that its ids decode to the original text."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_documents(
        docs, PieceModel.load(model_file or tokenizer_file(PIECE_MODEL_FILE))
    ).drop("text")


def token_counts(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Return each document's token count and the tree used to update it incrementally after edits."""
    counter = TokenCounter(rank_file or tokenizer_file(RANK_FILE))
    return count_tokens(read_corpus_table(spark, data_dir, "documents"), counter)


def archive_revisits(
    spark: SparkSession, data_dir: str, files: str = "*.warc*"
) -> DataFrame:
    """Resolve every not-modified revisit record in the directory's WARC files to its payload and headers."""
    return resolve_revisits(parse_records(read_archives(spark, f"{data_dir}/{files}")))


def embedding_neighbours(
    spark: SparkSession,
    data_dir: str,
    query_every: int = 100,
    k: int = 10,
    search: CurveSearchConfig = CurveSearchConfig(),
) -> DataFrame:
    """Search all embeddings for the ``k`` nearest neighbours of each one whose id is divisible by ``query_every``."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % query_every == 0), k, search
    )
