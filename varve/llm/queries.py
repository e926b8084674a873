"""Queries that run the operators with production settings, as functions of ``(spark, source_dir)``.

``source_dir`` holds the corpus tables as Parquet files or directories named ``<table>.parquet``.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.llm import chat, warc
from varve.llm.classifier import fit_classifier
from varve.llm.jaccard import cluster_similar_texts
from varve.llm.masked_lm import fit_masked_model
from varve.llm.mixing import MixPlan, mix_sources, round_robin_weights
from varve.llm.packing import pack_documents
from varve.llm.rules import evaluate_quality
from varve.llm.suffix_dedup import remove_repeated_spans
from varve.llm.tasks import to_utf8_bytes
from varve.llm.tokens import Vocabulary
from varve.llm.vector_dedup import cluster_similar_vectors
from varve.sources.workspace import new_scratch_path

SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MAX_EPOCHS = 2
LABEL_FOLDS = 5
MIN_QUALITY_SCORE = 0.3
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
SEGMENT_TURNS = 1024
# The pages table has no fetch timestamp.
UNKNOWN_CAPTURE_TIME = "1970-01-01T00:00:00Z"


def read_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{table}.parquet")


def build_training_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 1.5x the corpus size, weighted 5:2:1, with at most two epochs per source."""
    return mix_sources(docs, round_robin_weights(SOURCE_WEIGHTS), MIX_SHARE, MAX_EPOCHS)


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout fold used to evaluate the classifier."""
    fold = F.crc32(F.col("doc_id").cast("string")) % LABEL_FOLDS
    return F.coalesce(fold == 0, F.lit(False))


def fit_quality_scorer(docs: DataFrame, labels: DataFrame) -> Column:
    """Fit a classifier for ``labels.quality`` and return an expression that scores ``text``."""
    train_labels = labels.filter(~is_held_out()).select(
        "doc_id", F.col("quality").alias("label")
    )
    return fit_classifier(docs, train_labels).probability(docs.sparkSession, label=1)


def pack_training_documents(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack ``docs`` into 4096-token sequences. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE
    return pack_documents(
        docs, Vocabulary.from_file(path, END_OF_DOCUMENT, by_word=True)
    )


def compute_conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format plain ``text`` turns, then parse the output back and compute digests from it alone.

    A digest needs the whole conversation in one task, so rows are repartitioned by conversation up
    front. Segmenting still keeps the cost of a very long conversation linear in its length.
    """
    turns = conversations.select(
        "conv_id", "turn", "role", chat.make_text_parts(F.col("text")).alias("parts")
    )
    segments = chat.format_conversations(
        turns.repartition("conv_id"), segment_turns=SEGMENT_TURNS
    )
    formatted = F.col("formatted")
    newline = F.lit("\n")
    lines = F.transform(
        "turns", lambda turn: F.concat(turn.role, newline, turn.text, newline)
    )
    parsed_segment = F.struct(
        F.isnull("segment"),
        "segment",
        F.array_join(lines, "").alias("lines"),
        F.array_join(
            chat.extract_masked_texts(formatted, F.col("loss_spans")), ""
        ).alias("masked"),
    )
    sorted_segments = F.sort_array(F.collect_list(parsed_segment))
    masked_text = F.array_join(sorted_segments["masked"], "")
    return (
        segments.withColumn("turns", chat.parse_turns(formatted))
        .groupBy("conv_id")
        .agg(
            F.sum(F.size("turns")).alias("n_turns"),
            F.sha2(F.array_join(sorted_segments["lines"], ""), 256).alias(
                "turns_sha256"
            ),
            F.length(masked_text).cast("long").alias("loss_chars"),
            F.sha2(masked_text, 256).alias("loss_sha256"),
            F.sum(F.length(formatted)).alias("formatted_chars"),
            F.sum("expanded_tokens").alias("expanded_tokens"),
        )
    )


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the number of words the training mix takes from each document."""
    return build_training_mix(read_table(spark, source_dir, "documents")).taken()


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    docs = read_table(spark, source_dir, "documents")
    score = fit_quality_scorer(docs, read_table(spark, source_dir, "labels"))
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    )


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's basic text metrics and the weighted verdict of the quality rules."""
    return evaluate_quality(read_table(spark, source_dir, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "posterior"),
        F.array_join("objections", ",").alias("objections"),
    )


def pseudo_likelihoods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each document with a masked language model fitted on the whole corpus."""
    docs = read_table(spark, source_dir, "documents")
    return fit_masked_model(docs).score(docs)


def similar_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster vectors at cosine similarity >= 0.9 and flag one to keep per cluster."""
    return cluster_similar_vectors(
        read_table(spark, source_dir, "embeddings"), threshold=0.9
    )


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return per-document statistics for removing all repeated substrings of 200 bytes or more."""
    num_bytes = F.length(to_utf8_bytes("doc.text")).cast("long")
    return remove_repeated_spans(
        read_table(spark, source_dir, "documents"), min_bytes=200
    ).select(
        "doc.doc_id",
        num_bytes.alias("n_bytes"),
        (num_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each piece's position in the training sequences and a checksum of its token ids."""
    return pack_training_documents(read_table(spark, source_dir, "documents")).select(
        *("doc_id", "start", "length"),
        F.crc32("token_ids").alias("ids_crc32"),
        *("doc_tokens", "sequence_id", "offset"),
    )


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at Jaccard similarity >= 0.8 on five-word shingles."""
    return cluster_similar_texts(
        read_table(spark, source_dir, "documents"), threshold=0.8, shingle_words=5
    )


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write every page as a WARC record, then read the archive back and return record metadata."""
    archive = warc.WarcArchive(spark, new_scratch_path(spark))
    archive.add(
        warc.pages_to_records(
            read_table(spark, source_dir, "pages"), UNKNOWN_CAPTURE_TIME
        )
    )
    record = F.col("record")
    return archive.records().select(
        warc.get_header_field(record, warc.PAGE_FIELD).cast("long").alias("page_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        warc.sha1_base32(F.col("payload")).alias("payload_digest"),
        warc.get_header_field(record, "WARC-Type").alias("record_type"),
        warc.get_header_field(record, warc.REFERRED_PAGE_FIELD)
        .cast("long")
        .alias("refers_to"),
    )
