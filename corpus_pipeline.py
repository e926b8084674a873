"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the corpus
tables. All stages except the last preserve the schema of ``docs``, and empty input produces empty
output. ``run`` materializes each result as Parquet before the next stage reads it, so losing an
executor never requires recomputing more than one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.llm import queries
from varve.llm.jaccard import deduplicate_similar_texts
from varve.llm.suffix_dedup import remove_repeated_spans
from varve.llm.words import WORD_PATTERN
from varve.sources.workspace import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by the quality classifier. Null text is scored as empty."""
    score = queries.fit_quality_scorer(
        docs, queries.read_table(spark, sf_dir, "labels")
    )
    return docs.filter(score >= queries.MIN_QUALITY_SCORE)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each cluster."""
    return deduplicate_similar_texts(docs, threshold=0.8, shingle_words=5)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated substrings of at least 200 bytes; drop documents that lose all their words."""
    is_unchanged = F.size("spans") == 0
    text = F.when(is_unchanged, F.col("doc.text")).otherwise(F.col("kept_text"))
    return _refresh_char_count(
        remove_repeated_spans(docs, min_bytes=200)
        .filter(is_unchanged | F.col("kept_text").rlike(WORD_PATTERN))
        .select(F.col("doc").withField("text", text).alias("doc"))
        .select("doc.*")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target share. A document sampled twice appears twice."""
    return _refresh_char_count(queries.build_training_mix(docs).apply(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk in a packed sequence, with token ids and their checksum."""
    return queries.pack_training_documents(docs).withColumn(
        "ids_crc32", F.crc32("token_ids")
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all ``STAGES`` to the ``documents`` table."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _refresh_char_count(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from the text, if the column exists."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")
    )
