"""Helpers for building small test corpora and running reference SQL on the corpus tables."""

import random
import re
from collections.abc import Sequence
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_arrow_table, make_df, collect_sorted_rows

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
}

# Column names the operators use internally, added to inputs to test for collisions.
CONFLICTING_COLUMN_NAMES = """
    id variant node copies row size start end spans kept score label word count draw run position
    block slot address bytes first digest segment tokens vector length doc n_words weight target
""".split()

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "naïve café 😀 \x00 x",
    "z" * 5000,
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, num_words: int) -> str:
    """Generate random text. Texts from different seeds share no long substring."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghé", k=rng.randint(2, 7))) for _ in range(num_words)
    )


def table(spark: SparkSession, name: str, rows: Sequence[Sequence | dict]) -> DataFrame:
    return make_df(spark, SCHEMAS[name], rows)


def documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Build a documents DataFrame with sequential ids from 0 and all conflicting columns."""
    return with_conflicting_columns(table(spark, "documents", list(enumerate(texts))))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES})


def write_tables(output_dir: Path, **tables: Sequence[Sequence | dict]) -> str:
    """Write all corpus tables to ``output_dir`` as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def read_rows(source_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{source_dir}/{name}.parquet").to_pylist()


def fetch_sql_rows(sql: str, source_dir: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{source_dir}/{name}.parquet").create_view(name)
        return collect_sorted_rows(connection.sql(sql).to_arrow_table())
