"""Test helpers for building small corpus tables. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tunelens.sources.inputs import get_table_path
from tunelens.sql_specs import load_sql_spec

LONG, TEXT = pa.int64(), pa.string()
SCHEMAS = {
    "documents": pa.schema({"doc_id": LONG, "text": TEXT, "lang": TEXT}),
    "labels": pa.schema({"doc_id": LONG, "quality": pa.int32(), "toxic": pa.int32()}),
    "benchmark": pa.schema({"item_id": LONG, "text": TEXT}),
    "pages": pa.schema({"page_id": LONG, "url": TEXT, "html": TEXT}),
    "embeddings": pa.schema({"vec_id": LONG, "embedding": pa.list_(pa.float32())}),
    "conversations": pa.schema(
        {"conv_id": LONG, "turn": LONG, "role": TEXT, "text": TEXT}
    ),
}


def make_corpus_table(name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from tuples using the named schema. Missing trailing columns are null."""
    schema = SCHEMAS[name]
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def table(spark: SparkSession, name: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(make_corpus_table(name, rows)).coalesce(2)


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return table(spark, "documents", enumerate(texts))


def write_corpus(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write all corpus tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_corpus_table(name, tables.get(name, [])),
            get_table_path(str(data_dir), name),
        )
    return str(data_dir)


def run_corpus_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.execute(
                f"CREATE VIEW {name} AS FROM '{get_table_path(data_dir, name)}'"
            )
        return conn.sql(sql).to_arrow_table()


def expected_corpus_rows(name: str, data_dir: str) -> pa.Table:
    return run_corpus_sql(load_sql_spec(name), data_dir)


def values_sorted_by(df: DataFrame, column: str, key: str = "doc_id") -> list:
    """Collect the values of ``column``, sorted by ``key``."""
    return df.select(key, column).toArrow().sort_by(key)[column].to_pylist()


def random_text(
    rng: random.Random, num_words: int, syllables: str = "ka lo mi ne su ta ri po we da"
) -> str:
    """Generate sentences of random pseudowords."""
    syllable_list = syllables.split()
    words = [
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    sentences = (" ".join(words[start : start + 9]) for start in range(0, num_words, 9))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)
