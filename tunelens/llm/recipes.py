"""Model training helpers and settings for running the operators on a directory of corpus tables."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelens.llm.bpe import Vocabulary
from tunelens.llm.quality import QualityModel, fit_quality_model
from tunelens.llm.sampling import in_fold
from tunelens.llm.tables import read_corpus_table
from tunelens.llm.toxicity import Lexicon, fit_lexicon
from tunelens.llm.urls import ALLOW, BLOCK, HostRule, url_path

MIN_QUALITY = 0.7
TOXICITY_THRESHOLD = 0.5
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
HOST_RULES = (
    HostRule(ALLOW, "com", "/"),
    HostRule(BLOCK, "example.com", "/en/"),
    HostRule(ALLOW, "www.example.com", "/en/"),
    HostRule(BLOCK, "net", "/es/"),
    HostRule(BLOCK, "net", "/fr/"),
)


def held_out_quarter() -> Column:
    """Return a predicate for the 25% evaluation split of the quality and language models."""
    return in_fold("doc_id", 4, 2)


def held_out_fifth() -> Column:
    """Return a predicate for the 20% evaluation split of the toxicity lexicon."""
    return in_fold("doc_id", 5, 0)


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on the labels in ``data_dir``, excluding the held-out split."""
    return fit_quality_model(
        *_load_training_data(spark, data_dir, "quality", held_out_quarter())
    )


def train_toxicity_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    """Train the toxicity lexicon on the labels in ``data_dir``, excluding the held-out split."""
    return fit_lexicon(*_load_training_data(spark, data_dir, "toxic", held_out_fifth()))


def vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the BPE ranks from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return Vocabulary.read(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def labelled_urls(pages_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Join each ``url`` to its labels on the document id at the end of its path.

    ``unwanted`` is true if the document is low quality or toxic.
    """
    doc_id = F.regexp_extract(url_path("url"), r"/(\d+)(?:\.\w+|/)?$", 1).try_cast(
        "long"
    )
    is_unwanted = (F.col("quality") == 0) | (F.col("toxic") == 1)
    flags_df = labels_df.select("doc_id", is_unwanted.alias("unwanted"))
    return pages_df.select("url", doc_id.alias("doc_id")).join(flags_df, "doc_id")


def _load_training_data(
    spark: SparkSession, data_dir: str, label_col: str, is_held_out: Column
) -> tuple[DataFrame, DataFrame]:
    labels_df = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    documents_df = read_corpus_table(spark, data_dir, "documents")
    return documents_df, labels_df.select("doc_id", F.col(label_col).alias("label"))
