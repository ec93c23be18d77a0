"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Each stage takes a SparkSession, the previous stage's output, and the data directory containing
the labels and benchmark tables. Every stage except the last preserves the input schema.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelens.llm import bpe, recipes
from tunelens.llm.decontamination import measure_contamination
from tunelens.llm.jaccard import drop_near_duplicates
from tunelens.llm.quality import score_quality
from tunelens.llm.tables import read_corpus_table, store
from tunelens.llm.toxicity import score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the lexicon classifies as toxic. Null and empty texts are kept."""
    lexicon = recipes.train_toxicity_lexicon(spark, sf_dir)
    is_non_toxic = F.col("toxicity") < recipes.TOXICITY_THRESHOLD
    return _filter_documents(docs, lambda df: score_toxicity(df, lexicon), is_non_toxic)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score below the quality threshold or contain no words."""
    model = recipes.train_quality_model(spark, sf_dir)
    is_high_quality = F.col("quality") >= recipes.MIN_QUALITY
    return _filter_documents(docs, lambda df: score_quality(df, model), is_high_quality)


def drop_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per group of exact or near duplicates. Rows with no ID or no words are kept."""
    return drop_near_duplicates(docs, n=5, threshold=0.8)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Null and empty texts are kept."""
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return _filter_documents(
        docs, lambda df: measure_contamination(df, benchmark), ~F.col("contaminated")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``token_ids`` with digests of the IDs and decoded text. Null text yields no tokens."""
    encoded = bpe.round_trip(docs, recipes.vocabulary())
    return encoded.select("doc_id", *bpe.round_trip_digests(), "token_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near_duplicates", drop_duplicates),
    ("decontamination", drop_contaminated),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing intermediate results as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *filters, (_, last_stage) = STAGES
    for name, stage in filters:
        docs = store(stage(spark, docs, sf_dir), name)
    return last_stage(spark, docs, sf_dir)


def _filter_documents(
    docs: DataFrame, score_fn: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    """Return matching rows unchanged, regardless of which columns ``score_fn`` adds or replaces."""
    aliases = [f"column_{i}" for i in range(len(docs.columns))]
    for required_col in ("doc_id", "text"):
        aliases[docs.columns.index(required_col)] = required_col
    return (
        score_fn(docs.toDF(*aliases))
        .filter(condition)
        .select(*aliases)
        .toDF(*docs.columns)
    )
