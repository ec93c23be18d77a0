"""Full-table queries for the corpus operators. Each takes a SparkSession and a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelens.llm import bpe, recipes
from tunelens.llm.chat import format_conversations
from tunelens.llm.decontamination import measure_contamination
from tunelens.llm.extraction import annotate_pages, extract_main_text, fit_extractor
from tunelens.llm.jaccard import jaccard_join
from tunelens.llm.language import fit_language_model, identify_language
from tunelens.llm.neighbours import build_vector_index, search_vectors
from tunelens.llm.quality import score_quality
from tunelens.llm.tables import read_corpus_table
from tunelens.llm.toxicity import score_toxicity
from tunelens.llm.urls import classify_urls, mine_token_rules


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by Jaccard similarity >= 0.9 on three-word shingles."""
    return jaccard_join(
        read_corpus_table(spark, data_dir, "documents"), n=3, threshold=0.9
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality probability and whether it meets the quality threshold."""
    documents_df = read_corpus_table(spark, data_dir, "documents")
    scored_df = score_quality(
        documents_df, recipes.train_quality_model(spark, data_dir)
    )
    return _select_predictions(
        scored_df, "quality", recipes.MIN_QUALITY, recipes.held_out_quarter()
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page URL as allowed or blocked by host rules, falling back to mined rules."""
    pages_df = read_corpus_table(spark, data_dir, "pages")
    examples_df = recipes.labelled_urls(
        pages_df, read_corpus_table(spark, data_dir, "labels")
    )
    classified_df = classify_urls(
        pages_df, recipes.HOST_RULES, mine_token_rules(examples_df)
    )
    matched_tokens = F.array_join("matched_tokens", " ").alias("matched_tokens")
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", matched_tokens
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing boilerplate such as menus, ads and comments."""
    pages_df = read_corpus_table(spark, data_dir, "pages")
    extracted_df = extract_main_text(pages_df, fit_extractor(annotate_pages(pages_df)))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted_df.select("page_id", "url", "text", n_chars)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    documents_df = read_corpus_table(spark, data_dir, "documents")
    return bpe.round_trip(documents_df, recipes.vocabulary()).select(
        "doc_id", *bpe.round_trip_digests()
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest other vectors for each vector whose id is divisible by 50."""
    embeddings_df = read_corpus_table(spark, data_dir, "embeddings")
    queries_df = embeddings_df.filter(F.col("vec_id") % 50 == 0)
    return search_vectors(build_vector_index(embeddings_df), queries_df, k=5)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams and summarise the matched items."""
    contamination_df = measure_contamination(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it is classified as toxic."""
    documents_df = read_corpus_table(spark, data_dir, "documents")
    scored_df = score_toxicity(
        documents_df, recipes.train_toxicity_lexicon(spark, data_dir)
    )
    return _select_predictions(
        scored_df, "toxicity", recipes.TOXICITY_THRESHOLD, recipes.held_out_fifth()
    )


def chat_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format all conversations as training windows with loss masks."""
    return format_conversations(read_corpus_table(spark, data_dir, "conversations"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a neural network trained on 75% of the documents."""
    documents_df = read_corpus_table(spark, data_dir, "documents")
    is_held_out = recipes.held_out_quarter()
    return identify_language(
        documents_df, fit_language_model(documents_df.filter(~is_held_out))
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
    )


def _select_predictions(
    scored_df: DataFrame, score_col: str, threshold: float, is_held_out: Column
) -> DataFrame:
    return scored_df.select(
        "doc_id",
        is_held_out.alias("held_out"),
        F.col(score_col).alias("score"),
        (F.col(score_col) >= threshold).cast("int").alias("predicted"),
    )
