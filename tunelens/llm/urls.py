"""URL filtering with hand-written host rules and association rules mined from labelled data."""

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelens.functions.columns import ColumnOrName
from tunelens.llm.columns import ascii_lower, text_or_empty, with_fields
from tunelens.llm.levelwise import mine_long_baskets
from tunelens.llm.tables import broadcast_if_small, store
from tunelens.session import get_shuffle_partitions

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_UNWANTED = "unwanted"


class HostRule(NamedTuple):
    """An allow or block rule for the prefix ``path`` on a host and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"


class TokenRule(NamedTuple):
    """An association rule that flags URLs containing all of ``tokens``.

    ``support`` is the number of matching URLs that were unwanted, and ``confidence`` is their
    fraction of all matching URLs.
    """

    tokens: frozenset[str]
    confidence: float
    support: int


def url_host(url: ColumnOrName) -> Column:
    """Extract the ASCII-lowercased host, after the first ``://`` up to ``/``, ``?`` or ``#``."""
    return ascii_lower(F.regexp_extract(text_or_empty(url), _URL_PARTS_PATTERN, 1))


def url_path(url: ColumnOrName) -> Column:
    """Extract the path, up to ``?`` or ``#``. Like the host, it is empty if ``://`` is missing."""
    return F.regexp_extract(text_or_empty(url), _URL_PARTS_PATTERN, 2)


def url_tokens(url: ColumnOrName) -> Column:
    """Extract distinct alphabetic tokens, such as ``host:shop``, ``path:en`` and ``query:ref``."""

    def tokenize(component: str, group: int) -> Column:
        text = F.lower(F.regexp_extract(text_or_empty(url), _URL_PARTS_PATTERN, group))
        words = F.regexp_extract_all(text, F.lit(r"\p{L}+"), 0)
        return F.transform(words, lambda word: F.concat(F.lit(f"{component}:"), word))

    return F.array_distinct(
        F.concat(tokenize("host", 1), tokenize("path", 2), tokenize("query", 3))
    )


def mine_token_rules(
    examples_df: DataFrame,
    min_support: float = 0.001,
    min_count: int = 5,
    min_confidence: float = 0.8,
    basket_tokens: int = 10,
) -> list[TokenRule]:
    """Mine rules for unwanted URLs from all examples with FP-growth, highest confidence first.

    ``examples_df`` has ``url`` and boolean ``unwanted`` columns. Duplicates and rows with a null in
    either column are dropped. A rule must reach ``min_confidence``, and its unwanted matches must
    reach both ``min_count`` and a ``min_support`` fraction of all examples. It is pruned if a
    subset of its tokens has equal or higher confidence.

    The search is exhaustive. A frequent basket of ``n`` tokens has ``2**n`` frequent subsets, so
    FP-growth runs on each URL's ``basket_tokens`` most discriminative tokens, and its candidates
    are recounted on the full URLs. Any itemsets it misses occur in longer unwanted URLs, where an
    exact level-wise search finds them. ``basket_tokens`` therefore only divides the work between
    the two searches and does not affect the result.
    """
    labelled_df = store(
        examples_df.select("url", _UNWANTED).dropna().distinct(), "url-examples"
    )
    num_examples = labelled_df.count()
    min_support_count = max(min_count, min_support * num_examples)
    if num_examples < min_support_count:
        return []

    baskets_df = store(
        _build_token_baskets(labelled_df, min_support_count), "url-baskets"
    )
    top_tokens = F.slice("tokens", 1, basket_tokens)
    items = F.when(F.col(_UNWANTED), F.array_append(top_tokens, _UNWANTED)).otherwise(
        top_tokens
    )
    num_partitions = get_shuffle_partitions(examples_df.sparkSession)
    fp_growth = FPGrowth(
        minSupport=(min_support_count - 1e-6) / num_examples,
        numPartitions=num_partitions,
    )
    itemsets_df = fp_growth.fit(baskets_df.select(items.alias("items"))).freqItemsets
    unwanted_itemsets_df = itemsets_df.filter(
        F.array_contains("items", _UNWANTED) & (F.size("items") > 1)
    )
    candidates = unwanted_itemsets_df.select(
        F.array_remove("items", _UNWANTED)
    ).collect()

    rules = set(
        _compute_rule_metrics(
            [frozenset(tokens) for (tokens,) in candidates], baskets_df
        )
    )
    for tokens, support, false_positives in mine_long_baskets(
        baskets_df, basket_tokens, min_support_count
    ):
        rules.add(
            TokenRule(frozenset(tokens), support / (support + false_positives), support)
        )
    return _prune_redundant_rules(
        [rule for rule in rules if rule.confidence >= min_confidence]
    )


def classify_urls(
    pages_df: DataFrame,
    host_rules: Sequence[HostRule] = (),
    token_rules: Sequence[TokenRule] = (),
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``matched_tokens`` and ``verdict`` for each ``url``.

    The longest matching host rule takes precedence and is recorded in ``rule``; ties go to the
    first. If none matches, a URL is blocked when it contains all tokens of a token rule.
    ``matched_tokens`` holds the tokens of the first such rule, or null. A URL that is null or lacks
    ``://`` has an empty host and path and is allowed. Rows are classified independently and without
    a shuffle, so duplicate rows and other columns are preserved. Existing columns with the output
    names are overwritten.
    """
    index = _RuleIndex([rule.tokens for rule in token_rules])

    @F.arrow_udf("array<string>")
    def match_first_rule(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for token_lists in batches:
            matches = map(index.fitting, token_lists.to_pylist())
            first_matches = [
                sorted(index.combinations[rule_ids[0]]) if rule_ids else None
                for rule_ids in matches
            ]
            yield pa.array(first_matches, pa.list_(pa.string()))

    url_parts = F.struct(url_host("url").alias("host"), url_path("url").alias("path"))
    classified_df = with_fields(
        with_fields(pages_df, url_parts), _host_verdict(host_rules)
    )
    token_verdict = F.when(F.isnotnull("matched_tokens"), BLOCK).otherwise(ALLOW)
    classified_df = classified_df.withColumn(
        "matched_tokens", match_first_rule(url_tokens("url"))
    )
    return classified_df.withColumn("verdict", F.coalesce("verdict", token_verdict))


def _build_token_baskets(labelled_df: DataFrame, min_support_count: float) -> DataFrame:
    """Return each example's ``unwanted`` flag and frequent ``tokens``, highest confidence first."""
    token = F.explode_outer(url_tokens("url")).alias("token")
    occurrences_df = labelled_df.select("url", _UNWANTED, token)
    frequent_tokens_df = (
        occurrences_df.groupBy("token")
        .agg(F.count_if(_UNWANTED).alias("hits"), F.count("*").alias("uses"))
        .filter(F.col("hits") >= min_support_count)
        .select(
            "token", F.struct(-F.col("hits") / F.col("uses"), "token").alias("ranked")
        )
    )
    return (
        occurrences_df.join(broadcast_if_small(frequent_tokens_df), "token", "left")
        .groupBy("url", _UNWANTED)
        .agg(F.sort_array(F.collect_list("ranked"))["token"].alias("tokens"))
        .drop("url")
    )


def _host_verdict(rules: Sequence[HostRule]) -> Column:
    def build_result(rule: str | None, verdict: str | None) -> Column:
        return F.struct(F.lit(rule), F.lit(verdict)).cast(
            "struct<rule: string, verdict: string>"
        )

    dotted_host = F.concat(F.lit("."), "host")
    cases = [
        F.when(
            dotted_host.endswith(f".{host}") & F.col("path").startswith(path),
            build_result(host + path, verdict),
        )
        for verdict, host, path in sorted(
            rules, key=lambda rule: -len(rule.host + rule.path)
        )
    ]
    return F.coalesce(*cases, build_result(None, None))


class _RuleIndex:
    """An inverted index from token to rules. Each rule is indexed by its least common token."""

    def __init__(self, itemsets: Sequence[frozenset[str]]) -> None:
        self.combinations = itemsets
        token_counts = Counter(token for tokens in itemsets for token in tokens)
        self.postings: dict[str, list[int]] = {}
        for rule_id, tokens in enumerate(itemsets):
            self.postings.setdefault(min(tokens, key=token_counts.get), []).append(
                rule_id
            )

    def fitting(self, tokens: Iterable[str]) -> list[int]:
        """Return the indices of the itemsets that are subsets of ``tokens``, in ascending order."""
        token_set = frozenset(tokens)
        candidates = (
            rule_id for token in token_set for rule_id in self.postings.get(token, ())
        )
        return sorted(
            rule_id for rule_id in candidates if self.combinations[rule_id] <= token_set
        )


def _compute_rule_metrics(
    itemsets: Sequence[frozenset[str]], baskets_df: DataFrame
) -> list[TokenRule]:
    """Build a rule for each itemset, computing support and confidence on untruncated baskets."""
    index = _RuleIndex(itemsets)

    @F.arrow_udf("array<int>")
    def match_rules(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for token_lists in batches:
            yield pa.array(
                map(index.fitting, token_lists.to_pylist()), pa.list_(pa.int32())
            )

    counts = (
        baskets_df.select(_UNWANTED, F.explode(match_rules("tokens")).alias("number"))
        .groupBy("number")
        .agg(F.count_if(_UNWANTED), F.count("*"))
        .collect()
    )
    return [
        TokenRule(itemsets[rule_id], support / total, support)
        for rule_id, support, total in counts
    ]


def _prune_redundant_rules(rules: Sequence[TokenRule]) -> list[TokenRule]:
    index = _RuleIndex([rule.tokens for rule in rules])

    def is_non_redundant(rule: TokenRule) -> bool:
        subrules = (
            rules[rule_id]
            for rule_id in index.fitting(rule.tokens)
            if rules[rule_id] != rule
        )
        return all(subrule.confidence < rule.confidence for subrule in subrules)

    return sorted(
        filter(is_non_redundant, rules),
        key=lambda rule: (-rule.confidence, -rule.support, sorted(rule.tokens)),
    )
