"""URL classification with host rules and mined token rules. All URLs are synthetic."""

import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.llm.support import table
from tests.support import read_stored_rows, values
from tunelens.llm import queries, recipes
from tunelens.llm.urls import TokenRule, classify_urls, mine_token_rules

LONG_PATH = "/a" * 50_000 + "/win"
# Each case is a URL followed by its expected host, path, rule and verdict.
CASES = [
    (None, "", "", None, "allow"),
    ("", "", "", None, "allow"),
    ("example.com/en/", "", "", None, "allow"),
    (
        "https://Example.COM/en/a?x#y",
        "example.com",
        "/en/a",
        "example.com/en/",
        "block",
    ),
    (
        "https://a.b.example.com/en/",
        "a.b.example.com",
        "/en/",
        "example.com/en/",
        "block",
    ),
    (
        "https://m.www.example.com/en/",
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    ("https://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("https://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("https://example.com?to=http://a.net/es/", "example.com", "", None, "allow"),
    ("x://É.net/fr/a\nb", "É.net", "/fr/a\nb", "net/fr/", "block"),
    ("http://a.net:80/fr/", "a.net:80", "/fr/", None, "allow"),
    ("http://bets.com/win", "bets.com", "/win", "com/", "allow"),
    ("http://bets.org/news", "bets.org", "/news", None, "allow"),
    *[(f"http://bets.org{LONG_PATH}", "bets.org", LONG_PATH, None, "block")] * 2,
]


def brute_force_rules(examples):
    itemsets = {
        frozenset(itemset)
        for *_, tokens in examples
        for size in range(1, len(tokens) + 1)
        for itemset in combinations(tokens, size)
    }
    candidates = []
    for itemset in itemsets:
        labels = [
            is_unwanted for _, is_unwanted, tokens in examples if itemset <= tokens
        ]
        if sum(labels) >= 5 and sum(labels) / len(labels) >= 0.8:
            candidates.append(
                TokenRule(itemset, sum(labels) / len(labels), sum(labels))
            )
    return {
        rule
        for rule in candidates
        if not any(
            c.tokens < rule.tokens and c.confidence >= rule.confidence
            for c in candidates
        )
    }


def test_longest_host_rule_takes_precedence_over_mined_rules(spark):
    pages_df = table(
        spark, "pages", [(page_id, case[0]) for page_id, case in enumerate(CASES)]
    )
    pages_df = pages_df.withColumns(
        dict.fromkeys(["host", "verdict", "matched_tokens"], F.lit(1))
    )
    mined_rules = [TokenRule(frozenset({"host:bets", "path:win"}), 1.0, 9)]
    classified_df = classify_urls(pages_df, recipes.HOST_RULES, mined_rules)
    actual = values(classified_df, "page_id", "url", "host", "path", "rule", "verdict")
    assert [row[1:] for row in actual] == CASES


def test_mined_rules_match_brute_force(spark):
    rng, examples = random.Random(0), []
    for i in range(400):
        host = rng.choice(["bets", "news", "shop", "spam"])
        path = rng.choice(["win", "a", "b"])
        is_unwanted = host == "spam" or (host, path) == ("bets", "win")
        tokens = {f"host:{host}", "host:org", f"path:{path}"}
        is_mislabelled = i % 25 == 0
        examples.append(
            (f"http://{host}.org/{path}/{i}", is_unwanted != is_mislabelled, tokens)
        )

    rows = (
        [row[:2] for row in examples]
        + [examples[0][:2]] * 200
        + [(None, True), ("x", None)]
    )
    rules = mine_token_rules(
        spark.createDataFrame(rows, "url string, unwanted boolean")
    )
    assert set(rules) == brute_force_rules(examples)
    assert {"host:bets", "path:win"} in [rule.tokens for rule in rules]


@pytest.mark.parametrize("basket_tokens", [1, 5, 9])
def test_mined_rules_are_independent_of_basket_size(spark, basket_tokens):
    rng, examples = random.Random(1), []
    for i in range(300):
        words = rng.sample("abcdefghi", rng.randint(0, 8))
        is_unwanted = set("abc") <= set(words) or rng.random() < 0.3
        tokens = {f"path:{word}" for word in words}
        examples.append((f"http://1/{'/'.join(words)}/{i}", is_unwanted, tokens))
    examples_df = spark.createDataFrame(
        [row[:2] for row in examples], "url string, unwanted boolean"
    )
    rules = mine_token_rules(examples_df, basket_tokens=basket_tokens)
    assert set(rules) == brute_force_rules(examples)
    assert {"path:a", "path:b", "path:c"} in [rule.tokens for rule in rules]


def test_mines_rule_from_lower_confidence_tokens_in_long_urls(spark):
    filler = "/".join(a + b for a in "abcdefgh" for b in "abcdefgh")
    paths = [(f"{filler}/free/money", True), (filler, False)]
    paths += [("free", False), ("money", False)] * 2
    rows = [
        (f"http://1/{path}/{i}", is_unwanted)
        for i, (path, is_unwanted) in enumerate(paths * 10)
    ]
    rules = mine_token_rules(
        spark.createDataFrame(rows, "url string, unwanted boolean")
    )
    assert TokenRule(frozenset({"path:free", "path:money"}), 1.0, 10) in rules
    assert len(rules) == 1 + 2 * 64


def test_frequent_long_url_does_not_cause_combinatorial_explosion(spark):
    path = "/".join(a + b for a in "abcdefgh" for b in "abcdefgh")
    rows = [
        (f"http://h.org/{path if i % 2 else 'fine'}/{i}", bool(i % 2))
        for i in range(40)
    ]
    rules = mine_token_rules(
        spark.createDataFrame(rows, "url string, unwanted boolean")
    )
    assert {(len(rule.tokens), rule.confidence, rule.support) for rule in rules} == {
        (1, 1.0, 20)
    }


def test_negative_examples_exceeding_basket_size_lower_rule_confidence(spark):
    paths = [("spam", True)] * 60 + [("shop", True)] * 10 + [("spam/shop", False)] * 10
    rows = [
        (f"http://1/{path}/{i}", is_unwanted)
        for i, (path, is_unwanted) in enumerate(paths)
    ]
    examples_df = spark.createDataFrame(rows, "url string, unwanted boolean")
    rules = mine_token_rules(examples_df, basket_tokens=1)
    assert rules == [TokenRule(frozenset({"path:spam"}), 60 / 70, 60)]


def test_url_verdicts_classifies_every_page(spark, sample_dir):
    urls = dict(values(read_stored_rows(sample_dir, "pages"), "page_id", "url"))
    rows = queries.url_verdicts(spark, sample_dir).collect()
    assert sorted(row.page_id for row in rows) == sorted(urls)
    for row in rows:
        assert re.split("://|[?#]", urls[row.page_id])[1] == row.host + row.path
        if re.search(r"\.net/(es|fr)/", urls[row.page_id]):
            assert (row.rule[:4], row.verdict) == ("net/", "block")
