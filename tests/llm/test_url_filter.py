"""Tests for URL classification with listed and mined rules."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from postlane.llm.queries import URL_RULES
from postlane.llm.url_filter import (
    ALLOW,
    BLOCK,
    MinedRule,
    MiningConfig,
    classify_urls,
    mine_rules,
)
from tests.samples import to_multiset, column, make_df

LABELLED_URL_SCHEMA = "url string, label string"


def verdicts(spark, urls, mined_rules) -> list[str]:
    return column(
        classify_urls(
            make_df(spark, [(url,) for url in urls], "url string"), [], mined_rules
        ),
        "verdict",
    )


def test_longest_matching_listed_rule_takes_precedence(spark):
    cases = {
        "https://WWW.Example.COM/en/1?x#y": (
            "www.example.com",
            "/en/1",
            "www.example.com/en/",
            ALLOW,
        ),
        "http://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        "http://awww.example.com/en/": (
            "awww.example.com",
            "/en/",
            "example.com/en/",
            BLOCK,
        ),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
        "http://myexample.com/en/casino": (
            "myexample.com",
            "/en/casino",
            "com/",
            ALLOW,
        ),
        "://net/fr/" + "x" * 100_000: ("net", "/fr/" + "x" * 100_000, "net/fr/", BLOCK),
        "http://É.net/es": ("É.net", "/es", None, ALLOW),
        "http://example.com:80/en/": ("example.com:80", "/en/", None, ALLOW),
        "http://example.com?to=http://a.net/es/": ("example.com", "", None, ALLOW),
        "a\nb://example.org/casino\n": ("example.org", "/casino\n", None, BLOCK),
        "example.com/en/casino": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    schema = "url string, host string, verdict string, tokens string"
    pages_df = make_df(
        spark, [(url, "old", "old", "kept") for url in cases] * 2, schema
    )
    classified_df = classify_urls(
        pages_df, URL_RULES, [MinedRule(BLOCK, ("path:casino",), 9, 1.0)]
    )
    expected = {(url, *result, "kept"): 2 for url, result in cases.items()}
    assert (
        to_multiset(classified_df, "url", "host", "path", "rule", "verdict", "tokens")
        == expected
    )


def test_mines_block_rule_for_combination_of_individually_benign_tokens(spark):
    rng = random.Random(0)
    rows = [(None, BLOCK), ("", None), ("http://a.example/", "unsure")]
    for i in range(800):
        host = rng.choice(["free", "city", "news", "casino"])
        section = rng.choice(["bets", "maps", "jobs"])
        is_blocked = host == "casino" or (host, section) == ("free", "bets")
        rows.append(
            (f"https://{host}.example/{section}/{i}", BLOCK if is_blocked else ALLOW)
        )
    rules = mine_rules(make_df(spark, rows, LABELLED_URL_SCHEMA))
    assert {rule.tokens for rule in rules if rule.verdict == BLOCK} == {
        ("host:casino",),
        ("host:free", "path:bets"),
    }
    (casino_rule,) = (rule for rule in rules if rule.tokens == ("host:casino",))
    assert (casino_rule.support, casino_rule.confidence) == (
        sum("casino" in (url or "") for url, _ in rows),
        1,
    )
    unseen_urls = [
        "http://my-casino7.test/",
        "http://FREE.test/x/bets",
        "http://free.test/maps",
        "http://other.test/bets",
    ]
    assert verdicts(spark, unseen_urls, rules) == [BLOCK, BLOCK, ALLOW, ALLOW]


def test_mines_combination_from_long_urls_with_weakly_predictive_tokens(spark):
    rng, rows = random.Random(0), []
    for i in range(1_200):
        host = rng.choice(["free", "city"])
        section = rng.choice(["bets", "maps"])
        is_blocked = (host == "free") == (section == "bets")
        correlated_path = "/".join(
            letter + "xy"[is_blocked == (rng.random() < 0.62)]
            for letter in "abcdefghij"
        )
        rows.append(
            (
                f"https://{host}.example/{section}/{correlated_path}/{i}",
                BLOCK if is_blocked else ALLOW,
            )
        )
    rules = mine_rules(make_df(spark, rows, LABELLED_URL_SCHEMA))
    support = sum("free.example/bets" in url for url, _ in rows)
    assert MinedRule(BLOCK, ("host:free", "path:bets"), support, 1.0) in rules
    assert verdicts(
        spark, ["http://free.test/bets", "http://free.test/maps"], rules
    ) == [BLOCK, ALLOW]


@pytest.mark.parametrize(
    "tokens_per_url", [0, 8, 20], ids=["all long", "mixed", "all short"]
)
def test_mined_rules_match_brute_force_reference(spark, tokens_per_url):
    rng = random.Random(0)
    rows = []
    counts_by_tokens = defaultdict(Counter)
    for i in range(600):
        words = set(rng.sample("abcdefghijklmn", rng.randrange(1, 12)))
        words |= {"twin"} if "a" in words else set()
        is_blocked = words >= set("ab") or words >= set("cde") or rng.random() < 0.03
        label = (
            None
            if "b" in words and "f" not in words and rng.random() < 0.97
            else BLOCK if is_blocked else ALLOW
        )
        rows.append((f"http://{i}/{'/'.join(sorted(words))}", label))
        for size in (1, 2, 3):
            for tokens in combinations(sorted(f"path:{word}" for word in words), size):
                counts_by_tokens[tokens][label] += 1
    candidate_rules = [
        MinedRule(
            verdict, tokens, label_counts[verdict], label_counts[verdict] / num_labelled
        )
        for tokens, label_counts in counts_by_tokens.items()
        for verdict in (ALLOW, BLOCK)
        if (num_labelled := label_counts[ALLOW] + label_counts[BLOCK])
        >= label_counts[None]
        and label_counts[verdict] >= max(20, 0.95 * num_labelled)
    ]

    def subsumes(general, specific):
        return (
            general.verdict == specific.verdict
            and set(general.tokens) < set(specific.tokens)
            and general.confidence >= specific.confidence
        )

    expected = [
        rule
        for rule in candidate_rules
        if not any(subsumes(other, rule) for other in candidate_rules)
    ]
    assert {len(rule.tokens) for rule in expected} >= {2, 3}
    rules = mine_rules(
        make_df(spark, rows, LABELLED_URL_SCHEMA),
        MiningConfig(tokens_per_url=tokens_per_url),
    )
    assert rules == sorted(expected, key=lambda rule: rule.precedence)


def test_mined_rules_require_distinct_url_support_and_label_coverage(spark):
    long_path = "/".join(
        first + second for first in "abcdefgh" for second in "abcdefgh"
    )
    rows = [("http://once.example/", BLOCK)] * 500
    rows += [(f"http://spam.example/{long_path}/{i}", BLOCK) for i in range(30)]
    rows += [
        (f"http://large.example/{i}", BLOCK if i < 30 else None) for i in range(300)
    ]
    rules = mine_rules(
        make_df(spark, rows, LABELLED_URL_SCHEMA), MiningConfig(max_rule_tokens=2)
    )
    urls = ["http://once.example/", "http://spam.example/", "http://large.example/"]
    assert verdicts(spark, urls, rules) == [ALLOW, BLOCK, ALLOW]
