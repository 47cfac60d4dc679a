"""Tests on synthetic URLs: site rules against hand-written cases, mined rules against brute-force counts."""

import random
import re
from collections import Counter
from itertools import combinations, product

import pytest

from duebook.llm.queries import SITE_RULES
from duebook.llm.url_filter import classify_urls, mine_rules
from tests.llm.corpora import collect_sorted_by_id, create_df
from tests.support.compare import assert_same_rows

LABELLED_URL_SCHEMA = "url string, unwanted boolean"
PATH_WORDS = ["free", "money", "news", "sport", "shop", "help"]


def generate_labelled_urls(seed: int, count: int) -> list[tuple[str, bool]]:
    """Generate URLs, labelled unwanted if the subdomain is "casino" or the path has both "free" and "money"."""
    rng, urls = random.Random(seed), []
    for i in range(count):
        host = rng.choice(["casino", "daily", "city", "club"])
        words = rng.sample(PATH_WORDS, 3)
        unwanted = host == "casino" or {"free", "money"} <= set(words)
        urls.append((f"https://{host}.example.org/{'-'.join(words)}/{i}", unwanted))
    return urls


def tokenize_url(url: str) -> list[str]:
    host, path = url.split("://")[1].split("/", 1)
    parts = {"host": host, "path": path}
    return sorted(
        {
            f"{name}:{word}"
            for name, part in parts.items()
            for word in re.findall("[a-z]+", part)
        }
    )


def test_mined_rules_match_brute_force_and_generalize_to_unseen_urls(
    large_spark, every_row_sampled
):
    # Mined as a single transaction, this frequent long URL would produce 2 ** 40 frequent itemsets.
    long_url = (
        "http://long.example.org/"
        + "/".join(a + b for a in "abcdef" for b in "uvwxyz")
        + "/free"
    )
    urls = generate_labelled_urls(seed=0, count=600) + [(long_url, True)] * 15
    rules_df = mine_rules(
        large_spark.createDataFrame(
            [*urls, (None, True), (long_url, None)], LABELLED_URL_SCHEMA
        )
    )
    counts = Counter(
        (rule, unwanted)
        for url, unwanted in urls
        for n in (1, 2, 3)
        for rule in combinations(tokenize_url(url), n)
    )
    expected_rules = [
        (list(rule), support, support / (support + counts[rule, False]))
        for (rule, unwanted), support in counts.items()
        if unwanted and support >= 10 and support >= 4 * counts[rule, False]
    ]
    assert_same_rows(rules_df.select("tokens", "support", "confidence"), expected_rules)

    unseen_urls = generate_labelled_urls(seed=1, count=200)
    pages_df = create_df(
        large_spark,
        "pages",
        [(page_id, url) for page_id, (url, _) in enumerate(unseen_urls)],
    )
    assert collect_sorted_by_id(
        classify_urls(pages_df, rules_df), "verdict", "mined_rule"
    ) == [
        (
            ("block", "host:casino" if "casino" in url else "path:free path:money")
            if unwanted
            else ("allow", None)
        )
        for url, unwanted in unseen_urls
    ]


def test_repeated_long_urls_yield_bounded_rule_count_and_correct_verdicts(spark):
    words = ["".join(letters) for letters in product("abcdefghij", repeat=3)]
    spam_url, ambiguous_url = (
        f"http://daily.example.org/{'/'.join(prefix + word for word in words)}"
        for prefix in "xy"
    )
    urls = (
        generate_labelled_urls(seed=0, count=600)
        + [(spam_url, True), (ambiguous_url, True), (ambiguous_url, False)] * 15
    )
    rules_df = mine_rules(
        spark.createDataFrame(urls, LABELLED_URL_SCHEMA), refine=False
    )
    assert len(words) < rules_df.count() < 2 * len(words)

    eval_urls = [
        *generate_labelled_urls(seed=1, count=200),
        (spam_url, True),
        (ambiguous_url, False),
    ]
    pages_df = create_df(
        spark, "pages", [(page_id, url) for page_id, (url, _) in enumerate(eval_urls)]
    )
    expected = [("block" if unwanted else "allow",) for _, unwanted in eval_urls]
    assert (
        collect_sorted_by_id(classify_urls(pages_df, rules_df), "verdict") == expected
    )


@pytest.mark.parametrize("refine", [False, True])
def test_blocks_urls_requiring_rules_of_four_or_more_tokens(spark, refine):
    phrases, urls = [PATH_WORDS[:4], ["win", "big", "cash", "prize", "now"]], []
    for words in phrases:
        urls.append((f"http://a.test/{'-'.join(words)}", True))
        urls += [
            (f"http://a.test/{'-'.join(subset)}", False)
            for subset in combinations(words, len(words) - 1)
        ]
    rules_df = mine_rules(
        spark.createDataFrame(urls * 12, LABELLED_URL_SCHEMA), refine=refine
    )
    expected_rules = [
        (sorted(f"path:{word}" for word in words), 12, 1.0) for words in phrases
    ]
    assert_same_rows(rules_df.select("tokens", "support", "confidence"), expected_rules)

    pages_df = create_df(
        spark, "pages", [(page_id, url) for page_id, (url, _) in enumerate(urls)]
    )
    expected_verdicts = [("block" if unwanted else "allow",) for _, unwanted in urls]
    assert (
        collect_sorted_by_id(classify_urls(pages_df, rules_df), "verdict")
        == expected_verdicts
    )


def test_longest_site_rule_takes_precedence_and_overrides_mined_rules(spark):
    cases = {
        "https://WWW.Example.com/en/a?b#c": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        "http://m.example.com/en/": (
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://casino.example.com/EN/": (
            "casino.example.com",
            "/EN/",
            "com/",
            "allow",
        ),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "x://net/fr/\n://a.com/": ("net", "/fr/\n://a.com/", "net/fr/", "block"),
        "http://É.casino.net:80/es/": ("É.casino.net:80", "/es/", None, "block"),
        "example.com/en/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    examples = [("http://casino.org/", True), ("http://daily.org/", False)] * 10
    rules_df = mine_rules(spark.createDataFrame(examples, LABELLED_URL_SCHEMA))
    classified_df = classify_urls(
        create_df(spark, "pages", list(enumerate(cases))), rules_df, SITE_RULES
    )
    assert collect_sorted_by_id(
        classified_df, "host", "path", "rule", "verdict"
    ) == list(cases.values())
