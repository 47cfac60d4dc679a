"""Allow or block URLs using hand-written site rules, falling back to mined association rules.

An association rule marks URLs containing a given token itemset as unwanted. FP-growth generates candidate
itemsets that are frequent among the URLs labelled unwanted, and those that meet the support and confidence
thresholds on all labelled URLs are kept. Candidates below the confidence threshold are extended one token
at a time until none remain. Rules are matched through an inverted index on their rarest token, so each URL
is only compared with rules it could match.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.llm.rows import ascii_lower, named, valid_utf8_text
from duebook.operators.frames import union_by_name
from duebook.operators.joins import lookup_join
from duebook.operators.skew import get_shuffle_partitions
from duebook.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# Captures the host, path and query of a URL.
_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_HOST, _PATH, _QUERY = 1, 2, 3

# Maximum tokens per basket passed to FP-growth, which enumerates every subset of a frequent basket.
_BASKET_TOKENS = 12

_RESULT_COLUMNS = ("host", "path", "rule", "verdict", "mined_rule", "confidence")


class SiteRule(NamedTuple):
    """An allow or block rule for a host and all its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The host and the path, such as ``example.com/en/``."""
        return self.host + self.path


def _part(url: Column, group: int) -> Column:
    return F.regexp_extract(url, _URL_PATTERN, group)


def url_tokens(url: Column) -> Column:
    """Return the sorted distinct tokens of a URL's host, path and query, such as ``host:casino``.

    Tokens are sequences of letters. Numbers are excluded because they usually identify a single page.
    """

    def tokenize(group: int, prefix: str) -> Column:
        words = F.regexp_extract_all(
            ascii_lower(_part(url, group)), F.lit(r"\p{L}+"), 0
        )
        return F.transform(words, lambda word: F.concat(F.lit(prefix), word))

    tokens = F.concat(
        tokenize(_HOST, "host:"), tokenize(_PATH, "path:"), tokenize(_QUERY, "query:")
    )
    return F.sort_array(F.array_distinct(tokens))


def mine_rules(
    labelled_urls: DataFrame,
    *,
    min_support: float = 0.001,
    min_examples: int = 10,
    min_confidence: float = 0.8,
    exhaustive_length: int = 3,
    refine: bool = True,
    url_col: str = "url",
    label_col: str = "unwanted",
) -> DataFrame:
    """Mine association rules of any length from labelled URLs.

    All rules of up to ``exhaustive_length`` tokens are returned. A longer rule is omitted if it contains a
    shorter one, which already blocks the same URLs, so ``exhaustive_length`` does not affect any verdict.

    A rule's ``support`` is the number of unwanted URLs it matches. It must reach both ``min_examples`` and
    the fraction ``min_support`` of all labelled URLs. Its ``confidence`` is the fraction of matching URLs
    that are unwanted. Unlabelled rows are ignored, and duplicate rows each count. Each rule also includes
    its sorted ``tokens`` and its ``index_token``, the key in the inverted index.

    If ``refine`` is false, single-token rules are not extended. Verdicts are unchanged, and a long,
    frequently repeated unwanted URL then produces one rule per token instead of one per subset.
    """
    label = named(label_col).cast("boolean")
    baskets = materialize(
        labelled_urls.filter(label.isNotNull())
        .groupBy(url_tokens(valid_utf8_text(url_col)).alias("basket"))
        .agg(F.count("*").alias("urls"), F.count_if(label).alias("support"))
    )
    min_count = max(
        1,
        min_examples,
        math.ceil(min_support * (baskets.agg(F.sum("urls")).first()[0] or 0)),
    )
    totals = [F.sum("urls").alias("urls"), F.sum("support").alias("support")]
    occurrences = baskets.withColumn("token", F.explode("basket"))
    confidence = F.col("support") / F.col("urls")
    is_frequent = F.col("support") >= min_count
    # A rule's confidence is bounded by that of its best matching basket, which contains all its tokens.
    token_stats = occurrences.groupBy("token").agg(
        F.max(confidence).alias("ceiling"), *totals
    )
    candidate_tokens = materialize(
        token_stats.filter(is_frequent & (F.col("ceiling") >= min_confidence))
    )
    is_singleton_rule = F.lit(False) if refine else confidence >= min_confidence
    singletons = candidate_tokens.filter(is_singleton_rule).select(
        F.array("token"), "token"
    )
    # Prefix each token with its count, so that the minimum item of an itemset is its rarest token.
    item = F.format_string("%019d %s", "urls", "token").alias("item")
    items = candidate_tokens.filter(~is_singleton_rule).select("token", item)
    unwanted_baskets = (
        lookup_join(occurrences.filter("support > 0"), items, ["token"])
        .groupBy("basket", "support")
        .agg(F.sort_array(F.collect_list("item")).alias("items"))
    )
    candidates = materialize(
        _mine_frequent_itemsets(unwanted_baskets, min_count, exhaustive_length).union(
            singletons
        )
    )
    candidate_stats = (
        _match_rules(baskets, candidates)
        .groupBy("rule.tokens", "rule.index_token")
        .agg(*totals)
    )
    rules = candidate_stats.withColumn("confidence", confidence).drop("urls")
    short_rules = rules.filter(is_frequent & (F.col("confidence") >= min_confidence))
    frontier = candidate_tokens.filter(confidence < min_confidence).select(
        F.array("token").alias("tokens"),
        item,
        (F.col("urls") - F.col("support")).alias("wanted"),
    )
    minimal_rules = _mine_minimal_rules(baskets, frontier, min_count, min_confidence)
    return materialize(
        union_by_name(
            [
                short_rules,
                *(
                    df.filter(F.size("tokens") > exhaustive_length)
                    for df in minimal_rules
                ),
            ]
        )
    )


def _mine_minimal_rules(
    baskets: DataFrame, frontier: DataFrame, min_count: int, min_confidence: float
) -> Iterator[DataFrame]:
    """Extend the ``frontier`` itemsets level by level, yielding the rules that contain no shorter rule.

    Each token of a minimal rule must exclude a false positive that the other tokens match, or the rule
    would reach ``min_confidence`` without it. An itemset is therefore pruned unless it has fewer false
    positives (``wanted``) than each of its subsets, so tokens that always co-occur are never combined.
    """
    confidence = F.col("support") / F.col("urls")
    false_positives = F.col("urls") - F.col("support")
    totals = [F.sum("urls").alias("urls"), F.sum("support").alias("support")]
    while not frontier.isEmpty():
        candidate_stats = (
            _match_rules(baskets, materialize(_generate_candidate_itemsets(frontier)))
            .groupBy("rule")
            .agg(F.max(confidence).alias("ceiling"), *totals)
            .filter(
                (F.col("support") >= min_count) & (F.col("ceiling") >= min_confidence)
            )
            .select(
                "rule.*",
                "support",
                confidence.alias("confidence"),
                false_positives.alias("wanted"),
            )
        )
        candidates = materialize(candidate_stats.filter("wanted < wanted_before"))
        is_rule = F.col("confidence") >= min_confidence
        yield candidates.filter(is_rule).select(
            "tokens", "index_token", "support", "confidence"
        )
        frontier = candidates.filter(~is_rule).select("tokens", "item", "wanted")


def _generate_candidate_itemsets(frontier: DataFrame) -> DataFrame:
    """Generate Apriori candidates: itemsets of size k + 1 whose size-k subsets are all in ``frontier``."""
    prefix = F.slice("tokens", 1, F.size("tokens") - 1).alias("stem")
    candidates = (
        frontier.groupBy(prefix)
        .agg(F.collect_list(F.element_at("tokens", -1)).alias("ends"))
        .withColumn("end", F.explode("ends"))
        .repartition(get_shuffle_partitions(frontier.sparkSession), "stem", "end")
        .withColumn(
            "added", F.explode(F.filter("ends", lambda token: token > F.col("end")))
        )
        .select(F.concat("stem", F.array("end", "added")).alias("tokens"))
    )
    subsets = F.transform(
        "tokens", lambda token: F.array_except("tokens", F.array(token))
    )
    subset_stats = frontier.withColumnRenamed("tokens", "subset")
    return (
        lookup_join(
            candidates.withColumn("subset", F.explode(subsets)),
            subset_stats,
            ["subset"],
        )
        .groupBy("tokens")
        .agg(
            F.count("*").alias("found"),
            F.min("wanted").alias("wanted_before"),
            F.min("item").alias("item"),
        )
        .filter(F.col("found") == F.size("tokens"))
        .select(
            "tokens",
            F.substring_index("item", " ", -1).alias("index_token"),
            "item",
            "wanted_before",
        )
    )


def _mine_frequent_itemsets(
    baskets: DataFrame, min_count: int, max_length: int
) -> DataFrame:
    """Return a superset of the itemsets of up to ``max_length`` tokens found in at least ``min_count`` URLs."""
    row_per_url = F.explode(F.sequence(F.lit(1), F.least("support", F.lit(min_count))))
    # Replicate each basket at most ``min_count`` times, as further copies cannot change which itemsets are frequent.
    transactions = materialize(
        _split_long_baskets(baskets, max_length)
        .select("items", row_per_url)
        .select("items")
    )
    num_transactions = transactions.count()
    if num_transactions < min_count:
        itemsets = transactions.limit(0)
    else:
        fp_growth = FPGrowth(
            minSupport=(min_count - 0.5) / num_transactions,
            numPartitions=get_shuffle_partitions(baskets.sparkSession),
        )
        itemsets = fp_growth.fit(transactions).freqItemsets.filter(
            F.size("items") <= max_length
        )

    def extract_token(item: Column) -> Column:
        return F.substring_index(item, " ", -1)

    return itemsets.select(
        F.sort_array(F.transform("items", extract_token)).alias("tokens"),
        extract_token(F.array_min("items")).alias("index_token"),
    )


def _split_long_baskets(baskets: DataFrame, max_length: int) -> DataFrame:
    """Split each long basket into slices and emit every combination of ``max_length`` slices.

    Every itemset of up to ``max_length`` tokens still appears in at least one output basket.
    """
    slice_size = max(1, _BASKET_TOKENS // max_length)
    num_slices = F.greatest(
        F.ceil(F.size("items") / slice_size).cast("int"), F.lit(max_length)
    )
    prev_index, slices = F.lit(-1), []
    for position in range(max_length):
        indices = F.sequence(prev_index + 1, num_slices - max_length + position)
        baskets = baskets.withColumn(f"slice_{position}", F.explode(indices))
        prev_index = F.col(f"slice_{position}")
        slices.append(F.slice("items", prev_index * slice_size + 1, slice_size))
    return baskets.select(F.concat(*slices).alias("items"), "support")


def _match_rules(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each basket to every ``rule`` whose tokens it contains, using an inverted index."""
    inverted_index = rules.groupBy(F.col("index_token").alias("token")).agg(
        F.collect_list(F.struct(*rules.columns)).alias("rules")
    )
    candidates = lookup_join(
        baskets.withColumn("token", F.explode("basket")), inverted_index, ["token"]
    )
    matching_rules = F.filter(
        "rules", lambda rule: F.size(F.array_except(rule["tokens"], "basket")) == 0
    )
    return candidates.select(*baskets.columns, F.explode(matching_rules).alias("rule"))


def classify_urls(
    pages: DataFrame,
    mined_rules: DataFrame,
    site_rules: Sequence[SiteRule] = (),
    *,
    url_col: str = "url",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``mined_rule`` and its ``confidence``.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with A-Z lowercased, and the path
    runs from there to ``?`` or ``#``. Both are empty for a null URL or one without ``://``.

    ``rule`` is the longest matching site rule, with ties broken by input order, and determines the verdict.
    If there is none, the URL is blocked when a mined rule matches and allowed otherwise. ``mined_rule`` is
    the matching mined rule with the highest confidence, with ties broken by fewest tokens, then token order.
    """
    url = valid_utf8_text(url_col)
    keep_cols = [
        name
        for name in (pages.columns if keep is None else keep)
        if name.lower() not in _RESULT_COLUMNS
    ]
    temp_cols = [f"_{index}" for index in range(len(keep_cols))]
    url_parts = [ascii_lower(_part(url, _HOST)), _part(url, _PATH), url_tokens(url)]
    df = pages.select(*map(named, keep_cols), *url_parts).toDF(
        *temp_cols, "host", "path", "basket"
    )

    tokens = F.col("rule.tokens")
    confidence = F.col("rule.confidence")
    sort_key = F.struct(
        -confidence,
        F.size(tokens),
        F.array_join(tokens, " ").alias("mined_rule"),
        confidence,
    )
    matches = _match_rules(materialize(df.select("basket").distinct()), mined_rules)
    best_matches = matches.groupBy("basket").agg(F.min(sort_key).alias("best"))
    best_matches = materialize(
        best_matches.select("basket", "best.mined_rule", "best.confidence")
    )
    df = lookup_join(df, best_matches, ["basket"], "left")

    host, path = F.col("host"), F.col("path")
    rule_exprs, verdict_exprs = [], []
    for rule in sorted(site_rules, key=lambda rule: -len(rule.name)):
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        rule_exprs.append(F.when(is_match, rule.name))
        verdict_exprs.append(F.when(is_match, rule.verdict))
    mined_verdict = F.when(F.col("mined_rule").isNull(), ALLOW).otherwise(BLOCK)
    decision_cols = [
        F.coalesce(*rule_exprs, F.lit(None).cast("string")),
        F.coalesce(*verdict_exprs, mined_verdict),
    ]
    return df.select(
        *temp_cols, host, path, *decision_cols, "mined_rule", "confidence"
    ).toDF(*keep_cols, *_RESULT_COLUMNS)
