"""Small synthetic corpora covering operator edge cases, and brute-force reference implementations."""

import random
import re
from collections import Counter
from collections.abc import Sequence
from fractions import Fraction
from itertools import combinations, groupby
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
}

ASCII_LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}


def table(name: str, rows: Sequence[tuple]) -> pa.Table:
    """Build an Arrow table with the named corpus schema, filling missing trailing columns with nulls."""
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[name].names, row)) for row in rows], SCHEMAS[name]
    )


def create_df(spark: SparkSession, name: str, rows: Sequence[tuple]) -> DataFrame:
    return spark.createDataFrame(table(name, rows))


def documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_df(spark, "documents", list(enumerate(texts)))


def collect_sorted_by_id(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, sorted by the first column of ``df``."""
    return [
        tuple(row[1:]) for row in sorted(df.select(df.columns[0], *columns).collect())
    ]


def write_corpus(
    folder: Path, extra_columns: Sequence[str] = (), **tables: Sequence[tuple]
) -> str:
    for name in SCHEMAS:
        arrow_table = table(name, tables.get(name, []))
        for column in extra_columns:
            if column.lower() not in arrow_table.column_names:
                arrow_table = arrow_table.append_column(
                    column, pa.array(["extra"] * len(arrow_table), pa.string())
                )
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)


def random_words(
    rng: random.Random, num_words: int, alphabet: str = "abcdefghé"
) -> list[str]:
    return [
        "".join(rng.choices(alphabet, k=rng.randint(1, 10))) for _ in range(num_words)
    ]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with random insertions, deletions and substitutions."""
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randint(0, 1)] = random_words(
            rng, rng.randint(0, 1)
        )
    return words


def generate_repetitive_texts(seed: int, window: int) -> list[str | None]:
    """Generate texts with varied overlaps of about ``window`` words and irregular whitespace."""
    rng = random.Random(seed)
    source = random_words(rng, 6 * window)
    common = random_words(rng, window - 1)
    texts = [apply_random_edits(rng, source, rng.randint(0, 8)) for _ in range(12)]
    for _ in range(40):
        start = rng.randrange(len(source))
        passage = source[start : start + window + rng.randint(-2, 2)]
        texts.append(
            random_words(rng, rng.randrange(window))
            + passage
            + random_words(rng, rng.randrange(window))
        )
    # Many texts share a passage one word short of the window. In a few, adjacent words complete the match.
    texts += [
        random_words(rng, 2, "abc") + common + random_words(rng, 2, "abc")
        for _ in range(80)
    ]
    for length in range(max(1, window - 1), window + 2):
        for offset in range(0, window, 3):
            passage = random_words(rng, length)
            texts += [
                random_words(rng, offset) + passage,
                random_words(rng, 1) + passage + random_words(rng, 3),
            ]
    repeated = random_words(rng, window + 3)
    halves = random_words(rng, 2 * window - 2)
    texts += [
        repeated + ["|"] + repeated,
        halves,
        halves[: window - 1],
        halves[window - 1 :],
        random_words(rng, 9 * window),
    ]
    texts += [
        ["x"] * window,
        ["y"] * (window + 1),
        ["start"] + ["p", "q"] * 9 * window + ["end"],
    ]
    joined_texts = [
        "".join(word + rng.choice([" "] * 150 + ["\n", " \t"]) for word in text)
        for text in texts
    ]
    return [*joined_texts, None, "", " \n", " ".join(repeated).upper()]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force_repeats(
    sequences: Sequence[Sequence], window: int
) -> list[tuple[list, list]]:
    """Return each sequence's maximal spans covered by duplicate n-grams, and its remaining items."""
    start_ranges = [range(len(items) - window + 1) for items in sequences]
    ngram_counts = Counter(
        items[i : i + window]
        for items, starts in zip(sequences, start_ranges)
        for i in starts
    )
    results = []
    for items, starts in zip(sequences, start_ranges):
        duplicate_mask = [False] * len(items)
        for i in starts:
            if ngram_counts[items[i : i + window]] > 1:
                duplicate_mask[i : i + window] = [True] * window
        runs = [
            list(run)
            for is_dup, run in groupby(range(len(items)), duplicate_mask.__getitem__)
            if is_dup
        ]
        remaining = [item for item, is_dup in zip(items, duplicate_mask) if not is_dup]
        results.append(([(run[0], run[-1] + 1) for run in runs], remaining))
    return results


def get_shingles(text: str | None, shingle_size: int) -> set[tuple[str, ...]]:
    words = split_words((text or "").translate(ASCII_LOWER))
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, 1))
    } - {()}


def brute_force_jaccard_pairs(
    texts: Sequence[str | None], shingle_size: int, threshold: float
) -> dict[tuple, float]:
    shingle_sets = [get_shingles(text, shingle_size) for text in texts]
    return {
        (left_id, right_id): len(left & right) / len(left | right)
        for (left_id, left), (right_id, right) in combinations(
            enumerate(shingle_sets), 2
        )
        if left & right
        and Fraction(len(left & right), len(left | right)) >= Fraction(str(threshold))
    }


def label_connected_components(
    num_nodes: int, edges: Sequence[tuple[int, int]]
) -> list[int]:
    labels = list(range(num_nodes))
    for src, dst in edges:
        min_label, max_label = sorted((labels[src], labels[dst]))
        if min_label != max_label:
            labels = [min_label if label == max_label else label for label in labels]
    return labels
