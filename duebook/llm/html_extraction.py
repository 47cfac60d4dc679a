"""Extract the main text of web pages by diffing each page against its nearest neighbours by URL.

Pages on the same host with adjacent paths usually share a template. Each page's lines are aligned by longest
common subsequence with its reference pages, the nearest preceding and following pages with a different
article, and the shared lines are removed. Markup covers two cases that diffing cannot detect: boilerplate that
varies between pages, such as adverts and comments, is removed if it is marked as such or contains only links;
and a sentence that two marked articles happen to share is retained if it has sibling lines that are not
shared.

Duplicate pages on a host are deduplicated to the one with the first URL, and all receive its text. Distinct
pages are shuffled as outlines, with a 64-bit hash per line, into small blocks of adjacent pages together with
their reference pages. This distributes a large host across many tasks and makes the result independent of block
boundaries. Only line selections that differ from the markup-only selection are joined back to the texts.
"""

import json
import struct
from collections.abc import Sequence
from functools import lru_cache
from hashlib import blake2b
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from duebook.llm.alignment import longest_common_subsequence
from duebook.llm.html_lines import Zone, parse_page
from duebook.llm.html_partners import find_reference_pages, number_by_key
from duebook.llm.rows import (
    CHUNK_BYTES,
    Batches,
    ascii_lower,
    rebatch_by_size,
    named,
    valid_utf8_text,
)
from duebook.operators.frames import union_by_name
from duebook.operators.joins import lookup_join
from duebook.operators.skew import get_shuffle_partitions
from duebook.sources.scratch import materialize

# A marked zone without a headline is trusted only if it holds at least this fraction of the remaining text.
_MIN_MARKED_FRACTION = 0.2

_URL_PATTERN = r"(?s)://([^/?#]*)(.*)"

# Outlines a task holds in memory at once, excluding their reference pages. Does not affect results.
_PAGES_PER_BLOCK = 64

_HASH_COLUMNS = ("title", "longest", "content", "furniture")
_PARSED_SCHEMA = (
    "digest binary, title long, longest long, content array<long>, furniture array<long>, outline binary, "
    "texts array<string>, by_markup array<int>"
)


class _OutlineLine(NamedTuple):
    """One line of a page outline: its text hash, text length and markup features."""

    text_hash: int
    length: int
    zone: int
    container: int
    is_headline: bool
    is_link: bool


_LINE_STRUCT_FORMAT = "<qIBI??"


def extract_main_text(
    pages_df: DataFrame,
    *,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Return each page's id, URL, main ``text`` and ``n_chars``, the text length in code points.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with
    newlines. Null HTML yields empty text. A page with no host, or no other article on its host, is cleaned
    using only its markup. Rows with identical HTML on the same host always yield identical text.
    """
    input_df = pages_df.select(
        named(id_col).alias("id"),
        named(url_col).alias("url"),
        valid_utf8_text(html_col).alias("html"),
    )
    host, path = (
        F.regexp_extract(valid_utf8_text("url"), _URL_PATTERN, group)
        for group in (1, 2)
    )
    parsed_df = _parse_pages(
        input_df.select("id", "url", ascii_lower(host).alias("host"), "html")
    )
    distinct_df = number_by_key(
        parsed_df.groupBy("digest").agg(
            F.min(F.concat_ws("\0", "host", path).cast("binary")).alias("key"),
            F.min("row").alias("row"),
            *(F.first(name).alias(name) for name in ("host", *_HASH_COLUMNS)),
        )
    )
    refs_df = (
        find_reference_pages(distinct_df)
        .groupBy("number")
        .agg(F.collect_list("partner").alias("partners"))
    )
    paired_df = materialize(
        distinct_df.select("number", "row").join(refs_df, "number", "left")
    )
    overrides_df = materialize(_diff_paired_pages(parsed_df, paired_df))
    joined_df = lookup_join(
        parsed_df.select("id", "url", "digest", "texts", "by_markup"),
        overrides_df,
        ["digest"],
        "left",
    )
    main_lines = F.transform(
        F.coalesce("kept", "by_markup"), lambda idx: F.col("texts")[idx]
    )
    texts_df = joined_df.select(
        "id", "url", F.array_join(main_lines, "\n").alias("text")
    )
    return texts_df.select("*", F.length("text").cast("long")).toDF(
        id_col, url_col, "text", "n_chars"
    )


def _hash_text(text: str) -> int:
    return int.from_bytes(blake2b(text.encode(), digest_size=8).digest(), signed=True)


def _extract_page_features(host: str, html: str) -> tuple:
    title, lines = parse_page(html)
    serialized_lines = json.dumps(lines, ensure_ascii=False).encode()
    outline = [
        _OutlineLine(_hash_text(text), len(text), *features)
        for text, *features in lines
    ]
    content = [line.text for line in lines if line.zone != Zone.FURNITURE]
    return (
        blake2b(
            json.dumps([host, title]).encode() + serialized_lines, digest_size=16
        ).digest(),
        _hash_text(title) if title else None,
        _hash_text(max(content, key=len, default="")),
        [line.text_hash for line in outline if line.zone != Zone.FURNITURE],
        [line.text_hash for line in outline if line.zone == Zone.FURNITURE],
        b"".join(struct.pack(_LINE_STRUCT_FORMAT, *line) for line in outline),
        [None if line.zone == Zone.FURNITURE else line.text for line in lines],
        _select_main_lines(outline, []),
    )


def _parse_pages(pages_df: DataFrame) -> DataFrame:
    """Parse each page into a ``row`` id, line ``texts``, line hashes and a ``digest`` for deduplication.

    Boilerplate is always dropped, so its texts are null. ``by_markup`` holds the markup-only line selection.
    """
    feature_schema = StructType.fromDDL(_PARSED_SCHEMA)
    schema = StructType([*pages_df.schema.fields[:-1], *feature_schema])
    types = to_arrow_schema(feature_schema).types

    def parse_partition(batches: Batches) -> Batches:
        for chunk in rebatch_by_size(batches, CHUNK_BYTES):
            columns = zip(
                *map(
                    _extract_page_features,
                    chunk["host"].to_pylist(),
                    chunk["html"].to_pylist(),
                )
            )
            yield pa.record_batch(
                [*chunk.columns[:-1], *map(pa.array, columns, types)], schema.names
            )

    parsed_df = pages_df.mapInArrow(parse_partition, schema).withColumn(
        "row", F.monotonically_increasing_id()
    )
    return materialize(
        parsed_df, {"compression": "zstd", "parquet.block.size": str(16 << 20)}
    )


def _diff_paired_pages(parsed_df: DataFrame, paired_df: DataFrame) -> DataFrame:
    """Diff pages against their references. Return ``digest`` and ``kept`` where it overrides ``by_markup``."""
    targets_df = paired_df.withColumns(
        {"block": F.expr(f"number DIV {_PAGES_PER_BLOCK}"), "is_wanted": F.lit(True)}
    )
    refs_df = targets_df.select(
        "block", F.explode("partners").alias("number")
    ).distinct()
    assignments_df = (
        union_by_name(
            [targets_df, refs_df.join(paired_df.select("number", "row"), "number")]
        )
        .groupBy("row", "number", "block")
        .agg(
            F.max("partners").alias("partners"),
            F.bool_or("is_wanted").alias("is_wanted"),
        )
        .groupBy("row")
        .agg(
            F.collect_list(F.struct("block", "number", "partners", "is_wanted")).alias(
                "places"
            )
        )
    )
    outlines_df = lookup_join(
        parsed_df.select("row", "digest", "outline"),
        materialize(assignments_df),
        ["row"],
    )
    partitioned_df = (
        outlines_df.select("digest", F.inline("places"), "outline")
        .repartition(get_shuffle_partitions(parsed_df.sparkSession), "block")
        .sortWithinPartitions("block", "number")
    )
    return partitioned_df.mapInArrow(_diff_partition, "digest binary, kept array<int>")


def _diff_partition(batches: Batches) -> Batches:
    rows = (
        (block, batch, idx)
        for batch in batches
        for idx, block in enumerate(batch["block"].to_pylist())
    )
    for _, block_rows in groupby(rows, itemgetter(0)):
        yield _diff_block(
            pa.concat_batches([batch.slice(idx, 1) for _, batch, idx in block_rows])
        )


def _diff_block(block: pa.RecordBatch) -> pa.RecordBatch:
    outlines = dict(zip(block["number"].to_pylist(), block["outline"]))

    @lru_cache(maxsize=4)
    def unpack_outline(number: int) -> list[_OutlineLine]:
        return [
            _OutlineLine(*line)
            for line in struct.iter_unpack(
                _LINE_STRUCT_FORMAT, outlines[number].as_py()
            )
        ]

    def compute_override(number: int, references: list[int] | None) -> list[int] | None:
        selected = _select_main_lines(
            unpack_outline(number), [unpack_outline(ref) for ref in references or []]
        )
        return (
            None
            if selected == _select_main_lines(unpack_outline(number), [])
            else selected
        )

    targets = block.drop_columns("outline").filter(block["is_wanted"])
    overrides = list(
        map(
            compute_override,
            targets["number"].to_pylist(),
            targets["partners"].to_pylist(),
        )
    )
    return (
        targets.select(["digest"])
        .append_column("kept", pa.array(overrides, pa.list_(pa.int32())))
        .drop_null()
    )


def _select_main_lines(
    lines: list[_OutlineLine], references: Sequence[list[_OutlineLine]]
) -> list[int]:
    """Return the indices of the lines that make up the main text."""
    hashes = [line.text_hash for line in lines]
    alignments = [
        set(longest_common_subsequence(hashes, [line.text_hash for line in ref]))
        for ref in references
    ]
    shared_with_any = set().union(*alignments)
    shared_with_all = shared_with_any.intersection(*alignments)
    content = {
        idx: line for idx, line in enumerate(lines) if line.zone != Zone.FURNITURE
    }
    unique_lines = [
        line
        for idx, line in content.items()
        if idx not in shared_with_any and not line.is_link
    ]
    content_containers = {line.container for line in unique_lines}
    selected = {
        idx: line
        for idx, line in content.items()
        if line.container in content_containers
        and (idx not in shared_with_all or line.zone == Zone.ARTICLE)
    }
    return _select_lines_by_markup(selected)


def _select_lines_by_markup(lines: dict[int, _OutlineLine]) -> list[int]:
    """Return the line indices of the article zone, falling back to the main zone and then to all lines."""
    min_length = _MIN_MARKED_FRACTION * sum(line.length for line in lines.values())
    for zone in (Zone.ARTICLE, Zone.MAIN):
        zone_lines = {idx: line for idx, line in lines.items() if line.zone >= zone}
        if any(line.is_headline for line in zone_lines.values()):
            return list(zone_lines)
        if (
            zone_lines
            and sum(line.length for line in zone_lines.values()) >= min_length
        ):
            return [
                idx
                for idx, line in lines.items()
                if line.zone >= zone or line.is_headline
            ]
    return list(lines)
