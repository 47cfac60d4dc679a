"""Read CSV records in parallel, with one task per input split, even when values contain line breaks.

A task cannot tell whether its split starts inside a quoted value, so the first pass evaluates both cases.
Chaining these summaries, one row per split, resolves each split's initial quote state and first record
number. The second pass assembles lines into records within each split. Only fragments of records that
span split boundaries are shuffled, and the files are never copied.
"""

import re
import sys
from collections.abc import Iterator, Mapping
from itertools import groupby, pairwise
from operator import attrgetter, itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.operators.skew import estimate_task_slots
from duebook.sources.files import read_first_bytes

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A quote opens a quoted value only at the start of a field. Anywhere else it is a literal character.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+'
_COMPLETE_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"

_MIN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"
_HEADER_BYTES = 1 << 16

_SPLIT_SUMMARY_SCHEMA = (
    "split long, file string, start long, ends_open array<boolean>, records array<long>"
)
_FRAGMENT_SCHEMA = "file_number long, position long, is_header boolean, start long, is_whole boolean, record string"

Batches = Iterator[pa.RecordBatch]


class _SplitStart(NamedTuple):
    """Parser state at the start of a split. A header shares the position of the last record before its file."""

    file_number: int
    start: int
    is_open: bool
    header_position: int
    last_position: int


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read each CSV ``record`` as text, with its 1-based ``position`` and an ``is_header`` flag.

    Files are ordered by path, and empty lines between records are skipped. An unclosed quote
    raises an error.
    """
    # Both passes need identical splits. Without this setting, split size depends on the live executors.
    if spark.conf.get(_MIN_PARTITIONS_SETTING, None) is None:
        spark.conf.set(_MIN_PARTITIONS_SETTING, estimate_task_slots(spark))
    line_sep = _detect_line_separator(spark, path)
    lines_df = _with_quote_state(spark.read.text(path, lineSep=line_sep))
    split_starts, spanned_splits = _resolve_split_starts(
        lines_df.drop("value").mapInArrow(_summarize_splits, _SPLIT_SUMMARY_SCHEMA)
    )
    # Broadcast variables pickle classes by reference rather than by value, so use plain tuples.
    broadcast_starts = spark.sparkContext.broadcast(
        {split_id: tuple(state) for split_id, state in split_starts.items()}
    )

    def extract_fragments(df: DataFrame) -> DataFrame:
        pruned_df = df.drop("file", "start")
        return pruned_df.mapInArrow(
            lambda batches: _pieces(batches, broadcast_starts.value, line_sep),
            _FRAGMENT_SCHEMA,
        )

    keys = ["file_number", "position", "is_header"]
    records_df = extract_fragments(lines_df).filter("is_whole").select(*keys, "record")
    if spanned_splits:
        sorted_fragments = F.sort_array(F.collect_list(F.struct("start", "record")))[
            "record"
        ]
        fragments_df = extract_fragments(
            lines_df.filter(f"split IN ({', '.join(map(str, spanned_splits))})")
        ).filter("NOT is_whole")
        records_df = records_df.union(
            fragments_df.groupBy(*keys).agg(F.array_join(sorted_fragments, line_sep))
        )
    trimmed_record = F.expr(
        r"if(endswith(record, '\r'), left(record, length(record) - 1), record)"
    )
    return records_df.select(trimmed_record.alias("record"), "position", "is_header")


def _detect_line_separator(spark: SparkSession, path: str) -> str:
    """Return the last character of the first line break outside quotes."""
    for file in sorted(spark.read.text(path).inputFiles()):
        unquoted = re.sub(
            rb'"[^"]*"', b"", read_first_bytes(spark, file, _HEADER_BYTES)
        )
        if match := re.search(rb"\r?\n|\r", unquoted):
            return match.group()[-1:].decode()
    return "\n"


def _with_quote_state(text_df: DataFrame) -> DataFrame:
    """Add each line's split ID and whether it ends inside quotes, for both possible initial states."""
    line = F.col("value")
    has_quote = F.col("value").contains('"')
    file = F.col("_metadata.file_path")
    start = F.col("_metadata.file_block_start")
    return text_df.select(
        F.xxhash64(file, start, "_metadata.file_block_length").alias("split"),
        file.alias("file"),
        start.alias("start"),
        (has_quote & ~line.rlike(_COMPLETE_RECORD_PATTERN)).alias("opens"),
        (
            ~has_quote | ~F.concat(F.lit('"'), line).rlike(_COMPLETE_RECORD_PATTERN)
        ).alias("stays_open"),
        line.isin("", "\r").alias("is_empty"),
        line,
    )


def _group_by_split(batches: Batches) -> Iterator[tuple[int, Batches]]:
    def iter_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            runs = pc.run_end_encode(batch["split"])
            bounds = pairwise([0, *runs.run_ends.to_pylist()])
            for split_id, (start, end) in zip(runs.values.to_pylist(), bounds):
                yield split_id, batch.slice(start, end - start)

    return (
        (split_id, map(itemgetter(1), group))
        for split_id, group in groupby(iter_slices(), itemgetter(0))
    )


def _track_quote_state(
    lines: pa.RecordBatch, in_quotes: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the quote state before each line and after the last, and a mask of lines that start a record."""
    opens, stays_open = (
        np.append(in_quotes, lines[name]) for name in ("opens", "stays_open")
    )
    # Each line preserves the quote state, toggles it, or resets it to a fixed value.
    toggle_counts = np.cumsum(opens & ~stays_open)
    last_reset = np.maximum.accumulate(
        np.where(opens == stays_open, np.arange(len(opens)), 0)
    )
    states = (opens[last_reset] + toggle_counts - toggle_counts[last_reset]) % 2 == 1
    return states, ~states[:-1] & ~np.array(lines["is_empty"])


def _summarize_splits(batches: Batches) -> Batches:
    """Yield each split's final quote state and count of record starts, for both possible initial states."""
    for split_id, slices in _group_by_split(batches):
        ends_in_quotes = [False, True]
        record_counts = [0, 0]
        for lines in slices:
            for case in (0, 1):
                states, is_record_start = _track_quote_state(
                    lines, ends_in_quotes[case]
                )
                ends_in_quotes[case], record_counts[case] = bool(
                    states[-1]
                ), record_counts[case] + int(is_record_start.sum())
        split_metadata = {
            "split": [split_id],
            "file": lines["file"][:1],
            "start": lines["start"][:1],
        }
        yield pa.record_batch(
            split_metadata | {"ends_open": [ends_in_quotes], "records": [record_counts]}
        )


def _resolve_split_starts(
    summaries_df: DataFrame,
) -> tuple[dict[int, _SplitStart], list[int]]:
    """Return each split's initial state and the IDs of splits that share a record with another split."""
    split_starts, spanned_splits, position = {}, [], 0
    sorted_summaries = sorted(summaries_df.collect(), key=attrgetter("file", "start"))
    for file_number, (file, file_summaries) in enumerate(
        groupby(sorted_summaries, attrgetter("file"))
    ):
        in_quotes, last_position = False, position - 1
        for summary in file_summaries:
            split_starts[summary.split] = _SplitStart(
                file_number, summary.start, in_quotes, position, last_position
            )
            if in_quotes or summary.ends_open[in_quotes]:
                spanned_splits.append(summary.split)
            in_quotes, last_position = (
                summary.ends_open[in_quotes],
                last_position + summary.records[in_quotes],
            )
        if in_quotes:
            raise ValueError(
                f"[MALFORMED_RECORD] Record {last_position - position} of {file} never closes a quote."
            )
        position = max(position, last_position)
    return split_starts, spanned_splits


def _align_batches_to_records(slices: Batches, in_quotes: bool) -> Batches:
    """Rebatch the lines of a split so that only the last batch can end mid-record."""
    buffered = []
    for lines in slices:
        states, _ = _track_quote_state(lines, in_quotes)
        in_quotes = states[-1]
        end = np.flatnonzero(~states).max(initial=0)
        if end:
            yield pa.concat_batches([*buffered, lines.slice(0, end)])
            buffered = []
        if in_quotes:
            buffered.append(lines.slice(end))
    if buffered:
        yield pa.concat_batches(buffered)


def _pieces(
    batches: Batches, split_starts: Mapping[int, _SplitStart], line_sep: str
) -> Batches:
    """Yield the complete records and record fragments in each split."""
    for split_id, slices in _group_by_split(batches):
        if split_id not in split_starts:
            raise RuntimeError(
                "The CSV files or the size of their splits changed while they were read."
            )
        file_number, start, in_quotes, header_position, last_position = split_starts[
            split_id
        ]
        for lines in _align_batches_to_records(slices, in_quotes):
            states, is_record_start = _track_quote_state(lines, in_quotes)
            bounds = np.union1d(np.flatnonzero(~states), [0, lines.num_rows])
            start_indices = bounds[:-1]
            positions = last_position + np.cumsum(is_record_start)[start_indices]
            grouped_lines = pa.ListArray.from_arrays(
                bounds, lines["value"].cast(pa.string())
            )
            fragments = {
                "file_number": np.full(len(start_indices), file_number),
                "position": positions,
                "is_header": positions == header_position,
                "start": np.full(len(start_indices), start),
                "is_whole": ~states[start_indices] & ~states[bounds[1:]],
                "record": pc.binary_join(grouped_lines, line_sep),
            }
            yield pa.record_batch(fragments).filter(
                is_record_start[start_indices] | states[start_indices]
            )
            in_quotes = states[-1]
            last_position = positions[-1]
