"""Tiled exact Jaccard verification: each tile compares a bounded block of probes with a block of candidates.

Candidate pairs are never materialized. Texts that share most of their candidates form a *group* together
with those candidates. A *membership* assigns a text (``node``) to a group as a probe or a candidate.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.llm.arrays import parent_indices, concat_ranges, find_runs, argsort_rows
from duebook.llm.rows import Batches, combine_batches
from duebook.llm.text import WHITE_SPACE, Texts, build_word_translation
from duebook.operators.joins import lookup_join
from duebook.operators.skew import get_shuffle_partitions

WORD_TRANSLATION = build_word_translation(WHITE_SPACE, fold_case=True)

# Bit flags for a text's role in a group.
PROBER, CANDIDATE = 1, 2

# Target block size: about BLOCK_TEXTS texts, or fewer if they would exceed SHINGLES_PER_BLOCK.
BLOCK_TEXTS = 256
SHINGLES_PER_BLOCK = 1 << 18

_COLUMNS_PER_CHUNK = 4096
_TILES_PER_BATCH = 256


def required_block_count(condition: Column | None = None) -> Column:
    """Return an aggregate expression for the number of blocks needed to hold the matching memberships."""
    weight = F.greatest(F.col("n_shingles"), F.lit(SHINGLES_PER_BLOCK // BLOCK_TEXTS))
    return F.ceil(
        F.sum(weight if condition is None else F.when(condition, weight))
        / SHINGLES_PER_BLOCK
    )


@dataclass(frozen=True)
class CandidateVerifier:
    """Finds similarity edges within candidate groups. ``texts`` holds the ``words`` of each ``node``.

    With ``spanning``, each tile emits only enough edges to preserve its connected components.
    """

    texts: DataFrame
    width: int
    threshold: Fraction
    spanning: bool

    def diagonal_tiles(self, memberships: DataFrame) -> DataFrame:
        """Hash-partition each group into ``blocks`` blocks and verify the pairs within each block.

        This fully verifies single-block groups. In larger groups a text is assigned to a block
        independently for each role, which connects most similar texts at linear cost.
        """
        tile = F.pmod(F.xxhash64("node", "role", "group"), F.col("blocks")).alias(
            "tile"
        )
        assignments = (
            memberships.repartition("node")
            .groupBy("node", "group", tile)
            .agg(F.bit_or("role").alias("role"))
        )
        return self._verify(assignments.join(self.texts, "node"))

    def all_tiles(self, memberships: DataFrame) -> DataFrame:
        """Verify every probe block against every candidate block in the same group."""
        is_probe = F.col("role") == PROBER
        grid_shapes = memberships.groupBy("group").agg(
            required_block_count(is_probe).alias("rows"),
            required_block_count(~is_probe).alias("columns"),
        )
        member_texts = lookup_join(memberships, grid_shapes.dropna(), ["group"]).join(
            self.texts, "node"
        )
        n_rows = F.col("rows")
        n_columns = F.col("columns")
        row, column = (
            F.pmod(F.xxhash64("node"), n_blocks) for n_blocks in (n_rows, n_columns)
        )
        tile_ids = F.when(
            is_probe, F.sequence(row * n_columns, (row + 1) * n_columns - 1)
        ).otherwise(F.sequence(column, n_rows * n_columns - 1, n_columns))
        return self._verify(member_texts.withColumn("tile", F.explode(tile_ids)))

    def _verify(self, assignments: DataFrame) -> DataFrame:
        shingle_size = self.width
        threshold = self.threshold
        spanning = self.spanning

        def verify_partition(batches: Batches) -> Batches:
            edge_batches = []
            for tile in _iter_tiles(batches):
                edge_batches.append(
                    _verify_tile(tile, shingle_size, threshold, spanning)
                )
                if len(edge_batches) == _TILES_PER_BATCH or not spanning:
                    yield pa.concat_batches(edge_batches)
                    edge_batches = []
            if edge_batches:
                yield pa.concat_batches(edge_batches)

        tiles = assignments.select("group", "tile", "node", "role", "words")
        tiles = tiles.repartition(
            get_shuffle_partitions(assignments.sparkSession), "group", "tile"
        )
        schema = "one long, other long" + ("" if spanning else ", similarity double")
        return tiles.sortWithinPartitions("group", "tile", "node").mapInArrow(
            verify_partition, schema
        )


def _iter_tiles(batches: Batches) -> Batches:
    def iter_keyed_slices() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            group_ids = batch["group"].to_numpy()
            tile_ids = batch["tile"].to_numpy()
            for start, length in zip(*find_runs(group_ids, tile_ids)):
                yield (group_ids[start], tile_ids[start]), batch.slice(start, length)

    for _, tile_slices in groupby(iter_keyed_slices(), itemgetter(0)):
        yield combine_batches(batch_slice for _, batch_slice in tile_slices)


def _build_shingle_incidence(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (text index, shingle ID) pairs sorted by shingle. IDs come from exact words, not hashes."""
    words = Texts.of(texts).words(WORD_TRANSLATION)
    word_ids = words.column().dictionary_encode().indices.to_numpy() + 1
    counts = np.maximum(words.counts - shingle_size + 1, 1)
    text_indices = parent_indices(counts)
    starts = concat_ranges(words.offsets[:-1], counts)
    remaining = words.offsets[1:][text_indices] - starts
    columns = [
        word_ids.take(starts + offset, mode="clip") * (offset < remaining)
        for offset in range(shingle_size)
    ]
    order = argsort_rows(*columns)
    shingle_ids = parent_indices(find_runs(*(column[order] for column in columns))[1])
    distinct, _ = find_runs(shingle_ids, text_indices[order])
    return text_indices[order[distinct]], shingle_ids[distinct]


def _verify_tile(
    tile: pa.RecordBatch, shingle_size: int, threshold: Fraction, spanning: bool
) -> pa.RecordBatch:
    nodes = tile["node"].to_numpy()
    roles = tile["role"].to_numpy()
    probes = np.flatnonzero(roles & PROBER)
    candidates = np.flatnonzero(roles & CANDIDATE)
    text_indices, shingle_ids = _build_shingle_incidence(tile["words"], shingle_size)
    shingle_counts = np.bincount(text_indices)

    doc_freqs = np.bincount(shingle_ids)
    text_indices = text_indices[doc_freqs[shingle_ids] > 1]
    column_indices = parent_indices(doc_freqs[doc_freqs > 1])
    intersection = np.zeros((len(probes), len(candidates)), np.int64)
    for start, length in zip(*find_runs(column_indices // _COLUMNS_PER_CHUNK)):
        chunk_columns = column_indices[start : start + length] % _COLUMNS_PER_CHUNK
        incidence = np.zeros((len(nodes), chunk_columns[-1] + 1), np.float32)
        incidence[text_indices[start : start + length], chunk_columns] = 1
        intersection += (incidence[probes] @ incidence[candidates].T).astype(np.int64)

    union = shingle_counts[probes, None] + shingle_counts[candidates] - intersection
    is_match = intersection * threshold.denominator >= union * threshold.numerator
    row_indices, column_indices = np.nonzero(is_match)
    src = probes[row_indices]
    dst = candidates[column_indices]
    if spanning:
        roots = _find_component_roots(len(nodes), src, dst)
        src = np.flatnonzero(nodes[roots] != nodes)
        return pa.record_batch({"one": nodes[src], "other": nodes[roots[src]]})
    similarity = intersection[is_match] / union[is_match]
    return pa.record_batch(
        {"one": nodes[src], "other": nodes[dst], "similarity": similarity}
    )


def _find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the lowest node index in each node's connected component."""
    roots = np.arange(n_nodes)
    while (roots[src] != roots[dst]).any():
        min_roots = np.minimum(roots[src], roots[dst])
        np.minimum.at(roots, src, min_roots)
        np.minimum.at(roots, dst, min_roots)
        roots = roots[roots]
    return roots
