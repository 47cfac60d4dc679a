"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Index the segment subsets of every text (see ``pigeonhole``). Most texts have enough unique subsets
   for a zero-cost allocation, so they cannot match any other text and are pruned.
2. Deduplicate the remaining texts. For each distinct text, also index its one-deletion neighbourhoods,
   look up the lengths of its posting lists, and choose the cheapest allocation.
3. Take the texts in the chosen lists as candidates and verify them on their words (see ``tiles``).
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.llm.arrays import lengths_to_offsets, argsort_rows, segment_sums
from duebook.llm.hash_index import ENTRIES_PER_PARTITION, REQUEST_SCHEMA, HashIndex
from duebook.llm.pigeonhole import Signatures, TokenSets
from duebook.llm.rows import (
    ROW_KEY,
    Carrier,
    Columns,
    build_text_carrier,
    select_rows_by_key,
    named,
    row_key,
)
from duebook.llm.shards import Shard, ShardedCorpus
from duebook.llm.text import Words, list_column
from duebook.llm.tiles import (
    CANDIDATE,
    PROBER,
    WORD_TRANSLATION,
    CandidateVerifier,
    required_block_count,
)
from duebook.operators.components import connected_components
from duebook.operators.joins import lookup_join
from duebook.sources.scratch import materialize, materialize_result

_SCREENED_SCHEMA = "n_shingles long, words binary"
_SIGNATURE_LISTS_SCHEMA = f"{_SCREENED_SCHEMA}, probed array<long>, listed array<long>"

# Bytes of text per segment subset, assuming minimum-length words.
_BYTES_PER_SUBSET = 4

_ZSTD_OPTIONS = {"compression": "zstd"}


class JaccardJoin:
    """Match documents whose sets of ``width``-word shingles have Jaccard similarity of at least ``threshold``.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. A text with fewer than ``width`` words
    has one shingle. A null or blank text has none and never matches, even another null or blank text.
    Rows are identified by their text, so ids may be null or duplicated; null ids never label a component.

    The constructor reads the documents once and materializes intermediate tables in the shared directory.
    """

    def __init__(
        self,
        docs_df: DataFrame,
        width: int = 5,
        threshold: float = 0.8,
        *,
        id_col: str = "doc_id",
        text_col: str = "text",
    ):
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "Shingles need a word, and the threshold must be above 0 and at most 1."
            )
        self._id_col = id_col
        self._filter = _SignatureFilter(
            width, Fraction(threshold).limit_denominator(10**6)
        )
        input_df = docs_df.select(
            named(id_col).alias("id"), named(text_col).alias("text")
        )
        digest = F.when(F.length("words") > 0, F.unhex(F.sha2("words", 256)))
        self._rows = materialize_result(
            lambda: self._filter.screen(input_df).withColumn("digest", digest),
            _ZSTD_OPTIONS,
        )
        distinct_df = (
            self._rows.filter(F.col("digest").isNotNull())
            .groupBy("digest")
            .agg(F.min("id").alias("least_id"), F.any_value("words").alias("words"))
        )
        self._texts = materialize_result(
            lambda: self._filter.choose_lists(distinct_df).withColumn(
                "node", F.monotonically_increasing_id()
            ),
            _ZSTD_OPTIONS,
        )
        self._seats = materialize(_seats(self._texts))

    def components(self) -> DataFrame:
        """Return each document's id, ``n_shingles`` and ``component_id``, the minimum id in its component."""
        members_df = self._texts.select("node", "digest", "least_id").join(
            self._connect(), "node", "left"
        )
        members_df = materialize(
            members_df.withColumn("component", F.coalesce("component", "node"))
        )
        labels_df = members_df.groupBy("component").agg(
            F.min("least_id").alias("class_id")
        )
        return self._per_document(
            materialize(lookup_join(members_df, labels_df, ["component"])),
            "component_id",
        )

    def membership(self) -> DataFrame:
        """Return each document's id, ``n_shingles`` and ``representative_id``, the minimum id of its duplicates."""
        return self._per_document(
            self._texts.withColumnRenamed("least_id", "class_id"), "representative_id"
        )

    def pairs(self) -> DataFrame:
        """Return each matching pair of representatives once, as ``one_id``, ``other_id`` and ``similarity``."""
        matches_df = (
            self._verifier(spanning=False)
            .all_tiles(self._seats)
            .filter(F.col("one") != F.col("other"))
        )
        endpoints = [
            F.least("one", "other").alias("one"),
            F.greatest("one", "other").alias("other"),
        ]
        edges_df = materialize(matches_df.select(*endpoints, "similarity").distinct())
        pairs_df = edges_df
        for endpoint in ("one", "other"):
            ids = self._texts.select(
                F.col("node").alias(endpoint), F.col("least_id").alias(f"{endpoint}_id")
            )
            pairs_df = lookup_join(pairs_df, ids, [endpoint], skew_from=edges_df)
        ids = F.sort_array(F.array("one_id", "other_id"))
        return pairs_df.select(
            ids[0].alias("one_id"), ids[1].alias("other_id"), "similarity"
        )

    def _verifier(self, *, spanning: bool) -> CandidateVerifier:
        return CandidateVerifier(
            self._texts.select("node", "words"), *self._filter, spanning
        )

    def _connect(self) -> DataFrame:
        """Return the connected component of each matched node, skipping pairs that are already connected.

        The cost of a large near-duplicate cluster is therefore linear in its size, plus the comparisons
        with texts outside the cluster, which no exact method can avoid.
        """
        verifier = self._verifier(spanning=True)
        groups_df = materialize(
            self._seats.groupBy("group").agg(required_block_count().alias("blocks"))
        )
        edges_df = verifier.diagonal_tiles(
            lookup_join(self._seats, groups_df, ["group"])
        )
        components_df = connected_components(edges_df, "one", "other")
        multi_block_df = groups_df.filter("blocks > 1").select("group")
        if multi_block_df.isEmpty():
            return components_df
        pending_df = _regroup_unresolved_candidates(
            lookup_join(self._seats, multi_block_df, ["group"]), components_df
        )
        new_edges_df = verifier.all_tiles(materialize(pending_df))
        return connected_components(
            new_edges_df.union(components_df.select("node", "component")),
            "one",
            "other",
        )

    def _per_document(self, labels_df: DataFrame, output_col: str) -> DataFrame:
        docs_df = self._rows.drop("words")
        has_digest = F.col("digest").isNotNull()
        singletons_df = docs_df.filter(~has_digest).withColumn("class_id", F.col("id"))
        labelled_df = lookup_join(
            docs_df.filter(has_digest),
            labels_df.select("digest", "class_id"),
            ["digest"],
        )
        columns = [
            F.col("id").alias(self._id_col),
            "n_shingles",
            F.col("class_id").alias(output_col),
        ]
        return singletons_df.unionByName(labelled_df).select(*columns)


def drop_near_duplicates(
    docs_df: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep one document per connected component of the ``JaccardJoin``, preserving all columns.

    The document with the minimum id is kept, with nulls ordered first. Repeated blank-text rows are deduplicated.
    """
    keyed_df = docs_df.select(row_key(id_col, text_col), named(text_col).alias("text"))
    components_df = materialize_result(
        lambda: JaccardJoin(keyed_df, width, threshold, id_col=ROW_KEY).components()
    )
    representatives_df = components_df.select(F.col("component_id").alias(ROW_KEY))
    return select_rows_by_key(
        docs_df, components_df, representatives_df, id_col, text_col
    )


def _seats(texts_df: DataFrame) -> DataFrame:
    """Assign each text as a prober to one group, and as a candidate to every group probing one of its lists.

    A prober's group key is its minimum candidate node, so texts with similar candidates are grouped together.
    """
    postings_df = texts_df.select(
        "node", "n_shingles", F.explode("listed").alias("list")
    )
    min_nodes_df = postings_df.groupBy("list").agg(F.min("node").alias("leader"))
    probers_df = materialize(
        lookup_join(
            texts_df.select("node", "n_shingles", F.explode("probed").alias("list")),
            min_nodes_df,
            ["list"],
        )
        .groupBy("node", "n_shingles")
        .agg(F.min("leader").alias("group"), F.collect_list("list").alias("probed"))
    )
    probed_lists_df = probers_df.select("group", F.explode("probed").alias("list"))
    groups_by_list_df = probed_lists_df.groupBy("list").agg(
        F.sort_array(F.collect_set("group")).alias("groups")
    )
    candidates_df = (
        lookup_join(postings_df, groups_by_list_df, ["list"])
        .groupBy("node", "n_shingles")
        .agg(F.array_distinct(F.flatten(F.collect_set("groups"))).alias("groups"))
        .select(
            "node",
            "n_shingles",
            F.explode("groups").alias("group"),
            F.lit(CANDIDATE).alias("role"),
        )
    )
    return candidates_df.union(
        probers_df.select("node", "n_shingles", "group", F.lit(PROBER))
    )


def _regroup_unresolved_candidates(
    members_df: DataFrame, components_df: DataFrame
) -> DataFrame:
    """Regroup members to compare all pairs except those within a group's largest component, its core.

    Non-core texts probe all candidates, while core texts probe the non-core candidates in a second group.
    """
    members_df = materialize(members_df.join(components_df, "node", "left"))
    sizes_df = (
        members_df.filter(F.col("component").isNotNull())
        .groupBy("group", "component")
        .count()
    )
    cores_df = sizes_df.groupBy("group").agg(
        F.max(F.struct("count", "component"))["component"].alias("core")
    )
    members_df = lookup_join(members_df, cores_df, ["group"], "left")
    in_core = F.coalesce(F.col("component") == F.col("core"), F.lit(False))
    is_prober = F.col("role") == PROBER
    split_df = members_df.filter(is_prober == in_core).withColumn(
        "group", F.bitwise_not("group")
    )
    return (
        members_df.filter(~(is_prober & in_core))
        .unionByName(split_df)
        .select("node", "n_shingles", "group", "role")
    )


class _SignatureFilter(NamedTuple):
    """A two-pass signature filter that prunes texts and then selects their posting lists."""

    width: int
    threshold: Fraction

    def screen(self, docs_df: DataFrame) -> DataFrame:
        """Return each ``id`` with ``n_shingles``, populating ``words`` only if the text may have a match."""
        corpus = ShardedCorpus(
            build_text_carrier(docs_df, "text", ["id"], _SCREENED_SCHEMA)
        )
        steps = _ShardProcessor(
            *self, HashIndex(corpus.parts(ENTRIES_PER_PARTITION * _BYTES_PER_SUBSET))
        )
        return corpus.results(
            steps.screen,
            steps.index.answer(corpus.visit(steps.index_subsets, REQUEST_SCHEMA)),
        )

    def choose_lists(self, texts_df: DataFrame) -> DataFrame:
        """Return each text with the posting lists it probes and those it appears in."""
        corpus = ShardedCorpus(
            Carrier.of(texts_df, F.col("words"), None, _SIGNATURE_LISTS_SCHEMA)
        )
        steps = _ShardProcessor(
            *self, HashIndex(corpus.parts(ENTRIES_PER_PARTITION * _BYTES_PER_SUBSET))
        )
        return corpus.results(
            steps.choose_lists,
            steps.index.answer(corpus.visit(steps.index_all, REQUEST_SCHEMA)),
        )


class _ShardProcessor(NamedTuple):
    """The per-shard steps of both signature filter passes."""

    width: int
    threshold: Fraction
    index: HashIndex

    def index_subsets(self, shard: Shard) -> Iterator[pa.RecordBatch]:
        yield self.index.requests(shard, self._sign(shard)[2].subsets, is_probe=False)

    def screen(self, shard: Shard) -> Columns:
        words, sets, signatures = self._sign(shard)
        subset_counts, _ = self.index.hits(shard, signatures.subsets)
        return sets.sizes, _join_selected_words(
            words, signatures.may_have_partner(subset_counts > 1)
        )

    def index_all(self, shard: Shard) -> Iterator[pa.RecordBatch]:
        # Deletion signatures only need to match subsets, never each other, so they are sent as probes.
        signatures = self._sign(shard)[2]
        yield self.index.requests(shard, signatures.subsets, is_probe=False)
        yield self.index.requests(shard, signatures.deletions(), is_probe=True)

    def choose_lists(self, shard: Shard) -> Columns:
        words, sets, signatures = self._sign(shard)
        subsets = signatures.subsets
        deletions = signatures.deletions()
        slot_sets = signatures.slot_sets
        n_exact, n_supersets = self.index.hits(shard, subsets)
        n_subsets, _ = self.index.hits(shard, deletions)
        n_other_exact = np.maximum(n_exact - 1, 0)
        allocation = signatures.allocate(
            n_other_exact,
            n_supersets + segment_sums(n_subsets, signatures.token_offsets),
        )

        # Each signature has two posting lists, keyed by the low bit: exact matches (0) and supersets (1).
        token_sets = signatures.per_token(slot_sets)
        subset_keys = subsets << 1
        deletion_keys = subsets << 1 | 1
        probes = _non_empty_list_keys(
            len(sets.sizes),
            (slot_sets, subset_keys, n_other_exact * (allocation > 0)),
            (slot_sets, deletion_keys, n_supersets * (allocation > 1)),
            (
                token_sets,
                deletions << 1,
                n_subsets * signatures.per_token(allocation > 1),
            ),
        )
        postings = _non_empty_list_keys(
            len(sets.sizes),
            (slot_sets, subset_keys, n_exact),
            (token_sets, deletions << 1 | 1, n_subsets),
        )
        return (
            sets.sizes,
            _join_selected_words(words, postings.value_parent_indices().to_numpy()),
            probes,
            postings,
        )

    def _sign(self, shard: Shard) -> tuple[Words, TokenSets, Signatures]:
        words = shard.texts().words(WORD_TRANSLATION)
        sets = TokenSets.of_shingles(words, self.width)
        return words, sets, Signatures.of(sets, self.threshold)


def _join_selected_words(words: Words, text_indices: np.ndarray) -> pa.Array:
    is_selected = np.bincount(text_indices, minlength=len(words.counts)) > 0
    return words.joined(np.repeat(is_selected, words.counts))


def _non_empty_list_keys(n_sets: int, *sources: Sequence[np.ndarray]) -> pa.Array:
    """Return each set's non-empty posting list keys, given (set index, key, list length) column triples."""
    set_ids, keys = (
        np.concatenate([source[column][source[2] > 0] for source in sources])
        for column in (0, 1)
    )
    offsets = lengths_to_offsets(np.bincount(set_ids, minlength=n_sets))
    return list_column(keys[argsort_rows(set_ids)].view(np.int64), offsets)
