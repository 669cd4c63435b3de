"""Exact Jaccard similarity join on word shingles, based on partitioning the shingle universe.

Implements Deng, Li, Wen and Feng, "An Efficient Partition Based Method for Exact Set Similarity Joins" (2015). See the
``segments`` module for the pigeonhole argument.

1. Deduplicate identical shingle sets, keeping one representative of each.
2. Prune sets that have too many unique segments to match any other set. This removes most sets.
3. Build an inverted index on the remaining sets' segments and each segment's one-deletion neighbourhood.
4. For each set, select the shortest posting lists that together are guaranteed to contain all its matches.
5. Verify candidates against the actual words in tiles of bounded size, without materialising candidate pairs as rows.

Text is split into words on ASCII whitespace, and only A to Z are lowercased. A text with fewer words than the shingle
width has one shingle. A null or blank text has no shingles and matches nothing. Rows with the same ``doc_id`` are
treated as one document; if their texts differ, the text with the highest hash is used. Rows with a null ``doc_id`` are
ignored, as are all other columns. Texts are never truncated, and empty input produces empty output.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.llm.segments import JaccardSimilarity, shingle_sets
from tickerloom.llm.steps import select_id_and_text, stored, sanitized_text
from tickerloom.llm.words import split_batches
from tickerloom.operators.components import find_component_roots
from tickerloom.operators.skew import prefilter_by_keys

SHINGLE_WORDS = 5
THRESHOLD = 0.8
# Target number of shingles per tile block. Short texts count as 256 shingles, which also bounds a tile's matrix sizes.
BLOCK_SHINGLES = 1 << 17
_MIN_WEIGHT = 256

_Batches = Iterator[pa.RecordBatch]


class JaccardJoin(NamedTuple):
    """All matching pairs in a corpus. Pairs of identical sets are implied by a shared representative."""

    members: DataFrame
    """``doc_id``, ``n_shingles`` and ``representative``, the smallest id with the same shingle set."""
    links: DataFrame
    """Matching pairs of representatives (``left_id`` < ``right_id``) and their ``similarity``."""

    def link_counts(self) -> DataFrame:
        """Return the members with ``n_links``, the number of other documents each matches, including duplicates."""
        group_sizes = stored(
            self.members.groupBy("representative").agg(F.count("*").alias("n_copies"))
        )
        endpoints = F.array(
            F.array("left_id", "right_id"), F.array("right_id", "left_id")
        )
        directed_edges = self.links.select(F.explode(endpoints).alias("ends"))
        neighbours = directed_edges.selectExpr(
            "ends[0] AS own", "ends[1] AS representative"
        ).join(group_sizes, "representative")
        partial_counts = group_sizes.withColumn(
            "n_copies", F.col("n_copies") - 1
        ).union(neighbours.select("own", "n_copies"))
        totals = stored(
            partial_counts.groupBy("representative").agg(
                F.sum("n_copies").alias("n_links")
            )
        )
        return self.members.join(totals, "representative").select(
            *self.members.columns, "n_links"
        )


def _summarize_shingle_sets(
    similarity: JaccardSimilarity, batches: _Batches
) -> _Batches:
    for batch in split_batches(batches):
        hashes, sizes = shingle_sets(batch["text"], similarity.width)
        digests = [
            xxhash.xxh3_128_digest(shingles) if len(shingles) else None
            for shingles in np.split(hashes, sizes.cumsum()[:-1])
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "version": batch["version"],
                "n_shingles": sizes,
                "digest": pa.array(digests, pa.binary()),
                "needed": similarity.layout(sizes, guest=False)[2],
                "needed_as_guest": similarity.layout(sizes, guest=True)[2],
            }
        )


def _nonempty_segments(similarity: JaccardSimilarity, batches: _Batches) -> _Batches:
    for batch in split_batches(batches):
        hashes, sizes = shingle_sets(batch["text"], similarity.width)
        for guest in False, True:
            segments = similarity.cut(hashes, sizes, guest)
            nonempty = np.flatnonzero(segments.lengths)
            ids = batch["doc_id"].take(segments.owners[nonempty])
            signatures = segments.signatures[nonempty].view(np.int64)
            yield pa.record_batch(
                {
                    "doc_id": ids,
                    "guest": np.full(len(ids), guest),
                    "signature": signatures,
                }
            )


def _build_index_entries(
    similarity: JaccardSimilarity, deleting: bool, batches: _Batches
) -> _Batches:
    for batch in split_batches(batches):
        hashes, sizes = shingle_sets(batch["text"], similarity.width)
        for guest in False, True:
            segments = similarity.cut(hashes, sizes, guest)
            indices, signatures = (
                segments.deletions() if deleting else (slice(None), segments.signatures)
            )
            _, n_segments, n_required = similarity.layout(sizes, guest)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(segments.owners[indices]),
                    "guest": np.full(len(signatures), guest),
                    "spare_steps": (2 * n_segments - n_required)[
                        segments.owners[indices]
                    ],
                    "segment": segments.numbers[indices],
                    "signature": signatures.view(np.int64),
                }
            )


def _verify_tile(
    similarity: JaccardSimilarity, tile: pa.Table
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids, row_indices = np.unique(tile["doc_id"].to_numpy(), return_index=True)
    return ids, *similarity.links(
        tile["text"].take(row_indices).cast(pa.large_binary()).to_pylist()
    )


def _block_count(weight: Column, block_shingles: int) -> Column:
    return F.ceil(F.sum(weight) / block_shingles)


class _Corpus:
    """Materialised intermediate tables for one join, up to and including the candidate groups (cohorts)."""

    def __init__(
        self, docs: DataFrame, similarity: JaccardSimilarity, block_shingles: int
    ):
        self._similarity = similarity
        self._block_shingles = block_shingles
        versioned_docs = (
            select_id_and_text(docs)
            .filter(F.col("doc_id").isNotNull())
            .withColumn("version", F.xxhash64("text"))
        )
        self._sets = stored(self._described(versioned_docs))
        by_digest = self._sets.filter(F.col("digest").isNotNull()).groupBy("digest")
        self.classes = stored(by_digest.agg(F.min("doc_id").alias("representative")))

        candidates = stored(self._contested(versioned_docs))
        texts = prefilter_by_keys(versioned_docs, candidates, ["doc_id"]).join(
            candidates.hint("shuffle_hash"), ["doc_id", "version"]
        )
        self._texts = stored(
            texts.dropDuplicates(["doc_id", "version"]).select(
                "doc_id", "n_shingles", "text"
            )
        )
        self.cohorts = stored(self._cohorts(stored(self._allocated(self._postings()))))

    def _described(self, docs: DataFrame) -> DataFrame:
        schema = "doc_id long, version long, n_shingles long, digest binary, needed long, needed_as_guest long"
        summaries = docs.mapInArrow(
            partial(_summarize_shingle_sets, self._similarity), schema
        )
        deduplicated = summaries.groupBy("doc_id").agg(
            F.max(F.struct(*summaries.columns)).alias("set"),
            F.count("*").alias("n_rows"),
        )
        return deduplicated.select("set.*", "n_rows")

    def _contested(self, docs: DataFrame) -> DataFrame:
        """Return the representatives that cannot be pruned based on their unique segments alone."""
        segments = docs.drop("version").mapInArrow(
            partial(_nonempty_segments, self._similarity),
            "doc_id long, guest boolean, signature long",
        )
        signature_counts = segments.groupBy("signature").agg(
            F.count("*").alias("n_holders"),
            F.min("doc_id").alias("doc_id"),
            F.min("guest").alias("guest"),
        )
        unique_by_doc = signature_counts.filter("n_holders = 1").groupBy("doc_id")
        unique_counts = unique_by_doc.agg(
            F.count_if(~F.col("guest")).alias("free"),
            F.count_if("guest").alias("free_as_guest"),
        )
        is_prunable = F.expr(
            "n_rows = 1 AND free >= needed AND free_as_guest >= needed_as_guest"
        )
        representatives = self._sets.join(
            self.classes.select(F.col("representative").alias("doc_id")), "doc_id"
        )
        candidates = representatives.join(unique_counts, "doc_id", "left").filter(
            ~is_prunable.eqNullSafe(True)
        )
        return candidates.select("doc_id", "version", "n_shingles")

    def _postings(self) -> DataFrame:
        """Return the entries of posting lists shared by multiple sets, with the ``cost`` of probing each list.

        Step 1 for a segment probes the list of identical segments, which rules out one difference. Step 2 also probes
        the lists of segments that differ by one shingle, which rules out a second.
        """
        schema = (
            "doc_id long, guest boolean, spare_steps long, segment long, signature long"
        )
        exact_entries, deletion_entries = (
            self._texts.mapInArrow(
                partial(_build_index_entries, self._similarity, deleting), schema
            )
            for deleting in (False, True)
        )
        exact_counts = stored(
            exact_entries.groupBy("signature").agg(F.count("*").alias("wholes"))
        )
        matched_deletions = stored(
            deletion_entries.join(exact_counts, "signature", "left_semi")
        )
        deletion_counts = matched_deletions.groupBy("signature").agg(
            F.count("*").alias("nears")
        )
        list_sizes = stored(
            exact_counts.join(deletion_counts, "signature", "left").filter(
                "wholes > 1 OR nears > 0"
            )
        )

        entries = exact_entries.withColumn("first_step", F.lit(1)).unionByName(
            matched_deletions.withColumn("first_step", F.lit(2))
        )
        steps = entries.join(list_sizes, "signature").withColumn(
            "step", F.explode(F.sequence("first_step", F.lit(2)))
        )
        cost = F.expr("if(step = 1, wholes - 1, zeroifnull(wholes + nears - 1))")
        # Keep step 2 even at zero cost, because skipping step 1 means skipping step 2 as well.
        return steps.select(*exact_entries.columns, "step", cost.alias("cost")).filter(
            "cost > 0 OR step = 2"
        )

    @staticmethod
    def _allocated(postings: DataFrame) -> DataFrame:
        """Flag the posting lists that each set probes, skipping its ``spare_steps`` most expensive steps."""
        doc_window = Window.partitionBy("doc_id")
        step_window = Window.partitionBy("doc_id", "guest", "segment").orderBy("step")
        cost_window = Window.partitionBy("doc_id", "guest").orderBy(
            F.desc("cost_so_far"), F.desc("step"), "segment"
        )
        # Centrality measures a set's overlap with other sets. A hash in the low 32 bits breaks ties.
        centrality = F.shiftleft(
            F.floor(F.log(F.sum("cost").over(doc_window)) * (1 << 24)), 32
        ) + F.hash("doc_id")
        with_costs = postings.repartition("doc_id").withColumns(
            {"cost_so_far": F.sum("cost").over(step_window), "centrality": centrality}
        )
        flagged = with_costs.withColumn(
            "probing", F.dense_rank().over(cost_window) > F.col("spare_steps")
        )
        return flagged.filter("cost > 0").select(
            "doc_id", "signature", "step", "centrality", "probing"
        )

    def _cohorts(self, postings: DataFrame) -> DataFrame:
        """Merge the probed posting lists into cohorts by ``anchor``, the most central set in each list.

        Near-duplicates share hundreds of lists but only one or two cohorts, so their texts are shuffled once or twice.
        """
        posting_lists = postings.groupBy("signature", "step").agg(
            F.max_by("doc_id", "centrality").alias("anchor"),
            F.max("probing").alias("is_read"),
        )
        anchored_postings = postings.join(
            stored(posting_lists.filter("is_read")), ["signature", "step"]
        )
        members = anchored_postings.groupBy("anchor", "doc_id").agg(
            F.max("probing").alias("probing")
        )
        weight = F.least(
            F.greatest("n_shingles", F.lit(_MIN_WEIGHT)), F.lit(self._block_shingles)
        )
        return members.join(
            self._texts.select("doc_id", weight.alias("weight")), "doc_id"
        )

    def members(self, classes: DataFrame) -> DataFrame:
        """Join each document to its equivalence class. The class columns are null for empty shingle sets."""
        return self._sets.join(classes, "digest", "left")

    def block_counts(self) -> DataFrame:
        """Return the number of ``blocks`` in each cohort."""
        return self.cohorts.groupBy("anchor").agg(
            _block_count(F.col("weight"), self._block_shingles).alias("blocks")
        )

    def tiles(self, join_sides: DataFrame) -> DataFrame:
        """Assign rows to tiles, pairing every left block with every right block per ``anchor`` and ``part``."""
        is_left = F.col("is_left")
        grid_shapes = join_sides.groupBy("anchor", "part").agg(
            _block_count(F.when(is_left, F.col("weight")), self._block_shingles).alias(
                "lefts"
            ),
            _block_count(F.when(~is_left, F.col("weight")), self._block_shingles).alias(
                "rights"
            ),
        )
        replicated = join_sides.join(
            stored(grid_shapes.dropna()), ["anchor", "part"]
        ).withColumns(
            {
                "own": F.expr(
                    "pmod(xxhash64(anchor, doc_id), if(is_left, lefts, rights))"
                ),
                "other": F.expr("explode(sequence(0, if(is_left, rights, lefts) - 1))"),
            }
        )
        left_block = F.expr("if(is_left, own, other)")
        right_block = F.expr("if(is_left, other, own)")
        return replicated.select(
            "doc_id", F.array("anchor", "part", left_block, right_block).alias("tile")
        )

    def all_links(self, tiles: DataFrame) -> DataFrame:
        """Return all distinct pairs that share a tile and meet the similarity threshold."""
        similarity = self._similarity

        def find_similar_pairs(tile: pa.Table) -> pa.Table:
            ids, adjacency, scores = _verify_tile(similarity, tile)
            left, right = np.nonzero(np.triu(adjacency, 1))
            return pa.table(
                {
                    "left_id": ids[left],
                    "right_id": ids[right],
                    "similarity": scores[left, right],
                }
            )

        grouped = tiles.join(self._texts, "doc_id").groupBy("tile")
        return grouped.applyInArrow(
            find_similar_pairs, "left_id long, right_id long, similarity double"
        ).distinct()

    def spanning_links(self, tiles: DataFrame) -> DataFrame:
        """Link each ``node`` to the smallest id reachable within its tile, with at most one row per text and tile."""
        similarity = self._similarity

        def build_spanning_forest(tile: pa.Table) -> pa.Table:
            ids, adjacency, _ = _verify_tile(similarity, tile)
            root_ids = ids.copy()
            unvisited = np.ones(len(ids), bool)
            for root in range(len(ids)):
                frontier = [root] if unvisited[root] else []
                while len(frontier):
                    root_ids[frontier], unvisited[frontier] = ids[root], False
                    frontier = np.flatnonzero(
                        adjacency[frontier].any(axis=0) & unvisited
                    )
            return pa.table(
                {"node": ids[root_ids < ids], "lower": root_ids[root_ids < ids]}
            )

        return stored(
            tiles.join(self._texts, "doc_id")
            .groupBy("tile")
            .applyInArrow(build_spanning_forest, "node long, lower long")
        )


def _label_join_side(members: DataFrame, part: int, is_left: bool) -> DataFrame:
    return members.select(
        "anchor",
        "doc_id",
        "weight",
        F.lit(part).alias("part"),
        F.lit(is_left).alias("is_left"),
    )


def _with_root(
    df: DataFrame, roots: DataFrame, join_key: str, root_col: str
) -> DataFrame:
    return df.join(roots.toDF(join_key, root_col), join_key, "left").withColumn(
        root_col, F.coalesce(root_col, join_key)
    )


def _find_component_roots(corpus: _Corpus) -> DataFrame:
    """Find the connected components of the representatives, skipping pairs already known to be connected.

    Each block of a cohort is first verified independently, with the anchor included. This fully resolves small cohorts
    and connects a large cluster of near-duplicates in linear time. Only members still outside their anchor's component
    are then compared across blocks.
    """
    members = corpus.cohorts.join(
        block_counts := stored(corpus.block_counts()), "anchor"
    )
    member_blocks = members.select(
        "anchor",
        "doc_id",
        F.pmod(F.xxhash64("anchor", "doc_id"), "blocks").alias("block"),
    )
    anchor_blocks = block_counts.select(
        "anchor", "anchor", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    links = corpus.spanning_links(
        member_blocks.union(anchor_blocks).select(
            "doc_id", F.array("anchor", "block").alias("tile")
        )
    )
    roots = stored(find_component_roots(links))
    if block_counts.filter("blocks > 1").isEmpty():
        return roots

    large_cohorts = _with_root(
        _with_root(members.filter("blocks > 1"), roots, "doc_id", "own"),
        roots,
        "anchor",
        "main",
    )
    large_cohorts = stored(
        large_cohorts.withColumn("is_apart", F.col("own") != F.col("main"))
    )
    join_sides = (
        _label_join_side(large_cohorts.filter("probing AND is_apart"), 0, is_left=True)
        .union(_label_join_side(large_cohorts, 0, is_left=False))
        .union(
            _label_join_side(
                large_cohorts.filter("probing AND NOT is_apart"), 1, is_left=True
            )
        )
        .union(_label_join_side(large_cohorts.filter("is_apart"), 1, is_left=False))
    )
    cross_block_links = corpus.spanning_links(corpus.tiles(join_sides))
    return (
        roots
        if cross_block_links.isEmpty()
        else stored(find_component_roots(roots.union(cross_block_links)))
    )


def _assign_components(
    docs: DataFrame, similarity: JaccardSimilarity, block_shingles: int
) -> DataFrame:
    corpus = _Corpus(docs, similarity, block_shingles)
    classes = stored(
        _with_root(
            corpus.classes,
            _find_component_roots(corpus),
            "representative",
            "component_id",
        )
    )
    return corpus.members(classes).withColumn(
        "component_id", F.coalesce("component_id", "doc_id")
    )


def jaccard_join(
    docs: DataFrame,
    words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    block_shingles: int = BLOCK_SHINGLES,
) -> JaccardJoin:
    """Find all matching pairs of distinct shingle sets. A cluster of n near-duplicates yields up to n^2 / 2 pairs."""
    corpus = _Corpus(docs, JaccardSimilarity(words, threshold), block_shingles)
    join_sides = _label_join_side(
        corpus.cohorts.filter("probing"), 0, is_left=True
    ).union(_label_join_side(corpus.cohorts, 0, is_left=False))
    representative = F.coalesce("representative", "doc_id").alias("representative")
    members = corpus.members(corpus.classes).select(
        "doc_id", "n_shingles", representative
    )
    return JaccardJoin(members, corpus.all_links(corpus.tiles(join_sides)))


def jaccard_components(
    docs: DataFrame,
    words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return each ``doc_id`` with ``n_shingles`` and ``component_id``, the smallest id in its connected component."""
    components = _assign_components(
        docs, JaccardSimilarity(words, threshold), block_shingles
    )
    return components.select("doc_id", "n_shingles", "component_id")


def drop_near_duplicates(
    docs: DataFrame, words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep one full row per connected component, choosing the smallest id. Rows with a null id are also kept."""
    components = _assign_components(
        docs, JaccardSimilarity(words, threshold), BLOCK_SHINGLES
    )
    roots = components.filter(F.col("doc_id") == F.col("component_id"))
    join_keys = F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64(
        sanitized_text()
    ).alias("version")
    root_docs = docs.select(*join_keys, F.struct("*").alias("row")).join(
        roots, ["doc_id", "version"], "left_semi"
    )
    return (
        root_docs.dropDuplicates(["doc_id", "version"])
        .select("row.*")
        .union(docs.filter(F.col("doc_id").isNull()))
    )
