"""Find connected components of filers linked by shared filings.

Components are found by alternating large-star and small-star steps (Kiveris et al., "Connected Components in
MapReduce and Beyond", 2014). The edge count never grows, long chains converge in a logarithmic number of
iterations, and no node's adjacency list is collected in one place.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.operators.skew import salted_join
from tickerloom.session import checkpoint, get_shuffle_partitions

# Edges always point from the higher node ID to the lower one.
_EDGE_SCHEMA = "node bigint, lower bigint"


def _contract_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Link each node to the minimum node of its component within the batch, to reduce the number of iterations."""
    for batch in batches:
        nodes, endpoints = np.unique(
            [batch["node"].to_numpy(), batch["lower"].to_numpy()], return_inverse=True
        )
        src, dst = endpoints.reshape(2, -1)
        root = np.arange(len(nodes))
        while (root[src] != root[dst]).any():
            np.minimum.at(
                root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
            )
            while (root != root[root]).any():
                root = root[root]
        is_child = nodes[root] != nodes
        yield pa.record_batch({"node": nodes[is_child], "lower": nodes[root][is_child]})


def _with_group_min(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    return salted_join(
        df, df.groupBy(group_col).agg(F.min(value_col).alias("lowest")), [group_col]
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge from its lower endpoint to that endpoint's minimum neighbour.

    The graph converges to stars, so skew is expected. Salting looks up each hub once per salt and spreads its edges.
    """
    min_neighbours = (
        edges.groupBy("node")
        .agg(F.min("lower").alias("lowest"))
        .withColumnRenamed("node", "lower")
    )
    salted = edges.withColumn(
        "salt", F.pmod(F.xxhash64("node"), get_shuffle_partitions(edges.sparkSession))
    )
    lookup = salted.select("lower", "salt").distinct().join(min_neighbours, "lower")
    joined = salted.join(lookup, ["lower", "salt"], "left")
    return joined.select(
        "node", F.coalesce("lowest", "lower").alias("lower")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its other lower neighbours to its minimum neighbour."""
    child = F.when(F.col("lower") == F.col("lowest"), F.col("node")).otherwise(
        F.col("lower")
    )
    return _with_group_min(edges, "node", "lower").select(
        child.alias("node"), F.col("lowest").alias("lower")
    )


def _has_converged(edges: DataFrame) -> bool:
    """Check whether the edges form stars: no node has two lower neighbours, or both a lower and a higher one."""
    labels = edges.union(edges.select("lower", "lower"))
    conflicts = labels.groupBy("node").agg(
        (F.min("lower") != F.max("lower")).alias("is_disputed")
    )
    return conflicts.filter("is_disputed").isEmpty()


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its component's root (the minimum node), returned as ``lower``."""
    edges = checkpoint(edges.mapInArrow(_contract_local_components, _EDGE_SCHEMA))
    while not _has_converged(edges):
        edges = checkpoint(_large_star(edges))
        edges = checkpoint(
            _small_star(edges).mapInArrow(_contract_local_components, _EDGE_SCHEMA)
        )
    return edges.distinct()


def group_connected_filers(entries: DataFrame) -> DataFrame:
    """Assign each filer in the feed entries to a connected group, identified by the group's lowest CIK."""
    valid_entries = entries.filter(F.col("cik").rlike(r"\A0*[0-9]{1,18}\z"))
    parties = checkpoint(
        valid_entries.select(
            "id", F.col("cik").try_cast("bigint").alias("cik")
        ).distinct()
    )
    # Linking a filing's parties to its lowest CIK gives the same connectivity as linking every pair.
    edges = _with_group_min(parties, "id", "cik").filter(
        F.col("cik") != F.col("lowest")
    )
    roots = find_component_roots(
        edges.select(
            F.col("cik").alias("node"), F.col("lowest").alias("lower")
        ).distinct()
    )

    filers = parties.groupBy("cik").agg(F.count("*").alias("n_filings"))
    grouped = filers.join(roots.withColumnRenamed("node", "cik"), "cik", "left").select(
        "cik", F.coalesce("lower", "cik").alias("group_id"), "n_filings"
    )
    sizes = grouped.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return salted_join(grouped, sizes, ["group_id"]).select(
        "cik", "group_id", "group_size", "n_filings"
    )
