"""Connected components by iterative local contraction (based on Kim, Lee and Park's UniCon, 2022).

Nodes are hash-partitioned. In each iteration, a task contracts the edges incident to one partition
and replaces them with a two-level tree: every node points to the smallest node of its component in
its own partition, and those local roots point to the smallest overall. Each iteration therefore
takes one shuffle, and even the root of a giant component receives only its partition's share of
the edges.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.llm.corpus import materialize_to_path
from loadbay.llm.tasks import map_slices
from loadbay.session import parallelism

EDGES_PER_PARTITION = 500_000

_TREE_SCHEMA = "node long, parent long, root long, node_region long, parent_region long"


def contract_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted nodes of an edge list and the smallest node in each node's component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[parents]


def find_component_roots(
    edges_df: DataFrame, edges_per_partition: int = EDGES_PER_PARTITION
) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its connected component.

    `edges_df` must have two long columns. Root nodes have no row of their own in the result.
    """
    edges_df = materialize_to_path(edges_df.toDF("node", "parent"))
    num_partitions = max(
        parallelism(edges_df.sparkSession), edges_df.count() // edges_per_partition
    )

    def contract_partition(table: pa.Table) -> pa.Table:
        tree = _build_two_level_tree(table, num_partitions)
        input_edges = np.unique(
            np.column_stack([table["node"], table["parent"]]), axis=0
        )
        changed = not np.array_equal(
            input_edges, np.column_stack([tree["node"], tree["parent"]])
        )
        is_local = tree["node_region"] == table["region"][0].as_py()
        return pa.table(
            {**tree, "at_home": is_local, "changed": np.full(len(is_local), changed)}
        )

    tree_df = map_slices(
        edges_df,
        lambda batch: _build_two_level_tree(batch, num_partitions).values(),
        _TREE_SCHEMA,
    )
    endpoint_partitions = F.explode(
        F.array_distinct(F.array("node_region", "parent_region"))
    )
    while True:
        # Deduplicate first, since many partitions emit the same edges to a large component's root.
        deduped_df = tree_df.select(
            "node", "parent", "node_region", "parent_region"
        ).distinct()
        grouped_edges = deduped_df.select(
            "node", "parent", endpoint_partitions.alias("region")
        ).groupBy("region")
        tree_df = materialize_to_path(
            grouped_edges.applyInArrow(
                contract_partition, f"{_TREE_SCHEMA}, at_home boolean, changed boolean"
            )
        )
        if not tree_df.filter("changed").count():
            return tree_df.filter("at_home").select("node", "root")


def _build_two_level_tree(
    edges: pa.Table | pa.RecordBatch, num_partitions: int
) -> dict[str, np.ndarray]:
    nodes, roots = contract_edges(edges["node"].to_numpy(), edges["parent"].to_numpy())
    group_keys = np.column_stack([roots, _hash_partition(nodes, num_partitions)])
    _, first_idx, group_ids = np.unique(
        group_keys, axis=0, return_index=True, return_inverse=True
    )
    local_roots = nodes[first_idx[group_ids.ravel()]]
    parents = np.where(nodes == local_roots, roots, local_roots)
    nodes, parents, roots = (
        values[nodes != roots] for values in [nodes, parents, roots]
    )
    return {
        "node": nodes,
        "parent": parents,
        "root": roots,
        "node_region": _hash_partition(nodes, num_partitions),
        "parent_region": _hash_partition(parents, num_partitions),
    }


def _hash_partition(nodes: np.ndarray, num_partitions: int) -> np.ndarray:
    """Assign partitions by Fibonacci hashing, which spreads ids that differ in only a few bits."""
    hashes = (nodes.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)
    return (hashes * np.uint64(num_partitions) >> np.uint64(32)).view(np.int64)
