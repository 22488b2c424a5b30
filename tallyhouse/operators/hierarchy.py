"""Traversal of parent-child hierarchies of any depth, which may contain cycles and dangling references.

All functions take ``edges`` with a unique, non-null ``node`` and its ``parent``, null for a root.

Traversal uses pointer doubling: each iteration merges a node's state with that of its furthest known
ancestor, doubling the distance covered. A depth of a million therefore takes twenty joins, and each
join has one row per node, regardless of the number of descendants. Only non-leaf nodes are iterated;
leaves, usually the majority, are resolved by one join to their parent at the end.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    inline,
    least,
    lit,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tallyhouse.operators.joins import join_dimension, validate_unique_key
from tallyhouse.sources.scratch import checkpoint, checkpoint_to_parquet

# Terminal states of a node's ancestor chain.
ROOT, MISSING, LOOP = "root", "missing", "loop"


@dataclass(frozen=True)
class _AncestorState:
    """The result of pointer doubling over the non-leaf nodes.

    ``parents`` holds each node's furthest known ancestor (``above``), the minimum node ID on the
    path to it (``least``), and its chain's terminal state (``end``). ``jumps[k]`` maps each node to
    its ancestor exactly ``2 ** k`` levels up (``above``), if it has one.
    """

    parents: DataFrame
    jumps: list[DataFrame]


def paths_from_root(edges: DataFrame) -> DataFrame:
    """Return ``node``, ``root`` and the root-to-node ``path`` for each node that reaches a root."""
    state = _resolve_ancestors(_get_parent_edges(edges))

    # Every distance is a unique sum of distinct powers of two, so each ancestor is emitted exactly once.
    rooted = state.parents.filter(col("end") == ROOT)
    ancestors = rooted.select(
        col("node").alias("parent"), "node", lit(0).alias("distance")
    )
    for power, jump in enumerate(state.jumps):
        next_ancestor = struct(
            col("above").alias("node"), (col("distance") + 2**power).alias("distance")
        )
        expanded = inline(array(struct("node", "distance"), next_ancestor))
        ancestors = (
            ancestors.join(jump, "node", "left")
            .select("parent", expanded)
            .filter(col("node").isNotNull())
        )

    root_first_path = sort_array(collect_list(struct("distance", "node")), asc=False)[
        "node"
    ]
    # Materializing the paths first lets Spark split the skewed join when a parent has very many children.
    paths = checkpoint(ancestors.groupBy("parent").agg(root_first_path.alias("path")))
    path = concat(coalesce("path", array()), array("node"))
    return (
        join_dimension(edges, paths, "parent")
        .filter(col("parent").isNull() | col("path").isNotNull())
        .select("node", path[0].alias("root"), path.alias("path"))
    )


def broken_chains(edges: DataFrame) -> DataFrame:
    """Return the edges of nodes that do not reach a root, adding ``end``, ``cause`` and ``in_loop``.

    ``cause`` is the ID of the missing parent, or the minimum node ID in the cycle.
    """
    state = _resolve_ancestors(_get_parent_edges(edges))
    cause = when(col("end") == LOOP, col("least")).otherwise(col("above"))
    chain_ends = state.parents.select("node", "end", cause.alias("cause"))
    cycle_members = _find_cycle_members(state).select(
        "node", lit(True).alias("in_loop")
    )
    broken_edges = (
        join_dimension(
            edges.filter(col("parent").isNotNull()), chain_ends, "parent", "node"
        )
        .withColumns(
            {"end": coalesce("end", lit(MISSING)), "cause": coalesce("cause", "parent")}
        )
        .filter(col("end") != ROOT)
    )
    return join_dimension(broken_edges, cycle_members, "node").fillna(
        {"in_loop": False}
    )


def count_descendants(edges: DataFrame) -> DataFrame:
    """Count the ``children`` and distinct ``descendants`` of each ``node``, excluding the node itself."""
    parents = _get_parent_edges(edges)
    state = _resolve_ancestors(parents)
    child_counts = parents.select("node", "children")

    # After the jump of 2 ** k levels, a count covers the 2 ** (k + 1) levels below its node.
    descendant_counts = child_counts.withColumnRenamed("children", "below")
    for jump in state.jumps:
        self_and_ancestor = explode(array("node", "above")).alias("node")
        propagated = (
            descendant_counts.join(jump, "node", "left")
            .select(self_and_ancestor, "below")
            .dropna()
        )
        descendant_counts = propagated.groupBy("node").agg(
            F.sum("below").alias("below")
        )

    # Propagation overcounts in a cycle, so its members use the number of other nodes whose chain ends in it.
    reaching_cycle = state.parents.filter(col("end") == LOOP).join(child_counts, "node")
    cycle_counts = reaching_cycle.groupBy("least").agg(
        (F.sum("children") - 1).alias("others")
    )
    cycle_member_counts = (
        _find_cycle_members(state).join(cycle_counts, "least").select("node", "others")
    )

    counts = join_dimension(
        join_dimension(child_counts, descendant_counts, "node"),
        cycle_member_counts,
        "node",
    )
    self_loop_count = col("parent").eqNullSafe(col("node")).cast("int")
    return join_dimension(edges, counts, "node").select(
        "node",
        (zeroifnull("children") - self_loop_count).alias("children"),
        coalesce("others", "below", lit(0)).alias("descendants"),
    )


def _get_parent_edges(edges: DataFrame) -> DataFrame:
    """Return the edges of non-leaf nodes, with their child count in ``children``."""
    child_counts = edges.groupBy(col("parent").alias("node")).agg(
        count("*").alias("children")
    )
    parents = checkpoint_to_parquet(edges.join(child_counts, "node"), "hierarchy")
    validate_unique_key(parents, "node")
    return parents


def _find_cycle_members(state: _AncestorState) -> DataFrame:
    """Return the nodes on a cycle. All nodes that reach one have jumped equally far, so ``above`` covers it fully."""
    return (
        state.parents.filter(col("end") == LOOP)
        .select(col("above").alias("node"), "least")
        .distinct()
    )


def _resolve_ancestors(parents: DataFrame) -> _AncestorState:
    """Run pointer doubling until every chain is resolved. Each iteration writes only the active nodes."""
    current = parents.select(
        "node",
        coalesce("parent", "node").alias("above"),
        col("parent").alias("least"),
        when(col("parent").isNull(), ROOT).alias("end"),
    )
    is_active = col("end").isNull() | (col("end") == LOOP)
    all_nodes = current
    finished_nodes = current.limit(0)
    jumps = []
    has_unresolved = not current.filter(col("end").isNull()).isEmpty()
    while has_unresolved:
        active_nodes = current.filter(is_active)
        finished_nodes = finished_nodes.union(current.filter(~is_active))
        jumps.append(active_nodes.select("node", "above"))
        observation = Observation()
        updated = _pointer_jump(active_nodes, all_nodes).observe(
            observation, count_if(col("end").isNull()).alias("open")
        )
        current = checkpoint_to_parquet(updated, "hierarchy")
        all_nodes = finished_nodes.union(current)
        has_unresolved = observation.get["open"] > 0
    return _AncestorState(all_nodes, jumps)


def _pointer_jump(active_nodes: DataFrame, all_nodes: DataFrame) -> DataFrame:
    def node_col(name: str) -> Column:
        return col(f"own.{name}")

    def ancestor_col(name: str) -> Column:
        return col(f"theirs.{name}")

    # Two consecutive segments of a chain share a node only if the chain contains a cycle.
    detected_end = when(ancestor_col("node").isNull(), MISSING).when(
        node_col("least") == ancestor_col("least"), LOOP
    )
    min_node = when(ancestor_col("end") == LOOP, ancestor_col("least")).otherwise(
        least(node_col("least"), ancestor_col("least"))
    )
    joined = active_nodes.alias("own").join(
        all_nodes.alias("theirs"), node_col("above") == ancestor_col("node"), "left"
    )
    return joined.select(
        node_col("node"),
        coalesce(ancestor_col("above"), node_col("above")).alias("above"),
        min_node.alias("least"),
        coalesce(node_col("end"), ancestor_col("end"), detected_end).alias("end"),
    )
