"""Graph operators for hierarchies and connected components of any depth.

All three operators use pointer jumping, so the number of iterations is logarithmic in the
longest path. Each iteration keeps one row per node rather than the transitive closure, and is
checkpointed to shared scratch storage so that losing an executor recomputes only one iteration.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from mendwork.operators.columns import project
from mendwork.operators.joins import lookup_join, union_all
from mendwork.sources.scratch import IterationCheckpoint, materialize_with_metrics

# Pointer jumps between checkpoints. Three jumps quadruple the path length a node has covered.
_JUMPS_PER_PASS = 3


def find_roots(edges: DataFrame) -> DataFrame:
    """Find the root of each `node` by following `parent` links. Expects one row per node.

    Returns `node`, `root`, `depth` and `root_parent`. A root is a node whose parent is null or
    not a node itself. The last three columns are null for nodes in or below a cycle.
    """
    is_active = ~F.col("arrived")
    active = project(
        edges,
        node="node",
        root="node",
        depth=F.lit(0).cast("long"),
        root_parent="parent",
        arrived=F.col("parent").isNull(),
    )
    resolved = []
    while True:
        paths = union_all([*resolved, active])
        ancestors = project(
            paths, root_parent="node", above=F.struct(*paths.drop("node").columns)
        )
        for _ in range(_JUMPS_PER_PASS):
            active = _jump_pointers(active, ancestors)
        active, metrics = materialize_with_metrics(
            active, climbing=F.count_if(is_active), arrived=F.count_if(~is_active)
        )
        # Every iteration resolves the active node nearest a root, so a stall means the rest cycle.
        if not metrics["climbing"] or not metrics["arrived"]:
            break
        resolved.append(active.filter(~is_active))
        active = active.filter(is_active)
    root_cols = {
        name: F.when(~is_active, F.col(name))
        for name in ("root", "depth", "root_parent")
    }
    return project(union_all([*resolved, active]), node="node", **root_cols)


def _jump_pointers(active: DataFrame, ancestors: DataFrame) -> DataFrame:
    """Extend each active node's path with the known path of its current `root_parent`."""
    at_root = F.col("above").isNull()
    return project(
        lookup_join(active, ancestors, ["root_parent"]),
        node="node",
        root=F.coalesce("above.root", "root"),
        depth=F.col("depth") + F.coalesce(F.col("above.depth") + 1, F.lit(0)),
        root_parent=F.when(at_root, F.col("root_parent")).otherwise(
            F.col("above.root_parent")
        ),
        arrived=at_root | F.col("above.arrived"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of a two-column edge list with the minimum node in its component.

    Returns `node` and `component` for every node except those minimum nodes. Each iteration links
    a node to its minimum neighbour and contracts the resulting trees to their roots, which at
    least halves the number of unresolved nodes every two iterations.
    """
    label_maps = []
    checkpoint = IterationCheckpoint(edges.sparkSession)
    while True:
        oriented = project(
            edges, node=F.greatest(*edges.columns), parent=F.least(*edges.columns)
        )
        observation = Observation()
        remaining_edges = oriented.filter(F.col("node") != F.col("parent")).distinct()
        edges = checkpoint.write(
            remaining_edges.observe(observation, F.count("*").alias("edges"))
        )
        if not observation.get["edges"]:
            break
        min_parents = edges.groupBy("node").agg(F.min("parent").alias("parent"))
        label_map = project(
            find_roots(min_parents), node="node", component="root_parent"
        )
        label_maps.append(label_map)
        edges = _relabel(_relabel(edges, "node", label_map), "parent", label_map)
    if not label_maps:
        return edges.toDF("node", "component")
    return reduce(
        lambda acc, earlier_map: _relabel(earlier_map, "component", acc).unionByName(
            acc
        ),
        reversed(label_maps),
    )


def _relabel(df: DataFrame, column: str, label_map: DataFrame) -> DataFrame:
    """Replace each node in `column` with the component it was merged into, if any."""
    labels = label_map.toDF("_old", "_new")
    return (
        df.join(labels, F.col(column) == F.col("_old"), "left")
        .withColumn(column, F.coalesce("_new", column))
        .select(*df.columns)
    )


def descendant_totals(nodes: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Sum the integer `measures` columns over each `node` and its descendants via `parent`.

    Each descendant is counted once. Nodes in a cycle are mutually reachable, so they all get the
    total of the cycle and its descendants. A node's own values are returned in the `own` struct.
    """
    sums = [F.sum(name).alias(name) for name in measures]
    propagated = _propagate_sums_to_ancestors(nodes, measures)
    acyclic = propagated.filter(~F.col("reached"))
    cycle_members = project(
        propagated.filter("reached"), node="node", loop="least", own="own"
    )
    contributions = union_all(
        [
            propagated.filter("reached").select("node", "own.*"),
            acyclic.select(F.col("parent").alias("node"), *measures),
        ]
    )
    cycle_totals = contributions.join(cycle_members, "node").groupBy("loop").agg(*sums)
    cyclic = lookup_join(cycle_members, cycle_totals, ["loop"])
    return union_all(df.select("node", "own", *measures) for df in (acyclic, cyclic))


def _propagate_sums_to_ancestors(
    nodes: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Propagate sums 1, 2, 4... levels up until only nodes in cycles are still `reached`.

    The sums of all other nodes are then final, and `least` labels each cycle by its minimum node.
    """
    initial = nodes.select(
        "node",
        "parent",
        *measures,
        F.struct(*measures).alias("own"),
        F.col("parent").alias("ancestor"),
        F.col("node").alias("least"),
        F.lit(True).alias("reached"),
    )
    state, metrics = materialize_with_metrics(
        initial, reached=F.count("*"), changed=F.count("*")
    )
    resolved = []
    is_active = F.col("reached") | F.col("ancestor").isNotNull()
    while metrics["reached"] and metrics["changed"]:
        resolved.append(state.filter(~is_active))
        state, metrics = materialize_with_metrics(
            _pointer_doubling_step(state.filter(is_active), measures),
            reached=F.count_if("reached"),
            changed=F.count_if("changed"),
        )
    return union_all([*resolved, state])


def _pointer_doubling_step(state: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Add each node's sums to its `ancestor`, then double the distance of that pointer."""
    incoming_sums = (
        state.filter(F.col("ancestor").isNotNull())
        .groupBy(F.col("ancestor").alias("node"))
        .agg(
            F.struct(*(F.sum(name).alias(name) for name in measures)).alias("received")
        )
    )
    next_pointers = project(
        state.filter("reached"),
        ancestor="node",
        next_ancestor="ancestor",
        next_least="least",
    )
    is_reached = F.col("received").isNotNull()
    min_node = F.least("least", "next_least")
    return project(
        state.join(next_pointers, "ancestor", "left").join(
            incoming_sums, "node", "left"
        ),
        node="node",
        parent="parent",
        **{
            name: F.col(name) + F.coalesce(F.col("received")[name], F.lit(0))
            for name in measures
        },
        own="own",
        ancestor="next_ancestor",
        least=min_node,
        reached=is_reached,
        changed=F.when(is_reached, min_node != F.col("least")).otherwise(
            F.col("reached")
        ),
    )
