"""Forest root finding and connected components, in a number of iterations logarithmic in the graph size.

Each iteration is materialized to shared storage, so the query plan does not grow and a lost executor
only requires recomputing part of one iteration.
"""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from lodeworks.operators.joins import skew_aware_join
from lodeworks.sources.workspace import IterationState, materialize


def find_roots(nodes: DataFrame) -> DataFrame:
    """Replace the ``parent`` of each unique ``node`` with its ``root`` and its ``depth`` from that root.

    A node whose parent is null or unknown is a root. Nodes that lead into a cycle are dropped.

    Uses pointer jumping: each unresolved node points to an ancestor and adopts that ancestor's pointer, doubling
    the distance covered. If an iteration resolves no nodes, the remaining ones can never reach a root.
    """
    pointers, should_continue = _materialize_pass(_init_parent_pointers(nodes))
    resolved = pointers.filter("settled")
    while should_continue:
        unresolved = pointers.filter(~F.col("settled"))
        pointers, should_continue = _materialize_pass(
            _jump_pointers(unresolved, resolved.unionByName(unresolved))
        )
        resolved = resolved.unionByName(pointers.filter("settled"))
    return resolved.drop("settled")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for the endpoints of edges ``(i, j)``, labeling components by their smallest node.

    The smallest node itself has no row. In each iteration, every node takes its smallest neighbor as its parent,
    shortcuts to its grandparent, and moves its other edges to the parent (Liu and Tarjan, "Simple concurrent
    labeling algorithms for connected components"). Chains shrink geometrically, and stars converge immediately.
    """
    link_state = IterationState()
    parent_state = IterationState()
    links = link_state.advance(_orient_edges(edges))
    while True:
        parents = parent_state.advance(
            links.groupBy("node").agg(F.min("lower").alias("parent"))
        )
        joined = skew_aware_join(
            links, parents.toDF("lower", "beyond"), ["lower"], "left"
        ).join(parents, "node")
        is_non_parent_edge = F.col("lower") != F.col("parent")
        observation = Observation()
        source_node = F.when(is_non_parent_edge, F.col("parent")).otherwise(
            F.col("node")
        )
        updated = joined.select(
            source_node.alias("i"),
            F.coalesce("beyond", "lower").alias("j"),
            (is_non_parent_edge | F.col("beyond").isNotNull()).alias("has_moved"),
        )
        updated = link_state.advance(
            updated.distinct().observe(observation, F.bool_or("has_moved").alias("any"))
        )
        if not observation.get["any"]:
            return parents.toDF("node", "component")
        links = _orient_edges(updated)


def _init_parent_pointers(nodes: DataFrame) -> DataFrame:
    """Point each node to its parent. A root points to itself and is marked ``settled``."""
    known_parents = nodes.select(
        F.col("node").alias("parent"), F.lit(True).alias("has_parent")
    )
    has_parent = F.col("has_parent").isNotNull()
    return skew_aware_join(nodes, known_parents, ["parent"], "left").select(
        *nodes.drop("parent").columns,
        F.when(has_parent, F.col("parent")).otherwise(F.col("node")).alias("root"),
        has_parent.cast("bigint").alias("depth"),
        (~has_parent).alias("settled"),
    )


def _jump_pointers(unresolved: DataFrame, all_nodes: DataFrame) -> DataFrame:
    """Replace each unresolved node's pointer with its target's pointer.

    The unresolved set shrinks quickly, so it goes on the side of the join that can be broadcast.
    """
    targets = all_nodes.selectExpr(
        "node AS target", "root", "depth AS steps", "settled"
    )
    sources = unresolved.drop("settled").withColumnRenamed("root", "target")
    joined = skew_aware_join(targets, sources, ["target"])
    return joined.withColumn("depth", F.col("depth") + F.col("steps")).select(
        *unresolved.columns
    )


def _materialize_pass(pointers: DataFrame) -> tuple[DataFrame, bool]:
    """Materialize an iteration and return it with a flag for whether some, but not all, nodes were resolved."""
    observation = Observation()
    should_continue = (F.bool_or("settled") & ~F.bool_and("settled")).alias(
        "is_advancing"
    )
    materialized = materialize(pointers.observe(observation, should_continue))
    return materialized, bool(observation.get["is_advancing"])


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and return each edge as ``node, lower``, directed from its larger endpoint."""
    return edges.filter("i != j").select(
        F.greatest("i", "j").alias("node"), F.least("i", "j").alias("lower")
    )
