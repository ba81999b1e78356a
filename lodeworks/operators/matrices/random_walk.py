"""Importance of the indexes of a matrix under a random walk along its cells."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodeworks.functions.vectors import weighted_sum
from lodeworks.operators.joins import skew_aware_join
from lodeworks.operators.matrices.linear_maps import SparseMap
from lodeworks.sources.workspace import materialize

_STEPS_PER_TABLE = 5


def compute_random_walk_rank(
    cells: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """``idx, score`` after a fixed number of iterations from equal scores; the scores sum to 1.

    An index passes ``damping`` of its score along its row, in proportion to the absolute values. The
    remainder, and the whole score of an index with an empty row, is spread evenly over all indexes.

    What is spread evenly depends on a total over all indexes, which would stop the job after every
    iteration. But the scores are a weighted sum of *flows*: a vector of ones pushed along the cells 0, 1,
    2, ... times. The flows need no totals, and the weights follow from their sums at the end.
    """
    if not 0 < damping <= 1:
        raise ValueError("the damping must be above 0 and at most 1")
    nodes = cells.select(F.explode(F.array("i", "j")).alias("idx")).distinct()
    tables = [materialize(nodes.withColumn("flow_0", F.lit(1.0)))]
    stays = tables[0].selectExpr("idx AS i", "idx AS j", "0D AS weight")
    with SparseMap(
        _compute_transition_weights(cells, damping).unionByName(stays), "i", "j"
    ) as walk:
        for first in range(1, iterations + 1, _STEPS_PER_TABLE):
            steps = range(first, min(first + _STEPS_PER_TABLE, iterations + 1))
            tables.append(materialize(_propagate_flows(walk, tables[-1], steps)))

    names = [f"flow_{step}" for step in range(iterations + 1)]
    flows = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tables)
    masses = list(flows.agg(*map(F.sum, names)).first())
    weights = _compute_flow_weights(masses) if masses[0] else [0.0]
    return (
        flows.fillna(0.0)
        .groupBy("idx")
        .agg(F.sum(weighted_sum(names, weights)).alias("score"))
    )


def _compute_transition_weights(cells: DataFrame, damping: float) -> DataFrame:
    """``i, j, weight``: the share of its score that ``i`` passes to ``j``."""
    strengths = cells.select(
        "i", "j", F.abs(F.col("v").cast("double")).alias("strength")
    )
    totals = materialize(strengths.groupBy("i").agg(F.sum("strength").alias("total")))
    weight = (damping * F.col("strength") / F.col("total")).alias("weight")
    return skew_aware_join(strengths, totals, ["i"]).select("i", "j", weight)


def _propagate_flows(walk: SparseMap, earlier: DataFrame, steps: range) -> DataFrame:
    """``idx`` and one flow per step, at one shuffle each.

    Every index has a cell of weight 0 to itself, along which the finished flows are carried.
    """
    flows = earlier.select("idx", f"flow_{steps[0] - 1}")
    finished = []
    for step in steps:
        pushed = F.expr(f"sum(flow_{step - 1} * weight) AS flow_{step}")
        flows = walk.deliver(flows).groupBy("idx").agg(*finished, pushed)
        finished.append(
            F.expr(f"sum(flow_{step}) FILTER (WHERE weight = 0) AS flow_{step}")
        )
    return flows


def _compute_flow_weights(masses: list[float]) -> list[float]:
    """The weight of each flow in the final scores, given the sum of each flow.

    Each iteration gives every index the same amount, just enough to bring the total back to 1. What was
    given ``s`` iterations before the end has since become flow ``s``.
    """
    weights: list[float] = []
    for _ in masses:
        in_transit = sum(weight * mass for weight, mass in zip(weights, masses[1:]))
        weights.insert(0, (1 - in_transit) / masses[0])
    return weights
