"""Matrix rows and their norms, for operators that compare rows by direction."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from lodeworks.functions.aggregates import sum_or_zero
from lodeworks.operators.joins import skew_aware_join
from lodeworks.sources.sizing import fits_broadcast
from lodeworks.sources.workspace import materialize


@dataclass(frozen=True)
class Rows:
    """A matrix with its row norms.

    ``norms`` has columns ``i, length, squares``: each row's non-zero count and squared L2 norm. ``squares`` is
    denormalised into ``cells`` to avoid joining it to the much larger set of row pairs.
    """

    cells: DataFrame
    norms: DataFrame
    row_count: int
    cell_count: int
    largest_squares: float

    @classmethod
    def of(cls, cells: DataFrame) -> "Rows":
        """Compute norms and counts for the non-empty rows of a stored or materialised matrix."""
        value = F.col("v").cast("double")
        stats = Observation()
        norms = materialize(
            cells.groupBy("i")
            .agg(F.count("*").alias("length"), F.sum(value * value).alias("squares"))
            .observe(
                stats,
                F.count("*").alias("row_count"),
                sum_or_zero("length").alias("cell_count"),
                F.coalesce(F.max("squares"), F.lit(0.0)).alias("largest_squares"),
            )
        )
        cells_with_norms = skew_aware_join(
            cells.select("i", "j", "v"), norms.drop("length"), ["i"]
        )
        # A broadcast join is cheap to recompute for each consumer, so only materialise a shuffle join.
        return cls(
            (
                cells_with_norms
                if fits_broadcast(norms)
                else materialize(cells_with_norms)
            ),
            norms,
            **stats.get
        )

    def unit_cells(self) -> DataFrame:
        """Return the L2-normalised rows as ``i, j, weight``."""
        return self.cells.select(
            "i", "j", (F.col("v") / F.sqrt("squares")).alias("weight")
        )
