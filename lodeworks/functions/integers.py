"""Exact, overflow-safe integer arithmetic."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

_LIMB_BITS = 32


@dataclass(frozen=True)
class ExactDot:
    """Expressions for aggregating dot products of bigint vectors without rounding or overflow.

    The narrow representation uses one bigint column. The wide one uses two decimal columns, for the
    low and high 32 bits of the left factor, which is enough for any 64-bit values.
    """

    wide: bool

    @classmethod
    def for_vectors(cls, max_squared_norm: float) -> "ExactDot":
        """Choose the cheapest safe representation. No partial sum can exceed the maximum squared norm."""
        return cls(wide=max_squared_norm >= 2.0**62)

    @property
    def columns(self) -> list[str]:
        """The names of the columns that hold a partial dot product."""
        return ["dot_low", "dot_high"] if self.wide else ["dot"]

    def terms(self, left: Column, right: Column) -> list[Column]:
        """Return the columns representing the single product ``left * right``."""
        if not self.wide:
            return [(left * right).alias("dot")]
        limbs = [left.bitwiseAND(2**_LIMB_BITS - 1), F.shiftright(left, _LIMB_BITS)]
        return [
            (limb.cast("decimal(10,0)") * right.cast("decimal(19,0)")).alias(name)
            for limb, name in zip(limbs, self.columns)
        ]

    def sums(self) -> list[Column]:
        """Return aggregates that sum partial dot products, treating missing values as 0."""
        return [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in self.columns]

    def value(self) -> Column:
        """Return the dot product as a double, which is 0 only if the exact integer result is 0."""
        if not self.wide:
            return F.col("dot").cast("double")
        high, low = F.col("dot_high"), F.col("dot_low")
        exact = F.try_add(F.try_multiply(high, F.lit(2**_LIMB_BITS)), low)
        return F.coalesce(
            exact.cast("double"),
            high.cast("double") * 2.0**_LIMB_BITS + low.cast("double"),
        )
