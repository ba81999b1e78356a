"""Streaming word-pair counts over a growing corpus."""

from pyspark.sql import DataFrame

from lodeworks.functions.aggregates import sum_each
from lodeworks.operators import text
from lodeworks.streaming.live_table import RunningTotals


class WordPairCounts(RunningTotals):
    """Co-occurrence counts of each sentence's first word with each later word, over a stream of indexed sentences."""

    schema = "pair string, n bigint"

    def _totals(self, lines_df: DataFrame) -> DataFrame:
        return text.count_pairs(
            text.extract_anchored_pairs(text.tokenize(text.parse_sentences(lines_df)))
        )

    def _merge(self, totals_df: DataFrame) -> DataFrame:
        return totals_df.groupBy("pair").agg(*sum_each("n"))
