"""Word-pair counting job that reads and writes text files."""

from pyspark.sql import SparkSession

from lodeworks.operators import text
from lodeworks.sources.text import read_lines, write_pair_counts


def count_word_pairs(
    spark: SparkSession, input_path: str, output: str, adjacent: bool = False
) -> None:
    """Count co-occurrences of each sentence's first word with each subsequent word and write the counts.

    If ``adjacent`` is set, count adjacent word pairs (bigrams) instead.
    """
    tokenized_df = text.tokenize(text.parse_sentences(read_lines(spark, input_path)))
    pairs_df = (
        text.extract_adjacent_pairs(tokenized_df)
        if adjacent
        else text.extract_anchored_pairs(tokenized_df)
    )
    write_pair_counts(text.count_pairs(pairs_df), output)
