"""Queries over the corpus of indexed sentences."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodeworks.operators import sketches, text
from lodeworks.operators.similarity import nearest_rows
from lodeworks.plans import inputs
from lodeworks.sources.filesystem import publishing
from lodeworks.sources.text import (
    read_pair_counts,
    write_matrix,
    write_pair_counts,
    write_tsv,
)
from lodeworks.sources.workspace import materialize, new_output_path


def sentence_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized tokens and token count of each sentence."""
    n_tokens = F.size("tokens").cast("bigint").alias("n_tokens")
    return inputs.read_tokenized_sentences(spark, data_dir).select(
        "sentence_id", "tokens", n_tokens
    )


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word and the sentences that contain it."""
    return text.count_words(inputs.read_tokenized_sentences(spark, data_dir))


def anchored_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pairs formed by a sentence's first word and each later word in that sentence."""
    return text.count_pairs(
        text.extract_anchored_pairs(inputs.read_tokenized_sentences(spark, data_dir))
    )


def bigram_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count bigrams and export the counts, globally sorted across the output files."""
    path = output or new_output_path(spark, "bigram-counts")
    counts = text.count_pairs(
        text.extract_adjacent_pairs(inputs.read_tokenized_sentences(spark, data_dir))
    )
    write_pair_counts(counts, path, across_files=True)
    return read_pair_counts(spark, path)


def next_word_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most likely next words for each word, with their probabilities."""
    return text.get_top_next_words(
        text.count_bigrams(inputs.read_tokenized_sentences(spark, data_dir))
    )


def bigram_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score bigrams by pointwise mutual information (PMI) to identify collocations."""
    return text.score_collocations(
        text.count_bigrams(inputs.read_tokenized_sentences(spark, data_dir))
    )


def word_pair_matrix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export an indexed ``vocabulary`` and a bigram count ``matrix`` in the matrix jobs' input format."""
    with publishing(
        spark, output or new_output_path(spark, "word-matrix")
    ) as staging_dir:
        vocabulary, cells = text.build_bigram_matrix(
            inputs.read_tokenized_sentences(spark, data_dir)
        )
        write_tsv(vocabulary, f"{staging_dir}/vocabulary")
        write_matrix(cells, f"{staging_dir}/matrix")
    return cells


def word_context_similarity(
    spark: SparkSession, data_dir: str, k: int = 5, min_count: int = 5
) -> DataFrame:
    """Find each word's ``k`` nearest words by cosine similarity of next-word counts of at least ``min_count``."""
    bigrams = text.count_bigrams(
        inputs.read_tokenized_sentences(spark, data_dir)
    ).filter(F.col("n") >= min_count)
    neighbors = nearest_rows(materialize(bigrams.toDF("i", "j", "v")), k)
    return neighbors.drop("shared").toDF("word", "place", "other_word", "cosine")


def approx_frequent_word_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which first-word pairs account for at least 0.1% of all occurrences, using bounded memory."""
    pairs = text.extract_anchored_pairs(
        inputs.read_tokenized_sentences(spark, data_dir)
    ).select(text.pair_text())
    return sketches.find_frequent_items(pairs, "pair", share=0.001, error=0.0002)
