"""Tokenization, word pair extraction, and word and bigram statistics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodeworks.functions.strings import (
    substring_after,
    substring_before,
    tokenize_words,
)
from lodeworks.operators.columns import with_columns_no_pushdown
from lodeworks.operators.joins import join_lookups
from lodeworks.operators.ranking import with_row_index, top_k_per_group
from lodeworks.sources.workspace import materialize


def parse_sentences(lines: DataFrame) -> DataFrame:
    """Parse ``index<TAB>sentence`` lines into ``sentence_id, text``.

    Lines without a tab are skipped, and extra fields are ignored.
    """
    line = F.col("line")
    return lines.filter(line.contains("\t")).select(
        substring_before(line, "\t").alias("sentence_id"),
        substring_before(substring_after(line, "\t"), "\t").alias("text"),
    )


def tokenize(sentences: DataFrame, column: str = "text") -> DataFrame:
    """Add ``tokens``: the lower-cased runs of ASCII letters and digits in a column."""
    return with_columns_no_pushdown(sentences, tokens=tokenize_words(column))


def extract_anchored_pairs(tokenized: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Pair the first token with each later one as ``word, next_word``: ``a b c`` gives ``a b``, ``a c``."""
    exploded_tokens = F.posexplode("tokens").alias("at", "next_word")
    pairs = tokenized.select(
        *passthrough_cols, F.get("tokens", 0).alias("word"), exploded_tokens
    )
    return pairs.filter(F.col("at") > 0).drop("at")


def extract_adjacent_pairs(tokenized: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Extract bigrams as ``word, next_word``: ``a b c`` gives ``a b``, ``b c``."""
    return _with_next_word(tokenized, *passthrough_cols).filter(
        F.col("next_word").isNotNull()
    )


def pair_text() -> Column:
    """Concatenate ``word`` and ``next_word`` into a space-separated ``pair`` column."""
    return F.concat_ws(" ", "word", "next_word").alias("pair")


def count_pairs(pairs: DataFrame, *group_cols: str) -> DataFrame:
    """Count the occurrences of each word pair per group, as ``pair, n``."""
    return pairs.groupBy(*group_cols, pair_text()).agg(F.count("*").alias("n"))


def count_bigrams(tokenized: DataFrame) -> DataFrame:
    """Count the occurrences of each bigram, as ``word, next_word, n``."""
    return (
        extract_adjacent_pairs(tokenized)
        .groupBy("word", "next_word")
        .agg(F.count("*").alias("n"))
    )


def count_words(tokenized: DataFrame) -> DataFrame:
    """Count each word's occurrences, the sentences that contain it and the sentences that start with it."""
    # Append each sentence's distinct tokens to its tokens to get term and sentence frequencies in one pass.
    exploded = tokenized.select(
        F.size("tokens").alias("length"),
        F.posexplode(F.concat("tokens", F.array_distinct("tokens"))).alias(
            "at", "word"
        ),
    )
    return exploded.groupBy("word").agg(
        F.count_if(F.col("at") < F.col("length")).alias("n"),
        F.count_if(F.col("at") >= F.col("length")).alias("n_sentences"),
        F.count_if(F.col("at") == 0).alias("n_first"),
    )


def get_top_bigrams(tokenized: DataFrame, group_col: str, k: int) -> DataFrame:
    """Return the ``k`` most frequent bigrams for each value of ``group_col``."""
    counts = count_pairs(extract_adjacent_pairs(tokenized, group_col), group_col)
    return top_k_per_group(counts, [group_col], [F.desc("n"), "pair"], k).select(
        group_col, "place", "pair", "n"
    )


def get_top_next_words(bigrams: DataFrame, k: int = 3) -> DataFrame:
    """Return each word's ``k`` most frequent next words with their conditional probabilities."""
    bigrams = materialize(bigrams)
    top_bigrams = top_k_per_group(bigrams, ["word"], [F.desc("n"), "next_word"], k)
    return top_bigrams.join(
        _compute_marginal_counts(bigrams, "word", "starting"), "word"
    ).select(
        "word",
        "place",
        "next_word",
        "n",
        (F.col("n") / F.col("starting")).alias("probability"),
    )


def score_collocations(bigrams: DataFrame, min_count: int = 5) -> DataFrame:
    """Compute pointwise mutual information (PMI), in bits, for bigrams seen at least ``min_count`` times."""
    bigrams = materialize(bigrams)
    word_counts = materialize(
        _compute_marginal_counts(bigrams, "word", "starting").filter(
            F.col("starting") >= min_count
        )
    )
    next_word_counts = materialize(
        _compute_marginal_counts(bigrams, "next_word", "ending").filter(
            F.col("ending") >= min_count
        )
    )
    with_marginals = join_lookups(
        bigrams.filter(F.col("n") >= min_count),
        (word_counts, ["word"]),
        (next_word_counts, ["next_word"]),
    )
    total = bigrams.agg(F.sum("n").cast("double")).scalar()
    lift = F.col("n") * total / (F.col("starting").cast("double") * F.col("ending"))
    return with_marginals.select("word", "next_word", "n", F.log2(lift).alias("pmi"))


def build_vocabulary(occurrences: DataFrame) -> DataFrame:
    """Return ``number, word`` for the distinct words, indexed from 0 in code point order."""
    sorted_words = occurrences.select("word").distinct().orderBy("word")
    return with_row_index(sorted_words, "number", F.spark_partition_id()).select(
        "number", "word"
    )


def build_bigram_matrix(tokenized: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the indexed vocabulary and the bigram count matrix as cells ``i, j, v, word, next_word``.

    The last token of each sentence is counted too, so the same pass finds words that appear in no bigram.
    """
    counts = materialize(
        _with_next_word(tokenized)
        .groupBy("word", "next_word")
        .agg(F.count("*").alias("v"))
    )
    vocabulary = materialize(build_vocabulary(counts))
    cells = join_lookups(
        counts.filter(F.col("next_word").isNotNull()),
        (vocabulary.toDF("i", "word"), ["word"]),
        (vocabulary.toDF("j", "next_word"), ["next_word"]),
    )
    return vocabulary, cells.select("i", "j", "v", "word", "next_word")


def _with_next_word(tokenized: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return ``word, next_word`` for every token. ``next_word`` is null for the last token of a sentence."""
    exploded = tokenized.select(
        *passthrough_cols, "tokens", F.posexplode("tokens").alias("at", "word")
    )
    return exploded.select(
        *passthrough_cols, "word", F.get("tokens", F.col("at") + 1).alias("next_word")
    )


def _compute_marginal_counts(
    bigrams: DataFrame, word_col: str, output_col: str
) -> DataFrame:
    """Sum the bigram counts for each value of ``word_col`` into ``output_col``."""
    return bigrams.groupBy(word_col).agg(F.sum("n").alias(output_col))
