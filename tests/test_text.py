"""Tests for tokenization, word pairs and the bigram matrix."""

import sys

from lodeworks.jobs.matrices import read_matrix
from lodeworks.operators import text
from lodeworks.plans import corpus
from lodeworks.sources.text import read_tsv
from tests.support import lines_table, rows

SENTENCES = [
    "1\tThe cat, the CAT!",
    "2\tthe dog",
    "3\tsolo",
    "4\tcafé au lait\tignored field",
    "5\t?!",
    "no tab",
    None,
]


def tokenize_lines(spark, lines):
    return text.tokenize(text.parse_sentences(lines_table(spark, lines)))


def test_tokens_contain_only_ascii_letters_and_digits(spark):
    lines = ["\tdon't  re-use_it 42", "a\t5K İs", "b\t", ""]
    assert rows(tokenize_lines(spark, lines), "sentence_id", "tokens") == [
        ("", ["don", "t", "re", "use", "it", "42"]),
        ("a", ["5", "s"]),
        ("b", []),
    ]


def test_non_ascii_characters_produce_no_tokens(spark):
    characters = "".join(
        chr(code)
        for code in range(128, sys.maxunicode + 1)
        if not 0xD800 <= code <= 0xDFFF
    )
    assert rows(tokenize_lines(spark, [f"1\t{characters}"]), "tokens") == [([],)]


def test_anchored_and_adjacent_pairs(spark):
    sentences_df = tokenize_lines(spark, SENTENCES)
    common_counts = {"the cat": 2, "the dog": 1, "caf au": 1}
    assert dict(rows(text.count_pairs(text.extract_anchored_pairs(sentences_df)))) == {
        **common_counts,
        "the the": 1,
        "caf lait": 1,
    }
    assert dict(rows(text.count_pairs(text.extract_adjacent_pairs(sentences_df)))) == {
        **common_counts,
        "cat the": 1,
        "au lait": 1,
    }


def test_word_counts(spark):
    counts_df = text.count_words(tokenize_lines(spark, SENTENCES)).filter(
        "word in ('the', 'cat')"
    )
    assert rows(counts_df) == [("cat", 2, 1, 0), ("the", 3, 2, 2)]


def test_vocabulary_ids_are_contiguous_across_partitions(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    words = [f"w{i}" for i in range(300)]
    vocabulary_df, _ = text.build_bigram_matrix(
        tokenize_lines(spark, [f"1\t{word} w0" for word in words])
    )
    assert rows(vocabulary_df) == list(enumerate(sorted(words)))


def test_bigram_counts_are_globally_sorted_across_part_files(
    spark, setting, data_dir, tmp_path
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    corpus.bigram_counts(spark, data_dir, f"{tmp_path}/counts")
    files = sorted(tmp_path.glob("counts/part-*"))
    pairs = [
        line.split("\t")[0] for file in files for line in file.read_text().splitlines()
    ]
    assert len(files) > 1 and pairs == sorted(pairs)


def test_matrix_jobs_can_read_exported_word_matrix(spark, data_dir, tmp_path):
    matrix_df = corpus.word_pair_matrix(spark, data_dir, f"{tmp_path}/words")
    vocabulary_df = read_tsv(
        spark, f"{tmp_path}/words/vocabulary", "number bigint, word string"
    )
    assert rows(read_matrix(spark, f"{tmp_path}/words/matrix")) == rows(
        matrix_df, "i", "j", "v"
    )
    assert set(rows(matrix_df, "i", "word")) <= set(rows(vocabulary_df))
