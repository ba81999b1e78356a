import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lodeworks.llm import setsketch
from lodeworks.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from lodeworks.sources.tables import create_local_table
from tests.llm import definitions
from tests.llm.corpus import make_documents, replace_words, generate_text
from tests.support import rows


def build_sketches(*sets, registers=256):
    set_ids = np.repeat(np.arange(len(sets)), [len(values) for values in sets])
    return setsketch.sketch(np.concatenate(sets), set_ids, len(sets), registers)


def elements(count, seed=0):
    return np.random.default_rng(seed).integers(1 << 64, size=count, dtype=np.uint64)


def test_merged_sketches_equal_sketch_of_union():
    values = elements(3000)
    (small,), (large,) = build_sketches(values[:3]), build_sketches(values[2:])
    assert np.array_equal(
        setsketch.merge(small, large), build_sketches(values[:1], values)[1]
    )


@pytest.mark.parametrize("shared", [0, 300, 800, 1000])
def test_jaccard_estimate_is_close_to_exact_similarity(shared):
    values = elements(1000)
    offset = (1000 - shared) // 3
    first = values[: shared + offset]
    second = values[offset:]
    sketches = build_sketches(first, second, registers=2048)
    estimate = setsketch.estimate_jaccard(
        sketches[0], len(first), sketches[1:], np.array([len(second)])
    )
    assert estimate[0] == pytest.approx(shared / 1000, abs=0.05)


def test_likelihood_filter_keeps_pairs_at_threshold_and_prunes_dissimilar_pairs():
    for seed in range(200):
        values = elements(140, seed)
        sketches = build_sketches(values[:90], values[10:100], values[50:140])
        is_candidate = setsketch.may_reach_threshold(
            sketches[0], 90, sketches[1:], np.array([90, 90]), 0.8, 1e-6
        )
        assert is_candidate.tolist() == [True, False]


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(), SimilarityConfig(shingle_words=4, block_bytes=16_000)],
)
def test_groups_match_all_pairs_comparison(spark, similarity):
    rng = random.Random(1)
    base = generate_text(rng, 150)
    passage = generate_text(rng, 80)
    long_text = generate_text(rng, 60_000)
    chain = [generate_text(rng, 100)]
    for _ in range(25):
        chain.append(replace_words(rng, chain[-1], 2))
    at_threshold = [
        " ".join(map(str, range(size + similarity.shingle_words - 1)))
        for size in (4, 5, 7)
    ]
    texts = [
        *[replace_words(rng, base, rng.randint(0, 6)) for _ in range(120)],
        *[f"{passage} {generate_text(rng, rng.randint(1, 60))}" for _ in range(80)],
        *chain,
        *at_threshold,
        *[long_text, replace_words(rng, long_text, 100)],
        *[
            None,
            None,
            "",
            " \t\n",
            "One  two",
            "one\vTWO",
            "one",
            "É",
            "é",
            "a\u00a0b",
            "a b",
            "a a a a a a a",
        ],
    ]
    rng.shuffle(texts)
    groups_df = near_duplicate_groups(make_documents(spark, texts), similarity)
    assert rows(groups_df) == definitions.near_duplicate_groups(
        texts, similarity.shingle_words
    )


def test_deduplication_keeps_one_copy_of_duplicates_and_all_null_id_rows(spark):
    retained_rows = [
        (5, "a b c"),
        (5, "other"),
        (None, "a b c"),
        (None, "a b c"),
        (9, None),
        (10, None),
    ]
    duplicate_rows = [(5, "a b c"), (5, "a b c"), (7, "A b c"), (7, "A b c"), (9, None)]
    input_rows = [(*row, "2nd") for row in duplicate_rows] + [
        (*row, "1st") for row in retained_rows
    ]
    docs = create_local_table(
        spark, input_rows, "doc_id bigint, text string, source string"
    )
    conflicting_df = docs.withColumns(
        {
            name: F.lit("x")
            for name in ("listed_id", "kept", "component", "row", "digest")
        }
    )
    assert rows(drop_near_duplicates(conflicting_df)) == rows(
        conflicting_df.filter("source = '1st'")
    )


def test_empty_input_returns_no_groups(spark):
    assert rows(near_duplicate_groups(make_documents(spark, []))) == []


def test_rejects_band_config_with_low_recall():
    with pytest.raises(ValueError, match="miss too many"):
        SimilarityConfig(threshold=0.3)
