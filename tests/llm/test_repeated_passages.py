import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lodeworks.llm.burrows_wheeler import compute_lcp_array, sort_rotations
from lodeworks.llm.repeated_passages import (
    ShardingConfig,
    strip_repeats,
    annotate_repeats,
)
from lodeworks.sources.tables import create_local_table
from tests.llm import definitions
from tests.llm.corpus import (
    collect_by_doc_id,
    make_documents,
    replace_words,
    collect_spans,
    generate_text,
)
from tests.support import rows


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.sampled_from([0, 1, 2, 256]), min_size=1, max_size=60),
    st.integers(1, 20),
)
def test_lcp_array_matches_common_prefix_lengths_up_to_limit(symbols, limit):
    text = np.array(symbols, np.uint16)
    order = sort_rotations(text, limit)
    prefixes = [(symbols * (limit + 1))[start : start + limit] for start in order]
    assert prefixes == sorted(prefixes)
    expected = [0] + [
        len(os.path.commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])
    ]
    assert compute_lcp_array(text[order - 1], limit).tolist() == expected


@pytest.mark.parametrize(
    "length, sharding",
    [(100, ShardingConfig()), (24, ShardingConfig(300, 64, crowd=3))],
)
def test_repeat_removal_matches_reference_implementation(spark, length, sharding):
    rng = random.Random(0)
    base = generate_text(rng, 200, "es")
    line = generate_text(rng, 9)
    passage = generate_text(rng, 40, "de")
    min_repeat = rng.randbytes(length).hex()[:length]
    texts = [
        *[replace_words(rng, base, rng.randint(0, 5)) for _ in range(30)],
        *[
            f"{generate_text(rng, 10)} {line} {generate_text(rng, 10)}"
            for _ in range(300)
        ],
        *[f"{passage}{generate_text(rng, 5)}{passage}" for _ in range(3)],
        *[
            f"<{min_repeat}>",
            f"[{min_repeat}]",
            f"({min_repeat[1:]})",
            min_repeat[:10],
            min_repeat[10:],
        ],
        *[
            (rng.randbytes(period).hex() * length)[: length + 2 * period]
            for period in range(2, 9)
        ],
        *[None, "", "a" * 400_000, "ab" * 500, "\0" * 200, "😀" * 60],
    ]
    rng.shuffle(texts)
    annotated_df = annotate_repeats(make_documents(spark, texts), length, sharding)
    actual = list(
        zip(
            collect_spans(annotated_df, "removed"),
            collect_by_doc_id(annotated_df, "kept"),
        )
    )
    assert actual == definitions.remove_repeated_spans(texts, length)


def test_annotates_duplicate_rows_identically_orders_null_ids_last_and_preserves_columns(
    spark,
):
    input_rows = [
        (None, "abcdefgh"),
        (3, "abcdefgh"),
        (3, "abcdefgh"),
        (4, "xxabcdeyy"),
    ]
    docs = create_local_table(spark, input_rows, "doc_id bigint, text string")
    conflicting_df = docs.withColumns(
        {name: F.lit(1) for name in ("key", "found", "doc", "kept")}
    )
    assert rows(
        annotate_repeats(conflicting_df, min_bytes=5),
        "doc_id",
        "key",
        "found",
        "doc",
        "kept",
    ) == [
        (doc_id, 1, 1, 1, retained_bytes)
        for doc_id, retained_bytes in [
            (None, b""),
            (3, b"abcdefgh"),
            (3, b"abcdefgh"),
            (4, b"xxyy"),
        ]
    ]


def test_null_id_texts_remain_distinct_on_32_bit_hash_collision(spark):
    texts = spark.range(300_000).selectExpr(
        "concat('a shared opening ', md5(string(id))) AS text"
    )
    by_hash = texts.groupBy(F.hash("text")).agg(F.collect_list("text").alias("texts"))
    colliding_texts = by_hash.filter("size(texts) = 2").first().texts
    docs = create_local_table(
        spark, [(None, text) for text in colliding_texts], "doc_id bigint, text string"
    )
    assert rows(annotate_repeats(docs, min_bytes=16).select(F.size("removed"))) == [
        (0,),
        (1,),
    ]


def test_strip_repeats_fully_removes_split_multibyte_characters(spark):
    texts = ["éabcde😀", "<©abcde😁>", "©abcde😁", None, "", "abcde-abcde"]
    stripped_df = strip_repeats(
        make_documents(spark, texts).withColumn("removed", F.lit(1)), min_bytes=5
    )
    assert rows(stripped_df) == [
        (doc_id, text, 1)
        for doc_id, text in enumerate([texts[0], "<>", "", None, "", "-"])
    ]


def test_empty_input_returns_no_repeats(spark):
    assert rows(annotate_repeats(make_documents(spark, []))) == []
