import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from lodeworks.llm.buffers import Words
from lodeworks.llm.decontamination import (
    PART_BYTES,
    drop_contaminated,
    find_contamination,
)
from lodeworks.llm.wu_manber import WuManber
from lodeworks.sources.tables import SCHEMAS, create_local_table
from tests.llm import definitions
from tests.llm.corpus import make_documents, generate_text
from tests.support import rows

# The last two words share their length and first eight bytes, so only a full comparison distinguishes them.
WORDS = st.sampled_from(["a", "b", "lookalike1", "lookalike2"])


def make_benchmark(spark, items):
    return create_local_table(spark, items, SCHEMAS["benchmark"])


def split(texts):
    return Words.split(
        pa.array([" ".join(words) for words in texts], pa.string()), b" "
    )


@settings(deadline=None)
@given(
    st.lists(st.lists(WORDS, min_size=1, max_size=9), max_size=6),
    st.lists(st.lists(WORDS), max_size=4),
)
def test_wu_manber_finds_all_occurrences(patterns, texts):
    texts = [words * 20 for words in texts] + [sum(patterns, []) * 20]
    words = split(patterns)
    matches = WuManber(words, words.firsts[:-1], np.diff(words.firsts)).search(
        split(texts)
    )
    assert sorted(zip(matches.texts, matches.starts, matches.patterns)) == [
        (text_idx, start, pattern_idx)
        for text_idx, words in enumerate(texts)
        for start in range(len(words))
        for pattern_idx, pattern in enumerate(patterns)
        if words[start : start + len(pattern)] == pattern
    ]


@pytest.mark.parametrize("part_bytes", [PART_BYTES, 1200])
def test_contamination_matches_brute_force_ngram_lookup(spark, part_bytes):
    rng = random.Random(0)
    passages = [generate_text(rng, 30, "es") for _ in range(12)]
    items = [
        *enumerate(passages),
        (100, passages[2]),
        (2, passages[2]),
        (20, "Tiny, item"),
        (21, "?!"),
        (22, None),
    ]
    items += [(None, "nameless item")]
    texts = [
        None,
        "",
        "TINY_item",
        "tiny",
        "item",
        "nameless item",
        "tiny item " + "x " * 38,
        "tiny item " + "x " * 39,
    ]
    texts += [
        generate_text(rng, 200_000)
        + " "
        + passages[10]
        + "\n"
        + passages[2].replace(" ", " - ")
    ]
    for n_words in range(10, 30):
        texts.append(
            f"{generate_text(rng, 20 * n_words)} {' '.join(rng.choice(passages).split()[:n_words])}"
        )
    result_df = find_contamination(
        make_documents(spark, texts),
        make_benchmark(spark, items),
        part_bytes=part_bytes,
    )
    actual = [
        row[1:]
        for row in rows(
            result_df, "doc_id", "n_words", "n_hit", "items", "contaminated"
        )
    ]
    assert actual == definitions.compute_contamination(texts, items, 13)


def test_drop_contaminated_preserves_clean_rows_and_columns(spark):
    docs_df = make_documents(spark, ["the answer", None, "clean"]).withColumns(
        {"overlap": F.lit(1), "items": F.lit(2)}
    )
    duplicated_df = docs_df.union(docs_df)
    assert rows(
        drop_contaminated(duplicated_df, make_benchmark(spark, [(1, "The answer")]))
    ) == rows(duplicated_df.filter("doc_id > 0"))
    assert rows(drop_contaminated(duplicated_df, make_benchmark(spark, []))) == rows(
        duplicated_df
    )
    assert (
        rows(
            find_contamination(
                make_documents(spark, []), make_benchmark(spark, [(1, "a")])
            )
        )
        == []
    )


@pytest.mark.usefixtures("no_broadcast")
def test_multi_pass_decontamination_does_not_materialize_text_column(
    spark, monkeypatch
):
    written_columns = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path):
        written_columns.extend(writer._df.columns)
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    benchmark_df = make_benchmark(spark, [(i, f"question {i}") for i in range(8)])
    docs_df = make_documents(spark, [f"Question {i}?" for i in range(10)] * 2 + [None])
    assert rows(drop_contaminated(docs_df, benchmark_df, part_bytes=32), "doc_id") == [
        (8,),
        (9,),
        (18,),
        (19,),
        (20,),
    ]
    assert written_columns and "text" not in written_columns
