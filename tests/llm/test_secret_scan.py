# All keys, tokens and passwords in this file are synthetic test data.
import random

import numpy as np
from pyspark.sql import functions as F

from lodeworks.llm import randomness
from lodeworks.llm.secret_scan import (
    RANDOM_KIND,
    compute_grade_thresholds,
    find_secrets,
    redact_secrets,
)
from lodeworks.sources.tables import create_local_table
from tests.llm import definitions
from tests.llm.corpus import collect_by_doc_id, make_documents, collect_spans
from tests.support import rows

ACCESS_KEY = "AKIA" + "MADEUP0123456789"
NAME_PARTS = "get set User Name Value Http Client Factory Builder Index Table Row Id Config Max 2 V1 Utf8".split()


def random_tokens(encoding, length, count):
    rng = random.Random(length)
    alphabet = "".join(randomness.ENCODINGS[encoding])
    return ["".join(rng.choices(alphabet, k=length)) for _ in range(count)]


def names(length, count):
    rng = random.Random(length)
    return ["".join(rng.choices(NAME_PARTS, k=length))[:length] for _ in range(count)]


def test_known_formats_match_reference_implementation(spark):
    rng = random.Random(0)
    parts = [
        "token",
        "PassWord",
        "api_key",
        "ſecret",
        "=",
        ": ",
        '"',
        "'",
        " ",
        "\n",
        "😀",
        "é",
    ]
    parts += ["AKIA", ACCESS_KEY, "abcdef01", "0123456789ab", "Z", "secret = "]
    texts = [
        None,
        "",
        "token: secret: abcdefghijklmn",
        "é" * 300_000 + " 0123456789abcdef" * 20_000,
    ]
    texts += ["".join(rng.choices(parts, k=25)) for _ in range(400)]
    spans_by_doc = collect_spans(find_secrets(make_documents(spark, texts)), "secrets")
    pattern_spans = [
        [span for span in spans if span[0] != RANDOM_KIND] for spans in spans_by_doc
    ]
    assert pattern_spans == [
        definitions.find_pattern_spans(text, definitions.SECRET_PATTERNS)
        for text in texts
    ]


def test_p_values_are_near_uniform_for_random_tokens_and_near_zero_for_structured_tokens(
    spark,
):
    sampled_tokens = [
        token
        for encoding in randomness.ENCODINGS
        for token in random_tokens(encoding, 40, 200)
    ]
    structured_tokens = [
        "0123456789abcdef" * 2,
        "ab12" * 10,
        "AbstractSingletonProxyFactoryBean2",
        "A1" * 20,
    ]
    p_value = randomness.p_value(
        F.col("text"), randomness.infer_encoding(F.col("text"))
    )
    values = np.array(
        collect_by_doc_id(
            make_documents(spark, sampled_tokens + structured_tokens).withColumn(
                "p", p_value
            ),
            "p",
        )
    )
    per_encoding = values[: len(sampled_tokens)].reshape(-1, 200)
    assert np.all(np.abs((per_encoding > 0.5).mean(axis=1) - 0.5) < 0.25)
    assert np.all((per_encoding < 0.01).mean(axis=1) < 0.05)
    assert np.all(values[len(sampled_tokens) :] < 1e-4)


def test_detects_random_keys_among_identifiers_with_low_false_discovery_rate(spark):
    keys = random_tokens("base64", 44, 150) + random_tokens("base62", 70, 150)
    docs = make_documents(
        spark, [f"é {token} x" for token in keys + names(21, 1500) + names(70, 500)]
    )
    spans_by_doc = collect_spans(find_secrets(docs), "secrets")
    true_positives = sum(
        spans == [(RANDOM_KIND, 2, 2 + len(key))]
        for key, spans in zip(keys, spans_by_doc)
    )
    assert true_positives >= 0.97 * len(keys)
    assert sum(map(bool, spans_by_doc[len(keys) :])) <= 0.2 * true_positives
    thresholds = compute_grade_thresholds(docs, 0.05)
    assert thresholds["base62/4"] < thresholds["base62/6"]


def test_redaction_merges_overlapping_spans_preserves_columns_and_uses_no_python_udfs(
    spark,
):
    text = f'😀 token = "{"0a" * 10}"\ufeff {ACCESS_KEY}\ufeffé'
    input_rows = [(1, text, "a"), (1, text, "a"), (None, None, "b"), (2, "", None)]
    redacted_df = redact_secrets(
        create_local_table(
            spark, input_rows, "secrets bigint, text string, fields string"
        ),
        "#",
    )
    assert rows(redacted_df) == [
        (None, None, "b"),
        *[(1, '😀 #"\ufeff #\ufeffé', "a")] * 2,
        (2, "", None),
    ]
    assert "Python" not in redacted_df._jdf.queryExecution().executedPlan().toString()


def test_empty_input_returns_no_secrets(spark):
    assert rows(find_secrets(make_documents(spark, []))) == []
