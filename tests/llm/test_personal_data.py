# All addresses, numbers and handles in this file are synthetic test data.
import random

from pyspark.sql import functions as F

from lodeworks.llm.personal_data import (
    LIKELY_PREFIX,
    bootstrap,
    find_personal_data,
    redact_personal_data,
)
from lodeworks.sources.tables import create_local_table
from tests.llm import definitions
from tests.llm.corpus import make_documents, collect_spans
from tests.support import rows


def test_known_formats_match_reference_implementation(spark):
    rng = random.Random(0)
    parts = [
        "a",
        "@",
        "b.example",
        ".",
        ".",
        "1",
        "25",
        "256",
        "007",
        "1.2",
        " ",
        "-",
        "+",
        "(",
    ]
    parts += ["é", "😀", "_", "\n", "4111 1111 1111 1111", "+1 (555) 010-0000"]
    texts = [
        None,
        "",
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.2.3.4",
        "4111111111111111@a.b",
    ]
    texts += ["".join(rng.choices(parts, k=20)) for _ in range(1000)]
    spans_by_doc = collect_spans(
        find_personal_data(make_documents(spark, texts)), "personal_data"
    )
    pattern_spans = [
        [span for span in spans if not span[0].startswith(LIKELY_PREFIX)]
        for spans in spans_by_doc
    ]
    assert pattern_spans == [
        definitions.find_pattern_spans(text, definitions.PII_PATTERNS) for text in texts
    ]


def test_long_inputs_scan_in_linear_time_without_stack_overflow(spark):
    texts = [
        "a" * 500_000 + " @",
        "1" * 200_000,
        "1 " * 100_000,
        "a@b" + ".c" * 100_000,
        "é a@b.c" * 20_000,
    ]
    span_counts_df = find_personal_data(make_documents(spark, texts)).select(
        "doc_id", F.size("personal_data")
    )
    assert rows(span_counts_df) == list(enumerate([0, 0, 0, 1, 20_000]))


def test_identifiers_sharing_context_with_seeds_are_detected_across_documents(spark):
    texts = [
        "Please write to jo [at] mail [dot] example today",
        "é Jo [at] mail [dot] example",
        "You can phone us on 555 010 9999 now",
        "The parcel 555 010 1234 arrived",
        *[f"Please write to user{n}@mail.example today" for n in range(30)],
        *[f"You can phone us on +1 555 010 {n:04d} now" for n in range(30)],
        *[f"The parcel no{n:06d} arrived" for n in range(30)],
        *["The parcel a@mail.example arrived"] * 200,
    ]
    spans_by_doc = collect_spans(
        find_personal_data(make_documents(spark, texts)), "personal_data"
    )
    matches = [
        (kind, text[start:end])
        for text, spans in zip(texts, spans_by_doc)
        for kind, start, end in spans
    ]
    assert [span for span in matches if span[0].startswith(LIKELY_PREFIX)] == [
        ("likely_email", "jo [at] mail [dot] example"),
        ("likely_email", "Jo [at] mail [dot] example"),
        ("likely_phone", "555 010 9999"),
    ]


def test_learns_custom_pii_kind_from_seed_examples(spark):
    texts = ["Admitted patient px-9999 today", "PX-0001", "Order px-7777 left"]
    texts += [f"Admitted patient px-{n:04d} today" for n in range(30)]
    example_rows = [(f"Px-{n:04d}", "patient") for n in (1, *range(30))] + [
        (None, "patient"),
        ("px-7777", None),
    ]
    examples = create_local_table(spark, example_rows, "value string, kind string")
    result_df = find_personal_data(make_documents(spark, texts), examples=examples)
    assert collect_spans(result_df, "personal_data")[:3] == [
        [("likely_patient", 17, 24)],
        [("patient", 0, 7)],
        [],
    ]


def test_bootstrap_learns_new_patterns_from_discovered_instances(spark):
    graph = [
        (pattern, n)
        for pattern in ("to _", "write to _", "to _ today")
        for n in range(60)
    ]
    graph += [("from _", n) for n in range(45, 62)] + [
        ("the _", n) for n in (0, 1, 2, 3, 97, 98, 99)
    ]
    edges = create_local_table(spark, graph, "pattern string, instance bigint")
    seeds = create_local_table(
        spark, [(n, "email") for n in range(45)], "instance bigint, kind string"
    )
    instances = bootstrap(edges, seeds)
    assert rows(instances, "instance", "round") == list(
        enumerate([0] * 45 + [1] * 15 + [2] * 2)
    )


def test_redaction_handles_duplicate_rows_duplicate_ids_and_column_name_conflicts(
    spark,
):
    input_rows = [
        (1, "é a@b.example!"),
        (1, "é a@b.example!"),
        (1, "nothing here"),
        (None, "10.0.0.1"),
        (2, None),
    ]
    docs = create_local_table(
        spark, input_rows, "doc_id bigint, text string"
    ).withColumn("personal_data", F.lit(7))
    expected = [(None, "#"), (1, "nothing here"), (1, "é #!"), (1, "é #!"), (2, None)]
    assert rows(redact_personal_data(docs, "#")) == [(*row, 7) for row in expected]


def test_empty_input_returns_no_personal_data(spark):
    assert rows(find_personal_data(make_documents(spark, []))) == []
