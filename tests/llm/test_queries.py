"""Check full-table reports against their reference implementations."""

import hashlib

import numpy as np
import pytest

from lodeworks.llm import queries, queries_sql
from tests.llm import definitions
from tests.support import assert_matches_sql, rows, run_sql


@pytest.fixture(scope="module")
def texts(data_dir):
    ids, texts = zip(
        *run_sql("SELECT doc_id, text FROM documents ORDER BY doc_id", data_dir)[1]
    )
    assert ids == tuple(range(len(ids)))
    return texts


def sha256(value):
    return hashlib.sha256(
        value if isinstance(value, bytes) else value.encode()
    ).hexdigest()


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.archived_pages, queries_sql.ARCHIVED_PAGES),
        (queries.nearest_embeddings, queries_sql.NEAREST_EMBEDDINGS),
    ],
    ids=["archive", "search"],
)
def test_queries_match_reference_sql(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, data_dir), sql, data_dir)


def test_near_duplicate_groups(spark, data_dir, texts):
    assert rows(
        queries.near_duplicate_groups(spark, data_dir)
    ) == definitions.near_duplicate_groups(texts, 4)


def test_repeat_report(spark, data_dir, texts):
    sizes = [len((text or "").encode()) for text in texts]
    assert rows(queries.repeat_report(spark, data_dir)) == [
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(retained_bytes),
            len(spans),
            sha256(retained_bytes),
        )
        for doc_id, (spans, retained_bytes) in enumerate(
            definitions.remove_repeated_spans(texts, 100)
        )
    ]


def test_contamination_report(spark, data_dir, texts):
    expected = definitions.compute_contamination(
        texts, run_sql("SELECT item_id, text FROM benchmark", data_dir)[1], 13
    )
    assert rows(queries.contamination_report(spark, data_dir)) == [
        (
            doc_id,
            word_count,
            hit_count,
            len(item_ids),
            sha256(",".join(item_ids)),
            contaminated,
        )
        for doc_id, (word_count, hit_count, item_ids, contaminated) in enumerate(
            expected
        )
    ]


@pytest.mark.parametrize(
    "query, formats",
    [
        (queries.secret_report, definitions.SECRET_PATTERNS),
        (queries.personal_data_report, definitions.PII_PATTERNS),
    ],
)
def test_span_reports(spark, data_dir, texts, query, formats):
    def summarize_spans(spans):
        counts = [sum(span[0] == kind for span in spans) for kind in formats]
        return *counts, sha256(",".join(":".join(map(str, span)) for span in spans))

    expected = [
        (doc_id, *summarize_spans(definitions.find_pattern_spans(text, formats)))
        for doc_id, text in enumerate(texts)
    ]
    assert rows(query(spark, data_dir).drop("spans")) == expected


def test_predicts_language_of_held_out_documents(spark, data_dir):
    languages = dict(run_sql("SELECT doc_id, lang FROM documents", data_dir)[1])
    predictions = (
        queries.document_languages(spark, data_dir)
        .filter("held_out AND lang_pred != 'und'")
        .collect()
    )
    assert len(predictions) > len(languages) / 5
    assert (
        np.mean([row.lang_pred == languages[row.doc_id] for row in predictions]) > 0.98
    )
