"""Run every document-to-document transformation on the same edge-case table."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lodeworks.llm.personal_data import redact_personal_data
from lodeworks.llm.repeated_passages import strip_repeats
from lodeworks.sources.tables import SCHEMAS, create_local_table
from tests.llm.corpus import generate_text

STEPS = dict(corpus_pipeline.STAGES) | {
    "personal_data": lambda spark, docs, data_dir: redact_personal_data(docs),
    "repeats": lambda spark, docs, data_dir: strip_repeats(docs),
}
# Names that collide with the operators' internal columns, and names that need quoting.
COLUMN_NAMES = "key value row found fields overlap doc variant size count kept digest hits items quota draw a.b c`d".split()


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("step", STEPS)
def test_preserves_clean_documents_with_edge_case_rows_and_columns(
    spark, data_dir, step
):
    rng = random.Random(0)
    clean_rows = [
        (0, generate_text(rng, 50), "en", None, None),
        (1, generate_text(rng, 100_000), None, None, 7),
    ]
    edge_case_rows = [
        (None,) * 5,
        (2, "", "en", "a", 0),
        (3, None, "en", "a", 0),
        *[(4, "twice", "en", "a", 5)] * 2,
    ]
    edge_case_rows += [(None, "no id", "en", "a", 5), (4, "same id", "en", "a", 7)]
    extra_columns = [
        F.create_map(F.lit(name), F.lit(1)).alias(name) for name in COLUMN_NAMES
    ]
    docs = create_local_table(
        spark, clean_rows + edge_case_rows, SCHEMAS["documents"]
    ).select("*", *extra_columns)

    result_df = STEPS[step](spark, docs, data_dir).drop("epoch")
    assert result_df.dtypes == docs.dtypes
    output_rows = result_df.collect()
    assert {row[:5] for row in output_rows} >= set(clean_rows)
    assert all(row[name] == {name: 1} for row in output_rows for name in COLUMN_NAMES)
