import random
from collections import Counter

import pytest

import corpus_pipeline
from lodeworks.sources.tables import SCHEMAS, create_local_table
from tests.llm.corpus import SYLLABLES, replace_words, generate_text
from tests.support import rows


def write_input_table(spark, directory, name, input_rows):
    create_local_table(spark, input_rows, SCHEMAS[name]).write.parquet(
        str(directory / f"{name}.parquet")
    )


def test_pipeline_applies_all_stages_and_keeps_clean_documents(spark, tmp_path):
    rng = random.Random(0)
    clean = [(lang, generate_text(rng, 100, lang)) for lang in list(SYLLABLES) * 10]
    benchmark_text = generate_text(rng, 20)
    rejected_texts = [
        None,
        "",
        "12345",
        clean[0][1],
        replace_words(rng, clean[3][1], 1),
        f"{generate_text(rng, 50)} {benchmark_text}",
    ]
    # The password is synthetic test data.
    text_with_secret = f"{generate_text(rng, 100)} password=made-up-for-the-test"
    texts = [
        *clean,
        ("en", text_with_secret),
        *[("en", text) for text in rejected_texts],
    ]
    docs = [
        (doc_id, text, lang, None, len(text or ""))
        for doc_id, (lang, text) in enumerate(texts)
    ]
    write_input_table(spark, tmp_path, "documents", docs)
    write_input_table(spark, tmp_path, "benchmark", [(0, benchmark_text)])

    output_rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    doc_counts = Counter(row.doc_id for row in output_rows)
    assert sorted(doc_counts) == list(range(len(clean) + 1))
    assert len(output_rows) == pytest.approx(1.5 * len(doc_counts), abs=1)
    redacted = text_with_secret.replace("password=made-up-for-the-test", "<SECRET>")
    assert {row.text for row in output_rows} == {text for _, text in clean} | {redacted}
    assert all(row.n_chars == len(row.text) for row in output_rows)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_preserves_schema_of_empty_corpus(spark, data_dir, name, stage):
    docs = create_local_table(spark, [], SCHEMAS["documents"])
    result_df = stage(spark, docs, data_dir)
    assert rows(result_df) == []
    assert result_df.drop("epoch").dtypes == docs.dtypes
