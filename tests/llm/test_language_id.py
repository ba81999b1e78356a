import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lodeworks.llm.byte_gru import PADDING, ByteGru
from lodeworks.llm.language_id import (
    TrainingConfig,
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from lodeworks.sources.tables import create_local_table
from tests.llm.corpus import SYLLABLES, collect_by_doc_id, make_documents, generate_text
from tests.support import rows

FAST_TRAINING = TrainingConfig(max_rows=90, steps=60)


def make_labelled_texts(spark, data):
    return create_local_table(spark, data, "lang string, text string")


@pytest.fixture(scope="module")
def examples():
    rng = random.Random(0)
    valid_examples = [
        (lang, generate_text(rng, 40, lang))
        for lang in ["en"] * 300 + ["de"] * 40 + ["es"] * 10
    ]
    return [*valid_examples, (None, "unlabelled"), ("xx", None), ("xx", "123")]


@pytest.fixture(scope="module")
def model(spark, examples):
    return fit_language_model(make_labelled_texts(spark, examples), FAST_TRAINING)


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteGru(*[weights.astype(float) for weights in ByteGru.random(3, 2, rng)])
    windows = rng.integers(4, size=(6, 5))
    labels = rng.integers(2, size=5)
    windows[4:, 0] = PADDING

    def loss(name, delta):
        probabilities = network._replace(
            **{name: getattr(network, name) + delta}
        ).probabilities(windows)
        return -np.log(
            probabilities[labels, :, np.arange(5)].T[windows != PADDING]
        ).mean()

    for name, gradient in network.gradient(windows, labels)._asdict().items():
        step = 1e-6 * rng.normal(size=gradient.shape)
        assert (loss(name, step) - loss(name, -step)) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-4
        )


def test_identifies_language_of_unseen_texts(spark, model):
    rng = random.Random(1)
    languages = list(SYLLABLES) * 50
    docs_df = make_documents(spark, [generate_text(rng, 8, lang) for lang in languages])
    assert model.languages == ("de", "en", "es")
    assert (
        collect_by_doc_id(identify_languages(docs_df, model), "lang_pred") == languages
    )


def test_long_text_is_scored_in_full_and_independently_of_batch(model):
    rng = random.Random(2)
    english = generate_text(rng, 10_000)
    german = generate_text(rng, 20_000, "de")
    unbatched_probs = model.probabilities(pa.array([english + german]))[0]
    assert unbatched_probs[0] == pytest.approx(
        len(german.encode()) / len((english + german).encode()), abs=0.05
    )
    assert model.probabilities(pa.array(["ñ", None, english + german]))[
        2
    ] == pytest.approx(unbatched_probs, abs=1e-5)


def test_texts_without_letters_are_undetermined_and_dropped(spark, model):
    docs_df = make_documents(
        spark, [None, "", "12 + 3", "schung tzü", "schung tzü"]
    ).withColumn("score", F.lit("old"))
    predictions_df = identify_languages(docs_df, model)
    assert collect_by_doc_id(predictions_df, "lang_pred") == ["und"] * 3 + ["de"] * 2
    assert collect_by_doc_id(predictions_df, "score")[:3] == [0, 0, 0]
    assert rows(filter_by_language(docs_df, model)) == rows(
        docs_df.filter("doc_id >= 3")
    )
    assert rows(filter_by_language(docs_df, model, languages=["en"])) == []


def test_filter_drops_texts_in_unseen_scripts(spark, model):
    unseen_script_texts = [
        "Сегодня хорошая погода",
        "Καλημέρα σε όλους",
        "صباح الخير يا صديقي",
        "今天天气很好",
        "오늘 날씨가 좋다",
    ]
    docs_df = make_documents(
        spark,
        [
            *unseen_script_texts,
            f"{generate_text(random.Random(3), 40)} {unseen_script_texts[0]}",
        ],
    )
    assert (
        max(collect_by_doc_id(identify_languages(docs_df, model), "score")[:-1]) < 0.2
    )
    assert rows(filter_by_language(docs_df, model), "doc_id") == [
        (len(unseen_script_texts),)
    ]


def test_filter_keeps_trained_languages_in_non_latin_scripts(spark):
    rng = random.Random(4)
    scripts = {"ru": "тхеингрвалоуы", "zh": "的一是不了人我在有他这中大"}

    def make_text(lang):
        return generate_text(rng, 40).translate(
            str.maketrans("theingrwalouy", scripts[lang])
        )

    model = fit_language_model(
        make_labelled_texts(
            spark, [(lang, make_text(lang)) for lang in list(scripts) * 30]
        ),
        FAST_TRAINING,
    )
    docs_df = make_documents(
        spark, [make_text("ru"), make_text("zh"), "صباح الخير يا صديقي"]
    )
    assert collect_by_doc_id(
        identify_languages(filter_by_language(docs_df, model, min_score=0.8), model),
        "lang_pred",
    ) == ["ru", "zh"]


def test_training_is_invariant_to_row_order_partitioning_and_duplicates(
    spark, examples, model
):
    retrained = fit_language_model(
        make_labelled_texts(spark, examples[::-1] + examples[:1] * 500).repartition(3),
        FAST_TRAINING,
    )
    assert all(map(np.array_equal, retrained.network, model.network))


def test_empty_training_set_yields_undetermined_predictions(spark):
    untrained = fit_language_model(make_labelled_texts(spark, []))
    assert rows(identify_languages(make_documents(spark, ["text"]), untrained)) == [
        (0, "text", "und", 0)
    ]
