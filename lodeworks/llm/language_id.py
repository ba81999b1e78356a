"""Document-level language identification with a recurrent network that classifies each byte.

The network has one label per language, plus one for foreign scripts. Without that label, out-of-distribution
text would still be assigned to a known language, often with a high score.
"""

from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodeworks.llm import byte_gru
from lodeworks.llm.buffers import concat_ranges, text_bytes
from lodeworks.llm.byte_gru import PADDING, ByteGru
from lodeworks.llm.columns import with_struct_fields
from lodeworks.llm.shipping import ship_library
from lodeworks.sources.filesystem import read_json, write_json
from lodeworks.sources.sizing import repartition_scan
from lodeworks.sources.tables import create_local_table

UNDETERMINED = "und"
MIN_SCORE = 0.35

_LETTER_PATTERN = r"\pL"
_MAX_LANGUAGES = 1000
_WINDOW_BYTES, _WINDOWS_AT_ONCE = 128, 384
_TRAINING_WINDOW_BYTES, _TRAINING_WINDOWS = 48, 64

# The code point range from Greek to the end of Hangul, and the size of each alphabet sampled from it.
_FOREIGN_CODE_POINTS = (0x0370, 0xD7A3)
_FOREIGN_ALPHABET = 64
_FOREIGN_TEXTS, _FOREIGN_CHARS = 1000, 64


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling settings and hyperparameters for training the network.

    The sample has at most ``max_rows`` distinct texts, balanced across languages. Each text contributes an excerpt
    of at most ``excerpt_chars`` characters from a random offset. More languages need more units and steps.
    """

    max_rows: int = 8000
    excerpt_chars: int = 1000
    units: int = 12
    steps: int = 200
    rate: float = 0.05
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A network and its language labels. The network's extra, final label represents foreign scripts."""

    languages: tuple[str, ...]
    network: ByteGru

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        """Load a saved model."""
        payload = read_json(spark, path)
        weights = {
            name: np.array(values, np.float32)
            for name, values in payload["network"].items()
        }
        return cls(tuple(payload["languages"]), ByteGru(**weights))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new JSON file."""
        weights = {
            name: values.tolist() for name, values in self.network._asdict().items()
        }
        write_json(spark, path, {"languages": self.languages, "network": weights})

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return ``lang_pred, score`` for each text."""
        probs = self.probabilities(texts)
        has_letter = (
            pc.match_substring_regex(texts, _LETTER_PATTERN)
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        label_ids = np.where(has_letter, probs.argmax(axis=1), len(self.languages))
        scores = np.where(has_letter, probs.max(axis=1).clip(0, 1), 0)
        labels = pa.array([*self.languages, UNDETERMINED]).take(label_ids)
        return pa.StructArray.from_arrays(
            [labels, pa.array(scores)], ["lang_pred", "score"]
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return per-byte probabilities averaged over each text, with shape (text, language).

        The remaining probability mass belongs to the foreign-script label. Texts are split into consecutive
        windows, so long texts parallelise as well as short ones.
        """
        data, offsets = text_bytes(texts)
        window_counts = -(-np.diff(offsets) // _WINDOW_BYTES)
        text_ids = np.repeat(np.arange(len(window_counts)), window_counts)
        starts = (
            offsets[text_ids]
            + concat_ranges(np.zeros_like(window_counts), window_counts) * _WINDOW_BYTES
        )
        totals = np.zeros((len(window_counts), len(self.languages)))
        for batch_start in range(0, len(starts), _WINDOWS_AT_ONCE):
            batch = slice(batch_start, batch_start + _WINDOWS_AT_ONCE)
            windows = _extract_windows(
                data, starts[batch], offsets[text_ids[batch] + 1], _WINDOW_BYTES
            )
            byte_probs = self.network.probabilities(windows)[:-1] * (windows != PADDING)
            np.add.at(totals, text_ids[batch], byte_probs.sum(axis=1).T)
        return totals / np.maximum(np.diff(offsets), 1)[:, None]


def fit_language_model(
    labelled_docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a model on a bounded sample of ``text, lang``, skipping rows with no label or no letters.

    The result is independent of row order, partitioning and duplicate rows.
    """
    sample = _sample_excerpts(labelled_docs, config)
    languages, class_counts = np.unique(sample["lang"].to_numpy(), return_counts=True)
    rng = np.random.default_rng(config.seed)
    class_counts = np.append(class_counts, _FOREIGN_TEXTS)
    network = ByteGru.random(config.units, len(class_counts), rng)
    data, offsets = text_bytes(
        pa.array(
            sample["excerpt"].cast(pa.binary()).to_pylist()
            + _generate_synthetic_texts(rng)
        )
    )

    def sample_batch() -> tuple[np.ndarray, np.ndarray]:
        labels = rng.integers(len(class_counts), size=_TRAINING_WINDOWS)
        rows = (np.cumsum(class_counts) - class_counts)[labels] + rng.integers(
            class_counts[labels]
        )
        starts = rng.integers(offsets[rows], offsets[rows + 1])
        ends = np.minimum(
            offsets[rows + 1], starts + rng.integers(1, 4 * _WINDOW_BYTES, len(rows))
        )
        return _extract_windows(data, starts, ends, _TRAINING_WINDOW_BYTES), labels

    if len(languages):
        byte_gru.train(network, sample_batch, config.steps, config.rate)
    return LanguageModel(tuple(languages), network)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most probable language of ``text``, and its probability as ``score``.

    Predictions depend only on the text. Texts that are null or have no letters get ``und`` and 0, as do all texts
    if the model had no training examples. Texts in a script not seen in training score near 0. Ties go to the
    language that sorts first. Other columns are preserved.
    """
    ship_library(docs.sparkSession)
    return with_struct_fields(repartition_scan(docs), _predict_language(model))


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = MIN_SCORE,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Return, unchanged, the rows identified as an allowed language with a score of at least ``min_score``."""
    ship_library(docs.sparkSession)
    prediction = _predict_language(model)
    allowed = sorted(
        set(model.languages if languages is None else languages) - {UNDETERMINED}
    )
    return repartition_scan(docs).filter(
        prediction["lang_pred"].isin(allowed) & (prediction["score"] >= min_score)
    )


def _predict_language(model: LanguageModel) -> Column:
    if not model.languages:
        return F.struct(
            F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
        )

    def predict(texts: pa.Array) -> pa.Array:
        return model.predict(texts)

    return F.arrow_udf(predict, "lang_pred string, score double")("text")


def _sample_excerpts(labelled_docs: DataFrame, config: TrainingConfig) -> pa.Table:
    """Sample ``lang, excerpt`` rows, sorted by language. Sampling is hash-based, so duplicates count once."""
    text = F.col("text")
    sample_key = F.shiftrightunsigned(F.xxhash64(F.lit(config.seed), text), 11) / float(
        1 << 53
    )
    valid_docs = labelled_docs.filter(F.col("lang").isNotNull()).select(
        "lang", text, sample_key.alias("draw")
    )
    valid_docs = valid_docs.filter(text.rlike(_LETTER_PATTERN))
    language_stats = valid_docs.groupBy("lang").agg(
        F.approx_count_distinct("draw"), F.min("draw")
    )
    languages = language_stats.orderBy("lang").take(_MAX_LANGUAGES + 1)
    if len(languages) > _MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {_MAX_LANGUAGES} languages")

    fractions = [
        (lang, config.max_rows / len(languages) / n_texts, min_key)
        for lang, n_texts, min_key in languages
    ]
    quotas = create_local_table(
        labelled_docs.sparkSession, fractions, "lang string, share double, least double"
    )
    max_offset = F.greatest(F.length(text) - config.excerpt_chars, F.lit(0))
    excerpt = F.substr(
        text, F.pmod(F.hash(text), max_offset + 1) + 1, F.lit(config.excerpt_chars)
    )
    ranked = valid_docs.join(F.broadcast(quotas), "lang").withColumn(
        "turn", F.expr("(draw - least) / share")
    )
    sampled = (
        ranked.filter("turn <= 1")
        .select("turn", "lang", excerpt.alias("excerpt"))
        .distinct()
    )
    return (
        sampled.orderBy(*sampled.columns)
        .limit(config.max_rows)
        .toArrow()
        .sort_by("lang")
    )


def _generate_synthetic_texts(rng: np.random.Generator) -> list[bytes]:
    """Generate random words in random alphabets, favouring low code points because their scripts are smaller."""
    shape = (_FOREIGN_TEXTS, _FOREIGN_CHARS)
    alphabet_starts = np.geomspace(*_FOREIGN_CODE_POINTS, _FOREIGN_TEXTS, dtype=int)[
        :, None
    ]
    is_space = rng.random(shape) < rng.uniform(0, 0.25, alphabet_starts.shape)
    code_points = np.where(
        is_space,
        ord(" "),
        alphabet_starts + rng.integers(_FOREIGN_ALPHABET, size=shape),
    )
    return ["".join(map(chr, row)).encode() for row in code_points]


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, length: int
) -> np.ndarray:
    """Return ``length`` bytes from each start offset, padded from its end offset, with shape (time, window)."""
    positions = starts + np.arange(length)[:, None]
    return np.where(
        positions < ends, data.take(positions, mode="clip"), np.int16(PADDING)
    )
