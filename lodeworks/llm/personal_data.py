"""Personal data (PII) detection using known formats and bootstrapped context patterns.

Matches of the known formats and any caller-supplied examples serve as seeds. The surrounding words form context
patterns, and patterns and identifiers form a bipartite graph over the whole corpus. Confidence propagates through
the graph in rounds: a pattern is trusted if enough of its identifiers are, and then labels its remaining
identifiers, which may in turn support further patterns.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodeworks.llm import spans
from lodeworks.llm.columns import (
    join_document_column,
    document_key,
    let,
    unique_column_name,
)
from lodeworks.llm.spans import Detector
from lodeworks.operators.joins import skew_aware_join
from lodeworks.sources.sizing import repartition_scan
from lodeworks.sources.tables import create_local_table
from lodeworks.sources.workspace import materialize, stored_result

LIKELY_PREFIX = "likely_"

_CONTEXT_CHARS = 48
_WILSON_Z_SCORE = 2.0


def _extract_digits(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit("[0-9]"), 0).cast("array<int>")


def _is_ipv4_address(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card_number(value: Column) -> Column:
    """Check for 14 to 19 digits and a valid Luhn checksum."""
    doubled = F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    terms = F.transform(
        F.reverse(_extract_digits(value)),
        lambda d, i: F.when(i % 2 == 1, doubled[d]).otherwise(d),
    )
    checksum = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)
    return F.size(_extract_digits(value)).between(14, 19) & (checksum % 10 == 0)


def _is_phone(value: Column) -> Column:
    return F.size(_extract_digits(value)).between(10, 15)


# Email addresses, IPv4 addresses, payment cards and international phone numbers. The lookbehinds and possessive
# quantifiers do not affect the matches; they prevent quadratic backtracking and stack overflows on long inputs.
KNOWN_FORMATS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        marker="@",
    ),
    Detector("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ipv4_address),
    Detector("card", r"[0-9](?:[\x20-]?[0-9]){13,}+", _is_card_number),
    Detector("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone, marker="+"),
)

# Candidate identifiers: obfuscated email addresses, grouped digits, or tokens containing a digit, @ or _.
_CANDIDATE_DETECTOR = Detector(
    "candidate",
    r"(?<![\w.%+@-])(?:"
    r"[\w.%+-]++ ?[(\[]at[)\]] ?[\w-]++(?:(?:\.| ?[(\[]dot[)\]] ?)[\w-]++)++"
    r"|[+(]?[0-9](?:[ ().-]{0,2}[0-9]){6,}+(?:[\w.%+@-]*\w)?"
    r"|(?=[A-Za-z.%+-]*+[0-9@_])[\w@][\w.%+@-]{3,}\w"
    r")",
)
_IDENTIFIER_HINT_PATTERN = r"[0123456789@_(\[]"


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds for trusting a pattern, and the maximum number of propagation ``rounds``.

    A pattern's confidence is a lower bound on the fraction of its distinct identifiers that are of one kind. It
    must reach ``min_confidence`` with at least ``min_support`` known identifiers. The confidence of discovered
    identifiers is multiplied by ``decay``, which limits semantic drift in later rounds.
    """

    rounds: int = 5
    min_support: int = 3
    min_confidence: float = 0.5
    decay: float = 0.95


def find_personal_data(
    docs: DataFrame,
    settings: BootstrapConfig = BootstrapConfig(),
    examples: DataFrame | None = None,
) -> DataFrame:
    """Add ``personal_data``, the sorted ``kind, start, end`` spans for each ``doc_id, text`` row.

    Spans have a kind from ``KNOWN_FORMATS``, whose matches may overlap, or a kind prefixed with ``likely_`` for
    discovered identifiers. Discovered identifiers are tagged wherever they occur, even outside a trusted pattern.
    Ties go to the kind that sorts last.

    ``examples`` (``value, kind``) seed additional kinds, such as patient numbers. They are matched case-insensitively
    against candidate identifiers. Examples containing a null are ignored, and duplicates count once.

    Null or empty texts have no spans. Duplicate texts add no evidence and get the same spans regardless of their
    ids. Other columns are preserved.
    """
    return _with_spans(docs, settings, examples, "personal_data")


def redact_personal_data(
    docs: DataFrame,
    placeholder: str = "<PERSONAL>",
    settings: BootstrapConfig = BootstrapConfig(),
    examples: DataFrame | None = None,
) -> DataFrame:
    """Replace detected personal data in ``text`` with a placeholder, preserving all rows and columns."""
    spans_col = unique_column_name(docs, "personal_data")
    redacted = spans.redact(F.col("text"), F.col(spans_col), placeholder)
    return (
        _with_spans(docs, settings, examples, spans_col)
        .withColumn("text", redacted)
        .drop(spans_col)
    )


@stored_result
def bootstrap(
    edges: DataFrame, seeds: DataFrame, settings: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return ``instance, kind, confidence, round`` for the seeds (round 0) and the instances discovered from them.

    ``edges`` has the columns ``pattern, instance``, and ``seeds`` has ``instance, kind``.
    """
    edges = materialize(edges.select("pattern", "instance").distinct())
    pattern_sizes = edges.groupBy("pattern").agg(F.count("*").alias("size"))
    pattern_sizes = materialize(
        pattern_sizes.filter(F.col("size") > settings.min_support)
    )
    seed_columns = {"confidence": F.lit(1.0), "round": F.lit(0)}
    labelled = materialize(
        seeds.select("instance", "kind").distinct().withColumns(seed_columns)
    )
    for round_number in range(1, settings.rounds + 1):
        trusted_patterns = materialize(
            _trusted_patterns(edges, pattern_sizes, labelled, settings)
        )
        if trusted_patterns.isEmpty():
            break
        scored = _score_instances(edges, trusted_patterns, settings.decay).join(
            labelled, "instance", "anti"
        )
        new_instances = materialize(scored.withColumn("round", F.lit(round_number)))
        if new_instances.isEmpty():
            break
        labelled = labelled.unionByName(new_instances)
    return labelled


def _trusted_patterns(
    edges: DataFrame,
    pattern_sizes: DataFrame,
    labelled: DataFrame,
    settings: BootstrapConfig,
) -> DataFrame:
    """Return ``pattern, kind, confidence`` for trusted patterns, using the Wilson lower bound as the confidence."""
    evidence = skew_aware_join(edges, labelled, ["instance"]).groupBy("pattern", "kind")
    pattern_stats = evidence.agg(
        F.sum("confidence").alias("mass"), F.count("*").alias("support")
    )
    mass = F.col("mass")
    size = F.col("size")
    z = _WILSON_Z_SCORE
    lower_bound = (
        mass + z * z / 2 - z * F.sqrt(mass * (size - mass) / size + z * z / 4)
    ) / (size + z * z)
    return (
        pattern_stats.filter(F.col("support") >= settings.min_support)
        .join(pattern_sizes, "pattern")
        .select("pattern", "kind", lower_bound.alias("confidence"))
        .filter(F.col("confidence") >= settings.min_confidence)
    )


def _score_instances(
    edges: DataFrame, trusted_patterns: DataFrame, decay: float
) -> DataFrame:
    """Return ``instance, kind, confidence`` for each instance's best kind, by a decayed noisy-OR of its patterns."""
    confidence = decay * (1 - F.product(1 - F.col("confidence")))
    evidence = skew_aware_join(edges, trusted_patterns, ["pattern"]).groupBy(
        "instance", "kind"
    )
    kind_scores = evidence.agg(F.round(confidence, 9).alias("confidence"))
    best = kind_scores.groupBy("instance").agg(
        F.max(F.struct("confidence", "kind")).alias("best")
    )
    return best.select("instance", "best.kind", "best.confidence")


def _with_spans(
    docs: DataFrame,
    settings: BootstrapConfig,
    examples: DataFrame | None,
    spans_col: str,
) -> DataFrame:
    if examples is None:
        examples = create_local_table(
            docs.sparkSession, [], "value string, kind string"
        )
    seeds = (
        examples.select("value", "kind")
        .dropna()
        .select(_instance_key().alias("instance"), "kind")
        .distinct()
    )
    doc_spans = _spans_by_document(docs, seeds, settings).withColumnRenamed(
        "spans", spans_col
    )
    return join_document_column(
        docs, doc_spans, spans_col, F.array().cast(spans.KIND_SPANS_SCHEMA)
    )


@stored_result
def _spans_by_document(
    docs: DataFrame, listed: DataFrame, settings: BootstrapConfig
) -> DataFrame:
    """Return ``doc, variant, spans`` for documents with at least one span."""
    mentions = materialize(_extract_mentions(docs))
    is_seed = F.col("kind") != _CANDIDATE_DETECTOR.kind
    edges = mentions.select(F.explode("patterns").alias("pattern"), "instance")
    labelled = bootstrap(
        edges,
        mentions.filter(is_seed).select("instance", "kind").union(listed),
        settings,
    )
    discovered = labelled.filter("round > 0").select(
        "instance", F.concat(F.lit(LIKELY_PREFIX), "kind").alias("kind")
    )
    matched = skew_aware_join(
        mentions.filter(~is_seed).drop("kind"),
        materialize(discovered.union(listed)),
        ["instance"],
    )
    mentions_by_doc = (
        mentions.filter(is_seed).unionByName(matched).groupBy("doc", "variant")
    )
    doc_spans = mentions_by_doc.agg(
        F.collect_set(F.struct("kind", "start", "end")).alias("spans")
    )
    return doc_spans.withColumn(
        "spans",
        spans.sort_spans(F.col("spans"), [detector.kind for detector in KNOWN_FORMATS]),
    )


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Return ``doc, variant, kind, start, end, instance, patterns`` for seed and candidate mentions."""
    text = F.col("text")
    matches = let(
        spans.find_all(text, KNOWN_FORMATS),
        lambda seeds: F.concat(
            seeds, spans.filter_uncovered(_CANDIDATE_DETECTOR.find(text), seeds)
        ),
    )
    texts = repartition_scan(docs.select("doc_id", "text"), "doc_id").filter(
        text.rlike(_IDENTIFIER_HINT_PATTERN)
    )
    left_context = F.reverse(_context_words(F.right("before", F.lit(_CONTEXT_CHARS))))
    right_context = _context_words(F.left("after", F.lit(_CONTEXT_CHARS)))
    return (
        texts.select(*document_key(), "text")
        .select("doc", "variant", F.inline(matches))
        .withColumns(
            {"instance": _instance_key(), "left": left_context, "right": right_context}
        )
        .select(
            "doc",
            "variant",
            "kind",
            "start",
            "end",
            "instance",
            _patterns().alias("patterns"),
        )
    )


def _instance_key() -> Column:
    """Return the graph node id for ``value``, a case-insensitive hash."""
    return F.xxhash64(F.lower("value"))


def _context_words(context: Column) -> Column:
    return F.regexp_extract_all(F.lower(context), F.lit(r"\p{L}+"), 0)


def _patterns() -> Column:
    """Build a mention's context patterns, replacing the mention with ``_`` or its token shape."""
    (prev_word, second_prev_word), (next_word, second_next_word) = (
        [F.get(side, i) for i in (0, 1)] for side in ("left", "right")
    )
    slot = F.lit("_")
    shape = F.regexp_replace(F.regexp_replace("value", "[0-9]+", "9"), "[A-Za-z]+", "a")
    templates = [
        (prev_word, slot),
        (second_prev_word, prev_word, slot),
        (prev_word, slot, next_word),
        (slot, next_word, second_next_word),
        (prev_word, F.left(shape, F.lit(_CONTEXT_CHARS))),
    ]
    patterns = [
        F.when(F.concat(*parts).isNotNull(), F.concat_ws(" ", *parts))
        for parts in templates
    ]
    return F.array_compact(F.array(*patterns))
