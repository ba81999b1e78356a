"""Log template mining: group messages into kinds by the words that stay constant across messages.

=========  ================================
message    ``Saved 12 issues of Repo a/b``
shape      ``Saved <*> issues of Repo <*>``
template   ``Saved <*> <*> of Repo <*>``
=========  ================================

Only the first step scans the log. Later steps operate on its distinct shapes.
"""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from lodeworks.functions.aggregates import sum_each, sum_if, sum_or_zero
from lodeworks.functions.strings import contains_any
from lodeworks.functions.times import DAY
from lodeworks.operators.joins import skew_aware_join
from lodeworks.operators.ranking import first_per_group
from lodeworks.sources.workspace import materialize

WILDCARD = "<*>"

# A payload is balanced braces nested up to eight deep, or key-value pairs truncated at the end of the line.
_BALANCED_BRACES_PATTERN = r"\{(?:[^{}]++|" * 7 + r"\{[^{}]*+\}" + r")*+\}" * 7
_PAYLOAD_PATTERN = rf"(?:{_BALANCED_BRACES_PATTERN}|\{{(?:\S|(?<=[:,]) )*+\z)"
# A labeled payload appended to a complete message, as in "... ? body: {...}".
_TRAILING_PAYLOAD_PATTERN = rf" \p{{Punct}} \w++: {_PAYLOAD_PATTERN}\s*+\z"
_VALUE_SUFFIX_PATTERN = r"[/0123456789]\p{Graph}*+"
_VALUE_TOKEN_PATTERN = r"(?<!\S)[^\s/]*+/\S*+"
_PROBLEM_LEVELS = ("WARN", "ERROR", "FATAL")
_PROBLEM_STEMS = ("fail", "error", "exception")
# Ignore a failure keyword that is part of a path, or is a key whose value is 0, null, false or [].
_PATH_PATTERN = r"(?<![\w.-])[\w.-]*+/[\w./-]*+"
_PROBLEM_WORD_PATTERN = (
    rf"""(?:{"|".join(_PROBLEM_STEMS)})\w*+(?!"? ?[:=] ?(?:0\b|null|false|\[\]))"""
)
# At this multiple of the minimum variant count, new variants are expected regardless of how often each recurs.
_OPEN_VOCABULARY_THRESHOLD = 8


def summarize_message_kinds(
    records: DataFrame,
    min_variants: int = 4,
    rare_share: float = 0.002,
    new_window_seconds: int = DAY,
) -> DataFrame:
    """Return one row per message kind, with record counts and anomaly flags.

    ``problems`` counts records that have a warning or error level or mention a failure, and ``cut_short``
    counts truncated records. Problem records are only grouped into kinds flagged ``is_failure``. A kind
    ``is_rare`` if its share of all records is below ``rare_share``, and ``is_new`` if it first appeared in the last
    ``new_window_seconds`` of the log. ``kind_id`` depends only on the template and ``is_failure``, so it is stable
    across runs.
    """
    observation = Observation()
    metrics = [
        sum_or_zero("records").alias("records"),
        F.max(F.unix_seconds("last_at")).alias("end"),
    ]
    shapes = materialize(
        aggregate_message_shapes(records).observe(observation, *metrics)
    )
    total_records = observation.get["records"]
    log_end = observation.get["end"]

    is_new = F.unix_seconds("first_at") > F.lit(log_end) - new_window_seconds
    templated = materialize(
        infer_message_templates(shapes.withColumn("is_new", is_new), min_variants)
    )
    return (
        _match_truncated_messages(templated, rare_share * total_records)
        .groupBy(
            F.xxhash64("template", "is_failure").alias("kind_id"),
            "template",
            "is_failure",
        )
        .agg(
            *_summary_aggregations(),
            sum_if(F.col("is_cut"), "records").alias("cut_short"),
        )
        .withColumn("share", F.col("records") / total_records)
        .withColumn("is_rare", F.col("share") < rare_share)
        .withColumn("is_new", is_new)
    )


def aggregate_message_shapes(records: DataFrame) -> DataFrame:
    """Aggregate records by ``is_failure`` and ``shape``, the message with numbers, paths and payloads masked.

    Failures are detected on the unmasked message. A cheap per-record pass then collapses values to a slash,
    which leaves few distinct texts. The more expensive whole-word regex runs only on those.
    """
    message = F.col("rest")
    masked = F.regexp_replace(
        F.regexp_replace(message, _TRAILING_PAYLOAD_PATTERN, ""), _PAYLOAD_PATTERN, "/"
    )
    without_payloads = F.when(message.contains("{"), masked).otherwise(message)
    masked_records = records.select(
        F.regexp_replace(without_payloads, _VALUE_SUFFIX_PATTERN, "/").alias("shape"),
        _is_problem().alias("is_failure"),
        F.lit(1).alias("records"),
        F.col("logged_at").alias("first_at"),
        F.col("logged_at").alias("last_at"),
        F.col("line_id").alias("example_line_id"),
    ).withColumn("problems", F.col("is_failure").cast("int"))
    shape = F.trim(
        F.regexp_replace(
            F.regexp_replace("shape", _VALUE_TOKEN_PATTERN, WILDCARD), r"\s+", " "
        )
    )
    distinct_texts = masked_records.groupBy("shape", "is_failure").agg(
        *_summary_aggregations()
    )
    return distinct_texts.groupBy(shape.alias("shape"), "is_failure").agg(
        *_summary_aggregations()
    )


def infer_message_templates(shapes: DataFrame, min_variants: int = 4) -> DataFrame:
    """Add a ``template`` to each distinct ``shape`` by also masking its variable words.

    A word is variable if at least ``min_variants`` shapes differ only in that word. A shape flagged ``is_new`` is
    included only where the vocabulary is open, with many variants relative to the record count: a new account
    name is expected, but a new verb among a few frequent ones is an anomaly. Shapes are grouped by a hash of their
    other words rather than compared pairwise, so the cost is linear in the number of words.

    Variants of the last word must have equal length, or different truncations of one word would count as variants.
    """
    shapes = shapes.withColumns(
        {"shape_id": F.xxhash64("shape", "is_failure"), "words": F.split("shape", " ")}
    )
    contexts = _explode_word_contexts(shapes.filter(F.size("words") > 1))
    is_open_vocab = F.count("*") >= F.least(
        F.sqrt(F.sum("records")), F.lit(_OPEN_VOCABULARY_THRESHOLD * min_variants)
    )
    num_variants = F.when(is_open_vocab, F.count("*")).otherwise(
        F.count_if(~F.col("is_new"))
    )
    counts = contexts.groupBy("context", "length_if_last").agg(
        is_open_vocab.alias("is_open"), num_variants.alias("n")
    )
    variable_contexts = (
        counts.filter(F.col("n") >= min_variants)
        .groupBy("context")
        .agg(F.bool_or("is_open").alias("is_open"))
    )
    variable_words = skew_aware_join(
        contexts, materialize(variable_contexts), ["context"]
    ).filter("is_open OR NOT is_new")
    wildcard_positions = variable_words.groupBy("shape_id").agg(
        F.collect_set("at").alias("slots")
    )

    def mask_variable_word(word: Column, position: Column) -> Column:
        return F.when(F.array_contains("slots", position), WILDCARD).otherwise(word)

    return (
        shapes.join(wildcard_positions, "shape_id", "left")
        .withColumn(
            "template", F.array_join(F.transform("words", mask_variable_word), " ")
        )
        .drop("shape_id", "words", "slots")
    )


def _is_problem() -> Column:
    text = F.lower("rest")
    mentions_failure = contains_any(text, *_PROBLEM_STEMS) & F.regexp_replace(
        text, _PATH_PATTERN, ""
    ).rlike(_PROBLEM_WORD_PATTERN)
    return F.upper(F.trim("debug_level")).isin(*_PROBLEM_LEVELS) | mentions_failure


def _summary_aggregations() -> list[Column]:
    return [
        *sum_each("records", "problems"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.min("example_line_id").alias("example_line_id"),
    ]


def _explode_word_contexts(shapes: DataFrame) -> DataFrame:
    """Explode shapes to one row per word, with a ``context`` hash of all the other words and their positions."""
    word_hashes = F.transform(
        "words", lambda word, position: F.xxhash64(word, position)
    )
    combined_hash = F.aggregate(
        word_hashes, F.xxhash64("is_failure"), lambda acc, x: acc.bitwiseXOR(x)
    )
    words = shapes.withColumns(
        {"all_words": combined_hash, "last": F.size("words") - 1}
    ).select(
        "shape_id",
        "records",
        "is_new",
        "all_words",
        "last",
        F.posexplode("words").alias("at", "word"),
    )
    return words.select(
        "shape_id",
        "records",
        "is_new",
        "at",
        F.col("all_words").bitwiseXOR(F.xxhash64("word", "at")).alias("context"),
        F.when(F.col("at") == F.col("last"), F.length("word")).alias("length_if_last"),
    )


def _match_truncated_messages(shapes: DataFrame, min_records: float) -> DataFrame:
    """Assign each rare shape the most frequent template that it is a prefix of, and add an ``is_cut`` flag.

    Otherwise every truncation point would be reported as a separate rare kind. Candidate kinds need at least
    ``min_records`` records, which is a fixed share of the log, so their number is bounded.
    """
    first_char = F.left("template", F.lit(1)).alias("initial")
    frequent_kinds = materialize(
        shapes.groupBy(
            first_char,
            F.col("template").alias("kind"),
            F.col("is_failure").alias("kind_fails"),
        )
        .agg(F.sum("records").alias("kind_records"))
        .filter(F.col("kind_records") >= min_records)
    )
    is_exact_match = F.col("kind") == F.col("template")
    hides_failure = F.col("is_failure") & ~F.col("kind_fails")
    is_truncated = (
        ~is_exact_match
        & ~hides_failure
        & _is_template_prefix(F.split("shape", " "), F.split("kind", " "))
    )
    candidates = skew_aware_join(
        shapes.select("*", first_char), frequent_kinds, ["initial"], "left"
    )
    order = [
        F.desc("is_own"),
        F.desc("is_cut"),
        F.desc("kind_records"),
        "kind",
        "kind_fails",
    ]
    best = first_per_group(
        candidates.withColumns({"is_own": is_exact_match, "is_cut": is_truncated}),
        ["shape", "is_failure"],
        order,
    )
    overrides = {
        "template": "IF(is_cut, kind, template)",
        "is_failure": "IF(is_cut, kind_fails, is_failure)",
    }
    return best.withColumns(
        {name: F.expr(sql_expr) for name, sql_expr in overrides.items()}
    )


def _is_template_prefix(words: Column, template: Column) -> Column:
    """Check whether ``words`` is a prefix of the template's words. The last word may be truncated."""
    last_index = F.size(words) - 1
    pairs = F.arrays_zip(
        words.alias("word"), F.slice(template, 1, last_index + 1).alias("wanted")
    )
    prefix_matches = F.forall(
        F.slice(pairs, 1, last_index),
        lambda pair: pair.wanted.isin(pair.word, WILDCARD),
    )
    expected = F.get(template, last_index)
    return (
        prefix_matches
        & ((expected == WILDCARD) | expected.startswith(F.get(words, last_index)))
        & expected.isNotNull()
    )
