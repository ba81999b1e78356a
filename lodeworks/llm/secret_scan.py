"""Credentials in texts: known formats, and tokens that pass tests of randomness. Built-in functions only.

One pass over the corpus counts how random its long tokens look, which sets the thresholds. The spans are then
a plain expression over each text, so no text is ever shuffled.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodeworks.llm import randomness, spans
from lodeworks.llm.columns import let, with_struct_fields
from lodeworks.llm.spans import Detector
from lodeworks.sources.sizing import repartition_scan

RANDOM_KIND = "random"

# An assignment to a name that suggests a credential, a cloud access key id, and a long hexadecimal number.
_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
KNOWN_FORMATS = (
    Detector(
        "assign",
        _ASSIGNMENT_PATTERN,
        lambda match: F.length(F.regexp_extract(match, _ASSIGNMENT_PATTERN, 2)) >= 12,
    ),
    Detector("access", "AKIA[A-Z0-9]{14,}", marker="AKIA"),
    Detector("hex", "[0-9a-f]{16,}"),
)

# A run of the characters of any encoding with its padding, and the runs that are just a word or a number.
_TOKEN_PATTERN = "[A-Za-z0-9+/_-]{20,}={0,2}"
_PLAIN_TOKEN_PATTERN = r"\A(?:[A-Z]?[a-z]++|[A-Z]++|[0-9]++)=*\z"

# Grade g holds the p-values from 2 ** -(g + 1) up to 2 ** -g. Beyond the last a token is never random.
_MAX_GRADE = 11


def find_secrets(docs: DataFrame, false_discovery_rate: float = 0.05) -> DataFrame:
    """Add ``secrets``, the spans ``kind, start, end`` of each ``text`` in order; none for null or empty.

    The kinds are those of ``KNOWN_FORMATS``, which may overlap, and ``random`` for further tokens that the test
    battery cannot tell from random ones. Every row is scanned on its own, repeated or not; other columns stay.
    """
    docs = repartition_scan(docs)
    found = secret_spans(
        F.col("text"), compute_grade_thresholds(docs, false_discovery_rate)
    )
    return with_struct_fields(docs, F.struct(found.alias("secrets")))


def redact_secrets(
    docs: DataFrame, placeholder: str = "<SECRET>", false_discovery_rate: float = 0.05
) -> DataFrame:
    """The same rows and columns, with a placeholder in ``text`` for all that :func:`find_secrets` finds."""
    docs, text = repartition_scan(docs), F.col("text")
    found = secret_spans(text, compute_grade_thresholds(docs, false_discovery_rate))
    redacted = let(found, lambda secrets: spans.redact(text, secrets, placeholder))
    return with_struct_fields(docs, F.struct(redacted.alias("text")))


def compute_grade_thresholds(
    docs: DataFrame, false_discovery_rate: float
) -> dict[str, int]:
    """The worst grade that still counts as random, for each encoding and length class of the corpus.

    The p-values of random tokens are uniform, so the tokens above one half tell how many random ones any
    threshold admits (Storey's estimator). What it admits beyond that and its sampling error are false
    discoveries. Short names pass the tests more easily than long ones, and so get stricter thresholds.
    At most 31 length classes per encoding are collected.
    """
    tokens = docs.select(
        F.explode(F.regexp_extract_all("text", F.lit(_TOKEN_PATTERN), 0)).alias("token")
    )
    distinct = tokens.filter(_is_candidate(F.col("token"))).distinct()
    counts = (
        distinct.select(F.inline(F.array(_grade_token(F.col("token")))))
        .groupBy("stratum", "grade")
        .count()
    )

    in_stratum = Window.partitionBy("stratum")
    admitted = F.sum("count").over(in_stratum.orderBy("grade"))
    best = F.sum(F.when(F.col("grade") == 0, F.col("count")).otherwise(0)).over(
        in_stratum
    )
    truly_random = 2 * best * (1 - F.pow(0.5, F.col("grade") + 1)) + 2 * F.sqrt(
        admitted
    )
    too_many_false = (F.col("grade") > 0) & (
        admitted - truly_random > false_discovery_rate * admitted
    )
    limit = F.least(F.when(too_many_false, F.col("grade") - 1), F.lit(_MAX_GRADE))
    return dict(
        counts.withColumn("limit", limit)
        .groupBy("stratum")
        .agg(F.min("limit"))
        .collect()
    )


def secret_spans(text: Column, grades: dict[str, int]) -> Column:
    """The spans of one text, under thresholds from :func:`accepted_grades`."""
    limits = F.create_map(
        *[F.lit(part) for entry in grades.items() for part in entry]
    ).cast("map<string,int>")

    def is_accepted(result: Column) -> Column:
        return result["grade"] <= F.coalesce(
            limits[result["stratum"]], F.lit(_MAX_GRADE)
        )

    def with_random(known: Column) -> Column:
        tokens = spans.filter_uncovered(
            Detector(RANDOM_KIND, _TOKEN_PATTERN, _is_candidate).find(text), known
        )
        random = F.filter(
            tokens, lambda span: let(_grade_token(span["value"]), is_accepted)
        )
        return F.concat(known, spans.drop_extra_fields(random))

    found = let(
        spans.drop_extra_fields(spans.find_all(text, KNOWN_FORMATS)), with_random
    )
    return spans.sort_spans(found, [detector.kind for detector in KNOWN_FORMATS])


def _is_candidate(token: Column) -> Column:
    return (
        ~token.rlike(_PLAIN_TOKEN_PATTERN)
        & randomness.infer_encoding(F.rtrim(token, F.lit("="))).isNotNull()
    )


def _grade_token(token: Column) -> Column:
    """``stratum, grade`` of a candidate."""
    symbols = F.rtrim(token, F.lit("="))

    def in_encoding(encoding: Column) -> Column:
        p_value = F.greatest(
            randomness.p_value(symbols, encoding), F.lit(0.5 ** (_MAX_GRADE + 2))
        )
        stratum = F.concat_ws("/", encoding, F.floor(F.log2(F.length(symbols))))
        return F.struct(
            stratum.alias("stratum"), (-F.log2(p_value)).cast("int").alias("grade")
        )

    return let(randomness.infer_encoding(symbols), in_encoding)
