"""Allow or block URLs by rule, falling back to boosted trees on lexical features when no rule matches."""

from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodeworks.functions.strings import substring_after, substring_before
from lodeworks.llm.boosting import BoostedTrees, BoostingConfig
from lodeworks.llm.columns import (
    ascii_lower,
    let,
    join_lookup,
    unique_column_name,
    with_struct_fields,
)
from lodeworks.llm.shipping import ship_library
from lodeworks.sources.workspace import materialize

ALLOW, BLOCK = "allow", "block"

# Words that, as whole tokens in a host name, suggest gambling, adult content, drug sales, advertising or fraud.
SUSPECT_WORDS = (
    "bet bets betting casino jackpot lottery poker slots "
    "adult escort porn sex xxx "
    "pills steroids viagra "
    "ads adserver banner popup "
    "malware phishing spam warez"
).split()

FEATURES = (
    "length",
    "host_length",
    "host_depth",
    "host_hyphens",
    "path_depth",
    "digit_ratio",
    "entropy",
    "parameters",
    "query_length",
    "host_suffix_examples",
    "host_suffix_blocked",
    "file_suffix_examples",
    "file_suffix_blocked",
)

# Statistics for rarer suffixes would leak the labels of their own training examples.
_MIN_SUFFIX_EXAMPLES = 10


@dataclass(frozen=True)
class UrlModel:
    """Fitted trees and a ``suffix, statistics`` lookup table for top-level domains and file extensions."""

    trees: BoostedTrees
    suffixes: DataFrame


def apply_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the ``host`` and ``path`` of ``url``, plus the matching ``rule`` and ``verdict`` (null if none matches).

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased; the path continues
    to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.

    A rule ``host, path, verdict`` matches its host and all subdomains by path prefix. The longest rule takes
    precedence, then the longer host, then ``block``. Rules containing a null are ignored. There is no limit on the
    number of rules: they are joined once per distinct host depth (label count). Other columns are preserved.
    """
    host = ascii_lower(F.col("host"))
    rule_struct = F.struct(
        F.length(F.concat("host", "path")).alias("length"),
        F.length("host").alias("host_length"),
        "verdict",
        "path",
        F.concat(host, "path").alias("rule"),
    )
    valid_rules = rules.dropna(subset=["host", "path", "verdict"])
    host_rules = materialize(
        valid_rules.groupBy(host.alias("domain")).agg(
            F.collect_set(rule_struct).alias("rules")
        )
    )
    depths = host_rules.agg(F.collect_set(F.size(F.split("domain", r"\.")))).first()[0]

    matches_col = unique_column_name(pages, "fitting")
    df = with_struct_fields(pages, _host_and_path(F.col("url")))
    df = df.withColumn(matches_col, F.array().cast(host_rules.schema["rules"].dataType))
    for depth in sorted(depths):
        df, rules_col = join_lookup(
            df, F.substring_index("host", ".", -depth), host_rules
        )
        path_matches = F.filter(
            rules_col, lambda rule: F.col("path").startswith(rule["path"])
        )
        df = df.withColumn(
            matches_col, F.coalesce(F.concat(matches_col, path_matches), matches_col)
        ).drop(rules_col)
    best_match = F.array_max(matches_col)
    return df.withColumns(
        {"rule": best_match["rule"], "verdict": best_match["verdict"]}
    ).drop(matches_col)


def derive_weak_labels(
    rule_results: DataFrame, suspect_words: Collection[str] = SUSPECT_WORDS
) -> DataFrame:
    """Return a weak label ``url, verdict`` for each row from :func:`apply_rules`, to train without labelled URLs.

    If no rule matches, hosts containing a suspect word are blocked and all others allowed. Rules alone would give a
    biased sample: a rule that blocks a single directory could be the only evidence for a whole top-level domain.
    """
    keywords = F.lit(sorted(word.lower() for word in suspect_words)).cast(
        "array<string>"
    )
    keyword_verdict = F.when(
        F.arrays_overlap(F.split("host", "[^a-z]+"), keywords), BLOCK
    ).otherwise(ALLOW)
    return rule_results.select(
        "url", F.coalesce("verdict", keyword_verdict).alias("verdict")
    )


def fit_url_model(
    labelled_urls: DataFrame,
    max_rows: int = 100_000,
    boosting: BoostingConfig = BoostingConfig(),
    seed: int = 0,
) -> UrlModel:
    """Fit a model on the distinct ``url, verdict`` rows, ignoring any that contain a null.

    Suffix statistics use all of these rows. The trees are fitted on a seeded sample of at most ``max_rows``.
    """
    is_blocked = (F.col("verdict") == BLOCK).cast("int").alias("label")
    examples = materialize(labelled_urls.select("url", is_blocked).dropna().distinct())
    count = F.count("*")
    statistics = F.array(F.log2(count), F.avg("label")).alias("statistics")
    by_suffix = examples.select(
        F.explode(_suffixes(F.col("url"))).alias("suffix"), "label"
    ).groupBy("suffix")
    frequent_suffixes = by_suffix.agg(statistics, count.alias("n")).filter(
        F.col("n") >= _MIN_SUFFIX_EXAMPLES
    )
    suffix_stats = materialize(frequent_suffixes.drop("n"))

    uniform_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "url"), 11) / float(
        1 << 53
    )
    features_df = _with_features(
        examples.filter(uniform_hash * examples.count() <= max_rows),
        suffix_stats,
        "features",
    )
    training_df = features_df.select(uniform_hash.alias("draw"), "label", "features")
    sample = training_df.orderBy("draw", "label").limit(max_rows).toArrow()
    trees = BoostedTrees.fit(
        _to_feature_matrix(sample["features"]), sample["label"].to_numpy(), boosting
    )
    return UrlModel(trees, suffix_stats)


def score_urls(pages: DataFrame, model: UrlModel) -> DataFrame:
    """Add ``block_score``, the predicted probability that ``url`` should be blocked. Null is treated as empty."""
    ship_library(pages.sparkSession)
    trees = model.trees
    features_col = unique_column_name(pages, "features")

    def score(features: pa.Array) -> pa.Array:
        return pa.array(trees.probabilities(_to_feature_matrix(features)))

    features_df = _with_features(pages, model.suffixes, features_col)
    return features_df.withColumn(
        "block_score", F.arrow_udf(score, "double")(features_col)
    ).drop(features_col)


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    model: UrlModel | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Run :func:`apply_rules` and :func:`score_urls`, blocking unmatched URLs that score above ``threshold``.

    If no model is given, one is fitted using :func:`derive_weak_labels`. Every row gets a verdict, even duplicates.
    """
    rule_results = apply_rules(pages, rules)
    predicted_verdict = F.when(F.col("block_score") > threshold, BLOCK).otherwise(ALLOW)
    scored_df = score_urls(
        rule_results, model or fit_url_model(derive_weak_labels(rule_results))
    )
    return scored_df.withColumn("verdict", F.coalesce("verdict", predicted_verdict))


def _host_and_path(url: Column) -> Column:
    def split_location(location: Column) -> Column:
        host = substring_before(location, "/")
        return F.struct(
            ascii_lower(host).alias("host"),
            F.substr(location, F.length(host) + 1).alias("path"),
        )

    return let(
        substring_before(
            substring_before(F.coalesce(substring_after(url, "://"), F.lit("")), "#"),
            "?",
        ),
        split_location,
    )


def _suffixes(url: Column) -> Column:
    """Return lookup keys for the top-level domain and the file extension of the last path segment."""

    def build_keys(parts: Column) -> Column:
        file_name = F.substring_index(parts["path"], "/", -1)
        extension = F.when(
            file_name.contains("."), F.lower(F.substring_index(file_name, ".", -1))
        )
        tld = F.substring_index(parts["host"], ".", -1)
        return F.array(
            F.concat_ws(".", F.lit("host"), tld),
            F.concat_ws(".", F.lit("file"), extension),
        )

    return let(_host_and_path(url), build_keys)


def _with_features(
    pages: DataFrame, suffix_stats: DataFrame, output_col: str
) -> DataFrame:
    """Add the ``FEATURES`` of ``url`` as an array column."""
    url = F.coalesce("url", F.lit(""))
    pages, host_stats_col = join_lookup(pages, _suffixes(url)[0], suffix_stats)
    pages, file_stats_col = join_lookup(pages, _suffixes(url)[1], suffix_stats)
    statistics = [
        F.coalesce(stats_col, F.lit([0.0, 0.5]))
        for stats_col in (host_stats_col, file_stats_col)
    ]
    lexical = let(
        _host_and_path(url),
        lambda parts: _lexical_features(url, parts["host"], parts["path"]),
    )
    return pages.withColumn(output_col, F.concat(lexical, *statistics)).drop(
        host_stats_col, file_stats_col
    )


def _lexical_features(url: Column, host: Column, path: Column) -> Column:
    length = F.greatest(F.length(url), F.lit(1))
    query = F.coalesce(substring_after(substring_before(url, "#"), "?"), F.lit(""))
    distinct_chars = F.array_remove(F.array_distinct(F.split(url, "")), "")
    char_frequencies = F.transform(
        distinct_chars, lambda char: 1 - F.length(F.replace(url, char)) / length
    )
    return F.array(
        F.length(url),
        F.length(host),
        _count_parts(host, r"\."),
        F.regexp_count(host, F.lit("-")),
        _count_parts(path, "/"),
        F.regexp_count(url, F.lit("[0-9]")) / length,
        F.aggregate(
            char_frequencies, F.lit(0.0), lambda entropy, p: entropy - p * F.log2(p)
        ),
        _count_parts(query, "&"),
        F.length(query),
    )


def _count_parts(text: Column, separator: str) -> Column:
    return F.size(F.array_remove(F.split(text, separator), ""))


def _to_feature_matrix(features: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(features).to_numpy().reshape(-1, len(FEATURES))
