"""Statistical tests of whether a token was drawn at random from its alphabet, built as column expressions."""

import operator
import string
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from lodeworks.llm.columns import let

# Alphabets used to encode keys, narrowest first, as (digits, lowercase, uppercase, punctuation).
ENCODINGS = {
    "lower_hex": (string.digits, "abcdef", "", ""),
    "upper_hex": (string.digits, "", "ABCDEF", ""),
    "base32": ("234567", "", string.ascii_uppercase, ""),
    "lower_base36": (string.digits, string.ascii_lowercase, "", ""),
    "upper_base36": (string.digits, "", string.ascii_uppercase, ""),
    "base62": (string.digits, string.ascii_lowercase, string.ascii_uppercase, ""),
    "base64": (string.digits, string.ascii_lowercase, string.ascii_uppercase, "+/"),
    "base64url": (string.digits, string.ascii_lowercase, string.ascii_uppercase, "_-"),
}


def infer_encoding(token: Column) -> Column:
    """Return the name of the narrowest encoding that contains all of the token's characters, or null if none does."""
    matches = [
        F.when(token.rlike(rf"\A[{''.join(classes)}]++\z"), name)
        for name, classes in ENCODINGS.items()
    ]
    return F.coalesce(*matches)


def p_value(token: Column, encoding: Column) -> Column:
    """Return the probability that a random token of the same length and encoding looks at least this structured.

    Combines four scores that are approximately standard normal for random tokens: chi-squared uniformity of
    symbols and of character classes, a runs test on the classes, and serial correlation. Their sum of squares
    is treated as chi-squared with four degrees of freedom. The token must have at least two characters.
    """

    def combined_statistic(classes: Column) -> Column:
        alphabet = F.array_join(classes, "")
        sizes = F.transform(classes, lambda chars: F.length(chars))
        features = F.struct(
            F.length(token).cast("double").alias("n"),
            F.length(alphabet).cast("double").alias("k"),
            F.transform(sizes, lambda size: size / F.length(alphabet)).alias("shares"),
            let(
                alphabet,
                lambda symbols: _map_characters(
                    token, lambda c: F.position(c, symbols) - 1
                ),
            ).alias("values"),
            _map_characters(token, _character_class).alias("classes"),
        )
        tests = (
            _symbol_uniformity_score,
            _class_uniformity_score,
            _runs_test_score,
            _serial_correlation_score,
        )
        return let(
            features,
            lambda x: reduce(operator.add, [F.pow(test(x), 2) for test in tests]),
        )

    alphabets = F.create_map(
        *[
            F.lit(part)
            for name, classes in ENCODINGS.items()
            for part in (name, [*classes])
        ]
    )
    return let(
        let(alphabets[encoding], combined_statistic),
        lambda chi2: F.exp(-chi2 / 2) * (1 + chi2 / 2),
    )


def _symbol_uniformity_score(token: Column) -> Column:
    n = token["n"]
    k = token["k"]
    values = token["values"]
    squared_counts = F.transform(
        F.array_distinct(values),
        lambda v: F.pow(n - F.size(F.array_remove(values, v)), 2),
    )
    return _normal_score(_array_sum(squared_counts) * k / n - n, k - 1)


def _class_uniformity_score(token: Column) -> Column:
    """Score the observed character class counts against the expected counts.

    Short tokens rarely repeat a symbol, but identifiers still have far too many lowercase letters.
    """
    n, classes = token["n"], token["classes"]

    def chi_squared_term(share: Column, class_id: Column) -> Column:
        residual = n - F.size(F.array_remove(classes, class_id)) - n * share
        return F.when(share > 0, F.pow(residual, 2) / (n * share)).otherwise(0.0)

    degrees_of_freedom = F.size(F.array_remove(token["shares"], 0.0)) - 1
    return _normal_score(
        _array_sum(F.transform(token["shares"], chi_squared_term)), degrees_of_freedom
    )


def _runs_test_score(token: Column) -> Column:
    n, classes = token["n"], token["classes"]
    p_pair, p_triple = (
        _array_sum(F.transform(token["shares"], _power(exponent)))
        for exponent in (2, 3)
    )
    transitions = F.size(
        F.filter(classes, lambda class_id, i: class_id != F.get(classes, i - 1))
    )
    variance = (n - 1) * p_pair * (1 - p_pair) + 2 * (n - 2) * (
        p_triple - F.pow(p_pair, 2)
    )
    return (transitions - (n - 1) * (1 - p_pair)) / F.sqrt(variance)


def _serial_correlation_score(token: Column) -> Column:
    n = token["n"]
    k = token["k"]
    values = token["values"]
    mean, variance = (k - 1) / 2, (k * k - 1) / 12
    products = F.transform(
        values, lambda value, i: (value - mean) * (F.get(values, i - 1) - mean)
    )
    return _array_sum(F.array_compact(products)) / (variance * F.sqrt(n - 1))


def _normal_score(chi_squared: Column, degrees_of_freedom: Column) -> Column:
    """Convert a chi-squared statistic to a z-score using the Wilson-Hilferty cube-root approximation."""
    variance = 2 / (9 * degrees_of_freedom)
    return (F.cbrt(chi_squared / degrees_of_freedom) - 1 + variance) / F.sqrt(variance)


def _character_class(character: Column) -> Column:
    is_digit, is_lower, is_upper = (
        character.between(*bounds) for bounds in ("09", "az", "AZ")
    )
    return F.when(is_digit, 0).when(is_lower, 1).when(is_upper, 2).otherwise(3)


def _map_characters(token: Column, func: Callable[[Column], Column]) -> Column:
    return F.transform(F.split(token, ""), func)


def _power(exponent: int) -> Callable[[Column], Column]:
    return lambda value: F.pow(value, exponent)


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)
