"""String helpers for splitting on literal delimiters, tokenizing and hashing."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only non-ASCII characters whose lowercase form contains an ASCII letter.
_CHARS_WITH_ASCII_LOWERCASE = (
    "\N{KELVIN SIGN}",
    "\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}",
)


def contains_any(text: Column, *substrings: str) -> Column:
    """Return whether the text contains any of the substrings."""
    return reduce(operator.or_, map(text.contains, substrings))


def substring_before(text: Column, delimiter: str) -> Column:
    """Return the substring before the first delimiter, or the whole text if the delimiter is absent."""
    return F.substring_index(text, delimiter, 1)


def substring_after(text: Column, delimiter: str) -> Column:
    """Return the substring after the first delimiter, or null if the delimiter is absent."""
    return skip_bytes(
        text,
        F.octet_length(substring_before(text, delimiter)) + len(delimiter.encode()),
    )


def skip_bytes(text: Column, num_bytes: Column) -> Column:
    """Drop the first ``num_bytes`` bytes, or return null if too short. Byte offsets avoid counting characters."""
    return F.when(
        num_bytes <= F.octet_length(text),
        F.substr(text.cast("binary"), num_bytes + 1).cast("string"),
    )


def null_if_empty(text: Column) -> Column:
    """Convert empty strings to null."""
    return F.nullif(text, F.lit(""))


def tokenize_words(text: Column | str) -> Column:
    """Split text into lowercase tokens of ASCII letters and digits.

    The regex matches tokens rather than separators: on Java 17 a negated character class is over
    twenty times slower when several threads use it concurrently.
    """
    for char in _CHARS_WITH_ASCII_LOWERCASE:
        text = F.replace(text, F.lit(char), F.lit(" "))
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{Alnum}+"), 0)


def digest(*columns: Column | str) -> Column:
    """Hash non-null, single-line strings into a 32-byte SHA-256 grouping key to avoid shuffling the full text."""
    return F.unhex(F.sha2(F.concat_ws("\n", *columns), 256))
