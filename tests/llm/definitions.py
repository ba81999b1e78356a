"""Naive reference implementations that compute the expected output of the corpus operators."""

import re
from collections import defaultdict


def shingle_set(text, width):
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        if words
        else set()
    )


def near_duplicate_groups(texts, width):
    """Return ``(doc_id, n_shingles, component_id, kept)`` rows using all-pairs Jaccard similarity."""
    shingles = [shingle_set(text, width) for text in texts]
    labels = list(range(len(texts)))
    for i, left in enumerate(shingles):
        for j, right in enumerate(shingles[:i]):
            if left and 5 * min(len(left), len(right)) >= 4 * max(
                len(left), len(right)
            ):
                intersection_size = len(left & right)
                if 5 * intersection_size >= 4 * (
                    len(left) + len(right) - intersection_size
                ):
                    min_label, max_label = sorted([labels[j], labels[i]])
                    labels = [
                        min_label if label == max_label else label for label in labels
                    ]
    return [
        (doc_id, len(shingles[doc_id]), label, doc_id == label)
        for doc_id, label in enumerate(labels)
    ]


def remove_repeated_spans(texts, min_bytes):
    """Remove repeated substrings and return ``(removed spans, remaining bytes)`` for each text."""
    seen, results = set(), []
    for data in ((text or "").encode() for text in texts):
        duplicate_mask = bytearray(len(data))
        for i in range(len(data) - min_bytes + 1):
            if data[i : i + min_bytes] in seen:
                duplicate_mask[i : i + min_bytes] = b"x" * min_bytes
            seen.add(data[i : i + min_bytes])
        remaining = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results.append(
            ([match.span() for match in re.finditer(b"x+", duplicate_mask)], remaining)
        )
    return results


def compute_contamination(texts, items, ngram_size):
    """Return ``(word count, matched word count, matched benchmark item IDs, contaminated)`` for each text."""

    def tokenize(text):
        return tuple(
            re.findall(
                rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
            )
        )

    patterns = defaultdict(set)
    for item_id, words in ((item_id, tokenize(text)) for item_id, text in items):
        for i in range(max(len(words) - ngram_size + 1, 1) if words else 0):
            patterns[words[i : i + ngram_size]].add(item_id)
    lengths = {len(pattern) for pattern in patterns}
    results = []
    for words in map(tokenize, texts):
        hits, item_ids = set(), set()
        for length in lengths:
            for i in range(len(words) - length + 1):
                if words[i : i + length] in patterns:
                    hits.update(range(i, i + length))
                    item_ids.update(patterns[words[i : i + length]])
        results.append(
            (
                len(words),
                len(hits),
                sorted(map(str, item_ids - {None})),
                20 * len(hits) >= len(words) > 0,
            )
        )
    return results


def _extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match[0])]


def _passes_luhn(digits):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 12,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 18),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 16),
}
PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda match: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda m: 14 <= len(_extract_digits(m)) <= 19
        and _passes_luhn(_extract_digits(m)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 10 <= len(_extract_digits(match)) <= 15,
    ),
}


def find_pattern_spans(text, patterns):
    """Return ``(kind, start, end)`` for each valid match, sorted by start offset and then pattern order."""
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in patterns.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    ]
    return sorted(spans, key=lambda span: span[1])
