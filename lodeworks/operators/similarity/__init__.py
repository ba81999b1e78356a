"""Cosine similarity between the rows of a sparse matrix.

Cells are ``(i, j, v)`` with a bigint ``v``; row and column IDs may be numbers or strings. The operators read
their input several times, so pass a stored or materialised table.

The searches (``threshold``, ``neighbours`` and ``groups``) are exact. They generate all pairs that share a
low-frequency column, which takes linear time, and search high-frequency columns using the bounds in ``pruning``,
which discard only pairs that cannot be in the result.
"""

from lodeworks.operators.similarity.all_pairs import row_column_cosine, row_cosine
from lodeworks.operators.similarity.groups import similarity_groups
from lodeworks.operators.similarity.neighbours import nearest_rows
from lodeworks.operators.similarity.threshold import similar_pairs

__all__ = [
    "nearest_rows",
    "row_column_cosine",
    "row_cosine",
    "similar_pairs",
    "similarity_groups",
]
