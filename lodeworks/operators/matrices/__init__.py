"""Sparse integer matrices stored as DataFrames of ``(i, j, v)`` cells (COO format).

Positions are unique and zeros are not stored. Matrix dimensions are never needed: the cost depends
only on the non-zero products.
"""
