"""Transformations from DataFrames to DataFrames or to small fitted models.

``logs``, ``catalog``, ``text``, ``matrices``, ``similarity`` and ``clustering`` each cover one data domain.
The other modules provide shared joins, rankings, graph traversals and sketches.
"""
