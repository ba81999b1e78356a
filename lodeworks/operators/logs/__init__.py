"""Parse raw crawler logs into records, and build reports and indexes from them.

The reports use map-side aggregation before shuffling, so a client or repository that dominates the
log contributes only one row per task.
"""
