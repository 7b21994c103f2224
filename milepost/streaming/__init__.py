"""Structured Streaming jobs that incrementally maintain Parquet tables.

Accidents can be reported years late, so no job sets a watermark and late data is never dropped. A table's
contents depend only on the input rows, not on arrival order, micro-batch boundaries or restarts.
"""
