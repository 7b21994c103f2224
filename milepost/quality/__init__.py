"""Data quality gates, audits and repairs for raw files, their values and the lake's tables."""
