"""Data quality audits. Each function returns either the failing rows or metrics with a ``passed`` column."""
