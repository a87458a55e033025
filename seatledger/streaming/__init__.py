"""Incremental table updates using batch lookback windows and stateful streaming."""
