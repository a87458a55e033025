"""Operators that turn raw text into training data for language models. No other package depends on this one."""
