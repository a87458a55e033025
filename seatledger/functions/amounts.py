"""Deterministic sums and rounding that do not depend on partitioning."""

from __future__ import annotations


def total(amount: str, condition: str | None = None) -> str:
    """Sum a fractional amount to nine decimal places, returning 0 for empty input.

    Floating-point addition is order-dependent unless the terms are integers, so a plain sum can change when a task
    is retried. Summing hundredths and the remaining billionths separately as integers is exact for billions of
    rows per group and several times faster than summing decimals.
    """
    hundredths = f"rint(({amount}) * 1E2)"
    billionths = f"rint((({amount}) * 1E2 - {hundredths}) * 1E7)"
    return f"(({tally(hundredths, condition)} * 1E7 + {tally(billionths, condition)}) / 1E9)"


def tally(count: str, condition: str | None = None) -> str:
    """Sum an integer-valued expression, returning 0 for empty input."""
    return f"coalesce(sum({count if condition is None else f'IF({condition}, {count}, NULL)'}), 0)"


def round_amount(amount: str, places: int = 6) -> str:
    """Round half away from zero, even when floating-point error leaves a value just short of the midpoint."""
    return (
        f"(rint(({amount}) * 1E{places} + signum({amount}) * 1E-5) / 1E{places} + 0D)"
    )


def round_columns(*columns: str) -> list[str]:
    """Return select expressions that round the given columns to six decimal places."""
    return [f"{round_amount(column)} AS {column}" for column in columns]


def sum_money(amount: str, condition: str | None = None, places: int = 6) -> str:
    """Sum a dollar amount and round the result."""
    return round_amount(total(amount, condition), places)


def ratio_or_zero(numerator: str, denominator: str) -> str:
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def within_tolerance(left: str, right: str, tolerance: float | str = 0.01) -> str:
    """Check whether the difference between two amounts, rounded to six decimal places, is within the tolerance."""
    return f"(abs({round_amount(f'({left}) - ({right})')}) <= {tolerance})"
