"""Deterministic pseudonymous customer keys, so that no table needs to store an email address."""

from __future__ import annotations

from seatledger.functions.text import strip

SURROGATE_PREFIX = "woo-cust-"


def email_hash(*candidates: str) -> str:
    """Return the SHA-256 of the first non-blank email, stripped and lowercased to match the shop's hashing."""
    emails = ", ".join(f"nullif({strip(candidate)}, '')" for candidate in candidates)
    return f"sha2(lower(coalesce({emails})), 256)"


def account_surrogate(account_id: str) -> str:
    """Return a surrogate key for an archive account with no known email. Reversible by brute-forcing account IDs."""
    return f"concat('{SURROGATE_PREFIX}', left(sha2(concat('woo-customer:', {account_id}), 256), 32))"
