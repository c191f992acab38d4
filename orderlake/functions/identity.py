"""Expressions for detecting and matching personal identifiers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Email regex fragments: a single local-part character, and the @domain suffix.
_LOCAL_PART_CHAR = "[A-Za-z0-9._%+-]"
_DOMAIN_PATTERN = r"@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"


def contains_email(text: Column) -> Column:
    """Check whether the text contains an email address.

    Matching one character of the local part gives the same result as matching all of it, and keeps
    the search linear on long pasted notes.
    """
    return text.contains("@") & text.rlike(_LOCAL_PART_CHAR + _DOMAIN_PATTERN)


def mask_emails(text: Column, mask: str = "<email>") -> Column:
    """Replace each email address in the text with ``mask``."""
    # Only attempt a match at the start of a local part or at the end of the previous match.
    email_pattern = (
        rf"(?:\G|(?<!{_LOCAL_PART_CHAR})){_LOCAL_PART_CHAR}++{_DOMAIN_PATTERN}"
    )
    return F.when(
        text.contains("@"), F.regexp_replace(text, email_pattern, mask)
    ).otherwise(text)


def comparable_email(email: Column) -> Column:
    """Normalize an email address for matching: trimmed, lowercased, and null if empty."""
    return F.nullif(F.lower(F.trim(email)), F.lit(""))


def account_identifier() -> Column:
    """Return the customer id, prefixed to avoid collisions with emails, or null if empty."""
    return F.concat(F.lit("account:"), F.nullif(F.col("customer_id"), F.lit("")))


def email_identifier() -> Column:
    """Return the normalized email, prefixed to avoid collisions with customer ids."""
    return F.concat(F.lit("email:"), comparable_email(F.col("customer_email")))


def digest(identifier: Column) -> Column:
    """Return the SHA-256 digest that is retained to match an identifier after erasure."""
    return F.sha2(identifier, 256)


def identifiers() -> Column:
    """Return an array of the non-null account and email identifiers of a message or request."""
    return F.array_compact(F.array(account_identifier(), email_identifier()))
