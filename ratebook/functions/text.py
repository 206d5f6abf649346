"""Text helpers shared by the constraint checks and the billing reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def stored_length(text: Column) -> Column:
    """Length in characters, trailing blanks ignored (as CHAR/VARCHAR limits count)."""
    return F.char_length(F.rtrim(text))


def over_length(text: Column, limit: int) -> Column:
    """True when the text is longer than ``limit`` characters after trailing blanks."""
    return text.isNotNull() & (stored_length(text) > F.lit(limit))


def domain_match_name(name: Column) -> Column:
    """Name used to match a hosting plan to a domain.

    Leading and trailing blanks removed, lower-cased, one leading ``www.`` dropped.
    """
    lowered = F.lower(F.trim(name))
    return F.when(lowered.startswith("www."), F.substring(lowered, 5, 1 << 30)).otherwise(lowered)
