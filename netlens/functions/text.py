"""Text canonicalisation and pattern helpers for configuration-item keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Asset tags look like DEV- followed by digits; the first one in the
# upper-cased raw text is the only one tried.
ASSET_TAG_PATTERN = "DEV-[0-9]+"

# Severity levels at or below this value are critical (0 is the worst).
CRITICAL_SYSLOG_SEVERITY = 3


def clean_key(col: Column | str) -> Column:
    """Lower-case and strip leading/trailing U+0020 spaces; tabs stay, NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(c))


def blank_to_null(col: Column | str) -> Column:
    """Trim outer spaces and turn the empty string into NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nullif(F.trim(c), F.lit(""))


def first_asset_tag(col: Column | str) -> Column:
    """Leftmost DEV-number tag of the upper-cased text, NULL when absent."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_substr(F.upper(c), F.lit(ASSET_TAG_PATTERN))


def like_literal_backslash(pattern: Column) -> Column:
    """Make backslashes literal in a LIKE pattern.

    Spark's LIKE uses backslash as its escape character; doubling it keeps
    ``_`` and ``%`` as wildcards while every backslash matches itself.
    """
    return F.replace(pattern, F.lit("\\"), F.lit("\\\\"))


def contains_like(text: Column, needle: Column) -> Column:
    """``text LIKE '%' || needle || '%'`` with SQL wildcards inside ``needle``."""
    pattern = F.concat(F.lit("%"), like_literal_backslash(needle), F.lit("%"))
    return F.like(text, pattern)
