"""String column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def keep_chars(c: ColumnOrName, allowed: str) -> Column:
    """Delete every character not in the regex character class body ``allowed``.

    ``keep_chars(x, r"\\d.")`` keeps digits and dots.
    """
    return F.regexp_replace(_col(c), f"[^{allowed}]", "")


def root_symbol(c: ColumnOrName) -> Column:
    """Symbol text before its first '.', the whole text when there is none."""
    return F.substring_index(_col(c), ".", 1)


def clean_item_name(c: ColumnOrName) -> Column:
    """Remove every character that is not a Unicode letter, digit or underscore."""
    return F.regexp_replace(_col(c), r"[^\p{L}\p{Nd}_]", "")


def normalise_symbol(c: ColumnOrName) -> Column:
    """User-typed symbol as matched against stored symbols: white space trimmed, upper case."""
    return F.upper(strip(c))


def is_blank(c: ColumnOrName) -> Column:
    """NULL, empty, or nothing but white space of any kind."""
    return F.coalesce(~_col(c).rlike(r"(?U)\S"), F.lit(True))


def strip(c: ColumnOrName) -> Column:
    """Text without white space of any kind at either end."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")
