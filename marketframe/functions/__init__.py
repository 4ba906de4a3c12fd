"""Column expressions used across the jobs."""

from marketframe.functions.numeric import (
    log_gamma,
    nan_to_null,
    pct_change,
)
from marketframe.functions.text import (
    keep_chars,
    root_symbol,
    clean_item_name,
    is_blank,
    normalise_symbol,
    strip,
)

__all__ = [
    "log_gamma",
    "nan_to_null",
    "pct_change",
    "keep_chars",
    "root_symbol",
    "clean_item_name",
    "is_blank",
    "normalise_symbol",
    "strip",
]
