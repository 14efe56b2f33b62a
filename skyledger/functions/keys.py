"""Surrogate keys and text normalization for name matching."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def surrogate_key(*columns: Column | str) -> Column:
    """Return the MD5 hex digest of the columns joined with ``||``. Values are not trimmed or case-folded."""
    return F.md5(F.concat_ws("||", *columns))


def normalize_text(text: Column | str) -> Column:
    """Trim and lowercase text for matching user-entered names."""
    return F.lower(F.trim(text))
