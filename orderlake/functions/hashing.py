"""Change-detection fingerprints for versioned dimensions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token that stands for a missing value inside a fingerprint.
NULL_TOKEN = "NULL"


def _strip(c: Column) -> Column:
    # Outer white space of any kind (spaces, tabs, line breaks), like str.strip().
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def row_hash(*cols: Column, lower: bool = True) -> Column:
    """MD5 over values joined by ``|``: each stripped (and lower-cased), NULL as ``NULL``.

    The hash ignores case (when ``lower``) and outer white space, keeps accents,
    depends on field order, and tells NULL apart from empty text.
    """
    parts = []
    for c in cols:
        text = _strip(c.cast("string"))
        if lower:
            text = F.lower(text)
        parts.append(F.coalesce(text, F.lit(NULL_TOKEN)))
    return F.md5(F.concat_ws("|", *parts))
