"""Text comparison that ignores case, accents and trailing spaces."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Collation for place names and mode lookups: case- and accent-insensitive,
# trailing spaces ignored, leading spaces significant.
FOLDED = "UNICODE_CI_AI_RTRIM"


def folded(c: Column | str) -> Column:
    """The column under the folding collation, for grouping and equality."""
    return F.collate(F.col(c) if isinstance(c, str) else c, FOLDED)
