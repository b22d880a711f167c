"""Text normalisation shared by the retail jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def store_code(col: Column) -> Column:
    """Store code without trailing blanks; other text, and NULL, as they are.

    Codes are fixed-width in the source system, where trailing blanks do not
    count, so ``'R107 '`` is the same store as ``'R107'``.
    """
    return F.rtrim(col)


def integer_text(col: Column) -> Column:
    """Base-10 integer of a text with outer blanks removed; NULL if it is not one."""
    return F.trim(col).try_cast("bigint")
