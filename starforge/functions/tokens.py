"""Column functions for delimited multi-valued text fields."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator of multi-valued text fields such as business categories.
LIST_SEPARATOR = ", "


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_list(c: str | Column, sep: str = LIST_SEPARATOR) -> Column:
    """Split text at every exact ``sep``; empty and repeated tokens are kept.

    ``"a, "`` gives ``["a", ""]`` and ``""`` gives ``[""]``; null stays null.
    Tokens are neither trimmed nor case folded.
    """
    return F.split(_col(c), re.escape(sep), -1)


def has_any_token(c: str | Column, tokens: Iterable[str], sep: str = LIST_SEPARATOR) -> Column:
    """True when the delimited list holds at least one of ``tokens`` exactly.

    Null lists give null, which a filter treats as false.
    """
    wanted = F.array(*[F.lit(t) for t in tokens])
    return F.arrays_overlap(split_list(c, sep), wanted)
