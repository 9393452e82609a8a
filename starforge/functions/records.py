"""Parse small records of boolean flags stored as text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Scripting-language literals rewritten to their JSON spelling before parsing:
# (pattern, replacement), applied in this order. The last one turns a u'key'
# or u"key" string prefix into a plain quoted string.
PYTHON_LITERAL_REWRITES = (
    (r"\bTrue\b", "true"),
    (r"\bFalse\b", "false"),
    (r"\bNone\b", "null"),
    (r"(?<![A-Za-z0-9_])u(['\"])", "$1"),
)


def flag_record_type(fields: Sequence[str]) -> T.StructType:
    return T.StructType([T.StructField(f, T.BooleanType()) for f in fields])


def python_literals_to_json(c: str | Column) -> Column:
    """Rewrite ``True``, ``False``, ``None`` and ``u'k'`` into JSON spelling."""
    out = F.col(c) if isinstance(c, str) else c
    for pattern, replacement in PYTHON_LITERAL_REWRITES:
        out = F.regexp_replace(out, pattern, replacement)
    return out


def parse_flag_record(c: str | Column, fields: Sequence[str], python_literals: bool = False) -> Column:
    """Parse record text into a struct of boolean flags.

    Single- and double-quoted keys are both accepted. Without
    ``python_literals`` a text holding ``True``, ``False``, ``None`` or
    ``u'key'`` is unreadable and every flag is null; with it those tokens
    are read as their JSON equivalents first. A missing key, JSON null,
    ``{}``, null text or unreadable text gives null flags.
    """
    text = F.col(c) if isinstance(c, str) else c
    if python_literals:
        text = python_literals_to_json(text)
    # The parser would stop at the closing brace and ignore what follows.
    text = F.when(text.rlike(r"^\s*\{[^{}]*\}\s*\z"), text)
    return F.from_json(text, flag_record_type(fields), {"allowSingleQuotes": "true", "mode": "PERMISSIVE"})
