"""Whole-value regular-expression matching with Java semantics.

A format rule holds when the *entire* value matches its pattern, as ``String.matches`` does:
case-sensitive, untrimmed, ``.`` excluding line terminators. Spark's ``rlike`` finds a match
anywhere, and ``^...$`` would accept a trailing newline, so a rule pattern ``p`` is evaluated as
``\\A(?:p)\\z``. A literal pattern is compiled once per task and reused for every row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def anchored(pattern: str) -> str:
    """The pattern wrapped so that a search succeeds only on a whole-value match."""
    return r"\A(?:" + pattern + r")\z"


def whole_match(value: Column, pattern: str) -> Column:
    """True when ``value`` is present and wholly matches ``pattern``; never null."""
    return F.coalesce(value.rlike(anchored(pattern)), F.lit(False))


def find_match(value: Column, pattern: str) -> Column:
    """True when some substring of a present ``value`` matches ``pattern`` (null if absent)."""
    return value.rlike(pattern)


def compiles(pattern: Column) -> Column:
    """True when a (column of) pattern text compiles as a Java regular expression.

    The pattern must compile on its own and once anchored: ``a)|(b`` is invalid alone but
    would compile once wrapped, and an unclosed ``\\Q`` or a trailing ``(?x)`` comment would
    swallow the wrapper.
    """
    bare = F.call_function("try_reflect", F.lit("java.util.regex.Pattern"), F.lit("compile"), pattern)
    wrapped = F.call_function(
        "try_reflect",
        F.lit("java.util.regex.Pattern"),
        F.lit("compile"),
        F.concat(F.lit(r"\A(?:"), pattern, F.lit(r")\z")),
    )
    return pattern.isNotNull() & bare.isNotNull() & wrapped.isNotNull()
