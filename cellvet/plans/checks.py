"""Compile checks into boolean Columns.

A check is evaluated against a *value accessor*: a function from a field name to a nullable
string Column (null meaning the row lacks the field). Dispatch on the check type happens once,
while the Columns are built, never per row.

Default semantics (kept from the original audit job):

* ``regex`` passes when the field is present and its whole value matches.
* ``regexWhere`` additionally needs at least one ``(field, value)`` pair of the same row to be
  exactly equal (code points, case and accents); an empty ``where`` list never holds, so such a
  check fails every row.
* An absent field fails every check on it, whatever ``mandatory`` says; ``passed`` is never null.

Two opt-in readings: ``optional=True`` lets a row lacking a field declared ``mandatory: false``
pass, and ``scoped=True`` treats ``where`` as a scope, so rows outside it pass.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellvet.functions.regex import whole_match
from cellvet.plans.campaign import Check

ValueOf = Callable[[str], Column]


def field_value(value_of: ValueOf, field: str) -> Column:
    """The optional value of a named field (null when the row lacks it)."""
    return value_of(field)


def field_exists(value_of: ValueOf, field: str) -> Column:
    """Whether the row holds the field; an empty string counts as present."""
    return value_of(field).isNotNull()


def where_any(check: Check, value_of: ValueOf) -> Column:
    """True when some ``where`` pair holds exactly; False for an empty list; never null."""
    cond = F.lit(False)
    for f, v in check.where:
        # an absent field, or a pair without a value, never holds
        cond = cond | F.coalesce(value_of(f) == F.lit(v), F.lit(False))
    return cond


def pattern_holds(check: Check, value_of: ValueOf) -> Column:
    """True when the checked field is present and wholly matches the pattern."""
    return whole_match(value_of(check.field), check.regex)


def check_column(check: Check, value_of: ValueOf, *, optional: bool = False, scoped: bool = False) -> Column:
    """The verdict of one check for the current row: True when it passes, never null."""
    passed = pattern_holds(check, value_of)
    if check.kind == "regexWhere":
        scope = where_any(check, value_of)
        passed = (~scope | passed) if scoped else (passed & scope)
    elif check.kind != "regex":
        raise ValueError(f"unknown check type {check.kind!r}")
    if optional and check.mandatory is False:
        passed = value_of(check.field).isNull() | passed
    return passed


def fields_of(checks: Iterable[Check]) -> list[str]:
    """Every field the checks read (checked and ``where`` fields), in first use order."""
    seen: dict[str, None] = {}
    for c in checks:
        seen.setdefault(c.field, None)
        for f, _ in c.where:
            seen.setdefault(f, None)
    return list(seen)
