"""Text and byte helpers over cell columns. All are built-in Spark expressions (codegen, JVM)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def field_name(family: Column | str = "family", qualifier: Column | str = "qualifier") -> Column:
    """The field a cell belongs to: ``family:qualifier``, case-sensitive."""
    return F.concat(_col(family), F.lit(":"), _col(qualifier))


def decode_utf8(value: Column | str = "value") -> Column:
    """Raw cell bytes as UTF-8 text; each maximal invalid byte sequence becomes U+FFFD.

    Never raises: malformed input is repaired rather than rejected.
    """
    return F.make_valid_utf8(_col(value).cast("string"))


def is_utf8(value: Column | str = "value") -> Column:
    """True when the raw cell bytes are well-formed UTF-8 (an empty value is well-formed)."""
    return F.is_valid_utf8(_col(value).cast("string"))


def value_shape(value: Column | str) -> Column:
    """Shape of a value: ASCII digits become 9, ASCII upper-case A, ASCII lower-case a."""
    v = _col(value)
    v = F.regexp_replace(v, "[0-9]", "9")
    v = F.regexp_replace(v, "[A-Z]", "A")
    return F.regexp_replace(v, "[a-z]", "a")


def fold_case_space(value: Column | str) -> Column:
    """Folded spelling of a code-like value: surrounding white space removed, lower case."""
    return F.lower(F.regexp_replace(_col(value), r"^\s+|\s+$", ""))
