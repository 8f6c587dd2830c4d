"""Column expressions shared by the operators: decoding, whole-value matching, value shapes."""

from cellvet.functions.text import (
    decode_utf8,
    field_name,
    fold_case_space,
    is_utf8,
    value_shape,
)
from cellvet.functions.regex import anchored, compiles, find_match, whole_match

__all__ = [
    "anchored",
    "compiles",
    "decode_utf8",
    "field_name",
    "find_match",
    "fold_case_space",
    "is_utf8",
    "value_shape",
    "whole_match",
]
