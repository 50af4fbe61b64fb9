"""Code tests used to classify target elements and build option codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ends_with_literal(code: Column, suffix: str) -> Column:
    """True when ``code`` ends with ``suffix`` compared literally; NULL for a NULL code.

    Used for the target suffix test: unlike a LIKE pattern, ``_`` is not a
    wildcard here, and the comparison is case-sensitive.
    """
    return F.right(code, F.lit(len(suffix))) == F.lit(suffix)


def is_suffixed_target(code: Column, suffix: str) -> Column:
    """Targets of the antibiotic-result reports (a NULL code is never one)."""
    return F.coalesce(ends_with_literal(code, suffix), F.lit(False))


def is_unsuffixed_target(code: Column, suffix: str) -> Column:
    """Targets of the sample x ward report: non-NULL code without the suffix."""
    return code.isNotNull() & ~ends_with_literal(code, suffix)


def first_char(value: Column) -> Column:
    """First character (code point) of a text, '' for ''."""
    return F.substring(value, 1, 1)


def result_option_code(field_code: Column, value: Column) -> Column:
    """Option code of a result by naming convention: ``<field code>_<first letter>``.

    A NULL field code counts as empty text, as string concatenation in the
    source system skips NULLs.
    """
    return F.concat(F.coalesce(field_code, F.lit("")), F.lit("_"), first_char(value))


def non_blank(value: Column) -> Column:
    """Value present and not the empty string (spaces are kept as values)."""
    return value.isNotNull() & (value != F.lit(""))
