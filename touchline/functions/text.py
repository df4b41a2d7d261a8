"""Case-insensitive text tests on event types and outcomes.

The feed spells types and outcomes in varying case (``Successful``,
``SUCCESSFUL``); the rules compare them ignoring case but not white space, so
``'UNSUCCESSFUL '`` with its trailing space is neither outcome.  All tests keep
SQL NULL semantics: a NULL text gives a NULL test.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def lowered(c: str | Column) -> Column:
    return F.lower(F.col(c) if isinstance(c, str) else c)


def text_is(c: str | Column, value: str) -> Column:
    """``c`` equals ``value`` ignoring case."""
    return lowered(c) == F.lit(value.lower())


def text_has(c: str | Column, fragment: str) -> Column:
    """``c`` contains ``fragment`` ignoring case."""
    return lowered(c).contains(fragment.lower())


def text_has_any(c: str | Column, fragments: list[str]) -> Column:
    out = None
    for frag in fragments:
        test = text_has(c, frag)
        out = test if out is None else (out | test)
    return out


def succeeded(outcome: str | Column) -> Column:
    """Outcome equals 'successful' ignoring case only."""
    return text_is(outcome, "successful")


def failed(outcome: str | Column) -> Column:
    """Outcome equals 'unsuccessful' ignoring case only."""
    return text_is(outcome, "unsuccessful")


def is_true(c: Column) -> Column:
    """TRUE only where ``c`` is TRUE; NULL and FALSE both give FALSE."""
    return F.coalesce(c, F.lit(False))
