"""Tag lists: parsing id lists, collecting sorted tag arrays and testing them.

Two tag tests exist in the rules:

* ``tag_contains`` - some element *contains* the text, case-sensitively, so
  ``Cross`` also hits ``BlockedCross``.  A NULL list gives NULL.
* ``tag_member``   - some element *equals* the text.  A NULL list gives NULL
  (``tag_member``) or FALSE (``tag_member_or_false``, the prototype rules); a
  miss in a list holding a NULL element is NULL in both.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tag_contains(tags: str | Column, text: str) -> Column:
    arr = F.col(tags) if isinstance(tags, str) else tags
    return F.exists(arr, lambda e: e.contains(text))


def tag_member(tags: str | Column, text: str) -> Column:
    arr = F.col(tags) if isinstance(tags, str) else tags
    return F.array_contains(arr, F.lit(text))


def tag_member_or_false(tags: str | Column, text: str) -> Column:
    arr = F.col(tags) if isinstance(tags, str) else tags
    return arr.isNotNull() & F.array_contains(arr, F.lit(text))


def parse_id_list(text: str | Column, trim_chars: str = "{}") -> Column:
    """Read list text such as ``{0,6,29}`` as ``array<bigint>``.

    Leading and trailing ``trim_chars`` are removed, the rest is split at
    commas and empty items are dropped before the cast, so ``{}`` gives an
    empty array and NULL text a NULL array.  An item that is not a number
    becomes a NULL id rather than failing the job.  Items may be quoted and
    have spaces around them, as in ``["1", "2"]``.
    """
    col = F.col(text) if isinstance(text, str) else text
    items = F.split(F.btrim(col, F.lit(trim_chars)), ",")
    kept = F.filter(items, lambda s: s != F.lit(""))
    return F.transform(kept, lambda s: F.btrim(s, F.lit(' "')).try_cast("bigint"))


def weighted_tags_with_nulls(values: Column, weights: Column) -> Column:
    """Aggregate: every value of the group, NULLs included, each repeated by its weight."""
    pairs = F.sort_array(F.collect_list(F.struct(values.alias("v"), weights.cast("int").alias("w"))))
    return F.flatten(F.transform(pairs, lambda p: F.array_repeat(p.getField("v"), p.getField("w"))))
