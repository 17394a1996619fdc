"""Joins on composite keys where some key columns treat nulls as equal."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F


def join_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str,
              null_equal: Sequence[str] = ()) -> DataFrame:
    """Join on ``keys`` (null-safe for ``null_equal``), merging the key columns like ``USING``.

    Null-safe equality is still an equi-join key for Spark, so these joins
    plan as hash or sort-merge joins, never as nested loops.
    """
    r = right.select(*[right[c].alias(f"_r_{c}") if c in keys else right[c] for c in right.columns])
    renamed = {k: f"_r_{k}" for k in keys}
    cond = None
    for k in keys:
        lc, rc = left[k], r[renamed[k]]
        c = lc.eqNullSafe(rc) if k in null_equal else lc == rc
        cond = c if cond is None else cond & c
    joined = left.join(r, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return joined
    merged = [F.coalesce(left[k], r[renamed[k]]).alias(k) if how in ("full", "outer", "full_outer", "right", "right_outer")
              else left[k].alias(k) for k in keys]
    rest_left = [left[c] for c in left.columns if c not in keys]
    rest_right = [r[c] for c in r.columns if c not in renamed.values()]
    return joined.select(*merged, *rest_left, *rest_right)
