"""Joins that stay balanced when one key holds a large share of the rows.

In the hospital data a single placeholder patient owns a tenth of all
encounters, and nothing stops one key from holding far more.  A plain shuffle
join sends every row of such a key to one task.

Adaptive execution (enabled by ``wardline.session.configure``) splits a
skewed shuffle partition at run time for inner, semi and anti joins, on the
side that holds it, if neither side was grouped by the join key before
(:func:`join_grouped`).  It cannot split the non-preserved side of an outer join,
which is exactly the case of patients left-joined to encounters.  For that
case, and whenever a caller passes a hot-key list, the helpers here route the
hot keys themselves: they find the hot keys of the large side from a sample,
join their rows against a broadcast of the (counted, hence bounded) matching
rows of the other side, salting instead when that side is large too, and
leave all other keys to an ordinary shuffle join.  Results are exactly those
of the plain join; only the physical route differs.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A key is hot when it holds more than this share of the rows ...
HOT_SHARE = 0.001
# ... and an estimated count of at least this many rows (small inputs need no special route).
HOT_MIN_ROWS = 2000
# Share of rows sampled to find hot keys.
SAMPLE_FRACTION = 0.01
# Largest number of rows of the other side that is broadcast for the hot keys.
BROADCAST_ROWS = 1_000_000
# Salt buckets used when the other side is itself too large to broadcast.
SALT_BUCKETS = 64


def hot_keys(
    df: DataFrame,
    key: str,
    share: float = HOT_SHARE,
    min_rows: int = HOT_MIN_ROWS,
    fraction: float = SAMPLE_FRACTION,
) -> list:
    """Non-null values of ``key`` estimated to hold more than ``share`` of the rows.

    One job: a Bernoulli sample of the key column is counted per key together
    with the sample's grand total (a rollup, aggregated map-side before the
    shuffle).  The answer has at most ``1 / share`` entries, so it is safe to
    ship to every task.  A key missed by the estimate costs time, never
    correctness.
    """
    limit = int(1 / share)
    keys = df.select(key)
    if fraction < 1.0:
        keys = keys.sample(fraction=fraction, seed=7)
    rows = (
        keys.rollup(key)
        .agg(F.count(F.lit(1)).alias("n"), F.grouping_id().alias("g"))
        .orderBy(F.desc("n"))
        .limit(limit + 2)
        .collect()
    )
    total = sum(r["n"] for r in rows if r["g"] == 1)
    if total == 0:
        return []
    return [
        r[key]
        for r in rows
        if r["g"] == 0
        and r[key] is not None
        and r["n"] > share * total
        and r["n"] / fraction >= min_rows
    ][:limit]


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when a count proves it has at most ``max_rows`` rows.

    Used for the small side of a join against a very large table (a batch
    of keys, a set of offending keys), so the large table is joined where it
    lies instead of being shuffled; above the bound the ordinary shuffle join
    is kept.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def _is_hot(key: str, hot: Sequence) -> Column:
    return F.coalesce(F.col(key).isin(list(hot)), F.lit(False))


def _salted_inner(small: DataFrame, large: DataFrame, key: str) -> DataFrame:
    """Inner join where both sides are large for the same keys: spread by salt."""
    salt = "__salt"
    large_salted = large.withColumn(
        salt, F.pmod(F.xxhash64(*[F.col(c) for c in large.columns]), F.lit(SALT_BUCKETS))
    )
    small_salted = small.withColumn(salt, F.explode(F.sequence(F.lit(0), F.lit(SALT_BUCKETS - 1))))
    return small_salted.join(large_salted, [key, salt], "inner").drop(salt)


def _hot_inner(small_hot: DataFrame, large_hot: DataFrame, key: str) -> DataFrame:
    """Join the hot-key rows: broadcast the small side when its counted size allows."""
    if small_hot.count() <= BROADCAST_ROWS:
        return large_hot.join(F.broadcast(small_hot), key, "inner")
    return _salted_inner(small_hot, large_hot, key)


def join_on_hot_key(
    parent: DataFrame,
    child: DataFrame,
    key: str,
    how: str = "inner",
    hot: Sequence | None = None,
) -> DataFrame:
    """``parent.join(child, key, how)`` for ``how`` in inner/left, robust to hot child keys.

    ``parent`` is the side with few rows per key (for example patients) and
    ``child`` the side whose keys may be hot (encounters).  Output columns are
    the key, then the other parent columns, then the other child columns.
    Without ``hot``, a left join samples the child for hot keys and an inner
    join leaves skew to adaptive execution.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"unsupported join type {how!r}")
    if hot is None:
        hot = hot_keys(child, key) if how == "left" else []
    hot = list(hot)
    columns = [key] + [c for c in parent.columns if c != key] + [c for c in child.columns if c != key]
    if not hot:
        return parent.join(child, key, how).select(*columns)
    is_hot = _is_hot(key, hot)
    cold = parent.where(~is_hot).join(child.where(~is_hot), key, how)
    warm = _hot_inner(parent.where(is_hot), child.where(is_hot), key).select(*columns)
    if how == "left":
        # Hot keys given by the caller may be absent from this child: keep
        # those parent rows too.  At most len(hot) keys, so broadcast them.
        present = child.where(is_hot).select(key).distinct()
        missing = parent.where(is_hot).join(F.broadcast(present), key, "left_anti")
        empty = [F.lit(None).cast(child.schema[c].dataType).alias(c) for c in child.columns if c != key]
        warm = warm.unionByName(missing.select(key, *[c for c in parent.columns if c != key], *empty))
    return cold.select(*columns).unionByName(warm)


def join_grouped(rows: DataFrame, groups: DataFrame, columns: Sequence[str], how: str = "inner") -> DataFrame:
    """``rows.join(groups, columns, how)`` for ``groups`` that were grouped by ``columns``: one row per value.

    A join on the columns themselves would reuse the grouping's shuffle, and
    adaptive execution can't split a partition that also feeds an aggregate.  As
    one key of their own, both sides are dealt anew, so the rows of a value that
    fills a partition are spread over several tasks.  Null matches nothing.
    """
    known = [F.col(c).isNotNull() for c in columns]
    key = F.when(reduce(and_, known), F.struct(*columns)).alias("__shared")
    others = [c for c in groups.columns if c not in columns]
    return rows.select("*", key).join(groups.select(key, *others), "__shared", how).drop("__shared")


def _filter_join(child: DataFrame, parent_keys: DataFrame, key: str, how: str, hot: Sequence | None) -> DataFrame:
    # Parent keys are de-duplicated map-side; a hot child key is split by
    # adaptive execution unless the caller routes it explicitly.
    keys = parent_keys.select(key).where(F.col(key).isNotNull()).distinct()
    hot = list(hot or [])
    if not hot:
        return join_grouped(child, keys, [key], how)
    is_hot = _is_hot(key, hot)
    # At most len(hot) rows: the hot keys that the parent side holds.
    hot_present = keys.where(is_hot)
    cold = child.where(~is_hot).join(keys.where(~is_hot), key, how)
    warm = child.where(is_hot).join(F.broadcast(hot_present), key, how)
    return cold.unionByName(warm)


def semi_join(child: DataFrame, parent_keys: DataFrame, key: str, hot: Sequence | None = None) -> DataFrame:
    """Rows of ``child`` whose non-null ``key`` occurs in ``parent_keys``, each kept once.

    ``hot`` lists child keys to route around the shuffle (see the module notes).
    """
    return _filter_join(child, parent_keys, key, "left_semi", hot)


def anti_join(child: DataFrame, parent_keys: DataFrame, key: str, hot: Sequence | None = None) -> DataFrame:
    """Rows of ``child`` whose ``key`` occurs nowhere in ``parent_keys`` (null keys included)."""
    return _filter_join(child, parent_keys, key, "left_anti", hot)
