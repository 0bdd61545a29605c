"""Exact order statistics that stay distributed when one group holds most rows.

Spark's exact ``percentile`` aggregate merges every distinct value of a group in
one task, and a ``row_number`` window sorts a whole group in one task.  A run, a
metric or a single busy device can hold a third of all rows, so both would pin
that share of the data on one executor.

**Quantiles** are selected, not sorted for.  A mergeable sketch brackets each
quantile of a group; one pass counts the values outside the brackets together
and those inside one by one, before the shuffle.  Less than a thousandth of a
large group is ever sorted.

**Ranks** of all values, which distribution curves need, come from a sort that is
range-partitioned on ``(group keys, value)``, so a hot group is split over many
partitions.  A small table of per-partition block sizes then gives every row its
exact rank inside its group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoplog.session import materialize



def _keys_equal(left: str, right: str, keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}"))
    return cond


# Largest table, in rows, that is broadcast to every executor (about 20 MB of keys and counts).
BROADCAST_ROWS = 200_000


def small_side(df: DataFrame) -> DataFrame:
    """``df`` marked for broadcast when its counted size is at most ``BROADCAST_ROWS``.

    ``df`` must be materialized, so the count reads stored rows.  Larger tables
    stay ordinary join inputs, which adaptive execution handles.
    """
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def group_ranks(df: DataFrame, keys: Sequence[str], value: str, *, as_double: bool = True,
                stored: bool = False) -> DataFrame:
    """Every non-null ``value`` with its zero-based rank in its group and the group's size ``n``.

    Ties get consecutive ranks in an arbitrary order.  The narrow
    ``(keys, value)`` projection is checkpointed first (unless ``stored`` says
    ``df`` already is a stored table), so the counts, the range partitioner's
    sampling pass and the shuffle read it instead of recomputing ``df``.  The
    sorted, numbered values are checkpointed once more so that positions stay fixed for the block table and the final join.  Values are
    compared as doubles (NaN skipped) unless ``as_double`` is false, when they
    keep their own type.
    """
    keys = list(keys)
    if as_double:
        vals = df.select(*[F.col(k) for k in keys], F.col(value).cast("double").alias("_v")).where(
            F.col("_v").isNotNull() & ~F.isnan("_v")
        )
    else:
        vals = df.select(*[F.col(k) for k in keys], F.col(value).alias("_v")).where(F.col("_v").isNotNull())
    if not stored:
        vals = materialize(vals)
    ordered = (
        vals.repartitionByRange(*keys, "_v")
        .sortWithinPartitions(*keys, "_v")
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    ordered = materialize(ordered)
    blocks = ordered.groupBy("_pid", *keys).agg(
        F.count(F.lit(1)).alias("_cnt"), F.min("_pos").alias("_first")
    )
    by_group = Window.partitionBy(*keys)
    running = by_group.orderBy("_pid").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    blocks = blocks.select(
        "_pid",
        *keys,
        "_first",
        (F.sum("_cnt").over(running) - F.col("_cnt")).alias("_offset"),
        F.sum("_cnt").over(by_group).alias("_n"),
    )
    o, b = ordered.alias("o"), small_side(materialize(blocks)).alias("b")
    cond = (F.col("o._pid") == F.col("b._pid")) & _keys_equal("o", "b", keys)
    return o.join(b, cond).select(
        *[F.col(f"o.{k}").alias(k) for k in keys],
        F.col("o._v").alias(value),
        (F.col("o._pos") - F.col("b._first") + F.col("b._offset")).alias("rank"),
        F.col("b._n").alias("n"),
    )


#: The sketch misses a quantile's rank by at most one in so many of the group's values.
ACCURACY = 10_000
#: Groups up to this size are sorted whole; a bracket around each quantile would hardly be smaller.
WHOLE = 50
#: In larger groups even the brackets hold too many values for one task, so all values are ranked.
SELECTED_UP_TO = 10_000_000_000


def _interpolated(frame: DataFrame, keys: Sequence[str], probs: Mapping[str, float], more: Sequence[str] = ()) -> DataFrame:
    """Quantiles out of the values ``_<name>_lo`` and ``_<name>_hi`` at the ranks around their positions."""
    out = []
    for name, p in probs.items():
        frac = _position(p) - F.floor(_position(p))
        lo, hi = F.col(f"_{name}_lo"), F.col(f"_{name}_hi")
        # equal neighbours are the quantile themselves; their difference would be NaN for infinite values
        out.append(F.when(lo == hi, lo).otherwise(lo + (hi - lo) * frac).alias(name))
    return frame.select(*keys, "n", *more, *out)


def _brackets(vals: DataFrame, keys: Sequence[str], value: str, probs: Mapping[str, float]) -> DataFrame:
    """Size ``n`` of every group, and values ``_low`` and ``_high`` around each of its quantiles.

    Two ranks to either side of a quantile are enough, but they are a larger share of a smaller group.  So there are
    brackets for three sizes, and a group takes the narrowest that suit its own.  All are read off one sketch, since
    every further sketch would be built and shuffled on its own.
    """
    sizes = [WHOLE, 10 * WHOLE, 100 * WHOLE]
    margins = [max(2 / size, 4 / ACCURACY) for size in sizes]
    shares = [min(max(p + d, 0.0), 1.0) for margin in margins for d in (-margin, margin) for p in probs.values()]
    sketched = vals.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.percentile_approx(value, shares, ACCURACY).alias("_at"))
    first = F.lit(1)
    for i, size in enumerate(sizes):
        first = F.when(F.col("n") > size, 2 * i * len(probs) + 1).otherwise(first)
    return sketched.select(
        *keys, "n", F.slice("_at", first, len(probs)).alias("_low"), F.slice("_at", first + len(probs), len(probs)).alias("_high")
    )


def _selected(vals: DataFrame, groups: DataFrame, keys: Sequence[str], value: str, probs: Mapping[str, float]) -> DataFrame:
    """Quantiles of every group by selection.

    ``groups`` has a bracket around each quantile, from ``_low`` to ``_high``.
    Values within a bracket are counted one by one, those between two brackets
    together, before anything is shuffled.  The counts in order give exact ranks.
    ``_missed`` tells that a quantile lies outside its bracket.
    """
    v, g = vals.alias("v"), groups.alias("g")
    x, n_probs = F.col(f"v.{value}"), len(probs)
    inside, below = F.col("g.n") <= WHOLE, []
    for i in range(n_probs):
        low, high = F.col("g._low")[i], F.col("g._high")[i]
        inside = inside | x.between(low, high)
        below.append(F.when(high < x, high))
    between = F.greatest(*below) if n_probs > 1 else below[0]
    counted = (
        v.join(g, _keys_equal("v", "g", keys))
        .select(*[F.col(f"v.{k}").alias(k) for k in keys], F.when(inside, x).otherwise(between).alias("_x"), (~inside).alias("_gap"))
        .groupBy(*keys, "_x", "_gap").agg(F.count(F.lit(1)).alias("_count"))
    )
    group = Window.partitionBy(*keys)
    order = group.orderBy("_x", "_gap").rowsBetween(Window.unboundedPreceding, 0)
    ranked = counted.select("*", F.sum("_count").over(order).alias("_end"), F.sum("_count").over(group).alias("n"))
    aggs, missed = [F.max("n").alias("n")], F.lit(False)
    for name, p in probs.items():
        for end, rank in (("lo", F.floor(_position(p))), ("hi", F.ceil(_position(p)))):
            here = (F.col("_end") - F.col("_count") <= rank) & (rank < F.col("_end"))
            missed = missed | (here & F.col("_gap"))
            aggs.append(F.max(F.when(here, F.col("_x"))).alias(f"_{name}_{end}"))
    picked = ranked.groupBy(*keys).agg(*aggs, F.bool_or(missed).alias("_missed"))
    return _interpolated(picked, keys, probs, ["_missed"])


def stored_quantiles(vals: DataFrame, keys: Sequence[str], value: str, probs: Mapping[str, float]) -> DataFrame:
    """Exact quantiles per group of a stored table of non-null, non-NaN doubles.

    A sketch of each group brackets its quantiles, and only the values in the
    brackets are sorted.  The few groups whose size or sketch does not allow
    that make the whole table take the ranking path of :func:`group_ranks`.
    """
    keys = list(keys)
    groups = materialize(_brackets(vals, keys, value, probs))
    n_groups, largest = groups.agg(F.count(F.lit(1)), F.coalesce(F.max("n"), F.lit(0))).first()
    groups = F.broadcast(groups) if n_groups <= BROADCAST_ROWS else groups
    if largest <= SELECTED_UP_TO:
        chosen = materialize(_selected(vals, groups, keys, value, probs))
        if largest <= WHOLE or chosen.where("_missed").isEmpty():
            return chosen.drop("_missed")
    return quantiles_from_ranks(group_ranks(vals, keys, value, stored=True), keys, value, probs)


def _position(p: float) -> Column:
    return (F.col("n") - 1).cast("double") * F.lit(float(p))


def quantiles_from_ranks(
    ranked: DataFrame, keys: Sequence[str], value: str, probs: Mapping[str, float]
) -> DataFrame:
    """Linearly interpolated quantiles (position ``(n-1)p`` of the sorted values) per group."""
    keys = list(keys)
    wanted = F.lit(False)
    aggs = [F.max("n").alias("n")]
    for name, p in probs.items():
        lo, hi = F.floor(_position(p)), F.ceil(_position(p))
        wanted = wanted | (F.col("rank") == lo) | (F.col("rank") == hi)
        aggs.append(F.max(F.when(F.col("rank") == lo, F.col(value))).alias(f"_{name}_lo"))
        aggs.append(F.max(F.when(F.col("rank") == hi, F.col(value))).alias(f"_{name}_hi"))
    return _interpolated(ranked.where(wanted).groupBy(*keys).agg(*aggs), keys, probs)


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value: str, probs: Mapping[str, float]
) -> DataFrame:
    """Exact quantiles per group over the non-null values; groups without values are absent."""
    keys = list(keys)
    v = F.col(value).cast("double")
    vals = materialize(df.select(*keys, v.alias(value)).where(v.isNotNull() & ~F.isnan(v)))
    return stored_quantiles(vals, keys, value, probs)


def box_stats(
    df: DataFrame, keys: Sequence[str], value: str, *, with_mean: bool = False
) -> DataFrame:
    """Box-plot statistics per group of ``df``.

    ``n`` counts non-null values; ``q1``, ``median`` and ``q3`` are linearly
    interpolated quantiles; ``whisker_lo`` is the smallest value at or above
    ``q1 - 1.5 IQR`` but never above ``q1``, ``whisker_hi`` the largest value at
    or below ``q3 + 1.5 IQR`` but never below ``q3``.  Groups whose values are
    all NULL keep a row with ``n = 0`` and NULL statistics.
    """
    keys = list(keys)
    v = F.col(value)
    # counts, ranks and the range sampler all read the values; compute df once
    clean = materialize(df.select(*keys, F.when(~F.isnan(v.cast("double")), v.cast("double")).alias(value)))
    count_aggs = [F.count(value).alias("n")]
    if with_mean:
        count_aggs.append(F.avg(value).alias("mean"))
    counts = clean.groupBy(*keys).agg(*count_aggs)

    vals = clean.where(F.col(value).isNotNull())
    quart = stored_quantiles(vals, keys, value, {"q1": 0.25, "median": 0.5, "q3": 0.75})
    fences = quart.select(
        *keys,
        "q1",
        "median",
        "q3",
        (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("_lo_fence"),
        (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("_hi_fence"),
    )
    # at most one row per counted group: broadcast when the group count allows, so the values are not shuffled
    r, f = vals.alias("r"), small_side(fences).alias("f")
    whiskers = (
        r.join(f, _keys_equal("r", "f", keys))
        .groupBy(*[F.col(f"r.{k}").alias(k) for k in keys])
        .agg(
            F.min(F.when(F.col(f"r.{value}") >= F.col("f._lo_fence"), F.col(f"r.{value}"))).alias("_wlo"),
            F.max(F.when(F.col(f"r.{value}") <= F.col("f._hi_fence"), F.col(f"r.{value}"))).alias("_whi"),
        )
    )
    stats = fences.join(whiskers, keys).select(
        *keys,
        "q1",
        "median",
        "q3",
        F.least("_wlo", "q1").alias("whisker_lo"),
        F.greatest("_whi", "q3").alias("whisker_hi"),
    )
    cols = [*keys, "n"] + (["mean"] if with_mean else [])
    return counts.join(stats, keys, "left").select(
        *cols, "q1", "median", "q3", "whisker_lo", "whisker_hi"
    )


def pooled_stats(df: DataFrame, keys: Sequence[str], value: str, probs: Mapping[str, float]) -> DataFrame:
    """``n``, ``mean`` and exact quantiles per group; all-NULL groups keep ``n = 0``."""
    keys = list(keys)
    v = F.col(value).cast("double")
    clean = materialize(df.select(*keys, F.when(~F.isnan(v), v).alias(value)))
    counts = clean.groupBy(*keys).agg(F.count(value).alias("n"), F.avg(value).alias("mean"))
    vals = clean.where(F.col(value).isNotNull())
    q = stored_quantiles(vals, keys, value, probs).drop("n")
    return counts.join(q, keys, "left")


def ecdf(df: DataFrame, keys: Sequence[str], value: str, *, unbiased: bool = False) -> DataFrame:
    """Empirical distribution curve per group over the non-null values.

    Values are sorted ascending and zero-based position ``i`` of ``n`` gets
    ``p = i / n`` with the last point forced to 1; with ``unbiased`` it gets
    ``p = i / (n - 1)``, which is NULL for a single value.  Tied values get
    consecutive positions.
    """
    ranked = group_ranks(df, keys, value)
    if unbiased:
        p = F.try_divide(F.col("rank").cast("double"), (F.col("n") - 1).cast("double"))
    else:
        p = F.when(F.col("rank") == F.col("n") - 1, F.lit(1.0)).otherwise(
            F.col("rank").cast("double") / F.col("n").cast("double")
        )
    return ranked.select(*keys, value, p.alias("p"))
