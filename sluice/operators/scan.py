"""Running aggregates that stay parallel when one group is huge.

A plain ``Window.partitionBy(g).orderBy(o)`` sends a whole group to one task.
A single landing file can hold a large share of all lines, so running sums
over a file's lines are computed in two levels instead:

1. rows are cut into blocks (``block`` expression; e.g. ``line_no div 4096``),
   and each (group, block) is scanned on its own, in parallel;
2. block totals -- one row per block, far fewer rows -- are scanned per group;
3. each row adds the total of all earlier blocks to its in-block value.

The result equals the one-level window for any blocking, as long as blocks
follow the order (a row in an earlier block sorts before every row of a later
block).  Block totals are a map-side partial aggregate of the input, so each
pass moves the rows through one shuffle only (the in-block window).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_COMBINE = {"sum": F.sum, "max": F.max, "min": F.min}


def running(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    block: Column,
    aggs: dict[str, tuple[str, str | Column, bool]],
) -> DataFrame:
    """Add running aggregates per ``group`` in ``order``.

    ``aggs`` maps an output column to ``(kind, value, inclusive)`` where kind is
    ``sum``, ``max`` or ``min``; ``inclusive`` says whether the row's own value
    counts.  Sums of no rows are 0; max/min of no rows are null.
    """
    group, order = list(group), list(order)
    blk = "_run_blk"
    d = df.withColumn(blk, block)
    part = [*group, blk]
    specs = {}
    for out, (kind, value, inclusive) in aggs.items():
        v = F.col(value) if isinstance(value, str) else value
        specs[out] = (_COMBINE[kind], v, inclusive, kind)
    # Block totals straight from the input: a partial aggregate, so only one
    # row per (task, block) crosses the network, not the rows themselves.
    totals = d.groupBy(*part).agg(*[f(v).alias(f"_bt_{o}") for o, (f, v, _, _) in specs.items()])
    wb = Window.partitionBy(*group).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    offs = totals.select(*part, *[f(f"_bt_{o}").over(wb).alias(f"_off_{o}") for o, (f, _, _, _) in specs.items()])
    w_incl = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    w_excl = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    for o, (f, v, inclusive, _) in specs.items():
        d = d.withColumn(f"_in_{o}", f(v).over(w_incl if inclusive else w_excl))
    # Null group keys are groups too.
    offs = offs.select(*[F.col(c).alias(f"_key_{c}") for c in part], *[f"_off_{o}" for o in specs])
    same = [F.col(c).eqNullSafe(F.col(f"_key_{c}")) for c in part]
    d = d.join(offs, same).drop(*[f"_key_{c}" for c in part])
    for o, (_, _, _, kind) in specs.items():
        a, b = F.col(f"_off_{o}"), F.col(f"_in_{o}")
        if kind == "sum":
            res = F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))
        elif kind == "max":
            res = F.greatest(a, b)
        else:
            res = F.least(a, b)
        d = d.withColumn(o, res).drop(f"_off_{o}", f"_in_{o}")
    return d.drop(blk)


def kth_smallest(
    values: DataFrame,
    group: Sequence[str],
    value: str,
    ranks: dict[str, Column],
    block_width: float = 4096,
) -> DataFrame:
    """The k-th smallest ``value`` per group, for several k at once.

    ``ranks`` maps an output column to a 1-based rank expression over the
    group's row count ``n``.  Values are first counted per (group, value) with
    map-side partial aggregation, so a group of many equal values shrinks to a
    single row; running counts then use the blocked scan above.  Returns one row
    per group with ``n`` and one column per rank.
    """
    group = list(group)
    counts = values.groupBy(*group, value).agg(F.count(F.lit(1)).alias("_cnt"))
    sizes = counts.groupBy(*group).agg(F.sum("_cnt").alias("n"))
    cum = running(
        counts,
        group,
        [value],
        F.floor(F.col(value) / F.lit(block_width)),
        {"_cum": ("sum", "_cnt", True)},
    )
    sizes = sizes.select(*[F.col(c).alias(f"_key_{c}") for c in group], "n")
    same = [F.col(c).eqNullSafe(F.col(f"_key_{c}")) for c in group]
    cum = cum.join(sizes, same).drop(*[f"_key_{c}" for c in group])
    picks = []
    for out, rank in ranks.items():
        picks.append(F.min(F.when(F.col("_cum") >= rank, F.col(value))).alias(out))
    return cum.groupBy(*group, "n").agg(*picks)
