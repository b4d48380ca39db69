"""Running aggregates along each actor's timeline, with busy timelines spread over many tasks.

A window partitioned by actor alone puts every event of an actor into one task;
one farming account holding a third of the log would then be a third of the job
in a single task. So the timeline of an actor with more than ``slice_rows``
events is cut into time slices of about that many events each:

1. a window partitioned by (actor, slice) computes the running value inside the
   slice; an ordinary actor has a single slice, and is done;
2. the totals of busy actors' slices get a running value over the slices before
   each one;
3. these are joined back on (actor, slice) and combined.

Only associative, order-independent combinations are used (sum and max), so the
result equals a window over the whole timeline. The big input is shuffled once,
by (actor, slice); the rest moves totals of busy actors only, about one row for
``slice_rows`` events. An output stays hash partitioned by (actor, slice), so a
later running aggregate over the same ``time_bucket`` column reuses the
partitioning without another shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..plans.workspace import cut_lineage

BUCKET = "time_bucket"
#: The list of busy keys is broadcast up to this length, and joined by a shuffle beyond it.
MOST_BROADCAST_KEYS = 1_000_000


@dataclass(frozen=True)
class Running:
    """One running value: ``name`` = ``kind`` of ``value`` over rows up to and including this one.

    ``kind`` is ``"sum"`` or ``"max"`` (nulls are ignored by both). With
    ``total`` set, the column ``total`` also receives the aggregate over the
    whole timeline of the key.
    """

    name: str
    kind: str
    value: Column
    total: str | None = None


def _agg(kind: str, col: Column) -> Column:
    if kind == "sum":
        return F.sum(col)
    if kind == "max":
        return F.max(col)
    raise ValueError(f"unsupported running aggregate {kind!r}")


def with_time_bucket(df: DataFrame, keys: Sequence[str], slice_rows: int, ts_col: str = "ts_ms") -> DataFrame:
    """Add ``time_bucket``, the slice of a busy key's row and null for other keys, unless the table already has it."""
    if BUCKET in df.columns:
        return df
    ts = F.col(ts_col)
    slices = F.ceil(F.col("_n") / F.lit(slice_rows))
    busy = cut_lineage(
        df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), (F.max(ts) - F.min(ts) + 1).alias("_span"))
        .filter(F.col("_n") > slice_rows)
        .select(*keys, F.ceil(F.col("_span") / slices).alias("_width"))
    )
    if busy.count() <= MOST_BROADCAST_KEYS:
        busy = F.broadcast(busy)
    return df.join(busy, list(keys), "left").select(*df.columns, F.floor(ts / F.col("_width")).cast("long").alias(BUCKET))


def running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    specs: Sequence[Running],
    slice_rows: int,
    ts_col: str = "ts_ms",
) -> DataFrame:
    """Add one column per spec holding its running value along ``order`` within ``keys``.

    ``order`` must start with ``ts_col`` (or anything ordered like it), so that the
    time slice is a prefix of the order. Keys and times must not be null.
    """
    keys = list(keys)
    df = with_time_bucket(df, keys, slice_rows, ts_col)
    rows = df.select("*", *[s.value.alias(f"__v_{s.name}") for s in specs])

    whole_slice = Window.partitionBy(*keys, BUCKET)
    so_far = whole_slice.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = rows.select(
        "*",
        *[_agg(s.kind, F.col(f"__v_{s.name}")).over(so_far).alias(f"__l_{s.name}") for s in specs],
        *[_agg(s.kind, F.col(f"__v_{s.name}")).over(whole_slice).alias(f"__w_{s.name}") for s in specs if s.total],
    )

    per_slice = rows.filter(F.col(BUCKET).isNotNull()).groupBy(*keys, BUCKET).agg(
        *[_agg(s.kind, F.col(f"__v_{s.name}")).alias(f"__t_{s.name}") for s in specs]
    )
    before = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    offsets = per_slice.select(
        *keys, BUCKET,
        *[_agg(s.kind, F.col(f"__t_{s.name}")).over(before).alias(f"__o_{s.name}") for s in specs],
        *[_agg(s.kind, F.col(f"__t_{s.name}")).over(whole).alias(f"__a_{s.name}") for s in specs if s.total],
    )

    out = []
    for s in specs:
        inside, earlier = F.col(f"__l_{s.name}"), F.col(f"__o_{s.name}")
        if s.kind == "sum":
            combined = F.coalesce(inside, F.lit(0)) + F.coalesce(earlier, F.lit(0))
        else:
            combined = F.greatest(inside, earlier)
        out.append(combined.alias(s.name))
        if s.total:
            out.append(F.coalesce(f"__a_{s.name}", f"__w_{s.name}").alias(s.total))
    return local.join(offsets, [*keys, BUCKET], "left").select(*df.columns, *out)
