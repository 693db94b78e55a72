"""Global positions, running sums and looks at neighbouring rows without funnelling rows through one task.

A window without ``partitionBy`` (or one partitioned by a hot key) sends every
row of the window through a single task. Here the rows are range-partitioned
on the full ordering instead, so each task holds one contiguous slice:

1. ``repartitionByRange`` + ``sortWithinPartitions`` on the ordering;
2. ``monotonically_increasing_id`` then encodes (slice number, position in slice);
3. a per-slice row count (one row per slice) gives each slice its start offset
   through a running sum over that tiny table, broadcast back by slice number.

The tagged rows are materialized once (a reliable checkpoint in the shared
folder) before they are counted and numbered: range bounds come from sampling, so two separate range
shuffles of the same rows could cut the slices differently.

Running sums and the last or next value of a group work alike: each slice is
handled by itself, and what it needs from the slices beside it comes from one
summary row per slice.

The broadcast side has one or two rows per shuffle partition, so its size is
bounded by the partition count, not by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewarden.session import checkpoint_ready, shared_folder

_SLICE_BITS = 33
_LOCAL_MASK = (1 << _SLICE_BITS) - 1


def _slices(df: DataFrame, num_slices: int | None) -> int:
    if num_slices:
        return num_slices
    conf = df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")
    return max(1, int(conf))


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and reuse the result, kept as a reliable checkpoint in the shared folder."""
    shared_folder(df.sparkSession)
    checkpoint_ready(df.sparkSession)
    return df.checkpoint(eager=True)


def _sliced(df: DataFrame, order: list[Column], num_slices: int | None) -> DataFrame:
    """The rows in contiguous slices of ``order``, with ``_slice`` and their place ``_local`` in it; kept as a checkpoint."""
    # A hash of the whole row breaks ties, so rows sharing a hot ordering value
    # but differing elsewhere are cut across slices. It depends only on the row,
    # so a recomputed map task sends every row to the same slice again.
    full_order = order + [F.col("_tie").asc()]
    return materialize(
        df.withColumn("_tie", F.xxhash64(*[F.col(c) for c in df.columns]))
        .repartitionByRange(_slices(df, num_slices), *full_order)
        .sortWithinPartitions(*full_order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_slice", F.shiftright(F.col("_mid"), _SLICE_BITS))
        .withColumn("_local", F.col("_mid").bitwiseAND(F.lit(_LOCAL_MASK)))
        .drop("_mid", "_tie")
    )


def with_position(
    df: DataFrame,
    order: list[Column],
    name: str = "position",
    start: int = 0,
    num_slices: int | None = None,
) -> DataFrame:
    """Add ``name`` = start + 0-based position of the row in ``order`` (bigint, no gaps).

    Rows equal in every ordering column get distinct positions in an arbitrary
    order among themselves.
    """
    tagged = _sliced(df, order, num_slices)
    counts = tagged.groupBy("_slice").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_slice", _sum_before("_n").alias("_offset"))
    return (
        tagged.join(F.broadcast(offsets), "_slice")
        .withColumn(name, (F.lit(start) + F.col("_offset") + F.col("_local")).cast("bigint"))
        .drop("_slice", "_local", "_offset")
    )


def _sum_before(column: str) -> Column:
    """Sum of a column over all earlier slices, for tables with one row per slice."""
    before = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(column).over(before), F.lit(0))


def with_running_sums(
    df: DataFrame, order: list[Column], columns: list[str], num_slices: int | None = None
) -> DataFrame:
    """Replace each of ``columns`` by its sum over all rows up to this one in ``order``."""
    tagged = _sliced(df, order, num_slices)
    totals = tagged.groupBy("_slice").agg(*[F.sum(c).alias(f"_total_{c}") for c in columns])
    before = totals.select("_slice", *[_sum_before(f"_total_{c}").alias(f"_before_{c}") for c in columns])
    so_far = Window.partitionBy("_slice").orderBy("_local").rowsBetween(Window.unboundedPreceding, 0)
    sums = {c: F.sum(c).over(so_far) + F.col(f"_before_{c}") for c in columns}
    return tagged.join(F.broadcast(before), "_slice").select(*[sums.get(c, F.col(c)).alias(c) for c in df.columns])


def with_last(
    df: DataFrame, group: str, order: list[Column], value: str, name: str, num_slices: int | None = None
) -> DataFrame:
    """Add ``name``: the last non-null ``value`` of the same group at or before this row in ``order``.

    This is an as-of join of rows that carry a value with rows that don't, once
    both are in one table. A group may run over many slices: each slice hands on
    the last value of the group it ends with.
    """
    tagged = _sliced(df, [F.col(group).asc_nulls_first(), *order], num_slices)
    so_far = Window.partitionBy("_slice", group).orderBy("_local").rowsBetween(Window.unboundedPreceding, 0)
    filled = tagged.withColumn(name, F.last(value, ignorenulls=True).over(so_far))
    place = F.col("_local")
    ends = tagged.groupBy("_slice").agg(F.min_by(group, place).alias("first"), F.max_by(group, place).alias("last"))
    last_values = (
        tagged.where(F.col(value).isNotNull())
        .groupBy("_slice")
        .agg(F.max_by(F.struct(F.col(group).alias("group"), F.col(value).alias("value")), place).alias("given"))
    )
    ends = ends.join(last_values, "_slice", "left")
    given = F.when(F.col("given.group").eqNullSafe(F.col("last")), F.col("given.value"))
    asked_and_given = F.array(
        F.struct(F.lit(0).alias("gives"), F.col("first").alias("_group"), F.when(F.lit(False), given).alias("value")),
        F.struct(F.lit(1).alias("gives"), F.col("last").alias("_group"), given.alias("value")),
    )
    earlier = Window.partitionBy("_group").orderBy("_slice", "gives").rowsBetween(Window.unboundedPreceding, 0)
    carried = (
        ends.select("_slice", F.inline(asked_and_given))
        .withColumn("_carried", F.last("value", ignorenulls=True).over(earlier))
        .where("gives = 0")
        .select(F.col("_slice").alias("_to"), "_group", "_carried")
    )
    continues = (F.col("_slice") == F.col("_to")) & F.col(group).eqNullSafe(F.col("_group"))
    return (
        filled.join(F.broadcast(carried), continues, "left")
        .withColumn(name, F.coalesce(F.col(name), F.col("_carried")))
        .drop("_slice", "_local", "_to", "_group", "_carried")
    )


def with_next(
    df: DataFrame,
    group: list[str],
    order: list[Column],
    carry: list[str],
    num_slices: int | None = None,
) -> DataFrame:
    """Add ``next_<c>`` for each ``carry`` column: its value in the next row of the same group.

    Inside a slice that is the row below; the last row of a slice looks at the
    first one of the next slice.
    """
    tagged = _sliced(df, [F.col(g).asc_nulls_first() for g in group] + order, num_slices)
    row = F.struct(F.struct(*group).alias("group"), *carry)
    firsts = tagged.groupBy("_slice").agg(F.min_by(row, F.col("_local")).alias("_row"))
    below = firsts.select("_slice", F.lead("_row").over(Window.orderBy("_slice")).alias("_beyond"))
    inside = F.lead(row).over(Window.partitionBy("_slice").orderBy("_local"))
    out = tagged.withColumn("_inside", inside).join(F.broadcast(below), "_slice")
    out = out.withColumn("_next", F.coalesce("_inside", "_beyond"))
    same_group = F.col("_next.group").eqNullSafe(F.struct(*group))
    for c in carry:
        out = out.withColumn(f"next_{c}", F.when(same_group, F.col(f"_next.{c}")))
    return out.drop("_slice", "_local", "_inside", "_beyond", "_next")
