"""Ordered per-entity history without putting an entity in a single task.

Feature jobs need, for every row of an entity (a pitcher, team or batter),
sums over that entity's earlier rows: the previous ``n`` rows, all earlier
rows, the previous row, or every row in a trailing time range.  The plain
way is a window partitioned by the entity, which sends every row of an entity
to one task.  That moves each row once and is what entities of up to
``WINDOW_ROWS`` rows get.  A hotter entity (a placeholder batter id, say) would
serialise the job, so its frames are expressed through prefix sums:

1. The order key is cut into ranges ("chunks") at approximate quantiles, so
   each ``(entity, chunk)`` group holds at most about ``1 / n_chunks`` of the
   rows, however many rows one entity has.
2. Inside each group a window computes local row numbers and running sums.
3. Per-group totals (a table of entities x chunks) are summed across chunks
   with a small window to give each group its offset, joined back.
4. A frame ``[i - n, i - 1]`` is ``P[i - 1] - P[i - n - 1]``; ``P[i - 1]`` is
   ``P[i]`` minus the current row, and ``P[i - n - 1]`` is an equi-join on
   ``(entity, position)``, which spreads evenly over the cluster.
5. A time range ``[lo, t]`` is ``P(<= t) - P(< lo)``: the data row's own
   running sum over a RANGE frame, minus that of a probe row sorted in at
   the lower bound.

Integer measures stay exact (64-bit sums).  Double measures carry rounding of
the order of the prefix magnitude times machine epsilon.
"""

from __future__ import annotations

import math
import uuid

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType

from dugout.functions.columns import q
from dugout.session import checkpoint_root

LEAST_CHUNKS = 64
WINDOW_ROWS = 200_000


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared checkpoint folder and read it back.

    The ordered-history operators read their input several times (cut
    points, windows, totals) and join derived tables back onto themselves;
    without this every use would recompute the whole upstream plan.  A
    written table also cuts the lineage, so a lost executor does not force
    a recomputation from the raw tables, and later reads prune columns.
    (``Dataset.checkpoint`` would compute the plan twice: once to count and
    once to write.)
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/tables/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def time_key(c: Column, dtype) -> Column:
    """A strictly increasing 64-bit number for a date or timestamp column."""
    if isinstance(dtype, TimestampNTZType):
        return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), c)
    if isinstance(dtype, TimestampType):
        return F.unix_micros(c)
    if isinstance(dtype, DateType):
        return F.unix_date(c).cast("long")
    if isinstance(dtype, NumericType):
        return c
    raise TypeError(f"cannot order history by a column of type {dtype}")


def chunk_bounds(df: DataFrame, key: str, n_chunks: int) -> list[float]:
    """Approximate quantiles of ``key`` that cut it into about ``n_chunks`` ranges.

    Only the ``n_chunks - 1`` cut points reach the driver.  Ranks are off by a
    quarter of a range at most, so that neighbouring cut points differ.
    """
    if n_chunks <= 1:
        return []
    probs = [i / n_chunks for i in range(1, n_chunks)]
    cuts = df.approxQuantile(key, probs, min(0.001, 0.25 / n_chunks))
    return sorted(set(float(c) for c in cuts if c is not None))


def chunk_of(df: DataFrame, name: str, bounds: list[float], out: str = "_chunk") -> DataFrame:
    """Add ``out``: how many cut points are ``<= name``; monotone in the value.

    Spark ML's ``Bucketizer`` searches the cut points, so there can be any
    number.  NULL comes first in an ascending order and goes to chunk 0; NaN
    comes last.
    """
    if not bounds:
        return df.withColumn(out, F.lit(0))
    splits = [-math.inf] + list(bounds) + [math.inf]
    keyed = df.withColumn(f"{out}_key", F.coalesce(F.col(q(name)).cast("double"), F.lit(-math.inf)))
    search = Bucketizer(splits=splits, inputCol=f"{out}_key", outputCol=f"{out}_d", handleInvalid="keep")
    return search.transform(keyed).withColumn(out, F.col(f"{out}_d").cast("int")).drop(f"{out}_d", f"{out}_key")


def chunks_for(rows: int, rows_per_chunk: int = 1_000_000) -> int:
    """How many chunks to cut an order into: one per ``rows_per_chunk`` rows, and a few dozen at least."""
    return max(LEAST_CHUNKS, -(-rows // rows_per_chunk))


def row_ranks(df: DataFrame, by: list[str], order: list[str], out: str = "rank") -> DataFrame:
    """Number the rows of each group from 1, in ascending ``order``.

    Spark sorts the rows by ranges of group and order together, so a group of
    any size spreads over many tasks.  Rows are numbered within each range, and
    only the sizes of the ranges are added up.  ``by`` must not be NULL.
    """
    placed = materialize(df.repartitionByRange(*by, *order).sortWithinPartitions(*by, *order)
                         .withColumn("_at", F.monotonically_increasing_id()))
    # The upper bits of the id are the range's number, the lower 33 the place in it.
    placed = placed.withColumn("_range", F.shiftright("_at", 33))
    earlier = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy(*by, "_range").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_size")).select(
        *by, "_range", "_first", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"))
    rank = F.col("_before") + F.col("_at") - F.col("_first") + 1
    return placed.join(sizes, [*by, "_range"]).select(*[F.col(q(c)) for c in df.columns], rank.cast("int").alias(out))


def prefix_sums(df: DataFrame, entity: list[str], order: list[Column],
                measures: dict[str, Column], chunk_key: Column,
                n_chunks: int | None = None, bounds: list[float] | None = None,
                pos_col: str = "_pos", range_frame: bool = False,
                materialize_input: bool = True) -> DataFrame:
    """Add a 0-based position within the entity and inclusive prefix sums.

    ``order`` must be a total order inside each entity for positions to be
    deterministic, and ``chunk_key`` a numeric column that is non-decreasing
    in that order.  Each measure ``m`` becomes a column ``m`` holding the sum
    of the measure over the entity's rows up to and including this one;
    NULL measure values count as 0.  The order is cut into ``n_chunks``
    ranges, by default as many as the number of rows asks for.  With ``range_frame`` (a single order
    column) rows with equal order values are peers and all count, and no
    position is added.  Entity values must not be NULL.  Set
    ``materialize_input`` to False when ``df`` is a plain table scan, which
    is cheaper to read twice than to copy.
    """
    d = df.withColumn("_ck", chunk_key)
    if materialize_input:
        d = materialize(d)
    if bounds is None:
        bounds = chunk_bounds(d, "_ck", n_chunks or chunks_for(d.count()))
    d = chunk_of(d, "_ck", bounds).drop("_ck")
    d = d.select("*", *[F.coalesce(c, F.lit(0)).alias(f"_v_{m}") for m, c in measures.items()])
    local = Window.partitionBy(*entity, "_chunk").orderBy(*order)
    if range_frame:
        running = local.rangeBetween(Window.unboundedPreceding, Window.currentRow)
        extra = []
    else:
        running = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        extra = [(F.row_number().over(local) - 1).alias("_lpos")]
    d = d.select("*", *extra, *[F.sum(f"_v_{m}").over(running).alias(f"_l_{m}") for m in measures])

    totals = d.groupBy(*entity, "_chunk").agg(
        F.count(F.lit(1)).alias("_t_n"),
        *[F.sum(f"_v_{m}").alias(f"_t_{m}") for m in measures])
    before = Window.partitionBy(*entity).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *entity, "_chunk",
        F.coalesce(F.sum("_t_n").over(before), F.lit(0)).alias("_o_n"),
        *[F.coalesce(F.sum(f"_t_{m}").over(before), F.lit(0)).alias(f"_o_{m}") for m in measures])

    out = d.join(offsets, [*entity, "_chunk"], "inner")
    internal = {"_chunk", "_o_n", "_lpos"} | {f"_{p}_{m}" for m in measures for p in ("v", "l", "o")}
    cols = [F.col(q(c)) for c in out.columns if c not in internal and c not in measures]
    if not range_frame:
        cols.append((F.col("_lpos") + F.col("_o_n")).cast("long").alias(pos_col))
    cols += [(F.col(f"_l_{m}") + F.col(f"_o_{m}")).alias(m) for m in measures]
    return out.select(*cols)


def by_length(df: DataFrame, entity: list[str], materialize_input: bool = True) -> tuple[DataFrame, DataFrame | None]:
    """The rows of entities with at most ``WINDOW_ROWS`` rows, and those of all longer ones (None without any).

    The driver only gets the names of the longer ones, of which there is at
    most one per ``WINDOW_ROWS`` rows.  Rows with a NULL entity are dropped.
    """
    d = (materialize(df) if materialize_input else df).dropna(subset=entity)
    long_ones = d.groupBy(*entity).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > WINDOW_ROWS).select(*entity)
    found = long_ones.collect()
    if not found:
        return d, None
    listed = F.broadcast(df.sparkSession.createDataFrame(found, long_ones.schema))
    return d.join(listed, entity, "left_anti"), d.join(listed, entity, "left_semi").select(*[F.col(q(c)) for c in d.columns])


def _order_key(df: DataFrame, order: list[str]) -> tuple[list[Column], Column]:
    first = df.schema[order[0]].dataType
    return [F.col(o) for o in order], time_key(F.col(order[0]), first)


def trailing_sums(df: DataFrame, entity: list[str], order: list[str],
                  measures: dict[str, Column], frames: dict[str, int | None],
                  n_chunks: int | None = None, materialize_input: bool = True) -> DataFrame:
    """Sums of each measure over the previous rows of the same entity.

    ``frames`` maps a frame name to ``n`` (the previous ``n`` rows, the
    current row excluded) or ``None`` (every earlier row).  For frame ``f``
    and measure ``m`` the result has ``f__m``, the sum over the frame's
    non-NULL terms (NULL when there are none), and ``f__rows``, the number of
    rows in the frame.  Rows are ordered by ``order`` within ``entity``; the
    order must be total within an entity.  ``materialize_input=False`` is for
    inputs that are plain table scans.  With ``n_chunks`` the rows of every
    entity are cut into so many ranges, otherwise only those of long ones.
    """
    if not order:
        raise ValueError("trailing frames need an order")
    if n_chunks is None:
        short, long_ones = by_length(df, entity, materialize_input)
        out = _window_sums(short, entity, order, measures, frames)
        if long_ones is None:
            return out
        return out.unionByName(trailing_sums(long_ones, entity, order, measures, frames, chunks_for(long_ones.count())))
    cols, key = _order_key(df, order)
    parts: dict[str, Column] = {}
    for m, c in measures.items():
        parts[f"s_{m}"] = c
        parts[f"n_{m}"] = c.isNotNull().cast("long")
    p = prefix_sums(df, entity, cols, parts, key, n_chunks=n_chunks, materialize_input=materialize_input)
    p = p.select("*", *[a for m, c in measures.items() for a in (
        (F.col(f"s_{m}") - F.coalesce(c, F.lit(0))).alias(f"_prev_s_{m}"),
        (F.col(f"n_{m}") - c.isNotNull().cast("long")).alias(f"_prev_n_{m}"))])
    if any(n is not None for n in frames.values()):
        p = materialize(p)

    outputs = []
    for frame, n in frames.items():
        if n is None:
            outputs.append(F.col("_pos").alias(f"{frame}__rows"))
            outputs += [F.when(F.col(f"_prev_n_{m}") > 0, F.col(f"_prev_s_{m}")).alias(f"{frame}__{m}")
                        for m in measures]
            continue
        lookup = p.select(*entity, (F.col("_pos") + F.lit(n + 1)).alias("_pos"),
                          *[F.col(k).alias(f"_lk{n}_{k}") for k in parts])
        p = p.join(lookup, [*entity, "_pos"], "left")
        outputs.append(F.least(F.col("_pos"), F.lit(n)).alias(f"{frame}__rows"))
        for m in measures:
            s_ = F.col(f"_prev_s_{m}") - F.coalesce(F.col(f"_lk{n}_s_{m}"), F.lit(0))
            k_ = F.col(f"_prev_n_{m}") - F.coalesce(F.col(f"_lk{n}_n_{m}"), F.lit(0))
            outputs.append(F.when(k_ > 0, s_).alias(f"{frame}__{m}"))
    internal = set(parts) | {f"_prev_{x}_{m}" for m in measures for x in ("s", "n")} | {"_pos"}
    internal |= {f"_lk{n}_{k}" for n in frames.values() if n is not None for k in parts}
    return p.select(*[F.col(q(c)) for c in p.columns if c not in internal], *outputs)


def _window_sums(df: DataFrame, entity: list[str], order: list[str], measures: dict[str, Column],
                 frames: dict[str, int | None]) -> DataFrame:
    """:func:`trailing_sums` by windows that hold all rows of an entity."""
    rows = Window.partitionBy(*entity).orderBy(*order)
    earlier = F.row_number().over(rows).cast("long") - 1
    d = df.select("*", *[c.alias(f"_v_{m}") for m, c in measures.items()])
    outputs = []
    for frame, n in frames.items():
        over = rows.rowsBetween(Window.unboundedPreceding if n is None else -n, -1)
        outputs.append((earlier if n is None else F.least(earlier, F.lit(n))).alias(f"{frame}__rows"))
        outputs += [F.sum(f"_v_{m}").over(over).alias(f"{frame}__{m}") for m in measures]
    return d.select(*[F.col(q(c)) for c in df.columns], *outputs)


def previous_values(df: DataFrame, entity: list[str], order: list[str], columns: list[str],
                    offset: int = 1, prefix: str = "prev_",
                    n_chunks: int | None = None, materialize_input: bool = True) -> DataFrame:
    """Attach the values of ``columns`` from the entity's row ``offset`` positions earlier.

    The first ``offset`` rows of an entity get NULL (like ``lag``).
    """
    if n_chunks is None:
        short, long_ones = by_length(df, entity, materialize_input)
        rows = Window.partitionBy(*entity).orderBy(*order)
        out = short.select("*", *[F.lag(q(c), offset).over(rows).alias(prefix + c) for c in columns])
        if long_ones is None:
            return out
        return out.unionByName(previous_values(long_ones, entity, order, columns, offset, prefix, chunks_for(long_ones.count())))
    cols, key = _order_key(df, order)
    p = materialize(prefix_sums(df, entity, cols, {}, key, n_chunks=n_chunks,
                                materialize_input=materialize_input))
    lookup = p.select(*entity, (F.col("_pos") + F.lit(offset)).alias("_pos"),
                      *[F.col(c).alias(prefix + c) for c in columns])
    return p.join(lookup, [*entity, "_pos"], "left").drop("_pos")


def time_range_sums(df: DataFrame, entity: list[str], key: list[str], time_col: str,
                    lower: Column, measures: dict[str, Column], carry: list[str] | None = None,
                    n_chunks: int | None = None) -> DataFrame:
    """Per row, sums of measures over the entity's rows with ``lower <= time <= time``.

    ``key`` identifies rows uniquely.  Both ends are inclusive and the current
    row counts; rows sharing the current time count too.  Rows whose time or
    lower bound is NULL get no result.  Returns ``key``, the ``carry``
    columns of the row and one column per measure.

    The order key is ``2 t + 1`` for data rows and ``2 lo`` for one probe row
    per data row at its lower bound.  A running sum over a RANGE frame then
    gives, at a data row, every row at or before its time (ties included) and,
    at its probe, every row strictly before the lower bound; the frame sum is
    their difference.
    """
    carry = [c for c in (carry or []) if c not in key]
    dtype = df.schema[time_col].dataType
    base = df.filter(F.col(time_col).isNotNull() & lower.isNotNull())
    t = time_key(F.col(time_col), dtype)
    lo = time_key(lower, dtype)
    if n_chunks is None:
        short, long_ones = by_length(base, entity)
        out = _window_range_sums(short, entity, key, t, lo, measures, carry)
        if long_ones is None:
            return out
        return out.unionByName(time_range_sums(long_ones, entity, key, time_col, lower, measures, carry, chunks_for(2 * long_ones.count())))
    rest = [k for k in key if k not in entity]
    data = base.select(*entity, *rest, *carry, (t * 2 + 1).alias("_k"), F.lit(1).alias("_kind"),
                       *[F.coalesce(c, F.lit(0)).cast("long").alias(m) for m, c in measures.items()])
    probe = base.select(*entity, *rest, *[F.lit(None).cast(df.schema[c].dataType).alias(c) for c in carry],
                        (lo * 2).alias("_k"), F.lit(0).alias("_kind"),
                        *[F.lit(0).cast("long").alias(m) for m in measures])
    p = prefix_sums(data.unionByName(probe), entity, [F.col("_k")],
                    {f"c_{m}": F.col(m) for m in measures}, F.col("_k"), n_chunks=n_chunks, range_frame=True)
    return p.groupBy(*key).agg(
        *[F.max(F.when(F.col("_kind") == 1, F.col(c))).alias(c) for c in carry],
        *[(F.sum(F.when(F.col("_kind") == 1, F.col(f"c_{m}")))
           - F.sum(F.when(F.col("_kind") == 0, F.col(f"c_{m}")))).alias(m) for m in measures])


def _window_range_sums(df: DataFrame, entity: list[str], key: list[str], t: Column, lo: Column, measures: dict[str, Column],
                       carry: list[str]) -> DataFrame:
    """:func:`time_range_sums` by windows that hold all rows of an entity, for numeric times ``t`` and lower bounds ``lo``.

    Rows are dealt by entity before the probes are added, so each row moves once.
    """
    dealt = df.repartition(*entity)
    ends = F.array(F.struct((t * 2 + 1).alias("_k"), F.lit(1).alias("_kind")), F.struct((lo * 2).alias("_k"), F.lit(0).alias("_kind")))
    rows = dealt.select(*dict.fromkeys([*entity, *key, *carry]), *[F.coalesce(c, F.lit(0)).cast("long").alias(m) for m, c in measures.items()],
                        F.inline(ends))
    running = Window.partitionBy(*entity).orderBy("_k").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    is_row = F.col("_kind") == 1
    summed = rows.select("*", *[F.sum(F.when(is_row, F.col(m)).otherwise(0)).over(running).alias(f"_c_{m}") for m in measures])
    return summed.groupBy(*entity, *[k for k in key if k not in entity]).agg(
        *[F.max(F.when(is_row, F.col(c))).alias(c) for c in carry],
        *[F.sum(F.when(is_row, F.col(f"_c_{m}")).otherwise(-F.col(f"_c_{m}"))).alias(m) for m in measures]).select(*key, *carry, *measures)
