"""Column profiling: roles, encoders, equal-width bins, scaling, summaries,
exact and approximate quantiles, level counts and cross-tabulations.

Statistics that parameterise a row-level expression (minimum and maximum for
bins, mean and deviation for scaling, the two levels of a binary column) are
computed with one aggregate and reach the driver as a handful of numbers; the
row-level work stays on the executors.  Sets whose size grows with the data
(the sorted levels of a column, the values of a column for a quantile) stay
distributed.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, FloatType, NumericType)

from dugout.functions.bins import left_closed_bin, right_closed_bin, right_closed_edges
from dugout.functions.columns import col
from dugout.operators.history import materialize, prefix_sums

CONTINUOUS_MIN_LEVELS = 5


def clean(df: DataFrame, name: str) -> Column:
    """The column with NaN read as NULL (floating columns only)."""
    c = col(name)
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        return F.when(~F.isnan(c), c)
    return c


def is_numeric(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, NumericType)


def column_roles(df: DataFrame, columns: list[str], min_levels: int = CONTINUOUS_MIN_LEVELS) -> DataFrame:
    """Per column: distinct non-NULL values, role and whether it is binary.

    A column is ``continuous`` when it has a numeric type and more than
    ``min_levels`` distinct values, else ``categorical``.  All counts come
    from one aggregate.
    """
    if not columns:
        return df.sparkSession.createDataFrame([], "column_name string, n_distinct bigint, role string, is_binary boolean")
    counts = df.agg(*[F.count_distinct(clean(df, c)).alias(f"c{i}") for i, c in enumerate(columns)])
    numeric = {c: is_numeric(df, c) for c in columns}
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").cast("long").alias("n_distinct"),
                              F.lit(numeric[c]).alias("numeric"))
                     for i, c in enumerate(columns)])
    long = counts.select(F.inline(rows))
    return long.select(
        "column_name", "n_distinct",
        F.when(F.col("numeric") & (F.col("n_distinct") > min_levels), F.lit("continuous"))
        .otherwise(F.lit("categorical")).alias("role"),
        (F.col("n_distinct") == 2).alias("is_binary"))


def roles_of(df: DataFrame, columns: list[str], min_levels: int = CONTINUOUS_MIN_LEVELS) -> dict[str, dict]:
    """Role profile as a small dictionary ``{column: {"n_distinct", "role", "is_binary"}}``."""
    rows = column_roles(df, columns, min_levels).collect()
    return {r["column_name"]: {"n_distinct": r["n_distinct"], "role": r["role"],
                               "is_binary": r["is_binary"]} for r in rows}


def binary_levels(df: DataFrame, name: str) -> tuple | None:
    """The two distinct non-NULL values of a column in sorted order, or None."""
    c = clean(df, name)
    row = df.agg(F.count_distinct(c).alias("k"), F.min(c).alias("lo"), F.max(c).alias("hi")).collect()[0]
    if row["k"] != 2:
        return None
    return row["lo"], row["hi"]


def binary_encode(df: DataFrame, name: str, out: str = "code") -> DataFrame:
    """Add ``out``: 0 for the smaller and 1 for the larger of exactly two levels.

    Numbers compare by value and strings by code point.  NULL stays NULL; a
    column with any other number of levels is not encoded (``out`` is NULL).
    """
    levels = binary_levels(df, name)
    if levels is None:
        return df.withColumn(out, F.lit(None).cast("int"))
    c = clean(df, name)
    return df.withColumn(out, F.when(c.isNotNull(), (c == F.lit(levels[1])).cast("int")))


def sorted_levels(df: DataFrame, name: str, index: str = "code") -> DataFrame:
    """Distinct non-NULL levels of a column with their 0-based rank in sorted order.

    The levels stay distributed: they are sorted by ranges and numbered within
    each range, and only the ranges' sizes are added up.  They are written
    once, so that Spark knows their size when it joins them to rows.
    """
    levels = df.select(clean(df, name).alias("level")).filter(F.col("level").isNotNull()).distinct()
    placed = materialize(levels.repartitionByRange("level").sortWithinPartitions("level")
                         .select("level", F.monotonically_increasing_id().alias("_at")))
    # The upper bits of the id are the range's number, the lower 33 the place in it.
    placed = placed.select("level", F.shiftright("_at", 33).alias("_range"), F.col("_at").bitwiseAND(2 ** 33 - 1).alias("_place"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy("_range").agg(F.count(F.lit(1)).alias("_size")).select(
        "_range", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"))
    return materialize(placed.join(sizes, "_range").select("level", (F.col("_before") + F.col("_place")).cast("int").alias(index)))


def label_encode(df: DataFrame, name: str, out: str = "code") -> DataFrame:
    """Add ``out``: the rank 0..k-1 of the row's level among the sorted distinct levels."""
    codes = sorted_levels(df, name, out)
    keyed = df.withColumn("_level", clean(df, name))
    return keyed.join(codes.withColumnRenamed("level", "_level"), "_level", "left").drop("_level")


def min_max(df: DataFrame, name: str) -> tuple[float | None, float | None]:
    c = clean(df, name)
    row = df.agg(F.min(c).alias("lo"), F.max(c).alias("hi")).collect()[0]
    return row["lo"], row["hi"]


def bins_left(df: DataFrame, name: str, out: str = "bin", n: int = 10) -> DataFrame:
    """Ten (``n``) equal-width left-closed bins numbered 1..n, the maximum in n+1."""
    lo, hi = min_max(df, name)
    if lo is None:
        return df.withColumn(out, F.lit(None).cast("int"))
    x = clean(df, name).cast("double")
    return df.withColumn(out, left_closed_bin(x, F.lit(float(lo)), F.lit(float(hi)), n))


def bins_right(df: DataFrame, name: str, out: str = "bin", n: int = 10,
               with_edges: bool = True) -> DataFrame:
    """Ten (``n``) equal-width right-closed bins numbered 0..n-1, with their edges."""
    lo, hi = min_max(df, name)
    if lo is None:
        d = df.withColumn(out, F.lit(None).cast("int"))
        if with_edges:
            d = d.withColumn("lower", F.lit(None).cast("double")).withColumn("upper", F.lit(None).cast("double"))
        return d
    x = clean(df, name).cast("double")
    lo_c, hi_c = F.lit(float(lo)), F.lit(float(hi))
    d = df.withColumn(out, right_closed_bin(x, lo_c, hi_c, n))
    if with_edges:
        lower, upper = right_closed_edges(F.col(out), lo_c, hi_c, n)
        d = d.withColumn("lower", lower).withColumn("upper", upper)
    return d


def standard_scale(df: DataFrame, columns: list[str]) -> DataFrame:
    """Replace each column by ``(x - mean) / population deviation`` (0 when the deviation is 0)."""
    stats = df.agg(*[F.avg(clean(df, c)).alias(f"m{i}") for i, c in enumerate(columns)],
                   *[F.stddev_pop(clean(df, c)).alias(f"s{i}") for i, c in enumerate(columns)]).collect()[0]
    out = df
    for i, c in enumerate(columns):
        mean, sd = stats[f"m{i}"], stats[f"s{i}"]
        x = clean(df, c).cast("double")
        if mean is None:
            scaled = F.lit(None).cast("double")
        elif sd is None or sd == 0:
            scaled = F.when(x.isNotNull(), F.lit(0.0))
        else:
            scaled = (x - F.lit(float(mean))) / F.lit(float(sd))
        out = out.withColumn(c, scaled)
    return out


def _long_values(df: DataFrame, columns: list[str], group: list[str] | None = None) -> DataFrame:
    """Numeric columns stacked as ``(group..., column_name, v)`` with NULL and NaN removed."""
    group = group or []
    items = F.array(*[F.struct(F.lit(c).alias("column_name"), clean(df, c).cast("double").alias("v"))
                      for c in columns])
    return (df.select(*[col(g).alias(g) for g in group], F.inline(items))
            .filter(F.col("v").isNotNull() & ~F.isnan("v")))


def exact_quantiles(values: DataFrame, group: list[str], probs: list[float]) -> DataFrame:
    """Exact quantiles with linear interpolation between order statistics.

    ``values`` has the group columns and a double column ``v`` (no NULLs).
    For ``n`` values and probability ``p`` the position is ``h = p (n - 1)``
    and the result interpolates between the values at ranks ``floor(h)`` and
    ``ceil(h)``.  The values are counted per distinct value, numbered by
    cumulative counts in value order (distributed, see
    :func:`dugout.operators.history.prefix_sums`), and only the rows holding a
    requested rank are kept.  Returns ``(group..., probability, value)``.
    """
    keys = group or ["_all"]
    if not group:
        values = values.withColumn("_all", F.lit(0))
    counted = values.groupBy(*keys, "v").agg(F.count(F.lit(1)).alias("_c"))
    cum = prefix_sums(counted, keys, [F.col("v")], {"_cum": F.col("_c")}, F.col("v"))
    totals = materialize(counted.groupBy(*keys).agg(F.sum("_c").alias("_n")))  # small, and then known to be
    cum = cum.join(totals, keys, "inner")
    wanted = F.array(*[F.struct(F.lit(float(p)).alias("p"),
                                (F.lit(float(p)) * (F.col("_n") - 1)).alias("h")) for p in probs])
    hits = (cum.select(*keys, "v", "_c", "_cum", "_n", F.inline(wanted))
            .withColumn("_first", F.col("_cum") - F.col("_c"))
            .withColumn("_lo", F.floor("h")).withColumn("_hi", F.ceil("h")))

    def holds(rank: Column) -> Column:
        return (rank >= F.col("_first")) & (rank <= F.col("_cum") - 1)

    picked = hits.filter(holds(F.col("_lo")) | holds(F.col("_hi")))
    agg = picked.groupBy(*keys, "p").agg(
        F.max(F.when(holds(F.col("_lo")), F.col("v"))).alias("_vlo"),
        F.max(F.when(holds(F.col("_hi")), F.col("v"))).alias("_vhi"),
        F.first("h").alias("h"))
    return agg.select(*group, F.col("p").alias("probability"),
                      (F.col("_vlo") + (F.col("h") - F.floor("h")) * (F.col("_vhi") - F.col("_vlo"))).alias("value"))


def describe(df: DataFrame, columns: list[str]) -> DataFrame:
    """Count, mean, sample deviation, minimum, quartiles and maximum per numeric column.

    NULL and NaN are ignored.  Quartiles are exact and interpolated (see
    :func:`exact_quantiles`).  A column without values gives NULL statistics.
    """
    long = _long_values(df, columns)
    moments = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n"), F.avg("v").alias("mean"),
        F.when(F.count(F.lit(1)) >= 2, F.stddev_samp("v")).alias("std"),
        F.min("v").alias("min"), F.max("v").alias("max"))
    qs = (exact_quantiles(long, ["column_name"], [0.25, 0.5, 0.75])
          .groupBy("column_name").agg(*[F.max(F.when(F.col("probability") == p, F.col("value"))).alias(a)
                                       for p, a in [(0.25, "q25"), (0.5, "q50"), (0.75, "q75")]]))
    names = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(columns)],
                                            "column_name string, _i int")
    out = names.join(moments, "column_name", "left").join(qs, "column_name", "left")
    return out.select("column_name", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
                      "mean", "std", "min", "q25", "q50", "q75", "max")


def column_quantiles(df: DataFrame, columns: list[str], probs: list[float]) -> DataFrame:
    """Exact interpolated quantiles per (column, probability) with the column's mean, min and max."""
    long = _long_values(df, columns)
    moments = long.groupBy("column_name").agg(F.avg("v").alias("mean"), F.min("v").alias("min"),
                                              F.max("v").alias("max"))
    qs = exact_quantiles(long, ["column_name"], probs)
    grid = df.sparkSession.createDataFrame([(c, float(p)) for c in columns for p in probs],
                                           "column_name string, probability double")
    return (grid.join(qs, ["column_name", "probability"], "left")
            .join(moments, "column_name", "left")
            .select("column_name", "probability", "value", "mean", "min", "max"))


def approx_quantiles(df: DataFrame, columns: list[str], probs: list[float],
                     rel_error: float = 0.001) -> DataFrame:
    """Approximate quantiles within a rank error of ``rel_error * n``.

    Uses Spark's mergeable quantile sketch (``percentile_approx``) with ten
    times the requested accuracy, so the stated bound holds with margin; the
    sketch returns values that occur in the column.  ``n`` is exact.
    """
    accuracy = int(math.ceil(10.0 / rel_error))
    long = _long_values(df, columns)
    agg = long.groupBy("column_name").agg(
        F.percentile_approx("v", [float(p) for p in probs], accuracy).alias("_qs"),
        F.count(F.lit(1)).alias("n"))
    items = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("probability"),
                         F.col("_qs").alias("value"))
    return (agg.select("column_name", "n", F.inline(items))
            .select("column_name", "probability", "value", "n"))


def level_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct non-NULL values of each column, as text, with their row counts."""
    items = F.array(*[F.struct(F.lit(c).alias("column_name"), clean(df, c).cast("string").alias("value"))
                      for c in columns])
    return (df.select(F.inline(items)).filter(F.col("value").isNotNull())
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")))


def contingency(df: DataFrame, x: str, y: str, block: int = 10_000) -> DataFrame:
    """Counts for every combination of the levels of ``x`` and ``y``, empty ones included.

    Rows with NULL in either column are left out; levels are returned as
    text.  The result is the product of the two level sets, however large.
    The levels of ``y`` are gathered into blocks of about ``block`` on the
    executors; each level of ``x`` meets every block once.
    """
    pairs = (df.select(clean(df, x).cast("string").alias("x"), clean(df, y).cast("string").alias("y"))
             .filter(F.col("x").isNotNull() & F.col("y").isNotNull()))
    observed = materialize(pairs.groupBy("x", "y").agg(F.count(F.lit(1)).alias("n")))
    y_levels = observed.select("y").distinct()
    blocks = max(1, -(-y_levels.count() // block))
    y_blocks = y_levels.groupBy(F.pmod(F.xxhash64("y"), F.lit(blocks)).alias("_block")).agg(F.collect_list("y").alias("_ys"))
    x_levels = observed.select("x").distinct().select("x", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>")).alias("_block"))
    grid = x_levels.join(y_blocks, "_block").select("x", F.explode("_ys").alias("y"))
    return (grid.join(observed, ["x", "y"], "left")
            .select("x", "y", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")))
