"""Distributed profiling statistics.

Every operator here is one or two aggregations over the input: partial aggregates are combined
map-side, one small shuffle carries them, and the results come back as small long-format
DataFrames (one row per column, per column pair or per group). Nothing is collected to the
driver. Single values (a grand total, a column's fences or bounds) enter as scalar subqueries;
the broadcasts are one-row-per-column frames whose size is fixed by the number of columns asked
for, not by the data.

Missing values are NULL (floating NaN should be mapped to NULL first, as the cell typing does).
Quantiles interpolate linearly between order statistics, as pandas and NumPy do.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edulake.operators.transform import broadcast_if_small
from edulake.sources.tables import stored


QUARTILES = [0.25, 0.5, 0.75]
# Ranges that the different values of a group are cut into to find its quartiles.
SLICES = 32
# Bound on the rows of a per-group statistics table that may be broadcast back to the data.
GROUP_STATS_BROADCAST_ROWS = 100_000


def _d(c: str) -> Column:
    return F.col(c).cast("double")


def unpivot(df: DataFrame, cols: Sequence[str], value_type: str, keep: Sequence[str] = (), name: str = "column_name", value: str = "value") -> DataFrame:
    """Long format: one row per input row and column, ``keep`` columns carried along."""
    items = F.array(*[F.struct(F.lit(c).alias(name), F.col(c).cast(value_type).alias(value)) for c in cols])
    return df.select(*keep, F.inline(items))


def _rows_from_one(one: DataFrame, fields: Sequence[tuple[str, Sequence[tuple[str, Column]]]]) -> DataFrame:
    """Turn a one-row aggregate into one row per entry of ``fields``: ``(label, [(name, expr), ...])``."""
    structs = [F.struct(F.lit(label).alias("column_name"), *[e.alias(n) for n, e in exprs]) for label, exprs in fields]
    return one.select(F.inline(F.array(*structs)))


# --------------------------------------------------------------------------- counts


def null_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Missing values per column: ``column_name, nulls``. One pass."""
    cols = list(cols or df.columns)
    one = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(cols)])
    return _rows_from_one(one, [(c, [("nulls", F.col(f"n{i}"))]) for i, c in enumerate(cols)])


def _long_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(column_name, value)`` for every non-NULL value, values as text. Doubles are normalised so
    that ``-0.0`` and ``0.0`` are one value, as SQL equality has it."""
    types = dict(df.dtypes)
    items = []
    for c in cols:
        v = F.col(c) + F.lit(0.0) if types[c] in ("double", "float") else F.col(c)
        items.append(F.struct(F.lit(c).alias("column_name"), v.cast("string").alias("value")))
    return df.select(F.inline(F.array(*items))).filter(F.col("value").isNotNull())


def _per_column(df: DataFrame, cols: Sequence[str], stats_df: DataFrame, defaults: dict[str, Column]) -> DataFrame:
    """Left-join per-column results onto the full list of columns, filling columns without values."""
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    joined = names.join(F.broadcast(stats_df), "column_name", "left")
    return joined.select("column_name", *[F.coalesce(F.col(k), v).alias(k) if v is not None else F.col(k) for k, v in defaults.items()])


def distinct_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Distinct non-NULL values per column (not per tuple): ``column_name, distinct_values``.

    Exact. Each row is unpivoted into narrow ``(column, value)`` pairs, which are de-duplicated
    with map-side combining and counted per column; the shuffle carries each distinct pair once
    per task, and columns are counted in parallel.
    """
    cols = list(cols or df.columns)
    counts = _long_values(df, cols).distinct().groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_values"))
    return _per_column(df, cols, counts, {"distinct_values": F.lit(0).cast("bigint")})


def approx_distinct_counts(df: DataFrame, cols: Sequence[str] | None = None, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-NULL values per column with HyperLogLog++ (fixed memory per column):
    ``column_name, approx_distinct`` (double).

    Rows are unpivoted to ``(column, value)`` and one sketch is kept per column group, so the
    aggregation buffer holds one sketch, not one per column; columns without values give 0.
    """
    cols = list(cols or df.columns)
    long = unpivot(df, cols, "string")
    est = long.groupBy("column_name").agg(F.approx_count_distinct("value", rsd).cast("double").alias("approx_distinct"))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return names.join(F.broadcast(est), "column_name", "left").select("column_name", F.coalesce("approx_distinct", F.lit(0.0)).alias("approx_distinct"))


def frequencies(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Frequency tables of several columns at once: ``column_name, value, count, total, share``.

    ``value`` is the value as text; NULL is in neither the rows nor the total. One scan: each row is
    unpivoted into ``(column, value)`` pairs, counted with map-side combining, and the per-column
    totals (one row per column) are joined back.
    """
    long = unpivot(df, cols, "string").filter(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    totals = counts.groupBy("column_name").agg(F.sum("count").alias("total"))
    return counts.join(F.broadcast(totals), "column_name").select(
        "column_name", "value", "count", "total", (F.col("count") / F.col("total")).alias("share")
    )


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Frequency table of one column, most frequent first: ``value, count, total, share``."""
    return frequencies(df, [col]).drop("column_name").orderBy(F.col("count").desc(), F.col("value"))


# --------------------------------------------------------------------------- summary statistics


def _long_doubles(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return unpivot(df, cols, "double").filter(F.col("value").isNotNull())


def counted_values(long: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``keys, value, times``: how often each value occurs in each group, stored.

    Values are counted before they are shuffled. Codes, years, head counts and percentages repeat, so exact
    statistics read these counts instead of every row again.
    """
    return stored(long.groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("times")), "value-counts")


def exact_quartiles(long: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``keys, q``: the three quartiles of ``value`` within each group, interpolated between neighbours.

    ``long`` has no NULL values.
    """
    return counted_quartiles(counted_values(long, keys), keys)


def counted_quartiles(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """As :func:`exact_quartiles`, from the ``counts`` of :func:`counted_values`.

    The different values of a group are cut into ``SLICES`` ranges of about equal size. The sizes of the ranges tell
    in which ones the quartiles lie, and only those are ranked, so no task holds all values of a group.
    """
    v, keys = F.col("value"), list(keys)
    ends = counts.groupBy(*keys).agg(F.percentile_approx(v, [i / SLICES for i in range(1, SLICES)], 1000).alias("ends"))
    sliced = counts.join(ends, keys).select(*keys, "value", "times", F.size(F.filter("ends", lambda end: end < v)).alias("slice"))
    group = Window.partitionBy(*keys)
    held = sliced.groupBy(*keys, "slice").agg(F.sum("times").alias("held"))
    held = held.select(*keys, "slice", F.sum("held").over(group).alias("n"), F.sum("held").over(group.orderBy("slice")).alias("upto"), "held")
    places = [F.lit(p) * (F.col("n") - 1) for p in QUARTILES]
    asked = F.lit(False)
    for at in places:
        asked = asked | ((F.ceil(at) >= F.col("upto") - F.col("held")) & (F.floor(at) < F.col("upto")))
    ranked = sliced.join(held.filter(asked), [*keys, "slice"])
    rank = F.col("upto") - F.col("held") + F.sum("times").over(Window.partitionBy(*keys, "slice").orderBy("value"))
    sides = [F.min(F.when(F.col("rank") > side(at), v)).alias(f"{name}{i}") for i, at in enumerate(places) for name, side in (("low", F.floor), ("high", F.ceil))]
    found = ranked.withColumn("rank", rank).groupBy(*keys, "n").agg(*sides)

    def between(i: int) -> Column:
        low, high, share = F.col(f"low{i}"), F.col(f"high{i}"), places[i] - F.floor(places[i])
        return F.when(low == high, low).otherwise((1 - share) * low + share * high)

    return found.select(*keys, F.array(*map(between, range(len(QUARTILES)))).alias("q"))


def describe(df: DataFrame, cols: Sequence[str], approx: bool = False, accuracy: int = 10000) -> DataFrame:
    """Summary statistics per column over its non-NULL values, as doubles.

    Output ``column_name, count, mean, std, min, q25, q50, q75, max``; ``std`` is the sample
    deviation (NULL below two values); columns without values have NULL statistics and count 0.
    Values are unpivoted to ``(column, value)`` and counted; all statistics are exact and come from the
    counts. ``approx=True`` takes the quartiles from a sketch instead and stores nothing.
    """
    cols = list(cols)
    v = F.col("value")
    if approx:
        per = _long_doubles(df, cols).groupBy("column_name").agg(
            F.count(v).alias("count"),
            F.avg(v).alias("mean"),
            F.stddev_samp(v).alias("std"),
            F.min(v).alias("min"),
            F.max(v).alias("max"),
            F.percentile_approx(v, QUARTILES, accuracy).alias("q"),
        )
    else:
        counts = counted_values(_long_doubles(df, cols), ["column_name"])
        n, times = F.col("count"), F.col("times")
        whole = counts.groupBy("column_name").agg(F.sum(times).alias("count"), (F.sum(v * times) / F.sum(times)).alias("mean"), F.min(v).alias("min"), F.max(v).alias("max"))
        squares = counts.join(F.broadcast(whole), "column_name").groupBy("column_name").agg(F.sum(times * (v - F.col("mean")) * (v - F.col("mean"))).alias("squares"))
        std = F.when(n > 1, F.when(F.col("min") == F.col("max"), 0.0).otherwise(F.sqrt(F.col("squares") / (n - 1))))
        per = whole.join(squares, "column_name").withColumn("std", std).join(counted_quartiles(counts, ["column_name"]), "column_name")
    per = per.select(
        "column_name", "count", "mean", "std", "min",
        F.col("q")[0].cast("double").alias("q25"), F.col("q")[1].cast("double").alias("q50"), F.col("q")[2].cast("double").alias("q75"),
        "max",
    )
    defaults = {"count": F.lit(0).cast("bigint"), "mean": None, "std": None, "min": None, "q25": None, "q50": None, "q75": None, "max": None}
    return _per_column(df, cols, per, defaults)


def approx_quartiles(df: DataFrame, cols: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """Quartiles with rank error about ``1 / accuracy`` from a fixed-size sketch per column:
    ``column_name, q25, q50, q75`` (NULL for a column without values). One sketch per column
    group of the unpivoted values, merged per column in parallel."""
    cols = list(cols)
    q = _long_doubles(df, cols).groupBy("column_name").agg(F.percentile_approx("value", QUARTILES, accuracy).alias("q"))
    got = q.select("column_name", *[F.col("q")[j].alias(f"q{int(p * 100)}") for j, p in enumerate(QUARTILES)])
    return _per_column(df, cols, got, {"q25": None, "q50": None, "q75": None})


def _comoment_batches(n_cols: int):
    """Per-partition co-moments of every column pair (runs inside tasks).

    For each pair, over the rows where both values are present: the count, both means, the
    centred sums of squares and of cross products, and both minima and maxima. Each Arrow batch is
    shifted by its column means before the matrix products (so sums stay small), and batches are
    merged with the parallel-variance update, which is exact up to rounding.
    """

    def moments(batch):
        import numpy as np

        x = np.column_stack([batch.column(i).to_numpy(zero_copy_only=False).astype("float64") for i in range(n_cols)])
        present = ~np.isnan(x)
        m = present.astype("float64")
        with np.errstate(all="ignore"):
            shift = np.nan_to_num(np.nanmean(np.where(present, x, np.nan), axis=0))
        z = np.where(present, x - shift, 0.0)
        n = m.T @ m
        with np.errstate(all="ignore"):
            mzx = np.where(n > 0, (z.T @ m) / n, 0.0)
            mzy = np.where(n > 0, (m.T @ z) / n, 0.0)
        cxy = z.T @ z - n * mzx * mzy
        cxx = (z * z).T @ m - n * mzx * mzx
        cyy = m.T @ (z * z) - n * mzy * mzy
        lo = np.full((n_cols, n_cols), np.inf)
        hi = np.full((n_cols, n_cols), -np.inf)
        for j in range(n_cols):
            rows = present[:, j]
            if rows.any():
                sub, seen = x[rows], present[rows]
                lo[:, j] = np.where(seen, sub, np.inf).min(axis=0)
                hi[:, j] = np.where(seen, sub, -np.inf).max(axis=0)
        return {"n": n, "mx": mzx + shift[:, None], "my": mzy + shift[None, :], "cxx": cxx, "cyy": cyy, "cxy": cxy, "lo": lo, "hi": hi}

    def merge(a, b):
        import numpy as np

        n = a["n"] + b["n"]
        with np.errstate(all="ignore"):
            w = np.where(n > 0, a["n"] * b["n"] / n, 0.0)
            fb = np.where(n > 0, b["n"] / n, 0.0)
        dx, dy = b["mx"] - a["mx"], b["my"] - a["my"]
        return {
            "n": n,
            "mx": a["mx"] + dx * fb,
            "my": a["my"] + dy * fb,
            "cxx": a["cxx"] + b["cxx"] + dx * dx * w,
            "cyy": a["cyy"] + b["cyy"] + dy * dy * w,
            "cxy": a["cxy"] + b["cxy"] + dx * dy * w,
            "lo": np.minimum(a["lo"], b["lo"]),
            "hi": np.maximum(a["hi"], b["hi"]),
        }

    def run(batches):
        import numpy as np
        import pyarrow as pa

        acc = None
        for batch in batches:
            if batch.num_rows:
                part = moments(batch)
                acc = part if acc is None else merge(acc, part)
        if acc is None:
            return
        ii, jj = np.triu_indices(n_cols)
        cols = {
            "i": ii.astype("int32"),
            "j": jj.astype("int32"),
            "n": acc["n"][ii, jj].astype("int64"),
            "mx": acc["mx"][ii, jj],
            "my": acc["my"][ii, jj],
            "cxx": acc["cxx"][ii, jj],
            "cyy": acc["cyy"][ii, jj],
            "cxy": acc["cxy"][ii, jj],
            "xlo": acc["lo"][ii, jj],
            "xhi": acc["hi"][ii, jj],
            "ylo": acc["lo"][jj, ii],
            "yhi": acc["hi"][jj, ii],
        }
        yield pa.RecordBatch.from_pydict({k: pa.array(v) for k, v in cols.items()})

    return run


_COMOMENT_SCHEMA = "i int, j int, n bigint, mx double, my double, cxx double, cyy double, cxy double, xlo double, xhi double, ylo double, yhi double"


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson's r for every ordered column pair, each over the rows where both are present.

    Output ``x, y, n, r``. Pairwise deletion makes every pair's moments depend on which rows the
    other column has, so the moments of all pairs are taken as matrix products: each task turns
    its Arrow batches into ``k x k`` centred co-moment matrices with NumPy and emits one row per
    pair; the partitions are then merged exactly in Spark (pooled means, then centred sums plus the
    between-partition terms), in a stored table of ``tasks x pairs`` rows. One scan of the input. ``r`` is
    NULL when fewer than two rows remain or either column is constant over them (detected exactly
    from per-pair minima and maxima), clamped to [-1, 1], and exactly 1 on the diagonal.
    """
    cols = list(cols)
    k = len(cols)
    wide = df.select(*[_d(c).alias(f"x{i}") for i, c in enumerate(cols)])
    parts = stored(wide.mapInArrow(_comoment_batches(k), _COMOMENT_SCHEMA).filter(F.col("n") > 0), "comoments")
    pooled = parts.groupBy("i", "j").agg(
        F.sum("n").alias("pooled_n"),
        (F.sum(F.col("n") * F.col("mx")) / F.sum("n")).alias("pooled_mx"),
        (F.sum(F.col("n") * F.col("my")) / F.sum("n")).alias("pooled_my"),
    )
    dx = F.col("mx") - F.col("pooled_mx")
    dy = F.col("my") - F.col("pooled_my")
    sums = parts.join(F.broadcast(pooled), ["i", "j"]).groupBy("i", "j").agg(
        F.first("pooled_n").alias("n"),
        F.sum(F.col("cxy") + F.col("n") * dx * dy).alias("cov"),
        F.sum(F.col("cxx") + F.col("n") * dx * dx).alias("vx"),
        F.sum(F.col("cyy") + F.col("n") * dy * dy).alias("vy"),
        F.min("xlo").alias("xlo"),
        F.max("xhi").alias("xhi"),
        F.min("ylo").alias("ylo"),
        F.max("yhi").alias("yhi"),
    )
    cov, vx, vy = F.col("cov"), F.col("vx"), F.col("vy")
    defined = (F.col("n") >= 2) & (F.col("xlo") < F.col("xhi")) & (F.col("ylo") < F.col("yhi")) & (vx > 0) & (vy > 0)
    raw = F.when(defined, cov / F.sqrt(vx * vy))
    clamped = F.when(raw.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), raw)))
    r = F.when(F.col("i") == F.col("j"), F.when(defined, F.lit(1.0))).otherwise(clamped)
    names = F.array(*[F.lit(c) for c in cols])
    upper = sums.select(F.col("i"), F.col("j"), F.col("n"), r.alias("r"))
    both = upper.unionByName(upper.filter(F.col("i") != F.col("j")).select(F.col("j").alias("i"), F.col("i").alias("j"), "n", "r"))
    pairs = both.select(F.element_at(names, F.col("i") + 1).alias("x"), F.element_at(names, F.col("j") + 1).alias("y"), "n", "r")
    # Pairs without any row where both are present never reach the sums: n = 0 and r NULL.
    spark = df.sparkSession
    grid = spark.createDataFrame([(a, b) for a in cols for b in cols], "x string, y string")
    return grid.join(F.broadcast(pairs), ["x", "y"], "left").select("x", "y", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "r")


# --------------------------------------------------------------------------- fences, outliers, boxes


def column_fences(counts: DataFrame, k: float = 1.5) -> DataFrame:
    """Per column of counted values: ``q1, median, q3, iqr, lower, upper``."""
    q = counted_quartiles(counts, ["column_name"])
    q1, q2, q3 = F.col("q")[0].cast("double"), F.col("q")[1].cast("double"), F.col("q")[2].cast("double")
    return q.select(
        "column_name",
        q1.alias("q1"),
        q2.alias("median"),
        q3.alias("q3"),
        (q3 - q1).alias("iqr"),
        (q1 - F.lit(k) * (q3 - q1)).alias("lower"),
        (q3 + F.lit(k) * (q3 - q1)).alias("upper"),
    )


def _against_fences(df: DataFrame, cols: Sequence[str], k: float) -> DataFrame:
    """Per column: the fences (pass one) and, against them, outliers and whisker candidates (pass two).

    The fences table has one row per column, so broadcasting it back is bounded by the column list.
    """
    counts = counted_values(_long_doubles(df, cols), ["column_name"])
    f = column_fences(counts, k)
    v, lo, hi = F.col("value"), F.col("lower"), F.col("upper")
    counted = counts.join(F.broadcast(f), "column_name").groupBy("column_name").agg(
        F.sum(F.when((v < lo) | (v > hi), F.col("times")).otherwise(0)).alias("outliers"),
        F.min(F.when(v >= lo, v)).alias("lw"),
        F.max(F.when(v <= hi, v)).alias("uw"),
    )
    return f.join(counted, "column_name")


def outlier_summary(df: DataFrame, cols: Sequence[str], k: float = 1.5) -> DataFrame:
    """Interquartile fences and the count of values strictly outside them, per column.

    Output ``column_name, q1, q3, iqr, lower, upper, outliers``; a column without values has NULL
    statistics and 0 outliers. Pass one computes quartiles per column, pass two counts against the
    fences.
    """
    cols = list(cols)
    got = _against_fences(df, cols, k).select("column_name", "q1", "q3", "iqr", "lower", "upper", "outliers")
    defaults = {"q1": None, "q3": None, "iqr": None, "lower": None, "upper": None, "outliers": F.lit(0).cast("bigint")}
    return _per_column(df, cols, got, defaults)


def outlier_rows(df: DataFrame, col: str, k: float = 1.5, keep: Sequence[str] = ()) -> DataFrame:
    """Rows whose ``col`` lies strictly outside its interquartile fences; NULL never qualifies.

    Output ``keep`` columns, ``value`` and the two fences.
    """
    bounds = column_fences(counted_values(_long_doubles(df, [col]), ["column_name"]), k).select(F.struct("lower", "upper")).scalar()
    lower, upper = bounds.getField("lower"), bounds.getField("upper")
    v = F.col(col)
    return df.filter((v.cast("double") < lower) | (v.cast("double") > upper)).select(*keep, v.alias("value"), lower.alias("lower"), upper.alias("upper"))


def box_stats(df: DataFrame, cols: Sequence[str], k: float = 1.5) -> DataFrame:
    """The numbers behind a box plot of each column.

    Output ``column_name, q1, median, q3, lower, upper, lower_whisker, upper_whisker, outliers``.
    A whisker is the most extreme value inside its fence, never inside the box. A column without
    values has NULL statistics and 0 outliers.
    """
    cols = list(cols)
    got = _against_fences(df, cols, k).select(
        "column_name",
        "q1",
        "median",
        "q3",
        "lower",
        "upper",
        F.least("lw", "q1").alias("lower_whisker"),
        F.greatest("uw", "q3").alias("upper_whisker"),
        "outliers",
    )
    names = ["q1", "median", "q3", "lower", "upper", "lower_whisker", "upper_whisker"]
    return _per_column(df, cols, got, {**{n: None for n in names}, "outliers": F.lit(0).cast("bigint")})


def grouped_box_stats(df: DataFrame, measures: Sequence[str], groupings: Sequence[str], k: float = 1.5) -> DataFrame:
    """Box-plot numbers of each measure within each group of each grouping column.

    Output ``measure, group_column, group_value, q1, median, q3, lower, upper, lower_whisker, upper_whisker,
    outliers``. Rows with a NULL group or value take no part. Each row is unpivoted into ``(measure, grouping,
    group, value)`` and counted; pass one computes per-group quartiles, which are joined back for pass two. The counts
    are stored once, so all passes and the size check of the per-group table read them instead of recomputing the
    input; the per-group table is broadcast only below a bounded row count, otherwise joined with a shuffle.
    """
    items = []
    for g in groupings:
        for m in measures:
            items.append(
                F.struct(
                    F.lit(m).alias("measure"),
                    F.lit(g).alias("group_column"),
                    F.col(g).cast("bigint").alias("group_value"),
                    _d(m).alias("value"),
                )
            )
    keys = ["measure", "group_column", "group_value"]
    counts = counted_values(df.select(F.inline(F.array(*items))).filter(F.col("group_value").isNotNull() & F.col("value").isNotNull()), keys)
    q = counted_quartiles(counts, keys)
    q1, q2, q3 = F.col("q")[0].cast("double"), F.col("q")[1].cast("double"), F.col("q")[2].cast("double")
    stats = q.select(
        *keys,
        q1.alias("q1"),
        q2.alias("median"),
        q3.alias("q3"),
        (q1 - F.lit(k) * (q3 - q1)).alias("lower"),
        (q3 + F.lit(k) * (q3 - q1)).alias("upper"),
    )
    stats = broadcast_if_small(stats, GROUP_STATS_BROADCAST_ROWS)
    v = F.col("value")
    return (
        counts.join(stats, keys)
        .groupBy(*keys)
        .agg(
            F.first("q1").alias("q1"),
            F.first("median").alias("median"),
            F.first("q3").alias("q3"),
            F.first("lower").alias("lower"),
            F.first("upper").alias("upper"),
            F.min(F.when(v >= F.col("lower"), v)).alias("lw"),
            F.max(F.when(v <= F.col("upper"), v)).alias("uw"),
            F.sum(F.when((v < F.col("lower")) | (v > F.col("upper")), F.col("times")).otherwise(0)).alias("outliers"),
        )
        .select(
            *keys,
            "q1",
            "median",
            "q3",
            "lower",
            "upper",
            F.least("lw", "q1").alias("lower_whisker"),
            F.greatest("uw", "q3").alias("upper_whisker"),
            "outliers",
        )
    )


# --------------------------------------------------------------------------- shares


def group_shares(df: DataFrame, measures: Sequence[str], groupings: Sequence[str]) -> DataFrame:
    """Each group's sum of each measure and its percentage of the total over non-NULL groups.

    Output ``measure, group_column, group_value, total, percent``. A group's ``total`` sums the
    measure's non-NULL values (0 if none); ``percent`` is NULL when the grand total is 0. One scan:
    rows are unpivoted by grouping column and summed with map-side combining; the grand totals
    (one row per measure and grouping) are joined back.
    """
    items = [
        F.struct(F.lit(g).alias("group_column"), F.col(g).cast("bigint").alias("group_value"), *[F.col(m).cast("bigint").alias(m) for m in measures])
        for g in groupings
    ]
    long = df.select(F.inline(F.array(*items))).filter(F.col("group_value").isNotNull())
    sums = long.groupBy("group_column", "group_value").agg(*[F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in measures])
    per_measure = unpivot(sums, measures, "bigint", keep=["group_column", "group_value"], name="measure", value="total")
    grand = per_measure.groupBy("measure", "group_column").agg(F.sum("total").alias("grand"))
    return per_measure.join(F.broadcast(grand), ["measure", "group_column"]).select(
        "measure",
        "group_column",
        "group_value",
        "total",
        F.try_divide(F.lit(100.0) * F.col("total"), F.col("grand").cast("double")).alias("percent"),
    )


def group_share(df: DataFrame, col: str, by: str, total: str = "total") -> DataFrame:
    """One measure by one grouping column: ``<by>, <total>, percent`` (NULL group left out)."""
    sums = df.filter(F.col(by).isNotNull()).groupBy(by).agg(F.coalesce(F.sum(col), F.lit(0)).alias(total))
    grand = sums.agg(F.sum(total)).scalar()
    return sums.select(by, total, F.try_divide(F.lit(100.0) * F.col(total), grand.cast("double")).alias("percent"))


# --------------------------------------------------------------------------- histograms


def _bounds(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    one = df.agg(*[F.min(_d(c)).alias(f"mn{i}") for i, c in enumerate(cols)], *[F.max(_d(c)).alias(f"mx{i}") for i, c in enumerate(cols)])
    return one


def _bin(x: Column, lo: Column, hi: Column, bins: int) -> Column:
    width = (hi - lo) / F.lit(float(bins))
    raw = F.floor((x - lo) / width).cast("int") + F.lit(1)
    return F.when(x.isNull(), None).when(hi == lo, F.lit(1)).otherwise(F.least(raw, F.lit(bins)))


def histogram(df: DataFrame, cols: Sequence[str], bins: int = 10) -> DataFrame:
    """Equal-width histograms: ``column_name, bin, lower, upper, rows`` with empty bins included.

    Bins span each column's minimum to maximum; the maximum falls in the last bin and a constant
    column puts everything in bin 1. Columns without values give no rows.
    """
    b = _bounds(df, cols)
    bl = _rows_from_one(b, [(c, [("mn", F.col(f"mn{i}")), ("mx", F.col(f"mx{i}"))]) for i, c in enumerate(cols)]).filter(F.col("mn").isNotNull())
    long = unpivot(df, cols, "double").filter(F.col("value").isNotNull())
    binned = long.join(F.broadcast(bl), "column_name").select("column_name", _bin(F.col("value"), F.col("mn"), F.col("mx"), bins).alias("bin"))
    counts = binned.groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("rows"))
    grid = bl.select("column_name", "mn", "mx", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    width = (F.col("mx") - F.col("mn")) / F.lit(float(bins))
    return grid.join(counts, ["column_name", "bin"], "left").select(
        "column_name",
        "bin",
        (F.col("mn") + (F.col("bin") - 1) * width).alias("lower"),
        (F.col("mn") + F.col("bin") * width).alias("upper"),
        F.coalesce(F.col("rows"), F.lit(0)).alias("rows"),
    )


def pair_density(df: DataFrame, cols: Sequence[str], bins: int = 10) -> DataFrame:
    """Two-dimensional bin counts for each column pair ``x`` before ``y``: ``x, y, x_bin, y_bin, rows``.

    A scalable stand-in for a scatter plot: each column is binned as in :func:`histogram`, rows
    present in both columns of a pair are counted per occupied cell.
    """
    b = _bounds(df, cols)
    bounds = b.select(F.struct(*b.columns)).scalar()
    binned = df.select(
        *[_bin(_d(c), bounds.getField(f"mn{i}"), bounds.getField(f"mx{i}"), bins).alias(f"b{i}") for i, c in enumerate(cols)]
    )
    pairs = [
        F.struct(F.lit(a).alias("x"), F.lit(c).alias("y"), F.col(f"b{i}").alias("x_bin"), F.col(f"b{j}").alias("y_bin"))
        for i, a in enumerate(cols)
        for j, c in enumerate(cols)
        if i < j
    ]
    cells = binned.select(F.inline(F.array(*pairs))).filter(F.col("x_bin").isNotNull() & F.col("y_bin").isNotNull())
    return cells.groupBy("x", "y", "x_bin", "y_bin").agg(F.count(F.lit(1)).alias("rows"))
