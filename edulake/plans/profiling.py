"""Profiling reports of the current flow fact: missing values, frequencies, summary statistics,
correlation, outliers, box plots, group shares and histograms, plus their display formats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edulake import schemas as S
from edulake.functions.formatting import format_count, format_percent
from edulake.operators import stats
from edulake.plans.flow import current_flow, gold_flow, silver_from_sources
from edulake.plans.flow import CURRENT_FLOW_ROWS_SQL as _CUR
from edulake.plans.flow import GOLD_FLOW_SQL

MEASURES = S.COUNT_COLUMNS
OUTLIER_COLUMNS = S.COUNT_COLUMNS + S.RATE_COLUMNS
HISTOGRAM_BINS = 10


def flow_null_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return stats.null_counts(current_flow(spark, source_dir), S.SHEET_NAMES)


def flow_distinct_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return stats.distinct_counts(current_flow(spark, source_dir), S.SHEET_NAMES)


def flow_distinct_counts_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return stats.approx_distinct_counts(current_flow(spark, source_dir), S.SHEET_NAMES)


def category_frequencies(spark: SparkSession, source_dir: str) -> DataFrame:
    return stats.frequencies(current_flow(spark, source_dir, S.CATEGORY_COLUMNS), S.CATEGORY_COLUMNS)


def flow_describe(spark: SparkSession, source_dir: str) -> DataFrame:
    return stats.describe(current_flow(spark, source_dir, S.NUMERIC_COLUMNS), S.NUMERIC_COLUMNS)


def flow_quantiles_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return stats.approx_quartiles(current_flow(spark, source_dir, OUTLIER_COLUMNS), OUTLIER_COLUMNS)


def flow_correlation_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    return stats.correlation_matrix(current_flow(spark, source_dir, S.NUMERIC_COLUMNS), S.NUMERIC_COLUMNS)


def flow_outlier_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return stats.outlier_summary(current_flow(spark, source_dir, OUTLIER_COLUMNS), OUTLIER_COLUMNS)


def flow_outlier_rows(spark: SparkSession, source_dir: str, column: str = "QT_INGRESSANTE", k: float = 1.5) -> DataFrame:
    return stats.outlier_rows(current_flow(spark, source_dir, [column, "CO_IES"]), column, k, keep=[*S.FLOW_KEY, "CO_IES"])


def flow_box_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return stats.box_stats(current_flow(spark, source_dir, MEASURES), MEASURES)


def flow_grouped_box_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return stats.grouped_box_stats(current_flow(spark, source_dir, MEASURES + S.GROUPING_COLUMNS), MEASURES, S.GROUPING_COLUMNS)


def flow_group_shares(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sums of the five counts per group of four grouping columns, with their percent of the total.

    Entrants repeat on every reference year of a cohort and are summed as published.
    """
    return stats.group_shares(current_flow(spark, source_dir, MEASURES + S.GROUPING_COLUMNS), MEASURES, S.GROUPING_COLUMNS)


def entrant_share_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Entrants per named region of the gold table and their percent of all named regions."""
    gold = gold_flow(silver_from_sources(spark, source_dir, ["QT_INGRESSANTE"]))
    return stats.group_share(gold, "quantidade_ingressante_curso", "nome_regiao_geografica_curso", total="entrants")


def rate_histograms(spark: SparkSession, source_dir: str, bins: int = HISTOGRAM_BINS) -> DataFrame:
    return stats.histogram(current_flow(spark, source_dir, S.RATE_COLUMNS), S.RATE_COLUMNS, bins)


def flow_correlation_rounded(spark: SparkSession, source_dir: str) -> DataFrame:
    """The correlation matrix as reported: ``x, y, r`` with r to one decimal, half to even."""
    return flow_correlation_matrix(spark, source_dir).select("x", "y", (F.rint(F.col("r") * 10) / 10).alias("r"))


def measure_pair_density(spark: SparkSession, source_dir: str, bins: int = HISTOGRAM_BINS) -> DataFrame:
    return stats.pair_density(current_flow(spark, source_dir, MEASURES), MEASURES, bins)


def rounded_describe(described: DataFrame, two_places: list[str]) -> DataFrame:
    """Statistics as reported: two decimals for ``two_places`` columns, whole numbers otherwise, half to even."""
    digits = F.when(F.col("column_name").isin(two_places), F.lit(2)).otherwise(F.lit(0))
    scale = F.pow(F.lit(10.0), digits)
    out = ["column_name", "count"]
    for c in ["mean", "std", "min", "q25", "q50", "q75", "max"]:
        out.append((F.rint(F.col(c) * scale) / scale).alias(c))
    return described.select(out)


def flow_describe_rounded(spark: SparkSession, source_dir: str) -> DataFrame:
    return rounded_describe(stats.describe(current_flow(spark, source_dir, S.NUMERIC_COLUMNS), S.NUMERIC_COLUMNS), OUTLIER_COLUMNS)


def formatted_frequencies(spark: SparkSession, source_dir: str) -> DataFrame:
    freq = category_frequencies(spark, source_dir)
    return freq.select(
        "column_name",
        "value",
        format_count("count").alias("count_text"),
        format_count("total").alias("total_text"),
        format_percent("share", fraction=True).alias("share_text"),
    )


def formatted_group_shares(spark: SparkSession, source_dir: str) -> DataFrame:
    shares = flow_group_shares(spark, source_dir)
    return shares.select(
        "measure",
        "group_column",
        "group_value",
        format_count("total", sep=".").alias("total_text"),
        format_percent("percent").alias("percent_text"),
    )


def cohort_year_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Programmes and summed counts per entry year and reference year: the cohorts' trajectories."""
    names = ["entrants", "still_enrolled", "graduates", "dropouts", "deaths"]
    return (
        current_flow(spark, source_dir, S.COUNT_COLUMNS)
        .groupBy("NU_ANO_INGRESSO", "NU_ANO_REFERENCIA")
        .agg(
            F.count(F.lit(1)).alias("programmes"),
            *[F.coalesce(F.sum(c), F.lit(0)).alias(n) for c, n in zip(S.COUNT_COLUMNS, names)],
        )
    )


# --------------------------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables registered as views under their names.



_WITH = "WITH cur AS MATERIALIZED (" + _CUR + ")\n"


def _union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


NULL_COUNTS_SQL = _WITH + _union([f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulls FROM cur" for c in S.SHEET_NAMES])

DISTINCT_COUNTS_SQL = _WITH + _union([f"SELECT '{c}' AS column_name, count(DISTINCT {c}) AS distinct_values FROM cur" for c in S.SHEET_NAMES])

CATEGORY_FREQUENCIES_SQL = _WITH + _union(
    [
        f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS count, sum(count(*)) OVER () AS total, "
        f"count(*) / sum(count(*)) OVER () AS share FROM cur WHERE {c} IS NOT NULL GROUP BY {c}"
        for c in S.CATEGORY_COLUMNS
    ]
)

DESCRIBE_SQL = _WITH + _union(
    [
        f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}::DOUBLE) AS mean, stddev_samp({c}::DOUBLE) AS std, "
        f"min({c})::DOUBLE AS min, quantile_cont({c}::DOUBLE, 0.25) AS q25, quantile_cont({c}::DOUBLE, 0.5) AS q50, "
        f"quantile_cont({c}::DOUBLE, 0.75) AS q75, max({c})::DOUBLE AS max FROM cur"
        for c in S.NUMERIC_COLUMNS
    ]
)

CORRELATION_SQL = _WITH + _union(
    [
        f"SELECT '{a}' AS x, '{b}' AS y, count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS n, "
        + (f"CASE WHEN count({a}) >= 2 AND min({a}) < max({a}) THEN 1.0 END" if a == b else
           f"CASE WHEN regr_count({b}::DOUBLE, {a}::DOUBLE) >= 2 AND regr_sxx({b}::DOUBLE, {a}::DOUBLE) > 0 AND regr_syy({b}::DOUBLE, {a}::DOUBLE) > 0 "
           f"THEN greatest(-1.0, least(1.0, corr({b}::DOUBLE, {a}::DOUBLE))) END")
        + f" AS r FROM cur"
        for a in S.NUMERIC_COLUMNS
        for b in S.NUMERIC_COLUMNS
    ]
)


def _fences_sql(c: str) -> str:
    return f"(SELECT quantile_cont({c}::DOUBLE, 0.25) AS q1, quantile_cont({c}::DOUBLE, 0.5) AS q2, quantile_cont({c}::DOUBLE, 0.75) AS q3 FROM cur)"


OUTLIER_SUMMARY_SQL = _WITH + _union(
    [
        f"SELECT '{c}' AS column_name, q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper, "
        f"(SELECT count(*) FROM cur WHERE {c} < q1 - 1.5 * (q3 - q1) OR {c} > q3 + 1.5 * (q3 - q1)) AS outliers FROM {_fences_sql(c)}"
        for c in OUTLIER_COLUMNS
    ]
)

OUTLIER_ROWS_SQL = _WITH + f"""
SELECT CO_CURSO, NU_ANO_INGRESSO, NU_ANO_REFERENCIA, CO_IES, QT_INGRESSANTE AS value, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper
FROM cur, {_fences_sql('QT_INGRESSANTE')}
WHERE QT_INGRESSANTE < q1 - 1.5 * (q3 - q1) OR QT_INGRESSANTE > q3 + 1.5 * (q3 - q1)
"""

BOX_STATS_SQL = _WITH + _union(
    [
        f"SELECT '{c}' AS column_name, q1, q2 AS median, q3, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper, "
        f"least((SELECT min({c}) FROM cur WHERE {c} >= q1 - 1.5 * (q3 - q1))::DOUBLE, q1) AS lower_whisker, "
        f"greatest((SELECT max({c}) FROM cur WHERE {c} <= q3 + 1.5 * (q3 - q1))::DOUBLE, q3) AS upper_whisker, "
        f"(SELECT count(*) FROM cur WHERE {c} < q1 - 1.5 * (q3 - q1) OR {c} > q3 + 1.5 * (q3 - q1)) AS outliers FROM {_fences_sql(c)}"
        for c in MEASURES
    ]
)

GROUPED_BOX_STATS_SQL = "WITH cur AS MATERIALIZED (" + _CUR + "), long AS (" + _union(
    [f"SELECT '{m}' AS measure, '{g}' AS group_column, {g}::BIGINT AS group_value, {m}::DOUBLE AS value FROM cur WHERE {g} IS NOT NULL AND {m} IS NOT NULL" for g in S.GROUPING_COLUMNS for m in MEASURES]
) + """), q AS (
  SELECT measure, group_column, group_value, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
  FROM long GROUP BY ALL)
SELECT q.measure, q.group_column, q.group_value, q1, median, q3, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper,
  least(min(value) FILTER (WHERE value >= q1 - 1.5 * (q3 - q1)), q1) AS lower_whisker,
  greatest(max(value) FILTER (WHERE value <= q3 + 1.5 * (q3 - q1)), q3) AS upper_whisker,
  count(*) FILTER (WHERE value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)) AS outliers
FROM q JOIN long USING (measure, group_column, group_value)
GROUP BY q.measure, q.group_column, q.group_value, q1, median, q3
"""

GROUP_SHARES_SQL = "WITH cur AS MATERIALIZED (" + _CUR + "), sums AS (" + _union(
    [f"SELECT '{m}' AS measure, '{g}' AS group_column, {g}::BIGINT AS group_value, coalesce(sum({m}), 0)::BIGINT AS total FROM cur WHERE {g} IS NOT NULL GROUP BY {g}" for g in S.GROUPING_COLUMNS for m in MEASURES]
) + """)
SELECT measure, group_column, group_value, total,
  CASE WHEN sum(total) OVER (PARTITION BY measure, group_column) = 0 THEN NULL
       ELSE 100.0 * total / sum(total) OVER (PARTITION BY measure, group_column) END AS percent
FROM sums
"""

COHORT_YEAR_TOTALS_SQL = _WITH + f"""
SELECT NU_ANO_INGRESSO, NU_ANO_REFERENCIA, count(*) AS programmes,
  coalesce(sum(QT_INGRESSANTE), 0)::BIGINT AS entrants, coalesce(sum(QT_PERMANENCIA), 0)::BIGINT AS still_enrolled,
  coalesce(sum(QT_CONCLUINTE), 0)::BIGINT AS graduates, coalesce(sum(QT_DESISTENCIA), 0)::BIGINT AS dropouts,
  coalesce(sum(QT_FALECIDO), 0)::BIGINT AS deaths
FROM cur GROUP BY NU_ANO_INGRESSO, NU_ANO_REFERENCIA
"""

RATE_HISTOGRAMS_SQL = "WITH cur AS MATERIALIZED (" + _CUR + "), b AS (" + _union(
    [f"SELECT '{c}' AS column_name, min({c}) AS mn, max({c}) AS mx FROM cur HAVING count({c}) > 0" for c in S.RATE_COLUMNS]
) + "), v AS (" + _union(
    [f"SELECT '{c}' AS column_name, {c} AS value FROM cur WHERE {c} IS NOT NULL" for c in S.RATE_COLUMNS]
) + """), binned AS (
  SELECT column_name, CASE WHEN mx = mn THEN 1 ELSE least(CAST(floor((value - mn) / ((mx - mn) / 10.0)) AS INTEGER) + 1, 10) END AS bin
  FROM v JOIN b USING (column_name)),
grid AS (SELECT column_name, mn, mx, CAST(bin AS INTEGER) AS bin FROM b, range(1, 11) t(bin))
SELECT g.column_name, g.bin, g.mn + (g.bin - 1) * ((g.mx - g.mn) / 10.0) AS lower, g.mn + g.bin * ((g.mx - g.mn) / 10.0) AS upper,
  count(binned.bin) AS rows
FROM grid g LEFT JOIN binned ON g.column_name = binned.column_name AND g.bin = binned.bin
GROUP BY g.column_name, g.bin, g.mn, g.mx
"""


def _bin_sql(c: str) -> str:
    return (
        f"CASE WHEN {c} IS NULL THEN NULL WHEN mx_{c} = mn_{c} THEN 1 "
        f"ELSE least(CAST(floor(({c} - mn_{c}) / ((mx_{c} - mn_{c}) / 10.0)) AS INTEGER) + 1, 10) END"
    )


PAIR_DENSITY_SQL = (
    "WITH cur AS MATERIALIZED (" + _CUR + "), b AS (SELECT "
    + ", ".join(f"min({c})::DOUBLE AS mn_{c}, max({c})::DOUBLE AS mx_{c}" for c in MEASURES)
    + " FROM cur), binned AS (SELECT "
    + ", ".join(f"{_bin_sql(c)} AS b_{c}" for c in MEASURES)
    + " FROM cur, b)\n"
    + _union(
        [
            f"SELECT '{a}' AS x, '{c}' AS y, b_{a} AS x_bin, b_{c} AS y_bin, count(*) AS rows FROM binned "
            f"WHERE b_{a} IS NOT NULL AND b_{c} IS NOT NULL GROUP BY b_{a}, b_{c}"
            for i, a in enumerate(MEASURES)
            for j, c in enumerate(MEASURES)
            if i < j
        ]
    )
)

FORMATTED_GROUP_SHARES_SQL = f"""
SELECT measure, group_column, group_value, replace(format('{{:,}}', total), ',', '.') AS total_text,
       CASE WHEN percent IS NULL THEN NULL ELSE printf('%.2f', percent) || '%' END AS percent_text
FROM ({GROUP_SHARES_SQL.replace("WITH cur AS MATERIALIZED", "WITH cur AS", 1)})
"""


def profile_tables(current: DataFrame) -> dict[str, DataFrame]:
    """Every profiling result of the flow fact, computed from ``current`` (the current rows)."""
    gold_free = {
        "null_counts": stats.null_counts(current, S.SHEET_NAMES),
        "distinct_counts": stats.distinct_counts(current, S.SHEET_NAMES),
        "category_frequencies": stats.frequencies(current, S.CATEGORY_COLUMNS),
        "describe": stats.describe(current, S.NUMERIC_COLUMNS),
        "correlation_matrix": stats.correlation_matrix(current, S.NUMERIC_COLUMNS),
        "outlier_summary": stats.outlier_summary(current, OUTLIER_COLUMNS),
        "box_stats": stats.box_stats(current, MEASURES),
        "grouped_box_stats": stats.grouped_box_stats(current, MEASURES, S.GROUPING_COLUMNS),
        "group_shares": stats.group_shares(current, MEASURES, S.GROUPING_COLUMNS),
        "rate_histograms": stats.histogram(current, S.RATE_COLUMNS, HISTOGRAM_BINS),
        "measure_pair_density": stats.pair_density(current, MEASURES, HISTOGRAM_BINS),
    }
    return gold_free


def write_profile(spark: SparkSession, current: DataFrame, out_dir: str) -> DataFrame:
    """Write the current rows once, then every profiling table computed from that stored copy.

    Storing the current rows first cuts the lineage: the eleven profiles scan a Parquet table
    instead of re-running the merge of all workbooks each. Returns ``table_name, path, rows``.
    """
    from edulake.sources.lake import parquet_overwrite, parquet_scan

    base = out_dir.rstrip("/")
    stored = parquet_scan(spark, parquet_overwrite(current, f"{base}/current_rows"))
    paths = {name: parquet_overwrite(table, f"{base}/{name}") for name, table in profile_tables(stored).items()}
    parts = [
        parquet_scan(spark, p).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table_name"), F.lit(p).alias("path"), "rows")
        for n, p in paths.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def flow_profile_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the whole profiling workload in one job, writing every result table under the shared folder."""
    from edulake.sources.tables import run_dir

    return write_profile(spark, current_flow(spark, source_dir), run_dir(spark, "profile"))

ENTRANT_SHARE_SQL = f"""
SELECT nome_regiao_geografica_curso, coalesce(sum(quantidade_ingressante_curso), 0)::BIGINT AS entrants,
       CASE WHEN sum(coalesce(sum(quantidade_ingressante_curso), 0)) OVER () = 0 THEN NULL
            ELSE 100.0 * coalesce(sum(quantidade_ingressante_curso), 0) / sum(coalesce(sum(quantidade_ingressante_curso), 0)) OVER () END AS percent
FROM ({GOLD_FLOW_SQL}) WHERE nome_regiao_geografica_curso IS NOT NULL GROUP BY nome_regiao_geografica_curso
"""

DESCRIBE_ROUNDED_SQL = "SELECT column_name, count, " + ", ".join(
    f"CASE WHEN column_name IN ({', '.join(repr(c) for c in OUTLIER_COLUMNS)}) THEN round_even({s} * 100.0, 0) / 100.0 ELSE round_even({s}, 0) END AS {s}"
    for s in ["mean", "std", "min", "q25", "q50", "q75", "max"]
) + f" FROM ({DESCRIBE_SQL})"

FORMATTED_FREQUENCIES_SQL = f"""
SELECT column_name, value, format('{{:,}}', count) AS count_text, format('{{:,}}', total) AS total_text,
       printf('%.2f', share * 100.0) || '%' AS share_text
FROM ({CATEGORY_FREQUENCIES_SQL})
"""
