"""Data-quality reports of the flow fact and its dimensions: hot keys, orphan codes, region
disagreements, institution name variants and entities, and bounded-memory approximations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edulake import schemas as S
from edulake.operators.graph import bipartite_components
from edulake.operators.sketches import bernoulli_sample, heavy_hitters
from edulake.operators.stats import unpivot
from edulake.plans import geography
from edulake.plans.flow import current_flow
from edulake.plans.flow import CURRENT_FLOW_ROWS_SQL as _CUR
from edulake.plans.geography import MUNICIPALITY_NAMES_SQL, STATES_SILVER_SQL
from edulake.sources.tables import stored

HOT_KEY_COLUMNS = ["CO_IES", "CO_CURSO", "CO_UF", "CO_MUNICIPIO"]


def hot_keys(df: DataFrame, cols: list[str], threshold: float) -> DataFrame:
    """Values (NULL included) holding at least ``threshold`` of all rows, per column:
    ``column_name, value, rows, share``. Counts are combined map-side, so a hot value costs one
    row per task in the shuffle."""
    long = unpivot(df, cols, "bigint")
    counts = stored(long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows")), "key-counts")
    # every row has one value per column, NULL included
    n = counts.filter(F.col("column_name") == cols[0]).agg(F.sum("rows")).scalar()
    return counts.select("column_name", "value", "rows", (F.col("rows") / n).alias("share")).filter(F.col("share") >= F.lit(threshold))


def hot_key_report(spark: SparkSession, source_dir: str, threshold: float = 0.01) -> DataFrame:
    """Join and grouping keys of the current rows whose single values hold at least ``threshold`` of the rows."""
    return hot_keys(current_flow(spark, source_dir, HOT_KEY_COLUMNS), HOT_KEY_COLUMNS, threshold)


def _dimensions(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    resp = geography.responses(spark, source_dir)
    states = geography.silver_states(geography.bronze_states(resp))
    munis = geography.municipality_names(resp)
    return states, munis


def fact_dimension_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """State and municipality codes of the current rows without a match in the silver dimensions.

    The fact is reduced to one row per code before the anti joins, so the joins see only
    distinct codes however large the fact is.
    """
    cur = current_flow(spark, source_dir, ["CO_UF", "CO_MUNICIPIO"])
    states, munis = _dimensions(spark, source_dir)
    uf = cur.filter(F.col("CO_UF").isNotNull()).groupBy("CO_UF").agg(F.count(F.lit(1)).alias("rows"))
    mu = cur.filter(F.col("CO_MUNICIPIO").isNotNull()).groupBy("CO_MUNICIPIO").agg(F.count(F.lit(1)).alias("rows"))
    uf_orphans = uf.join(states.select("estado_id"), F.col("CO_UF") == F.col("estado_id"), "left_anti").select(
        F.lit("uf").alias("code_kind"), F.col("CO_UF").cast("bigint").alias("code"), "rows"
    )
    mu_orphans = mu.join(munis.select("municipio_id"), F.col("CO_MUNICIPIO") == F.col("municipio_id"), "left_anti").select(
        F.lit("municipio").alias("code_kind"), F.col("CO_MUNICIPIO").alias("code"), "rows"
    )
    return uf_orphans.unionByName(mu_orphans)


def region_code_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flow rows whose region code disagrees with their state's region, per (state, code, state region)."""
    cur = current_flow(spark, source_dir, ["CO_UF", "CO_REGIAO"])
    states, _ = _dimensions(spark, source_dir)
    pairs = cur.filter(F.col("CO_UF").isNotNull() & F.col("CO_REGIAO").isNotNull()).groupBy("CO_UF", "CO_REGIAO").agg(F.count(F.lit(1)).alias("rows"))
    regions = states.filter(F.col("regiao_id").isNotNull()).select("estado_id", "regiao_id").distinct()
    return (
        pairs.join(regions, F.col("CO_UF") == F.col("estado_id"))
        .filter(F.col("CO_REGIAO") != F.col("regiao_id"))
        .groupBy("CO_UF", "CO_REGIAO", "regiao_id")
        .agg(F.sum("rows").alias("rows"))
    )


def _institution_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    return current_flow(spark, source_dir, ["CO_IES", "NO_IES"]).filter(F.col("CO_IES").isNotNull() & F.col("NO_IES").isNotNull()).select("CO_IES", "NO_IES").distinct()


def institution_name_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Institution codes appearing with more than one distinct name, the names sorted by code point."""
    pairs = _institution_pairs(spark, source_dir)
    return (
        pairs.groupBy("CO_IES")
        .agg(F.count(F.lit(1)).alias("n_names"), F.sort_array(F.collect_list("NO_IES")).alias("names"))
        .filter(F.col("n_names") > 1)
    )


def institution_entity_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Institution codes grouped into entities: codes linked through shared names, transitively."""
    pairs = _institution_pairs(spark, source_dir)
    codes = current_flow(spark, source_dir, ["CO_IES"]).filter(F.col("CO_IES").isNotNull()).select("CO_IES").distinct()
    comp = bipartite_components(pairs, "CO_IES", "NO_IES", nodes=codes)
    return comp.select(F.col("node").alias("CO_IES"), "component", "component_size")


def heavy_institutions_approx(spark: SparkSession, source_dir: str, threshold: float = 0.01) -> DataFrame:
    """Institutions holding at least ``threshold`` of the current rows, from bounded-memory summaries."""
    return heavy_hitters(current_flow(spark, source_dir, ["CO_IES"]).select("CO_IES"), "CO_IES", threshold)


SAMPLE_COLUMNS = [*S.FLOW_KEY, "CO_REGIAO", "QT_INGRESSANTE", "QT_PERMANENCIA"]


def entrant_stratified_sample(spark: SparkSession, source_dir: str, fraction: float = 0.01, seed: int = 20240601) -> DataFrame:
    """A reproducible sample of the current rows: each row kept with probability ``fraction`` in
    every region stratum, chosen by a hash of its key and ``seed``."""
    return bernoulli_sample(current_flow(spark, source_dir, SAMPLE_COLUMNS).select(*SAMPLE_COLUMNS), S.FLOW_KEY, fraction, seed)


# --------------------------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables registered as views under their names.


HOT_KEYS_SQL = "WITH cur AS MATERIALIZED (" + _CUR + ")\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {c}::BIGINT AS value, count(*) AS rows, count(*) / (SELECT count(*) FROM cur) AS share "
    f"FROM cur GROUP BY {c} HAVING count(*) / (SELECT count(*) FROM cur) >= 0.01"
    for c in HOT_KEY_COLUMNS
)

NAME_VARIANTS_SQL = f"""
SELECT CO_IES, count(*) AS n_names, list_sort(list(NO_IES)) AS names
FROM (SELECT DISTINCT CO_IES, NO_IES FROM ({_CUR}) WHERE CO_IES IS NOT NULL AND NO_IES IS NOT NULL)
GROUP BY CO_IES HAVING count(*) > 1
"""

ORPHANS_SQL = f"""
WITH cur AS MATERIALIZED ({_CUR})
SELECT 'uf' AS code_kind, CO_UF::BIGINT AS code, count(*) AS rows FROM cur
WHERE CO_UF IS NOT NULL AND CO_UF NOT IN (SELECT estado_id FROM ({STATES_SILVER_SQL}) WHERE estado_id IS NOT NULL) GROUP BY CO_UF
UNION ALL
SELECT 'municipio' AS code_kind, CO_MUNICIPIO AS code, count(*) AS rows FROM cur
WHERE CO_MUNICIPIO IS NOT NULL AND CO_MUNICIPIO NOT IN (SELECT municipio_id FROM ({MUNICIPALITY_NAMES_SQL}) WHERE municipio_id IS NOT NULL) GROUP BY CO_MUNICIPIO
"""

REGION_MISMATCH_SQL = f"""
SELECT c.CO_UF, c.CO_REGIAO, s.regiao_id, count(*) AS rows
FROM ({_CUR}) c JOIN (SELECT DISTINCT estado_id, regiao_id FROM ({STATES_SILVER_SQL}) WHERE regiao_id IS NOT NULL) s ON c.CO_UF = s.estado_id
WHERE c.CO_REGIAO IS NOT NULL AND c.CO_REGIAO <> s.regiao_id
GROUP BY c.CO_UF, c.CO_REGIAO, s.regiao_id
"""
