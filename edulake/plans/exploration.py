"""Exploration reports over the current flow rows and the refined layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edulake import schemas as S
from edulake.operators import explore
from edulake.plans.flow import current_flow, gold_flow, silver_from_sources
from edulake.plans.flow import CURRENT_FLOW_ROWS_SQL as _CUR
from edulake.plans.flow import GOLD_FLOW_SQL, SILVER_FLOW_SQL

# The institution name inspected by default: a name shared by several institution codes.
DEFAULT_INSTITUTION_NAME = "CENTRO UNIVERSITÁRIO DIGITAL DO PLANALTO - UNIDIGITAL"
# Programme names of the computing field.
COMPUTING_PATTERN = "%COMPUTAÇÃO%"


def flow_rows_missing_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct whole current rows (31 sheet columns) whose state code is missing."""
    return explore.null_rows(current_flow(spark, source_dir).select(*S.SHEET_NAMES), "CO_UF")


def institution_codes_for_name(spark: SparkSession, source_dir: str, name: str = DEFAULT_INSTITUTION_NAME) -> DataFrame:
    """Distinct institution code and name pairs whose name equals ``name`` exactly."""
    return explore.codes_for_name(current_flow(spark, source_dir, ["CO_IES", "NO_IES"]), "CO_IES", "NO_IES", name)


def computing_course_codes(spark: SparkSession, source_dir: str, pattern: str = COMPUTING_PATTERN) -> DataFrame:
    """Distinct programme code and name pairs whose name matches ``pattern`` (SQL ``LIKE``)."""
    return explore.filter_like(current_flow(spark, source_dir, ["NO_CURSO"]), "NO_CURSO", pattern).select("CO_CURSO", "NO_CURSO").distinct()


def rarest_computing_course_names(spark: SparkSession, source_dir: str, pattern: str = COMPUTING_PATTERN, k: int = 100) -> DataFrame:
    """The ``k`` computing programme names carried by the fewest distinct programme codes."""
    return explore.rarest_names(current_flow(spark, source_dir, ["NO_CURSO"]), "CO_CURSO", "NO_CURSO", pattern, k)


def flow_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current rows in total and those missing municipality, state or region, in one pass."""
    return current_flow(spark, source_dir, ["CO_MUNICIPIO", "CO_UF", "CO_REGIAO"]).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("CO_MUNICIPIO").isNull()).alias("null_municipio"),
        F.count_if(F.col("CO_UF").isNull()).alias("null_uf"),
        F.count_if(F.col("CO_REGIAO").isNull()).alias("null_regiao"),
    )


def entry_reference_year_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct entry and reference year pairs, NULL included."""
    return explore.distinct_values(current_flow(spark, source_dir, []), ["NU_ANO_INGRESSO", "NU_ANO_REFERENCIA"])


# Gold attributes counted by code and label: attribute -> (code column, label column or None).
GOLD_COUNTED = {
    "categoria_administrativa": ("codigo_categoria_administrativa", "nome_categoria_administrativa"),
    "organizacao_academica": ("codigo_organizacao_academica", "nome_organizacao_academica"),
    "tipo_grau_academico": ("codigo_tipo_grau_academico", "nome_tipo_grau_academico"),
    "tipo_modalidade_ensino": ("codigo_tipo_modalidade_ensino", "nome_tipo_modalidade_ensino"),
    "regiao": ("codigo_regiao_geografica_curso", "nome_regiao_geografica_curso"),
    "ano_referencia": ("ano_referencia", None),
}


def gold_code_label_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold rows per code and label of six attributes, NULL groups kept, in one scan of gold."""
    gold = gold_flow(silver_from_sources(spark, source_dir, ["TP_CATEGORIA_ADMINISTRATIVA", "TP_ORGANIZACAO_ACADEMICA", "TP_GRAU_ACADEMICO", "TP_MODALIDADE_ENSINO", "CO_REGIAO"]))
    items = [
        F.struct(
            F.lit(attr).alias("attribute"),
            F.col(code).cast("bigint").alias("code"),
            (F.col(label) if label else F.lit(None).cast("string")).alias("label"),
        )
        for attr, (code, label) in GOLD_COUNTED.items()
    ]
    long = gold.select(F.inline(F.array(*items)))
    return explore.group_count(long, ["attribute", "code", "label"])


def ambiguous_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Institution and programme names shared by more than one code: ``entity, name, cnt``."""
    cur = current_flow(spark, source_dir, ["CO_IES", "NO_IES", "NO_CURSO"])
    inst = explore.ambiguous_names(cur, "CO_IES", "NO_IES").select(F.lit("institution").alias("entity"), F.col("NO_IES").alias("name"), "cnt")
    course = explore.ambiguous_names(cur, "CO_CURSO", "NO_CURSO").select(F.lit("course").alias("entity"), F.col("NO_CURSO").alias("name"), "cnt")
    return inst.unionByName(course)


def municipality_null_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current rows split by whether the municipality code is missing."""
    return explore.null_split(current_flow(spark, source_dir, ["CO_MUNICIPIO"]), "CO_MUNICIPIO")


def region_code_listing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct region codes and names of the silver flow, numbered in ascending order, NULL first."""
    pairs = explore.distinct_values(silver_from_sources(spark, source_dir, ["CO_REGIAO"]), ["codigo_regiao_geografica_curso", "nome_regiao_geografica_curso"])
    from pyspark.sql import Window

    w = Window.orderBy(F.col("codigo_regiao_geografica_curso").asc_nulls_first(), F.col("nome_regiao_geografica_curso").asc_nulls_first())
    return pairs.select(F.row_number().over(w).alias("position"), "codigo_regiao_geografica_curso", "nome_regiao_geografica_curso")


PREVIEW_COLUMNS = ["CO_CURSO", "NU_ANO_INGRESSO", "NU_ANO_REFERENCIA", "CO_IES", "NO_CURSO", "QT_INGRESSANTE", "QT_PERMANENCIA", "TAP"]


def flow_preview(spark: SparkSession, source_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` current rows by programme, entry year and reference year (NULL first)."""
    cur = current_flow(spark, source_dir, PREVIEW_COLUMNS).select(*PREVIEW_COLUMNS)
    order = [F.col(k).asc_nulls_first() for k in S.FLOW_KEY]
    return explore.preview(cur, n, order)


# --------------------------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables registered as views under their names.


_SHEET = ", ".join(S.SHEET_NAMES)

ROWS_MISSING_STATE_SQL = f"SELECT DISTINCT {_SHEET} FROM ({_CUR}) WHERE CO_UF IS NULL"

INSTITUTION_CODES_FOR_NAME_SQL = (
    f"SELECT DISTINCT CO_IES, NO_IES FROM ({_CUR}) WHERE NO_IES = 'CENTRO UNIVERSITÁRIO DIGITAL DO PLANALTO - UNIDIGITAL'"
)

COMPUTING_COURSE_CODES_SQL = f"SELECT DISTINCT CO_CURSO, NO_CURSO FROM ({_CUR}) WHERE NO_CURSO LIKE '%COMPUTAÇÃO%'"

RAREST_COMPUTING_NAMES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY cnt, NO_CURSO) AS INTEGER) AS rank, NO_CURSO, cnt FROM (
  SELECT NO_CURSO, count(*) AS cnt FROM (SELECT DISTINCT CO_CURSO, NO_CURSO FROM ({_CUR}))
  WHERE NO_CURSO LIKE '%COMPUTAÇÃO%' GROUP BY NO_CURSO ORDER BY cnt, NO_CURSO LIMIT 100)
"""

FLOW_ROW_COUNTS_SQL = f"""
SELECT count(*) AS rows, count(*) FILTER (WHERE CO_MUNICIPIO IS NULL) AS null_municipio,
       count(*) FILTER (WHERE CO_UF IS NULL) AS null_uf, count(*) FILTER (WHERE CO_REGIAO IS NULL) AS null_regiao
FROM ({_CUR})
"""

YEAR_PAIRS_SQL = f"SELECT DISTINCT NU_ANO_INGRESSO, NU_ANO_REFERENCIA FROM ({_CUR})"

AMBIGUOUS_NAMES_SQL = f"""
SELECT 'institution' AS entity, NO_IES AS name, count(*) AS cnt FROM (SELECT DISTINCT CO_IES, NO_IES FROM ({_CUR})) GROUP BY NO_IES HAVING count(*) > 1
UNION ALL
SELECT 'course' AS entity, NO_CURSO AS name, count(*) AS cnt FROM (SELECT DISTINCT CO_CURSO, NO_CURSO FROM ({_CUR})) GROUP BY NO_CURSO HAVING count(*) > 1
"""

MUNICIPALITY_NULL_SPLIT_SQL = f"SELECT CO_MUNICIPIO IS NULL AS is_null, count(*) AS rows FROM ({_CUR}) GROUP BY 1"

FLOW_PREVIEW_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY CO_CURSO NULLS FIRST, NU_ANO_INGRESSO NULLS FIRST, NU_ANO_REFERENCIA NULLS FIRST) AS INTEGER) AS position,
       CO_CURSO, NU_ANO_INGRESSO, NU_ANO_REFERENCIA, CO_IES, NO_CURSO, QT_INGRESSANTE, QT_PERMANENCIA, TAP
FROM ({_CUR}) ORDER BY CO_CURSO NULLS FIRST, NU_ANO_INGRESSO NULLS FIRST, NU_ANO_REFERENCIA NULLS FIRST LIMIT 20
"""

GOLD_CODE_LABEL_COUNTS_SQL = "WITH g AS MATERIALIZED (" + GOLD_FLOW_SQL + ")\n" + "\nUNION ALL\n".join(
    f"SELECT '{attr}' AS attribute, {code}::BIGINT AS code, {label if label else 'NULL::VARCHAR'} AS label, count(*) AS qtde FROM g GROUP BY ALL"
    for attr, (code, label) in GOLD_COUNTED.items()
)

REGION_CODE_LISTING_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY codigo_regiao_geografica_curso NULLS FIRST, nome_regiao_geografica_curso NULLS FIRST) AS INTEGER) AS position,
       codigo_regiao_geografica_curso, nome_regiao_geografica_curso
FROM (SELECT DISTINCT codigo_regiao_geografica_curso, nome_regiao_geografica_curso FROM ({SILVER_FLOW_SQL}))
"""
