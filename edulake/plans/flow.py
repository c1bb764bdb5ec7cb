"""The student-flow fact: typed bronze, the current rows, silver enrichment and gold labels.

Sheet rows arrive as text, possibly landed twice, and a corrected workbook published later
repeats some rows of a cohort with revised values. The current fact keeps, per programme cohort
and reference year, the row of the latest publication.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edulake import schemas as S
from edulake.functions.cells import to_integral, typed_cell
from edulake.operators.latest import alone_and_shared, latest_per_key
from edulake.operators.transform import broadcast_if_small, decode_labels, left_enrich, select_rename
from edulake.plans import geography
from edulake.sources.tables import read_table, spread

# Upper bound on the rows of a geography dimension that may be broadcast to every task.
DIMENSION_BROADCAST_ROWS = 200_000


def sheet_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The landed spreadsheet rows, all cells as text, spread over the cluster if under-split."""
    return spread(read_table(spark, source_dir, "flow_sheet_rows"), by=["arquivo", "linha"])


def _sheet_subset(columns) -> list[str]:
    """The sheet columns to carry, in sheet order: the key always, plus ``columns`` (default: all)."""
    if columns is None:
        return list(S.SHEET_NAMES)
    wanted = set(columns) | set(S.FLOW_KEY)
    return [c for c in S.SHEET_NAMES if c in wanted]


def typed_rows(rows: DataFrame, columns=None) -> DataFrame:
    """Bronze typing of every landed row (repeats kept): provenance, then the typed sheet columns
    (all 31, or the key and ``columns`` only, so the scan reads no other column).

    Whole numbers of one type are read by one expression over an array of their cells: an expression for each column
    makes a method too long for the JVM to compile, which takes about three times as long.
    """
    names = _sheet_subset(columns)

    def reader(t: str) -> Callable[[Column], Column]:
        return lambda cell: to_integral(cell, t)

    whole = {t: [n for n in names if S.SHEET_TYPES[n] == t] for t in ("int", "bigint")}
    arrays = [F.transform(F.array(*cells), reader(t)).alias(f"__{t}") for t, cells in whole.items()]
    read = rows.select(*S.PROVENANCE, *[typed_cell(n, S.SHEET_TYPES[n]).alias(n) for n in names if S.SHEET_TYPES[n] not in whole], *arrays)
    place = {n: F.get(f"__{t}", F.lit(i)).alias(n) for t, cells in whole.items() for i, n in enumerate(cells)}
    return read.select(*S.PROVENANCE, *[place.get(n, n) for n in names])


def bronze_flow(rows: DataFrame) -> DataFrame:
    """Bronze flow: one typed row per distinct ``(arquivo, linha)``; repeated landings count once.

    Rows landed twice from one sheet row are exact copies, so removing whole-row repeats keeps one
    row per ``(arquivo, linha)``. Only rows that share these two are shuffled; the others stay where they lie, in the
    order of their sheet, in which they also take the least space when written.
    """
    alone, shared = alone_and_shared(rows, ["arquivo", "linha"])
    return typed_rows(alone.unionByName(shared.repartition("arquivo", "linha").distinct()))


CURRENT_COLUMNS = ["arquivo", "publicado_em", *S.SHEET_NAMES]


def current_rows(typed: DataFrame, keep_line: bool = False) -> DataFrame:
    """The current flow rows: per ``(CO_CURSO, NU_ANO_INGRESSO, NU_ANO_REFERENCIA)`` the row of the latest
    publication (ties: larger ``arquivo``, then larger ``linha``).

    Takes typed rows, repeats included: the maximum over a key's rows is the same whether a sheet
    row was landed once or twice, so no separate de-duplication pass is needed. ``keep_line`` also
    returns the kept row's ``linha``.
    """
    others = [c for c in S.SHEET_NAMES if c not in S.FLOW_KEY and c in typed.columns]
    latest = latest_per_key(
        typed, key=S.FLOW_KEY, order=["publicado_em", "arquivo", "linha"], columns=["publicado_em", "arquivo", "linha", *others]
    )
    out = [c for c in CURRENT_COLUMNS if c in latest.columns]
    return latest.select(*out, *(["linha"] if keep_line else []))


def merged_rows(rows: DataFrame, typed: Callable[[DataFrame], DataFrame] = lambda rows: rows, key: list[Column | str] = S.FLOW_KEY, keep_line: bool = False) -> DataFrame:
    """As ``current_rows(typed(rows), keep_line)``, but only rows that share their ``key`` with others are shuffled.

    ``key`` gives the typed cohort key in terms of ``rows``. Most sheet rows are never revised nor landed twice, and
    are current as they are.
    """
    alone, shared = alone_and_shared(rows, key)
    latest = current_rows(typed(shared), keep_line)
    return typed(alone).select(latest.columns).unionByName(latest)


def _typed_key() -> list[Column]:
    """The cohort key of a sheet row that is not typed yet."""
    return [typed_cell(k, S.SHEET_TYPES[k]) for k in S.FLOW_KEY]


def current_flow(spark: SparkSession, source_dir: str, columns=None) -> DataFrame:
    """The current flow rows built from the raw sheet rows under ``source_dir``.

    ``columns`` names the sheet columns the caller needs (the key is always kept); the others are
    never read, typed or shuffled. Which row wins depends only on the key and the publication
    order, so the rows are the same whatever columns are asked for.
    """
    return merged_rows(sheet_rows(spark, source_dir), lambda rows: typed_rows(rows, columns), _typed_key())


def silver_flow(current: DataFrame, states: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Silver flow: names of region, state and municipality joined in, all columns renamed.

    Two left joins on the geography dimensions, each broadcast after a bounded size check; the
    region name is the joined state's region, whatever the fact's region code says.
    """
    states = broadcast_if_small(states.select("estado_id", "estado_nome", "regiao_nome"), DIMENSION_BROADCAST_ROWS)
    municipalities = broadcast_if_small(municipalities.select("municipio_id", "municipio_nome"), DIMENSION_BROADCAST_ROWS)
    joined = left_enrich(
        current,
        [
            (states, "CO_UF", "estado_id", ["estado_nome", "regiao_nome"]),
            (municipalities, "CO_MUNICIPIO", "municipio_id", ["municipio_nome"]),
        ],
    )
    out = []
    for bronze, silver in S.SILVER_FLOW_NAMES.items():
        if bronze not in current.columns:
            continue
        out.append(F.col(bronze).alias(silver))
        if silver in S.SILVER_JOINED_NAMES:
            name, source = S.SILVER_JOINED_NAMES[silver]
            out.append(F.col(source).alias(name))
    return joined.select(out)


def rows_of_silver(silver: DataFrame) -> DataFrame:
    """The current rows that ``silver`` was made from, without ``arquivo`` and ``publicado_em``.

    A state or municipality id that the dimensions listed twice has repeated its rows in ``silver``; they stay repeated.
    """
    return select_rename(silver, {name: bronze for bronze, name in S.SILVER_FLOW_NAMES.items()})


def gold_flow(silver: DataFrame) -> DataFrame:
    """Gold flow: four coded columns renamed ``codigo_...`` and each followed by its label."""
    out = []
    for name in silver.columns:
        if name in S.GOLD_DECODES:
            code_name, label_name, labels, default = S.GOLD_DECODES[name]
            out.append(F.col(name).alias(code_name))
            out.append(decode_labels(name, labels, default).alias(label_name))
        else:
            out.append(F.col(name))
    return silver.select(out)


def silver_from_sources(spark: SparkSession, source_dir: str, columns=None) -> DataFrame:
    """Silver flow from the raw inputs; ``columns`` (bronze names) narrows the fact as in :func:`current_flow`,
    and the joins always run, since a repeated dimension key repeats fact rows."""
    resp = geography.responses(spark, source_dir)
    states = geography.silver_states(geography.bronze_states(resp))
    munis = geography.municipality_names(resp)
    needed = None if columns is None else list(set(columns) | {"CO_REGIAO", "CO_UF", "CO_MUNICIPIO"})
    return silver_flow(current_flow(spark, source_dir, needed), states, munis)


# --------------------------------------------------------------------------- reports


def flow_bronze_load(spark: SparkSession, source_dir: str) -> DataFrame:
    return bronze_flow(sheet_rows(spark, source_dir))


def flow_current_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return current_flow(spark, source_dir)


def flow_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver_from_sources(spark, source_dir)


def flow_gold(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold_flow(silver_from_sources(spark, source_dir))


def flow_duplicate_landing_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Workbooks with sheet rows landed more than once: rows landed, distinct rows, repeats, most copies."""
    per_row = sheet_rows(spark, source_dir).groupBy("arquivo", "linha").agg(F.count(F.lit(1)).alias("copies"))
    return (
        per_row.groupBy("arquivo")
        .agg(
            F.sum("copies").alias("rows_landed"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.max("copies").alias("max_copies"),
        )
        .filter(F.col("max_copies") > 1)
        .select(
            "arquivo",
            "rows_landed",
            "distinct_rows",
            (F.col("rows_landed") - F.col("distinct_rows")).alias("repeated_rows"),
            "max_copies",
        )
    )


def flow_revision_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze rows superseded by a current row from another ``(arquivo, linha)``, old and new values side by side.

    A join of bronze with the current rows on the cohort key (NULL-safe, as NULL key parts group
    together); adaptive execution splits a key that is much larger than the others.
    """
    rows = sheet_rows(spark, source_dir)
    measures = ["QT_PERMANENCIA", "QT_DESISTENCIA"]
    old = typed_rows(rows.dropDuplicates(["arquivo", "linha"]), measures).select(
        *S.FLOW_KEY,
        F.col("arquivo").alias("old_arquivo"),
        F.col("linha").alias("old_linha"),
        F.col("QT_PERMANENCIA").alias("old_permanencia"),
        F.col("QT_DESISTENCIA").alias("old_desistencia"),
    )
    new = merged_rows(rows, lambda r: typed_rows(r, measures), _typed_key(), keep_line=True).select(
        *[F.col(k).alias(f"new_{k}") for k in S.FLOW_KEY],
        F.col("arquivo").alias("new_arquivo"),
        F.col("linha").alias("new_linha"),
        F.col("QT_PERMANENCIA").alias("new_permanencia"),
        F.col("QT_DESISTENCIA").alias("new_desistencia"),
    )
    on = [F.col(k).eqNullSafe(F.col(f"new_{k}")) for k in S.FLOW_KEY]
    joined = old.join(new, on, "inner")
    replaced = ~(F.col("old_arquivo").eqNullSafe(F.col("new_arquivo")) & F.col("old_linha").eqNullSafe(F.col("new_linha")))
    return joined.filter(replaced).select(
        *S.FLOW_KEY, "old_arquivo", "new_arquivo", "old_permanencia", "new_permanencia", "old_desistencia", "new_desistencia"
    )


# --------------------------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables registered as views under their names; the tests
# compare the Spark jobs above with them.


def _typed_cell_sql(name: str, type_name: str) -> str:
    t = f"trim({name})"
    if type_name == "string":
        return f"CASE WHEN {name} IS NULL OR {t} = '' OR {t} = 'NaN' THEN NULL ELSE {name} END AS {name}"
    number = f"regexp_full_match({t}, '[+-]?[0-9]+([.][0-9]+)?')"
    if type_name == "double":
        return f"CASE WHEN {number} THEN TRY_CAST({t} AS DOUBLE) END AS {name}"
    sql_type = "INTEGER" if type_name == "int" else "BIGINT"
    return f"CASE WHEN {number} THEN TRY_CAST(split_part({t}, '.', 1) AS {sql_type}) END AS {name}"


# Every landed sheet row with bronze typing.
TYPED_ROWS_SQL = "SELECT arquivo, linha, publicado_em, " + ", ".join(_typed_cell_sql(n, t) for n, t in S.SHEET_COLUMNS) + " FROM flow_sheet_rows"

# Bronze: one typed row per distinct (arquivo, linha).
BRONZE_FLOW_SQL = f"SELECT DISTINCT ON (arquivo, linha) * FROM ({TYPED_ROWS_SQL}) ORDER BY arquivo, linha"

# The current flow rows, with linha kept for comparisons with bronze.
CURRENT_WITH_LINE_SQL = (
    "SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY CO_CURSO, NU_ANO_INGRESSO, NU_ANO_REFERENCIA "
    f"ORDER BY publicado_em DESC, arquivo DESC, linha DESC) AS rn FROM ({TYPED_ROWS_SQL})) WHERE rn = 1"
)

# The current flow rows: the latest publication per programme cohort and reference year.
CURRENT_FLOW_ROWS_SQL = f"SELECT {', '.join(CURRENT_COLUMNS)} FROM ({CURRENT_WITH_LINE_SQL})"

# Workbooks with sheet rows landed more than once.
DUPLICATE_LANDING_SQL = """
SELECT arquivo, sum(copies) AS rows_landed, count(*) AS distinct_rows, sum(copies) - count(*) AS repeated_rows, max(copies) AS max_copies
FROM (SELECT arquivo, linha, count(*) AS copies FROM flow_sheet_rows GROUP BY arquivo, linha)
GROUP BY arquivo HAVING max(copies) > 1
"""

# Bronze rows superseded by a current row from another sheet row.
REVISION_DIFF_SQL = f"""
SELECT b.CO_CURSO, b.NU_ANO_INGRESSO, b.NU_ANO_REFERENCIA, b.arquivo AS old_arquivo, c.arquivo AS new_arquivo,
       b.QT_PERMANENCIA AS old_permanencia, c.QT_PERMANENCIA AS new_permanencia,
       b.QT_DESISTENCIA AS old_desistencia, c.QT_DESISTENCIA AS new_desistencia
FROM ({BRONZE_FLOW_SQL}) b JOIN ({CURRENT_WITH_LINE_SQL}) c
  ON b.CO_CURSO IS NOT DISTINCT FROM c.CO_CURSO AND b.NU_ANO_INGRESSO IS NOT DISTINCT FROM c.NU_ANO_INGRESSO
 AND b.NU_ANO_REFERENCIA IS NOT DISTINCT FROM c.NU_ANO_REFERENCIA
WHERE NOT (b.arquivo IS NOT DISTINCT FROM c.arquivo AND b.linha IS NOT DISTINCT FROM c.linha)
"""


def sheet_cell_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """The type a landing load would infer for each of the 31 sheet columns, from all landed rows."""
    from edulake.sources.workbooks import infer_cell_types

    return infer_cell_types(sheet_rows(spark, source_dir), S.SHEET_NAMES)


def _cell_type_sql(c: str) -> str:
    t = f"trim({c})"
    present = f"NOT ({c} IS NULL OR {t} = '' OR {t} = 'NaN')"
    is_long = f"(regexp_full_match({t}, '[+-]?[0-9]+([.]0+)?') AND TRY_CAST(split_part({t}, '.', 1) AS BIGINT) IS NOT NULL)"
    is_dec = f"regexp_full_match({t}, '[+-]?[0-9]+([.][0-9]+)?')"
    return (
        f"SELECT '{c}' AS column_name, CASE WHEN count(*) FILTER (WHERE {present}) = 0 THEN 'string' "
        f"WHEN count(*) FILTER (WHERE {present} AND NOT {is_long}) = 0 THEN 'long' "
        f"WHEN count(*) FILTER (WHERE {present} AND NOT {is_dec}) = 0 THEN 'double' ELSE 'string' END AS inferred_type, "
        f"count(*) FILTER (WHERE {present}) AS non_missing, count(*) FILTER (WHERE NOT ({present})) AS missing FROM flow_sheet_rows"
    )


# The inferred type of each sheet column.
SHEET_CELL_TYPES_SQL = "\nUNION ALL\n".join(_cell_type_sql(c) for c in S.SHEET_NAMES)


def _silver_select_sql() -> str:
    out = []
    for bronze, silver in S.SILVER_FLOW_NAMES.items():
        out.append(f"c.{bronze} AS {silver}")
        if silver in S.SILVER_JOINED_NAMES:
            name, source = S.SILVER_JOINED_NAMES[silver]
            out.append(f"{source} AS {name}")
    return ", ".join(out)


# Silver flow: the current rows with region, state and municipality names, renamed.
SILVER_FLOW_SQL = f"""
SELECT {_silver_select_sql()}
FROM ({CURRENT_FLOW_ROWS_SQL}) c
LEFT JOIN ({geography.STATES_SILVER_SQL}) s ON c.CO_UF = s.estado_id
LEFT JOIN ({geography.MUNICIPALITY_NAMES_SQL}) m ON c.CO_MUNICIPIO = m.municipio_id
"""


def _gold_select_sql() -> str:
    out = []
    silver_cols = []
    for bronze, silver in S.SILVER_FLOW_NAMES.items():
        silver_cols.append(silver)
        if silver in S.SILVER_JOINED_NAMES:
            silver_cols.append(S.SILVER_JOINED_NAMES[silver][0])
    for c in silver_cols:
        if c in S.GOLD_DECODES:
            code, label, labels, default = S.GOLD_DECODES[c]
            cases = " ".join(f"WHEN {c} = {k} THEN '{v}'" for k, v in labels.items())
            out.append(f"{c} AS {code}")
            out.append(f"CASE {cases} ELSE '{default}' END AS {label}")
        else:
            out.append(c)
    return ", ".join(out)


# Gold flow: four codes renamed and followed by their labels.
GOLD_FLOW_SQL = f"SELECT {_gold_select_sql()} FROM ({SILVER_FLOW_SQL})"
