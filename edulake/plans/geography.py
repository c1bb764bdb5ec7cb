"""Geography dimensions: state and municipality feeds through bronze and silver, and their checks.

Responses of the geography feed are loaded as rows; the latest valid response is chosen per
feed (states) or per requested URL (municipalities). The feed has a fixed size that does not grow
with the fact, so the dimension tables built here are small and safe to broadcast once their
size has been checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edulake import schemas as S
from edulake.operators.latest import latest_per_key
from edulake.operators.transform import flatten_structs, sanitize_names
from edulake.sources.geo_feed import json_records, latest_valid, ranked_valid, with_validity
from edulake.sources.tables import read_table, spread

STATE_FEED = "estados"
MUNICIPALITY_FEED = "municipios"
_PROVENANCE = ["url", "response_id", "requested_at"]


def responses(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw feed responses, spread over the cluster by response when stored in few splits, so
    that validating and parsing the JSON bodies runs in parallel."""
    return spread(read_table(spark, source_dir, "geo_responses"), by=["response_id"])


# --------------------------------------------------------------------------- bronze


def bronze_states(responses: DataFrame) -> DataFrame:
    """Bronze states: the latest valid state response, one row per array element.

    Ids stay text. The job fails when the state feed has no valid response.
    """
    best = latest_valid(responses.filter(F.col("feed") == STATE_FEED), [], "state")
    return json_records(best, "body", S.STATE_RECORD)


def bronze_municipalities_with_source(responses: DataFrame) -> DataFrame:
    """Bronze municipality records with the ``url``, ``response_id`` and ``requested_at`` of their response.

    Per requested URL (one per state) the latest valid response is read; a URL without a valid
    response fails the job. Hyphenated keys become SQL-safe and the two region ids are narrowed to
    int (a value outside int becomes NULL).
    """
    best = latest_valid(responses.filter(F.col("feed") == MUNICIPALITY_FEED), ["url"], "municipality")
    records = json_records(best, "body", S.MUNICIPALITY_RECORD, keep=_PROVENANCE)
    target = {f.name: f.dataType for f in S.BRONZE_MUNICIPALITY_RECORD.fields}
    return sanitize_names(records, retype={"regiao_imediata": target["regiao_imediata"]})


def bronze_municipalities(responses: DataFrame) -> DataFrame:
    """Bronze municipalities: one nested row per array element of the chosen responses."""
    return without_source(bronze_municipalities_with_source(responses))


def without_source(records: DataFrame) -> DataFrame:
    """Municipality records without the response they came from, as the bronze table holds them."""
    return records.drop(*_PROVENANCE)


# --------------------------------------------------------------------------- silver


def _int_text(c):
    t = F.trim(c)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("int"))


def silver_states(bronze: DataFrame) -> DataFrame:
    """Silver states: six flat columns, ids as int (text that is not an integer gives NULL)."""
    out = []
    for path, name, typ in S.SILVER_STATE_COLUMNS:
        c = F.col(path)
        out.append((_int_text(c) if typ == "int" else c).alias(name))
    return bronze.select(out)


def silver_municipalities(bronze_with_source: DataFrame) -> DataFrame:
    """Silver municipalities: 22 flat columns, one row per municipality id.

    An id listed in several records takes the record of the latest response (``requested_at``,
    then ``response_id``); one aggregation with map-side combining does it.
    """
    latest = latest_per_key(
        bronze_with_source,
        key=["id"],
        order=["requested_at", "response_id"],
        columns=["nome", "microrregiao", "regiao_imediata"],
    )
    return flatten_structs(latest, S.SILVER_MUNICIPALITY_COLUMNS)


def municipality_names(responses: DataFrame) -> DataFrame:
    """``municipio_id, municipio_nome`` of the silver municipality dimension, reading only those two
    fields of the feed: the same rows as :func:`silver_municipalities` for the two columns, at a
    fraction of the parsing cost. Used where the fact only needs names."""
    from pyspark.sql import types as T

    record = T.StructType([T.StructField("id", T.LongType()), T.StructField("nome", T.StringType())])
    best = latest_valid(responses.filter(F.col("feed") == MUNICIPALITY_FEED), ["url"], "municipality")
    records = json_records(best, "body", record, keep=["response_id", "requested_at"])
    latest = latest_per_key(records, key=["id"], order=["requested_at", "response_id"], columns=["nome"])
    return latest.select(F.col("id").alias("municipio_id"), F.col("nome").alias("municipio_nome"))


# --------------------------------------------------------------------------- reports


def states_bronze_load(spark: SparkSession, source_dir: str) -> DataFrame:
    return bronze_states(responses(spark, source_dir))


def municipalities_bronze_load(spark: SparkSession, source_dir: str) -> DataFrame:
    return bronze_municipalities(responses(spark, source_dir))


def states_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver_states(bronze_states(responses(spark, source_dir)))


def municipalities_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver_municipalities(bronze_municipalities_with_source(responses(spark, source_dir)))


def geo_response_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Responses that cannot be loaded, with the reason: ``status``, ``unparsable`` or ``not_array``."""
    v = with_validity(responses(spark, source_dir))
    return v.filter(~F.col("valid")).select("response_id", "feed", "url", "status_code", "reason")


def hierarchy_problems(silver: DataFrame) -> DataFrame:
    """Problems of the municipality dimension, one row per municipality and problem.

    ``missing_microrregiao``: no microregion; ``uf_mismatch``: two of the id's state prefix
    (``id div 100000``) and the states of both hierarchies are present and differ.
    """
    p = F.expr("municipio_id div 100000")
    a = F.col("microregiao_mesoregiao_uf_id").cast("bigint")
    b = F.col("regiao_imediata_intermediaria_uf_id").cast("bigint")

    def differ(x, y):
        return x.isNotNull() & y.isNotNull() & (x != y)

    problems = F.array(
        F.when(F.col("microregiao_id").isNull(), F.lit("missing_microrregiao")),
        F.when(differ(p, a) | differ(p, b) | differ(a, b), F.lit("uf_mismatch")),
    )
    return silver.select("municipio_id", "municipio_nome", F.explode(F.filter(problems, lambda x: x.isNotNull())).alias("problem"))


def municipality_hierarchy_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return hierarchy_problems(municipalities_silver(spark, source_dir))


def dimension_duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Municipality ids listed in more than one loaded record, with the number of records and responses."""
    recs = bronze_municipalities_with_source(responses(spark, source_dir))
    return (
        recs.groupBy("id")
        .agg(F.count(F.lit(1)).alias("records"), F.count_distinct("response_id").alias("responses"))
        .filter(F.col("records") > 1)
    )


def _snapshot(ranked: DataFrame, rank: int) -> DataFrame:
    recs = json_records(ranked.filter(F.col("rank") == rank), "body", S.MUNICIPALITY_RECORD, keep=["response_id", "requested_at"])
    return latest_per_key(recs, key=["id"], order=["requested_at", "response_id"], columns=["nome"])


def geo_feed_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Municipalities added, removed or renamed between the previous and the latest snapshot.

    The latest snapshot takes each URL's latest valid response, the previous one its second latest;
    within a snapshot an id takes the record of the latest response.
    """
    ranked = ranked_valid(responses(spark, source_dir).filter(F.col("feed") == MUNICIPALITY_FEED), ["url"])
    new = _snapshot(ranked, 1).select(F.col("id").alias("nid"), F.col("nome").alias("new_nome"), F.lit(True).alias("in_new"))
    old = _snapshot(ranked, 2).select(F.col("id").alias("oid"), F.col("nome").alias("old_nome"), F.lit(True).alias("in_old"))
    both = old.join(new, F.col("oid") == F.col("nid"), "full_outer")
    change = (
        F.when(F.col("in_old").isNull(), F.lit("added"))
        .when(F.col("in_new").isNull(), F.lit("removed"))
        .when(~F.col("old_nome").eqNullSafe(F.col("new_nome")), F.lit("renamed"))
    )
    return both.select(
        F.coalesce("nid", "oid").alias("municipio_id"), change.alias("change"), "old_nome", "new_nome"
    ).filter(F.col("change").isNotNull())


# --------------------------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables registered as views under their names.

# Each response with its validity: status 200 and a body that is a JSON array of objects.
VALID_RESPONSES_SQL = """
SELECT *, CASE WHEN status_code = 200 AND body IS NOT NULL AND json_valid(body)
               THEN json_type(body) = 'ARRAY'
                    AND coalesce(list_bool_and(list_transform(json_extract(body, '$[*]'), lambda e: json_type(e) = 'OBJECT')), true)
               ELSE false END AS valid
FROM geo_responses
"""

QUARANTINE_SQL = f"""
SELECT response_id, feed, url, status_code,
       CASE WHEN status_code IS NULL OR status_code <> 200 THEN 'status'
            WHEN body IS NULL OR NOT json_valid(body) THEN 'unparsable' ELSE 'not_array' END AS reason
FROM ({VALID_RESPONSES_SQL}) WHERE NOT valid
"""

_STATE_JSON = '[{"id":"VARCHAR","nome":"VARCHAR","regiao":{"nome":"VARCHAR","sigla":"VARCHAR","id":"VARCHAR"},"sigla":"VARCHAR"}]'

# Bronze states: the elements of the latest valid state response.
STATES_BRONZE_SQL = f"""
SELECT s.id, s.nome, s.regiao, s.sigla FROM (
  SELECT unnest(json_transform(body, '{_STATE_JSON}')) AS s FROM (
    SELECT body FROM ({VALID_RESPONSES_SQL}) WHERE feed = 'estados' AND valid ORDER BY requested_at DESC, response_id DESC LIMIT 1))
"""


def _int_text_sql(c: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+') THEN TRY_CAST(trim({c}) AS INTEGER) END"


STATES_SILVER_SQL = f"""
SELECT {_int_text_sql('id')} AS estado_id, nome AS estado_nome, sigla AS estado_sigla,
       {_int_text_sql('regiao.id')} AS regiao_id, regiao.nome AS regiao_nome, regiao.sigla AS regiao_sigla
FROM ({STATES_BRONZE_SQL})
"""

# Municipality ids and names of the silver dimension: per URL the latest valid response, per id
# the record of the latest response.
MUNICIPALITY_NAMES_SQL = f"""
SELECT id AS municipio_id, arg_max(nome, (requested_at, response_id, nome)) AS municipio_nome FROM (
  SELECT response_id, requested_at, r.id, r.nome FROM (
    SELECT response_id, requested_at, unnest(json_transform(body, '[{{"id":"BIGINT","nome":"VARCHAR"}}]')) AS r FROM (
      SELECT arg_max(body, (requested_at, response_id)) AS body,
             arg_max(response_id, (requested_at, response_id)) AS response_id,
             arg_max(requested_at, (requested_at, response_id)) AS requested_at
      FROM ({VALID_RESPONSES_SQL}) WHERE feed = 'municipios' AND valid GROUP BY url)))
GROUP BY id
"""

# Accepted and rejected responses per feed, and the records of the accepted ones.
STREAM_VALIDATION_SQL = f"""
SELECT feed, count(*) FILTER (WHERE valid) AS accepted, count(*) FILTER (WHERE NOT valid) AS rejected,
       coalesce(sum(CASE WHEN valid THEN json_array_length(body) END), 0)::BIGINT AS records
FROM ({VALID_RESPONSES_SQL}) GROUP BY feed
"""

_REGION_JSON = '{"id":"INTEGER","sigla":"VARCHAR","nome":"VARCHAR"}'
_UF_JSON = '{"id":"INTEGER","sigla":"VARCHAR","nome":"VARCHAR","regiao":' + _REGION_JSON + "}"
_MUNICIPALITY_JSON = (
    '[{"id":"BIGINT","nome":"VARCHAR",'
    '"microrregiao":{"id":"BIGINT","nome":"VARCHAR","mesorregiao":{"id":"BIGINT","nome":"VARCHAR","UF":' + _UF_JSON + "}},"
    '"regiao-imediata":{"id":"BIGINT","nome":"VARCHAR","regiao-intermediaria":{"id":"BIGINT","nome":"VARCHAR","UF":' + _UF_JSON + "}}}]"
)

# Municipality records of each URL's latest valid response, with the response they came from.
MUNICIPALITY_RECORDS_SQL = f"""
SELECT response_id, requested_at, r AS rec FROM (
  SELECT response_id, requested_at, unnest(json_transform(body, '{_MUNICIPALITY_JSON}')) AS r FROM (
    SELECT arg_max(body, (requested_at, response_id)) AS body,
           arg_max(response_id, (requested_at, response_id)) AS response_id,
           arg_max(requested_at, (requested_at, response_id)) AS requested_at
    FROM ({VALID_RESPONSES_SQL}) WHERE feed = 'municipios' AND valid GROUP BY url))
"""


def _leaf_sql(path: str) -> str:
    parts = path.split(".")
    parts = ["regiao-imediata" if p == "regiao_imediata" else "regiao-intermediaria" if p == "regiao_intermediaria" else p for p in parts]
    expr = "rec" + "".join(f'."{p}"' for p in parts)
    return f"TRY_CAST({expr} AS INTEGER)" if path in ("regiao_imediata.id", "regiao_imediata.regiao_intermediaria.id") else expr


# Silver municipalities: one row per id, from the record of the latest response.
MUNICIPALITIES_SILVER_SQL = (
    "SELECT "
    + ", ".join(f"{_leaf_sql(path)} AS {name}" for path, name in S.SILVER_MUNICIPALITY_COLUMNS)
    + f" FROM (SELECT arg_max(rec, (requested_at, response_id)) AS rec FROM ({MUNICIPALITY_RECORDS_SQL}) GROUP BY rec.id)"
)

MUNICIPALITY_HIERARCHY_SQL = f"""
WITH m AS ({MUNICIPALITIES_SILVER_SQL}),
p AS (SELECT *, municipio_id // 100000 AS pre, microregiao_mesoregiao_uf_id::BIGINT AS a, regiao_imediata_intermediaria_uf_id::BIGINT AS b FROM m)
SELECT municipio_id, municipio_nome, 'missing_microrregiao' AS problem FROM p WHERE microregiao_id IS NULL
UNION ALL
SELECT municipio_id, municipio_nome, 'uf_mismatch' AS problem FROM p
WHERE (pre IS NOT NULL AND a IS NOT NULL AND pre <> a) OR (pre IS NOT NULL AND b IS NOT NULL AND pre <> b) OR (a IS NOT NULL AND b IS NOT NULL AND a <> b)
"""

DUPLICATE_KEYS_SQL = f"""
SELECT rec.id AS id, count(*) AS records, count(DISTINCT response_id) AS responses
FROM ({MUNICIPALITY_RECORDS_SQL}) GROUP BY rec.id HAVING count(*) > 1
"""


def _region_imediata_sql(r: str) -> str:
    uf = f'{r}."regiao-intermediaria"."UF"'
    inter = f'{r}."regiao-intermediaria"'
    inter_sql = (
        f"CASE WHEN {inter} IS NULL THEN NULL ELSE struct_pack(id := TRY_CAST({inter}.id AS INTEGER), nome := {inter}.nome, \"UF\" := {uf}) END"
    )
    return f"CASE WHEN {r} IS NULL THEN NULL ELSE struct_pack(id := TRY_CAST({r}.id AS INTEGER), nome := {r}.nome, regiao_intermediaria := {inter_sql}) END"


# Bronze municipalities: every record of each URL's latest valid response, SQL-safe names, int region ids.
MUNICIPALITIES_BRONZE_SQL = f"""
SELECT rec.id AS id, rec.nome AS nome, rec.microrregiao AS microrregiao, {_region_imediata_sql('rec."regiao-imediata"')} AS regiao_imediata
FROM ({MUNICIPALITY_RECORDS_SQL})
"""


def _snapshot_sql(rank: int) -> str:
    return f"""
    SELECT r.id AS id, arg_max(r.nome, (requested_at, response_id, r.nome)) AS nome FROM (
      SELECT response_id, requested_at, unnest(json_transform(body, '[{{"id":"BIGINT","nome":"VARCHAR"}}]')) AS r FROM (
        SELECT *, row_number() OVER (PARTITION BY url ORDER BY requested_at DESC, response_id DESC) AS rk
        FROM ({VALID_RESPONSES_SQL}) WHERE feed = 'municipios' AND valid) WHERE rk = {rank})
    GROUP BY r.id"""


# Municipalities added, removed or renamed between each URL's previous and latest valid response.
FEED_CHANGES_SQL = f"""
SELECT coalesce(n.id, o.id) AS municipio_id,
       CASE WHEN o.id IS NULL THEN 'added' WHEN n.id IS NULL THEN 'removed' ELSE 'renamed' END AS change,
       o.nome AS old_nome, n.nome AS new_nome
FROM ({_snapshot_sql(2)}) o FULL OUTER JOIN ({_snapshot_sql(1)}) n ON o.id = n.id
WHERE o.id IS NULL OR n.id IS NULL OR o.nome IS DISTINCT FROM n.nome
"""
