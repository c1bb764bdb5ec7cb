"""The municipality dimension over time, and flow rows with the names that were valid when they were published."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edulake import schemas as S
from edulake.operators.asof import as_of_join
from edulake.plans.flow import CURRENT_FLOW_ROWS_SQL, current_flow
from edulake.plans.geography import MUNICIPALITY_FEED, VALID_RESPONSES_SQL, responses
from edulake.sources.geo_feed import json_records, with_validity

#: The fields of a municipality record whose changes make a new version.
_REGION = T.StructType([T.StructField("id", T.LongType())])
TRACKED = T.StructType([T.StructField("id", T.LongType()), T.StructField("nome", T.StringType()), T.StructField("microrregiao", _REGION), T.StructField("regiao-imediata", _REGION)])


def municipality_versions(responses: DataFrame) -> DataFrame:
    """Versions of every municipality with the time from which and to which each was valid.

    A version is a run of responses that list a municipality with the same name, microregion and immediate region,
    in order of their time. Values that come back make a new version; a response without the municipality ends none.
    """
    valid = with_validity(responses.filter(F.col("feed") == MUNICIPALITY_FEED)).filter("valid")
    records = json_records(valid, "body", TRACKED, keep=["response_id", "requested_at"]).filter(F.col("id").isNotNull())
    values = F.struct("nome", F.col("microrregiao.id").alias("microrregiao_id"), F.col("`regiao-imediata`.id").try_cast("int").alias("regiao_imediata_id"))
    sightings = records.groupBy(F.col("id").alias("municipio_id"), "requested_at", "response_id").agg(F.min(values).alias("now"))
    in_time = Window.partitionBy("municipio_id").orderBy("requested_at", "response_id")
    changed = sightings.withColumn("before", F.lag("now").over(in_time)).filter(~F.col("now").eqNullSafe(F.col("before")))
    versions = changed.select("municipio_id", F.row_number().over(in_time).alias("version"), "now.*", F.col("requested_at").alias("valid_from"), F.lead("requested_at").over(in_time).alias("valid_to"))
    return versions


def municipality_at_publication(current: DataFrame, versions: DataFrame) -> DataFrame:
    """Every flow row with the version of its municipality that was valid when it was published.

    ``predates`` marks rows older than the first version, which they take.
    """
    rows = current.select(*S.FLOW_KEY, "publicado_em", "CO_MUNICIPIO").withColumn("CO_MUNICIPIO", F.col("CO_MUNICIPIO").cast("bigint"))
    names = versions.drop("valid_to").withColumnRenamed("municipio_id", "CO_MUNICIPIO")
    return as_of_join(rows, names, "CO_MUNICIPIO", "publicado_em", "valid_from", early="predates")


# --------------------------------------------------------------------------- reports


def municipality_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The history of the municipality dimension over all responses of the feed."""
    return municipality_versions(responses(spark, source_dir))


def flow_municipality_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """The current flow rows with the municipality names and regions valid at their publication."""
    return municipality_at_publication(current_flow(spark, source_dir, ["CO_MUNICIPIO"]), municipality_history(spark, source_dir))


# --------------------------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables registered as views under their names.

_RECORD = '[{"id":"BIGINT","nome":"VARCHAR","microrregiao":{"id":"BIGINT"},"regiao-imediata":{"id":"BIGINT"}}]'

MUNICIPALITY_HISTORY_SQL = f"""
WITH r AS (SELECT response_id, requested_at, unnest(json_transform(body, '{_RECORD}')) AS x FROM ({VALID_RESPONSES_SQL}) WHERE feed = 'municipios' AND valid),
s AS (SELECT DISTINCT ON (x.id, response_id) x.id AS id, response_id, requested_at, x.nome AS nome, x.microrregiao.id AS micro, TRY_CAST(x."regiao-imediata".id AS INTEGER) AS imediata
      FROM r WHERE x.id IS NOT NULL ORDER BY x.id, response_id, nome NULLS FIRST, micro NULLS FIRST, imediata NULLS FIRST),
p AS (SELECT *, row_number() OVER t AS n, lag(nome) OVER t AS a, lag(micro) OVER t AS b, lag(imediata) OVER t AS c FROM s WINDOW t AS (PARTITION BY id ORDER BY requested_at, response_id)),
v AS (SELECT * FROM p WHERE n = 1 OR nome IS DISTINCT FROM a OR micro IS DISTINCT FROM b OR imediata IS DISTINCT FROM c)
SELECT id AS municipio_id, row_number() OVER t AS version, nome, micro AS microrregiao_id, imediata AS regiao_imediata_id, requested_at AS valid_from, lead(requested_at) OVER t AS valid_to
FROM v WINDOW t AS (PARTITION BY id ORDER BY requested_at, response_id)
"""

MUNICIPALITY_AS_OF_SQL = f"""
WITH h AS ({MUNICIPALITY_HISTORY_SQL})
SELECT f.CO_CURSO, f.NU_ANO_INGRESSO, f.NU_ANO_REFERENCIA, f.publicado_em, f.CO_MUNICIPIO, h.version, h.nome, h.microrregiao_id, h.regiao_imediata_id,
       CASE WHEN h.version IS NOT NULL THEN f.publicado_em < h.valid_from END AS predates
FROM ({CURRENT_FLOW_ROWS_SQL}) f LEFT JOIN h ON f.CO_MUNICIPIO = h.municipio_id
 AND (f.publicado_em >= h.valid_from OR h.version = 1) AND (h.valid_to IS NULL OR f.publicado_em < h.valid_to)
"""
