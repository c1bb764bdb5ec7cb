"""The lake refresh: dependency order, reruns, SQL registration and load reports."""

import os

import pytest
from pyspark.sql import functions as F

from edulake import schemas as S
from edulake.plans import flow as FL
from helpers import rows


def test_overwrite_replaces(spark, small, scratch):
    path = f"{scratch}/t"
    spark.range(10).write.mode("overwrite").parquet(path)
    bronze = FL.flow_bronze_load(spark, small)
    bronze.write.mode("overwrite").parquet(path)
    bronze.write.mode("overwrite").parquet(path)
    back = spark.read.parquet(path)
    assert back.schema == bronze.schema
    assert back.count() == bronze.count() == bronze.select("arquivo", "linha").distinct().count()
    assert back.filter(F.col("CO_CURSO").isNull()).count() == 0
