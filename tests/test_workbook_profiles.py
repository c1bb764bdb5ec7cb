"""Stored profiles against exact values, however the workbooks arrive."""

import pytest
from pyspark.sql import functions as F

from edulake import schemas as S
from edulake.plans.flow import flow_bronze_load
from edulake.plans.workbook_profiles import add_workbooks, estimates, merged, workbook_profile_store


def check(rows, got):
    """Every estimate within its bound of the exact value."""
    for name in S.SHEET_NAMES:
        values = sorted(r[name] for r in rows if r[name] is not None)
        r = got[name]
        assert (r.rows, r.missing) == (len(rows), len(rows) - len(values))
        distinct = len(set(values))
        assert abs(r.approx_distinct - distinct) <= 1 + 0.05 * distinct
        for p in (25, 50, 75):
            v, n = r[f"q{p}"], len(values)
            if name not in S.NUMERIC_COLUMNS or not values:
                assert v is None
            else:
                assert sum(x < v for x in values) <= (p / 100 + 0.01) * n and sum(x <= v for x in values) >= (p / 100 - 0.01) * n and v in values


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_profiles_within_bounds(spark, data_root, which):
    rows = flow_bronze_load(spark, f"{data_root}/{which}").collect()
    found = workbook_profile_store(spark, f"{data_root}/{which}").collect()
    assert len(found) == len({(r.arquivo, r.column_name) for r in found})
    for book in {r.arquivo for r in found}:
        check([r for r in rows if book in (None, r.arquivo)], {r.column_name: r for r in found if r.arquivo == book})


def test_workbooks_are_added_without_the_others(spark, small, scratch):
    rows = flow_bronze_load(spark, small)
    books = sorted(r.arquivo for r in rows.select("arquivo").distinct().collect())
    add_workbooks(rows.filter(F.col("arquivo") == books[0]).limit(3), scratch)  # a first, short upload
    add_workbooks(rows.filter(F.col("arquivo").isin(books[1:])), scratch)
    stored = spark.read.parquet(add_workbooks(rows.filter(F.col("arquivo") == books[0]), scratch))
    assert stored.count() == len(books) * len(S.SHEET_NAMES)
    check(rows.collect(), {r.column_name: r for r in estimates(merged(stored)).collect()})
