from pyspark.sql import functions as F

from edulake.functions.cells import is_missing, to_double, to_integral, to_text
from edulake.functions.formatting import format_count, format_percent, round_half_even

CELLS = [None, "", "   ", "NaN", " NaN ", "35", "35.0", "35.9", " 35 ", "-0.5", "+7", "x", "1e5", "99999999999999999999", "2147483648", "007", "12.8205", "3.", ".5"]


def test_cell_typing(spark):
    df = spark.createDataFrame([(c,) for c in CELLS], "c string")
    got = df.select("c", is_missing("c").alias("m"), to_integral("c", "int").alias("i"), to_integral("c", "bigint").alias("b"), to_double("c").alias("d"), to_text("c").alias("t")).collect()
    by = {r.c: r for r in got}
    assert [by[c].m for c in [None, "", "   ", "NaN", " NaN ", "35"]] == [True, True, True, True, True, False]
    assert by["35"].i == 35 and by["35.0"].i == 35 and by["35.9"].i == 35 and by[" 35 "].i == 35
    assert by["-0.5"].i == 0 and by["+7"].i == 7 and by["007"].i == 7
    assert by["x"].i is None and by["1e5"].i is None and by["1e5"].d is None
    assert by["99999999999999999999"].b is None and by["2147483648"].i is None and by["2147483648"].b == 2147483648
    assert by["NaN"].d is None and by["12.8205"].d == 12.8205
    assert by["3."].i is None and by[".5"].d is None
    assert by["007"].t == "007" and by[" NaN "].t is None and by["x"].t == "x"


def test_rounding_and_formats(spark):
    df = spark.createDataFrame([(1.015, 1234567, 0.125), (0.545, 0, 0.005), (2.5, 1000, 1.0)], "v double, n long, s double")
    r = df.select(
        round_half_even("v", 2).alias("r2"),
        round_half_even("v", 0).alias("r0"),
        format_count("n").alias("c"),
        format_count("n", ".").alias("br"),
        format_percent("s", fraction=True).alias("p"),
    ).collect()
    assert [x.r2 for x in r] == [1.01, 0.55, 2.5]
    assert [x.r0 for x in r] == [1.0, 1.0, 2.0]
    assert [x.c for x in r] == ["1,234,567", "0", "1,000"]
    assert [x.br for x in r] == ["1.234.567", "0", "1.000"]
    assert [x.p for x in r] == ["12.50%", "0.50%", "100.00%"]
    assert spark.range(1).select(format_percent(F.lit(None).cast("double")).alias("p")).first().p is None
