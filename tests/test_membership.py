"""The bitmap that drops rows before a join, on made-up values."""

from cragline.operators.membership import possibly_listed


def test_every_listed_value_stays_and_most_others_go(spark):
    rows = spark.createDataFrame([(f"word {i % 5000}",) for i in range(10000)] + [(None,)], "name string")
    listed = spark.createDataFrame([(f"word {i}",) for i in range(0, 5000, 50)] + [("elsewhere",), (None,)], "name string")
    kept = [row.name for row in possibly_listed(rows, listed, "name").collect()]
    wanted = {f"word {i}" for i in range(0, 5000, 50)}
    assert sum(name in wanted for name in kept) == 200
    assert len(kept) < 1500


def test_a_full_bitmap_drops_no_listed_value(spark):
    rows = spark.range(40000).selectExpr("cast(id AS string) AS name")
    assert possibly_listed(rows, rows, "name", most_bits=32768).count() == 40000


def test_exactly_the_rows_with_a_listed_bit_stay(spark):
    rows = spark.range(60000).selectExpr("cast(id AS string) AS name")
    listed = rows.where("name % 300 = 0")
    bits = {row.name: row.bit for row in rows.selectExpr("name", "xxhash64(name) & 32767 AS bit").collect()}
    set_bits = {bits[str(i)] for i in range(0, 60000, 300)}
    kept = {row.name for row in possibly_listed(rows, listed, "name", most_bits=32768).collect()}
    assert kept == {name for name, bit in bits.items() if bit in set_bits}


def test_no_page_is_copied_to_test_a_bit(spark):
    rows = spark.range(10).selectExpr("cast(id AS string) AS name")
    plan = possibly_listed(rows, rows, "name")._jdf.queryExecution().executedPlan().toString()
    assert "_bits:array<bigint>" in plan and "binary" not in plan
