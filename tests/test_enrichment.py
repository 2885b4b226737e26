from pyspark.sql import functions as F

from tradelens.operators import enrichment as e
from typed_rows import typed_rows


def test_names_take_the_most_frequent_spelling(spark):
    countries = ["Brasil", "Brasil", "BRAZIL", "Peru", "PERU", None, "Café", "Café", "Café"]
    named = e.standardise_names(typed_rows(spark, [{"country": c, "year": 2000} for c in countries]))
    got = [r.country for r in named.orderBy("line_id").collect()]
    assert got == ["Brasil"] * 3 + ["PERU"] * 2 + [None] + ["Café"] * 3
    again = [r.country for r in e.standardise_names(named).orderBy("line_id").collect()]
    assert again == got


def test_weights_come_from_the_year_then_from_all_years(spark):
    def row(code, year, price, weight=None):
        return {"commodity_code": code, "year": year, "price": price, "weight": weight}

    rows = [row("01", 2000, 10.0, 5.0), row("01", 2000, 8.0), row("01", 2001, 8.0), row("02", 2000, 8.0),
            row("TOTAL", 2000, 9.0, 3.0), row("TOTAL", 2000, 9.0), row("01", 2000, 0.0), row(None, 2000, 1.0)]
    got = [(r.weight, r.source) for r in e.fill_missing_weights(typed_rows(spark, rows)).orderBy("line_id").collect()]
    assert got == [(5.0, "reported"), (4.0, "commodity_year"), (4.0, "commodity"), (None, "none"),
                   (3.0, "reported"), (None, "none"), (None, "none"), (None, "none")]


def test_quartiles_are_exact_with_ties_and_extreme_values(spark):
    values = {"a": [1.0] * 5 + [2.0, 1e300], "b": [3.0], "c": [0.0, 1.0, 1.0001, 1.0002, 7.0]}
    rows = spark.createDataFrame([(k, v) for k, vs in values.items() for v in vs], "commodity_code string, unit_value double")
    got = {r.commodity_code: (r.q1, r.q3) for r in e.unit_value_quartiles(rows).collect()}
    assert got == {k: (sorted(v)[-(-len(v) // 4) - 1], sorted(v)[-(-3 * len(v) // 4) - 1]) for k, v in values.items()}


def test_corrections_turn_one_delivery_into_the_next(spark):
    rows = [(1, "d1/f", 1, "a", 1), (2, "d1/f", 2, "b", 1), (3, "d1/f", 2, "later repeat", 1),
            (4, "d2/f", 1, "a", 2), (5, "d2/f", 2, "B", 2), (6, "d2/f", 3, "c", 2),
            (7, "d3/f", 1, "a", 3), (8, "d3/f", 2, "B", 3), (9, "d1/once", 1, "x", 1)]
    lines = spark.createDataFrame(rows, "line_id long, src_file string, line_no long, value string, t long")
    got = e.delivery_corrections(lines.withColumn("arrived_at", F.timestamp_seconds("t")))
    assert sorted(map(tuple, got.collect())) == [
        ("d2/f", 2, "changed", "b", "B"), ("d2/f", 3, "added", None, "c"), ("d3/f", 3, "removed", "c", None),
    ]


def test_values_per_kilogram_too_small_for_a_double(spark):
    row = lambda code, price, weight=None: {"commodity_code": code, "year": 2000, "price": price, "weight": weight}
    tiny = typed_rows(spark, [row("1", 1e-300, 1e300)] * 3 + [row("1", 5.0, 1.0), row("2", 1e-300, 1e300), row("2", 5.0)])
    assert [r.source for r in e.fill_missing_weights(tiny).orderBy("line_id").collect()] == ["reported"] * 5 + ["none"]
    assert e.unit_value_outliers(tiny).collect() == []


def test_outliers_read_the_transactions_once(spark):
    rows = typed_rows(spark, [{"commodity_code": "1", "year": 2000, "price": p, "weight": 1.0} for p in (1.0, 1.1, 1.2, 1.3, 99.0)])
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    found = e.unit_value_outliers(rows.mapInArrow(counted, rows.schema)).collect()
    assert [r.unit_value for r in found] == [99.0] and read.value == 5
