import pytest
from pyspark.sql import functions as F

from tradelens.functions import text as tx


def _eval(spark, values, fn, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_ws_trim_removes_control_characters_and_keeps_inner(spark):
    got = _eval(spark, [" \ta b\x00 ", "x", "", "\r\n", "é "], tx.ws_trim)
    assert got == ["a b", "x", "", "", "é"]


def test_int_text(spark):
    got = _eval(spark, ["2016", "+2016", "02016", "-2014", "2016.0", "n/a", "２０１６", "", "99999999999"], tx.int_text)
    assert got == [2016, 2016, 2016, -2014, None, None, None, None, None]


def test_decimal_text(spark):
    vals = ["5", "-1", "0.125", ".5", "5.", "1.234E+05", "NaN", "Infinity", "1e999", "0x1p3", "1d", "abc", ""]
    got = _eval(spark, vals, tx.decimal_text)
    assert got == [5.0, -1.0, 0.125, 0.5, 5.0, 123400.0, None, None, None, None, None, None, None]


def test_comma_decimal(spark):
    assert _eval(spark, ["12,5", "1.234,5", "3"], tx.comma_decimal) == [12.5, None, 3.0]


def test_java_double_text(spark):
    got = _eval(spark, [10.0, 0.125, 12345678.0, 1.0e7, -1.0, 9999999.0], tx.java_double_text, "double")
    assert got == ["10.0", "0.125", "1.2345678E7", "1.0E7", "-1.0", "9999999.0"]


def test_two_decimals_rounds_half_up(spark):
    got = _eval(spark, [10.625, 0.125, 2.0, None], tx.two_decimals, "double")
    assert got == ["10.63", "0.13", "2.00", None]


@pytest.mark.parametrize("line,pieces", [
    ("a;b;c", ["a", "b", "c"]),
    ('a;"b;c";d', ["a", "b;c", "d"]),
    ('a;"b;c;d', ["a", "b;c;d"]),
    ('a ""b"" c;d', ["a b c", "d"]),
    (";;", ["", "", ""]),
])
def test_split_quoted(spark, line, pieces):
    assert _eval(spark, [line], tx.split_quoted)[0] == pieces


def test_n_fields(spark):
    assert _eval(spark, ["", "a", "a;b", ";;;"], tx.n_fields) == [0, 1, 2, 4]


def test_file_name(spark):
    assert _eval(spark, ["landing/trade/2026-01-01/f.csv", "f.csv"], tx.file_name) == ["f.csv", "f.csv"]


def test_nfc_composes_decomposed_text(spark):
    import unicodedata

    decomposed = unicodedata.normalize("NFD", "Côte d'Ivoire")
    assert decomposed != "Côte d'Ivoire"
    assert _eval(spark, [decomposed, "plain", None], tx.nfc) == ["Côte d'Ivoire", "plain", None]


def test_two_decimals_round_the_exact_double(spark):
    wanted = {77662.545: "77662.54", 1.005: "1.00", 0.125: "0.13", -0.125: "-0.13", 2.999: "3.00",
              0.001: "0.00", 1e17: "100000000000000000.00", 4.0: "4.00"}
    df = spark.createDataFrame([(x,) for x in wanted], "x double")
    assert {r.x: r.t for r in df.select("x", tx.two_decimals("x").alias("t")).collect()} == wanted


def test_brazil_mean_takes_any_finite_price(spark):
    from tradelens.operators import questions

    # Made-up transactions with very large and very small prices.
    rows = [(i, f"Brazil;{year};0101;Tin;Export;{price};;;;x") for i, (year, price) in
            enumerate([(2015, "1e30"), (2016, "1e-12"), (2016, "3e-12"), (2014, "2"), (2014, "3")])]
    means = questions.brazil_avg_price_by_year(spark.createDataFrame(rows, "line_id long, value string"))
    got = {r.year: r.avg_price for r in means.collect()}
    assert got[2015] == 1e30 and abs(got[2016] - 2e-12) < 1e-24 and got[2014] == 2.5
