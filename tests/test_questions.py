from edge_lines import lines_df
from tradelens.operators import questions as q


def test_brazil_count(spark):
    # Strict ten-field Brazil lines: 1, 9, 10, 12, 13, 14 and 17; lines 6, 7, 8
    # and 16 have 9, 11, 11 and 12 fields.
    assert q.brazil_count(lines_df(spark)).first()["n"] == 7


def test_brazil_count_zero_when_none(spark):
    empty = lines_df(spark).limit(0)
    assert q.brazil_count(empty).first()["n"] == 0


def test_count_by_year(spark):
    got = dict(q.count_by_year(lines_df(spark)).collect())
    assert got == {2016: 5, 1899: 1, 1900: 1, 2015: 1, 2001: 1}


def test_count_by_flow_is_case_sensitive(spark):
    got = dict(q.count_by_flow(lines_df(spark)).collect())
    assert got == {"Export": 6, "EXPORT": 1, "Import": 1, "Re-Export": 1}


def test_count_by_category_skips_headers(spark):
    got = dict(q.count_by_category(lines_df(spark)).collect())
    assert got == {"animals": 9}


def test_brazil_means(spark):
    got = {r["year"]: (r["avg_price"], r["n"]) for r in q.brazil_avg_price_by_year(lines_df(spark)).collect()}
    assert got == {2016: (10.625, 4), 1899: (10.0, 1), 2015: (4.0, 1)}
    exports = {r["year"]: r["n"] for r in q.brazil_export_avg_price_by_year(lines_df(spark)).collect()}
    assert exports == {2016: 4, 1899: 1}


def test_price_extremes_ties_to_smallest_line_id(spark):
    rows = q.brazil_2016_price_extremes(lines_df(spark)).collect()
    got = {r["extreme"]: (r["line_id"], r["price"]) for r in rows}
    assert got == {
        "CheapestTransaction2016_Brazil": (1, 10.0),
        "MostExpensiveTransaction2016_Brazil": (14, 12.5),
    }


def test_price_extremes_empty_input(spark):
    assert q.brazil_2016_price_extremes(lines_df(spark).limit(0)).count() == 0


def test_amount_range_keeps_exact_country_text(spark):
    got = {(r["year"], r["country"]): (r["min_amount"], r["max_amount"])
           for r in q.amount_range_by_year_country(lines_df(spark)).collect()}
    assert got[(2016, "Brazil")] == (3.0, 7.0)
    assert got[(2016, "BRASIL")] == (-1.0, -1.0)
    assert got[(1900, "Peru")] == (12345678.0, 12345678.0)
    assert got[(2100, '"Brazil"')] == (2.0, 2.0)
