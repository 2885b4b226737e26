import numpy as np

from edge_lines import lines_df
from tradelens.operators import fire as fo
from tradelens.plans import reports
from tradelens.sources.tables import fire_lines


def test_report_lines_formats_and_positions(spark):
    rows = reports.report_lines(reports.answers(lines_df(spark))).collect()
    by_q = {}
    for r in rows:
        by_q.setdefault(r["question"], []).append((r["position"], r["line"]))
    for q, items in by_q.items():
        assert sorted(p for p, _ in items) == list(range(1, len(items) + 1)), q
    lines = {q: [l for _, l in sorted(items)] for q, items in by_q.items()}
    assert lines["q1"] == ["Brazil_transactions\t7"]
    assert lines["q2"][0] == "1899\t1"
    assert lines["q5"] == ["1899\t10.00\tcount=1", "2015\t4.00\tcount=1", "2016\t10.63\tcount=4"]
    assert lines["q7"] == ["1899\t10.00 (count=1)", "2016\t10.63 (count=4)"]
    assert lines["q6"][0].startswith("CheapestTransaction2016_Brazil\tBrazil;2016;0101;Horses;Export;10;")
    assert lines["q6"][0].endswith("\tprice=10.00")
    assert lines["q6"][1].endswith("\tprice=12.50")
    assert lines["q4"] == ["EXPORT\t1", "Export\t6", "Import\t1", "Re-Export\t1"]
    assert '2100,"Brazil"\tMin: 2.0 | Max: 2.0' in lines["q8"]


def test_q1_line_with_no_match(spark):
    rows = reports.report_lines(reports.answers(lines_df(spark).limit(0))).collect()
    assert [r["line"] for r in rows] == ["Brazil_transactions\t0"]


def test_regression_matches_numpy(spark, sf001):
    fires = fo.parse_fire(fire_lines(spark, sf001))
    got = dict(fo.area_regression(fires).collect())
    data = np.array([
        [r["temp"], r["rh"], r["wind"], r["rain"], r["area"]]
        for r in fires.collect()
        if None not in (r["temp"], r["rh"], r["wind"], r["rain"], r["area"])
    ], dtype=float)
    x = np.column_stack([np.ones(len(data)), data[:, :4]])
    want = np.linalg.lstsq(x, data[:, 4], rcond=None)[0]
    for name, value in zip(["intercept", "temp", "rh", "wind", "rain"], want):
        assert abs(got[name] - value) <= 1e-6 * max(1.0, abs(value))


def test_fire_parse_skips_headers_and_bad_widths(spark):
    # Made-up observation lines.
    rows = [
        (1, "X,Y,month,day,FFMC,DMC,DC,ISI,temp,RH,wind,rain,area"),
        (2, "1,2,Mar,sat,81.5,31.0,77.7,4.4,11.5,51,3.3,0,0"),
        (3, "2,9,nov,wed,70.1,12.9,401.8,2.2,15,44,1.8,0.2,0"),
        (4, "2,9,nov,wed,70.1,12.9,401.8,2.2,15,5,44,1.8,0.2,0"),
        (5, "8,6,aug,sun,NA,,1,1,1,1,1,1,1.5"),
        (6, ""),
    ]
    df = spark.createDataFrame(rows, "line_id bigint, value string")
    got = {r["line_id"]: r for r in fo.parse_fire(df).collect()}
    assert set(got) == {2, 3, 5}
    assert got[2]["month"] == "mar" and got[2]["rh"] == 51
    assert got[5]["ffmc"] is None and got[5]["dmc"] is None and got[5]["area"] == 1.5
    audit = fo.fire_width_audit(df.withColumn("src_file", df.value)).first()
    assert audit["lines"] == 6 and audit["bad"] == 2
