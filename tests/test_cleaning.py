import re

from pyspark.sql import functions as F

from edge_lines import EDGE_LINES, lines_df
from tradelens.operators import cleaning as c
from tradelens.operators import quality as qa


def test_status_of_every_edge_line(spark):
    got = dict(c.line_status(lines_df(spark)).collect())
    assert got == {i: status for i, _, status, _ in EDGE_LINES}


def test_cleaned_lines(spark):
    got = dict(c.clean_lines(lines_df(spark)).collect())
    assert got == {i: cleaned for i, _, _, cleaned in EDGE_LINES if cleaned is not None}


def test_counters_sum_to_non_empty_lines(spark):
    row = c.cleaning_counters(lines_df(spark)).first().asDict()
    statuses = [s for _, _, s, _ in EDGE_LINES]
    assert row == {
        "skipped_header": statuses.count("SKIPPED_HEADER"),
        "parse_error": statuses.count("PARSE_ERROR"),
        "bad_year": statuses.count("BAD_YEAR"),
        "emitted": statuses.count("EMITTED"),
    }
    assert sum(row.values()) == sum(1 for _, v, _, _ in EDGE_LINES if v != "")


def test_typed_round_trips_to_cleaned_line(spark):
    typed = c.typed_transactions(lines_df(spark))
    rebuilt = dict(typed.select("line_id", c.cleaned_text().alias("x")).collect())
    assert rebuilt == dict(c.clean_lines(lines_df(spark)).collect())
    row = typed.where(F.col("line_id") == 11).first()
    assert row["country"] is None and row["price"] is None and row["year"] == 2016
    row = typed.where(F.col("line_id") == 14).first()
    assert row["amount"] == -1.0 and row["weight"] is None and row["price"] == 12.5


def test_quarantine_partitions_every_line(spark):
    lines = lines_df(spark)
    q = {r["line_id"]: r["reason"] for r in c.quarantine(lines).collect()}
    emitted = {r["line_id"] for r in c.clean_lines(lines).collect()}
    other = {i for i, _, s, _ in EDGE_LINES if s in ("EMPTY", "SKIPPED_HEADER")}
    assert set(q) | emitted | other == {i for i, _, _, _ in EDGE_LINES}
    assert not (set(q) & emitted) and not (set(q) & other) and not (emitted & other)
    assert q[12] == "BAD_YEAR" and q[10] == "PARSE_ERROR"


def test_quoted_fields_rules(spark):
    got = dict(c.quoted_fields(lines_df(spark)).collect())
    assert 4 not in got
    assert got[9][3] == "a b c"
    assert got[8][3] == "Horses; live"
    assert got[10] is None
    assert len(got[7]) == 10


def test_cleaned_output_passes_width_audit(spark):
    cleaned = c.clean_lines(lines_df(spark)).select(F.col("cleaned").alias("value"))
    row = qa.width_audit(cleaned).first()
    assert row["bad"] == 0
    assert row["lines"] == sum(1 for _, _, s, _ in EDGE_LINES if s == "EMITTED")


def test_cleaning_is_one_narrow_stage(spark):
    plan = c.clean_lines(lines_df(spark))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_generated_parser_is_short_enough_to_be_compiled(spark):
    # The JVM interprets any method of more than 8,000 bytes, however often it runs.
    c.clean_lines(lines_df(spark), keep=("line_id", "src_file", "line_no")).createOrReplaceTempView("cleaned_for_size")
    plan = spark.sql("EXPLAIN CODEGEN SELECT * FROM cleaned_for_size").first()[0]
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", plan)]
    assert sizes and max(sizes) < 8000


def test_blanks_and_quotes_around_fields(spark):
    # Lines made up for the test: every kind of blank, at either side of a separator.
    rest = "2016;c;d;Export;1;2;u;3;k"
    lines = [f"a;{rest}", f"a\t;{rest}", f"a;\x01{rest}", f"a ;{rest}", f"a; {rest}", f'" a";{rest}', f"a\x1f; {rest}\x00"]
    headers = [f"Country;{rest}", f' "COUNTRY" ;{rest}', 'coun"try', f'"\t"country\x00"";{rest}', '"country;x"']
    others = ["country x;y", "acountry;y", "countr;y", "country\ny;z"]
    rows = list(enumerate(lines + headers + others))
    df = spark.createDataFrame(rows, "line_id bigint, value string")
    cleaned = dict(c.clean_lines(df).collect())
    assert cleaned == {i: "a;2016;c;d;Export;1.0;2.0;u;3.0;k" for i in range(len(lines))}
    status = dict(c.line_status(df).collect())
    assert [status[i] for i, _ in rows[len(lines):]] == ["SKIPPED_HEADER"] * len(headers) + ["PARSE_ERROR"] * len(others)
