
import pytest
from pyspark.sql import functions as F

from reference import compare
from tradelens.operators.cleaning import clean_lines
from tradelens.plans import deliveries as d
from tradelens.plans import jobs
from tradelens.sources.tables import trade_lines


def _line(country, price):
    return f"{country};2000;01;goods;Export;{price};1;kg;1;01_goods"


def _landed(spark, files):
    """Made-up landed lines from ``(src_file, day, values)``."""
    rows, line_id = [], 0
    for src_file, day, values in files:
        for line_no, value in enumerate(values, 1):
            line_id += 1
            rows.append((line_id, src_file, line_no, value, day))
    lines = spark.createDataFrame(rows, "line_id long, src_file string, line_no long, value string, day long")
    return lines.withColumn("arrived_at", F.timestamp_seconds(F.col("day") * 86400)).drop("day")


FILES = [
    ("1/f", 1, ["country;year", _line("A", 1e17), _line("A", 3), _line("B", 5)]),
    ("1/g", 1, [_line("A", 1), "broken"]),
    ("2/f", 2, ["country;year", _line("A", 2), _line("A", 3), "n/a"]),
    ("3/f", 3, ["country;year", _line("A", 2), _line("A", 4), _line("B", 5), _line("C", 7)]),
    ("3/empty", 3, ["country;year"]),
]


def test_means_follow_corrections(spark, tmp_path):
    store = str(tmp_path / "prices")
    seen = []
    for last in (3, 3, 5, 5):
        seen.append(d.take_up_prices(_landed(spark, FILES[:last]), store))
        means = {(r.country, r.price_total, r.n) for r in d.means_from(spark, store).collect()}
        assert means == ({("A", 6.0, 3)} if last == 3 else {("A", 7.0, 3), ("B", 5.0, 1), ("C", 7.0, 1)})
    assert seen == [3, 0, 2, 0]


def test_late_delivery_of_an_older_day_changes_nothing(spark, tmp_path):
    store = str(tmp_path / "prices")
    d.take_up_prices(_landed(spark, FILES[2:4]), store)
    before = sorted(map(tuple, d.means_from(spark, store).collect()))
    assert d.take_up_prices(_landed(spark, FILES[:1] + FILES[2:4]), store) == 1
    assert sorted(map(tuple, d.means_from(spark, store).collect())) == before


@pytest.mark.parametrize("runs", [[5], [1, 3, 3, 5, 5]])
def test_history_of_each_line(spark, tmp_path, runs):
    store = str(tmp_path / "history")
    for last in runs:
        d.take_up_history(_landed(spark, FILES[:last]), store)
    day = lambda t: t and t.day
    got = {(r.src_file, r.line_no, r.cleaned.split(";")[5], day(r.valid_from), day(r.valid_to)) for r in d.history_from(spark, store).collect()}
    assert got == {
        ("1/f", 2, "1.0E17", 2, 3), ("2/f", 2, "2.0", 3, None), ("1/f", 3, "3.0", 2, 4), ("3/f", 3, "4.0", 4, None),
        ("1/f", 4, "5.0", 2, 3), ("3/f", 4, "5.0", 4, None), ("3/f", 5, "7.0", 4, None), ("1/g", 1, "1.0", 2, None)}


def test_history_in_two_runs_gives_the_lines_of_any_day(spark, sf0001, tmp_path):
    lines = trade_lines(spark, sf0001)
    middle = lines.agg(F.percentile_approx(F.unix_timestamp("arrived_at"), 0.5)).first()[0]
    early = lines.where(F.unix_timestamp("arrived_at") <= middle)
    store = str(tmp_path / "history")
    assert d.take_up_history(early, store) and d.take_up_history(lines, store)
    history = d.history_from(spark, store)
    at = F.timestamp_seconds(F.lit(middle + 0.999999))
    valid = history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
    last = early.groupBy(F.substring_index("src_file", "/", -1)).agg(F.max(F.struct("arrived_at", "src_file")).alias("d")).select("d.src_file")
    wanted = clean_lines(early.join(last, "src_file", "left_semi"), keep=("line_id", "line_no"))
    assert not compare(valid.select("line_no", "cleaned").collect(), wanted.select("line_no", "cleaned").collect(), ["line_no", "cleaned"])
    whole = d.transaction_history(spark, sf0001)
    assert not compare(history.collect(), whole.collect(), whole.columns)


def test_command_line_updates_stores_and_writes_complexity(spark, sf0001, tmp_path, capsys):
    landed = f"{sf0001}/trade_lines.parquet"
    for command in ("update-means", "update-history"):
        assert jobs.main([command, landed, f"{tmp_path}/{command}"]) == jobs.main([command, landed, f"{tmp_path}/{command}"]) == 0
        first, again = capsys.readouterr().out.split()
        assert first != again == "deliveries=0"
    assert d.means_from(spark, f"{tmp_path}/update-means").count() and d.history_from(spark, f"{tmp_path}/update-history").count()
    assert jobs.main(["complexity", landed, f"{tmp_path}/complexity"]) == 0
    assert spark.read.parquet(f"{tmp_path}/complexity/categories").columns == ["category", "countries", "complexity"]
