import os
import tempfile

import pytest
from pyspark.sql import functions as F

from edge_lines import EDGE_LINES
from tradelens.operators import quality as qa
from tradelens.plans import jobs


def _landing_text(tmp):
    """Write the made-up edge lines as a landed text file."""
    path = os.path.join(tmp, "landing", "2026-01-01")
    os.makedirs(path)
    with open(os.path.join(path, "f.csv"), "w", encoding="utf-8", newline="") as fh:
        fh.write("\n".join(v for _, v, _, _ in EDGE_LINES) + "\n")
    return os.path.join(tmp, "landing")


def test_read_text_lines_numbers_lines(spark):
    tmp = tempfile.mkdtemp(prefix="tl-test-")
    path = _landing_text(tmp) + "/*"
    lines = jobs.read_landed(spark, path)
    landed = jobs.located(lines, lines)
    rows = landed.orderBy("line_no").collect()
    assert [r["line_no"] for r in rows] == list(range(1, len(EDGE_LINES) + 1))
    assert rows[4]["value"] == "   "


def test_numbering_leaves_the_lines_where_they_are(spark):
    lines = jobs.read_landed(spark, _landing_text(tempfile.mkdtemp(prefix="tl-test-")) + "/*")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = jobs.located(lines, lines)._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_clean_job_writes_counts_and_audits(spark):
    tmp = tempfile.mkdtemp(prefix="tl-test-")
    landing = _landing_text(tmp) + "/*"
    out = os.path.join(tmp, "clean")
    single = os.path.join(tmp, "single")
    result = jobs.clean_job(spark, landing, out, single_file=single)
    emitted = sorted(c for _, _, _, c in EDGE_LINES if c is not None)
    assert result["counters"]["emitted"] == len(emitted)
    assert result["bad"] == 0
    assert sorted(r["value"] for r in spark.read.text(out).collect()) == emitted
    parts = [p for p in os.listdir(single) if p.startswith("part-")]
    assert len(parts) == 1
    # Replacing earlier output is allowed.
    jobs.clean_job(spark, landing, out)


def test_amount_range_job_refuses_existing_folder(spark):
    tmp = tempfile.mkdtemp(prefix="tl-test-")
    landing = _landing_text(tmp) + "/*"
    out = os.path.join(tmp, "q8")
    jobs.amount_range_job(spark, landing, out)
    lines = [r["value"] for r in spark.read.text(out).collect()]
    assert "2016,Brazil\tMin: 3.0 | Max: 7.0" in lines
    assert "1900,Peru\tMin: 1.2345678E7 | Max: 1.2345678E7" in lines
    with pytest.raises(Exception):
        jobs.amount_range_job(spark, landing, out)


def test_width_audit_fails_on_bad_lines(spark):
    bad = spark.createDataFrame([("a;b",), ("1;2;3;4;5;6;7;8;9;10",)], "value string")
    with pytest.raises(qa.WidthAuditError):
        qa.require_width(qa.width_audit(bad))


def _store(spark, tmp, rows):
    root = os.path.join(tmp, "store")
    stored = spark.createDataFrame(rows, "line_id long, src_file string, value string, day string")
    jobs.write_store_version(stored.select("line_id", "src_file", "value", F.to_timestamp("day").alias("cleaned_at")), root)
    return root


# Made-up transactions: one kept file, one cleaned twice, one that is delivered again.
KEPT = "Peru;2015;010101;Tin;Export;5.0;-1;No Quantity;-1;01_metals"
OLD = "Chile;2015;010101;Tin;Export;5.0;-1;No Quantity;-1;01_metals"
STORED = [(1, "landing/a/kept.csv", KEPT, "2026-01-01"), (2, "landing/a/kept.csv", KEPT, "2026-01-05"),
          (3, "landing/a/again.csv", OLD, "2026-01-01")]


def _landed(spark, tmp):
    path = os.path.join(tmp, "landed.parquet")
    rows = [(7, "landing/b/again.csv", 1, "Chile;2016;010101;Tin;Export;6;;No Quantity;;01_metals"),
            (8, "landing/b/new.csv", 1, "Cuba;2016;010101;Tin;Export;7;;No Quantity;;01_metals")]
    spark.createDataFrame(rows, "line_id long, src_file string, line_no long, value string") \
        .withColumn("arrived_at", F.to_timestamp(F.lit("2026-02-01"))).write.parquet(path)
    return path


def test_dedupe_keeps_the_first_run(spark):
    root = _store(spark, tempfile.mkdtemp(prefix="tl-test-"), STORED)
    jobs.dedupe_store_job(spark, root)
    assert sorted(r.line_id for r in jobs.read_store(spark, root).collect()) == [1, 3]


def test_upsert_replaces_only_delivered_files(spark):
    tmp = tempfile.mkdtemp(prefix="tl-test-")
    root, landed = _store(spark, tmp, STORED), _landed(spark, tmp)
    before = {r.line_id: r for r in jobs.read_store(spark, root).collect()}
    jobs.upsert_store_job(spark, landed, root)
    after = {r.line_id: r for r in jobs.read_store(spark, root).collect()}
    assert set(after) == {1, 2, 7, 8}
    assert (after[1], after[2]) == (before[1], before[2])
    assert after[7].value == "Chile;2016;010101;Tin;Export;6.0;-1;No Quantity;-1;01_metals"


def test_half_written_version_is_ignored_and_a_rerun_adds_once(spark):
    tmp = tempfile.mkdtemp(prefix="tl-test-")
    root, landed = _store(spark, tmp, STORED), _landed(spark, tmp)
    # A run that stopped before publishing leaves a data folder that no version names.
    jobs.read_store(spark, root).limit(1).write.parquet(f"{root}/data/stopped")
    assert jobs.read_store(spark, root).count() == 3
    assert jobs.append_new_deliveries(spark, landed, root) == 2
    assert jobs.append_new_deliveries(spark, landed, root) == 0
    assert sorted(r.line_id for r in jobs.read_store(spark, root).collect()) == [1, 2, 3, 7, 8]


def test_line_numbers_across_many_splits(spark):
    """Line numbers stay exact when a file is read as several splits."""
    tmp = tempfile.mkdtemp(prefix="tl-test-")
    path = os.path.join(tmp, "lines")
    os.makedirs(path)
    expected = {}
    for f in range(3):
        name = os.path.join(path, f"f{f}.csv")
        with open(name, "w", encoding="utf-8") as fh:
            for i in range(1, 4001):
                fh.write(f"{f};{i};{'x' * (i % 37)}\n")
        expected[f] = 4000
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "512")
    try:
        landed = jobs.read_landed(spark, path)
        # The join's keys single out one of a file's hundreds of splits.
        splits = landed.select("src_file", F.shiftright("line_id", 33).alias("partition"), "split_start").distinct()
        assert splits.count() == splits.select("src_file", "partition").distinct().count() > 400
        rows = jobs.located(landed, landed).select("src_file", "line_no", "value").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert len(rows) == 3 * 4000
    for r in rows:
        f, i, _ = r["value"].split(";")
        assert r["src_file"].endswith(f"f{f}.csv")
        assert r["line_no"] == int(i)


def test_command_line_typed_store_and_audit(spark, sf0001):
    tmp = tempfile.mkdtemp(prefix="tl-test-")
    store = os.path.join(sf0001, "cleaned_lines.parquet")
    out = os.path.join(tmp, "typed")
    assert jobs.main(["typed-store", store, out]) == 0
    typed = spark.read.parquet(out)
    assert "price" in typed.columns and typed.count() > 0
    # The store holds lines of other widths on purpose, so the audit fails.
    assert jobs.main(["audit-store", store]) == 4


def test_cleaned_text_folder_reads_back_typed(spark):
    tmp = tempfile.mkdtemp(prefix="tl-test-")
    clean, typed = os.path.join(tmp, "clean"), os.path.join(tmp, "typed")
    counters = jobs.clean_job(spark, _landing_text(tmp) + "/*", clean)["counters"]
    assert jobs.main(["audit-store", clean]) == 0
    assert jobs.main(["typed-store", clean, typed]) == 0
    assert spark.read.parquet(typed).count() == counters["emitted"]


def test_building_a_frame_from_text_runs_no_job(spark):
    tmp = tempfile.mkdtemp(prefix="tl-test-")
    path = _landing_text(tmp) + "/*"
    spark.sparkContext.setJobGroup("building", "building")
    try:
        jobs.read_landed(spark, path)
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup("building")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def _made_up_line(country, year="2016"):
    return f"{country};{year};010101;Tin;Export;5;;No Quantity;;01_metals"


@pytest.mark.parametrize("split_bytes", ["134217728", "100"])
def test_cleaned_lines_are_traced_to_file_and_line(spark, split_bytes):
    """Any line break, a byte-order mark, nested folders and odd file names; splits change nothing."""
    folder = os.path.join(tempfile.mkdtemp(prefix="tl-test-"), "in put")
    files = {
        "a/2026-01-01/x.csv": "\ufeffCountry;Year\r\n\r\n" + _made_up_line("Peru") + "\r\n" + _made_up_line("Peru") + "\r\n",
        "a/2026-01-02/x.csv": _made_up_line("Cuba") + "\r" + _made_up_line("Cuba", "1800") + "\r" + _made_up_line("Chad"),
        "b+c/50% é.csv": "too;short\n\n" + _made_up_line("Mali") + "\n",
        "empty.csv": "",
    }
    for name, text in files.items():
        os.makedirs(os.path.dirname(os.path.join(folder, name)), exist_ok=True)
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
            fh.write(text)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        rows = jobs.trace_cleaned_lines(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert sorted((r.src_file, r.line_no, r.cleaned.split(";")[0]) for r in rows) == [
        ("a/2026-01-01/x.csv", 3, "Peru"), ("a/2026-01-01/x.csv", 4, "Peru"),
        ("a/2026-01-02/x.csv", 1, "Cuba"), ("a/2026-01-02/x.csv", 3, "Chad"),
        ("b+c/50% é.csv", 3, "Mali"),
    ]


def test_cleaned_folder_loads_typed_only_if_every_line_has_ten_fields(spark):
    folder = tempfile.mkdtemp(prefix="tl-test-")
    with open(os.path.join(folder, "part-0"), "w", encoding="utf-8") as fh:
        fh.write("Peru;2015;010101;Unknown;Export;-1.0;-1;No Quantity;2.5;01_metals\n" * 2)
    row = ("Peru", 2015, "010101", None, "Export", -1.0, None, "No Quantity", 2.5, "01_metals")
    assert [tuple(r) for r in jobs.load_cleaned_folder(spark, folder).collect()] == [row, row]
    with open(os.path.join(folder, "part-1"), "w", encoding="utf-8") as fh:
        fh.write("Peru;2015\n")
    with pytest.raises(qa.WidthAuditError):
        jobs.load_cleaned_folder(spark, folder)
