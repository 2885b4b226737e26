import os
import tempfile

from pyspark.sql import functions as F

from edge_lines import EDGE_LINES
from tradelens.operators import cleaning as c
from tradelens.operators import questions as q
from tradelens.streaming import jobs


def _land(spark, root, deliveries):
    """Write made-up deliveries (lists of lines) as landing files, in order."""
    folders = []
    line_id = 0
    for i, lines in enumerate(deliveries):
        rows = []
        for n, value in enumerate(lines, start=1):
            line_id += 1
            rows.append((line_id, f"landing/trade/2026-01-{i + 1:02d}/f{i % 2}.csv", n, value,
                         f"2026-01-{i + 1:02d} 0{i}:30:00"))
        df = spark.createDataFrame(rows, "line_id bigint, src_file string, line_no bigint, value string, t string")
        df = df.select("line_id", "src_file", "line_no", "value", F.to_timestamp("t").alias("arrived_at"))
        folder = os.path.join(root, f"staged/d{i:03d}")
        df.coalesce(1).write.parquet(folder)
        folders.append(folder)
    return folders


def _run_in_two_sessions(spark, start, deliveries):
    root = tempfile.mkdtemp(prefix="tl-stream-")
    folders = _land(spark, root, deliveries)
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    out, ckpt = os.path.join(root, "out"), os.path.join(root, "ckpt")
    half = len(folders) // 2
    for part in (folders[:half], folders[half:]):
        for folder in part:
            os.symlink(folder, os.path.join(landing, os.path.basename(folder)))
        jobs.run_to_end(start(spark, landing + "/*", out, ckpt, files_per_batch=1))
    # A third start with nothing new must change nothing.
    jobs.run_to_end(start(spark, landing + "/*", out, ckpt, files_per_batch=1))
    all_lines = spark.read.parquet(*folders)
    return out, all_lines


DELIVERIES = [
    [v for _, v, _, _ in EDGE_LINES[:8]],
    [v for _, v, _, _ in EDGE_LINES[8:]],
    [v for _, v, _, _ in EDGE_LINES[:8]],
    [v for _, v, _, _ in EDGE_LINES[3:12]],
]


def test_stream_cleaning_equals_batch_after_restart(spark):
    out, lines = _run_in_two_sessions(spark, jobs.start_clean_stream, DELIVERIES)
    streamed = sorted(map(tuple, jobs.stream_cleaned(spark, out).collect()))
    batch = sorted(map(tuple, c.clean_lines(lines).collect()))
    assert streamed == batch
    counters = jobs.stream_counters(spark, out).first().asDict()
    assert counters == c.cleaning_counters(lines).first().asDict()
    assert jobs.stream_quarantine(spark, out).count() == c.quarantine(lines).count()


def test_stream_counts_by_year_equal_batch(spark):
    out, lines = _run_in_two_sessions(spark, jobs.start_count_by_year_stream, DELIVERIES)
    streamed = dict(jobs.latest_rows(spark, out, ["year"]).select("year", "n").collect())
    assert streamed == dict(q.count_by_year(lines).collect())


def test_stream_brazil_means_equal_batch(spark):
    out, lines = _run_in_two_sessions(spark, jobs.start_brazil_mean_stream, DELIVERIES)
    streamed = {r["year"]: (r["avg_price"], r["n"]) for r in jobs.brazil_means(spark, out).collect()}
    batch = {r["year"]: (r["avg_price"], r["n"]) for r in q.brazil_avg_price_by_year(lines).collect()}
    assert streamed == batch


def test_stream_dedup_keeps_smallest_line_id(spark):
    out, lines = _run_in_two_sessions(spark, jobs.start_dedup_clean_stream, DELIVERIES)
    got = {(r["file_name"], r["line_no"], r["cleaned"]): r["line_id"] for r in jobs.dedup_result(spark, out).collect()}
    cleaned = c.clean_lines(lines, keep=("line_id", "src_file", "line_no")).collect()
    want = {}
    for r in cleaned:
        key = (r["src_file"].rsplit("/", 1)[-1], r["line_no"], r["cleaned"])
        want[key] = min(want.get(key, r["line_id"]), r["line_id"])
    assert got == want
    assert spark.read.parquet(out).count() == len(want)  # repeats are not written at all


def test_stream_dedup_keeps_its_state_off_the_heap(spark):
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key)
    on_heap = before.replace("RocksDBStateStoreProvider", "HDFSBackedStateStoreProvider")
    spark.conf.set(key, on_heap)
    try:
        out, _ = _run_in_two_sessions(spark, jobs.start_dedup_clean_stream, DELIVERIES)
        assert spark.conf.get(key) == on_heap  # the caller's setting stays
    finally:
        spark.conf.set(key, before)
    with open(os.path.join(os.path.dirname(out), "ckpt", "offsets", "0")) as f:
        assert "RocksDBStateStoreProvider" in f.read()


def test_stream_windows_sum_to_lines(spark):
    out, lines = _run_in_two_sessions(spark, jobs.start_arrival_window_stream, DELIVERIES)
    rows = jobs.arrival_windows(spark, out).collect()
    assert len(rows) == len(DELIVERIES)
    for r in rows:
        assert r["lines"] == r["empty"] + r["skipped_header"] + r["parse_error"] + r["bad_year"] + r["emitted"]
    assert sum(r["lines"] for r in rows) == lines.count()
    # Deliveries are a day apart, so each but the last is finished, and published once.
    finished = sorted(map(tuple, jobs.finished_windows(spark, out).collect()))
    assert finished == sorted(map(tuple, rows))[:-1]
    # No batch needs counts from further back than the last batch with lines.
    progress = spark.read.parquet(f"{out}/progress").collect()
    assert len(progress) >= len(DELIVERIES) and all(r.first_open >= r.batch_id - 1 for r in progress)


def test_stream_amount_ranges_equal_batch(spark):
    out, lines = _run_in_two_sessions(spark, jobs.start_amount_range_stream, DELIVERIES)
    latest = jobs.latest_rows(spark, out, ["year", "country"])
    columns = ["year", "country", "min_amount", "max_amount"]
    assert sorted(map(tuple, latest.select(*columns).collect())) == sorted(
        map(tuple, q.amount_range_by_year_country(lines).select(*columns).collect())
    )
