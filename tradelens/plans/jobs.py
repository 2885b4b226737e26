"""Batch jobs that read inputs and write outputs, with a command line.

``python -m tradelens <command> <input> <output>``:

* ``clean``: clean landed lines, write the cleaned folder (replacing earlier
  output), print the four cleaning counters, audit the written folder and
  fail if a line lacks ten fields; ``--single-file`` also writes one file.
* ``amount-range``: smallest and largest amount per (year, country); fails if
  the output folder exists.
* ``reports``: the eight question reports, one folder each.
* ``quarantine``: the rejected lines as a Parquet table (replacing).
* ``typed``: the typed cleaned transactions as Parquet (replacing).
* ``typed-names``, ``typed-weights``: as ``typed``, with agreed names, or with
  missing weights estimated.
* ``trace``: the cleaned lines of a folder of text files as Parquet, each with its
  file and line number (replacing).
* ``malformed``: ``file:line`` locations of lines without ten fields.
* ``audit-store``: width audit of a cleaned store; fails when a line is bad.
* ``typed-store``: the typed rows of a cleaned store as Parquet (replacing).
* ``fire``: typed forest-fire observations as Parquet (replacing).
* ``complexity``: complexity of countries and of categories, one Parquet table each (replacing).
* ``update-means <input> <store>`` and ``update-history <input> <store>``: take up new
  deliveries in the stored price summaries, or in the history of all transactions.
* ``dedupe-store <store>``, ``upsert-store <input> <store>`` and ``append-store
  <input> <store>``: maintain a versioned cleaned store.

A cleaned store is a ``*.parquet`` table, or the text folder that ``clean`` wrote.

The input is either a Parquet table of landed lines or delimited text files
(read with their file path and line numbers).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tradelens.operators import cleaning as c
from tradelens.operators import quality as qa
from tradelens.operators import questions as q
from tradelens.operators import store as st
from tradelens.operators.enrichment import fill_missing_weights, standardise_names
from tradelens.operators.fire import parse_fire
from tradelens.operators.reports import render_amount_range
from tradelens.plans.deliveries import take_up_history, take_up_prices
from tradelens.plans.indicators import write_complexity
from tradelens.plans.reports import QUESTIONS, write_reports
from tradelens.session import build_session
from tradelens.sinks.text import audit_folder, line_locations, write_lines
from tradelens.sinks.versions import read_store, write_store_version
from tradelens.sources.fields import read_cleaned
from tradelens.sources.tables import number_lines, path_below, read_text_lines, spread


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    """Landed lines from a Parquet table (``*.parquet``) or from text files."""
    if path.rstrip("/").endswith(".parquet"):
        return spread(spark.read.parquet(path))
    return spread(read_text_lines(spark, path))


def located(rows: DataFrame, lines: DataFrame) -> DataFrame:
    """``rows`` taken from landed ``lines``, with the line numbers that text files do not carry themselves."""
    return number_lines(rows, lines) if "split_start" in lines.columns else rows


def numbered(spark: SparkSession, path: str) -> DataFrame:
    """Landed lines, each with its number in the file."""
    lines = read_landed(spark, path)
    return located(lines, lines)


def clean_job(spark: SparkSession, input_path: str, output: str, single_file: str | None = None) -> dict:
    """Clean, write, count and audit; returns the counters and the audit.

    The counters are collected with :meth:`DataFrame.observe` while the
    cleaned lines are written, so the input is parsed once for both.
    """
    lines = read_landed(spark, input_path)
    classified = c.classify(lines, keep=("line_id",))
    seen = Observation("cleaning_counters")
    observed = classified.observe(seen, *c.counters_of(c.STATUSES[1:]))
    emitted = observed.where(F.col("status") == F.lit(c.EMITTED))
    typed = emitted.select("line_id", *c.typed_columns(F.col("fields"), F.col("year")))
    cleaned = typed.select(c.cleaned_text().alias("line"))
    write_lines(cleaned, output, mode="overwrite")
    counters = dict(seen.get)
    audit = qa.require_width(audit_folder(spark, output))
    if single_file:
        write_lines(spark.read.text(output).withColumnRenamed("value", "line"), single_file,
                    mode="overwrite", single_file=True)
    return {"counters": counters, "lines": audit[0], "bad": audit[1]}


def trace_cleaned_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned lines of all text files below ``folder``: src_file (its path there), line_no, cleaned.

    ``line_no`` counts all physical lines of the file, headers and rejected ones included.
    Repeated lines and files that were delivered again stay.
    """
    lines = read_landed(spark, folder)
    cleaned = located(c.clean_lines(lines, keep=("line_id", "src_file", "line_no")), lines)
    return cleaned.select(path_below(folder).alias("src_file"), "line_no", "cleaned")


def write_traced_lines(spark: SparkSession, folder: str, output: str) -> None:
    """Write the cleaned lines with their file and line number as Parquet, replacing earlier output."""
    trace_cleaned_lines(spark, folder).write.mode("overwrite").parquet(output)


def amount_range_job(spark: SparkSession, input_path: str, output: str) -> None:
    """``year,country<TAB>Min: x | Max: y`` lines ordered by year then country;
    fails when ``output`` exists."""
    ranges = q.amount_range_by_year_country(read_landed(spark, input_path))
    write_lines(render_amount_range(ranges), output, order=["year", "country"], mode="errorifexists")


def quarantine_job(spark: SparkSession, input_path: str, output: str) -> None:
    """Write the rejected lines as Parquet, replacing earlier output."""
    lines = read_landed(spark, input_path)
    located(c.quarantine(lines), lines).write.mode("overwrite").parquet(output)


def typed_job(spark: SparkSession, input_path: str, output: str) -> None:
    """Write the typed cleaned transactions as Parquet, replacing earlier output."""
    c.typed_transactions(read_landed(spark, input_path)).write.mode("overwrite").parquet(output)


def write_standard_names(spark: SparkSession, input_path: str, output: str) -> None:
    """Write the typed transactions with agreed names as Parquet, replacing earlier output."""
    typed = c.typed_transactions(read_landed(spark, input_path))
    standardise_names(typed).write.mode("overwrite").parquet(output)


def write_filled_weights(spark: SparkSession, input_path: str, output: str) -> None:
    """Write the typed transactions with missing weights estimated as Parquet, replacing earlier output."""
    typed = c.typed_transactions(read_landed(spark, input_path))
    fill_missing_weights(typed).write.mode("overwrite").parquet(output)


def malformed_job(spark: SparkSession, input_path: str, output: str) -> None:
    """Write ``file:line`` of every line without ten fields (replacing)."""
    lines = read_landed(spark, input_path)
    bad = located(qa.malformed_lines(lines), lines)
    write_lines(line_locations(bad), output, column="location", mode="overwrite")


def _stored_lines(spark: SparkSession, path: str) -> DataFrame:
    """Cleaned lines of a Parquet store or of the text folder that ``clean`` writes."""
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path)
    return read_text_lines(spark, path).withColumnRenamed("arrived_at", "cleaned_at")


def write_fire_table(spark: SparkSession, input_path: str, output: str) -> None:
    """Write typed forest-fire observations as Parquet, replacing earlier output."""
    parse_fire(read_landed(spark, input_path)).write.mode("overwrite").parquet(output)


def audit_store_job(spark: SparkSession, store_path: str) -> tuple[int, int]:
    """Width audit of a cleaned store; raises when a line is bad."""
    row = qa.width_audit(_stored_lines(spark, store_path)).first()
    print(f"lines={row['lines']} bad={row['bad']}")
    return qa.require_width(spark.createDataFrame([row], "lines long, bad long"))


def write_typed_store(spark: SparkSession, store_path: str, output: str) -> None:
    """Write the typed rows of a cleaned store, or cleaned text folder, as Parquet."""
    read_cleaned(_stored_lines(spark, store_path)).write.mode("overwrite").parquet(output)


def load_cleaned_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The ten typed fields of every line in a text folder that ``clean`` wrote, sentinels as NULL.

    The folder is audited first: :class:`~tradelens.operators.quality.WidthAuditError`
    is raised if a line lacks exactly ten fields.
    """
    qa.require_width(audit_folder(spark, folder))
    return read_cleaned(_stored_lines(spark, folder), keep=())


# --------------------------------------------------------- store versions


def dedupe_store_job(spark: SparkSession, store_root: str) -> int:
    """Replace the store by its rows without repeated cleaning runs."""
    return write_store_version(st.dedupe_store(read_store(spark, store_root)), store_root)


def _stamped(rows: DataFrame) -> DataFrame:
    return rows.withColumn("cleaned_at", F.coalesce("cleaned_at", F.current_timestamp()))


def upsert_store_job(spark: SparkSession, landed_path: str, store_root: str) -> int:
    """Merge the latest delivery of every landed file name into the store; other rows stay as they are."""
    merged = st.upsert_by_file(read_landed(spark, landed_path), read_store(spark, store_root))
    return write_store_version(_stamped(merged), store_root)


def append_new_deliveries(spark: SparkSession, landed_path: str, store_root: str) -> int:
    """Clean deliveries not yet in the store and add them with the run time; returns the rows added.

    A delivery is known once its rows are published, so each is added once.
    """
    fresh = st.incremental_clean(read_landed(spark, landed_path), read_store(spark, store_root))
    added = Observation("added")
    rows = _stamped(fresh.withColumn("cleaned_at", F.lit(None).cast("timestamp")))
    write_store_version(rows.observe(added, F.count(F.lit(1)).alias("n")), store_root, replace=False)
    return added.get["n"]


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tradelens", description=__doc__.split("\n\n")[0])
    parser.add_argument("command", choices=[
        "clean", "amount-range", "reports", "quarantine", "typed", "malformed", "audit-store", "typed-store",
        "typed-names", "typed-weights", "trace", "fire", "dedupe-store", "upsert-store", "append-store",
        "complexity", "update-means", "update-history",
    ])
    parser.add_argument("input")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--single-file", default=None, help="also write the cleaned lines as one file here")
    parser.add_argument("--questions", nargs="*", choices=QUESTIONS, help="reports to write (default: all)")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    try:
        if args.command == "clean":
            result = clean_job(spark, args.input, args.output, args.single_file)
            for name, value in result["counters"].items():
                print(f"{name.upper()}={value}")
            print(f"lines={result['lines']} bad={result['bad']}")
        elif args.command == "amount-range":
            amount_range_job(spark, args.input, args.output)
        elif args.command == "reports":
            write_reports(read_landed(spark, args.input), args.output, tuple(args.questions or QUESTIONS))
        elif args.command == "quarantine":
            quarantine_job(spark, args.input, args.output)
        elif args.command == "typed":
            typed_job(spark, args.input, args.output)
        elif args.command == "typed-names":
            write_standard_names(spark, args.input, args.output)
        elif args.command == "typed-weights":
            write_filled_weights(spark, args.input, args.output)
        elif args.command == "trace":
            write_traced_lines(spark, args.input, args.output)
        elif args.command == "malformed":
            malformed_job(spark, args.input, args.output)
        elif args.command == "audit-store":
            audit_store_job(spark, args.input)
        elif args.command == "typed-store":
            write_typed_store(spark, args.input, args.output)
        elif args.command == "fire":
            write_fire_table(spark, args.input, args.output)
        elif args.command == "dedupe-store":
            dedupe_store_job(spark, args.input)
        elif args.command == "upsert-store":
            upsert_store_job(spark, args.input, args.output)
        elif args.command == "complexity":
            write_complexity(c.typed_transactions(read_landed(spark, args.input)), args.output)
        elif args.command == "update-means":
            print(f"deliveries={take_up_prices(numbered(spark, args.input), args.output)}")
        elif args.command == "update-history":
            print(f"deliveries={take_up_history(numbered(spark, args.input), args.output)}")
        elif args.command == "append-store":
            print(f"appended={append_new_deliveries(spark, args.input, args.output)}")
    except qa.WidthAuditError as error:
        print(str(error), file=sys.stderr)
        return 4
    return 0
