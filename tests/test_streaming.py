import datetime as dt
import os

from pyspark.sql import functions as F

from tabstudy.schema import REPORT_NAMES
from tabstudy.sources.landed_csv import LINES_SCHEMA
from tabstudy.streaming import ingest

HEADER = ",".join(REPORT_NAMES)


def _line(rid, severity, source):
    v = {n: "" for n in REPORT_NAMES}
    v.update(ID=rid, Severity=str(severity), Source=source or "", Start_Time="2022-01-01 00:00:00")
    return ",".join(v[n] for n in REPORT_NAMES)


def _land(spark, folder, name, lines, first_id):
    rows = [(first_id + i, name, i + 1, dt.datetime(2023, 5, 1), text) for i, text in enumerate([HEADER] + lines)]
    spark.createDataFrame(rows, LINES_SCHEMA).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def test_ingest_survives_restart_without_loss_or_duplicates(spark, scratch):
    landing, table, bad, chk, counts_dir = (os.path.join(scratch, p) for p in ("landing", "table", "bad", "chk", "counts"))
    _land(spark, landing, "f1", [_line("A-1", 2, "Source1"), _line("A-1", 2, "Source1"), "junk"], 0)
    ingest.start_ingest(spark, landing, table, bad, chk, counts_dir).awaitTermination()
    assert ingest.read_ingested(spark, table).count() == 2
    _land(spark, landing, "f2", [_line("A-2", 3, "Source2"), _line("A-3", 3, None)], 100)
    ingest.start_ingest(spark, landing, table, bad, chk, counts_dir).awaitTermination()
    ingest.start_ingest(spark, landing, table, bad, chk, counts_dir).awaitTermination()
    rows = ingest.read_ingested(spark, table)
    assert sorted((r.file_name, r.line_no) for r in rows.collect()) == [("f1", 2), ("f1", 3), ("f2", 2), ("f2", 3)]
    assert [r.reason for r in ingest.read_quarantine(spark, bad).collect()] == ["field_count"]

    _land(spark, landing, "f3", [_line("A-2", 3, "Source2"), _line("A-4", 2, "Source1")], 200)
    ingest.start_ingest(spark, landing, table, bad, chk, counts_dir).awaitTermination()
    got = {(r.Severity, r.Source): (r.n_lines, r.n_ids) for r in ingest.current_class_counts(spark, counts_dir).collect()}
    assert got == {(2, "Source1"): (3, 2), (3, "Source2"): (2, 1), (3, None): (1, 1)}


def test_replayed_batch_leaves_rows_and_counts_unchanged(spark, scratch):
    landing, table, bad, chk, counts_dir = (os.path.join(scratch, p) for p in ("landing", "table", "bad", "chk", "counts"))
    for i in range(3):
        _land(spark, landing, f"f{i}", [_line(f"A-{i}", 2, "Source1"), _line("A-9", 2, "Source1")], 100 * i)
    ingest.start_ingest(spark, landing, table, bad, chk, counts_dir).awaitTermination()
    before = ingest.current_class_counts(spark, counts_dir).collect()
    assert [(r.n_lines, r.n_ids) for r in before] == [(6, 4)] and os.listdir(os.path.join(chk, "commits")).count("0") == 1
    # A stop between the batch's writes and its commit leaves the batch to be run again.
    for name in ("0", ".0.crc"):
        os.remove(os.path.join(chk, "commits", name))
    ingest.start_ingest(spark, landing, table, bad, chk, counts_dir).awaitTermination()
    assert ingest.current_class_counts(spark, counts_dir).collect() == before
    assert ingest.read_ingested(spark, table).count() == 6
