"""Continuous ingestion of landed report files with Structured Streaming.

The landing folder (searched recursively) receives one Parquet file per landed CSV file, with the columns of
the landed-lines table (``line_id, file_name, line_no, ingested_at, line``).  A file
arrives whole, so each micro-batch holds complete files: a file's header and its data
lines are parsed together, by the same code as the batch ingest.

Exactly-once output: the stream's checkpoint records which files every batch read, and
each batch overwrites its own ``batch_id=<n>`` folder of the report table and of the
quarantine table.  A batch replayed after a stop rewrites the same folder with the same
rows, so no line is lost or written twice across restarts.

Running counts per (Severity, Source) come from the same batches: each writes its number of
lines per (Severity, Source, ID) to its own folder, which a replay overwrites too.  Summing
them gives exact counts of lines and of distinct ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tabstudy.schema import REPORT_TABLE_SCHEMA
from tabstudy.sources.landed_csv import LINES_SCHEMA, good_report_rows, parse_landed_lines, quarantined_lines

REPORT_ROWS_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.IntegerType())]
    + list(REPORT_TABLE_SCHEMA.fields)
)


def start_ingest(spark: SparkSession, landing_dir: str, table_dir: str, quarantine_dir: str,
                 checkpoint_dir: str, counts_dir: str | None = None, files_per_batch: int = 1000,
                 available_now: bool = True) -> StreamingQuery:
    """Start the ingest stream; with ``available_now`` it stops after the files present.

    With ``counts_dir`` each batch also writes its counts there, for ``current_class_counts``.
    """
    source = (spark.readStream.schema(LINES_SCHEMA)
              .option("maxFilesPerTrigger", files_per_batch)
              .option("recursiveFileLookup", "true")
              .parquet(landing_dir))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_landed_lines(batch).persist()
        try:
            good_report_rows(parsed).write.mode("overwrite").parquet(f"{table_dir}/batch_id={batch_id}")
            quarantined_lines(parsed).write.mode("overwrite").parquet(f"{quarantine_dir}/batch_id={batch_id}")
            if counts_dir:
                counts = good_report_rows(parsed).groupBy("Severity", "Source", "ID").agg(F.count("*").alias("n_lines"))
                counts.write.mode("overwrite").parquet(f"{counts_dir}/batch_id={batch_id}")
        finally:
            parsed.unpersist()

    writer = source.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_ingested(spark: SparkSession, table_dir: str) -> DataFrame:
    """The report rows ingested so far (without the batch folder column)."""
    return spark.read.schema(REPORT_ROWS_SCHEMA).parquet(table_dir)


def read_quarantine(spark: SparkSession, quarantine_dir: str) -> DataFrame:
    return spark.read.parquet(quarantine_dir).drop("batch_id")


def current_class_counts(spark: SparkSession, counts_dir: str) -> DataFrame:
    """Lines and distinct ids per (Severity, Source) over all batches so far."""
    per_id = spark.read.parquet(counts_dir).groupBy("Severity", "Source", "ID").agg(F.sum("n_lines").alias("n_lines"))
    return per_id.groupBy("Severity", "Source").agg(
        F.sum("n_lines").cast("bigint").alias("n_lines"),
        F.count(F.lit(1)).cast("bigint").alias("n_ids"),
    )
