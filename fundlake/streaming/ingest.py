"""Structured Streaming over the download log: bronze and silver kept current as downloads arrive.

The download log is read as a file stream with a checkpoint in the lake, so a
restart resumes after the last committed batch. Each micro-batch is handled in
``foreachBatch`` with the same idempotent batch writes as the scheduled loads:

* the batch's downloads are appended to the lake's own copy of the log, keyed by
  ``fetch_id`` (a replayed batch appends nothing);
* the months the batch touches are reloaded from all their downloads seen so far, so
  each new download is judged against its url's current version exactly as a batch run
  would judge it; other months' files are not read;
* for the incremental refresh, silver is rebuilt for exactly the months whose bronze
  the batch changed; an empty batch changes nothing.

A batch that is replayed after a stop takes its months from itself and those of silver
from the change records, which precede every write, so it finishes what was left.

No watermark is used: a late correction is a new download and must never be dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.contracts import BRONZE_SCHEMA, CHANGES_TABLE, SILVER_SCHEMA, TableSpec
from fundlake.functions.months import url_month
from fundlake.operators import tables
from fundlake.plans.bronze import BronzeInputs, read_bronze, run_bronze_ingest
from fundlake.plans.silver import read_silver, run_silver_build
from fundlake.session import new_lake
from fundlake.sources.raw import open_raw

# Size of the log's own files in one batch; the lines that they name are not counted.
BATCH_BYTES = 64 << 20


def log_spec(schema) -> TableSpec:
    return TableSpec("control/cvm/download_log", schema)


def download_stream(spark: SparkSession, root: str) -> DataFrame:
    """The download log of ``root`` as a file stream.

    A batch costs much the same however few downloads it holds, as it reloads whole months,
    so a backlog of many small files is taken in as few batches as ``BATCH_BYTES`` allows.
    """
    path = f"{root.rstrip('/')}/report_files.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", BATCH_BYTES)
    if tables.path_exists(spark, path) and _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", "report_files.parquet").parquet(root)


def _is_dir(spark: SparkSession, path: str) -> bool:
    p, fs = tables._fs_path(spark, path)
    return bool(fs.getFileStatus(p).isDirectory())


class StreamLoad:
    """The per-batch work of a streaming load into one lake."""

    def __init__(self, spark: SparkSession, root: str, lake: str, silver: bool):
        self.spark = spark
        self.raw = open_raw(spark, root)
        self.lake = lake
        self.silver = silver
        self.spec = log_spec(self.raw.report_files().schema)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        tables.append_new(self.spark, self.lake, self.spec, batch, ["fetch_id"])
        months = [r[0] for r in batch.select(url_month("url")).distinct().collect()]
        if not months:
            return
        run_id = f"stream-{batch_id}"
        log = tables.read_table(self.spark, self.lake, self.spec).where(url_month("url").isin(months))
        lines = self.raw.report_lines().join(log.select("sha256").distinct(), "sha256", "left_semi")
        run_bronze_ingest(BronzeInputs(log, lines), self.lake, months, run_id)
        if self.silver:
            changed = [r[0] for r in tables.announced(self.spark, self.lake, CHANGES_TABLE, "bronze", run_id).collect()]
            if changed:
                run_silver_build(read_bronze(self.spark, self.lake, changed), self.lake, run_id)


def run_stream(spark: SparkSession, root: str, lake: str, silver: bool) -> None:
    """Read every download that has arrived, in micro-batches, and stop."""
    load = StreamLoad(spark, root, lake, silver)
    query = (
        download_stream(spark, root)
        .writeStream.foreachBatch(load.handle)
        .option("checkpointLocation", f"{lake}/checkpoints/downloads")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def bronze_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Bronze after the download log has been consumed as a stream."""
    lake = new_lake(spark, "stream")
    run_stream(spark, root, lake, silver=False)
    return read_bronze(spark, lake).select(*BRONZE_SCHEMA.fieldNames())


def incremental_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Silver kept current by rebuilding only the months each batch changed."""
    lake = new_lake(spark, "stream")
    run_stream(spark, root, lake, silver=True)
    return read_silver(spark, lake).select(*SILVER_SCHEMA.fieldNames())
