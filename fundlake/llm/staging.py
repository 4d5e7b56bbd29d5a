"""Intermediate tables in the cluster's shared folder.

An iterative job writes a result that it reads more than once, or whose lineage it
wants to cut, to the folder named by ``spark.checkpoint.dir``. Any executor can read
it again, so losing one costs a re-read and not a wrong or failed job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundlake.session import new_lake


# Rows that go to a Python worker at once. Texts can be long, so batches are kept short.
BATCH_ROWS = "1000"


def _short_batches(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)


class Staging:
    """A fresh folder for one run; it removes only tables that it wrote itself."""

    def __init__(self, spark: SparkSession, label: str):
        _short_batches(spark)
        self.spark = spark
        self.root = new_lake(spark, label)
        self._count = 0
        self._kept: dict[int, tuple[DataFrame, str]] = {}

    def keep(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and return it read back from the shared folder."""
        path = f"{self.root}/{self._count}"
        self._count += 1
        df.write.option("compression", "zstd").parquet(path)
        back = self.spark.read.schema(df.schema).parquet(path)
        self._kept[id(back)] = back, path
        return back

    def drop(self, df: DataFrame) -> None:
        """Remove a table that ``keep`` returned and that nothing reads any more."""
        _, path = self._kept.pop(id(df), (None, None))
        if path:
            p = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a folder of tables."""
    _short_batches(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
