"""Session settings and lake locations.

Jobs write under a *lake root*: a Hadoop-compatible folder every executor can reach.
By default it is a fresh folder under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``); callers may pass any other root.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the library relies on: UTC instants, runtime re-planning with skew
# splitting and partition coalescing, and dynamic partition overwrite for idempotent
# month rewrites. ANSI mode is expected on (the Spark 4 default).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(master: str = "local[*]", app: str = "fundlake", **conf: str) -> SparkSession:
    """A session with the recommended settings; extra ``conf`` entries override them."""
    builder = SparkSession.builder.master(master).appName(app)
    for k, v in {**RECOMMENDED_CONF, "spark.ui.enabled": "false", **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def apply_session_conf(spark: SparkSession) -> None:
    """Set the runtime SQL settings the jobs depend on."""
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names.

    A cluster must name one (``spark.checkpoint.dir``); only a local-mode session
    without it gets a fresh temporary folder of its own, as a test run would.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("no shared folder: set spark.checkpoint.dir or pass a lake root")
        import tempfile

        sc.setCheckpointDir(tempfile.mkdtemp(prefix="fundlake-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def new_lake(spark: SparkSession, label: str = "lake") -> str:
    """A fresh, never-used lake root under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/fundlake/{label}-{uuid.uuid4().hex}"
