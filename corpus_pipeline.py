"""From raw documents to shards of training text.

Each stage takes (spark, documents, folder) and returns a DataFrame, which is written and
read again before the next stage. All stages but the last return the columns of
``documents``; the last one adds each document's shard and its slot there. ``folder``
holds the tables labels and benchmark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundlake.llm.decontaminate import remove_benchmark_text
from fundlake.llm.mixing import sample_mix
from fundlake.llm.quality import drop_low_quality
from fundlake.llm.sharding import shard_documents
from fundlake.llm.similar_documents import keep_one_of_each_class
from fundlake.llm.staging import Staging, read

STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", keep_one_of_each_class),
    ("decontamination", remove_benchmark_text),
    ("mixing", sample_mix),
    ("sharding", shard_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    staging = Staging(spark, "pipeline")
    documents = read(spark, folder, "documents")
    for _, stage in STAGES:
        kept = staging.keep(stage(spark, documents, folder))
        staging.drop(documents)
        documents = kept
    return documents
