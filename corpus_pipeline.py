"""From raw documents to training shards, in five stages.

Each stage takes the documents that the one before has kept and returns a DataFrame
with the same columns; the last adds each document's shard. ``run`` writes every
stage to the shared working folder and goes on from what was written, so a lost
executor never sends the job back to the start.

    from corpus_pipeline import run
    run(spark, "/data/corpus").write.partitionBy("shard").parquet("/data/shards")
"""

from pyspark.sql import DataFrame, SparkSession

from tenantlens.llm.decontamination import remove_contaminated
from tenantlens.llm.mixing import mixed_documents
from tenantlens.llm.near_copies import without_near_copies
from tenantlens.llm.sharding import assign_shards
from tenantlens.llm.toxicity import fit_toxicity, without_toxic
from tenantlens.session import scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that a model of the toxicity labels calls harmless."""
    return without_toxic(docs, fit_toxicity(docs, spark.read.parquet(f"{source_dir}/labels.parquet")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return without_near_copies(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return remove_contaminated(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents' words as often as the mix of sources takes them."""
    return mixed_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Every document with the shard it belongs to."""
    return assign_shards(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Applies all stages to ``documents`` in ``source_dir``."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        path = scratch_path(spark, name)
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, source_dir)
