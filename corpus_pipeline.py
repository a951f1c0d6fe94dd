"""From raw documents to token files, in stages that each keep or repeat whole documents.

Every stage reads what the one before it wrote, so a run can resume after any of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestrata.llm import decontaminate, jobs, mixing, simhash, token_files, toxicity
from lakestrata.session import scratch_path, stage_parquet
from lakestrata.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score as toxic."""
    scored = toxicity.score_toxicity(docs, jobs.toxicity_model(spark, sf_dir))
    return scored.where(F.col("out.score") < jobs.TOXIC_SCORE).select("row.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of every near-duplicate group: that with the smallest id, rows without one last.

    Rows are told apart by numbers, not by their ids, which may be missing or repeated. The numbered rows
    are written first, so that a row keeps its number when a task is repeated."""
    rows = stage_parquet(docs.select(F.monotonically_increasing_id().alias("n"), F.struct(*docs.columns).alias("row")), "numbered")
    found = simhash.near_duplicates(rows.select("n", "row.text"), key="n")
    order = F.struct(F.col("row.doc_id").isNull(), "row.doc_id", "n")
    copies = found.join(found.groupBy("component").count().where("count > 1"), "component", "left_semi")
    ranked = rows.select("n", order.alias("order")).join(copies.select("n", "component"), "n")
    kept = ranked.groupBy("component").agg(F.min("order").alias("order")).select(F.col("order.n").alias("n"))
    return rows.join(copies.join(kept, "n", "left_anti"), "n", "left_anti").select("row.*")


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat a passage of a benchmark item."""
    marked = decontaminate.find_benchmark_text(docs, read_table(spark, sf_dir, "benchmark"))
    return marked.where(F.col("out.n_hit") == 0).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop and repeat documents so that sources reach their target shares of words."""
    return mixing.mix(docs).select(*docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the corpus as token files and list each document's place in them."""
    return token_files.checksums(jobs.write_tokens(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("source mix", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    folder = scratch_path(spark, "corpus")
    for n, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.mode("error").parquet(f"{folder}/{n}")
        docs = spark.read.parquet(f"{folder}/{n}")
    return docs
