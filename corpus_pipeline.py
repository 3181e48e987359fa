"""From raw documents to a training mix, in five stages.

``run`` applies the stages in order; each writes its result as Parquet, which the
next one reads, so a lost executor or a restart repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.decontamination import find_leaks
from farebox.llm.expressions import word_count
from farebox.llm.mixing import mix_sources, shuffled_shards
from farebox.llm.pii import mask_pii
from farebox.llm.simhash import near_groups
from farebox.llm.toxicity import fit_toxicity, toxicity
from farebox.session import output_root
from farebox.sources.store import publish


def _row() -> Column:
    """Tells documents apart by doc_id and text, so a NULL or repeated doc_id doesn't mix two up.

    Orders them by doc_id, NULL last.
    """
    return F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents less likely toxic than not, by a model learned from the labelled ones."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "toxic")
    model = fit_toxicity(docs.select("doc_id", "text").join(labels, "doc_id"))
    return docs.where(toxicity(model, F.col("text")) < 0.5)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest doc_id of every near-duplicate group, once if its row repeats."""
    named = docs.withColumn("_row", _row())
    groups = near_groups(named.select("_row", "text"), "_row")
    first = groups.where("_row = component_id").select("_row")
    return named.join(first, "_row", "left_semi").dropDuplicates(["_row"]).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    row = _row().cast("string")
    leaks = find_leaks(docs.select(row.alias("_row"), "text"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"),
                       "_row").select("_row").distinct()
    return docs.join(leaks, row == F.col("_row"), "left_anti")


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and ``n_chars`` counted anew."""
    return mask_pii(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mix: a row per drawn copy, in shuffled shards."""
    return shuffled_shards(mix_sources(docs, word_count(F.col("text"))))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("source mixing", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; the result of each stays in the output folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        folder = publish(stage(spark, docs, sf_dir), output_root(spark), f"corpus_{name.replace(' ', '_')}")
        docs = spark.read.parquet(folder)
    return docs
