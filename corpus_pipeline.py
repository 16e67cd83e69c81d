"""Turn a raw document table into packed training sequences, stage by stage.

Each stage is a function of (spark, docs, tables_dir). ``run`` applies them in order to the
``documents`` table of a folder and writes what every stage returns before the next one reads it, so a
lost executor costs no more than part of one stage. All stages but the last return the columns of
``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitnet.llm.benchmarks import benchmark_matches
from transitnet.llm.jobs import toxicity_model
from transitnet.llm.near_duplicates import near_duplicates
from transitnet.llm.packing import pack_documents
from transitnet.llm.personal_data import mask_personal_data
from transitnet.llm.toxicity import score_toxicity
from transitnet.session import output_root
from transitnet.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are less likely toxic than not."""
    scored = score_toxicity(docs, toxicity_model(spark, tables_dir), score="_toxicity")
    return scored.where(F.col("_toxicity") < 0.5).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the lowest id of each class of near duplicates.

    Documents without an id come after all others. Rows equal in id and text are one document.
    """
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64("text").alias("text"))
    keyed = docs.withColumn("_key", key)
    kept = near_duplicates(keyed, "_key").where("_key = class_id").select("_key").distinct()
    return keyed.join(kept, "_key").dropDuplicates(["_key"]).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    found = benchmark_matches(F.col("text"), read_table(spark, tables_dir, "benchmark"))
    return docs.where(F.size(found) == 0)


def mask_personal(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with personal data masked, and their new lengths."""
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The pieces of all documents, with their token ids, in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", mask_personal),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder and return what the last one made."""
    folder = f"{output_root(spark, 'corpus', tables_dir)}/{uuid.uuid4().hex}"
    docs = read_table(spark, tables_dir, "documents")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
