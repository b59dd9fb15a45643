"""Prepares a corpus for training: each stage filters or changes the documents that the one before it kept.

``run`` applies all stages to the table ``documents`` of a folder. A stage takes
the session, the documents so far and the folder of the other tables, and
returns documents; between stages they are written to shared storage, so a lost
executor costs part of one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from periodix.llm import decontaminate, jobs, line_dedup, mixing, near_duplicates, toxicity
from periodix.llm.stored import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are rather not toxic."""
    model = jobs.toxicity_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity.score_texts(docs, model).where("score < 0.5").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that repeat an earlier one, up to one word in ten; those of which nothing is left go."""
    out = line_dedup.remove_repeated_lines(docs).where("n_removed = 0 or trim(text) != ''")
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    groups = near_duplicates.near_duplicate_groups(docs, length=5, percent=80)
    copies = groups.where("component != id").select(F.col("id").alias("doc_id"))
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which benchmark passages make up less than 5 %."""
    found = decontaminate.find_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), length=13)
    return found.where(~decontaminate.is_contaminated(share=0.05)).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as often as the mix takes them, numbered by ``copy``; those with a greater share of letters are likelier."""
    preference = mixing.letter_share(F.col("text"))
    mixed = mixing.mix(docs, weights=[5, 2, 1], share=1.5, most_copies=2, preference=preference).where("copies > 0")
    taken = docs.join(mixed.select(F.col("id").alias("doc_id"), "copies"), "doc_id")
    return taken.select(*docs.columns, F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
