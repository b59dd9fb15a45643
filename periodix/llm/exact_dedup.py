"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest. A new batch is reduced to
one row per digest, joined against the index without moving the index, and
only its unseen digests are appended, so the index can grow over many batches.
Running the same batch twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from periodix.llm.stored import stored

BLANKS = r"[ \t-\r]+"


def digests(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row: its id, the SHA-256 of its text without blanks, and its length in code points.

    A null text counts as empty. Other columns are left out.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    return docs.select(
        F.col(id_column).alias("id"),
        F.unhex(F.sha2(F.regexp_replace(text, BLANKS, ""), 256)).alias("digest"),
        F.length(text).alias("code_points"),
    )


class DigestIndex:
    """Digests seen so far, with the id of the document that stands for each.

    ``location`` holds the index files on shared storage; opening an existing
    location continues that index.
    """

    def __init__(self, spark: SparkSession, name: str, location: str, id_type: str = "BIGINT", buckets: int = 64):
        self.spark, self.name, self.buckets = spark, name, buckets
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} (digest BINARY, keep_id {id_type}) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{location}'"
        )

    def add(self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
        """Add a batch and say for each of its rows which document stays.

        Among equal texts that are new to the index, the one with the most code
        points stays, then the smallest id (null first). Texts that the index
        already holds give way to the document recorded there. Rows that repeat
        the id of the staying document count as that document. An empty batch
        gives an empty result.

        Returns id, keep_id, group_size (equal rows in the batch), kept, digest.
        """
        rows = stored(digests(docs, id_column, text_column), "digests")
        groups = stored(
            rows.groupBy("digest").agg(
                F.min(F.struct((-F.col("code_points")).alias("shorter"), "id")).alias("first"),
                F.count("*").alias("group_size"),
            ),
            "digest-groups",
        )
        unseen = groups.join(self.spark.table(self.name), "digest", "left_anti")
        (
            unseen.select("digest", F.col("first.id").alias("keep_id"))
            .repartition(self.buckets, "digest")
            .write.insertInto(self.name)
        )
        labelled = groups.drop("first").join(self.spark.table(self.name), "digest")
        return rows.join(labelled, "digest").select(
            "id", "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest"
        )
