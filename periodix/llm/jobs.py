"""Ready-made corpus jobs: each takes ``(spark, root)``, the folder of the input tables, and returns a DataFrame."""

from __future__ import annotations

import os
import secrets
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from periodix.llm import exact_dedup as exact
from periodix.llm import (
    conversation_trie,
    decontaminate,
    language,
    line_dedup,
    mixing,
    near_duplicates,
    pieces,
    pseudonyms,
    quality,
    repeated_passages,
    samples,
    search,
    toxicity,
)
from periodix.llm.stored import stored
from periodix.session import run_folder


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def exact_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Which of the documents with equal text (blanks aside) stays, through a new digest index."""
    name = f"digest_index_{uuid.uuid4().hex[:12]}"
    index = exact.DigestIndex(spark, name, run_folder(spark, "digest-index"))
    return index.add(_table(spark, root, "documents")).select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """All documents mixed to 150 % of their words, sources weighing 5, 2, 1 in turn, at most two copies each.

    Within a source, the odds of a document grow with its share of letters.
    """
    docs = _table(spark, root, "documents")
    mixed = mixing.mix(docs, weights=[5, 2, 1], share=1.5, most_copies=2, preference=mixing.letter_share(F.col("text")))
    return mixed.withColumnRenamed("id", "doc_id")


def pseudonymise_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents with personal data replaced by pseudonyms that link equal values.

    The secret key comes from the setting ``spark.periodix.pseudonymKey``. Without it a
    new one is drawn, which links values within this run only and cannot be undone.
    """
    docs = _table(spark, root, "documents").select("doc_id", "text", "lang", "source")
    return pseudonyms.pseudonymise(docs, key=spark.conf.get("spark.periodix.pseudonymKey", None) or secrets.token_hex(32))


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """What each document shares with benchmark items in windows of 13 words; contaminated from 5 % of its words."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    found = decontaminate.find_items(docs, _table(spark, root, "benchmark"), length=13)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        decontaminate.is_contaminated(share=0.05).alias("contaminated"),
    )


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Trained on at most 3,000 toxic and 6,000 ordinary documents."""
    texts = samples.labelled_texts(docs, labels, F.col("toxic"), {1: 3_000, 0: 6_000})
    return toxicity.train(texts[1], texts[0])


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labels; the rest is held out."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity_model(docs, _table(spark, root, "labels").where(~held_out))
    scored = toxicity.score_texts(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learnt from about 150 documents of each language; a quarter is held out."""
    docs = _table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.train(samples.balanced_texts(docs.where(~held_out), "lang", per_value=150))
    found = language.identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents linked by sharing 90 % of their three-word shingles."""
    groups = near_duplicates.near_duplicate_groups(_table(spark, root, "documents"), length=3, percent=90)
    return groups.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"))


def dedup_lines(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the lines that repeat an earlier line, up to one word in ten."""
    return line_dedup.remove_repeated_lines(_table(spark, root, "documents").select("doc_id", "text"))


def remove_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without strings of 400 bytes that occur twice, as counts and a digest."""
    found = repeated_passages.remove_repeated_passages(_table(spark, root, "documents"), length=400)
    return found.select(
        F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document from its text, its source and its language section of the source.

    The classifier is fitted to about 20,000 labelled documents.
    """
    docs = stored(quality.with_features(_table(spark, root, "documents").select("doc_id", "source", "lang", "text")).drop("text"), "quality-features")
    labels = _table(spark, root, "labels").where("quality is not null").select("doc_id", "quality")
    labels = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < F.lit((1 << 20) * min(1.0, 20_000 / max(1, labels.count()))))
    model = quality.train(sorted((r[0], r[1]) for r in docs.join(labels, "doc_id").select("features", "quality").collect()))
    scored = quality.score_quality(docs, model, host=F.col("source"), section=F.col("lang"))
    return scored.withColumn("good", F.col("score") >= 0.5)


def encode_documents(spark: SparkSession, root: str, model: str | None = None) -> DataFrame:
    """Every document encoded into pieces and decoded again, as counts and digests.

    ``model`` is the path of a SentencePiece model; by default the 32,000-piece one in the folder ``TOKENIZER_DIR``.
    """
    with open(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        raw = file.read()
    encoded = pieces.encode(_table(spark, root, "documents").select("doc_id", "text"), raw).drop("text")
    n_tokens, digest = pieces.count_and_digest("ids")
    return pieces.decode(encoded, raw).select(
        "doc_id", n_tokens.alias("n_tokens"), digest.alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def search_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents that match each benchmark item best, by weighted shared terms."""
    found = search.search(_table(spark, root, "documents"), _table(spark, root, "benchmark"), k=50)
    return found.select(F.col("item").alias("item_id"), "rank", F.col("doc").alias("doc_id"), "score")


def conversation_prefixes(spark: SparkSession, root: str) -> DataFrame:
    """The prefix tree of all conversations, those of a family starting with the same turns."""
    turns = conversation_trie.turn_keys(_table(spark, root, "conversations"))
    tree = conversation_trie.prefix_tree(conversation_trie.share_openings(turns))
    return tree.withColumnRenamed("saved_bytes", "saved_tokens")
