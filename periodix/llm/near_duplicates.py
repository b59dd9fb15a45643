"""Near-duplicate documents: a Jaccard join of word shingles with adaptive multi-match prefixes.

Two similar sets must share tokens among the first few of each, in any order
that all sets keep to. Here that is the order of the tokens' hashes, with the most
used tokens last, as prefixes of rare tokens make few candidates. A prefix
that is longer by one token must share one token more. Each document's prefix
is lengthened by the number of frequent tokens in it, as these make many
candidates: it then has to share more tokens than it has frequent ones, so at
least one shared token is rare, and only rare tokens need to be joined.
Documents made of frequent tokens join on all of them.

Documents with the same set are one from the start. Groups of similar ones are
joined to one member first, and only tokens that still lie in several groups
are looked at in pairs, so a large group costs a multiple of its size, not the
square of it. There both sizes are known, which makes both prefixes shorter. A pair is first judged by the two prefixes, which rule out nearly
all that are not similar; whole sets are compared for the rest.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from periodix.llm.components import components
from periodix.llm.shingles import shingle_set, word_hashes
from periodix.llm.stored import stored

#: A token in more prefixes than this counts as frequent.
FREQUENT = 32
#: Tokens by which any prefix may grow, besides doubling.
SPARE = 8
LAST = np.uint64((1 << 64) - 1)
#: So many of the most used tokens are put last. Any order gives the same result; this one makes it cheap.
MOST_USED = 500_000
#: Tokens that are counted together, and how often one must be among them to count at all.
COUNTED = 4_000_000
REPEATED = 3


def _prefix_length(n, percent: int):
    """Tokens of a set of ``n`` of which one must be shared: n - ceil(n * percent / 100) + 1."""
    return n - (n * percent + 99) // 100 + 1


def _most_used(docs: DataFrame, length: int) -> np.ndarray:
    """The most used tokens, ascending. Those that are rare in each portion of documents are not counted."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        portion, size = [], 0

        def repeated() -> pa.RecordBatch:
            tokens, uses = np.unique(np.concatenate(portion or [np.zeros(0, np.uint64)]), return_counts=True)
            often = uses >= REPEATED
            return pa.RecordBatch.from_arrays([pa.array(tokens[often].view(np.int64)), pa.array(uses[often])], names=["token", "uses"])

        for batch in batches:
            for words in word_hashes(batch.column(0).to_pylist()):
                portion.append(shingle_set(words, length))
                size += len(portion[-1])
                if size >= COUNTED:
                    yield repeated()
                    portion, size = [], 0
        yield repeated()

    uses = docs.select("text").mapInArrow(run, "token bigint, uses bigint").groupBy("token").agg(F.sum("uses").alias("uses"))
    most = uses.where(F.col("uses") > FREQUENT).orderBy(F.desc("uses"), "token").limit(MOST_USED)
    return np.sort(most.select("token").toArrow().column(0).to_numpy().view(np.uint64))


def _ordered(tokens: np.ndarray, late: np.ndarray) -> np.ndarray:
    """The hashes less their last bit, ascending; those in ``late`` come after all others."""
    if not len(late):
        return tokens >> np.uint64(1)
    is_late = late[np.minimum(np.searchsorted(late, tokens), len(late) - 1)] == tokens
    short = tokens >> np.uint64(1)
    return np.concatenate([short[~is_late], short[is_late] | np.uint64(1 << 63)])


def _sets(docs: DataFrame, length: int, percent: int, late: np.ndarray) -> DataFrame:
    """Per document: id, n (set size), digest of the set, and its longest prefix; with ``percent`` 0 that is the whole set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, digests, prefixes = [], [], []
            for words in word_hashes(batch.column(1).to_pylist()):
                tokens = _ordered(shingle_set(words, length), late)
                n.append(len(tokens))
                places = np.arange(1, 2 * len(tokens), 2, dtype=np.uint64)
                digests.append(((tokens * places).sum(), (tokens ^ (tokens >> np.uint64(7)) * places).sum()) if len(tokens) else (0, 0))
                prefixes.append(tokens[: 2 * _prefix_length(len(tokens), percent) + SPARE].view(np.int64))
            parts = np.array(digests, dtype=np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(parts[:, 0]), pa.array(parts[:, 1]), pa.array(prefixes, pa.list_(pa.int64()))],
                names=["id", "n", "d1", "d2", "prefix"],
            )

    kind = docs.schema["id"].dataType.simpleString()
    return docs.select("id", "text").mapInArrow(run, f"id {kind}, n bigint, d1 bigint, d2 bigint, prefix array<bigint>")


def _join_keys(sets: DataFrame, percent: int) -> DataFrame:
    """The tokens to join on: id, n, token, its place in the prefix and by how much the prefix is longer.

    ``longer`` is null for documents made of frequent tokens, which join on all they have.
    """
    tokens = sets.select("id", "n", F.posexplode("prefix").alias("place", "token"))
    shared = tokens.groupBy("token").agg(F.count("*").alias("uses")).where("uses > 1")
    tokens = stored(tokens.join(shared, "token"), "shared-tokens")

    def first(n: str) -> str:
        return f"({n} - ({n} * {percent} + 99) div 100 + 1)"

    frequent = tokens.where(F.col("uses") > FREQUENT)
    order = F.row_number().over(Window.partitionBy("id").orderBy("place"))
    needed = frequent.withColumn("k", order).where(F.expr(f"place - k + 1 < {first('n')}")).groupBy("id")
    needed = needed.agg((F.count("*") + 1).alias("matches"))
    # The most that any similar document's prefix can be lengthened to.
    smaller = f"((n * {percent} + 99) div 100)"
    rows = tokens.join(needed, "id", "left").withColumn("matches", F.coalesce("matches", F.lit(1)))
    common = F.expr(f"matches > {first(smaller)} + {SPARE}")
    rare = (F.col("uses") <= FREQUENT) & F.expr(f"place < {first('n')} + matches - 1")
    return rows.where(common | rare).select("id", "n", "token", "place", F.when(~common, F.col("matches") - 1).alias("longer"))


def _in_both_prefixes(percent: int) -> str:
    """Whether a shared token lies where two similar sets of ``n`` and ``m`` tokens must have one.

    Both sizes are known here, so both prefixes are shorter than for a set alone:
    similar sets share ``least`` tokens, and one of these is among the first n - least + 1
    and m - least + 1. Lengthened prefixes count as far as both are.
    """
    least = f"(({percent} * (n + m) + {99 + percent}) div {100 + percent})"
    longer = "coalesce(least(longer, other_longer), 0)"
    return f"place <= n - {least} + {longer} and other_place <= m - {least} + {longer}"


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that can be similar by the tokens in ``sets``; with whole sets, those that are.

    Up to the last token that is known of both, the tokens of each are complete.
    Beyond it the pair shares at most what is left of the smaller rest.
    """
    sides = [sets.select(F.col("id").alias(s), F.col("n").alias(f"n_{s}"), F.col("prefix").alias(f"set_{s}")) for s in "ab"]
    both = pairs.join(sides[0], "a").join(sides[1], "b")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            sizes = zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())
            for (n, m), x, y in zip(sizes, batch.column(4), batch.column(5)):
                one, other = (v.values.to_numpy().view(np.uint64) for v in (x, y))
                known = min([v[-1] for v, size in ((one, n), (other, m)) if len(v) < size], default=LAST)
                one, other = (v[: np.searchsorted(v, known, "right")] for v in (one, other))
                shared = len(np.intersect1d(one, other, assume_unique=True)) + min(n - len(one), m - len(other))
                keep.append(100 * shared >= percent * (n + m - shared))
            yield pa.RecordBatch.from_arrays(batch.columns[:2], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return both.select("a", "b", "n_a", "n_b", "set_a", "set_b").mapInArrow(run, pairs.select("a", "b").schema)


def near_duplicate_groups(
    docs: DataFrame, length: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Per document: id, n_shingles and component, the smallest id that it is linked with over any number of steps.

    Two documents are linked if they share ``percent`` of the shingles that
    either has. A text of fewer words than ``length`` has one shingle; null
    texts and texts without words have none, stay alone and are linked with
    nothing. Ids must be unique and not null.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    late = _most_used(docs, length)
    sets = stored(_sets(docs, length, percent, late), "shingle-prefixes")
    same = ["n", "d1", "d2"]
    groups = sets.where("n > 0").groupBy(*same).agg(F.min("id").alias("first"), F.first("prefix").alias("prefix"))
    groups = stored(groups, "equal-sets")
    keys = stored(_join_keys(groups.select(F.col("first").alias("id"), "n", "prefix"), percent), "join-keys")

    prefixes = groups.select(F.col("first").alias("id"), "n", "prefix")

    def similar(pairs: DataFrame) -> DataFrame:
        likely = stored(_similar(pairs, prefixes, percent), "likely-pairs")
        wanted = likely.select(F.explode(F.array("a", "b")).alias("id")).distinct()
        whole = stored(_sets(docs.join(wanted, "id", "left_semi"), length, 0, late), "candidate-sets")
        return stored(_similar(likely, whole, percent), "links")

    links = _links(keys, similar, percent)
    linked = components(links)

    first = groups.drop("prefix").join(linked.withColumnRenamed("node", "first"), "first", "left")
    first = first.select(*same, F.coalesce("component", "first").alias("component"))
    out = sets.drop("prefix").join(first, same, "left")
    return out.select("id", F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component"))


def _links(keys: DataFrame, similar: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame:
    """Links enough to connect all that are similar: first to the ends of each token's list, then the rest in pairs."""
    near = f"least(n, m) * 100 >= {percent} * greatest(n, m)"
    one = F.struct("id", "n")
    ends = keys.groupBy("token").agg(F.min(one).alias("lo"), F.max(one).alias("hi")).where("lo != hi")
    pairs = keys.join(ends, "token").select("id", "n", F.posexplode(F.array("lo", "hi")).alias("end", "c"))
    pairs = pairs.withColumn("m", F.col("c.n")).where(F.expr(f"id != c.id and {near}"))
    # Of each document's pairs, those with the most shared tokens are enough: copies share nearly all.
    pairs = pairs.groupBy("id", "end", "c.id").agg(F.count("*").alias("shared")).toDF("a", "end", "b", "shared")
    pairs = pairs.groupBy("a", "end").agg(F.max(F.struct("shared", "b")).alias("best"))
    found = similar(_distinct_pairs(pairs.select("a", F.col("best.b").alias("b"))))
    label = _labels(keys, found)

    grouped = stored(keys.join(label, "id"), "grouped-keys")
    sizes = grouped.groupBy("token", "group").agg(F.count("*").alias("size"))
    largest = sizes.groupBy("token").agg(F.max(F.struct("size", "group")).alias("top"), F.count("*").alias("groups"))
    mixed = grouped.join(largest.where("groups > 1"), "token")
    minor = mixed.where("group != top.group").select("token", F.col("id").alias("a"), "n", "place", "longer", F.col("group").alias("ga"))
    every = mixed.select(
        "token",
        F.col("id").alias("b"),
        F.col("n").alias("m"),
        F.col("place").alias("other_place"),
        F.col("longer").alias("other_longer"),
        F.col("group").alias("gb"),
        F.col("top.group").alias("gt"),
    )
    pairs = minor.join(every, "token").where(F.expr(f"ga != gb and (gb = gt or a < b) and {near} and {_in_both_prefixes(percent)}"))
    return found.unionByName(similar(_distinct_pairs(pairs)))


def _distinct_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _labels(keys: DataFrame, links: DataFrame) -> DataFrame:
    linked = components(links).select(F.col("node").alias("id"), F.col("component").alias("group"))
    every = keys.select("id").distinct().join(linked, "id", "left")
    return stored(every.select("id", F.coalesce("group", "id").alias("group")), "groups")
