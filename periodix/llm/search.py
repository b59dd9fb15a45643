"""Ranked lexical search: the best documents for every item of a query set, by weighted shared terms.

Documents are searched where they lie, a portion at a time, and only the best
of each portion travel on. Within a portion an item's terms are taken one
after another, rarest first. Each adds to the score so far of the documents
that hold it. Once the terms that are left cannot lift a new document to the
k-th best score so far, no new ones are taken up; those already met are scored
to the end, so scores and ranks are exact.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from periodix.llm.stored import stored

#: Letters and digits of ASCII, and every character beyond it.
TERM = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
#: Characters of items that are searched for in one pass over the documents.
BLOCK_CHARS = 20_000_000
#: Term uses, or documents, that a task searches at once.
PORTION = 3_000_000
PORTION_DOCS = 100_000


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in order, only A-Z in lower case; null has none."""
    return TERM.findall(text.encode("utf-8", "surrogatepass").lower()) if text else []


def _term_uses(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Per document with terms: id, n (all its terms), and the numbered ones it holds with how often it uses each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, held, counts, begins = [], [], [], [0]
            for text in batch.column(1):
                words = terms_of(text.as_py())
                term, uses = np.unique(np.array(list(filter(None, map(numbers.get, words))), dtype=np.int32), return_counts=True)
                sizes.append(len(words))
                held.append(term)
                counts.append(uses.astype(np.int32))
                begins.append(begins[-1] + len(term))
            offsets = pa.array(begins, pa.int32())
            lists = [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(x or [np.zeros(0, np.int32)]))) for x in (held, counts)]
            made = pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), *lists], names=["id", "n", "terms", "uses"])
            yield made.filter(pc.greater(made.column(1), 0))

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"id {kind}, n bigint, terms array<int>, uses array<int>")


class Portion:
    """Documents of one task, arranged by term."""

    def __init__(self, batches: list[pa.RecordBatch], weights: np.ndarray, n_docs: int, n_terms: int) -> None:
        rows = pa.Table.from_batches(batches).combine_chunks()
        self.ids = rows.column("id").combine_chunks()
        self.order = pc.rank(self.ids, "ascending", null_placement="at_start").to_numpy()
        length = rows.column("n").to_numpy()
        lists = rows.column("terms").combine_chunks()
        term = lists.flatten().to_numpy()
        uses = rows.column("uses").combine_chunks().flatten().to_numpy().astype(np.int64)
        doc = np.repeat(np.arange(len(length)), pc.list_value_length(lists).to_numpy())
        by_term = np.argsort(term, kind="stable")
        self.doc, uses = doc[by_term], uses[by_term]
        damping = 50 + (50 * length * n_docs) // n_terms
        self.score = weights[term[by_term]] * ((1_000_000_000 * uses) // (1000 * uses + 20 * damping[self.doc]))
        self.begins = np.searchsorted(term[by_term], np.arange(len(weights) + 1))

    def best(self, terms: np.ndarray, k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of the ``k`` best documents for ``terms`` (rarest first) that reach ``floor``, best first."""
        spans = [(a, b) for a, b in zip(self.begins[terms], self.begins[terms + 1]) if a < b]
        most = np.array([self.score[a:b].max() for a, b in spans] + [0])
        rest = np.cumsum(most[::-1])[::-1]
        total = np.zeros(len(self.ids), dtype=np.int64)
        open_, checked = True, math.inf
        for (a, b), left in zip(spans, rest):
            doc, score = self.doc[a:b], self.score[a:b]
            # The k-th best score is looked up again whenever a tenth less is left to gain.
            if open_ and left >= floor and left < 0.9 * checked and len(total) > k:
                floor, checked = max(floor, int(np.partition(total, -k)[-k])), left
            open_ = open_ and left >= floor
            if not open_:
                met = total[doc] > 0
                doc, score = doc[met], score[met]
            total[doc] += score
        if len(total) > k:
            floor = max(floor, int(np.partition(total, -k)[-k]))
        found = np.flatnonzero(total >= max(floor, 1))
        found = found[np.lexsort((self.order[found], -total[found]))][:k]
        return found, total[found]


def _search_block(docs: DataFrame, items: list[tuple], k: int) -> DataFrame:
    """Columns item (place in ``items``), doc and score: of every portion of documents the best for each item."""
    item_terms = [sorted(set(terms_of(text))) for _, text in items]
    numbers = {t: i for i, t in enumerate(sorted({t for terms in item_terms for t in terms}), 1)}
    uses = stored(_term_uses(docs, numbers), "term-uses")
    n_docs, n_terms = uses.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holders = np.zeros(len(numbers) + 1, dtype=np.int64)
    for term, count in uses.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[term] = count
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in holders], dtype=np.int64)
    wanted = [np.array(sorted((numbers[t] for t in terms), key=lambda i: (holders[i], i)), dtype=np.int64) for terms in item_terms]

    most = PORTION

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        floors = [0] * len(wanted)
        for group in _portions(batches, most):
            portion = Portion(group, weights, n_docs, n_terms)
            for item, terms in enumerate(wanted):
                doc, score = portion.best(terms, k, floors[item])
                if len(doc) == k:
                    floors[item] = max(floors[item], int(score[-1]))
                if len(doc):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(doc), item), pa.int32()), portion.ids.take(pa.array(doc)), pa.array(score)],
                        names=["item", "doc", "score"],
                    )

    kind = docs.schema["id"].dataType.simpleString()
    return uses.mapInArrow(run, f"item int, doc {kind}, score bigint")


def _portions(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[list[pa.RecordBatch]]:
    group, size, rows = [], 0, 0
    for batch in batches:
        group.append(batch)
        size += len(batch.column(2).flatten())
        rows += batch.num_rows
        if size >= most or rows >= PORTION_DOCS:
            yield group
            group, size, rows = [], 0, 0
    if rows:
        yield group


def search(
    docs: DataFrame,
    items: DataFrame,
    k: int = 50,
    item_column: str = "item_id",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """The ``k`` best documents for each item: item, rank (from 1), doc and score.

    A document's score sums, over the item's terms, a weight that falls with
    the number of documents holding the term, times a share that grows with its
    uses in the document and shrinks with the document's length. Equal scores
    go by ascending document id; documents without any term of an item are
    left out. Null and empty texts have no terms. Rows that repeat an item id
    are one item with the terms of all of them; rows that repeat a document id
    are ranked on their own.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    items = items.select(F.col(item_column).alias("item"), F.col(text_column).alias("text"))
    blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS
    kind = items.schema["item"].dataType.simpleString()
    found = None
    for block in range(blocks):
        texts: dict = {}
        for item, text in items.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).collect():
            texts[item] = f"{texts.get(item, '')} {text or ''}"
        rows = list(texts.items())
        names = docs.sparkSession.createDataFrame([(i, item) for i, (item, _) in enumerate(rows)], f"place int, item {kind}")
        part = _search_block(docs, rows, k).withColumnRenamed("item", "place").join(F.broadcast(names), "place")
        found = part if found is None else found.unionByName(part)
    best = Window.partitionBy("item").orderBy(F.desc("score"), "doc")
    return found.select("item", F.row_number().over(best).alias("rank"), "doc", "score").where(F.col("rank") <= k)
