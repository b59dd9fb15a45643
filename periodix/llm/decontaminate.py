"""Finding passages of benchmark items in documents by Wu-Manber search over words.

All windows of the benchmark items are searched for at once. A shift table over
pairs of words says how far the search may jump ahead; where it says nowhere,
the pair selects the few windows that end in it, and these are compared word
by word.
"""

from __future__ import annotations

import re
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from periodix.llm.annotate import Annotator, annotate

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
#: Benchmark text searched for in one pass over a document; more takes more passes.
BLOCK_CHARS = 32_000_000


def words(text: str | None) -> list[bytes]:
    """Words in UTF-8: runs of digits, letters and non-ASCII characters, A-Z in lower case."""
    return WORD.findall(text.encode("utf-8", "surrogatepass").lower()) if text else []


class WindowSearch:
    """Search for many word windows of one length."""

    def __init__(self, windows: dict[tuple[bytes, ...], list[str]], length: int):
        self.windows, self.length = windows, length
        self.block = min(2, length)
        self.jump = length - self.block + 1
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.ending: dict[tuple[bytes, ...], list[tuple[bytes, ...]]] = defaultdict(list)
        for w in windows:
            for end in range(self.block, length + 1):
                pair = w[end - self.block : end]
                self.shift[pair] = min(self.shift.get(pair, self.jump), length - end)
            self.ending[w[-self.block :]].append(w)

    def find(self, text: list[bytes]) -> list[tuple[int, tuple[bytes, ...]]]:
        """(start, window) of every occurrence, in order."""
        found, shift, jump, block, end = [], self.shift.get, self.jump, self.block, self.length
        while end <= len(text):
            pair = tuple(text[end - block : end])
            if ahead := shift(pair, jump):
                end += ahead
                continue
            start = end - self.length
            here = tuple(text[start:end])
            found += [(start, w) for w in self.ending[pair] if w == here]
            end += 1
        return found


def searches(items: list[tuple[str | None, str | None]], length: int) -> list[WindowSearch]:
    """One search per window length: ``length`` words, or a whole item that has fewer."""
    by_length: dict[int, dict[tuple[bytes, ...], list[str]]] = defaultdict(lambda: defaultdict(list))
    for item_id, text in items:
        item = words(text)
        n = min(length, len(item))
        for window in {tuple(item[i : i + n]) for i in range(len(item) - n + 1)} if n else ():
            by_length[n][window].append(item_id)
    return [WindowSearch(dict(w), n) for n, w in sorted(by_length.items())]


def _blocks(benchmark: DataFrame, id_column: str, text_column: str) -> list[list]:
    """The benchmark's items in blocks of bounded size, read one after the other."""
    items = benchmark.select(F.col(id_column).cast("string").alias("id"), F.col(text_column).alias("text"))
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n = int(chars // BLOCK_CHARS) + 1
    part = F.pmod(F.xxhash64("id", "text"), F.lit(n))
    return [[(r.id, r.text) for r in items.where(part == k).collect()] for k in range(n)]


def find_items(
    docs: DataFrame,
    benchmark: DataFrame,
    length: int = 13,
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """Add to each document what it shares with benchmark items.

    New columns: n_words; hits, the runs of document words inside occurrences
    as start and end positions in turn; items, the ids of the items found, as
    strings in order; n_hit, the words in those runs. Texts that are null or
    have no words, and an empty benchmark, find nothing. Items without an id
    count for hits but are not listed.

    The benchmark is broadcast in blocks of ``BLOCK_CHARS``. Each block takes
    one more look at the text in the same task, so documents are never moved.
    """
    context = docs.sparkSession.sparkContext
    out = docs.withColumn("hits", F.expr("cast(array() as array<int>)")).withColumn("items", F.expr("cast(array() as array<string>)"))
    for block in _blocks(benchmark, item_id_column, item_text_column):
        shared = context.broadcast(block)
        found = annotate(out, text_column, "n_words bigint, new_hits array<int>, new_items array<string>", _finder(shared, length))
        out = found.withColumn("hits", F.concat("hits", "new_hits")).withColumn("items", F.array_union("items", "new_items"))
    return merge_runs(out.drop("new_hits", "new_items").withColumn("items", F.array_sort("items")))


def _finder(shared, length: int):
    def start() -> Annotator:
        ready = searches(shared.value, length)

        def handle(texts: list[str | None]) -> list[list]:
            counts, hits, items = [], [], []
            for text in texts:
                doc = words(text)
                found = [(at, s.length, s.windows[w]) for s in ready for at, w in s.find(doc)]
                counts.append(len(doc))
                hits.append([x for at, n, _ in found for x in (at, at + n)])
                items.append(sorted({i for _, _, ids in found for i in ids if i is not None}))
            return [counts, hits, items]

        return handle

    return start


def merge_runs(found: DataFrame) -> DataFrame:
    """Join overlapping runs of ``hits`` and count their words as ``n_hit``."""
    runs = "array_sort(transform(sequence(0, size(hits) - 2, 2), i -> named_struct('a', hits[i], 'b', hits[i + 1])))"
    merged = (
        f"aggregate({runs}, cast(array() as array<int>), (done, r) -> if(size(done) > 0 and r.a <= done[size(done) - 1], "
        "concat(slice(done, 1, size(done) - 1), array(greatest(done[size(done) - 1], r.b))), concat(done, array(r.a, r.b))))"
    )
    total = "aggregate(sequence(0, size(hits) - 2, 2), 0L, (n, i) -> n + hits[i + 1] - hits[i])"
    return found.withColumn("hits", F.expr(f"if(size(hits) > 0, {merged}, hits)")).withColumn(
        "n_hit", F.expr(f"if(size(hits) > 0, {total}, 0L)")
    )


def is_contaminated(share: float) -> Column:
    """True where benchmark passages make up at least ``share`` of a document's words."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") >= F.lit(str(share)).cast("decimal(9,6)") * F.col("n_words"))
