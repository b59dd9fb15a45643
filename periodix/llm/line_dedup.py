"""Removing lines that repeat an earlier line, up to one changed word in ten.

Lines are filed under hashes of what is left of them when words are deleted, so
that lines within the bound always have a hash in common. Lines of up to
``SHORT`` words may differ in one word: each word is left out in turn. Longer
ones may differ in several. However the changes lie, some stretch of words
between them is left whole, and its length has a lower bound; from every stretch
of that length all is deleted but the run of ``RUN`` words with the smallest hash.

Candidates are then compared, first by marks that rule out most lines beyond the
bound, the rest word for word. This takes three steps, each for the lines
that the one before found no earlier copy of: with the earliest line under each
of their hashes, with the earliest of each of ``SHARES`` shares of those lines, and
with all earlier ones that share one of their rarest triples of words. Many lines
may have a passage in common, or come from one line by more changes than the
bound allows. Their rarest triples differ, so they are not paired with one another.

There are many more hashes than lines. They are looked through in parts, and
tables between the steps go as soon as they are used, so that disk stays small.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from periodix.llm.stored import release, stored

#: One changed word in five or more leaves lines at least 80 % the same.
FEWEST_WORDS = 5
#: Lines of more words may differ in two or more.
SHORT = 19
#: Fewest words of a line that may differ from another in two words: the other has 20.
FEWEST_FOR_TWO = 18
#: Words in a filed run.
RUN = 5
SHARES = 16
#: Hashes, or triples of words, looked through at once, unless that makes more than ``MOST_PARTS`` parts.
PART = 10_000_000
MOST_PARTS = 8
LINE = ["doc", "line"]


def _whole_runs(n: int) -> int:
    """How many runs in a row a line of ``n`` words shares at least with any line near to it, if one has 20 words or more.

    With k changes, the longer line's other words lie in k + 1 stretches at most.
    """
    longer = range(max(n, SHORT + 1), n * 10 // 9 + 1)
    return min(-(-(m - m // 10) // (m // 10 + 1)) for m in longer) - RUN + 1


def _word_hashes(words: str) -> str:
    return f"transform(split({words}, ' '), w -> xxhash64(w))"


def _runs(h: str, length: int) -> str:
    """Hashes of every run of ``length`` of the word hashes ``h``."""
    return f"transform(sequence(0, size({h}) - {length}), i -> xxhash64({', '.join(f'{h}[i + {k}]' for k in range(length))}))"


def _short_keys(h: str) -> str:
    """Hashes of the word hashes ``h`` with one or none left out at each place."""
    rest = f"concat(slice({h}, 1, i), slice({h}, i + 2, size({h})))"
    return f"concat(transform(sequence(0, size({h}) - 1), i -> xxhash64(i, {rest})), transform(sequence(0, size({h})), i -> xxhash64(i, {h})))"


def _run_keys(h: str) -> str:
    """The smallest hash of a run in every stretch of the word hashes ``h`` that near lines must share."""
    # From 90 words on the number no longer changes.
    whole = ", ".join(str(_whole_runs(n)) for n in range(FEWEST_FOR_TWO, 91))
    least = "transform(sequence(1, size(r) - w + 1), i -> array_min(slice(r, i, w)))"
    stretch = f"array({whole})[least(size({h}), 90) - {FEWEST_FOR_TWO}]"
    return f"array_distinct(flatten(transform(array({_runs(h, RUN)}), r -> flatten(transform(array({stretch}), w -> {least})))))"


def _keys(words: str) -> Column:
    """The hashes under which a line is filed; none for lines that count as repeated only when equal."""
    short = f"if(size(h) between {FEWEST_WORDS} and {SHORT}, {_short_keys('h')}, array())"
    long = f"if(size(h) >= {FEWEST_FOR_TWO}, {_run_keys('h')}, array())"
    return F.expr(f"flatten(transform(array({_word_hashes(words)}), h -> concat({short}, {long})))")


def _most_changes(n: str, m: str) -> str:
    """Words in which lines of ``n`` and ``m`` words may differ."""
    return f"greatest(1, cast(greatest({n}, {m}) div 10 as int))"


def _coded(words: str, seed: int) -> Column:
    """``words`` as a string with one character for each word, one of 2^20 by its hash."""
    return F.expr(
        f"decode(unhex(array_join(transform({words}, w -> lpad(hex(65536 + pmod(xxhash64({seed}, w), 1048576)), 8, '0')), '')), 'UTF-32')"
    )


def _marks(words: str) -> Column:
    """256 bits in four numbers; each word turns one of them over, by its hash."""
    turned = [f"aggregate(h, 0L, (m, x) -> if(x & 3 = {i}, m ^ shiftleft(1L, cast(shiftright(x, 2) & 63 as int)), m))" for i in range(4)]
    return F.expr(f"transform(array({_word_hashes(words)}), h -> array({', '.join(turned)}))[0]")


def _can_be_near() -> Column:
    """Whether two lines can be within the bound by their marks: a changed word turns over two bits at most."""
    differing = " + ".join(f"bit_count(marks[{i}] ^ other_marks[{i}])" for i in range(4))
    return F.expr(f"{differing} <= 2 * {_most_changes('n', 'other_n')}")


def _others(lines: DataFrame, columns: list[str]) -> DataFrame:
    """``lines`` as the other side of a pair."""
    return lines.select(F.col("text_key").alias("other"), *[F.col(c).alias(f"other_{c}") for c in columns])


def _texts(lines: DataFrame, filed: list[DataFrame]) -> DataFrame:
    """The words of the lines in ``filed``, a row for each ``text_key``. All comparisons read these few instead of the whole corpus."""
    wanted = reduce(DataFrame.union, [f.select("text_key") for f in filed]).distinct()
    found = lines.select("text_key", "words").join(wanted.hint("shuffle_hash"), "text_key", "left_semi")
    found = found.dropDuplicates(["text_key"])
    return stored(found.select("text_key", "words", F.size(F.split("words", " ")).alias("n"), _marks("words").alias("marks")), "compared-lines")


def _near(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The ``text_key`` of those pairs (text_key, other) that are within the bound.

    Distances are taken between coded lines, in two codes, since different words may share a character in one.
    """
    marked = texts.select("text_key", "n", "marks")
    pairs = pairs.distinct().join(marked, "text_key").join(_others(marked, ["n", "marks"]), "other").where(_can_be_near())
    pairs = stored(pairs.select("text_key", "other"), "line-pairs")
    needed = pairs.select("text_key").union(pairs.select("other")).distinct()
    words = texts.join(needed, "text_key", "left_semi").withColumn("words", F.split("words", " "))
    codes = stored(words.select("text_key", "n", _coded("words", 1).alias("a"), _coded("words", 2).alias("b")), "line-codes")
    both = pairs.join(codes, "text_key").join(_others(codes, ["n", "a", "b"]), "other")
    most = _most_changes("n", "other_n")
    near = both.where(f"levenshtein(a, other_a, {most}) >= 0 and levenshtein(b, other_b, {most}) >= 0")
    near = stored(near.select("text_key").distinct(), "near-lines")
    release(pairs, codes)
    return near


def _parts(table: DataFrame, column: str, of: str) -> list[Column]:
    """Conditions that deal all values of ``of`` to parts, as many as the size of the arrays in ``column`` asks for."""
    n = min(MOST_PARTS, 1 + (table.agg(F.sum(F.size(column))).first()[0] or 0) // PART)
    return [F.pmod(of, F.lit(n)) == i for i in range(n)]


def _filed(firsts: DataFrame, part: Column) -> DataFrame:
    """The distinct lines under each ``key`` of a part that several of them share."""
    filed = firsts.select("text_key", F.explode("keys").alias("key")).where(part)
    # Nearly all keys have one line only; places and lengths are looked up for the rest.
    shared = filed.withColumn("lines", F.count("*").over(Window.partitionBy("key"))).where("lines > 1").drop("lines")
    return stored(shared.join(firsts.select("text_key", *LINE, "n"), "text_key"), "filed-lines")


def _near_any(pairs: list[DataFrame], texts: DataFrame) -> DataFrame:
    near = _near(reduce(DataFrame.union, pairs), texts)
    release(*pairs)
    return near


def _later_copies(lines: DataFrame, firsts: DataFrame) -> DataFrame:
    """The ``text_key`` of the distinct lines in ``firsts`` that are near an earlier one."""
    close = (F.struct(*LINE) > F.struct("other_doc", "other_line")) & F.expr(f"abs(n - other_n) <= {_most_changes('n', 'other_n')}")
    share = F.pmod("other", F.lit(SHARES)).alias("share")
    first = F.min(F.struct("other_doc", "other_line", "other_n", "other")).alias("o")

    def others(filed: DataFrame) -> DataFrame:
        return filed.select("key", *[F.col(c).alias(f"other_{c}") for c in [*LINE, "n"]], F.col("text_key").alias("other"))

    def close_pairs(filed: DataFrame, firsts: DataFrame) -> DataFrame:
        return stored(filed.join(firsts.select("key", "o.*"), "key").where(close).select("text_key", "other").distinct(), "close-lines")

    parts, pairs = [], []
    for part in _parts(firsts, "keys", of="key"):
        filed = _filed(firsts, part)
        pairs.append(close_pairs(filed, others(filed).groupBy("key").agg(first)))
        parts.append(filed)
    texts = _texts(lines, parts)
    near = _near_any(pairs, texts)

    pairs, crowded_lines = [], []
    for filed in parts:
        # Short lines under one hash are all near to one another, so the earliest has settled them.
        long = filed.where(F.col("n") >= FEWEST_FOR_TWO)
        pairs.append(close_pairs(long.join(near, "text_key", "left_anti"), others(filed).groupBy("key", share).agg(first)))
        # Where no share holds two lines, each line has been compared with all of them.
        crowded = others(filed).groupBy("key", share).count().where("count > 1").select("key").distinct()
        crowded_lines.append(stored(long.join(crowded, "key", "left_semi").select("text_key", *LINE, "n").distinct(), "crowded-lines"))
        release(filed)
    nearer = _near_any(pairs, texts)

    left = stored(reduce(DataFrame.union, crowded_lines).distinct(), "crowded-lines")
    release(*crowded_lines)
    rare = _rarest_triples(left, texts)
    same_triple = rare.select("triple", *[F.col(c).alias(f"other_{c}") for c in [*LINE, "n", "place", "marks"]], F.col("text_key").alias("other"))
    open_ = rare.join(near.union(nearer), "text_key", "left_anti")
    # The later places hold the most used triples; only those that this very pair may need count.
    needed = F.expr(f"greatest(place, other_place) <= 3 * {_most_changes('n', 'other_n')}")
    # Most variants of one line are too far from one another; their marks show it before a pair is made.
    rest = _near(open_.join(same_triple, "triple").where(close & needed & _can_be_near()).select("text_key", "other"), texts)
    release(left, rare, texts)
    return near.union(nearer).union(rest)


def _rarest_triples(places: DataFrame, texts: DataFrame) -> DataFrame:
    """Adds to the lines in ``places`` those of their rarest triples of words that others have too, a row for each, and its ``place``.

    A change takes three triples from a line at most. So of the triples that near
    lines have, in any order common to all, one more than that is enough to share one.
    """
    texts = texts.join(places.select("text_key"), "text_key", "left_semi")
    places = places.join(texts.select("text_key", "marks"), "text_key")
    triples = F.expr(f"transform(array({_word_hashes('words')}), h -> array_distinct({_runs('h', 3)}))[0]")
    texts = stored(texts.select("text_key", triples.alias("triples")), "line-triples")
    shared = []
    for part in _parts(texts, "triples", of="triple"):
        found = texts.select("text_key", F.size("triples").alias("all"), F.explode("triples").alias("triple")).where(part)
        uses = stored(found.groupBy("triple").agg(F.count("*").alias("uses")).where("uses > 1"), "triple-uses")
        shared.append(stored(found.join(uses, "triple"), "shared-triples"))
        release(uses)
    by_line = _parts(texts, "triples", of="text_key")
    release(texts)

    rarest = []
    for part in by_line:
        triples = F.array_sort(F.collect_list(F.struct("uses", "triple"))).alias("triples")
        ordered = reduce(DataFrame.union, shared).select("text_key", "all", "uses", "triple").where(part).groupBy("text_key", "all").agg(triples)
        # Triples that no other line has come first.
        ordered = ordered.withColumn("own", F.col("all") - F.size("triples")).join(places, "text_key")
        longest = F.expr("slice(triples, 1, greatest(0, cast(3 * greatest(1, n div 9) + 1 as int) - own))")
        ordered = ordered.select("text_key", *LINE, "n", "marks", "own", F.posexplode(longest).alias("at", "t"))
        rarest.append(stored(ordered.select("text_key", *LINE, "n", "marks", (F.col("own") + F.col("at")).alias("place"), "t.triple"), "rare-triples"))
    release(*shared)
    rare = stored(reduce(DataFrame.union, rarest), "rare-triples")
    release(*rarest)
    return rare


def remove_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Take out of every text the lines that repeat an earlier line of any document.

    Documents count in the order of their ids, lines in the order of the text.
    A line goes if an earlier one is the same or, from five words on, differs by
    words put in, left out or changed: one, or one in ten of the longer line's
    words if that is more. Words are separated by single blanks.
    Lines of blanks stay. All rows and columns are returned, with ``n_lines`` and
    ``n_removed`` added. A text may become empty; null texts stay null. Rows
    that repeat an id and its text count as one document.
    """
    doc = F.struct(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text"))
    texts = docs.select(doc.alias("doc"), F.col(text_column).alias("text"))
    lines = texts.select("doc", F.posexplode(F.split("text", "\n")).alias("line", "words")).where("trim(words) != ''")
    same = ["text_key", "text_check"]
    lines = lines.select(*LINE, F.xxhash64("words").alias("text_key"), F.xxhash64(F.lit(1), "words").alias("text_check"), "words")
    n = F.size(F.split("words", " ")).alias("n")
    firsts = lines.select(*LINE, *same, n, _keys("words").alias("keys")).groupBy(*same)
    firsts = firsts.agg(F.min(F.struct(*LINE)).alias("first"), F.first("keys").alias("keys"), F.first("n").alias("n"))
    firsts = stored(firsts.select(*same, "first.doc", "first.line", "keys", "n"), "distinct-lines")

    kept = firsts.select(*same, F.struct(*LINE).alias("kept")).join(_later_copies(lines, firsts), "text_key", "left_anti")
    kept = stored(kept, "kept-lines")
    release(firsts)
    removed = lines.join(kept, same, "left").where(~F.struct(*LINE).eqNullSafe(F.col("kept")))
    removed = removed.groupBy("doc").agg(F.collect_set("line").alias("_removed"))
    out = docs.drop("n_lines", "n_removed").withColumn("_doc", doc).join(removed.withColumnRenamed("doc", "_doc"), "_doc", "left").drop("_doc")
    out = out.withColumn("_lines", F.split(text_column, "\n"))
    rest = "array_join(transform(array_except(sequence(0, size(_lines) - 1), _removed), i -> _lines[i]), '\n')"
    return (
        out.withColumn(text_column, F.when(F.col("_removed").isNull(), F.col(text_column)).otherwise(F.expr(rest)))
        .withColumn("n_lines", F.coalesce(F.size("_lines"), F.lit(0)).cast("long"))
        .withColumn("n_removed", F.coalesce(F.size("_removed"), F.lit(0)).cast("long"))
        .drop("_lines", "_removed")
    )
