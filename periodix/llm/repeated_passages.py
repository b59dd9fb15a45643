"""Removing passages that occur more than once, byte by byte.

A byte goes if it lies in any string of ``length`` bytes that also starts
somewhere else, in the same text or another.

Every window of ``length`` bytes is filed under one of its substrings, the one
of a third of that length with the smallest hash. Neighbouring windows mostly share
it, so a text is a row of short runs of windows, and equal windows always lie
in runs filed under the same substring. First whole runs are compared by hash:
that settles texts without repeats and the inside of long copies. Runs that are
filed together but differ as a whole, where copies begin, end or change, are
cut into parts at fixed distances from the substring and compared part by part;
only parts that still differ are compared window by window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periodix.llm.shingles import mixed
from periodix.llm.stored import release, stored

#: Bytes of text handled at once.
PIECE = 1_000_000
#: Windows in a part of a run.
PART = 16
#: Odd, so it has an inverse modulo 2**64.
BASE = 0xD6E8FEB86659FD93
INVERSE = pow(BASE, -1, 1 << 64)
BYTES = np.random.default_rng(7).integers(0, 1 << 63, 256, dtype=np.uint64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


UP, DOWN = _powers(BASE, PIECE * 2), _powers(INVERSE, PIECE * 2)


class Hashes:
    """Hashes of all substrings of a piece of text of up to twice ``PIECE`` bytes."""

    def __init__(self, code: np.ndarray):
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTES[code] * UP[: len(code)], dtype=np.uint64)])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * DOWN[start])

    def windows(self, size: int) -> np.ndarray:
        n = len(self.sums) - size
        return mixed((self.sums[size:] - self.sums[:n]) * DOWN[:n])


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Place of the first smallest value in every window of ``width`` values."""
    n = len(values) - width + 1
    # The place fills the low bits, so that a minimum of numbers finds it.
    bits = np.uint64(21)
    keyed = (values >> bits << bits) | np.arange(len(values), dtype=np.uint64)
    blocks = -(-len(keyed) // width)
    padded = np.full(blocks * width, np.iinfo(np.uint64).max)
    padded[: len(keyed)] = keyed
    grid = padded.reshape(blocks, width)
    ahead = np.minimum.accumulate(grid, axis=1).ravel()
    behind = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])
    return (least & np.uint64((1 << 21) - 1)).astype(np.int64)


def _pieces(raw: bytes, length: int) -> Iterator[tuple[int, np.ndarray]]:
    """Start and bytes of the pieces of a text; they overlap so that every window lies in one of them."""
    code = np.frombuffer(raw, dtype=np.uint8)
    for start in range(0, max(1, len(code) - length + 1), PIECE):
        yield start, code[start : start + PIECE + length - 1]


def _runs(raw: bytes, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows filed under one substring: its hash, the whole run's hash, first and last window start, and where it is."""
    parts = []
    key = length // 3
    for offset, code in _pieces(raw, length):
        if len(code) < length:
            continue
        hashes = Hashes(code)
        short = hashes.windows(key)
        place = _smallest(short, length - key + 1)
        first = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
        last = np.r_[first[1:], len(place)] - 1
        parts.append((short[place[first]], hashes.of(first, last + length), first + offset, last + offset, place[first] + offset))
    if not parts:
        none = np.zeros(0, dtype=np.int64)
        return none, none, none, none, none
    return tuple(np.concatenate(x).astype(np.int64, copy=False).view(np.int64) for x in zip(*parts))


def _bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def _all_runs(texts: DataFrame, length: int) -> DataFrame:
    kind = texts.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text in enumerate(batch.column(1)):
                file, whole, first, last, place = _runs(_bytes(text.as_py()), length)
                if len(file):
                    ids = pa.repeat(batch.column(0)[i], len(file))
                    columns = [ids, pa.array(file), pa.array(whole), pa.array(first), pa.array(last), pa.array(place)]
                    yield pa.RecordBatch.from_arrays(columns, names=["id", "file", "whole", "first", "last", "place"])

    return texts.mapInArrow(run, f"id {kind}, file bigint, whole bigint, first bigint, last bigint, place bigint")


def _parts_of_runs(texts: DataFrame, runs: DataFrame, length: int) -> DataFrame:
    """The given runs in parts: id, file, part, whole (the part's hash), first window start and all window hashes."""
    kind = texts.schema["id"].dataType.simpleString()
    rows = texts.join(runs.groupBy("id").agg(F.collect_list(F.struct("file", "first", "last", "place")).alias("runs")), "id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                raw, runs = _bytes(batch.column(1)[i].as_py()), batch.column(2)[i].values
                fields = [runs.field(k).to_numpy() for k in range(4)]
                for offset, code in _pieces(raw, length):
                    here = (fields[1] >= offset) & (fields[1] < offset + PIECE)
                    if not here.any():
                        continue
                    file, first, last, place = (f[here] for f in fields)
                    size = last - first + 1
                    of = np.repeat(np.arange(len(size)), size)
                    start = np.arange(len(of)) - (np.cumsum(size) - size)[of] + first[of]
                    part = (place[of] - start) // PART
                    begin = np.flatnonzero(np.r_[True, (of[1:] != of[:-1]) | (part[1:] != part[:-1])])
                    end = np.r_[begin[1:], len(of)]
                    hashes = Hashes(code)
                    whole = hashes.of(start[begin] - offset, start[end - 1] - offset + length)
                    windows = pa.array(hashes.windows(length)[start - offset].view(np.int64))
                    lists = pa.ListArray.from_arrays(pa.array(np.r_[begin, len(of)], pa.int32()), windows)
                    columns = [pa.repeat(batch.column(0)[i], len(begin)), pa.array(file[of[begin]]), pa.array(part[begin])]
                    columns += [pa.array(whole.view(np.int64)), pa.array(start[begin]), lists]
                    yield pa.RecordBatch.from_arrays(columns, names=["id", "file", "part", "whole", "first", "windows"])

    schema = f"id {kind}, file bigint, part bigint, whole bigint, first bigint, windows array<bigint>"
    return rows.select("id", "text", "runs").mapInArrow(run, schema)


def _settle(rows: DataFrame, together: list[str], name: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Rows whose ``whole`` occurs again, and one row per ``whole`` of those that share ``together`` but differ.

    The third is the stored table that both read.
    """
    wholes = rows.groupBy(*together, "whole").agg(F.count("*").alias("copies"), F.min(F.struct("id", "first")).alias("one"))
    wholes = stored(wholes, name)
    settled = rows.join(wholes.where("copies > 1").select(*together, "whole"), [*together, "whole"])
    still = wholes.groupBy(*together).agg(F.count("*").alias("kinds"), F.min("copies").alias("fewest"))
    still = wholes.join(still.where("kinds > 1 and fewest = 1"), together).select(*together, "one.id", "one.first")
    return settled, rows.join(still, [*together, "id", "first"]), wholes


def repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """Spans of repeated windows of the texts (id, text): id, first and last window start.

    Where whole runs or parts are copies, one of them stands for all in the next comparison.
    """

    def spans(found: DataFrame) -> DataFrame:
        return stored(found.select("id", "first", "last"), "repeated-spans")

    # Each kind is written by itself, and what it was found in goes, so that only one of them needs disk at a time.
    every = stored(_all_runs(texts, length), "window-runs")
    same, differing, wholes = _settle(every, ["file"], "distinct-runs")
    runs = spans(same)
    parts = stored(_parts_of_runs(texts, differing, length), "run-parts")
    release(every, wholes)

    same, differing, wholes = _settle(parts, ["file", "part"], "distinct-parts")
    same = spans(same.select("id", "first", (F.col("first") + F.size("windows") - 1).alias("last")))
    differing = stored(differing.select("id", "file", "first", "windows"), "differing-parts")
    release(parts, wholes)

    windows = differing.select("id", "file", "first", F.posexplode("windows").alias("at", "window"))
    twice = windows.groupBy("file", "window").agg(F.count("*").alias("n")).where("n > 1").select("file", "window")
    start = F.col("first") + F.col("at")
    found = spans(windows.join(twice, ["file", "window"]).select("id", start.alias("first"), start.alias("last")))
    release(differing)
    return runs.unionByName(same).unionByName(found)


def remove_repeated_passages(docs: DataFrame, length: int = 400, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts elsewhere.

    Texts are taken as UTF-8, null as empty. Returns id, n_bytes, n_removed,
    n_spans (maximal removed runs), kept (the remaining bytes) and spans (start
    and end of each run in turn). Repeats are judged on the input, so all copies
    of a passage go. Ids must be unique and not null.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    spans = repeated_spans(texts, length).groupBy("id").agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    kind = texts.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i in range(batch.num_rows):
                raw, edges, kept = _bytes(batch.column(1)[i].as_py()), np.zeros(0, np.int64), None
                if batch.column(2)[i].is_valid:
                    found = batch.column(2)[i].values
                    change = np.zeros(len(raw) + 1, dtype=np.int32)
                    np.add.at(change, found.field(0).to_numpy(), 1)
                    np.add.at(change, found.field(1).to_numpy() + length, -1)
                    gone = np.cumsum(change[:-1]) > 0
                    edges = np.flatnonzero(np.diff(np.r_[False, gone, False].view(np.int8)))
                    kept = np.frombuffer(raw, dtype=np.uint8)[~gone].tobytes()
                kept = raw if kept is None else kept
                rows.append((len(raw), len(raw) - len(kept), len(edges) // 2, kept, edges))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64())))]
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["id", "n_bytes", "n_removed", "n_spans", "kept", "spans"])

    schema = f"id {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary, spans array<bigint>"
    return texts.join(spans, "id", "left").select("id", "text", "spans").mapInArrow(run, schema)
