"""Encoding texts into the pieces of a SentencePiece BPE model, and decoding them, for whole tables.

No piece reaches past the end of a word (blanks in front belong to the word),
so texts are cut into words and every distinct word is encoded once. The new
words of a batch are merged together, as one flat array of symbols: each round
finds the pair of neighbours with the best rank in every word, joins it in all
words at once from the left, and closes the gaps, until no pair is left. Ids are
the same as the library's, without its sampling.
"""

from __future__ import annotations

import codecs
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, IntegerType, StringType

SPACE = "▁"
NONE = np.int64(1) << 40
#: Distinct words that a task remembers before it starts anew.
REMEMBERED = 200_000
#: Bytes of text, or ids, that are handled at once; a single text is not cut.
PORTION = 2_000_000
#: Characters of new words that are merged at once; words are not cut.
TOGETHER = 1_000_000
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)


class PieceModel:
    """Lookup arrays made from the bytes of a ``.model`` file.

    Models that change texts before encoding (other than by the space in front),
    that keep blanks at word ends or hold user-defined pieces are refused.
    """

    def __init__(self, raw: bytes) -> None:
        from sentencepiece import sentencepiece_model_pb2 as formats

        model = formats.ModelProto()
        model.ParseFromString(raw)
        rules, how = model.normalizer_spec, model.trainer_spec
        kinds = {p.type for p in model.pieces}
        plain = rules.add_dummy_prefix and not rules.remove_extra_whitespaces and not rules.precompiled_charsmap
        if how.model_type != 2 or not plain or not how.byte_fallback or kinds & {USER_DEFINED, UNUSED}:
            raise ValueError("only byte-fallback BPE models without text normalisation are supported")
        names = [p.piece for p in model.pieces]
        self.ids = {p.piece: i for i, p in enumerate(model.pieces) if p.type == NORMAL}
        if any(re.search(f"[^{SPACE}]{SPACE}|\n", name) for name in self.ids):
            raise ValueError("pieces must not reach past the end of a word")
        self.end = how.eos_id
        self.bytes = np.array([names.index(f"<0x{b:02X}>") for b in range(256)])
        self.surfaces = [self._surface(p, how.unk_surface) for p in model.pieces]
        self._index([p.score for p in model.pieces])

    @staticmethod
    def _surface(piece, unknown: str) -> bytes:
        if piece.type == BYTE:
            return bytes([int(piece.piece[3:5], 16)])
        if piece.type == CONTROL:
            return b""
        return (unknown if piece.type == UNKNOWN else piece.piece.replace(SPACE, " ")).encode()

    def _index(self, scores: list[float]) -> None:
        """Characters, neighbours inside pieces, and every pair of symbols that makes a piece, with its rank."""
        # Characters that are no piece themselves still count as symbols, with ids after all pieces.
        symbols = dict(self.ids)
        for c in sorted({c for name in self.ids for c in name}):
            symbols.setdefault(c, len(scores) + len(symbols))
        single = sorted(c for c in symbols if len(c) == 1)
        # One row more than there are characters, for all that no piece holds.
        self.char_places = np.full(0x110000, len(single), dtype=np.int32)
        self.char_places[[ord(c) for c in single]] = np.arange(len(single))
        self.char_ids = np.array([symbols[c] for c in single] + [-1])
        place = {c: i for i, c in enumerate(single)}
        self.touching = np.zeros((len(single) + 1, len(single) + 1), dtype=bool)
        ranks = {name: r for r, name in enumerate(sorted(self.ids, key=lambda name: (-scores[self.ids[name]], self.ids[name])))}
        pairs = []
        for name, made in self.ids.items():
            for i in range(1, len(name)):
                self.touching[place[name[i - 1]], place[name[i]]] = True
                if name[:i] in symbols and name[i:] in symbols:
                    pairs.append((symbols[name[:i]], symbols[name[i:]], ranks[name], made))
        table = np.array(pairs, dtype=np.int64).reshape(-1, 4)
        keys = (table[:, 0] << 32) | table[:, 1]
        order = np.argsort(keys)
        self.pair_keys, self.pair_ranks, self.pair_made = keys[order], table[order, 2], table[order, 3]
        # Joining a pair everywhere at once is exact unless its piece makes one that should have come earlier.
        rank_of = np.full(max(symbols.values(), default=0) + 1, -1, dtype=np.int64)
        rank_of[[self.ids[name] for name in ranks]] = list(ranks.values())
        self.hasty = np.zeros(len(ranks) + 1, dtype=bool)
        for side in (0, 1):
            part = rank_of[table[:, side]]
            self.hasty[part[(part >= 0) & (table[:, 2] < part)]] = True


def _pair_ranks(model: PieceModel, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys = (left << 32) | right
    at = np.minimum(np.searchsorted(model.pair_keys, keys), len(model.pair_keys) - 1)
    found = model.pair_keys[at] == keys
    return np.where(found, model.pair_ranks[at], NONE), model.pair_made[at]


def _every_other(chosen: np.ndarray) -> np.ndarray:
    """Of consecutive places in ``chosen`` (ascending) the first, third and so on: joined pairs must not overlap."""
    begins = np.flatnonzero(np.diff(chosen, prepend=-2) != 1)
    run = np.repeat(begins, np.diff(np.append(begins, len(chosen))))
    return chosen[(np.arange(len(chosen)) - run) % 2 == 0]


def merge_words(words: list[str], model: PieceModel) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all ``words`` one after another, and where each word begins (and the last ends)."""
    codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.int64)
    begins = np.cumsum([0] + [len(w) for w in words])
    at = model.char_places[codes]
    # A stretch ends where no piece holds the two characters around that place, so stretches merge on their own.
    cut = np.ones(len(codes), dtype=bool)
    cut[1:] = ~model.touching[at[:-1], at[1:]]
    cut[begins[:-1]] = True
    symbol, place, stretch = model.char_ids[at], np.arange(len(codes)), np.cumsum(cut)
    rank, made = np.full(len(symbol), NONE), np.zeros(len(symbol), dtype=np.int64)
    changed = np.flatnonzero(~cut[1:])
    done_symbol, done_place = [], []
    while len(symbol):
        rank[changed], made[changed] = _pair_ranks(model, symbol[changed], symbol[changed + 1])
        last = np.append(stretch[1:] != stretch[:-1], True)
        first = np.flatnonzero(np.append(True, last[:-1]))
        best = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.append(first, len(symbol))))
        open_ = best < NONE
        done_symbol.append(symbol[~open_])
        done_place.append(place[~open_])
        chosen = _every_other(np.flatnonzero(open_ & (rank == best)))
        earliest = np.append(True, stretch[chosen][1:] != stretch[chosen][:-1])[: len(chosen)]
        chosen = chosen[earliest | ~model.hasty[rank[chosen]]]
        symbol[chosen] = made[chosen]
        open_[chosen + 1] = False
        # The joined symbols have new neighbours on both sides, unless a stretch ends there.
        joined = np.zeros(len(symbol), dtype=bool)
        joined[chosen] = True
        symbol, place, stretch, joined, rank, made = (x[open_] for x in (symbol, place, stretch, joined, rank, made))
        rank[joined] = NONE
        touched = joined.copy()
        touched[:-1] |= joined[1:]
        touched[-1:] = False
        touched[:-1] &= stretch[1:] == stretch[:-1]
        changed = np.flatnonzero(touched)
    symbol, place = np.concatenate(done_symbol or [symbol]), np.concatenate(done_place or [place])
    order = np.argsort(place)
    return _with_bytes(symbol[order], place[order], codes, begins, model)


def _with_bytes(
    symbol: np.ndarray, place: np.ndarray, codes: np.ndarray, begins: np.ndarray, model: PieceModel
) -> tuple[np.ndarray, np.ndarray]:
    """Replace characters without an id by the ids of their bytes."""
    lost = np.flatnonzero((symbol < 0) | (symbol >= len(model.surfaces)))
    spelled = [model.bytes[list(chr(codes[place[i]]).encode("utf-8", "replace"))] for i in lost]
    size = np.ones(len(symbol), dtype=np.int64)
    size[lost] = [len(s) for s in spelled]
    ids = np.repeat(symbol, size)
    offset = np.cumsum(size) - size
    if len(lost):
        ids[np.concatenate([np.arange(offset[i], offset[i] + size[i]) for i in lost])] = np.concatenate(spelled)
    return ids, np.append(offset, len(ids))[np.searchsorted(place, begins)]


class Encoder:
    """Encodes batches of texts; remembers the ids of words that it has met."""

    word = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")

    def __init__(self, model: PieceModel) -> None:
        self.model = model
        self._forget()

    def _forget(self) -> None:
        self.known: defaultdict[str, int] = defaultdict(count().__next__)
        self.ids = np.zeros(0, dtype=np.int32)
        self.ends = np.zeros(1, dtype=np.int64)

    def _learn(self, words: list[str]) -> None:
        ids, begins = merge_words(words, self.model)
        self.ends = np.append(self.ends, begins[1:] + len(self.ids))
        self.ids = np.append(self.ids, ids.astype(np.int32))

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, each with an end id, and where each text begins."""
        if len(self.known) > REMEMBERED:
            self._forget()
        cut = [self.word.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        counts = np.array([len(words) for words in cut])
        before = len(self.known)
        at = np.fromiter(map(self.known.__getitem__, chain.from_iterable(cut)), dtype=np.int64, count=counts.sum())
        new: list[str] = []
        size = 0
        for word in islice(self.known, before, None):
            new.append(word)
            size += len(word)
            if size >= TOGETHER:
                self._learn(new)
                new, size = [], 0
        self._learn(new)
        lengths = self.ends[at + 1] - self.ends[at]
        sums = np.append(0, np.cumsum(lengths))
        text_ends = sums[np.cumsum(counts)] + np.arange(1, len(texts) + 1)
        out = np.full(sums[-1] + len(texts), self.model.end, dtype=np.int32)
        inside = np.ones(len(out), dtype=bool)
        inside[text_ends - 1] = False
        out[inside] = self.ids[np.arange(sums[-1]) + np.repeat(self.ends[at] - sums[:-1], lengths)]
        return out, np.append(0, text_ends)


def encode(docs: DataFrame, model: bytes, text_column: str = "text", ids_column: str = "ids") -> DataFrame:
    """Every row of ``docs`` with the ids of its whole text, an end id last, in ``ids_column``.

    Null and empty texts have the end id alone. Other columns stay as they are;
    one that is already called ``ids_column`` is replaced.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(PieceModel(model))
        for batch in _portions(batches):
            ids, begins = encoder.encode(batch.column(batch.num_columns - 1).to_pylist())
            yield _replaced(batch, pa.ListArray.from_arrays(pa.array(begins, pa.int32()), pa.array(ids)), ids_column)

    return _mapped(docs, docs[text_column], ids_column, ArrayType(IntegerType()), run)


def _one_byte_each(error: UnicodeError) -> tuple[str, int]:
    return "�", error.start + 1


def decode_ids(ids: list[int] | None, model: PieceModel) -> str:
    """The text of ``ids``, without the space that encoding put in front; bytes that are no text become U+FFFD.

    Start and end ids have no text; they are expected around a text, not between the bytes of a character.
    """
    codecs.register_error("one-byte-each", _one_byte_each)
    joined = b"".join([model.surfaces[i] for i in ids or ()])
    if not ids or ids[0] != model.bytes[ord(" ")]:
        joined = joined.removeprefix(b" ")
    return joined.decode("utf-8", "one-byte-each")


def decode(docs: DataFrame, model: bytes, ids_column: str = "ids", text_column: str = "decoded") -> DataFrame:
    """Every row of ``docs`` with the text of its ids in ``text_column``; null ids give an empty text.

    Other columns stay as they are; one that is already called ``text_column`` is replaced.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = PieceModel(model)
        for batch in _portions(batches):
            texts = [decode_ids(None if x is None else x.tolist(), known) for x in _rows(batch.column(batch.num_columns - 1))]
            yield _replaced(batch, pa.array(texts, pa.string()), text_column)

    return _mapped(docs, docs[ids_column], text_column, StringType(), run)


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches where the last column reaches another ``PORTION``, so memory follows the texts and not the rows."""
    for batch in batches:
        last = batch.column(batch.num_columns - 1)
        sizes = pc.binary_length(last) if pa.types.is_string(last.type) else pc.list_value_length(last)
        portion = np.cumsum(pc.fill_null(sizes, 0).to_numpy(zero_copy_only=False), dtype=np.int64) // PORTION
        cuts = [0, *(np.flatnonzero(np.diff(portion)) + 1).tolist(), batch.num_rows]
        for begin, end in zip(cuts, cuts[1:]):
            yield batch.slice(begin, end - begin)


def _rows(lists: pa.ListArray) -> Iterator[np.ndarray | None]:
    values, begins = lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_numpy()
    for i, missing in enumerate(lists.is_null().to_pylist()):
        yield None if missing else values[begins[i] : begins[i + 1]]


def _replaced(batch: pa.RecordBatch, made: pa.Array, name: str) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(batch.columns[:-1] + [made], names=batch.schema.names[:-1] + [name])


def _mapped(docs: DataFrame, source: Column, name: str, kind: DataType, run) -> DataFrame:
    """``run`` over the other columns of ``docs`` with ``source`` last, whose place the new column takes."""
    kept = [docs[f"`{c}`"] for c in docs.columns if c.lower() != name.lower()]
    given = docs.select(*kept, source.alias("_source"))
    schema = given.drop("_source").schema.add(name, kind)
    return given.mapInArrow(run, schema)


def count_and_digest(ids_column: str = "ids") -> tuple[Column, Column]:
    """How many ids a row has, and the SHA-256 of their decimals with one space between."""
    ids = F.col(ids_column)
    return F.size(ids).cast("long"), F.sha2(F.array_join(ids.cast("array<string>"), " "), 256)
