"""Toxicity by compression distance.

Two zstandard dictionaries are trained: one on ordinary text, one on ordinary
text together with the expressions that set toxic text apart. A window of a
document is suspicious if the second compresses it to fewer bytes. Each word of
a suspicious window is then compressed once more inside a fixed carrier
sentence; the bytes saved on the best word are the document's distance, and a
threshold calibrated on texts that neither dictionary has seen turns it into a
score. Words that share only a stem with the training text still save bytes.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from dataclasses import dataclass
from itertools import count

import numpy as np
import zstandard
from pyspark.sql import DataFrame

from periodix.llm.annotate import Annotator, annotate

WINDOW = 8
ORDINARY_BYTES = 8_000
LEVEL = 5
#: Odd factors that turn the two neighbours' numbers into one.
FACTORS = np.array([0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93], dtype=np.uint64)


def _windows(text: str) -> list[bytes]:
    words = text.lower().split()
    return [f" {' '.join(words[i : i + WINDOW])} ".encode("utf-8", "replace") for i in range(0, len(words), WINDOW)]


def _word_uses(texts: list[str]) -> Counter:
    """Different neighbourhoods that each word is used in; a passage copied into many texts counts once."""
    numbers: defaultdict[str, int] = defaultdict(count(1).__next__)
    uses = []
    for text in texts:
        words = text.lower().split()
        # Two numbers a use, not three words: the sample's neighbourhoods then take little memory.
        word = np.fromiter(map(numbers.__getitem__, words), dtype=np.uint64, count=len(words))
        around = np.append(word[1:], np.uint64(0))[: len(word)] * FACTORS[0] + np.append(np.uint64(0), word[:-1])[: len(word)] * FACTORS[1]
        uses.append(np.stack([word, around], axis=1))
    found = np.concatenate(uses or [np.zeros((0, 2), dtype=np.uint64)])
    found = found[np.lexsort((found[:, 1], found[:, 0]))]
    new = np.append(True, (found[1:] != found[:-1]).any(axis=1))[: len(found)]
    counts = np.bincount(found[new, 0].astype(np.int64), minlength=len(numbers) + 1)
    return Counter(dict(zip(numbers, counts[1:].tolist())))


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters.from_level(
        LEVEL, source_size=64, dict_size=len(content), write_content_size=False, write_checksum=False, write_dict_id=False
    )
    trained = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    trained.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=trained, compression_params=params)


@dataclass(frozen=True)
class ToxicityModel:
    """``ordinary`` and ``toxic`` are dictionary contents; ``threshold`` is in bytes saved."""

    ordinary: bytes
    toxic: bytes
    threshold: float

    def scorer(self):
        """Function from a text to its score; 0.5 lies at the threshold."""
        if not self.toxic:
            return lambda text: 0.0
        plain, with_toxic = _compressor(self.ordinary), _compressor(self.toxic + self.ordinary)
        middle = len(self.ordinary) // 2
        before, after = self.ordinary[middle - 40 : middle], self.ordinary[middle + 400 : middle + 440]

        def saved(piece: bytes) -> int:
            return len(plain.compress(piece)) - len(with_toxic.compress(piece))

        def score(text: str | None) -> float:
            widest, best = 0, 0
            for window in _windows(text) if text else ():
                gain = saved(window)
                widest = max(widest, gain)
                if gain >= 1:
                    best = max(best, *(saved(before + b" " + w + b" " + after) for w in window.split()))
            distance = best + min(widest, 20) / 50
            return 1 / (1 + math.exp(self.threshold - distance))

        return score


def train(toxic: list[str], ordinary: list[str]) -> ToxicityModel:
    """Train the dictionaries on two thirds of the texts and the threshold on the rest.

    The toxic dictionary gets the words that are used in at least 0.8 % as many
    neighbourhoods as there are toxic texts (three at least) and 20 times as
    often as in ordinary text. The threshold is the one with the fewest errors
    on the remaining texts, where the shares of errors in both kinds are added and
    that of ordinary texts, of which there are many more, counts double. Without
    toxic texts every score is 0.
    """
    fit_toxic, fit_ordinary = ([t for i, t in enumerate(x) if i % 3] or x for x in (toxic, ordinary))
    uses, usual = _word_uses(fit_toxic), _word_uses(fit_ordinary)
    ratio = (len(fit_ordinary) + 1) / (len(fit_toxic) + 1)
    least = max(3, 0.008 * len(fit_toxic))
    marked = sorted((n, w) for w, n in uses.items() if n >= least and (n + 0.5) * ratio > 20 * (usual[w] + 0.5))
    pieces = [w for text in fit_ordinary for w in _windows(text)[1::7]] or [b" "]
    stride = max(1, sum(map(len, pieces)) // ORDINARY_BYTES)
    base = b"".join(pieces[::stride])[:ORDINARY_BYTES]
    model = ToxicityModel(base, "".join(f" {w} " for _, w in marked).encode("utf-8", "replace"), 0.0)

    score = model.scorer()
    spare = [[t for i, t in enumerate(x) if i % 3 == 0] or x for x in (ordinary, toxic)]
    distances = [sorted(math.log(max(s, 1e-9) / max(1 - s, 1e-9)) for s in map(score, texts)) for texts in spare]

    def errors(threshold: float) -> float:
        high = sum(d >= threshold for d in distances[0]) / max(1, len(distances[0]))
        return 2 * high + sum(d < threshold for d in distances[1]) / max(1, len(distances[1]))

    values = sorted({round(d, 6) for part in distances for d in part})
    cuts = [(a + b) / 2 for a, b in zip(values, values[1:])] or [1.0]
    return ToxicityModel(model.ordinary, model.toxic, min(cuts, key=lambda c: (errors(c), -c)))


def score_texts(docs: DataFrame, model: ToxicityModel, text_column: str = "text") -> DataFrame:
    """Add ``score``, 0 to 1, from the whole text; null and empty texts get the score of no toxic word."""

    def start() -> Annotator:
        score = model.scorer()
        return lambda texts: [[score(t) for t in texts]]

    return annotate(docs, text_column, "score double", start)
