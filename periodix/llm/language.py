"""Language identification word by word with a linear-chain conditional random field.

Every word gets a score per language from its affixes, its character trigrams
and itself; learnt transitions between the languages of neighbouring words tie
the words together. Forward-backward turns both into the probability of each
language for each word, also where a text switches between languages. The
language of a text is the one with the largest share of its words.

All work on characters and words is done on whole arrays.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from periodix.llm.annotate import Annotator, annotate

UNKNOWN = "und"
LETTER = re.compile(r"[^\W\d_]")
#: Rows of the table of feature weights; features share them by hash.
TABLE = 1 << 18
#: Words in one chain; a longer text is a row of chains.
CHAIN = 64
#: Bytes of text handled at once.
PIECE = 2_000_000
MIX = np.uint64(0x9E3779B97F4A7C15)
POWERS = np.cumprod(np.full(64, 0xD6E8FEB86659FD93, dtype=np.uint64), dtype=np.uint64)
WORD_BYTE = np.zeros(256, dtype=bool)
WORD_BYTE[[*range(97, 123), *range(128, 256)]] = True


def _slot(value: np.ndarray, kind: int) -> np.ndarray:
    mixed = (value + np.uint64(kind)) * MIX
    return ((mixed ^ (mixed >> np.uint64(29))) * MIX >> np.uint64(64 - 18)).astype(np.int64)


@dataclass
class Words:
    """The words of some texts: the text each is from, where it starts among the features, and its features."""

    text: np.ndarray
    starts: np.ndarray
    features: np.ndarray

    def gather(self, weights: np.ndarray) -> np.ndarray:
        """Sum of the weights of each word's features, per language."""
        return np.add.reduceat(weights[self.features], self.starts, axis=0)


def words_of(texts: list[str]) -> Words:
    """Words are runs of letters (and other non-ASCII characters), in lower case."""
    raw = b" ".join([b"", *(t.lower().encode("utf-8", "replace") for t in texts), b"  "])
    code = np.frombuffer(raw, dtype=np.uint8)
    inside = WORD_BYTE[code]
    edge = np.diff(inside.astype(np.int8))
    first, last = np.flatnonzero(edge == 1) + 1, np.flatnonzero(edge == -1)
    ends = np.cumsum([len(t.lower().encode("utf-8", "replace")) + 1 for t in texts])
    if not len(first):
        none = np.zeros(0, dtype=np.int64)
        return Words(none, none, none)
    c = np.where(inside, code, 32).astype(np.uint64)
    at = np.flatnonzero(inside)
    size = last - first + 1
    word = np.repeat(np.arange(len(first)), size)
    place = at - first[word]
    trigram = c[at - 1] << np.uint64(16) | c[at] << np.uint64(8) | c[at + 1]
    whole = np.add.reduceat((c[at] + np.uint64(1)) * POWERS[place % 64], np.cumsum(size) - size)
    four = lambda i: c[i] << np.uint64(24) | c[i + 1] << np.uint64(16) | c[i + 2] << np.uint64(8) | c[np.minimum(i + 3, len(c) - 1)]
    # Each word's features lie together: its trigrams, then prefix, suffix and the word itself.
    starts = np.cumsum(size + 3) - (size + 3)
    features = np.empty(len(at) + 3 * len(first), dtype=np.int64)
    features[starts[word] + place] = _slot(trigram, 1)
    features[starts + size] = _slot(four(first), 2)
    features[starts + size + 1] = _slot(four(np.maximum(last - 3, 0)), 3)
    features[starts + size + 2] = _slot(whole, 4)
    return Words(np.searchsorted(ends, first, side="right"), starts, features)


def chains(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chain and place in it for every word; chains end with their text and after ``CHAIN`` words."""
    begins = np.flatnonzero(np.r_[True, text[1:] != text[:-1]])
    length = np.diff(np.r_[begins, len(text)])
    place = np.arange(len(text)) - np.repeat(begins, length)
    return np.cumsum(place % CHAIN == 0) - 1, place % CHAIN


def forward_backward(scores: np.ndarray, text: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each language per word, and the expected number of each transition."""
    chain, place = chains(text)
    n, k = int(chain[-1]) + 1, scores.shape[1]
    weight = np.ones((CHAIN, n, k))
    weight[place, chain] = np.exp(scores - scores.max(axis=1, keepdims=True))
    used = np.zeros((CHAIN, n, 1), dtype=bool)
    used[place, chain] = True
    step = np.exp(transitions)
    forward, backward = np.empty_like(weight), np.ones_like(weight)
    forward[0] = weight[0] / weight[0].sum(axis=1, keepdims=True)
    for t in range(1, CHAIN):
        f = forward[t - 1] @ step * weight[t]
        forward[t] = f / f.sum(axis=1, keepdims=True)
    for t in range(CHAIN - 2, -1, -1):
        b = (weight[t + 1] * backward[t + 1]) @ step.T
        backward[t] = np.where(used[t + 1], b / b.sum(axis=1, keepdims=True), 1.0)
    both = forward * backward
    both /= both.sum(axis=2, keepdims=True)
    moves = np.zeros((k, k))
    for t in range(1, CHAIN):
        pair = forward[t - 1][:, :, None] * step * (weight[t] * backward[t])[:, None, :]
        moves += (pair / pair.sum(axis=(1, 2), keepdims=True) * used[t][:, :, None]).sum(axis=0)
    return both[place, chain], moves


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray

    def shares(self, texts: list[str]) -> np.ndarray:
        """Expected number of words of each language in every text."""
        words = words_of(texts)
        total = np.zeros((len(texts), len(self.languages)))
        if len(words.text):
            likely, _ = forward_backward(words.gather(self.weights), words.text, self.transitions)
            begins = np.flatnonzero(np.r_[True, words.text[1:] != words.text[:-1]])
            total[words.text[begins]] = np.add.reduceat(likely, begins, axis=0)
        return total


def train(examples: list[tuple[str, str]], steps: int = 24) -> LanguageModel:
    """Fit to (language, text) pairs by gradient ascent with per-weight step sizes.

    All words first count as the language of their text. Half way, words that
    the model is sure to be of another language are given that one, from which
    the transitions inside mixed texts are learnt.
    """
    languages = sorted({lang for lang, _ in examples})
    k = len(languages)
    weights, transitions = np.zeros((TABLE, k), dtype=np.float32), np.zeros((k, k))
    words = words_of([t for _, t in examples])
    if k < 2 or not len(words.text):
        return LanguageModel(languages, weights, transitions)
    truth = np.array([languages.index(lang) for lang, _ in examples])[words.text]
    of_word = np.repeat(np.arange(len(words.starts)), np.diff(np.r_[words.starts, len(words.features)]))
    chain, place = chains(words.text)
    follows = np.flatnonzero(place > 0)
    seen_w, seen_t = np.full((TABLE, k), 1e-3, dtype=np.float32), np.full((k, k), 1e-3)
    for step in range(steps):
        likely, moves = forward_backward(words.gather(weights), words.text, transitions)
        if step == steps // 2:
            truth = np.where(likely.max(axis=1) > 0.95, likely.argmax(axis=1), truth)
        missing = np.eye(k)[truth] - likely
        up = np.stack([np.bincount(words.features, missing[of_word, j], TABLE) for j in range(k)], axis=1)
        up -= 0.01 * weights
        seen_w += up**2
        weights += (0.3 * up / np.sqrt(seen_w)).astype(np.float32)
        real = np.zeros((k, k))
        np.add.at(real, (truth[follows - 1], truth[follows]), 1)
        up = real - moves - 0.1 * transitions
        seen_t += up**2
        transitions += 0.3 * up / np.sqrt(seen_t)
    return LanguageModel(languages, weights, transitions)


def _pieces(texts: list[str | None]) -> Iterator[tuple[list[int], list[str]]]:
    """Texts in groups of bounded size; a longer text is cut at blanks and continues in the next group."""
    rows, group, size = [], [], 0
    for row, text in enumerate(texts):
        rest = text or ""
        while rest:
            cut = len(rest) if len(rest) <= PIECE else rest.rfind(" ", 1, PIECE) if " " in rest[1:PIECE] else PIECE
            rows.append(row)
            group.append(rest[:cut])
            size, rest = size + cut, rest[cut:]
            if size >= PIECE:
                yield rows, group
                rows, group, size = [], [], 0
    if group:
        yield rows, group


def identify(docs: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, the share of the text's words in that language.

    Null texts and texts without a letter are ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start() -> Annotator:
        known = shared.value

        def handle(texts: list[str | None]) -> list[list]:
            total = np.zeros((len(texts), max(1, len(known.languages))))
            if known.languages:
                for rows, group in _pieces(texts):
                    np.add.at(total, rows, known.shares(group))
            best, words = total.argmax(axis=1), total.sum(axis=1)
            sure = total.max(axis=1) / np.maximum(words, 1e-9)
            clear = [bool(n > 0 and LETTER.search(t)) for n, t in zip(words, texts)]
            names = [known.languages[b] if c else UNKNOWN for b, c in zip(best, clear)]
            return [names, [min(1.0, float(s)) if c else 0.0 for s, c in zip(sure, clear)]]

        return handle

    return annotate(docs, text_column, "lang_pred string, score double", start)
