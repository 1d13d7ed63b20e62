"""Quality rules: a linear-chain conditional random field tells content lines from boilerplate.

Every line has a few measures (signs, capitals, repeated words and so on) that
speak for or against content; a coupling between neighbours makes runs of equal
lines likelier. Viterbi decoding finds the best labelling of all lines of a
text, and the share of words in content lines decides whether the document is
kept. Two fixed rules come first: too few words, or too many repeated ones.

The field is fitted to documents that are labelled as a whole. Their lines begin
with the document's label; those of poor documents are then relabelled by the
fitted field, which finds the good lines among them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waitwise.llm.words import BYTES, WORDS, covered, mix, span_hashes, text_slices, window_starts, word_spans

LEAST_WORDS = 20
REPEAT_WINDOW = 8
MOST_REPEATED_PERCENT = 30
CONTENT_SHARE = 0.5
# Labelled documents that the field is fitted to, at most.
SAMPLE_DOCUMENTS = 3000
ROUNDS = 3
RIDGE = 1.0
# A stronger coupling would let a text's first lines decide for all of them.
MOST_COUPLING = 0.5

# Features of a line, the first of which is constant.
FEATURES = 9

SYMBOLS = b"#*$%&|<>"
LINE_FEED = 10

BASE = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _flags(characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


IS_SYMBOL = _flags(SYMBOLS)
IS_CAPITAL = _flags(bytes(range(0x41, 0x5B)))
IS_LETTER = _flags(bytes([*range(0x41, 0x5B), *range(0x61, 0x7B)]))
IS_EXCLAMATION = _flags(b"!")
IS_SENTENCE_END = _flags(b".?!:;\"'")
# A byte that begins a UTF-8 character.
IS_CHARACTER = (np.arange(256) & 0xC0) != 0x80


def _sums(flags: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(flags)])


def measure(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Base measures per text, features and words per line, and per text the number of its first line."""
    n_texts = len(offsets) - 1
    starts, ends, first_word = word_spans(data, offsets)
    hashes = span_hashes(data, starts, ends)
    word_text = np.repeat(np.arange(n_texts), np.diff(first_word))

    windows = window_starts(first_word, REPEAT_WINDOW)
    own = mix(WORDS.spans(WORDS.prefix(hashes), windows, windows + REPEAT_WINDOW) + word_text[windows].astype(np.uint64))
    order = np.argsort(own)
    equal = own[order[1:]] == own[order[:-1]]
    found = windows[order[np.concatenate([equal, [False]]) | np.concatenate([[False], equal])]] if len(own) else windows
    repeated = _sums(covered(len(starts), found, found + REPEAT_WINDOW))

    breaks = np.flatnonzero(data == LINE_FEED)
    line_text = np.concatenate([np.arange(n_texts), np.searchsorted(offsets, breaks, side="right") - 1])
    line_start = np.concatenate([offsets[:-1], breaks + 1])
    order = np.lexsort((line_start, line_text))
    line_text, line_start = line_text[order], line_start[order]
    first_line = np.searchsorted(line_text, np.arange(n_texts + 1))
    line_end = np.append(line_start[1:] - 1, 0)
    line_end[first_line[1:] - 1] = offsets[1:]
    line_word, line_word_end = np.searchsorted(starts, line_start), np.searchsorted(starts, line_end)
    n_words = line_word_end - line_word

    line_hash = BYTES.spans(BYTES.prefix(data.astype(np.uint64) + np.uint64(1)), line_start, line_end)
    key = mix(line_hash + line_text.astype(np.uint64))
    with_words = np.flatnonzero(n_words)
    order = with_words[np.argsort(key[with_words], kind="stable")]
    again = np.zeros(len(key), bool)
    again[order[1:]] = key[order[1:]] == key[order[:-1]]

    symbols, letters, capitals, shouts = (_sums(t[data]) for t in (IS_SYMBOL, IS_LETTER, IS_CAPITAL, IS_EXCLAMATION))
    of_line = lambda sums: sums[line_end] - sums[line_start]
    next_equal = _sums(np.concatenate([[False], hashes[1:] == hashes[:-1]])[:len(hashes)])
    words = np.maximum(n_words, 1)
    closing = np.zeros(len(line_end), bool)
    closing[n_words > 0] = IS_SENTENCE_END[data[ends[line_word_end[n_words > 0] - 1] - 1]]
    features = np.stack([
        np.ones(len(words)), np.minimum(of_line(symbols) / words, 1), np.minimum(of_line(shouts) / words, 1),
        of_line(capitals) / np.maximum(of_line(letters), 1), (next_equal[line_word_end] - next_equal[line_word]) / words,
        (repeated[line_word_end] - repeated[line_word]) / words, again, n_words < 3, closing], axis=1)

    of_text = lambda sums, bounds: np.diff(sums[bounds])
    inside = _sums(IS_CHARACTER[data])
    characters = _sums(inside[ends] - inside[starts])
    base = np.stack([np.diff(first_word), of_text(characters, first_word), of_text(symbols, offsets),
                     of_text(_sums(again), first_line), of_text(repeated, first_word)], axis=1)
    return base, features, n_words, first_line


@dataclass(frozen=True)
class LineField:
    """Weights of the line features and of the coupling between neighbouring lines."""

    weights: np.ndarray
    coupling: float

    def label(self, features: np.ndarray) -> np.ndarray:
        """Best labelling of a text's lines by Viterbi decoding: True for content."""
        content, other, came = 0.0, 0.0, []
        for score in (features @ self.weights).tolist():
            stay, switch = self.coupling, -self.coupling
            from_content = content + stay >= other + switch
            from_other = other + stay >= content + switch
            content, other = (score + (content + stay if from_content else other + switch),
                              -score + (other + stay if from_other else content + switch))
            came.append((from_content, from_other))
        label, labels = content >= other, []
        for from_content, from_other in reversed(came):
            labels.append(label)
            label = from_content if label else not from_other
        return np.array(labels[::-1], bool)

    def content_share(self, features: np.ndarray, n_words: np.ndarray) -> float:
        """Share of the words that stand in content lines."""
        return float(n_words[self.label(features)].sum() / max(n_words.sum(), 1))


def _neighbours(labels: list[np.ndarray]) -> np.ndarray:
    """Sum of the labels (1 content, -1 not) before and after each line."""
    signs = [np.pad(2.0 * own - 1, 1) for own in labels]
    return np.concatenate([s[:-2] + s[2:] for s in signs])


def fit_field(texts: list[tuple[np.ndarray, bool]]) -> LineField:
    """Fit by pseudo-likelihood to the line features of texts, each with its label as a whole."""
    if len({good for _, good in texts}) < 2:
        return LineField(np.eye(FEATURES)[0], 0.0)  # nothing to tell apart: every line is content
    features = np.concatenate([f for f, _ in texts])
    labels = [np.full(len(f), good) for f, good in texts]
    for turn in range(ROUNDS):
        # The first turn has no coupling: all lines of a text still share its label, whatever they look like.
        near = _neighbours(labels) if turn else np.zeros(len(features))
        x, y = 2 * np.column_stack([features, near]), np.concatenate(labels)
        weight = np.where(y, 0.5 / max(y.mean(), 1e-9), 0.5 / max(1 - y.mean(), 1e-9))
        w = np.zeros(x.shape[1])
        for _ in range(25):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            curve = (x * (weight * p * (1 - p))[:, None]).T @ x + RIDGE * np.eye(len(w))
            step = np.linalg.solve(curve, x.T @ (weight * (y - p)) - RIDGE * w)
            w += step
            if np.abs(step).max() < 1e-6:
                break
        field = LineField(w[:-1], float(np.clip(w[-1], 0, MOST_COUPLING)))
        for i, (own, good) in enumerate(texts):
            if not good and not (found := field.label(own)).all():
                labels[i] = found
    return field


def _line_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch.column("text")):
            _, features, _, first_line = measure(part.data, part.offsets)
            yield pa.RecordBatch.from_arrays(
                [batch.column("good").slice(part.first, part.n_texts),
                 pa.array([features[a:b].astype("<f8").tobytes() for a, b in zip(first_line, first_line[1:])], pa.binary())],
                ["good", "features"])


def learn_field(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> LineField:
    """Fit the field to at most ``sample`` of the documents that ``labels`` (``doc_id``, ``quality`` 0 or 1) covers."""
    some = (labels.where("doc_id is not null and quality is not null").select("doc_id", (F.col("quality") == 1).alias("good"))
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    rows = (docs.select("doc_id", "text").join(F.broadcast(some), "doc_id").select("good", "text")
            .mapInArrow(_line_features, "good boolean, features binary").collect())
    return fit_field([(np.frombuffer(r.features, "<f8").reshape(-1, FEATURES), r.good) for r in rows])


def _judge(field: LineField, share: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column("text")):
                base, features, n_words, first_line = measure(part.data, part.offsets)
                failed = (base[:, 0] < LEAST_WORDS) | (100 * base[:, 4] > MOST_REPEATED_PERCENT * base[:, 0])
                shares = [field.content_share(features[a:b], n_words[a:b]) for a, b in zip(first_line, first_line[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.first, part.n_texts), *[pa.array(c) for c in base.T],
                     pa.array(failed), pa.array(~failed & (np.array(shares) >= share)), pa.array(shares, pa.float64())],
                    [batch.schema.names[0], *BASE, "base_failed", "kept", "content_share"])
    return run


def judge_quality(docs: DataFrame, field: LineField, share: float = CONTENT_SHARE) -> DataFrame:
    """Quality measures and verdict of every document.

    Returns, per row of ``docs``: ``doc`` (the row as a struct), n_words,
    word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept and
    content_share. A null or empty text has no words and is not kept.
    """
    row = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), docs["text"].alias("text"))
    kind = row.schema["doc"].dataType.simpleString()
    return row.mapInArrow(_judge(field, share), f"doc {kind}, " + ", ".join(f"{c} long" for c in BASE)
                          + ", base_failed boolean, kept boolean, content_share double")
