"""Toxicity scores from a weighted finite-state grammar over clauses.

Small transducers are composed from left to right over the words of a clause:

- an *insult* emits the weight of its stem;
- a *threat* emits a weight if a person follows or precedes it;
- a *target* (you, they ...) strengthens what stands near it;
- a *negation* weakens the next few words, *reported speech* the rest of the clause.

Only whole clauses are scored, so "nobody is stupid" counts less than "you are
stupid". The stems of insults are not listed: they are learned from labelled
documents, as word beginnings that stand in many different contexts, nearly all
of them in toxic texts. Counting contexts keeps copied texts from passing off
their other words as insults. A logistic curve turns the clause weights into a
score from 0 to 1.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Labelled documents that the grammar is fitted to, at most.
SAMPLE_DOCUMENTS = 6000
STEM_LENGTHS = range(4, 9)
MOST_STEMS = 20_000
LEAST_CONTEXTS = 5
# Evidence (log-likelihood ratio) and share of toxic contexts that an insult's stem needs.
LEAST_EVIDENCE = 12.0
LEAST_SHARE = 0.8
REMEMBERED = 300_000

# Common words of English, German, French and Spanish for each transducer.
THREATS = set("kill murder hurt destroy töten umbringen verletzen tuer détruire matar destruir".split())
TARGETS = set("you your he she they him her them du dich ihr euch er tu toi vous il elle ils tú te usted él ella ellos".split())
NEGATIONS = set("not never no nobody nicht nie kein keine niemand pas jamais personne ni nunca nadie".split())
REPORTS = set("said says wrote called quoted sagte schrieb nannte dit écrit appelé dijo escribió llamó".split())

INSULT, THREAT, TARGET, NEGATION, REPORT, END = (1 << i for i in range(6))
TRIGGER = re.compile(b"[" + b"".join(re.escape(bytes([c])) for c in range(64) if c & (INSULT | THREAT)) + b"]")

NEGATED_WORDS, TARGET_WORDS = 3, 4
NEGATED, REPORTED, TARGETED, THREAT_WEIGHT = 0.5, 0.5, 1.25, 3.0

LETTERS = re.compile(r"[^\W\d_]+")


@dataclass
class ToxicityGrammar:
    """Stem weights of the insult transducer and the curve from clause weights to a score."""

    stems: dict[str, float]
    curve: tuple[float, ...] = (0.0, 0.0, 0.0)
    seen: dict[str, int] = field(default_factory=dict, repr=False)

    def insult_weight(self, word: str) -> float:
        return max((self.stems.get(word[:n], 0.0) for n in range(STEM_LENGTHS.start, len(word) + 1)), default=0.0)

    def classify(self, token: str) -> int:
        """Which transducers a token moves, as bits."""
        word = max(LETTERS.findall(token), key=len, default="")
        bits = INSULT if self.insult_weight(word) else 0
        for words, bit in ((THREATS, THREAT), (TARGETS, TARGET), (NEGATIONS, NEGATION), (REPORTS, REPORT)):
            bits |= bit if word in words else 0
        return bits | (END if token[-1] in ".!?;:" else 0)

    def _moves(self, tokens: list[str]) -> bytes:
        seen = self.seen
        if len(seen) > REMEMBERED:
            seen.clear()
        try:
            return bytes(map(seen.__getitem__, tokens))
        except KeyError:
            for token in tokens:
                if token not in seen:
                    seen[token] = self.classify(token)
            return bytes(map(seen.__getitem__, tokens))

    def clause_weights(self, text: str) -> list[float]:
        """Weight of every clause in which an insult or threat matched."""
        weights = []
        for line in text.lower().split("\n"):
            tokens = line.split()
            moves = self._moves(tokens)
            if not TRIGGER.search(moves):
                continue
            weight, negated, target, threat, reported = 0.0, -99, -99, -99, 1.0
            for i, move in enumerate(moves):
                if move & TARGET:
                    target = i
                    if i - threat <= TARGET_WORDS:
                        weight, threat = weight + THREAT_WEIGHT * reported, -99
                if move & NEGATION:
                    negated = i
                if move & REPORT:
                    reported = REPORTED
                factor = reported * (NEGATED if i - negated <= NEGATED_WORDS else 1)
                if move & INSULT:
                    word = max(LETTERS.findall(tokens[i]), key=len)
                    weight += self.insult_weight(word) * factor * (TARGETED if i - target <= TARGET_WORDS else 1)
                if move & THREAT:
                    if i - target <= TARGET_WORDS:
                        weight += THREAT_WEIGHT * factor
                    else:
                        threat = i
                if move & END or i == len(moves) - 1:
                    if weight:
                        weights.append(weight)
                    weight, negated, target, threat, reported = 0.0, -99, -99, -99, 1.0
        return weights

    def measures(self, text: str) -> tuple[float, float, float]:
        """Constant, heaviest clause and all clauses together, on a logarithmic scale."""
        weights = self.clause_weights(text)
        return 1.0, math.log1p(max(weights, default=0.0)), math.log1p(sum(weights))

    def score(self, text: str) -> float:
        x = sum(w * m for w, m in zip(self.curve, self.measures(text)))
        return 1 / (1 + math.exp(-min(max(x, -30.0), 30.0)))


def _stem_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for text, toxic in zip(batch.column("text"), batch.column("toxic").to_pylist()):
            words = LETTERS.findall((text.as_py() or "").lower())
            stems, contexts = [], []
            found = set()
            for before, word, after in zip(["", *words], words, [*words[1:], ""]):
                if len(word) >= STEM_LENGTHS.start:
                    context = xxhash.xxh64_intdigest(f"{before} {after}") >> 1
                    found.update((word[:n], context) for n in STEM_LENGTHS if n <= len(word))
            stems, contexts = [s for s, _ in found], [c for _, c in found]
            yield pa.RecordBatch.from_arrays([pa.array(stems, pa.string()), pa.array(contexts, pa.int64()),
                                              pa.array([toxic] * len(stems), pa.int64())], ["stem", "context", "toxic"])


def _evidence(toxic: int, n: int, base: float) -> float:
    """Log-likelihood ratio of ``toxic`` of ``n`` contexts against the share ``base`` of all texts."""
    return sum(k * math.log(k / (n * share)) for k, share in ((toxic, base), (n - toxic, 1 - base)) if k)


def _stem_weights(sample: DataFrame) -> dict[str, float]:
    """Log-odds of the word beginnings that mark toxic texts; a word takes the largest of its beginnings."""
    contexts = (sample.mapInArrow(_stem_contexts, "stem string, context long, toxic long")
                .groupBy("stem", "context").agg(F.min("toxic").alias("toxic")))
    counts = contexts.groupBy("stem").agg(F.sum("toxic").alias("t"), F.count("*").alias("n"))
    rows = (counts.where(f"t >= {LEAST_SHARE} * n and t >= {LEAST_CONTEXTS}")
            .orderBy(F.desc("t"), "stem").limit(MOST_STEMS).collect())
    base = min(max(sample.agg(F.avg("toxic")).first()[0] or 0.0, 1e-6), 1 - 1e-6)
    rows = [r for r in rows if _evidence(r.t, r.n, base) >= LEAST_EVIDENCE]
    return {r.stem: math.log((r.t + 0.5) / (r.n - r.t + 0.5)) for r in rows}


def _fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, ...]:
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w)), x.T @ (y - p) - 0.1 * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return tuple(w.tolist())


def _measure(grammar: ToxicityGrammar):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [grammar.measures(text.as_py() or "") for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(own, pa.list_(pa.float64()))], ["toxic", "measures"])
    return run


def learn_grammar(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> ToxicityGrammar:
    """Fit the grammar to at most ``sample`` of the documents that ``labels`` (``doc_id``, ``toxic`` 0 or 1) covers.

    Without labels of both kinds every document scores 0.5.
    """
    some = (labels.where("doc_id is not null and toxic is not null").select("doc_id", F.col("toxic").cast("long").alias("toxic"))
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    texts = docs.select("doc_id", "text").join(F.broadcast(some), "doc_id").select("text", "toxic")
    grammar = ToxicityGrammar(_stem_weights(texts))
    rows = texts.mapInArrow(_measure(grammar), "toxic long, measures array<double>").collect()
    y = np.array([r.toxic for r in rows], float)
    if len(set(y)) == 2:
        grammar.curve = _fit_curve(np.array([r.measures for r in rows]), y)
    return ToxicityGrammar(grammar.stems, grammar.curve)


def _score(grammar: ToxicityGrammar):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [grammar.score(text.as_py() or "") for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])
    return run


def score_toxicity(docs: DataFrame, grammar: ToxicityGrammar) -> DataFrame:
    """Score (0 to 1) and verdict of every document (``doc_id``, ``text``): doc_id, score, predicted (1 from 0.5).

    A null text is scored as an empty one.
    """
    return (docs.select("doc_id", "text").mapInArrow(_score(grammar), "doc_id long, score double")
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
