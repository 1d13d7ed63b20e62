"""Groups spelling variants: words one edit apart, each led to its far commoner form.

Letters are hashed to a few symbols, so that words become short codes over a
small alphabet. Two words one edit apart have codes that are equal or one edit
apart. Every code's whole neighbourhood at one edit is therefore generated and
joined with the codes of the vocabulary, and the pairs found are verified on the
words themselves. A small alphabet keeps neighbourhoods small whatever letters
the words are made of.

Of two codes one edit apart, only the longer or the higher generates the other,
so every pair is found once. Neighbours are hashes, computed from prefix sums:
the work grows with the length of a word, not with its square.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waitwise.llm.words import WORDS, mix
from waitwise.session import materialize

SYMBOLS = 7
LETTER = "[A-Za-zÀ-ÿ]"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
KEYS = "key long, word string, n long, itself boolean"


def letter_runs(docs: DataFrame, min_letters: int = 1) -> DataFrame:
    """The longest runs of Latin letters in every text, with A-Z in lower case: doc_id, word.

    Runs of fewer than ``min_letters`` are left out. Null and empty texts have
    none; repeated rows count again.
    """
    runs = F.regexp_extract_all(docs["text"], F.lit(f"{LETTER}{{{min_letters},}}"), F.lit(0))
    return docs.select(docs["doc_id"], F.explode(runs).alias("run")).select(
        "doc_id", F.translate("run", UPPER, LOWER).alias("word"))


def symbols(codes: np.ndarray) -> np.ndarray:
    """The symbol, from 1, of every letter. Common letters tend to get low ones, which have fewer neighbours."""
    codes = codes.astype(np.uint64)
    return codes * codes // np.uint64(7) % np.uint64(SYMBOLS) + np.uint64(1)


def _keys(batches: Iterator[pa.RecordBatch], neighbours: bool) -> Iterator[pa.RecordBatch]:
    """The hashed code of every word and, if asked for, of the neighbours that it has to generate."""
    for batch in batches:
        if not batch.num_rows:
            continue
        words = batch.column("word")
        code = symbols(np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32))
        ends = np.cumsum(pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64))
        starts = np.concatenate([[0], ends[:-1]])
        sums = WORDS.prefix(code)
        up, down = WORDS.up, WORDS.down
        whole = (sums[ends] - sums[starts]) * down[starts]

        def rows(word: np.ndarray, keys: np.ndarray, itself: bool) -> pa.RecordBatch:
            chosen = batch.take(pa.array(word))
            return pa.RecordBatch.from_arrays(
                [pa.array(mix(keys).view(np.int64)), chosen.column("word"), chosen.column("n"), pa.array(np.full(len(word), itself))],
                ["key", "word", "n", "itself"])

        yield rows(np.arange(len(words)), whole, True)
        if not neighbours:
            continue
        word = np.repeat(np.arange(len(words)), ends - starts)
        first = starts[word]
        place = np.arange(len(code))
        # Without one symbol. Any symbol of a run of equal ones gives the same code: take the last.
        last = np.append(code[1:] != code[:-1], True)
        last[ends[ends > starts] - 1] = True
        p, s, w = place[last], first[last], word[last]
        yield rows(w, (sums[p] - sums[s]) * down[s] + (sums[ends[w]] - sums[p + 1]) * down[s + 1], False)
        # With one symbol replaced by a lower one.
        for low in range(1, SYMBOLS):
            higher = code > low
            w = word[higher]
            yield rows(w, whole[w] - (code[higher] - np.uint64(low)) * up[place[higher] - first[higher]], False)


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words that differ by exactly one inserted, deleted or replaced letter.

    ``words`` holds distinct ``word`` with a count ``n``. Returns every pair once:
    word, n, other, other_n.
    """
    near = words.mapInArrow(lambda batches: _keys(batches, True), KEYS)
    known = words.mapInArrow(lambda batches: _keys(batches, False), KEYS).select(
        "key", F.col("word").alias("other"), F.col("n").alias("other_n"))
    return near.join(known, "key").where(
        (~F.col("itself") | (F.col("word") < F.col("other"))) & (F.levenshtein("word", "other", 1) == 1)
    ).select("word", "n", "other", "other_n")


def _roots(forms: DataFrame) -> DataFrame:
    """Where each word ends up by following forms: word, root. The steps followed double each round."""
    roots = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(onward, "root", "left_semi").isEmpty():
            return roots
        roots = materialize(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")))


def group_variants(runs: DataFrame, min_letters: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """Every word of the column ``word`` with the form that it is probably a misspelling of.

    Words are the values of at least ``min_letters`` letters and ``min_count``
    rows; nulls count as none. A word's ``form`` is its commonest near word (ties:
    the first in code-point order), if that is at least ``ratio`` times as common.
    ``root`` is the end of the chain of forms, the word itself if it has none.
    Returns word, form, root, n (rows), n_near (near words), form_n.
    """
    words = materialize(runs.where(F.length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n"))
                        .where(F.col("n") >= min_count))
    pairs = near_words(words)
    sides = pairs.select(F.explode(F.array(
        F.struct("word", F.struct((-F.col("other_n")).alias("rank"), F.col("other").alias("form")).alias("near")),
        F.struct(F.col("other").alias("word"), F.struct((-F.col("n")).alias("rank"), F.col("word").alias("form")).alias("near")),
    )).alias("side")).select("side.*", F.lit(None).cast("long").alias("n"))
    alone = words.select("word", F.lit(None).cast(sides.schema["near"].dataType).alias("near"), "n")
    best = F.min("near")
    found = sides.unionByName(alone).groupBy("word").agg(F.max("n").alias("n"), F.count("near").alias("n_near"), best.alias("best"))
    far_commoner = -F.col("best.rank") >= ratio * F.col("n")
    found = materialize(found.select("word", "n", "n_near", F.when(far_commoner, F.col("best.form")).alias("form"),
                                     F.when(far_commoner, -F.col("best.rank")).alias("form_n")))
    roots = _roots(found.where(F.col("form").isNotNull()))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
