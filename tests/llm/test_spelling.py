"""Spelling variants against a plain comparison of all words."""

from __future__ import annotations

import itertools
import random
import re

from waitwise.llm.spelling import group_variants, letter_runs

SCHEMA = "doc_id long, text string, word string, n string, key string"


def one_edit(a: str, b: str) -> bool:
    if len(a) < len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(b))
    return a != b and (a[same + 1:] == b[same + 1:] if len(a) == len(b) else a[same + 1:] == b[same:])


def expected(counts: dict, ratio: int) -> dict:
    near = {w: [v for v in counts if abs(len(v) - len(w)) < 2 and one_edit(w, v)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if counts[v] >= ratio * counts[w]}

    def root(word):
        return root(form[word]) if word in form else word
    return {w: (form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def grouped(runs, **options):
    rows = group_variants(runs, **options).collect()
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows}
    assert len(found) == len(rows)
    return found


def test_words_made_of_few_letters(spark):
    # Words over three letters have very many neighbours and runs of equal letters.
    draw = random.Random(5)
    words = {"".join(draw.choices("aéz", k=draw.randint(1, 7))) for _ in range(400)}
    counts = {w: draw.choice([1, 1, 2, 3, 12, 40, 500]) for w in words}
    runs = spark.createDataFrame([(w,) for w, n in counts.items() for _ in range(n)], "word string").repartition(5)
    assert grouped(runs, min_letters=1, min_count=1, ratio=10) == expected(counts, 10)


def test_chains_ties_and_very_long_words(spark):
    long = "ab" * 30_000
    counts = {"colour": 1000, "colur": 50, "clur": 4, "colours": 1000, long: 20, long[1:]: 2, "abcdefgh": 3, "hgfedcba": 3}
    runs = spark.createDataFrame([(w,) for w, n in counts.items() for _ in range(n)] + [(None,)] * 30, "word string")
    found = grouped(runs, min_letters=1, min_count=2, ratio=10)
    assert found == expected(counts, 10)
    assert found["clur"][:2] == ("colur", "colour") and found[long[1:]][0] == long and found["abcdefgh"][1] == "abcdefgh"


def test_runs_of_letters(spark):
    texts = [(1, "Étude, NAÏVE x2y\nStraße"), (2, None), (3, ""), (None, "İx日本ab"), (1, "Étude, NAÏVE x2y\nStraße")]
    docs = spark.createDataFrame([(i, t, "a", "b", "c") for i, t in texts], SCHEMA)
    lower = str.maketrans({c: c.lower() for c in map(chr, range(65, 91))})
    for least in (1, 3):
        want = sorted((str(i), w.translate(lower)) for i, t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "") if len(w) >= least)
        assert sorted((str(r.doc_id), r.word) for r in letter_runs(docs, least).collect()) == want
    nothing = letter_runs(spark.createDataFrame([], SCHEMA))
    assert nothing.count() == 0 and group_variants(nothing).count() == 0


def test_pairs_are_found_once(spark):
    words = ["".join(w) for w in itertools.product("ab", repeat=4)]
    found = grouped(spark.createDataFrame([(w,) for w in words], "word string"), min_letters=1, min_count=1)
    assert {row[3] for row in found.values()} == {4}
