"""Every operator against a plain version in Python, on small invented texts with odd rows among them."""

from __future__ import annotations

import base64
import collections
import hashlib
import os
import re
import struct
import zlib

import numpy as np
import pytest
import tiktoken
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from waitwise.llm import (byte_bpe, decontamination, line_quality, simhash, substring_dedup, surrogates, token_counts,
                          token_files, toxicity)
from waitwise.llm.line_dedup import CuckooFilter, LineIndex
from waitwise.llm.storage import new_folder

PASSAGE = " ".join(f"shared{i}" for i in range(60))
LONG = " ".join(f"word{i % 701} n{i}" for i in range(4000))

# Invented texts: nulls, empty and very long ones, copies, odd white space, special strings, repeated words.
TEXTS = [
    (1, f"Opening words here.\n{PASSAGE}\nThe closing line of one."), (2, f"Other start {PASSAGE} and other end"),
    (3, None), (4, ""), (5, "  \t\n "), (6, LONG), (7, LONG + " tail"), (8, "again and again " * 40),
    (9, "Tab\tand  two spaces,\n\nÉtude <|endoftext|> don't! İΣ 日本 é"), (10, "the closing line of one. "),
    (11, "A b c"), (12, "A b c"), (13, "x" * 5000), (None, "a row without an id but with a text"),
]
SCHEMA = "doc_id long, text string, doc string, text_tag string, key string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "a", "b", "c") for i, t in TEXTS], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def by_id(df, *columns):
    rows = df.collect()
    assert len(rows) == len(TEXTS)
    return {r.doc_id: tuple(r[c] for c in columns) for r in rows}


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_repeated_spans(docs, nothing):
    words = {i: (t or "").encode().split() for i, t in TEXTS}
    seen = collections.Counter(tuple(w[k:k + 35]) for w in words.values() for k in range(len(w) - 34))
    want = {}
    for i, w in words.items():
        gone = {j for k in range(len(w) - 34) if seen[tuple(w[k:k + 35])] > 1 for j in range(k, k + 35)}
        want[i] = (len(w), len(gone), sha(b" ".join(x for j, x in enumerate(w) if j not in gone)))
    assert by_id(substring_dedup.remove_repeated_spans(docs), "n_words", "n_removed", "kept_sha256") == want
    assert substring_dedup.remove_repeated_spans(nothing).count() == 0


@pytest.mark.parametrize("chunk", [100, 32_768])
def test_byte_bpe_round_trip(docs, nothing, chunk):
    path = vocabulary("byte_bpe_50k.tiktoken")
    with open(path, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    library = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    want = {i: (struct.pack(f"<{len(x)}I", *x), (t or "").encode()) for i, t in TEXTS for x in [library.encode_ordinary(t or "")]}
    encoded = byte_bpe.encode(docs, path, chunk_chars=chunk, overlap=20)
    assert by_id(byte_bpe.decode(encoded, path), "ids", "decoded") == want
    assert byte_bpe.encode(nothing, path).count() == 0


@pytest.mark.parametrize("chunk", [100, 32_768])
def test_token_counts(docs, nothing, chunk):
    path = vocabulary("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    want = {i: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in TEXTS}
    assert by_id(token_counts.count_tokens(docs, path, chunk, 20), "n_bytes", "n_tokens") == want
    assert token_counts.count_tokens(nothing, path).count() == 0


def test_token_files(spark, docs, nothing):
    path, folder = vocabulary("word_bpe_49k.json"), new_folder(spark, "token-files")
    library, want, start = Tokenizer.from_file(path), {}, 0
    for i, t in sorted(TEXTS, key=lambda x: (x[0] is not None, x[0])):
        ids = [*library.encode(t or "", add_special_tokens=False).ids, 2]
        want[i] = (start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        start += len(ids)
    token_files.write_token_files(docs, folder, path, 2)
    assert by_id(token_files.read_token_files(spark, folder), "start", "n_tokens", "ids_crc32") == want
    empty = new_folder(spark, "token-files")
    token_files.write_token_files(nothing, empty, path, 2)
    assert token_files.read_token_files(spark, empty).count() == 0


def test_token_files_by_document(spark, docs):
    """Given documents are read as in the full read."""
    folder = new_folder(spark, "token-files")
    token_files.write_token_files(docs, folder, vocabulary("word_bpe_49k.json"), 2)
    every = {r.doc_id: r for r in token_files.read_token_files(spark, folder).collect()}
    for wanted in ([7], [2, 13, 99], [None, 9], []):
        got = {r.doc_id: r for r in token_files.read_token_files(spark, folder, wanted).collect()}
        assert got == {i: every[i] for i in wanted if i in every}


def test_token_grammar_leaves_no_frequent_pair():
    """Ten copies of a random document: long rules stand for most of it."""
    vocabulary, own = 49_000, np.random.default_rng(5).integers(0, 49_000, 20_000)
    ids, ends = np.tile(own, 10).astype("<u4"), np.arange(1, 11) * len(own)
    symbols, first, rules, lengths = token_files.compress(ids, ends, vocabulary)
    assert np.array_equal(token_files.Grammar(vocabulary, rules, lengths).expand(symbols), ids)
    inside = np.setdiff1d(np.arange(len(symbols) - 1), first[1:] - 1)
    pairs = np.stack([symbols[inside], symbols[inside + 1]], axis=1)
    assert not len(pairs) or np.unique(pairs, axis=0, return_counts=True)[1].max() < token_files.LEAST_PAIRS
    assert lengths.max() > 1000


@pytest.mark.parametrize("block", [5, 1 << 18])
def test_benchmark_passages(spark, docs, nothing, block):
    items = [(1, PASSAGE), (2, "A, B: c"), (3, None), (4, "never there at all"), (None, "other start"), (1, PASSAGE)]
    split = lambda t: re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").encode().lower())
    windows = [(i, w[k:k + 10]) for i, t in items for w in [split(t)] if w for k in range(max(len(w) - 10, 0) + 1)]
    want = {}
    for i, t in TEXTS:
        w, hits, found = split(t), set(), set()
        for item, own in windows:
            for k in range(len(w) - len(own) + 1):
                if w[k:k + len(own)] == own:
                    hits |= set(range(k, k + len(own)))
                    found |= {item} - {None}
        want[i] = (len(w), sorted(hits), sorted(found))
    index = decontamination.build_index(docs, new_folder(spark, "index"))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = by_id(decontamination.find_benchmark(index, benchmark, block_windows=block), "n_words", "hits", "items")
    assert {i: (n, sorted(h), sorted(x)) for i, (n, h, x) in got.items()} == want
    reworded = spark.createDataFrame([(7, "opening here words")], "item_id long, text string")
    near = by_id(decontamination.find_benchmark(index, reworded, slop=1), "items")
    assert [i for i, (x,) in near.items() if x] == [1]
    assert decontamination.find_benchmark(index, benchmark.limit(0)).count() == len(TEXTS)
    none = decontamination.build_index(nothing, new_folder(spark, "index"))
    assert decontamination.find_benchmark(none, benchmark).count() == 0


def test_near_duplicates(docs, nothing):
    prints = {}
    for i, t in TEXTS:
        w = (t or "").encode().lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(w[k:k + 3]), 42) for k in range(max(len(w) - 2, 1))] if w else []
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    got = by_id(simhash.near_duplicates(docs), "fingerprint", "component_id")
    assert {i: x[0] for i, x in got.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    assert got[3][1] == got[4][1] == got[5][1] == 3 and got[12][1] == 11
    assert simhash.near_duplicates(nothing).count() == 0


def test_one_row_of_each_group(spark):
    """Repeated rows and rows without an id are near duplicates like any others."""
    one, two, three = (" ".join(f"{w}{i}" for i in range(50)) for w in ("red", "blue", "green"))
    rows = [(5, one), (5, one), (None, one), (9, one), (None, two), (None, two), (None, three), (7, LONG)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert sorted(map(str, kept.collect())) == sorted(map(str, spark.createDataFrame(
        [(5, one), (None, two), (None, three), (7, LONG)], docs.schema).collect()))


def test_links_of_a_crowded_bucket(spark, monkeypatch):
    """Fingerprints one bit apart in a chain, and others far away, in tiles of a few members."""
    monkeypatch.setattr(simhash, "TILE_MEMBERS", 4)
    chain = [(1 << k) - 1 for k in range(20)]
    others = [0x5555 << 40, 0x3333 << 44]
    links = simhash.fingerprint_links(spark.createDataFrame([(x,) for x in chain + others], "fingerprint long"))
    groups = {r.node: r.component for r in simhash.connected_components(links).collect()}
    assert groups == {x: 0 for x in chain[1:]}


def plain_line_dedup(texts):
    key = lambda line: line.strip(b" \t\n\x0b\x0c\r").lower()
    holders = collections.defaultdict(set)
    for i, t in texts:
        for line in (t or "").encode().split(b"\n"):
            if len(key(line).decode()) >= 10:
                holders[key(line)].add(-1 if i is None else i)
    keep = lambda i, line: min(holders.get(key(line), {i})) == i
    return {i: b"\n".join(x for x in (t or "").encode().split(b"\n") if keep(-1 if i is None else i, x)).decode() for i, t in texts}


def test_line_index_forgets_deleted_documents(spark, docs, nothing):
    index = LineIndex(spark, new_folder(spark, "lines"), shards=3)
    index.insert(docs)
    text = lambda: {r.doc.doc_id: r.kept_text for r in index.deduplicate(docs).collect()}
    first = text()
    assert first == plain_line_dedup(TEXTS) and first[10] == ""
    more = spark.createDataFrame([(0, "the closing line of one.\nnew here, and only here"), (0, None)], "doc_id long, text string")
    index.insert(more)
    assert text() == {i: t for i, t in plain_line_dedup([*TEXTS, (0, "the closing line of one.")]).items() if i != 0}
    index.delete(more)
    assert text() == first
    assert index.deduplicate(nothing).count() == 0


def test_cuckoo_filter_holds_what_was_added():
    values = np.random.default_rng(1).integers(0, 1 << 63, 30_000, dtype=np.uint64)
    held = CuckooFilter()
    held.add(values)
    assert held.contains(values).all() and len(held.tables) > 1
    held.remove(values[:15_000])
    assert held.contains(values[15_000:]).all() and held.contains(values[:15_000]).mean() < 0.01


def test_quality(spark, docs, nothing):
    good = [(100 + i, "\n".join(" ".join(f"word{i}{k}{j}" for j in range(9)) + "." for k in range(8)), 1) for i in range(30)]
    poor = [(200 + i, "\n".join("BUY!! NOW!! " + " | ".join(f"item{k}{j}{i} $$$" for j in range(9)) for k in range(8)), 0) for i in range(30)]
    all_docs = spark.createDataFrame(good + poor, "doc_id long, text string, quality long")
    field = line_quality.learn_field(all_docs, all_docs)
    kept = {r.doc.doc_id: r.kept for r in line_quality.judge_quality(all_docs, field).collect()}
    assert kept == {i: bool(q) for i, _, q in good + poor}
    got = {r.doc.doc_id: r for r in line_quality.judge_quality(docs, field).collect()}
    assert (got[8].n_words, got[8].n_repeat_words, got[8].base_failed, got[8].kept) == (120, 120, True, False)
    assert (got[3].n_words, got[9].n_symbols, got[13].word_chars) == (0, 4, 5000)
    assert line_quality.judge_quality(nothing, field).count() == 0
    assert line_quality.learn_field(nothing, all_docs).label(np.ones((2, line_quality.FEATURES))).all()


def test_toxicity(spark, docs, nothing):
    """Held-out texts with an invented insult; a negated one weighs less."""
    name = lambda n: "".join(chr(97 + int(c)) for c in str(n))
    texts = [(i, f"begin {name(i)} " + (f"you are {name(i)} blorgon {name(7 * i)}. " * 2 if i % 3 == 0 else "and ends. "), int(i % 3 == 0))
             for i in range(300)]
    rows = spark.createDataFrame(texts, "doc_id long, text string, toxic long")
    grammar = toxicity.learn_grammar(rows, rows.where("doc_id < 200"))
    held_out = {r.doc_id: r.predicted for r in toxicity.score_toxicity(rows.where("doc_id >= 200"), grammar).collect()}
    assert held_out == {i: t for i, _, t in texts if i >= 200}
    assert sum(grammar.clause_weights("you are not a blorgon.")) < sum(grammar.clause_weights("you are a blorgon."))
    assert all(0 <= r.score <= 1 for r in toxicity.score_toxicity(docs, grammar).collect())
    assert toxicity.score_toxicity(nothing, toxicity.learn_grammar(nothing, rows)).count() == 0


def test_surrogates(spark, docs, nothing):
    """Made-up personal data: one entity in several spellings, and many addresses of a crowded format."""
    rows = [(1, "Call +1 (988) 555-2485 or Bob.Ray7@mail4.example.com, card 4041 8949 7460 8795."),
            (2, "bob.ray7@mail4.example.com wrote to Mrs Anna Lee; card 4041894974608795"),
            (3, " ".join(f"{i}.{j}.1.1" for i in range(1, 10) for j in range(10)))]
    got = {r.doc_id: r for r in surrogates.replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()}
    one, two, three = (got[i].text for i in (1, 2, 3))
    card = re.search(r"card (\d{4} \d{4} \d{4} \d{4})\.", one)[1]
    assert card.replace(" ", "") in two and re.search(r"\S+@\S+\w", one)[0] in two
    assert re.search(r"Call \+1 \(\d{3}\) \d{3}-\d{4} or", one) and re.search(r"Mrs [A-Z][a-z]+ [A-Z][a-z]+;", two)
    assert len(set(three.split())) == 90 and not set(three.split()) & set(rows[2][1].split())
    same = {r.doc_id: r.text for r in surrogates.replace_personal_data(docs, "key").collect()}
    assert same == {i: t or "" for i, t in TEXTS}
    assert surrogates.replace_personal_data(nothing, "key").count() == 0


def test_formats_of_phones_and_names(spark):
    """Invented phone numbers and names: nothing of them stays, and what stands around them does."""
    phones = ["555-123-4567", "555.123.4567", "(555) 123-4567", "+1 (555) 123-4567", "020 7946 0958", "(020) 7946 0958", "07700 900123",
              "01 23 45 67 89", "01.23.45.67.89", "0123456789", "+33 1 23 45 67 89", "+33 (0)1 23 45 67 89", "0033 1 23 45 67 89",
              "030/12345678", "+49 30 12345678", "912 34 56 78", "91 234 56 78", "612 345 678", "8 (495) 123-45-67"]
    names = ["Mr O'Neill", "Mr J. Smith", "Mr J Smith", "Dr Smith", "Mr McDonald", "Frau Müller-Lüdenscheid", "Prof. Dr. Maria Curie",
             "M. Dupont", "Monsieur d'Artagnan", "Herr von der Heide", "Dr Martin Luther King", "Señora García", "Господин Иванов"]
    others = ["on 01.02.2024 12:30", "at 2024-01-02 03:04", "about 850 000 000 people", "id 0000012345", "pi 3.14159265", "at 5 P.M. Monday",
              "Kann Herr", "2001 2002 2003", "1,234,567,890"]
    texts = [f"see {x}, then 7" for x in phones + names + others]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [r.text for r in surrogates.replace_personal_data(rows, "key").orderBy("doc_id").collect()]
    for phone, text in zip(phones, got):
        assert re.sub(r"\d", "0", text[:-1]) == re.sub(r"\d", "0", f"see {phone}, then ") and phone not in text
    for name, text in zip(names, got[len(phones):]):
        left = set(re.findall(r"\w+", name)) & set(re.findall(r"\w+", text))
        assert text.startswith("see ") and text.endswith(", then 7")
        assert left <= {"Mr", "Dr", "Prof", "M", "Frau", "Herr", "Monsieur", "Señora", "Господин", "von", "der"}, text
    assert got[len(phones + names):] == texts[len(phones + names):]


def test_mentions_of_one_person(spark):
    """Invented people: all mentions of one get the same surname and given name, and different people different ones."""
    texts = ["Mrs Anna Lee met Mr Bob Stone. Later Mrs Lee left; Lee's bag stayed. Anna Lee and A. Lee are one, LEE too. But Lee slept.",
             "Dr Anna Lee and Leeds, Leela. Then Anna went. Mrs Bea Lee and Mrs Alma Lee came.",
             "Lee and Anna without a title.", "Frau Dr. Müller-Lüdenscheid kam. Eva Müller-Lüdenscheid ging."]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [r.text for r in surrogates.replace_personal_data(rows, "key").orderBy("doc_id").collect()]
    given, surname = re.match(r"Mrs (\w+) (\w+) met", got[0]).groups()
    bob = re.search(r"Mr \w+ \w+", got[0])[0]
    assert got[0] == (f"Mrs {given} {surname} met {bob}. Later Mrs {surname} left; {surname}'s bag stayed. {given} {surname} and "
                      f"{given[0]}. {surname} are one, {surname.upper()} too. But {surname} slept.")
    others = re.search(r"Mrs (\w+) \w+ and Mrs (\w+) ", got[1]).groups()
    assert got[1] == (f"Dr {given} {surname} and Leeds, Leela. Then {given} went. "
                      f"Mrs {others[0]} {surname} and Mrs {others[1]} {surname} came.")
    assert len({given, *others}) == 3 and not {given, surname, *others} & {"Anna", "Lee", "Bea", "Alma"} and "Stone" not in bob
    assert got[2] == texts[2]
    assert re.fullmatch(r"Frau Dr\. (\w+) kam\. (?!Eva)\w+ \1 ging\.", got[3])
