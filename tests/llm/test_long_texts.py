"""Personal data in long texts made of one repeated piece."""

from __future__ import annotations

from waitwise.llm.surrogates import replace_personal_data

# Invented texts: what comes first, and what is repeated behind it up to 200,000 characters.
PIECES = [("a@b", ".cc"), ("Mr ", "A. "), ("", "Mr "), ("Mr Smith ", "Smith "), ("Mr Smith ", "von "), ("a@", "b-"), ("+1 ", "555 "),
          ("", "1.2."), ("", "a."), ("Mr ", "O'"), ("Mr ", "A-"), ("Mr Smith. ", "A. "), ("", "1-"), ("Mr ", "Ab "), ("", "0 "), ("", "("),
          ("", "M. "), ("Mr A", "b"), ("a@", "b")]


def test_no_repetition_overflows_a_pattern(spark):
    texts = [first + piece * (200_000 // len(piece)) for first, piece in PIECES]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    found = {r.doc_id: r for r in replace_personal_data(docs, "key").collect()}
    assert len(found) == len(texts)
    # Without an entity the text stays as it is.
    assert all(found[i].text == text for i, text in enumerate(texts) if not found[i].n_entities)
    assert found[0].n_entities == 1 and "Smith" not in found[3].text
