"""Ids put together word by word are those of the tokenizers library for the whole text."""

import os

import pytest
from tokenizers import Tokenizer

from waitwise.llm.token_files import WordIds

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("text", [
    "", " \n ", "Plain words and MORE words", "déjà vu, naïve! Élan ÀÉ straße ÿ þorn", "3×4÷2 a÷b é×é",
    "don't we'll été's l'été it's!'s", "été café́", "x<|endoftext|>y <|ENDOFTEXT|> <|", "a1b2 été2 été-là", "日本語 éа İΣ",
    "é" * 3000 + " " + "ab" * 3000,
])
def test_words_give_the_ids_of_the_text(text):
    with open(FILE, "rb") as f:
        words = WordIds(f.read())
    expected = Tokenizer.from_file(FILE).encode(text, add_special_tokens=False).ids
    assert words.text(text.encode()).tolist() == expected
    assert words.text(text.encode()).tolist() == expected  # from memory
