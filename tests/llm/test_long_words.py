"""Words of any length encode as the tokenizer library does, in time that grows little faster than the word."""

import os
import random
import time

import pytest
from tokenizers import Tokenizer

from sweepframe.llm import word_bpe
from sweepframe.llm.word_bpe import WordBpe

WORD_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def coder():
    with open(WORD_BPE, encoding="utf-8") as file:
        return WordBpe(file.read())


def test_long_words_equal_the_library(coder):
    rng = random.Random(8)
    library = Tokenizer.from_file(WORD_BPE)
    words = ["a" * n for n in (1023, 1025, 100_001)] + ["".join(rng.choices(letters, k=n)) for letters, n in [("ab", 3000), ("etaoin", 20_000), ("abcdefghijklmnopqrstuvwxyz", 1_000_000)]]
    began = time.process_time()
    found = coder.encode(words)
    assert time.process_time() - began < 60
    for word, own in zip(words, found):
        assert own.ids.split() == [str(i) for i in library.encode(word, add_special_tokens=False).ids]


def test_both_ways_of_merging_agree(coder, monkeypatch):
    assert coder.in_order
    rng = random.Random(9)
    words = ["".join(rng.choices("thein", k=rng.randint(1, 60))) for _ in range(400)]
    want = coder.encode(words)
    monkeypatch.setattr(word_bpe, "LONG_WORD", 1)
    coder.words.clear()
    assert coder.encode(words) == want
