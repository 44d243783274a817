"""Token counts against the tokenizer itself, on made-up texts."""

import random

import pytest

from creditflow.llm import jobs, token_counts
from creditflow.llm.pieces import load_tokenizer

PARTS = ["a", "The", "B", "é", "é", "́", "1", "'s", "'", " ", "  ", "\n", "\t", "\x85", "　", "<|endoftext|>", "<|",
         "中", "。", ".", ",", "!?", "Σ", "ß", "İ", "µ", "Ç", "\x1c", "\0", "한", "ᄒ", "ᅡ"]


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer(jobs.tokenizer_file("word_bpe_49k.json"))


def test_spliced_chunks_count_like_the_whole_text(tokenizer):
    draw = random.Random(1)
    for _ in range(3000):
        text = "".join(draw.choices(PARTS, k=draw.randint(0, 60)))
        expected = len(tokenizer.encode(text, add_special_tokens=False))
        assert token_counts.count_in_chunks(tokenizer, text, draw.randint(8, 24), draw.randint(1, 6)) == expected, text
        assert token_counts.TokenCounter(tokenizer)(text) == expected, text


def test_counts_of_a_table(spark, tokenizer):
    texts = [None, "", "one two", "word " * 20_000, "中" * 70_000, "one two", "x" * 1000 + " y" * 40_000]
    docs = spark.createDataFrame([(n, t, 1) for n, t in enumerate(texts)] + [(None, "a", 1)], "doc_id long, text string, n_tokens int")
    found = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(docs, jobs.tokenizer_file("word_bpe_49k.json")).collect()}
    expected = {n: (len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False))) for n, t in enumerate(texts)}
    assert found == expected | {None: (1, 1)}
    assert token_counts.count_tokens(docs.limit(0), jobs.tokenizer_file("word_bpe_49k.json")).count() == 0
