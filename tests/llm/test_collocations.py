"""Phrase mining against a brute-force count, on made-up texts."""

import re
from collections import Counter

import numpy as np
import pytest

from creditflow.llm import collocations


def mined(rows, least, top):
    """Every definition applied word for word."""
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i: i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    found = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    inside = {(p[0], *p[i: j]) for p, a in found.items() for i in range(1, len(p)) for j in range(i + 2, len(p) + 1)
              if j - i < len(p) - 1 and counts[(p[0], *p[i: j])] == a}
    rows = []
    for (lang, *words), a in found.items():
        if (lang, *words) in inside:
            continue
        cuts = [(1000 * a * totals[lang] // (counts[(lang, *words[:k])] * counts[(lang, *words[k:])]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        rows.append((lang, -score, -a, " ".join(words).encode(), counts[(lang, *words[:k])], counts[(lang, *words[k:])]))
    ranks, result = Counter(), []
    for lang, score, a, phrase, left, right in sorted(rows):
        ranks[lang] += 1
        if ranks[lang] <= top:
            result.append((lang, ranks[lang], phrase.decode(), -a, left, right, totals[lang], -score))
    return result


@pytest.fixture(scope="module")
def rows():
    random = np.random.default_rng(4)
    words = ["New", "york", "city", "é", "of", "the", "a", "b\x00", "\xa0", "中", "x1"]
    made = []
    for n in range(300):
        text = "".join(random.choice(words) + random.choice([" ", " ", " ", "  ", "\t", ", ", "\n", "."]) for _ in range(random.integers(0, 40)))
        made.append((["en", "de", None][n % 3], text + "in new York city. " * int(n % 4 == 0)))
    return made + [("en", None), ("en", ""), ("fr", "..."), ("en", "the the the the the the")] + made[:20]


@pytest.mark.parametrize("mining", [{}, {"sample": 0.02, "slack": 3.0, "seed": 3}])
def test_mining_equals_counting_everything(spark, rows, mining):
    docs = spark.createDataFrame([(*r, 1, "x", 2) for r in rows], "lang string, text string, n int, phrase string, size int").repartition(3)
    found = collocations.mine_collocations(docs, least=12, top=40, **mining).collect()
    assert sorted(map(tuple, found)) == sorted(mined(rows, 12, 40))


def test_long_texts_are_cut_where_phrases_end():
    text = b"One two. three  four five,six"
    whole, cut = (sum(collocations.phrase_runs(text, most), []) for most in (1000, 3))
    strip = lambda words: b" ".join(words).replace(b"\xff \xff", b"\xff")
    assert strip(whole) == strip(cut) == b"one two \xff three four five \xff six \xff"


def test_no_texts(spark):
    assert collocations.mine_collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
