import random
import re
from collections import Counter

import numpy as np
import pytest

from tablewise.llm import collocations


def best_phrases(rows, least, best):
    """Brute force over ``(lang, text)`` rows."""
    result = {}
    for lang in {r[0] or "und" for r in rows}:
        counts = Counter()
        for own, text in rows:
            if (own or "und") == lang:
                lower = "".join(c.lower() if c.isascii() else c for c in text or "")
                for piece in re.split(r"[.,;:!?\n-\r]", lower):
                    words = [w for w in re.split(r"[ \t]+", piece) if w]
                    counts.update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
        total = sum(c for w, c in counts.items() if len(w) == 1)
        frequent = {w: c for w, c in counts.items() if len(w) > 1 and c >= least}
        rows_ = []
        for w, a in frequent.items():
            inside = lambda x: len(x) > len(w) and any(x[i : i + len(w)] == w for i in range(len(x) - len(w) + 1))
            if not any(c >= a and inside(x) for x, c in frequent.items()):
                cuts = [(1000 * a * total // (counts[w[:k]] * counts[w[k:]]), k) for k in range(1, len(w))]
                score, k = min(cuts)
                rows_.append((-score, -a, " ".join(w).encode(), counts[w[:k]], counts[w[k:]], total))
        result[lang] = [(p.decode(), -a, l, r, n, -score) for score, a, p, l, r, n in sorted(rows_)[:best]]
    return {lang: found for lang, found in result.items() if found}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    words = ["Red", "red", "fox", "the", "big", "de la", "Été", "été", "x1", "of"]
    phrases = ["the big red fox", "kind of", "x1 x1 x1 x1", "in the name of love"]
    texts = [
        (rng.choice(["en", "fr", None, "und"]), " ".join(rng.choice(words if rng.random() < 0.7 else phrases) + rng.choice(["", "", "", ",", "\n", "\t", "."]) for _ in range(60)))
        for _ in range(150)
    ]
    return texts + [("en", None), ("en", ""), ("de", "..."), ("fr", "x1 " * 30_000), *texts[:3]]


@pytest.mark.parametrize("ranked", [1 << 20, 6, 1])
def test_collocations_match_brute_force(spark, rows, ranked):
    """Also where only a few words and phrases are ranked and the others are counted by their text."""
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "lang string, text string, n int, phrase int").repartition(3)
    got = {}
    for r in collocations.find_collocations(docs, 20, best=40, ranked=ranked).orderBy("lang", "rank").collect():
        got.setdefault(r.lang, []).append((r.phrase, r.a, r.l, r.r, r.n, r.score))
        assert r["rank"] == len(got[r.lang])
    assert got == best_phrases(rows, 20, 40)


def test_no_documents_have_no_collocations(spark):
    assert collocations.find_collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_crowded_and_thin_tiles_count_alike():
    rng = np.random.default_rng(1)
    first = np.concatenate([rng.integers(0, 900, 200_000), rng.integers(0, 5000, 3000)])
    second = np.concatenate([rng.integers(1024, 1100, 200_000), rng.integers(0, 5000, 3000)])
    found = Counter()
    for cells, counts in collocations.count_cells(first, second):
        found.update(dict(zip(cells.tolist(), counts.tolist())))
    assert found == Counter((first << 32 | second).tolist())
