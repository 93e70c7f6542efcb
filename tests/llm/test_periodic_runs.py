import numpy as np

from tablewise.llm import periodic_runs


def all_runs(words, least):
    """Brute force: for each period, the longest stretches in which words that far apart are equal."""
    found = {}
    for p in range(1, len(words) // 2 + 1):
        same = [words[i] == words[i + p] for i in range(len(words) - p)] + [False]
        start = 0
        for i, equal in enumerate(same):
            if not equal:
                size = i - start + p
                if i > start and size >= max(least, 2 * p):
                    found.setdefault((start, size), p)
                start = i + 1
    return sorted((start, size, p) for (start, size), p in found.items())


def test_runs_match_brute_force():
    rng = np.random.default_rng(0)
    for k in range(1500):
        words = rng.integers(0, rng.integers(1, 4), rng.integers(0, 80))
        if k % 3 == 0 and len(words) > 6:
            period, a = rng.integers(1, len(words) // 2), rng.integers(0, len(words) // 2)
            words[a:] = words[a:][np.arange(len(words) - a) % period]
        least = (12, 2, 5)[k % 3]
        got = sorted(map(tuple, periodic_runs.find_runs(words, least).tolist()))
        assert got == all_runs(words.tolist(), least), words.tolist()


def test_repeated_stretches_are_collapsed(documents, prose):
    rows = [(i, f"{prose(i, i)}  {(prose(i + 50, 5) + chr(9)) * (i % 4)}{prose(i, 3)}") for i in range(1, 30)]
    rows += [(40, None), (41, ""), (42, " \n "), (43, "no " * 50_000), (44, "a b " * 6), (44, "a b " * 6), (45, "A b a B " * 3)]
    got = {r.doc_id: r for r in periodic_runs.collapse_runs(documents(rows)).collect()}
    for i, text in rows:
        words = (text or "").split()
        runs = [(0, 50_000, 1)] if i == 43 else all_runs(words, 12)
        gone = {k for start, size, p in runs for k in range(start + p, start + size)}
        assert sorted(map(tuple, got[i].runs)) == runs
        assert [r.start for r in got[i].runs] == sorted(r.start for r in got[i].runs)
        assert got[i].text == " ".join(w for k, w in enumerate(words) if k not in gone)
    assert len(got[3].runs) == 1 and got[43].text == "no" and got[44].text == "a b"
    longest = {r.doc_id: r for r in periodic_runs.summarise_runs(periodic_runs.collapse_runs(documents(rows))).collect()}
    assert (longest[44].start, longest[44].length, longest[44].period, longest[44].exponent_milli) == (0, 12, 2, 6000)
    assert longest[40].n_runs == 0 and longest[40].period is None and longest[40].runs_sha256 and longest[40].collapsed_sha256
    assert periodic_runs.collapse_runs(documents(rows).where("false")).count() == 0
