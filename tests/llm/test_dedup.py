import hashlib

import numpy as np
import xxhash

from tablewise.llm import multi_index, passages, simhash


def smallest_reachable(ids, linked):
    """Brute-force components: the smallest id reachable from each."""
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if linked(a, b) and label[a] != label[b]:
                    label[a] = label[b] = min(label[a], label[b])
                    changed = True
    return label


def simhash_of(text):
    words = (text or "").lower().split()
    grams = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(grams))


def test_simhash_groups_match_all_pairs(documents, prose):
    base = prose(1, 800)
    rows = [(i, prose(i + 10, 60)) for i in range(10, 40)] + [(2, base), (5, base + " end"), (7, base), (50, base.replace("a", "e", 2))]
    rows += [(60, None), (61, ""), (62, " \t\n"), (63, "one"), (64, "One"), (65, "word " * 30_000)]
    got = {r.doc_id: r for r in simhash.near_duplicate_groups(documents(rows)).collect()}
    prints = {i: simhash_of(t) for i, t in rows}
    assert {i: r.fingerprint % 2**64 for i, r in got.items()} == prints
    expected = smallest_reachable(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    assert {i: r.component_id for i, r in got.items()} == expected
    assert expected[7] == 2 and expected[62] == 60


def test_simhash_of_no_documents(documents):
    assert simhash.near_duplicate_groups(documents([(1, "a")]).where("false")).count() == 0


def test_vantage_trees_lose_no_near_pair(spark):
    from tablewise.llm.vantage import near_links
    from tablewise.operators.components import connected_components

    rng = np.random.default_rng(3)
    centres = rng.integers(0, 2**63, 300, dtype=np.uint64)
    values = {int(c) for c in centres}
    for c in centres.tolist():
        for _ in range(3):
            values.add(c ^ sum(1 << int(b) for b in rng.choice(63, rng.integers(1, 5), replace=False)))
    values = sorted(values)
    table = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    got = {r.node: r.component for r in connected_components(near_links(table, sample_rows=400, leaf_rows=20)).collect()}
    array = np.array(values, np.uint64)
    near = np.bitwise_count(array[:, None] ^ array[None]) <= 3
    label = np.arange(len(array))
    for _ in range(20):
        label = np.where(near, label[None], len(array)).min(axis=1)
    assert {v: got.get(v, v) for v in values} == {v: values[k] for v, k in zip(values, label)}


def test_vector_groups_match_brute_force(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(60, 16))
    rows = [(i, v.tolist(), i % 3) for i, v in enumerate(np.concatenate([base, base + rng.normal(size=base.shape) * 0.04]))]
    rows += [(200 + i, rows[0][1], 0) for i in range(5)] + [(300, rows[0][1], None), (301, None, 0), (302, [0.0] * 16, 0)]
    rows += [(303, [float("nan")] + [1.0] * 15, 0), (304, [None] + [1.0] * 15, 0), (305, [1.0, 2.0], 0), (306, [1.0, 2.0], 0), (307, [], 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r for r in multi_index.near_duplicate_vectors(table, cell_rows=5).collect()}

    def usable(row):
        return row[2] is not None and row[1] and None not in row[1] and np.isfinite(row[1]).all() and any(row[1])

    vectors = {r[0]: (np.array(r[1]) / np.linalg.norm(r[1]), r[2]) for r in rows if usable(r)}

    def linked(a, b):
        if a == b or a not in vectors or b not in vectors or len(vectors[a][0]) != len(vectors[b][0]):
            return False
        return vectors[a][1] == vectors[b][1] and vectors[a][0] @ vectors[b][0] >= 0.98

    ids = [r[0] for r in rows]
    links = {a: sum(linked(a, b) for b in ids) for a in ids}
    found = sum(r.n_links for r in got.values())
    assert found >= 0.9 * sum(links.values()) and all(got[i].n_links <= links[i] for i in ids)
    if found == sum(links.values()):
        assert {i: r.component_id for i, r in got.items()} == smallest_reachable(ids, linked)
    assert all(got[i].n_links == 0 and got[i].kept for i in (300, 301, 302, 303, 304, 307))
    assert multi_index.near_duplicate_vectors(table.where("false")).count() == 0


def without_repeats(texts, length=400):
    """Brute force: count every string of the length, then drop the bytes that repeated ones cover."""
    seen = {}
    for text in texts.values():
        for p in range(len(text) - length + 1):
            seen[text[p : p + length]] = seen.get(text[p : p + length], 0) + 1
    kept = {}
    for i, text in texts.items():
        gone = np.zeros(len(text) + 1, bool)
        for p in range(len(text) - length + 1):
            if seen[text[p : p + length]] > 1:
                gone[p : p + length] = True
        runs = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        kept[i] = (len(text), int(gone.sum()), runs, bytes(np.frombuffer(text, np.uint8)[~gone[:-1]]))
    return kept


def test_repeated_passages_match_brute_force(documents, prose):
    passage, other = prose(1, 90), prose(2, 200)
    rows = [(i, f"{prose(i, 30 + i)} {passage} {prose(i + 100, 20)}") for i in range(3, 12)]
    rows += [(20, other), (21, other[:-300] + "é" + other[-300:]), (22, "ab" * 700), (23, None), (24, ""), (25, other[:399])]
    rows += [(26, other[7:407]), (27, prose(9, 400) + other[:500] + other[:450]), (28, "\n".join(["same line of text"] * 60))]
    got = {r.doc_id: r for r in passages.remove_repeated_passages(documents(rows)).collect()}
    for i, (size, removed, spans, kept) in without_repeats({i: (t or "").encode() for i, t in rows}).items():
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans, bytes(got[i].content)) == (size, removed, spans, kept), i
        assert got[i].kept_sha256 == hashlib.sha256(kept).hexdigest()
    assert passages.remove_repeated_passages(documents(rows).where("false")).count() == 0


def test_grams_with_many_surroundings_are_counted_string_by_string(documents, prose, monkeypatch):
    monkeypatch.setattr(passages, "INDEXED_KINDS", 3)
    passage = prose(1, 120)
    rows = [(i, f"{prose(i, 80)} {passage[i:]} {prose(i % 4, 90)}") for i in range(12)] + [(20, passage[:450]), (21, passage[:450]), (22, None)]
    got = {r.doc_id: r for r in passages.remove_repeated_passages(documents(rows)).collect()}
    for i, (size, removed, spans, kept) in without_repeats({i: (t or "").encode() for i, t in rows}).items():
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans, bytes(got[i].content)) == (size, removed, spans, kept), i


def test_vectors_of_every_length_are_searched(spark):
    rng = np.random.default_rng(3)
    rows = []
    for length, number in ((16, 60), (8, 20), (1, 2)):
        for vector in np.abs(rng.normal(size=(number, length))) if length == 1 else rng.normal(size=(number, length)):
            rows.append((len(rows), vector.tolist(), "a"))
            rows.append((len(rows), (vector * 2 + 1e-4).tolist(), "a"))
    found = multi_index.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string")).collect()
    group = {r.vec_id: r.component_id for r in found}
    assert len(found) == len(rows) and all(group[i] == group[i + 1] for i in range(0, len(rows), 2))
    assert {group[i] for i in range(160, 164)} == {160}
