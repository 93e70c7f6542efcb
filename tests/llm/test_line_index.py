import hashlib
import tempfile

import numpy as np
import pytest

from tablewise.llm import line_index
from tablewise.llm.cuckoo import CuckooFilter


def key_of(line):
    key = "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\r\x0b\x0c"))
    return key if len(key) >= 20 else None


def without_common_lines(texts, known=None, least=3):
    """Brute force over ``{doc_id: text}``; ``known`` are the documents in the index."""
    holders = {}
    for i, text in (texts if known is None else known).items():
        for line in (text or "").split("\n"):
            holders.setdefault(key_of(line), set()).add(i)
    common = {k: max(v) for k, v in holders.items() if k and len(v) >= least}
    return {i: [line for line in (t or "").split("\n") if common.get(key_of(line), i) == i] for i, t in texts.items()}


@pytest.fixture(scope="module")
def texts(prose):
    shared, footer = prose(1, 9), "Ünïcödé füßnote №"
    rows = {i: f"{prose(i, 9)}\n{shared if i % 3 else '  ' + shared.upper() + chr(9)}\n{prose(i % 7, 8)}" for i in range(1, 40)}
    rows |= {50: None, 51: "", 52: "\n\n", 53: f"{footer * 2}\n{footer}", 54: footer * 2, 55: f"{footer * 2}\n{footer * 2}", 56: footer}
    return rows | {60: "\n".join([shared] * 3000), 61: "exactly twenty chars\n", 62: "exactly twenty chars", 63: "exactly twenty chars"}


def outcome(rows):
    return {r.doc_id: (r.n_lines, r.n_dropped, r.kept_sha256, r.text) for r in rows.collect()}


def expected(texts, known=None):
    kept = {i: "\n".join(lines) for i, lines in without_common_lines(texts, known).items()}
    sizes = {i: (len((t or "").split("\n")), len(without_common_lines(texts, known)[i])) for i, t in texts.items()}
    return {i: (n, n - left, hashlib.sha256(kept[i].encode()).hexdigest(), kept[i]) for i, (n, left) in sizes.items()}


def test_common_lines_stay_only_in_the_last_document(spark, documents, texts):
    index = line_index.LineIndex(spark, tempfile.mkdtemp())
    docs = documents(list(texts.items()))
    index.insert(docs)
    assert outcome(index.drop_repeated_lines(docs)) == expected(texts)
    nothing = docs.where("false")
    assert index.drop_repeated_lines(nothing).count() == 0
    empty = line_index.LineIndex(spark, tempfile.mkdtemp())
    empty.insert(nothing)
    assert {r[1] for r in outcome(empty.drop_repeated_lines(docs)).values()} == {0}


def test_documents_join_and_leave(spark, documents, texts):
    folder = tempfile.mkdtemp()
    parts = [{i: t for i, t in texts.items() if i % 3 == k} for k in range(3)]
    for part in parts:
        line_index.LineIndex(spark, folder).insert(documents(list(part.items())))
    index, docs = line_index.LineIndex(spark, folder), documents(list(texts.items()))
    assert outcome(index.drop_repeated_lines(docs)) == expected(texts)
    index.delete(documents(list(parts[0].items())))
    left = {i: t for i, t in texts.items() if i % 3}
    assert outcome(index.drop_repeated_lines(docs)) == expected(texts, left)
    index.insert(documents(list(parts[0].items())))
    assert outcome(index.drop_repeated_lines(docs)) == expected(texts)


def test_repeated_rows_are_one_document_and_rows_without_an_id_many(spark, documents, prose):
    line = prose(3, 9)
    index = line_index.LineIndex(spark, tempfile.mkdtemp())
    docs = documents([(1, line), (1, line), (None, f"a\n{line}")])
    index.insert(docs)
    assert {r.n_dropped for r in index.drop_repeated_lines(docs).collect()} == {0}
    index.insert(documents([(None, f"b\n{line}")]))
    assert sorted((r.doc_id or 0, r.n_dropped) for r in index.drop_repeated_lines(docs).collect()) == [(0, 1), (1, 0), (1, 0)]


def test_a_filter_forgets_only_removed_keys():
    keys = np.random.default_rng(2).integers(-(2**63), 2**63, 40_000)
    own = CuckooFilter.sized_for(10_000)
    own.add(keys[:30_000])
    assert own.contains(keys[:30_000]).all() and own.contains(keys[30_000:]).mean() < 0.01
    own.remove(keys[:20_000])
    own = CuckooFilter(own.buckets, own.to_bytes())
    assert own.contains(keys[20_000:30_000]).all() and own.contains(keys[:20_000]).mean() < 0.01
    own.remove(keys[20_000:30_000])
    assert not own.slots.any()


def test_lines_are_looked_up_only_where_the_filter_has_them(spark, documents, texts, monkeypatch):
    """Without marks in the filters no line counts as common, whatever the exact table says."""
    monkeypatch.setattr(line_index.LineIndex, "_update_filters", lambda self, changes, filters: self.spark.createDataFrame([], "shard int, buckets int, content binary"))
    index, docs = line_index.LineIndex(spark, tempfile.mkdtemp()), documents(list(texts.items()))
    index.insert(docs)
    assert {r[1] for r in outcome(index.drop_repeated_lines(docs)).values()} == {0}
