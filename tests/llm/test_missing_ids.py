"""Rows without an id, and ids that repeat with other texts: nothing crashes and no row is lost."""

import corpus_pipeline
import pytest

from tablewise.llm import multi_index, passages, secrets, simhash, web_archive


@pytest.fixture(scope="module")
def docs(documents, prose):
    shared = prose(70, 120)
    # The password is made up for the test.
    return documents(
        [(1, prose(1, 40)), (1, prose(2, 40)), (None, prose(3, 40)), (None, "my password = hunter2Zq81kfe93 " + prose(4, 30))]
        + [(None, shared), (7, shared), (8, shared), (9, None), (10, ""), (1, prose(1, 40))]
    )


def test_one_document_of_each_group_stays(spark, docs):
    kept = [(r.doc_id, r.text or "") for r in corpus_pipeline.drop_copies(spark, docs, "").collect()]
    texts = {r.text or "" for r in docs.collect()}
    assert len(kept) == len(texts) and {t for _, t in kept} == texts
    assert {r.row + r._id + r._hash for r in corpus_pipeline.drop_copies(spark, docs, "").collect()} == {"xxx"}
    assert {i for i, t in kept if t == ""} == {9} and sum(i is None for i, _ in kept) == 2
    assert simhash.near_duplicate_groups(docs).count() == docs.count()


def test_secrets_without_an_id_are_masked(docs):
    texts = [r.text or "" for r in secrets.mask_secrets(docs).collect()]
    assert len(texts) == docs.count() and not any("hunter2" in t for t in texts)
    assert sum(secrets.MASK in t for t in texts) == 1
    assert {r._doc + r._hash + r.row for r in secrets.mask_secrets(docs).collect()} == {"xxx"}


def test_passages_are_removed_from_documents_without_an_id(docs):
    rows = passages.remove_repeated_passages(docs.where("doc_id is null or doc_id > 1")).collect()
    shared = [r for r in rows if r.n_bytes > 400 and r.n_removed]
    assert len(rows) == 7 and {r.doc_id for r in shared} == {None, 7, 8} and all(r.n_removed == r.n_bytes for r in shared)


def test_vectors_without_an_id_stand_alone(spark):
    rows = [(None, [1.0, 2.0], 0), (None, [1.0, 2.0], 0), (3, [1.0, 2.0], 0), (4, [1.0, 2.0], 0)]
    found = multi_index.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert sorted((r.vec_id or 0, r.n_links, r.component_id or 0, r.kept) for r in found) == [(0, 0, 0, True)] * 2 + [(3, 1, 3, True), (4, 1, 3, False)]


def test_pages_without_an_id_are_archived(spark, tmp_path):
    pages = spark.createDataFrame([(None, "u", "x"), (None, None, None), (5, "u", "x")], "page_id long, url string, html string")
    rows = web_archive.archive_round_trip(pages, f"file://{tmp_path}").collect()
    assert sorted((r.page_id or 0, r.payload_bytes, r.record_type) for r in rows) == [(0, 0, "response"), (0, 1, "response"), (5, 1, "response")]
