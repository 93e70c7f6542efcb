"""A merge into a bucketed table writes only the buckets it changes."""

import glob
import random
from collections import Counter

from tablewise.session import run_folder
from tablewise.sources.buckets import BUCKETS, PIECES, merge_buckets, read_buckets

SCHEMA = "key string, at int, value string, bucket string"


def files_of(path, like):
    return {f.rsplit("/", 1)[0]: f for f in read_buckets(path, like).inputFiles()}


def test_merges_in_any_order_keep_the_newest_row_of_each_key(spark):
    rng = random.Random(3)
    rows = [(rng.choice([None, *map(str, range(60))]), at, f"v{at}", "x") for at in range(400)]
    newest = {key: (key, at, value, other) for key, at, value, other in rows}
    for order in (rows, rows[::-1]):
        path = run_folder(spark, "test_buckets")
        for k in range(0, 400, 100):
            merge_buckets(path, spark.createDataFrame(order[k : k + 100], SCHEMA), ["key"], ["at"], buckets=8)
        got = read_buckets(path, spark.createDataFrame([], SCHEMA))
        assert {r.key: tuple(r) for r in got.collect()} == newest


def test_untouched_buckets_keep_their_files_and_a_stopped_merge_changes_nothing(spark, monkeypatch):
    path = run_folder(spark, "test_buckets")
    table = lambda rows: spark.createDataFrame(rows, "key long, at int")
    like = table([])
    assert read_buckets(path, like).count() == 0 and merge_buckets(path, like, ["key"], ["at"]) == []
    merge_buckets(path, table([(k, 1) for k in range(500)]), ["key"], ["at"], buckets=16)
    before = files_of(path, like)
    assert len(before) == 16
    # Older and equal rows write nothing; one newer row writes one bucket.
    assert merge_buckets(path, table([(7, 1), (8, 0)]), ["key"], ["at"], buckets=16) == []
    [changed] = merge_buckets(path, table([(7, 2), (8, 0)]), ["key"], ["at"], buckets=16)
    after = files_of(path, like)
    assert len(set(before) & set(after)) == 15 and not any(f.endswith(f"_bucket={changed}") for f in set(before) & set(after))
    assert read_buckets(path, like).count() == 500 and read_buckets(path, like).where("at = 2").count() == 1
    # The merge stops after its files are written, before they are recorded.
    monkeypatch.setattr(type(spark), "createDataFrame", lambda *args, **kwargs: 1 / 0)
    rows = spark.range(10).selectExpr("id AS key", "9 AS at")
    try:
        merge_buckets(path, rows, ["key"], ["at"], buckets=16)
    except ZeroDivisionError:
        pass
    monkeypatch.undo()
    assert files_of(path, like) == after
    merge_buckets(path, rows, ["key"], ["at"], buckets=16)
    assert read_buckets(path, like).where("at = 9").count() == 10


def test_a_merge_keeps_no_second_copy_of_its_rows_and_a_tie_keeps_the_stored_row(spark):
    path = run_folder(spark, "test_buckets")
    table = lambda at, value: spark.createDataFrame([(k, at, value) for k in range(50)], "key long, at int, value string")
    merge_buckets(path, table(1, "first"), ["key"], ["at"])
    kept = lambda: set(glob.glob(f"{spark.conf.get('spark.checkpoint.dir')}/*/rdd-*"))
    before = kept()
    merge_buckets(path, table(1, "tie").unionByName(table(2, "newer").where("key < 5")), ["key"], ["at"])
    assert kept() == before
    values = {r.key: r.value for r in read_buckets(path, table(0, "")).collect()}
    assert values == {k: "newer" if k < 5 else "first" for k in range(50)}


def test_each_piece_of_a_bucket_is_written_by_a_task_of_its_own(spark):
    path, rows = run_folder(spark, "test_buckets"), spark.range(20_000).selectExpr("id AS key", "1 AS at")
    merge_buckets(path, rows, ["key"], ["at"])
    files = Counter(f.rsplit("/", 1)[0] for f in read_buckets(path, rows).inputFiles())
    # With more than 200 tasks the shuffle would sort, and spill, all rows before it writes them.
    assert list(files.values()) == [PIECES] * BUCKETS and PIECES * BUCKETS <= 200


def test_a_merge_does_not_go_over_the_rows_it_wrote(spark, monkeypatch):
    path, rows = run_folder(spark, "test_buckets"), spark.range(1000).selectExpr("id AS key", "1 AS at")
    # Before the first merge there is no log and no stored row, so nothing is left to fetch.
    monkeypatch.setattr(type(rows), "collect", lambda self: 1 / 0)
    changed = merge_buckets(path, rows, ["key"], ["at"], buckets=16)
    monkeypatch.undo()
    assert changed == list(range(16)) and read_buckets(path, rows).count() == 1000


def test_a_merge_tells_missing_order_values_from_missing_rows(spark):
    path = run_folder(spark, "test_buckets")
    table = lambda rows: spark.createDataFrame(rows, "key string, at int, file string")
    merge_buckets(path, table([("a", None, None), ("a", None, None), (None, None, "f")]), ["key"], ["at", "file"], buckets=4)
    # The same rows again are not newer; a new key without order values is still added.
    assert merge_buckets(path, table([("a", None, None), (None, None, "f")]), ["key"], ["at", "file"], buckets=4) == []
    assert merge_buckets(path, table([("b", None, None), ("b", None, None), ("a", None, None)]), ["key"], ["at", "file"], buckets=4)
    got = {tuple(r) for r in read_buckets(path, table([])).collect()}
    assert got == {("a", None, None), ("b", None, None), (None, None, "f")}
