"""CSV, JSON and table round trips on files written here."""

import pytest
from pyspark.sql import functions as F

from tablewise.session import run_folder, unique_name
from tablewise.sources.csv import HeaderMismatchError, read_csv, read_csv_strict, write_csv
from tablewise.sources.landing import list_folder
from tablewise.sources.tables import append_json_lines, read_json_lines, save_parquet_table


def test_blank_token_makes_numbers(spark):
    # Made-up export rows for the test.
    folder = f"{run_folder(spark, 'test_csv')}/export"
    df = spark.createDataFrame([("a", " ", 1), ("b", "12.5", 2)], "k string, total string, n int")
    write_csv(df, folder)
    assert dict(read_csv(spark, folder).dtypes)["total"] == "string"
    typed = read_csv(spark, folder, null_value=" ")
    assert dict(typed.dtypes)["total"] == "double"
    assert sorted((r["k"], r["total"]) for r in typed.collect()) == [("a", None), ("b", 12.5)]


def test_strict_headers_refuse_reordered_files(spark):
    folder = f"{run_folder(spark, 'test_strict')}/landing"
    df = spark.createDataFrame([(1, "x"), (2, "y")], "a int, b string")
    write_csv(df.coalesce(1), folder)
    assert read_csv_strict(spark, folder).count() == 2
    write_csv(df.select("b", "a").coalesce(1), folder, mode="append")
    with pytest.raises(HeaderMismatchError):
        read_csv_strict(spark, folder)
    assert list_folder(spark, folder).where(F.col("path").endswith(".csv")).count() == 2


def test_json_append_twice_doubles_rows(spark):
    folder = f"{run_folder(spark, 'test_json')}/out"
    df = spark.createDataFrame([(1, None), (2, "b")], "a int, b string")
    append_json_lines(df, folder)
    text = spark.read.text(folder).collect()
    assert any(r[0] == '{"a":1}' for r in text)
    append_json_lines(df, folder)
    assert read_json_lines(spark, folder, df.schema).count() == 4


def test_table_save_fails_when_it_exists(spark):
    folder = run_folder(spark, "test_table")
    name = unique_name("t")
    df = spark.createDataFrame([(1,)], "a int")
    assert save_parquet_table(df, name, f"{folder}/{name}").count() == 1
    with pytest.raises(Exception):
        save_parquet_table(df, name, f"{folder}/{name}")


@pytest.mark.parametrize("multiline", [False, True])
def test_strict_headers_look_past_the_first_column(spark, multiline):
    folder = f"{run_folder(spark, 'test_strict')}/landing"
    df = spark.createDataFrame([(1, "x", "p"), (2, "y", "q")], "a int, b string, c string")
    write_csv(df.coalesce(1), folder)
    assert read_csv_strict(spark, folder, multiline=multiline).count() == 2
    write_csv(df.select("a", "c", "b").coalesce(1), folder, mode="append")
    with pytest.raises(HeaderMismatchError, match="a,c,b"):
        read_csv_strict(spark, folder, multiline=multiline)


def test_jobs_need_a_shared_folder():
    from types import SimpleNamespace

    session = SimpleNamespace(conf=SimpleNamespace(get=lambda key, default: default))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        run_folder(session, "job")
