"""The job registry and the SQL functions."""

from tablewise.functions.sql import register_sql_functions
from tablewise.jobs import all_jobs


def test_every_job_is_callable():
    jobs = all_jobs()
    assert len(jobs) >= 70
    assert all(callable(f) for f in jobs.values())


def test_trimperct_in_sql(spark):
    register_sql_functions(spark)
    row = spark.sql("SELECT trimperct('%1%2%%') AS a, trimperct(NULL) AS b, CAST(trimperct('13.56%') AS DOUBLE) AS c").collect()[0]
    assert (row["a"], row["b"], row["c"]) == ("1%2", None, 13.56)
