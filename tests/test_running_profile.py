"""The profile kept from sketches of landed files, against exact figures."""

import numpy as np

from tablewise.operators.profile import distinct_counts
from tablewise.operators.running_profile import QUANTILES, profile_parts
from tablewise.plans import profiles
from tablewise.plans.ingest import SOURCE, landed_before, landing_instants, load_listing
from tablewise.plans.loans import load_loans
from tablewise.session import run_folder
from tablewise.sources.landing import files_to_load


def test_each_file_is_read_once_and_errors_stay_within_their_bounds(spark, odd):
    listing, lines, folder = load_listing(spark, odd), load_loans(spark, odd), run_folder(spark, "test_profile")
    asked = []

    def read_files(paths):
        asked.append(paths)
        return lines.where(lines[SOURCE].isin(paths))

    for night in landing_instants(listing, [0.3, 0.6, 1.0]):
        profiles.update_profile(spark, landed_before(listing, night), read_files, folder)
    # What a run that was stopped before its record has left behind.
    profile_parts(lines, SOURCE).write.parquet(f"{folder}/parts/stopped")
    assert profiles.update_profile(spark, listing, read_files, folder) == 0
    used = [r.path for r in files_to_load(listing).collect()]
    assert sorted(p for paths in asked for p in paths) == sorted(used) and 1 < len(asked) <= 3

    got = {r.column: r for r in profiles.read_profile(spark, folder).collect()}
    table = lines.where(lines[SOURCE].isin(used)).toPandas()
    assert set(got) == set(lines.columns)
    for name, row in got.items():
        values = table[name].dropna()
        assert (row.rows, row.missing) == (len(table), len(table) - len(values))
        assert abs(row.distinct - values.nunique()) <= 0.1 * values.nunique()
        if not np.issubdtype(values.dtype, np.number):
            assert row.min is None and row.mean is None and row.p50 is None
            continue
        assert (row.min, row.max) == (values.min(), values.max()) and np.isclose(row["mean"], values.mean())
        for quantile, share in QUANTILES.items():
            value = row[quantile]
            assert (values == value).any()
            assert (values < value).mean() - 0.05 <= share <= (values <= value).mean() + 0.05


def test_instants_that_share_a_wall_clock_time_are_different_values(spark):
    # The two hours of an autumn night that share their wall-clock time in New York.
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = spark.sql("SELECT timestamp_seconds(s) AS at, d, CAST(d AS FLOAT) AS f FROM VALUES (1541309400, 0D), (1541313000, -0D), (NULL, CAST('NaN' AS DOUBLE)) AS t(s, d)")
        assert {r.name: r["distinct"] for r in distinct_counts(rows).collect()} == {"at": 2, "d": 1, "f": 1}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
