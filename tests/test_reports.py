"""Profiles and forecasts on small rows with results worked out by hand."""

import datetime as dt

from blotter.plans.forecast import weekly_forecast
from blotter.plans.profile import column_profile


def test_profile_counts_nulls_blanks_and_the_smallest_top_value(spark):
    rows = spark.createDataFrame(
        [(1, "b", None), (1, "a", None), (1, "b", None), (1, "a", None), (1, " \t", None), (1, "", None), (1, None, None),
         (2, "A", "x")], "run_id long, p string, q string")
    names = ("run_id", "column_name", "rows", "nulls", "blanks", "distinct_values", "top_value", "top_rows")
    found = {tuple(r) for r in column_profile(rows, "run_id", ["p", "q"]).select(*names).collect()}
    assert found == {(1, "p", 7, 1, 2, 4, "a", 2), (1, "q", 7, 7, 0, 0, None, 0),
                     (2, "p", 1, 0, 0, 1, "A", 1), (2, "q", 1, 0, 0, 1, "x", 1)}


def test_forecast_is_the_mean_of_the_weeks_before(spark):
    last = dt.date(2024, 3, 31)
    ago = [0, 0, 6, 7, 28, 29, 83, 84]  # days; weeks 0, 0, 0, 1, 4, 4, 11 and 12
    rows = [(str(i % 7), None, last - dt.timedelta(days=n)) for i, n in enumerate(ago)]
    rows.append(("0", None, last))  # the same incident twice in a week counts once
    rows.append(("9", "OLD", last - dt.timedelta(days=400)))
    table = spark.createDataFrame(rows, "ID string, COMMUNITY string, day date")
    found = {(r[0], (r[1] - last).days): (r[2], r[3]) for r in weekly_forecast(table, last).collect()}
    assert found == {(None, 1): (None, 6 / 8), (None, -6): (3, 3 / 8), (None, -13): (1, 3 / 8), (None, -20): (0, 3 / 8),
                     (None, -27): (0, 3 / 8), **{("OLD", d): (0, 0.0) for d in (-6, -13, -20, -27)}, ("OLD", 1): (None, 0.0)}
