"""Monthly revisions and estimates of recent days, on made-up incidents and on the stored tables."""

import datetime as dt
import random

import pytest

import oracle
from blotter.plans.revisions import count_revisions, known_counts, nowcast, recent_days_nowcast

DAY = dt.date(2024, 3, 1)


def days(*numbers):
    return [DAY + dt.timedelta(n) for n in numbers]


def test_revisions_count_ids_entering_and_leaving_a_month(spark):
    a, b, c, d = run_days = days(0, 1, 2, 5)
    rows = [("1", "2024-01", a, b), ("1", "2024-01", b, None),  # stays over two downloads, repeated row
            ("1", "2024-01", b, None),
            ("2", "2024-01", a, b), ("2", "2024-02", b, d), ("2", "2024-01", d, None),  # moves to another month and back
            ("3", "2024-02", a, c)]  # deleted on the third run day
    frame = spark.createDataFrame(rows, "ID string, month string, run_day date, replaced_on date")
    got = {(r["run_day"], r["month"]): tuple(r)[2:] for r in count_revisions(frame, run_days).collect()}
    assert got == {(a, "2024-01"): (2, 2, 0), (b, "2024-01"): (1, 0, 1), (c, "2024-01"): (1, 0, 0), (d, "2024-01"): (2, 1, 0),
                   (a, "2024-02"): (1, 1, 0), (b, "2024-02"): (2, 1, 0), (c, "2024-02"): (1, 0, 1), (d, "2024-02"): (0, 0, 1)}
    assert count_revisions(frame.limit(0), run_days).count() == count_revisions(frame.limit(0), []).count() == 0


def test_nowcast_adds_what_is_reported_late(spark):
    # 40 made-up incidents a day; each is reported after a delay of one to six days.
    draw, run_days = random.Random(3), days(0, 1, 3, 5, 7, 9, 11, 30)
    reported = [(f"{n}-{i}", DAY + dt.timedelta(n), draw.choice([1, 1, 2, 3, 6])) for n in range(-40, 30) for i in range(40)]
    rows = [(i, day, run, later) for run, later in zip(run_days, [*run_days[1:], None])
            for i, day, delay in reported if day + dt.timedelta(delay) <= run]
    frame = spark.createDataFrame(rows, "ID string, day date, run_day date, replaced_on date")
    counts = known_counts(frame, run_days[:-1])
    found = nowcast(counts, run_days[-2]).collect()
    assert sorted((run_days[-2] - r["day"]).days for r in found) == list(range(1, 8))
    before, after = (sum((r[c] - 40) ** 2 for r in found) for c in ("reported", "estimate"))
    assert after < before / 4


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_earlier_week_is_estimated_well(spark, sf):
    rows = recent_days_nowcast(spark, oracle.data_root(sf)).collect()
    assert len(rows) == 14 and all(r["estimate"] >= r["reported"] for r in rows)
    blind = [r for r in rows if r["reported_later"] is not None]
    off = [sum((r[c] - r["reported_later"]) ** 2 for r in blind) for c in ("reported", "estimate")]
    print(sf, off)
    assert len(blind) == 7 and off[1] <= off[0] / 2 + 2 * len(blind)
