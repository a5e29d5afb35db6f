"""Sketch-based queries within their stated error, against exact DuckDB statements."""

import oracle

from blotter.plans import analytics, downloads

ROOTS = ["sf0.01", "odd"]


def _exact(con, sql):
    return con.execute(sql).fetchall()


def test_approx_distinct_cases(spark):
    for sf in ROOTS:
        root = oracle.data_root(sf)
        want = dict(_exact(oracle.duck(root), analytics.APPROX_DISTINCT_CASES_BY_AREA_SQL))
        got = {r.COMMUNITY: r.approx_cases for r in analytics.approx_distinct_cases_by_area(spark, root).collect()}
        assert set(got) == set(want)
        for k, exact in want.items():
            assert got[k] == exact if exact < 100 else abs(got[k] - exact) <= 0.05 * exact


def test_report_lag_quantiles_within_five_percent(spark):
    for sf in ROOTS:
        root = oracle.data_root(sf)
        want = {r[0]: r[1:] for r in _exact(oracle.duck(root), downloads.REPORT_LAG_QUANTILES_SQL)}
        got = {r.feed: (r.rows, r.p50, r.p90, r.p99) for r in downloads.report_lag_quantiles(spark, root).collect()}
        assert set(got) == set(want)
        for feed, (n, *qs) in want.items():
            assert got[feed][0] == n
            for g, w in zip(got[feed][1:], qs):
                assert abs(g - w) <= 0.05 * abs(w)


def test_approx_top_streets_band(spark):
    for sf in ROOTS:
        root = oracle.data_root(sf)
        con = oracle.duck(root)
        counts = dict(con.execute("""
            WITH """ + downloads.CURRENT_RUNS_SQL + """,
            s AS (SELECT substr(block, strpos(block, ' ') + 1) AS street, id FROM current_rows WHERE strpos(block, ' ') > 0)
            SELECT street, count(DISTINCT id) FROM s GROUP BY street""").fetchall())
        total = con.execute("WITH " + downloads.CURRENT_RUNS_SQL + """
            SELECT count(DISTINCT id) FROM current_rows WHERE strpos(block, ' ') > 0""").fetchone()[0]
        got = {r.street: r.approx_incidents for r in downloads.approx_top_streets(spark, root).collect()}
        for street, n in counts.items():
            if n >= 0.01 * total:
                assert street in got and abs(got[street] - n) <= 0.05 * n
            if n < 0.008 * total:
                assert street not in got
