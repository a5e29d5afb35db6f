"""Operators checked against brute force on small rows the tests build, including skewed and odd ones."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from blotter.operators.graph import connected_components, star_edges
from blotter.operators.ranking import exact_lower_median, global_row_number


def test_components_on_long_chain_and_star(spark):
    chain = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(60)]
    star = [("hub", f"s{i}") for i in range(40)]
    labels = {r.node: r.label for r in connected_components(spark.createDataFrame(chain + star, "src string, dst string")).collect()}
    assert {labels[f"n{i:03d}"] for i in range(61)} == {"n000"}
    assert {labels[f"s{i}"] for i in range(40)} | {labels["hub"]} == {"hub"}


def test_star_edges_link_each_member_once(spark):
    members = spark.createDataFrame([("g", f"m{i}") for i in range(10)] + [("g", "m0"), ("h", "x")], "grp string, node string")
    edges = star_edges(members, ["grp"]).collect()
    assert sorted((e.src, e.dst) for e in edges) == sorted((f"m{i}", "m0") for i in range(1, 10))


def test_global_row_number_matches_window(spark):
    rnd = random.Random(7)
    # One hot group holding most rows, ties and nulls in the order column.
    rows = [(0 if rnd.random() < 0.7 else rnd.randint(1, 4), rnd.choice([None, *range(50)]), rnd.randint(0, 3))
            for _ in range(3000)]
    df = spark.createDataFrame(rows, "g int, a int, b int")
    order = [F.col("a").asc_nulls_first(), F.col("b")]
    def key(t):
        return tuple((x is None, x) for x in t)

    got = sorted((tuple(r) for r in global_row_number(df, "g", order, "rn", num_partitions=7).collect()), key=key)
    want = sorted((tuple(r) for r in df.withColumn("rn", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
                   .select("g", "a", "b", F.col("rn").cast("bigint")).collect()), key=key)
    assert got == want


def test_exact_lower_median_matches_brute_force(spark):
    rnd = random.Random(3)
    rows = [("hot", rnd.randint(-5000, 20000)) for _ in range(5000)]
    rows += [(None, v) for v in (5, 1, 9, 7)] + [("one", 42)] + [("even", v) for v in (10, 20, 30, 40)]
    rows += [("hot", None)]
    df = spark.createDataFrame(rows, "k string, v bigint")
    got = {(r.k, r.rows, r.median, r.maximum) for r in exact_lower_median(df, ["k"], "v", bucket_width=100).collect()}
    want = set()
    for k in {r[0] for r in rows}:
        vals = sorted(v for kk, v in rows if kk == k and v is not None)
        want.add((k, len(vals), vals[(len(vals) + 1) // 2 - 1], vals[-1]))
    assert got == want
