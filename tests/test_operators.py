"""Distributed operators against brute-force versions on small invented tables."""

import itertools
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from strata.operators.dedup import latest_per_key
from strata.operators.graph import connected_components
from strata.operators import joins
from strata.operators.joins import frequent_values, left_join, lookup_join
from strata.operators.ordering import add_row_number, next_in_group
from strata.operators.pairs import cooccurring_pairs
from conftest import rows


def _keyed_rows(n, seed=3):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        key = rnd.choice(["a", "a", "a", "b", "c", None])  # one key holds about half the rows
        out.append((key, rnd.choice([None, 1, 2, 3, 4]), i, rnd.choice(["x", "y", None])))
    return out


def test_row_number_matches_window(spark):
    df = spark.createDataFrame(_keyed_rows(500), "k string, v int, id long, t string").repartition(5)
    order = [F.col(c).asc_nulls_first() for c in ["k", "v", "id", "t"]]
    got = add_row_number(df, order, "n")
    want = df.select(F.row_number().over(Window.orderBy(*order)).cast("long").alias("n"), *df.columns)
    assert rows(got) == rows(want)
    assert sorted(r["n"] for r in got.collect()) == list(range(1, 501))


def test_next_in_group_matches_lead(spark):
    df = spark.createDataFrame(_keyed_rows(400, 5), "k string, v int, id long, t string").repartition(7)
    order = [F.col("v").asc_nulls_first(), F.col("id").asc_nulls_first()]
    got = next_in_group(df, F.col("k"), order, F.col("v"), "nv")
    want = df.withColumn("nv", F.lead("v").over(Window.partitionBy("k").orderBy(*order)))
    assert rows(got) == rows(want)


def test_latest_per_key_prefers_dates_then_columns(spark):
    data = [(1, "b", "2020-01-01"), (1, "a", "2020-06-01"), (1, "c", None), (2, "z", None), (2, "y", None),
            (None, "n", "2020-01-01"), (3, None, "2021-01-01"), (3, "a", "2021-01-01")]
    df = spark.createDataFrame(data, "id long, name string, d string").withColumn("d", F.col("d").cast("date"))
    got = {r["id"]: (r["name"], str(r["d"])) for r in latest_per_key(df.where("id is not null"), "id", "d").collect()}
    assert got == {1: ("a", "2020-06-01"), 2: ("y", "None"), 3: (None, "2021-01-01")}


@pytest.mark.parametrize("broadcast_limit", ["10mb", "-1"])
def test_left_join_equals_spark_join(spark, broadcast_limit):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    rnd = random.Random(7)
    left = spark.createDataFrame([(rnd.choice([1, 1, 1, 1, 2, 3, None, 9]), i) for i in range(2000)], "k long, i long")
    right = spark.createDataFrame([(1, "one"), (1, "uno"), (2, "two"), (None, "none"), (4, "four")], "rk long, name string")
    got = left_join(left, right, F.col("k"), F.col("rk"))
    want = left.join(right, F.col("k") == F.col("rk"), "left")
    try:
        assert rows(got.select("k", "i", "rk", "name")) == rows(want.select("k", "i", "rk", "name"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_rows_without_a_key_stay_spread(spark):
    left = spark.range(10_000).select(F.lit(None).cast("long").alias("k"), "id")
    right = spark.createDataFrame([(1, "one")], "rk long, name string").hint("shuffle_merge")
    joined = left_join(left, right, F.col("k"), F.col("rk")).groupBy(F.spark_partition_id()).count().collect()
    assert max(r["count"] for r in joined) < 5_000 and sum(r["count"] for r in joined) == 10_000


@pytest.mark.parametrize("block_size", [256, 2])
def test_pairs_match_brute_force(spark, block_size):
    rnd = random.Random(11)
    baskets = [(f"o{rnd.randrange(40)}", rnd.randrange(12)) for _ in range(300)]
    baskets += [("big", p) for p in range(30)]  # one basket much larger than a block
    got = cooccurring_pairs(spark.createDataFrame(baskets, "b string, p long"), "b", "p", block_size=block_size)
    sets = {}
    for b, p in baskets:
        sets.setdefault(b, set()).add(p)
    want = {}
    for items in sets.values():
        for a, c in itertools.combinations(sorted(items), 2):
            want[(a, c)] = want.get((a, c), 0) + 1
    assert {(r[0], r[1]): r[2] for r in got.collect()} == want


def test_connected_components_match_union_find(spark):
    rnd = random.Random(5)
    vertices = list(range(60))
    edges = [(rnd.randrange(60), rnd.randrange(60)) for _ in range(35)] + [(i, i + 1) for i in range(40, 55)]
    parent = {v: v for v in vertices}

    def find(v):
        while parent[v] != v:
            v = parent[v]
        return v
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in vertices:
        groups.setdefault(find(v), []).append(v)
    want = {v: min(g) for g in groups.values() for v in g}
    got = connected_components(spark.createDataFrame([(v,) for v in vertices], "vertex long"),
                               spark.createDataFrame(edges, "src long, dst long"))
    assert {r["vertex"]: r["component"] for r in got.collect()} == want


def test_lines_of_a_frequent_key_are_joined_in_many_tasks(spark):
    lines = spark.range(4000).select("id", F.when(F.col("id") % 2 == 0, 7).when(F.col("id") % 5 > 0, F.col("id")).alias("buyer"))
    buyers = spark.createDataFrame([(7, "a"), (7, "b"), (9, "c"), (None, "d")], "number long, name string")
    frequent, = frequent_values(lines, F.col("buyer"))
    assert frequent == [7]
    joined = left_join(lines, buyers.hint("merge"), F.col("buyer"), F.col("number"), frequent)
    plain = lines.join(buyers, F.col("buyer") == F.col("number"), "left")
    assert rows(joined) == rows(plain) and joined.count() == 6001  # line 7 has this buyer, too
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        tasks = joined.where("buyer = 7").groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert len(tasks) > 4 and max(t["count"] for t in tasks) < 2000


@pytest.mark.parametrize("small", [1, 1000])
def test_lines_meet_a_large_lookup_table_in_parts_of_bounded_size(spark, monkeypatch, small):
    monkeypatch.setattr(joins, "SMALL", small)
    monkeypatch.setattr(joins, "ROWS", 200)
    lines = spark.range(8000).select("id", F.when(F.col("id") % 4 > 0, F.col("id") % 900).alias("buyer"))
    buyers = spark.range(500).select(F.col("id").alias("number"), F.concat(F.lit("n"), "id").alias("name"))
    joined = lookup_join(lines, buyers, F.col("buyer"), F.col("number"))
    assert rows(joined) == rows(lines.join(buyers, F.col("buyer") == F.col("number"), "left"))
    if small == 1:
        tasks = joined.groupBy(F.spark_partition_id()).count().collect()
        assert len(tasks) > 30 and max(t["count"] for t in tasks) < 600


@pytest.mark.parametrize("small", [0, 1000])
def test_a_lookup_computes_only_the_columns_in_use(spark, monkeypatch, small):
    monkeypatch.setattr(joins, "SMALL", small)
    keys = [(None, None), ("o1", 1), ("o1", 1), ("o2", 1), ("o2", 9), (None, 2), ("o3", None)]
    lines = spark.createDataFrame(keys, "number string, buyer long").select("number", "buyer", F.lit("x").alias("kind"), F.sha2("number", 256).alias("seal"))
    buyers = spark.createDataFrame([(1, "a"), (2, "b"), (2, "c"), (None, "d")], "id long, name string")
    joined = lookup_join(lines, buyers, F.col("buyer"), F.col("id"))
    assert rows(joined) == rows(lines.join(buyers, F.col("buyer") == F.col("id"), "left"))
    assert rows(joined.select("buyer", "name")) == [(None, None), (None, None), (1, "a"), (1, "a"), (1, "a"), (2, "b"), (2, "c"), (9, None)]
    assert "sha2" not in joined.select("buyer", "name")._jdf.queryExecution().optimizedPlan().toString()
