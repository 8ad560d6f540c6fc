"""Live gold names, customer records merged per person, column profiles and purchase forecasts, worked out by hand.

All records are made up for the tests.
"""

import datetime as dt

import pytest

from strata.plans import profiling, repeat_purchases
from strata.plans.warehouse import Warehouse
from strata.schemas import BRONZE, SILVER, TABLE_ORDER

from conftest import AS_OF, rows


def day(text):
    return dt.date.fromisoformat(text)


def sale(customer, order, date, amount=10):
    return (order, "P1", customer, date and day(date), None, None, amount, 1, amount, None)


def test_published_names_follow_silver_only_when_asked(spark, scratch):
    def bronze(*names):
        tables = {t: spark.createDataFrame([], schema) for t, schema in BRONZE.items()}
        tables["crm_cust_info"] = spark.createDataFrame([(k, f"CU{k}", n, "x", "S", "F", day("2024-01-01")) for k, n in enumerate(names)], BRONZE["crm_cust_info"])
        return tables

    shown = lambda: [r[0] for r in spark.table("gold.dim_customers").orderBy("customer_key").select("first_name").collect()]
    wh = Warehouse(spark, str(scratch / "it's live"))
    other = Warehouse(spark, str(scratch / "not_live"))
    for w in (wh, other):
        w.load_silver(bronze("Ann"), AS_OF, gold_next=True)
        w.load_gold({t: w.read("silver", t) for t in TABLE_ORDER})
    wh.publish_gold_views()
    wh.load_silver(bronze("Bob"), AS_OF)
    assert shown() == ["Ann"]
    wh.publish_gold_views(follow=True)
    wh.load_silver(bronze("Cid", "Dan"), AS_OF)
    assert shown() == ["Cid", "Dan"]
    other.load_silver(bronze("Eve"), AS_OF)
    assert shown() == ["Cid", "Dan"]


def test_profile_of_padded_blank_missing_and_typed_values(spark):
    table = spark.createDataFrame([(9, " a", dt.datetime(2024, 1, 2, 3, 4, 5, 600)), (-10, "a", dt.datetime(2024, 1, 2)), (9, "  ", None), (None, None, None)],
                                  "n int, t string, at timestamp_ntz")
    got = rows(profiling.profile_columns({"some": table, "none": table.limit(0)}))
    assert got == [
        ("none", 1, "n", 0, 0, 0, 0, 0, None, None), ("none", 2, "t", 0, 0, 0, 0, 0, None, None), ("none", 3, "at", 0, 0, 0, 0, 0, None, None),
        ("some", 1, "n", 4, 1, 0, 0, 2, "-10", "9"), ("some", 2, "t", 4, 1, 1, 2, 3, "  ", "a"),
        ("some", 3, "at", 4, 2, 0, 0, 2, "2024-01-02 00:00:00", "2024-01-02 03:04:05")]


def test_profiled_values_move_without_the_names_of_their_column(spark):
    plan = profiling.profile_columns({"some": spark.range(5)})._jdf.queryExecution().executedPlan().toString()
    moved = [line for line in plan.splitlines() if "hashpartitioning" in line]
    assert moved and not any("column_name" in line for line in moved)


def test_forecast_uses_no_line_of_its_own_period(spark):
    today = day("2024-12-31")
    past = today - dt.timedelta(90)
    regular = [sale(c, f"SO{c}-{k}", str(today - dt.timedelta(20 + 45 * k))) for c in range(40) for k in range(20)]
    once = [sale(c, f"SO{c}", "2022-06-01") for c in range(100, 140)]
    table = lambda lines: spark.createDataFrame(lines, SILVER["crm_sales_details"])
    forecast = lambda lines: {(r.cst_id, r.period_start): r for r in repeat_purchases.repeat_purchase_forecast(table(lines), today).collect()}
    got = forecast(regular + once + once + [sale(7, "SO7", None), sale(None, "SO8", "2024-01-01")])
    assert len(got) == 160 and all(r.bought is None for (_, start), r in got.items() if start == today)
    assert {r.bought for (c, start), r in got.items() if start == past and c < 100} == {True}
    assert {r.bought for (c, start), r in got.items() if start == past and c >= 100} == {False}
    assert got[3, past].probability > 0.8 and got[103, past].probability < 0.2
    # Without the lines of the past period its estimates stay as they are.
    cut = forecast([s for s in regular + once if s[3] < past])
    assert all(cut[key].probability == pytest.approx(r.probability) for key, r in got.items() if key[1] == past)
    assert forecast([]) == {}
    assert {r.probability for r in forecast([sale(1, "SO1", "2024-12-30")]).values()} == {0.5}
