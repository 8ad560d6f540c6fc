"""Parsing landed extract lines: headers, carriage returns, field counts and exact conversions."""

from strata.schemas import BRONZE
from strata.sources.landing import parse_lines

F_SALES = "landing/batch_00001/source_crm/sales_details.csv"
F_PRD = "landing/batch_00001/source_crm/prd_info.csv"


def test_sales_lines(spark):
    # Extract lines made up for the test, several deliberately malformed.
    lines = [
        (F_SALES, 1, "sls_ord_num,sls_prd_key,sls_cust_id,sls_order_dt,sls_ship_dt,sls_due_dt,sls_sales,sls_quantity,sls_price"),
        (F_SALES, 2, "SO1,PK-1,7,20200101,20200105,20200110,50,2,25\r"),
        (F_SALES, 3, "SO2, pk-2 ,,0,-5,,,,"),
        (F_SALES, 4, "SO3,PK,1,2020x101,1,1,1,1,1"),
        (F_SALES, 5, "SO4,PK,1,1,1,1,1,1"),
        (F_SALES, 6, "SO5,PK,1,1,1,1,1,1,1,1"),
        (F_SALES, 7, "\r"),
        (F_SALES, 8, ""),
        (F_SALES, 9, "SO6,\"PK\",99999999999,1,1,1,1,1,1"),
        (F_SALES, 10, "SO7,PK,1,1,1,1,1,1, 1"),
        (F_SALES, 11, "SO8,PK,1,1,1,1,1,1,2147483648"),
        ("landing/batch_00001/source_crm/SALES_DETAILS.CSV", 2, "SO9,PK,1,1,1,1,1,1,1"),
        (F_PRD, 2, "SO10,PK,1,1,1,1,1,1,1"),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    good, bad = parse_lines(df, "sales_details.csv", BRONZE["crm_sales_details"])
    got = {(r["file_name"], r["line_no"]): tuple(r)[2:] for r in good.collect()}
    assert got == {
        (F_SALES, 2): ("SO1", "PK-1", 7, 20200101, 20200105, 20200110, 50, 2, 25),
        (F_SALES, 3): ("SO2", " pk-2 ", None, 0, -5, None, None, None, None),
        (F_SALES, 9): ("SO6", "\"PK\"", 99999999999, 1, 1, 1, 1, 1, 1),
        # the upper-case file name is the same kind
        ("landing/batch_00001/source_crm/SALES_DETAILS.CSV", 2): ("SO9", "PK", 1, 1, 1, 1, 1, 1, 1),
    }
    assert sorted(r["line_no"] for r in bad.collect()) == [4, 5, 6, 10, 11]
    assert all(r["reason"] for r in bad.collect())


def test_product_dates_read_as_midnight(spark):
    # Made-up product lines: one real leap day, one impossible date, one short month field.
    lines = [(F_PRD, 2, "1,CA-TE-X,Tent,10,R ,2020-02-29,"), (F_PRD, 3, "2,CA-TE-X,Tent,10,R ,2021-02-29,"),
             (F_PRD, 4, "3,CA-TE-X,Tent,,  ,2020-1-01,")]
    df = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    good, bad = parse_lines(df, "prd_info.csv", BRONZE["crm_prd_info"])
    r = good.collect()
    assert len(r) == 1 and str(r[0]["prd_start_dt"]) == "2020-02-29 00:00:00" and r[0]["prd_line"] == "R "
    assert r[0]["prd_end_dt"] is None
    assert sorted(x["line_no"] for x in bad.collect()) == [3, 4]


def test_rejected_lines_cover_every_kind(spark, data_dir):
    import os

    import duckdb
    from strata import jobs
    from strata.schemas import SOURCE_FILES
    from strata.sources.landing import rejected_lines_sql

    folder = os.path.join(data_dir, "sf0.01")
    got = sorted((r["table_name"], r["file_name"], r["line_no"], r["line"])
                 for r in jobs.rejected_landed_lines(spark, folder).collect())
    con = duckdb.connect()
    con.execute(f"CREATE VIEW landed_lines AS SELECT * FROM read_parquet('{folder}/landed_lines.parquet')")
    want = sorted(r for t in SOURCE_FILES for r in con.execute(rejected_lines_sql(SOURCE_FILES[t], BRONZE[t], t)).fetchall())
    assert got == want and len(got) > 0
