"""Loading bronze straight from delivered CSV files."""

import os

import pytest

from strata.plans.warehouse import Warehouse
from strata.schemas import BRONZE
from strata.sources.csv_files import read_csv_extract

# Small extracts made up for the test: CRLF line ends, no line end after the last row,
# a padded code, an empty field and a field of one space.
FILES = {
    "source_crm/cust_info.csv": "cst_id,cst_key,cst_firstname,cst_lastname,cst_marital_status,cst_gndr,cst_create_date\r\n"
                                "1,CU1, Ana ,Lee,M ,,2020-01-01\r\n2,CU2,Bo, ,S,F,2021-02-03",
    "source_crm/prd_info.csv": "prd_id,prd_key,prd_nm,prd_cost,prd_line,prd_start_dt,prd_end_dt\n"
                               "10,CA-TE-X1,Tent,12,R ,2020-01-01,\n",
    "source_crm/sales_details.csv": "sls_ord_num,sls_prd_key,sls_cust_id,sls_order_dt,sls_ship_dt,sls_due_dt,sls_sales,sls_quantity,sls_price\n"
                                    "SO1,X1,1,20200101,20200105,20200110,50,2,25\n",
    "source_erp/CUST_AZ12.csv": "CID,BDATE,GEN\nNASCU1,1980-05-05,Female\n",
    "source_erp/LOC_A101.csv": "CID,CNTRY\nCU-1,DE\nCU-2,\n",
    "source_erp/PX_CAT_G1V2.csv": "ID,CAT,SUBCAT,MAINTENANCE\nCA_TE,Camping,Tents,Yes",
}


@pytest.fixture(scope="module")
def delivered(tmp_path_factory):
    root = tmp_path_factory.mktemp("delivered")
    for name, text in FILES.items():
        path = root / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    return str(root)


def test_extract_keeps_spaces_and_reads_empty_as_null(spark, delivered):
    df = read_csv_extract(spark, os.path.join(delivered, "source_crm/cust_info.csv"), BRONZE["crm_cust_info"])
    rows = sorted(tuple(r) for r in df.collect())
    assert [r[:6] for r in rows] == [(1, "CU1", " Ana ", "Lee", "M ", None), (2, "CU2", "Bo", " ", "S", "F")]
    assert str(rows[1][6]) == "2021-02-03"


def test_load_bronze_files(spark, delivered, scratch):
    wh = Warehouse(spark, str(scratch / "wh_files"))
    report = {r["table_name"]: r["rows_loaded"] for r in wh.load_bronze_files(delivered).collect()}
    assert report == {"crm_cust_info": 2, "crm_prd_info": 1, "crm_sales_details": 1, "erp_cust_az12": 1,
                      "erp_loc_a101": 2, "erp_px_cat_g1v2": 1}
    assert wh.read("bronze", "crm_prd_info").first()["prd_line"] == "R "


def test_bad_value_fails_the_load(spark, tmp_path, scratch):
    for name, text in FILES.items():
        path = tmp_path / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    # A made-up delivery with text in a number field.
    (tmp_path / "source_crm/prd_info.csv").write_text(
        "prd_id,prd_key,prd_nm,prd_cost,prd_line,prd_start_dt,prd_end_dt\nten,CA-TE-X1,Tent,12,R ,2020-01-01,\n")
    wh = Warehouse(spark, str(scratch / "wh_files_bad"))
    audit = []
    with pytest.raises(Exception):
        wh.load_bronze_files(str(tmp_path), audit=audit)
    assert [(r[1], r[2]) for r in audit] == [("crm_cust_info", "ok"), ("crm_prd_info", "failed")]
    assert not os.path.exists(os.path.join(wh.root, "bronze", "crm_sales_details"))


def test_files_at_any_depth_are_loaded(spark, tmp_path, scratch):
    for k, folder in enumerate(("", "batch_1/", "batch_2/source_crm/")):
        for name, text in FILES.items():
            path = tmp_path / folder / name.split("/")[1]
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_text(text)
    wh = Warehouse(spark, str(scratch / "wh_files_deep"))
    report = {r["table_name"]: r["rows_loaded"] for r in wh.load_bronze_files(str(tmp_path)).collect()}
    assert report["crm_cust_info"] == 6 and report["crm_sales_details"] == 3
