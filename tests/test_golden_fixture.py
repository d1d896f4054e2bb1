"""A small dirty dataset run from headered CSV to the four marts.

The rows are made up for the test; each one reaches an edge case of the
cleaning rules (bad dates, unshipped orders, null discounts, zero prices,
inactive sellers, a store without a city, a header that differs from the
declared schema).
"""

import pytest

from spokewise import schemas
from spokewise.operators import cleaning, marts
from spokewise.sources.landing import read_raw

FILES = {
    "brands": "brand_id,brand_name\n1,Acme\n,Keyless\n2,\n",
    "categories": "category_id,category_name\n1,Road\n2,Kids\n3,\n",
    "customers": ("customer_id,first_name,last_name,phone,email,street,city,state,zip_code\n"
                  "1,Dee,,NULL,dee@example.com,,Boston,MA,02134\n"
                  "2,Eli,,,,,Austin,TX,73301\n"
                  "3,Fay,,,fay@example.com,,Austin,TX,73301-0001\n"),
    "store_orders": ("order_id,customer_id,order_status,order_date,required_date,shipped_date,"
                     "store_id,staff_id\n"
                     "1,1,4,2020-01-10,2020-01-20,2020-01-12,1,1\n"
                     "2,1,4,2020-01-31,2020-02-05,2020-02-03,2,3\n"
                     "3,2,4,2021-03-01,2021-03-04,2021-02-27,3,2\n"
                     "4,1,1,2021-03-05,2021-03-09,NULL,1,1\n"
                     "5,1,4,2021-02-30,2021-03-09,2021-03-02,3,\n"
                     "6,1,4,2021-03-07,2021-03-09,2021-03-08,4,2\n"),
    "order_items": ("order_id,item_id,product_id,quantity,list_price,discount\n"
                    "1,1,10,2,100.00,10.00\n1,2,11,1,50.00,\n2,1,11,3,50.00,5.00\n"
                    "3,1,10,1,100.00,0.00\n3,2,12,4,20.00,2.00\n3,3,10,0,100.00,0.00\n"
                    "3,4,12,1,0.00,0.00\n4,1,10,9,100.00,0.00\n5,1,11,2,50.00,1.00\n"
                    "6,1,10,1,90.00,9.00\n"),
    "products": ("product_id,product_name,brand_id,category_id,model_year,list_price\n"
                 "10,Racer,1,1,2020,100.00\n11,Mini,1,2,2020,50.00\n12,Promo,1,,2021,0.00\n"
                 "13,Broken,1,1,2021,-1.00\n"),
    "staffs": ("staff_id,first_name,last_name,email,phone,active,store_id,manager_id\n"
               "1,Ana,,,,1,1,NULL\n2,Bo,,,,1,3,1\n3,Cy,,,,0,2,1\n"),
    "stocks": "store_id,product_id,quantity\n1,10,5\n1,11,-2\n2,10,\n",
    "stores": ("store_id,store_name,phone,email,street,city,state,zip_code\n"
               "1,North,,,,Austin,TX,73301\n2,South,,,,Austin,TX,\n3,Bay,,,,Oakland,CA,94601\n"
               "4,Ghost,,,,,CA,94601\n"),
}


@pytest.fixture(scope="module")
def clean(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("golden")
    out = {}
    for table, text in FILES.items():
        path = folder / f"{table}.csv"
        path.write_text(text)
        raw = read_raw(spark, str(path), schemas.LANDED[table], fmt="csv")
        out[table] = cleaning.CLEANERS[table](raw)
    return out


def test_clean_counts(clean):
    counts = {t: df.count() for t, df in clean.items()}
    assert counts == {"brands": 1, "categories": 2, "customers": 1, "store_orders": 5,
                      "order_items": 8, "products": 3, "staffs": 2, "stocks": 2, "stores": 3}


def test_clean_values(clean):
    c = clean["customers"].first()
    assert c.phone == "NULL" and c.zip_code == 2134
    spans = [r.delivery_span for r in clean["store_orders"].orderBy("order_id").collect()]
    assert spans == [2, 3, -2, None, 1]
    pct = [r.discount_percentage for r in
           clean["order_items"].orderBy("order_id", "item_id").collect()]
    assert pct == [10, None, 10, 0, 10, 0, 2, 10]
    assert clean["products"].columns[0] == "products_id"
    first = clean["store_orders"].filter("order_id = 1").first()
    assert str(first.required_date) == "2020-01-20"


def test_required_date_from_shipped_option(spark, clean, tmp_path):
    path = tmp_path / "o.csv"
    path.write_text(FILES["store_orders"])
    raw = read_raw(spark, str(path), schemas.ORDERS, fmt="csv")
    first = cleaning.clean_orders(raw, required_from_shipped=True).filter("order_id = 1").first()
    assert str(first.required_date) == "2020-01-12"


def test_marts_in_order(clean):
    o, i = clean["store_orders"], clean["order_items"]
    g1 = [tuple(r) for r in marts.sales_by_location(o, i, clean["stores"]).collect()]
    assert g1 == [("Austin", "TX", 335.0), ("Oakland", "CA", 277.0)]
    g2 = [tuple(r) for r in
          marts.sales_by_category_year(o, i, clean["products"], clean["categories"]).collect()]
    assert g2 == [("Kids", None, 98.0), ("Kids", 2020, 135.0), ("Road", 2020, 180.0),
                  ("Road", 2021, 181.0)]
    g3 = [tuple(r) for r in marts.mean_price_by_seller_month(o, i, clean["staffs"]).collect()]
    assert g3 == [(75.0, "2020/01", 1, "Ana"), (70.0, "2021/03", 2, "Bo")]
    g4 = [tuple(r) for r in marts.units_by_store_month(o, i, clean["stores"]).collect()]
    assert g4 == [(5, "2021/03", 3, "Bay"), (3, "2020/01", 1, "North"),
                  (3, "2020/01", 2, "South"), (2, None, 3, "Bay")]
