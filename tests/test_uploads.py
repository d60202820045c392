"""Raw CSV extracts: header roles per upload and typed lines, on made-up uploads."""

import datetime as dt

import pytest

from retail_lens.sources.uploads import load_lines, resolve_roles

# Made-up extracts for the test.  Upload 1 has a revenue column; upload 2 has
# none, a day-first date format and only the fallback customer header.
RAW = [
    (1, "a.csv", 1, ' Order Date ,order_id,Cust-ID,CITY,Dept,Qty,Price,Markdown,Net Sales,notes'),
    (1, "a.csv", 2, '2024-01-05 10:00,o1,C1," Dubai ",Grocery,2,10.5,0.5,20.5,"said ""hi"", then left"'),
    (1, "a.csv", 3, '   '),
    (1, "a.csv", 4, 'soon,o2,N/A,"Abu Dhabi, East",-,x,1,NaN,'),
    (2, "b.csv", 1, 'user_id,txn-date,units,unit price,promo,Department'),
    (2, "b.csv", 2, 'u9,13/04/2024 09:30,3,2.5,1,Bakery'),
    (2, "b.csv", 3, 'u9,01/02/2024 09:30,,2.5,0,'),
]


@pytest.fixture(scope="module")
def uploads(spark):
    return spark.createDataFrame(RAW, "upload_id bigint, file_name string, line_no int, raw_line string")


def test_roles(uploads):
    got = {(r.upload_id, r.role): (r.header, r.position) for r in resolve_roles(uploads).collect()}
    assert got[(1, "order_datetime")] == ("Order Date", 1)
    assert got[(1, "customer_id")] == ("Cust-ID", 3)
    assert got[(1, "city")] == ("CITY", 4) and got[(1, "line_value")] == ("Net Sales", 9)
    assert got[(1, "discount")] == ("Markdown", 8) and got[(1, "order_id")] == ("order_id", 2)
    assert got[(2, "customer_id")] == ("user_id", 1) and got[(2, "order_datetime")] == ("txn-date", 2)
    assert got[(2, "quantity")] == ("units", 3) and got[(2, "unit_price")] == ("unit price", 4)
    assert got[(2, "discount")] == ("promo", 5) and (2, "line_value") not in got
    assert not any(role == "notes" for _, role in got)


def test_lines(uploads):
    rows = {(r.upload_id, r.line_no): r for r in load_lines(uploads).collect()}
    assert set(rows) == {(1, 2), (1, 4), (2, 2), (2, 3)}
    a = rows[(1, 2)]
    assert a.order_datetime == dt.datetime(2024, 1, 5, 10) and a.customer_id == "C1" and a.city == " Dubai "
    assert a.department == "Grocery" and a.revenue == 20.5 and a.quantity == 2 and a.valid is True
    b = rows[(1, 4)]
    assert b.order_datetime is None and b.customer_id is None and b.city == "Abu Dhabi, East"
    assert b.department == "-" and b.discount is None
    assert b.quantity is None and b.revenue is None and b.valid is False
    c = rows[(2, 2)]
    assert c.order_datetime == dt.datetime(2024, 4, 13, 9, 30) and c.customer_id == "u9"
    assert c.revenue == pytest.approx(3 * 2.5 - 1) and c.department == "Bakery" and c.valid is True
    d = rows[(2, 3)]
    assert d.order_datetime == dt.datetime(2024, 1, 2, 9, 30) and d.quantity is None and d.revenue is None
    assert d.department is None and d.valid is True
