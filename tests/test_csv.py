"""CSV feed readers on small hand-written files (all rows made up for the test)."""

import datetime
import threading

from batchmart.plans import load
from batchmart.schemas import BOOKING_FEED, CUSTOMER_FEED
from batchmart.session import fresh_dir
from batchmart.sources.csv import read_bookings_inferred, read_customers
from batchmart.sources.tables import Tables
from batchmart.sources.warehouse import Warehouse

BOOKINGS_HEADER = ("booking_id,customer_id,booking_date,amount,booking_type,quantity,discount,"
                   "booking_status,hotel_name,flight_number\n")


def test_bookings_with_quoted_commas_and_header_only_file(spark, tmp_path):
    day1 = tmp_path / "landing" / "booking-data" / "bookings_2025-01-01.csv"
    day2 = tmp_path / "landing" / "booking-data" / "bookings_2025-01-02.csv"
    day1.parent.mkdir(parents=True)
    day1.write_text(BOOKINGS_HEADER
                    + '1,7,2024-12-30,100,Hotel,2,5,Completed,"Inn, ""Old"" Town",\n'
                    + '2,7,2024-12-31,80,Flight,1,,Pending,,ab1234\n'
                    + '3,8,2024-11-02,50,Hotel,1,0,Cancelled,  Ça Va Hôtel ,\n', encoding="utf-8")
    day2.write_text(BOOKINGS_HEADER, encoding="utf-8")
    df = read_bookings_inferred(spark, [str(day1), str(day2)])
    rows = {r.booking_id: r for r in df.collect()}
    assert len(rows) == 3
    assert rows[1].hotel_name == 'Inn, "Old" Town' and rows[1].date_str == "2025-01-01"
    assert rows[2].discount is None and rows[2].hotel_name is None and rows[2].flight_number == "ab1234"
    assert rows[3].hotel_name == "  Ça Va Hôtel "
    assert rows[1].booking_date == datetime.date(2024, 12, 30)
    assert dict(df.dtypes)["booking_id"] == "bigint"


def test_customers_keep_line_breaks_and_leading_zeros(spark, tmp_path):
    path = tmp_path / "landing" / "customer-data" / "customers_2025-01-01.csv"
    path.parent.mkdir(parents=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write("customer_id,customer_name,customer_address,phone_number,email,valid_from,valid_to\n")
        f.write('7,Ann Example,"1 Main St\r\nTown, ZZ",00123,ann@example.com,2024-01-31,9999-12-31\n')
        f.write('8,Bo Example,"2 Side St\nVillage",,bo@example.com,2025-02-30,N/A\n')
    rows = {r.customer_id: r for r in read_customers(spark, str(path)).collect()}
    assert rows[7].customer_address == "1 Main St\r\nTown, ZZ"
    assert rows[7].phone_number == "00123"
    assert rows[7].valid_from == datetime.date(2024, 1, 31) and rows[7].valid_to == datetime.date(9999, 12, 31)
    assert rows[8].customer_address == "2 Side St\nVillage" and rows[8].phone_number is None
    assert rows[8].valid_from is None and rows[8].valid_to is None
    assert rows[8].date_str == "2025-01-01"


def test_landed_files_are_read_by_their_own_headers(spark, tmp_path):
    """Made-up files: one with reversed columns and a value over two lines, one with a header only."""
    from batchmart.schemas import BOOKING_COLUMNS, BOOKING_FEED
    from batchmart.sources.csv import read_landed
    values = dict(zip(BOOKING_COLUMNS, ["1", "7", "2025-05-01", "90", "Hotel", "2", "", "", '"Sea,\nView ""A"""', '""']))
    for name, columns, rows in (("bookings_a.csv", BOOKING_COLUMNS, [values]), ("bookings_b.csv", BOOKING_COLUMNS[::-1], [values] * 2),
                                ("bookings_c.csv", BOOKING_COLUMNS, [])):
        lines = [columns] + [[r[c] for c in columns] for r in rows]
        (tmp_path / "in").mkdir(exist_ok=True)
        (tmp_path / "in" / name).write_text("".join(",".join(line) + "\n" for line in lines))
    got = read_landed(spark, str(tmp_path), [f"in/bookings_{x}.csv" for x in "abc"], BOOKING_FEED)
    rows = got.collect()
    assert sorted(r.source_file for r in rows) == ["in/bookings_a.csv"] + ["in/bookings_b.csv"] * 2
    assert {(r.booking_id, r.customer_id, r.amount, r.discount, r.hotel_name, r.flight_number) for r in rows} == {
        (1, 7, 90, None, 'Sea,\nView "A"', None)}
    assert read_landed(spark, str(tmp_path), [], BOOKING_FEED).count() == 0


def test_both_feeds_are_parsed_at_the_same_time(spark, small_dir, monkeypatch):
    both = threading.Barrier(2, timeout=30)
    monkeypatch.setattr(load, "read_landed", lambda spark, landing, keys, schema: both.wait() >= 0 and spark.createDataFrame([], schema))
    monkeypatch.setattr(load, "run_load", lambda spark, tables, warehouse: tables)
    tables = load.load_files(spark, "landing", Tables(spark, small_dir), Warehouse(spark, fresh_dir(spark, "parsed")))
    assert tables.booking_feed.columns == BOOKING_FEED.names and tables.customer_feed.columns == CUSTOMER_FEED.names
