"""Jobs over all archived documents, on small tables built here.  Pages,
answers and files are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from email.message import EmailMessage

from pricewatch import jobs
from tests.conftest import data_dir


def day(n: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2024, 12, n, hour)


def page(*rows: tuple[str, str, str]) -> str:
    cells = "".join(f"<tr><td>{item}<td>{date}<td><b>{price}</b></tr>" for item, date, price in rows)
    return f"<table><tr><th>Item<th>Date<th>Price</tr>{cells}</table>"


OLD = page(("Beef", "12/01/2024", "$1,200.50"), ("Pork", "12/01/2024", "2"))
NEW = page(("PORK", "12/01/2024", "2"), ("Beef", "12/01/2024", "1201"), ("Lamb", "12/02/2024", "3"))
SNAPSHOTS = [
    (1, "a", "k", day(1), 200, OLD), (2, "a", "k", day(5), 200, NEW), (2, "a", "k", day(5), 200, NEW),
    (3, "a", "k", day(3), 500, NEW), (4, "b", "k", day(1), 200, OLD), (5, "b", "k", day(2), 200, page(("Pork", "12/01/2024", "2"), ("beef", "12/01/2024", "1200.5"))),
    (6, "c", "k", day(9), 200, OLD)]
ANSWER = '{"items": [{"sic": "US1", "most_recent_price": [1200.5, 7, 0], "price_date": "2024-12-01"}]}'
RESPONSES = [(10, "a", "k", day(4), "m1", ANSWER, None), (11, "b", "k", day(1), "m2", ANSWER, None),
             (12, "c", "k", day(8), "m2", ANSWER, None), (13, "a", "k", day(6), "m1", None, "failed")]


def tables(spark):
    snapshots = spark.createDataFrame([(*s[:3], "u", *s[3:]) for s in SNAPSHOTS], "snapshot_id long, spider string, batch_key string, "
                                      "url string, fetched_at timestamp, status_code int, html string")
    return snapshots, spark.createDataFrame(RESPONSES, "response_id long, spider string, batch_key string, requested_at timestamp, "
                                            "model string, body string, error string")


def weekly_mail(price: str) -> bytearray:
    message = EmailMessage()
    message["Subject"] = "The Weekly sheet"
    message.set_content("See the attached file.")
    message.add_attachment(f"Item,Date,Price\nRye,12/01/2024,{price}\n", subtype="csv", filename="rye.csv")
    return bytearray(message.as_bytes())


def test_archive_jobs_over_whole_tables(spark):
    root = data_dir("sf0.001")
    history = jobs.series_price_history(spark, root)
    assert history.select("sic", "spider", "quote_date").distinct().count() == history.count() > 0
    items = jobs.verify_stored_answers(spark, root)
    assert items.count() == jobs.validate_model_items(spark, root).count() and items.where("n_found > n_prices").isEmpty()
    assert jobs.refresh_outdated_answers(spark, root).where("n_added + n_removed = 0").isEmpty()
