"""Page jobs on saved pages the tests build (all pages are made up)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pricewatch.operators import pages as pg

NAV = "<table><tr><td>nav</td></tr></table>" * 3


def snapshots(spark, pages):
    rows = [(i, spider, f"k{i}", f"https://x.test/{i}", dt.datetime(2024, 12, 1), dt.datetime(2024, 12, 1), status, html)
            for i, (spider, status, html) in enumerate(pages, start=1)]
    return spark.createDataFrame(rows, "snapshot_id bigint, spider string, batch_key string, url string, "
                                       "fetched_at timestamp, loaded_at timestamp, status_code int, html string")


def profiles(spark):
    return spark.createDataFrame([
        ("report", "named_tables", False, []), ("text", "page_text", False, ["p"]),
        ("csvish", "head_tail", True, []), ("first", "first_table", True, []),
    ], "spider string, content_mode string, cap_rows boolean, extra_drop_tags array<string>")


def test_select_prices_follows_priority(spark):
    table = ("<table><tr><th>Beef - Daily</th></tr>"
             "<tr><th>Item</th><th>High</th><th>Low</th><th>Mostly High</th><th>Mostly Low</th><th>Wtd Avg</th><th>Price</th></tr>"
             "<tr><td>A</td><td>$1,001.00</td><td>2</td><td>3</td><td>4</td><td>5</td><td>6</td></tr>"
             "<tr><td>B</td><td>1</td><td></td><td></td><td></td><td>5</td><td>6</td></tr>"
             "<tr><td>C</td><td>n/a</td><td></td><td></td><td></td><td></td><td>7</td></tr>"
             "<tr><td>D</td></tr></table>")
    snaps = snapshots(spark, [("report", 200, "<!DOCTYPE html>" + NAV + table), ("report", 500, "Error 500")])
    got = {r.item: r.prices for r in pg.select_prices(pg.named_table_records(snaps, profiles(spark))).collect()}
    assert got == {"A": [Decimal("3"), Decimal("4")], "B": [Decimal("5")], "C": [Decimal("7")], "D": [Decimal("0")]}


def test_copies_of_a_page_are_read_once(spark):
    page = "<!DOCTYPE html><div>Soy 1.5</div>"
    rows = [(7, "text", "k", "u", dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1), 200, page)] * 3
    snaps = spark.createDataFrame(rows, "snapshot_id bigint, spider string, batch_key string, url string, "
                                        "fetched_at timestamp, loaded_at timestamp, status_code int, html string")
    got = pg.page_text(snaps, profiles(spark)).collect()
    assert [(r.snapshot_id, r.content) for r in got] == [(7, "Soy 1.5")]


def test_recipes_per_source(spark):
    rows = "".join(f"<tr><td>r{i}</td></tr>" for i in range(40))
    snaps = snapshots(spark, [
        ("text", 200, "<!DOCTYPE html><div>keep</div><p>dropped paragraph</p><script>x</script>"),
        ("csvish", 200, "<!DOCTYPE html><div>l1</div><div>l2</div><div>l3</div><div>l4</div>"),
        ("first", 200, f"<!DOCTYPE html><table>{rows}</table>"),
    ])
    got = {r.spider: r.content for r in pg.clean_page_content(snaps, profiles(spark)).collect()}
    assert got["text"] == "keep"
    assert got["csvish"] == "l1\nl2\nl4"
    assert got["first"].split("\n") == [f"r{i}" for i in list(range(25)) + list(range(35, 40))]


def test_skeleton_is_small_and_one_line(spark):
    rows = "".join(f"<tr><td><em>e</em>r{i}</td></tr>" for i in range(20))
    snaps = snapshots(spark, [("first", 200, f"<!DOCTYPE html><table>\n{rows}</table><b>bold</b>&amp;")])
    sk = pg.page_skeleton(snaps, profiles(spark)).first()
    assert "\n" not in sk.skeleton and "<em>" not in sk.skeleton and "bold" not in sk.skeleton
    assert sk.skeleton.count("<tr>") == 10 and sk.n_chars == len(sk.skeleton)


def test_requests_carry_whole_pages_and_all_prices(spark):
    from pricewatch.operators import model as md
    rows = "".join(f"<tr><td>item {i}</td></tr>" for i in range(60))
    page = f"<!DOCTYPE html><script>code</script><table>{rows}</table><table><tr><td><b>last</b></td></tr></table>"
    found = pg.request_texts(snapshots(spark, [("csvish", 200, page), ("first", 200, page), ("text", 200, page)])).collect()
    assert [r.content.split("\n") for r in found] == [[f"item {i}" for i in range(60)] + ["last"]] * 3
    assert '"most_recent_price": [1.0, 2.0, 3.0, 4.0]' in md.line_reader_model([{"sic": "a", "specification": "Corn"}], "corn 1 2 3 4")


def test_element_search_ranks_candidates_and_reports_missing_ones(spark):
    from pricewatch.operators import elements as el
    login = ('<!DOCTYPE html><form><input type="text" name="u"><input type="PASSWORD" name="p">'
             '<button>Sign in</button><button>Cancel</button></form>'
             '<table><tr><td><a href="/r">12/27/2024</a></td></tr></table><a href="/n">Next</a>')
    snaps = snapshots(spark, [("first", 200, login), ("first", 200, "<!DOCTYPE html><p>nothing here</p>")])
    found = el.locate_elements(el.page_elements(snaps), snaps, el.targets(spark))
    best = {(r.snapshot_id, r.target): r for r in el.fuzzy_best_match(found).collect()}
    assert best[(1, "password field")].path == "/html/body/form/input[2]"
    assert best[(1, "sign-in button")].path == "/html/body/form/button[1]"
    assert best[(1, "sign-in button")].fallbacks == ["/html/body/form/button[2]"]
    assert best[(1, "report date link")].text == "12/27/2024"
    assert best[(1, "next page link")].text == "Next"
    missing = {(r.snapshot_id, r.target) for r in found.where("path = 'Element not found'").collect()}
    assert (1, "email field") in missing
    assert {t for s, t in missing if s == 2} == {t[0] for t in el.TARGETS}
    assert not any(s == 2 for s, _ in best)


def test_a_wanted_text_is_found_inside_longer_labels(spark):
    from pyspark.sql import functions as F
    from pricewatch.operators.elements import similarity
    labels = ["Sign in", "in sign", "Please sign in to your account", "Sign out", "Signing", "Assign him", "Subscribe to the daily market newsletter", "", None]
    rows = spark.createDataFrame([(i, label) for i, label in enumerate(labels)], "no int, label string")
    scores = [r[0] for r in rows.orderBy("no").select(similarity(F.col("label"), F.lit("sign in"))).collect()]
    assert scores[:3] == [1.0, 0.95, 0.9] and max(scores[3:]) < 0.9
    assert scores[6] < scores[3] and scores[7] == scores[8] == 0


def test_targets_of_the_caller_are_reported_as_missing(spark):
    from pricewatch.operators import elements as el
    page = snapshots(spark, [("first", 200, "<a>News</a>")])
    wanted = spark.createDataFrame([("archive link", "a", "", True, "archive"), ("news link", "a", "", False, "news")],
                                   "target string, tag string, attr string, in_table boolean, expected string")
    found = {(r.target, r.path) for r in el.locate_elements(el.page_elements(page), page, wanted).collect()}
    assert found == {("archive link", "Element not found"), ("news link", "/html/body/a")}
