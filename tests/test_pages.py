"""Page extraction: round trips through rendered pages, cleaning rules, rejects."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from marketframe.operators import pages
from marketframe.sources.html import listing_blocks, profile_blocks

T0 = dt.datetime(2026, 3, 2, 8, 0)
PAGE_SCHEMA = "page_id long, ticker string, page_kind string, fetched_at timestamp_ntz, batch_id long, http_status int, html string"


def profile_html(quote, fundamentals, cells, questions, answers, updated="As of 3/9/2020 04:00 PM Eastern"):
    """A made-up profile page in the layout the extractors read."""
    q = "".join(f"<div>Label<strong>{v}</strong></div>" for v in quote)
    f = "".join(f"<dl><dt>Field</dt><dd><strong>{v}</strong></dd></dl>" for v in fundamentals)
    rows = "".join("<tr>" + "".join(f"<td>{c}</td>" for c in cells[i:i + 3]) + "</tr>" for i in range(0, len(cells), 3))
    faq = ""
    for qid, text in questions:
        faq += f'<div itemprop="name text" id="{qid}">{text}</div>'
    for aid, names in answers.items():
        faq += f'<div id="{aid}" itemprop="text">Peers: ' + ", ".join(f'<a href="/q">{n}</a>' for n in names) + "</div>"
    upd = f'<div class="price-updated">{updated}</div>' if updated is not None else ""
    return (f'<html><body><table class="community">{rows}</table>{upd}'
            f'<div class="col-lg-12 col-xl-9 price-data-section">{q}</div>'
            f'<div class="row price-data-section">{f}</div><section>{faq}</section></body></html>')


QUOTE = ["1,234,567 shs", "2.62 million shs", "$1.25 trillion", "N/A", "-3.5%", "<b>1.7</b>4"]
FUND = [f"v{i}" for i in range(9)] + ["-3.5%", "($0.42)", "4/22/2020 (Estimated)"] + [str(i) for i in range(12, 31)] + ["x"]
CELLS = ["Community Rating", "T", "4.2 out of 5 stars", "Outperform Votes", "T", "1,234 Votes",
         "Underperform Votes", "T", "10 Votes", "Total Votes", "T", "1,244 Votes"]
QUESTIONS = [("question0", "Who are some of T's competitors?"), ("question12", "Who are some of T's competitors?")]
ANSWERS = {"answer0": ["Zero"], "answer2": ["Wrong"], "answer12": ["\n\tAlpha ", "Beta Ñandú", "Gamma\u00a0\n"]}


def frame(spark, htmls, kind="profile", status=200):
    rows = [(i, f"T{i}", kind, T0 + dt.timedelta(hours=i), 1, status, h) for i, h in enumerate(htmls)]
    return spark.createDataFrame(rows, PAGE_SCHEMA)


def test_profile_round_trip(spark):
    good = profile_html(QUOTE, FUND, CELLS, QUESTIONS, ANSWERS)
    df = frame(spark, [good])
    q = pages.quote_extract(df).collect()[0]
    assert q["as_of"] == "3/9/2020"
    assert [q[c] for c in pages.QUOTE_FIELDS] == ["1234567", "2.62", "1.25", "", "3.5", "1.74"]
    f = pages.fundamentals_extract(df).collect()[0]
    assert (f["phone"], f["debt_equity_ratio"], f["current_ratio"]) == ("-3.5", "(0.42)", "4222020()")
    assert f["next_earnings_date"] == "30"
    c = pages.community_rating_extract(df).collect()[0]
    assert [c[k] for k in pages.COMMUNITY_FIELDS] == ["4.25", "1234", "10", "1244"]
    comp = pages.competitors_extract(df).collect()[0]
    assert comp["competitors"] == ["Alpha", "Beta Ñandú", "Gamma"] and comp["number_of_competitors"] == 3
    snap = pages.company_snapshot(df)
    assert snap.columns == list(pages.SNAPSHOT_COLUMNS) and len(snap.columns) == 36
    typed = pages.company_snapshot_typed(df).collect()[0]
    assert typed["as_of_date"] == dt.date(2020, 3, 9)
    assert (typed["volume"], typed["avg_volume"]) == (1234567, 2620000)
    assert typed["mkt_cap"] == pytest.approx(1.25e12) and typed["pe_ratio"] is None
    assert typed["dividend_yield"] == -3.5 and typed["community_rating"] == 4.2 and typed["total_votes"] == 1244


def test_layout_rejects(spark):
    short = profile_html(QUOTE, FUND[:31], CELLS, QUESTIONS, ANSWERS)
    long = profile_html(QUOTE, FUND + ["extra"], CELLS, QUESTIONS, ANSWERS)
    no_date = profile_html(QUOTE, FUND, CELLS, QUESTIONS, ANSWERS, updated=None)
    good = profile_html(QUOTE, FUND, CELLS, QUESTIONS, ANSWERS)
    df = frame(spark, [short, long, no_date, good, ""])
    assert [r["page_id"] for r in pages.company_snapshot(df).collect()] == [3]
    rejects = {r["page_id"]: r["reason"] for r in pages.company_page_rejects(df).collect()}
    assert rejects == {0: "layout", 1: "layout", 2: "layout", 4: "empty_body"}
    denied = frame(spark, ["<h1>Access denied</h1>"], status=403)
    assert [r["reason"] for r in pages.company_page_rejects(denied).collect()] == ["http_status"]


def test_competitors_need_a_later_question(spark):
    only_first = profile_html(QUOTE, FUND, CELLS, [("question3", "Who are some of T's competitors?")], {"answer3": ["A"]})
    none = profile_html(QUOTE, FUND, CELLS, [("question0", "x"), ("question4", "Who are some of T's competitors?")], {})
    got = {r["page_id"]: r["competitors"] for r in pages.competitors_extract(frame(spark, [only_first, none])).collect()}
    assert got == {0: [], 1: []}


def test_industry_keywords(spark):
    htmls = ["<p>Technology and Energy</p>", "<p>energy</p>", "Energy at the start", "xxEnergy"]
    got = {r["page_id"]: r["industry"] for r in pages.industry_classify(frame(spark, htmls, kind="summary")).collect()}
    assert got == {0: "Energy", 1: None, 2: None, 3: "Energy"}


def listing_html(last, rows):
    pager = "".join(f"<a>{t}</a>" for t in ["&laquo; First"] + [str(i) for i in range(1, 10)] + [str(last), "Next"])
    body = "".join(
        "<tr>" + "".join(f'<td><a class="nav">{c}</a></td>' for c in (sym, name, "c", "n", "r", "f", "p")) + "</tr>"
        for sym, name in rows
    )
    return (f"<html><div class='page_links'>{pager}</div><table id='R1'><tr><th>Symbol</th></tr>{body}</table></html>")


def listing_frame(spark, items):
    rows = [(i, f"u{letter}{page_no}", letter, page_no, T0 + dt.timedelta(hours=i), h)
            for i, (letter, page_no, h) in enumerate(items)]
    return spark.createDataFrame(rows, "page_id long, url string, letter string, page_no int, fetched_at timestamp_ntz, html string")


def test_listing_plan_and_rows(spark):
    rows12 = [(f"A{i:02d}", f"Name &amp; Co {i} ") for i in range(12)]
    df = listing_frame(spark, [
        ("A", 0, listing_html(3, rows12)),
        ("B", 0, "<p>Too many requests</p>"),
        ("C", 0, listing_html(1, [("CCC", "Cee")])),
    ])
    plan = sorted((r["letter"], r["page_no"], r["last_page"]) for r in pages.listing_page_plan(df).collect())
    assert plan == [("A", 0, 3), ("A", 1, 3), ("A", 2, 3), ("C", 0, 1)]
    rejects = {(r["letter"], r["reason"]) for r in pages.listing_plan_rejects(df).collect()}
    assert rejects == {(r["letter"], "no_pager") for r in df.select("letter").distinct().collect() if r["letter"] not in "AC"}
    rows = pages.listing_extract(df).collect()
    a_rows = sorted((r["row_no"], r["ticker"], r["company_name"]) for r in rows if r["letter"] == "A")
    assert len(a_rows) == 12 and a_rows[0] == (1, "A00", "Name & Co 0")
    assert [r["reason"] for r in pages.listing_rejects(df).collect()] == ["layout"]


def test_block_parsers_survive_broken_markup():
    assert profile_blocks("<div class='price-updated'>As of <b>1/2/2026</b> x y")["price_updated"] == "As of 1/2/2026 x y"
    assert listing_blocks("<table id=R1><tr><th>h<tr><td><a>X</a><td><a>Y</a>")["rows"] == [
        {"ticker": "X", "company_name": "Y"}
    ]


def test_universe_refresh_merges_the_latest_listing(spark):
    symbols = spark.createDataFrame([
        ("AAA", "Alpha Old", "NYSE", dt.date(2001, 1, 2), None),
        ("AAA", "Alpha Zed", "NASDAQ", dt.date(2002, 1, 2), None),  # greatest name wins among repeats
        ("BBB", "Bravo", "NYSE", None, dt.date(2020, 5, 1)),         # not on any listing page
        ("CCC", "Charlie", "NYSE", dt.date(2003, 1, 2), None),
    ], "symbol string, company_name string, exchange string, listed_on date, delisted_on date")
    older = listing_html(1, [("AAA", "Alpha Listed Old"), ("DDD", "Delta Gone")])
    newer = listing_html(1, [("AAA", "Alpha Listed"), ("CCC", "Charlie"), ("EEE", "Echo New")])
    rows = [(1, "uA0", "A", 0, T0, older), (2, "uA0", "A", 0, T0 + dt.timedelta(days=1), newer)]
    pages_df = spark.createDataFrame(rows, "page_id long, url string, letter string, page_no int, fetched_at timestamp_ntz, html string")
    got = {r["symbol"]: r for r in pages.universe_refresh(symbols, pages_df).collect()}
    assert set(got) == {"AAA", "BBB", "CCC", "EEE"}
    assert (got["AAA"]["company_name"], got["AAA"]["exchange"], got["AAA"]["is_new"], got["AAA"]["is_listed"]) == (
        "Alpha Listed", "NASDAQ", False, True)
    assert (got["BBB"]["company_name"], got["BBB"]["is_listed"], got["BBB"]["delisted_on"]) == (
        "Bravo", False, dt.date(2020, 5, 1))
    assert (got["EEE"]["is_new"], got["EEE"]["exchange"], got["EEE"]["company_name"]) == (True, None, "Echo New")


def test_company_snapshot_latest_takes_the_newest_page(spark):
    html = profile_html(QUOTE, FUND, CELLS, QUESTIONS, ANSWERS)
    t1 = T0 + dt.timedelta(days=1)
    rows = [
        (1, "T", "profile", T0, 1, 200, html),
        (2, "T", "profile", t1, 2, 200, html),
        (3, "T", "profile", t1, 2, 200, html),      # same fetch time: larger page id wins
        (4, "T", "profile", t1 + dt.timedelta(days=1), 3, 403, "<p>Access denied</p>"),  # rejected, never current
        (5, "U", "profile", T0, 1, 200, html),
    ]
    df = spark.createDataFrame(rows, PAGE_SCHEMA)
    latest = {r["ticker"]: r for r in pages.company_snapshot_latest(pages.company_snapshot_typed(df)).collect()}
    assert {t: r["page_id"] for t, r in latest.items()} == {"T": 3, "U": 5}
    assert latest["T"]["fetched_at"] == t1 and list(latest["T"].asDict()) == list(pages.LATEST_SNAPSHOT_COLUMNS)


def test_omitted_end_tags_and_deep_pages():
    """Cells, rows and paragraphs end where the next one starts; depth is no limit."""
    from marketframe.sources.html import parse

    table = parse("<table><tr><td>a<td>b<td>c<tr><td>d<table><tr><td>e</table>f</table>")
    assert [n.text() for n in table.iter() if n.tag == "td"] == ["a", "b", "c", "def", "e"]
    assert [n.text() for n in parse("<p>x<p>y<div>z</div>").iter() if n.tag == "p"] == ["x", "y"]
    assert parse("<p>q" * 5000).text() == "q" * 5000 and parse("<b>q" * 5000).text() == "q" * 5000


def test_tickers_whose_pages_are_gone_are_not_returned(spark, sf0001):
    """Stored industries, companies and statements keep old rows; the jobs return the current inputs only."""
    from marketframe.plans import ingest
    from marketframe.plans import pages as page_jobs

    tables = tempfile.mkdtemp(prefix="page-folder-")
    for job, name in ((page_jobs.industry_classify, "company_pages"), (page_jobs.company_snapshot_latest, "company_pages"), (ingest.statement_latest, "statement_payloads")):
        whole = spark.read.parquet(f"{sf0001}/{name}.parquet")
        whole.write.mode("overwrite").parquet(f"{tables}/{name}.parquet")
        before = {r.ticker for r in job(spark, tables).collect()}
        gone = min(before)
        whole.where(F.col("ticker") != gone).write.mode("overwrite").parquet(f"{tables}/{name}.parquet")
        assert {r.ticker for r in job(spark, tables).collect()} == before - {gone}
