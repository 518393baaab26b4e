"""Extraction of the first table of saved injury pages, on pages made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from coverline.operators.injuries import extract_injury_rows, parse_first_table, summarize_extracted

HEADER = "<thead><tr><th>Tm</th><th>Player</th><th>Pos</th><th>Status</th><th>Injury</th></tr></thead>"

# Invented report pages: a normal one, one without a table, one cut off mid-table, one with two tables.
PAGES = [
    (1, "<html><body><table>" + HEADER + "<tbody><tr><td> Blaze </td><td>A &amp; B</td><td>QB</td><td>Out</td>"
        "<td>Knee</td></tr><tr><td>Blaze</td><td>C D</td><td>G</td><td>Questionable</td><td>Ankle</td></tr></tbody>"
        "</table><table><tr><td>x</td></tr></table></body></html>"),
    (2, "<html><body><p>No report this week.</p></body></html>"),
    (3, "<html><body><table>" + HEADER + "<tbody><tr><td>Blaze</td><td>E F</td>"),
    (4, "<html><body><table><tr><th>Player</th><th>Tm</th><th>Pos</th><th>Status</th><th>Injury</th></tr>"
        "<tr><td>G H</td><td>Ravens</td><td>OT</td><td>Injured Reserve</td><td>Back</td></tr></table></body></html>"),
]


def test_parse_first_table():
    rows = parse_first_table(PAGES[0][1])
    assert rows == [["Blaze", "A & B", "QB", "Out", "Knee"], ["Blaze", "C D", "G", "Questionable", "Ankle"]]
    assert parse_first_table(PAGES[1][1]) is None
    assert parse_first_table(PAGES[2][1]) is None
    assert parse_first_table(PAGES[3][1]) == [["Ravens", "G H", "OT", "Injured Reserve", "Back"]]


def test_extract_reports_bad_pages_as_rows(spark):
    pages = spark.createDataFrame(
        [(pid, 2024, 3, "BLZ", html) for pid, html in PAGES], "page_id long, season int, week int, team string, html string"
    )
    rows = extract_injury_rows(pages).orderBy("page_id", "row_no").collect()
    assert [(r["page_id"], r["row_no"], r["error"]) for r in rows] == [
        (1, 1, None), (1, 2, None), (2, 0, "no table"), (3, 0, "no table"), (4, 1, None)
    ]
    summary = summarize_extracted(extract_injury_rows(pages), pages).collect()
    assert len(summary) == 1
    s = summary[0]
    assert (s["total_injuries"], s["out_count"], s["questionable_count"], s["ir_count"], s["ol_injured"], s["qb_status"]) == (3, 1, 1, 1, 2, "out")


def test_landed_pages_all_accounted_for(spark):
    import os

    pages = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "injury_pages.parquet"))
    extracted = extract_injury_rows(pages)
    assert extracted.select("page_id").distinct().count() == pages.count()
    assert extracted.where(F.col("row_no") == 0).where(F.col("error") != "no table").count() == 0
