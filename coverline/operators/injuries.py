"""Injury reports: team-code mapping, weekly summaries and extraction from saved report pages."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Statuses counted by name (compared exactly as stored) and offensive-line positions.
STATUS_OUT = "Out"
STATUS_QUESTIONABLE = "Questionable"
STATUS_IR = "Injured Reserve"
OFFENSIVE_LINE = ("C", "G", "OT")

# Header of the injury table on a report page, in page order.
INJURY_HEADER = ("Tm", "Player", "Pos", "Status", "Injury")

EXTRACTED_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("row_no", T.IntegerType()),
        T.StructField("tm", T.StringType()),
        T.StructField("player", T.StringType()),
        T.StructField("pos", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("injury", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)


def map_team_names(reports: DataFrame) -> DataFrame:
    """Add ``team_code``: the row's own code, else the code its nickname maps to.

    The mapping is learned from rows that carry both (a nickname with several
    codes takes the smallest); it has one row per nickname, so the join is
    small.  Nicknames match exactly.
    """
    mapping = (
        reports.where(F.col("team").isNotNull() & F.col("tm").isNotNull())
        .groupBy("tm")
        .agg(F.min("team").alias("_mapped"))
    )
    return reports.join(mapping, "tm", "left").withColumn("team_code", F.coalesce("team", "_mapped")).drop("_mapped")


def summarize_injuries(rows: DataFrame, team: str = "team_code") -> DataFrame:
    """Per team, season and week: counts by status, offensive-line injuries and the quarterback's status.

    Statuses are compared exactly, so variants such as ``out`` count only in
    the total.  The quarterback status takes the most serious status among
    QB rows: out, then questionable, then injured reserve, else healthy.
    """
    status = F.col("status")
    qb = F.col("pos") == "QB"
    summary = rows.groupBy(F.col(team).alias("team"), "season", "week").agg(
        F.count(F.lit(1)).alias("total_injuries"),
        F.count_if(status == STATUS_OUT).alias("out_count"),
        F.count_if(status == STATUS_QUESTIONABLE).alias("questionable_count"),
        F.count_if(status == STATUS_IR).alias("ir_count"),
        F.count_if(F.col("pos").isin(list(OFFENSIVE_LINE))).alias("ol_injured"),
        F.bool_or(qb & (status == STATUS_OUT)).alias("_qb_out"),
        F.bool_or(qb & (status == STATUS_QUESTIONABLE)).alias("_qb_q"),
        F.bool_or(qb & (status == STATUS_IR)).alias("_qb_ir"),
    )
    qb_status = (
        F.when(F.col("_qb_out"), "out").when(F.col("_qb_q"), "questionable").when(F.col("_qb_ir"), "ir").otherwise("healthy")
    )
    return summary.withColumn("qb_status", qb_status).drop("_qb_out", "_qb_q", "_qb_ir")


class _FirstTable(HTMLParser):
    """Collects the rows of the first ``<table>`` of a page and whether it closed."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.depth = 0
        self.started = False
        self.complete = False
        self.rows: list[tuple[str, list[str]]] = []
        self._row: list[str] | None = None
        self._kind = "td"
        self._cell: list[str] | None = None

    def handle_starttag(self, tag, attrs):
        if self.complete:
            return
        if tag == "table":
            if not self.started:
                self.started = True
            self.depth += 1
            return
        if self.depth != 1:
            return
        if tag == "tr":
            self._close_row()
            self._row, self._kind = [], "td"
        elif tag in ("td", "th") and self._row is not None:
            self._close_cell()
            self._cell = []
            if tag == "th":
                self._kind = "th"

    def handle_endtag(self, tag):
        if self.complete or not self.started:
            return
        if tag == "table":
            self.depth -= 1
            if self.depth == 0:
                self._close_row()
                self.complete = True
            return
        if self.depth != 1:
            return
        if tag in ("td", "th"):
            self._close_cell()
        elif tag == "tr":
            self._close_row()

    def handle_data(self, data):
        if self._cell is not None and self.depth == 1 and not self.complete:
            self._cell.append(data)

    def _close_cell(self):
        if self._cell is not None and self._row is not None:
            self._row.append("".join(self._cell).strip())
        self._cell = None

    def _close_row(self):
        self._close_cell()
        if self._row is not None:
            self.rows.append((self._kind, self._row))
        self._row = None


def parse_first_table(page: str | None) -> list[list[str]] | None:
    """Data rows of the page's first table, cells in header order; ``None`` without a complete table."""
    if not page:
        return None
    parser = _FirstTable()
    parser.feed(page)
    parser.close()
    if not parser.complete:
        return None
    header: list[str] | None = None
    data = []
    for kind, cells in parser.rows:
        if header is None and (kind == "th" or [c.lower() for c in cells] == [h.lower() for h in INJURY_HEADER]):
            header = cells
            continue
        if kind == "td" and cells:
            data.append(cells)
    index = {h.strip().lower(): i for i, h in enumerate(header or [])}
    positions = [index.get(h.lower(), i) for i, h in enumerate(INJURY_HEADER)]
    out = []
    for cells in data:
        out.append([cells[p] if p < len(cells) else None for p in positions])
    return out


def _extract_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        records = []
        for page_id, page in zip(pdf["page_id"], pdf["html"]):
            rows = parse_first_table(page)
            if rows is None:
                records.append((page_id, 0, None, None, None, None, None, "no table"))
                continue
            for i, cells in enumerate(rows, start=1):
                records.append((page_id, i, *cells, None))
        yield pd.DataFrame.from_records(records, columns=[f.name for f in EXTRACTED_SCHEMA.fields])


def extract_injury_rows(pages: DataFrame) -> DataFrame:
    """Player rows of the first HTML table on each page; a page without one gives a ``no table`` row.

    Pages are parsed where they lie, in Arrow batches on the executors; only
    the page id and HTML columns cross into Python.
    """
    _ship_with_tasks()
    return pages.select("page_id", "html").mapInPandas(_extract_batches, EXTRACTED_SCHEMA)


def _ship_with_tasks() -> None:
    """Send this module's parsing code to the executors inside the task closure.

    Executors then need only PySpark and pandas, not an installed copy of
    this package.
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


def summarize_extracted(extracted: DataFrame, pages: DataFrame) -> DataFrame:
    """Injury summary of extracted rows, keyed by the page's team, season and week."""
    meta = pages.select("page_id", F.col("team").alias("page_team"), "season", "week")
    rows = extracted.where(F.col("row_no") >= 1).join(meta, "page_id")
    return summarize_injuries(rows, team="page_team")
