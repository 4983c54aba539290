"""Reading the first table of stored web pages.

Pages are parsed on the executors, one Arrow batch of pages at a time
(``mapInArrow``), by a small tolerant tokenizer: one regular expression
splits the page's bytes into tags, comments and text, and a state machine gives
the first ``<table>``'s rows one by one.  A season's list of players may be
hundreds of megabytes long, so neither a copy of a long page nor all its rows are
held.  Everything after that (typing, slot picking, joins) is Spark expressions.

Rules, which follow how the pages were read when they were scraped:

* only the first table of the page is read, including any tables nested in it;
* every ``tr`` is a row, numbered from 0 in document order;
* a ``td`` or ``th`` that is not closed ends at the next ``td``, ``th`` or ``tr``;
* a cell's text is its text pieces with entities decoded, each trimmed, the
  non-empty ones joined by one space; no text gives null;
* a cell holding a link records the first link's ``href`` (null when the link
  has none).
"""

from __future__ import annotations

import html as htmllib
import re
import sys
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PARSED_ROW_SCHEMA = T.StructType(
    [
        T.StructField("has_table", T.BooleanType()),
        T.StructField("header", T.ArrayType(T.StringType())),
        T.StructField("header_cells", T.LongType()),
        T.StructField("body_rows", T.LongType()),
        T.StructField("is_first", T.BooleanType()),
        T.StructField("row_no", T.IntegerType()),
        T.StructField("body_no", T.IntegerType()),
        T.StructField("is_header", T.BooleanType()),
        T.StructField("tags", T.ArrayType(T.StringType())),
        T.StructField("has_link", T.ArrayType(T.BooleanType())),
        T.StructField("hrefs", T.ArrayType(T.StringType())),
        T.StructField("texts", T.ArrayType(T.StringType())),
        T.StructField("record", T.ArrayType(T.StringType())),
        T.StructField("record_href", T.StringType()),
    ]
)

# Header cells of a head-to-head table, whitespace collapsed, in the order of
# the ``record`` array the parser emits for each body row.
RECORD_HEADERS = [
    "MATCHUP", "GP", "MATCHUP MIN", "PARTIAL POSS", "PTS", "TEAMPTS", "AST", "TOV", "BLK",
    "FGM", "FGA", "FG%", "3PM", "3PA", "3P%", "FTM", "FTA", "SFL",
]

# Pages of at most so many bytes are read once, and their rows kept; longer ones are read twice.
KEPT_PAGE = 1 << 20
# Rows that are put out at a time.
OUT_ROWS = 4096

_WS = re.compile(r"\s+")

# A row of plain cells (text alone, or with one link around it), a comment, a script or
# style with all it holds, a tag (closing slash, name, attributes; quotes count only
# after "="), a run of text, or a stray "<".  Plain rows are most of a page, and taking
# them whole is several times as fast as tag by tag.
_TOKEN = re.compile(
    rb'<tr>((?:<t[dh]>(?:<a href="[^"<>]*">)?[^<]*(?:</a>)?</t[dh]>)*+)</tr>'
    rb"|<!--.*?(?:-->|\Z)|<(?:(?i:script)\b.*?(?:</(?i:script)[^>]*>|\Z)|(?i:style)\b.*?(?:</(?i:style)[^>]*>|\Z))"
    rb"|<(/?)([A-Za-z][A-Za-z0-9]*)((?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+)>|([^<]+)|<",
    re.S,
)
_CELL = re.compile(r'<(t[dh])>(?:(<a) href="([^"]*)">)?([^<]*)(?:</a>)?</t[dh]>')
_HREF = re.compile(r"""(?:^|\s)href\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


def _href(attrs: bytes) -> str | None:
    m = _HREF.search(attrs.decode())
    if m is None:
        return None
    value = next(g for g in m.groups() if g is not None)
    return htmllib.unescape(value) if "&" in value else value


class _FirstTable:
    """Reads the rows of the first table of a page; ``found`` tells whether there is one."""

    def __init__(self):
        self.found = False
        self.done = False
        # Cells then come without texts and links, for a reader that only counts rows.
        self.bare = False
        self.depth = 0
        self.rows: list[list[tuple]] = []
        self.row: list[tuple] | None = None
        self.cell: dict | None = None

    def _close_cell(self):
        if self.cell is not None and self.row is not None:
            c = self.cell
            self.row.append((c["tag"], c["link"], c["href"], _cell_text(c["pieces"])))
        self.cell = None

    def _close_row(self):
        self._close_cell()
        if self.row is not None:
            self.rows.append(self.row)
        self.row = None

    def start(self, tag: str, attrs: bytes):
        if tag == "table":
            self.found = True
            self.depth += 1
            return
        if self.depth == 0:
            return
        if tag == "tr":
            self._close_row()
            self.row = []
        elif tag in ("td", "th"):
            self._close_cell()
            if self.row is None:
                self.row = []
            self.cell = {"tag": tag, "link": False, "href": None, "pieces": []}
        elif tag == "a" and self.cell is not None and not self.cell["link"]:
            self.cell["link"] = True
            self.cell["href"] = None if self.bare else _href(attrs)

    def end(self, tag: str):
        if self.depth == 0:
            return
        if tag == "table":
            self.depth -= 1
            if self.depth == 0:
                self._close_row()
                self.done = True
        elif tag == "tr":
            self._close_row()
        elif tag in ("td", "th"):
            self._close_cell()

    def text(self, pieces: list[bytes]):
        if self.cell is not None and not self.bare:
            data = b"".join(pieces).decode()
            self.cell["pieces"].append(htmllib.unescape(data) if "&" in data else data)

    def read(self, page: bytes | pa.Buffer) -> Iterator[list[tuple]]:
        """Rows of (tag, has_link, href, text) cells, each as soon as it ends."""
        pending: list[bytes] = []
        for m in _TOKEN.finditer(page):
            plain, closing, name, attrs, text = m.groups()
            if plain is not None:
                if self.depth:
                    self.text(pending)
                    self._close_row()
                    yield from self.rows
                    self.rows = []
                    yield _plain_row(plain.decode())
                pending = []
                continue
            if name is None:
                if text or m.group(0) == b"<":
                    pending.append(m.group(0))
                elif pending and not m.group(0).startswith(b"<!--"):
                    # A script or style has no text of its own, but ends the piece before it.
                    self.text(pending)
                    pending = []
                continue
            if pending:
                self.text(pending)
                pending = []
            if closing:
                self.end(name.lower().decode())
            else:
                self.start(name.lower().decode(), attrs)
            if self.rows:
                yield from self.rows
                self.rows = []
            if self.done:
                return
        if pending:
            self.text(pending)
        self._close_row()
        yield from self.rows


def _plain_row(cells: str) -> list[tuple]:
    """The cells of a row in which each holds text alone, or with one link around it."""
    found = _CELL.findall(cells)
    if "&" in cells:
        found = [(tag, link, htmllib.unescape(href), htmllib.unescape(text)) for tag, link, href, text in found]
    return [(tag, bool(link), href if link else None, text.strip() or None) for tag, link, href, text in found]


def _cell_text(pieces: list[str]) -> str | None:
    parts = [p.strip() for p in pieces]
    text = " ".join(p for p in parts if p)
    return text or None


def parse_first_table(html: str | None) -> tuple[bool, list[list[tuple]]]:
    """Return (page has a table, rows of (tag, has_link, href, text) cells)."""
    table = _FirstTable()
    rows = list(table.read((html or "").encode()))
    return table.found, rows


def collapse_ws(text: str | None) -> str | None:
    return None if text is None else _WS.sub(" ", text).strip()


def _page_rows(page: bytes | pa.Buffer):
    """Rows of one page: (page columns, per-row columns) in output order."""
    table = _FirstTable()
    rows = table.read(page)
    if len(page) <= KEPT_PAGE:
        rows = list(rows)
    header, header_row, body_rows, i = None, None, 0, -1
    for i, row in enumerate(rows):
        if header is None and any(c[0] == "th" for c in row):
            header = [collapse_ws(c[3]) for c in row]
            header_row = i
            table.bare = True
        elif any(c[0] == "td" for c in row):
            body_rows += 1
    columns = (table.found, header, None if header is None else len(header), body_rows)
    if i < 0:
        yield columns, (True, None, None, None, None, None, None, None, None, None)
        return
    if len(page) > KEPT_PAGE:
        rows = _FirstTable().read(page)
    # Body cells bind to header cells by position; the first header cell of
    # each name decides.
    slots = None
    if header is not None and "MATCHUP" in header:
        slots = [header.index(h) if h in header else None for h in RECORD_HEADERS]
    body_no = 0
    for i, row in enumerate(rows):
        b = record = None
        texts = [c[3] for c in row]
        if i != header_row and any(c[0] == "td" for c in row):
            b, body_no = body_no, body_no + 1
            if slots is not None:
                record = [texts[j] if j is not None and j < len(texts) else None for j in slots]
        if record is not None:
            # A bound head-to-head row needs only its record and the opponent's link.
            href = row[slots[0]][2] if slots[0] < len(row) else None
            yield columns, (i == 0, i, b, False, None, None, None, None, record, href)
            continue
        yield columns, (
            i == 0, i, b, i == header_row,
            [c[0] for c in row], [c[1] for c in row], [c[2] for c in row], texts, None, None,
        )


_ARROW_TYPES = {T.BooleanType: pa.bool_(), T.IntegerType: pa.int32(), T.LongType: pa.int64(), T.StringType: pa.string()}


def _arrow_type(dtype: T.DataType) -> pa.DataType:
    return pa.list_(_arrow_type(dtype.elementType)) if isinstance(dtype, T.ArrayType) else _ARROW_TYPES[type(dtype)]


def _page_bytes(pages: pa.Array) -> Iterator[pa.Buffer]:
    """Bytes of each page where they lie in the batch; taking a page out as a value would copy it.  A null page is empty."""
    _, offsets, data = pages.buffers()
    width = np.int64 if pa.types.is_large_string(pages.type) else np.int32
    at = np.frombuffer(offsets, width, len(pages) + 1, pages.offset * width().itemsize).tolist() if len(pages) else [0]
    data = data or pa.py_buffer(b"")
    for valid, start, end in zip(pages.is_valid().to_pylist(), at, at[1:]):
        yield data.slice(start, end - start if valid else 0)


def _parser(keep: list[str]):
    types = [_arrow_type(f.dataType) for f in PARSED_ROW_SCHEMA.fields]
    names = keep + PARSED_ROW_SCHEMA.fieldNames()

    def put_out(batch: pa.RecordBatch, places: list[int], rows: list[tuple]) -> pa.RecordBatch:
        at = pa.array(places, pa.int64())
        parsed = [pa.array(values, dtype) for values, dtype in zip(zip(*rows), types)]
        return pa.RecordBatch.from_arrays([batch.column(c).take(at) for c in keep] + parsed, names)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, rows = [], []
            for place, html in enumerate(_page_bytes(batch.column("html"))):
                for page, row in _page_rows(html):
                    places.append(place)
                    rows.append(page + row)
                    if len(rows) == OUT_ROWS:
                        yield put_out(batch, places, rows)
                        places, rows = [], []
            if rows:
                yield put_out(batch, places, rows)

    return parse


def table_rows(pages: DataFrame, keep: list[str]) -> DataFrame:
    """One row per ``tr`` of each page's first table (one row for a page with no rows).

    The ``keep`` columns of the page are carried through, so no join back to
    the pages is needed.  Page columns: ``has_table``, ``header``
    (whitespace-collapsed texts of the first row holding a ``th``),
    ``header_cells``, ``body_rows`` (rows with a ``td``, header excluded).  Row
    columns: ``is_first`` (one row per page has it), ``row_no``, ``body_no``
    (body rows numbered from 0), ``is_header``, the aligned per-cell arrays
    ``tags``, ``has_link``, ``hrefs``, ``texts``, and for body rows of a table
    with a ``MATCHUP`` header, ``record``: the cells bound to
    ``RECORD_HEADERS`` (the per-cell arrays are then left null), and
    ``record_href``: the link target of the cell under ``MATCHUP``.
    """
    # Ship this module's parser by value, so executors need not have the
    # package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    kept = [pages.schema[c] for c in keep]
    schema = T.StructType(kept + PARSED_ROW_SCHEMA.fields)
    return pages.select(*dict.fromkeys(keep + ["html"])).mapInArrow(_parser(keep), schema)


def td_slots() -> F.Column:
    """Slot list of a row: per ``td``, its link target first when it holds a link, then its text."""
    cells = F.arrays_zip(
        F.col("tags").alias("tag"), F.col("has_link").alias("link"),
        F.col("hrefs").alias("href"), F.col("texts").alias("text"),
    )
    tds = F.filter(cells, lambda c: c["tag"] == "td")
    return F.coalesce(
        F.flatten(
            F.transform(
                tds,
                lambda c: F.when(c["link"], F.array(c["href"], c["text"])).otherwise(F.array(c["text"])),
            )
        ),
        F.array().cast("array<string>"),
    )
