"""Markup edge cases of the first-table reader.  All pages here are made up for the test."""

import tracemalloc

import pyarrow as pa

from courtlens.sources import html as H
from courtlens.sources.html import parse_first_table


def cells(html):
    return parse_first_table(html)[1]


def test_comments_and_quoted_attributes_are_not_text():
    rows = cells('<table><tr><td data-x="a>b">v<!-- hidden --> w</td><td class=\'c\'>x</td></tr></table>')
    assert rows == [[("td", False, None, "v w"), ("td", False, None, "x")]]


def test_uppercase_tags_and_entities_in_links():
    rows = cells('<TABLE><TR><TD><A HREF="/p/1/?a=1&amp;b=2">O&#39;Neil &amp; Co</A></TD></TR></TABLE>')
    assert rows == [[("td", True, "/p/1/?a=1&b=2", "O'Neil & Co")]]


def test_nested_table_rows_belong_to_the_first_table():
    rows = cells("<table><tr><td>1<table><tr><td>in</td></tr></table>2</td></tr></table><table><tr><td>no</td></tr></table>")
    texts = [[c[3] for c in r] for r in rows]
    assert texts == [["1"], ["in"]]


def test_stray_angle_bracket_stays_in_the_text():
    # A "<" not followed by a tag name is text; "<b..." would open a tag.
    assert cells("<table><tr><td>x <5</td><td>3 < 4</td></tr></table>") == [
        [("td", False, None, "x <5"), ("td", False, None, "3 < 4")]
    ]


def test_scripts_and_stray_quotes_hold_no_markup():
    page = (
        "<script>var t = '<table><tr><td>no</td></tr></table>';</script><style>td > a { }</style>"
        "<table><tr><td class=o'neil>one</td><td title='a > b'>two</td></tr></table>"
    )
    assert cells(page) == [[("td", False, None, "one"), ("td", False, None, "two")]]


def test_unclosed_table_and_missing_pages():
    assert parse_first_table("<table><tr><td>cut") == (True, [[("td", False, None, "cut")]])
    assert parse_first_table(None) == (False, [])
    assert parse_first_table("") == (False, [])


def long_page(players):
    rows = "".join(f'<tr><td><a href="/p/{k}/">Ana &amp; Bo {k}</a></td><td>č</td></tr>' for k in range(players))
    return f"<table><tr><td>before</td></tr><tr><th>Player</th><th>Team</th></tr>{rows}</table>".encode()


def test_rows_of_a_long_page_are_not_held():
    page = long_page(20_000)
    assert len(page) > H.KEPT_PAGE
    tracemalloc.start()
    count = sum(1 for _ in H._page_rows(page))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert count == 20_002
    assert peak < len(page) / 4


def test_pages_are_read_where_they_lie():
    texts = ["left out", None, "<p>é</p>", "", "<table></table>"]
    for dtype in (pa.string(), pa.large_string()):
        column = pa.array(texts, dtype)
        data = column.buffers()[2]
        found = list(H._page_bytes(column[1:]))
        assert [page.to_pybytes().decode() for page in found] == ["", *texts[2:]]
        assert all(data.address <= page.address <= data.address + data.size for page in found)
    assert list(H._page_bytes(pa.array([], pa.string()))) == []


def test_long_pages_give_the_same_rows(monkeypatch):
    page = long_page(50)
    expected = list(H._page_rows(page))
    monkeypatch.setattr(H, "KEPT_PAGE", 0)
    assert list(H._page_rows(page)) == expected
    assert expected[0][0] == (True, ["Player", "Team"], 2, 51)


class _Reference:
    """The same table rules on the standard library's HTML parser, as an independent check."""

    def __init__(self):
        from html.parser import HTMLParser

        outer = self

        class Parser(HTMLParser):
            def handle_starttag(self, tag, attrs):
                outer.start(tag, dict(attrs))

            def handle_endtag(self, tag):
                outer.end(tag)

            def handle_data(self, data):
                outer.text(data)

        self.parser = Parser(convert_charrefs=True)
        self.found, self.done, self.depth = False, False, 0
        self.rows, self.row, self.cell = [], None, None

    def close_cell(self):
        if self.cell is not None and self.row is not None:
            self.row.append(self.cell)
        self.cell = None

    def close_row(self):
        self.close_cell()
        if self.row is not None:
            self.rows.append(self.row)
        self.row = None

    def start(self, tag, attrs):
        if self.done:
            return
        if tag == "table":
            self.found = True
            self.depth += 1
        elif self.depth == 0:
            return
        elif tag == "tr":
            self.close_row()
            self.row = []
        elif tag in ("td", "th"):
            self.close_cell()
            if self.row is None:
                self.row = []
            self.cell = [tag, False, None, []]
        elif tag == "a" and self.cell is not None and not self.cell[1]:
            self.cell[1], self.cell[2] = True, attrs.get("href")

    def end(self, tag):
        if self.done or self.depth == 0:
            return
        if tag == "table":
            self.depth -= 1
            if self.depth == 0:
                self.close_row()
                self.done = True
        elif tag == "tr":
            self.close_row()
        elif tag in ("td", "th"):
            self.close_cell()

    def text(self, data):
        if self.cell is not None and not self.done:
            self.cell[3].append(data)

    def read(self, html):
        if html is None:
            return False, []
        self.parser.feed(html)
        self.parser.close()
        if not self.done:
            self.close_row()
        rows = [[(c[0], c[1], c[2], " ".join(p.strip() for p in c[3] if p.strip()) or None) for c in r]
                for r in self.rows]
        return self.found, rows


def test_reader_matches_the_standard_parser_on_stored_pages():
    import pyarrow.parquet as pq

    from tests.conftest import data_root

    checked = 0
    for scale in ("sf0.001", "odd"):
        pages = pq.read_table(f"{data_root(scale)}/fetched_pages.parquet", columns=["html"]).column("html").to_pylist()
        for html in pages:
            assert parse_first_table(html) == _Reference().read(html)
            checked += 1
    assert checked > 100
