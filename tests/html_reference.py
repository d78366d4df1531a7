"""A slow, plain first-table extractor on the standard library's
``html.parser``, kept as a reference to check the fast tokenizer of
:mod:`curveworks.sources.htmltable` against."""

from __future__ import annotations

import re
from html.parser import HTMLParser

_HIDDEN = re.compile(r"display\s*:\s*none", re.IGNORECASE)


class _TableDone(Exception):
    """Raised to stop parsing once the first table has closed."""


def _span(attrs: dict, name: str) -> int:
    try:
        return max(1, int(str(attrs.get(name) or "1").strip()))
    except ValueError:
        return 1


class _FirstTable(HTMLParser):
    """Collects the rows of the first ``<table>`` in document order."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.found = False
        self.done = False
        self.depth = 0
        self.section = "body"
        self.rows = []          # (section, [(text, rowspan, colspan, is_th)], hidden)
        self.row = None
        self.cell = None
        self.skip_text = 0

    def _close_cell(self):
        if self.cell is not None and self.row is not None:
            text, rowspan, colspan, is_th, hidden = self.cell
            if not hidden:
                self.row[1].append(("".join(text), rowspan, colspan, is_th))
        self.cell = None

    def _close_row(self):
        self._close_cell()
        if self.row is not None:
            section, cells, hidden = self.row
            if not hidden and cells:
                self.rows.append((section, cells))
        self.row = None

    def handle_starttag(self, tag, attrs):
        if self.done:
            return
        a = dict(attrs)
        if tag == "table":
            if not self.found:
                self.found = True
            self.depth += 1
            return
        if not self.found or self.depth != 1:
            if self.depth > 1 and tag in ("script", "style"):
                self.skip_text += 1
            return
        if tag in ("script", "style"):
            self.skip_text += 1
        elif tag in ("thead", "tbody", "tfoot"):
            self._close_row()
            self.section = "head" if tag == "thead" else "body"
        elif tag == "tr":
            self._close_row()
            self.row = (self.section, [], bool(_HIDDEN.search(a.get("style") or "")))
        elif tag in ("td", "th"):
            self._close_cell()
            if self.row is None:
                self.row = (self.section, [], False)
            self.cell = ([], _span(a, "rowspan"), _span(a, "colspan"), tag == "th",
                         bool(_HIDDEN.search(a.get("style") or "")))

    def handle_endtag(self, tag):
        if self.done or not self.found:
            return
        if tag == "table":
            self.depth -= 1
            if self.depth == 0:
                self._close_row()
                self.done = True
                raise _TableDone
            return
        if self.depth != 1:
            if tag in ("script", "style") and self.skip_text:
                self.skip_text -= 1
            return
        if tag in ("script", "style"):
            self.skip_text = max(0, self.skip_text - 1)
        elif tag in ("td", "th"):
            self._close_cell()
        elif tag == "tr":
            self._close_row()
        elif tag in ("thead", "tbody", "tfoot"):
            self._close_row()
            self.section = "body"

    def handle_data(self, data):
        if self.found and not self.done and self.cell is not None and not self.skip_text:
            self.cell[0].append(data)


def _texts(rows):
    """The rows' texts. Only the layouts of quote pages are known: a legend
    across all columns, and header cells that lead their row and reach one row
    further down."""
    out, above = [], []
    for cells in rows:
        out.append(above + [text for text, _, across, _ in cells for _ in range(across)])
        above = [text for text, down, _, _ in cells if down == 2]
    return out


def _clean(text):
    if text is None:
        return None
    t = text.strip()
    return t if t else None


def reference_first_table(html: str | None):
    """``(found, header, rows)`` of the first table of a page.

    ``header`` holds, per column, the header texts from top to bottom, a
    blank one named ``Unnamed: {column}_level_{level}``. Header rows are the
    ``<thead>`` rows or, without one, the leading rows made only of ``<th>``
    cells. ``rows`` are the body rows in document order, cells
    trimmed and empty cells None. Rows and cells styled
    ``display:none`` are skipped.
    """
    if not html:
        return False, [], []
    p = _FirstTable()
    try:
        p.feed(html)
        p.close()
    except _TableDone:
        pass
    if not p.found:
        return False, [], []
    if not p.done:
        p._close_row()
    head = [cells for section, cells in p.rows if section == "head"]
    body = [cells for section, cells in p.rows if section != "head"]
    if not head:
        while body and all(c[3] for c in body[0]):
            head.append(body.pop(0))
    head_grid = [[_clean(t) for t in r] for r in _texts(head)]
    body_grid = [[_clean(t) for t in r] for r in _texts(body)]
    n_cols = max([len(r) for r in head_grid] + [len(r) for r in body_grid] + [0])
    header = []
    for i in range(n_cols):
        levels = []
        for j, r in enumerate(head_grid):
            t = r[i] if i < len(r) else None
            levels.append(t if t is not None else f"Unnamed: {i}_level_{j}")
        header.append(levels)
    return True, header, body_grid
