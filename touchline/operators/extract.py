"""Extracting raw records from stored pages.

Each extractor parses a page once (``mapInArrow``, some pages at a time,
in the partition that holds the page) and emits raw strings and
arrays; typing and cleaning then happen in native Spark expressions.  Page
HTML never crosses a shuffle: callers filter and prune the page table first,
and the extracted rows are small.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from urllib.parse import urljoin

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from touchline.operators import _html
from touchline.operators.layout import spread

# Executors need not have this package installed: the parsing code travels
# with the task, by value.
cloudpickle.register_pickle_by_value(_html)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# ---------------------------------------------------------------- per-page record builders


def _link(cell: _html.Node | None) -> _html.Node | None:
    return cell.find("a") if cell is not None else None


def _text(node: _html.Node | None) -> str | None:
    return node.text() if node is not None else None


def _href(node: _html.Node | None, base: str) -> str | None:
    if node is None or "href" not in node.attrs:
        return None
    return urljoin(base, node.attrs["href"])


def _rows_of(table: _html.Node) -> list[_html.Node]:
    """Rows of a table, its sections included, without rows of nested tables."""
    rows = []
    for child in table.child_elements():
        if child.tag == "tr":
            rows.append(child)
        elif child.tag in ("tbody", "thead", "tfoot"):
            rows.extend(child.child_elements("tr"))
    return rows


def _body_rows(table: _html.Node) -> list[_html.Node]:
    rows = []
    for child in table.child_elements("tbody"):
        rows.extend(child.child_elements("tr"))
    return rows


def league_rows(doc: _html.Node, url: str) -> list[dict]:
    """Rows of ``table.items`` that hold a ``table.inline-table``: one league each."""
    out = []
    for table in doc.find_all("table", ("items",)):
        for row in _rows_of(table):
            inline = row.find("table", ("inline-table",))
            if inline is None:
                continue
            inline_cells = [c for c in inline.elements() if c.tag == "td"]
            name_cell = inline_cells[1] if len(inline_cells) > 1 else None
            cell = next((a for a in inline.ancestors() if a.tag == "td"), None)
            later = []
            if cell is not None and cell.parent is not None:
                siblings = cell.parent.child_elements()
                later = siblings[siblings.index(cell) + 1:]
            centred = [s for s in later if s.attrs.get("class") == "zentriert"]
            value = next((s for s in later if s.attrs.get("class") == "rechts hauptlink"), None)
            out.append({
                "league_name": _text(_link(name_cell)),
                "league_url": _href(inline.find("a"), url),
                "club_num": _text(centred[0]) if len(centred) > 0 else None,
                "player_num": _text(centred[1]) if len(centred) > 1 else None,
                "total_value": _text(value),
            })
    return out


def team_rows(doc: _html.Node, url: str) -> list[dict]:
    """Rows of the ``tbody`` of the items table inside ``#yw1``: one team each."""
    box = doc.find(pred=lambda e: e.attrs.get("id") == "yw1")
    table = box.find("table", ("items",)) if box is not None else None
    if table is None:
        return []
    out = []
    for row in _body_rows(table):
        cells = [c for c in row.child_elements("td")]
        name_link = _link(next((c for c in cells if c.has_class("hauptlink", "no-border-links")), None))
        right = [c for c in cells if c.has_class("rechts")]
        total_link = next((a for c in right for a in [c.find("a")] if a is not None), None)
        out.append({
            "team_name": _text(name_link),
            "team_url": _href(name_link, url),
            "squad_size": _text(_link(cells[2])) if len(cells) > 2 else None,
            "avg_age": _text(cells[3]) if len(cells) > 3 else None,
            "foreigners_num": _text(cells[4]) if len(cells) > 4 else None,
            "avg_market": right[0].own_text() if right else None,
            "total_market": _text(total_link),
        })
    return out


def team_header(doc: _html.Node, url: str) -> list[dict]:
    """The header of a team page: always one record; ``has_headline`` tells whether it has a name."""
    headline = doc.find(cls=("data-header__headline-wrapper--oswald",))
    big = doc.find(cls=("data-header__box--big",))
    club_info = big.find("div", ("data-header__club-info",)) if big is not None else None
    position_spans = []
    if club_info is not None:
        position_spans = [s for s in club_info.find_all("span", ("data-header__content",))
                          if any(a.tag == "span" and a.has_class("data-header__label") for a in s.ancestors())]
    info = doc.find(cls=("data-header__info-box",))
    detail_spans = []
    if info is not None:
        for details in info.find_all("div", ("data-header__details",)):
            for items in details.find_all("ul", ("data-header__items",)):
                for li in items.find_all("li", ("data-header__label",)):
                    detail_spans.extend(li.find_all("span", ("data-header__content",)))
    record_link = doc.find("a", pred=lambda a: any(
        s.tag == "span" and any(c.has_class("data-header__content") for c in s.ancestors())
        for s in a.ancestors()))
    tabs_box = doc.find("div", ("tm-tabs",))
    tabs = list(tabs_box.find_all("a", ("tm-tab",))) if tabs_box is not None else []
    return [{
        "has_headline": headline is not None,
        "team_name": _text(headline),
        "table_position": _text(_link(position_spans[1])) if len(position_spans) > 1 else None,
        "national_players_num": _text(_link(detail_spans[3])) if len(detail_spans) > 3 else None,
        "transfer_record": _text(record_link),
        "squad_url": _href(tabs[1], url) if len(tabs) > 1 else None,
    }]


def _main_items_table(doc: _html.Node) -> _html.Node | None:
    return doc.find("table", ("items",))


def squad_rows(doc: _html.Node, url: str) -> list[dict]:
    """Body rows of the items table with a player link: one player each, from the row's own cells."""
    table = _main_items_table(doc)
    if table is None:
        return []
    out = []
    for row in _body_rows(table):
        inline = row.find("table", ("inline-table",))
        name_cell = inline.find("td", ("hauptlink",)) if inline is not None else None
        name_link = _link(name_cell)
        if name_link is None:
            continue
        position_cell = next((c for c in inline.find_all("td") if c.own_text().strip()), None)
        centred = [c for c in row.child_elements("td") if c.has_class("zentriert")]

        def cell(i):
            return centred[i] if len(centred) > i else None

        def img_alt(c):
            img = c.find("img") if c is not None else None
            return img.attrs.get("alt") if img is not None else None

        flags = cell(2)
        value_cell = next((c for c in row.child_elements("td") if c.has_class("rechts")), None)
        out.append({
            "player_name": name_link.text(),
            "player_position": position_cell.own_text() if position_cell is not None else None,
            "birth": _text(cell(1)),
            "flags": [i.attrs.get("alt") or "" for i in flags.find_all("img", ("flaggenrahmen",))]
            if flags is not None else [],
            "current_club": img_alt(cell(3)),
            "height": _text(cell(4)),
            "foot": _text(cell(5)),
            "joined": _text(cell(6)),
            "signed_from": img_alt(cell(7)),
            "market_value": _text(_link(value_cell)),
        })
    return out


def stats_rows(doc: _html.Node, url: str) -> list[dict]:
    """Body rows of the items table with a player: thirteen centred cells and the minutes cell."""
    table = _main_items_table(doc)
    if table is None:
        return []
    out = []
    for row in _body_rows(table):
        inline = row.find("table", ("inline-table",))
        links = [a for td in inline.find_all("td", ("hauptlink",)) for a in td.find_all("a")] if inline else []
        if not links:
            continue
        centred = [c.text() for c in row.child_elements("td") if c.has_class("zentriert")]
        minutes = next((c for c in row.child_elements("td") if c.has_class("rechts")), None)
        out.append({"player_name": links[0].text(), "cells": centred, "minutes": _text(minutes)})
    return out


def link_count(doc: _html.Node) -> int:
    """``a`` elements with an ``href``, outside scripts and comments."""
    return sum(1 for a in doc.find_all("a") if "href" in a.attrs)


# ---------------------------------------------------------------- Spark wrappers

LEAGUE_SCHEMA = ("page_id bigint, position int, league_name string, league_url string, club_num string, "
                 "player_num string, total_value string")
TEAM_SCHEMA = ("page_id bigint, position int, team_name string, team_url string, squad_size string, "
               "avg_age string, foreigners_num string, avg_market string, total_market string")
HEADER_SCHEMA = ("page_id bigint, has_headline boolean, team_name string, table_position string, "
                 "national_players_num string, transfer_record string, squad_url string")
SQUAD_SCHEMA = ("page_id bigint, position int, player_name string, player_position string, birth string, "
                "flags array<string>, current_club string, height string, foot string, joined string, "
                "signed_from string, market_value string")
STATS_SCHEMA = "page_id bigint, position int, player_name string, cells array<string>, minutes string"


# Pages whose records are built at a time: what a task holds does not depend on the size of its batches.
_PAGES = 32


def _some_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    """The pages of ``batches``, some at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, _PAGES):
            yield batch.slice(at, _PAGES).to_pylist()


def _arrow_schema(ddl: str) -> pa.Schema:
    """The Arrow form of a list of column definitions."""
    types = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string(), "boolean": pa.bool_(),
             "timestamp": pa.timestamp("us", "UTC"), "array<string>": pa.list_(pa.string())}
    return pa.schema([(name, types[kind]) for name, kind in (c.strip().split(" ") for c in ddl.split(","))])


def _rows_job(builder: Callable[[_html.Node, str], list[dict]], schema: pa.Schema, carry: list[str], numbered: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pages in _some_pages(batches):
            out = []
            for page in pages:
                for pos, rec in enumerate(builder(_html.parse(page["html"]), page["url"])):
                    rec["page_id"] = page["page_id"]
                    if numbered:
                        rec["position"] = pos
                    for c in carry:
                        rec[c] = page[c]
                    out.append(rec)
            yield pa.RecordBatch.from_pylist(out, schema)

    return run


def extract_records(pages: DataFrame, kind: str, carry: tuple[str, ...] = ()) -> DataFrame:
    """Raw records of ``pages`` (page_id, url, html and the ``carry`` columns) for one page kind.

    Kinds: ``league`` (country pages), ``team`` (league season pages),
    ``header`` (team pages), ``squad`` and ``stats``.  ``carry`` columns are
    copied onto every record, so no join back to the pages is needed.
    """
    jobs = {
        "league": (league_rows, LEAGUE_SCHEMA, True),
        "team": (team_rows, TEAM_SCHEMA, True),
        "header": (team_header, HEADER_SCHEMA, False),
        "squad": (squad_rows, SQUAD_SCHEMA, True),
        "stats": (stats_rows, STATS_SCHEMA, True),
    }
    builder, schema, numbered = jobs[kind]
    carry = [c for c in carry if c not in ("page_id", "html")]
    carried = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pages.schema.fields if f.name in carry)
    full = f"{schema}, {carried}" if carried else schema
    job = _rows_job(builder, _arrow_schema(full), carry, numbered)
    inputs = ["page_id", "url", "html", *[c for c in carry if c != "url"]]
    return spread(pages.select(*inputs), ["page_id"]).mapInArrow(job, full)


_COUNTS = "page_id bigint, kind string, status int, ok boolean, data_rows int, links int"


def _count_job(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    builders = {"country": league_rows, "league": team_rows, "squad": squad_rows, "stats": stats_rows}
    schema = _arrow_schema(_COUNTS)
    for pages in _some_pages(batches):
        rows = []
        for page in pages:
            doc, url, kind, status = _html.parse(page["html"]), page["url"], page["kind"], page["status"]
            data_rows = 0
            if page["parse"] and kind == "team":
                data_rows = 1 if team_header(doc, url)[0]["has_headline"] else 0
            elif page["parse"] and kind in builders:
                data_rows = len(builders[kind](doc, url))
            rows.append({"page_id": page["page_id"], "kind": kind, "status": status, "ok": status == 200,
                         "data_rows": data_rows, "links": link_count(doc)})
        yield pa.RecordBatch.from_pylist(rows, schema)


def page_counts(pages: DataFrame) -> DataFrame:
    """Per page: kind, status, the data rows its extractor yields (when ``parse`` is true) and its links."""
    return spread(pages.select("page_id", "url", "html", "kind", "status", "parse"), ["page_id"]).mapInArrow(
        _count_job, _COUNTS)
