"""Extraction from handwritten pages, including malformed ones.

All page content below is made up for the tests.
"""

import datetime as dt
import random

import pyarrow as pa

from touchline.operators import _html, extract

COUNTRY_PAGE = """<html><head><script>var x = "<table class='items'><tr><td>no</td></tr></table>";</script></head>
<body><table class="items"><thead><tr><th class="zentriert">Clubs</th></tr></thead><tbody>
<tr><td><table class="inline-table"><tr><td rowspan="2"><a href="/l1/startpage/league/A1"><img alt="L1"></a></td>
<td><a href="/l1/startpage/league/A1">Liga &amp; Cup&nbsp;</a></td></tr><tr><td>Tier</td></tr></table></td>
<td class="zentriert">18</td><td class="zentriert">500</td><td class="zentriert">26.1</td>
<td class="rechts">40 %</td><td class="rechts hauptlink">€1.02bn</td></tr>
<tr><td><table class="inline-table"><tr><td rowspan="2"><img alt="none"></td><td>No link</td></tr></table></td>
<td class="zentriert">10<td class="zentriert">200<td class="rechts hauptlink"></td></tr>
</tbody></table><!-- <a href="/in-comment">x</a> --></body></html>"""

LEAGUE_PAGE = """<div id="yw1"><table class="items"><tbody>
<tr><td class="zentriert"><a href="/a/startpage/club/1/saison_id/2022"><img alt="A"></a></td>
<td class="hauptlink no-border-links"><a href="/a/startpage/club/1/saison_id/2022"> Alpha FC </a></td>
<td class="zentriert"><a href="/a/squad">30</a></td><td class="zentriert">25.9</td><td class="zentriert">12</td>
<td class="rechts">€8.20m</td><td class="rechts"><a href="/a">€246.00m</a></td></tr>
<tr><td class="zentriert"></td><td class="hauptlink no-border-links">Beta (no link)</td>
<td class="zentriert">-</td><td class="zentriert"></td><td class="zentriert">-</td><td class="rechts">-</td>
<td class="rechts">-</td></tr>
</tbody></table></div>"""

TEAM_PAGE = """<header><h1 class="data-header__headline-wrapper data-header__headline-wrapper--oswald"> Alpha
FC </h1><div class="data-header__box--big"><div class="data-header__club-info">
<span class="data-header__label">League: <span class="data-header__content"><a href="/l">L1</a></span></span>
<span class="data-header__label">Table position: <span class="data-header__content"><a href="/t">4</a></span></span>
</div></div><div class="data-header__info-box"><div class="data-header__details"><ul class="data-header__items">
<li class="data-header__label">Squad: <span class="data-header__content">29</span></li>
<li class="data-header__label">Age: <span class="data-header__content">24.1</span></li>
<li class="data-header__label">Foreigners: <span class="data-header__content"><a href="/f">9</a></span></li>
<li class="data-header__label">National players: <span class="data-header__content"><a href="/n">3</a></span></li>
</ul></div></div><div class="data-header__content">Record: <span class="greentext"><a href="/r">+€1.50m</a></span>
</div></header><div class="tm-tabs"><a class="tm-tab" href="/a/startpage/club/1/saison_id/2022">Overview</a></div>"""

SQUAD_PAGE = """<table class="items"><thead><tr><th class="zentriert">#</th></tr></thead><tbody>
<tr><td class="zentriert">#</td><td class="posrela">Player</td><td class="zentriert">Born</td></tr>
<tr><td class="zentriert rueckennummer">1</td><td class="posrela"><table class="inline-table"><tr>
<td rowspan="2"><img alt="A. One"></td><td class="hauptlink"><a href="/p1">A. One</a></td></tr>
<tr><td> Goalkeeper </td></tr></table></td><td class="zentriert">Aug 17, 1993 (29)</td>
<td class="zentriert"><img class="flaggenrahmen" alt="Northland">&nbsp;<img class="flaggenrahmen" alt="Southland"></td>
<td class="zentriert"><a><img alt="Alpha FC"></a></td><td class="zentriert">1,88m</td><td class="zentriert">left</td>
<td class="zentriert">&nbsp;</td><td class="zentriert"></td><td class="rechts hauptlink"><a href="/v">€500k</a></td></tr>
<tr><td class="zentriert">2</td><td class="posrela"><table class="inline-table"><tr><td><img alt=""></td>
<td class="hauptlink"><a href="/p2">B. Two</a></td></tr><tr><td>Centre-Back</td></tr></table></td>
<td class="zentriert">- (-)</td><td class="zentriert"><img class="flaggenrahmen" alt="X"><img class="flaggenrahmen" alt="Y"><img class="flaggenrahmen" alt="Z"></td>
<td class="zentriert"></td><td class="zentriert">-</td><td class="zentriert"></td><td class="zentriert">Jul 1, 2019</td>
<td class="zentriert"><a><img alt="Gamma"></a></td><td class="rechts hauptlink">-</td></tr>
</tbody></table>"""

STATS_PAGE = """<table class="items"><tbody>
<tr><td class="posrela"><table class="inline-table"><tr><td class="hauptlink"><a href="/p1">A. One</a></td></tr>
<tr><td class="hauptlink"><a href="/pos">Goalkeeper</a></td></tr></table></td>
<td class="zentriert">1</td><td class="zentriert">29</td><td class="zentriert"></td><td class="zentriert">30</td>
<td class="zentriert">28</td><td class="zentriert">-</td><td class="zentriert">2</td><td class="zentriert">3</td>
<td class="zentriert">-</td><td class="zentriert">Not used</td><td class="zentriert">4</td><td class="zentriert">5</td>
<td class="zentriert">2,35</td><td class="rechts">2.520'</td></tr>
<tr><td class="zentriert">Age</td><td class="zentriert">Apps</td><td class="rechts">Minutes</td></tr>
</tbody></table>"""


def test_league_rows_handle_entities_missing_links_and_unclosed_cells():
    rows = extract.league_rows(_html.parse(COUNTRY_PAGE), "https://site.example/competitions/national/7")
    assert len(rows) == 2
    first, second = rows
    assert first["league_name"].strip() == "Liga & Cup"
    assert first["league_url"] == "https://site.example/l1/startpage/league/A1"
    assert (first["club_num"], first["player_num"], first["total_value"]) == ("18", "500", "€1.02bn")
    assert second["league_name"] is None and second["league_url"] is None
    assert (second["club_num"], second["player_num"], second["total_value"]) == ("10", "200", "")


def test_links_ignore_scripts_and_comments():
    assert extract.link_count(_html.parse(COUNTRY_PAGE)) == 2


def test_team_rows():
    rows = extract.team_rows(_html.parse(LEAGUE_PAGE), "https://site.example/l1/plus/?saison_id=2022")
    assert rows[0]["team_name"].strip() == "Alpha FC"
    assert rows[0]["team_url"] == "https://site.example/a/startpage/club/1/saison_id/2022"
    assert (rows[0]["squad_size"], rows[0]["avg_age"], rows[0]["avg_market"], rows[0]["total_market"]) == (
        "30", "25.9", "€8.20m", "€246.00m")
    assert rows[1]["team_url"] is None and rows[1]["squad_size"] is None and rows[1]["total_market"] is None


def test_team_header_with_one_tab():
    rec = extract.team_header(_html.parse(TEAM_PAGE), "https://site.example/a/startpage/club/1/saison_id/2022")[0]
    assert rec["team_name"].split() == ["Alpha", "FC"]
    assert (rec["table_position"], rec["national_players_num"], rec["transfer_record"]) == ("4", "3", "+€1.50m")
    assert rec["squad_url"] is None


def test_empty_and_missing_html():
    assert extract.team_rows(_html.parse(None), "https://x/") == []
    assert extract.squad_rows(_html.parse(""), "https://x/") == []
    assert extract.team_header(_html.parse(None), "https://x/")[0]["has_headline"] is False


def test_rows_without_end_tags():
    closed = "<table class='items'><tbody><tr><td>a</td><td>b</td></tr><tr><td>c</td></tr></tbody></table>"
    for page in (closed, closed.replace("</td>", "").replace("</tr>", "")):
        table = next(n for n in _html.parse(page).children if not isinstance(n, str))
        body = next(n for n in table.children if not isinstance(n, str))
        assert [[cell.own_text() for cell in row.children] for row in body.children] == [["a", "b"], ["c"]]


def test_repeated_player_keeps_last_fields_at_first_position(spark):
    from touchline.plans.crawl import merge_repeated_players

    rows = spark.createDataFrame([("u", "A", 1, 10), ("u", "B", 2, 20), ("u", "A", 3, 30), ("v", "A", 1, 40)],
                                 "url string, player_name string, position int, goals int")
    assert sorted(map(tuple, merge_repeated_players(rows, "url").collect())) == [
        ("u", "A", 1, 30), ("u", "B", 2, 20), ("v", "A", 1, 40)]


def test_pages_of_a_large_batch_are_parsed_some_at_a_time():
    schema = extract._arrow_schema(extract.TEAM_SCHEMA)
    pages = pa.RecordBatch.from_pylist([{"page_id": i, "url": "https://a.test/l", "html": LEAGUE_PAGE} for i in range(500)])
    taken = []

    def batches():
        taken.append("batch")
        yield pages

    parts = list(extract._rows_job(extract.team_rows, schema, [], True)(batches()))
    assert taken == ["batch"] and max(p.num_rows for p in parts) <= 2 * extract._PAGES
    assert [r["page_id"] for p in parts for r in p.to_pylist()] == [i for i in range(500) for _ in range(2)]


def _tree(node):
    """A comparable form of a tree, with adjacent texts joined."""
    parts = []
    for child in node.children:
        if isinstance(child, str) and parts and isinstance(parts[-1], str):
            parts[-1] += child
        else:
            parts.append(child if isinstance(child, str) else _tree(child))
    return node.tag, node.attrs, parts


def test_plain_pages_are_read_without_the_standard_parser_and_alike():
    rng = random.Random(5)
    # Deliberately corrupted markup, made up for this test.
    noise = ["<", ">", "&", '"', "<!--", "-->", "<script>", "</script>", "<title>", "</td>", "&amp;", "<br/>", "<a b=c>", "<TR>", "\n", "</"]
    pages = [COUNTRY_PAGE, LEAGUE_PAGE]
    assert all(_html._parse_plain(page) is not None for page in pages)
    for _ in range(3000):
        page = rng.choice(pages)
        start = rng.randrange(len(page))
        page = page[start:start + rng.randrange(400)]
        at = rng.randrange(len(page) + 1)
        page = page[:at] + rng.choice(noise) + page[at:]
        standard = _html._TreeBuilder()
        standard.feed(page)
        standard.close()
        assert _tree(_html.parse(page)) == _tree(standard.root), page


def test_attributes_are_read_only_where_asked_for(monkeypatch):
    class Counted:
        read = 0

        def findall(self, text, pattern=_html._ATTRIBUTE):
            Counted.read += 1
            return pattern.findall(text)

    monkeypatch.setattr(_html, "_ATTRIBUTE", Counted())
    page = _html.parse('<table><tr><td class="x">1<td class="y"><a href="/a">2</a><tr><td class="z">3</table><a id="b">4</a>')
    assert extract.link_count(page) == 1 and Counted.read == 2
    first, second = page.find_all("tr")
    assert [e.attrs for e in first.elements()] == [{"class": "x"}, {"class": "y"}, {"href": "/a"}]
    assert [e.text() for e in second.elements()] == ["3"]
