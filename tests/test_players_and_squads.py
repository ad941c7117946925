"""Jobs on squads, players and value histories, against plain loops over the stored rows."""

import math
import re
from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest

from touchline import schemas
from touchline.operators.periods import value_periods
from touchline.plans import feeds, squads


def newest(spark, root):
    """The newest version of every detail entry."""
    kept = {}
    for row in spark.read.schema(schemas.DETAIL_FEED).parquet(f"{root}/detail_feed.parquet").collect():
        if row.entry_key not in kept or row.scraped_at > kept[row.entry_key].scraped_at:
            kept[row.entry_key] = row
    return kept.values()


def last_listings(listed, name=lambda p: p.player_name):
    return {name(p): p for p in listed or [] if name(p) is not None}


def rows_of(frame):
    return sorted((tuple(r) for r in frame.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


def in_order(rows):
    return sorted(rows, key=lambda r: tuple((v is None, str(v)) for v in r))


@pytest.fixture(scope="module")
def made(spark, tmp_path_factory):
    """A few entries made up for the test: ties, repeats, padded names, missing values and an older version."""
    def player(name, value, position="Goalkeeper", birth="Sep 3, 1996", club=" Club A", goals=1, age=20):
        return (name, position, birth, None, club, 0, "left", None, None, value, age, 1, 10, goals, 0, 0, 0, 0, 0, 0, 1.0, 900)

    teams = [("North", "1", "-€3.20m", "4", [player("A", 5.0), player("B", 0.0), player(" A ", 7.0), player("B", 1.0)]),
             ("South", " 2 ", "-", "x", [player("C", 6.0), player(None, 99.0), player("D", None)]),
             ("East", "99999999999", "+€12k", None, [player("E", 13.0)]), ("West", "-", None, "", []),
             (None, "3", "€0", "0", None)]
    later = [("North", "2", "€1m", "4", [player("A", 4.0, club="Club B", goals=None), player("C", float("inf")), player("", 3.0)])]
    day = datetime(2024, 8, 1)
    entries = [("L_X_2022", day, "L", "X", 2022, teams), ("L_X_2022", day - timedelta(1), "L", "X", 2022, later),
               ("L_X_2022", day, "L", "X", 2022, teams), ("L_X_2023", day, "L\t", "X", 2023, later), ("gone", day, None, "X", None, teams[:1])]
    feed = [(1, day, " X", "L", 2022, [("North ", "/n", "2", "20", "1", "€1", "€20"), ("None", "/o", "-", "20", "1", "€1", None)]),
            (2, day, "X", "L", 2023, [("North", "/n", "3", "20", "1", "€1", "€4"), (None, "/x", "3", "20", "1", "€1", "€4")])]
    root = str(tmp_path_factory.mktemp("made"))
    spark.createDataFrame(entries, schemas.DETAIL_FEED).write.parquet(f"{root}/detail_feed.parquet")
    spark.createDataFrame(feed, schemas.TEAM_FEED).write.parquet(f"{root}/team_feed.parquet")
    return root


@pytest.fixture(params=["odd", "made"])
def root(request):
    return request.getfixturevalue(request.param)


def plain_money(text):
    found = re.fullmatch(r"([+-]?)€([0-9.]+)(bn|m|k|)", (text or "").strip())
    scale = {"bn": 10**9, "m": 10**6, "k": 10**3, "": 1}
    return None if not found else float(found[1] + "1") * round(float(found[2]) * scale[found[3]], 6)


def test_value_vs_position(spark, root):
    want = []
    whole = lambda text: int(text.strip()) if re.fullmatch(r"\s*[0-9]{1,9}\s*", text or "") else None
    for entry in newest(spark, root):
        values = [sum(p.market_value or 0 for p in last_listings(t.players).values()) or None for t in entry.teams]
        for i, team in enumerate(entry.teams):
            rank = None if values[i] is None else 1 + sum(v is not None and v > values[i] for v in values)
            place = whole(team.table_position)
            want.append((entry.entry_key, i, entry.season, team.team_name, place, values[i], rank,
                         None if rank is None or place is None else rank - place,
                         plain_money(team.current_transfer_record), whole(team.national_players_num)))
    assert rows_of(squads.team_value_vs_position(spark, root)) == in_order(want)


def test_reconciliation_keeps_every_team_of_both_sides(spark, root):
    strip = lambda text: None if text is None else text.strip()
    left = [r.asDict() for r in feeds.team_measures(spark, root).collect()]
    right = [(e, i, t) for e in newest(spark, root) for i, t in enumerate(e.teams)]
    key = lambda *parts: None if None in parts else parts
    lefts = [key(r["season"], *[strip(r[c]) for c in squads.NAMES]) for r in left]
    rights = [key(e.season, strip(e.country_name), strip(e.league_name), strip(t.team_name)) for e, _, t in right]
    by_key = defaultdict(list)
    for i, k in enumerate(rights):
        by_key[k].append(i)
    pairs = [(i, j) for i, k in enumerate(lefts) if k for j in by_key[k]]
    pairs += [(i, None) for i in set(range(len(left))) - {i for i, _ in pairs}]
    pairs += [(None, j) for j in set(range(len(right))) - {j for _, j in pairs}]
    want = []
    for i, j in pairs:
        row = left[i] if i is not None else {}
        entry, at, team = right[j] if j is not None else (None, None, None)
        named = last_listings(team.players).values() if team else []
        count, value = (len(named), float(sum(p.market_value or 0 for p in named))) if team else (None, None)
        names = ([row["season"], *[strip(row[c]) for c in squads.NAMES]] if row else
                 [entry.season, strip(entry.country_name), strip(entry.league_name), strip(team.team_name)])
        gap = lambda a, b: None if a is None or b is None else a - b
        want.append((row.get("team_url"), entry and entry.entry_key, at,
                     "both" if row and entry else "team_feed" if row else "detail_feed", *names, row.get("squad_size"), count,
                     gap(count, row.get("squad_size")), row.get("total_market"), value, gap(value, row.get("total_market"))))
    got = rows_of(squads.team_source_reconciliation(spark, root))
    assert got == in_order(want)


def test_periods_do_not_depend_on_order_and_repeats(spark):
    start = datetime(2024, 3, 1, 20)
    values = [1.0, 1.0, None, None, 2.0, 1.0, 1.0, 1.0]
    rows = [("k", start + timedelta(hours=3 * i), v) for i, v in enumerate(values)] + [("other", start, None)]
    for part in (rows, rows[::-1]):
        got = value_periods(spark.createDataFrame(part, "k string, at timestamp, v double").repartition(3), ["k"], "at", ["v"])
        at = lambda i: None if i is None else start + timedelta(hours=3 * i)
        assert rows_of(got.select("k", "valid_from", "valid_to", "v", "rows")) == in_order(
            [("k", at(a), at(b), v, n) for a, b, v, n in [(0, 2, 1.0, 2), (2, 4, None, 2), (4, 5, 2.0, 1), (5, None, 1.0, 3)]]
            + [("other", start, None, None, 1)])
