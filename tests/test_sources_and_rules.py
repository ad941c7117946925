"""Country list readers and warehouse rules on small built tables."""

import os

from touchline.operators.validate import check_constraints, drop_empty_groups, first_failed_rule, require_structure
from touchline.sources.tables import read_countries


def test_read_countries_from_csv_and_seeds(spark, scratch_dir):
    path = os.path.join(scratch_dir, "countries.csv")
    with open(path, "w", encoding="utf-8") as fh:
        # Made-up country names for the test; the second has a space and a tab around it.
        fh.write("country_id,country_name\n7,Northland\n8, Southland\t\n9,\n")
    rows = {r["country_id"]: r["country_name"] for r in read_countries(spark, path, fmt="csv").collect()}
    assert rows == {7: "Northland", 8: "Southland", 9: None}
    seeds = read_countries(spark).collect()
    assert len(seeds) == 5 and all(r["country_name"] for r in seeds)


def test_check_constraints_finds_every_rule(spark):
    parents = spark.createDataFrame([(1, "A")], "country_id int, country_name string")
    leagues = spark.createDataFrame(
        [(0, 1, "Short"), (1, 2, "A league name that is far longer than thirty"), (1, None, None)],
        "league_id bigint, country_id int, league_name string")
    found = check_constraints("leagues", leagues, "league_id", ["league_id", "country_id", "league_name"],
                              {"league_name": 30}, {"country_id": parents})
    got = sorted((r["row_id"], r["rule"], r["column_name"]) for r in found.collect())
    assert got == [(1, "foreign_key", "country_id"), (1, "max_length", "league_name"),
                   (1, "not_null", "country_id"), (1, "not_null", "league_name"),
                   (1, "primary_key", "league_id")]


def test_structure_and_field_rules(spark):
    docs = spark.createDataFrame([("A", [1]), (None, [2]), ("B", [])], "name string, items array<int>")
    assert require_structure(docs, ["name"]).count() == 2
    assert drop_empty_groups(docs, "items").count() == 2
    rule, names = first_failed_rule(["a", "b"], ["a"])
    rows = spark.createDataFrame([(None, "x"), ("", "x"), (" ", None), (" ", "y"), ("0", "-")], "a string, b string")
    assert [r["r"] for r in rows.select(rule.alias("r")).collect()] == [
        "missing:a", "missing:a", "missing:b", "blank:a", None]
    assert names == ["missing:a", "missing:b", "blank:a"]
