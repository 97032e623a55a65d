"""Place matching and archive selection on literal rows."""

from __future__ import annotations

from pyspark.sql import Row

from meteoflow.operators import water


def test_match_rules_literal(spark):
    locations = spark.createDataFrame(
        [(0, "Nîmes"), (1, "Toulouse"), (2, "Toulon"), (3, "Marseille"), (4, "Villeurbanne"), (5, "Sorel-Moussel"), (6, "Sorel")],
        "ord int, name string",
    )
    aliases = spark.createDataFrame([("NIMES", "Nîmes")], "alias string, name string")
    communes = ["NIMES", "TOULON", "TOUL", "EU", "ILLE", "PARIS 01", "BREST", None, "", "SOREL", " TOULON"]
    df = spark.createDataFrame([Row(c=c) for c in communes], "c string")
    from meteoflow.operators.matching import match_city, recode_aliases

    got = {r["c"]: r["city_name"] for r in match_city(recode_aliases(df, "c", aliases, out="r"), "r", locations).collect()}
    assert got == {
        "NIMES": "Nîmes", "TOULON": "Toulon", "TOUL": "Toulouse", "EU": "Villeurbanne", "ILLE": "Marseille",
        "PARIS 01": None, "BREST": None, None: None, "": None, "SOREL": "Sorel-Moussel", " TOULON": None,
    }
    exact = {r["c"]: r["city_name"] for r in match_city(df, "c", locations, mode="exact").collect()}
    assert exact["TOULON"] == "Toulon" and exact["SOREL"] == "Sorel" and exact["TOUL"] is None


def test_inventory_flags(spark):
    rows = [("dis-2024.zip", "PLV_2024.txt", "a"), ("dis-2024.zip", "PLV_2024.txt", "a"), ("dis-2024.zip", "PLV_2024.txt", None),
            ("dis-1.zip.crdownload", "PLV.txt", "b"), ("other.zip", "PLV.txt", "c"), ("dis-2024.zip", "RES.txt", "d"),
            ("DIS-2024.zip", "plv.txt", "e")]
    df = spark.createDataFrame(rows, "archive string, member string, referenceprel string")
    got = {(r.archive, r.member): (r.selected, r.n_rows, r.n_samples) for r in water.archive_inventory(df).collect()}
    assert got[("dis-2024.zip", "PLV_2024.txt")] == (True, 3, 1)
    assert not any(v[0] for k, v in got.items() if k != ("dis-2024.zip", "PLV_2024.txt"))
