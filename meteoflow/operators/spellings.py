"""Suggestions for place-name spellings that match no monitored place."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteoflow.session import ship_with_tasks

ship_with_tasks(__name__)


def _without_marks(names: pd.Series) -> pd.Series:
    return names.map(lambda n: "".join(c for c in unicodedata.normalize("NFD", n or "") if unicodedata.category(c)[0] != "M").lower())


def plain_form(name: Column | str) -> Column:
    """A name's words in the letters a-z, sorted: case, accents, punctuation, digits and word order are gone."""
    letters = F.regexp_replace(F.pandas_udf(_without_marks, "string")(name), "[^a-z]+", " ")
    return F.array_join(F.array_sort(F.split(F.trim(letters), " ")), " ")


def _shortened(text: Column, most: int) -> Column:
    """The text and what is left of it after deleting up to ``most`` characters."""
    found = last = F.array(text)
    for _ in range(most):
        last = F.array_distinct(F.flatten(F.transform(last, lambda t: F.when(
            F.length(t) > 0, F.transform(F.sequence(F.lit(1), F.length(t)), lambda i: F.concat(F.substr(t, F.lit(1), i - 1), F.substr(t, i + 1)))
        ).otherwise(F.array(t)))))
        found = F.array_union(found, last)
    return found


def suggest_aliases(unmatched: DataFrame, locations: DataFrame, max_distance: int = 1) -> DataFrame:
    """``spelling, place, distance, n_rows``: the location each spelling most likely means.

    ``unmatched`` holds ``spelling`` and ``n_rows``. The distance counts the characters to insert, delete
    or replace between the plain forms; on a tie the first listed location wins. Spellings with no location
    within ``max_distance`` are left out.

    Two names that near share a text left after deleting at most that many characters, so an equi-join on
    these texts finds every candidate without comparing each spelling with each location.
    """
    def keyed(rows: DataFrame, plain: str) -> DataFrame:
        return rows.where(F.col(plain) != "").withColumn("_key", F.explode(_shortened(F.col(plain), max_distance)))

    spellings = keyed(unmatched.select("spelling", "n_rows", plain_form("spelling").alias("_a")), "_a")
    names = keyed(locations.select("ord", "name", plain_form("name").alias("_b")), "_b")
    near = spellings.join(names, "_key").withColumn("distance", F.levenshtein("_a", "_b")).where(F.col("distance") <= max_distance)
    best = near.groupBy("spelling").agg(F.min(F.struct("distance", "ord", "name")).alias("_best"), F.first("n_rows").alias("n_rows"))
    return best.select("spelling", F.col("_best.name").alias("place"), F.col("_best.distance").alias("distance"), "n_rows")
