"""Place-name lookups: alias recoding and matching free-text communes to monitored places."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteoflow.session import broadcast_if_small

# Lookup tables above this many rows are joined with a shuffle instead of a broadcast.
MAX_BROADCAST_ROWS = 2_000_000


def _substrings(text: Column) -> Column:
    """Every non-empty substring of ``text`` as an array (n·(n+1)/2 entries for n characters)."""
    n = F.length(text)
    subs = F.flatten(
        F.transform(
            F.sequence(F.lit(1), n),
            lambda i: F.transform(F.sequence(i, n), lambda j: F.substr(text, i, j - i + F.lit(1))),
        )
    )
    return F.when(n > 0, subs)


def place_index(locations: DataFrame, mode: str = "contains") -> DataFrame:
    """Lookup ``(match_key, matched_name)`` built from ``locations(ord, name)``.

    ``mode="contains"``: every substring of each lower-cased place name is a key, so an input
    matches a place when the place's name contains it. ``mode="exact"``: the lower-cased name
    itself is the key. Where several places share a key, the first listed (lowest ``ord``)
    wins, so each key appears once and a join on it never multiplies rows.

    This turns a substring test against every place (a theta join) into an equi-join whose
    lookup side grows with the total length of the place names, not with the data.
    """
    if mode not in ("contains", "exact"):
        raise ValueError(f"unknown match mode {mode!r}")
    lname = F.lower(F.col("name"))
    keys = F.explode(_substrings(lname)) if mode == "contains" else lname
    return (
        locations.select("ord", "name", keys.alias("match_key"))
        .where(F.col("match_key").isNotNull())
        .groupBy("match_key")
        .agg(F.min_by("name", "ord").alias("matched_name"))
    )


def recode_aliases(df: DataFrame, col: str, aliases: DataFrame, out: str | None = None) -> DataFrame:
    """Replace values of ``col`` that equal an alias exactly (case-sensitive) by its place name.

    ``aliases(alias, name)`` has one row per alias. Other values pass through unchanged.
    """
    out = out or col
    lookup = broadcast_if_small(aliases.select(F.col("alias").alias("_alias"), F.col("name").alias("_alias_name")), MAX_BROADCAST_ROWS)
    return (
        df.join(lookup, F.col(col) == F.col("_alias"), "left")
        .withColumn(out, F.coalesce(F.col("_alias_name"), F.col(col)))
        .drop("_alias", "_alias_name")
    )


def index_size_bound(locations: DataFrame, mode: str = "contains") -> int:
    """An upper bound on the rows of :func:`place_index`, from one small aggregation.

    A name of n characters has n·(n+1)/2 substrings, so the index holds at most
    places × L·(L+1)/2 keys for the longest name length L (one key per place when exact).
    """
    n, longest = locations.agg(F.count(F.lit(1)), F.max(F.length("name"))).first()
    longest = longest or 0
    return n * (longest * (longest + 1) // 2 if mode == "contains" else 1)


def match_city(df: DataFrame, col: str, locations: DataFrame, mode: str = "contains", out: str = "city_name") -> DataFrame:
    """Add ``out``: the first listed place whose lower-cased name contains (or, with
    ``mode="exact"``, equals) the lower-cased value of ``col``; NULL when none does.

    No trimming or accent folding happens, so ' VALMORIN' or 'PARIS 01' match nothing; NULL or
    empty input gives NULL. The row count is unchanged. The index is broadcast when its size
    bound allows; beyond it the join shuffles, with adaptive execution splitting hot keys.
    """
    index = place_index(locations, mode)
    if index_size_bound(locations, mode) <= MAX_BROADCAST_ROWS:
        index = F.broadcast(index)
    key = F.lower(F.col(col))
    return (
        df.join(index, key == F.col("match_key"), "left")
        .withColumnRenamed("matched_name", out)
        .drop("match_key")
    )


def keep_known_cities(df: DataFrame, col: str, locations: DataFrame) -> DataFrame:
    """Keep rows whose ``col`` is the name of a monitored place (exact); NULL is dropped."""
    names = broadcast_if_small(locations.select(F.col("name").alias("_known")).distinct(), MAX_BROADCAST_ROWS)
    return df.join(names, F.col(col) == F.col("_known"), "left_semi")


PLACES_AT_ONCE = 1000


def nearest_place(df: DataFrame, lat: str, lon: str, locations: DataFrame, out: str = "place") -> DataFrame:
    """Add ``out``: the name of the location nearest by great-circle distance, on ties the first listed.

    Rows without a coordinate get NULL. Each distinct pair of coordinates is looked up once, against
    lists of at most 1,000 locations at a time, so neither side needs to be small.
    """
    last = locations.agg(F.max("ord")).first()[0]
    if last is None:
        return df.withColumn(out, F.lit(None).cast("string"))
    group = F.floor(F.col("ord") / PLACES_AT_ONCE)
    lists = locations.groupBy(group.alias("_list")).agg(F.collect_list(F.struct("lat", "lon", "ord", "name")).alias("_places"))
    points = df.where(F.col(lat).isNotNull() & F.col(lon).isNotNull()).select(F.col(lat).cast("double").alias("_lat"), F.col(lon).cast("double").alias("_lon")).distinct()

    def apart(place: Column) -> Column:
        """Grows with the distance: the squared half chord between two points of the unit sphere."""
        a, b = F.radians("_lat"), F.radians(place["lat"])
        return F.pow(F.sin((a - b) / 2), F.lit(2)) + F.cos(a) * F.cos(b) * F.pow(F.sin(F.radians(F.col("_lon") - place["lon"]) / 2), F.lit(2))

    nearest = F.array_min(F.transform("_places", lambda p: F.struct(apart(p).alias("apart"), p["ord"].alias("ord"), p["name"].alias("name"))))
    found = points.withColumn("_list", F.explode(F.sequence(F.lit(0), F.lit(last // PLACES_AT_ONCE)))).join(lists, "_list")
    named = found.groupBy("_lat", "_lon").agg(F.min(nearest)["name"].alias(out))
    return df.join(named, (F.col(lat) == F.col("_lat")) & (F.col(lon) == F.col("_lon")), "left").drop("_lat", "_lon")
