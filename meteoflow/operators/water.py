"""Drinking-water samples: selection of sample files, cleaning and place matching."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteoflow.functions.text import null_if_missing
from meteoflow.operators.matching import match_city, recode_aliases

# Published column name and the source field it comes from, in table order.
WATER_COLUMNS = [
    ("DATE_PLV", "dateprel"),
    ("CITY_NAME", None),
    ("CONFORMITE_REF_BACT", "plvconformitereferencebact"),
    ("CONFORMITE_REF_CHIM", "plvconformitereferencechim"),
    ("CONFORMITE_BACT", "plvconformitebacterio"),
    ("CONFORMITE_CHIM", "plvconformitechimique"),
    ("CONCLUSION_PLV", "conclusionprel"),
]

COMMUNE = "nomcommuneprinc"


def is_sample_member(archive: Column | str = "archive", member: Column | str = "member") -> Column:
    """True for members that hold sample rows: a downloaded ``dis-`` archive, a ``PLV`` member.

    Unfinished downloads (``crdownload``) are skipped. Tests are case-sensitive.
    """
    a = F.col(archive) if isinstance(archive, str) else archive
    m = F.col(member) if isinstance(member, str) else member
    return a.contains("dis-") & ~a.contains("crdownload") & m.contains("PLV")


def rename_select(df: DataFrame, mapping: list[tuple[str, str]]) -> DataFrame:
    """Keep only the mapped columns, in mapping order, renamed ``(new, old)``."""
    return df.select(*[F.col(old).alias(new) for new, old in mapping])


def water_quality_clean(
    samples: DataFrame,
    locations: DataFrame,
    aliases: DataFrame,
    mode: str = "contains",
    select_members: bool = True,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Sample rows of monitored places, in the seven published columns, after any columns to ``keep``.

    Missing-value tokens become NULL, the commune is recoded through the alias table, then
    matched to the first listed place containing it (``mode="exact"``: equal to it). Rows
    with no match are dropped; repeated rows stay, since samples have no key here. Both
    lookups are broadcast joins, so the sample table is read once and never shuffled.
    """
    rows = samples.where(is_sample_member()) if select_members else samples
    fields = [old for _, old in WATER_COLUMNS if old]
    cleaned = rows.select(*keep, null_if_missing(COMMUNE).alias("_commune"), *[null_if_missing(f).alias(f) for f in fields])
    recoded = recode_aliases(cleaned, "_commune", aliases)
    matched = match_city(recoded, "_commune", locations, mode, out="_city").where(F.col("_city").isNotNull())
    return matched.select(*keep, *[F.col(old if old else "_city").alias(new) for new, old in WATER_COLUMNS])


def commune_lookup(samples: DataFrame, locations: DataFrame, aliases: DataFrame, mode: str = "contains") -> DataFrame:
    """Each distinct commune spelling of the samples, its recoded form, matched place and row count.

    NULL and missing-value tokens are left out. Counting happens before the lookups, so the
    lookups run once per spelling rather than once per row.
    """
    counts = (
        samples.select(null_if_missing(COMMUNE).alias("commune"))
        .where(F.col("commune").isNotNull())
        .groupBy("commune")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    recoded = recode_aliases(counts, "commune", aliases, out="recoded")
    matched = match_city(recoded, "recoded", locations, mode, out="city_name")
    return matched.select("commune", "recoded", "city_name", "n_rows")


def archive_inventory(samples: DataFrame) -> DataFrame:
    """One row per (archive, member): whether it would be read, its rows and distinct samples."""
    counts = samples.groupBy("archive", "member").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("referenceprel").alias("n_samples"),
    )
    return counts.select("archive", "member", is_sample_member().alias("selected"), "n_rows", "n_samples")
