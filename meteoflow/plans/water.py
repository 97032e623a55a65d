"""Water-sample jobs over a folder of tables."""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from itertools import batched

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from meteoflow.operators import incidents, resources, water
from meteoflow.operators.spellings import suggest_aliases
from meteoflow.plans.common import replace_and_read
from meteoflow.session import broadcast_if_small, read_table, work_dir
from meteoflow.sources.listing import extract_resource_cards
from meteoflow.sources.sinks import append_table, read_loads, write_load
from meteoflow.sources.zipped_csv import read_archives

WATER_TABLE = "HUBEAU_CLEAN"
LOADS_AT_ONCE = 8  # loads of a backfill that are written side by side


def _lookups(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "locations"), read_table(spark, data_dir, "location_aliases")


def water_quality_clean_frame(spark: SparkSession, data_dir: str, mode: str = "contains", keep: tuple[str, ...] = ()) -> DataFrame:
    """HUBEAU_CLEAN rows as a DataFrame: sample members only, communes matched to places."""
    locations, aliases = _lookups(spark, data_dir)
    return water.water_quality_clean(read_table(spark, data_dir, "water_samples"), locations, aliases, mode=mode, keep=keep)


def _add_load(spark: SparkSession, rows: DataFrame, target: str | None, load_id: str | None = None) -> tuple[int, DataFrame]:
    """Add rows to the water table under ``target`` as one load; returns their number and the stored rows."""
    table, load_id = f"{target or work_dir(spark, 'WATER')}/{WATER_TABLE}", load_id or uuid.uuid4().hex
    return write_load(rows, table, load_id), spark.read.schema(rows.schema).parquet(f"{table}/_load={load_id}")


def water_table(spark: SparkSession, target: str) -> DataFrame:
    """The water table under ``target``: the rows of all loads, whichever job made them."""
    return read_loads(spark, f"{target}/{WATER_TABLE}")


def water_quality_clean(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Clean the sample rows of monitored places, append them to the water table under ``target``
    (a fresh shared folder by default) and return the appended rows."""
    return _add_load(spark, water_quality_clean_frame(spark, data_dir), target)[1]


def water_archive_load(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Load downloaded archives: read the sample members of every complete archive in
    ``water_archives``, clean and match their rows, append them to the water table under ``target``
    (a fresh shared folder by default) and return the appended rows."""
    rows = read_archives(read_table(spark, data_dir, "water_archives"), [water.COMMUNE, *[old for _, old in water.WATER_COLUMNS if old]])
    return _add_load(spark, water.water_quality_clean(rows, *_lookups(spark, data_dir), select_members=False), target)[1]


def water_quality_clean_exact_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """HUBEAU_CLEAN rows where the commune must equal a place name (case-insensitive)."""
    return water_quality_clean_frame(spark, data_dir, mode="exact")


def match_city_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every commune spelling in the water files, its recoded form, matched place and row count."""
    locations, aliases = _lookups(spark, data_dir)
    return water.commune_lookup(read_table(spark, data_dir, "water_samples"), locations, aliases)


def suggest_city_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commune spellings that match no monitored place, with the place they most likely mean and the rows lost."""
    locations, aliases = _lookups(spark, data_dir)
    spellings = water.commune_lookup(read_table(spark, data_dir, "water_samples").where(water.is_sample_member()), locations, aliases)
    return suggest_aliases(spellings.where("city_name is null").select(F.col("commune").alias("spelling"), "n_rows"), locations)


def water_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """When a supply network of a monitored place failed its quality limits, and when it was in order again."""
    return incidents.water_incidents(water_quality_clean_frame(spark, data_dir, keep=("cdreseau",)))


def water_archive_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive members: whether they hold sample rows, with row and distinct-sample counts."""
    return water.archive_inventory(read_table(spark, data_dir, "water_samples"))


def _cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_resource_cards(read_table(spark, data_dir, "resource_pages"))


def resource_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download cards of the stored listing pages: title, update line and date, link."""
    return _cards(spark, data_dir).drop("card_text")


def last_loaded_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest load time and number of loads of each table in the load log."""
    return resources.last_loaded_at(read_table(spark, data_dir, "load_log"))


def resource_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive cards updated after the water table's last load, without department files or PDFs."""
    since = resources.load_cutoff(read_table(spark, data_dir, "load_log"), WATER_TABLE)
    fresh = resources.select_fresh_resources(_cards(spark, data_dir), since)
    return fresh.select("page_id", "card_pos", "title", "updated_on", "link")


def water_refresh(spark: SparkSession, data_dir: str, target: str | None = None, clock=None) -> DataFrame:
    """The scheduled water job.

    Takes the cut-off from the given load log and the one that earlier runs left beside the
    table, whichever is later, selects archives whose cards are fresh, cleans and
    matches their sample rows and loads them into the water table at ``target``, then records
    the load time and row count in a load log beside it. Returns the loaded rows.

    Each load goes to its own folder named after its cut-off and replaces that folder, so a
    run repeated before its log entry is written (after a crash, say) loads the same archives
    again without doubling rows; the next run starts from the new cut-off.
    """
    target = target or work_dir(spark, WATER_TABLE)
    log = read_table(spark, data_dir, "load_log").select("table_name", "loaded_at")
    try:
        log = log.union(spark.read.parquet(f"{target}/load_log").select("table_name", "loaded_at"))
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":  # the first run has no log of its own yet
            raise
    since = resources.load_cutoff(log, WATER_TABLE)
    titles = resources.select_fresh_resources(_cards(spark, data_dir), since).select(F.col("title").alias("archive")).distinct()
    samples = read_table(spark, data_dir, "water_samples").join(broadcast_if_small(titles), "archive", "left_semi")
    locations, aliases = _lookups(spark, data_dir)
    rows = water.water_quality_clean(samples, locations, aliases)
    load_id = since.strftime("%Y%m%dT%H%M%S%f") if since else "initial"
    n, stored = _add_load(spark, rows, target, load_id)
    now = (clock or (lambda: dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)))()
    log = spark.createDataFrame([(WATER_TABLE, now, n)], "table_name string, loaded_at timestamp_ntz, n_rows bigint")
    append_table(log, f"{target}/load_log")
    return stored


def _crawled_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing pages with ``crawled_on``, the date in the page's address; others are left out."""
    found = F.regexp_extract("url", r"[?&]crawl=(\d{4}-\d\d-\d\d)(?:[&#]|$)", 1)
    pages = read_table(spark, data_dir, "resource_pages")
    return pages.withColumn("crawled_on", F.try_to_timestamp(found, F.lit("yyyy-MM-dd")).cast("date")).where("crawled_on is not null")


def water_load_history(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Backfill the water table under ``target`` (a fresh shared folder by default): replay the scheduled
    water job once for every date on which the archive listing was crawled.

    Each run sees the pages of its date, takes its cut-off from the load log that the runs before left
    beside the table, loads the archives updated since, and is logged at its date's midnight, also when
    it loads nothing. Returns one row per run and loaded archive, with the date of the run before.

    As every run leaves its midnight in the log, the cut-offs and archives of all runs are found together;
    the runs of a block are then loaded side by side and logged. Sample rows are cleaned once and stored by
    archive, so a run reads only what it loads. A replay that was interrupted goes on after its last logged
    run, and its loads replace unfinished ones.
    """
    target = target or work_dir(spark, "WATER_HISTORY")
    log_path, log_schema = f"{target}/load_log", "table_name string, loaded_at timestamp_ntz, n_rows bigint"
    append_table(spark.createDataFrame([], log_schema), log_path)
    log = spark.read.schema(log_schema).parquet(log_path)
    last = resources.load_cutoff(log, WATER_TABLE)
    pages = _crawled_pages(spark, data_dir)
    midnight = F.col("crawled_on").cast("timestamp_ntz")
    new = pages.select(F.lit(WATER_TABLE).alias("table_name"), midnight.alias("loaded_at")).distinct()
    new = new if last is None else new.where(F.col("loaded_at") > F.lit(last.isoformat(sep=" ")).cast("timestamp_ntz"))
    cutoffs = resources.earlier_loads(log.select("table_name", "loaded_at").union(new), WATER_TABLE).join(new.select("loaded_at"), "loaded_at", "left_semi")
    runs = replace_and_read(spark, cutoffs.select(F.col("loaded_at").cast("date").alias("crawled_on"), "since"), f"{target}/_runs")

    crawled = extract_resource_cards(pages).join(pages.select("page_id", "crawled_on"), "page_id").join(F.broadcast(runs), "crawled_on")
    fresh = resources.select_fresh_resources(crawled, F.col("since")).select("crawled_on", F.col("title").alias("archive"), "since").distinct()
    fresh = replace_and_read(spark, fresh, f"{target}/_fresh")
    samples = read_table(spark, data_dir, "water_samples").join(broadcast_if_small(fresh.select("archive").distinct()), "archive", "left_semi")
    cleaned = water.water_quality_clean(samples, *_lookups(spark, data_dir), keep=["archive"])
    cleaned.write.mode("overwrite").partitionBy("archive").parquet(f"{target}/_rows")
    rows = spark.read.schema(cleaned.schema).parquet(f"{target}/_rows")
    sizes = rows.groupBy("archive").agg(F.count("*").alias("n"))
    loads = replace_and_read(spark, fresh.join(sizes, "archive", "left"), f"{target}/_loads")

    def load(run: Row) -> tuple[str, dt.datetime, int]:
        n, _ = _add_load(spark, rows.where(F.col("archive").isin(run.archives)).drop("archive"), target, f"crawl-{run.crawled_on}")
        return WATER_TABLE, dt.datetime.combine(run.crawled_on, dt.time()), n

    # An archive without rows has nothing to load; a run without archives still leaves its empty load.
    found = loads.where("n > 0").groupBy("crawled_on").agg(F.collect_list("archive").alias("archives"))
    todo = runs.join(found, "crawled_on", "left").select("crawled_on", F.coalesce("archives", F.array().cast("array<string>")).alias("archives"))
    with ThreadPoolExecutor(LOADS_AT_ONCE) as pool:
        for block in batched(sorted(todo.collect()), 8 * LOADS_AT_ONCE):
            append_table(spark.createDataFrame(list(pool.map(load, block)), log_schema), log_path)
    return loads.select(F.col("crawled_on").alias("crawl_date"), F.col("archive").alias("title"), F.col("since").cast("date").alias("previous_crawl"), F.coalesce("n", F.lit(0)).alias("n_rows"))
