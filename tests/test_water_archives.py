"""Loads of downloaded archives; the archives of the second test are made up, some deliberately damaged."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
import zipfile
from collections import Counter

import pyarrow.parquet as pq
import pytest

from meteoflow.functions.text import MISSING_TOKENS
from meteoflow.operators.water import WATER_COLUMNS
from meteoflow.operators.water import water_quality_clean as clean_rows
from meteoflow.plans import streams, water
from meteoflow.session import read_table
from meteoflow.sources.zipped_csv import read_archives
from tests.test_jobs import _cards


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_load_equals_a_plain_reading_of_the_archives(spark, data_root, folder):
    tables = {n: pq.read_table(os.path.join(data_root, folder, f"{n}.parquet")).to_pylist() for n in ("water_archives", "locations", "location_aliases")}
    places = [p["name"] for p in sorted(tables["locations"], key=lambda p: p["ord"])]
    aliases = {a["alias"]: a["name"] for a in tables["location_aliases"]}
    wanted = []
    for file in tables["water_archives"]:
        if "dis-" not in file["file_name"] or "crdownload" in file["file_name"] or not zipfile.is_zipfile(io.BytesIO(file["content"])):
            continue
        with zipfile.ZipFile(io.BytesIO(file["content"])) as archive:
            for member in archive.namelist():
                for row in csv.DictReader(io.StringIO(archive.read(member).decode("utf-8-sig"), newline="")) if "PLV" in member else ():
                    row = {k: None if v in MISSING_TOKENS else v for k, v in row.items()}
                    commune = aliases.get(row.get("nomcommuneprinc"), row.get("nomcommuneprinc"))
                    city = next((p for p in places if commune and commune.lower() in p.lower()), None)
                    if city:
                        wanted.append(tuple(row.get(old) if old else city for _, old in WATER_COLUMNS))
    assert _rows(water.water_archive_load(spark, os.path.join(data_root, folder))) == sorted(wanted, key=str) != []


def _zip(members, method=zipfile.ZIP_DEFLATED) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", method) as archive:
        for name, text in members.items():
            archive.writestr(name, text)
    return out.getvalue()


@pytest.mark.parametrize("method", [zipfile.ZIP_DEFLATED, zipfile.ZIP_STORED, zipfile.ZIP_BZIP2])
def test_odd_and_damaged_archives(spark, method):
    good = _zip({
        "a/PLV_1.txt": b"\xef\xbb\xbfb,a,more\r\n" + '"x, ""y""\r\nz",é ,1\r\n\r\nonly\r\n'.encode(),
        "PLV_2.txt": "a\n" + "long" * 100_000 + "\n", "PLV_3.txt": "", "PLV_4.txt": "a,b", "plv_5.txt": "a\nno\n", "PLV/": "",
    }, method)
    flipped = bytearray(good)
    flipped[60] ^= 255
    files = [("dis-1.zip", good), ("dis-1 (1).zip", good), ("dis-2.zip", good[:-40]), ("dis-3.zip", b""), ("dis-4.zip", None), ("dis-5.zip", bytes(flipped)), ("dis-6.zip.crdownload", good), ("DIS-7.zip", good), (None, good)]
    found = read_archives(spark.createDataFrame(files, "file_name string, content binary"), ["a", "b", "c"])
    one = [("PLV_2.txt", "long" * 100_000, None, None), ("a/PLV_1.txt", "é ", 'x, "y"\r\nz', None), ("a/PLV_1.txt", None, "only", None)]
    assert _rows(found) == sorted([(name, *row) for name in ("dis-1.zip", "dis-1 (1).zip") for row in one], key=str)


def test_every_kind_of_load_adds_to_one_table(spark, odd, tmp_path):
    target, wanted = str(tmp_path), []
    for load in (water.water_quality_clean, water.water_archive_load, water.water_archive_load, water.water_refresh):
        wanted += _rows(load(spark, odd, target))
    wanted += _rows(water.water_quality_clean_frame(spark, odd))
    streams.water_quality_stream_load(spark, odd, target)
    assert _rows(water.water_table(spark, target)) == sorted(wanted, key=str)


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_history_replays_every_crawl(spark, data_root, folder, tmp_path):
    data_dir = os.path.join(data_root, folder)
    pages = {}
    for page in pq.read_table(os.path.join(data_dir, "resource_pages.parquet")).to_pylist():
        pages.setdefault(dt.date.fromisoformat(page["url"].split("crawl=")[1][:10]), []).append(page["html"])
    sizes = Counter(r.archive for r in clean_rows(read_table(spark, data_dir, "water_samples"), read_table(spark, data_dir, "locations"), read_table(spark, data_dir, "location_aliases"), keep=["archive"]).collect())
    wanted, before = [], None
    for day, htmls in sorted(pages.items()):
        cards = [c for html in htmls for c in _cards(html)]
        fresh = {lines[0] for lines, updated in cards if updated and not any("dept" in x or ".pdf" in x for x in lines) and (before is None or updated > before)}
        wanted += [(day, title, before, sizes[title]) for title in fresh]
        before = day
    found = water.water_load_history(spark, data_dir, str(tmp_path))
    assert _rows(found) == sorted(wanted, key=str) and wanted
    assert water.water_table(spark, str(tmp_path)).count() == sum(n for *_, n in wanted)
    log = spark.read.parquet(str(tmp_path / "load_log")).orderBy("loaded_at").collect()
    assert [r.loaded_at.date() for r in log] == sorted(pages)
    assert water.water_load_history(spark, data_dir, str(tmp_path)).count() == 0  # everything is logged


def test_history_of_many_crawls_takes_few_jobs(spark, odd, tmp_path):
    """Made-up listing pages: one archive is updated every other day; every tenth page lists nothing."""
    for name in ("water_samples", "locations", "location_aliases"):
        os.symlink(os.path.join(odd, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    archive = clean_rows(*(read_table(spark, odd, n) for n in ("water_samples", "locations", "location_aliases")), keep=["archive"]).first().archive
    days = [dt.date(2024, 1, 1) + dt.timedelta(k) for k in range(60)]
    card = '<div class="border border-gray-default overflow-auto"><h4>%s</h4><p>Mis à jour le %d %s 2024</p></div>'
    updated = [day - dt.timedelta(k % 2) for k, day in enumerate(days)]
    pages = [(k, f"https://example.org/?crawl={day}", "" if k % 10 == 4 else card % (archive, u.day, ("janvier", "février")[u.month - 1])) for k, (day, u) in enumerate(zip(days, updated, strict=True))]
    spark.createDataFrame(pages, "page_id bigint, url string, html string").write.parquet(str(tmp_path / "resource_pages.parquet"))
    jobs = spark.sparkContext._jsc.sc().dagScheduler().numTotalJobs
    before = jobs()
    found = water.water_load_history(spark, str(tmp_path), str(tmp_path / "out")).collect()
    assert jobs() - before < 3 * len(days)
    wanted = [(days[k], k and days[k - 1] or None) for k in range(60) if k % 2 == 0 and k % 10 != 4]
    assert sorted((r.crawl_date, r.previous_crawl) for r in found if r.previous_crawl) == wanted[1:] and len(found) == len(wanted)
    assert spark.read.parquet(str(tmp_path / "out/load_log")).count() == len(days)
