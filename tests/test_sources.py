"""Sources and sinks: zipped CSV, listing cards, HTTP fetching, exports and round trips."""

from __future__ import annotations

import datetime as dt
import io
import os
import tempfile
import zipfile


from meteoflow.operators import collector
from meteoflow.plans import clean, loads
from meteoflow.session import read_table
from meteoflow.sources.http import fetch_responses
from meteoflow.sources.listing import extract_resource_cards, parse_cards
from meteoflow.sources.sinks import append_table, export_csv, export_parquet, materialize_table, read_csv_export
from meteoflow.sources.zipped_csv import read_zipped_csv


def _zip(path, members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, text in members.items():
            zf.writestr(name, text)
    with open(path, "wb") as f:
        f.write(buf.getvalue())


def test_zipped_csv_selects_files_and_members(spark):
    d = tempfile.mkdtemp(prefix="zips-")
    # Made-up sample files for the test.
    _zip(os.path.join(d, "dis-2024.zip"), {
        "DIS_PLV_2024.txt": 'dateprel,nomcommuneprinc,conclusionprel\n2024-03-05,HAVRE (LE),"Eau conforme, ""OK"" été"\n2024-03-06,NIMES,\n',
        "DIS_RESULT_2024.txt": "dateprel,nomcommuneprinc\n2024-01-01,NOPE\n",
    })
    _zip(os.path.join(d, "dis-2023.zip"), {"DIS_PLV_2023.txt": "nomcommuneprinc,extra,dateprel\nTOUL,x,2023-01-01\n"})
    _zip(os.path.join(d, "dis-1.zip.crdownload"), {"DIS_PLV.txt": "dateprel\n2020-01-01\n"})
    _zip(os.path.join(d, "other.zip"), {"PLV.txt": "dateprel\n2020-01-01\n"})
    df = read_zipped_csv(spark, d, ["dateprel", "nomcommuneprinc", "conclusionprel"])
    rows = sorted(tuple(r) for r in df.collect())
    assert rows == [
        ("dis-2023.zip", "DIS_PLV_2023.txt", "2023-01-01", "TOUL", None),
        ("dis-2024.zip", "DIS_PLV_2024.txt", "2024-03-05", "HAVRE (LE)", 'Eau conforme, "OK" été'),
        ("dis-2024.zip", "DIS_PLV_2024.txt", "2024-03-06", "NIMES", ""),
    ]


HTML = """<html><body>
<div class="border border-gray-default overflow-auto"><h4>dis-2024.zip</h4><p>Mis &agrave; jour le 12 août 2025</p>
<a class="fr-btn matomo_download" href="https://example.org/dis-2024.zip">Télécharger</a></div>
<div class="overflow-auto border-gray-default border extra"><h4> dis-2023.zip </h4><p>Mis à jour le 1er août 2025</p></div>
<div class="border border-gray-light overflow-auto"><h4>look-alike.zip</h4><p>Mis à jour le 2 mai 2025</p></div>
<div class="border border-gray-default overflow-auto"><h4>dis-dept-01.zip</h4></div>
</body></html>"""


def test_listing_cards(spark):
    assert [c[0][0] for c in parse_cards(HTML)] == ["dis-2024.zip", "dis-2023.zip", "dis-dept-01.zip"]
    pages = spark.createDataFrame([(1, "u", HTML), (2, "u", "<p>nothing</p>")], "page_id long, url string, html string")
    rows = extract_resource_cards(pages).orderBy("card_pos").collect()
    assert [(r.card_pos, r.title, r.updated_on, r.link) for r in rows] == [
        (0, "dis-2024.zip", dt.date(2025, 8, 12), "https://example.org/dis-2024.zip"),
        (1, "dis-2023.zip", None, None),
        (2, "dis-dept-01.zip", None, None),
    ]
    assert rows[0].updated_text == "Mis à jour le 12 août 2025" and rows[2].updated_text is None


def test_nested_cards_and_links_without_target():
    card = '<div class="border border-gray-default overflow-auto">'
    link = '<a class="matomo_download" href="x">get</a>'
    assert parse_cards(f"{card}outer<div>{card}inner{link}</div></div>end</div>after") == [(["outer", "inner", "get", "end"], "x"), (["inner", "get"], "x")]
    assert parse_cards(f'{card}<a class="matomo_download">none</a>{link}</div>') == [(["none", "get"], None)]
    assert parse_cards(f"</div>{card}left open") == [(["left open"], None)]


def test_fetch_isolates_failures(spark):
    locations = spark.createDataFrame([(0, "Le Vaudrec", 49.6112, 0.6841), (1, "Sorel", 45.398, 4.0731)], "ord int, name string, lat double, lon double")
    requests = collector.build_requests(locations, "https://aq.test", "https://ow.test")
    urls = {(r.name, r.endpoint): r.url for r in requests.collect()}
    assert urls[("Le Vaudrec", "aqicn")] == "https://aq.test/feed/Le%20Vaudrec/"
    assert urls[("Sorel", "weather")] == "https://ow.test/data/2.5/weather?lat=45.398&lon=4.0731&units=metric&lang=fr"
    assert urls[("Sorel", "air_pollution")] == "https://ow.test/data/2.5/air_pollution?lat=45.398&lon=4.0731"

    def transport(url, timeout):
        # Made-up API answers for the test.
        if "Sorel" in url:
            raise TimeoutError(f"timed out: {url}")
        if "air_pollution" in url:
            return 500, "oops"
        return 200, '{"status": "ok"}'

    # The access key is made up for the test; it must never reach the stored rows.
    got = fetch_responses(requests, 7, transport=transport, min_interval=0.0, partitions=2, key_params={"aqicn": "token=SECRET"})
    rows = {(r.source, r.city): r for r in got.collect()}
    assert rows[("aqicn", "Sorel")].http_status is None and "timed out" in rows[("aqicn", "Sorel")].error
    assert rows[("air_pollution", "Le Vaudrec")].http_status == 500
    assert rows[("weather", "Le Vaudrec")].body == '{"status": "ok"}'
    assert {r.seq for r in rows.values() if r.source == "aqicn"} == {0, 1}
    assert all(r.batch_id == 7 and r.finished_at >= r.started_at for r in rows.values())
    assert not any("SECRET" in str(v) for r in rows.values() for v in r)


def test_sinks_round_trip(spark):
    d = tempfile.mkdtemp(prefix="sinks-")
    df = spark.createDataFrame(
        [(1, 'a, "b"\nc', None, dt.datetime(2024, 1, 1, 1, 2, 3, 456789)), (2, "", " pad ", None), (2, "", " pad ", None)],
        "id long, text string, other string, ts timestamp_ntz",
    )
    assert materialize_table(df, f"{d}/t") == 3
    assert append_table(df, f"{d}/t") == 3
    assert spark.read.parquet(f"{d}/t").count() == 6
    counts = {r.table_name: r.n_rows for r in export_csv({"T": df}, f"{d}/csv").collect()}
    assert counts == {"T": 3}
    back = read_csv_export(spark, f"{d}/csv/T", df.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    header = open([os.path.join(f"{d}/csv/T", f) for f in os.listdir(f"{d}/csv/T") if f.endswith(".csv")][0]).readline()
    assert header.strip() == "id,text,other,ts"
    assert {r.n_rows for r in export_parquet({"T": df}, f"{d}/pq").collect()} == {3}
    assert {r.n_rows for r in export_parquet({"T": df.limit(1)}, f"{d}/pq").collect()} == {1}
    assert spark.read.parquet(f"{d}/pq/T").schema == df.schema and spark.read.parquet(f"{d}/pq/T").count() == 1


def test_fetch_pauses_between_answered_requests(spark):
    locations = spark.createDataFrame([(i, f"p{i}", 45.0 + i, 4.0) for i in range(4)], "ord int, name string, lat double, lon double")
    requests = collector.build_requests(locations, "https://aq.test", "https://ow.test", endpoints=("weather",))

    def transport(url, timeout):
        # Made-up API answer for the test.
        return 200, "{}"

    rows = sorted(fetch_responses(requests, 1, transport=transport, min_interval=0.3).collect(), key=lambda r: r.seq)
    gaps = [(b.started_at - a.finished_at).total_seconds() for a, b in zip(rows, rows[1:])]
    assert len(rows) == 4 and all(g >= 0.29 for g in gaps)


def test_clean_exports_read_back_exactly(spark, sf001, tmp_path):
    loads.export_clean_csv(spark, sf001, str(tmp_path))
    for name, table in {"AQICN_CLEAN": clean.air_quality_clean_frame(spark, sf001), "AQICN_API": read_table(spark, sf001, "aqicn_raw")}.items():
        back = read_csv_export(spark, f"{tmp_path}/{name}", table.schema)
        assert back.count() == table.count() and back.exceptAll(table).isEmpty()
