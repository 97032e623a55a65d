"""Water incidents, collection outages and alias suggestions against plain Python."""

from __future__ import annotations

import datetime as dt
import json
import os
import re
import unicodedata
from collections import Counter, defaultdict

import pytest

from meteoflow.functions.text import MISSING_TOKENS
from meteoflow.operators.spellings import suggest_aliases
from meteoflow.plans import analysis, water
from meteoflow.session import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def test_water_incidents_equal_a_plain_walk_over_the_days(spark, data_dir):
    days = defaultdict(lambda: defaultdict(set))
    for r in water.water_quality_clean_frame(spark, data_dir, keep=("cdreseau",)).collect():
        for pattern, form in ((r"\d{4}-\d\d-\d\d", "%Y-%m-%d"), (r"\d\d/\d\d/\d{4}", "%d/%m/%Y")):
            if r.cdreseau is not None and r.cdreseau not in MISSING_TOKENS and re.fullmatch(pattern, r.DATE_PLV or ""):
                day = dt.datetime.strptime(r.DATE_PLV, form).date()
                days[r.CITY_NAME, r.cdreseau, "bacteriological"][day].add(r.CONFORMITE_BACT)
                days[r.CITY_NAME, r.cdreseau, "chemical"][day].add(r.CONFORMITE_CHIM)
    wanted = []
    for key, found in days.items():
        failed = []
        for day in sorted(found):
            if "N" in found[day]:
                failed.append(day)
            elif "C" in found[day] and failed:
                wanted.append((*key, failed[0], failed[-1], day, len(failed)))
                failed = []
        if failed:
            wanted.append((*key, failed[0], failed[-1], None, len(failed)))
    assert sorted(map(tuple, water.water_incidents(spark, data_dir).collect()), key=str) == sorted(wanted, key=str) != []


def _holds_data(text):
    def once(pairs):
        if len(dict(pairs)) < len(pairs):
            raise ValueError("repeated key")
        return dict(pairs)

    try:
        value = json.loads(text or "", object_pairs_hook=once)
    except ValueError:
        return False
    return isinstance(value, list) and len(value) > 0


def _outages(polls):
    """Outages of ``(batch, time, has data)`` polls, slot by slot."""
    half_hour, slots = dt.timedelta(minutes=30), defaultdict(list)
    for batch, time, has_data in polls:
        slots[time.replace(minute=time.minute // 30 * 30, second=0, microsecond=0)].append((batch, has_data))
    out, start, empty, slot = [], None, set(), min(slots)
    while slot <= max(slots) + half_hour:
        if slot > max(slots) or any(d for _, d in slots.get(slot, [])):
            if start:
                out.append((start, slot, (slot - start) // half_hour, len(empty)))
            start, empty = None, set()
        else:
            start = start or slot
            empty |= {b for b, _ in slots.get(slot, [])}
        slot += half_hour
    return out


def test_collection_outages_equal_a_plain_walk_over_the_slots(spark, data_dir):
    wanted = []
    for table, source in (("weather_raw", "weather"), ("aqicn_raw", "aqicn")):
        rows = read_table(spark, data_dir, table).collect()
        wanted += [(source, *o) for o in _outages([(r.batch_id, r.ingested_at, _holds_data(r.raw_json)) for r in rows])]
    assert sorted(map(tuple, analysis.collection_outages(spark, data_dir).collect())) == sorted(wanted)


def _plain(name):
    text = "".join(c for c in unicodedata.normalize("NFD", name) if unicodedata.category(c)[0] != "M").lower()
    return " ".join(sorted(re.findall("[a-z]+", text)))


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _suggested(spellings, places, most):
    out = []
    for spelling, n in spellings:
        near = [(_distance(_plain(spelling), _plain(p)), o, p) for o, p in places if _plain(spelling) and _plain(p)]
        if near and min(near)[0] <= most:
            out.append((spelling, min(near)[2], min(near)[0], n))
    return sorted(out)


def test_alias_suggestions_equal_comparing_all_names(spark, data_dir):
    known = {r.commune for r in water.match_city_names(spark, data_dir).where("city_name is not null").collect()}
    rows = read_table(spark, data_dir, "water_samples").where("archive like '%dis-%' and archive not like '%crdownload%' and member like '%PLV%'")
    counts = Counter(r.nomcommuneprinc for r in rows.select("nomcommuneprinc").collect())
    lost = [(c, n) for c, n in counts.items() if c is not None and c not in MISSING_TOKENS and c not in known]
    places = [(r.ord, r.name) for r in read_table(spark, data_dir, "locations").collect()]
    assert sorted(map(tuple, water.suggest_city_aliases(spark, data_dir).collect())) == _suggested(lost, places, 1)


@pytest.mark.parametrize("most", [1, 2])
def test_odd_spellings(spark, most):
    spellings = [("SAINT-ÉTIENNE 03", 2), ("etienne st", 1), ("Etiene (Saint)", 4), ("75", 9), ("b", 1), ("Lyonn", 1), ("Lyo", 3), ("Loyn", 1)]
    places = [(2, "Saint-Étienne"), (1, "Lyon"), (3, "Lyons"), (4, "a"), (5, "12")]
    found = suggest_aliases(spark.createDataFrame(spellings, "spelling string, n_rows long"), spark.createDataFrame(places, "ord int, name string"), most)
    assert sorted(map(tuple, found.collect())) == _suggested(spellings, places, most)
