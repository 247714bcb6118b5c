"""Documents, upsert generations, store housekeeping and forecasts against direct computations."""

from __future__ import annotations

import json
from presswire.operators import learn
from presswire.operators.topics import topic_occurrences
from presswire.plans import tone
from presswire.sources import tables


def test_tone_documents_hold_the_collected_means(spark, small_folder):
    docs = {(r["date"], r["event_code"]): json.loads(r["document"]) for r in tone.tone_documents(spark, small_folder).collect()}
    lists = {(r["date"], r["event_code"]): r["countries"] for r in tone.collect_country_tones(spark, small_folder).collect()}
    assert set(docs) == set(lists)
    for key, doc in docs.items():
        assert doc["date"] == key[0].isoformat() and doc["eventCode"] == key[1]
        got = [(c["countryCode"], float(c["value"])) for c in doc["countries"]]
        want = [(c["countryCode"], c["value"]) for c in lists[key]]
        assert [g[0] for g in got] == [w[0] for w in want]
        assert all(abs(g[1] - w[1]) <= 1e-9 * max(1.0, abs(w[1])) for g, w in zip(got, want))


def test_forecast_is_the_weekday_mean(spark, small_folder):
    import datetime as dt
    from collections import Counter

    occ = topic_occurrences(tables.event_records(spark, small_folder))
    rows = occ.collect()
    last = max(r["date"] for r in rows)
    counts = Counter((r["event_code"][:2], r["date"]) for r in rows)
    forecast = learn.daily_volume_forecast(occ).collect()
    for f in forecast[:20]:
        same_day = [last - dt.timedelta(days=d) for d in range(28) if (last - dt.timedelta(days=d)).weekday() == f["forecast_date"].weekday()]
        mean = sum(counts[(f["root_code"], d)] for d in same_day) / len(same_day)
        assert abs(f["expected_events"] - mean) < 1e-9
