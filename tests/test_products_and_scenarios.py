"""Repaired products, weather effects and scenario reports against plain Python."""

import math
import os
from collections import Counter, defaultdict

import pytest

from demandcast.columns import CORE_CATEGORIES, WEATHER, target_name
from demandcast.operators.products import PRODUCT_TEXTS
from demandcast.plans import hourly, preparation, products, scenarios
from tests.conftest import data_root


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(data_root(), request.param)


def most(counts):
    return min(counts, key=lambda x: (-counts[x], x.encode() if isinstance(x, str) else x), default=None)


def test_every_product_has_one_description(spark, folder):
    lines = {r["transaction_id"]: r.asDict() for r in preparation.landed_sales(spark, folder).collect()}
    texts, ids = defaultdict(Counter), defaultdict(Counter)
    for r in lines.values():
        if r["product_id"] is not None:
            for t in PRODUCT_TEXTS:
                texts[r["product_id"], t].update([r[t]] if r[t] is not None else [])
            if r["product_detail"] is not None:
                ids[r["product_detail"]][r["product_id"]] += 1
    for r in lines.values():
        if r["product_id"] is None:
            r["product_id"] = most(ids.get(r["product_detail"], {}))
        if r["product_id"] is not None:
            r.update({t: most(texts[r["product_id"], t]) for t in PRODUCT_TEXTS})
    got = products.repair_sales_lines(spark, folder).collect()
    assert len(got) == len(lines)
    assert {r["transaction_id"]: r.asDict() for r in got} == lines


def test_weather_effects_match_all_hours(spark, folder):
    lines = {r["transaction_id"]: r for r in preparation.landed_sales(spark, folder).collect()}.values()
    hours = sorted({r["hour_ts"] for r in lines})
    sold = Counter((r["product_id"], r["hour_ts"]) for r in lines)
    readings = defaultdict(list)
    for r in preparation.landed_weather(spark, folder).collect():
        for w in WEATHER:
            readings[r["hour_ts"], w] += [r[w]] if r[w] is not None else []
    got = {(r[0], r[1]): r[2:] for r in products.product_weather_effects(spark, folder).collect()}
    ids = sorted({p for p, _ in sold if p is not None})
    assert set(got) == {(p, w) for p in ids for w in WEATHER}
    for w in WEATHER:
        groups = defaultdict(list)
        for h in hours:
            if readings[h, w]:
                groups[h.month, h.hour, h.weekday() >= 5].append((h, sum(readings[h, w]) / len(readings[h, w])))
        for p in ids[::7]:
            sw = ww = ss = 0.0
            for group in groups.values():
                s = [sold[p, h] for h, _ in group]
                v = [x for _, x in group]
                a, b = sum(s) / len(s), sum(v) / len(v)
                sw += sum((x - a) * (y - b) for x, y in zip(s, v))
                ss += sum((x - a) ** 2 for x in s)
                ww += sum((y - b) ** 2 for y in v)
            n, effect, correlation = got[p, w]
            assert n == sum(map(len, groups.values()))
            assert effect == (pytest.approx(sw / ww, abs=2e-9) if ww > 1e-12 else None)
            assert correlation == (pytest.approx(sw / math.sqrt(ss * ww), abs=2e-9) if ww > 1e-12 and ss > 1e-12 else None)


def test_similar_hours_match_a_full_search(spark, folder):
    past = [r for r in preparation.orders_per_hour(spark, folder).collect() if None not in [r[w] for w in WEATHER]]
    sold = {(r["hour_ts"], r["product_category"]): r["demand"] for r in hourly.hourly_category_counts(spark, folder).collect()}
    scale = {}
    for w in WEATHER:
        mean = sum(r[w] for r in past) / len(past)
        scale[w] = math.sqrt(sum((r[w] - mean) ** 2 for r in past) / len(past)) or 1.0
    got = defaultdict(dict)
    for r in scenarios.scenario_similar_hours(spark, folder).collect():
        got[r["scenario_id"]][r["rank"]] = r
    for s in spark.read.parquet(f"{folder}/what_if_scenarios.parquet").collect():
        found = got.pop(s["scenario_id"], {})
        if s["sold_at"] is None or None in [s[w] for w in WEATHER]:
            assert not found
            continue
        near = sorted(
            (math.sqrt(sum(((s[w] - r[w]) / scale[w]) ** 2 for w in WEATHER)), r["hour_ts"], r["orders"])
            for r in past if r["hour_ts"].hour == s["sold_at"].hour
        )[:10]
        assert sorted(found) == list(range(1, len(near) + 1))
        for rank, (distance, hour, orders) in enumerate(near, 1):
            r = found[rank]
            assert r["distance"] == pytest.approx(distance, abs=2e-9)
            if r["hour_ts"] == hour:  # nearly equal distances may change places
                assert r["orders"] == orders
            assert [r[f"demand_{target_name(c)}"] for c in CORE_CATEGORIES] == [sold.get((r["hour_ts"], c), 0) for c in CORE_CATEGORIES]
    assert not got
