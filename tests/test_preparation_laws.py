from demandcast.operators.landing import land_sales, land_weather
from demandcast.plans import preparation
from demandcast.plans import reference_sql as S
from demandcast.sources.tables import read_sales, read_weather_export
from tests.conftest import duck_for


def test_sales_quarantine_completes_input(spark, small_dir):
    raw = read_sales(spark, small_dir)
    landed = land_sales(raw)
    assert landed.valid.count() + landed.quarantine.count() == raw.count()


def test_weather_quarantine_completes_input(spark, small_dir):
    raw = read_weather_export(spark, small_dir)
    landed = land_weather(raw)
    assert landed.valid.count() + landed.quarantine.count() == raw.count()


def test_enrich_row_law(spark, small_dir):
    con = duck_for(small_dir)
    expected = con.execute(
        f"""SELECT sum(greatest(1, coalesce(k, 0))) FROM ({S.LANDED_SALES_SQL}) s
        LEFT JOIN (SELECT hour_ts, count(*) k FROM ({S.LAND_WEATHER_HOURS_SQL}) w
                   GROUP BY hour_ts) c ON s.hour_ts = c.hour_ts"""
    ).fetchone()[0]
    assert preparation.enriched_sales(spark, small_dir).count() == expected


def test_sold_at_within_hour(spark, small_dir):
    landed = preparation.land_sales_lines(spark, small_dir)
    bad = landed.filter(
        (landed.sold_at < landed.hour_ts)
        | (landed.sold_at >= landed.hour_ts + __import__("datetime").timedelta(hours=1))
    )
    assert bad.count() == 0
