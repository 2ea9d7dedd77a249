"""DuckDB SQL stating what the exact jobs return, used by the test-suite.

Each constant is a full query over views named ``shop_sales``,
``weather_hourly`` and ``what_if_scenarios``.  Shared steps are written once
as sub-queries and composed, so every constant stands alone.
"""

# Valid till lines with sold_at and hour_ts (rule of land_sales_lines).
LANDED_SALES_SQL = r"""
SELECT *,
       CAST(transaction_date AS TIMESTAMP)
         + to_seconds(h * 3600 + m * 60 + s) AS sold_at,
       CAST(transaction_date AS TIMESTAMP) + to_seconds(h * 3600) AS hour_ts
FROM (
  SELECT *,
         CAST(split_part(trim(transaction_time), ':', 1) AS INTEGER) AS h,
         CAST(split_part(trim(transaction_time), ':', 2) AS INTEGER) AS m,
         CAST(split_part(trim(transaction_time), ':', 3) AS INTEGER) AS s
  FROM shop_sales
  WHERE transaction_date IS NOT NULL
    AND regexp_full_match(trim(transaction_time), '[0-9]{1,2}:[0-9]{2}:[0-9]{2}')
) t
WHERE h <= 23 AND m <= 59 AND s <= 59
"""

LANDED_SALES_COLUMNS_SQL = """transaction_id, transaction_date, transaction_time, transaction_qty,
  store_id, store_location, product_id, unit_price, product_category, product_type,
  product_detail, sold_at, hour_ts"""

LAND_SALES_LINES_SQL = f"SELECT {LANDED_SALES_COLUMNS_SQL} FROM ({LANDED_SALES_SQL}) x"

# Text number normalisation: spaces removed, comma read as a decimal point.
_NUMBER_PATTERN = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"


def _norm(col: str) -> str:
    return f"replace(replace({col}, ' ', ''), ',', '.')"


def _missing(col: str) -> str:
    n = _norm(col)
    return f"({col} IS NULL OR {n} = '' OR lower({n}) = 'nan')"


def _valid_number(col: str) -> str:
    return f"({_missing(col)} OR regexp_full_match({_norm(col)}, '{_NUMBER_PATTERN}'))"


def _number(col: str) -> str:
    return f"CASE WHEN {_missing(col)} THEN NULL ELSE CAST({_norm(col)} AS DOUBLE) END"


_VALID_WEATHER = " AND ".join(
    ["regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}')",
     "TRY_CAST(replace(time, 'T', ' ') AS TIMESTAMP) IS NOT NULL"]
    + [_valid_number(c) for c in ("temperature_2m", "rain", "snowfall", "wind_speed_10m")]
)

# Parsed, renamed weather rows (rule of land_weather_hours).
LAND_WEATHER_HOURS_SQL = f"""
SELECT CAST(replace(time, 'T', ' ') AS TIMESTAMP) AS hour_ts,
       {_number('temperature_2m')} AS temperature_C,
       {_number('rain')} AS rain_mm,
       {_number('snowfall')} AS snow_cm,
       CASE WHEN isnan(cloud_cover) THEN NULL ELSE cloud_cover END AS cloud_cover_pct,
       {_number('wind_speed_10m')} AS wind_speed_kmh
FROM weather_hourly
WHERE {_VALID_WEATHER}
"""

WEATHER_QUARANTINE_SQL = f"SELECT * FROM weather_hourly WHERE NOT ({_VALID_WEATHER})"

ENRICH_SALES_WITH_WEATHER_SQL = f"""
SELECT s.transaction_id, s.transaction_date, s.transaction_time, s.transaction_qty,
       s.store_id, s.store_location, s.product_id, s.unit_price, s.product_category,
       s.product_type, s.product_detail, s.sold_at, s.hour_ts,
       w.temperature_C, w.rain_mm, w.snow_cm, w.cloud_cover_pct, w.wind_speed_kmh
FROM ({LANDED_SALES_SQL}) s
LEFT JOIN ({LAND_WEATHER_HOURS_SQL}) w ON s.hour_ts = w.hour_ts
"""

_WEATHER_MEANS = """avg(temperature_C) AS temperature_C, avg(rain_mm) AS rain_mm,
       avg(snow_cm) AS snow_cm, avg(cloud_cover_pct) AS cloud_cover_pct,
       avg(wind_speed_kmh) AS wind_speed_kmh"""

HOURLY_ORDERS_WITH_WEATHER_SQL = f"""
SELECT hour_ts, CAST(count(transaction_id) AS BIGINT) AS orders, {_WEATHER_MEANS}
FROM ({ENRICH_SALES_WITH_WEATHER_SQL}) e
GROUP BY hour_ts
"""

DEDUPE_SALES_LINES_SQL = "SELECT DISTINCT * FROM shop_sales"

_ENRICHED = f"({ENRICH_SALES_WITH_WEATHER_SQL})"
_LANDED = f"({LANDED_SALES_SQL})"
_WEATHER = f"({LAND_WEATHER_HOURS_SQL})"
_CALENDAR = """CAST(hour(hour_ts) AS INTEGER) AS hour_of_day,
       CAST(isodow(hour_ts) - 1 AS INTEGER) AS day_of_week,
       CAST(month(hour_ts) AS INTEGER) AS month"""
_CORE = "('Coffee', 'Tea', 'Drinking Chocolate', 'Bakery')"

HOURLY_CATEGORY_COUNTS_SQL = f"""
SELECT hour_ts, product_category, CAST(count(product_id) AS BIGINT) AS demand,
       {_WEATHER_MEANS}, {_CALENDAR}
FROM {_ENRICHED} e
WHERE product_category IS NOT NULL
GROUP BY hour_ts, product_category
"""

HOURLY_WEATHER_FEATURES_SQL = f"""
SELECT hour_ts, {_WEATHER_MEANS}, {_CALENDAR}
FROM ({HOURLY_CATEGORY_COUNTS_SQL}) c
GROUP BY hour_ts
"""

DEMAND_TABLE_SQL = f"""
WITH c AS ({HOURLY_CATEGORY_COUNTS_SQL}),
     f AS ({HOURLY_WEATHER_FEATURES_SQL}),
     k AS (SELECT DISTINCT product_category FROM c)
SELECT f.hour_ts, k.product_category, CAST(coalesce(c.demand, 0) AS BIGINT) AS demand,
       f.temperature_C, f.rain_mm, f.snow_cm, f.cloud_cover_pct, f.wind_speed_kmh,
       f.hour_of_day, f.day_of_week, f.month
FROM f CROSS JOIN k
LEFT JOIN c ON c.hour_ts = f.hour_ts AND c.product_category = k.product_category
"""

HOURLY_CATEGORY_VARIETY_SQL = f"""
SELECT CAST(hour_ts AS DATE) AS sale_date, CAST(hour(hour_ts) AS INTEGER) AS hour_of_day,
       product_category, CAST(count(DISTINCT product_detail) AS BIGINT) AS variety,
       {_WEATHER_MEANS}
FROM {_ENRICHED} e
WHERE product_category IS NOT NULL
GROUP BY 1, 2, 3
"""


def _variety_of(category: str, name: str) -> str:
    return (
        f"CAST(sum(CASE WHEN product_category = '{category}' THEN variety ELSE 0 END)"
        f" AS BIGINT) AS {name}"
    )


VARIETY_TABLE_SQL = f"""
SELECT sale_date, hour_of_day, temperature_C, rain_mm, snow_cm, cloud_cover_pct, wind_speed_kmh,
       variety_coffee, variety_tea, variety_drinking_chocolate, variety_bakery,
       CAST(variety_coffee + variety_tea + variety_drinking_chocolate + variety_bakery AS BIGINT)
         AS total_unique_products,
       sin(hour_of_day * (2 * pi() / 24)) AS hour_sin,
       cos(hour_of_day * (2 * pi() / 24)) AS hour_cos,
       CASE WHEN hour_of_day BETWEEN 7 AND 11 THEN 1 ELSE 0 END AS is_morning,
       CASE WHEN hour_of_day BETWEEN 12 AND 17 THEN 1 ELSE 0 END AS is_afternoon,
       CASE WHEN hour_of_day BETWEEN 18 AND 22 THEN 1 ELSE 0 END AS is_evening
FROM (
  SELECT sale_date, hour_of_day, {_WEATHER_MEANS},
         {_variety_of('Coffee', 'variety_coffee')},
         {_variety_of('Tea', 'variety_tea')},
         {_variety_of('Drinking Chocolate', 'variety_drinking_chocolate')},
         {_variety_of('Bakery', 'variety_bakery')}
  FROM ({HOURLY_CATEGORY_VARIETY_SQL}) v
  WHERE temperature_C IS NOT NULL AND rain_mm IS NOT NULL AND snow_cm IS NOT NULL
    AND cloud_cover_pct IS NOT NULL AND wind_speed_kmh IS NOT NULL
  GROUP BY sale_date, hour_of_day
) t
"""

HOURLY_ORDERS_BY_STORE_SQL = f"""
SELECT store_id, hour_ts, CAST(count(transaction_id) AS BIGINT) AS orders, {_WEATHER_MEANS}
FROM {_ENRICHED} e
GROUP BY store_id, hour_ts
"""

WEEKEND_WEEKDAY_ORDERS_SQL = f"""
SELECT CASE WHEN isodow(hour_ts) >= 6 THEN 1 ELSE 0 END AS is_weekend,
       CAST(hour(hour_ts) AS INTEGER) AS hour_of_day,
       CAST(count(*) AS BIGINT) AS hours, CAST(sum(orders) AS BIGINT) AS orders,
       sum(orders) / count(*) AS mean_orders
FROM ({HOURLY_ORDERS_WITH_WEATHER_SQL}) h
GROUP BY 1, 2
"""

MONTHLY_CATEGORY_DEMAND_SQL = f"""
SELECT CAST(year(hour_ts) AS INTEGER) AS year, CAST(month(hour_ts) AS INTEGER) AS month,
       product_category, CAST(sum(demand) AS BIGINT) AS demand,
       CAST(count(*) AS BIGINT) AS active_hours, sum(demand) / count(*) AS mean_demand
FROM ({HOURLY_CATEGORY_COUNTS_SQL}) c
GROUP BY 1, 2, 3
"""

WEATHER_BAND_DEMAND_SQL = f"""
SELECT CAST(floor(temperature_C / 5) * 5 AS DOUBLE) AS band, product_category,
       CAST(count(DISTINCT hour_ts) AS BIGINT) AS hours, avg(demand) AS mean_demand
FROM ({DEMAND_TABLE_SQL}) d
WHERE temperature_C IS NOT NULL
GROUP BY 1, 2
"""

RAINY_HOUR_DEMAND_LIFT_SQL = f"""
SELECT product_category, rainy_hours, dry_hours, rainy_mean, dry_mean,
       CASE WHEN dry_mean <> 0 AND rainy_mean IS NOT NULL THEN rainy_mean / dry_mean END AS lift
FROM (
  SELECT product_category,
         CAST(count(*) FILTER (WHERE rain_mm > 0) AS BIGINT) AS rainy_hours,
         CAST(count(*) FILTER (WHERE rain_mm = 0) AS BIGINT) AS dry_hours,
         avg(CASE WHEN rain_mm > 0 THEN demand END) AS rainy_mean,
         avg(CASE WHEN rain_mm = 0 THEN demand END) AS dry_mean
  FROM ({DEMAND_TABLE_SQL}) d
  GROUP BY product_category
) t
"""

DAYPART_CATEGORY_MIX_SQL = f"""
SELECT daypart, product_category, demand,
       demand / sum(demand) OVER (PARTITION BY daypart) AS share
FROM (
  SELECT CASE WHEN hour_of_day BETWEEN 7 AND 11 THEN 'morning'
              WHEN hour_of_day BETWEEN 12 AND 17 THEN 'afternoon'
              WHEN hour_of_day BETWEEN 18 AND 22 THEN 'evening'
              ELSE 'other' END AS daypart,
         product_category, CAST(sum(demand) AS BIGINT) AS demand
  FROM ({HOURLY_CATEGORY_COUNTS_SQL}) c
  GROUP BY 1, 2
  HAVING sum(demand) > 0
) t
"""

HOURLY_ORDERS_PREVIEW_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY hour_ts) - 1 AS INTEGER) AS position, *
  FROM ({HOURLY_ORDERS_WITH_WEATHER_SQL}) h
) t WHERE position < 5
"""

_LANDED_VALID = """transaction_date IS NOT NULL
  AND regexp_full_match(trim(transaction_time), '[0-9]{1,2}:[0-9]{2}:[0-9]{2}')
  AND CAST(split_part(trim(transaction_time), ':', 1) AS INTEGER) <= 23
  AND CAST(split_part(trim(transaction_time), ':', 2) AS INTEGER) <= 59
  AND CAST(split_part(trim(transaction_time), ':', 3) AS INTEGER) <= 59"""

SALES_QUALITY_REPORT_SQL = f"""
UNPIVOT (
  SELECT CAST(count(*) AS BIGINT) AS lines,
         CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_sales) d) AS BIGINT)
           AS repeated_lines,
         CAST(count(*) - (SELECT count(*) FROM {_LANDED} l) AS BIGINT) AS invalid_time,
         CAST(count(*) FILTER (WHERE transaction_date IS NULL) AS BIGINT) AS null_date,
         CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS null_product_id,
         CAST(count(*) FILTER (WHERE product_category IS NULL) AS BIGINT) AS null_category,
         CAST(count(*) FILTER (WHERE product_detail IS NULL) AS BIGINT) AS null_detail,
         CAST(count(*) FILTER (WHERE unit_price IS NULL) AS BIGINT) AS null_price,
         CAST(count(*) FILTER (WHERE product_category NOT IN {_CORE}
              AND lower(trim(product_category)) IN ('coffee', 'tea', 'drinking chocolate', 'bakery'))
              AS BIGINT) AS category_variant,
         CAST(count(*) FILTER (WHERE product_category NOT IN {_CORE}) AS BIGINT) AS non_core
  FROM shop_sales
) ON COLUMNS(*) INTO NAME "check" VALUE lines
"""

_READING = """coalesce(CAST(temperature_C AS VARCHAR), 'null') || '|' ||
  coalesce(CAST(rain_mm AS VARCHAR), 'null') || '|' || coalesce(CAST(snow_cm AS VARCHAR), 'null')
  || '|' || coalesce(CAST(cloud_cover_pct AS VARCHAR), 'null') || '|' ||
  coalesce(CAST(wind_speed_kmh AS VARCHAR), 'null')"""

WEATHER_QUALITY_REPORT_SQL = f"""
WITH v AS ({LAND_WEATHER_HOURS_SQL}),
     h AS (SELECT hour_ts, count(*) AS n, count(DISTINCT {_READING}) AS readings
           FROM v GROUP BY hour_ts)
UNPIVOT (
  SELECT (SELECT CAST(count(*) AS BIGINT) FROM weather_hourly) AS rows,
         (SELECT CAST(count(*) AS BIGINT) FROM ({WEATHER_QUARANTINE_SQL}) q) AS invalid_rows,
         (SELECT CAST(count(*) AS BIGINT) FROM h) AS hours,
         (SELECT CAST(count(*) FILTER (WHERE n >= 2) AS BIGINT) FROM h) AS repeated_hours,
         (SELECT CAST(count(*) FILTER (WHERE readings >= 2) AS BIGINT) FROM h) AS revised_hours,
         (SELECT CAST(coalesce(date_diff('hour', min(hour_ts), max(hour_ts)) + 1 - count(*), 0)
                 AS BIGINT) FROM h) AS missing_hours,
         (SELECT CAST(count(*) FILTER (WHERE temperature_C IS NULL) AS BIGINT) FROM v)
           AS null_temperature_C,
         (SELECT CAST(count(*) FILTER (WHERE rain_mm IS NULL) AS BIGINT) FROM v) AS null_rain_mm,
         (SELECT CAST(count(*) FILTER (WHERE snow_cm IS NULL) AS BIGINT) FROM v) AS null_snow_cm,
         (SELECT CAST(count(*) FILTER (WHERE cloud_cover_pct IS NULL) AS BIGINT) FROM v)
           AS null_cloud_cover_pct,
         (SELECT CAST(count(*) FILTER (WHERE wind_speed_kmh IS NULL) AS BIGINT) FROM v)
           AS null_wind_speed_kmh,
         (SELECT CAST(count(*) FILTER (WHERE coalesce(contains(temperature_2m, ','), false)
                 OR coalesce(contains(rain, ','), false) OR coalesce(contains(snowfall, ','), false)
                 OR coalesce(contains(wind_speed_10m, ','), false)) AS BIGINT)
          FROM weather_hourly) AS comma_decimals
) ON COLUMNS(*) INTO NAME "check" VALUE n
"""

WEATHER_JOIN_MISSES_SQL = f"""
SELECT hour_ts, CAST(count(*) AS BIGINT) AS lines
FROM {_LANDED} s
WHERE NOT EXISTS (SELECT 1 FROM {_WEATHER} w WHERE w.hour_ts = s.hour_ts)
GROUP BY hour_ts
"""

REPEATED_WEATHER_HOURS_SQL = f"""
WITH w AS (SELECT hour_ts, CAST(count(*) AS BIGINT) AS weather_rows,
                  CAST(count(DISTINCT {_READING}) AS BIGINT) AS distinct_readings
           FROM {_WEATHER} v GROUP BY hour_ts HAVING count(*) >= 2),
     s AS (SELECT hour_ts, count(*) AS n FROM {_LANDED} l GROUP BY hour_ts)
SELECT w.hour_ts, weather_rows, distinct_readings,
       CAST(coalesce(s.n, 0) AS BIGINT) AS sales_lines,
       CAST(coalesce(s.n, 0) * (weather_rows - 1) AS BIGINT) AS extra_rows
FROM w LEFT JOIN s ON s.hour_ts = w.hour_ts
"""

CATEGORY_SPELLING_CLASHES_SQL = """
SELECT lower(trim(product_category)) AS folded,
       list_sort(list(DISTINCT product_category)) AS spellings,
       CAST(count(*) AS BIGINT) AS lines
FROM shop_sales
WHERE product_category IS NOT NULL
GROUP BY 1
HAVING count(DISTINCT product_category) >= 2
"""


def _top_products(by: str) -> str:
    keys = f"{by}, product_category" if by else "product_category"
    return f"""
SELECT {keys}, CAST(rank AS INTEGER) AS rank, product_detail, sales FROM (
  SELECT {keys}, product_detail, CAST(count(*) AS BIGINT) AS sales,
         row_number() OVER (PARTITION BY {keys} ORDER BY count(*) DESC, product_detail) AS rank
  FROM {_ENRICHED} e
  WHERE product_category IN {_CORE} AND product_detail IS NOT NULL
  GROUP BY {keys}, product_detail
) t WHERE rank <= 5
"""


TOP_PRODUCTS_PER_CATEGORY_SQL = _top_products("")
STORE_TOP_PRODUCTS_SQL = _top_products("store_id")

PRODUCT_FREQUENCY_SQL = f"""
SELECT product_category, product_detail, CAST(count(*) AS BIGINT) AS lines
FROM {_ENRICHED} e
WHERE product_category IS NOT NULL AND product_detail IS NOT NULL
GROUP BY 1, 2
"""


def _corr(a: str, b: str) -> str:
    if a == b:
        return f"CASE WHEN var_pop({a}) > 0 THEN 1.0 END"
    r = f"corr({a}, {b})"
    return (
        f"CASE WHEN isnan({r}) THEN NULL WHEN {r} > 1 THEN 1.0 WHEN {r} < -1 THEN -1.0"
        f" ELSE {r} END"
    )


_CORR_VARS = ("temperature_C", "rain_mm", "cloud_cover_pct")

CATEGORY_WEATHER_CORRELATIONS_SQL = "\nUNION ALL\n".join(
    f"""SELECT product_category, '{a}' AS variable,
       {_corr(a, 'temperature_C')} AS temperature_C, {_corr(a, 'rain_mm')} AS rain_mm,
       {_corr(a, 'cloud_cover_pct')} AS cloud_cover_pct
FROM {_ENRICHED} e WHERE product_category IS NOT NULL GROUP BY product_category"""
    for a in _CORR_VARS
)


def _rolled(source: str, by: str = "", exclusive: bool = False) -> str:
    part = f"PARTITION BY {by}" if by else ""
    frame = "24 PRECEDING AND 1 PRECEDING" if exclusive else "23 PRECEDING AND CURRENT ROW"
    return f"""
SELECT *, lag(orders) OVER (w) AS orders_lag_1h,
       CASE WHEN count(orders) OVER (w ROWS BETWEEN {frame}) = 24
            THEN avg(orders) OVER (w ROWS BETWEEN {frame}) END AS orders_mean_24h
FROM ({source}) s
WINDOW w AS ({part} ORDER BY hour_ts)
"""


FOREST_INPUT_FEATURES_SQL = f"""
SELECT hour_ts, temperature_C, rain_mm, cloud_cover_pct, wind_speed_kmh,
       CAST(hour(hour_ts) AS INTEGER) AS hour_of_day,
       CAST(isodow(hour_ts) - 1 AS INTEGER) AS day_of_week,
       CASE WHEN isodow(hour_ts) >= 6 THEN 1 ELSE 0 END AS is_weekend,
       orders_lag_1h, orders_mean_24h, orders
FROM ({_rolled(HOURLY_ORDERS_WITH_WEATHER_SQL)}) r
WHERE orders_lag_1h IS NOT NULL AND orders_mean_24h IS NOT NULL
"""

ORDERS_TIME_SPLIT_SQL = f"""
SELECT hour_ts,
       CASE WHEN row_number() OVER (ORDER BY hour_ts DESC) <= ceil(count(*) OVER () * 2 / 10)
            THEN 'test' ELSE 'train' END AS split
FROM ({FOREST_INPUT_FEATURES_SQL}) f
"""

STORE_ROLLING_ORDERS_SQL = f"""
SELECT store_id, hour_ts, orders, orders_lag_1h, orders_mean_24h
FROM ({_rolled(HOURLY_ORDERS_BY_STORE_SQL, by='store_id')}) r
WHERE orders_lag_1h IS NOT NULL AND orders_mean_24h IS NOT NULL
"""


def _split_sizes(dataset: str, table_sql: str) -> str:
    """all / train / test row counts of a table whose test part is ceil(0.2 * all) rows."""
    return f"""
SELECT '{dataset}' AS dataset, s.split,
       CAST(CASE s.split WHEN 'all' THEN n WHEN 'test' THEN t ELSE n - t END AS BIGINT) AS rows
FROM (SELECT n, CAST(ceil(n * 2 / 10.0) AS BIGINT) AS t
      FROM (SELECT count(*) AS n FROM ({table_sql}) x) c) k,
     (VALUES ('all'), ('train'), ('test')) s(split)
"""


SPLIT_OVERVIEW_SQL = "\nUNION ALL\n".join(
    [
        _split_sizes("orders", FOREST_INPUT_FEATURES_SQL),
        _split_sizes("demand", ENRICH_SALES_WITH_WEATHER_SQL),
        _split_sizes("variety", VARIETY_TABLE_SQL),
    ]
)
