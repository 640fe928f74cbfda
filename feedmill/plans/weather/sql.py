"""DuckDB reference queries for the weather jobs."""

from feedmill.plans.sql_terms import COMMA_FIELDS, iso_date, number

WEATHER_LINES = f"""(
    SELECT line_no, f[1] AS station, f[3] AS kind, f[4] AS value_text,
        {iso_date("concat_ws('-', f[2][1:4], f[2][5:6], f[2][7:])")} AS reading_date,
        {number("f[4]")} AS reading_value
    FROM (SELECT line_no, {COMMA_FIELDS} AS f FROM weather_lines)
    WHERE len(f) >= 4)"""

CURRENT_READINGS = f"""
    SELECT station, reading_date, kind, reading_value, line_no FROM {WEATHER_LINES}
    WHERE reading_date IS NOT NULL AND reading_value IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY station, reading_date, kind)"""

MIN_TEMPERATURE_BY_STATION = f"""
    SELECT station, min(value_text) AS min_text, min(reading_value) AS min_value
    FROM {WEATHER_LINES} WHERE kind = 'TMIN' GROUP BY station"""

MAX_TEMPERATURE_BY_STATION = f"""
    SELECT station, max(reading_value) AS max_value FROM {WEATHER_LINES}
    WHERE contains(kind, 'TMAX') AND reading_value IS NOT NULL GROUP BY station"""

TEMPERATURE_ANOMALIES = f"""
    WITH readings AS (FROM ({CURRENT_READINGS}) WHERE kind IN ('TMIN', 'TMAX'))
    SELECT r.station, r.reading_date, r.kind, r.reading_value, avg(e.reading_value) AS baseline
    FROM readings r JOIN readings e ON e.station = r.station AND e.kind = r.kind
        AND r.reading_date - e.reading_date BETWEEN 1 AND 30
    GROUP BY ALL HAVING count(*) >= 10 AND abs(r.reading_value - baseline) > 150"""

STATION_FROST_SPELLS = f"""
    SELECT station, min(reading_date) AS first_day, max(reading_date) AS last_day,
        count(*)::INT AS spell_days, min(reading_value) AS lowest
    FROM (
        SELECT *, row_number() OVER (PARTITION BY station ORDER BY reading_date)::INT AS nth
        FROM ({CURRENT_READINGS}) WHERE kind = 'TMIN' AND reading_value < 0)
    GROUP BY station, reading_date - nth HAVING count(*) >= 3"""

STATION_REPORTING_GAPS = f"""
    SELECT station, reading_date + 1 AS first_missing, next_date - 1 AS last_missing,
        (next_date - reading_date - 1)::INT AS missing_days
    FROM (
        SELECT *, lead(reading_date) OVER (PARTITION BY station ORDER BY reading_date) AS next_date
        FROM ({CURRENT_READINGS}))
    WHERE missing_days > 0"""

STATION_MONTHLY_CLIMATE = f"""
    SELECT station, strftime(reading_date, '%Y-%m') AS reading_month, count(*) AS days_reported,
        avg(low) AS mean_low, avg(high) AS mean_high, max(high - low) AS widest_range,
        sum(rain) AS precipitation
    FROM (
        SELECT station, reading_date,
            max(reading_value) FILTER (kind = 'TMIN') AS low,
            max(reading_value) FILTER (kind = 'TMAX') AS high,
            max(reading_value) FILTER (kind = 'PRCP') AS rain
        FROM ({CURRENT_READINGS}) WHERE kind IN ('TMIN', 'TMAX', 'PRCP') GROUP BY ALL)
    GROUP BY ALL"""

STATION_MEAN_TEMPERATURES = f"""
    SELECT station, avg(reading_value) FILTER (kind = 'TMIN') AS mean_low,
        avg(reading_value) FILTER (kind = 'TMAX') AS mean_high
    FROM ({CURRENT_READINGS})
    GROUP BY station HAVING mean_low IS NOT NULL AND mean_high IS NOT NULL"""
