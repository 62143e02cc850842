"""Reference SQL (DuckDB dialect) stating what the reports return, written independently of
the DataFrame code. Each statement reads the stored tables as views under their table names
(``flight_snapshots``, ``forecast_rows``, ``airport_sites``, ...). Tests run both and compare
the rows.

Times are compared as UTC instants; wall-clock parts (hour, date, day of year) are taken
after converting to UTC with ``timezone('UTC', ...)``. Consolidated means use exact integer
sums of hundredths, which is exact for the two-decimal forecast values."""

from __future__ import annotations

_KEY5 = "flight_iata, departure_scheduled, departure_actual, arrival_scheduled, arrival_actual"
_FEED16 = ("flight_iata, departure_scheduled, departure_actual, departure_delay, arrival_scheduled, "
           "arrival_actual, arrival_delay, flight_status, departure_iata, departure_airport, "
           "departure_timezone, arrival_iata, arrival_airport, arrival_timezone, airline_iata, airline_name")
_SNAP33 = ("flight_date, flight_status, departure_airport, departure_timezone, departure_iata, departure_delay, "
           "departure_scheduled, departure_estimated, departure_actual, departure_estimated_runway, "
           "departure_actual_runway, arrival_airport, arrival_timezone, arrival_iata, arrival_delay, "
           "arrival_scheduled, arrival_estimated, arrival_actual, arrival_estimated_runway, arrival_actual_runway, "
           "airline_name, airline_iata, flight_number, flight_iata, live_update_time, live_latitude, "
           "live_longitude, live_altitude, live_speed_horizontal, live_speed_vertical, live_is_ground, "
           "fetched_at, source_file")
_FC25 = ("dt_txt, main_temp, feels_like, temp_min, temp_max, pressure, sea_level, grnd_level, humidity, temp_kf, "
         "weather_main, weather_description, weather_icon, clouds, wind_speed, wind_deg, wind_gust, visibility, "
         "pop, rain_3h, sys_pod, fetched_at, lat, lon, source_file")
_MEASURES = ["main_temp", "feels_like", "temp_min", "temp_max", "pressure", "sea_level", "grnd_level", "humidity",
             "temp_kf", "clouds", "wind_speed", "wind_deg", "wind_gust", "visibility", "pop", "rain_3h"]
_CATEGORIES = ["weather_main", "weather_description", "weather_icon", "sys_pod"]
_WEATHER20 = ", ".join(_MEASURES + _CATEGORIES)


def _asc_nulls_last(cols: str) -> str:
    return ", ".join(f"{c.strip()} ASC NULLS LAST" for c in cols.split(","))


def _slot(ts: str) -> str:
    return f"to_timestamp(floor(epoch({ts}) / 10800) * 10800)"


def _local_utc(ts: str, tz: str) -> str:
    """Wall-clock ``ts`` read as local time in zone ``tz``: a spring-gap time moves forward,
    a repeated autumn hour takes the earlier instant, an unknown zone gives NULL."""
    naive = f"timezone('UTC', {ts})"
    first = f"timezone({tz}, {naive})"
    return (f"CASE WHEN {tz} IN (SELECT name FROM pg_timezone_names()) THEN "
            f"CASE WHEN timezone({tz}, {first} - INTERVAL 1 HOUR) = {naive} "
            f"THEN {first} - INTERVAL 1 HOUR ELSE {first} END END")


def _clean_cte(utc: str = "departure_scheduled - INTERVAL 4 HOUR", name: str = "clean",
               source: str = "flight_snapshots", by: str = "", keep: str = "") -> str:
    lead = f"{by}, " if by else ""
    tail = f", {keep}" if keep else ""
    part = f"{by}, " if by else ""
    tie = f", {_asc_nulls_last(keep)}" if keep else ""
    return f"""{name} AS (
  SELECT {lead}{_FEED16},
         {utc} AS UTC_timezone,
         {_slot(utc)} AS UTC_time_interval{tail}
  FROM (
    SELECT *, row_number() OVER (PARTITION BY {part}{_KEY5}
                                 ORDER BY fetched_at DESC NULLS LAST, {_asc_nulls_last(_FEED16)}{tie}) AS rn
    FROM {source}
    WHERE departure_actual IS NOT NULL AND arrival_actual IS NOT NULL AND flight_status <> 'active'
  ) WHERE rn = 1
)"""


CLEAN_CTE = _clean_cte()
LOCAL_CLEAN_CTE = _clean_cte(_local_utc("departure_scheduled", "departure_timezone"))

_MEAN_EXPRS = ",\n    ".join(
    f"CASE WHEN count({m}) > 0 THEN sign(sum(CAST(round({m} * 100) AS HUGEINT))) * "
    f"((2 * abs(sum(CAST(round({m} * 100) AS HUGEINT))) + count({m})) // (2 * count({m}))) / 100.0 END AS {m}"
    for m in _MEASURES)

def _slot_weather_cte(source: str = "forecast_rows", by: str = "") -> str:
    k = f"{by}, lat, lon, dt_txt" if by else "lat, lon, dt_txt"
    modes = ",\n".join(
        f"""mode_{c} AS (
  SELECT {k}, {c} FROM (
    SELECT {k}, {c},
           row_number() OVER (PARTITION BY {k} ORDER BY count(*) DESC, {c} ASC NULLS LAST) AS rn
    FROM {source} WHERE dt_txt IS NOT NULL GROUP BY {k}, {c}
  ) WHERE rn = 1
)""" for c in _CATEGORIES)
    lead = f"m.{by}, " if by else ""
    return f"""means AS (
  SELECT {k},
    {_MEAN_EXPRS}
  FROM {source} WHERE dt_txt IS NOT NULL GROUP BY {k}
),
{modes},
slot_weather AS (
  SELECT {lead}m.lat, m.lon, m.dt_txt, {", ".join("m." + x for x in _MEASURES)},
         {", ".join(f"mode_{c}.{c}" for c in _CATEGORIES)}
  FROM means m
  {" ".join(f"JOIN mode_{c} USING ({k})" for c in _CATEGORIES)}
)"""


SLOT_WEATHER_CTE = _slot_weather_cte()

JOINED_CTE = f"""joined AS (
  SELECT c.*, {", ".join("w." + x for x in _MEASURES + _CATEGORIES)}
  FROM clean c
  JOIN airport_sites s ON c.departure_iata = s.iata
  JOIN slot_weather w ON w.lat = s.lat AND w.lon = s.lon AND w.dt_txt = c.UTC_time_interval
)"""

LATEST_CTE = f"""latest AS (
  SELECT {_SNAP33} FROM (
    SELECT *, row_number() OVER (PARTITION BY flight_iata, departure_iata, departure_scheduled
                                 ORDER BY fetched_at DESC NULLS LAST, {_asc_nulls_last(_SNAP33)}) AS rn
    FROM flight_snapshots
  ) WHERE rn = 1
)"""

_STATS = "count(*) AS n_flights, count(departure_delay) AS n_delays, avg(departure_delay) AS avg_delay"
_WITH_CLEAN = f"WITH {CLEAN_CTE}\n"
_WITH_JOINED = f"WITH {CLEAN_CTE},\n{SLOT_WEATHER_CTE},\n{JOINED_CTE}\n"
_WITH_WEATHER = f"WITH {SLOT_WEATHER_CTE}\n"


def _utc(ts: str) -> str:
    return f"timezone('UTC', {ts})"


CLEAN_FLIGHTS_SQL = _WITH_CLEAN + "SELECT * FROM clean"
SORTED_CLEAN_FLIGHTS_SQL = _WITH_CLEAN + "SELECT * FROM clean ORDER BY flight_iata NULLS FIRST, departure_scheduled NULLS FIRST"
CONSOLIDATED_WEATHER_SQL = _WITH_WEATHER + "SELECT * FROM slot_weather"
FLIGHT_WEATHER_SQL = _WITH_JOINED + "SELECT * FROM joined"
DELAY_BY_WEATHER_SQL = _WITH_JOINED + f"SELECT weather_main, {_STATS} FROM joined GROUP BY weather_main"
DELAY_BY_ROUTE_SQL = _WITH_CLEAN + f"SELECT departure_iata, arrival_iata, {_STATS} FROM clean GROUP BY ALL"
DELAY_BY_AIRLINE_SQL = _WITH_CLEAN + f"SELECT airline_iata, airline_name, {_STATS} FROM clean GROUP BY ALL"
DELAY_TREND_DAILY_SQL = _WITH_CLEAN + (
    f"SELECT CAST({_utc('departure_scheduled')} AS DATE) AS day, departure_iata, arrival_iata, airline_iata, {_STATS} "
    "FROM clean GROUP BY ALL")
DELAY_BY_DEPARTURE_AIRPORT_SQL = _WITH_CLEAN + (
    f"SELECT departure_iata, count(*) FILTER (WHERE departure_delay > 0) AS n_delayed, {_STATS} FROM clean GROUP BY ALL")
DELAY_BY_HOUR_OF_DAY_SQL = _WITH_CLEAN + (
    f"SELECT CAST(hour({_utc('departure_scheduled')}) AS INTEGER) AS hour, {_STATS} FROM clean GROUP BY ALL")
DELAY_BY_WEEKDAY_HOUR_SQL = _WITH_CLEAN + (
    f"SELECT CAST(isodow({_utc('departure_scheduled')}) AS INTEGER) AS weekday, "
    f"CAST(hour({_utc('departure_scheduled')}) AS INTEGER) AS hour, {_STATS} FROM clean GROUP BY ALL")
ROUTE_DELAY_ROLLING_7DAY_SQL = _WITH_CLEAN + f"""
, daily AS (
  SELECT departure_iata, arrival_iata, CAST({_utc('departure_scheduled')} AS DATE) AS day,
         count(*) AS n_flights, count(departure_delay) AS n_delays, sum(departure_delay) AS s
  FROM clean WHERE departure_scheduled IS NOT NULL GROUP BY ALL
)
SELECT a.departure_iata, a.arrival_iata, a.day, a.n_flights, a.n_delays,
       sum(b.n_flights) AS window_flights,
       CASE WHEN sum(b.n_delays) > 0 THEN sum(b.s) / sum(b.n_delays) END AS window_avg_delay
FROM daily a JOIN daily b
  ON a.departure_iata IS NOT DISTINCT FROM b.departure_iata AND a.arrival_iata IS NOT DISTINCT FROM b.arrival_iata
 AND b.day BETWEEN a.day - 6 AND a.day
GROUP BY a.departure_iata, a.arrival_iata, a.day, a.n_flights, a.n_delays"""
TOP_DELAYED_ROUTES_SQL = _WITH_CLEAN + f"""
, r AS (
  SELECT departure_iata, arrival_iata, {_STATS} FROM clean
  WHERE departure_iata IS NOT NULL AND arrival_iata IS NOT NULL GROUP BY ALL
  HAVING count(*) >= 20 AND avg(departure_delay) IS NOT NULL
)
SELECT CAST(row_number() OVER (ORDER BY avg_delay DESC, n_flights DESC, departure_iata, arrival_iata) AS INTEGER) AS rank,
       departure_iata, arrival_iata, n_flights, n_delays, avg_delay
FROM r ORDER BY rank LIMIT 10"""
ARRIVAL_DELAY_RECOVERY_SQL = _WITH_CLEAN + """
SELECT departure_iata, arrival_iata, count(*) AS n, avg(departure_delay) AS avg_departure_delay,
       avg(arrival_delay) AS avg_arrival_delay, avg(arrival_delay - departure_delay) AS avg_gain
FROM clean WHERE departure_delay IS NOT NULL AND arrival_delay IS NOT NULL GROUP BY ALL"""
WEATHER_DELAY_UPLIFT_SQL = _WITH_JOINED + """
, g AS (SELECT weather_main, avg(departure_delay) AS avg_delay FROM joined GROUP BY weather_main),
b AS (SELECT max(avg_delay) AS baseline_delay FROM g WHERE weather_main = 'Clear')
SELECT g.weather_main, g.avg_delay, b.baseline_delay,
       CASE WHEN b.baseline_delay <> 0 THEN 100 * (g.avg_delay / b.baseline_delay - 1) END AS uplift_pct
FROM g, b"""
DELAY_BY_CLOUD_BAND_SQL = _WITH_JOINED + f"""
SELECT CAST(CASE WHEN clouds = 100 THEN 80 ELSE 20 * floor(clouds / 20) END AS DOUBLE) AS band_start, {_STATS}
FROM joined GROUP BY ALL"""
DELAY_BY_ROUTE_AND_WEATHER_SQL = _WITH_JOINED + f"SELECT departure_iata, arrival_iata, weather_main, {_STATS} FROM joined GROUP BY ALL"
DELAY_BY_AIRLINE_AND_WEATHER_SQL = _WITH_JOINED + f"SELECT airline_iata, weather_main, {_STATS} FROM joined GROUP BY ALL"
DELAY_HISTOGRAM_BY_WEATHER_SQL = _WITH_JOINED + """
SELECT weather_main, CAST(15 * floor(departure_delay / 15) AS DOUBLE) AS bucket_start, count(*) AS n
FROM joined WHERE departure_delay IS NOT NULL GROUP BY ALL"""
DELAY_BY_ARRIVAL_WEATHER_SQL = f"WITH {CLEAN_CTE},\n{SLOT_WEATHER_CTE}\n" + f"""
SELECT w.weather_main, count(*) AS n_flights, count(c.arrival_delay) AS n_delays, avg(c.arrival_delay) AS avg_delay
FROM clean c JOIN airport_sites s ON c.arrival_iata = s.iata
JOIN slot_weather w ON w.lat = s.lat AND w.lon = s.lon AND w.dt_txt = {_slot("c.arrival_scheduled - INTERVAL 4 HOUR")}
GROUP BY w.weather_main"""
CANCELLATION_RATE_BY_WEATHER_SQL = f"WITH {LATEST_CTE},\n{SLOT_WEATHER_CTE}\n" + f"""
SELECT w.weather_main, count(*) AS n_flights,
       count(*) FILTER (WHERE lower(trim(l.flight_status)) = 'cancelled') AS n_cancelled,
       count(*) FILTER (WHERE lower(trim(l.flight_status)) = 'cancelled') / count(*) AS cancel_rate
FROM latest l JOIN airport_sites s ON l.departure_iata = s.iata
JOIN slot_weather w ON w.lat = s.lat AND w.lon = s.lon AND w.dt_txt = {_slot("l.departure_scheduled - INTERVAL 4 HOUR")}
GROUP BY w.weather_main"""
WEATHER_DELAY_SLOPES_SQL = _WITH_JOINED + "\n" + "\nUNION ALL\n".join(
    f"""SELECT '{m}' AS measure, count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_pop({m}) <> 0 THEN regr_slope(departure_delay, {m}) END AS slope,
       CASE WHEN count(*) >= 2 AND var_pop({m}) <> 0 THEN regr_intercept(departure_delay, {m}) END AS intercept,
       CASE WHEN count(*) >= 2 AND var_pop({m}) <> 0 AND var_pop(departure_delay) <> 0
            THEN regr_r2(departure_delay, {m}) END AS r2
FROM joined WHERE departure_delay IS NOT NULL AND {m} IS NOT NULL"""
    for m in ["main_temp", "humidity", "clouds", "wind_speed", "wind_gust", "visibility", "pop", "rain_3h", "pressure"])
FLIGHTS_WITHOUT_WEATHER_SQL = f"WITH {CLEAN_CTE},\n{SLOT_WEATHER_CTE}\n" + """
SELECT c.*, CASE WHEN s.iata IS NULL THEN 'no_site' ELSE 'no_slot' END AS reason
FROM clean c LEFT JOIN airport_sites s ON c.departure_iata = s.iata
LEFT JOIN slot_weather w ON w.lat = s.lat AND w.lon = s.lon AND w.dt_txt = c.UTC_time_interval
WHERE w.dt_txt IS NULL"""
SLOT_MATCH_RATE_SQL = _WITH_JOINED + """
SELECT (SELECT count(*) FROM clean) AS n_flights, (SELECT count(*) FROM joined) AS n_matched,
       CASE WHEN (SELECT count(*) FROM clean) > 0
            THEN (SELECT count(*) FROM joined) / (SELECT count(*) FROM clean) END AS match_rate"""
DEPARTURES_PER_SLOT_SQL = f"WITH {CLEAN_CTE},\n{SLOT_WEATHER_CTE}\n" + f"""
, per AS (SELECT departure_iata, UTC_time_interval, {_STATS} FROM clean GROUP BY ALL)
SELECT p.*, w.weather_main
FROM per p LEFT JOIN airport_sites s ON p.departure_iata = s.iata
LEFT JOIN slot_weather w ON w.lat = s.lat AND w.lon = s.lon AND w.dt_txt = p.UTC_time_interval"""
LATEST_FLIGHT_STATUS_SQL = f"WITH {LATEST_CTE}\nSELECT * FROM latest"
FLIGHT_STATUS_LOOKUP_SQL = f"WITH {LATEST_CTE}\nSELECT * FROM latest WHERE flight_iata IS NOT NULL AND flight_date IS NOT NULL"
STATUS_BREAKDOWN_SQL = f"WITH {LATEST_CTE}\nSELECT departure_iata, flight_status, count(*) AS n_flights FROM latest GROUP BY ALL"
AIRPORT_DAILY_STATUS_SQL = f"WITH {LATEST_CTE}\n" + (
    f"SELECT departure_iata, CAST({_utc('departure_scheduled')} AS DATE) AS day, lower(trim(flight_status)) AS status, "
    "count(*) AS n_flights FROM latest GROUP BY ALL")
AIRLINE_DAILY_SCORECARD_SQL = f"WITH {LATEST_CTE},\n{CLEAN_CTE}\n" + f"""
, seen AS (
  SELECT airline_iata, CAST({_utc('departure_scheduled')} AS DATE) AS day, count(*) AS n_seen,
         count(*) FILTER (WHERE lower(trim(flight_status)) = 'cancelled') AS n_cancelled
  FROM latest GROUP BY ALL),
done AS (
  SELECT airline_iata, CAST({_utc('departure_scheduled')} AS DATE) AS day, count(*) AS n_completed,
         avg(departure_delay) AS avg_departure_delay, avg(arrival_delay) AS avg_arrival_delay
  FROM clean GROUP BY ALL)
SELECT s.airline_iata, s.day, s.n_seen, s.n_cancelled, coalesce(d.n_completed, 0) AS n_completed,
       d.avg_departure_delay, d.avg_arrival_delay
FROM seen s LEFT JOIN done d
  ON s.airline_iata IS NOT DISTINCT FROM d.airline_iata AND s.day IS NOT DISTINCT FROM d.day"""
DEPARTURES_FROM_SQL = f"SELECT {_SNAP33} FROM flight_snapshots WHERE departure_iata IN (SELECT iata FROM airport_sites)"
_TIMELINE_CTE = """points AS (
  SELECT DISTINCT flight_iata, departure_iata, departure_scheduled, fetched_at, lower(trim(flight_status)) AS status
  FROM flight_snapshots),
seq AS (
  SELECT *, row_number() OVER w AS pos, lag(status) OVER w AS previous_status
  FROM points
  WINDOW w AS (PARTITION BY flight_iata, departure_iata, departure_scheduled
               ORDER BY fetched_at ASC NULLS LAST, status ASC NULLS LAST)),
timeline AS (
  SELECT * FROM seq WHERE pos = 1 OR status IS DISTINCT FROM previous_status)"""
FLIGHT_STATUS_TIMELINE_SQL = f"WITH {_TIMELINE_CTE}\n" + (
    "SELECT flight_iata, departure_iata, departure_scheduled, fetched_at, status, previous_status FROM timeline")
STATUS_TRANSITION_COUNTS_SQL = f"WITH {_TIMELINE_CTE}\n" + (
    "SELECT previous_status, status, count(*) AS n FROM timeline WHERE pos > 1 GROUP BY ALL")
SNAPSHOTS_PER_FLIGHT_SQL = """
SELECT flight_iata, departure_iata, departure_scheduled, count(*) AS n_rows, count(DISTINCT fetched_at) AS n_polls,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM flight_snapshots GROUP BY ALL"""
_LIVE12 = ("flight_iata, departure_iata, departure_scheduled, live_update_time, live_latitude, live_longitude, "
           "live_altitude, live_speed_horizontal, live_speed_vertical, live_is_ground, flight_status, fetched_at")
LATEST_LIVE_POSITIONS_SQL = f"""
SELECT {_LIVE12} FROM (
  SELECT {_LIVE12}, row_number() OVER (PARTITION BY flight_iata, departure_iata, departure_scheduled
      ORDER BY live_update_time DESC, fetched_at DESC NULLS LAST, {_asc_nulls_last(_LIVE12)}) AS rn
  FROM flight_snapshots WHERE live_update_time IS NOT NULL
) WHERE rn = 1"""
AIRBORNE_COUNT_PER_POLL_SQL = """
SELECT source_file, fetched_at, count(*) AS n_rows,
       count(*) FILTER (WHERE lower(trim(flight_status)) = 'active') AS n_active,
       count(live_update_time) AS n_live
FROM flight_snapshots GROUP BY ALL"""
ROUTE_NETWORK_SUMMARY_SQL = """
WITH codes AS (
  SELECT departure_iata AS iata FROM flight_snapshots WHERE departure_iata IS NOT NULL
  UNION SELECT arrival_iata FROM flight_snapshots WHERE arrival_iata IS NOT NULL)
SELECT c.iata,
  (SELECT count(DISTINCT arrival_iata) FROM flight_snapshots f WHERE f.departure_iata = c.iata) AS n_destinations,
  (SELECT count(DISTINCT departure_iata) FROM flight_snapshots f WHERE f.arrival_iata = c.iata) AS n_origins,
  (SELECT count(DISTINCT airline_iata) FROM flight_snapshots f
     WHERE f.departure_iata = c.iata OR f.arrival_iata = c.iata) AS n_airlines,
  (SELECT count(DISTINCT flight_iata) FROM flight_snapshots f WHERE f.departure_iata = c.iata) AS n_flight_codes
FROM codes c"""
DELAY_ESTIMATE_REVISIONS_SQL = """
WITH d AS (
  SELECT *, row_number() OVER (PARTITION BY flight_iata, departure_iata, departure_scheduled
                               ORDER BY fetched_at, departure_delay) AS pos,
         count(*) OVER (PARTITION BY flight_iata, departure_iata, departure_scheduled) AS n
  FROM flight_snapshots WHERE departure_delay IS NOT NULL),
f AS (
  SELECT max(CASE WHEN pos = n THEN airline_iata END) AS airline_iata,
         max(CASE WHEN pos = n THEN departure_delay END) - max(CASE WHEN pos = 1 THEN departure_delay END) AS revision
  FROM d WHERE n >= 2 GROUP BY flight_iata, departure_iata, departure_scheduled)
SELECT airline_iata, count(*) AS n_flights, avg(revision) AS avg_revision FROM f GROUP BY ALL"""


def _stamp(col: str) -> str:
    return (f"CASE WHEN regexp_extract({col}, '(\\d{{14}})\\.csv$', 1) <> '' THEN "
            f"try_strptime(regexp_extract({col}, '(\\d{{14}})\\.csv$', 1), '%Y%m%d%H%M%S')::TIMESTAMP AT TIME ZONE 'UTC' END")


SNAPSHOT_FILE_TIMES_SQL = f"""
SELECT source_file, {_stamp('source_file')} AS file_time, count(*) AS n_rows,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at,
       CAST(epoch({_stamp('source_file')}) - epoch(max(fetched_at)) AS BIGINT) AS lag_seconds
FROM flight_snapshots GROUP BY source_file"""
LATE_LANDED_FILES_SQL = f"""
WITH files AS (
  SELECT 'flight' AS feed, source_file, max(fetched_at) AS last_fetched_at FROM flight_snapshots GROUP BY source_file
  UNION ALL
  SELECT 'forecast', source_file, max(fetched_at) FROM forecast_rows GROUP BY source_file),
t AS (SELECT *, {_stamp('source_file')} AS file_time FROM files)
SELECT feed, source_file, file_time, last_fetched_at, CAST(epoch(file_time) - epoch(last_fetched_at) AS BIGINT) AS lag_seconds
FROM t WHERE epoch(file_time) - epoch(last_fetched_at) > 10800"""
EXACT_DUPLICATE_ROWS_SQL = f"SELECT {_SNAP33}, count(*) AS n_copies FROM flight_snapshots GROUP BY ALL HAVING count(*) >= 2"
UNKNOWN_AIRPORT_CODES_SQL = """
WITH uses AS (
  SELECT 'departure' AS role, departure_iata AS code FROM flight_snapshots
  UNION ALL SELECT 'arrival', arrival_iata FROM flight_snapshots)
SELECT role, code, count(*) AS n_rows FROM uses
WHERE code IS NOT NULL AND code NOT IN (SELECT iata FROM airport_sites) GROUP BY ALL"""
QUARANTINE_FORECAST_ROWS_SQL = f"""
SELECT {_FC25}, reason FROM (
  SELECT f.*, CASE
    WHEN dt_txt IS NULL THEN 'missing_slot'
    WHEN NOT EXISTS (SELECT 1 FROM airport_sites s WHERE s.lat = f.lat AND s.lon = f.lon) THEN 'unknown_site'
    WHEN humidity < 0 OR humidity > 100 OR clouds < 0 OR clouds > 100 OR pop < 0 OR pop > 1
         OR wind_speed < 0 OR wind_gust < 0 OR rain_3h < 0 OR visibility < 0 THEN 'out_of_range'
    WHEN epoch_us(dt_txt) % 10800000000 <> 0 THEN 'off_grid' END AS reason
  FROM forecast_rows f) WHERE reason IS NOT NULL"""
SLOT_VALUE_COUNTS_SQL = "SELECT lat, lon, dt_txt, weather_main AS value, count(*) AS value_count FROM forecast_rows GROUP BY ALL"
FORECASTS_AT_SITE_SQL = f"SELECT {_FC25} FROM forecast_rows WHERE (lat, lon) IN (SELECT (lat, lon) FROM airport_sites)"
LATEST_FORECAST_PER_SLOT_SQL = f"""
SELECT {_FC25} FROM (
  SELECT *, row_number() OVER (PARTITION BY lat, lon, dt_txt ORDER BY fetched_at DESC NULLS LAST, {_asc_nulls_last(_FC25)}) AS rn
  FROM forecast_rows WHERE dt_txt IS NOT NULL) WHERE rn = 1"""
FORECAST_REVISION_SPREAD_SQL = """
SELECT lat, lon, dt_txt, count(*) AS n_forecasts, count(DISTINCT fetched_at) AS n_polls,
       min(main_temp) AS min_temp, max(main_temp) AS max_temp, max(main_temp) - min(main_temp) AS temp_range,
       count(DISTINCT weather_main) AS n_conditions, min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM forecast_rows WHERE dt_txt IS NOT NULL GROUP BY ALL"""
FORECAST_DRIFT_BY_LEAD_SQL = f"""
WITH final AS (
  SELECT lat, lon, dt_txt, main_temp AS final_temp, weather_main AS final_main FROM (
    SELECT *, row_number() OVER (PARTITION BY lat, lon, dt_txt ORDER BY fetched_at DESC NULLS LAST, {_asc_nulls_last(_FC25)}) AS rn
    FROM forecast_rows WHERE dt_txt IS NOT NULL) WHERE rn = 1),
r AS (
  SELECT CAST(floor((epoch(f.dt_txt) - epoch(f.fetched_at)) / 10800) * 3 AS BIGINT) AS lead_hours,
         f.main_temp, f.weather_main, x.final_temp, x.final_main
  FROM forecast_rows f JOIN final x USING (lat, lon, dt_txt))
SELECT lead_hours, count(abs(main_temp - final_temp)) AS n, avg(abs(main_temp - final_temp)) AS mean_abs_temp_diff,
       avg(CASE WHEN weather_main IS NOT DISTINCT FROM final_main THEN 1.0 ELSE 0.0 END) AS condition_agreement
FROM r GROUP BY lead_hours"""
UNMATCHED_FORECAST_SITES_SQL = """
SELECT lat, lon, count(*) AS n_rows, count(DISTINCT fetched_at) AS n_polls FROM forecast_rows f
WHERE NOT EXISTS (SELECT 1 FROM airport_sites s WHERE s.lat = f.lat AND s.lon = f.lon) GROUP BY ALL"""
SLOT_COVERAGE_SQL = f"""
SELECT s.iata, CAST({_utc('f.dt_txt')} AS DATE) AS day, count(DISTINCT f.dt_txt) AS n_slots, count(*) AS n_rows
FROM forecast_rows f JOIN airport_sites s ON f.lat = s.lat AND f.lon = s.lon
WHERE f.dt_txt IS NOT NULL GROUP BY ALL"""
DAILY_SITE_WEATHER_SQL = _WITH_WEATHER + f"""
, d AS (
  SELECT s.iata, CAST({_utc('w.dt_txt')} AS DATE) AS day, w.* FROM slot_weather w
  JOIN airport_sites s ON w.lat = s.lat AND w.lon = s.lon),
modes AS (
  SELECT iata, day, weather_main AS prevailing FROM (
    SELECT iata, day, weather_main,
           row_number() OVER (PARTITION BY iata, day ORDER BY count(*) DESC, weather_main ASC NULLS LAST) AS rn
    FROM d GROUP BY iata, day, weather_main) WHERE rn = 1)
SELECT d.iata, d.day, count(*) AS n_slots, avg(main_temp) AS mean_temp, sum(rain_3h) AS total_rain,
       max(wind_gust) AS max_gust, any_value(m.prevailing) AS prevailing
FROM d JOIN modes m USING (iata, day) GROUP BY d.iata, d.day"""
DELAY_FEATURES_SQL = _WITH_JOINED + f"""
SELECT {_KEY5}, departure_delay AS label, main_temp, humidity, clouds, wind_speed, visibility, rain_3h,
       CAST(hour({_utc('departure_scheduled')}) AS DOUBLE) AS dep_hour,
       (epoch(arrival_scheduled) - epoch(departure_scheduled)) / 60.0 AS sched_minutes,
       weather_main, dayofyear({_utc('departure_scheduled')}) % 5 = 0 AS is_test
FROM joined
WHERE departure_delay IS NOT NULL AND main_temp IS NOT NULL AND humidity IS NOT NULL AND clouds IS NOT NULL
  AND wind_speed IS NOT NULL AND visibility IS NOT NULL AND rain_3h IS NOT NULL AND weather_main IS NOT NULL
  AND departure_scheduled IS NOT NULL AND arrival_scheduled IS NOT NULL"""

CLEAN_FLIGHTS_LOCAL_TIME_SQL = f"WITH {LOCAL_CLEAN_CTE}\nSELECT * FROM clean"
FLIGHT_WEATHER_LOCAL_TIME_SQL = f"WITH {LOCAL_CLEAN_CTE},\n{SLOT_WEATHER_CTE},\n{JOINED_CTE}\nSELECT * FROM joined"
BLOCK_TIME_BY_ROUTE_SQL = _WITH_CLEAN + f"""
, m AS (
  SELECT c.departure_iata, c.arrival_iata,
         (epoch({_local_utc("c.arrival_scheduled", "a.timezone")}) - epoch({_local_utc("c.departure_scheduled", "d.timezone")})) / 60.0 AS sched,
         (epoch({_local_utc("c.arrival_actual", "a.timezone")}) - epoch({_local_utc("c.departure_actual", "d.timezone")})) / 60.0 AS act
  FROM clean c LEFT JOIN airport_sites d ON c.departure_iata = d.iata LEFT JOIN airport_sites a ON c.arrival_iata = a.iata)
SELECT departure_iata, arrival_iata, count(*) AS n_flights, avg(sched) AS avg_scheduled_minutes, avg(act) AS avg_actual_minutes
FROM m GROUP BY ALL HAVING count(sched) + count(act) > 0"""
QUARANTINE_FLIGHT_SNAPSHOTS_SQL = f"""
SELECT {_SNAP33}, reason FROM (
  SELECT f.*, CASE
    WHEN f.flight_iata IS NULL OR f.departure_iata IS NULL OR f.departure_scheduled IS NULL THEN 'missing_key'
    WHEN d.iata IS NULL OR (f.arrival_iata IS NOT NULL AND a.iata IS NULL) THEN 'unknown_airport'
    WHEN f.flight_status IS NOT NULL AND lower(trim(f.flight_status)) NOT IN
         ('scheduled', 'active', 'landed', 'cancelled', 'incident', 'diverted') THEN 'bad_status'
    WHEN f.departure_actual IS NOT NULL AND f.arrival_actual IS NOT NULL
         AND {_local_utc("f.arrival_actual", "a.timezone")} < {_local_utc("f.departure_actual", "d.timezone")}
         THEN 'arrival_before_departure' END AS reason
  FROM flight_snapshots f LEFT JOIN airport_sites d ON f.departure_iata = d.iata
  LEFT JOIN airport_sites a ON f.arrival_iata = a.iata
) WHERE reason IS NOT NULL"""
FLIGHT_STATUS_ACCURACY_SQL = f"""
WITH {CLEAN_CTE},
slots AS (SELECT DISTINCT s.iata, f.dt_txt FROM forecast_rows f JOIN airport_sites s USING (lat, lon)),
mapped AS (
  SELECT 'fixed_offset' AS mapping, departure_iata, UTC_time_interval AS slot FROM clean
  UNION ALL
  SELECT 'local_zone', departure_iata, {_slot(_local_utc("departure_scheduled", "departure_timezone"))} FROM clean)
SELECT mapping, count(*) AS n_flights, count(s.iata) AS n_mapped, count(s.iata) / count(*) AS accuracy
FROM mapped m LEFT JOIN slots s ON s.iata = m.departure_iata AND s.dt_txt = m.slot
GROUP BY mapping"""

_SIDE = ["airport", "timezone", "iata", "delay", "scheduled", "estimated", "actual", "estimated_runway", "actual_runway"]


def _side(prefix: str) -> str:
    out = []
    for f in _SIDE:
        v = f"f->>'$.{prefix}.{f}'"
        if f == "delay":
            v = f"TRY_CAST({v} AS DOUBLE)"
        elif f not in ("airport", "timezone", "iata"):
            v = f"TRY_CAST({v} AS TIMESTAMPTZ)"
        out.append(f"{v} AS {prefix}_{f}")
    return ", ".join(out)


FLATTEN_FLIGHT_PAYLOADS_SQL = f"""
WITH usable AS (
  SELECT poll_id, fetched_at, airport_iata, body FROM flight_polls
  WHERE json_valid(body) AND CASE WHEN json_valid(body) THEN json_type(body, '$.data') = 'ARRAY' END),
e AS (SELECT poll_id, fetched_at, airport_iata, unnest(CAST(json_extract(body, '$.data') AS JSON[])) AS f FROM usable)
SELECT poll_id, fetched_at, airport_iata, TRY_CAST(f->>'$.flight_date' AS DATE) AS flight_date,
       f->>'$.flight_status' AS flight_status, {_side("departure")}, {_side("arrival")},
       f->>'$.airline.name' AS airline_name, f->>'$.airline.iata' AS airline_iata,
       f->>'$.flight.number' AS flight_number, f->>'$.flight.iata' AS flight_iata,
       TRY_CAST(f->>'$.live.updated' AS TIMESTAMPTZ) AS live_update_time,
       TRY_CAST(f->>'$.live.latitude' AS DOUBLE) AS live_latitude,
       TRY_CAST(f->>'$.live.longitude' AS DOUBLE) AS live_longitude,
       TRY_CAST(f->>'$.live.altitude' AS DOUBLE) AS live_altitude,
       TRY_CAST(f->>'$.live.speed_horizontal' AS DOUBLE) AS live_speed_horizontal,
       TRY_CAST(f->>'$.live.speed_vertical' AS DOUBLE) AS live_speed_vertical,
       TRY_CAST(f->>'$.live.is_ground' AS BOOLEAN) AS live_is_ground
FROM e"""

_MAIN = [("temp", "main_temp"), ("feels_like", "feels_like"), ("temp_min", "temp_min"), ("temp_max", "temp_max"),
         ("pressure", "pressure"), ("sea_level", "sea_level"), ("grnd_level", "grnd_level"),
         ("humidity", "humidity"), ("temp_kf", "temp_kf")]


def _absent_zero(pointer: str) -> str:
    return f"CASE WHEN json_exists(f, '{pointer}') THEN TRY_CAST(json_extract_string(f, '{pointer}') AS DOUBLE) ELSE 0 END"


FLATTEN_FORECAST_PAYLOADS_SQL = f"""
WITH usable AS (
  SELECT poll_id, fetched_at, lat, lon, body FROM forecast_polls
  WHERE json_valid(body) AND CASE WHEN json_valid(body) THEN json_type(body, '$.list') = 'ARRAY' END),
e AS (SELECT poll_id, fetched_at, lat, lon, unnest(CAST(json_extract(body, '$.list') AS JSON[])) AS f FROM usable)
SELECT poll_id, fetched_at, lat, lon, TRY_CAST(f->>'$.dt_txt' AS TIMESTAMP) AT TIME ZONE 'UTC' AS dt_txt,
       {", ".join(f"TRY_CAST(f->>'$.main.{k}' AS DOUBLE) AS {n}" for k, n in _MAIN)},
       TRY_CAST(f->>'$.clouds.all' AS DOUBLE) AS clouds,
       TRY_CAST(f->>'$.wind.speed' AS DOUBLE) AS wind_speed,
       TRY_CAST(f->>'$.wind.deg' AS DOUBLE) AS wind_deg,
       {_absent_zero('/wind/gust')} AS wind_gust,
       TRY_CAST(f->>'$.visibility' AS DOUBLE) AS visibility,
       TRY_CAST(f->>'$.pop' AS DOUBLE) AS pop,
       {_absent_zero('/rain/3h')} AS rain_3h,
       f->>'$.weather[0].main' AS weather_main, f->>'$.weather[0].description' AS weather_description,
       f->>'$.weather[0].icon' AS weather_icon, f->>'$.sys.pod' AS sys_pod
FROM e"""

PAYLOAD_VALIDITY_REPORT_SQL = """
WITH p AS (
  SELECT 'flight' AS feed, fetched_at, json_valid(body) AS ok,
         CASE WHEN json_valid(body) THEN json_type(body, '$.data') = 'ARRAY' END AS arr,
         CASE WHEN json_valid(body) AND json_type(body, '$.data') = 'ARRAY' THEN json_array_length(body, '$.data') END AS n
  FROM flight_polls
  UNION ALL
  SELECT 'forecast', fetched_at, json_valid(body),
         CASE WHEN json_valid(body) THEN json_type(body, '$.list') = 'ARRAY' END,
         CASE WHEN json_valid(body) AND json_type(body, '$.list') = 'ARRAY' THEN json_array_length(body, '$.list') END
  FROM forecast_polls)
SELECT feed, CAST(timezone('UTC', fetched_at) AS DATE) AS day, count(*) AS n_polls,
       count(*) FILTER (WHERE ok AND arr) AS n_usable,
       count(*) FILTER (WHERE ok AND NOT coalesce(arr, false)) AS n_error,
       count(*) FILTER (WHERE NOT ok) AS n_unparseable,
       coalesce(sum(n), 0) AS n_entries
FROM p GROUP BY ALL"""

WEATHER_DELAY_REPORT_SQL = f"""
WITH flat_flights AS ({FLATTEN_FLIGHT_PAYLOADS_SQL}),
flat_forecasts AS ({FLATTEN_FORECAST_PAYLOADS_SQL}),
{_clean_cte(source="flat_flights")},
{_slot_weather_cte("flat_forecasts")},
{JOINED_CTE[:-1]})
SELECT weather_main, {_STATS} FROM joined GROUP BY weather_main"""
ON_TIME_PERFORMANCE_SQL = _WITH_CLEAN + """
SELECT airline_iata, count(*) AS n_flights, count(departure_delay) AS n_known,
       count(*) FILTER (WHERE departure_delay <= 15) AS n_on_time,
       CASE WHEN count(departure_delay) > 0
            THEN count(*) FILTER (WHERE departure_delay <= 15) / count(departure_delay) END AS on_time_rate
FROM clean GROUP BY airline_iata"""
STATUS_CONSISTENCY_SQL = f"""
WITH s AS (
  SELECT lower(trim(flight_status)) AS status, fetched_at,
         {_local_utc("departure_actual", "departure_timezone")} AS dep,
         {_local_utc("arrival_actual", "arrival_timezone")} AS arr
  FROM flight_snapshots
  WHERE lower(trim(flight_status)) IN ('scheduled', 'active', 'landed') AND fetched_at IS NOT NULL)
SELECT status, count(*) AS n_snapshots,
       count(*) FILTER (WHERE status = CASE WHEN arr <= fetched_at THEN 'landed'
                                            WHEN dep <= fetched_at THEN 'active' ELSE 'scheduled' END) AS n_consistent,
       count(*) FILTER (WHERE status = CASE WHEN arr <= fetched_at THEN 'landed'
                                            WHEN dep <= fetched_at THEN 'active' ELSE 'scheduled' END) / count(*) AS consistency
FROM s GROUP BY status"""

_FEED31 = _SNAP33.rsplit(", fetched_at", 1)[0]
_FORECAST21 = ("dt_txt, main_temp, feels_like, temp_min, temp_max, pressure, sea_level, grnd_level, humidity, "
               "temp_kf, weather_main, weather_description, weather_icon, clouds, wind_speed, wind_deg, wind_gust, "
               "visibility, pop, rain_3h, sys_pod")
_STAMP = "strftime(timezone('UTC', fetched_at), '%Y%m%d%H%M%S')"
_RUN_START = _slot(_stamp("source_file"))

LAND_FLIGHT_SNAPSHOTS_SQL = f"WITH flat AS ({FLATTEN_FLIGHT_PAYLOADS_SQL})\nSELECT {_FEED31}, {_STAMP} AS snapshot FROM flat"
LAND_FORECAST_ROWS_SQL = f"WITH flat AS ({FLATTEN_FORECAST_PAYLOADS_SQL})\nSELECT {_FORECAST21}, {_STAMP} AS snapshot FROM flat"
COMPACT_FLIGHT_HISTORY_SQL = f"SELECT DISTINCT {_SNAP33} FROM flight_snapshots"
COMPACT_FORECAST_HISTORY_SQL = f"SELECT DISTINCT {_FC25} FROM forecast_rows"
BACKFILL_CLEAN_FLIGHTS_SQL = f"WITH {_clean_cte(keep='flight_date')}\nSELECT * FROM clean"
BUILD_DELAY_MART_SQL = _WITH_JOINED + f"SELECT *, CAST({_utc('departure_scheduled')} AS DATE) AS dep_date FROM joined"
INGEST_FLIGHT_FILES_SQL = f"SELECT {_SNAP33} FROM flight_snapshots"
INGEST_FORECAST_FILES_SQL = f"SELECT {_FC25} FROM forecast_rows"
INCREMENTAL_CLEAN_FLIGHTS_SQL = (
    f"WITH runs AS (SELECT *, {_RUN_START} AS run_start FROM flight_snapshots),\n"
    f"{_clean_cte(source='runs', by='run_start')}\nSELECT * FROM clean")
INCREMENTAL_SLOT_WEATHER_SQL = (
    f"WITH runs AS (SELECT *, {_RUN_START} AS run_start FROM forecast_rows),\n"
    f"{_slot_weather_cte('runs', by='run_start')}\nSELECT * FROM slot_weather")
STREAM_STATUS_COUNTS_SQL = f"""
SELECT {_slot("fetched_at")} AS window_start, lower(trim(flight_status)) AS status, count(*) AS n
FROM flight_snapshots GROUP BY ALL"""
STREAM_SLOT_DEPARTURES_SQL = _WITH_CLEAN + f"SELECT departure_iata, UTC_time_interval, {_STATS} FROM clean GROUP BY ALL"
ROUTE_WEATHER_SENSITIVITY_SQL = _WITH_JOINED + """
SELECT departure_iata, arrival_iata,
       count(departure_delay) FILTER (WHERE weather_main IN ('Rain', 'Drizzle', 'Thunderstorm', 'Snow')) AS n_wet,
       avg(departure_delay) FILTER (WHERE weather_main IN ('Rain', 'Drizzle', 'Thunderstorm', 'Snow')) AS avg_wet_delay,
       count(departure_delay) FILTER (WHERE weather_main IN ('Clear', 'Clouds')) AS n_dry,
       avg(departure_delay) FILTER (WHERE weather_main IN ('Clear', 'Clouds')) AS avg_dry_delay,
       avg(departure_delay) FILTER (WHERE weather_main IN ('Rain', 'Drizzle', 'Thunderstorm', 'Snow'))
         - avg(departure_delay) FILTER (WHERE weather_main IN ('Clear', 'Clouds')) AS wet_minus_dry
FROM joined GROUP BY departure_iata, arrival_iata"""
DAILY_AIRPORT_WEATHER_DELAYS_SQL = f"WITH {CLEAN_CTE},\n{SLOT_WEATHER_CTE}\n" + f"""
, per_day AS (
  SELECT departure_iata, CAST({_utc('UTC_time_interval')} AS DATE) AS day, {_STATS} FROM clean GROUP BY ALL),
d AS (
  SELECT s.iata, CAST({_utc('w.dt_txt')} AS DATE) AS day, w.main_temp, w.rain_3h, w.wind_gust, w.weather_main
  FROM slot_weather w JOIN airport_sites s ON w.lat = s.lat AND w.lon = s.lon),
modes AS (
  SELECT iata, day, weather_main AS prevailing FROM (
    SELECT iata, day, weather_main,
           row_number() OVER (PARTITION BY iata, day ORDER BY count(*) DESC, weather_main ASC NULLS LAST) AS rn
    FROM d GROUP BY iata, day, weather_main) WHERE rn = 1),
daily AS (
  SELECT d.iata, d.day, any_value(m.prevailing) AS prevailing, avg(main_temp) AS mean_temp,
         sum(rain_3h) AS total_rain, max(wind_gust) AS max_gust
  FROM d JOIN modes m USING (iata, day) GROUP BY d.iata, d.day)
SELECT p.*, daily.prevailing, daily.mean_temp, daily.total_rain, daily.max_gust
FROM per_day p LEFT JOIN daily ON p.departure_iata = daily.iata AND p.day = daily.day"""

DELAY_PROPAGATION_SQL = """
WITH f AS (
  SELECT *, upper(trim(registration)) AS aircraft FROM aircraft_legs
  WHERE departure_actual IS NOT NULL AND arrival_actual IS NOT NULL AND flight_status <> 'active'
  QUALIFY row_number() OVER (PARTITION BY flight_iata, departure_iata, departure_scheduled
                             ORDER BY fetched_at DESC, report_id DESC) = 1)
SELECT d.flight_iata, d.departure_iata, d.departure_scheduled, d.aircraft, d.departure_delay,
       a.flight_iata AS previous_flight_iata, a.arrival_delay AS previous_arrival_delay,
       CASE WHEN a.report_id IS NOT NULL THEN
         greatest(0, least(d.departure_delay, (epoch(a.arrival_actual) - epoch(d.departure_scheduled)) / 60)) END AS carried_minutes
FROM f d LEFT JOIN f a ON a.aircraft = d.aircraft AND a.arrival_iata = d.departure_iata
  AND a.arrival_scheduled < d.departure_scheduled AND a.report_id <> d.report_id
WHERE d.aircraft IS NOT NULL AND d.departure_delay > 0
QUALIFY row_number() OVER (PARTITION BY d.report_id
                           ORDER BY a.arrival_scheduled DESC NULLS LAST, a.arrival_actual DESC, a.report_id DESC) = 1"""

AIRBORNE_ARRIVAL_ESTIMATES_SQL = f"""
WITH {LATEST_CTE},
e AS (
  SELECT l.*, {_local_utc("arrival_scheduled", "s.timezone")} AS due,
         CASE WHEN s.lat IS NOT NULL THEN 6371 * acos(least(1, sin(radians(live_latitude)) * sin(radians(s.lat))
           + cos(radians(live_latitude)) * cos(radians(s.lat)) * cos(radians(s.lon - live_longitude)))) END AS km
  FROM latest l LEFT JOIN airport_sites s ON s.iata = l.arrival_iata
  WHERE lower(trim(flight_status)) = 'active' AND live_update_time IS NOT NULL AND live_latitude IS NOT NULL
    AND live_longitude IS NOT NULL AND live_is_ground IS NOT TRUE),
m AS (SELECT *, CASE WHEN live_speed_horizontal > 0 THEN 60 * km / live_speed_horizontal END AS left_ FROM e)
SELECT flight_iata, departure_iata, departure_scheduled, arrival_iata, live_update_time, km AS distance_km,
       left_ AS minutes_left, (epoch(live_update_time) - epoch(due)) / 60 + left_ AS late_minutes
FROM m"""

MISSED_POLLS_SQL = """
WITH p AS (
  SELECT 'flight' AS feed, airport_iata, NULL::DOUBLE AS lat, NULL::DOUBLE AS lon, fetched_at,
         coalesce(CASE WHEN json_valid(body) THEN json_type(body, '$.data') = 'ARRAY' END, false) AS ok FROM flight_polls
  UNION ALL
  SELECT 'forecast', NULL, lat, lon, fetched_at,
         coalesce(CASE WHEN json_valid(body) THEN json_type(body, '$.list') = 'ARRAY' END, false) FROM forecast_polls),
t AS (SELECT *, CAST(floor(epoch(fetched_at) / 10800) AS BIGINT) AS w FROM p),
span AS (SELECT feed, airport_iata, lat, lon, unnest(range(min(w), max(w) + 1)) AS w
         FROM t GROUP BY feed, airport_iata, lat, lon),
seen AS (
  SELECT s.feed, s.airport_iata, s.lat, s.lon, s.w, coalesce(bool_or(t.ok), false) AS ok, count(*) FILTER (WHERE NOT t.ok) AS failed
  FROM span s LEFT JOIN t ON t.feed = s.feed AND t.w = s.w AND t.airport_iata IS NOT DISTINCT FROM s.airport_iata
    AND t.lat IS NOT DISTINCT FROM s.lat AND t.lon IS NOT DISTINCT FROM s.lon
  GROUP BY ALL),
missed AS (
  SELECT *, w - row_number() OVER (PARTITION BY feed, airport_iata, lat, lon ORDER BY w) AS run FROM seen WHERE NOT ok)
SELECT feed, airport_iata, lat, lon, to_timestamp(min(w) * 10800) AS gap_start, to_timestamp((max(w) + 1) * 10800) AS gap_end,
       count(*) AS n_windows, CAST(sum(failed) AS BIGINT) AS n_failed
FROM missed GROUP BY feed, airport_iata, lat, lon, run"""

_BY_QUERY = {
    "route_weather_sensitivity": ROUTE_WEATHER_SENSITIVITY_SQL,
    "daily_airport_weather_delays": DAILY_AIRPORT_WEATHER_DELAYS_SQL,
    "land_flight_snapshots": LAND_FLIGHT_SNAPSHOTS_SQL,
    "land_forecast_rows": LAND_FORECAST_ROWS_SQL,
    "compact_flight_history": COMPACT_FLIGHT_HISTORY_SQL,
    "compact_forecast_history": COMPACT_FORECAST_HISTORY_SQL,
    "backfill_clean_flights": BACKFILL_CLEAN_FLIGHTS_SQL,
    "build_delay_mart": BUILD_DELAY_MART_SQL,
    "ingest_flight_files": INGEST_FLIGHT_FILES_SQL,
    "ingest_forecast_files": INGEST_FORECAST_FILES_SQL,
    "incremental_clean_flights": INCREMENTAL_CLEAN_FLIGHTS_SQL,
    "incremental_slot_weather": INCREMENTAL_SLOT_WEATHER_SQL,
    "upsert_clean_flights": CLEAN_FLIGHTS_SQL,
    "upsert_slot_weather": CONSOLIDATED_WEATHER_SQL,
    "upsert_latest_flight_status": LATEST_FLIGHT_STATUS_SQL,
    "stream_live_positions": LATEST_LIVE_POSITIONS_SQL,
    "stream_status_counts": STREAM_STATUS_COUNTS_SQL,
    "stream_slot_departures": STREAM_SLOT_DEPARTURES_SQL,
    "stream_flight_weather": FLIGHT_WEATHER_SQL,
    "stream_delay_by_weather": DELAY_BY_WEATHER_SQL,
    "stream_flatten_flight_payloads": FLATTEN_FLIGHT_PAYLOADS_SQL,
    "stream_flatten_forecast_payloads": FLATTEN_FORECAST_PAYLOADS_SQL,
    "on_time_performance": ON_TIME_PERFORMANCE_SQL,
    "status_consistency": STATUS_CONSISTENCY_SQL,
    "flight_status_accuracy": FLIGHT_STATUS_ACCURACY_SQL,
    "clean_flights_local_time": CLEAN_FLIGHTS_LOCAL_TIME_SQL,
    "flight_weather_local_time": FLIGHT_WEATHER_LOCAL_TIME_SQL,
    "block_time_by_route": BLOCK_TIME_BY_ROUTE_SQL,
    "quarantine_flight_snapshots": QUARANTINE_FLIGHT_SNAPSHOTS_SQL,
    "clean_flights_batch": CLEAN_FLIGHTS_SQL,
    "sorted_clean_flights": SORTED_CLEAN_FLIGHTS_SQL,
    "consolidate_forecasts_batch": CONSOLIDATED_WEATHER_SQL,
    "flight_weather": FLIGHT_WEATHER_SQL,
    "delay_by_weather": DELAY_BY_WEATHER_SQL,
    "delay_by_route": DELAY_BY_ROUTE_SQL,
    "delay_by_airline": DELAY_BY_AIRLINE_SQL,
    "delay_trend_daily": DELAY_TREND_DAILY_SQL,
    "delay_by_departure_airport": DELAY_BY_DEPARTURE_AIRPORT_SQL,
    "delay_by_hour_of_day": DELAY_BY_HOUR_OF_DAY_SQL,
    "delay_by_weekday_hour": DELAY_BY_WEEKDAY_HOUR_SQL,
    "route_delay_rolling_7day": ROUTE_DELAY_ROLLING_7DAY_SQL,
    "top_delayed_routes": TOP_DELAYED_ROUTES_SQL,
    "arrival_delay_recovery": ARRIVAL_DELAY_RECOVERY_SQL,
    "weather_delay_uplift": WEATHER_DELAY_UPLIFT_SQL,
    "delay_by_cloud_band": DELAY_BY_CLOUD_BAND_SQL,
    "delay_by_route_and_weather": DELAY_BY_ROUTE_AND_WEATHER_SQL,
    "delay_by_airline_and_weather": DELAY_BY_AIRLINE_AND_WEATHER_SQL,
    "delay_histogram_by_weather": DELAY_HISTOGRAM_BY_WEATHER_SQL,
    "delay_by_arrival_weather": DELAY_BY_ARRIVAL_WEATHER_SQL,
    "cancellation_rate_by_weather": CANCELLATION_RATE_BY_WEATHER_SQL,
    "weather_delay_slopes": WEATHER_DELAY_SLOPES_SQL,
    "flights_without_weather": FLIGHTS_WITHOUT_WEATHER_SQL,
    "slot_match_rate": SLOT_MATCH_RATE_SQL,
    "departures_per_slot": DEPARTURES_PER_SLOT_SQL,
    "latest_flight_status": LATEST_FLIGHT_STATUS_SQL,
    "flight_status_lookup": FLIGHT_STATUS_LOOKUP_SQL,
    "status_breakdown": STATUS_BREAKDOWN_SQL,
    "airport_daily_status": AIRPORT_DAILY_STATUS_SQL,
    "airline_daily_scorecard": AIRLINE_DAILY_SCORECARD_SQL,
    "departures_from": DEPARTURES_FROM_SQL,
    "flight_status_timeline": FLIGHT_STATUS_TIMELINE_SQL,
    "status_transition_counts": STATUS_TRANSITION_COUNTS_SQL,
    "snapshots_per_flight": SNAPSHOTS_PER_FLIGHT_SQL,
    "latest_live_positions": LATEST_LIVE_POSITIONS_SQL,
    "airborne_count_per_poll": AIRBORNE_COUNT_PER_POLL_SQL,
    "route_network_summary": ROUTE_NETWORK_SUMMARY_SQL,
    "delay_estimate_revisions": DELAY_ESTIMATE_REVISIONS_SQL,
    "snapshot_file_times": SNAPSHOT_FILE_TIMES_SQL,
    "late_landed_files": LATE_LANDED_FILES_SQL,
    "exact_duplicate_rows": EXACT_DUPLICATE_ROWS_SQL,
    "unknown_airport_codes": UNKNOWN_AIRPORT_CODES_SQL,
    "quarantine_forecast_rows": QUARANTINE_FORECAST_ROWS_SQL,
    "slot_value_counts": SLOT_VALUE_COUNTS_SQL,
    "forecasts_at_site": FORECASTS_AT_SITE_SQL,
    "latest_forecast_per_slot": LATEST_FORECAST_PER_SLOT_SQL,
    "forecast_revision_spread": FORECAST_REVISION_SPREAD_SQL,
    "forecast_drift_by_lead": FORECAST_DRIFT_BY_LEAD_SQL,
    "unmatched_forecast_sites": UNMATCHED_FORECAST_SITES_SQL,
    "slot_coverage": SLOT_COVERAGE_SQL,
    "daily_site_weather": DAILY_SITE_WEATHER_SQL,
    "delay_propagation": DELAY_PROPAGATION_SQL,
    "airborne_arrival_estimates": AIRBORNE_ARRIVAL_ESTIMATES_SQL,
    "missed_polls": MISSED_POLLS_SQL,
}


def reference_sql() -> dict[str, str]:
    """Report name to its reference SQL."""
    return dict(_BY_QUERY)
