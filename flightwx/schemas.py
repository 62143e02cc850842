"""Declared schemas and column lists for every table the library reads or writes.

Types are declared, never inferred: inference drifts between runs (an empty column
turns into a string, icon codes such as ``01d`` can become numbers) and costs an extra
pass over the input.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S, _D, _TS, _B = T.StringType(), T.DoubleType(), T.TimestampType(), T.BooleanType()


def _struct(fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The 31 columns a flight collector writes for one flight, in feed order.
FLIGHT_FEED_FIELDS = [
    ("flight_date", T.DateType()),
    ("flight_status", _S),
    ("departure_airport", _S),
    ("departure_timezone", _S),
    ("departure_iata", _S),
    ("departure_delay", _D),
    ("departure_scheduled", _TS),
    ("departure_estimated", _TS),
    ("departure_actual", _TS),
    ("departure_estimated_runway", _TS),
    ("departure_actual_runway", _TS),
    ("arrival_airport", _S),
    ("arrival_timezone", _S),
    ("arrival_iata", _S),
    ("arrival_delay", _D),
    ("arrival_scheduled", _TS),
    ("arrival_estimated", _TS),
    ("arrival_actual", _TS),
    ("arrival_estimated_runway", _TS),
    ("arrival_actual_runway", _TS),
    ("airline_name", _S),
    ("airline_iata", _S),
    ("flight_number", _S),
    ("flight_iata", _S),
    ("live_update_time", _TS),
    ("live_latitude", _D),
    ("live_longitude", _D),
    ("live_altitude", _D),
    ("live_speed_horizontal", _D),
    ("live_speed_vertical", _D),
    ("live_is_ground", _B),
]
FLIGHT_FEED_COLUMNS = [n for n, _ in FLIGHT_FEED_FIELDS]
FLIGHT_FEED_SCHEMA = _struct(FLIGHT_FEED_FIELDS)

# A stored flight snapshot: the feed columns plus when it was fetched and which file held it.
FLIGHT_SNAPSHOT_FIELDS = FLIGHT_FEED_FIELDS + [("fetched_at", _TS), ("source_file", _S)]
FLIGHT_SNAPSHOT_COLUMNS = [n for n, _ in FLIGHT_SNAPSHOT_FIELDS]
FLIGHT_SNAPSHOT_SCHEMA = _struct(FLIGHT_SNAPSHOT_FIELDS)

# Telemetry and bookkeeping columns the cleaning step drops.
TRACKING_COLUMNS = [
    "flight_number", "flight_date", "departure_estimated", "departure_estimated_runway",
    "departure_actual_runway", "arrival_estimated", "arrival_estimated_runway",
    "arrival_actual_runway", "live_update_time", "live_latitude", "live_longitude",
    "live_altitude", "live_speed_horizontal", "live_speed_vertical", "live_is_ground",
]

# The 16 flight columns kept by cleaning, in output order.
CLEAN_FEED_COLUMNS = [
    "flight_iata", "departure_scheduled", "departure_actual", "departure_delay",
    "arrival_scheduled", "arrival_actual", "arrival_delay", "flight_status",
    "departure_iata", "departure_airport", "departure_timezone", "arrival_iata",
    "arrival_airport", "arrival_timezone", "airline_iata", "airline_name",
]
CLEAN_FLIGHT_COLUMNS = CLEAN_FEED_COLUMNS + ["UTC_timezone", "UTC_time_interval"]

# A completed flight is identified by its code and its four schedule/actual times.
FLIGHT_TRIP_KEY = [
    "flight_iata", "departure_scheduled", "departure_actual", "arrival_scheduled", "arrival_actual",
]
# A flight across polls (whatever its status) is its code, origin and scheduled departure.
FLIGHT_KEY = ["flight_iata", "departure_iata", "departure_scheduled"]

# The 16 numeric weather measures and 4 categorical columns of a forecast entry.
WEATHER_MEASURES = [
    "main_temp", "feels_like", "temp_min", "temp_max", "pressure", "sea_level", "grnd_level",
    "humidity", "temp_kf", "clouds", "wind_speed", "wind_deg", "wind_gust", "visibility",
    "pop", "rain_3h",
]
WEATHER_CATEGORIES = ["weather_main", "weather_description", "weather_icon", "sys_pod"]

# The 21 columns a forecast collector writes for one entry, in feed order.
FORECAST_FEED_FIELDS = (
    [("dt_txt", _TS)]
    + [(c, _D) for c in WEATHER_MEASURES[:9]]
    + [("weather_main", _S), ("weather_description", _S), ("weather_icon", _S)]
    + [(c, _D) for c in WEATHER_MEASURES[9:]]
    + [("sys_pod", _S)]
)
FORECAST_FEED_COLUMNS = [n for n, _ in FORECAST_FEED_FIELDS]
FORECAST_FEED_SCHEMA = _struct(FORECAST_FEED_FIELDS)

FORECAST_ROW_FIELDS = FORECAST_FEED_FIELDS + [
    ("fetched_at", _TS), ("lat", _D), ("lon", _D), ("source_file", _S),
]
FORECAST_ROW_COLUMNS = [n for n, _ in FORECAST_ROW_FIELDS]
FORECAST_ROW_SCHEMA = _struct(FORECAST_ROW_FIELDS)

# One consolidated row per site and three-hour slot.
SITE_KEY = ["lat", "lon"]
SLOT_WEATHER_COLUMNS = SITE_KEY + ["dt_txt"] + WEATHER_MEASURES + WEATHER_CATEGORIES
WEATHER_VALUE_COLUMNS = WEATHER_MEASURES + WEATHER_CATEGORIES

AIRPORT_SITE_SCHEMA = _struct([
    ("iata", _S), ("airport_name", _S), ("city", _S), ("timezone", _S),
    ("lat", _D), ("lon", _D), ("elevation_m", _D),
])

FLIGHT_POLL_SCHEMA = _struct([
    ("poll_id", T.LongType()), ("fetched_at", _TS), ("airport_iata", _S), ("body", _S),
])
FORECAST_POLL_SCHEMA = _struct([
    ("poll_id", T.LongType()), ("fetched_at", _TS), ("lat", _D), ("lon", _D), ("body", _S),
])

# JSON layout of a flight-feed response. Leaves are read as strings and converted
# afterwards with try_cast, so one odd value nulls one cell, not the whole response.
_AIRPORT_SIDE = _struct([
    (n, _S) for n in ("airport", "timezone", "iata", "delay", "scheduled", "estimated",
                      "actual", "estimated_runway", "actual_runway")
])
FLIGHT_BODY_SCHEMA = _struct([
    ("data", T.ArrayType(_struct([
        ("flight_date", _S),
        ("flight_status", _S),
        ("departure", _AIRPORT_SIDE),
        ("arrival", _AIRPORT_SIDE),
        ("airline", _struct([("name", _S), ("iata", _S)])),
        ("flight", _struct([("number", _S), ("iata", _S)])),
        ("live", _struct([(n, _S) for n in ("updated", "latitude", "longitude", "altitude",
                                             "speed_horizontal", "speed_vertical", "is_ground")])),
    ]))),
])

# JSON layout of a forecast response. ``wind`` and ``rain`` are maps so that an absent
# key (reported as 0) can be told apart from a JSON null (kept as NULL).
FORECAST_BODY_SCHEMA = _struct([
    ("list", T.ArrayType(_struct([
        ("dt_txt", _S),
        ("main", _struct([(n, _S) for n in ("temp", "feels_like", "temp_min", "temp_max",
                                             "pressure", "sea_level", "grnd_level", "humidity",
                                             "temp_kf")])),
        ("weather", T.ArrayType(_struct([("main", _S), ("description", _S), ("icon", _S)]))),
        ("clouds", _struct([("all", _S)])),
        ("wind", T.MapType(_S, _S)),
        ("visibility", _S),
        ("pop", _S),
        ("rain", T.MapType(_S, _S)),
        ("sys", _struct([("pod", _S)])),
    ]))),
])
