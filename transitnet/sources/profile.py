"""Feed profiles: the declared table and column types of one agency's feed.

A profile maps each table to its columns in file order. Times are kept as text when read and
typed to seconds by the loader; identifiers carry a maximum length in Unicode code points.
Profiles are plain data so that a feed with other columns or types gets its own profile.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class Column:
    name: str
    type: T.DataType = T.StringType()
    max_length: int | None = None
    is_time: bool = False


def _s(name, n=None):
    return Column(name, T.StringType(), n)


def _i(name):
    return Column(name, T.IntegerType())


def _l(name):
    return Column(name, T.LongType())


def _f(name):
    return Column(name, T.FloatType())


def _t(name):
    return Column(name, T.StringType(), None, True)


# The bundled profile: eleven GTFS tables of a Montreal-style feed, columns in file order.
# Coordinates are 32-bit floats, dates are yyyymmdd integers, route ids are integers.
DEFAULT_PROFILE: dict[str, list[Column]] = {
    "agency": [
        _s("agency_id"), _s("agency_name"), _s("agency_url"), _s("agency_timezone"),
        _s("agency_lang"), _s("agency_phone"), _s("agency_fare_url"),
    ],
    "calendar_dates": [_s("service_id", 50), _i("date"), _i("exception_type")],
    "fare_attributes": [
        _s("fare_id"), _f("price"), _s("currency_type"), _s("payment_method"),
        _s("transfers"), _i("transfer_duration"),
    ],
    "fare_rules": [
        _s("fare_id"), _l("route_id"), _s("origin_id"), _s("destination_id"), _s("contains_id"),
    ],
    "feed_info": [
        _s("feed_publisher_name"), _s("feed_publisher_url"), _s("feed_lang"),
        _i("feed_start_date"), _i("feed_end_date"),
    ],
    "frequencies": [_s("trip_id", 50), _t("start_time"), _t("end_time"), _i("headway_secs")],
    "routes": [
        _l("route_id"), _s("agency_id"), _s("route_short_name"), _s("route_long_name"),
        _i("route_type"), _s("route_url"), _s("route_color"), _s("route_text_color"),
    ],
    "shapes": [_s("shape_id", 50), _f("shape_pt_lat"), _f("shape_pt_lon"), _i("shape_pt_sequence")],
    "stop_times": [
        _s("trip_id", 50), _t("arrival_time"), _t("departure_time"), _s("stop_id", 50),
        _i("stop_sequence"),
    ],
    "stops": [
        _s("stop_id", 50), _s("stop_code"), _s("stop_name"), _f("stop_lat"), _f("stop_lon"),
        _s("stop_url"), _i("location_type"), _s("parent_station", 10), _i("wheelchair_boarding"),
    ],
    "trips": [
        _l("route_id"), _s("service_id", 50), _s("trip_id", 50), _s("trip_headsign"),
        _i("direction_id"), _s("shape_id", 50), _s("wheelchair_accessible"), _s("note_fr"),
        _s("note_en2"),
    ],
}

# Tables whose columns never hold free text; they are read splittably (no multi-line records).
SPLITTABLE_TABLES = frozenset({"shapes", "stop_times", "calendar_dates", "frequencies"})


def text_schema(profile: dict[str, list[Column]], table: str) -> T.StructType:
    """Schema as read from files: declared types, with times kept as text."""
    return T.StructType([T.StructField(c.name, c.type, True) for c in profile[table]])


def typed_schema(profile: dict[str, list[Column]], table: str) -> T.StructType:
    """Schema after loading: times become integer seconds of the service day."""
    return T.StructType(
        [
            T.StructField(c.name, T.IntegerType() if c.is_time else c.type, True)
            for c in profile[table]
        ]
    )
