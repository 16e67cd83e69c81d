"""Timetable analytics over the feed tables: arrivals, services by date, references."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitnet.functions.gtfs_time import time_seconds


def stop_time_seconds(stop_times: DataFrame) -> DataFrame:
    """Arrival and departure as seconds of the service day; time_ok is false if either is malformed.

    Seconds are computed once per value; the flag is derived from them (present text with no
    seconds is malformed), so the parse is not repeated for it.
    """
    parsed = stop_times.select(
        "trip_id",
        "stop_sequence",
        "stop_id",
        F.col("arrival_time").isNull().alias("_a_null"),
        F.col("departure_time").isNull().alias("_d_null"),
        time_seconds("arrival_time").alias("arrival_secs"),
        time_seconds("departure_time").alias("departure_secs"),
    )
    ok_a = F.col("_a_null") | F.col("arrival_secs").isNotNull()
    ok_d = F.col("_d_null") | F.col("departure_secs").isNotNull()
    return parsed.select(
        "trip_id", "stop_sequence", "stop_id", "arrival_secs", "departure_secs",
        (ok_a & ok_d).alias("time_ok"),
    )


def trip_arrivals(trips: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Every stop time of a known trip with the trip's route and service (inner join on trip_id)."""
    t = trips.select("trip_id", "route_id", "service_id")
    st = stop_times.select("trip_id", time_seconds("arrival_time").alias("arrival_secs"))
    return st.join(t, "trip_id").select("trip_id", "route_id", "service_id", "arrival_secs")


def route_service_arrivals(arrivals: DataFrame) -> DataFrame:
    return arrivals.groupBy("route_id", "service_id").agg(
        F.countDistinct("trip_id").alias("trips"),
        F.count("arrival_secs").alias("arrivals"),
        F.min("arrival_secs").alias("first_arrival_secs"),
        F.max("arrival_secs").alias("last_arrival_secs"),
    )


def lines_for_route_type(shape_ids: DataFrame, trips: DataFrame, routes: DataFrame, route_type: int = 3):
    """Distinct shape_ids used by trips on routes of ``route_type``, with the trip count.

    ``shape_ids`` is any table with a shape_id column (usually shapes); shapes must exist there.
    Routes of one type are few, but not provably so, so the join is left to the planner.
    """
    r = routes.where(F.col("route_type") == route_type).select("route_id").distinct()
    t = trips.where(F.col("shape_id").isNotNull()).join(r, "route_id", "left_semi")
    counts = t.groupBy("shape_id").agg(F.count(F.lit(1)).alias("n_trips"))
    known = shape_ids.select("shape_id").distinct()
    return counts.join(known, "shape_id", "left_semi").select("shape_id", "n_trips")


def shape_usage(shapes: DataFrame, trips: DataFrame) -> DataFrame:
    ids = shapes.select("shape_id").distinct()
    use = trips.where(F.col("shape_id").isNotNull()).groupBy("shape_id").agg(
        F.count(F.lit(1)).alias("trips"), F.countDistinct("route_id").alias("routes")
    )
    return ids.join(use, "shape_id", "left").select(
        "shape_id",
        F.coalesce("trips", F.lit(0)).cast("long").alias("trips"),
        F.coalesce("routes", F.lit(0)).cast("long").alias("routes"),
    )


def running_services(calendar_dates: DataFrame) -> DataFrame:
    """(service_id, date) where service is added (type 1) and not removed (type 2)."""
    cd = calendar_dates.where(F.col("date").isNotNull() & F.col("exception_type").isin(1, 2))
    flags = cd.groupBy("service_id", "date").agg(
        F.max((F.col("exception_type") == 1).cast("int")).alias("added"),
        F.max((F.col("exception_type") == 2).cast("int")).alias("removed"),
    )
    return flags.where((F.col("added") == 1) & (F.col("removed") == 0)).select("service_id", "date")


def service_trips_by_date(calendar_dates: DataFrame, trips: DataFrame) -> DataFrame:
    run = running_services(calendar_dates)
    per_service = trips.groupBy("service_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        run.join(per_service, "service_id", "left")
        .groupBy(F.col("date").alias("service_date"))
        .agg(
            F.count(F.lit(1)).alias("services"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("trips"),
        )
    )


def orphan_count(name: str, src: DataFrame, col: str, target: DataFrame, tcol: str) -> DataFrame:
    """Rows and distinct values of ``src.col`` that match no ``target.tcol`` (nulls never count)."""
    keys = target.select(F.col(tcol).alias("_v")).where(F.col("_v").isNotNull()).distinct()
    refs = src.select(F.col(col).alias("_v")).where(F.col("_v").isNotNull())
    per_value = refs.join(keys, "_v", "left_anti").groupBy("_v").agg(F.count(F.lit(1)).alias("n"))
    return per_value.agg(
        F.lit(name).alias("relation"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("distinct_values"),
    )


def orphan_references(tables: dict[str, DataFrame]) -> DataFrame:
    t = tables
    rels = [
        ("routes", "agency_id", "agency", "agency_id"),
        ("trips", "route_id", "routes", "route_id"),
        ("trips", "service_id", "calendar_dates", "service_id"),
        ("trips", "shape_id", "shapes", "shape_id"),
        ("stop_times", "trip_id", "trips", "trip_id"),
        ("stop_times", "stop_id", "stops", "stop_id"),
        ("frequencies", "trip_id", "trips", "trip_id"),
        ("stops", "parent_station", "stops", "stop_id"),
    ]
    out = None
    for s, c, tt, tc in rels:
        name = f"{s}.{c}->{tt}.{tc}"
        df = orphan_count(name, t[s], c, t[tt], tc)
        out = df if out is None else out.unionByName(df)
    return out


def frequency_departures(frequencies: DataFrame, trips: DataFrame) -> DataFrame:
    """Every departure that headway windows schedule, once for each trip and time.

    A trip departs at the start of its window and then at each headway before the window's end. Windows
    with a malformed time, without a positive headway or that end before they start schedule nothing.
    """
    windows = frequencies.select(
        "trip_id", time_seconds("start_time").alias("start"), time_seconds("end_time").alias("end"), "headway_secs"
    ).where("headway_secs > 0 AND end > start")
    times = windows.select("trip_id", F.explode(F.expr("sequence(start, end - 1, headway_secs)")).alias("departure_secs"))
    known = trips.select("trip_id", "route_id", "service_id").dropDuplicates(["trip_id"])
    return times.distinct().join(known, "trip_id").select("trip_id", "route_id", "service_id", "departure_secs")


def stop_service_by_date(
    trips: DataFrame, stop_times: DataFrame, frequencies: DataFrame, calendar_dates: DataFrame
) -> DataFrame:
    """Visits of each stop on each date, with the first and last departure.

    A trip with headway windows runs once for each of their departures, moved in time as a whole; any other
    trip runs once, as timetabled. Visits are summed by service before they meet the service's dates.
    """
    visits = stop_times.distinct().select("trip_id", "stop_id", time_seconds("departure_time").alias("secs"))
    departures = frequency_departures(frequencies, trips).groupBy("trip_id").agg(
        F.count("*").alias("runs"), F.min("departure_secs").alias("first"), F.max("departure_secs").alias("last")
    )
    begins = visits.groupBy("trip_id").agg(F.min("secs").alias("begin"))
    by_headway = frequencies.select("trip_id").distinct().withColumn("headway", F.lit(True))
    runs = (
        trips.select("trip_id", "service_id").dropDuplicates(["trip_id"])
        .join(by_headway, "trip_id", "left").join(departures, "trip_id", "left").join(begins, "trip_id", "left")
        .where("headway IS NULL OR runs > 0")
        .select(
            "trip_id", "service_id", F.coalesce("runs", F.lit(1)).alias("runs"),
            F.when(F.col("headway"), F.col("first") - F.col("begin")).otherwise(0).alias("earliest"),
            F.when(F.col("headway"), F.col("last") - F.col("begin")).otherwise(0).alias("latest"),
        )
    )
    by_service = visits.join(runs, "trip_id").groupBy("service_id", "stop_id").agg(
        F.sum("runs").alias("visits"), F.min(F.col("secs") + F.col("earliest")).alias("first"),
        F.max(F.col("secs") + F.col("latest")).alias("last"),
    )
    return by_service.join(running_services(calendar_dates), "service_id").groupBy(F.col("date").alias("service_date"), "stop_id").agg(
        F.sum("visits").alias("visits"), F.min("first").alias("first_departure_secs"), F.max("last").alias("last_departure_secs")
    )
