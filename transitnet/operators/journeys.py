"""Travel by the timetable: the runs it schedules, how many are under way, and how early each stop is reached."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitnet.functions.geometry import cell, distance
from transitnet.functions.gtfs_time import time_seconds
from transitnet.operators.timetable import frequency_departures, running_services
from transitnet.session import materialize

BLOCK_SECS = 3600
WALK_METRES = 240.0
WALK_METRES_PER_SECOND = 80 / 60
MOST_BROADCAST_ROWS = 1_000_000


def stop_visits(stop_times: DataFrame) -> DataFrame:
    """trip_id, stop_id, stop_sequence, arrival and departure in seconds; identical rows count once."""
    return stop_times.distinct().select(
        "trip_id", "stop_id", "stop_sequence", time_seconds("arrival_time").alias("arrival"), time_seconds("departure_time").alias("departure")
    )


def complete_stop_times(stop_times: DataFrame, stops: DataFrame) -> DataFrame:
    """Stop times with the missing ones filled in: trip_id, stop_sequence, stop_id, arrival_secs, departure_secs, filled.

    A missing arrival or departure equals the other. Where both are missing, they share a time between the
    departure before and the arrival after them, in proportion to the straight distances from stop to stop,
    or to the number of rows where a position is unknown or nothing is travelled. Rows before the first or
    after the last time of a trip stay without. Malformed times count as missing, identical rows once.
    ``stops`` has projected coordinates.
    """
    places = stops.where("x is not null and y is not null").groupBy("stop_id").agg(F.min(F.struct("x", "y")).alias("at"))
    rows = stop_visits(stop_times).join(places, "stop_id", "left")
    way = Window.partitionBy("trip_id").orderBy("stop_sequence", "stop_id", "arrival", "departure")
    before, after = way.rowsBetween(Window.unboundedPreceding, -1), way.rowsBetween(1, Window.unboundedFollowing)
    last = F.lag("at").over(way)
    rows = rows.withColumns({"row": F.row_number().over(way), "step": distance("at.x", "at.y", last["x"], last["y"])}).withColumns(
        {"metres": F.sum(F.coalesce("step", F.lit(0.0))).over(way), "gaps": F.sum(F.col("step").isNull().cast("int")).over(way)}
    )
    timed = F.coalesce("arrival", "departure").isNotNull()

    def stretch_end(time: str, other: str):
        return F.when(timed, F.struct(F.coalesce(time, other).alias("secs"), "row", "metres", "gaps"))

    rows = rows.withColumns(
        {"a": F.last(stretch_end("departure", "arrival"), True).over(before), "b": F.first(stretch_end("arrival", "departure"), True).over(after)}
    )
    by_rows = (F.col("row") - F.col("a.row")) / (F.col("b.row") - F.col("a.row"))
    by_metres = F.try_divide(F.col("metres") - F.col("a.metres"), F.col("b.metres") - F.col("a.metres"))
    share = F.coalesce(F.when(F.col("a.gaps") == F.col("b.gaps"), by_metres), by_rows)
    between = F.col("a.secs") + share * (F.col("b.secs") - F.col("a.secs"))
    full = {"arrival_secs": F.coalesce("arrival", "departure", between), "departure_secs": F.coalesce("departure", "arrival", between)}
    missing = F.col("arrival").isNull() | F.col("departure").isNull()
    return rows.select(
        "trip_id", "stop_sequence", "stop_id", *[time.cast("double").alias(name) for name, time in full.items()],
        (missing & full["arrival_secs"].isNotNull()).alias("filled"),
    )


def scheduled_runs(trips: DataFrame, visits: DataFrame, frequencies: DataFrame) -> DataFrame:
    """trip_id, service_id and ``shift``: how many seconds after its timetable each run of a trip goes.

    A trip with headway windows runs once for each departure they schedule, any other trip once, as
    timetabled. A headway trip without any valid departure time has no times to shift and is left out.
    """
    known = trips.select("trip_id", "service_id").dropDuplicates(["trip_id"])
    timetabled = known.join(frequencies.select("trip_id").distinct(), "trip_id", "left_anti").withColumn("shift", F.lit(0))
    begins = visits.groupBy("trip_id").agg(F.min("departure").alias("begin")).where("begin is not null")
    by_headway = frequency_departures(frequencies, trips).join(begins, "trip_id")
    return timetabled.unionByName(by_headway.select("trip_id", "service_id", (F.col("departure_secs") - F.col("begin")).alias("shift")))


def vehicles_in_service(trips: DataFrame, stop_times: DataFrame, frequencies: DataFrame, calendar_dates: DataFrame) -> DataFrame:
    """service_date, from_secs, to_secs and runs: how many runs are under way, for each stretch without a change.

    A run is under way from its first valid time to before its last one. Starts and ends are summed by
    service and second before they meet the dates, and the running number is carried from hour to hour, so
    no task holds the runs of a whole day.
    """
    visits = stop_visits(stop_times)
    spans = visits.groupBy("trip_id").agg(
        F.min(F.least("arrival", "departure")).alias("begin"), F.max(F.greatest("arrival", "departure")).alias("end")
    )
    runs = scheduled_runs(trips, visits, frequencies).join(spans.where("begin < end"), "trip_id")
    edges = F.array(*[F.struct((F.col(c) + F.col("shift")).alias("secs"), F.lit(n).alias("change")) for c, n in (("begin", 1), ("end", -1))])
    by_service = runs.select("service_id", F.inline(edges)).groupBy("service_id", "secs").agg(F.sum("change").alias("change"))
    changes = (
        by_service.join(running_services(calendar_dates), "service_id").groupBy(F.col("date").alias("service_date"), "secs")
        .agg(F.sum("change").alias("change")).where("change != 0").withColumn("block", F.floor(F.col("secs") / BLOCK_SECS))
    )
    day = Window.partitionBy("service_date").orderBy("block")
    blocks = changes.groupBy("service_date", "block").agg(F.sum("change").alias("total"), F.min("secs").alias("first")).select(
        "service_date", "block", (F.sum("total").over(day) - F.col("total")).alias("carried"), F.lead("first").over(day).alias("next")
    )
    within = Window.partitionBy("service_date", "block").orderBy("secs")
    return changes.join(blocks, ["service_date", "block"]).select(
        "service_date", F.col("secs").alias("from_secs"), F.coalesce(F.lead("secs").over(within), "next").alias("to_secs"),
        (F.col("carried") + F.sum("change").over(within)).alias("runs"),
    ).where("runs > 0")


def _places(stops: DataFrame) -> DataFrame:
    """stop_id, and the lowest stop_id at its position as ``place``, with x and y."""
    known = stops.where("x is not null and y is not null").groupBy("stop_id").agg(F.min(F.struct("x", "y")).alias("at"))
    lowest = known.groupBy("at").agg(F.min("stop_id").alias("place"))
    return known.join(lowest, "at").select("stop_id", "place", "at.x", "at.y")


def _walks(places: DataFrame, metres: float) -> DataFrame:
    """place, other and secs for every two places at most ``metres`` apart."""
    def around(c):
        return F.explode(F.sequence(cell(F.col(c) - metres, metres), cell(F.col(c) + metres, metres)))

    one = places.where("stop_id = place").select("place", "x", "y")
    held = one.select("place", "x", "y", cell("x", metres).alias("cx"), cell("y", metres).alias("cy"))
    other = one.select(F.col("place").alias("other"), F.col("x").alias("ox"), F.col("y").alias("oy"))
    reach = other.withColumn("cx", around("ox")).withColumn("cy", around("oy"))
    far = distance("x", "y", "ox", "oy")
    near = held.join(reach, ["cx", "cy"]).where((far <= metres) & (F.col("place") != F.col("other")))
    return near.select("place", "other", (far / WALK_METRES_PER_SECOND).alias("secs"))


def _rides(events: DataFrame, reached: DataFrame) -> DataFrame:
    """The events, with ``boarded``, that a rider gets to by boarding their run at a reached place.

    Only the runs that can be boarded there are followed to their end.
    """
    run = ["trip_id", "shift"]
    boarded = events.join(reached, "place").where("departure >= secs").select(*run).distinct()
    before_it = Window.partitionBy(*run).orderBy("stop_sequence").rangeBetween(Window.unboundedPreceding, -1)
    boarding = F.min(F.when(F.col("departure") >= F.col("secs"), F.col("departure"))).over(before_it)
    followed = events.join(boarded.hint("shuffle_hash"), run, "left_semi")
    return followed.join(reached, "place", "left").withColumn("boarded", boarding).where("boarded <= arrival")


def earliest_arrivals(
    trips: DataFrame, stop_times: DataFrame, frequencies: DataFrame, calendar_dates: DataFrame, stops: DataFrame,
    start: str, date: int, secs: float, walk_metres: float = WALK_METRES,
) -> DataFrame:
    """stop_id and arrival_secs: how early every stop can be reached from ``start``, leaving at ``secs``.

    A rider takes any runs of the date, and walks between stops at most ``walk_metres`` apart. In every
    round, the runs that can be caught at places just reached earlier are boarded there, and the stops after
    them and the walks from those places may then be reached earlier. The search ends when nothing is, so
    there are as many rounds as the quickest way has rides and walks. Stops that can't be reached are left out.
    ``stops`` has projected coordinates; stops without them are reached by runs only.
    """
    places = materialize(_places(stops))
    walks = materialize(_walks(places, walk_metres))
    visits = stop_visits(stop_times)
    today = running_services(calendar_dates.where(F.col("date") == date)).select("service_id")
    runs = scheduled_runs(trips, visits, frequencies).join(today, "service_id", "left_semi")
    at = F.coalesce("place", "stop_id").alias("place")
    timed = visits.where("arrival is not null or departure is not null").join(places.select("stop_id", "place"), "stop_id", "left")
    events = materialize(
        runs.join(timed, "trip_id").select(
            "trip_id", "shift", "stop_sequence", at, (F.col("arrival") + F.col("shift")).alias("arrival"), (F.col("departure") + F.col("shift")).alias("departure")
        )
    )
    # Kept by run and in order, so that no round has to bring the stops of a run together or sort them again.
    events = events.repartition("trip_id", "shift").sortWithinPartitions("trip_id", "shift", "stop_sequence").persist()
    origin = stops.sparkSession.createDataFrame([(start, float(secs))], "stop_id string, secs double")
    known = materialize(origin.join(places, "stop_id", "left").select(at, "secs", F.lit(True).alias("changed")))
    while True:
        n_changed = known.where("changed").count()
        if not n_changed:
            break
        reached = known.where("changed").select("place", "secs")
        rides = _rides(events, F.broadcast(reached) if n_changed <= MOST_BROADCAST_ROWS else reached)
        steps = walks.withColumnRenamed("secs", "walk").join(known.where("changed"), "place")
        found = rides.select("place", F.col("arrival").cast("double").alias("secs")).unionByName(
            steps.select(F.col("other").alias("place"), (F.col("secs") + F.col("walk")).alias("secs"))
        )
        best = known.select("place", "secs", F.col("secs").alias("before")).unionByName(found.withColumn("before", F.lit(None).cast("double")))
        best = best.groupBy("place").agg(F.min("secs").alias("secs"), F.min("before").alias("before"))
        known = materialize(best.select("place", "secs", (F.col("before").isNull() | (F.col("secs") < F.col("before"))).alias("changed")))
    events.unpersist()
    members = places.select("place", "stop_id")
    return known.join(members, "place", "left").select(F.coalesce("stop_id", "place").alias("stop_id"), F.col("secs").alias("arrival_secs"))
