"""Earliest arrivals against a search in order of time, over feeds that the test makes up."""

import math
import random

import pytest

from transitnet.operators.journeys import _rides, complete_stop_times, earliest_arrivals

TODAY = 20260915


def clock(secs):
    return None if secs is None else f"{secs // 3600}:{secs // 60 % 60:02}:{secs % 60:02}"


def searched(stops, runs, start, secs, metres):
    """The earliest time at every stop: settle stops by time, boarding every run that can still be caught."""
    at = {s: (x, y) for s, x, y in stops if x is not None}
    best, done = {start: float(secs)}, set()
    while todo := best.keys() - done:
        here = min(todo, key=lambda s: best[s])
        done.add(here)
        now = best[here]
        found = [(s, now + math.dist(at[here], at[s]) * 0.75) for s in at if here in at and math.dist(at[here], at[s]) <= metres]
        for run in runs:
            for stop, order, _, departure in run:
                if stop == here and departure is not None and departure >= now:
                    found += [(s, a) for s, o, a, _ in run if o > order and a is not None and a >= departure]
        for stop, time in found:
            best[stop] = min(best.get(stop, math.inf), time)
    return best


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_arrivals_match_a_search_in_order_of_time(spark, seed):
    rng = random.Random(seed)
    stops = [(f"s{i}", rng.uniform(0, 3000), rng.uniform(0, 3000)) for i in range(40)]
    stops += [("twin", *stops[0][1:]), ("unplaced", None, None)]
    trips, times, frequencies, runs = [], [], [], []
    for t in range(40):
        service = rng.choice(["on", "on", "off"])
        now, rows = 8 * 3600 + rng.randrange(-600, 5400), []
        for order in range(rng.randrange(2, 7)):
            arrival, now = now, now + rng.choice([0, 20, -10])
            from_start = order == 0 and t % 4 == 0
            row = ["s0" if from_start else rng.choice([*(s[0] for s in stops), "unknown"]), order + rng.choice([0, 1]), arrival, now]
            row[rng.randrange(2, 4)] = None if rng.random() < 0.15 else row[2]
            rows.append(row)
            now += rng.randrange(60, 400)
        trips.append((f"t{t}", service, 1))
        times += [(f"t{t}", clock(a), clock(d), s, o) for s, o, a, d in rows]
        shifts = [0]
        if t % 5 == 0:
            begin = min((d for *_, d in rows if d is not None), default=None)
            frequencies.append((f"t{t}", "8:00:00", "9:00:00", 1200))
            shifts = [] if begin is None else [8 * 3600 + k * 1200 - begin for k in range(3)]
        if service == "on":
            runs += [[(s, o, a if a is None else a + k, d if d is None else d + k) for s, o, a, d in rows] for k in shifts]
    found = earliest_arrivals(
        spark.createDataFrame(trips, "trip_id string, service_id string, route_id long"),
        spark.createDataFrame(times + times[:9], "trip_id string, arrival_time string, departure_time string, stop_id string, stop_sequence int"),
        spark.createDataFrame(frequencies, "trip_id string, start_time string, end_time string, headway_secs int"),
        spark.createDataFrame([("on", TODAY, 1), ("off", TODAY, 2), ("off", TODAY + 1, 1)], "service_id string, date int, exception_type int"),
        spark.createDataFrame(stops, "stop_id string, x double, y double"),
        "s0", TODAY, 8 * 3600,
    ).collect()
    expected = searched(stops, runs, "s0", 8 * 3600, 240)
    assert {r.stop_id: pytest.approx(r.arrival_secs) for r in found} == expected
    assert len(found) == len(expected) > 10


def test_missing_times_are_filled_by_distance_or_rows(spark):
    rng = random.Random(11)
    at = {f"s{i}": (rng.randrange(900), rng.randrange(900)) for i in range(12)} | {"same": (5, 5), "also": (5, 5)}
    rows = []
    for trip in range(60):
        now = 30_000
        for order in range(rng.randrange(1, 12)):
            now += rng.randrange(10, 300)
            stop = rng.choice(["same", "also"]) if trip % 7 == 0 else rng.choice([*at, *at, "unknown"])
            rows.append((f"t{trip}", order, stop, *rng.choice([(None, None), (None, None), (now, now + 5), (now, None), (None, now)])))
    expected = []
    for trip in {r[0] for r in rows}:
        own = [r for r in rows if r[0] == trip]
        for i, (_, order, stop, a, d) in enumerate(own):
            low = next((k for k in range(i - 1, -1, -1) if own[k][3:] != (None, None)), None)
            high = next((k for k in range(i + 1, len(own)) if own[k][3:] != (None, None)), None)
            arrival, departure = (d if a is None else a), (a if d is None else d)
            if arrival is None and low is not None and high is not None:
                begin, end = own[low][4] or own[low][3], own[high][3] or own[high][4]
                places = [at.get(r[2]) for r in own[low : high + 1]]
                steps = [0] * (high - low) if None in places else [math.dist(p, q) for p, q in zip(places, places[1:])]
                share = sum(steps[: i - low]) / sum(steps) if sum(steps) else (i - low) / (high - low)
                arrival = departure = begin + share * (end - begin)
            expected.append((trip, order, stop, arrival, departure, None in (a, d) and arrival is not None))
    given = [(t, o, s, clock(a), clock(d) or "25:99:00") for t, o, s, a, d in rows]
    found = complete_stop_times(
        spark.createDataFrame(given + given[:20], "trip_id string, stop_sequence int, stop_id string, arrival_time string, departure_time string"),
        spark.createDataFrame([(s, *map(float, p)) for s, p in at.items()] + [("unknown", None, None)], "stop_id string, x double, y double"),
    ).collect()
    assert len(found) == len(expected) and sum(r.filled for r in found) > 100
    for got, want in zip(sorted(found), sorted(expected, key=lambda r: r[:3]), strict=True):
        assert tuple(got)[:3] == want[:3] and got.filled == want[5]
        assert (got.arrival_secs, got.departure_secs) == (want[3:5] if want[3] is None else pytest.approx(want[3:5]))


def test_only_runs_boarded_at_newly_reached_places_are_followed(spark):
    # Made up for the test: two runs, of which only one calls at the place just reached.
    rows = [("a", 0, 1, "p", None, 100), ("a", 0, 2, "q", 200, 210), ("b", 0, 1, "r", None, 100), ("b", 0, 2, "q", 150, 160)]
    events = spark.createDataFrame(rows, "trip_id string, shift long, stop_sequence int, place string, arrival long, departure long")
    reached = spark.createDataFrame([("p", 90.0)], "place string, secs double")
    rides = _rides(events, reached)
    assert [(r.trip_id, r.place, r.arrival, r.boarded) for r in rides.collect()] == [("a", "q", 200, 100)]
    late = spark.createDataFrame([("p", 101.0)], "place string, secs double")
    assert _rides(events, late).isEmpty()
