-- Every run is under way from its first valid time to before its last one, on each date of its service.
WITH texts AS (
  SELECT arrival_time AS t FROM stop_times UNION SELECT departure_time FROM stop_times
  UNION SELECT start_time FROM frequencies UNION SELECT end_time FROM frequencies),
clock AS (
  SELECT t, TRY_CAST(split_part(t, ':', 1) AS BIGINT) * 3600 + TRY_CAST(split_part(t, ':', 2) AS BIGINT) * 60
            + TRY_CAST(split_part(t, ':', 3) AS BIGINT) AS secs
  FROM texts WHERE regexp_full_match(t, '[0-9]+:[0-5][0-9]:[0-5][0-9]')),
spans AS (
  SELECT trip_id, min(least(a.secs, d.secs)) AS first, max(greatest(a.secs, d.secs)) AS last, min(d.secs) AS begin
  FROM stop_times LEFT JOIN clock a ON a.t = arrival_time LEFT JOIN clock d ON d.t = departure_time
  GROUP BY trip_id),
departures AS (
  SELECT DISTINCT trip_id, unnest(range(s.secs, e.secs, headway_secs)) AS secs
  FROM frequencies JOIN clock s ON s.t = start_time JOIN clock e ON e.t = end_time
  WHERE headway_secs > 0),
shifts AS (
  SELECT trip_id, 0 AS shift FROM spans WHERE trip_id NOT IN (SELECT trip_id FROM frequencies)
  UNION ALL SELECT trip_id, secs - begin FROM departures JOIN spans USING (trip_id)),
running AS (
  SELECT service_id, date FROM calendar_dates WHERE date IS NOT NULL GROUP BY ALL
  HAVING bool_or(exception_type = 1) AND NOT bool_or(exception_type = 2)),
runs AS (
  SELECT date, first + shift AS first, last + shift AS last
  FROM (SELECT DISTINCT trip_id, service_id FROM trips) JOIN spans USING (trip_id) JOIN shifts USING (trip_id)
  JOIN running USING (service_id)
  WHERE first < last),
changes AS (
  SELECT date, secs, sum(n) AS n
  FROM (SELECT date, first AS secs, 1 AS n FROM runs UNION ALL SELECT date, last, -1 FROM runs)
  GROUP BY ALL HAVING sum(n) <> 0)
SELECT date AS service_date, secs AS from_secs, until AS to_secs, runs
FROM (SELECT date, secs, lead(secs) OVER day AS until, sum(n) OVER day AS runs FROM changes WINDOW day AS (PARTITION BY date ORDER BY secs))
WHERE runs > 0
