WITH arrivals AS (
  SELECT st.trip_id, t.route_id, t.service_id,
         CASE WHEN regexp_full_match(st.arrival_time, '[0-9]+:[0-5][0-9]:[0-5][0-9]')
              THEN TRY_CAST(TRY_CAST(split_part(st.arrival_time, ':', 1) AS HUGEINT) * 3600
                   + CAST(split_part(st.arrival_time, ':', 2) AS INTEGER) * 60
                   + CAST(split_part(st.arrival_time, ':', 3) AS INTEGER) AS INTEGER) END AS arrival_secs
  FROM stop_times st JOIN trips t ON t.trip_id = st.trip_id)
SELECT route_id, service_id, count(DISTINCT trip_id) AS trips, count(arrival_secs) AS arrivals,
       min(arrival_secs) AS first_arrival_secs, max(arrival_secs) AS last_arrival_secs
FROM arrivals GROUP BY route_id, service_id
