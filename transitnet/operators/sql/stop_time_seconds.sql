-- Times are H:MM:SS with one or more hour digits and minutes and seconds 00-59.
SELECT trip_id, stop_sequence, stop_id,
       CASE WHEN regexp_full_match(arrival_time, '[0-9]+:[0-5][0-9]:[0-5][0-9]')
            THEN TRY_CAST(TRY_CAST(split_part(arrival_time, ':', 1) AS HUGEINT) * 3600
                 + CAST(split_part(arrival_time, ':', 2) AS INTEGER) * 60
                 + CAST(split_part(arrival_time, ':', 3) AS INTEGER) AS INTEGER) END AS arrival_secs,
       CASE WHEN regexp_full_match(departure_time, '[0-9]+:[0-5][0-9]:[0-5][0-9]')
            THEN TRY_CAST(TRY_CAST(split_part(departure_time, ':', 1) AS HUGEINT) * 3600
                 + CAST(split_part(departure_time, ':', 2) AS INTEGER) * 60
                 + CAST(split_part(departure_time, ':', 3) AS INTEGER) AS INTEGER) END AS departure_secs,
       (arrival_time IS NULL OR regexp_full_match(arrival_time, '[0-9]+:[0-5][0-9]:[0-5][0-9]'))
       AND (departure_time IS NULL OR regexp_full_match(departure_time, '[0-9]+:[0-5][0-9]:[0-5][0-9]')) AS time_ok
FROM stop_times
