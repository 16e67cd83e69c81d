WITH running AS (
  SELECT DISTINCT service_id, date FROM calendar_dates a
  WHERE exception_type = 1 AND date IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM calendar_dates b
                    WHERE b.service_id = a.service_id AND b.date = a.date AND b.exception_type = 2))
SELECT r.date AS service_date, count(*) AS services, coalesce(sum(n), 0) AS trips
FROM running r LEFT JOIN (SELECT service_id, count(*) AS n FROM trips GROUP BY service_id) t
  ON t.service_id = r.service_id
GROUP BY r.date
