WITH refs(relation, v, target_has) AS (
  SELECT 'routes.agency_id->agency.agency_id', agency_id, agency_id IN (SELECT agency_id FROM agency WHERE agency_id IS NOT NULL) FROM routes WHERE agency_id IS NOT NULL
  UNION ALL SELECT 'trips.route_id->routes.route_id', CAST(route_id AS VARCHAR), route_id IN (SELECT route_id FROM routes WHERE route_id IS NOT NULL) FROM trips WHERE route_id IS NOT NULL
  UNION ALL SELECT 'trips.service_id->calendar_dates.service_id', service_id, service_id IN (SELECT service_id FROM calendar_dates WHERE service_id IS NOT NULL) FROM trips WHERE service_id IS NOT NULL
  UNION ALL SELECT 'trips.shape_id->shapes.shape_id', shape_id, shape_id IN (SELECT shape_id FROM shapes WHERE shape_id IS NOT NULL) FROM trips WHERE shape_id IS NOT NULL
  UNION ALL SELECT 'stop_times.trip_id->trips.trip_id', trip_id, trip_id IN (SELECT trip_id FROM trips WHERE trip_id IS NOT NULL) FROM stop_times WHERE trip_id IS NOT NULL
  UNION ALL SELECT 'stop_times.stop_id->stops.stop_id', stop_id, stop_id IN (SELECT stop_id FROM stops WHERE stop_id IS NOT NULL) FROM stop_times WHERE stop_id IS NOT NULL
  UNION ALL SELECT 'frequencies.trip_id->trips.trip_id', trip_id, trip_id IN (SELECT trip_id FROM trips WHERE trip_id IS NOT NULL) FROM frequencies WHERE trip_id IS NOT NULL
  UNION ALL SELECT 'stops.parent_station->stops.stop_id', parent_station, parent_station IN (SELECT stop_id FROM stops WHERE stop_id IS NOT NULL) FROM stops WHERE parent_station IS NOT NULL),
relations(relation) AS (VALUES
  ('routes.agency_id->agency.agency_id'), ('trips.route_id->routes.route_id'),
  ('trips.service_id->calendar_dates.service_id'), ('trips.shape_id->shapes.shape_id'),
  ('stop_times.trip_id->trips.trip_id'), ('stop_times.stop_id->stops.stop_id'),
  ('frequencies.trip_id->trips.trip_id'), ('stops.parent_station->stops.stop_id'))
SELECT r.relation,
       coalesce((SELECT count(*) FROM refs f WHERE f.relation = r.relation AND NOT f.target_has), 0) AS rows,
       coalesce((SELECT count(DISTINCT v) FROM refs f WHERE f.relation = r.relation AND NOT f.target_has), 0) AS distinct_values
FROM relations r
