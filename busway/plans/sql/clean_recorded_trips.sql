-- Recorded trips deduplicated per journey, aliases mapped, integer direction.
-- Reference query in DuckDB SQL over the input tables registered as views under their names.
WITH amap AS (SELECT alias, min(service) AS service FROM aliases GROUP BY alias), ct AS (SELECT * FROM (SELECT r.journey_id, r.vehicle_id, r.date, coalesce(a1.service, r.declared_service) AS declared_service, coalesce(a2.service, r.service) AS service, r.shape_id, CAST(CASE WHEN r.direction IS NULL THEN NULL WHEN r.direction = 'V' THEN 1 ELSE 0 END AS INTEGER) AS direction_id, r.departure_ts, r.arrival_ts FROM recorded_trips r LEFT JOIN amap a1 ON a1.alias = r.declared_service LEFT JOIN amap a2 ON a2.alias = r.service WHERE r.journey_id IS NOT NULL) QUALIFY row_number() OVER (PARTITION BY journey_id ORDER BY arrival_ts, departure_ts, vehicle_id NULLS FIRST, date NULLS FIRST, declared_service NULLS FIRST, service NULLS FIRST, shape_id NULLS FIRST, direction_id NULLS FIRST) = 1) SELECT * FROM ct
