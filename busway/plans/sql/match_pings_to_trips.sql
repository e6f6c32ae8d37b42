-- Cleaned pings inside the time span of a recorded trip of the same vehicle.
-- Reference query in DuckDB SQL over the input tables registered as views under their names.
WITH amap AS (SELECT alias, min(service) AS service FROM aliases GROUP BY alias), p1 AS (SELECT * FROM (SELECT p.vehicle_id, p.ts, p.captured_ts, p.date, coalesce(a.service, p.service) AS service, p.lat, p.lon, p.speed_kmh, p.place_type FROM pings p LEFT JOIN amap a ON a.alias = p.service WHERE p.vehicle_id IS NOT NULL AND p.ts IS NOT NULL AND p.lat IS NOT NULL AND p.lon IS NOT NULL AND NOT (p.lat = 0 AND p.lon = 0) AND p.lat BETWEEN -90 AND 90 AND p.lon BETWEEN -180 AND 180) QUALIFY row_number() OVER (PARTITION BY vehicle_id, ts ORDER BY captured_ts, lat, lon, date NULLS FIRST, service NULLS FIRST, speed_kmh NULLS FIRST, place_type NULLS FIRST) = 1), ct AS (SELECT * FROM (SELECT r.journey_id, r.vehicle_id, r.date, coalesce(a1.service, r.declared_service) AS declared_service, coalesce(a2.service, r.service) AS service, r.shape_id, CAST(CASE WHEN r.direction IS NULL THEN NULL WHEN r.direction = 'V' THEN 1 ELSE 0 END AS INTEGER) AS direction_id, r.departure_ts, r.arrival_ts FROM recorded_trips r LEFT JOIN amap a1 ON a1.alias = r.declared_service LEFT JOIN amap a2 ON a2.alias = r.service WHERE r.journey_id IS NOT NULL) QUALIFY row_number() OVER (PARTITION BY journey_id ORDER BY arrival_ts, departure_ts, vehicle_id NULLS FIRST, date NULLS FIRST, declared_service NULLS FIRST, service NULLS FIRST, shape_id NULLS FIRST, direction_id NULLS FIRST) = 1) SELECT t.journey_id, p.vehicle_id, p.ts, t.service, t.direction_id, p.lat, p.lon FROM p1 p JOIN ct t ON p.vehicle_id = t.vehicle_id AND p.ts >= t.departure_ts AND p.ts <= t.arrival_ts
