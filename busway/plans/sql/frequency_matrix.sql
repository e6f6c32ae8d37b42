-- Hour by stop grid of observed stopping frequency over the hours and stops with rows, gaps NULL.
-- Reference query in DuckDB SQL over the input tables registered as views under their names.
WITH amap AS (SELECT alias, min(service) AS service FROM aliases GROUP BY alias), p1 AS (SELECT * FROM (SELECT p.vehicle_id, p.ts, p.captured_ts, p.date, coalesce(a.service, p.service) AS service, p.lat, p.lon, p.speed_kmh, p.place_type FROM pings p LEFT JOIN amap a ON a.alias = p.service WHERE p.vehicle_id IS NOT NULL AND p.ts IS NOT NULL AND p.lat IS NOT NULL AND p.lon IS NOT NULL AND NOT (p.lat = 0 AND p.lon = 0) AND p.lat BETWEEN -90 AND 90 AND p.lon BETWEEN -180 AND 180) QUALIFY row_number() OVER (PARTITION BY vehicle_id, ts ORDER BY captured_ts, lat, lon, date NULLS FIRST, service NULLS FIRST, speed_kmh NULLS FIRST, place_type NULLS FIRST) = 1), cp AS (SELECT * FROM (SELECT * EXCLUDE (u_t, u_lam, u_xi, u_eta), 500000.0 + 6364902.166165086 * (u_eta + 0.0008377318206244698 * cos(2 * u_xi) * sinh(2 * u_eta) + 7.608527773572307e-07 * cos(4 * u_xi) * sinh(4 * u_eta) + 1.1976455033294527e-09 * cos(6 * u_xi) * sinh(6 * u_eta) + 2.4291706072013587e-12 * cos(8 * u_xi) * sinh(8 * u_eta) + 5.711757677865804e-15 * cos(10 * u_xi) * sinh(10 * u_eta) + 1.4911177312583895e-17 * cos(12 * u_xi) * sinh(12 * u_eta)) AS x_m, 10000000.0 + 6364902.166165086 * (u_xi + 0.0008377318206244698 * sin(2 * u_xi) * cosh(2 * u_eta) + 7.608527773572307e-07 * sin(4 * u_xi) * cosh(4 * u_eta) + 1.1976455033294527e-09 * sin(6 * u_xi) * cosh(6 * u_eta) + 2.4291706072013587e-12 * sin(8 * u_xi) * cosh(8 * u_eta) + 5.711757677865804e-15 * sin(10 * u_xi) * cosh(10 * u_eta) + 1.4911177312583895e-17 * sin(12 * u_xi) * cosh(12 * u_eta)) AS y_m FROM (SELECT *, atan2(u_t, cos(u_lam)) AS u_xi, atanh(sin(u_lam) / sqrt(1 + u_t * u_t)) AS u_eta FROM (SELECT *, sinh(atanh(sin(radians(lat))) - 0.08181919084262149 * atanh(0.08181919084262149 * sin(radians(lat)))) AS u_t, radians(lon) - -0.7853981633974483 AS u_lam FROM p1)))), ct AS (SELECT * FROM (SELECT r.journey_id, r.vehicle_id, r.date, coalesce(a1.service, r.declared_service) AS declared_service, coalesce(a2.service, r.service) AS service, r.shape_id, CAST(CASE WHEN r.direction IS NULL THEN NULL WHEN r.direction = 'V' THEN 1 ELSE 0 END AS INTEGER) AS direction_id, r.departure_ts, r.arrival_ts FROM recorded_trips r LEFT JOIN amap a1 ON a1.alias = r.declared_service LEFT JOIN amap a2 ON a2.alias = r.service WHERE r.journey_id IS NOT NULL) QUALIFY row_number() OVER (PARTITION BY journey_id ORDER BY arrival_ts, departure_ts, vehicle_id NULLS FIRST, date NULLS FIRST, declared_service NULLS FIRST, service NULLS FIRST, shape_id NULLS FIRST, direction_id NULLS FIRST) = 1), sl AS (SELECT DISTINCT st.stop_id, coalesce(a.service, t.trip_short_name) AS service, t.direction_id FROM stop_times st JOIN trips t ON t.trip_id = st.trip_id AND t.mode = st.mode LEFT JOIN amap a ON a.alias = t.trip_short_name WHERE st.mode = 'municipal'), ms AS (SELECT * FROM (SELECT * EXCLUDE (u_t, u_lam, u_xi, u_eta), 500000.0 + 6364902.166165086 * (u_eta + 0.0008377318206244698 * cos(2 * u_xi) * sinh(2 * u_eta) + 7.608527773572307e-07 * cos(4 * u_xi) * sinh(4 * u_eta) + 1.1976455033294527e-09 * cos(6 * u_xi) * sinh(6 * u_eta) + 2.4291706072013587e-12 * cos(8 * u_xi) * sinh(8 * u_eta) + 5.711757677865804e-15 * cos(10 * u_xi) * sinh(10 * u_eta) + 1.4911177312583895e-17 * cos(12 * u_xi) * sinh(12 * u_eta)) AS x_m, 10000000.0 + 6364902.166165086 * (u_xi + 0.0008377318206244698 * sin(2 * u_xi) * cosh(2 * u_eta) + 7.608527773572307e-07 * sin(4 * u_xi) * cosh(4 * u_eta) + 1.1976455033294527e-09 * sin(6 * u_xi) * cosh(6 * u_eta) + 2.4291706072013587e-12 * sin(8 * u_xi) * cosh(8 * u_eta) + 5.711757677865804e-15 * sin(10 * u_xi) * cosh(10 * u_eta) + 1.4911177312583895e-17 * sin(12 * u_xi) * cosh(12 * u_eta)) AS y_m FROM (SELECT *, atan2(u_t, cos(u_lam)) AS u_xi, atanh(sin(u_lam) / sqrt(1 + u_t * u_t)) AS u_eta FROM (SELECT *, sinh(atanh(sin(radians(stop_lat))) - 0.08181919084262149 * atanh(0.08181919084262149 * sin(radians(stop_lat)))) AS u_t, radians(stop_lon) - -0.7853981633974483 AS u_lam FROM (SELECT DISTINCT stop_id, stop_lon, stop_lat FROM stops WHERE mode = 'municipal'))))), m AS (SELECT t.journey_id, t.service, t.direction_id, p.vehicle_id, p.ts, p.date, p.service AS ping_service, p.x_m, p.y_m FROM cp p JOIN ct t ON p.vehicle_id = t.vehicle_id AND p.ts >= t.departure_ts AND p.ts <= t.arrival_ts WHERE t.direction_id IS NOT NULL), c AS (SELECT m.*, sl.stop_id, sqrt((m.x_m - s.x_m) * (m.x_m - s.x_m) + (m.y_m - s.y_m) * (m.y_m - s.y_m)) AS distance_m FROM m JOIN sl ON sl.service = m.service AND sl.direction_id = m.direction_id JOIN ms s ON s.stop_id = sl.stop_id), ps AS (SELECT journey_id, stop_id, service, direction_id, vehicle_id, ts, date, CAST(hour(ts) AS INTEGER) AS hour, distance_m, ping_service FROM c WHERE distance_m <= 500 QUALIFY row_number() OVER (PARTITION BY journey_id, stop_id ORDER BY distance_m, ts) = 1), nd AS (SELECT count(DISTINCT date) AS n FROM ct), osf AS (SELECT stop_id, hour, CAST(round_even(count(*) / (SELECT n FROM nd), 0) AS BIGINT) AS observed FROM ps GROUP BY stop_id, hour) SELECT h.hour, s.stop_id, osf.observed FROM (SELECT DISTINCT hour FROM osf) h CROSS JOIN (SELECT DISTINCT stop_id FROM osf) s LEFT JOIN osf ON osf.hour = h.hour AND osf.stop_id = s.stop_id
