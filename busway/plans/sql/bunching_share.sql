-- Share of gaps between consecutive buses of a line at a stop shorter than a quarter of the planned headway, per hour.
-- Reference query in DuckDB SQL over the input tables registered as views under their names.
WITH amap AS (SELECT alias, min(service) AS service FROM aliases GROUP BY alias), p1 AS (SELECT * FROM (SELECT p.vehicle_id, p.ts, p.captured_ts, p.date, coalesce(a.service, p.service) AS service, p.lat, p.lon, p.speed_kmh, p.place_type FROM pings p LEFT JOIN amap a ON a.alias = p.service WHERE p.vehicle_id IS NOT NULL AND p.ts IS NOT NULL AND p.lat IS NOT NULL AND p.lon IS NOT NULL AND NOT (p.lat = 0 AND p.lon = 0) AND p.lat BETWEEN -90 AND 90 AND p.lon BETWEEN -180 AND 180) QUALIFY row_number() OVER (PARTITION BY vehicle_id, ts ORDER BY captured_ts, lat, lon, date NULLS FIRST, service NULLS FIRST, speed_kmh NULLS FIRST, place_type NULLS FIRST) = 1), cp AS (SELECT * FROM (SELECT * EXCLUDE (u_t, u_lam, u_xi, u_eta), 500000.0 + 6364902.166165086 * (u_eta + 0.0008377318206244698 * cos(2 * u_xi) * sinh(2 * u_eta) + 7.608527773572307e-07 * cos(4 * u_xi) * sinh(4 * u_eta) + 1.1976455033294527e-09 * cos(6 * u_xi) * sinh(6 * u_eta) + 2.4291706072013587e-12 * cos(8 * u_xi) * sinh(8 * u_eta) + 5.711757677865804e-15 * cos(10 * u_xi) * sinh(10 * u_eta) + 1.4911177312583895e-17 * cos(12 * u_xi) * sinh(12 * u_eta)) AS x_m, 10000000.0 + 6364902.166165086 * (u_xi + 0.0008377318206244698 * sin(2 * u_xi) * cosh(2 * u_eta) + 7.608527773572307e-07 * sin(4 * u_xi) * cosh(4 * u_eta) + 1.1976455033294527e-09 * sin(6 * u_xi) * cosh(6 * u_eta) + 2.4291706072013587e-12 * sin(8 * u_xi) * cosh(8 * u_eta) + 5.711757677865804e-15 * sin(10 * u_xi) * cosh(10 * u_eta) + 1.4911177312583895e-17 * sin(12 * u_xi) * cosh(12 * u_eta)) AS y_m FROM (SELECT *, atan2(u_t, cos(u_lam)) AS u_xi, atanh(sin(u_lam) / sqrt(1 + u_t * u_t)) AS u_eta FROM (SELECT *, sinh(atanh(sin(radians(lat))) - 0.08181919084262149 * atanh(0.08181919084262149 * sin(radians(lat)))) AS u_t, radians(lon) - -0.7853981633974483 AS u_lam FROM p1)))), ct AS (SELECT * FROM (SELECT r.journey_id, r.vehicle_id, r.date, coalesce(a1.service, r.declared_service) AS declared_service, coalesce(a2.service, r.service) AS service, r.shape_id, CAST(CASE WHEN r.direction IS NULL THEN NULL WHEN r.direction = 'V' THEN 1 ELSE 0 END AS INTEGER) AS direction_id, r.departure_ts, r.arrival_ts FROM recorded_trips r LEFT JOIN amap a1 ON a1.alias = r.declared_service LEFT JOIN amap a2 ON a2.alias = r.service WHERE r.journey_id IS NOT NULL) QUALIFY row_number() OVER (PARTITION BY journey_id ORDER BY arrival_ts, departure_ts, vehicle_id NULLS FIRST, date NULLS FIRST, declared_service NULLS FIRST, service NULLS FIRST, shape_id NULLS FIRST, direction_id NULLS FIRST) = 1), sl AS (SELECT DISTINCT st.stop_id, coalesce(a.service, t.trip_short_name) AS service, t.direction_id FROM stop_times st JOIN trips t ON t.trip_id = st.trip_id AND t.mode = st.mode LEFT JOIN amap a ON a.alias = t.trip_short_name WHERE st.mode = 'municipal'), ms AS (SELECT * FROM (SELECT * EXCLUDE (u_t, u_lam, u_xi, u_eta), 500000.0 + 6364902.166165086 * (u_eta + 0.0008377318206244698 * cos(2 * u_xi) * sinh(2 * u_eta) + 7.608527773572307e-07 * cos(4 * u_xi) * sinh(4 * u_eta) + 1.1976455033294527e-09 * cos(6 * u_xi) * sinh(6 * u_eta) + 2.4291706072013587e-12 * cos(8 * u_xi) * sinh(8 * u_eta) + 5.711757677865804e-15 * cos(10 * u_xi) * sinh(10 * u_eta) + 1.4911177312583895e-17 * cos(12 * u_xi) * sinh(12 * u_eta)) AS x_m, 10000000.0 + 6364902.166165086 * (u_xi + 0.0008377318206244698 * sin(2 * u_xi) * cosh(2 * u_eta) + 7.608527773572307e-07 * sin(4 * u_xi) * cosh(4 * u_eta) + 1.1976455033294527e-09 * sin(6 * u_xi) * cosh(6 * u_eta) + 2.4291706072013587e-12 * sin(8 * u_xi) * cosh(8 * u_eta) + 5.711757677865804e-15 * sin(10 * u_xi) * cosh(10 * u_eta) + 1.4911177312583895e-17 * sin(12 * u_xi) * cosh(12 * u_eta)) AS y_m FROM (SELECT *, atan2(u_t, cos(u_lam)) AS u_xi, atanh(sin(u_lam) / sqrt(1 + u_t * u_t)) AS u_eta FROM (SELECT *, sinh(atanh(sin(radians(stop_lat))) - 0.08181919084262149 * atanh(0.08181919084262149 * sin(radians(stop_lat)))) AS u_t, radians(stop_lon) - -0.7853981633974483 AS u_lam FROM (SELECT DISTINCT stop_id, stop_lon, stop_lat FROM stops WHERE mode = 'municipal'))))), m AS (SELECT t.journey_id, t.service, t.direction_id, p.vehicle_id, p.ts, p.date, p.service AS ping_service, p.x_m, p.y_m FROM cp p JOIN ct t ON p.vehicle_id = t.vehicle_id AND p.ts >= t.departure_ts AND p.ts <= t.arrival_ts WHERE t.direction_id IS NOT NULL), c AS (SELECT m.*, sl.stop_id, sqrt((m.x_m - s.x_m) * (m.x_m - s.x_m) + (m.y_m - s.y_m) * (m.y_m - s.y_m)) AS distance_m FROM m JOIN sl ON sl.service = m.service AND sl.direction_id = m.direction_id JOIN ms s ON s.stop_id = sl.stop_id), ps AS (SELECT journey_id, stop_id, service, direction_id, vehicle_id, ts, date, CAST(hour(ts) AS INTEGER) AS hour, distance_m, ping_service FROM c WHERE distance_m <= 500 QUALIFY row_number() OVER (PARTITION BY journey_id, stop_id ORDER BY distance_m, ts) = 1), svc AS (SELECT DISTINCT service_id, mode FROM calendar WHERE monday = 1 AND tuesday = 1), tr AS (SELECT t.* FROM trips t JOIN svc ON svc.service_id = t.service_id AND svc.mode = t.mode WHERE NOT (t.mode = 'municipal' AND contains(t.service_id, 'DESAT'))), st AS (SELECT s.trip_id, s.mode, s.stop_id, s.stop_sequence, CASE WHEN regexp_full_match(trim(s.arrival_time), '[0-9]+:[0-5][0-9]:[0-5][0-9]') THEN CAST(split_part(trim(s.arrival_time), ':', 1) AS INTEGER) * 3600 + CAST(split_part(trim(s.arrival_time), ':', 2) AS INTEGER) * 60 + CAST(split_part(trim(s.arrival_time), ':', 3) AS INTEGER) END AS arr FROM stop_times s JOIN tr ON tr.trip_id = s.trip_id AND tr.mode = s.mode), fst AS (SELECT trip_id, mode, arg_min_null(arr, stop_sequence) AS first_arr FROM st GROUP BY trip_id, mode), fr AS (SELECT f.trip_id, f.mode, CASE WHEN regexp_full_match(trim(f.start_time), '[0-9]+:[0-5][0-9]:[0-5][0-9]') THEN CAST(split_part(trim(f.start_time), ':', 1) AS INTEGER) * 3600 + CAST(split_part(trim(f.start_time), ':', 2) AS INTEGER) * 60 + CAST(split_part(trim(f.start_time), ':', 3) AS INTEGER) END AS s, CASE WHEN regexp_full_match(trim(f.end_time), '[0-9]+:[0-5][0-9]:[0-5][0-9]') THEN CAST(split_part(trim(f.end_time), ':', 1) AS INTEGER) * 3600 + CAST(split_part(trim(f.end_time), ':', 2) AS INTEGER) * 60 + CAST(split_part(trim(f.end_time), ':', 3) AS INTEGER) END AS e, f.headway_secs FROM frequencies f JOIN tr ON tr.trip_id = f.trip_id AND tr.mode = f.mode), tmpl AS (SELECT DISTINCT trip_id, mode FROM fr), deps AS (SELECT DISTINCT trip_id, mode, unnest(generate_series(s, e - 1, headway_secs)) AS dep FROM fr WHERE headway_secs > 0 AND e - 1 >= s), arrivals AS (SELECT st.trip_id, st.mode, st.stop_id, st.arr AS a FROM st ANTI JOIN tmpl ON tmpl.trip_id = st.trip_id AND tmpl.mode = st.mode UNION ALL SELECT st.trip_id, st.mode, st.stop_id, d.dep + st.arr - f.first_arr AS a FROM st JOIN fst f ON f.trip_id = st.trip_id AND f.mode = st.mode JOIN deps d ON d.trip_id = st.trip_id AND d.mode = st.mode), pa AS (SELECT a.stop_id, coalesce(am.service, t.trip_short_name) AS service, CAST(t.direction_id AS INTEGER) AS direction_id, CAST((a.a % 86400) // 3600 AS INTEGER) AS hour FROM arrivals a JOIN (SELECT DISTINCT trip_id, mode, trip_short_name, direction_id FROM tr) t ON t.trip_id = a.trip_id AND t.mode = a.mode LEFT JOIN amap am ON am.alias = t.trip_short_name WHERE a.mode = 'municipal' AND a.a IS NOT NULL), g AS (SELECT stop_id, service, direction_id, hour, CAST(floor(epoch(ts)) AS BIGINT) - lag(CAST(floor(epoch(ts)) AS BIGINT)) OVER (PARTITION BY stop_id, service, direction_id, CAST(ts AS DATE) ORDER BY ts, journey_id) AS gap_s FROM ps), pl AS (SELECT stop_id, service, direction_id, hour, count(*) AS planned_per_hour FROM pa GROUP BY stop_id, service, direction_id, hour) SELECT g.stop_id, g.service, g.direction_id, g.hour, count(*) AS gaps, CAST(sum(CASE WHEN g.gap_s < 900.0 / pl.planned_per_hour THEN 1 ELSE 0 END) AS BIGINT) AS bunched, 100.0 * sum(CASE WHEN g.gap_s < 900.0 / pl.planned_per_hour THEN 1 ELSE 0 END) / count(*) AS bunched_share, 60.0 / pl.planned_per_hour AS planned_headway_min FROM g JOIN pl ON pl.stop_id = g.stop_id AND pl.service = g.service AND pl.direction_id = g.direction_id AND pl.hour = g.hour WHERE g.gap_s IS NOT NULL GROUP BY g.stop_id, g.service, g.direction_id, g.hour, pl.planned_per_hour
