-- Zone of each coach ping: near the first terminal, near the last, or between.
-- Reference query in DuckDB SQL over the input tables registered as views under their names.
WITH amap AS (SELECT alias, min(service) AS service FROM aliases GROUP BY alias), p1 AS (SELECT * FROM (SELECT p.vehicle_id, p.ts, p.captured_ts, p.date, coalesce(a.service, p.service) AS service, p.lat, p.lon, p.speed_kmh, p.place_type FROM pings p LEFT JOIN amap a ON a.alias = p.service WHERE p.vehicle_id IS NOT NULL AND p.ts IS NOT NULL AND p.lat IS NOT NULL AND p.lon IS NOT NULL AND NOT (p.lat = 0 AND p.lon = 0) AND p.lat BETWEEN -90 AND 90 AND p.lon BETWEEN -180 AND 180) QUALIFY row_number() OVER (PARTITION BY vehicle_id, ts ORDER BY captured_ts, lat, lon, date NULLS FIRST, service NULLS FIRST, speed_kmh NULLS FIRST, place_type NULLS FIRST) = 1), cp AS (SELECT * FROM (SELECT * EXCLUDE (u_t, u_lam, u_xi, u_eta), 500000.0 + 6364902.166165086 * (u_eta + 0.0008377318206244698 * cos(2 * u_xi) * sinh(2 * u_eta) + 7.608527773572307e-07 * cos(4 * u_xi) * sinh(4 * u_eta) + 1.1976455033294527e-09 * cos(6 * u_xi) * sinh(6 * u_eta) + 2.4291706072013587e-12 * cos(8 * u_xi) * sinh(8 * u_eta) + 5.711757677865804e-15 * cos(10 * u_xi) * sinh(10 * u_eta) + 1.4911177312583895e-17 * cos(12 * u_xi) * sinh(12 * u_eta)) AS x_m, 10000000.0 + 6364902.166165086 * (u_xi + 0.0008377318206244698 * sin(2 * u_xi) * cosh(2 * u_eta) + 7.608527773572307e-07 * sin(4 * u_xi) * cosh(4 * u_eta) + 1.1976455033294527e-09 * sin(6 * u_xi) * cosh(6 * u_eta) + 2.4291706072013587e-12 * sin(8 * u_xi) * cosh(8 * u_eta) + 5.711757677865804e-15 * sin(10 * u_xi) * cosh(10 * u_eta) + 1.4911177312583895e-17 * sin(12 * u_xi) * cosh(12 * u_eta)) AS y_m FROM (SELECT *, atan2(u_t, cos(u_lam)) AS u_xi, atanh(sin(u_lam) / sqrt(1 + u_t * u_t)) AS u_eta FROM (SELECT *, sinh(atanh(sin(radians(lat))) - 0.08181919084262149 * atanh(0.08181919084262149 * sin(radians(lat)))) AS u_t, radians(lon) - -0.7853981633974483 AS u_lam FROM p1)))), wd AS (SELECT trip_id, mode, CAST(CASE WHEN e2 - s2 <= 0 OR e2 - s2 >= 86400 OR headway_secs <= 0 THEN 0 ELSE (e2 - s2) // headway_secs END AS BIGINT) AS departures FROM (SELECT *, CASE WHEN e1 < s2 THEN e1 + 86400 ELSE e1 END AS e2 FROM (SELECT *, CASE WHEN s1 < 7200 THEN s1 + 86400 ELSE s1 END AS s2 FROM (SELECT *, CASE WHEN s0 >= 86400 THEN s0 - 86400 ELSE s0 END AS s1, CASE WHEN e0 >= 86400 THEN e0 - 86400 ELSE e0 END AS e1 FROM (SELECT trip_id, mode, headway_secs, CASE WHEN regexp_full_match(trim(start_time), '[0-9]+:[0-5][0-9]:[0-5][0-9]') THEN CAST(split_part(trim(start_time), ':', 1) AS INTEGER) * 3600 + CAST(split_part(trim(start_time), ':', 2) AS INTEGER) * 60 + CAST(split_part(trim(start_time), ':', 3) AS INTEGER) END AS s0, CASE WHEN regexp_full_match(trim(end_time), '[0-9]+:[0-5][0-9]:[0-5][0-9]') THEN CAST(split_part(trim(end_time), ':', 1) AS INTEGER) * 3600 + CAST(split_part(trim(end_time), ':', 2) AS INTEGER) * 60 + CAST(split_part(trim(end_time), ':', 3) AS INTEGER) END AS e0 FROM frequencies WHERE mode = 'municipal'))))), r AS (SELECT DISTINCT route_id FROM routes WHERE route_type = 200 AND mode = 'municipal'), t AS (SELECT t.* FROM trips t WHERE t.mode = 'municipal' AND t.route_id IN (SELECT route_id FROM r) AND t.service_id IN (SELECT service_id FROM calendar WHERE mode = 'municipal' AND monday = 1)), ws AS (SELECT trip_id, sum(departures) AS d FROM wd GROUP BY trip_id), dep AS (SELECT t.*, CAST(coalesce(ws.d, 1) AS BIGINT) AS deps FROM t LEFT JOIN ws ON ws.trip_id = t.trip_id), per_shape AS (SELECT route_id, shape_id, direction_id, CAST(sum(deps) AS BIGINT) AS departures FROM dep GROUP BY ALL), best AS (SELECT * FROM per_shape QUALIFY departures = max(departures) OVER (PARTITION BY route_id, direction_id)), kept AS (SELECT dep.trip_id, dep.route_id, dep.direction_id, dep.shape_id, best.departures, dep.trip_short_name, regexp_extract(dep.trip_short_name, '[A-Z]+', 0) || regexp_extract(dep.trip_short_name, '[0-9]+', 0) AS norm_name FROM dep JOIN best ON best.route_id = dep.route_id AND best.shape_id = dep.shape_id AND best.direction_id = dep.direction_id), dom AS (SELECT * FROM kept QUALIFY row_number() OVER (PARTITION BY shape_id, norm_name ORDER BY trip_id) = 1), ms AS (SELECT * FROM (SELECT * EXCLUDE (u_t, u_lam, u_xi, u_eta), 500000.0 + 6364902.166165086 * (u_eta + 0.0008377318206244698 * cos(2 * u_xi) * sinh(2 * u_eta) + 7.608527773572307e-07 * cos(4 * u_xi) * sinh(4 * u_eta) + 1.1976455033294527e-09 * cos(6 * u_xi) * sinh(6 * u_eta) + 2.4291706072013587e-12 * cos(8 * u_xi) * sinh(8 * u_eta) + 5.711757677865804e-15 * cos(10 * u_xi) * sinh(10 * u_eta) + 1.4911177312583895e-17 * cos(12 * u_xi) * sinh(12 * u_eta)) AS x_m, 10000000.0 + 6364902.166165086 * (u_xi + 0.0008377318206244698 * sin(2 * u_xi) * cosh(2 * u_eta) + 7.608527773572307e-07 * sin(4 * u_xi) * cosh(4 * u_eta) + 1.1976455033294527e-09 * sin(6 * u_xi) * cosh(6 * u_eta) + 2.4291706072013587e-12 * sin(8 * u_xi) * cosh(8 * u_eta) + 5.711757677865804e-15 * sin(10 * u_xi) * cosh(10 * u_eta) + 1.4911177312583895e-17 * sin(12 * u_xi) * cosh(12 * u_eta)) AS y_m FROM (SELECT *, atan2(u_t, cos(u_lam)) AS u_xi, atanh(sin(u_lam) / sqrt(1 + u_t * u_t)) AS u_eta FROM (SELECT *, sinh(atanh(sin(radians(stop_lat))) - 0.08181919084262149 * atanh(0.08181919084262149 * sin(radians(stop_lat)))) AS u_t, radians(stop_lon) - -0.7853981633974483 AS u_lam FROM (SELECT DISTINCT stop_id, stop_lon, stop_lat FROM stops WHERE mode = 'municipal'))))), se AS (SELECT shape_id, mode, CAST(row_number() OVER w AS INTEGER) AS seq, x_m AS x1, y_m AS y1, lead(x_m) OVER w AS x2, lead(y_m) OVER w AS y2 FROM (SELECT * EXCLUDE (u_t, u_lam, u_xi, u_eta), 500000.0 + 6364902.166165086 * (u_eta + 0.0008377318206244698 * cos(2 * u_xi) * sinh(2 * u_eta) + 7.608527773572307e-07 * cos(4 * u_xi) * sinh(4 * u_eta) + 1.1976455033294527e-09 * cos(6 * u_xi) * sinh(6 * u_eta) + 2.4291706072013587e-12 * cos(8 * u_xi) * sinh(8 * u_eta) + 5.711757677865804e-15 * cos(10 * u_xi) * sinh(10 * u_eta) + 1.4911177312583895e-17 * cos(12 * u_xi) * sinh(12 * u_eta)) AS x_m, 10000000.0 + 6364902.166165086 * (u_xi + 0.0008377318206244698 * sin(2 * u_xi) * cosh(2 * u_eta) + 7.608527773572307e-07 * sin(4 * u_xi) * cosh(4 * u_eta) + 1.1976455033294527e-09 * sin(6 * u_xi) * cosh(6 * u_eta) + 2.4291706072013587e-12 * sin(8 * u_xi) * cosh(8 * u_eta) + 5.711757677865804e-15 * sin(10 * u_xi) * cosh(10 * u_eta) + 1.4911177312583895e-17 * sin(12 * u_xi) * cosh(12 * u_eta)) AS y_m FROM (SELECT *, atan2(u_t, cos(u_lam)) AS u_xi, atanh(sin(u_lam) / sqrt(1 + u_t * u_t)) AS u_eta FROM (SELECT *, sinh(atanh(sin(radians(shape_pt_lat))) - 0.08181919084262149 * atanh(0.08181919084262149 * sin(radians(shape_pt_lat)))) AS u_t, radians(shape_pt_lon) - -0.7853981633974483 AS u_lam FROM (SELECT DISTINCT * FROM shapes)))) WINDOW w AS (PARTITION BY shape_id, mode ORDER BY shape_pt_sequence)), sl2 AS (SELECT *, sqrt((x2 - x1) * (x2 - x1) + (y2 - y1) * (y2 - y1)) AS length_m FROM se WHERE x2 IS NOT NULL), ct AS (SELECT * FROM (SELECT r.journey_id, r.vehicle_id, r.date, coalesce(a1.service, r.declared_service) AS declared_service, coalesce(a2.service, r.service) AS service, r.shape_id, CAST(CASE WHEN r.direction IS NULL THEN NULL WHEN r.direction = 'V' THEN 1 ELSE 0 END AS INTEGER) AS direction_id, r.departure_ts, r.arrival_ts FROM recorded_trips r LEFT JOIN amap a1 ON a1.alias = r.declared_service LEFT JOIN amap a2 ON a2.alias = r.service WHERE r.journey_id IS NOT NULL) QUALIFY row_number() OVER (PARTITION BY journey_id ORDER BY arrival_ts, departure_ts, vehicle_id NULLS FIRST, date NULLS FIRST, declared_service NULLS FIRST, service NULLS FIRST, shape_id NULLS FIRST, direction_id NULLS FIRST) = 1), rep AS (SELECT trip_short_name AS service, direction_id, trip_id, shape_id FROM dom QUALIFY row_number() OVER (PARTITION BY trip_short_name, direction_id ORDER BY trip_id) = 1), ends AS (SELECT r.service, arg_min(st.stop_id, st.stop_sequence) AS first_stop, arg_max(st.stop_id, st.stop_sequence) AS last_stop FROM rep r JOIN stop_times st ON st.trip_id = r.trip_id AND st.mode = 'municipal' WHERE r.direction_id = 0 GROUP BY r.service), term AS (SELECT e.service, a.x_m AS fx, a.y_m AS fy, b.x_m AS lx, b.y_m AS ly FROM ends e LEFT JOIN ms a ON a.stop_id = e.first_stop LEFT JOIN ms b ON b.stop_id = e.last_stop), coachp AS (SELECT * FROM cp WHERE service IN (SELECT route_short_name FROM routes WHERE route_type = 200 AND mode = 'municipal')), zoned AS (SELECT p.vehicle_id, p.ts, p.service, p.x_m, p.y_m, p.place_type, CASE WHEN coalesce(sqrt((p.x_m - t.fx) * (p.x_m - t.fx) + (p.y_m - t.fy) * (p.y_m - t.fy)) <= 150, false) THEN 'start' WHEN coalesce(sqrt((p.x_m - t.lx) * (p.x_m - t.lx) + (p.y_m - t.ly) * (p.y_m - t.ly)) <= 150, false) THEN 'end' ELSE 'middle' END AS zone FROM coachp p JOIN term t ON t.service = p.service), zr0 AS (SELECT *, CASE WHEN lag(zone) OVER w IS NOT NULL AND lag(zone) OVER w <> zone THEN 1 ELSE 0 END AS chg FROM zoned WINDOW w AS (PARTITION BY service, vehicle_id ORDER BY ts)), zr AS (SELECT *, CAST(sum(chg) OVER (PARTITION BY service, vehicle_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS run FROM zr0), runs AS (SELECT service, vehicle_id, run, min(zone) AS zone, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_pings FROM zr GROUP BY ALL), dirs AS (SELECT r.*, CAST(CASE WHEN p.zone = 'start' AND n.zone = 'end' THEN 0 WHEN p.zone = 'end' AND n.zone = 'start' THEN 1 END AS INTEGER) AS direction_id, p.last_ts AS prev_last_ts, n.first_ts AS next_first_ts FROM runs r JOIN runs p ON p.service = r.service AND p.vehicle_id = r.vehicle_id AND p.run = r.run - 1 JOIN runs n ON n.service = r.service AND n.vehicle_id = r.vehicle_id AND n.run = r.run + 1 WHERE r.zone = 'middle'), dirs2 AS (SELECT * FROM dirs WHERE direction_id IS NOT NULL), bounds AS (SELECT d.vehicle_id || '-' || d.service || '-' || CASE WHEN d.direction_id = 0 THEN 'I' ELSE 'V' END || '-' || coalesce(rp.shape_id, 'NA') || '-' || strftime(d.first_ts, '%Y%m%d%H%M%S') AS trip_id, d.service, d.vehicle_id, d.direction_id, rp.shape_id, CASE WHEN d.run = 1 THEN d.first_ts ELSE d.prev_last_ts END AS departure_ts, d.next_first_ts AS arrival_ts FROM dirs2 d LEFT JOIN rep rp ON rp.service = d.service AND rp.direction_id = d.direction_id), tp AS (SELECT b.trip_id, b.shape_id, b.departure_ts, b.arrival_ts, z.ts, z.x_m, z.y_m, z.place_type, z.zone FROM bounds b JOIN zoned z ON z.service = b.service AND z.vehicle_id = b.vehicle_id AND z.ts >= b.departure_ts AND z.ts <= b.arrival_ts WHERE b.shape_id IS NOT NULL), slen AS (SELECT shape_id, sum(length_m) AS L FROM sl2 WHERE mode = 'municipal' GROUP BY shape_id), met0 AS (SELECT trip_id, shape_id, departure_ts, arrival_ts, count(*) AS n_pings, CAST(epoch(arrival_ts) - epoch(departure_ts) AS BIGINT) AS secs FROM tp GROUP BY ALL HAVING count(*) > 10), met AS (SELECT m.trip_id, CAST(m.secs // 60 AS BIGINT) AS minutes, m.n_pings, CASE WHEN m.secs <> 0 THEN round_even((floor(l.L) / m.secs * 3.6) * 100, 0) / 100 END AS speed_kmh FROM met0 m LEFT JOIN slen l ON l.shape_id = m.shape_id), ktp AS (SELECT * FROM tp WHERE trip_id IN (SELECT trip_id FROM met)), gar AS (SELECT trip_id, round_even((100.0 * count(*) FILTER (WHERE place_type = 'garagem') / count(*)) * 100, 0) / 100 AS garage_pct FROM ktp GROUP BY trip_id), mid AS (SELECT trip_id, shape_id, sqrt((x_m - lag(x_m) OVER w) * (x_m - lag(x_m) OVER w) + (y_m - lag(y_m) OVER w) * (y_m - lag(y_m) OVER w)) AS step FROM ktp WHERE zone = 'middle' WINDOW w AS (PARTITION BY trip_id ORDER BY ts)), pth AS (SELECT k.trip_id, k.shape_id, CAST(floor(coalesce(sum(m.step), 0)) AS BIGINT) AS path_m FROM (SELECT DISTINCT trip_id, shape_id FROM ktp) k LEFT JOIN mid m ON m.trip_id = k.trip_id GROUP BY k.trip_id, k.shape_id), dst AS (SELECT p.trip_id, p.path_m, CASE WHEN l.L > 0 THEN round_even((100.0 * p.path_m / l.L) * 100, 0) / 100 END AS distance_pct FROM pth p LEFT JOIN slen l ON l.shape_id = p.shape_id), cvg0 AS (SELECT trip_id, count(DISTINCT strftime(ts, '%H:%M')) AS mins FROM ktp GROUP BY trip_id), cvg AS (SELECT m.trip_id, CASE WHEN m.minutes = 0 THEN 100.0 ELSE least(100.0, round_even((100.0 * c.mins / m.minutes) * 100, 0) / 100) END AS coverage_pct FROM met m JOIN cvg0 c ON c.trip_id = m.trip_id), me AS (SELECT shape_id, x1, y1, x2, y2 FROM sl2 WHERE mode = 'municipal'), hitp AS (SELECT DISTINCT k.trip_id, k.ts FROM ktp k JOIN me ON me.shape_id = k.shape_id AND k.x_m BETWEEN least(me.x1, me.x2) - 50 AND greatest(me.x1, me.x2) + 50 AND k.y_m BETWEEN least(me.y1, me.y2) - 50 AND greatest(me.y1, me.y2) + 50 WHERE sqrt((k.x_m - (me.x1 + (CASE WHEN (me.x2 - me.x1) * (me.x2 - me.x1) + (me.y2 - me.y1) * (me.y2 - me.y1) > 0 THEN least(1.0, greatest(0.0, ((k.x_m - me.x1) * (me.x2 - me.x1) + (k.y_m - me.y1) * (me.y2 - me.y1)) / ((me.x2 - me.x1) * (me.x2 - me.x1) + (me.y2 - me.y1) * (me.y2 - me.y1)))) ELSE 0.0 END) * (me.x2 - me.x1))) * (k.x_m - (me.x1 + (CASE WHEN (me.x2 - me.x1) * (me.x2 - me.x1) + (me.y2 - me.y1) * (me.y2 - me.y1) > 0 THEN least(1.0, greatest(0.0, ((k.x_m - me.x1) * (me.x2 - me.x1) + (k.y_m - me.y1) * (me.y2 - me.y1)) / ((me.x2 - me.x1) * (me.x2 - me.x1) + (me.y2 - me.y1) * (me.y2 - me.y1)))) ELSE 0.0 END) * (me.x2 - me.x1))) + (k.y_m - (me.y1 + (CASE WHEN (me.x2 - me.x1) * (me.x2 - me.x1) + (me.y2 - me.y1) * (me.y2 - me.y1) > 0 THEN least(1.0, greatest(0.0, ((k.x_m - me.x1) * (me.x2 - me.x1) + (k.y_m - me.y1) * (me.y2 - me.y1)) / ((me.x2 - me.x1) * (me.x2 - me.x1) + (me.y2 - me.y1) * (me.y2 - me.y1)))) ELSE 0.0 END) * (me.y2 - me.y1))) * (k.y_m - (me.y1 + (CASE WHEN (me.x2 - me.x1) * (me.x2 - me.x1) + (me.y2 - me.y1) * (me.y2 - me.y1) > 0 THEN least(1.0, greatest(0.0, ((k.x_m - me.x1) * (me.x2 - me.x1) + (k.y_m - me.y1) * (me.y2 - me.y1)) / ((me.x2 - me.x1) * (me.x2 - me.x1) + (me.y2 - me.y1) * (me.y2 - me.y1)))) ELSE 0.0 END) * (me.y2 - me.y1)))) <= 50), rte AS (SELECT n.trip_id, round_even((100.0 * coalesce(h.h, 0) / n.n) * 100, 0) / 100 AS on_route_pct FROM (SELECT trip_id, count(*) AS n FROM ktp GROUP BY trip_id) n LEFT JOIN (SELECT trip_id, count(*) AS h FROM hitp GROUP BY trip_id) h ON h.trip_id = n.trip_id), val AS (SELECT b.trip_id, b.service, b.vehicle_id, b.direction_id, b.shape_id, CAST(b.departure_ts AS DATE) AS date, b.departure_ts, b.arrival_ts, coalesce(c.coverage_pct >= 50 AND d.distance_pct >= 30 AND g.garage_pct <= 10 AND r.on_route_pct >= 80, false) AS valid FROM bounds b SEMI JOIN met ON met.trip_id = b.trip_id LEFT JOIN cvg c ON c.trip_id = b.trip_id LEFT JOIN dst d ON d.trip_id = b.trip_id LEFT JOIN gar g ON g.trip_id = b.trip_id LEFT JOIN rte r ON r.trip_id = b.trip_id) SELECT vehicle_id, ts, service, zone FROM zoned
