-- Valid pings deduplicated per vehicle and instant, aliases mapped, with UTM metres.
-- Reference query in DuckDB SQL over the input tables registered as views under their names.
WITH amap AS (SELECT alias, min(service) AS service FROM aliases GROUP BY alias), p1 AS (SELECT * FROM (SELECT p.vehicle_id, p.ts, p.captured_ts, p.date, coalesce(a.service, p.service) AS service, p.lat, p.lon, p.speed_kmh, p.place_type FROM pings p LEFT JOIN amap a ON a.alias = p.service WHERE p.vehicle_id IS NOT NULL AND p.ts IS NOT NULL AND p.lat IS NOT NULL AND p.lon IS NOT NULL AND NOT (p.lat = 0 AND p.lon = 0) AND p.lat BETWEEN -90 AND 90 AND p.lon BETWEEN -180 AND 180) QUALIFY row_number() OVER (PARTITION BY vehicle_id, ts ORDER BY captured_ts, lat, lon, date NULLS FIRST, service NULLS FIRST, speed_kmh NULLS FIRST, place_type NULLS FIRST) = 1), cp AS (SELECT * FROM (SELECT * EXCLUDE (u_t, u_lam, u_xi, u_eta), 500000.0 + 6364902.166165086 * (u_eta + 0.0008377318206244698 * cos(2 * u_xi) * sinh(2 * u_eta) + 7.608527773572307e-07 * cos(4 * u_xi) * sinh(4 * u_eta) + 1.1976455033294527e-09 * cos(6 * u_xi) * sinh(6 * u_eta) + 2.4291706072013587e-12 * cos(8 * u_xi) * sinh(8 * u_eta) + 5.711757677865804e-15 * cos(10 * u_xi) * sinh(10 * u_eta) + 1.4911177312583895e-17 * cos(12 * u_xi) * sinh(12 * u_eta)) AS x_m, 10000000.0 + 6364902.166165086 * (u_xi + 0.0008377318206244698 * sin(2 * u_xi) * cosh(2 * u_eta) + 7.608527773572307e-07 * sin(4 * u_xi) * cosh(4 * u_eta) + 1.1976455033294527e-09 * sin(6 * u_xi) * cosh(6 * u_eta) + 2.4291706072013587e-12 * sin(8 * u_xi) * cosh(8 * u_eta) + 5.711757677865804e-15 * sin(10 * u_xi) * cosh(10 * u_eta) + 1.4911177312583895e-17 * sin(12 * u_xi) * cosh(12 * u_eta)) AS y_m FROM (SELECT *, atan2(u_t, cos(u_lam)) AS u_xi, atanh(sin(u_lam) / sqrt(1 + u_t * u_t)) AS u_eta FROM (SELECT *, sinh(atanh(sin(radians(lat))) - 0.08181919084262149 * atanh(0.08181919084262149 * sin(radians(lat)))) AS u_t, radians(lon) - -0.7853981633974483 AS u_lam FROM p1)))) SELECT vehicle_id, ts, captured_ts, date, service, lat, lon, x_m, y_m, speed_kmh, place_type FROM cp
