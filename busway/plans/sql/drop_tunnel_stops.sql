-- Municipal boarding stops farther than 10 m from every road tunnel.
-- Reference query in DuckDB SQL over the input tables registered as views under their names.
WITH bs AS (SELECT * FROM (SELECT * EXCLUDE (u_t, u_lam, u_xi, u_eta), 500000.0 + 6364902.166165086 * (u_eta + 0.0008377318206244698 * cos(2 * u_xi) * sinh(2 * u_eta) + 7.608527773572307e-07 * cos(4 * u_xi) * sinh(4 * u_eta) + 1.1976455033294527e-09 * cos(6 * u_xi) * sinh(6 * u_eta) + 2.4291706072013587e-12 * cos(8 * u_xi) * sinh(8 * u_eta) + 5.711757677865804e-15 * cos(10 * u_xi) * sinh(10 * u_eta) + 1.4911177312583895e-17 * cos(12 * u_xi) * sinh(12 * u_eta)) AS x_m, 10000000.0 + 6364902.166165086 * (u_xi + 0.0008377318206244698 * sin(2 * u_xi) * cosh(2 * u_eta) + 7.608527773572307e-07 * sin(4 * u_xi) * cosh(4 * u_eta) + 1.1976455033294527e-09 * sin(6 * u_xi) * cosh(6 * u_eta) + 2.4291706072013587e-12 * sin(8 * u_xi) * cosh(8 * u_eta) + 5.711757677865804e-15 * sin(10 * u_xi) * cosh(10 * u_eta) + 1.4911177312583895e-17 * sin(12 * u_xi) * cosh(12 * u_eta)) AS y_m FROM (SELECT *, atan2(u_t, cos(u_lam)) AS u_xi, atanh(sin(u_lam) / sqrt(1 + u_t * u_t)) AS u_eta FROM (SELECT *, sinh(atanh(sin(radians(stop_lat))) - 0.08181919084262149 * atanh(0.08181919084262149 * sin(radians(stop_lat)))) AS u_t, radians(stop_lon) - -0.7853981633974483 AS u_lam FROM (SELECT DISTINCT stop_id, stop_lon, stop_lat FROM stops WHERE mode = 'municipal' AND (location_type IS NULL OR location_type = 0)))))), tw AS (SELECT way_id, v.lon, v.lat, CAST(i AS INTEGER) AS i FROM (SELECT way_id, unnest(vertices) AS v, unnest(generate_series(1, len(vertices))) AS i FROM roads WHERE tunnel IS NOT NULL AND tunnel <> 'no' AND highway IS NOT NULL AND highway NOT IN ('footway', 'pedestrian'))), twx AS (SELECT * FROM (SELECT * EXCLUDE (u_t, u_lam, u_xi, u_eta), 500000.0 + 6364902.166165086 * (u_eta + 0.0008377318206244698 * cos(2 * u_xi) * sinh(2 * u_eta) + 7.608527773572307e-07 * cos(4 * u_xi) * sinh(4 * u_eta) + 1.1976455033294527e-09 * cos(6 * u_xi) * sinh(6 * u_eta) + 2.4291706072013587e-12 * cos(8 * u_xi) * sinh(8 * u_eta) + 5.711757677865804e-15 * cos(10 * u_xi) * sinh(10 * u_eta) + 1.4911177312583895e-17 * cos(12 * u_xi) * sinh(12 * u_eta)) AS x_m, 10000000.0 + 6364902.166165086 * (u_xi + 0.0008377318206244698 * sin(2 * u_xi) * cosh(2 * u_eta) + 7.608527773572307e-07 * sin(4 * u_xi) * cosh(4 * u_eta) + 1.1976455033294527e-09 * sin(6 * u_xi) * cosh(6 * u_eta) + 2.4291706072013587e-12 * sin(8 * u_xi) * cosh(8 * u_eta) + 5.711757677865804e-15 * sin(10 * u_xi) * cosh(10 * u_eta) + 1.4911177312583895e-17 * sin(12 * u_xi) * cosh(12 * u_eta)) AS y_m FROM (SELECT *, atan2(u_t, cos(u_lam)) AS u_xi, atanh(sin(u_lam) / sqrt(1 + u_t * u_t)) AS u_eta FROM (SELECT *, sinh(atanh(sin(radians(lat))) - 0.08181919084262149 * atanh(0.08181919084262149 * sin(radians(lat)))) AS u_t, radians(lon) - -0.7853981633974483 AS u_lam FROM tw)))), me_t AS (SELECT way_id, x_m AS x1, y_m AS y1, coalesce(lead(x_m) OVER w, x_m) AS x2, coalesce(lead(y_m) OVER w, y_m) AS y2, lead(x_m) OVER w IS NULL AND count(*) OVER (PARTITION BY way_id) > 1 AS last_pt FROM twx WINDOW w AS (PARTITION BY way_id ORDER BY i)), tedges AS (SELECT way_id, x1, y1, x2, y2 FROM me_t WHERE NOT last_pt) SELECT DISTINCT stop_id FROM bs WHERE stop_id NOT IN (SELECT bs.stop_id FROM bs JOIN tedges te ON bs.x_m BETWEEN least(te.x1, te.x2) - 10 AND greatest(te.x1, te.x2) + 10 AND bs.y_m BETWEEN least(te.y1, te.y2) - 10 AND greatest(te.y1, te.y2) + 10 WHERE sqrt((bs.x_m - (te.x1 + (CASE WHEN (te.x2 - te.x1) * (te.x2 - te.x1) + (te.y2 - te.y1) * (te.y2 - te.y1) > 0 THEN least(1.0, greatest(0.0, ((bs.x_m - te.x1) * (te.x2 - te.x1) + (bs.y_m - te.y1) * (te.y2 - te.y1)) / ((te.x2 - te.x1) * (te.x2 - te.x1) + (te.y2 - te.y1) * (te.y2 - te.y1)))) ELSE 0.0 END) * (te.x2 - te.x1))) * (bs.x_m - (te.x1 + (CASE WHEN (te.x2 - te.x1) * (te.x2 - te.x1) + (te.y2 - te.y1) * (te.y2 - te.y1) > 0 THEN least(1.0, greatest(0.0, ((bs.x_m - te.x1) * (te.x2 - te.x1) + (bs.y_m - te.y1) * (te.y2 - te.y1)) / ((te.x2 - te.x1) * (te.x2 - te.x1) + (te.y2 - te.y1) * (te.y2 - te.y1)))) ELSE 0.0 END) * (te.x2 - te.x1))) + (bs.y_m - (te.y1 + (CASE WHEN (te.x2 - te.x1) * (te.x2 - te.x1) + (te.y2 - te.y1) * (te.y2 - te.y1) > 0 THEN least(1.0, greatest(0.0, ((bs.x_m - te.x1) * (te.x2 - te.x1) + (bs.y_m - te.y1) * (te.y2 - te.y1)) / ((te.x2 - te.x1) * (te.x2 - te.x1) + (te.y2 - te.y1) * (te.y2 - te.y1)))) ELSE 0.0 END) * (te.y2 - te.y1))) * (bs.y_m - (te.y1 + (CASE WHEN (te.x2 - te.x1) * (te.x2 - te.x1) + (te.y2 - te.y1) * (te.y2 - te.y1) > 0 THEN least(1.0, greatest(0.0, ((bs.x_m - te.x1) * (te.x2 - te.x1) + (bs.y_m - te.y1) * (te.y2 - te.y1)) / ((te.x2 - te.x1) * (te.x2 - te.x1) + (te.y2 - te.y1) * (te.y2 - te.y1)))) ELSE 0.0 END) * (te.y2 - te.y1)))) <= 10)
