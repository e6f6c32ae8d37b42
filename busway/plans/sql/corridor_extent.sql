-- Bounding box of each corridor's axis cut between its two samples, plain and padded by 500 m.
-- Reference query in DuckDB SQL over the input tables registered as views under their names.
WITH amap AS (SELECT alias, min(service) AS service FROM aliases GROUP BY alias), se AS (SELECT shape_id, mode, CAST(row_number() OVER w AS INTEGER) AS seq, x_m AS x1, y_m AS y1, lead(x_m) OVER w AS x2, lead(y_m) OVER w AS y2 FROM (SELECT * EXCLUDE (u_t, u_lam, u_xi, u_eta), 500000.0 + 6364902.166165086 * (u_eta + 0.0008377318206244698 * cos(2 * u_xi) * sinh(2 * u_eta) + 7.608527773572307e-07 * cos(4 * u_xi) * sinh(4 * u_eta) + 1.1976455033294527e-09 * cos(6 * u_xi) * sinh(6 * u_eta) + 2.4291706072013587e-12 * cos(8 * u_xi) * sinh(8 * u_eta) + 5.711757677865804e-15 * cos(10 * u_xi) * sinh(10 * u_eta) + 1.4911177312583895e-17 * cos(12 * u_xi) * sinh(12 * u_eta)) AS x_m, 10000000.0 + 6364902.166165086 * (u_xi + 0.0008377318206244698 * sin(2 * u_xi) * cosh(2 * u_eta) + 7.608527773572307e-07 * sin(4 * u_xi) * cosh(4 * u_eta) + 1.1976455033294527e-09 * sin(6 * u_xi) * cosh(6 * u_eta) + 2.4291706072013587e-12 * sin(8 * u_xi) * cosh(8 * u_eta) + 5.711757677865804e-15 * sin(10 * u_xi) * cosh(10 * u_eta) + 1.4911177312583895e-17 * sin(12 * u_xi) * cosh(12 * u_eta)) AS y_m FROM (SELECT *, atan2(u_t, cos(u_lam)) AS u_xi, atanh(sin(u_lam) / sqrt(1 + u_t * u_t)) AS u_eta FROM (SELECT *, sinh(atanh(sin(radians(shape_pt_lat))) - 0.08181919084262149 * atanh(0.08181919084262149 * sin(radians(shape_pt_lat)))) AS u_t, radians(shape_pt_lon) - -0.7853981633974483 AS u_lam FROM (SELECT DISTINCT * FROM shapes)))) WINDOW w AS (PARTITION BY shape_id, mode ORDER BY shape_pt_sequence)), sl2 AS (SELECT *, sqrt((x2 - x1) * (x2 - x1) + (y2 - y1) * (y2 - y1)) AS length_m FROM se WHERE x2 IS NOT NULL), e AS (SELECT *, coalesce(sum(length_m) OVER (PARTITION BY shape_id, mode ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0) AS start_m FROM sl2), L AS (SELECT shape_id, mode, sum(length_m) AS L, arg_max(x2, seq) AS lx, arg_max(y2, seq) AS ly FROM e GROUP BY shape_id, mode), n AS (SELECT *, CAST(round_even(L / 50.0, 0) AS INTEGER) AS n FROM L), s AS (SELECT shape_id, mode, L, lx, ly, CAST(i AS INTEGER) AS sample, (i - 0.5) * L / n AS along_m FROM n, LATERAL (SELECT unnest(generate_series(1, n)) AS i) WHERE n >= 1), inner_pts AS (SELECT s.shape_id, s.mode, s.sample, s.along_m, e.x1 + (s.along_m - e.start_m) / e.length_m * (e.x2 - e.x1) AS x_m, e.y1 + (s.along_m - e.start_m) / e.length_m * (e.y2 - e.y1) AS y_m FROM s JOIN e ON e.shape_id = s.shape_id AND e.mode = s.mode AND e.length_m > 0 AND s.along_m >= e.start_m AND s.along_m < e.start_m + e.length_m WHERE s.along_m < s.L), smp AS (SELECT * FROM inner_pts UNION ALL SELECT shape_id, mode, sample, along_m, lx, ly FROM s WHERE along_m >= L), tb AS (SELECT coalesce(a.service, t.trip_short_name) AS service, t.direction_id, t.shape_id FROM trips t LEFT JOIN amap a ON a.alias = t.trip_short_name WHERE t.mode = 'municipal'), base AS (SELECT c.corridor_id, min(tb.shape_id) AS shape_id FROM corridors c JOIN tb ON tb.service = c.base_service AND tb.direction_id = c.base_direction GROUP BY c.corridor_id), cuts AS (SELECT c.corridor_id, b.shape_id, sa.along_m AS a, sa.x_m AS a_x, sa.y_m AS a_y, sb.along_m AS b, sb.x_m AS b_x, sb.y_m AS b_y FROM corridors c JOIN base b ON b.corridor_id = c.corridor_id JOIN smp sa ON sa.shape_id = b.shape_id AND sa.mode = 'municipal' AND sa.sample = c.start_sample JOIN smp sb ON sb.shape_id = b.shape_id AND sb.mode = 'municipal' AND sb.sample = c.end_sample), verts AS (SELECT shape_id, seq AS k, start_m AS pos, x1 AS x_m, y1 AS y_m FROM e WHERE mode = 'municipal' UNION ALL SELECT shape_id, max(seq) + 1, sum(length_m), arg_max(x2, seq), arg_max(y2, seq) FROM e WHERE mode = 'municipal' GROUP BY shape_id), axv AS (SELECT corridor_id, -1.0 AS ord, 0.0 AS pos, a_x AS x_m, a_y AS y_m FROM cuts UNION ALL SELECT cuts.corridor_id, CAST(v.k AS DOUBLE), v.pos - cuts.a, v.x_m, v.y_m FROM cuts JOIN verts v ON v.shape_id = cuts.shape_id AND v.pos > cuts.a AND v.pos < cuts.b UNION ALL SELECT corridor_id, 1e18, b - a, b_x, b_y FROM cuts), axe AS (SELECT * FROM (SELECT corridor_id, ord, pos AS start_m, x_m AS x1, y_m AS y1, lead(x_m) OVER w AS x2, lead(y_m) OVER w AS y2 FROM axv WINDOW w AS (PARTITION BY corridor_id ORDER BY ord)) WHERE x2 IS NOT NULL) SELECT corridor_id, min(x_m) AS min_x, min(y_m) AS min_y, max(x_m) AS max_x, max(y_m) AS max_y, min(x_m) - 500.0 AS pad_min_x, min(y_m) - 500.0 AS pad_min_y, max(x_m) + 500.0 AS pad_max_x, max(y_m) + 500.0 AS pad_max_y FROM axv GROUP BY corridor_id
