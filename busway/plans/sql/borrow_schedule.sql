-- Times of each planned passing line at each corridor stop, copied from the nearest corridor stop the line calls at.
-- Reference query in DuckDB SQL over the input tables registered as views under their names.
WITH amap AS (SELECT alias, min(service) AS service FROM aliases GROUP BY alias), se AS (SELECT shape_id, mode, CAST(row_number() OVER w AS INTEGER) AS seq, x_m AS x1, y_m AS y1, lead(x_m) OVER w AS x2, lead(y_m) OVER w AS y2 FROM (SELECT * EXCLUDE (u_t, u_lam, u_xi, u_eta), 500000.0 + 6364902.166165086 * (u_eta + 0.0008377318206244698 * cos(2 * u_xi) * sinh(2 * u_eta) + 7.608527773572307e-07 * cos(4 * u_xi) * sinh(4 * u_eta) + 1.1976455033294527e-09 * cos(6 * u_xi) * sinh(6 * u_eta) + 2.4291706072013587e-12 * cos(8 * u_xi) * sinh(8 * u_eta) + 5.711757677865804e-15 * cos(10 * u_xi) * sinh(10 * u_eta) + 1.4911177312583895e-17 * cos(12 * u_xi) * sinh(12 * u_eta)) AS x_m, 10000000.0 + 6364902.166165086 * (u_xi + 0.0008377318206244698 * sin(2 * u_xi) * cosh(2 * u_eta) + 7.608527773572307e-07 * sin(4 * u_xi) * cosh(4 * u_eta) + 1.1976455033294527e-09 * sin(6 * u_xi) * cosh(6 * u_eta) + 2.4291706072013587e-12 * sin(8 * u_xi) * cosh(8 * u_eta) + 5.711757677865804e-15 * sin(10 * u_xi) * cosh(10 * u_eta) + 1.4911177312583895e-17 * sin(12 * u_xi) * cosh(12 * u_eta)) AS y_m FROM (SELECT *, atan2(u_t, cos(u_lam)) AS u_xi, atanh(sin(u_lam) / sqrt(1 + u_t * u_t)) AS u_eta FROM (SELECT *, sinh(atanh(sin(radians(shape_pt_lat))) - 0.08181919084262149 * atanh(0.08181919084262149 * sin(radians(shape_pt_lat)))) AS u_t, radians(shape_pt_lon) - -0.7853981633974483 AS u_lam FROM (SELECT DISTINCT * FROM shapes)))) WINDOW w AS (PARTITION BY shape_id, mode ORDER BY shape_pt_sequence)), sl2 AS (SELECT *, sqrt((x2 - x1) * (x2 - x1) + (y2 - y1) * (y2 - y1)) AS length_m FROM se WHERE x2 IS NOT NULL), e AS (SELECT *, coalesce(sum(length_m) OVER (PARTITION BY shape_id, mode ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0) AS start_m FROM sl2), L AS (SELECT shape_id, mode, sum(length_m) AS L, arg_max(x2, seq) AS lx, arg_max(y2, seq) AS ly FROM e GROUP BY shape_id, mode), n AS (SELECT *, CAST(round_even(L / 50.0, 0) AS INTEGER) AS n FROM L), s AS (SELECT shape_id, mode, L, lx, ly, CAST(i AS INTEGER) AS sample, (i - 0.5) * L / n AS along_m FROM n, LATERAL (SELECT unnest(generate_series(1, n)) AS i) WHERE n >= 1), inner_pts AS (SELECT s.shape_id, s.mode, s.sample, s.along_m, e.x1 + (s.along_m - e.start_m) / e.length_m * (e.x2 - e.x1) AS x_m, e.y1 + (s.along_m - e.start_m) / e.length_m * (e.y2 - e.y1) AS y_m FROM s JOIN e ON e.shape_id = s.shape_id AND e.mode = s.mode AND e.length_m > 0 AND s.along_m >= e.start_m AND s.along_m < e.start_m + e.length_m WHERE s.along_m < s.L), smp AS (SELECT * FROM inner_pts UNION ALL SELECT shape_id, mode, sample, along_m, lx, ly FROM s WHERE along_m >= L), tb AS (SELECT coalesce(a.service, t.trip_short_name) AS service, t.direction_id, t.shape_id FROM trips t LEFT JOIN amap a ON a.alias = t.trip_short_name WHERE t.mode = 'municipal'), base AS (SELECT c.corridor_id, min(tb.shape_id) AS shape_id FROM corridors c JOIN tb ON tb.service = c.base_service AND tb.direction_id = c.base_direction GROUP BY c.corridor_id), cuts AS (SELECT c.corridor_id, b.shape_id, sa.along_m AS a, sa.x_m AS a_x, sa.y_m AS a_y, sb.along_m AS b, sb.x_m AS b_x, sb.y_m AS b_y FROM corridors c JOIN base b ON b.corridor_id = c.corridor_id JOIN smp sa ON sa.shape_id = b.shape_id AND sa.mode = 'municipal' AND sa.sample = c.start_sample JOIN smp sb ON sb.shape_id = b.shape_id AND sb.mode = 'municipal' AND sb.sample = c.end_sample), verts AS (SELECT shape_id, seq AS k, start_m AS pos, x1 AS x_m, y1 AS y_m FROM e WHERE mode = 'municipal' UNION ALL SELECT shape_id, max(seq) + 1, sum(length_m), arg_max(x2, seq), arg_max(y2, seq) FROM e WHERE mode = 'municipal' GROUP BY shape_id), axv AS (SELECT corridor_id, -1.0 AS ord, 0.0 AS pos, a_x AS x_m, a_y AS y_m FROM cuts UNION ALL SELECT cuts.corridor_id, CAST(v.k AS DOUBLE), v.pos - cuts.a, v.x_m, v.y_m FROM cuts JOIN verts v ON v.shape_id = cuts.shape_id AND v.pos > cuts.a AND v.pos < cuts.b UNION ALL SELECT corridor_id, 1e18, b - a, b_x, b_y FROM cuts), axe AS (SELECT * FROM (SELECT corridor_id, ord, pos AS start_m, x_m AS x1, y_m AS y1, lead(x_m) OVER w AS x2, lead(y_m) OVER w AS y2 FROM axv WINDOW w AS (PARTITION BY corridor_id ORDER BY ord)) WHERE x2 IS NOT NULL), bs AS (SELECT * FROM (SELECT * EXCLUDE (u_t, u_lam, u_xi, u_eta), 500000.0 + 6364902.166165086 * (u_eta + 0.0008377318206244698 * cos(2 * u_xi) * sinh(2 * u_eta) + 7.608527773572307e-07 * cos(4 * u_xi) * sinh(4 * u_eta) + 1.1976455033294527e-09 * cos(6 * u_xi) * sinh(6 * u_eta) + 2.4291706072013587e-12 * cos(8 * u_xi) * sinh(8 * u_eta) + 5.711757677865804e-15 * cos(10 * u_xi) * sinh(10 * u_eta) + 1.4911177312583895e-17 * cos(12 * u_xi) * sinh(12 * u_eta)) AS x_m, 10000000.0 + 6364902.166165086 * (u_xi + 0.0008377318206244698 * sin(2 * u_xi) * cosh(2 * u_eta) + 7.608527773572307e-07 * sin(4 * u_xi) * cosh(4 * u_eta) + 1.1976455033294527e-09 * sin(6 * u_xi) * cosh(6 * u_eta) + 2.4291706072013587e-12 * sin(8 * u_xi) * cosh(8 * u_eta) + 5.711757677865804e-15 * sin(10 * u_xi) * cosh(10 * u_eta) + 1.4911177312583895e-17 * sin(12 * u_xi) * cosh(12 * u_eta)) AS y_m FROM (SELECT *, atan2(u_t, cos(u_lam)) AS u_xi, atanh(sin(u_lam) / sqrt(1 + u_t * u_t)) AS u_eta FROM (SELECT *, sinh(atanh(sin(radians(stop_lat))) - 0.08181919084262149 * atanh(0.08181919084262149 * sin(radians(stop_lat)))) AS u_t, radians(stop_lon) - -0.7853981633974483 AS u_lam FROM (SELECT DISTINCT stop_id, stop_lon, stop_lat FROM stops WHERE mode = 'municipal' AND (location_type IS NULL OR location_type = 0)))))), axl AS (SELECT *, sqrt((x2 - x1) * (x2 - x1) + (y2 - y1) * (y2 - y1)) AS len, row_number() OVER (PARTITION BY corridor_id ORDER BY ord) AS edge FROM axe), axlen AS (SELECT corridor_id, max(pos) AS L FROM axv GROUP BY corridor_id), pairs AS (SELECT axl.corridor_id, bs.stop_id, bs.x_m AS px, bs.y_m AS py, axl.edge, axl.start_m, axl.len, axl.x1, axl.y1, axl.x2, axl.y2, CASE WHEN axl.len > 0 THEN least(1.0, greatest(0.0, ((bs.x_m - axl.x1) * (axl.x2 - axl.x1) + (bs.y_m - axl.y1) * (axl.y2 - axl.y1)) / (axl.len * axl.len))) ELSE 0.0 END AS t FROM axl JOIN bs ON bs.x_m BETWEEN least(axl.x1, axl.x2) - 30 AND greatest(axl.x1, axl.x2) + 30 AND bs.y_m BETWEEN least(axl.y1, axl.y2) - 30 AND greatest(axl.y1, axl.y2) + 30), feet AS (SELECT *, x1 + t * (x2 - x1) AS fx, y1 + t * (y2 - y1) AS fy, start_m + t * len AS along FROM pairs), dd AS (SELECT *, sqrt((px - fx) * (px - fx) + (py - fy) * (py - fy)) AS dist FROM feet WHERE sqrt((px - fx) * (px - fx) + (py - fy) * (py - fy)) <= 30), sl AS (SELECT DISTINCT st.stop_id, coalesce(a.service, t.trip_short_name) AS service, t.direction_id FROM stop_times st JOIN trips t ON t.trip_id = st.trip_id AND t.mode = st.mode LEFT JOIN amap a ON a.alias = t.trip_short_name WHERE st.mode = 'municipal'), msn AS (SELECT * FROM (SELECT * EXCLUDE (u_t, u_lam, u_xi, u_eta), 500000.0 + 6364902.166165086 * (u_eta + 0.0008377318206244698 * cos(2 * u_xi) * sinh(2 * u_eta) + 7.608527773572307e-07 * cos(4 * u_xi) * sinh(4 * u_eta) + 1.1976455033294527e-09 * cos(6 * u_xi) * sinh(6 * u_eta) + 2.4291706072013587e-12 * cos(8 * u_xi) * sinh(8 * u_eta) + 5.711757677865804e-15 * cos(10 * u_xi) * sinh(10 * u_eta) + 1.4911177312583895e-17 * cos(12 * u_xi) * sinh(12 * u_eta)) AS x_m, 10000000.0 + 6364902.166165086 * (u_xi + 0.0008377318206244698 * sin(2 * u_xi) * cosh(2 * u_eta) + 7.608527773572307e-07 * sin(4 * u_xi) * cosh(4 * u_eta) + 1.1976455033294527e-09 * sin(6 * u_xi) * cosh(6 * u_eta) + 2.4291706072013587e-12 * sin(8 * u_xi) * cosh(8 * u_eta) + 5.711757677865804e-15 * sin(10 * u_xi) * cosh(10 * u_eta) + 1.4911177312583895e-17 * sin(12 * u_xi) * cosh(12 * u_eta)) AS y_m FROM (SELECT *, atan2(u_t, cos(u_lam)) AS u_xi, atanh(sin(u_lam) / sqrt(1 + u_t * u_t)) AS u_eta FROM (SELECT *, sinh(atanh(sin(radians(stop_lat))) - 0.08181919084262149 * atanh(0.08181919084262149 * sin(radians(stop_lat)))) AS u_t, radians(stop_lon) - -0.7853981633974483 AS u_lam FROM (SELECT DISTINCT stop_id, stop_name, stop_lon, stop_lat FROM stops WHERE mode = 'municipal'))))), near AS (SELECT DISTINCT corridor_id, stop_id FROM dd), tm AS (SELECT t.trip_id, coalesce(a.service, t.trip_short_name) AS service, t.direction_id FROM trips t LEFT JOIN amap a ON a.alias = t.trip_short_name WHERE t.mode = 'municipal'), ft AS (SELECT service, direction_id, min(trip_id) AS trip_id FROM tm GROUP BY service, direction_id), base_trip AS (SELECT c.corridor_id, ft.trip_id FROM corridors c JOIN ft ON ft.service = c.base_service AND ft.direction_id = c.base_direction), base_stops AS (SELECT DISTINCT bt.corridor_id, st.stop_id FROM base_trip bt JOIN stop_times st ON st.trip_id = bt.trip_id AND st.mode = 'municipal'), refined AS (SELECT n.corridor_id, n.stop_id FROM near n JOIN corridors c ON c.corridor_id = n.corridor_id WHERE (coalesce(c.selective, false) OR EXISTS (SELECT 1 FROM base_stops b WHERE b.corridor_id = n.corridor_id AND b.stop_id = n.stop_id)) AND NOT coalesce(list_contains(c.excluded_stops, n.stop_id), false)), cand AS (SELECT r.corridor_id, r.stop_id, sl.service, sl.direction_id FROM refined r JOIN sl ON sl.stop_id = r.stop_id), cnt AS (SELECT corridor_id, service, direction_id, count(DISTINCT stop_id) AS n FROM cand GROUP BY ALL), ranked AS (SELECT cand.*, cnt.n, cand.service || '_' || CAST(cand.direction_id AS VARCHAR) AS code FROM cand JOIN cnt ON cnt.corridor_id = cand.corridor_id AND cnt.service = cand.service AND cnt.direction_id = cand.direction_id), cover AS (SELECT DISTINCT corridor_id, service, direction_id, n AS n_stops FROM (SELECT * FROM ranked QUALIFY row_number() OVER (PARTITION BY corridor_id, stop_id ORDER BY n DESC, code) = 1)), cov_trips AS (SELECT cv.corridor_id, ft.trip_id FROM cover cv JOIN ft ON ft.service = cv.service AND ft.direction_id = cv.direction_id), calls AS (SELECT DISTINCT ct.corridor_id, st.stop_id FROM cov_trips ct JOIN stop_times st ON st.trip_id = ct.trip_id AND st.mode = 'municipal'), covered AS (SELECT r.corridor_id, r.stop_id FROM refined r SEMI JOIN calls ON calls.corridor_id = r.corridor_id AND calls.stop_id = r.stop_id LEFT JOIN msn ON msn.stop_id = r.stop_id WHERE NOT coalesce(contains(msn.stop_name, 'Ponto Final'), false)), parts AS (SELECT *, CAST(greatest(ceil(len / 10.0), 1) AS INTEGER) AS p FROM axl), dpts AS (SELECT corridor_id, edge, k, x1 + k / p * (x2 - x1) AS x_m, y1 + k / p * (y2 - y1) AS y_m FROM parts, LATERAL (SELECT unnest(generate_series(0, p - 1)) AS k) UNION ALL SELECT corridor_id, max(edge) + 1, 0, arg_max(x2, edge), arg_max(y2, edge) FROM axl GROUP BY corridor_id), dense AS (SELECT corridor_id, CAST(row_number() OVER (PARTITION BY corridor_id ORDER BY edge, k) AS INTEGER) AS vertex, x_m, y_m FROM dpts), nv AS (SELECT cv.corridor_id, cv.stop_id, m.stop_name, m.x_m, m.y_m, d.vertex, sqrt((m.x_m - d.x_m) * (m.x_m - d.x_m) + (m.y_m - d.y_m) * (m.y_m - d.y_m)) AS dist FROM covered cv JOIN msn m ON m.stop_id = cv.stop_id JOIN dense d ON d.corridor_id = cv.corridor_id AND d.x_m BETWEEN m.x_m - 50 AND m.x_m + 50 AND d.y_m BETWEEN m.y_m - 50 AND m.y_m + 50), seq AS (SELECT corridor_id, stop_id, stop_name, vertex, x_m, y_m FROM nv QUALIFY row_number() OVER (PARTITION BY corridor_id, stop_id ORDER BY dist, vertex) = 1), sq AS (SELECT corridor_id, stop_id, x_m, y_m FROM seq), snapped AS (SELECT corridor_id, stop_id, CASE WHEN dist = 0 THEN px ELSE fx END AS fx2, CASE WHEN dist = 0 THEN py ELSE fy END AS fy2 FROM dd QUALIFY row_number() OVER (PARTITION BY corridor_id, stop_id ORDER BY dist, edge) = 1), sfeet AS (SELECT sq.corridor_id, sq.stop_id, sn.fx2 AS fx, sn.fy2 AS fy FROM sq JOIN snapped sn ON sn.corridor_id = sq.corridor_id AND sn.stop_id = sq.stop_id), lab AS (SELECT t.shape_id, coalesce(a.service, t.trip_short_name) AS service, t.direction_id FROM trips t LEFT JOIN amap a ON a.alias = t.trip_short_name WHERE t.mode = 'municipal' QUALIFY row_number() OVER (PARTITION BY t.shape_id ORDER BY t.trip_id) = 1), me AS (SELECT shape_id, x1, y1, x2, y2 FROM sl2 WHERE mode = 'municipal'), tall AS (SELECT t.trip_id, t.mode, t.shape_id, coalesce(a.service, t.trip_short_name) AS service, t.direction_id FROM trips t LEFT JOIN amap a ON a.alias = t.trip_short_name), ea AS (SELECT shape_id, mode, x1, y1, x2, y2 FROM sl2), nshape AS (SELECT DISTINCT sf.corridor_id, sf.stop_id, me.shape_id, me.mode FROM sfeet sf JOIN ea me ON sf.fx BETWEEN least(me.x1, me.x2) - 4 AND greatest(me.x1, me.x2) + 4 AND sf.fy BETWEEN least(me.y1, me.y2) - 4 AND greatest(me.y1, me.y2) + 4 WHERE sqrt((sf.fx - (me.x1 + (CASE WHEN (me.x2 - me.x1) * (me.x2 - me.x1) + (me.y2 - me.y1) * (me.y2 - me.y1) > 0 THEN least(1.0, greatest(0.0, ((sf.fx - me.x1) * (me.x2 - me.x1) + (sf.fy - me.y1) * (me.y2 - me.y1)) / ((me.x2 - me.x1) * (me.x2 - me.x1) + (me.y2 - me.y1) * (me.y2 - me.y1)))) ELSE 0.0 END) * (me.x2 - me.x1))) * (sf.fx - (me.x1 + (CASE WHEN (me.x2 - me.x1) * (me.x2 - me.x1) + (me.y2 - me.y1) * (me.y2 - me.y1) > 0 THEN least(1.0, greatest(0.0, ((sf.fx - me.x1) * (me.x2 - me.x1) + (sf.fy - me.y1) * (me.y2 - me.y1)) / ((me.x2 - me.x1) * (me.x2 - me.x1) + (me.y2 - me.y1) * (me.y2 - me.y1)))) ELSE 0.0 END) * (me.x2 - me.x1))) + (sf.fy - (me.y1 + (CASE WHEN (me.x2 - me.x1) * (me.x2 - me.x1) + (me.y2 - me.y1) * (me.y2 - me.y1) > 0 THEN least(1.0, greatest(0.0, ((sf.fx - me.x1) * (me.x2 - me.x1) + (sf.fy - me.y1) * (me.y2 - me.y1)) / ((me.x2 - me.x1) * (me.x2 - me.x1) + (me.y2 - me.y1) * (me.y2 - me.y1)))) ELSE 0.0 END) * (me.y2 - me.y1))) * (sf.fy - (me.y1 + (CASE WHEN (me.x2 - me.x1) * (me.x2 - me.x1) + (me.y2 - me.y1) * (me.y2 - me.y1) > 0 THEN least(1.0, greatest(0.0, ((sf.fx - me.x1) * (me.x2 - me.x1) + (sf.fy - me.y1) * (me.y2 - me.y1)) / ((me.x2 - me.x1) * (me.x2 - me.x1) + (me.y2 - me.y1) * (me.y2 - me.y1)))) ELSE 0.0 END) * (me.y2 - me.y1)))) <= 4), pcalls AS (SELECT DISTINCT sq.corridor_id, st.trip_id, st.mode, st.stop_id AS call_stop FROM stop_times st JOIN sq ON sq.stop_id = st.stop_id), ctrips AS (SELECT DISTINCT corridor_id, trip_id, mode FROM pcalls), lines AS (SELECT DISTINCT ns.corridor_id, ns.stop_id, ns.mode, tall.service, tall.direction_id FROM nshape ns JOIN tall ON tall.shape_id = ns.shape_id AND tall.mode = ns.mode SEMI JOIN ctrips ON ctrips.corridor_id = ns.corridor_id AND ctrips.trip_id = tall.trip_id AND ctrips.mode = tall.mode), lcalls AS (SELECT DISTINCT c.corridor_id, c.mode, tall.service, tall.direction_id, c.call_stop FROM pcalls c JOIN tall ON tall.trip_id = c.trip_id AND tall.mode = c.mode), pcand AS (SELECT l.corridor_id, l.stop_id, l.mode, l.service, l.direction_id, lc.call_stop, floor(sqrt((a.x_m - b.x_m) * (a.x_m - b.x_m) + (a.y_m - b.y_m) * (a.y_m - b.y_m))) AS d FROM lines l JOIN lcalls lc ON lc.corridor_id = l.corridor_id AND lc.mode = l.mode AND lc.service = l.service AND lc.direction_id = l.direction_id JOIN sq a ON a.corridor_id = l.corridor_id AND a.stop_id = l.stop_id JOIN sq b ON b.corridor_id = lc.corridor_id AND b.stop_id = lc.call_stop), proxy AS (SELECT corridor_id, stop_id, mode, service, direction_id, call_stop AS proxy_stop_id FROM pcand QUALIFY row_number() OVER (PARTITION BY corridor_id, stop_id, mode, service, direction_id ORDER BY call_stop <> stop_id, d, call_stop) = 1), borrowed AS (SELECT p.corridor_id, p.stop_id, p.mode, tall.trip_id, p.proxy_stop_id, st.arrival_time FROM proxy p JOIN tall ON tall.mode = p.mode AND tall.service = p.service AND tall.direction_id = p.direction_id JOIN stop_times st ON st.trip_id = tall.trip_id AND st.mode = tall.mode AND st.stop_id = p.proxy_stop_id) SELECT corridor_id, stop_id, mode, trip_id, proxy_stop_id, arrival_time FROM borrowed
