-- Planar length of every shape.
-- Reference query in DuckDB SQL over the input tables registered as views under their names.
WITH se AS (SELECT shape_id, mode, CAST(row_number() OVER w AS INTEGER) AS seq, x_m AS x1, y_m AS y1, lead(x_m) OVER w AS x2, lead(y_m) OVER w AS y2 FROM (SELECT * EXCLUDE (u_t, u_lam, u_xi, u_eta), 500000.0 + 6364902.166165086 * (u_eta + 0.0008377318206244698 * cos(2 * u_xi) * sinh(2 * u_eta) + 7.608527773572307e-07 * cos(4 * u_xi) * sinh(4 * u_eta) + 1.1976455033294527e-09 * cos(6 * u_xi) * sinh(6 * u_eta) + 2.4291706072013587e-12 * cos(8 * u_xi) * sinh(8 * u_eta) + 5.711757677865804e-15 * cos(10 * u_xi) * sinh(10 * u_eta) + 1.4911177312583895e-17 * cos(12 * u_xi) * sinh(12 * u_eta)) AS x_m, 10000000.0 + 6364902.166165086 * (u_xi + 0.0008377318206244698 * sin(2 * u_xi) * cosh(2 * u_eta) + 7.608527773572307e-07 * sin(4 * u_xi) * cosh(4 * u_eta) + 1.1976455033294527e-09 * sin(6 * u_xi) * cosh(6 * u_eta) + 2.4291706072013587e-12 * sin(8 * u_xi) * cosh(8 * u_eta) + 5.711757677865804e-15 * sin(10 * u_xi) * cosh(10 * u_eta) + 1.4911177312583895e-17 * sin(12 * u_xi) * cosh(12 * u_eta)) AS y_m FROM (SELECT *, atan2(u_t, cos(u_lam)) AS u_xi, atanh(sin(u_lam) / sqrt(1 + u_t * u_t)) AS u_eta FROM (SELECT *, sinh(atanh(sin(radians(shape_pt_lat))) - 0.08181919084262149 * atanh(0.08181919084262149 * sin(radians(shape_pt_lat)))) AS u_t, radians(shape_pt_lon) - -0.7853981633974483 AS u_lam FROM (SELECT DISTINCT * FROM shapes)))) WINDOW w AS (PARTITION BY shape_id, mode ORDER BY shape_pt_sequence)), sl2 AS (SELECT *, sqrt((x2 - x1) * (x2 - x1) + (y2 - y1) * (y2 - y1)) AS length_m FROM se WHERE x2 IS NOT NULL), k AS (SELECT DISTINCT shape_id, mode FROM shapes), L AS (SELECT shape_id, mode, sum(length_m) AS length_m FROM sl2 GROUP BY ALL) SELECT k.shape_id, k.mode, coalesce(L.length_m, 0.0) AS length_m, CAST(floor(coalesce(L.length_m, 0.0)) AS BIGINT) AS length_int FROM k LEFT JOIN L ON L.shape_id = k.shape_id AND L.mode = k.mode
