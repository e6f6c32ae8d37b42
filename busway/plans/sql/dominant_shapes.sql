-- Most-run shapes per coach route and direction (ties kept), one trip per shape and normalised name.
-- Reference query in DuckDB SQL over the input tables registered as views under their names.
WITH wd AS (SELECT trip_id, mode, CAST(CASE WHEN e2 - s2 <= 0 OR e2 - s2 >= 86400 OR headway_secs <= 0 THEN 0 ELSE (e2 - s2) // headway_secs END AS BIGINT) AS departures FROM (SELECT *, CASE WHEN e1 < s2 THEN e1 + 86400 ELSE e1 END AS e2 FROM (SELECT *, CASE WHEN s1 < 7200 THEN s1 + 86400 ELSE s1 END AS s2 FROM (SELECT *, CASE WHEN s0 >= 86400 THEN s0 - 86400 ELSE s0 END AS s1, CASE WHEN e0 >= 86400 THEN e0 - 86400 ELSE e0 END AS e1 FROM (SELECT trip_id, mode, headway_secs, CASE WHEN regexp_full_match(trim(start_time), '[0-9]+:[0-5][0-9]:[0-5][0-9]') THEN CAST(split_part(trim(start_time), ':', 1) AS INTEGER) * 3600 + CAST(split_part(trim(start_time), ':', 2) AS INTEGER) * 60 + CAST(split_part(trim(start_time), ':', 3) AS INTEGER) END AS s0, CASE WHEN regexp_full_match(trim(end_time), '[0-9]+:[0-5][0-9]:[0-5][0-9]') THEN CAST(split_part(trim(end_time), ':', 1) AS INTEGER) * 3600 + CAST(split_part(trim(end_time), ':', 2) AS INTEGER) * 60 + CAST(split_part(trim(end_time), ':', 3) AS INTEGER) END AS e0 FROM frequencies WHERE mode = 'municipal'))))), r AS (SELECT DISTINCT route_id FROM routes WHERE route_type = 200 AND mode = 'municipal'), t AS (SELECT t.* FROM trips t WHERE t.mode = 'municipal' AND t.route_id IN (SELECT route_id FROM r) AND t.service_id IN (SELECT service_id FROM calendar WHERE mode = 'municipal' AND monday = 1)), ws AS (SELECT trip_id, sum(departures) AS d FROM wd GROUP BY trip_id), dep AS (SELECT t.*, CAST(coalesce(ws.d, 1) AS BIGINT) AS deps FROM t LEFT JOIN ws ON ws.trip_id = t.trip_id), per_shape AS (SELECT route_id, shape_id, direction_id, CAST(sum(deps) AS BIGINT) AS departures FROM dep GROUP BY ALL), best AS (SELECT * FROM per_shape QUALIFY departures = max(departures) OVER (PARTITION BY route_id, direction_id)), kept AS (SELECT dep.trip_id, dep.route_id, dep.direction_id, dep.shape_id, best.departures, dep.trip_short_name, regexp_extract(dep.trip_short_name, '[A-Z]+', 0) || regexp_extract(dep.trip_short_name, '[0-9]+', 0) AS norm_name FROM dep JOIN best ON best.route_id = dep.route_id AND best.shape_id = dep.shape_id AND best.direction_id = dep.direction_id), dom AS (SELECT * FROM kept QUALIFY row_number() OVER (PARTITION BY shape_id, norm_name ORDER BY trip_id) = 1) SELECT route_id, direction_id, shape_id, norm_name, departures, trip_id FROM dom
