-- The 140 consecutive points of each line's shape that most planned buses a day run past.
WITH amap AS (SELECT alias, min(service) AS service FROM aliases GROUP BY alias),
lines AS (SELECT coalesce(a.service, t.trip_short_name) AS base_service, t.direction_id AS base_direction, min(t.shape_id) AS shape_id
          FROM trips t LEFT JOIN amap a ON a.alias = t.trip_short_name WHERE t.mode = 'municipal' GROUP BY ALL),
running AS (SELECT DISTINCT t.trip_id, t.mode, t.shape_id FROM trips t JOIN calendar c ON c.service_id = t.service_id AND c.mode = t.mode
            WHERE c.monday = 1 AND c.tuesday = 1 AND NOT (t.mode = 'municipal' AND t.service_id LIKE '%DESAT%')),
deps AS (SELECT DISTINCT trip_id, mode, departure_secs FROM {{expand_headways}} WHERE departure_secs IS NOT NULL),
buses AS (SELECT mode, shape_id, count(*) AS n FROM running JOIN deps USING (trip_id, mode) GROUP BY ALL),
edges AS (SELECT e.*, b.n, (x2 - x1) ** 2 + (y2 - y1) ** 2 AS l2 FROM {{shape_edges}} e JOIN buses b USING (mode, shape_id)),
points AS (SELECT shape_id, sample, x_m AS x, y_m AS y FROM {{sample_lines}} WHERE mode = 'municipal' AND shape_id IN (SELECT shape_id FROM lines)),
feet AS (SELECT p.shape_id, p.sample, x, y, e.mode, e.shape_id AS other, e.n, x1, y1, x2, y2,
                CASE WHEN l2 > 0 THEN greatest(0, least(1, ((x - x1) * (x2 - x1) + (y - y1) * (y2 - y1)) / l2)) ELSE 0 END AS t
         FROM points p JOIN edges e ON x BETWEEN least(x1, x2) - 5 AND greatest(x1, x2) + 5 AND y BETWEEN least(y1, y2) - 5 AND greatest(y1, y2) + 5),
near AS (SELECT DISTINCT shape_id, sample, mode, other, n FROM feet
         WHERE round(sqrt((x - x1 - t * (x2 - x1)) ** 2 + (y - y1 - t * (y2 - y1)) ** 2), 3) <= 4),
loads AS (SELECT p.shape_id, p.sample, coalesce(sum(n), 0) AS load, count(*) OVER (PARTITION BY p.shape_id) AS points
          FROM points p LEFT JOIN near USING (shape_id, sample) GROUP BY p.shape_id, p.sample),
stretches AS (SELECT a.shape_id, a.sample, max(b.sample) AS last, sum(b.load) AS total, count(*) AS k
              FROM loads a JOIN loads b ON b.shape_id = a.shape_id AND b.sample BETWEEN a.sample AND a.sample + 139
              GROUP BY a.shape_id, a.sample, a.points HAVING count(*) = least(140, a.points)
              QUALIFY row_number() OVER (PARTITION BY a.shape_id ORDER BY sum(b.load) DESC, a.sample) = 1)
SELECT base_service, base_direction, shape_id, CAST(sample AS INTEGER) AS start_sample, CAST(last AS INTEGER) AS end_sample,
       CAST(total / k AS DOUBLE) AS buses FROM lines JOIN stretches USING (shape_id)
