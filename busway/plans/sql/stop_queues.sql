-- Most buses at a stop in one second, and seconds with two or more, counted second by second.
WITH trip_pings AS (SELECT m.journey_id, m.vehicle_id, m.ts, p.x_m, p.y_m, row_number() OVER (PARTITION BY m.journey_id ORDER BY m.ts) AS k
                    FROM {{match_pings_to_trips}} m JOIN {{clean_pings}} p ON p.vehicle_id = m.vehicle_id AND p.ts = m.ts),
close AS (SELECT s.stop_id, p.* FROM trip_pings p JOIN {{trips_by_stop}} t USING (journey_id)
          JOIN (SELECT DISTINCT stop_id, x_m, y_m FROM {{project_points}} WHERE mode = 'municipal') s ON s.stop_id = t.stop_id
          WHERE sqrt((p.x_m - s.x_m) ** 2 + (p.y_m - s.y_m) ** 2) <= 30),
spans AS (SELECT b.stop_id, b.vehicle_id, coalesce(a.ts, b.ts) AS t1, b.ts AS t2
          FROM close b LEFT JOIN close a ON a.journey_id = b.journey_id AND a.stop_id = b.stop_id AND a.k = b.k - 1),
seconds AS (SELECT stop_id, vehicle_id, unnest(generate_series(t1, t2, INTERVAL 1 SECOND)) AS s FROM spans),
buses AS (SELECT stop_id, s, count(DISTINCT vehicle_id) AS n FROM seconds GROUP BY ALL)
SELECT stop_id, CAST(hour(s) AS INTEGER) AS hour, max(n) AS most_at_once, count(*) FILTER (n >= 2) AS shared_s FROM buses GROUP BY ALL
