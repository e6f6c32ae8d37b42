-- Trips that run a corridor from its first to its last stop, per hour, with the median and the 90 % travel time.
WITH seq AS (SELECT * FROM {{sequence_stops}}),
close AS (SELECT s.corridor_id, s.stop_id, m.journey_id, m.ts, sqrt((p.x_m - s.x_m) ** 2 + (p.y_m - s.y_m) ** 2) AS d
          FROM {{match_pings_to_trips}} m JOIN {{clean_pings}} p ON p.vehicle_id = m.vehicle_id AND p.ts = m.ts
          JOIN {{passing_lines}} l ON l.service = m.service AND l.direction_id = m.direction_id
          JOIN seq s ON s.corridor_id = l.corridor_id AND s.stop_id = l.stop_id),
passage AS (SELECT * FROM close WHERE d <= 500 QUALIFY row_number() OVER (PARTITION BY corridor_id, stop_id, journey_id ORDER BY d, ts) = 1),
ends AS (SELECT corridor_id, arg_min(stop_id, stop_sequence) AS a, arg_max(stop_id, stop_sequence) AS b FROM seq GROUP BY corridor_id),
runs AS (SELECT corridor_id, hour(x.ts) AS hour, date_diff('second', x.ts, y.ts) AS s
         FROM ends JOIN passage x USING (corridor_id) JOIN passage y USING (corridor_id, journey_id)
         WHERE x.stop_id = a AND y.stop_id = b AND x.ts < y.ts),
lists AS (SELECT corridor_id, hour, list_sort(list(s)) AS v, count(*) AS n FROM runs GROUP BY ALL)
SELECT corridor_id, CAST(hour AS INTEGER) AS hour, n AS trips, v[(n + 1) // 2] AS median_s, v[(9 * n + 9) // 10] AS p90_s FROM lists
