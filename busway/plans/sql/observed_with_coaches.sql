-- Observed buses at corridor stops, with inferred trips in the corridors that ask for them.
WITH st AS (SELECT * FROM {{sequence_stops}}),
lines AS (SELECT st.corridor_id, st.stop_id, 'stopping' AS kind, l.service, l.direction_id, x_m, y_m
          FROM st JOIN {{stopping_lines}} l ON l.stop_id = st.stop_id AND l.mode = 'municipal'
          UNION SELECT st.corridor_id, st.stop_id, 'passing', l.service, l.direction_id, x_m, y_m
          FROM st JOIN {{passing_lines}} l ON l.stop_id = st.stop_id AND l.corridor_id = st.corridor_id),
near AS (SELECT l.corridor_id, l.stop_id, l.kind, u.journey_id, u.source, p.ts,
                sqrt((p.x_m - l.x_m) ** 2 + (p.y_m - l.y_m) ** 2) AS d
         FROM {{union_trips}} u JOIN {{clean_pings}} p
              ON p.vehicle_id = u.vehicle_id AND p.ts BETWEEN u.departure_ts AND u.arrival_ts
         JOIN lines l ON l.service = u.service AND l.direction_id = u.direction_id
         JOIN corridors c ON c.corridor_id = l.corridor_id AND (u.source = 'recorded' OR c.infer_coach_trips)),
best AS (SELECT * FROM near WHERE d <= 500
         QUALIFY row_number() OVER (PARTITION BY corridor_id, stop_id, kind, journey_id ORDER BY d, ts) = 1)
SELECT corridor_id, stop_id, kind, CAST(hour(ts) AS INTEGER) AS hour, count(*) AS passages,
       count(*) FILTER (source = 'inferred') AS coach_passages,
       CAST(round_even(count(*) / (SELECT count(DISTINCT date) FROM {{clean_recorded_trips}}), 0) AS BIGINT) AS observed
FROM best GROUP BY ALL
