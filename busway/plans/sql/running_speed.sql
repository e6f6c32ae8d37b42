-- Segment speeds per hour with and without the steps between two pings at one stop of the trip's line.
WITH close AS (SELECT m.journey_id, m.ts, s.stop_id
            FROM {{match_pings_to_trips}} m JOIN {{clean_pings}} p ON p.vehicle_id = m.vehicle_id AND p.ts = m.ts
            JOIN {{trips_by_stop}} t ON t.journey_id = m.journey_id
            JOIN {{boarding_stops}} s ON s.stop_id = t.stop_id AND s.mode = 'municipal'
            WHERE sqrt((p.x_m - s.x_m) ** 2 + (p.y_m - s.y_m) ** 2) <= 30),
steps AS (SELECT corridor_id, journey_id, ts, ts - dt_s * INTERVAL 1 SECOND AS prev_ts FROM {{ping_steps}}),
standing AS (SELECT DISTINCT s.corridor_id, s.journey_id, s.ts FROM steps s JOIN close a ON a.journey_id = s.journey_id AND a.ts = s.ts
             JOIN close b ON b.journey_id = s.journey_id AND b.ts = s.prev_ts AND b.stop_id = a.stop_id),
pieces AS (SELECT p.*, d.ts IS NOT NULL AS dwelling FROM {{allocate_steps}} p
           LEFT JOIN standing d ON d.corridor_id = p.corridor_id AND d.journey_id = p.journey_id AND d.ts = p.ts),
per_trip AS (SELECT corridor_id, segment_id, journey_id, sum(dist_m) FILTER (NOT dwelling) AS d, sum(time_s) FILTER (NOT dwelling) AS t,
                 coalesce(sum(time_s) FILTER (dwelling), 0) AS stand FROM pieces GROUP BY ALL),
run AS (SELECT corridor_id, segment_id, h.hour, sum(stand) AS dwell_s, sum(CASE WHEN t.t <> 0 THEN t.d END) AS d,
               sum(CASE WHEN t.t <> 0 THEN t.d / t.t * 3.6 * t.d END) AS vd
        FROM per_trip t JOIN {{trip_segment_speed}} h USING (corridor_id, segment_id, journey_id) GROUP BY ALL)
SELECT corridor_id, segment_id, hour, speed_kmh, CASE WHEN d <> 0 THEN round_even(vd / d, 2) END AS running_kmh, dwell_s, samples
FROM {{segment_hourly_speed}} JOIN run USING (corridor_id, segment_id, hour)
