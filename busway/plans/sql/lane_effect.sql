-- Segment speeds on 8 and 9 September 2025 against 10 and 11 September, weighing services as they ran afterwards.
WITH ran AS (SELECT s.corridor_id, s.segment_id, s.hour, c.service, s.dist_m, s.time_s, c.date >= DATE '2025-09-10' AS later
             FROM {{trip_segment_speed}} s JOIN {{clean_recorded_trips}} c USING (journey_id)
             WHERE s.time_s > 0 AND c.date BETWEEN DATE '2025-09-08' AND DATE '2025-09-11'),
pace AS (SELECT corridor_id, segment_id, hour, service, sum(time_s) / sum(dist_m) AS pace FROM ran WHERE NOT later
         GROUP BY ALL HAVING sum(dist_m) > 0),
later AS (SELECT corridor_id, segment_id, hour, service, sum(dist_m) AS d, sum(time_s) AS t FROM ran WHERE later
          GROUP BY ALL HAVING sum(dist_m) > 0)
SELECT corridor_id, segment_id, hour, count(*) AS services, 3.6 * sum(d) / sum(pace * d) AS before_kmh, 3.6 * sum(d) / sum(t) AS after_kmh,
       (sum(pace * d) - sum(t)) / 60 / 2 AS saved_min
FROM later JOIN pace USING (corridor_id, segment_id, hour, service) GROUP BY corridor_id, segment_id, hour
