-- Bus minutes lost a day per segment and hour, against the segment's fastest well-sampled hour.
WITH sh AS (SELECT *, max(samples) OVER (PARTITION BY corridor_id, segment_id) AS most FROM {{segment_hourly_speed}}),
free AS (SELECT corridor_id, segment_id, max(speed_kmh) AS free_kmh FROM sh WHERE samples > 0.1 * most
         GROUP BY ALL HAVING max(speed_kmh) > 0),
days AS (SELECT count(DISTINCT date) AS n FROM {{clean_recorded_trips}})
SELECT corridor_id, segment_id, hour, count(*) AS trips, free_kmh,
       greatest(0, sum(time_s) - 3.6 * sum(dist_m) / free_kmh) / 60 / (SELECT n FROM days) AS lost_min
FROM {{trip_segment_speed}} JOIN free USING (corridor_id, segment_id) WHERE time_s > 0
GROUP BY corridor_id, segment_id, hour, free_kmh
