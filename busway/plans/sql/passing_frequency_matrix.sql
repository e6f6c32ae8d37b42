-- Observed passing frequency of every hour and stop that have rows in their corridor.
WITH f AS (SELECT * FROM {{observed_passing_frequency}})
SELECT h.corridor_id, h.hour, s.stop_id, f.observed
FROM (SELECT DISTINCT corridor_id, hour FROM f) h JOIN (SELECT DISTINCT corridor_id, stop_id FROM f) s USING (corridor_id)
LEFT JOIN f ON f.corridor_id = h.corridor_id AND f.hour = h.hour AND f.stop_id = s.stop_id
