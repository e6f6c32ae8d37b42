-- Planned buses stopping at and passing each corridor stop per mode and hour.
SELECT corridor_id, stop_id, mode, hour, coalesce(s.planned, 0) AS stopping, coalesce(p.planned, 0) AS passing
FROM (SELECT corridor_id, f.* FROM {{planned_stop_frequency}} f JOIN {{sequence_stops}} q USING (stop_id)) s
FULL JOIN {{planned_passing}} p USING (corridor_id, stop_id, mode, hour)
