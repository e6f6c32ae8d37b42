-- Planned departures and recorded trips per municipal bus line and date.
WITH amap AS (SELECT alias, min(service) AS service FROM aliases GROUP BY alias),
t AS (SELECT DISTINCT t.trip_id, t.service_id, coalesce(a.service, t.trip_short_name) AS service, t.direction_id
      FROM trips t JOIN routes r ON r.route_id = t.route_id AND r.mode = t.mode LEFT JOIN amap a ON a.alias = t.trip_short_name
      WHERE t.mode = 'municipal' AND r.route_type = 700),
ct AS (SELECT * FROM {{clean_recorded_trips}}),
days AS (SELECT DISTINCT date FROM ct),
service_days AS (SELECT date AS day FROM days UNION SELECT CAST(date - INTERVAL 1 DAY AS DATE) FROM days),
running AS (SELECT DISTINCT day, service_id FROM service_days, calendar c WHERE c.mode = 'municipal'
            AND service_id NOT LIKE '%DESAT%'
            AND [monday, tuesday, wednesday, thursday, friday, saturday, sunday][isodow(day)] = 1),
deps AS (SELECT DISTINCT trip_id, departure_secs FROM {{expand_headways}} WHERE mode = 'municipal' AND departure_secs IS NOT NULL),
plan AS (SELECT CAST(day + CASE WHEN departure_secs >= 86400 THEN INTERVAL 1 DAY ELSE INTERVAL 0 DAY END AS DATE) AS date, service,
                direction_id, count(*) AS planned
         FROM running JOIN t USING (service_id) JOIN deps USING (trip_id) GROUP BY ALL),
ran AS (SELECT date, service, direction_id, count(*) AS recorded FROM ct
        WHERE (service, direction_id) IN (SELECT (service, direction_id) FROM t) GROUP BY ALL)
SELECT date, service, direction_id, coalesce(planned, 0) AS planned, coalesce(recorded, 0) AS recorded,
       CASE WHEN planned > 0 THEN 100.0 * coalesce(recorded, 0) / planned END AS recorded_pct
FROM plan FULL JOIN ran USING (date, service, direction_id) WHERE date IN (SELECT date FROM days)
