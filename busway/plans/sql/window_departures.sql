-- Departures of each headway window with after-midnight and wrapped windows normalised.
-- Reference query in DuckDB SQL over the input tables registered as views under their names.
WITH f AS (SELECT trip_id, mode, start_time, headway_secs, CASE WHEN regexp_full_match(trim(start_time), '[0-9]+:[0-5][0-9]:[0-5][0-9]') THEN CAST(split_part(trim(start_time), ':', 1) AS INTEGER) * 3600 + CAST(split_part(trim(start_time), ':', 2) AS INTEGER) * 60 + CAST(split_part(trim(start_time), ':', 3) AS INTEGER) END AS s0, CASE WHEN regexp_full_match(trim(end_time), '[0-9]+:[0-5][0-9]:[0-5][0-9]') THEN CAST(split_part(trim(end_time), ':', 1) AS INTEGER) * 3600 + CAST(split_part(trim(end_time), ':', 2) AS INTEGER) * 60 + CAST(split_part(trim(end_time), ':', 3) AS INTEGER) END AS e0 FROM frequencies), g AS (SELECT *, CASE WHEN s0 >= 86400 THEN s0 - 86400 ELSE s0 END AS s1, CASE WHEN e0 >= 86400 THEN e0 - 86400 ELSE e0 END AS e1 FROM f), h AS (SELECT *, CASE WHEN s1 < 7200 THEN s1 + 86400 ELSE s1 END AS s2 FROM g), i AS (SELECT *, CASE WHEN e1 < s2 THEN e1 + 86400 ELSE e1 END AS e2 FROM h) SELECT trip_id, mode, start_time, CAST(s2 AS INTEGER) AS start_secs, CAST(e2 AS INTEGER) AS end_secs, CAST(CASE WHEN e2 - s2 <= 0 OR e2 - s2 >= 86400 OR headway_secs <= 0 THEN 0 ELSE (e2 - s2) // headway_secs END AS INTEGER) AS departures FROM i
