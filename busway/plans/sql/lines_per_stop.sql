-- Sorted distinct line-direction codes per stop and feed.
-- Reference query in DuckDB SQL over the input tables registered as views under their names.
WITH amap AS (SELECT alias, min(service) AS service FROM aliases GROUP BY alias), sl AS (SELECT DISTINCT st.mode, st.stop_id, coalesce(a.service, t.trip_short_name) AS service, t.direction_id FROM stop_times st JOIN trips t ON t.trip_id = st.trip_id AND t.mode = st.mode LEFT JOIN amap a ON a.alias = t.trip_short_name) SELECT mode, stop_id, list_sort(list_distinct(list(service || '_' || CAST(direction_id AS VARCHAR)))) AS lines, CAST(count(DISTINCT service || '_' || CAST(direction_id AS VARCHAR)) AS INTEGER) AS n_lines FROM sl GROUP BY mode, stop_id
