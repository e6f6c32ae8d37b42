-- Stop times of both feeds with trip and route attributes and clock times in seconds.
-- Reference query in DuckDB SQL over the input tables registered as views under their names.
SELECT st.trip_id, st.stop_id, st.stop_sequence, st.mode, CASE WHEN regexp_full_match(trim(st.arrival_time), '[0-9]+:[0-5][0-9]:[0-5][0-9]') THEN CAST(split_part(trim(st.arrival_time), ':', 1) AS INTEGER) * 3600 + CAST(split_part(trim(st.arrival_time), ':', 2) AS INTEGER) * 60 + CAST(split_part(trim(st.arrival_time), ':', 3) AS INTEGER) END AS arrival_secs, CASE WHEN regexp_full_match(trim(st.departure_time), '[0-9]+:[0-5][0-9]:[0-5][0-9]') THEN CAST(split_part(trim(st.departure_time), ':', 1) AS INTEGER) * 3600 + CAST(split_part(trim(st.departure_time), ':', 2) AS INTEGER) * 60 + CAST(split_part(trim(st.departure_time), ':', 3) AS INTEGER) END AS departure_secs, t.route_id, t.service_id, t.shape_id, t.direction_id, t.trip_short_name AS service, r.route_type FROM stop_times st LEFT JOIN trips t ON t.trip_id = st.trip_id AND t.mode = st.mode LEFT JOIN (SELECT DISTINCT route_id, mode, route_type FROM routes) r ON r.route_id = t.route_id AND r.mode = t.mode
