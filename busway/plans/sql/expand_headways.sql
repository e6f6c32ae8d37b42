-- Every departure of every trip with its stop arrivals, headway templates expanded end-exclusive.
-- Reference query in DuckDB SQL over the input tables registered as views under their names.
WITH st AS (SELECT s.trip_id, s.mode, s.stop_id, s.stop_sequence, CASE WHEN regexp_full_match(trim(s.arrival_time), '[0-9]+:[0-5][0-9]:[0-5][0-9]') THEN CAST(split_part(trim(s.arrival_time), ':', 1) AS INTEGER) * 3600 + CAST(split_part(trim(s.arrival_time), ':', 2) AS INTEGER) * 60 + CAST(split_part(trim(s.arrival_time), ':', 3) AS INTEGER) END AS arr FROM stop_times s), fst AS (SELECT trip_id, mode, arg_min_null(arr, stop_sequence) AS first_arr FROM st GROUP BY trip_id, mode), fr AS (SELECT f.trip_id, f.mode, CASE WHEN regexp_full_match(trim(f.start_time), '[0-9]+:[0-5][0-9]:[0-5][0-9]') THEN CAST(split_part(trim(f.start_time), ':', 1) AS INTEGER) * 3600 + CAST(split_part(trim(f.start_time), ':', 2) AS INTEGER) * 60 + CAST(split_part(trim(f.start_time), ':', 3) AS INTEGER) END AS s, CASE WHEN regexp_full_match(trim(f.end_time), '[0-9]+:[0-5][0-9]:[0-5][0-9]') THEN CAST(split_part(trim(f.end_time), ':', 1) AS INTEGER) * 3600 + CAST(split_part(trim(f.end_time), ':', 2) AS INTEGER) * 60 + CAST(split_part(trim(f.end_time), ':', 3) AS INTEGER) END AS e, f.headway_secs FROM frequencies f), tmpl AS (SELECT DISTINCT trip_id, mode FROM fr), deps AS (SELECT DISTINCT trip_id, mode, unnest(generate_series(s, e - 1, headway_secs)) AS dep FROM fr WHERE headway_secs > 0 AND e - 1 >= s) SELECT st.trip_id, st.mode, CAST(f.first_arr AS INTEGER) AS departure_secs, st.stop_sequence, st.stop_id, CAST(st.arr AS INTEGER) AS arrival_secs FROM st JOIN fst f ON f.trip_id = st.trip_id AND f.mode = st.mode ANTI JOIN tmpl ON tmpl.trip_id = st.trip_id AND tmpl.mode = st.mode UNION ALL SELECT st.trip_id, st.mode, CAST(d.dep AS INTEGER), st.stop_sequence, st.stop_id, CAST(d.dep + st.arr - f.first_arr AS INTEGER) FROM st JOIN fst f ON f.trip_id = st.trip_id AND f.mode = st.mode JOIN deps d ON d.trip_id = st.trip_id AND d.mode = st.mode
