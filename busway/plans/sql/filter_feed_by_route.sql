-- Stop times of the trips of coach routes (route type 200), with the route's service name.
-- Reference query in DuckDB SQL over the input tables registered as views under their names.
WITH amap AS (SELECT alias, min(service) AS service FROM aliases GROUP BY alias), rs AS (SELECT r.route_id, r.mode, coalesce(a.service, r.route_short_name) AS service FROM routes r LEFT JOIN amap a ON a.alias = r.route_short_name), names AS (SELECT DISTINCT coalesce(a.service, r.route_short_name) AS service FROM routes r LEFT JOIN amap a ON a.alias = r.route_short_name WHERE r.route_type = 200), kr AS (SELECT * FROM rs WHERE service IN (SELECT service FROM names)) SELECT st.trip_id, st.stop_sequence, st.mode, st.stop_id, kr.route_id, kr.service FROM stop_times st JOIN trips t ON t.trip_id = st.trip_id AND t.mode = st.mode JOIN kr ON kr.route_id = t.route_id AND kr.mode = t.mode
