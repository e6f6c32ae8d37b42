-- Trips whose calendar runs on Monday and Tuesday.
-- Reference query in DuckDB SQL over the input tables registered as views under their names.
SELECT t.trip_id, t.route_id, t.service_id, t.shape_id, t.trip_short_name, t.direction_id, t.mode FROM trips t SEMI JOIN calendar c ON c.service_id = t.service_id AND c.mode = t.mode AND c.monday = 1 AND c.tuesday = 1
