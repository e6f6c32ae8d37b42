-- Lowest shape of the municipal trips of each corridor's base service and direction.
-- Reference query in DuckDB SQL over the input tables registered as views under their names.
WITH amap AS (SELECT alias, min(service) AS service FROM aliases GROUP BY alias), t AS (SELECT coalesce(a.service, t.trip_short_name) AS service, t.direction_id, t.shape_id FROM trips t LEFT JOIN amap a ON a.alias = t.trip_short_name WHERE t.mode = 'municipal') SELECT c.corridor_id, min(t.shape_id) AS shape_id FROM corridors c JOIN t ON t.service = c.base_service AND t.direction_id = c.base_direction GROUP BY c.corridor_id
