-- Each shape labelled by its lowest trip: service (alias-mapped), headsign, direction.
-- Reference query in DuckDB SQL over the input tables registered as views under their names.
WITH amap AS (SELECT alias, min(service) AS service FROM aliases GROUP BY alias) SELECT t.shape_id, t.mode, t.trip_id, coalesce(a.service, t.trip_short_name) AS service, t.trip_headsign AS headsign, t.direction_id FROM trips t LEFT JOIN amap a ON a.alias = t.trip_short_name QUALIFY row_number() OVER (PARTITION BY t.shape_id, t.mode ORDER BY t.trip_id) = 1
