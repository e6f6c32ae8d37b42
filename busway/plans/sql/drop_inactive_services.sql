-- Trips left after removing suspended municipal services.
-- Reference query in DuckDB SQL over the input tables registered as views under their names.
SELECT trip_id, service_id, mode FROM trips WHERE NOT (mode = 'municipal' AND contains(service_id, 'DESAT'))
