-- Municipal service codes and their aliases.
-- Reference query in DuckDB SQL over the input tables registered as views under their names.
WITH s AS (SELECT DISTINCT route_short_name AS code FROM routes WHERE mode = 'municipal'), al AS (SELECT DISTINCT alias AS code FROM aliases WHERE service IN (SELECT code FROM s)) SELECT code, bool_and(is_alias) AS is_alias FROM (SELECT code, false AS is_alias FROM s UNION ALL SELECT code, true FROM al) GROUP BY code
