-- Ping rows per reported and alias-mapped service.
-- Reference query in DuckDB SQL over the input tables registered as views under their names.
WITH amap AS (SELECT alias, min(service) AS service FROM aliases GROUP BY alias) SELECT p.service AS service_in, coalesce(a.service, p.service) AS service_out, count(*) AS rows FROM pings p LEFT JOIN amap a ON a.alias = p.service GROUP BY ALL
