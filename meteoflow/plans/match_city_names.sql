-- Commune spelling lookup computed independently in DuckDB SQL.
WITH c AS (
    SELECT nomcommuneprinc AS commune, count(*) AS n_rows
    FROM water_samples
    WHERE nomcommuneprinc IS NOT NULL
      AND nomcommuneprinc NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')
    GROUP BY 1
), r AS (
    SELECT c.*, coalesce(a.name, c.commune) AS recoded FROM c LEFT JOIN location_aliases a ON c.commune = a.alias
)
SELECT commune, recoded,
    (SELECT arg_min(l.name, l.ord) FROM locations l WHERE position(lower(r.recoded) IN lower(l.name)) > 0) AS city_name,
    n_rows
FROM r
