-- Water samples of monitored places computed independently in DuckDB SQL.
WITH tok AS (SELECT unnest(['', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A']) AS t),
rows AS (
    SELECT
        CASE WHEN nomcommuneprinc IN (SELECT t FROM tok) THEN NULL ELSE nomcommuneprinc END AS commune,
        CASE WHEN dateprel IN (SELECT t FROM tok) THEN NULL ELSE dateprel END AS DATE_PLV,
        CASE WHEN plvconformitereferencebact IN (SELECT t FROM tok) THEN NULL ELSE plvconformitereferencebact END AS CONFORMITE_REF_BACT,
        CASE WHEN plvconformitereferencechim IN (SELECT t FROM tok) THEN NULL ELSE plvconformitereferencechim END AS CONFORMITE_REF_CHIM,
        CASE WHEN plvconformitebacterio IN (SELECT t FROM tok) THEN NULL ELSE plvconformitebacterio END AS CONFORMITE_BACT,
        CASE WHEN plvconformitechimique IN (SELECT t FROM tok) THEN NULL ELSE plvconformitechimique END AS CONFORMITE_CHIM,
        CASE WHEN conclusionprel IN (SELECT t FROM tok) THEN NULL ELSE conclusionprel END AS CONCLUSION_PLV,
        row_number() OVER () AS rid
    FROM water_samples
    WHERE archive LIKE '%dis-%' AND archive NOT LIKE '%crdownload%' AND member LIKE '%PLV%'
), recoded AS (
    SELECT r.*, coalesce(a.name, r.commune) AS rc FROM rows r LEFT JOIN location_aliases a ON r.commune = a.alias
), matched AS (
    SELECT rid, arg_min(l.name, l.ord) AS city
    FROM recoded r JOIN locations l ON r.rc IS NOT NULL AND r.rc <> '' AND position(lower(r.rc) IN lower(l.name)) > 0
    GROUP BY rid
)
SELECT DATE_PLV, m.city AS CITY_NAME, CONFORMITE_REF_BACT, CONFORMITE_REF_CHIM, CONFORMITE_BACT, CONFORMITE_CHIM, CONCLUSION_PLV
FROM recoded r JOIN matched m USING (rid)
