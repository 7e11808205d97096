-- Files, accepted records and rejected lines per day of landing.
WITH days AS (SELECT DISTINCT file_name, CAST(landed_at AS DATE) AS landed_on FROM manifest_lines),
good AS (SELECT file_name, count(*) AS n FROM {load_manifest_files} GROUP BY file_name),
bad AS (SELECT file_name, count(*) AS n FROM {quarantine_manifest_lines} GROUP BY file_name),
total AS (
  SELECT landed_on, count(*) AS files, coalesce(sum(good.n), 0)::BIGINT AS records, coalesce(sum(bad.n), 0)::BIGINT AS rejected
  FROM days LEFT JOIN good USING (file_name) LEFT JOIN bad USING (file_name) GROUP BY landed_on
)
SELECT *, CASE WHEN records + rejected > 0
               THEN (floor((rejected * 20000 + records + rejected) / (2 * (records + rejected))::DOUBLE) / 100)::DOUBLE END AS rejected_pct
FROM total
