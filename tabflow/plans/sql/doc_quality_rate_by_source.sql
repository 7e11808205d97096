-- Rows, labelled rows, positives and positive rate per document source.
WITH v AS (
  SELECT d.doc_id, d.source, l.quality
  FROM documents d LEFT JOIN labels l ON d.doc_id = l.doc_id
)
SELECT source,
       count(*) AS Total,
       count(quality) AS Labelled,
       count(*) FILTER (WHERE quality = 1) AS Positives,
       CASE WHEN count(quality) = 0 THEN NULL ELSE CAST(count(*) FILTER (WHERE quality = 1) AS DOUBLE) / count(quality) END AS Rate,
       CASE WHEN count(quality) = 0 THEN NULL ELSE
         CAST(round(CAST(CAST(CAST(count(*) FILTER (WHERE quality = 1) AS DOUBLE) / count(quality) * 100.0 AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE)
       END AS Rate_Pct
FROM v
GROUP BY source
