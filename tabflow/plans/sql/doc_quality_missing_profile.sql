-- Missing values per column of the document quality view.
WITH counts AS (
  SELECT 1 AS column_position, 'doc_id' AS column_name, count(*) FILTER (WHERE doc_id IS NULL) AS missing, count(*) AS n FROM (SELECT d.doc_id, d.lang, d.source, d.n_chars, CAST(length(d.text) - length(replace(d.text, ' ', '')) AS INTEGER) AS n_spaces, l.quality FROM documents d LEFT JOIN labels l ON d.doc_id = l.doc_id) v
  UNION ALL
  SELECT 2 AS column_position, 'lang' AS column_name, count(*) FILTER (WHERE lang IS NULL OR lang = '') AS missing, count(*) AS n FROM (SELECT d.doc_id, d.lang, d.source, d.n_chars, CAST(length(d.text) - length(replace(d.text, ' ', '')) AS INTEGER) AS n_spaces, l.quality FROM documents d LEFT JOIN labels l ON d.doc_id = l.doc_id) v
  UNION ALL
  SELECT 3 AS column_position, 'source' AS column_name, count(*) FILTER (WHERE source IS NULL OR source = '') AS missing, count(*) AS n FROM (SELECT d.doc_id, d.lang, d.source, d.n_chars, CAST(length(d.text) - length(replace(d.text, ' ', '')) AS INTEGER) AS n_spaces, l.quality FROM documents d LEFT JOIN labels l ON d.doc_id = l.doc_id) v
  UNION ALL
  SELECT 4 AS column_position, 'n_chars' AS column_name, count(*) FILTER (WHERE n_chars IS NULL) AS missing, count(*) AS n FROM (SELECT d.doc_id, d.lang, d.source, d.n_chars, CAST(length(d.text) - length(replace(d.text, ' ', '')) AS INTEGER) AS n_spaces, l.quality FROM documents d LEFT JOIN labels l ON d.doc_id = l.doc_id) v
  UNION ALL
  SELECT 5 AS column_position, 'n_spaces' AS column_name, count(*) FILTER (WHERE n_spaces IS NULL) AS missing, count(*) AS n FROM (SELECT d.doc_id, d.lang, d.source, d.n_chars, CAST(length(d.text) - length(replace(d.text, ' ', '')) AS INTEGER) AS n_spaces, l.quality FROM documents d LEFT JOIN labels l ON d.doc_id = l.doc_id) v
  UNION ALL
  SELECT 6 AS column_position, 'quality' AS column_name, count(*) FILTER (WHERE quality IS NULL) AS missing, count(*) AS n FROM (SELECT d.doc_id, d.lang, d.source, d.n_chars, CAST(length(d.text) - length(replace(d.text, ' ', '')) AS INTEGER) AS n_spaces, l.quality FROM documents d LEFT JOIN labels l ON d.doc_id = l.doc_id) v
)
SELECT CAST(column_position AS INTEGER) AS column_position, column_name, missing,
       CASE WHEN n = 0 THEN NULL ELSE CAST(round(CAST(CAST(CAST(missing AS DOUBLE) / n * 100.0 AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) END AS missing_pct
FROM counts
