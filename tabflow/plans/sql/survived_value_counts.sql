-- Rows per outcome value.
SELECT Survived, count(*) AS count
FROM passengers_labelled
GROUP BY Survived
ORDER BY Survived NULLS FIRST
