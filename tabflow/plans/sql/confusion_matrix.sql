-- Rows per (label, prediction) of the rule-based scores.
WITH scored AS (
  SELECT Survived,
         CAST(CASE WHEN Sex = 'female' THEN 115 - 18 * Pclass ELSE 42 - 11 * Pclass END AS DOUBLE) / 100.0 AS score
  FROM passengers_labelled
  WHERE Pclass IS NOT NULL
),
predicted AS (
  SELECT Survived, score, CASE WHEN score >= 0.5 THEN 1.0 ELSE 0.0 END AS prediction FROM scored
)
SELECT Survived, prediction, count(*) AS count
FROM predicted
GROUP BY Survived, prediction
ORDER BY Survived, prediction
