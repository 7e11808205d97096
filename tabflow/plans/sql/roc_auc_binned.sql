-- Area under the ROC curve of the rule-based scores; with at most 1000 distinct
-- scores no thinning applies, so it equals the exact area.
WITH scored AS (
  SELECT Survived,
         CAST(CASE WHEN Sex = 'female' THEN 115 - 18 * Pclass ELSE 42 - 11 * Pclass END AS DOUBLE) / 100.0 AS score
  FROM passengers_labelled
  WHERE Pclass IS NOT NULL
),
predicted AS (
  SELECT Survived, score, CASE WHEN score >= 0.5 THEN 1.0 ELSE 0.0 END AS prediction FROM scored
),
g AS (
  SELECT score, count(*) FILTER (WHERE Survived = 1) AS pos, count(*) FILTER (WHERE Survived = 0) AS neg
  FROM scored GROUP BY score
),
c AS (
  SELECT pos, neg,
         coalesce(sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
  FROM g
)
SELECT CASE WHEN sum(pos) = 0 OR sum(neg) = 0 THEN NULL
            ELSE CAST(sum(pos * (2 * before + neg)) AS DOUBLE) / CAST(2 * sum(pos) * sum(neg) AS DOUBLE) END AS auc
FROM c
