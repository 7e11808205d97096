-- The class with the highest rounded outcome percentage; ties to the smallest class.
WITH by_class AS (
  SELECT Pclass,
         CAST(round(CAST(CAST(CAST(sum(Survived) AS DOUBLE) / count(*) * 100.0 AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS Survival_Percentage
  FROM passengers_labelled
  GROUP BY Pclass
)
SELECT Pclass, Survival_Percentage
FROM by_class
ORDER BY Survival_Percentage DESC, Pclass NULLS FIRST
LIMIT 1
