-- Total rows, positives, negatives and the positive percentage.
SELECT count(*) AS Total,
       count(*) FILTER (WHERE Survived = 1) AS Survived,
       count(*) FILTER (WHERE Survived = 0) AS Died,
       CASE WHEN count(*) = 0 THEN NULL ELSE
         CAST(round(CAST(CAST(CAST(count(*) FILTER (WHERE Survived = 1) AS DOUBLE) / count(*) * 100.0 AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE)
       END AS Survival_Percentage
FROM passengers_labelled
