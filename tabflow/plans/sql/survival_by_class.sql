-- Outcome count and percentage per travel class (NULL class is a group).
SELECT Pclass,
       count(*) AS Total,
       CAST(sum(Survived) AS BIGINT) AS Survived,
       CAST(round(CAST(CAST(CAST(sum(Survived) AS DOUBLE) / count(*) * 100.0 AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS Survival_Percentage
FROM passengers_labelled
GROUP BY Pclass
ORDER BY Pclass NULLS FIRST
