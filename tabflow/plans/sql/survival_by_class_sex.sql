-- Outcome count, rate and percentage per (class, recorded sex).
SELECT Pclass, Sex,
       count(*) AS Total,
       CAST(sum(Survived) AS BIGINT) AS Survived,
       avg(Survived) AS Rate,
       CAST(round(CAST(CAST(avg(Survived) * 100.0 AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS Survival_Pct
FROM passengers_labelled
GROUP BY Pclass, Sex
ORDER BY Pclass NULLS FIRST, Sex NULLS FIRST
