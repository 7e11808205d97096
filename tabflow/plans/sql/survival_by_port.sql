-- Outcome rate per raw port code; NULL and '' are separate groups.
SELECT Embarked,
       count(*) AS Total,
       avg(Survived) AS Rate,
       CAST(round(CAST(CAST(avg(Survived) * 100.0 AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS Survival_Pct
FROM passengers_labelled
GROUP BY Embarked
