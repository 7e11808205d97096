-- Outcome rate by family size aboard (siblings/spouses + parents/children + 1).
SELECT CAST(SibSp + Parch + 1 AS INTEGER) AS FamilySize,
       count(*) AS Count,
       avg(Survived) AS Rate,
       CAST(round(CAST(CAST(avg(Survived) * 100.0 AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS Survival_Pct
FROM passengers_labelled
GROUP BY 1
ORDER BY 1 NULLS FIRST
