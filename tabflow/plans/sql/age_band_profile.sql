-- Count, mean fare and outcome rate per ten-year age band of known ages.
WITH banded AS (
  SELECT CAST(floor(Age / 10) * 10 AS BIGINT) AS Band_Start, Fare, Survived
  FROM passengers_labelled
  WHERE Age IS NOT NULL AND NOT isnan(Age)
)
SELECT CAST(Band_Start + 1 AS VARCHAR) || '-' || CAST(Band_Start + 10 AS VARCHAR) AS AgeGroup,
       Band_Start,
       count(*) AS Count,
       avg(Fare) AS Avg_Fare,
       avg(Survived) AS Survival_Rate,
       CAST(round(CAST(CAST(avg(Survived) * 100.0 AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS Survival_Percentage
FROM banded
GROUP BY Band_Start
ORDER BY Band_Start
