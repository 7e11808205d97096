-- The ten-year age band with the highest unrounded outcome rate.
WITH banded AS (
  SELECT CAST(floor(Age / 10) * 10 AS BIGINT) AS Band_Start, Survived
  FROM passengers_labelled
  WHERE Age IS NOT NULL AND NOT isnan(Age)
), bands AS (
  SELECT Band_Start, count(*) AS Count, avg(Survived) AS Survival_Rate
  FROM banded GROUP BY Band_Start
)
SELECT CAST(Band_Start + 1 AS VARCHAR) || '-' || CAST(Band_Start + 10 AS VARCHAR) AS AgeGroup,
       Band_Start, Count, Survival_Rate
FROM bands
ORDER BY Survival_Rate DESC, Band_Start
LIMIT 1
