-- Outcome count, rate and percentage per folded honorific.
WITH titled AS (
  SELECT regexp_extract(Name, ' ([A-Za-z]+)\.', 1) AS t, Survived FROM passengers_labelled
)
SELECT CASE
         WHEN t IN ('Capt', 'Col', 'Countess', 'Don', 'Dona', 'Dr', 'Jonkheer', 'Lady', 'Major', 'Rev', 'Sir') THEN 'Rare'
         WHEN t IN ('Mlle', 'Ms') THEN 'Miss'
         WHEN t = 'Mme' THEN 'Mrs'
         ELSE t END AS Title,
       count(*) AS Total,
       CAST(sum(Survived) AS BIGINT) AS Survived,
       avg(Survived) AS Rate,
       CAST(round(CAST(CAST(avg(Survived) * 100.0 AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS Survival_Pct
FROM titled
GROUP BY 1
ORDER BY 1 NULLS FIRST
