-- Honorific from the name, folded into common values.
WITH raw AS (
  SELECT PassengerId, Name, regexp_extract(Name, ' ([A-Za-z]+)\.', 1) AS t FROM passengers_labelled
)
SELECT PassengerId, Name, t AS Raw_Title, CASE
      WHEN t IN ('Capt', 'Col', 'Countess', 'Don', 'Dona', 'Dr', 'Jonkheer', 'Lady', 'Major', 'Rev', 'Sir') THEN 'Rare'
      WHEN t IN ('Mlle', 'Ms') THEN 'Miss'
      WHEN t = 'Mme' THEN 'Mrs'
      ELSE t END AS Title
FROM raw
