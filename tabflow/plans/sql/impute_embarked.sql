-- Unlabelled ports with NULL or '' replaced by the labelled table's most frequent port.
WITH med AS (
  SELECT Pclass, Sex, quantile_disc(Age, 0.5) FILTER (WHERE NOT isnan(Age)) AS MedianAge
  FROM passengers_labelled GROUP BY Pclass, Sex
),
fare_med AS (
  SELECT quantile_disc(Fare, 0.5) FILTER (WHERE NOT isnan(Fare)) AS m FROM passengers_labelled
),
port_mode AS (
  SELECT Embarked AS mode FROM passengers_labelled
  WHERE Embarked IS NOT NULL AND Embarked <> ''
  GROUP BY Embarked ORDER BY count(*) DESC, Embarked LIMIT 1
)
SELECT PassengerId,
       CASE WHEN Embarked IS NULL OR Embarked = '' THEN (SELECT mode FROM port_mode) ELSE Embarked END AS Embarked
FROM passengers_unlabelled
