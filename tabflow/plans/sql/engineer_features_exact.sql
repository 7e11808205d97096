-- Feature tables of both passenger tables, statistics (exact lower medians, port mode)
-- learned from the labelled table only.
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
),
raw AS (
  SELECT 'labelled' AS side, p.PassengerId, p.Pclass, p.Sex,
         coalesce(p.Age, med.MedianAge) AS Age, p.SibSp, p.Parch,
         coalesce(p.Fare, (SELECT m FROM fare_med)) AS Fare,
         CASE WHEN p.Embarked IS NULL OR p.Embarked = '' THEN (SELECT mode FROM port_mode) ELSE p.Embarked END AS Embarked,
         regexp_extract(p.Name, ' ([A-Za-z]+)\.', 1) AS t,
         CASE WHEN p.Cabin IS NULL OR p.Cabin = '' THEN 'Unknown' ELSE substr(p.Cabin, 1, 1) END AS Deck,
         p.Survived AS Survived
  FROM passengers_labelled p LEFT JOIN med ON p.Pclass = med.Pclass AND p.Sex = med.Sex
  UNION ALL
  SELECT 'unlabelled' AS side, p.PassengerId, p.Pclass, p.Sex,
         coalesce(p.Age, med.MedianAge) AS Age, p.SibSp, p.Parch,
         coalesce(p.Fare, (SELECT m FROM fare_med)) AS Fare,
         CASE WHEN p.Embarked IS NULL OR p.Embarked = '' THEN (SELECT mode FROM port_mode) ELSE p.Embarked END AS Embarked,
         regexp_extract(p.Name, ' ([A-Za-z]+)\.', 1) AS t,
         CASE WHEN p.Cabin IS NULL OR p.Cabin = '' THEN 'Unknown' ELSE substr(p.Cabin, 1, 1) END AS Deck,
         CAST(NULL AS INTEGER) AS Survived
  FROM passengers_unlabelled p LEFT JOIN med ON p.Pclass = med.Pclass AND p.Sex = med.Sex
),
features AS (
  SELECT side, PassengerId, Pclass, Sex, Age, SibSp, Parch, Fare, Embarked,
         CASE
      WHEN t IN ('Capt', 'Col', 'Countess', 'Don', 'Dona', 'Dr', 'Jonkheer', 'Lady', 'Major', 'Rev', 'Sir') THEN 'Rare'
      WHEN t IN ('Mlle', 'Ms') THEN 'Miss'
      WHEN t = 'Mme' THEN 'Mrs'
      ELSE t END AS Title,
         CAST(SibSp + Parch + 1 AS INTEGER) AS FamilySize,
         CAST(CASE WHEN SibSp + Parch + 1 = 1 THEN 1 ELSE 0 END AS INTEGER) AS IsAlone,
         CASE WHEN Age <= 12 THEN 'Child' WHEN Age <= 18 THEN 'Teen' WHEN Age <= 35 THEN 'Young_Adult'
              WHEN Age <= 60 THEN 'Adult' ELSE 'Senior' END AS AgeGroup,
         CASE WHEN Fare <= 7.91 THEN 'Low' WHEN Fare <= 14.454 THEN 'Medium' WHEN Fare <= 31 THEN 'High'
              ELSE 'Very_High' END AS FareGroup,
         Deck, Survived
  FROM raw
)
SELECT side, PassengerId, Pclass, Sex, Age, SibSp, Parch, Fare, Embarked, Title, FamilySize, IsAlone,
       AgeGroup, FareGroup, Deck, Survived
FROM features
