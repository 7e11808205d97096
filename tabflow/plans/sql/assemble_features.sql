-- Non-zero entries of each scorable unlabelled row's feature vector: one-hot
-- blocks (indices learned from the labelled rows) then the numeric features.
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
features0 AS (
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
),
features AS (
  SELECT *, Pclass IS NOT NULL AND Age IS NOT NULL AND SibSp IS NOT NULL AND Parch IS NOT NULL AND Fare IS NOT NULL AND FamilySize IS NOT NULL AND IsAlone IS NOT NULL AND NOT isnan(Age) AND NOT isnan(Fare) AS scorable FROM features0
),
counted AS (
  SELECT column_name, value, count(*) AS count FROM (
        SELECT 'Sex' AS column_name, Sex AS value FROM features WHERE side = 'labelled'
    UNION ALL SELECT 'Embarked' AS column_name, Embarked AS value FROM features WHERE side = 'labelled'
    UNION ALL SELECT 'Title' AS column_name, Title AS value FROM features WHERE side = 'labelled'
    UNION ALL SELECT 'AgeGroup' AS column_name, AgeGroup AS value FROM features WHERE side = 'labelled'
    UNION ALL SELECT 'FareGroup' AS column_name, FareGroup AS value FROM features WHERE side = 'labelled'
    UNION ALL SELECT 'Deck' AS column_name, Deck AS value FROM features WHERE side = 'labelled'
  ) p
  WHERE value IS NOT NULL AND value <> ''
  GROUP BY column_name, value
),
indexed AS (
  SELECT column_name, value,
         row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value) - 1 AS idx
  FROM counted
),
widths AS (
  SELECT c.column_name, c.block, coalesce(w.width, 0) AS width
  FROM (VALUES ('Sex', 0), ('Embarked', 1), ('Title', 2), ('AgeGroup', 3), ('FareGroup', 4), ('Deck', 5)) AS c(column_name, block)
  LEFT JOIN (SELECT column_name, count(*) AS width FROM indexed GROUP BY column_name) w ON w.column_name = c.column_name
),
offsets AS (
  SELECT column_name, coalesce(sum(width) OVER (ORDER BY block ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS offset_,
         sum(width) OVER () AS total
  FROM widths
),
pairs AS (
    SELECT side, PassengerId, 0 AS block, 'Sex' AS column_name, Sex AS value FROM features WHERE side = 'unlabelled' AND scorable
    UNION ALL
    SELECT side, PassengerId, 1 AS block, 'Embarked' AS column_name, Embarked AS value FROM features WHERE side = 'unlabelled' AND scorable
    UNION ALL
    SELECT side, PassengerId, 2 AS block, 'Title' AS column_name, Title AS value FROM features WHERE side = 'unlabelled' AND scorable
    UNION ALL
    SELECT side, PassengerId, 3 AS block, 'AgeGroup' AS column_name, AgeGroup AS value FROM features WHERE side = 'unlabelled' AND scorable
    UNION ALL
    SELECT side, PassengerId, 4 AS block, 'FareGroup' AS column_name, FareGroup AS value FROM features WHERE side = 'unlabelled' AND scorable
    UNION ALL
    SELECT side, PassengerId, 5 AS block, 'Deck' AS column_name, Deck AS value FROM features WHERE side = 'unlabelled' AND scorable
),
nums AS (
    SELECT PassengerId, 0 AS j, CAST(Pclass AS DOUBLE) AS v FROM features WHERE side = 'unlabelled' AND scorable
    UNION ALL
    SELECT PassengerId, 1 AS j, CAST(Age AS DOUBLE) AS v FROM features WHERE side = 'unlabelled' AND scorable
    UNION ALL
    SELECT PassengerId, 2 AS j, CAST(SibSp AS DOUBLE) AS v FROM features WHERE side = 'unlabelled' AND scorable
    UNION ALL
    SELECT PassengerId, 3 AS j, CAST(Parch AS DOUBLE) AS v FROM features WHERE side = 'unlabelled' AND scorable
    UNION ALL
    SELECT PassengerId, 4 AS j, CAST(Fare AS DOUBLE) AS v FROM features WHERE side = 'unlabelled' AND scorable
    UNION ALL
    SELECT PassengerId, 5 AS j, CAST(FamilySize AS DOUBLE) AS v FROM features WHERE side = 'unlabelled' AND scorable
    UNION ALL
    SELECT PassengerId, 6 AS j, CAST(IsAlone AS DOUBLE) AS v FROM features WHERE side = 'unlabelled' AND scorable
)
SELECT p.PassengerId, CAST(o.offset_ + i.idx AS INTEGER) AS position, 1.0 AS value
FROM pairs p
JOIN indexed i ON p.column_name = i.column_name AND p.value = i.value
JOIN offsets o ON o.column_name = p.column_name
UNION ALL
SELECT n.PassengerId, CAST((SELECT max(total) FROM offsets) + n.j AS INTEGER) AS position, n.v AS value
FROM nums n
WHERE n.v <> 0
