-- Total variation of categories and greatest gap between running shares of numbers.
WITH f AS (SELECT * FROM {engineer_features_exact}),
c AS (SELECT 'Sex' AS feature, side, Sex AS v FROM f
  UNION ALL SELECT 'Embarked' AS feature, side, Embarked AS v FROM f
  UNION ALL SELECT 'Title' AS feature, side, Title AS v FROM f
  UNION ALL SELECT 'AgeGroup' AS feature, side, AgeGroup AS v FROM f
  UNION ALL SELECT 'FareGroup' AS feature, side, FareGroup AS v FROM f
  UNION ALL SELECT 'Deck' AS feature, side, Deck AS v FROM f),
cs AS (
  SELECT feature, v, count(*) FILTER (side = 'labelled') AS a, count(*) FILTER (side = 'unlabelled') AS b
  FROM c WHERE v IS NOT NULL GROUP BY feature, v
),
ct AS (SELECT *, sum(a) OVER (PARTITION BY feature) AS ta, sum(b) OVER (PARTITION BY feature) AS tb FROM cs),
n AS (SELECT 'Pclass' AS feature, side, Pclass::DOUBLE AS v FROM f
  UNION ALL SELECT 'Age' AS feature, side, Age::DOUBLE AS v FROM f
  UNION ALL SELECT 'SibSp' AS feature, side, SibSp::DOUBLE AS v FROM f
  UNION ALL SELECT 'Parch' AS feature, side, Parch::DOUBLE AS v FROM f
  UNION ALL SELECT 'Fare' AS feature, side, Fare::DOUBLE AS v FROM f
  UNION ALL SELECT 'FamilySize' AS feature, side, FamilySize::DOUBLE AS v FROM f
  UNION ALL SELECT 'IsAlone' AS feature, side, IsAlone::DOUBLE AS v FROM f),
ns AS (
  SELECT feature, v, count(*) FILTER (side = 'labelled') AS a, count(*) FILTER (side = 'unlabelled') AS b
  FROM n WHERE v IS NOT NULL AND NOT isnan(v) GROUP BY feature, v
),
nt AS (
  SELECT feature, sum(a) OVER w AS a, sum(b) OVER w AS b,
         sum(a) OVER (PARTITION BY feature) AS ta, sum(b) OVER (PARTITION BY feature) AS tb
  FROM ns WINDOW w AS (PARTITION BY feature ORDER BY v)
)
SELECT feature, sum(abs(a / ta - b / tb)) / 2 AS distance, sum(CASE WHEN a = 0 THEN b ELSE 0 END)::BIGINT AS unseen_rows
FROM ct GROUP BY feature
UNION ALL
SELECT feature, max(abs(a / ta - b / tb)), NULL FROM nt GROUP BY feature
