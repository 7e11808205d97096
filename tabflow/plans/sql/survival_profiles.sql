-- Every subset of traits of the labelled feature rows that at least 5% of them share.
WITH traits AS (
  SELECT 'Sex=' || Sex AS a, 'Embarked=' || Embarked AS b, 'Title=' || Title AS c, 'AgeGroup=' || AgeGroup AS d,
         'FareGroup=' || FareGroup AS e, 'Deck=' || Deck AS f, 'Pclass=' || Pclass AS g, 'IsAlone=' || IsAlone AS h, Survived
  FROM {engineer_features_exact} WHERE side = 'labelled'
),
counted AS (
  SELECT list_filter([a, b, c, d, e, f, g, h], lambda t: t IS NOT NULL) AS traits, count(*) AS passengers, avg(Survived) AS survival_rate,
         8 - bit_count(GROUPING(a, b, c, d, e, f, g, h)) AS features
  FROM traits GROUP BY CUBE (a, b, c, d, e, f, g, h)
),
common AS (
  SELECT traits, passengers, survival_rate FROM counted
  WHERE len(traits) = features AND passengers * 100 >= 5 * (SELECT count(*) FROM traits)
),
fewer AS (SELECT *, unnest(traits) AS without FROM common)
SELECT w.traits, w.passengers, w.survival_rate, min(abs(w.survival_rate - p.survival_rate)) AS gain
FROM fewer w JOIN common p ON p.traits = list_filter(w.traits, lambda t: t <> w.without)
GROUP BY ALL
