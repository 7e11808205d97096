-- Rule-based prediction file: 1 when recorded sex is exactly 'female' and the class is known.
SELECT PassengerId, CAST(CASE WHEN Sex = 'female' AND Pclass IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS Survived
FROM passengers_unlabelled
