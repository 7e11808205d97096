-- Family size aboard and the travelling-alone flag.
SELECT PassengerId, CAST(SibSp + Parch + 1 AS INTEGER) AS FamilySize,
       CAST(CASE WHEN SibSp + Parch + 1 = 1 THEN 1 ELSE 0 END AS INTEGER) AS IsAlone
FROM passengers_labelled
