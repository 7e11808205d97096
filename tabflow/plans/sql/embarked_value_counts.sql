-- Rows per raw port code, most frequent first.
SELECT Embarked, count(*) AS count
FROM passengers_labelled
GROUP BY Embarked
ORDER BY count DESC, Embarked NULLS FIRST
