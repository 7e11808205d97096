-- Most frequent recorded port (NULL and '' excluded); ties to the smallest value.
SELECT Embarked, count(*) AS count
FROM passengers_labelled
WHERE Embarked IS NOT NULL AND Embarked <> ''
GROUP BY Embarked
ORDER BY count DESC, Embarked
LIMIT 1
