-- The first twenty records by id, then by every other column, NULLs first.
SELECT *
FROM passengers_labelled
ORDER BY PassengerId NULLS FIRST, Survived NULLS FIRST, Pclass NULLS FIRST, Name NULLS FIRST,
         Sex NULLS FIRST, Age NULLS FIRST, SibSp NULLS FIRST, Parch NULLS FIRST, Ticket NULLS FIRST,
         Fare NULLS FIRST, Cabin NULLS FIRST, Embarked NULLS FIRST
LIMIT 20
