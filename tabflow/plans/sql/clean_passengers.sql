-- One row per passenger whose evened-out copies hold at most one value in every column.
WITH even AS (
  SELECT PassengerId, Survived, Pclass, SibSp, Parch,
         NULLIF(trim(Name, ' '), '') AS Name, NULLIF(trim(Ticket, ' '), '') AS Ticket,
         NULLIF(lower(trim(Sex, ' ')), '') AS Sex, NULLIF(upper(trim(Cabin, ' ')), '') AS Cabin,
         NULLIF(upper(trim(Embarked, ' ')), '') AS Embarked,
         CASE WHEN NOT isnan(Age) THEN Age END AS Age, CASE WHEN NOT isnan(Fare) THEN Fare END AS Fare
  FROM passengers_labelled
)
SELECT PassengerId, min(Survived) AS Survived, min(Pclass) AS Pclass, min(Name) AS Name, min(Sex) AS Sex, min(Age) AS Age, min(SibSp) AS SibSp, min(Parch) AS Parch, min(Ticket) AS Ticket, min(Fare) AS Fare, min(Cabin) AS Cabin, min(Embarked) AS Embarked
FROM even GROUP BY PassengerId
HAVING greatest(count(DISTINCT Survived), count(DISTINCT Pclass), count(DISTINCT Name), count(DISTINCT Sex), count(DISTINCT Age), count(DISTINCT SibSp), count(DISTINCT Parch), count(DISTINCT Ticket), count(DISTINCT Fare), count(DISTINCT Cabin), count(DISTINCT Embarked)) <= 1
