-- Each passenger's newest landed record, and all stored rows of the others.
WITH landed AS (
  SELECT r.*, l.landed_at
  FROM {load_manifest_files} r JOIN manifest_lines l USING (file_name, line_no)
  WHERE r.PassengerId IS NOT NULL AND r.Survived IS NOT NULL
),
newest AS (
  SELECT * FROM landed
  QUALIFY row_number() OVER (PARTITION BY PassengerId ORDER BY landed_at DESC, file_name DESC, line_no DESC) = 1
)
SELECT PassengerId, Survived, Pclass, Name, Sex, Age, SibSp, Parch, Ticket, Fare, Cabin, Embarked FROM newest
UNION ALL
SELECT PassengerId, Survived, Pclass, Name, Sex, Age, SibSp, Parch, Ticket, Fare, Cabin, Embarked
FROM passengers_labelled WHERE PassengerId NOT IN (SELECT PassengerId FROM newest)
