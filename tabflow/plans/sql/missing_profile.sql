-- Missing values (NULL, or '' in text columns) per column of the labelled table.
WITH counts AS (
  SELECT 1 AS column_position, 'PassengerId' AS column_name, count(*) FILTER (WHERE PassengerId IS NULL) AS missing, count(*) AS n FROM passengers_labelled
  UNION ALL
  SELECT 2 AS column_position, 'Survived' AS column_name, count(*) FILTER (WHERE Survived IS NULL) AS missing, count(*) AS n FROM passengers_labelled
  UNION ALL
  SELECT 3 AS column_position, 'Pclass' AS column_name, count(*) FILTER (WHERE Pclass IS NULL) AS missing, count(*) AS n FROM passengers_labelled
  UNION ALL
  SELECT 4 AS column_position, 'Name' AS column_name, count(*) FILTER (WHERE Name IS NULL OR Name = '') AS missing, count(*) AS n FROM passengers_labelled
  UNION ALL
  SELECT 5 AS column_position, 'Sex' AS column_name, count(*) FILTER (WHERE Sex IS NULL OR Sex = '') AS missing, count(*) AS n FROM passengers_labelled
  UNION ALL
  SELECT 6 AS column_position, 'Age' AS column_name, count(*) FILTER (WHERE Age IS NULL) AS missing, count(*) AS n FROM passengers_labelled
  UNION ALL
  SELECT 7 AS column_position, 'SibSp' AS column_name, count(*) FILTER (WHERE SibSp IS NULL) AS missing, count(*) AS n FROM passengers_labelled
  UNION ALL
  SELECT 8 AS column_position, 'Parch' AS column_name, count(*) FILTER (WHERE Parch IS NULL) AS missing, count(*) AS n FROM passengers_labelled
  UNION ALL
  SELECT 9 AS column_position, 'Ticket' AS column_name, count(*) FILTER (WHERE Ticket IS NULL OR Ticket = '') AS missing, count(*) AS n FROM passengers_labelled
  UNION ALL
  SELECT 10 AS column_position, 'Fare' AS column_name, count(*) FILTER (WHERE Fare IS NULL) AS missing, count(*) AS n FROM passengers_labelled
  UNION ALL
  SELECT 11 AS column_position, 'Cabin' AS column_name, count(*) FILTER (WHERE Cabin IS NULL OR Cabin = '') AS missing, count(*) AS n FROM passengers_labelled
  UNION ALL
  SELECT 12 AS column_position, 'Embarked' AS column_name, count(*) FILTER (WHERE Embarked IS NULL OR Embarked = '') AS missing, count(*) AS n FROM passengers_labelled
)
SELECT CAST(column_position AS INTEGER) AS column_position, column_name, missing,
       CASE WHEN n = 0 THEN NULL ELSE CAST(round(CAST(CAST(CAST(missing AS DOUBLE) / n * 100.0 AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) END AS missing_pct
FROM counts
