-- Typed summary of every column: count, mean, sample deviation, min and max.
SELECT 'PassengerId' AS column_name, count(PassengerId) AS count, avg(CAST(PassengerId AS DOUBLE)) AS mean, stddev_samp(CAST(PassengerId AS DOUBLE)) AS stddev, min(CAST(PassengerId AS DOUBLE)) AS min_value, max(CAST(PassengerId AS DOUBLE)) AS max_value, CAST(NULL AS VARCHAR) AS min_text, CAST(NULL AS VARCHAR) AS max_text FROM passengers_labelled
UNION ALL
SELECT 'Survived' AS column_name, count(Survived) AS count, avg(CAST(Survived AS DOUBLE)) AS mean, stddev_samp(CAST(Survived AS DOUBLE)) AS stddev, min(CAST(Survived AS DOUBLE)) AS min_value, max(CAST(Survived AS DOUBLE)) AS max_value, CAST(NULL AS VARCHAR) AS min_text, CAST(NULL AS VARCHAR) AS max_text FROM passengers_labelled
UNION ALL
SELECT 'Pclass' AS column_name, count(Pclass) AS count, avg(CAST(Pclass AS DOUBLE)) AS mean, stddev_samp(CAST(Pclass AS DOUBLE)) AS stddev, min(CAST(Pclass AS DOUBLE)) AS min_value, max(CAST(Pclass AS DOUBLE)) AS max_value, CAST(NULL AS VARCHAR) AS min_text, CAST(NULL AS VARCHAR) AS max_text FROM passengers_labelled
UNION ALL
SELECT 'Name' AS column_name, count(Name) AS count, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, min(Name) AS min_text, max(Name) AS max_text FROM passengers_labelled
UNION ALL
SELECT 'Sex' AS column_name, count(Sex) AS count, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, min(Sex) AS min_text, max(Sex) AS max_text FROM passengers_labelled
UNION ALL
SELECT 'Age' AS column_name, count(Age) AS count, avg(CAST(Age AS DOUBLE)) AS mean, stddev_samp(CAST(Age AS DOUBLE)) AS stddev, min(CAST(Age AS DOUBLE)) AS min_value, max(CAST(Age AS DOUBLE)) AS max_value, CAST(NULL AS VARCHAR) AS min_text, CAST(NULL AS VARCHAR) AS max_text FROM passengers_labelled
UNION ALL
SELECT 'SibSp' AS column_name, count(SibSp) AS count, avg(CAST(SibSp AS DOUBLE)) AS mean, stddev_samp(CAST(SibSp AS DOUBLE)) AS stddev, min(CAST(SibSp AS DOUBLE)) AS min_value, max(CAST(SibSp AS DOUBLE)) AS max_value, CAST(NULL AS VARCHAR) AS min_text, CAST(NULL AS VARCHAR) AS max_text FROM passengers_labelled
UNION ALL
SELECT 'Parch' AS column_name, count(Parch) AS count, avg(CAST(Parch AS DOUBLE)) AS mean, stddev_samp(CAST(Parch AS DOUBLE)) AS stddev, min(CAST(Parch AS DOUBLE)) AS min_value, max(CAST(Parch AS DOUBLE)) AS max_value, CAST(NULL AS VARCHAR) AS min_text, CAST(NULL AS VARCHAR) AS max_text FROM passengers_labelled
UNION ALL
SELECT 'Ticket' AS column_name, count(Ticket) AS count, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, min(Ticket) AS min_text, max(Ticket) AS max_text FROM passengers_labelled
UNION ALL
SELECT 'Fare' AS column_name, count(Fare) AS count, avg(CAST(Fare AS DOUBLE)) AS mean, stddev_samp(CAST(Fare AS DOUBLE)) AS stddev, min(CAST(Fare AS DOUBLE)) AS min_value, max(CAST(Fare AS DOUBLE)) AS max_value, CAST(NULL AS VARCHAR) AS min_text, CAST(NULL AS VARCHAR) AS max_text FROM passengers_labelled
UNION ALL
SELECT 'Cabin' AS column_name, count(Cabin) AS count, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, min(Cabin) AS min_text, max(Cabin) AS max_text FROM passengers_labelled
UNION ALL
SELECT 'Embarked' AS column_name, count(Embarked) AS count, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, min(Embarked) AS min_text, max(Embarked) AS max_text FROM passengers_labelled
