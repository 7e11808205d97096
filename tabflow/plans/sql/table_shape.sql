-- Row count, column count, names and Spark SQL type names of both tables.
SELECT 'passengers_labelled' AS table_name, count(*) AS row_count, CAST(12 AS INTEGER) AS column_count,
       ['PassengerId', 'Survived', 'Pclass', 'Name', 'Sex', 'Age', 'SibSp', 'Parch', 'Ticket', 'Fare', 'Cabin', 'Embarked'] AS column_names,
       ['bigint', 'int', 'int', 'string', 'string', 'double', 'int', 'int', 'string', 'double', 'string', 'string'] AS column_types
FROM passengers_labelled
UNION ALL
SELECT 'passengers_unlabelled', count(*), CAST(11 AS INTEGER),
       ['PassengerId', 'Pclass', 'Name', 'Sex', 'Age', 'SibSp', 'Parch', 'Ticket', 'Fare', 'Cabin', 'Embarked'],
       ['bigint', 'int', 'string', 'string', 'double', 'int', 'int', 'string', 'double', 'string', 'string']
FROM passengers_unlabelled
