-- Well-formed records of landed manifest files, typed, judged against each file's header.
WITH cleaned AS (
  SELECT file_name, line_no, line,
         CASE WHEN line_no = 1 THEN regexp_replace(regexp_replace(line, '\r$', ''), '^' || chr(65279), '')
              ELSE regexp_replace(line, '\r$', '') END AS text
  FROM manifest_lines
),
headers AS (
  SELECT file_name, text AS header, string_split(text, ',') AS cols FROM cleaned WHERE line_no = 1
),
fielded AS (
  SELECT c.file_name, c.line_no, c.line, c.text, h.header, h.cols,
         CASE WHEN regexp_full_match(',' || c.text, '(,("([^"]|"")*"|[^,"]*))+')
              THEN regexp_extract_all(',' || c.text, ',("([^"]|"")*"|[^,"]*)', 1) END AS fields
  FROM cleaned c LEFT JOIN headers h ON c.file_name = h.file_name
),
valued AS (
  SELECT f.file_name, f.line_no, f.line, f.text, f.header, f.fields, len(h.cols) AS width,
         CASE WHEN list_position(h.cols, 'PassengerId') > 0 THEN NULLIF(CASE WHEN starts_with(f.fields[list_position(h.cols, 'PassengerId')], '"') THEN replace(substr(f.fields[list_position(h.cols, 'PassengerId')], 2, length(f.fields[list_position(h.cols, 'PassengerId')]) - 2), '""', '"') ELSE f.fields[list_position(h.cols, 'PassengerId')] END, '') END AS r_PassengerId,
         CASE WHEN list_position(h.cols, 'Survived') > 0 THEN NULLIF(CASE WHEN starts_with(f.fields[list_position(h.cols, 'Survived')], '"') THEN replace(substr(f.fields[list_position(h.cols, 'Survived')], 2, length(f.fields[list_position(h.cols, 'Survived')]) - 2), '""', '"') ELSE f.fields[list_position(h.cols, 'Survived')] END, '') END AS r_Survived,
         CASE WHEN list_position(h.cols, 'Pclass') > 0 THEN NULLIF(CASE WHEN starts_with(f.fields[list_position(h.cols, 'Pclass')], '"') THEN replace(substr(f.fields[list_position(h.cols, 'Pclass')], 2, length(f.fields[list_position(h.cols, 'Pclass')]) - 2), '""', '"') ELSE f.fields[list_position(h.cols, 'Pclass')] END, '') END AS r_Pclass,
         CASE WHEN list_position(h.cols, 'Name') > 0 THEN NULLIF(CASE WHEN starts_with(f.fields[list_position(h.cols, 'Name')], '"') THEN replace(substr(f.fields[list_position(h.cols, 'Name')], 2, length(f.fields[list_position(h.cols, 'Name')]) - 2), '""', '"') ELSE f.fields[list_position(h.cols, 'Name')] END, '') END AS r_Name,
         CASE WHEN list_position(h.cols, 'Sex') > 0 THEN NULLIF(CASE WHEN starts_with(f.fields[list_position(h.cols, 'Sex')], '"') THEN replace(substr(f.fields[list_position(h.cols, 'Sex')], 2, length(f.fields[list_position(h.cols, 'Sex')]) - 2), '""', '"') ELSE f.fields[list_position(h.cols, 'Sex')] END, '') END AS r_Sex,
         CASE WHEN list_position(h.cols, 'Age') > 0 THEN NULLIF(CASE WHEN starts_with(f.fields[list_position(h.cols, 'Age')], '"') THEN replace(substr(f.fields[list_position(h.cols, 'Age')], 2, length(f.fields[list_position(h.cols, 'Age')]) - 2), '""', '"') ELSE f.fields[list_position(h.cols, 'Age')] END, '') END AS r_Age,
         CASE WHEN list_position(h.cols, 'SibSp') > 0 THEN NULLIF(CASE WHEN starts_with(f.fields[list_position(h.cols, 'SibSp')], '"') THEN replace(substr(f.fields[list_position(h.cols, 'SibSp')], 2, length(f.fields[list_position(h.cols, 'SibSp')]) - 2), '""', '"') ELSE f.fields[list_position(h.cols, 'SibSp')] END, '') END AS r_SibSp,
         CASE WHEN list_position(h.cols, 'Parch') > 0 THEN NULLIF(CASE WHEN starts_with(f.fields[list_position(h.cols, 'Parch')], '"') THEN replace(substr(f.fields[list_position(h.cols, 'Parch')], 2, length(f.fields[list_position(h.cols, 'Parch')]) - 2), '""', '"') ELSE f.fields[list_position(h.cols, 'Parch')] END, '') END AS r_Parch,
         CASE WHEN list_position(h.cols, 'Ticket') > 0 THEN NULLIF(CASE WHEN starts_with(f.fields[list_position(h.cols, 'Ticket')], '"') THEN replace(substr(f.fields[list_position(h.cols, 'Ticket')], 2, length(f.fields[list_position(h.cols, 'Ticket')]) - 2), '""', '"') ELSE f.fields[list_position(h.cols, 'Ticket')] END, '') END AS r_Ticket,
         CASE WHEN list_position(h.cols, 'Fare') > 0 THEN NULLIF(CASE WHEN starts_with(f.fields[list_position(h.cols, 'Fare')], '"') THEN replace(substr(f.fields[list_position(h.cols, 'Fare')], 2, length(f.fields[list_position(h.cols, 'Fare')]) - 2), '""', '"') ELSE f.fields[list_position(h.cols, 'Fare')] END, '') END AS r_Fare,
         CASE WHEN list_position(h.cols, 'Cabin') > 0 THEN NULLIF(CASE WHEN starts_with(f.fields[list_position(h.cols, 'Cabin')], '"') THEN replace(substr(f.fields[list_position(h.cols, 'Cabin')], 2, length(f.fields[list_position(h.cols, 'Cabin')]) - 2), '""', '"') ELSE f.fields[list_position(h.cols, 'Cabin')] END, '') END AS r_Cabin,
         CASE WHEN list_position(h.cols, 'Embarked') > 0 THEN NULLIF(CASE WHEN starts_with(f.fields[list_position(h.cols, 'Embarked')], '"') THEN replace(substr(f.fields[list_position(h.cols, 'Embarked')], 2, length(f.fields[list_position(h.cols, 'Embarked')]) - 2), '""', '"') ELSE f.fields[list_position(h.cols, 'Embarked')] END, '') END AS r_Embarked
  FROM fielded f LEFT JOIN headers h ON f.file_name = h.file_name
),
classified AS (
  SELECT *,
         CASE WHEN line_no = 1 OR text = header THEN 'header'
              WHEN text = '' THEN 'blank'
              WHEN fields IS NOT NULL AND len(fields) = width AND (r_PassengerId IS NULL OR TRY_CAST(r_PassengerId AS BIGINT) IS NOT NULL) AND (r_Survived IS NULL OR TRY_CAST(r_Survived AS INTEGER) IS NOT NULL) AND (r_Pclass IS NULL OR TRY_CAST(r_Pclass AS INTEGER) IS NOT NULL) AND (r_Age IS NULL OR TRY_CAST(r_Age AS DOUBLE) IS NOT NULL) AND (r_SibSp IS NULL OR TRY_CAST(r_SibSp AS INTEGER) IS NOT NULL) AND (r_Parch IS NULL OR TRY_CAST(r_Parch AS INTEGER) IS NOT NULL) AND (r_Fare IS NULL OR TRY_CAST(r_Fare AS DOUBLE) IS NOT NULL) THEN 'record'
              ELSE 'malformed' END AS kind
  FROM valued
)
SELECT file_name, line_no,
       TRY_CAST(r_PassengerId AS BIGINT) AS PassengerId,
         TRY_CAST(r_Survived AS INTEGER) AS Survived,
         TRY_CAST(r_Pclass AS INTEGER) AS Pclass,
         r_Name AS Name,
         r_Sex AS Sex,
         TRY_CAST(r_Age AS DOUBLE) AS Age,
         TRY_CAST(r_SibSp AS INTEGER) AS SibSp,
         TRY_CAST(r_Parch AS INTEGER) AS Parch,
         r_Ticket AS Ticket,
         TRY_CAST(r_Fare AS DOUBLE) AS Fare,
         r_Cabin AS Cabin,
         r_Embarked AS Embarked
FROM classified
WHERE kind = 'record'
