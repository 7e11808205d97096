-- Passengers tied to the smallest one with the same ticket, or the same surname, fare and port,
-- and everyone who can be reached over such ties.
WITH RECURSIVE people AS (
  SELECT PassengerId AS id, NULLIF(Ticket, '') AS ticket, CASE WHEN contains(Name, ',') THEN NULLIF(split_part(Name, ',', 1), '') END AS surname,
         CASE WHEN NOT isnan(Fare) THEN Fare END AS fare, NULLIF(Embarked, '') AS port
  FROM passengers_labelled
),
ties AS (
  SELECT id AS a, min(id) OVER (PARTITION BY ticket) AS b FROM people WHERE ticket IS NOT NULL
  UNION
  SELECT id, min(id) OVER (PARTITION BY surname, fare, port) FROM people WHERE surname IS NOT NULL AND fare IS NOT NULL AND port IS NOT NULL
),
steps AS (SELECT a, b FROM ties WHERE a <> b UNION SELECT b, a FROM ties WHERE a <> b),
reached AS (
  SELECT id, id AS other FROM people
  UNION
  SELECT r.id, s.b FROM reached r JOIN steps s ON r.other = s.a
),
groups AS (SELECT id AS PassengerId, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY id)
SELECT PassengerId, group_id, group_size,
       CASE WHEN substr(md5('42:' || CAST(group_id AS VARCHAR)), 1, 8) < 'cccccccc' THEN 'train' ELSE 'validation' END AS split
FROM groups
