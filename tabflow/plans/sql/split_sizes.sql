-- Rows on each side of the keyed split.
SELECT CASE WHEN substr(md5('42:' || CAST(PassengerId AS VARCHAR)), 1, 8) < 'cccccccc' THEN 'train' ELSE 'validation' END AS split,
       count(*) AS rows
FROM passengers_labelled
GROUP BY 1
ORDER BY 1
