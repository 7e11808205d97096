-- Keyed 80/20 split: md5 of '42:' || id, first 8 hex digits below 'cccccccc' is train.
SELECT PassengerId,
       CASE WHEN substr(md5('42:' || CAST(PassengerId AS VARCHAR)), 1, 8) < 'cccccccc' THEN 'train' ELSE 'validation' END AS split
FROM passengers_labelled
