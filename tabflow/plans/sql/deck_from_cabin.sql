-- Deck: first character of the cabin, or Unknown when missing.
SELECT PassengerId, Cabin,
       CASE WHEN Cabin IS NULL OR Cabin = '' THEN 'Unknown' ELSE substr(Cabin, 1, 1) END AS Deck
FROM passengers_labelled
