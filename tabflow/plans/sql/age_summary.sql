-- Count, mean, sample standard deviation, minimum and maximum of known ages.
SELECT count(Age) AS count, avg(Age) AS mean, stddev_samp(Age) AS stddev, min(Age) AS min, max(Age) AS max
FROM passengers_labelled
