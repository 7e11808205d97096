-- Exact lower median age (rank ceil(n/2)) per (class, recorded sex), NaN and NULL ignored.
SELECT Pclass, Sex, CAST(quantile_disc(Age, 0.5) FILTER (WHERE NOT isnan(Age)) AS DOUBLE) AS MedianAge
FROM passengers_labelled
GROUP BY Pclass, Sex
