-- Exact lower median fare (rank ceil(n/2)), NaN and NULL ignored.
SELECT CAST(quantile_disc(Fare, 0.5) FILTER (WHERE NOT isnan(Fare)) AS DOUBLE) AS MedianFare
FROM passengers_labelled
