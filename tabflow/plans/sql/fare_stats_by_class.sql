-- Fare mean, minimum, maximum and sample standard deviation per class.
SELECT Pclass,
       avg(Fare) AS Avg_Fare,
       min(Fare) AS Min_Fare,
       max(Fare) AS Max_Fare,
       stddev_samp(Fare) AS StdDev_Fare
FROM passengers_labelled
GROUP BY Pclass
ORDER BY Pclass NULLS FIRST
