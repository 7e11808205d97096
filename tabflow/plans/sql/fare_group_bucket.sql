-- Price band of the raw fare, bins closed on the right; NULL and NaN are Very_High.
SELECT PassengerId, Fare,
       CASE WHEN Fare <= 7.91 THEN 'Low' WHEN Fare <= 14.454 THEN 'Medium' WHEN Fare <= 31 THEN 'High'
            ELSE 'Very_High' END AS FareGroup
FROM passengers_labelled
