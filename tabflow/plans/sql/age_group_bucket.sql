-- Life stage of the raw age, bins closed on the right; NULL and NaN are Senior.
SELECT PassengerId, Age,
       CASE WHEN Age <= 12 THEN 'Child' WHEN Age <= 18 THEN 'Teen' WHEN Age <= 35 THEN 'Young_Adult'
            WHEN Age <= 60 THEN 'Adult' ELSE 'Senior' END AS AgeGroup
FROM passengers_labelled
