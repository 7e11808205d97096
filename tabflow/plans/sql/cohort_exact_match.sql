-- Age 17, female, first class, one parent or child aboard.
SELECT PassengerId, Name, Age, Sex, Pclass, Parch, Survived
FROM passengers_labelled
WHERE Age = 17 AND Sex = 'female' AND Pclass = 1 AND Parch = 1
