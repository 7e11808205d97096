-- Aged exactly 19 or 20, male, third class, travelling alone.
SELECT PassengerId, Name, Age, Sex, Pclass, SibSp, Parch, Survived
FROM passengers_labelled
WHERE Age IN (19, 20) AND Sex = 'male' AND Pclass = 3 AND SibSp = 0 AND Parch = 0
