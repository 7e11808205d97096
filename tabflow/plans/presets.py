"""The passenger preset: column names and the constants of the survival model.

These values define the job's results and are stated here in one place;
the operators themselves take column names and constants as parameters.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Honorific: the ASCII letters between a space and a full stop (group 1).
TITLE_PATTERN = r" ([A-Za-z]+)\."

# Honorific folding: the new value, then the raw titles it replaces.
TITLE_RECODE = {
    "Rare": ["Capt", "Col", "Countess", "Don", "Dona", "Dr", "Jonkheer", "Lady", "Major", "Rev", "Sir"],
    "Miss": ["Mlle", "Ms"],
    "Mrs": ["Mme"],
}

# Life-stage bins on age, closed on the right: upper edges, then labels.
AGE_EDGES = [12.0, 18.0, 35.0, 60.0]
AGE_LABELS = ["Child", "Teen", "Young_Adult", "Adult", "Senior"]

# Price bands on fare, closed on the right: upper edges, then labels.
FARE_EDGES = [7.91, 14.454, 31.0]
FARE_LABELS = ["Low", "Medium", "High", "Very_High"]

# Deck: first character of the cabin code, or this value when missing.
DECK_DEFAULT = "Unknown"

# Model inputs, in vector order.
CATEGORICAL_FEATURES = ["Sex", "Embarked", "Title", "AgeGroup", "FareGroup", "Deck"]
NUMERIC_FEATURES = ["Pclass", "Age", "SibSp", "Parch", "Fare", "FamilySize", "IsAlone"]

# Random forest settings, the depths to choose from, and the split's seed.
FOREST_PARAMS = {"numTrees": 100, "maxDepth": 10, "maxBins": 32, "seed": 42}
DEPTHS = (5, 10, 15)
SPLIT_SEED = 42

# Ten-year bands for the age profile.
AGE_BAND_WIDTH = 10


@dataclass(frozen=True)
class PassengerSpec:
    """Column names of a passenger table and the derived feature names."""

    id_col: str = "PassengerId"
    label: str = "Survived"
    group_keys: tuple[str, ...] = ("Pclass", "Sex")
    age: str = "Age"
    fare: str = "Fare"
    port: str = "Embarked"
    name: str = "Name"
    cabin: str = "Cabin"
    ticket: str = "Ticket"
    siblings: str = "SibSp"
    parents: str = "Parch"
    categorical: tuple[str, ...] = tuple(CATEGORICAL_FEATURES)
    numeric: tuple[str, ...] = tuple(NUMERIC_FEATURES)
    forest: dict = field(default_factory=lambda: dict(FOREST_PARAMS))


PASSENGERS = PassengerSpec()
