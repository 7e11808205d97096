"""Feature derivation for the passenger model.

``derive_features`` adds the honorific, family size, travelling-alone flag,
life-stage and price-band labels and the deck, all in one projection of
built-in expressions (a single code-generated stage). ``engineer_features``
runs imputation first, so the bins see filled values, then drops the free
text columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.functions.columns import bucketize, extract_token, indicator, prefix_category, recode, row_sum
from tabflow.operators.impute import Imputation
from tabflow.plans.presets import (
    AGE_EDGES,
    AGE_LABELS,
    DECK_DEFAULT,
    FARE_EDGES,
    FARE_LABELS,
    PASSENGERS,
    TITLE_PATTERN,
    TITLE_RECODE,
    PassengerSpec,
)


def title(name):
    """The honorific in a name, folded into common values."""
    return recode(extract_token(name, TITLE_PATTERN, 1), TITLE_RECODE)


def family_size(spec: PassengerSpec = PASSENGERS):
    """SibSp + Parch + 1; NULL when either is NULL."""
    return row_sum([spec.siblings, spec.parents], 1)


def derive_features(df: DataFrame, spec: PassengerSpec = PASSENGERS) -> DataFrame:
    """Add Title, FamilySize, IsAlone, AgeGroup, FareGroup and Deck."""
    size = family_size(spec)
    return df.withColumns({
        "Title": title(F.col(spec.name)),
        "FamilySize": size,
        "IsAlone": indicator(size == 1),
        "AgeGroup": bucketize(F.col(spec.age), AGE_EDGES, AGE_LABELS),
        "FareGroup": bucketize(F.col(spec.fare), FARE_EDGES, FARE_LABELS),
        "Deck": prefix_category(F.col(spec.cabin), 1, DECK_DEFAULT),
    })


def feature_columns(spec: PassengerSpec, keep_id: bool, with_label: bool) -> list[str]:
    """Column order of a feature table."""
    cols = [
        "Pclass", spec.group_keys[1], spec.age, spec.siblings, spec.parents, spec.fare, spec.port,
        "Title", "FamilySize", "IsAlone", "AgeGroup", "FareGroup", "Deck",
    ]
    if keep_id:
        cols = [spec.id_col] + cols
    if with_label:
        cols = cols + [spec.label]
    return cols


def engineer_features(
    df: DataFrame,
    imputation: Imputation,
    spec: PassengerSpec = PASSENGERS,
    keep_id: bool = True,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Impute, derive and drop: the model's feature table for ``df``.

    Statistics come from ``imputation`` only, so the table being transformed
    never changes them. Name, Ticket and Cabin are dropped; the id is kept
    when ``keep_id``; the label passes through when present; ``keep`` names
    further columns carried in front (such as a record's file and line).
    """
    filled = imputation.transform(df)
    derived = derive_features(filled, spec)
    return derived.select(*keep, *feature_columns(spec, keep_id, spec.label in df.columns))
