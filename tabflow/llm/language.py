"""Language identification with a string kernel.

Two texts are compared by the character n-grams (one to three letters) that
occur in both: the number of shared n-grams over the geometric mean of how
many each has. A bounded sample of labelled texts gives the landmarks of a
Nyström approximation of that kernel, on which one-versus-rest kernel ridge
regression is solved. A batch of texts is then scored by two matrix products:
its presence matrix times the landmarks, times the coefficients.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabflow.llm.columns import utf8

UNDETERMINED = "und"
FEATURE_BITS = 15
#: Odd multipliers that spread n-grams of each length over the features.
SPREAD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype=np.uint64)
#: Texts scored by one matrix product; their presence takes 16 MB.
BLOCK_TEXTS = 128


@dataclass(frozen=True)
class LanguageModel:
    """Landmark texts as packed presence rows, and a coefficient for each
    landmark and language."""

    languages: tuple[str, ...]
    landmarks: np.ndarray
    coefficients: np.ndarray


@functools.cache
def _letters() -> np.ndarray:
    """Whether each Unicode code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def ngram_presence(text: bytes) -> np.ndarray:
    """Which hashed character n-grams the whole text has; none without a letter.

    Case is folded and every run of other characters counts as one space.
    """
    present = np.zeros(1 << FEATURE_BITS, dtype=bool)
    codes = np.frombuffer(text.decode("utf-8", "replace").lower().encode("utf-32-le", "replace"), dtype=np.uint32)
    letter = _letters()[codes]
    if not letter.any():
        return present
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    grams = np.where(letter, codes, np.uint32(32))[keep].astype(np.uint64)
    shift = np.uint64(64 - FEATURE_BITS)
    code = grams
    for n, spread in enumerate(SPREAD):
        if n:
            code = (code[:-1] << np.uint64(21)) | grams[n:]
        present[(code * spread) >> shift] = True
    return present


class Landmarks:
    """Landmark texts, ready to be compared with many blocks of texts."""

    def __init__(self, present: np.ndarray):
        self.used = np.flatnonzero(present.any(0))
        self.present = present[:, self.used].astype(np.float32)
        self.sizes = np.sqrt(np.maximum(present.sum(1), 1))

    def kernel(self, rows: np.ndarray) -> np.ndarray:
        """Normalised count of shared n-grams for each row and landmark."""
        sizes = np.sqrt(np.maximum(rows.sum(1), 1))
        return rows[:, self.used].astype(np.float32) @ self.present.T / sizes[:, None] / self.sizes


def training_sample(labelled: DataFrame, key: str, label: str, text: str, rows: int) -> DataFrame:
    """At most ``rows`` texts with their label, shared evenly between the
    labels and chosen by a hash of the key, so reruns choose alike.

    The first pass counts rows for each label and reads no text. The rank is
    taken over about twice the rows wanted, never over a whole label.
    """
    usable = labelled.where(F.col(label).isNotNull() & F.col(text).isNotNull() & F.col(key).isNotNull())
    counts = {r[0]: r[1] for r in usable.groupBy(label).count().orderBy(F.desc("count"), label).limit(rows).collect()}
    if not counts:
        return usable.select(F.col(label).alias("label"), utf8(text).alias("text")).limit(0)
    each = max(1, rows // len(counts))
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, (2.0 * each + 50) / n))])
    draw = F.pmod(F.xxhash64(F.col(key)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    drawn = usable.withColumn("__draw", draw).where(F.col("__draw") < F.element_at(share, F.col(label)))
    rank = F.row_number().over(Window.partitionBy(label).orderBy("__draw", key, text))
    return drawn.withColumn("__rank", rank).where(F.col("__rank") <= each).select(
        F.col(label).alias("label"), utf8(text).alias("text"))


def fit_language_model(
    labelled: DataFrame,
    key: str = "doc_id",
    label: str = "lang",
    text: str = "text",
    sample_rows: int = 2000,
    landmarks: int = 256,
    ridge: float = 1e-2,
) -> LanguageModel:
    """Learn the languages named in ``label`` from at most ``sample_rows`` texts.

    Rows with a NULL label, key or text are left out; without any usable row
    the model knows no language and finds every text undetermined.
    """

    def presence(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            packed = [np.packbits(ngram_presence(t)).tobytes() for t in batch["text"]]
            yield pd.DataFrame({"label": batch["label"], "packed": packed})

    sample = training_sample(labelled, key, label, text, sample_rows)
    # At most sample_rows rows of a few kilobytes each.
    rows = sorted(map(tuple, sample.mapInPandas(presence, "label string, packed binary").collect()))
    rows = [(name, packed) for name, packed in rows if any(packed)]
    if not rows:
        return LanguageModel((), np.zeros((0, 0), np.uint8), np.zeros((0, 0)))
    names = tuple(dict.fromkeys(name for name, _ in rows))
    packed = np.stack([np.frombuffer(p, dtype=np.uint8) for _, p in rows])
    x = np.unpackbits(packed, axis=1).astype(bool)
    chosen = np.unique(np.linspace(0, len(rows) - 1, min(landmarks, len(rows))).astype(int))
    to_landmarks = Landmarks(x[chosen]).kernel(x).astype(np.float64)
    values, vectors = np.linalg.eigh(to_landmarks[chosen])
    firm = values > 1e-6 * values.max()
    whiten = vectors[:, firm] / np.sqrt(values[firm])
    z = to_landmarks @ whiten
    y = np.where(np.array([name for name, _ in rows])[:, None] == np.array(names)[None, :], 1.0, -1.0)
    # Each language weighs the same, however many texts it gave.
    weight = 1.0 / (y > 0).sum(0)[y.argmax(1)]
    weight *= len(rows) / weight.sum()
    solved = np.linalg.solve(z.T @ (z * weight[:, None]) + ridge * len(rows) / len(chosen) * np.eye(z.shape[1]), z.T @ (y * weight[:, None]))
    return LanguageModel(names, packed[chosen], whiten @ solved)


def identify_language(docs: DataFrame, model: LanguageModel, text: str | Column = "text") -> Column:
    """A struct of ``lang`` and ``score`` (0 to 1) for each whole text.

    A NULL or empty text, or one without a letter, is ``und`` with score 0.
    Ties go to the language that sorts first.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def identified(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = shared.value
        landmarks = Landmarks(np.unpackbits(known.landmarks, axis=1).astype(bool)) if known.languages else None
        for batch in batches:
            langs, scores = np.full(len(batch), UNDETERMINED, dtype=object), np.zeros(len(batch))
            for at in range(0, len(batch) if known.languages else 0, BLOCK_TEXTS):
                rows = np.stack([ngram_presence(t) for t in batch.iloc[at:at + BLOCK_TEXTS]])
                margins = landmarks.kernel(rows) @ known.coefficients
                best, lettered = margins.argmax(1), rows.any(1)
                langs[at:at + len(rows)] = np.where(lettered, np.array(known.languages, dtype=object)[best], UNDETERMINED)
                scores[at:at + len(rows)] = np.where(lettered, np.clip((margins.max(1) + 1) / 2, 0, 1), 0)
            yield pd.DataFrame({"lang": langs, "score": scores})

    return identified.asNondeterministic()(utf8(text))
