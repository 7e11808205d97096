"""Toxic passages by maximum-scoring segments.

Each word has a log-odds of toxic against other texts, with a Dirichlet prior
from both together. Only words that stand out significantly keep their score;
every other word costs a little. One linear scan then finds every maximal
segment of a text, extreme-value statistics tell which ones chance would
hardly give, and their sum is calibrated to a probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.llm.columns import utf8

WORD = re.compile(r"[^\W_]+")


@dataclass(frozen=True)
class ToxicityModel:
    """Scores of the words that stand out, the cost of others, the scale of
    the extreme-value distribution, and the calibration's knots."""

    scores: dict[str, float]
    other: float
    scale: float
    strengths: tuple[float, ...]
    chances: tuple[float, ...]


def words_of(text: bytes) -> list[str]:
    """Runs of letters and digits, in lower case."""
    return WORD.findall(text.decode("utf-8", "replace").lower())


def maximal_segments(hits: Sequence[tuple[int, float]], other: float) -> list[tuple[int, int, float]]:
    """All maximal segments as first word, last word and score, in linear time.

    ``hits`` are places and positive scores; every word between costs
    ``other``. A segment grows to the left whenever that raises its score.
    """
    before: list[float] = []
    after: list[float] = []
    span: list[tuple[int, int]] = []
    lower: list[int] = []
    total, last = 0.0, -1
    for place, score in hits:
        total += other * (place - last - 1)
        left, first, last = total, place, place
        total += score
        while True:
            j = len(before) - 1
            while j >= 0 and before[j] >= left:
                j = lower[j]
            if j < 0 or after[j] >= total:
                break
            left, first = before[j], span[j][0]
            del before[j:], after[j:], span[j:], lower[j:]
        before.append(left)
        after.append(total)
        span.append((first, place))
        lower.append(j)
    return [(a, b, end - start) for (a, b), start, end in zip(span, before, after)]


def word_log_odds(labelled: DataFrame, text: str, toxic: str, prior_share: float = 0.05, min_z: float = 3.0, min_score: float = 2.0, chance_words: int = 100) -> pd.DataFrame:
    """``word``, log-odds ``score`` and its share ``p`` in other texts.

    The prior is the distribution of all texts' words, weighing
    ``prior_share`` of them. A text counts each word once, so a long text or a repeated word weighs no
    more than others. Words need a z-score of ``min_z`` and, so that everyday
    words with a slight lean stay out, a log-odds of ``min_score``. The more
    different words there are, the more of them stand out by chance, so the
    z-score asked for rises until about ``chance_words`` such words are left.
    Every word beyond it is kept.
    """

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sides = {0: Counter(), 1: Counter()}
            for t, label in zip(batch["text"], batch["toxic"]):
                sides[int(label)].update(set(words_of(t)))
            for label, words in sides.items():
                yield pd.DataFrame({"word": list(words), "toxic": np.full(len(words), label), "n": list(words.values())})

    rows = labelled.where(F.col(toxic).isin(0, 1)).select(utf8(text).alias("text"), F.col(toxic).cast("int").alias("toxic"))
    side = lambda label: F.sum(F.when(F.col("toxic") == label, F.col("n")).otherwise(0)).cast("double")
    words = rows.mapInPandas(counted, "word string, toxic int, n long").groupBy("word").agg(side(1).alias("a"), side(0).alias("b")).persist()
    a, b, different = words.agg(F.sum("a"), F.sum("b"), F.count("*")).first()
    if not a or not b:
        words.unpersist()
        return pd.DataFrame({"word": [], "score": [], "p": []})
    prior = prior_share * (a + b)
    expected = F.lit(prior) * (F.col("a") + F.col("b")) / F.lit(a + b)
    x, y = F.col("a") + expected, F.col("b") + expected
    score = F.log(x / (a + prior - x)) - F.log(y / (b + prior - y))
    scored = words.select("word", score.alias("score"), (y / (b + prior)).alias("p"), (score / F.sqrt(1 / x + 1 / y)).alias("z"))
    firm = max(min_z, NormalDist().inv_cdf(1 - min(0.5, chance_words / different)))
    kept = scored.where((F.col("z") >= firm) & (F.col("score") >= min_score)).orderBy(F.desc("z"), "word").select("word", "score", "p").toPandas()
    words.unpersist()
    return kept


def extreme_value_scale(scores: np.ndarray, shares: np.ndarray, other: float) -> float:
    """The scale at which a random word's exponential score has mean one."""
    low, high = 0.0, 50.0
    for _ in range(80):
        middle = (low + high) / 2
        mean = float((shares * np.exp(np.minimum(middle * scores, 700))).sum() + (1 - shares.sum()) * math.exp(middle * other))
        low, high = (middle, high) if mean < 1 else (low, middle)
    return max(low, 1e-6)


def find_passages(words: Sequence[str], model: ToxicityModel, max_expected: float = 0.05) -> list[tuple[int, int, float]]:
    """First and last word and strength of every significant passage.

    In a text of m words, chance gives about m exp(-scale * score) segments
    this good; passages with at most ``max_expected`` are significant, and
    their strength is the negative logarithm of that number.
    """
    known = model.scores
    hits = [(i, known[w]) for i, w in enumerate(words) if w in known]
    strength = lambda score: model.scale * score - math.log(len(words))
    return [(a, b, strength(s)) for a, b, s in maximal_segments(hits, model.other) if strength(s) >= -math.log(max_expected)]


def toxic_passages(docs: DataFrame, model: ToxicityModel, text: str | Column = "text") -> Column:
    """A struct of ``strength`` (of all passages together), ``score`` (0 to 1)
    and ``passages``. NULL and empty texts have no passage and the lowest score."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("strength double, score double, passages array<struct<first:int,last:int,strength:double>>")
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = shared.value
        for batch in batches:
            passages = [find_passages(words_of(t), known) for t in batch]
            strength = np.array([sum(s for _, _, s in p) for p in passages], dtype=float)
            yield pd.DataFrame({
                "strength": strength, "score": np.interp(strength, known.strengths, known.chances),
                "passages": pd.Series([[{"first": a, "last": b, "strength": s} for a, b, s in p] for p in passages], dtype=object)})

    return found.asNondeterministic()(utf8(text))


def _calibrated(bins: Sequence[tuple[int, int, int]]) -> tuple[tuple[float, ...], tuple[float, ...]]:
    """Rising chances of being toxic by strength: neighbouring bins that would
    fall are pooled. One toxic and one other text are added to the whole."""
    everything = sum(n for _, n, _ in bins)
    rate = (sum(t for *_, t in bins) + 1) / (everything + 2)
    pools: list[list[float]] = []
    for strength, n, toxic in sorted(bins):
        pools.append([strength * (n + 1), n + 1, toxic + rate])
        while len(pools) > 1 and pools[-2][2] / pools[-2][1] >= pools[-1][2] / pools[-1][1]:
            last = pools.pop()
            pools[-1] = [x + y for x, y in zip(pools[-1], last)]
    return tuple(s / n for s, n, _ in pools) or (0.0,), tuple(t / n for _, n, t in pools) or (0.0,)


def fit_toxicity_model(labelled: DataFrame, text: str = "text", toxic: str = "toxic", other: float = -0.05) -> ToxicityModel:
    """Learn word scores and the calibration from all labelled texts.

    Rows whose label is neither 0 nor 1 are left out. Without texts of both
    kinds no word stands out and every text gets the same score.
    """
    odds = word_log_odds(labelled, text, toxic)
    scores = odds["score"].to_numpy(dtype=float)
    scale = extreme_value_scale(scores, odds["p"].to_numpy(dtype=float), other) if len(odds) else 1.0
    model = ToxicityModel(dict(zip(odds["word"], scores.tolist())), other, scale, (0.0,), (0.0,))
    judged = labelled.where(F.col(toxic).isin(0, 1)).select(F.col(toxic).alias("toxic"), toxic_passages(labelled, model, text).alias("p"))
    # Whole strengths up to 100: a bounded number of bins.
    strength = F.least(F.ceil("p.strength"), F.lit(100)).cast("int").alias("bin")
    bins = judged.groupBy(strength).agg(F.count("*"), F.sum("toxic")).collect()
    return ToxicityModel(model.scores, other, scale, *_calibrated([tuple(map(int, b)) for b in bins]))
