"""Short codes for vectors: each part of a vector becomes the number of the
nearest entry in that part's codebook.

Components are turned into whole numbers first, so distances, means and ties
come out the same on any machine. Codebooks are improved in rounds: every part
goes to its nearest entry, then each entry becomes the mean of its parts.

The nearest entry is found by way of a coarse grid. For a grid cell, an entry
whose least distance to the cell exceeds another entry's greatest distance can
never be the nearest to anything in it. Which entries remain is worked out once
for each cell and remembered; only those are compared exactly.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.operators.joins import lookup_join
from tabflow.session import materialize

#: Whole-number steps in one unit of a component.
STEPS = 256
#: Components beyond this could overflow a squared distance.
LARGEST = float(1 << 20)
#: Grid cells that a worker remembers for each part.
CELLS = 200_000
ROWS = 8192


@dataclass(frozen=True)
class Codebooks:
    """The entries of every part: whole numbers by part, entry and position."""

    entries: tuple[np.ndarray, ...]

    def listed(self) -> str:
        """All components, joined by commas."""
        return ",".join(str(x) for part in self.entries for x in part.ravel().tolist())


class CellSearch:
    """Nearest entries of one part, by remembered grid cells."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        # A cell is about half as wide as the entries lie apart in a component.
        spread = int(entries.max(initial=0) - entries.min(initial=0)) if entries.size else 0
        self.width = max(1, spread // 8)
        self.known: dict[bytes, np.ndarray] = {}

    def _near(self, cells: np.ndarray) -> np.ndarray:
        """For each cell, which entries can be nearest to a point in it."""
        low = cells[:, None, :] * self.width
        high = low + self.width - 1
        least = np.maximum(np.maximum(low - self.entries, self.entries - high), 0)
        most = np.maximum(np.abs(self.entries - low), np.abs(high - self.entries))
        bound = (most * most).sum(axis=2).min(axis=1)
        return (least * least).sum(axis=2) <= bound[:, None]

    def remembered(self, cells: np.ndarray) -> np.ndarray:
        """``_near`` for different cells, worked out for new ones only."""
        keys = [xxhash.xxh3_128_digest(cell.tobytes()) for cell in cells]
        if len(self.known) > CELLS:
            self.known.clear()
        new = [i for i, key in enumerate(keys) if key not in self.known]
        for at in range(0, len(new), 1024):
            some = new[at:at + 1024]
            for i, near in zip(some, self._near(cells[some])):
                self.known[keys[i]] = near
        return np.stack([self.known[key] for key in keys])

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each point's nearest entry, ties to the lower index, and the
        squared distance to it."""
        cells, cell = np.unique(points // self.width, axis=0, return_inverse=True)
        near = self.remembered(cells)
        tried = near.sum(axis=1)[cell.ravel()]
        point = np.repeat(np.arange(len(points)), tried)
        entry = np.nonzero(near[cell.ravel()])[1]
        apart = points[point] - self.entries[entry]
        distance = (apart * apart).sum(axis=1)
        starts = np.concatenate(([0], tried.cumsum()[:-1]))
        best = np.minimum.reduceat(distance, starts)
        # Entries come in ascending order, so the first at the least distance wins.
        hits = np.flatnonzero(distance == np.repeat(best, tried))
        first = hits[np.searchsorted(hits, starts)]
        return entry[first], best


def whole_vectors(vectors: DataFrame, key: str, vector: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """``id``, the components as whole numbers in ``v``, and the ``keep``
    columns as ``k0``, ``k1``, ...; without rows whose vector is NULL or empty,
    holds a NULL or a number that is not finite, or has another length than the
    first one by key."""
    value = F.col(vector).cast("array<double>")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    step = lambda x: F.when(F.abs(x) <= LARGEST, F.floor(x * STEPS)).otherwise(
        F.raise_error(F.lit(f"a component of {vector} is beyond {LARGEST:.0f}")).cast("long"))
    good = vectors.where(value.isNotNull() & (F.size(value) > 0) & finite)
    first = good.select(F.min_by(F.size(value), F.struct(F.col(key).isNull(), F.col(key), value)).alias("n")).first()
    return good.where(F.size(value) == (first["n"] or 0)).select(F.col(key).alias("id"), F.transform(value, step).alias("v"), *[F.col(c).alias(f"k{i}") for i, c in enumerate(keep)])


def _parts_of(batch: pd.Series, parts: int) -> Iterator[tuple[int, np.ndarray]]:
    rows = np.stack(batch.to_numpy()).astype(np.int64)
    for number, columns in enumerate(np.array_split(np.arange(rows.shape[1]), parts)):
        yield number, rows[:, columns]


def _means(rows: DataFrame, books: Codebooks) -> Codebooks:
    """The codebooks after one round: each used entry becomes the mean of the
    parts nearest to it, rounded down."""
    parts = len(books.entries)

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        searches = [CellSearch(e) for e in books.entries]
        totals = [np.zeros((len(e), e.shape[1] + 1), dtype=np.int64) for e in books.entries]
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                for number, points in _parts_of(batch["v"].iloc[at:at + ROWS], parts):
                    entry, _ = searches[number].nearest(points)
                    np.add.at(totals[number], entry, np.column_stack((points, np.ones(len(points), dtype=np.int64))))
        for number, total in enumerate(totals):
            entry, place = np.nonzero(np.broadcast_to(total[:, -1:] > 0, total.shape))
            yield pd.DataFrame({"part": number, "entry": entry, "place": place, "total": total[entry, place]})

    # One row for each number in the codebooks, however many vectors there are.
    added = rows.select("v").mapInPandas(sums, "part int, entry int, place int, total long")
    totals = added.groupBy("part", "entry", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()
    found: dict[tuple[int, int], dict[int, int]] = {}
    for r in totals:
        found.setdefault((r["part"], r["entry"]), {})[r["place"]] = int(r["total"])
    new = [e.copy() for e in books.entries]
    for (part, entry), total in found.items():
        size = new[part].shape[1]
        new[part][entry] = [total[i] // total[size] for i in range(size)]
    return Codebooks(tuple(new))


def fit_codebooks(rows: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> Codebooks:
    """Codebooks for the vectors that ``whole_vectors`` returns.

    They start as the parts of the vectors with the smallest keys; entries that
    no part is nearest to stay as they are.
    """
    first = rows.orderBy(F.col("id").asc_nulls_last(), "v").select("v").limit(entries).collect()
    start = np.array([r["v"] for r in first], dtype=np.int64).reshape(len(first), len(first[0]["v"]) if first else 0)
    books = Codebooks(tuple(np.ascontiguousarray(start[:, c]) for c in np.array_split(np.arange(start.shape[1]), parts)))
    for _ in range(rounds if first else 0):
        books = _means(rows, books)
    return books


def encode_vectors(rows: DataFrame, books: Codebooks) -> DataFrame:
    """``rows`` with ``code`` (two hexadecimal digits a part) and ``error``,
    the squared distances to the chosen entries, in place of ``v``."""
    kept = [c for c in rows.columns if c != "v"]
    parts = len(books.entries)

    @F.pandas_udf("struct<code:string,error:long>")
    def coded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        searches = [CellSearch(e) for e in books.entries]
        for batch in batches:
            codes, errors = np.zeros((len(batch), parts), dtype=np.uint8), np.zeros(len(batch), dtype=np.int64)
            for at in range(0, len(batch), ROWS):
                for number, points in _parts_of(batch.iloc[at:at + ROWS], parts):
                    codes[at:at + ROWS, number], distance = searches[number].nearest(points)
                    errors[at:at + ROWS] += distance
            yield pd.DataFrame({"code": [row.tobytes().hex() for row in codes], "error": errors})

    return rows.select(*kept, coded("v").alias("c")).select(*kept, "c.code", "c.error")


def decode_vectors(codes: DataFrame, books: Codebooks, code: str = "code") -> DataFrame:
    """``codes`` with the vector that each code stands for, as ``decoded``."""
    tables = F.from_json(F.lit(json.dumps([(part / STEPS).tolist() for part in books.entries])), "array<array<array<double>>>")
    number = lambda i: F.conv(F.substring(F.col(code), 2 * i + 1, 2), 16, 10).cast("int")
    parts = [F.get(tables[i], number(i)) for i in range(len(books.entries))]
    return codes.withColumn("decoded", F.concat(*parts))


def compress_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label", parts: int = 16, entries: int = 64, rounds: int = 2) -> tuple[DataFrame, Codebooks]:
    """A code for every usable vector, and the codebooks to read it with.

    Rows hold the key, ``code``, ``error`` and ``label_error``, the errors of
    all vectors with the same label together (NULL being a label). Vectors that
    are NULL, or hold a NULL or a number that is not finite, are left out; all
    others must have one length. Repeated keys and vectors come back as often
    as they come. Without usable vectors there are no rows and no entries.
    Fewer vectors than ``entries`` make smaller codebooks.
    """
    if entries > 256:
        raise ValueError("two hexadecimal digits hold at most 256 entries")
    rows = materialize(whole_vectors(vectors, key, vector, keep=(label,)))
    books = fit_codebooks(rows, parts, entries, rounds)
    coded = materialize(encode_vectors(rows, books)) if books.entries[0].size else rows.selectExpr("id", "k0", "'' as code", "0L as error")
    named = coded.withColumns({"unlabelled": F.col("k0").isNull(), "name": F.coalesce(F.col("k0").cast("string"), F.lit(""))})
    totals = materialize(named.groupBy("unlabelled", "name").agg(F.sum("error").alias("label_error")))
    joined = lookup_join(named, totals, ["unlabelled", "name"])
    return joined.select(F.col("id").alias(key), "code", "error", "label_error"), books
