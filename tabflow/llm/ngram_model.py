"""An interpolated modified Kneser-Ney bigram model of a corpus.

Spark counts words and word pairs over the whole corpus. Each shard of the
counts becomes sorted arrays of 64-bit hashes with their counts in one shared
folder. Scoring tasks map these files into memory, so workers on one machine
share the pages they touch and none loads the model.
"""

from __future__ import annotations

import os
import uuid
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import count
from urllib.parse import urlparse

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.llm.columns import utf8
from tabflow.session import work_path

#: Ends every text, and stands before its first word. No word has a line feed.
END = b"\n"
#: Word pairs are spread evenly over shards by an odd factor, which has an inverse.
SPREAD = 0x9E3779B97F4A7C15
UNSPREAD = pow(SPREAD, -1, 1 << 64)
BLOCK_BYTES = 1 << 23
BLOBS = "shard int, keys binary, counts binary"


@dataclass(frozen=True)
class NgramModel:
    """Where the arrays lie, and the few numbers that hold for all words."""

    folder: str
    shards: int
    word_offsets: tuple[int, ...]
    tokens: int
    pairs: int
    pair_discounts: tuple[float, float, float]
    word_discounts: tuple[float, float, float]
    word_backoff: float

    @property
    def words(self) -> int:
        return self.word_offsets[-1]


def _numbered(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the distinct words, the texts' words as numbers into them one
    text after another, and how many words each text has, its end included."""
    vocabulary: defaultdict[bytes, int] = defaultdict(count().__next__)
    number = vocabulary.__getitem__
    split = [np.fromiter(map(number, (*t.lower().split(), END)), dtype=np.int32) for t in texts]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, vocabulary), dtype=np.uint64, count=len(vocabulary))
    return hashes, np.concatenate(split), np.fromiter(map(len, split), dtype=np.int64, count=len(split))


def _blocks(texts: Sequence[bytes]) -> Iterator[Sequence[bytes]]:
    """The texts in order, about ``BLOCK_BYTES`` at a time."""
    ends = np.cumsum(np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))) // BLOCK_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(ends)) + 1).tolist(), len(texts)]
    yield from (texts[a:b] for a, b in zip(cuts, cuts[1:]) if a < b)


def _bounds(shards: int) -> np.ndarray:
    """The first key of each shard but the first: equal parts of all hashes."""
    return np.array([(i << 64) // shards for i in range(1, shards)], dtype=np.uint64)


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys and the sum of their counts."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.empty(0, dtype=np.int64)
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def _dealt(keys: np.ndarray, counts: np.ndarray, shards: int) -> pd.DataFrame:
    """One row a shard with its part of the sorted keys."""
    cuts = [0, *np.searchsorted(keys, _bounds(shards)).tolist(), len(keys)]
    rows = [(i, keys[a:b].tobytes(), counts[a:b].astype(np.uint32).tobytes()) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
    return pd.DataFrame(rows, columns=["shard", "keys", "counts"])


def _joined(blobs: pd.Series, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(blobs), dtype=kind)


def _save(folder: str, name: str, values: np.ndarray) -> None:
    """Writes under another name first, so a task that runs twice is harmless."""
    part = os.path.join(folder, f".{name}.{uuid.uuid4().hex}")
    with open(part, "wb") as out:
        values.tofile(out)
    os.replace(part, os.path.join(folder, name))


def _mapped(folder: str, name: str, kind: type) -> np.ndarray:
    path = os.path.join(folder, name)
    return np.memmap(path, dtype=kind, mode="r") if os.path.exists(path) else np.empty(0, dtype=kind)


def _save_counts(folder: str, name: str, counts: np.ndarray) -> None:
    """Takes 64 bits for each count only where one needs them."""
    _save(folder, name, counts.astype(np.uint64 if len(counts) and counts.max() >> 32 else np.uint32))


def _mapped_counts(folder: str, name: str, size: int) -> np.ndarray:
    path = os.path.join(folder, name)
    return _mapped(folder, name, np.uint64 if size and os.path.getsize(path) == 8 * size else np.uint32)


class _SortedArrays:
    """Looks up many sorted keys in the shards' mapped arrays."""

    def __init__(self, folder: str, name: str, shards: int):
        self.bounds = _bounds(shards)
        self.keys = [_mapped(folder, f"{name}-{i}.keys", np.uint64) for i in range(shards)]
        self.counts = [_mapped_counts(folder, f"{name}-{i}.counts", len(keys)) for i, keys in enumerate(self.keys)]

    def find(self, wanted: np.ndarray) -> Iterator[tuple[int, slice, np.ndarray, np.ndarray]]:
        """For each shard with any key: its number, the part of ``wanted`` in
        its range, places in its arrays, and whether the key is there."""
        cuts = [0, *np.searchsorted(wanted, self.bounds).tolist(), len(wanted)]
        for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
            if a < b and len(self.keys[i]):
                at = np.minimum(np.searchsorted(self.keys[i], wanted[a:b]), len(self.keys[i]) - 1)
                yield i, slice(a, b), at, self.keys[i][at] == wanted[a:b]


def _word_ids(words: _SortedArrays, offsets: Sequence[int], hashes: np.ndarray) -> np.ndarray:
    """Each word's place among all words in hash order; -1 for unknown words."""
    order = np.argsort(hashes)
    ids = np.full(len(hashes), -1, dtype=np.int64)
    for shard, part, at, found in words.find(hashes[order]):
        ids[order[part]] = np.where(found, at + offsets[shard], -1)
    return ids


def _pair_keys(ids: np.ndarray, sizes: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The word before each word, and the pair's key."""
    before = np.concatenate(([end], ids[:-1]))
    before[np.cumsum(sizes)[:-1]] = end
    return before, ((before.astype(np.uint64) << np.uint64(32)) | (ids.astype(np.uint64) & np.uint64(0xFFFFFFFF))) * np.uint64(SPREAD)


def _count_words(batches: Iterator[pd.DataFrame], shards: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for texts in _blocks(batch["text"].tolist()):
            hashes, words, _ = _numbered(texts)
            yield _dealt(*_summed(hashes, np.bincount(words, minlength=len(hashes))), shards)


def _save_words(rows: pd.DataFrame, folder: str) -> pd.DataFrame:
    keys, counts = _summed(_joined(rows["keys"], np.uint64), _joined(rows["counts"], np.uint32).astype(np.int64))
    shard = int(rows["shard"].iloc[0])
    _save(folder, f"words-{shard}.keys", keys)
    _save_counts(folder, f"words-{shard}.counts", counts)
    return pd.DataFrame({"shard": [shard], "n": [len(keys)], "total": [int(counts.sum())]})


def _count_pairs(batches: Iterator[pd.DataFrame], folder: str, shards: int, offsets: Sequence[int]) -> Iterator[pd.DataFrame]:
    known = _SortedArrays(folder, "words", shards)
    end = int(_word_ids(known, offsets, np.array([xxhash.xxh64_intdigest(END)], dtype=np.uint64))[0])
    for batch in batches:
        for texts in _blocks(batch["text"].tolist()):
            hashes, words, sizes = _numbered(texts)
            _, keys = _pair_keys(_word_ids(known, offsets, hashes)[words], sizes, end)
            yield _dealt(*_summed(keys, np.ones(len(keys), dtype=np.int64)), shards)


def _save_pairs(rows: pd.DataFrame, folder: str, offsets: Sequence[int]) -> pd.DataFrame:
    """Saves one shard of pairs; gives each word's part in them: how many words
    follow it once, twice and more often, and how many different ones precede it."""
    keys, counts = _summed(_joined(rows["keys"], np.uint64), _joined(rows["counts"], np.uint32).astype(np.int64))
    shard = int(rows["shard"].iloc[0])
    _save(folder, f"pairs-{shard}.keys", keys)
    _save_counts(folder, f"pairs-{shard}.counts", counts)
    pairs = keys * np.uint64(UNSPREAD)
    # A word and one of four roles in one number.
    roles = np.concatenate(((pairs >> np.uint64(32)) * np.uint64(4) + np.minimum(counts, 3).astype(np.uint64) - np.uint64(1), (pairs & np.uint64(0xFFFFFFFF)) * np.uint64(4) + np.uint64(3)))
    roles, times = np.unique(roles, return_counts=True)
    cuts = np.searchsorted(roles, np.array(offsets, dtype=np.uint64) * np.uint64(4)).tolist()
    seen = np.bincount(np.minimum(counts, 5), minlength=6)[1:5].tolist()
    parts = [(i, roles[a:b].tobytes(), times[a:b].astype(np.uint32).tobytes()) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
    return pd.DataFrame([(*p, len(keys) if not n else 0, seen if not n else [0] * 4) for n, p in enumerate(parts)], columns=["shard", "keys", "counts", "pairs", "seen"])


def _save_roles(rows: pd.DataFrame, folder: str, offsets: Sequence[int]) -> pd.DataFrame:
    shard = int(rows["shard"].iloc[0])
    start, end = offsets[shard], offsets[shard + 1]
    table = np.zeros(4 * (end - start), dtype=np.int64)
    np.add.at(table, (_joined(rows["keys"], np.uint64) - np.uint64(4 * start)).astype(np.int64), _joined(rows["counts"], np.uint32))
    _save(folder, f"roles-{shard}.counts", table.astype(np.uint32))
    preceded = np.bincount(np.minimum(table[3::4], 5), minlength=6)[:6].tolist()
    return pd.DataFrame({"pairs": [int(rows["pairs"].sum())], "seen": [np.sum(rows["seen"].tolist(), axis=0).tolist()], "preceded": [preceded]})


def discounts(once: int, twice: int, thrice: int, four_times: int) -> tuple[float, float, float]:
    """What is taken off counts of one, two, and three or more. Where a corpus
    is too small to tell, half of what the count allows."""
    seen = (once, twice, thrice, four_times)
    if not all(seen):
        return 0.5, 1.0, 1.5
    y = once / (once + 2 * twice)
    return tuple(min(max(k - (k + 1) * y * seen[k] / seen[k - 1], 0.1), k - 0.1) for k in (1, 2, 3))


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the checkpoint folder that every worker can open."""
    url = urlparse(work_path(spark, name))
    if url.scheme not in ("", "file"):
        raise ValueError(f"the model is memory-mapped, so spark.checkpoint.dir must be a mounted folder, not {url.scheme}://")
    os.makedirs(url.path)
    return url.path


def fit_ngram_model(docs: DataFrame, text: str = "text", shards: int | None = None) -> NgramModel:
    """Count the whole corpus and save the model.

    Words are runs of bytes other than ASCII white space, A-Z in lower case;
    NULL texts count as empty. ``shards`` defaults to the session's number of
    shuffle partitions: one task merges one shard, so it grows with the data
    like that setting. An empty table gives a model without words.
    """
    spark = docs.sparkSession
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    folder = shared_folder(spark, "ngram-model")
    texts = docs.select(utf8(text).alias("text"))

    words = texts.mapInPandas(lambda batches: _count_words(batches, shards), BLOBS).groupBy("shard")
    saved = {r["shard"]: r for r in words.applyInPandas(lambda rows: _save_words(rows, folder), "shard int, n long, total long").collect()}
    offsets = tuple(np.cumsum([0, *(saved[i]["n"] if i in saved else 0 for i in range(shards))]).tolist())
    if offsets[-1] >= 1 << 32:
        raise ValueError("more than 4 billion distinct words")

    pairs = texts.mapInPandas(lambda batches: _count_pairs(batches, folder, shards, offsets), BLOBS).groupBy("shard")
    roles = pairs.applyInPandas(lambda rows: _save_pairs(rows, folder, offsets), f"{BLOBS}, pairs long, seen array<long>").groupBy("shard")
    counted = roles.applyInPandas(lambda rows: _save_roles(rows, folder, offsets), "pairs long, seen array<long>, preceded array<long>").collect()
    total = sum(r["pairs"] for r in counted)
    seen = np.sum([r["seen"] for r in counted], axis=0).tolist() if counted else [0] * 4
    preceded = np.sum([r["preceded"] for r in counted], axis=0).tolist() if counted else [0] * 6
    off = discounts(*preceded[1:5])
    left = off[0] * preceded[1] + off[1] * preceded[2] + off[2] * sum(preceded[3:])
    return NgramModel(folder, shards, offsets, sum(r["total"] for r in saved.values()), total, discounts(*seen), off, left / total if total else 1.0)


class _Scorer:
    """Scores texts against a model's mapped arrays."""

    def __init__(self, model: NgramModel):
        self.model = model
        self.words = _SortedArrays(model.folder, "words", model.shards)
        self.pairs = _SortedArrays(model.folder, "pairs", model.shards)
        self.roles = [_mapped(model.folder, f"roles-{i}.counts", np.uint32).reshape(-1, 4) for i in range(model.shards)]
        self.end = int(_word_ids(self.words, model.word_offsets, np.array([xxhash.xxh64_intdigest(END)], dtype=np.uint64))[0])

    @staticmethod
    def _less(counts: np.ndarray, discount: tuple[float, float, float]) -> np.ndarray:
        return np.maximum(counts - np.array([0.0, *discount])[np.minimum(counts, 3)], 0)

    def score(self, texts: Sequence[bytes]) -> pd.DataFrame:
        m = self.model
        hashes, words, sizes = _numbered(texts)
        order = np.argsort(hashes)
        ids, seen, roles = np.full(len(hashes), -1, dtype=np.int64), np.zeros(len(hashes), dtype=np.int64), np.zeros((len(hashes), 4), dtype=np.int64)
        for shard, part, at, found in self.words.find(hashes[order]):
            own, at = order[part][found], at[found]
            ids[own], seen[own], roles[own] = at + m.word_offsets[shard], self.words.counts[shard][at], self.roles[shard][at]
        alone = self._less(roles[:, 3], m.word_discounts) / max(m.pairs, 1) + m.word_backoff / (m.words + 1)
        backoff = np.where(seen > 0, roles[:, :3] @ np.array(m.pair_discounts) / np.maximum(seen, 1), 1.0)

        before, keys = _pair_keys(ids[words], sizes, self.end)
        keys, back = np.unique(keys, return_inverse=True)
        times = np.zeros(len(keys), dtype=np.int64)
        for shard, part, at, found in self.pairs.find(keys):
            times[part] = np.where(found, self.pairs.counts[shard][at], 0)
        # The word before, as a number into this block's words; a text starts after an end.
        last = words[-1]
        previous = np.concatenate(([last], words[:-1]))
        both = (before >= 0) & (ids[words] >= 0)
        together = np.where(both, self._less(times[back], m.pair_discounts) / np.maximum(seen[previous], 1), 0)
        starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
        base = np.log10((seen + 0.5) / (m.tokens + 0.5 * (m.words + 1)))
        return pd.DataFrame({
            "n_tokens": sizes, "n_known": np.add.reduceat((seen > 0)[words].astype(np.int64), starts),
            "base_score": np.add.reduceat(base[words], starts), "score": np.add.reduceat(np.log10(together + backoff[previous] * alone[words]), starts)})


def score_texts(model: NgramModel, text: str | Column = "text") -> Column:
    """``n_tokens``, ``n_known``, ``base_score`` and ``score`` of each text.

    ``score`` is the model's log10 probability of the text's words and its
    end; ``base_score`` that of single words with half a count added to each.
    Perplexity is ``10 ** (-score / n_tokens)``. A NULL text counts as empty
    and is just an end.
    """

    @F.pandas_udf("n_tokens long, n_known long, base_score double, score double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scorer = _Scorer(model)
        for batch in batches:
            blocks = [scorer.score(texts) for texts in _blocks(batch.tolist())]
            yield pd.concat(blocks, ignore_index=True) if blocks else pd.DataFrame({"n_tokens": [], "n_known": [], "base_score": [], "score": []})

    return scored.asNondeterministic()(utf8(text))
