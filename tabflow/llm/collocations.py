"""Phrases whose words occur together more often than their parts do apart.

Texts are cut where their own words say so (prefix-free parsing): a word whose
hash is a multiple of ``TRIGGER`` starts a new chunk, wherever it stands. Equal
passages thus give equal chunks, and each different chunk is kept once with its
frequency. A chunk also carries the first words of the next one, so phrases
across a cut are seen, and a phrase belongs to the chunk in which it starts, so
none is counted twice.

Phrases are counted in the different chunks, weighted, in three steps: words,
pairs, longer phrases. A phrase can only be frequent if its parts are, so each
step leaves out phrases with a part that the step before found to be rare. Which
parts were frequent is told by a bit table of fixed size; a rare part that shares
a bit costs some time but never changes a count.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabflow.llm.columns import utf8
from tabflow.operators.joins import lookup_join
from tabflow.session import materialize, stored

#: On average one word in so many starts a chunk.
TRIGGER = 16
#: Phrases that start in one chunk, at most; bounds chunks without a trigger.
LONGEST_CHUNK = 64
#: Bits of the table that tells frequent parts: 16 MB, whatever the corpus.
PART_BITS = 27
#: Text that a worker takes apart at once; it needs about forty times as much memory.
BLOCK_BYTES = 1 << 21
UNKNOWN_LANGUAGE = "und"

SPACE, LINE, CHUNK = 32, 10, 13
# Small ASCII letters, one sign for every break between pieces, one for every space.
_PLAIN = bytes(LINE if b in b".,;:!?\n\x0b\x0c\r" else SPACE if b == 9 else b for b in bytes(range(256)).lower())
_FACTOR = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.array([xxhash.xxh64_intdigest(bytes([b])) for b in range(256)], dtype=np.uint64)


def _powers(factor: int, n: int) -> np.ndarray:
    return np.cumprod(np.full(n, factor & (1 << 64) - 1, dtype=np.uint64))


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit number for each word, depending on its bytes only.

    One running sum of byte values times rising powers serves all words: the
    difference over a word, divided by the power at its start."""
    n = len(data) + 1
    sums = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum(_BYTE_VALUES[data] * _powers(_FACTOR, n)[:-1])))
    hashes = (sums[ends] - sums[starts]) * _powers(pow(_FACTOR, -1, 1 << 64), n)[starts]
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(_FACTOR)
    return hashes ^ (hashes >> np.uint64(29))


def text_chunks(plain: bytes, reach: int) -> list[bytes]:
    """The chunks of texts in plain signs. Words are one space apart; a line
    feed stands before the ``reach`` following words that a chunk carries, and
    wherever else a chunk starts among them."""
    data = np.frombuffer(plain, dtype=np.uint8)
    gap = (data == SPACE) | (data == LINE)
    edges = np.flatnonzero(np.diff(gap, prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return []
    piece = np.cumsum(data == LINE)[starts]
    at = np.arange(len(starts))
    opens = np.diff(piece, prepend=-1) != 0
    cut = opens | (word_hashes(data, starts, ends) % np.uint64(TRIGGER) == 0)
    cut |= (at - np.maximum.accumulate(np.where(cut, at, 0))) % LONGEST_CHUNK == 0

    first, pieces = np.flatnonzero(cut), np.append(np.flatnonzero(opens), len(at))
    following = np.append(first[1:], len(at))
    last = np.minimum(following + reach, pieces[np.searchsorted(pieces, first, side="right")])
    place = np.concatenate(([0], np.cumsum(ends - starts + 1)))  # of each word once all gaps are one sign wide
    packed = np.append(data, np.uint8(SPACE))
    packed[ends] = SPACE
    kept = np.append(~gap, False)
    kept[ends] = True
    packed = packed[kept]
    packed[place[first[1:]] - 1] = LINE
    signs = packed.tobytes()
    return [signs[a:b] for a, b in zip(place[first].tolist(), (place[last] - 1).tolist())]


def _blocks(texts: Sequence[bytes]) -> Iterator[bytes]:
    """All texts in plain signs, cut between pieces into blocks."""
    plain = b"\n".join(texts).translate(_PLAIN)
    at = 0
    while at < len(plain):
        end = plain.find(b"\n", at + BLOCK_BYTES)
        end = len(plain) if end < 0 else end
        yield plain[at:end]
        at = end


def chunk_dictionary(docs: DataFrame, text: str = "text", lang: str = "lang", longest_phrase: int = 4) -> DataFrame:
    """Every different chunk of each language with its frequency ``n``."""

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for language, texts in batch.groupby("lang")["text"]:
                for block in _blocks(texts.tolist()):
                    found = Counter(text_chunks(block, longest_phrase - 1))
                    yield pd.DataFrame({"lang": language, "chunk": found.keys(), "n": found.values()})

    rows = docs.select(F.coalesce(F.col(lang), F.lit(UNKNOWN_LANGUAGE)).alias("lang"), utf8(text).alias("text"))
    return rows.mapInPandas(parse, "lang string, chunk binary, n long").groupBy("lang", "chunk").agg(F.sum("n").alias("n"))


def _split(signs: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and hashes of words one sign apart, and the sign before each."""
    data = np.frombuffer(signs, dtype=np.uint8)
    between = np.flatnonzero((data == SPACE) | (data == LINE) | (data == CHUNK))
    starts, ends = np.append(0, between + 1), np.append(between, len(data))
    return starts, ends, word_hashes(data, starts, ends), np.append(CHUNK, data[between])


def _pair_hashes(hashes: np.ndarray) -> np.ndarray:
    return hashes[:-1] * np.uint64(3) + hashes[1:]


def _places(hashes: np.ndarray) -> np.ndarray:
    """Where in the bit table a part's bit lies."""
    return (hashes & np.uint64((1 << PART_BITS) - 1)).astype(np.int64)


def bit_table(frequent: DataFrame, size: int) -> np.ndarray:
    """One bit for each place that a frequent word (``size`` 1) or pair of
    words (2) hashes to. Its length never depends on how many there are."""

    def places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                _, _, hashes, before = _split(b"\r".join(v.encode() for v in batch["phrase"]))
                parts = hashes if size == 1 else _pair_hashes(hashes)[before[1:] != CHUNK]
                yield pd.DataFrame({"place": _places(parts)})

    found = frequent.select("phrase").mapInPandas(places, "place long")
    parts = found.groupBy((F.col("place") / 32768).cast("int").alias("part")).agg(F.bitmap_construct_agg(F.col("place") % 32768).alias("bits"))
    table = np.zeros((1 << PART_BITS) // 8, dtype=np.uint8)
    for row in parts.collect():
        table[row["part"] * 4096:row["part"] * 4096 + len(row["bits"])] = np.frombuffer(row["bits"], dtype=np.uint8)
    return table


def has_bit(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    places = _places(hashes)
    return (table[places >> 3] >> (places & 7).astype(np.uint8)) & 1 == 1


def _counted(languages: Sequence[str], chunks: Sequence[bytes], weights: Sequence[int], sizes: Sequence[int], parts: np.ndarray | None) -> Iterator[pd.DataFrame]:
    """Weighted counts of the phrases that start in some chunks."""
    signs = b"\r".join(chunks)
    starts, ends, hashes, before = _split(signs)
    signs = signs.replace(b"\n", b" ")
    at = np.arange(len(starts))
    first = np.flatnonzero(before == CHUNK)
    chunk = np.cumsum(before == CHUNK) - 1
    left = np.append(first[1:], len(at))[chunk] - at
    lines = np.cumsum(before == LINE)
    own = lines == lines[first][chunk]
    language, names = pd.factorize(np.array(languages, dtype=object))
    weight = np.array(weights, dtype=np.int64)

    part_size = 1 if min(sizes) < 3 else 2
    common = None if parts is None else has_bit(parts, hashes if part_size == 1 else np.append(_pair_hashes(hashes), np.uint64(0)))
    for size in sizes:
        places = np.flatnonzero(own & (left >= size))
        if common is not None:
            for i in range(size - part_size + 1):
                places = places[common[places + i]]
        if not len(places):
            continue
        keys = language[chunk[places]].astype(np.uint64)
        for i in range(size):
            keys = keys * np.uint64(_FACTOR) + hashes[places + i]
        order = np.argsort(keys)
        keys = keys[order]
        new = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        n = np.add.reduceat(weight[chunk[places[order]]], new)
        shown = places[order[new]]
        phrases = [signs[a:b] for a, b in zip(starts[shown].tolist(), ends[shown + size - 1].tolist())]
        yield pd.DataFrame({"lang": names[language[chunk[shown]]], "phrase": phrases, "size": size, "n": n})


def count_phrases(chunks: DataFrame, sizes: Sequence[int], min_count: int, parts: np.ndarray | None = None) -> DataFrame:
    """``lang``, ``phrase``, ``size`` and the count ``a`` of phrases of the
    given numbers of words that occur at least ``min_count`` times. ``parts``
    tells the frequent words (for pairs) or pairs (for longer phrases)."""
    table = None if parts is None else chunks.sparkSession.sparkContext.broadcast(parts)

    def count_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = None if table is None else table.value
        waiting: list[pd.DataFrame] = []
        size = 0
        for batch in batches:
            waiting.append(batch)
            size += int(batch["chunk"].map(len).sum())
            if size >= BLOCK_BYTES:
                yield from _counted(*(pd.concat(waiting)[c].tolist() for c in ("lang", "chunk", "n")), sizes, known)
                waiting, size = [], 0
        if size:
            yield from _counted(*(pd.concat(waiting)[c].tolist() for c in ("lang", "chunk", "n")), sizes, known)

    found = chunks.mapInPandas(count_blocks, "lang string, phrase binary, size int, n long")
    frequent = found.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("a")).where(F.col("a") >= min_count)
    frequent = materialize(frequent.withColumn("phrase", F.col("phrase").cast("string")))
    if table is not None:
        table.destroy()  # The counts are stored, so no worker needs it again.
    return frequent


def _weakest_cut(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """Each candidate's lowest score over all places where it can be cut in
    two, with the counts ``l`` and ``r`` of both parts there."""
    words = F.split("phrase", " ")
    cuts = candidates.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.withColumns({"head": F.array_join(F.slice(words, 1, F.col("k")), " "), "tail": F.array_join(F.slice(words, F.col("k") + 1, F.col("size")), " ")})
    for part, name in (("head", "l"), ("tail", "r")):
        cuts = lookup_join(cuts, counts.select("lang", F.col("phrase").alias(part), F.col("a").alias(name)), ["lang", part], "inner")
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    cuts = cuts.withColumns({"twice": exact("a") * 2000000, "apart": exact("l") + exact("r")}).withColumn("score", F.expr("twice div apart"))
    weakest = F.min_by(F.struct("l", "r", "score"), F.struct("score", "k")).alias("cut")
    return cuts.groupBy("lang", "phrase", "a").agg(weakest).select("lang", "phrase", "a", "cut.*")


def _mostly_inside_longer(candidates: DataFrame, percent: int) -> DataFrame:
    """Candidates that at least ``percent`` of the time are part of one and the
    same longer candidate."""
    words = F.split("phrase", " ")
    inner = F.explode(F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda n: F.transform(
        F.sequence(F.lit(1), F.col("size") - n + 1), lambda i: F.array_join(F.slice(words, i, n), " ")))))
    longest = candidates.where("size > 2").select("lang", inner.alias("phrase"), F.col("a").alias("longer")).groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    return longest.join(candidates, ["lang", "phrase"]).where(
        F.col("longer").cast("decimal(19,0)") * 100 >= F.col("a").cast("decimal(19,0)") * percent).select("lang", "phrase")


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", min_count: int = 30, longest_phrase: int = 4, inside_percent: int = 80, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language: ``lang``, ``rank``, ``phrase``, its
    count ``a``, its parts' counts ``l`` and ``r``, all words ``n``, ``score``.

    Words are runs without space or tab, in small ASCII letters; phrases of two
    to ``longest_phrase`` words never pass a line end or one of ``.,;:!?``. The
    score is two million times ``a`` over ``l + r`` at the cut where that is
    least, so a million means that the parts occur nowhere else. A phrase that
    mostly occurs inside one longer frequent phrase is left out. NULL texts are
    empty, a NULL language is ``und``, and repeated rows count as often as they
    come. Tables without words give no rows.
    """
    chunks = stored(chunk_dictionary(docs, text, lang, longest_phrase), "collocations", "chunks")
    own_words = F.size(F.split(F.substring_index(F.col("chunk").cast("string"), "\n", 1), " "))
    totals = chunks.groupBy("lang").agg(F.sum(own_words * F.col("n")).alias("n"))
    words = count_phrases(chunks, [1], min_count)
    pairs = count_phrases(chunks, [2], min_count, bit_table(words, 1))
    counts = words.unionByName(pairs)
    if longest_phrase > 2:
        counts = counts.unionByName(count_phrases(chunks, range(3, longest_phrase + 1), min_count, bit_table(pairs, 2)))
    candidates = counts.where("size > 1")
    scored = _weakest_cut(candidates, counts).join(_mostly_inside_longer(candidates, inside_percent), ["lang", "phrase"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    best = materialize(scored.withColumn("rank", rank).where(F.col("rank") <= top))
    return lookup_join(best, materialize(totals), ["lang"]).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
