"""Near-duplicate texts by SimHash fingerprints.

Two texts are linked when their 64-bit fingerprints differ in few bits. To
find all such pairs without comparing every pair, fingerprints are cut into
so few segments that some segment of a linked pair differs in at most one bit.
Each segment is indexed once for each of its bits, with that bit left out;
linked fingerprints then share at least one entry, an equality join finds
them, and their bit distance is verified inside the join.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabflow.llm.columns import utf8
from tabflow.operators.components import connected_components
from tabflow.session import materialize

BITS = 64
HASH_SEED = 42
#: Shingles whose bits are counted at a time, so long texts take little memory.
BLOCK_SHINGLES = 1 << 16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of a text's word shingles, as an unsigned number.

    Words are runs of bytes other than ASCII white space, with A-Z in lower
    case. A text of fewer words is one shingle; a text without words gives 0.
    A bit is set when more than half of the shingles' hashes have it.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda end, size: end + 1 + size))
    starts = [0, *(end + 1 for end in ends[:-shingle_words])]
    hashed = xxhash.xxh64_intdigest
    hashes = np.array([hashed(joined[a:b], HASH_SEED) for a, b in zip(starts, ends[shingle_words - 1:] or ends[-1:])], dtype=">u8")
    counts = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), BLOCK_SHINGLES):
        octets = hashes[at:at + BLOCK_SHINGLES].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(octets, axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def simhash(text: str | Column, shingle_words: int = 4) -> Column:
    """The fingerprint of each text as a signed long; NULL counts as empty."""

    @F.pandas_udf("long")
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(np.array([fingerprint(t, shingle_words) for t in batch], dtype=np.uint64).view(np.int64))

    return fingerprints.asNondeterministic()(utf8(text))


def _segments(max_bits: int) -> list[tuple[int, int]]:
    """First bit and width of each segment: the fewest segments of which one
    must differ in at most one bit when ``max_bits`` differ in all."""
    edges = np.linspace(0, BITS, max_bits // 2 + 2).round().astype(int).tolist()
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _within(a: str, b: str, max_bits: int) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= max_bits


def _first_shared_entry(a: str, b: str, part: str, spans: list[tuple[int, int]]) -> Column:
    """Whether ``part`` is the first index entry the two fingerprints share, so
    that a pair is found once rather than once for each bit left out."""
    differing = F.col(a).bitwiseXOR(F.col(b))
    first = F.lit(False)
    for start, width in reversed(spans):
        bits = F.bit_count(differing.bitwiseAND(F.lit(_signed(((1 << width) - 1) << start))))
        first = F.when(bits == 0, F.col(part) == start).when(bits == 1, F.col(part).between(start, start + width - 1)).otherwise(first)
    return first


def _of_several_crowds(index: DataFrame) -> DataFrame:
    """The entries of buckets that hold more than one crowd, with the largest
    crowd there as ``main``. All others are compared with it, so its members are
    never paired with each other, however many lie in one bucket."""
    bucket = Window.partitionBy("part", "value")
    # Dealt by bucket once, which serves both windows and the join that follows.
    dealt = index.repartition("part", "value")
    sized = dealt.withColumn("__n", F.count(F.lit(1)).over(Window.partitionBy("part", "value", "crowd")))
    largest = F.max(F.struct("__n", "crowd")).over(bucket)
    return sized.withColumns({"__main": largest, "__all": F.count(F.lit(1)).over(bucket)}).where("__all > __main.__n").select(
        "fp", "crowd", "part", "value", F.col("__main.crowd").alias("main"))


def fingerprint_groups(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """``node`` and ``root`` for each distinct ``fp`` that is linked to another.

    A crowd of close fingerprints has a number of links quadratic in its size.
    So fingerprints that share a whole segment are first tied to the smallest
    one of that segment where it is close enough, which joins up most of every
    crowd; the full search then returns only links between different groups.
    """
    spans = _segments(max_bits)
    masks = [((1 << width) - 1) << first for first, width in spans]
    indexed = lambda nodes, kept: nodes.select("*", F.posexplode(F.array(*[F.col("fp").bitwiseAND(F.lit(_signed(m))) for m in kept])).alias("part", "value"))

    whole = indexed(fingerprints, masks)
    first = whole.groupBy(F.col("part").alias("p"), F.col("value").alias("v")).agg(F.min("fp").alias("least"), F.count("*").alias("n")).where("n > 1")
    ties = whole.join(first, (F.col("part") == F.col("p")) & (F.col("value") == F.col("v")) & (F.col("fp") > F.col("least")) & _within("fp", "least", max_bits))
    crowds = materialize(connected_components(ties.select(F.col("fp").alias("a"), F.col("least").alias("b"))))

    grouped = fingerprints.join(crowds, F.col("fp") == F.col("node"), "left").select("fp", F.coalesce("root", "fp").alias("crowd"))
    one_left_out = [mask & ~(1 << bit) for mask, (start, width) in zip(masks, spans) for bit in range(start, start + width)]
    entries = _of_several_crowds(indexed(grouped, one_left_out))
    left = entries.where("crowd <> main")
    right = entries.select(F.col("fp").alias("fp2"), F.col("crowd").alias("crowd2"), F.col("part").alias("p2"), F.col("value").alias("v2"))
    new_pair = (F.col("crowd2") == F.col("main")) | (F.col("crowd") < F.col("crowd2"))
    links = left.join(right, (F.col("part") == F.col("p2")) & (F.col("value") == F.col("v2")) & new_pair
                      & _within("fp", "fp2", max_bits) & _first_shared_entry("fp", "fp2", "part", spans))
    between = materialize(connected_components(links.select(F.col("crowd").alias("a"), F.col("crowd2").alias("b"))))

    members = crowds.union(between.select("node", F.col("node").alias("root"))).distinct()
    joined = between.select(F.col("node").alias("crowd"), F.col("root").alias("top"))
    return members.join(joined, F.col("root") == F.col("crowd"), "left").select("node", F.coalesce("top", "root").alias("root")).distinct()


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``key``, ``fingerprint`` (16 hex digits) and ``component_id`` of each row.

    Rows are linked when their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the smallest key that can be reached over such
    links, the row's own included, and NULL only if every key there is. Texts
    without words share fingerprint zero and are linked like any other.
    Repeated rows come back as often as they came.
    """
    prints = materialize(docs.select(F.col(key).alias("id"), simhash(text, shingle_words).alias("fp")))
    distinct = materialize(prints.groupBy("fp").agg(F.min("id").alias("least_id")))
    roots = materialize(fingerprint_groups(distinct.select("fp"), max_bits))
    rooted = distinct.join(roots, F.col("fp") == F.col("node"), "left").select(F.col("fp").alias("print"), F.col("least_id"), F.coalesce("root", "fp").alias("top"))
    smallest = rooted.groupBy(F.col("top").alias("group")).agg(F.min("least_id").alias("component_id"))
    named = rooted.join(smallest, F.col("top") == F.col("group")).select("print", "component_id")
    return prints.join(named, F.col("fp") == F.col("print")).select(F.col("id").alias(key), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_of_each_group(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates: the one with
    the smallest key (NULL last), then the smallest other columns.

    The smallest row is found map-side first, so thousands of copies of one
    text are reduced to one row a task before anything is shuffled.
    """
    printed = docs.withColumn("__fp", simhash(text, shingle_words))
    distinct = materialize(printed.select(F.col("__fp").alias("fp")).distinct())
    roots = materialize(fingerprint_groups(distinct, max_bits))
    rooted = printed.join(roots, F.col("__fp") == F.col("node"), "left")
    row = F.struct(F.col(key).isNull().alias("__unkeyed"), F.col(key).alias("__key"), *[F.col(c) for c in docs.columns])
    return rooted.groupBy(F.coalesce("root", "__fp").alias("__group")).agg(F.min(row).alias("__row")).select(*[F.col("__row")[c].alias(c) for c in docs.columns])
