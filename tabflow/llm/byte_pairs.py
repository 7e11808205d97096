"""Byte-level BPE: whole texts to token ids and back.

The distinct pre-tokens of a batch of texts are encoded together by replaying
the merges: an inverted index leads from each merge to the positions where it
applies, merges are applied in rank order to all words at once, and only the
neighbours of merged symbols are looked at again. Texts are then put together
from the words' ids.
"""

from __future__ import annotations

import base64
import heapq
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: Contractions, letters, digits, other signs (each with a space before it), white space.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
NO_MERGE = (1 << 31) - 1
#: Bytes of text, or of ids, that leave Arrow's memory together.
BLOCK_BYTES = 1 << 21
#: Positions looked up at a time when a replay starts.
BLOCK_POSITIONS = 1 << 19


class MergeTable:
    """The vocabulary's merges, looked up for many symbol pairs at once."""

    def __init__(self, tokens: dict[bytes, int]):
        self.tokens = tokens
        self.width = max(tokens.values()) + 1
        pairs = {}
        for token, rank in tokens.items():
            for cut in range(1, len(token)):
                left, right = tokens.get(token[:cut]), tokens.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left * self.width + right] = rank
        self.pairs = np.array(sorted(pairs), dtype=np.int64)
        self.ranks = np.array([pairs[p] for p in self.pairs.tolist()], dtype=np.int32)
        self.byte_ids = np.array([tokens[bytes([b])] for b in range(256)], dtype=np.int32)

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The id (and rank) that each pair merges to, or ``NO_MERGE``."""
        if not len(self.pairs):
            return np.full(len(left), NO_MERGE, dtype=np.int32)
        wanted = left.astype(np.int64) * self.width + right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.ranks[at], np.int32(NO_MERGE))


def encode_word(word: bytes, tokens: dict[bytes, int]) -> list[int]:
    """One word's ids, by merging its lowest-ranked pair again and again."""
    parts = [word[i:i + 1] for i in range(len(word))]
    while len(parts) > 1:
        rank, at = min((tokens.get(a + b, NO_MERGE), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
        if rank == NO_MERGE:
            break
        parts[at:at + 2] = [parts[at] + parts[at + 1]]
    return [tokens[p] for p in parts]


def _leftmost(at: np.ndarray, following: np.ndarray) -> np.ndarray:
    """``at`` without positions whose symbol an earlier one takes: in a run of
    overlapping pairs, every second one."""
    overlaps = np.concatenate(([False], following[at[:-1]] == at[1:]))
    if not overlaps.any():
        return at
    order = np.arange(len(at))
    run_start = np.maximum.accumulate(np.where(overlaps, 0, order))
    return at[(order - run_start) % 2 == 0]


def replay_merges(words: Sequence[bytes], table: MergeTable) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all words one after another, and where each word starts (with
    the end as one more entry). Words must not be empty."""
    sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    ends = np.cumsum(sizes)
    symbols = table.byte_ids[np.frombuffer(b"".join(words), dtype=np.uint8)]
    size = len(symbols)
    # Position ``size`` stands for "no neighbour".
    following, before = np.arange(1, size + 2, dtype=np.int32), np.arange(-1, size, dtype=np.int32)
    following[ends - 1], before[ends - sizes] = size, size
    alive = np.ones(size, dtype=bool)
    rank_at = np.full(size + 1, NO_MERGE, dtype=np.int32)
    places: dict[int, list[np.ndarray]] = {}
    ranks: list[int] = []
    uneven: list[np.ndarray] = []

    def index(at: np.ndarray) -> int:
        """Files positions under the merge that now applies; the lowest one."""
        at = at[following[at] < size]
        merges = table.merged(symbols[at], symbols[following[at]])
        rank_at[at] = merges
        apply = merges < NO_MERGE
        at, merges = at[apply], merges[apply]
        if not len(at):
            return NO_MERGE
        order = np.argsort(merges, kind="stable")
        at, merges = at[order], merges[order]
        cuts = [0, *(np.flatnonzero(merges[1:] != merges[:-1]) + 1).tolist(), len(at)]
        for a, b in zip(cuts, cuts[1:]):
            rank = int(merges[a])
            if rank not in places:
                places[rank] = []
                heapq.heappush(ranks, rank)
            places[rank].append(at[a:b])
        return int(merges[0])

    for at in range(0, size, BLOCK_POSITIONS):
        index(np.arange(at, min(at + BLOCK_POSITIONS, size), dtype=np.int32))
    while ranks:
        rank = heapq.heappop(ranks)
        found = places.pop(rank)
        at = found[0] if len(found) == 1 else np.unique(np.concatenate(found))
        at = at[alive[at] & (rank_at[at] == rank)]
        if not len(at):
            continue
        at = _leftmost(at, following)
        taken = following[at]
        after = following[taken]
        symbols[at] = rank
        alive[taken] = False
        rank_at[taken], rank_at[at] = NO_MERGE, NO_MERGE
        following[at] = after
        before[after[after < size]] = at[after < size]
        left = before[at]
        if index(np.unique(np.concatenate((at, left[left < size])))) < rank:
            # A merge of lower rank has only now come up: where the word has
            # this merge twice, the order within the word matters.
            uneven.append(at)
    starts = np.concatenate(([0], np.cumsum(alive)[ends - 1]))
    ids = symbols[alive]
    if uneven:
        for w in np.unique(np.searchsorted(ends, np.concatenate(uneven), side="right"))[::-1].tolist():
            own = np.array(encode_word(words[w], table.tokens), dtype=np.int32)
            if not np.array_equal(own, ids[starts[w]:starts[w + 1]]):
                ids = np.concatenate((ids[:starts[w]], own, ids[starts[w + 1]:]))
                starts[w + 1:] += len(own) - (starts[w + 1] - starts[w])
    return ids, starts


def encode_texts(texts: Sequence[str], table: MergeTable, pattern: regex.Pattern) -> list[np.ndarray]:
    """Each text's ids. Distinct words are kept, the texts' words are not."""
    vocabulary: defaultdict[str, int] = defaultdict(count().__next__)
    number = vocabulary.__getitem__
    spelled = [np.fromiter(map(number, pattern.findall(t)), dtype=np.int32) for t in texts]
    if not vocabulary:
        return [np.empty(0, dtype=np.int32) for _ in texts]
    ids, starts = replay_merges([w.encode("utf-8", "replace") for w in vocabulary], table)
    sizes = np.diff(starts)
    encoded = []
    for words in spelled:
        lengths = sizes[words]
        ends = np.cumsum(lengths)
        encoded.append(ids[np.repeat(starts[words] - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)])
    return encoded


def load_vocabulary(path: str) -> dict[bytes, int]:
    """Tokens and ranks of a file with one base64 token and its rank a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}


def _blocks(values: pa.Array) -> Iterator[pa.Array]:
    """The values in order, about ``BLOCK_BYTES`` at a time."""
    ends = np.cumsum(pc.binary_length(values).to_numpy(zero_copy_only=False), dtype=np.int64) // BLOCK_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(ends)) + 1).tolist(), len(values)]
    yield from (values.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if a < b)


def encode(spark: SparkSession, text: str | Column, vocabulary: dict[bytes, int], split_pattern: str = SPLIT_PATTERN) -> Column:
    """Token ids of each whole text, packed as little-endian unsigned 32-bit
    numbers; NULL and empty texts have none.

    ``vocabulary`` is sent to each executor once. Strings that look like
    special tokens are ordinary text.
    """
    shared = spark.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("binary")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table, pattern = MergeTable(shared.value), regex.compile(split_pattern)
        for batch in batches:
            # Arrays of any length may come back, as long as they add up.
            for block in _blocks(batch):
                yield pa.array([ids.astype("<u4").tobytes() for ids in encode_texts(block.to_pylist(), table, pattern)], pa.binary())

    return encoded.asNondeterministic()(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")))


def token_count(packed: str | Column) -> Column:
    """How many token ids a packed column holds."""
    return (F.octet_length(packed) / 4).cast("long")


def decode(spark: SparkSession, packed: str | Column, vocabulary: dict[bytes, int]) -> Column:
    """The bytes that packed token ids stand for, none for NULL; an unknown id
    fails the query."""
    shared = spark.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("binary")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        spell = {i: token for token, i in shared.value.items()}.__getitem__
        for batch in batches:
            for block in _blocks(batch):
                yield pa.array([b"".join(map(spell, np.frombuffer(x, dtype="<u4").tolist())) for x in block.to_pylist()], pa.binary())

    return decoded.asNondeterministic()(F.coalesce(packed, F.lit("").cast("binary")))
