"""Text operators against plain Python over the same made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from tabflow.llm import chat, mixing, near_duplicates, ngram_model


def plain_fingerprint(text, n=4):
    words = "".join(c.lower() if c.isascii() else c for c in text or "")
    for space in "\t\n\v\f\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups(spark):
    """Crowds of texts that differ in a word or two, so that buckets hold one
    large crowd and several small ones."""
    r = random.Random(9)
    texts = [None, "", " \t\n", "Ä Ö", "ä ö", "One", "one", "a b c d", "A B C d e"]
    for copies in (150, 20, 5, 2):
        words = [str(r.randrange(10**6)) for _ in range(200)]
        for _ in range(copies):
            at = r.randrange(200)
            texts.append(" ".join(words[:at] + [r.choice("xyz")] + words[at + r.randrange(2):]))
    got = {x.doc_id: x for x in near_duplicates.near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    assert {i: x.fingerprint for i, x in got.items()} == {i: f"{p:016x}" for i, p in enumerate(prints)}
    root = {i: i for i in range(len(texts))}
    while True:
        closer = {i: min(root[j] for j in root if (prints[i] ^ prints[j]).bit_count() <= 4) for i in root}
        if closer == root:
            break
        root = closer
    assert {i: x.component_id for i, x in got.items()} == root


def test_the_largest_crowd_of_a_bucket_is_never_paired_with_itself(spark):
    rows = [(i, 1, 0, 5) for i in range(9)] + [(20, 2, 0, 5), (30, 3, 0, 6), (31, 3, 0, 6)]
    kept = near_duplicates._of_several_crowds(spark.createDataFrame(rows, "fp long, crowd long, part int, value long")).collect()
    assert {(x.crowd, x.main) for x in kept} == {(1, 1), (2, 1)} and len(kept) == 10


def test_mix_comes_near_the_targets(spark):
    r = random.Random(2)
    docs = [(i, " ".join("w" * r.choice([1, 5, 30, 200])), r.choice(["a", "a", "a", "a", "b", "c", None])) for i in range(600)] + [(999, None, "b")]
    size = Counter()
    for _, text, source in docs:
        size[source] += len((text or "").split())
    weights = dict(zip(sorted(size, key=lambda s: (s is None, s or "")), [5, 2, 1, 5]))
    target, left = {}, sum(size.values())
    while len(target) < len(size):
        free = {s: w for s, w in weights.items() if s not in target}
        share = {s: left * w / sum(free.values()) for s, w in free.items()}
        full = {s: 3 * size[s] for s in free if share[s] > 3 * size[s]}
        target |= full or share
        left -= sum(full.values())
    taken = Counter()
    for x in mixing.plan_copies(spark.createDataFrame(docs, "doc_id long, text string, source string")).collect():
        assert 0 <= x.copies <= 3 and x.target == pytest.approx(target[x.source]) and x.source_size == size[x.source]
        taken[x.source] += x.copies * x["size"]
    assert all(abs(taken[s] - target[s]) <= max(200, 0.01 * target[s]) for s in target)


def plain_discounts(counts):
    n = Counter(counts)
    if not all(n[k] for k in (1, 2, 3, 4)):
        return [0, 0.5, 1.0, 1.5]
    y = n[1] / (n[1] + 2 * n[2])
    return [0, *(min(max(k - (k + 1) * y * n[k + 1] / n[k], 0.1), k - 0.1) for k in (1, 2, 3))]


def test_scores_are_those_of_a_kneser_ney_model(spark):
    r = random.Random(7)
    words = [f"w{i}" for i in range(60)]
    text = lambda: " ".join(r.choices(words, [1 / (i + 1) for i in range(60)], k=r.randrange(12)))
    train = [text() for _ in range(150)] + [None]
    pairs, seen = Counter(), Counter()
    for t in train:
        tokens = [*(t or "").split(), "</s>"]
        seen.update(tokens)
        pairs.update(zip(["</s>", *tokens], tokens))
    before, after = Counter(v for _, v in pairs), defaultdict(list)
    for (u, _), n in pairs.items():
        after[u].append(n)
    high, low = plain_discounts(pairs.values()), plain_discounts(before.values())
    spare = sum(low[min(n, 3)] for n in before.values()) / len(pairs)

    def chance(u, v):
        alone = max(before[v] - low[min(before[v], 3)], 0) / len(pairs) + spare / (len(seen) + 1)
        if u not in seen:
            return alone
        return (max(pairs[u, v] - high[min(pairs[u, v], 3)], 0) + sum(high[min(n, 3)] for n in after[u]) * alone) / seen[u]

    for u in ("w0", "w40", "</s>", "new"):
        assert sum(chance(u, v) for v in [*seen, "new"]) == pytest.approx(1)
    asked = [text() for _ in range(40)] + ["W0 new w1", "", "new new"]
    model = ngram_model.fit_ngram_model(spark.createDataFrame([(t,) for t in train], "text string"), shards=3)
    got = spark.createDataFrame([(t,) for t in asked], "text string").select("text", ngram_model.score_texts(model).alias("s")).collect()
    for t, s in got:
        tokens = [*t.lower().split(), "</s>"]
        assert s.score == pytest.approx(sum(math.log10(chance(u, v)) for u, v in zip(["</s>", *tokens], tokens)))


@pytest.mark.parametrize("most", [7, (1 << 32) - 1, 1 << 32, 1 << 40])
def test_counts_of_any_size_come_back(tmp_path, most):
    ngram_model._save(tmp_path, "words-0.keys", np.array([3, 5, 9], dtype=np.uint64))
    ngram_model._save_counts(tmp_path, "words-0.counts", np.array([1, most, 2]))
    saved = ngram_model._SortedArrays(tmp_path, "words", 2)
    assert [c.tolist() for c in saved.counts] == [[1, most, 2], []]


def test_conversation_digests(spark):
    """Made-up chat turns, some holding the marks that the template itself uses."""
    r = random.Random(3)
    pieces = ["hi", "", None, "é 𝒳", chat.TURN, chat.TEXT, chat.END, "</s>[INST]", "\\", "\n", "&amp;", "\x00\x1b"]
    turns = []
    for conv in range(12):
        for turn in range(r.choice([1, 2, 5, 9])):
            said = [r.choice(pieces) for _ in range(3)]
            turns.append((conv, turn, "assistant" if turn % 2 else "user", None if None in said else "".join(said)))
    got = {x.conv_id: x for x in chat.conversation_digests(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string").repartition(4)).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for conv in range(12):
        mine = [(role, text or "") for c, _, role, text in turns if c == conv]
        learnt = "".join(text for role, text in mine if role == "assistant")
        x = got[conv]
        assert (x.n_turns, x.turns_sha256) == (len(mine), digest("".join(f"{role}\n{text}\n" for role, text in mine)))
        assert (x.loss_chars, x.loss_sha256) == (len(learnt), digest(learnt))
