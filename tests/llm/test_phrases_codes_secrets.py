"""Collocations, vector codes and secret scans against brute force, on small
made-up rows with odd ones among them."""

from __future__ import annotations

import json
import random
import re
from base64 import b64encode, urlsafe_b64encode
from collections import Counter

import numpy as np
import pytest

from tabflow.llm import collocations as C
from tabflow.llm import secrets as S
from tabflow.llm import vector_codes as V

WORDS = "the old house of a river and it was built near Town Haus straße x".split()


def texts(seed, n=80):
    r = random.Random(seed)
    passage = " ".join(r.choice(WORDS) for _ in range(90))
    for i in range(n):
        words = [r.choice(WORDS) + r.choice(["", "", "", "", ",", ".", "!", "\t", "\n", "\r\n", "\u00a0"]) for _ in range(r.randrange(1, 60))]
        yield " ".join(words) + (" " + passage if i % 4 == 0 else "")


def brute_collocations(rows, min_count, inside, top):
    f, n = {}, Counter()
    for lang, text in rows:
        lang = lang or "und"
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lower):
            words = re.findall(r"[^ \t]+", piece)
            n[lang] += len(words)
            for size in range(1, 5):
                for i in range(len(words) - size + 1):
                    f.setdefault(lang, Counter())[tuple(words[i:i + size])] += 1
    out = []
    for lang, counts in f.items():
        candidates = {p: a for p, a in counts.items() if len(p) > 1 and a >= min_count}
        scored = []
        for p, a in candidates.items():
            if any(len(q) > len(p) and 100 * b >= inside * a and any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in candidates.items()):
                continue
            cuts = [(2000000 * a // (counts[p[:k]] + counts[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            scored.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, n[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top])]
    return sorted(out)


@pytest.mark.parametrize("min_count, longest", [(3, 64), (8, 5)])
def test_collocations_match_brute_force(spark, monkeypatch, min_count, longest):
    monkeypatch.setattr(C, "LONGEST_CHUNK", longest)
    monkeypatch.setattr(C, "BLOCK_BYTES", 1000)
    rows = [(r, t) for seed, r in enumerate(["en", "de", None]) for t in texts(seed)]
    rows += [("en", None), ("en", ""), (None, " .\n"), ("fr", "un deux"), ("en", "ha " * 3000), ("en", "ha " * 3000)]
    docs = spark.createDataFrame(rows, "lang string, text string").selectExpr("*", "1 as n", "'x' as phrase", "2 as a").repartition(5)
    got = C.collocations(docs, min_count=min_count, top=40).collect()
    assert sorted(map(tuple, got)) == brute_collocations(rows, min_count, 80, 40)


def test_the_bit_table_holds_every_frequent_part(spark):
    words = [f"w{i}é" for i in range(500)]
    pairs = [f"{a} {b}" for a, b in zip(words, words[1:])]
    _, _, hashes, _ = C._split(" ".join(words).encode())
    frame = lambda rows: spark.createDataFrame([(r,) for r in rows], "phrase string")
    singles, doubles = C.bit_table(frame(words), 1), C.bit_table(frame(pairs), 2)
    assert C.has_bit(singles, hashes).all() and C.has_bit(doubles, C._pair_hashes(hashes)).all()
    assert np.unpackbits(singles).sum() <= 500 and np.unpackbits(doubles).sum() <= 499


def test_no_words_give_no_collocations(spark):
    docs = spark.createDataFrame([], "lang string, text string")
    assert C.collocations(docs).collect() == []


def brute_codes(rows, parts=16, entries=64):
    kept = sorted(((i, [int(np.floor(256 * float(x))) for x in v]) for i, v in rows if v is not None and all(x is not None and np.isfinite(x) for x in v)))
    width = len(kept[0][1]) // parts
    cut = [[v[p * width:(p + 1) * width] for p in range(parts)] for _, v in kept]
    books = [[c[p] for c in cut[:entries]] for p in range(parts)]
    nearest = lambda p, x: min((sum((a - b) ** 2 for a, b in zip(x, e)), i) for i, e in enumerate(books[p]))
    for _ in range(2):
        for p in range(parts):
            groups = {}
            for c in cut:
                groups.setdefault(nearest(p, c[p])[1], []).append(c[p])
            for i, members in groups.items():
                books[p][i] = [sum(x) // len(members) for x in zip(*members)]
    found = [[nearest(p, c[p]) for p in range(parts)] for c in cut]
    return {i: ("".join(f"{e:02x}" for _, e in f), sum(d for d, _ in f)) for (i, _), f in zip(kept, found)}, ",".join(str(x) for b in books for e in b for x in e)


@pytest.mark.parametrize("n", [30, 300])
def test_vector_codes_match_brute_force(spark, n):
    r = np.random.default_rng(n)
    rows = [(i, r.normal(0, 0.2, 32).astype(np.float32).tolist()) for i in range(n)]
    rows += [(1000 + i, rows[3][1]) for i in range(40)]  # copies
    rows += [(2000, None), (2001, [float("nan")] * 32), (2002, [None] * 32), (2003, [0.0] * 32), (2004, [9.0, -9.0] * 16)]
    other = [(3000, []), (3001, [0.5] * 16)]
    labelled = [(i, v, i % 3 if i % 4 else None, "x") for i, v in rows + other]
    codes, books = V.compress_vectors(spark.createDataFrame(labelled, "vec_id long, embedding array<float>, label int, code string").repartition(4))
    want, listed = brute_codes(rows)
    got = codes.collect()
    assert {g["vec_id"]: (g["code"], g["error"]) for g in got} == want and len(got) == len(want)
    assert books.listed() == listed
    by_label = Counter()
    label = {i: k for i, _, k, _ in labelled}
    for i, (_, error) in want.items():
        by_label[label[i]] += error
    assert all(g["label_error"] == by_label[label[g["vec_id"]]] for g in got)
    decoded = V.decode_vectors(codes, books).where("vec_id = 0").first()["decoded"]
    steps = np.floor(256 * np.array(rows[0][1]))
    assert ((np.array(decoded) * 256 - steps) ** 2).sum() == want[0][1]


def test_no_vectors_give_no_codes(spark):
    codes, books = V.compress_vectors(spark.createDataFrame([(1, None, 2)], "vec_id long, embedding array<float>, label int"))
    assert codes.collect() == [] and books.listed() == ""


# Everything below that looks like a credential is made up for the test.
def number(value):
    body = value.to_bytes(value.bit_length() // 8 + 1)
    return tagged(2, body)


def tagged(tag, body):
    size = len(body)
    length = bytes([size]) if size < 128 else b"\x82" + size.to_bytes(2)
    return bytes([tag]) + length + body


RSA = tagged(0x30, b"".join(number(n) for n in (0, 1 << 900, 65537, *(3 ** (200 + i) for i in range(6)))))
GENERAL = tagged(0x30, number(0) + tagged(0x30, tagged(6, b"\x2b\x65\x70")) + tagged(4, tagged(4, bytes(32))))
field = lambda b: len(b).to_bytes(4) + b
OPENSSH = b"openssh-key-v1\0" + field(b"none") + field(b"none") + field(b"") + (1).to_bytes(4) + field(b"p" * 51) + field(b"s" * 136)


@pytest.mark.parametrize("key", [RSA, GENERAL, OPENSSH])
def test_private_keys_are_confirmed_in_every_coding(key):
    coded = b64encode(key).decode()
    wrapped = "\n".join(coded[i:i + 64] for i in range(0, len(coded), 64))
    for shown in (coded, wrapped, wrapped.replace("\n", "\\n"), key.hex(), key.hex().upper()):
        text = f"é before\n{shown} and words after it"
        keys = [s for s in S.secret_spans(text.encode()) if s[0] == "key"]
        assert keys == [("key", 9, 9 + len(shown))]
    broken = bytearray(key)
    broken[len(key) // 2:] = b""
    assert not any(s[0] == "key" for s in S.secret_spans(b"x " + b64encode(bytes(broken)) + b" y"))


def test_signed_tokens_need_a_header():
    part = lambda x: urlsafe_b64encode(json.dumps(x).encode()).decode().rstrip("=")
    good, bad = (f"{part(h)}.{part({'sub': 'made up'})}.c2lnbmF0dXJl" for h in ({"alg": "HS256"}, {"type": "nothing"}))
    assert [s for s in S.secret_spans(f"a {good} b {bad}".encode()) if s[0] == "token"] == [("token", 2, 2 + len(good))]


def test_plain_secrets_match_their_rules(spark):
    r = random.Random(1)
    pieces = ["token", "API_KEY", "apikey", "Secret", "ſecret", "='", "\" : ", "=", "abcdef", "abc", "AKIA", "AKIA" + "Z9" * 8, "0123456789abcdef" * 2, "deadbeef", " ", "é", "\n", "."]
    rows = [(i, "".join(r.choice(pieces) for _ in range(30))) for i in range(300)] + [(900, None), (901, ""), (902, "token=" * 50_000), (903, "x y " * 100_000 + "password: hunter2")]
    got = {k: [tuple(s) for s in v] for k, v in spark.createDataFrame(rows, "id long, text string").select("id", S.find_secrets().alias("s")).collect()}
    for i, text in rows:
        want = []
        # The rules as stated: match first, then drop what is too short.
        for kind, rule, group, least in (("assign", r"(?i:(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+))", 2, 6), ("access", "AKIA[A-Z0-9]+", 0, 20), ("hex", "[0-9a-f]+", 0, 24)):
            want += [(m.start(), S.KINDS.index(kind), m.end(), kind) for m in re.finditer(rule, text or "", re.ASCII) if len(m.group(group)) >= least]
        assert [s for s in got[i] if s[0] in S.PLAIN_KINDS] == [(kind, a, b) for a, _, b, kind in sorted(want)]
