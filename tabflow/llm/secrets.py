"""Secrets in texts: credentials by their looks, and keys by their structure.

Some secrets show in plain sight: a value assigned to a telling name, an access
key with its fixed prefix, a long hexadecimal number. Others look like any
base64 or hexadecimal text. Those are decoded and reported only if what they
hold is built like a secret: a signed token whose header names an algorithm, or
a private key whose nested lengths all add up.
"""

from __future__ import annotations

import json
import re
from base64 import b64decode, urlsafe_b64decode
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from tabflow.llm.columns import utf8

#: Kinds of secrets, in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "token", "key")
PLAIN_KINDS = KINDS[:3]

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_ASSIGNED_LENGTH = 6
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
# Three base64 parts joined by full stops, the first being a JSON object's start.
_SIGNED = re.compile(r"(?<![A-Za-z0-9_-])(ey[AJ][A-Za-z0-9_-]{7,})\.([A-Za-z0-9_-]{4,})\.([A-Za-z0-9_-]*)")
# Where an ASN.1 sequence (the shortest key takes 64 signs, lines hold 64) or an OpenSSH key can start, in base64 and in hexadecimal.
_KEY_START = re.compile(r"(?<![A-Za-z0-9+/])(?:M[A-P][A-Za-z0-9+/]{10}|b3BlbnNzaC1rZXktdjEA)|(?<![0-9A-Fa-f])(?:30[0-9A-Fa-f]{22}|6[Ff]70656[Ee]7373682[Dd]6[Bb]65792[Dd]763100)")
_OPENSSH = b"openssh-key-v1\0"
# A sequence, its length in one to four bytes, then a version or an algorithm.
_KEY_HEAD = re.compile(rb"0(?:[\0-\x7f]|\x81.|\x82..|\x83...)(?:\x02\x01[\0\1]|0)", re.DOTALL)
#: No private key in use is longer; bounds what is decoded for one candidate.
LONGEST_KEY = 1 << 16
# Base64 signs (group 1), or a line end between them, also written as in JSON strings.
_BASE64 = re.compile(r"\\[rn]|[\r\n\t ]+|([A-Za-z0-9+/]+)")
_HEX_DIGITS = re.compile(r"[0-9A-Fa-f]+")
_PADDING = re.compile("={0,2}")

# What quick searches look for: telling names, and long runs of one kind of sign.
_NAMES = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
_HEX_BYTES = bytes(120 if re.match(rb"[0-9a-f]", bytes([b])) else 32 for b in range(256))
_BASE64_BYTES = bytes(120 if re.match(rb"[A-Za-z0-9+/]", bytes([b])) else 32 for b in range(256))


def _signed_token(header: str) -> bool:
    """Whether a token's first part is a JSON object that names an algorithm."""
    try:
        parsed = json.loads(urlsafe_b64decode(header + "=" * (-len(header) % 4)))
    except (ValueError, RecursionError):
        return False
    return isinstance(parsed, dict) and isinstance(parsed.get("alg"), str)


def _element(data: bytes, at: int, end: int) -> tuple[int, int, int] | None:
    """Tag, start and end of the contents of the ASN.1 element at ``at``, if it
    ends within ``end``."""
    if at + 2 > end:
        return None
    tag, size, start = data[at], data[at + 1], at + 2
    if size >= 0x80:
        digits = size & 0x7F
        if not 1 <= digits <= 4 or start + digits > end:
            return None
        size, start = int.from_bytes(data[start:start + digits]), start + digits
    return (tag, start, start + size) if start + size <= end else None


def _elements(data: bytes, at: int, end: int) -> list[tuple[int, int, int]] | None:
    """All elements from ``at`` to ``end``; None unless they fill it exactly."""
    found = []
    while at < end:
        element = _element(data, at, end)
        if element is None:
            return None
        found.append(element)
        at = element[2]
    return found


def private_key_size(data: bytes) -> int:
    """Length of the private key at the start of ``data``; 0 if there is none.

    PKCS #1, PKCS #8 (plain or encrypted), SEC 1 and OpenSSH keys count, with
    every nested length in place.
    """
    if data.startswith(_OPENSSH):
        return _openssh_key_size(data)
    outer = _element(data, 0, len(data))
    parts = _elements(data, outer[1], outer[2]) if outer and outer[0] == 0x30 else None
    if not parts or len(parts) < 2:
        return 0
    tags = [tag for tag, _, _ in parts]
    # An algorithm is a sequence that starts with its identifier.
    algorithm = next((_elements(data, start, end) for tag, start, end in parts if tag == 0x30), None)
    named = bool(algorithm) and algorithm[0][0] == 0x06
    version = tags[0] == 0x02 and data[parts[0][1]:parts[0][2]] in (b"\0", b"\1")
    encrypted = tags == [0x30, 0x04] and named and [tag for tag, _, _ in algorithm[1:]] == [0x30]
    rsa = version and tags[1:9] == [0x02] * 8
    general = version and tags[1:3] == [0x30, 0x04] and named
    elliptic = version and tags[1] == 0x04 and len(tags) > 2 and set(tags[2:]) <= {0xA0, 0xA1}
    return outer[2] if encrypted or rsa or general or elliptic else 0


def _openssh_key_size(data: bytes) -> int:
    """Cipher, key derivation and its options, then as many public keys as
    told, then the private part, each after its length."""

    def skip(at: int, fields: int) -> int:
        for _ in range(fields):
            at += 4 + int.from_bytes(data[at:at + 4])
        return at

    at = skip(len(_OPENSSH), 3)
    keys = int.from_bytes(data[at:at + 4])
    end = skip(at + 4, keys + 1) if 1 <= keys <= 16 else 0
    return end if end <= len(data) else 0


def _base64_runs(text: str, start: int) -> list[tuple[int, int]]:
    """Where the base64 signs from ``start`` on lie, across line ends."""
    runs, at, stop = [], start, min(len(text), start + 2 * LONGEST_KEY)
    while found := _BASE64.match(text, at, stop):
        at = found.end()
        if found.group(1):
            runs.append(found.span())
    return runs


def _key_end(text: str, start: int, head: str) -> int | None:
    """Where the private key that may start at ``start`` ends."""
    if head[0] in "36":
        digits = _HEX_DIGITS.match(text, start, start + 2 * LONGEST_KEY).group()
        size = private_key_size(bytes.fromhex(digits[:len(digits) // 2 * 2]))
        return start + 2 * size if size else None
    if head[0] == "M" and not _KEY_HEAD.match(b64decode(head)):
        return None
    runs = _base64_runs(text, start)
    coded = "".join(text[a:b] for a, b in runs)
    left = -(-private_key_size(b64decode(coded + "A" * (-len(coded) % 4))) * 4 // 3)
    if not 0 < left <= len(coded):
        return None
    for a, b in runs:
        if left <= b - a:
            return _PADDING.match(text, a + left).end()
        left -= b - a


def _holds(raw: bytes) -> dict[str, bool]:
    """Which kinds a text can hold at all, by quick searches of its bytes;
    most texts lack what every secret of a kind must have."""
    small = raw.lower()
    return {
        "assign": any(name in small for name in _NAMES),
        "access": b"AKIA" in raw,
        "hex": b"x" * 24 in raw.translate(_HEX_BYTES),
        "token": b"eyJ" in raw or b"eyA" in raw,
        "key": b"x" * 40 in raw.translate(_BASE64_BYTES),
    }


def secret_spans(raw: bytes) -> list[tuple[str, int, int]]:
    """Kind, start and end (in characters) of every secret of a UTF-8 text, by
    start."""
    holds = _holds(raw)
    if not any(holds.values()):
        return []
    text = raw.decode("utf-8", "replace")
    found = []
    if holds["assign"]:
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m.group(2)) >= _ASSIGNED_LENGTH]
    if holds["access"]:
        found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    if holds["hex"]:
        found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    if holds["token"]:
        found += [("token", *m.span()) for m in _SIGNED.finditer(text) if _signed_token(m.group(1))]
    past = 0
    for m in _KEY_START.finditer(text) if holds["key"] else ():
        if m.start() >= past and (end := _key_end(text, m.start(), m.group())):
            found.append(("key", m.start(), end))
            past = end
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def find_secrets(text: str | Column = "text") -> Column:
    """Every secret of each whole text as an array of ``kind``, ``start`` and
    ``end`` (characters from 0, end exclusive), by start.

    ``assign``, ``access`` and ``hex`` go by their looks; ``token`` (signed
    tokens) and ``key`` (private keys) were decoded and confirmed. Spans of
    different kinds can overlap. NULL and empty texts have none.
    """

    @F.pandas_udf("array<struct<kind:string,start:long,end:long>>")
    def spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([[dict(zip(("kind", "start", "end"), s)) for s in secret_spans(t)] for t in batch], dtype=object)

    return spans(utf8(text))


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
