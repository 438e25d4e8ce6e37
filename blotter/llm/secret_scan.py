"""Finding secrets in texts, with encoded keys confirmed by their structure.

Plain patterns find assigned passwords and tokens, access ids and long hex strings. Anything that may
be base64 or hex is decoded as well and reported if what comes out is built like a secret: a private
key whose nested lengths fit together, a signed token with a readable header, or a text that itself
holds secrets. Random letters and public keys don't pass.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from .corpus import read_corpus

ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
LEAST_ASSIGNED = 6
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: In the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "private-key", "signed-token", "encoded")
SPANS = "array<struct<kind:string,start:int,end:int>>"

_BASE64 = r"[A-Za-z0-9+/_-]"
# A key may go on over several lines, written as breaks or as \n.
_ENCODED = re.compile(rf"{_BASE64}{{24,}}(?:(?:\r?\n|\\n){_BASE64}+)*={{0,2}}")
_HEX_BYTES = re.compile(r"(?<![0-9A-Fa-f])(?:[0-9A-Fa-f]{2}){24,}(?![0-9A-Fa-f])")
_TOKEN = re.compile(r"(?<![A-Za-z0-9_.-])([A-Za-z0-9_-]{10,})\.([A-Za-z0-9_-]+)\.([A-Za-z0-9_-]+)(?![A-Za-z0-9_.-])")
# Texts without any of these hold no secret. Letters in either case may match a few more.
_WORTH_A_LOOK = r"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]|AKIA[A-Z0-9]{16}|[A-Za-z0-9+/_-]{24}"

_INTEGER, _OCTETS, _OBJECT_ID, _SEQUENCE = 2, 4, 6, 0x30
_PASSWORD_BASED = bytes.fromhex("2a864886f70d0105")
_OPENSSH = b"openssh-key-v1\0"
#: No private key in use comes near this size.
MOST_KEY_BYTES = 3 << 15


def elements(data: bytes, start: int, end: int) -> list[tuple[int, int, int]]:
    """Tag, start and end of the contents of the DER elements that fill a range exactly; none if they don't."""
    found = []
    while start < end:
        if start + 2 > end:
            return []
        tag, size, start = data[start], data[start + 1], start + 2
        if size >= 0x80:
            more = size & 0x7F
            if not 1 <= more <= 4 or start + more > end:
                return []
            size, start = int.from_bytes(data[start : start + more]), start + more
        if start + size > end:
            return []
        found.append((tag, start, start + size))
        start += size
    return found


def _der_key(data: bytes) -> int:
    if len(data) < 4 or data[0] != _SEQUENCE:
        return 0
    more = data[1] & 0x7F if data[1] >= 0x80 else 0
    size = int.from_bytes(data[2 : 2 + more]) if more else data[1]
    start, end = 2 + more, 2 + more + size
    if more > 4 or end > len(data):
        return 0
    parts = elements(data, start, end)
    tags = [tag for tag, _, _ in parts]
    if tags == [_SEQUENCE, _OCTETS]:
        named = elements(data, *parts[0][1:])
        encrypted = named and named[0][0] == _OBJECT_ID and data[named[0][1] :].startswith(_PASSWORD_BASED)
        return end if encrypted else 0
    if not tags or tags[0] != _INTEGER or data[parts[0][1] : parts[0][2]] not in (b"\0", b"\1"):
        return 0
    if tags[:3] == [_INTEGER, _SEQUENCE, _OCTETS]:
        named = elements(data, *parts[1][1:])
        return end if named and named[0][0] == _OBJECT_ID else 0
    # RSA keys are a version and eight numbers, DSA keys a version and five, those of curves a version and octets.
    numbers = tags[:9] == [_INTEGER] * 9 or tags == [_INTEGER] * 6
    return end if numbers or tags[:2] == [_INTEGER, _OCTETS] else 0


def _openssh_key(data: bytes) -> int:
    if not data.startswith(_OPENSSH):
        return 0
    at = len(_OPENSSH)

    def skip(count: int) -> bool:
        nonlocal at
        for _ in range(count):
            at += 4 + int.from_bytes(data[at : at + 4]) if at + 4 <= len(data) else len(data) + 1
        return at <= len(data)

    # Cipher, derivation and its options; the number of keys; the public keys and the private part.
    if not skip(3) or at + 4 > len(data):
        return 0
    keys = int.from_bytes(data[at : at + 4])
    at += 4
    return at if 1 <= keys <= 16 and skip(keys + 1) else 0


def key_length(data: bytes) -> int:
    """Bytes of the private key that the data begins with; 0 if it begins with none."""
    return _der_key(data) or _openssh_key(data)


def _unbase64(text: str) -> bytes:
    text = text.rstrip("=").replace("-", "+").replace("_", "/")
    text = text[: -1] if len(text) % 4 == 1 else text
    return base64.b64decode(text + "=" * (-len(text) % 4))


def _json_object(text: str) -> dict:
    try:
        found = json.loads(_unbase64(text))
    except (ValueError, RecursionError):
        return {}
    return found if isinstance(found, dict) else {}


def _encoded_secrets(text: str) -> Iterator[tuple[str, int, int]]:
    for match in _TOKEN.finditer(text):
        header, claims, signature = match.groups()
        named = _json_object(header).get("alg")
        if isinstance(named, str) and named.lower() != "none" and _json_object(claims) and len(signature) >= 40:
            yield "signed-token", *match.span()
    for match in _HEX_BYTES.finditer(text):
        size = key_length(binascii.unhexlify(match[0]))
        if size:
            yield "private-key", match.start(), match.start() + 2 * size
    for match in _ENCODED.finditer(text):
        yield from _in_base64(match)


def _in_base64(match: re.Match) -> Iterator[tuple[str, int, int]]:
    """Keys that begin at the start of a line of base64, or one encoded text that holds secrets."""
    # Written breaks become as many real ones, so places stay the same.
    lines = list(re.finditer(rf"{_BASE64}+", match[0].replace("\\n", "\n\n")))
    letters = "".join(line[0] for line in lines)
    opens = [0, *accumulate(len(line[0]) for line in lines)]
    done = 0
    for line, first in zip(lines, opens):
        head = _unbase64(line[0][:24])
        if first < done or not (head[:1] == _SEQUENCE.to_bytes() or head.startswith(_OPENSSH[:14])):
            continue
        size = key_length(_unbase64(letters[first : first + 4 * MOST_KEY_BYTES // 3]))
        if size:
            done = min(len(letters), first - (-size * 4 // 3))
            last = bisect_left(opens, done) - 1
            end = lines[last].start() + done - opens[last]
            yield "private-key", match.start() + line.start(), match.start() + (end if match[0][end:].strip("=") else len(match[0]))
    if not done:
        inner = _unbase64(letters)
        if inner.isascii() and find_secrets(inner.decode("ascii")):
            yield "encoded", *match.span()


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end in code points of all secrets of a text, by start, then kind.

    Spans of one kind don't overlap; those of different kinds may.
    """
    found = [("assign", *m.span()) for m in ASSIGNED.finditer(text) if len(m[2]) >= LEAST_ASSIGNED]
    found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    found += _encoded_secrets(text)
    return sorted(set(found), key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def secrets_in(text: Column | str) -> Column:
    """The secrets of a text column as an array of `kind`, `start` and `end`; empty for null and empty texts."""

    @arrow_udf(SPANS)
    def scan(texts: pa.Array) -> pa.Array:
        texts = texts.cast(pa.large_string()).fill_null("")
        look = pc.match_substring_regex(texts, _WORTH_A_LOOK)
        found = [[dict(zip(("kind", "start", "end"), s)) for s in find_secrets(t.as_py())] if some else []
                 for t, some in zip(texts, look.to_pylist())]
        return pa.array(found, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))

    return scan(text)


def _listed(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def _number_of(kind: str) -> Column:
    return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds secrets, with counts and a digest of those found by plain patterns."""
    found = read_corpus(spark, tables_dir).select("doc_id", secrets_in("text").alias("found"))
    plain = F.filter("found", lambda s: s["kind"].isin(*KINDS[:3]))
    counts = [_number_of(kind).alias(f"n_{kind}") for kind in KINDS[:3]]
    return found.select("doc_id", *counts, F.sha2(_listed(plain), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"))
