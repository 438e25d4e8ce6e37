"""Secrets found in texts. All keys, tokens and passwords here are made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import json
import random
import re

import pytest

from blotter.llm import secret_scan
from llm.rows import ODD, frame, prose

RNG = random.Random(5)


def der(tag: int, *parts: bytes) -> bytes:
    body = b"".join(parts)
    size = len(body)
    return bytes([tag]) + (bytes([size]) if size < 128 else bytes([0x82, size >> 8, size & 255])) + body


def number(size: int) -> bytes:
    return der(2, b"\x01" + RNG.randbytes(size - 1))


def string(data: bytes) -> bytes:
    return len(data).to_bytes(4) + data


ZERO = der(2, b"\0")
RSA = der(0x30, ZERO, *[number(s) for s in (129, 3, 128, 65, 65, 64, 64, 64)])
CURVE = der(0x30, der(2, b"\1"), der(4, RNG.randbytes(32)))
WRAPPED = der(0x30, ZERO, der(0x30, der(6, b"\x2b\x65\x70")), der(4, der(4, RNG.randbytes(32))))
OPENSSH = b"openssh-key-v1\0" + string(b"none") + string(b"none") + string(b"") + (1).to_bytes(4) + string(RNG.randbytes(51)) + string(RNG.randbytes(136))
PUBLIC = der(0x30, der(0x30, der(6, b"\x2a\x86\x48"), der(5)), der(3, RNG.randbytes(140)))


def lines(data: bytes, width: int = 64, line_break: str = "\n") -> str:
    text = base64.b64encode(data).decode()
    return line_break.join(text[k : k + width] for k in range(0, len(text), width))


def found(text: str, kind: str) -> list[str]:
    return [text[a:b] for k, a, b in secret_scan.find_secrets(text) if k == kind]


@pytest.mark.parametrize("key", [RSA, CURVE, WRAPPED, OPENSSH], ids=["rsa", "curve", "wrapped", "openssh"])
@pytest.mark.parametrize("line_break", ["\n", "\r\n", "\\n"])
def test_private_keys_are_found_in_base64_and_hex(key, line_break):
    body = lines(key, line_break=line_break)
    for before, after in (("é x ", " and"), ("-----BEGIN KEY-----\n", "\n-----END KEY-----"), ("k = '", "'"), ("A" * 40 + "\n", "=")):
        assert found(before + body + after.strip("=") + "", "private-key") == [body]
    assert found(f"x {key.hex()} y", "private-key") == [key.hex()]
    # One byte less, or a wrong inner length, is no key.
    assert not found(lines(key[:-1]), "private-key")
    broken = bytearray(key)
    broken[41 if key is OPENSSH else 5] ^= 0x7F
    assert not found(lines(bytes(broken)), "private-key")


def test_public_keys_and_random_letters_are_left_alone():
    text = lines(PUBLIC) + " " + lines(RNG.randbytes(3000), 3000) + " " + prose(4, 500)
    assert not secret_scan.find_secrets(text.replace("=", " "))


def test_signed_tokens_and_encoded_texts():
    def part(value) -> str:
        return base64.urlsafe_b64encode(json.dumps(value).encode()).decode().rstrip("=")

    signature = base64.urlsafe_b64encode(RNG.randbytes(32)).decode().rstrip("=")
    token = f"{part({'alg': 'HS256'})}.{part({'sub': 'made-up'})}.{signature}"
    assert found(f"Bearer {token}, then", "signed-token") == [token]
    assert not found(f"{part({'alg': 'none'})}.{part({})}.{signature} {part([1, 2, 3, 4, 5])}.{part({'a': 1})}.{signature}", "signed-token")
    hidden = base64.b64encode(b"user: me\npassword: made-up-word").decode()
    assert found(f"data: {hidden}", "encoded") == [hidden]


def test_plain_patterns_match_a_plain_scan(spark):
    words = ["token", "PassWord", "api_key", "apikey", "secret", "=", ":", " ", '"', "'", "abcdef", "a-b", "AKIA" + "Q" * 16, "AKIA", "0f" * 12, "é", "\n", "/+", "."]
    rng = random.Random(1)
    texts = [*ODD, "token=" * 20000, "ab" * 50000, *["".join(rng.choices(words, k=rng.randint(1, 30))) for _ in range(400)]]
    assign = re.compile("(password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII)
    rows = frame(spark, texts, "found start").select("doc_id", secret_scan.secrets_in("text").alias("own")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row["doc_id"]] or ""
        expected = {("assign", *m.span()) for m in assign.finditer(text) if len(m[2]) > 5}
        expected |= {("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) > 19}
        expected |= {("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) > 23}
        assert {tuple(s) for s in row["own"] if s["kind"] in ("assign", "access", "hex")} == expected


def test_digest_of_documents(spark, scratch):
    frame(spark, [(1, "é token=abcdef " + "0f" * 12), (2, None)]).write.parquet(f"{scratch}/documents.parquet")
    one, two = secret_scan.document_secrets(spark, scratch).orderBy("doc_id").collect()
    assert (one["n_assign"], one["n_access"], one["n_hex"], one["spans"]) == (1, 0, 1, "assign:2:14,hex:15:39")
    assert one["base_sha256"] == hashlib.sha256(b"assign:2:14,hex:15:39").hexdigest()
    assert (two["n_assign"], two["spans"], two["base_sha256"]) == (0, "", hashlib.sha256(b"").hexdigest())
