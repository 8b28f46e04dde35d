"""Tests for secret detection and redaction. All keys, tokens and passwords are fake and grant no access."""

import base64
import hashlib
import json
import random
import re
import textwrap

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    random_text,
    read_table_rows,
)
from vecgroups.llm.jobs import scan_secrets
from vecgroups.llm.key_formats import detect_private_key_type
from vecgroups.llm.secret_scan import (
    PATTERN_KINDS,
    find_secrets,
    redact_secrets,
    find_secret_spans,
)

RANDOM_BYTES = random.Random(1).randbytes(600)


def encode_der(tag, *parts):
    content = b"".join(parts)
    length = len(content).to_bytes((len(content).bit_length() + 7) // 8 or 1)
    return (
        bytes([tag])
        + (length if len(content) < 128 else bytes([0x80 + len(length)]) + length)
        + content
    )


def integers(*values):
    return b"".join(
        encode_der(2, value.to_bytes(value.bit_length() // 8 + 1)) for value in values
    )


def encode_ssh_strings(*strings):
    return b"".join(len(string).to_bytes(4) + string for string in strings)


def b64(data):
    return base64.b64encode(data).decode()


def encode_token(*parts):
    parts = [
        json.dumps(part).encode() if isinstance(part, dict) else part for part in parts
    ]
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


def reference_regex_scan(text):
    """Match the three secret patterns with plain regexes, then filter the matches by minimum length."""
    keywords = "|".join(
        "".join(f"[{c}{c.upper()}]" for c in word)
        for word in ["password", "passwd", "secret", "token"]
    )
    assign_pattern = f"""({keywords}|[aA][pP][iI]_?[kK][eE][yY])["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assign_pattern, 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    spans = [
        (k, *m.span())
        for k, regex, group, n in rules
        for m in re.finditer(regex, text or "")
        if len(m[group]) >= n
    ]
    return sorted(spans, key=lambda span: (span[1], PATTERN_KINDS.index(span[0])))


def confirmed(text):
    return [
        (span.kind, text[span.start : span.end])
        for span in find_secret_spans(text)
        if span.kind not in PATTERN_KINDS
    ]


P, Q = 2**521 - 1, 2**607 - 1
ED25519 = encode_der(0x30, encode_der(6, bytes.fromhex("2b6570")))
KEYS = {
    "rsa_key": encode_der(
        0x30, integers(0, P * Q, 65537, 3**500, P, Q, 5**200, 7**150, 11**100)
    ),
    "dsa_key": encode_der(0x30, integers(0, 6 * P + 1, P, 2, 3**200, 5**60)),
    "ec_key": encode_der(0x30, integers(1), encode_der(4, RANDOM_BYTES[:32])),
    "pkcs8_key": encode_der(
        0x30, integers(0), ED25519, encode_der(4, encode_der(4, RANDOM_BYTES[:32]))
    ),
    "encrypted_key": encode_der(
        0x30,
        encode_der(0x30, encode_der(6, bytes.fromhex("2a864886f70d01050d"))),
        encode_der(4, RANDOM_BYTES[:160]),
    ),
    "openssh_key": b"openssh-key-v1\0"
    + encode_ssh_strings(b"none", b"none", b"")
    + (1).to_bytes(4)
    + encode_ssh_strings(RANDOM_BYTES[:51], RANDOM_BYTES[:136]),
    "openpgp_key": b"\xc5\xc0\x0e\x04"
    + bytes(4)
    + b"\x16"
    + RANDOM_BYTES[:200]
    + b"\xb4\x06nobody",
    "web_key": json.dumps(
        {"kty": "oct", "k": encode_token(RANDOM_BYTES[:32])}
    ).encode(),
}
SIGNED_TOKEN = encode_token({"alg": "HS256"}, {"sub": "nobody"}, RANDOM_BYTES[:32])


@pytest.mark.parametrize("kind", KEYS)
@pytest.mark.parametrize("line_end", ["", "\n", "\r\n    ", "\\n", " "])
def test_detects_key_with_any_line_separator(kind, line_end):
    body = line_end.join(textwrap.wrap(b64(KEYS[kind]), 64))
    assert confirmed(
        f"é😀 -----BEGIN KEY-----{line_end}{body}{line_end}-----END KEY-----"
    ) == [(kind, body)]
    assert confirmed(f"it was {body} and more") == [(kind, body)]


@pytest.mark.parametrize("kind", KEYS)
def test_detects_key_in_hex_and_nested_base64(kind):
    hex_key = KEYS[kind].hex().upper()
    double_encoded = b64(f"key: {b64(KEYS[kind])}\n".encode())
    assert confirmed(f"{hex_key}, {double_encoded}") == [
        (kind, hex_key),
        (f"encoded_{kind}", double_encoded),
    ]


@pytest.mark.parametrize("kind", KEYS)
def test_rejects_key_with_inconsistent_length(kind):
    assert detect_private_key_type(KEYS[kind][:-1]) is None
    assert detect_private_key_type(KEYS[kind] + b"\0") is None


def test_detects_double_encoded_assignment():
    double_encoded = b64(b64(b"user=nobody password=not-a-real-one").encode())
    assert confirmed(double_encoded) == [("encoded_assign", double_encoded)]


def test_detects_and_redacts_encoded_minimum_length_secrets(as_docs):
    # These credentials are fake test values.
    secrets = [
        ("access", b"AKIA" + b"X" * 14),
        ("access", b"AKIA" + b"X" * 16),
        ("assign", b"token=not-real-one"),
    ]
    cases = [
        (f"encoded_{kind}", encoded)
        for kind, data in secrets
        for encoded in (b64(data), data.hex().upper())
    ]
    docs = as_docs([f"see {encoded}, then" for _, encoded in cases])
    for row, (kind, encoded) in zip(
        collect_sorted(find_secrets(docs)), cases, strict=True
    ):
        assert (kind, 4, 4 + len(encoded)) in row.secrets
    assert {row.text for row in redact_secrets(docs, "#").collect()} == {"see #, then"}


@pytest.mark.parametrize("kind", KEYS)
def test_detects_line_wrapped_base64_and_hex_keys_after_long_word(kind):
    for encoded, width in [(b64(KEYS[kind]), 24), (KEYS[kind].hex(), 60)]:
        body = "\n".join(textwrap.wrap(encoded, width))
        assert confirmed(f"{'x' * 30} {body} and more") == [(kind, body)]


def test_lookalikes_do_not_cause_false_positives():
    public_keys = [
        encode_der(0x30, integers(P * Q, 65537)),
        encode_der(0x30, ED25519, encode_der(3, b"\0", RANDOM_BYTES[:32])),
    ]
    bad_modulus_key = encode_der(0x30, integers(0, P * Q + 2, 65537, 3, P, Q, 5, 7, 11))
    public_keys.append(b'{"kty": "RSA", "n": "AQAB"}')
    texts = [
        b64(data)
        for data in [
            *public_keys,
            bad_modulus_key,
            RANDOM_BYTES,
            random_text(50).encode(),
        ]
    ]
    texts += [
        encode_token({"alg": "HS256"}, {}, RANDOM_BYTES[:31]),
        encode_token({"alg": "none"}, {}, b""),
        encode_token({"a": 1}, {}, RANDOM_BYTES[:32]),
    ]
    assert [confirmed(text) for text in texts] == [[]] * len(texts)


def test_token_spans_exclude_trailing_full_stop():
    encrypted = encode_token(
        {"alg": "dir", "enc": "A128GCM"},
        b"",
        RANDOM_BYTES[:12],
        RANDOM_BYTES[:40],
        RANDOM_BYTES[:16],
    )
    assert confirmed(f"Use {SIGNED_TOKEN}. Or {encrypted}.") == [
        ("signed_token", SIGNED_TOKEN),
        ("encrypted_token", encrypted),
    ]


@settings(deadline=None)
@given(st.sampled_from(list(KEYS.values())), st.integers(0, 40), st.binary(max_size=4))
def test_corrupted_keys_do_not_raise(key, offset, replacement):
    find_secret_spans(b64(key[:offset] + replacement + key[offset + 1 :]))


def test_pattern_spans_match_reference_regexes(as_docs):
    rng = random.Random(2)
    fragments = [
        "token",
        "SeCrEt",
        "ſecret",
        "api_Key",
        "=",
        ": ",
        '"',
        " ",
        "AKIA",
        "ABCDEFG",
        "0123abcd",
        "😀",
        "x.y",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "token: secret: abcdefghijklmnop",
        random_text(50_000) + " passwd=0123456789abcdef",
    ]
    texts += ["".join(rng.choices(fragments, k=25)) for _ in range(3000)]
    rows = collect_sorted(find_secrets(as_docs(texts)))
    assert [[tuple(span) for span in row.secrets] for row in rows] == [
        reference_regex_scan(text) for text in texts
    ]


def test_prefilter_keeps_every_confirmed_secret_kind(as_docs):
    texts = [
        *map(b64, KEYS.values()),
        KEYS["web_key"].decode(),
        KEYS["ec_key"].hex().upper(),
        SIGNED_TOKEN,
    ]
    assert all(
        row.secrets and row.secrets == find_secret_spans(row.text)
        for row in find_secrets(as_docs(texts)).collect()
    )


def test_redaction_merges_overlapping_spans_and_preserves_clean_rows(as_docs):
    docs = as_docs(
        [f"é token={SIGNED_TOKEN} and {'ab' * 9}", "ab" * 9, "clean", "", None]
    ).withColumn("n", lit(-1))
    rows = collect_sorted(redact_secrets(docs, "#", length="n"))
    assert [(row.text, row.n) for row in rows] == [
        ("é # and #", 9),
        ("#", 1),
        ("clean", -1),
        ("", -1),
        (None, -1),
    ]


def test_scan_secrets_matches_reference_regexes(spark, larger_sample_dir):
    texts = {
        doc["doc_id"]: doc["text"]
        for doc in read_table_rows(larger_sample_dir, "documents")
    }
    rows = scan_secrets(spark, larger_sample_dir).collect()
    for row in rows:
        spans = reference_regex_scan(texts[row.doc_id])
        assert row.spans == ",".join(":".join(map(str, span)) for span in spans)
        assert row.base_sha256 == hashlib.sha256(row.spans.encode()).hexdigest()
        assert [row[f"n_{kind}"] for kind in PATTERN_KINDS] == [
            row.spans.count(kind) for kind in PATTERN_KINDS
        ]
    assert len(rows) == len(texts) and any(row.n_assign for row in rows)
