"""Detect private keys and signed tokens by validating their structure.

Each check validates the format's nested length fields against the entire input, so random data,
public keys and certificates are rejected.
"""

import base64
import binascii
import json
from typing import Any

# DER tags.
_INTEGER = 0x02
_OCTETS = 0x04
_OBJECT_ID = 0x06
_SEQUENCE = 0x30
# Encoded OID prefixes for password-based encryption: 1.2.840.113549.1.5 and 1.2.840.113549.1.12.1.
_PASSWORD_SCHEMES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c01"),
)
_OPENSSH_MAGIC = b"openssh-key-v1\x00"
# The first byte of an OpenPGP secret-key packet, in the three legacy formats and the current one (RFC 9580).
_OPENPGP_SECRET_KEY_HEADERS = (b"\x94", b"\x95", b"\x96", b"\xc5")
_OPENPGP_VERSIONS = (4, 5, 6)
_OPENPGP_ALGORITHMS = (1, 2, 3, 16, 17, 18, 19, 22, 25, 26, 27, 28)
# Valid signature lengths in bytes for each JWS algorithm (RFC 7518 and RFC 8037).
_SIGNATURE_BYTES = {
    "HS256": (32,),
    "HS384": (48,),
    "HS512": (64,),
    "ES256": (64,),
    "ES256K": (64,),
    "ES384": (96,),
    "ES512": (132,),
    "EdDSA": (64, 114),
    **dict.fromkeys(
        ("RS256", "RS384", "RS512", "PS256", "PS384", "PS512"), range(128, 2049, 8)
    ),
}
# For each JWK key type, the field that is present only in private keys.
_JWK_PRIVATE_FIELDS = {"RSA": "d", "EC": "d", "OKP": "d", "oct": "k"}


def from_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64 with optional padding; return empty bytes for invalid base64."""
    text = text.rstrip("=")
    try:
        return base64.b64decode(
            text + "=" * (-len(text) % 4), altchars=b"-_", validate=True
        )
    except binascii.Error:
        return b""


def detect_private_key_type(data: bytes) -> str | None:
    """Return the key type if all of ``data`` parses as a private key, otherwise ``None``."""
    try:
        if data.startswith(_OPENSSH_MAGIC):
            return _detect_openssh_key_type(data[len(_OPENSSH_MAGIC) :])
        if data.startswith(_OPENPGP_SECRET_KEY_HEADERS):
            return _detect_openpgp_key_type(data)
        return (
            _detect_jwk_type(data)
            if data.startswith(b"{")
            else _detect_der_key_type(data)
        )
    except ValueError:
        return None


def detect_token_type(segments: list[str]) -> str | None:
    """Classify base64 segments as ``signed_token`` (compact JWS), ``encrypted_token`` (compact JWE) or ``None``."""
    header = _parse_json_object(from_base64(segments[0]))
    algorithm = header.get("alg")
    if not isinstance(algorithm, str):
        return None
    if len(segments) == 3 and len(from_base64(segments[2])) in _SIGNATURE_BYTES.get(
        algorithm, ()
    ):
        return "signed_token"
    if len(segments) == 5 and "enc" in header and all(map(from_base64, segments[2:])):
        return "encrypted_token"
    return None


def _detect_der_key_type(data: bytes) -> str | None:
    tag, content, rest = _parse_der_element(memoryview(data))
    if tag != _SEQUENCE or rest:
        return None
    tags, values = _parse_der_children(content)
    if tags[:9] == [_INTEGER] * 9 and values[0] in (b"\x00", b"\x01"):
        modulus, _, _, first_prime = map(int.from_bytes, values[1:5])
        return (
            "rsa_key"
            if 1 < first_prime < modulus and modulus % first_prime == 0
            else None
        )
    if tags == [_INTEGER] * 6 and values[0] == b"\x00":
        prime, order = map(int.from_bytes, values[1:3])
        return "dsa_key" if order > 1 and prime % order == 1 else None
    if tags[:2] == [_INTEGER, _OCTETS] and values[0] == b"\x01":
        return "ec_key" if 20 <= len(values[1]) <= 72 else None
    if tags[:3] == [_INTEGER, _SEQUENCE, _OCTETS] and values[0] in (b"\x00", b"\x01"):
        return (
            "pkcs8_key"
            if _parse_algorithm_oid(values[1])
            and len(_parse_der_children(values[2])[0]) == 1
            else None
        )
    if tags == [_SEQUENCE, _OCTETS] and _parse_algorithm_oid(values[0]).startswith(
        _PASSWORD_SCHEMES
    ):
        return "encrypted_key"
    return None


def _parse_algorithm_oid(identifier: memoryview) -> bytes:
    tags, values = _parse_der_children(identifier)
    return bytes(values[0]) if tags[:1] == [_OBJECT_ID] else b""


def _parse_der_children(content: memoryview) -> tuple[list[int], list[memoryview]]:
    tags, values = [], []
    while content:
        tag, value, content = _parse_der_element(content)
        tags.append(tag)
        values.append(value)
    return tags, values


def _parse_der_element(data: memoryview) -> tuple[int, memoryview, memoryview]:
    """Parse the first DER element and return its tag, its content and the remaining bytes."""
    (tag, length), data = _take_bytes(data, 2)
    if length >= 0x80:
        length_bytes, data = _take_bytes(data, length - 0x80)
        length = int.from_bytes(length_bytes)
        if length < 0x80:
            raise ValueError("a DER length must be definite and in its shortest form")
    return tag, *_take_bytes(data, length)


def _detect_openssh_key_type(data: bytes) -> str | None:
    rest = memoryview(data)
    for _ in ("cipher", "key derivation", "its options"):
        _, rest = _parse_ssh_string(rest)
    n_keys, rest = _take_bytes(rest, 4)
    for _ in range(int.from_bytes(n_keys)):
        _, rest = _parse_ssh_string(rest)
    private_section, rest = _parse_ssh_string(rest)
    # AEAD ciphers append a 16-byte authentication tag.
    return (
        "openssh_key"
        if private_section and len(private_section) % 8 == 0 and len(rest) in (0, 16)
        else None
    )


def _parse_ssh_string(data: memoryview) -> tuple[memoryview, memoryview]:
    length_bytes, data = _take_bytes(data, 4)
    return _take_bytes(data, int.from_bytes(length_bytes))


def _detect_openpgp_key_type(data: bytes) -> str | None:
    key_packet, rest = _parse_openpgp_packet(memoryview(data))
    while rest:
        _, rest = _parse_openpgp_packet(rest)
    (version, *_, algorithm), _ = _take_bytes(key_packet, 6)
    return (
        "openpgp_key"
        if version in _OPENPGP_VERSIONS and algorithm in _OPENPGP_ALGORITHMS
        else None
    )


def _parse_openpgp_packet(data: memoryview) -> tuple[memoryview, memoryview]:
    (header, first_length_byte), _ = _take_bytes(data, 2)
    if header < 0x80:
        raise ValueError("a packet header has its highest bit set")
    if header < 0xC0:
        length_bytes, data = _take_bytes(data[1:], 1 << (header & 3))
    elif first_length_byte == 0xFF:
        length_bytes, data = _take_bytes(data[2:], 4)
    else:
        length_bytes, data = _take_bytes(data[1:], 1 if first_length_byte < 192 else 2)
    has_length_offset = header >= 0xC0 and len(length_bytes) == 2
    return _take_bytes(
        data, int.from_bytes(length_bytes) - (192 * 255 if has_length_offset else 0)
    )


def _take_bytes(data: memoryview, length: int) -> tuple[memoryview, memoryview]:
    if length > len(data):
        raise ValueError("a length runs past the end")
    return data[:length], data[length:]


def _detect_jwk_type(data: bytes) -> str | None:
    jwk = _parse_json_object(data)
    secret = jwk.get(_JWK_PRIVATE_FIELDS.get(str(jwk.get("kty"))))
    return (
        "web_key"
        if isinstance(secret, str) and len(from_base64(secret)) >= 16
        else None
    )


def _parse_json_object(data: bytes) -> dict[str, Any]:
    try:
        parsed = json.loads(data)
    except (ValueError, RecursionError):
        return {}
    return parsed if isinstance(parsed, dict) else {}
