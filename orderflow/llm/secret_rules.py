"""Secret detection rules and checksum validators."""

from __future__ import annotations

import hashlib
import re
import string
import zlib
from collections.abc import Callable
from dataclasses import dataclass

# Alphabets of the checksum encodings, and the Bech32 generator coefficients (BIP 173).
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
_BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)


@dataclass(frozen=True)
class SecretRule:
    """A detection rule whose ``pattern`` is tried only where one of the ASCII ``keywords`` starts (case-insensitive).

    Rules without keywords specify an ``alphabet`` instead, and are tried on runs of at least ``min_length``
    characters from it. The secret is the capture group named ``secret``, or the whole match if there is
    none. It must have at least ``min_length`` characters and pass ``validate``.
    """

    kind: str
    pattern: re.Pattern
    keywords: tuple[str, ...] = ()
    alphabet: str = ""
    min_length: int = 1
    validate: Callable[[str], bool] = bool


def has_crc32_suffix(token: str) -> bool:
    """Return whether the last six characters are the Base62-encoded CRC-32 of the payload after the underscore."""
    body = token.partition("_")[2]
    return _decode_base_n(body[-6:], BASE62) == zlib.crc32(body[:-6].encode())


def is_base58check(key: str) -> bool:
    """Return whether the last four decoded bytes match the first four bytes of the payload's double SHA-256."""
    number = _decode_base_n(key, BASE58)
    decoded = number.to_bytes((number.bit_length() + 7) // 8, "big")
    return (
        hashlib.sha256(hashlib.sha256(decoded[:-4]).digest()).digest()[:4]
        == decoded[-4:]
    )


def is_bech32(key: str) -> bool:
    """Return whether the last six characters are a valid Bech32 checksum of the prefix and data."""
    prefix, _, data = key.lower().rpartition("1")
    prefix_bytes = prefix.encode()
    checksum = 1
    for value in [
        *(byte >> 5 for byte in prefix_bytes),
        0,
        *(byte & 31 for byte in prefix_bytes),
        *map(BECH32.index, data),
    ]:
        high_bits = checksum >> 25
        checksum = (checksum & 0x1FFFFFF) << 5 ^ value
        for bit, coefficient in enumerate(_BECH32_GENERATOR):
            checksum ^= coefficient * (high_bits >> bit & 1)
    return checksum == 1


def _decode_base_n(digits: str, alphabet: str) -> int:
    return sum(
        alphabet.index(digit) * len(alphabet) ** power
        for power, digit in enumerate(reversed(digits))
    )


# Generic secret patterns: credential assignments, cloud access key ids and long hexadecimal strings.
GENERIC_RULES = (
    SecretRule(
        "assign",
        re.compile(
            r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?(?P<secret>[a-z0-9+/_.=-]+)"""
        ),
        keywords=("password", "passwd", "secret", "token", "api_key", "apikey"),
        min_length=6,
    ),
    SecretRule(
        "access", re.compile(r"AKIA[A-Z0-9]+"), keywords=("AKIA",), min_length=20
    ),
    SecretRule(
        "hex", re.compile(r"[0-9a-f]+"), alphabet="0123456789abcdef", min_length=24
    ),
)

# Rules for specific credential types with published formats.
FORMAT_RULES = (
    SecretRule(
        "github",
        re.compile(r"gh[oprsu]_[0-9A-Za-z]{36}"),
        keywords=("gho_", "ghp_", "ghr_", "ghs_", "ghu_"),
        validate=has_crc32_suffix,
    ),
    SecretRule(
        "npm",
        re.compile(r"npm_[0-9A-Za-z]{36}"),
        keywords=("npm_",),
        validate=has_crc32_suffix,
    ),
    SecretRule(
        "wallet",
        re.compile(rf"[xyz]prv[{BASE58}]{{107}}"),
        keywords=("xprv", "yprv", "zprv"),
        validate=is_base58check,
    ),
    SecretRule(
        "age",
        re.compile(rf"AGE-SECRET-KEY-1[{BECH32.upper()}]{{58}}"),
        keywords=("AGE-SECRET-KEY-1",),
        validate=is_bech32,
    ),
    SecretRule(
        "pem",
        re.compile(
            r"-----BEGIN ((?:[A-Z]+ )?PRIVATE KEY)-----[\s0-9A-Za-z+/=]{40,}-----END \1-----"
        ),
        keywords=("-----BEGIN ",),
    ),
)

RULES = GENERIC_RULES + FORMAT_RULES
