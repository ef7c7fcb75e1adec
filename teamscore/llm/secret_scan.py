"""Detect credentials in text using an Aho-Corasick prefilter, regexes anchored at its hits and checksum validation."""

from __future__ import annotations

import hashlib
import re
import string
import zlib
from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import cache, partial, reduce

import ahocorasick
from pyspark.sql import Column
from pyspark.sql.functions import coalesce

from teamscore.llm.workers import map_text

# Token encoding alphabets, ordered by digit value, and the generator of the Bech32 checksum.
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
BASE58 = "".join(digit for digit in BASE62 if digit not in "0OIl")
BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)

# The prefilter lowercases letters and maps every hex digit to 0, so unprefixed digests also match a keyword.
_NORMALIZATION_TABLE = (
    bytes(range(256)).lower().translate(bytes.maketrans(b"123456789abcdef", b"0" * 15))
)


def _decode_base_n(digits: str, alphabet: str) -> int:
    return reduce(
        lambda acc, digit: acc * len(alphabet) + alphabet.index(digit), digits, 0
    )


def _is_valid_crc32(token: str) -> bool:
    """Check that the last 6 characters are the Base62-encoded CRC-32 of the preceding 30."""
    return zlib.crc32(token[-36:-6].encode()) == _decode_base_n(token[-6:], BASE62)


def _is_valid_base58check(key: str) -> bool:
    """Check that the last 4 of the 82 decoded bytes match the start of the payload's double SHA-256."""
    raw = _decode_base_n(key, BASE58).to_bytes(82, "big")
    return hashlib.sha256(hashlib.sha256(raw[:-4]).digest()).digest()[:4] == raw[-4:]


def _is_valid_bech32(key: str) -> bool:
    """Check the Bech32 checksum over the key's prefix and data."""
    prefix, _, data = key.lower().rpartition("1")
    prefix_bytes, remainder = prefix.encode(), 1
    for value in [
        *(byte >> 5 for byte in prefix_bytes),
        0,
        *(byte & 31 for byte in prefix_bytes),
        *map(BECH32.index, data),
    ]:
        generator_terms = (
            term
            for bit, term in enumerate(BECH32_GENERATOR)
            if remainder >> (25 + bit) & 1
        )
        remainder = reduce(
            int.__xor__, generator_terms, (remainder & 0x1FFFFFF) << 5 ^ value
        )
    return remainder == 1


@dataclass(frozen=True)
class SecretKind:
    """A detection rule whose ``pattern`` starts with one of ``keywords``.

    The ``secret`` capture group is reported if it passes the ``valid`` check.
    """

    name: str
    keywords: tuple[str, ...]
    pattern: re.Pattern[str]
    valid: Callable[[str], bool] = bool


KINDS = (
    SecretKind(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        re.compile(
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?(?P<secret>[a-z0-9+/_.=-]+)"""
        ),
        lambda value: len(value) >= 8,
    ),
    SecretKind("access", ("AKIA",), re.compile(r"(?P<secret>AKIA[A-Z0-9]{12,})")),
    SecretKind("hex", ("0" * 32,), re.compile(r"(?P<secret>[0-9a-f]{32,})")),
    SecretKind(
        "registry_token",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
        re.compile(r"(?P<secret>(gh[pousr]|npm)_[A-Za-z0-9]{36})"),
        _is_valid_crc32,
    ),
    SecretKind(
        "wallet_key",
        ("xprv", "yprv", "zprv", "tprv"),
        re.compile(rf"(?P<secret>[xyzt]prv[{BASE58}]{{107}})"),
        _is_valid_base58check,
    ),
    SecretKind(
        "age_key",
        ("AGE-SECRET-KEY-1",),
        re.compile(rf"(?P<secret>AGE-SECRET-KEY-1[{BECH32.upper()}]{{58}})"),
        _is_valid_bech32,
    ),
    # Match an ASCII-armored private key through its END line or, if that is missing, its last full Base64 line.
    SecretKind(
        "private_key",
        ("-----BEGIN ",),
        re.compile(
            r"(?P<secret>-----BEGIN (?P<label>[A-Z0-9 ]{0,20}PRIVATE KEY(?: BLOCK)?)-----"
            r"(?:(?:[^-]++|-(?!----))*+-----END (?P=label)-----|(?:(?:\s|\\[rn])++[A-Za-z0-9+/=]{16,}+)++))"
        ),
        lambda block: re.search("[A-Za-z0-9+/]{40}", block) is not None,
    ),
)
KIND_NAMES = frozenset(kind.name for kind in KINDS)


def find_secret_spans(text: Column, whole_matches: bool = False) -> Column:
    """Return an array with the ``kind``, ``start`` and ``end`` of every secret; empty for null or secret-free text.

    Offsets are 0-based code point positions, end exclusive. An assignment's span covers only its value, or
    runs from the keyword to the end of the value if ``whole_matches`` is set. Matches of the same kind are
    leftmost and non-overlapping, even if one later fails validation; different kinds may overlap. Spans are
    sorted by start, then by position in :data:`KINDS`. Long texts are not truncated. Rows are scanned
    independently, so duplicate rows, other columns and empty tables need no special handling.
    """
    find_spans = partial(_find_spans, group=0 if whole_matches else "secret")
    return map_text(
        find_spans, text, "array<struct<kind: string, start: long, end: long>>"
    )


def redact_secrets(
    text: Column, mask: str = "[REDACTED]", kinds: Collection[str] = KIND_NAMES
) -> Column:
    """Replace secrets of the given ``kinds`` with ``mask``, merging overlaps. Null and secret-free texts are unchanged."""
    if unknown_kinds := sorted(set(kinds) - KIND_NAMES):
        raise ValueError(f"there are no secrets of kind {', '.join(unknown_kinds)}")
    return coalesce(
        map_text(partial(_redact_text, mask, frozenset(kinds)), text, "string"), text
    )


def _normalize_text(text: str) -> str:
    return (
        text.encode("ascii", "replace").translate(_NORMALIZATION_TABLE).decode("ascii")
    )


@cache
def _build_prefilter() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for kind_index, kind in enumerate(KINDS):
        for keyword in map(_normalize_text, kind.keywords):
            automaton.add_word(keyword, (kind_index, len(keyword)))
    automaton.make_automaton()
    return automaton


def _find_spans(
    encoded: bytes, group: int | str = "secret"
) -> list[tuple[str, int, int]]:
    text = encoded.decode(errors="replace")
    spans, last_match_end = [], [0] * len(KINDS)
    for end_index, (kind_index, length) in _build_prefilter().iter(
        _normalize_text(text)
    ):
        start = end_index + 1 - length
        if start >= last_match_end[kind_index] and (
            match := KINDS[kind_index].pattern.match(text, start)
        ):
            last_match_end[kind_index] = match.end()
            if KINDS[kind_index].valid(match["secret"]):
                spans.append((match.start(group), kind_index, match.end(group)))
    return [
        (KINDS[kind_index].name, start, end) for start, kind_index, end in sorted(spans)
    ]


def _redact_text(mask: str, kinds: frozenset[str], encoded: bytes) -> str | None:
    """Return the redacted text, or None if nothing matches to avoid serializing it back from the Python worker."""
    spans = [span for span in _find_spans(encoded) if span[0] in kinds]
    if not spans:
        return None
    text = encoded.decode(errors="replace")
    clean_parts = []
    position = 0
    for _, start, end in spans:
        if start >= position:
            clean_parts.append(text[position:start])
        position = max(position, end)
    return mask.join([*clean_parts, text[position:]])
