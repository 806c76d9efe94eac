r"""Secrets in text: patterns, and candidates confirmed by decoding them.

Three patterns are reported as they stand:

* ``assign``: a password, secret, token or API key that is given a value;
* ``access``: a cloud access key id;
* ``hex``: a long run of lower-case hex digits.

Three more kinds look like any other base64 or hex text, so each candidate is
decoded and its structure followed before it is reported:

* ``token``: a signed web token, whose first part is a JSON header that names
  its algorithm and whose second part is JSON too;
* ``der``: a key in DER, where every nested length must add up, alone or
  between the BEGIN and END lines of a PEM block;
* ``ssh``: a key in SSH's wire format, whose length-prefixed fields must fill
  it exactly.

PEM blocks are also found where their line breaks are escaped, as in JSON and
source code, and where the text around them is base64 itself, as in cluster
secrets.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from bisect import bisect_right
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from chainlens.session import ship_package

KINDS = ["assign", "access", "hex", "token", "der", "ssh"]

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII)
_ASSIGN_WORDS = ("password", "passwd", "secret", "token", "api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
_ANY_HEX = re.compile(r"(?<![0-9A-Fa-f])(?:[0-9A-Fa-f]{2}){24,}(?![0-9A-Fa-f])")
_TOKEN = re.compile(r"(?<![A-Za-z0-9_-])(e[yw][A-Za-z0-9_-]+)\.([A-Za-z0-9_-]+)\.[A-Za-z0-9_-]*")
_BASE64 = re.compile(
    r"(?:(?<![A-Za-z0-9+/])|(?<=\\[nrt]))(?:M[A-Z]|AAAA|b3Blb)[A-Za-z0-9+/]{28,}={0,2}")
# An escape in a string literal, with the quotes that may follow where one literal ends and the next begins.
_ESCAPE = r"""\\++(?:u(00[0-9A-Fa-f]{2})|([nrt/\s]))(?:["']\s*+(?:[+.,&]\s*+)?["'])?+"""
_ESCAPED = re.compile(_ESCAPE)
# The run between the lines is taken whole and never tried again in parts, so a long one costs one pass.
_PEM = re.compile(rf"-----BEGIN ([A-Z0-9 ]*KEY)-----((?:[A-Za-z0-9+/=\s]++|{_ESCAPE})++)-----END \1-----")
# "-----BEGIN" in base64 at each place in a group of three bytes, as far as it is the same whatever precedes it,
# and the start of its first group if zero bytes do. Lines may be broken anywhere.
_BREAK = r"(?:\s|\\++[nrt])"
_BEGIN_LEADS = {"LS0tLS1CRUdJTi": "", "0tLS0tQkVHSU4": "AC", "tLS0tLUJFR0lO": "AAA"}
_ENCODED_BEGIN = re.compile("|".join(f"({f'{_BREAK}*+'.join(begin)})" for begin in _BEGIN_LEADS))
_ENCODED_RUN = re.compile(rf"(?:[A-Za-z0-9+/]++|{_BREAK}++)++")
_ENCODED_PART = re.compile(rf"{_BREAK}++|([A-Za-z0-9+/]++)")
_OPENSSH = b"openssh-key-v1\0"


def _decoded(text: str) -> bytes:
    """The bytes of base64 text in either alphabet, padded or not; empty if it is not base64."""
    text = "".join(text.split()).rstrip("=").replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), validate=True)
    except binascii.Error:
        return b""


def _is_json_object(text: str, key: str | None = None) -> bool:
    try:
        value = json.loads(_decoded(text))
    except (ValueError, RecursionError):
        return False
    return isinstance(value, dict) and (key is None or isinstance(value.get(key), str))


def _element(data: bytes, at: int, end: int) -> tuple[int, int, int] | None:
    """(tag, start of content, end of content) of the DER element at ``at``, if it fits before ``end``."""
    if at + 2 > end:
        return None
    tag, size, start = data[at], data[at + 1], at + 2
    if size & 0x80:
        width = size & 0x7F
        if not 0 < width <= 4 or start + width > end:
            return None
        size, start = int.from_bytes(data[start:start + width], "big"), start + width
    return (tag, start, start + size) if start + size <= end else None


def is_der_key(data: bytes) -> bool:
    """True for a DER sequence, filled exactly by elements, that holds a number and another element.

    Sequences inside it must be filled exactly too. Private keys start with a
    version number, public ones with their algorithm or modulus.
    """
    outer = _element(data, 0, len(data))
    if outer is None or outer[0] != 0x30 or outer[2] != len(data):
        return False
    tags, open_ranges = [], [outer[1:]]
    while open_ranges:
        at, end = open_ranges.pop()
        while at < end:
            found = _element(data, at, end)
            if found is None:
                return False
            tag, start, at = found
            tags.append(tag)
            if tag == 0x30:
                open_ranges.append((start, at))
    return len(tags) > 1 and tags[0] in (0x02, 0x30) and bool({0x02, 0x06} & set(tags))


def _fields(data: bytes, at: int, count: int | None = None) -> tuple[list[bytes], int] | None:
    """``count`` length-prefixed fields from ``at`` on, or all up to the end, and where they end; None if cut off."""
    fields = []
    while at < len(data) if count is None else len(fields) < count:
        start = at + 4
        at = start + int.from_bytes(data[at:start], "big")
        if max(start, at) > len(data):
            return None
        fields.append(data[start:at])
    return fields, at


def is_openssh_file(data: bytes) -> bool:
    """True for OpenSSH's own file: cipher, key derivation and its options, public keys and a private section.

    They must fill ``data`` exactly. Ciphers that sign what they encrypt put a
    tag of 16 bytes after the private section, outside its length.
    """
    head = _fields(data, len(_OPENSSH), 3) if data.startswith(_OPENSSH) else None
    if head is None:
        return False
    (cipher, _, _), at = head
    keys = int.from_bytes(data[at:at + 4], "big")
    rest = _fields(data, at + 4, keys + 1) if keys else None
    tag = 16 if cipher.endswith((b"-gcm@openssh.com", b"-poly1305@openssh.com")) else 0
    return rest is not None and all(rest[0]) and rest[1] + tag == len(data)


def is_ssh_key(data: bytes) -> bool:
    """True for length-prefixed fields that fill ``data``, the first an SSH key type, or for OpenSSH's own file."""
    if data.startswith(_OPENSSH):
        return is_openssh_file(data)
    found = _fields(data, 0)
    return found is not None and len(found[0]) > 1 and found[0][0].startswith((b"ssh-", b"ecdsa-", b"sk-"))


def _key_blocks(text: str) -> list[tuple[int, int, bytes]]:
    """(start, end, decoded content) of the PEM blocks of keys, with escaped characters put back."""
    def plain(escape: re.Match) -> str:
        return chr(int(escape[1], 16)) if escape[1] else "/" if escape[2] == "/" else ""

    return [(m.start(), m.end(), _decoded(_ESCAPED.sub(plain, m[2]))) for m in _PEM.finditer(text)]


def _encoded_key_blocks(text: str) -> list[tuple[int, int, bytes]]:
    """Like ``_key_blocks``, for blocks in text that is base64 itself. White space after a block belongs to it."""
    leads, found, at = list(_BEGIN_LEADS.values()), [], 0
    while begin := _ENCODED_BEGIN.search(text, at):
        run = _ENCODED_RUN.match(text, begin.start())
        at = run.end()
        parts = [m for m in _ENCODED_PART.finditer(text, run.start(), at) if m[1]]
        lead = leads[begin.lastindex - 1]
        joined = lead + "".join(m[1] for m in parts)
        cuts = list(accumulate((len(m[1]) for m in parts[:-1]), initial=len(lead)))

        def place(index: int) -> int:
            part = max(0, bisect_right(cuts, index) - 1)
            return parts[part].start() + max(0, index - cuts[part])

        # Texts encoded one by one may follow each other, and their groups need not line up.
        for shift in {0} | {(m.start() - len(leads[m.lastindex - 1])) % 4 for m in _ENCODED_BEGIN.finditer(joined)}:
            whole = joined[shift:]
            inner = _decoded(whole[:-1] if len(whole) % 4 == 1 else whole).decode("latin-1")
            for start, end, data in _key_blocks(inner):
                end += len(inner[end:end + 4]) - len(inner[end:end + 4].lstrip())
                stop = place(shift - (-end * 4 // 3) - 1) + 1
                stop += len(text[stop:stop + 2]) - len(text[stop:stop + 2].lstrip("="))
                found.append((place(shift + start * 4 // 3), stop, data))
    return found


def find_secrets(text: str | None) -> list[tuple[int, int, int]]:
    """(start, index in ``KINDS``, end) of every secret, in order; a null text has none.

    Positions count code points and ends are exclusive. Spans of one kind do
    not overlap; those of different kinds may.
    """
    if not text:
        return []
    spans = set()
    low = text.lower()
    if any(word in low for word in _ASSIGN_WORDS):
        spans |= {(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8}
    if "AKIA" in text:
        spans |= {(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= 16}
    spans |= {(m.start(), 2, m.end()) for m in _HEX.finditer(text)}
    if "ey" in text or "ew" in text:
        spans |= {(m.start(), 3, m.end()) for m in _TOKEN.finditer(text)
                  if _is_json_object(m[1], "alg") and _is_json_object(m[2])}
    candidates = [(m.start(), m.end(), _decoded(m[0])) for m in _BASE64.finditer(text)]
    candidates += [(m.start(), m.end(), bytes.fromhex(m[0])) for m in _ANY_HEX.finditer(text)]
    blocks = _encoded_key_blocks(text)
    if "-----BEGIN " in text:
        blocks += _key_blocks(text)
    if blocks:
        blocks.sort()
        starts, reach = [b[0] for b in blocks], [0, *accumulate((b[1] for b in blocks), max)]
        # What lies in a block starts before the furthest end of the blocks that start up to there.
        candidates = [c for c in candidates if c[0] >= reach[bisect_right(starts, c[0])]] + blocks
    spans |= {(a, 4, b) for a, b, data in candidates if is_der_key(data)}
    spans |= {(a, 5, b) for a, b, data in candidates if is_ssh_key(data)}
    return sorted(spans)


def with_secrets(docs: DataFrame, text_col: str = "text", spans_col: str = "secrets") -> DataFrame:
    """``docs`` with an array of (start, kind, end) for the secrets of each whole text.

    A null or empty text has an empty array. Other columns stay as they are.
    """
    ship_package(docs.sparkSession)

    @arrow_udf("array<struct<start:int,kind:string,end:int>>")
    def scan(texts: pa.Array) -> pa.Array:
        found = [[{"start": a, "kind": KINDS[k], "end": b} for a, k, b in find_secrets(t.as_py())]
                 for t in texts]
        return pa.array(found, pa.list_(pa.struct(
            [("start", pa.int32()), ("kind", pa.string()), ("end", pa.int32())])))

    return docs.withColumn(spans_col, scan(F.col(text_col)))


def mask_secrets(text: str | None, mask: str = "[secret]") -> str | None:
    """``text`` with every secret, and secrets that overlap as one, replaced by ``mask``."""
    if text is None:
        return None
    parts, at = [], 0
    for start, _, end in find_secrets(text):
        if start >= at:
            parts += [text[at:start], mask]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def without_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the secrets in each text masked. Every row stays; null texts stay null."""
    ship_package(docs.sparkSession)

    @arrow_udf("string")
    def masked(texts: pa.Array) -> pa.Array:
        return pa.array([mask_secrets(t.as_py()) for t in texts], pa.string())

    return docs.withColumn(text_col, masked(F.col(text_col)))
