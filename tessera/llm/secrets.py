"""Secrets in texts, confirmed by their structure.

Plain patterns find passwords, access keys and long hex strings. Runs of base64 or
hex characters are reported as keys or signed tokens only after they were decoded and
parsed: private keys by their nested lengths, signed tokens by their header.
"""

from __future__ import annotations

import base64
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
#: Three base64 parts: a header and claims, both JSON objects and so beginning with ``{"``, and a signature.
SIGNED_TOKEN = re.compile(r"eyJ[A-Za-z0-9_-]{5,}\.eyJ[A-Za-z0-9_-]*\.[A-Za-z0-9_-]*")
#: Lines of base64 or hex, the first of some length. Five hyphens are a frame around a key, not a part of it.
ENCODED = re.compile(
    r"(?<![A-Za-z0-9+/_])(?<!(?<!----)-)(?=[A-Za-z0-9+/_-]{32})"
    r"(?:[A-Za-z0-9+/_]|-(?!----))+(?:\r?\n(?:[A-Za-z0-9+/_]|-(?!----))+)*={0,2}"
)
LINE = re.compile(r"\S+")

#: Kinds of spans in the order in which those with the same start are listed.
KINDS = ("assign", "access", "hex", "private_key", "signed_token")

SEQUENCE, INTEGER, OCTETS = 0x30, 0x02, 0x04
SSH_MAGIC = b"openssh-key-v1\0"


def _nested(data: bytes, at: int, end: int) -> tuple[int, int, int] | None:
    """Tag, start and end of the DER value at ``at``, if its length fits before ``end``."""
    if at + 2 > end:
        return None
    tag, length, at = data[at], data[at + 1], at + 2
    if length >= 0x80:
        size = length & 0x7F
        if not 1 <= size <= 4 or at + size > end:
            return None
        length, at = int.from_bytes(data[at : at + size], "big"), at + size
    return (tag, at, at + length) if at + length <= end else None


def _is_der_key(data: bytes) -> bool:
    """Whether ``data`` is a private key in DER: a sequence of a small version number and key parts that fill it."""
    outer = _nested(data, 0, len(data))
    if not outer or outer[0] != SEQUENCE or outer[2] != len(data):
        return False
    at, tags = outer[1], []
    while at < outer[2]:
        part = _nested(data, at, outer[2])
        if not part:
            return False
        if not tags and (part[0] != INTEGER or part[2] - part[1] != 1 or data[part[1]] > 1):
            return False
        tags.append(part[0])
        at = part[2]
    # Two-prime RSA and DSA keys have numbers only; wrapped and elliptic-curve keys hold theirs in an octet string.
    return (len(tags) >= 6 and set(tags) == {INTEGER}) or OCTETS in tags[1:3]


def _ssh_size(data: bytes) -> int | None:
    """The size of the private key that ``data`` begins with, if OpenSSH stored one there.

    After its mark come fields that each begin with their length: three on how it is
    encrypted, and after the number of keys their public parts and one private part.
    """
    if not data.startswith(SSH_MAGIC):
        return None
    at = len(SSH_MAGIC)
    for _ in range(3):
        at += 4 + int.from_bytes(data[at : at + 4], "big")
    keys = int.from_bytes(data[at : at + 4], "big")
    if at + 4 > len(data) or not 1 <= keys <= 1000:
        return None
    at += 4
    for _ in range(keys + 1):
        at += 4 + int.from_bytes(data[at : at + 4], "big")
    return at


def _decoded(text: str, width: int) -> bytes:
    """The bytes of ``text``, in which ``width`` characters stand for three: 6 in hex, 4 in base64 of either alphabet."""
    if width == 6:
        return bytes.fromhex(text[: len(text) // 2 * 2]) if re.fullmatch(r"[0-9A-Fa-f]+", text) else b""
    text = text[: len(text) - (len(text) % 4 == 1)]
    return base64.b64decode(text + "=" * (-len(text) % 4), altchars=b"-_")


def _last_line(lines: list[str], first: int) -> int | None:
    """The number of the line with which the private key that begins with line ``first`` ends, if there is one."""
    for width in (6, 4):
        head = _decoded(lines[first][:32], width)
        if head.startswith(SSH_MAGIC):
            size = _ssh_size(_decoded("".join(lines[first:]), width))
        elif head[:1] == bytes([SEQUENCE]):
            # The outer length says how long the key is, whatever follows it.
            more = head[1] & 0x7F if head[1] >= 0x80 else 0
            size = 2 + more + int.from_bytes(head[2 : 2 + more], "big") if more else 2 + head[1]
            if more > 4:
                continue
        else:
            continue
        if size is None:
            continue
        last, length = first, len(lines[first])
        while length < -(-size * width // 3) and last + 1 < len(lines):
            last += 1
            length += len(lines[last])
        if head.startswith(SSH_MAGIC) or _is_der_key(_decoded("".join(lines[first : last + 1]), width)):
            return last
    return None


def private_keys(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of every private key in ``text``. A key begins and ends with a line of its encoding."""
    for run in ENCODED.finditer(text):
        places = [m.span() for m in LINE.finditer(text, *run.span())]
        lines = [text[start:end].rstrip("=") for start, end in places]
        k = 0
        while k < len(lines):
            last = _last_line(lines, k) if len(lines[k]) >= 32 else None
            if last is not None:
                yield places[k][0], places[last][1]
                k = last
            k += 1


def _is_signed_token(text: str) -> bool:
    """Whether the first part of ``text`` decodes to a header that names a signature algorithm."""
    header = text.partition(".")[0]
    try:
        fields = json.loads(base64.urlsafe_b64decode(header + "=" * (-len(header) % 4)))
    except (ValueError, RecursionError):
        return False
    return isinstance(fields, dict) and isinstance(fields.get("alg"), str)


def secret_spans(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end (in code points) of every secret in ``text``, by start, then in the order of ``KINDS``."""
    spans = [("assign", *m.span()) for m in ASSIGNED.finditer(text) if m.end(2) - m.start(2) >= 12]
    spans += [("access", *m.span()) for m in ACCESS_KEY.finditer(text)]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    spans += [("private_key", *span) for span in private_keys(text)]
    spans += [("signed_token", *m.span()) for m in SIGNED_TOKEN.finditer(text) if _is_signed_token(m[0])]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start and end in code points) of every row.

    A null or empty text has no spans. Repeated rows give repeated results; other columns
    of ``docs`` are ignored, whatever their names.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                [{"kind": kind, "start": start, "end": end} for kind, start, end in secret_spans(text.as_py())]
                for text in batch.column(1)
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(span))], ["doc_id", "spans"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(scanned, f"doc_id {kind}, spans array<struct<kind:string,start:bigint,end:bigint>>")


def secrets_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts and digests of the secrets of every row, for comparing scans without copying secrets.

    Returns ``doc_id``, ``n_assign``, ``n_access``, ``n_hex``, ``base_sha256`` (of the spans of
    these three kinds), ``spans`` (all of them as ``kind:start:end``, joined by commas) and
    ``n_confirmed``, the keys and signed tokens that decoding confirmed.
    """

    def joined(spans):
        return F.array_join(
            F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
        )

    def count(*kinds: str):
        return F.size(F.filter("spans", lambda s: s["kind"].isin(*kinds))).cast("bigint")

    base = F.filter("spans", lambda s: s["kind"].isin(*KINDS[:3]))
    return find_secrets(docs, id_col, text_col).select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(joined(base), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
        count(*KINDS[3:]).alias("n_confirmed"),
    )
