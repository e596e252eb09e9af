"""Secrets in texts: patterns first, then structural confirmation of encoded candidates.

Assignments, access key ids and long hex strings are found by their form.
Runs of base64 or hex are decoded as well, and reported only if the bytes are
what they claim: nested lengths that add up in a private key, the fields of
an SSH key, or the header of a signed token.  Encoded lines may be indented, joined by
blanks or by escaped line breaks, and a whole key file may be encoded once more.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from sentivol import runtime
from sentivol.llm.tables import unused_name
from sentivol.sources.tables import table_path

#: In the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "private_key", "ssh_key", "signed_token")

_ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
_ASSIGN_WORDS = ("passw", "secret", "token", "api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
_TOKEN = re.compile(r"eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")
_TOKEN_PART = re.compile(r"[A-Za-z0-9_-]+")
#: Encoded DER sequences start with M, SSH keys with b3Bl and key files with LS0t, also after an escaped line break.
_BASE64 = re.compile(r"(?:(?<![A-Za-z0-9+/_-])|(?<=\\[nrt]))(?:M[A-Za-z0-9]|b3Bl|LS0t)[A-Za-z0-9+/]{20,}")
_GAP = r"(?:\s|\\+[nrt])"
_LINE = re.compile(_GAP + r"*+([A-Za-z0-9+/]+)")
#: Lines of a key whose fields don't tell where it ends.
_LINES = re.compile(rf"[A-Za-z0-9+/]+(?:{_GAP}++[A-Za-z0-9+/]{{60,76}})*(?:\s*[\r\n]\s*[A-Za-z0-9+/]{{1,76}})?")
_KEY_FILE_END = re.compile(rb"-----END [A-Z0-9 ]+-----\s*")
_BASE64_CHAR, _PADDING = re.compile(r"[A-Za-z0-9+/]"), re.compile(r"={0,2}")
_SSH_MAGIC = b"openssh-key-v1\0"
#: More than the parts of any private key format.
_MOST_PARTS = 16
_HEX_KEY = re.compile(r"(?<![0-9A-Fa-f])30[0-9A-Fa-f]{62,}")


def _der_parts(data: bytes | memoryview) -> list[tuple[int, bytes]] | None:
    """Tag and content of each element if the lengths of a few fill ``data`` exactly."""
    parts, at = [], 0
    while at < len(data):
        if at + 2 > len(data) or len(parts) == _MOST_PARTS:
            return None
        tag, size = data[at], data[at + 1]
        at += 2
        if size & 0x80:
            n = size & 0x7F
            if not 1 <= n <= 4 or at + n > len(data):
                return None
            size = int.from_bytes(data[at:at + n], "big")
            at += n
        if at + size > len(data):
            return None
        parts.append((tag, data[at:at + size]))
        at += size
    return parts


def is_private_key(data: bytes | memoryview) -> bool:
    """Whether ``data`` is a DER private key: a version, then key numbers or an algorithm and a key."""
    outer = _der_parts(data)
    if not outer or len(outer) != 1 or outer[0][0] != 0x30:
        return False
    parts = _der_parts(outer[0][1])
    if not parts or parts[0][0] != 0x02 or len(parts[0][1]) != 1 or parts[0][1][0] > 1:
        return False
    tags = [tag for tag, _ in parts[1:]]
    numbers = len(tags) >= 5 and all(tag == 0x02 for tag in tags[:5])
    wrapped = tags[:2] == [0x30, 0x04] and bool(_der_parts(parts[1][1]))
    curve = tags[:1] == [0x04] and len(parts[1][1]) >= 16
    return numbers or wrapped or curve


def _der_size(data: bytes) -> int:
    """Bytes of the private key that starts like ``data``, by its own length; 0 if it's none."""
    n = data[1] & 0x7F if data[1] & 0x80 else 0
    content = 2 + n
    if data[0] != 0x30 or n > 4 or data[content:content + 2] != b"\x02\x01" or data[content + 2] > 1:
        return 0
    return content + (int.from_bytes(data[2:content], "big") if n else data[1])


def _ssh_size(data: bytes | memoryview) -> int:
    """Bytes of the OpenSSH private key at the start of ``data``, by its fields; 0 if it is cut off."""
    at = len(_SSH_MAGIC)
    for _ in range(3):
        at += 4 + int.from_bytes(data[at:at + 4], "big")
    keys = int.from_bytes(data[at:at + 4], "big")
    at += 4
    for _ in range(keys + 1):    # public keys, and the part with all private ones
        if at + 4 > len(data):
            return 0
        at += 4 + int.from_bytes(data[at:at + 4], "big")
    return at if at <= len(data) else 0


def is_ssh_private_key(data: bytes | memoryview) -> bool:
    """Whether ``data`` has the fields of an OpenSSH private key, each with a length that fits."""
    if data[:len(_SSH_MAGIC)] != _SSH_MAGIC:
        return False
    at = len(_SSH_MAGIC)
    for _ in range(3):    # cipher, key derivation and its options
        if at + 4 > len(data):
            return False
        at += 4 + int.from_bytes(data[at:at + 4], "big")
    return at + 4 <= len(data) and 1 <= int.from_bytes(data[at:at + 4], "big") <= 16


def _decoded(text: str) -> bytes:
    text = text.replace("\r", "").replace("\n", "").rstrip("=").translate({45: 43, 95: 47})
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4))
    except (binascii.Error, ValueError):
        return b""


class _Base64Run:
    """Base64 characters that only line breaks, spaces and the like interrupt.

    Keys may start at any of them.  The characters are decoded once for each of the four ways to group them,
    so the time grows with the run's length, whatever the number of places that look like a key.
    """

    def __init__(self, text: str, start: int):
        self.starts, self.before, parts, n = [], [], [], 0    # of each line: its place in the text, characters before it
        self.end = start
        while line := _LINE.match(text, self.end):
            self.starts.append(line.start(1))
            self.before.append(n)
            parts.append(line[1])
            n += len(line[1])
            self.end = line.end()
        self.chars = "".join(parts)
        self.decoded: dict[int, memoryview] = {}
        self.barren: set[int] = set()    # groupings without a key file

    def place(self, at: int) -> int:
        """Characters of the run before position ``at`` of the text."""
        line = bisect_right(self.starts, at) - 1
        return self.before[line] + at - self.starts[line]

    def data(self, place: int) -> memoryview:
        """The bytes that the characters from ``place`` on encode."""
        shift = place % 4
        if shift not in self.decoded:
            n = len(self.chars) - shift
            self.decoded[shift] = memoryview(_decoded(self.chars[shift:shift + n - (n % 4 == 1)]))
        return self.decoded[shift][(place - shift) // 4 * 3:]

    def after(self, place: int, size: int) -> int:
        """Where in the text the encoding of ``size`` bytes from ``place`` on ends."""
        last = place - (-4 * size // 3)
        line = bisect_left(self.before, last) - 1
        return self.starts[line] + last - self.before[line]


def _encoded_keys(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the base64 private keys in ``text``, and of encoded files that hold one."""
    found, done, run = [], 0, None
    for m in _BASE64.finditer(text):
        start = m.start()
        if start < done:
            continue
        head, kind, end = _decoded(m[0][:20]), None, 0
        key_file = head.startswith(b"-----BEGIN ")
        if not key_file and head[0] != 0x30 and head != _SSH_MAGIC[:15]:
            continue
        if run is None or start >= run.end:
            run = _Base64Run(text, start)
        place = run.place(start)
        data = run.data(place)
        if key_file and place % 4 not in run.barren:
            ends = [e.end() for e in _KEY_FILE_END.finditer(data)]
            inner = _encoded_keys(str(data[:ends[-1]] if ends else data, "latin-1"))
            kind = inner[0][1] if inner else None
            end = run.after(place, ends[-1]) if ends else run.end
            if ends:
                done = end
            elif not inner:
                run.barren.add(place % 4)
        elif head[0] == 0x30:
            size = _der_size(head)
            if 0 < size <= len(data) and is_private_key(data[:size]):
                end = run.after(place, size)
                kind = None if _BASE64_CHAR.match(text, end) else 3
        elif is_ssh_private_key(data):
            size, kind = _ssh_size(data), 4
            end = run.after(place, size) if size else _LINES.match(text, start).end()
        if kind is not None:
            done = _PADDING.match(text, end).end()
            found.append((start, kind, done))
    return found


def _signed_tokens(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the signed tokens in ``text``."""
    found, at = [], text.find("eyJ")
    while at >= 0:
        token = _TOKEN.match(text, at)
        if token and is_signed_token(token[0]):
            found.append((at, 5, token.end()))
        # a later start in the same part fails as this one did
        at = text.find("eyJ", token.end() if token else _TOKEN_PART.match(text, at).end())
    return found


def is_signed_token(text: str) -> bool:
    """Whether the first part of a dotted token is a header that names a signature algorithm."""
    header, payload, signature = text.split(".", 2)
    try:
        found = json.loads(_decoded(header))
        return (isinstance(found, dict) and isinstance(found.get("alg"), str)
                and isinstance(json.loads(_decoded(payload)), dict) and (bool(signature) or found["alg"] == "none"))
    except (ValueError, RecursionError):
        return False


def find_secrets(text: str | None) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all secrets in ``text``, in order; positions count code points."""
    text = text or ""
    lower = text.lower()
    found = []
    if any(word in lower for word in _ASSIGN_WORDS):
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 8]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    found += _encoded_keys(text)
    for m in _HEX_KEY.finditer(text):
        if len(m[0]) % 2 == 0 and is_private_key(bytes.fromhex(m[0])):
            found.append((m.start(), 3, m.end()))
    found += _signed_tokens(text)
    return sorted(found)


@F.arrow_udf(ArrayType(StructType().add("kind", "string").add("start", "long").add("end", "long")))
def secret_spans(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Secrets of each text; null and empty texts have none."""
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
    for batch in texts:
        yield pa.array([[{"kind": KINDS[k], "start": s, "end": e} for s, k, e in find_secrets(text)]
                        for text in batch.to_pylist()], pa.list_(span))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets found in every document: counts by form, and where all of them lie."""
    runtime.ship_package(spark)
    docs = spark.read.parquet(table_path(source_dir, "documents"))
    found = docs.select("doc_id", secret_spans("text").alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(_listed(F.filter("found", lambda s: s["kind"].isin(*KINDS[:3]))), 256).alias("base_sha256"),
        _listed(F.col("found")).alias("spans"))


def mask_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; overlapping secrets get one mask.

    Texts without secrets stay as they are.  A column ``n_chars`` is set to
    the new length where a text changed.
    """
    runtime.ship_package(docs.sparkSession)
    column = unused_name(docs, "secrets")
    text = F.col("text")
    start = F.struct(F.lit(0).cast("long").alias("end"), F.lit("").alias("text"))
    rest = lambda s: F.concat(s["text"], F.substring(text, (s["end"] + 1).cast("int"), F.length(text)))
    cleaned = F.aggregate(column, start, lambda s, x: F.struct(
        F.greatest(s["end"], x["end"]).alias("end"),
        F.when((x["start"] < s["end"]), s["text"]).otherwise(F.concat(
            s["text"], F.substring(text, (s["end"] + 1).cast("int"), (x["start"] - s["end"]).cast("int")),
            F.lit(mask))).alias("text")), rest)
    changed = F.size(column) > 0
    masked = docs.withColumn(column, secret_spans("text")).withColumn("text", F.when(changed, cleaned).otherwise(text))
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.when(changed, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return masked.drop(column)
