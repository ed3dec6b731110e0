"""Find and mask secrets in texts: credentials, access keys, hexadecimal keys, random strings.

The first three kinds are patterns.  The fourth is a token-efficiency test: a vocabulary
trained on ordinary text needs many tokens for a random string, so a long run of key
characters with few characters per token is reported, unless it has the form of a known
digest, a UUID, a number or a plain identifier.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                    r"([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII)
ACCESS = re.compile("AKIA[A-Z0-9]{12,}")
HEX = re.compile("[0-9a-f]{32,}")
RUN = re.compile("[A-Za-z0-9+/=_-]{20,}")
#: Forms that are public however random they look: MD5 to SHA-512 digests, UUIDs, numbers,
#: runs of capitals, and identifiers made of words.  Letters mixed with digits, and unbroken
#: stretches of 20 small letters, may be keys and are left to the token test.
KNOWN = re.compile(r"(?i:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}"
                   r"|[0-9a-f]{128}|[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})"
                   r"|[-+/=_0-9]+|[-+/=_A-Z]+|(?!.*[a-z]{20})(?:[-+/=_]*+[A-Z]?+[a-z]{2,}+)++[-+/=_]*")
MIN_VALUE_CHARS = 8
MAX_CHARS_PER_TOKEN = 2.2
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MASK = "[secret]"

Span = tuple[int, int, int]


@lru_cache(maxsize=2)
def vocabulary_of(ranks: bytes) -> tiktoken.Encoding:
    """One encoder per worker process and rank file."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("secrets", pat_str=SPLIT, special_tokens={},
                             mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs})


def secret_spans(text: str, vocabulary: tiktoken.Encoding,
                 max_chars_per_token: float = MAX_CHARS_PER_TOKEN) -> list[Span]:
    """(start, kind index, end) of every secret, in order; ends are exclusive."""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text)
             if m.end(2) - m.start(2) >= MIN_VALUE_CHARS]
    spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    known = list(spans)
    for m in RUN.finditer(text):
        run = m.group()
        if KNOWN.fullmatch(run) or any(a < m.end() and m.start() < b for a, _, b in known):
            continue
        if len(run) <= max_chars_per_token * len(vocabulary.encode_ordinary(run)):
            spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def mask_spans(text: str, spans: list[Span]) -> str:
    """The text with each secret, or run of overlapping secrets, replaced by a mask."""
    parts, at = [], 0
    for start, _, end in spans:
        if start >= at:
            parts += [text[at:start], MASK]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def default_ranks() -> str:
    """The rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _shared_ranks(spark: SparkSession, ranks: str | None):
    with open(ranks or default_ranks(), "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def find_secrets(spark: SparkSession, text: Column, ranks: str | None = None,
                 max_chars_per_token: float = MAX_CHARS_PER_TOKEN) -> Column:
    """Spans of secrets as ``array<struct<kind, start, end>>``, by start and then kind.

    Positions are code points, ends exclusive.  Null and empty texts give an empty array.
    ``ranks`` is the path of a tiktoken rank file on the driver.
    """
    shared = _shared_ranks(spark, ranks)

    @F.arrow_udf("array<struct<kind:string,start:int,end:int>>")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = vocabulary_of(shared.value)
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()),
                                   ("end", pa.int32())]))
        for texts in batches:
            yield pa.array([[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in
                             secret_spans(t.as_py() or "", vocabulary, max_chars_per_token)]
                            for t in texts], kind)

    return find(text)


def mask_secrets(spark: SparkSession, text: Column, ranks: str | None = None,
                 max_chars_per_token: float = MAX_CHARS_PER_TOKEN) -> Column:
    """The text with every secret replaced by ``[secret]``; null stays null."""
    shared = _shared_ranks(spark, ranks)

    @F.arrow_udf("string")
    def mask(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = vocabulary_of(shared.value)
        for texts in batches:
            yield pa.array([None if (t := x.as_py()) is None else
                            mask_spans(t, secret_spans(t, vocabulary, max_chars_per_token))
                            for x in texts], pa.string())

    return mask(text)


def run_secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts per pattern, all spans, and a digest of the pattern spans.

    Columns: doc_id, n_assign, n_access, n_hex, base_sha256, spans (``kind:start:end``, comma-joined).
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = docs.select("doc_id", find_secrets(spark, F.col("text")).alias("found"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id", *(count(kind).alias(f"n_{kind}") for kind in KINDS[:3]),
        F.sha2(joined(F.filter("found", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        joined(F.col("found")).alias("spans"))
