"""Find secrets in texts: by their known forms, and random strings by how badly they encode.

A vocabulary learned from ordinary text covers words with few long tokens, but breaks a random
string into many short ones.  Strings with few characters per token are therefore taken for
secrets, unless they have the form of a digest, a number or an identifier.
"""

from __future__ import annotations

import os
import re

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorplan.llm.vocabulary import encoder

ASSIGNED = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS_KEY = re.compile("AKIA[A-Z0-9]+")
HEX = re.compile("(?<![0-9a-f])[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex")

CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
#: Strings that look random but are public: digests of common lengths, UUIDs, and names, numbers or
#: dates made of whole parts, such as ``sensor_type_v2`` or ``2024-01-31``.
KNOWN = re.compile(
    r"(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128})"
    r"|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"
    r"|(?:(?:[A-Z]?[a-z]+|[A-Z]+|[A-Za-z]?[0-9]+)?[+/_=-])*(?:[A-Z]?[a-z]+|[A-Z]+|[A-Za-z]?[0-9]+)?"
)
CHARACTERS_PER_TOKEN = 1.7  # 97 % of random strings of letters and digits have fewer, ordinary names have 2 or more
PIECE = 1000  # characters encoded at a time, so that a very long string takes linear time

Span = tuple[str, int, int]
SPANS = "array<struct<kind:string,start:int,end:int>>"


def known_forms(text: str) -> list[Span]:
    """Assigned passwords and tokens, access keys and long hexadecimal strings, by start, then kind.

    Spans count code points, end exclusive.  Those of different kinds may overlap.
    """
    found = [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[1]) >= 6]
    found += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return [(KINDS[kind], start, end) for start, kind, end in sorted(found)]


def encodes_badly(value: str, lines: bytes) -> bool:
    """Whether a string has too few characters per token to be made of words."""
    encode = encoder(lines).encode_ordinary
    tokens = sum(len(encode(value[k : k + PIECE])) for k in range(0, len(value), PIECE))
    return len(value) < CHARACTERS_PER_TOKEN * tokens


def random_strings(text: str, apart_from: list[Span], lines: bytes) -> list[Span]:
    """Strings that encode badly, have no known public form and touch none of the given spans."""
    covered, found = sorted((start, end) for _, start, end in apart_from), []
    reach, k = 0, 0  # the furthest end of the spans that start before the candidate ends
    for match in CANDIDATE.finditer(text):
        while k < len(covered) and covered[k][0] < match.end():
            reach, k = max(reach, covered[k][1]), k + 1
        if reach <= match.start() and not KNOWN.fullmatch(match[0]) and encodes_badly(match[0], lines):
            found.append(("random", match.start(), match.end()))
    return found


def _vocabulary(docs: DataFrame, rank_file: str) -> Broadcast[bytes]:
    """The rank file, whose size does not depend on the texts, sent to the executors once."""
    with open(rank_file, "rb") as file:
        return docs.sparkSession.sparkContext.broadcast(file.read())


_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
_FOUND = pa.struct([("base", pa.list_(_SPAN)), ("added", pa.list_(_SPAN))])


def with_secrets(docs: DataFrame, rank_file: str) -> DataFrame:
    """Add the column ``secrets``: the spans of known forms (``base``) and of other random strings (``added``).

    A span has ``kind`` (assign, access, hex or random), ``start`` and ``end`` in code points, end
    exclusive.  ``rank_file`` is a vocabulary in rank format.  Whole texts are read, in time linear in
    their length.  A null text has null, an empty one two empty lists.  Repeated rows give equal results,
    all other columns stay, and an own column ``secrets`` is replaced.
    """
    lines = _vocabulary(docs, rank_file)
    named = lambda spans: [dict(zip(("kind", "start", "end"), span, strict=True)) for span in spans]

    def found(text: str) -> dict[str, list]:
        base = known_forms(text)
        return {"base": named(base), "added": named(random_strings(text, base, lines.value))}

    @F.arrow_udf(f"struct<base:{SPANS},added:{SPANS}>")
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array((found(text.as_py()) if text.is_valid else None for text in texts), _FOUND)

    return docs.withColumn("secrets", scan("text"))


def _masked(text: str, spans: list[Span]) -> str:
    parts, at = [], 0
    for start, end in sorted((start, end) for _, start, end in spans):
        if start >= at:
            parts += [text[at:start], "<secret>"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def without_secrets(docs: DataFrame, rank_file: str) -> DataFrame:
    """Put ``<secret>`` in place of every secret in ``text``; overlapping ones become one.  Null stays null."""
    lines = _vocabulary(docs, rank_file)

    def masked(text: str) -> str:
        base = known_forms(text)
        return _masked(text, base + random_strings(text, base, lines.value))

    @F.arrow_udf("string")
    def mask(texts: pa.Array) -> pa.Array:
        return pa.array((masked(text.as_py()) if text.is_valid else None for text in texts), pa.string())

    return docs.withColumn("text", mask("text"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, positions and a digest of the secrets in every document of ``documents``.

    The vocabulary lies in the folder ``TOKENIZER_DIR``.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = with_secrets(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).select("doc_id", "secrets.*")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    kinds = F.array(*(F.lit(kind) for kind in (*KINDS, "random")))
    order = lambda s: F.struct(s["start"].alias("start"), F.array_position(kinds, s["kind"]).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind"))
    number = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *(number(kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
        listed(F.array_sort(F.transform(F.concat("base", "added"), order))).alias("spans"),
    )
