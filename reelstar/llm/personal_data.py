"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words set their score.

Kinds, in reporting order: e-mail addresses, IPv4 addresses, payment cards
(Luhn checksum), international phone numbers and bank accounts (IBAN, mod 97).
Every pattern costs time in proportion to the text, however it is built.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelstar.llm.words import slices
from reelstar.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone", "iban")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
#: Runs of characters that hold every numeric match whole.
_NUMERIC = re.compile(r"\+?[0-9][0-9 .()+-]*+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Written in one piece, or as printed: in groups of four, the last one shorter or not.
_IBAN = re.compile(r"(?<![A-Z0-9])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)(?![A-Z0-9])")
_IBAN_LEAST = 15
_NOT_DIGIT = re.compile(r"[^0-9]+")

#: Words before a span that make its kind more or less likely.
_FOR = {
    "email": ("mail", "contact", "write"), "ip": ("ip", "address", "server", "host"), "card": ("card", "visa", "credit", "payment"),
    "phone": ("phone", "tel", "call", "mobile", "fax"), "iban": ("iban", "account", "bank"),
}
_AGAINST = {"ip": ("version", "release", "section"), "card": ("serial", "tracking", "order"), "phone": ("sum", "total"), "iban": ("serial", "key")}
#: How likely a confirmed span is personal data before its context is read.
_PRIOR = {"email": 0.9, "ip": 0.7, "card": 0.9, "phone": 0.8, "iban": 0.9}
_CONTEXT_CHARS = 40
_SPANS = "spans array<struct<kind:string,start:int,end:int,score:double>>"


@dataclass(frozen=True)
class Span:
    """Characters start to end (exclusive) of a text."""

    kind: str
    start: int
    end: int
    score: float


def luhn(digits: str) -> bool:
    """The checksum of payment card numbers."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def mod_97(account: str) -> bool:
    """The checksum of international bank account numbers."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    past, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > past and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (found := _DOMAIN.match(text, at + 1)):
            yield start, found.end()
            past = found.end()
        else:
            past = at + 1
        at = text.find("@", past)


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    found = _IBAN.search(text)
    while found:
        (start, end), past = found.span(), found.start() + 4
        # Groups that follow an account may look like more of it, so shorter ends are tried too.
        while end > start and len(account := text[start:end].replace(" ", "")) >= _IBAN_LEAST:
            if mod_97(account):
                yield start, end
                past = end
                break
            end = text.rfind(" ", start, end)
        found = _IBAN.search(text, past)


def _score(text: str, kind: str, start: int) -> float:
    before = text[max(0, start - _CONTEXT_CHARS) : start].lower()
    score = _PRIOR[kind] + 0.1 * any(w in before for w in _FOR[kind]) - 0.3 * any(w in before for w in _AGAINST.get(kind, ()))
    return round(min(score, 1.0), 2)


def find_spans(text: str | None) -> list[Span]:
    """All confirmed spans, by kind as listed in KINDS, then by start. Matches of one kind do not overlap."""
    if not text:
        return []
    found: dict[str, list[tuple[int, int]]] = {kind: [] for kind in KINDS}
    found["email"] = list(_emails(text))
    for run in _NUMERIC.finditer(text):
        start, end = run.span()
        if end - start < 7:
            continue
        found["ip"] += [m.span() for m in _IP.finditer(text, start, end) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
        if end - start >= 16:
            cards = ((m.span(), _NOT_DIGIT.sub("", m[0])) for m in _CARD.finditer(text, start, end))
            found["card"] += [span for span, digits in cards if 16 <= len(digits) <= 19 and luhn(digits)]
        if "+" in run[0]:
            found["phone"] += [m.span() for m in _PHONE.finditer(text, start, end) if 8 <= len(_NOT_DIGIT.sub("", m[0])) <= 15]
    found["iban"] = list(_accounts(text))
    return [Span(kind, a, b, _score(text, kind, a)) for kind in KINDS for a, b in found[kind]]


def masked(text: str, spans: list[Span], least: float) -> str:
    """The text with every span scored ``least`` or more replaced by its kind in brackets; overlaps become one."""
    out, past = [], 0
    for span in sorted((s for s in spans if s.score >= least), key=lambda s: (s.start, -s.end)):
        if span.start >= past:
            out += [text[past : span.start], f"[{span.kind}]"]
        past = max(past, span.end)
    return "".join(out) + text[past:]


def with_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """All columns but the text, then ``spans``: an array of (kind, start, end, score).

    Null and empty texts have no spans. A column of ``docs`` named spans, in any case, is replaced.
    """
    docs = docs.select(*(c for c in docs.columns if c.lower() != "spans" or c == text))
    at, kept = docs.columns.index(text), [c for c in docs.columns if c != text]
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            spans = [[vars(s) for s in find_spans(t.as_py())] for t in batch.column(at)]
            yield pa.RecordBatch.from_arrays([*(c for k, c in enumerate(batch.columns) if k != at), pa.array(spans, kind)], [*kept, "spans"])

    return docs.mapInArrow(run, StructType(docs.select(*kept).schema.fields + StructType.fromDDL(_SPANS).fields))


def mask_personal_data(docs: DataFrame, text: str = "text", least: float = 0.5) -> DataFrame:
    """The same rows and columns; spans scored ``least`` or more are replaced in the text. Other texts stay as they are."""
    at = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = (t.as_py() for t in batch.column(at))
            clean = [masked(t, s, least) if (s := find_spans(t)) else t for t in texts]
            yield batch.set_column(at, batch.schema.field(at), pa.array(clean, batch.schema.field(at).type))

    return docs.mapInArrow(run, docs.schema)


def personal_data_query(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: spans of personal data, and counts and a digest of those of the four base kinds."""
    docs = with_personal_data(read_table(spark, f"{folder}/documents.parquet").select("doc_id", "text"))
    base = KINDS[:4]
    listed = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
    of_kind = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return docs.select(
        "doc_id",
        *(of_kind(kind) for kind in base),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(*base))), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
        F.transform("spans", lambda s: s["score"]).alias("scores"),
    )
