"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words weigh them.

Addresses, IP numbers, payment cards and phone numbers always count once their
form is right. Bank accounts must pass the mod-97 check, and identity numbers,
whose form proves little, count only when a word near them speaks for them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandflow.llm.staging import small_batches
from demandflow.llm.tables import documents

#: In the order in which spans that start at the same place are listed.
KINDS = ("email", "ip", "card", "phone", "iban", "identity")
BASE_KINDS = KINDS[:4]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# Each pattern starts where a match can start, so that long runs of digits are read once.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9]){11,}+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?\b")
_IDENTITY = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")

#: How sure a span of a kind is by itself, and words near it that raise the score.
_SCORES = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.6, "iban": 0.9, "identity": 0.3}
_CONTEXT = {
    "email": r"mail|contact|write",
    "ip": r"\bip\b|address|server|host|login",
    "card": r"card|visa|master|credit|debit|pay|karte|carte|tarjeta",
    "phone": r"phone|call|tel|mobile|fax|anruf|appel|llam",
    "iban": r"iban|account|bank|transfer|konto|compte|cuenta",
    "identity": r"\bssn\b|social|security|identity|\bid\b|passport",
}
_CONTEXT = {kind: re.compile(words, re.IGNORECASE) for kind, words in _CONTEXT.items()}
_NEARBY, _RAISE, _ENOUGH = 40, 0.3, 0.5


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


def luhn(digits: str) -> bool:
    """Whether a number passes the check of payment cards."""
    total = sum(int(d) for d in digits[-1::-2])
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def mod_97(account: str) -> bool:
    """Whether an international bank account number passes its check."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    last = 0
    for match in _DOMAIN.finditer(text):
        start = match.start()
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < match.start():
            last = match.end()
            yield start, last


def _proposed(text: str) -> Iterator[tuple[str, int, int]]:
    """Spans whose form and checksum are right."""
    if "@" in text:
        yield from (("email", *span) for span in _emails(text))
    for m in _IP.finditer(text):
        if all(len(part := p.lstrip("0")) <= 3 and int(part or 0) <= 255 for p in m[0].split(".")):
            yield "ip", *m.span()
    for m in _CARD.finditer(text):
        digits = re.sub("[^0-9]", "", m[0])
        if len(digits) <= 19 and luhn(digits):
            yield "card", *m.span()
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
                yield "phone", *m.span()
    for m in _IBAN.finditer(text):
        account = m[0].replace(" ", "")
        if 15 <= len(account) <= 34 and mod_97(account):
            yield "iban", *m.span()
    for m in _IDENTITY.finditer(text):
        yield "identity", *m.span()


def personal_spans(text: str | None) -> list[Span]:
    """Personal data of a text, by start and then kind; positions count code points, ends are exclusive."""
    found = []
    for kind, start, end in _proposed(text or ""):
        score = _SCORES[kind]
        near = text[max(0, start - _NEARBY):start] + " " + text[end:end + _NEARBY]
        if _CONTEXT[kind].search(near):
            score = min(1.0, score + _RAISE)
        if kind in BASE_KINDS or score >= _ENOUGH:
            found.append(Span(kind, start, end, score))
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind)))


_SPANS = T.ArrayType(T.StructType().add("kind", T.StringType()).add("start", T.IntegerType())
                     .add("end", T.IntegerType()).add("score", T.DoubleType()))


@F.arrow_udf(_SPANS)
def find_personal_data(texts: pa.Array) -> pa.Array:
    """Column of the personal data in each text; an empty list for null."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
    return pa.array([[s._asdict() for s in personal_spans(t.as_py())] for t in texts], kind)


@F.arrow_udf(T.StringType())
def mask_personal_data(texts: pa.Array) -> pa.Array:
    """Texts with each span of personal data replaced by its kind in brackets; null stays null."""

    def masked(text: str | None) -> str | None:
        parts, at = [], 0
        for span in personal_spans(text):
            if span.start >= at:
                parts += [text[at:span.start], f"[{span.kind.upper()}]"]
            elif span.end <= at:
                continue
            at = max(at, span.end)
        return "".join([*parts, text[at:]]) if parts else text

    return pa.array([masked(t.as_py()) for t in texts], pa.string())


def without_personal_data(docs: DataFrame) -> DataFrame:
    """All documents, with personal data masked in ``text`` and ``n_chars`` counted anew."""
    small_batches(docs.sparkSession)
    return docs.withColumn("text", mask_personal_data("text")).withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    small_batches(spark)
    found = documents(spark, data_dir).select("doc_id", find_personal_data("text").alias("found"))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds):
        return F.filter("found", lambda s: s["kind"].isin(*kinds))

    base = of(*BASE_KINDS)
    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"),
                        joined(F.col("found")).alias("spans"))
