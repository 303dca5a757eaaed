r"""Personal data in texts: proposed by form, confirmed by checksums, weighed by nearby words.

Regular expressions propose spans. Validators confirm what has a checksum: card numbers (Luhn)
and bank accounts (``iban``, mod 97). Each span gets a score that its kind sets and words
near it raise or lower.

``email``, ``ip``, ``card`` and ``phone`` (with a country code) are always reported. ``iban``,
``local_phone`` (without a country code) and ``id_number`` are reported where they reach
``REPORT``; the last two need a telling word nearby for that, and no other span may cover them.

Spans count characters (code points) from 0, the end exclusive. A null text counts as empty.
Repeated rows get equal results. Extra columns are ignored by ``find_personal_data`` and kept by
``mask_personal_data``. Time and memory grow in proportion to a text's length.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimcheck.llm.words import slices
from claimcheck.session import join_path


@dataclass(frozen=True)
class Kind:
    """``score`` without any telling word; ``words`` near a span that speak for this kind."""

    score: float
    words: str


#: Kinds in the order in which spans are listed.
KINDS = {
    "email": Kind(0.9, r"e-?mail|contact|write to|correo|courriel"),
    "ip": Kind(0.6, r"\bip\b|address|host|login|client"),
    "card": Kind(0.7, r"card|visa|master|credit|karte|carte|tarjeta|payment"),
    "phone": Kind(0.7, r"phone|\btel|call|mobil|\bfax|telefon|téléphone|teléfono|whatsapp"),
    "iban": Kind(0.8, r"iban|account|konto|compte|cuenta|bank"),
    "local_phone": Kind(0.3, r"phone|\btel\b|\btel[.:]|call me|mobile|\bfax|telefon|téléphone|teléfono|whatsapp"),
    "id_number": Kind(0.3, r"\bssn\b|social security|tax id|passport|national id|steuer-?id|\bdni\b"),
}
BASE = ("email", "ip", "card", "phone")
UNLIKELY = re.compile(r"version|release|example|sample|dummy|isbn|beispiel|exemple|ejemplo", re.I)
NEAR, RAISE, LOWER, REPORT = 40, 0.3, 0.2, 0.5

_WORDS = {name: re.compile(kind.words, re.I) for name, kind in KINDS.items()}
_LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
#: All that a number with separators is made of: the kinds made of digits lie inside such runs.
_DIGITS = re.compile(r"[0-9][\x20().0-9-]{6,}")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_ID = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?:\x20[A-Z0-9]{4}){2,7}(?:\x20[A-Z0-9]{1,3})?)(?![A-Za-z0-9])")
_FINDINGS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
_FINDINGS_DDL = "array<struct<kind:string,start:int,end:int,score:double>>"


def passes_luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(v * 2 - 9 * (v > 4) for v in values[1::2])) % 10 == 0


def passes_mod_97(account: str) -> bool:
    """Whether an account number's check digits fit; letters count as 10 to 35."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """A domain is found first, then the name before it: a long run without a domain costs nothing more."""
    free = 0
    for domain in _DOMAIN.finditer(text):
        at = domain.start()
        before = text[max(free, text.rfind("@", free, at) + 1) : at]
        name = len(before) - len(before.rstrip(_LOCAL_PART))
        free = at + 1
        if name:
            free = domain.end()
            yield at - name, free


def _numbers(text: str) -> Iterator[tuple[str, int, int]]:
    """Spans made of digits and their separators."""
    for run in _DIGITS.finditer(text):
        start, run = run.start(), run.group()
        for m in _IP.finditer(run):
            if all(len(part.lstrip("0")) < 4 and int(part[-3:]) < 256 for part in m.group().split(".")):
                yield "ip", start + m.start(), start + m.end()
        for m in _CARD.finditer(run):
            digits = m.group().replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and passes_luhn(digits):
                yield "card", start + m.start(), start + m.end()
        for m in _ID.finditer(run):
            yield "id_number", start + m.start(), start + m.end()
        number = run.rstrip(" ().-")
        digits = len(number) - sum(map(number.count, " ().-"))
        if start and text[start - 1] == "+":
            if 9 <= digits <= 15:
                yield "phone", start - 1, start + len(number)
        elif 7 <= digits <= 12:
            yield "local_phone", start, start + len(number)


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    """Account numbers; a last group that breaks the checksum may be a word after the number."""
    for m in _IBAN.finditer(text):
        number = m.group()
        while len(account := number.replace(" ", "")) >= 15:
            if len(account) <= 34 and passes_mod_97(account):
                yield m.start(), m.start() + len(number)
                break
            number = number.rpartition(" ")[0]


def personal_data(text: str) -> list[tuple[str, int, int, float]]:
    """``(kind, start, end, score)`` of the spans to report, by kind as in ``KINDS``, then start."""
    found = [("email", *s) for s in _emails(text)] + [("iban", *s) for s in _accounts(text)] + list(_numbers(text))
    sure = sorted((start, end) for kind, start, end in found if kind not in ("local_phone", "id_number"))
    reach, furthest = [], 0
    for _, end in sure:
        reach.append(furthest := max(furthest, end))
    reported = []
    for kind, start, end in found:
        near = text[max(0, start - NEAR) : start] + "\n" + text[end : end + NEAR // 2]
        score = KINDS[kind].score + RAISE * bool(_WORDS[kind].search(near)) - LOWER * bool(UNLIKELY.search(near))
        if kind not in BASE:
            before = bisect_right(sure, (end - 1, len(text) + 1))
            covered = kind != "iban" and before and reach[before - 1] > start
            if covered or score < REPORT:
                continue
        reported.append((kind, start, end, round(min(score, 1.0), 2)))
    order = list(KINDS)
    return sorted(reported, key=lambda f: (order.index(f[0]), f[1]))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``findings`` (``kind``, ``start``, ``end``, ``score``) for each row of ``docs`` (``doc_id``, ``text``)."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fields = [f.name for f in _FINDINGS.value_type]
        for part in slices(batches):
            found = [[dict(zip(fields, f, strict=True)) for f in personal_data(t or "")] for t in part.column("text").to_pylist()]
            yield pa.record_batch([part.column("doc_id"), pa.array(found, _FINDINGS)], ["doc_id", "findings"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(find, f"doc_id {kind}, findings {_FINDINGS_DDL}")


def mask(text: str) -> str:
    """``text`` with each span of personal data replaced by its kind in angle brackets."""
    pieces, free = [], 0
    for kind, start, end, _ in sorted(personal_data(text), key=lambda f: (f[1], -f[2])):
        if start >= free:
            pieces += [text[free:start], f"<{kind}>"]
        free = max(free, end)
    return "".join([*pieces, text[free:]])


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` masked; nulls and all other columns stay."""

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            place = part.schema.get_field_index("text")
            texts = [t if t is None else mask(t) for t in part.column(place).to_pylist()]
            yield part.set_column(place, part.schema.field(place), pa.array(texts, part.schema.field(place).type))

    return docs.mapInArrow(replace, docs.schema)


def personal_data_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Find personal data in all documents: counts by kind, all spans, and a digest of the base kinds' spans."""
    found = find_personal_data(spark.read.parquet(join_path(folder, "documents.parquet")))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("findings", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in BASE),
        F.sha2(written(F.filter("findings", lambda s: s["kind"].isin(*BASE))), 256).alias("base_sha256"),
        written(F.col("findings")).alias("spans"),
        F.coalesce(F.array_max(F.transform("findings", lambda s: s["score"])), F.lit(0.0)).alias("highest_score"),
    )
