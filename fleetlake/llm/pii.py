"""Personal data in texts: patterns propose, checksums confirm, context decides."""

from __future__ import annotations

import re
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Kinds that are certain once their checks pass, in the order in which spans are listed.
CERTAIN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*CERTAIN_KINDS, "iban", "national_id", "local_phone")
THRESHOLD = 0.5
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.35

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?+[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")


class Doubtful(NamedTuple):
    """A pattern that counts only with enough evidence: its own score and words near it."""

    kind: str
    pattern: re.Pattern[str]
    score: float
    context: re.Pattern[str]


DOUBTFUL = (
    Doubtful("iban", re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])"), 0.6,
             re.compile(r"\b(?:iban|account|bank|konto|compte|cuenta)\b", re.I)),
    Doubtful("national_id", re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])"),
             0.3, re.compile(r"\b(?:ssn|social security|tax id)\b", re.I)),
    Doubtful("local_phone", re.compile(r"(?<![0-9+.(-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9-])"), 0.3,
             re.compile(r"\b(?:phone|telephone|tel|mobile|fax|telefon|téléphone|teléfono)\b", re.I)),
)


def luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2])
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def mod97(code: str) -> bool:
    code = code.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def _emails(text: str) -> list[tuple[str, int, int]]:
    """An address starts where the characters allowed before its @ start, or where the last one ended."""
    found, after, at = [], 0, text.find("@")
    while at >= 0:
        start = after + len(text[after:at].rstrip(LOCAL_PART))
        match = DOMAIN.match(text, at) if start < at else None
        if match:
            found.append(("email", start, match.end()))
        after = match.end() if match else at + 1
        at = text.find("@", after)
    return found


def _certain(text: str) -> list[tuple[str, int, int]]:
    found = _emails(text)
    if not DIGIT.search(text):
        return found
    for m in IP.finditer(text):
        parts = [p.lstrip("0") for p in m[0].split(".")]
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
            found.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        if len(m[0]) >= 14:
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and luhn(digits):
                found.append(("card", *m.span()))
    for m in PHONE.finditer(text):
        if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append(("phone", *m.span()))
    return found


def find_spans(text: str) -> list[tuple[str, int, int, float]]:
    """(kind, start, end, score) of each span, by start and kind; ends are exclusive."""
    certain = _certain(text)
    found = [(*s, 1.0) for s in certain]
    for rule in DOUBTFUL if DIGIT.search(text) else ():
        for m in rule.pattern.finditer(text):
            start, end = m.span()
            if rule.kind == "iban" and not mod97(m[0]) or any(s < end and start < e for _, s, e, *_ in found):
                continue
            near = text[max(0, start - CONTEXT_CHARS):start] + " " + text[end:end + CONTEXT_CHARS]
            score = rule.score + (CONTEXT_BONUS if rule.context.search(near) else 0)
            if score >= THRESHOLD:
                found.append((rule.kind, start, end, score))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                            ("score", pa.float64())]))


def personal_spans(text: Column) -> Column:
    """The personal data in a text, as an array of (kind, start, end, score).

    Offsets are code points. A NULL text counts as empty. Spans of different kinds may
    overlap where both are certain; doubtful ones yield to any other.
    """
    @F.arrow_udf("array<struct<kind: string, start: bigint, end: bigint, score: double>>")
    def spans(texts: pa.Array) -> pa.Array:
        fields = ("kind", "start", "end", "score")
        return pa.array([[dict(zip(fields, s, strict=True)) for s in find_spans(t.as_py() or "")] for t in texts],
                        SPANS)

    return spans(text)


def masked(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets; NULL stays NULL."""
    @F.arrow_udf("string")
    def mask(texts: pa.Array, found: pa.Array) -> pa.Array:
        return pa.array([t.as_py() if not len(s) else mask_spans(t.as_py(), s.as_py())
                         for t, s in zip(texts, found, strict=True)], pa.string())

    return F.when(text.isNull() | (F.size(spans) == 0), text).otherwise(mask(text, spans))


def mask_spans(text: str, spans: list[dict]) -> str:
    """Overlapping spans become one, named for the first."""
    pieces, done = [], 0
    for s in spans:
        if s["start"] >= done:
            pieces += [text[done:s["start"]], f"<{s['kind'].upper()}>"]
        done = max(done, s["end"])
    return "".join(pieces) + text[done:]
