"""Personal data in whole texts: patterns propose, checksums confirm, context scores."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from newslens.llm import texts

#: Kinds found, in the order in which spans are listed.
KINDS = ["email", "ip", "card", "phone", "iban"]

#: Score of a confirmed span without context, and words near it that raise the score.
CONTEXT = {
    "email": (0.8, ["mail", "e-mail", "contact", "kontakt", "correo", "courriel"]),
    "ip": (0.6, ["ip", "server", "host", "address", "adresse", "login"]),
    "card": (0.7, ["card", "visa", "credit", "karte", "carte", "tarjeta"]),
    "phone": (0.6, ["call", "phone", "tel", "mobile", "telefon", "téléphone", "teléfono", "fax"]),
    "iban": (0.8, ["iban", "account", "bank", "konto", "compte", "cuenta"]),
}
#: Words that make a number of another nature likelier.
AGAINST = ["version", "release", "isbn", "order no", "serial"]
NEAR = 40
_WORDS = {kind: re.compile(rf"(?<!\w)(?:{'|'.join(words)})(?!\w)")
          for kind, words in [("against", AGAINST), *((kind, words) for kind, (_, words) in CONTEXT.items())]}
_RAISE, _LOWER = 0.2, 0.3

_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                            ("score", pa.float64())]))
_SCHEMA = "array<struct<kind:string,start:int,end:int,score:double>>"

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Matches begin where a run of digits does, so a long run is read once.
_IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?:\x20[A-Z0-9]{4}){2,7}(?:\x20[A-Z0-9]{1,3})?)"
                   r"(?![A-Za-z0-9])")


def luhn(digits: str) -> bool:
    """Whether a digit string passes the Luhn checksum."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + doubled) % 10 == 0


def mod_97(iban: str) -> bool:
    """Whether an account number without spaces passes the ISO 7064 mod-97 check."""
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    # Every address has one @, which neither of its sides can hold.
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", at + 1)


def _confirmed(text: str) -> Iterator[tuple[str, int, int]]:
    if "@" in text:
        for start, end in _emails(text):
            yield "email", start, end
    for m in _IP.finditer(text):
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in m[0].split("."))):
            yield "ip", *m.span()
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and luhn(digits):
                yield "card", *m.span()
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 8 <= sum(map(m[0].count, "0123456789")) <= 15:
                yield "phone", *m.span()
    for m in _IBAN.finditer(text):
        if mod_97(m[0].replace(" ", "")):
            yield "iban", *m.span()


def spans(text: str | None) -> list[tuple[str, int, int, float]]:
    """(kind, start, end, score) by kind, then start; offsets in code points, end exclusive."""
    found = []
    for kind, start, end in _confirmed(text or ""):
        around = (text[max(0, start - NEAR):start] + " " + text[end:end + NEAR]).lower()
        score = CONTEXT[kind][0] + _RAISE * bool(_WORDS[kind].search(around)) - _LOWER * bool(_WORDS["against"].search(around))
        found.append((kind, start, end, round(score, 2)))
    return found


def _find(column: pa.Array) -> pa.Array:
    names = ("kind", "start", "end", "score")
    return pa.array([[dict(zip(names, s)) for s in spans(text)] for text in column.to_pylist()], type=_TYPE)


def find_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with an array column ``personal`` of (kind, start, end, score) spans.

    Emails, IPv4 addresses, payment cards (Luhn), phone numbers and bank account
    numbers (mod-97), in whole texts of any length and in linear time. The score
    rises with a fitting word within 40 characters and falls with a misleading
    one; no confirmed span is dropped for its score. Null and empty texts have
    an empty array; an empty table gives an empty result. All columns of ``docs`` stay; should it have a column
    ``personal``, the new one is named ``personal_``.
    """
    texts.small_batches(docs.sparkSession)
    return docs.withColumn(texts.free_name(docs, "personal"), F.arrow_udf(_find, _SCHEMA)(F.col(text_col)))
