"""Find personal data: e-mail, network and card numbers, phones, logins and accounts.

An Aho-Corasick automaton finds anchors in one pass over a text: at-signs, plus signs, digits,
address schemes and words that announce an identifier. From each anchor a small parser expands
to the full value and checks it. Text without anchors costs nothing more than that pass.

Kinds: ``email``, ``ip`` (four parts up to 255), ``card`` (13 to 19 digits that pass Luhn's
check), ``phone`` (``+`` and 9 to 15 digits), ``login`` (an address with a user name before
its host) and ``account`` (a number after a word such as IBAN or passport). Spans of one kind never
overlap. A candidate that fails its check is dropped whole. Null texts count as empty and have
no spans; repeated rows get equal spans.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from termdesk.llm import spans, tables

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "login", "account")
CUES = ("iban", "account", "acct", "passport", "ssn", "konto", "cuenta", "compte")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGITS = re.compile(r"[0-9]+")
_IP = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_LOGIN = re.compile(r"[A-Za-z0-9._~%-]{1,64}(?::[^\s/@:]{1,128})?@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*")
_SCHEME = re.compile(r"[A-Za-z][A-Za-z0-9+.-]{1,15}\Z")
_ACCOUNT = re.compile(r"(?:\x20?(?:no|nr|number|n°)\.?)?\x20?[:#=]?\x20?([A-Z]{0,3}[0-9](?:[\x20-]?[A-Z0-9]){5,33})(?![A-Za-z0-9])", re.I)
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}[A-Z0-9]{10,30}\Z")


@functools.cache
def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for anchor in ("@", "+", "://", *"0123456789"):
        found.add_word(anchor, ("digit" if anchor.isdigit() else anchor, len(anchor)))
    for cue in CUES:
        for written in {cue, cue.upper(), cue.capitalize()}:
            found.add_word(written, ("cue", len(written)))
    found.make_automaton()
    return found


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _only_digits(value: str) -> str:
    return "".join(_DIGITS.findall(value))


def _iban_holds(value: str) -> bool:
    value = re.sub(r"[\x20-]", "", value).upper()
    return bool(_IBAN.match(value)) and int("".join(str(int(c, 36)) for c in value[4:] + value[:4])) % 97 == 1


def find_personal_data(text: str) -> list[tuple[str, int, int]]:
    """All spans of one text, by kind and then by start."""
    found: dict[str, list[tuple[int, int]]] = {k: [] for k in KINDS}
    free = dict.fromkeys(KINDS, 0)  # where the next span of a kind may start

    def take(kind: str, match: re.Match | None, start: int, holds: bool) -> None:
        if match:
            free[kind] = match.end()
            if holds:
                found[kind].append((start, match.end()))

    for last, (anchor, length) in _anchors().iter(text):
        at = last - length + 1
        if anchor == "digit":
            if at >= free["ip"]:
                m = _IP.match(text, at)
                take("ip", m, at, bool(m) and all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split(".")))
                if not m:
                    free["ip"] = _DIGITS.match(text, at).end()
            if at >= free["card"]:
                m = _CARD.match(text, at)
                digits = _only_digits(m[0]) if m and m.end() - at <= 40 else ""
                take("card", m, at, 13 <= len(digits) <= 19 and _luhn(digits))
        elif anchor == "@":
            start = at
            while start > free["email"] and text[start - 1] in _LOCAL:
                start -= 1
            if start < at:
                take("email", _DOMAIN.match(text, at + 1), start, True)
        elif anchor == "+":
            m = _PHONE.match(text, at)
            take("phone", m, at, bool(m) and 9 <= len(_only_digits(m[0])) <= 15)
        elif anchor == "://":
            scheme = _SCHEME.search(text, max(0, at - 16), at)
            if scheme and scheme.start() >= free["login"]:
                take("login", _LOGIN.match(text, last + 1), scheme.start(), True)
        elif at >= free["account"] and not text[at - 1 : at].isalnum():
            m = _ACCOUNT.match(text, last + 1)
            if m and (_iban_holds(m[1]) if text[at : last + 1].lower() == "iban" else len(_only_digits(m[1])) >= 6):
                take("account", m, m.start(1), True)
    return [(kind, a, b) for kind in KINDS for a, b in found[kind]]


@F.arrow_udf(ArrayType(StructType().add("kind", StringType()).add("start", IntegerType()).add("end", IntegerType())))
def personal_data(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The spans of each whole text."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    for batch in texts:
        rows = (find_personal_data(t.as_py() or "") for t in batch)
        yield pa.array([[{"kind": k, "start": a, "end": b} for k, a, b in row] for row in rows], kind)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the number of finds of each plain kind and all spans."""
    docs = tables.read(spark, folder, "documents").select("doc_id", personal_data("text").alias("found"))
    found = F.col("found")
    return docs.select(
        "doc_id",
        *(spans.count_kind(found, k).alias(f"n_{k}") for k in BASE_KINDS),
        spans.digest(found, BASE_KINDS).alias("base_sha256"),
        spans.joined(found).alias("spans"),
    )
