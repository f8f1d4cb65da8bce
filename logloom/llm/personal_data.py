"""Finding personal data by expanding anchors.

One Aho-Corasick pass over a text finds anchors: at-signs, URL schemes, digits
and words that announce an identifier. Around each anchor a small parser
expands the span to its exact boundaries and validates it. Text without
anchors, which is nearly all text, is never looked at again.
"""

from __future__ import annotations

import hashlib
import re

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

#: Kinds that follow a fixed syntax, in the order of spans that begin together.
BASE_KINDS = ("email", "ip", "card", "phone")
#: Kinds that need an anchor's context: social handles, profile and login URLs, bank and other accounts.
CONTEXT_KINDS = ("handle", "profile", "iban", "account")
KINDS = BASE_KINDS + CONTEXT_KINDS

#: Words that announce an identifier, in any mix of upper and lower case.
CUES = ["iban", "account number", "account no", "account id", "customer number", "customer id", "passport", "ssn", "tax id", "user id"]

_MAIL_RUN = re.compile(r"[A-Za-z0-9._%+@-]*")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_HANDLE = re.compile(r"[A-Za-z_][A-Za-z0-9_]{2,29}(?![A-Za-z0-9_@])")
_NUMBER_RUN = re.compile(r"[0-9+\x20().-]*")
_IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_URL = re.compile(r"://([^\s/@<>\"']+@)?[^\s<>\"']+")
_PROFILE = re.compile(r"/(?:~|@|u/|user/|users/|profile/|in/)[A-Za-z0-9._-]+")
_IBAN = re.compile(r"[\s:=#]{1,3}([A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30})(?![A-Z0-9])")
_ACCOUNT = re.compile(r"\.?[\s:=#]{1,3}([A-Z]{0,3}[0-9][0-9A-Z-]{4,19})(?![0-9A-Za-z-])")

_MAIL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-@")
_NUMBER_CHARS = frozenset("0123456789+ ().-")


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for anchor in "0123456789":
        found.add_word(anchor, "number")
    found.add_word("@", "mail")
    found.add_word("://", "url")
    for cue in CUES:
        found.add_word(cue, "cue")
    found.make_automaton()
    return found


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _valid_iban(text: str) -> bool:
    text = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in text[4:] + text[:4])) % 97 == 1


def _mails(text: str, begin: int, end: int):
    """Addresses and handles in a run of characters that addresses are made of."""
    free, at = begin, text.find("@", begin, end)
    while at >= 0:
        domain = _DOMAIN.match(text, at + 1, end)
        if domain and at > free:
            yield "email", free, domain.end()
            free = domain.end()
        else:
            if at == begin and (at == 0 or text[at - 1].isspace() or text[at - 1] in "(,;:") and (name := _HANDLE.match(text, at + 1)):
                yield "handle", at, name.end()
            free = at + 1
        at = text.find("@", max(free, at + 1), end)


def _numbers(text: str, begin: int, end: int):
    """Network addresses, cards and phones in a run of digits and the marks between them."""
    for m in _IP.finditer(text, begin, end):
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in m[0].split(".")):
            yield "ip", m.start(), m.end()
    for m in _CARD.finditer(text, begin, end):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            yield "card", m.start(), m.end()
    for m in _PHONE.finditer(text, begin, end):
        if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
            yield "phone", m.start(), m.end()


class Finder:
    """Finds the spans of personal data in one text after another."""

    def __init__(self):
        self.anchors = _automaton()

    def spans(self, text: str) -> list[tuple[int, int, int]]:
        """(start, place of the kind in KINDS, end) in order; a context span never overlaps a base span."""
        found = []
        done = {"mail": 0, "number": 0}  # where the last run of each sort ended
        # bytes lower only A-Z, so all positions stay
        for last, anchor in self.anchors.iter(text.encode().lower().decode()):
            if anchor in done:
                if last < done[anchor]:
                    continue
                inside, run, parse = (_MAIL_CHARS, _MAIL_RUN, _mails) if anchor == "mail" else (_NUMBER_CHARS, _NUMBER_RUN, _numbers)
                begin = last
                while begin > done[anchor] and text[begin - 1] in inside:
                    begin -= 1
                done[anchor] = run.match(text, last).end()
                found += parse(text, begin, done[anchor])
            elif anchor == "url":
                url = _URL.match(text, last - 2)
                if url and (url[1] or _PROFILE.search(text, url.start() + 3, url.end())):
                    begin = last - 2
                    while begin > 0 and text[begin - 1].isascii() and text[begin - 1].isalpha():
                        begin -= 1
                    found.append(("profile", begin, url.end()))
            elif (m := _IBAN.match(text, last + 1)) and _valid_iban(m[1]):
                found.append(("iban", m.start(1), m.end(1)))
            elif m := _ACCOUNT.match(text, last + 1):
                found.append(("account", m.start(1), m.end(1)))
        spans = sorted((start, KINDS.index(kind), end) for kind, start, end in found)
        out, free = [], 0
        base = [s for s in spans if s[1] < len(BASE_KINDS)]
        context = [s for s in spans if s[1] >= len(BASE_KINDS)]
        place = 0
        for start, kind, end in context:
            while place < len(base) and base[place][2] <= start:
                place += 1
            if start >= free and not (place < len(base) and base[place][0] < end):
                out.append((start, kind, end))
                free = end
        return sorted(base + out)


def _written(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the personal data found in every text.

    Adds ``n_email``, ``n_ip``, ``n_card`` and ``n_phone`` (spans of fixed
    syntax), ``base_sha256`` (digest of their list) and ``spans`` (the list of
    all spans). A list has ``kind:start:end`` by start, then by kind, joined
    by commas; positions count code points, and the end is exclusive. NULL
    counts as an empty text. All rows and columns are kept; columns with the
    names of the added ones are replaced.
    """
    counts = [f"n_{kind}" for kind in BASE_KINDS]
    names = [*counts, "base_sha256", "spans"]
    docs = docs.drop(*names)
    place = docs.columns.index(text_col)

    def run(batches):
        finder = Finder()
        for batch in batches:
            found = [finder.spans(text.as_py() or "") for text in batch.column(place)]
            base = [[s for s in spans if s[1] < len(BASE_KINDS)] for spans in found]
            columns = [pa.array([sum(s[1] == k for s in spans) for spans in base], pa.int64()) for k in range(len(BASE_KINDS))]
            columns.append(pa.array([hashlib.sha256(_written(spans).encode()).hexdigest() for spans in base], pa.string()))
            columns.append(pa.array([_written(spans) for spans in found], pa.string()))
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, *names])

    schema = StructType(list(docs.schema.fields))
    for name in names:
        schema = schema.add(name, "long" if name in counts else "string")
    return docs.mapInArrow(run, schema)
