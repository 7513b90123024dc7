"""Personal data in texts, found by patterns and by bootstrapped context.

Regular expressions find the plain forms of e-mail addresses, IP addresses, card numbers and
phone numbers. These are seeds: the words around them induce lexical patterns, such as
``call me at _``. Spark scores the graph of patterns and the identifiers that fill them in
rounds. A pattern whose known identifiers are almost all of one kind vouches for the unknown
ones in the same place, which become seeds of the next round. Unknown ones can have several
words, like ``020 7946 0018`` or ``jane at example dot org``, and never speak against a pattern.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from stocktake.llm.storage import Scratch
from stocktake.llm.words import slices

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind string, start int, end int, seed boolean>>"
_MENTIONS = "array<struct<kind string, start int, end int, address boolean, surface string, patterns array<string>, text_key string>>"

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")
#: Words that hold an at sign, and words that hold a digit.
_SIGN = re.compile(r"(?<!\S)[^\s@]*+@\S*+")
_NUMBER = re.compile(r"(?<!\S)[^\s0-9]*+[0-9]\S*+")
#: An at sign in words with the domain after it; without brackets around it, the domain must have a dot.
_DOT = r"(?:\.|\s*[(\[{<]\s*dot\s*[)\]}>]\s*|\s+dot\s+)"
_AT = re.compile(rf"[(\[{{<]\s*at\s*[)\]}}>]\s*[\w-]++(?:{_DOT}[\w-]++)*|(?<=\s)at\s+[\w-]++(?:{_DOT}[\w-]++)+", re.IGNORECASE)
_BETWEEN = re.compile(r"[\s./()-]*")
#: Unknown numbers have at least five digits; the longest card number has 19.
_LEAST, _MOST = 5, 19
_EDGE = "\"'`.,;:!?()[]{}<>=*"


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Each address starts after the last one or the last character that no address has."""
    low, at = 0, text.find("@")
    while at >= 0:
        start = low + len(text[low:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        low = domain.end() if domain else at + 1
        at = text.find("@", low)


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def seed_spans(text: str | None) -> list[tuple[str, int, int]]:
    """Kind, start and end, in code points, of the plain forms in a whole text, by kind and place."""
    text = text or ""
    found = [("email", *span) for span in _emails(text)]
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(digits := _NOT_DIGIT.sub("", m[0])) <= 19 and _passes_luhn(digits):
            found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_NOT_DIGIT.sub("", m[0])) <= 15]
    return found


def _context(text: str, start: int, end: int) -> list[str]:
    """The lexical patterns of a place: two words before it, and one on either side."""
    before = ["", "", *text[max(0, start - 80) : start].lower().split()][-2:]
    after = [*text[end : end + 40].lower().split(), ""][0]
    return [p for p in (f"{before[0]} {before[1]} _", f"{before[1]} _ {after}") if p.strip() != "_"]


def _word_before(text: str, end: int, low: int) -> tuple[int, int]:
    """Start and end of the last word between two places."""
    while end > low and text[end - 1].isspace():
        end -= 1
    start = end
    while start > low and not text[start - 1].isspace():
        start -= 1
    return start, end


def _written_addresses(text: str) -> Iterator[tuple[int, int]]:
    """Addresses whose at sign is a word: the word before it, more if ``dot`` joins them, and the domain."""
    low = 0
    for m in _AT.finditer(text):
        start, (begin, end) = m.start(), _word_before(text, m.start(), low)
        while begin < end:
            start = begin
            dot, end = _word_before(text, begin, low)
            begin, end = _word_before(text, dot, low) if text[dot:end].lower() == "dot" else (0, 0)
        if start < m.start():
            yield start, m.end()
        low = m.end()


def _numbers(text: str, seeds: list[tuple[str, int, int]]) -> Iterator[tuple[int, int]]:
    """Words with enough digits, and neighbouring words that have enough together."""
    run: list[tuple[int, int, int]] = []

    def joined() -> Iterator[tuple[int, int]]:
        if len(run) > 1 and _LEAST <= sum(n for _, _, n in run) <= _MOST:
            yield run[0][0], run[-1][1]

    for m in _NUMBER.finditer(text):
        if any(a < m.end() and m.start() < b for _, a, b in seeds):
            continue
        digits = len(_NOT_DIGIT.sub("", m[0]))
        if digits >= _LEAST:
            yield m.span()
        if run and not _BETWEEN.fullmatch(text, run[-1][1], m.start()):
            yield from joined()
            run.clear()
        run.append((*m.span(), digits))
    yield from joined()


def _unknown(text: str, seeds: list[tuple[str, int, int]]) -> Iterator[tuple[bool, int, int]]:
    """What may be an identifier in a form that no expression knows: whether it is an address, start and end."""
    addresses = {*_written_addresses(text), *(m.span() for m in _SIGN.finditer(text))}
    numbers = [x for x in _numbers(text, seeds) if not any(a < x[1] and x[0] < b for a, b in addresses)]
    for address, spans in ((True, addresses), (False, numbers)):
        for a, b in spans:
            word = text[a:b].strip(_EDGE)
            start = a + text[a:b].find(word)
            if ")" in word and "(" not in word and text[start - 1 : start] == "(":  # as in (020) 7946 0018
                start, word = start - 1, "(" + word
            if word and not any(x < start + len(word) and start < y for _, x, y in seeds):
                yield address, start, start + len(word)


def _column(function: Callable, kind: str) -> Callable:
    """A function of columns, text first, whose rows become Python objects about a megabyte of text at a time."""
    arrow = to_arrow_type(DataType.fromDDL(kind))

    @F.arrow_udf(kind)
    def apply(*columns: pa.Array) -> pa.Array:
        parts = [pa.array([], arrow)]
        for part in slices(columns[0]):
            rows = zip(*(c.slice(part.first, len(part.offsets) - 1) for c in columns))
            parts.append(pa.array([function(*(v.as_py() for v in row)) for row in rows], arrow))
        return pa.concat_arrays(parts)

    return apply


def _mentions(text: str | None) -> list[dict]:
    seeds = seed_spans(text)
    out = [{"kind": k, "start": a, "end": b, "address": k == "email", "surface": text[a:b], "patterns": _context(text, a, b), "text_key": None} for k, a, b in seeds]
    if text and (unknown := list(_unknown(text, seeds))):
        key = hashlib.md5(text.encode()).hexdigest()
        out += [{"kind": None, "start": a, "end": b, "address": x, "surface": text[a:b], "patterns": _context(text, a, b), "text_key": key} for x, a, b in unknown]
    return out


def _spans(text: str | None, discovered: list[dict] | None) -> list[dict]:
    out = [{"kind": k, "start": a, "end": b, "seed": True} for k, a, b in seed_spans(text)]
    if discovered:
        out += [{"kind": x["kind"], "start": x["start"], "end": x["end"], "seed": False} for x in discovered]
        out.sort(key=lambda x: (KINDS.index(x["kind"]), x["start"], x["end"]))
    return out


def _masked(text: str | None, discovered: list[dict] | None) -> str | None:
    out, at = [], 0
    for x in sorted(_spans(text, discovered), key=lambda x: (x["start"], -x["end"])):
        if x["start"] >= at:
            out += [text[at : x["start"]], f"<{x['kind'].upper()}>"]
        at = max(at, x["end"])
    return "".join([*out, text[at:]]) if out else text


def _discover(docs: DataFrame, text: str, rounds: int, min_seeds: int, min_share: float) -> DataFrame:
    """Identifiers that no regular expression finds: ``text_key`` and its ``more`` spans."""
    scratch = Scratch(docs, "personal-data")
    mentions = scratch.keep(docs.select(F.explode(_column(_mentions, _MENTIONS)(text)).alias("m")).select("m.*"))
    edges = scratch.keep(mentions.select(F.explode("patterns").alias("pattern"), "surface", "kind", "address").distinct())
    known = edges.where("kind is not null").select("surface", "kind").distinct()
    unknown = edges.where("kind is null").select("pattern", "surface", "address")
    # only patterns that an unknown word fills can discover anything
    edges = scratch.keep(edges.join(unknown.select("pattern").distinct(), "pattern", "left_semi").select("pattern", "surface").distinct())
    for _ in range(rounds):
        fills = edges.join(known, "surface")
        total = fills.groupBy("pattern").agg(F.countDistinct("surface").alias("total"))
        good = fills.groupBy("pattern", "kind").agg(F.count("*").alias("seeds")).join(total, "pattern")
        good = good.where(f"seeds >= {min_seeds} and seeds >= {min_share} * total")
        voted = unknown.join(good, "pattern").where("address = (kind = 'email')").groupBy("surface").agg(F.max_by("kind", F.struct("seeds", "kind")).alias("kind"))
        known = scratch.keep(known.union(voted.join(known, "surface", "left_anti")))
    found = mentions.where("kind is null").drop("kind").join(known, "surface").select("text_key", F.struct("kind", "start", "end").alias("span"))
    return scratch.keep(found.groupBy("text_key").agg(F.collect_set("span").alias("more")))


def _with_discovered(docs: DataFrame, text: str, rounds: int, min_seeds: int, min_share: float) -> DataFrame:
    found = _discover(docs, text, rounds, min_seeds, min_share)
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), F.md5(F.col(text).cast("binary")).alias("text_key"))
    return rows.join(found, "text_key", "left").select("row", F.col(f"row.{text}").alias("text"), "more")


def find_personal_data(docs: DataFrame, text: str = "text", rounds: int = 3, min_seeds: int = 5, min_share: float = 0.9) -> DataFrame:
    """Each input row as the struct ``row``, with the personal data of its whole text as ``spans``.

    ``spans`` is ordered by kind and place and marks what the regular expressions found as
    ``seed``. A context discovers further ones once ``min_seeds`` different seeds of a kind
    fill it, which are at least ``min_share`` of all known identifiers there. An address is only found
    where addresses stand, a number where numbers do. A null or empty text
    has no span, repeated rows get the same ones, and an empty table gives no rows.
    """
    found = _with_discovered(docs, text, rounds, min_seeds, min_share)
    return found.select("row", _column(_spans, SPANS)("text", "more").alias("spans"))


def mask_personal_data(docs: DataFrame, text: str = "text", rounds: int = 3, min_seeds: int = 5, min_share: float = 0.9) -> DataFrame:
    """Each input row as the struct ``row``, with its text as ``masked``: spans are replaced by their kind, like ``<EMAIL>``.

    The spans are those of :func:`find_personal_data`; overlapping ones become one. A null text stays null.
    """
    found = _with_discovered(docs, text, rounds, min_seeds, min_share)
    return found.select("row", _column(_masked, "string")("text", "more").alias("masked"))
