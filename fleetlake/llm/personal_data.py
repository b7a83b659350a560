"""Finding and redacting personal data: fixed formats, and candidates judged by boosted trees.

Spans in the four fixed formats are always kept. Besides, generous generators propose spans that look
like an address or number written another way; boosted trees judge them by their format and by what
stands around them. The trees learn from spans in the fixed formats, as they stand and rewritten in
other ways, against what is surely harmless: failed check digits, amounts, version numbers, parts of
words. Other candidates may be real, so they are judged but not learned from. The threshold is the
lowest one that keeps the asked-for precision on candidates left out of the fit.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from fleetlake.llm import boosting
from fleetlake.llm.workers import ship_package

EMAIL, IP, CARD, PHONE = KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, str]  # start, end (exclusive), kind; in characters

LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]+\Z")
LOCAL_SIGNS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can't begin inside a run of digits, so looking only at its start finds the same and stays linear.
ADDRESS = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
DIGIT_GROUPS = re.compile(r"[0-9](?:[ -]?[0-9])+")
DIALLED = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NUMBERS = re.compile(r"[+(]?[0-9][0-9 ().,/-]{5,}[0-9]")  # any longer run of digits and separators
GROUP = re.compile(r"[+(]?([0-9]+)")
AT_SIGNS = re.compile(r"[\w.%+-]{1,64} ?(?:@|\(at\)|\[at\]) ?[\w-]{1,63}(?: ?(?:\.|\(dot\)|\[dot\]) ?[\w-]{1,63}){1,8}")
HINTS = re.compile(r"(?i)(tel|phone|fon|móvil|call|fax)|(card|visa|karte|carte|tarjeta|iban)|(mail|contact)|(\bip\b|host|server)")
DATE = re.compile(r"(?<![0-9])(?<![0-9][-./])(?:(?:19|20)[0-9]{2}([-./])[01]?[0-9]\1[0-3]?[0-9]|"
                  r"[0-3]?[0-9]([-./])[0-3]?[0-9]\2(?:19|20)[0-9]{2})(?![-./]?[0-9])")
AMOUNT = re.compile(r"[0-9]{1,3}(?:,[0-9]{3})+(?:\.[0-9]+)?|[0-9]{1,3}(?:\.[0-9]{3})+,[0-9]+")
VERSION = re.compile(r"(?i)\b(?:v|version|release)[ .]?\Z")
AROUND = 24  # characters looked at before a candidate
PRECISION = 0.98
TRAINING_TEXTS = 4_000  # at most


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    values = [int(c) for c in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    """Addresses, leftmost first. Walks from one @ to the next, so long texts without one cost nothing."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL_SIGNS:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end, EMAIL
        at = text.find("@", max(end, at + 1))


def fixed_spans(text: str) -> list[Span]:
    """Spans in the fixed formats, by start and then by kind. Kinds may overlap one another."""
    found = list(_emails(text))
    for m in ADDRESS.finditer(text):
        if all(len(p.lstrip("0")) < 4 and int(p) <= 255 for p in m[0].split(".")):
            found.append((*m.span(), IP))
    for m in DIGIT_GROUPS.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and luhn(digits):
            found.append((*m.span(), CARD))
    if "+" in text:
        found += [(*m.span(), PHONE) for m in DIALLED.finditer(text) if 10 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def candidates(text: str) -> list[Span]:
    """Everything that might be personal data: overlapping spans, one for each kind it might be."""
    found = []
    if "@" in text or "(at)" in text or "[at]" in text:
        found += [(*m.span(), EMAIL) for m in AT_SIGNS.finditer(text)]
    for m in NUMBERS.finditer(text):
        dates = [d.span() for d in DATE.finditer(text, *m.span())]
        groups = [(*g.span(), len(g[1])) for g in GROUP.finditer(text, *m.span())
                  if not any(a <= g.start(1) < b for a, b in dates)]
        for first, (start, _, _) in enumerate(groups):  # numbers may stand side by side, so every part of a run counts
            digits = 0
            for n, (_, end, size) in enumerate(groups[first:], 1):
                digits += size
                if digits > 19 or any(start < d < end for d, _ in dates):
                    break
                found += [(start, end, kind) for kind, fits in (
                    (IP, n == 4 and digits <= 12), (CARD, digits >= 13), (PHONE, 7 <= digits <= 15)) if fits]
    return found


def features(text: str, span: Span) -> list[float]:
    """The format of a candidate, and what stands around it."""
    start, end, kind = span
    own, before, after = text[start:end], text[max(0, start - AROUND):start], text[end:end + 1]
    groups = re.findall(r"[0-9]+", own)
    digits = "".join(groups)
    hint = [m.lastindex for m in HINTS.finditer(before)]
    return [KINDS.index(kind), len(own), len(digits), len(groups), len(groups[0]) if groups else 0,
            len(groups[-1]) if groups else 0, max(map(len, groups), default=0),
            len(digits) < 20 and bool(digits) and luhn(digits), all(len(g) < 4 and int(g) <= 255 for g in groups),
            own.count("."), own.count("-"), own.count(" "), own.count("("), own.count("/") + own.count(","),
            own.startswith("+"), "@" in own, len(own) - own.rfind(".") if "." in own else 0,
            before[-1:].isalnum(), after.isalnum(), before[-1:] in "\"'=", sum(c.isdigit() for c in before),
            hint[-1] if hint else 0]


def harmless(text: str, span: Span) -> bool:
    """Whether a candidate is surely no personal data of its kind."""
    start, end, kind = span
    own, beside = text[start:end], text[max(0, start - 1):start] + text[end:end + 1]
    if kind == EMAIL:
        return own[-1].isdigit()  # no domain ends so
    if AMOUNT.fullmatch(own) or any(c in "$€£_" or c.isascii() and c.isalpha() for c in beside):
        return True
    if kind == CARD:
        return not luhn("".join(re.findall("[0-9]+", own)))
    return kind == IP and (own.count(".") != 3 or max(map(int, re.findall("[0-9]+", own))) > 255
                           or bool(VERSION.search(text[max(0, start - AROUND):start])))


def spoiled(text: str, span: Span) -> list[tuple[str, Span]]:
    """Harmless look-alikes of a fixed-format span, and their parts, in its place in the text around it."""
    start, end, kind = span
    own, before, after = text[start:end], text[max(0, start - AROUND):start], text[end:end + 1]
    digits = "".join(re.findall("[0-9]+", own))
    if kind == EMAIL:
        way = own[:own.find("@")] + " @ 5.30"
    elif kind == IP:
        way = own[:own.rfind(".")] + ".999"
    elif kind == PHONE:
        way = f"{int(digits):,}"
    else:
        way = own[:-1] + str((int(own[-1]) + 1) % 10)
    found, first, last = before + way + after, len(before), len(before) + len(way)
    cases = [(found, s) for s in candidates(found) if first <= s[0] and s[1] <= last]
    if kind == PHONE:  # with the next number it is too long
        cases.append((f"{before}{own} 190{after}", (first, first + len(own) + 4, kind)))
    return cases


def rewritten(text: str, span: Span) -> list[tuple[str, Span]]:
    """A fixed-format span written in other ways and next to another one, in its place in the text around it."""
    start, end, kind = span
    own = text[start:end]
    ways = {EMAIL: [own.replace("@", " (at) "), own.replace("@", " @ ")],
            PHONE: [own[1:], own.replace(" ", "."), own[own.find(" ") + 1:]],
            CARD: [".".join(re.findall("[0-9]{1,4}", own))], IP: []}[kind]
    before, after = text[max(0, start - AROUND):start], text[end:end + 1]
    pair, second = f"{before}{own} {own}{after}", len(before) + len(own) + 1
    return [(before + way + after, (len(before), len(before) + len(way), kind)) for way in ways] + [
        (pair, (at, at + len(own), kind)) for at in (len(before), second)]


class Detector(NamedTuple):
    """The judge of candidates, and the least probability of one that is redacted."""

    trees: boosting.Trees
    threshold: float


def overlaps(span: Span, others: list[Span]) -> bool:
    return any(span[0] < end and start < span[1] for start, end, _ in others)


def fit(texts: list[str], precision: float = PRECISION) -> Detector:
    """Learns from texts in which the fixed formats are the known cases. Without any, nothing is added."""
    rows, labels = [], []
    for text in dict.fromkeys(texts):
        known = fixed_spans(text)
        cases = [(features(text, s), 1) for s in known]
        cases += [(features(t, s), 1) for k in known for t, s in rewritten(text, k)]
        cases += [(features(t, s), 0) for k in known for t, s in spoiled(text, k)]
        cases += [(features(text, s), 0) for s in candidates(text) if not overlaps(s, known) and harmless(text, s)]
        rows += [x for x, _ in cases]
        labels += [y for _, y in cases]
    x, y = np.array(rows, dtype=float).reshape(len(rows), -1), np.array(labels)
    left_out = np.arange(len(y)) % 4 == 0
    if not 0 < y[~left_out].sum() < (~left_out).sum():
        return Detector(boosting.fit(x[:0], y[:0]), 2.0)
    trees = boosting.fit(x[~left_out], y[~left_out])
    p, known = boosting.predict(trees, x[left_out]), y[left_out]
    order = np.argsort(-p, kind="stable")
    right = np.cumsum(known[order]) / np.arange(1, len(order) + 1)
    enough = np.flatnonzero(right >= precision)
    return Detector(trees, max(0.5, float(p[order][enough[-1]])) if len(enough) else 2.0)


def spans(detector: Detector, text: str | None) -> tuple[list[Span], list[Span]]:
    """The fixed-format spans of a text, and all spans, both by start and kind; a null text has none."""
    text = text or ""
    fixed = fixed_spans(text)
    more = [s for s in candidates(text) if not overlaps(s, fixed)]
    if more:
        p = boosting.predict(detector.trees, np.array([features(text, s) for s in more], dtype=float))
        chosen: list[Span] = []
        # Of overlapping candidates the likeliest stays, and of about equally likely ones the longest.
        for i in sorted(range(len(more)), key=lambda i: (-round(float(p[i]), 1), more[i][0] - more[i][1], -p[i])):
            if p[i] >= detector.threshold and not overlaps(more[i], chosen):
                chosen.append(more[i])
        more = chosen
    return fixed, sorted(fixed + more, key=lambda s: (s[0], KINDS.index(s[2])))


def redact(text: str | None, found: list[Span]) -> str | None:
    """``text`` with each span replaced by its kind in brackets; overlapping spans become one."""
    if not found:
        return text
    out, at = [], 0
    for start, end, kind in found:
        if start >= at:
            out += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join(out) + text[at:]


def train(docs: DataFrame, texts: int = TRAINING_TEXTS) -> Detector:
    """Fits the detector on a bounded sample of texts that hold digits or an @, chosen by a hash of the id."""
    row = F.xxhash64("doc_id", "text").alias("row")
    held = docs.select("text", row).where(F.col("text").rlike("@|[0-9][0-9 ().-]{5}"))
    chosen = held.select("row").distinct().orderBy("row").limit(texts)  # texts are fetched for these only
    return fit([r["text"] for r in held.join(F.broadcast(chosen), "row").orderBy("row").select("text").collect()])


SPANS = "array<struct<start:int,end:int,kind:string>>"


def finder(detector: Detector) -> Column:
    """A column function from text to ``fixed`` and ``found``, the spans in fixed formats and all spans."""
    ship_package()

    @F.pandas_udf(f"struct<fixed:{SPANS},found:{SPANS}>")
    def find(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        named = lambda some: [{"start": a, "end": b, "kind": k} for a, b, k in some]
        for batch in texts:
            rows = [spans(detector, t) for t in batch]
            yield pd.DataFrame({"fixed": [named(a) for a, _ in rows], "found": [named(b) for _, b in rows]})

    return find


def redactor(detector: Detector) -> Column:
    """A column function from text to the text without personal data; null stays null."""
    ship_package()

    @F.pandas_udf("string")
    def clean(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([redact(t, spans(detector, t)[1]) for t in batch], dtype=object)

    return clean
