"""Personal data in plain and disguised form, with spans in the characters of the original text."""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int]

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DOTTED_NUMBERS = re.compile(r"[0-9]++(?:\.[0-9]++)++")
NUMBER = re.compile(r"[0-9]+")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile("[0-9]")

# Letters and digits of other scripts that look like ASCII ones.
LOOKALIKES = str.maketrans(
    "АВЕКМНОРСТХУаеорсухіјѕԁԛԝӏ" "ΑΒΕΖΗΙΚΜΝΟΡΤΥΧο" "∙․＠．＋－",
    "ABEKMHOPCTXYaeopcyxijsdqwl" "ABEZHIKMNOPTYXo" "..@.+-")
LOOKALIKES |= {0xFF10 + i: 48 + i for i in range(10)}
LOOKALIKES |= {0xFF21 + i: 65 + i for i in range(26)} | {0xFF41 + i: 97 + i for i in range(26)}
LOOKALIKE = re.compile("[" + "".join(map(chr, LOOKALIKES)) + "]")

DIGIT_WORDS = {"zero": "0", "one": "1", "two": "2", "three": "3", "four": "4",
               "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9"}
# ASCII alone, or ignoring case would take a long s for an s, and the word would not be in DIGIT_WORDS.
_ONE = "(?a:" + "|".join(DIGIT_WORDS) + ")"
DISGUISE = re.compile(
    rf"(?P<digits>\b{_ONE}(?:[ -]{_ONE})*\b)"
    r"|(?P<at>\s?[\[({<]\s?(?:at|@)\s?[\])}>]\s?|(?<=[a-z0-9]) at (?=[a-z0-9-]+(?: dot |\s?[\[({<]\s?(?:dot|\.))))"
    r"|(?P<plain_at>(?<=[a-z0-9]) at (?=[a-z0-9-]+\.[a-z]))"
    r"|(?P<dot>\s?[\[({<]\s?(?:dot|\.)\s?[\])}>]\s?|(?<=[a-z0-9]) dot (?=[a-z0-9]))"
    r"|(?P<hidden>[­​-‍⁠﻿]+)", re.IGNORECASE)


# Before ` at ` and a plain domain, only a name like jo.doe or jo7 is taken for a mailbox, not a word of a sentence.
MAILBOX = re.compile(r"[A-Za-z][A-Za-z%+]*[._0-9-][A-Za-z0-9._%+-]*\Z")


def emails(text: str) -> Iterator[Span]:
    end = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def addresses(text: str) -> Iterator[Span]:
    for chain in DOTTED_NUMBERS.finditer(text):
        parts = list(NUMBER.finditer(text, chain.start(), chain.end()))
        for four in zip(*[iter(parts)] * 4):
            if all(len(p[0].lstrip("0")) <= 3 and int(p[0][-4:]) <= 255 for p in four):
                yield four[0].start(), four[3].end()


def luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def cards(text: str) -> Iterator[Span]:
    for found in CARD.finditer(text):
        digits = found[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and luhn(digits):
            yield found.span()


def phones(text: str) -> Iterator[Span]:
    for found in PHONE.finditer(text):
        if 9 <= len(DIGIT.findall(found[0])) <= 15:
            yield found.span()


FINDERS = dict(zip(KINDS, (emails, addresses, cards, phones)))


def identifiers(text: str) -> list[tuple[int, int, str]]:
    """Plain identifiers (start, end, kind), leftmost and without overlap within a kind."""
    kinds = KINDS[:1] if "@" in text else ()
    kinds += KINDS[1:] if DIGIT.search(text) else ()
    return [(a, b, kind) for kind in kinds for a, b in FINDERS[kind](text)]


def undisguised(text: str) -> tuple[str, list[int], list[int], list[Span]]:
    """The text with disguises undone, and how its places map to the source.

    Returns the new text, the places in it and in the source from which both run in step, and the source
    spans that were rewritten.
    """
    plain = text.translate(LOOKALIKES)
    changed = [m.span() for m in LOOKALIKE.finditer(text)]
    out, there, here, size, last = [], [0], [0], 0, 0
    for found in DISGUISE.finditer(plain):
        kind = found.lastgroup
        if kind == "plain_at" and not MAILBOX.search("".join(out[-8:]) + plain[last:found.start()]):
            continue
        new = {"at": "@", "plain_at": "@", "dot": ".", "hidden": ""}.get(kind)
        if new is None:
            new = "".join(DIGIT_WORDS[w] for w in re.split("[ -]", found[0].lower()))
        start, end = found.span()
        out += [plain[last:start], new]
        size += start - last
        # Every character of the replacement maps to the replaced source span.
        there += [size, size + len(new)]
        here += [start, end]
        size, last = size + len(new), end
        changed.append((start, end))
    return "".join([*out, plain[last:]]), there, here, sorted(changed)


def disguised_identifiers(text: str) -> list[tuple[int, int, str]]:
    """Identifiers that appear once disguises are undone, as spans of the source text."""
    if not (DISGUISE.search(text) or LOOKALIKE.search(text)):
        return []
    plain, there, here, changed = undisguised(text)
    starts = [c[0] for c in changed]

    def source(place: int, is_end: bool) -> int:
        k = bisect_right(there, place - is_end) - 1
        if k % 2 and k + 1 < len(there) and there[k] <= place - is_end < there[k + 1]:
            return here[k + 1] if is_end else here[k]
        return here[k] + place - there[k]

    found = []
    for a, b, kind in identifiers(plain):
        start, end = source(a, False), source(b, True)
        k = bisect_right(starts, end - 1) - 1
        if k >= 0 and changed[k][1] > start:
            found.append((start, end, kind))
    return found


def find_identifiers(text: str | None) -> tuple[list[tuple[int, int, str]], list[tuple[int, int, str]]]:
    """Plain identifiers, and these with the disguised ones that none of their kind covers; both in order."""
    text = text or ""
    order = lambda span: (span[0], KINDS.index(span[2]), span[1])
    base = sorted(identifiers(text), key=order)
    more = [s for s in disguised_identifiers(text) if not any(s[2] == k and a <= s[0] and s[1] <= b for a, b, k in base)]
    return base, sorted(base + more, key=order)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """doc_id, counts of plain identifiers by kind, base_sha256, spans and n_disguised of every row.

    `spans` lists kind:start:end of all identifiers, in code points with the end exclusive; base_sha256 is
    the SHA-256 of the same list of the plain ones. Null and empty texts have none; repeated rows give equal
    rows; an empty table gives no rows.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listed = lambda spans: ",".join(f"{kind}:{a}:{b}" for a, b, kind in spans)
        for batch in batches:
            both = [find_identifiers(t.as_py()) for t in batch.column("text")]
            columns = {"doc_id": batch.column("doc_id")}
            for kind in KINDS:
                columns[f"n_{kind}"] = pa.array([sum(s[2] == kind for s in base) for base, _ in both], pa.int64())
            columns["base_sha256"] = pa.array([hashlib.sha256(listed(base).encode()).hexdigest() for base, _ in both], pa.string())
            columns["spans"] = pa.array([listed(every) for _, every in both], pa.string())
            columns["n_disguised"] = pa.array([len(every) - len(base) for base, every in both], pa.int64())
            yield pa.record_batch(columns)

    slim = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return slim.mapInArrow(find, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, "
                                 "base_sha256 string, spans string, n_disguised long")
