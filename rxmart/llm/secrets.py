"""Secrets in free text, source code and configuration files.

Fixed shapes (assigned passwords and tokens, cloud access keys, long hex strings) are matched
directly. On top of them a small lexer reads ``name = "literal"``, ``name: type = "literal"`` and
``name: literal`` pairs, follows constants that are assigned to other names (``name``, ``$name`` or
``${name}``), and scores each literal by how sensitive the name that finally receives it sounds.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<kind:string,start:int,end:int>>"
KINDS = ("assign", "access", "hex", "literal")

ASSIGN = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ASSIGN_HINTS = ("password", "passwd", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

# One type, such as str, &'static str, std::string, String? or dict[str, str]. A single colon ends it, so that no
# stretch of text is read for more than one name.
TYPE = r"""(?:&(?:'\w+\x20+)?(?:mut\x20+)?)?[A-Za-z_][\w.]*+(?:::\w++)*+(?:[<\[](?:[\w\x20.,|&'"?<>\[\]]|::)*+)?[?!]?"""
# A type stands before a quoted literal, or before an equals sign between spaces: "key: YWJj=x" has none.
TYPED = rf""":[^\S\n]*(?P<type>{TYPE}(?:\x20*\|\x20*{TYPE})*+)[^\S\n]*(?:=(?=[^\S\n]*["'])|(?<=\s)=(?=\x20))"""
PAIR = re.compile(
    rf"""(?<![\w.-])(?P<name>[A-Za-z_][\w.-]*+)["']?[^\S\n]*(?:{TYPED}|:=|=>|=|:)[^\S\n]*"""
    r"""(?:"(?P<double>(?:[^"\\\n]|\\.)*+)"|'(?P<single>(?:[^'\\\n]|\\.)*+)'|(?P<bare>\$\{\w+\}|[^\s,;"'(){}\[\]]++))""")
REFERENCE = re.compile(r"\$(?:(\w+)|\{(\w+)\})")
NAME_PARTS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|[0-9]+")

# How strongly a word in the target's name suggests that its value is secret.
SENSITIVE = {
    "password": 3.0, "passwd": 3.0, "pwd": 3.0, "passphrase": 3.0, "secret": 3.0, "token": 2.5, "credential": 2.5,
    "credentials": 2.5, "apikey": 3.0, "private": 1.5, "auth": 1.5, "key": 1.5, "signature": 1.0, "access": 1.0,
    "api": 1.0, "client": 0.5, "salt": 1.5, "dsn": 1.5,
}
HARMLESS = {"public", "name", "id", "url", "path", "file", "type", "length", "size", "count", "max", "min", "limit"}
PLACEHOLDERS = re.compile(r"(?i)x{3,}|\*{3,}|<.*>|\$\{.*\}|%\(.*\)s|changeme|example|placeholder|your[_-]?\w*|none|null|true|false|todo")
REPORTED = 4.0


class Literal(NamedTuple):
    text: str
    start: int
    end: int


def name_score(name: str) -> float:
    """Sum of the weights of the words that a name is made of."""
    words = [w.lower() for w in NAME_PARTS.findall(name)]
    return sum(SENSITIVE.get(w, 0.0) for w in words) - 2.0 * any(w in HARMLESS for w in words)


def literal_score(text: str) -> float:
    """Long, varied literals look like secrets; placeholders and plain words don't."""
    if len(text) < 6 or PLACEHOLDERS.fullmatch(text) or " " in text:
        return -math.inf
    entropy = -sum(n / len(text) * math.log2(n / len(text)) for n in Counter(text).values())
    kinds = sum(bool(re.search(p, text)) for p in ("[a-z]", "[A-Z]", "[0-9]", r"[^\w]"))
    return min(entropy, 4.5) / 2 + 0.5 * (kinds - 1)


def sensitive_literals(text: str) -> set[tuple[int, int]]:
    """Places of the literals whose own name, or a name they are passed on to, makes them secret."""
    constants: dict[str, Literal] = {}
    found = set()
    for m in PAIR.finditer(text):
        group = m.lastgroup
        value = Literal(m[group], m.start(group), m.end(group))
        # Maybe a constant defined above.
        if reference := REFERENCE.fullmatch(value.text):
            value = constants.get(reference[1] or reference[2], value)
        elif group == "bare":
            value = constants.get(value.text, value)
        constants[m["name"]] = value
        named = max(name_score(m["name"]), name_score(m["type"] or ""))
        if named > 0 and named + literal_score(value.text) >= REPORTED:
            found.add((value.start, value.end))
    return found


def find_secrets(text: str | None) -> list[dict]:
    """All spans of a text as kind, start and end in code points, by start and then kind."""
    text = text or ""
    spans = [("access", m.start(), m.end()) for m in ACCESS.finditer(text)]
    spans += [("hex", m.start(), m.end()) for m in HEX.finditer(text)]
    lowered = text.lower()
    if any(hint in lowered for hint in ASSIGN_HINTS):
        spans += [("assign", m.start(), m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "=" in text or ":" in text:
        spans += [("literal", *place) for place in sensitive_literals(text)]
    spans.sort(key=lambda s: (s[1], KINDS.index(s[0]), s[2]))
    return [{"kind": k, "start": a, "end": b} for k, a, b in spans]


def secrets(text: Column) -> Column:
    """Secret spans of a text column; an empty array for null and empty texts."""

    @F.pandas_udf(SPANS)
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([find_secrets(t) for t in batch], dtype="object")

    return find(text)
