"""Search for credentials in texts that may hold source code or settings.

Three patterns find credentials by their own look.  In addition, assignments
are read as name-literal pairs in the syntaxes of common languages and
configuration files: values over several lines or in lists, default values in
calls and XML elements included.  Constants are propagated, wherever in the text they
are defined, so a literal that reaches a sensitive name through other names counts
too; and each literal is scored by the most sensitive name it reaches and by how
random it looks.
"""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BASE_KINDS = ("assign", "access", "hex")
NAMED = "named"
KINDS = (*BASE_KINDS, NAMED)
MIN_SCORE = 2.0

_ASSIGN = re.compile(r"(?ai)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([a-z0-9+/_.=-]+)")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")

# How strongly a part of a name suggests that its value is a credential.
SENSITIVE = {
    "password": 2.0, "pass": 1.5, "passwd": 2.0, "pwd": 2.0, "passphrase": 2.0, "secret": 2.0, "apikey": 2.0, "privatekey": 2.0,
    "accesskey": 2.0, "token": 1.5, "credential": 1.5, "credentials": 1.5, "bearer": 1.5, "auth": 1.0, "authorization": 1.5,
    "key": 0.5, "private": 0.5, "access": 0.5, "api": 0.5, "client": 0.5, "signing": 0.5, "encryption": 0.5, "salt": 1.0, "dsn": 1.0,
}
_PLACEHOLDER = re.compile(r"(?i)\A(?:x+|\*+|\.+|<.*>|\$\{.*\}|\{\{.*\}\}|null|none|true|false|changeme|example.*|your[-_ ].*)\Z")

# name = value, name: value, "name": value, name := value, name => value
_NAME = r"[A-Za-z_$][\w$-]*(?:\.[A-Za-z_$][\w$-]*)*"
_ASSIGNMENT = re.compile(rf"(?a)(?<![\w$.-])((?>{_NAME}))[\"'\]]{{0,2}}[ \t]*+(?::=|=>|=(?!=)|:(?![:/]))[ \t]*+")
# set("name", "value")
_ARGUMENT = re.compile(rf"(?a)\([ \t]*+[\"']({_NAME})[\"'][ \t]*+,\s*+(?=[\"'])")
# <name>value</name>
_ELEMENT = re.compile(rf"(?a)<({_NAME})(?:[ \t][^<>]*+)?>([^<>]*+)</")
# What may stand before a value: a line break before quotes, a folded block, the start of a list.
_LEAD = re.compile(
    r"(?:[|>][+-]?[ \t]*+\r?\n[ \t]++|\\?\r?\n[ \t]*+(?=[\"'(\[]))?(?:(?P<open>[(\[])\s*+(?=[\"'])|(?P<dash>\r?\n[ \t]*+-[ \t]++))?")
_NEXT_IN_BRACKETS = re.compile(r"\s*+,\s*+(?=[\"'])")
_NEXT_DASH = re.compile(r"[ \t]*+\r?\n[ \t]*+-[ \t]++")
_TRIPLE = re.compile(r"(?s)\"\"\"(.*?)\"\"\"|\'\'\'(.*?)\'\'\'")
_PART = re.compile(rf"(?a)\"((?:[^\"\\\n]|\\.)*)\"|'((?:[^'\\\n]|\\.)*)'|\$?\{{?({_NAME})\}}?(?![\w(])|([A-Za-z0-9+/_=.~!@%^&-]{{6,}})")
_JOINER = re.compile(r"[ \t]*(?:\+|\.\.|\.|\|\||&)[ \t]*(?=[\"'A-Za-z_$])")
_CAMEL = re.compile(r"(?<=[a-z0-9])(?=[A-Z])|[^A-Za-z0-9]+")


class Span(NamedTuple):
    start: int
    end: int
    kind: str


def base_spans(text: str) -> list[Span]:
    """Matches of the three fixed patterns, leftmost first and without overlap
    within a kind; matches that are too short are dropped."""
    out = [Span(m.start(), m.end(), "assign") for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    if "AKIA" in text:
        out += [Span(m.start(), m.end(), "access") for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    out += [Span(m.start(), m.end(), "hex") for m in _HEX.finditer(text)]
    return out


def name_score(name: str) -> float:
    """Sensitivity of a name, from its parts and neighbouring parts joined."""
    parts = [p.lower() for p in _CAMEL.split(name) if p]
    joined = [a + b for a, b in zip(parts, parts[1:])]
    best = max((SENSITIVE.get(p, 0.0) for p in joined), default=0.0)
    return max(best, min(2.0, sum(SENSITIVE.get(p, 0.0) for p in parts)))


def randomness(value: str) -> float:
    """0 for words and placeholders up to 2 for long mixed strings."""
    if len(value) < 6 or " " in value or _PLACEHOLDER.match(value):
        return 0.0
    n = len(value)
    entropy = -sum(c / n * math.log2(c / n) for c in Counter(value).values())
    classes = sum(map(bool, (re.search("[a-z]", value), re.search("[A-Z]", value), re.search("[0-9]", value), re.search("[^A-Za-z0-9]", value))))
    return min(1.0, entropy / 4) + min(1.0, max(0, classes - 1) / 2)


class Value:
    """What a name was assigned: literals, and the values it was built from."""

    __slots__ = ("spans", "parts", "score")

    def __init__(self):
        self.spans: list[tuple[int, int]] = []
        self.parts: list[Value] = []
        self.score = 0.0

    def reach(self, score: float, scores: dict[tuple[int, int], float]) -> None:
        """Raise all literals in this value to ``score``.  Values that have it
        already are passed over, so each is visited once per sensitivity."""
        todo = [self]
        while todo:
            value = todo.pop()
            if value.score < score:
                value.score = score
                for span in value.spans:
                    scores[span] = max(scores.get(span, 0.0), score)
                todo += value.parts


def _trimmed(text: str, start: int, end: int) -> tuple[int, int]:
    inner = text[start:end]
    return start + len(inner) - len(inner.lstrip()), max(start, end - len(inner) + len(inner.rstrip()))


class Reader:
    """Reads the name-literal pairs of a text."""

    def __init__(self, text: str):
        self.text = text
        self.pairs: list[tuple[str, Value]] = []
        self.latest: dict[str, Value] = {}  # by the name last assigned
        self.open: list[tuple[Value, str, tuple[int, int]]] = []  # names that had no value yet

    def read(self) -> list[tuple[str, Value]]:
        text = self.text
        for m in _ASSIGNMENT.finditer(text):
            self._keep(m[1], self._value(m.end()))
        if "(" in text:
            for m in _ARGUMENT.finditer(text):
                value = Value()
                self._parts(value, m.end())
                self._keep(m[1], value)
        if "</" in text:
            for m in _ELEMENT.finditer(text):
                value = Value()
                value.spans.append(_trimmed(text, *m.span(2)))
                self._keep(m[1], value)
        for value, name, span in self.open:  # constants may follow their use; other words are literals
            if name in self.latest:
                value.parts.append(self.latest[name])
            else:
                value.spans.append(span)
        return self.pairs

    def _keep(self, name: str, value: Value) -> None:
        self.latest[name] = value
        self.pairs.append((name, value))

    def _value(self, at: int) -> Value:
        """The value behind an assignment: one expression, or a list of them."""
        value, lead = Value(), _LEAD.match(self.text, at)
        following = _NEXT_IN_BRACKETS if lead["open"] else _NEXT_DASH if lead["dash"] else None
        at = lead.end()
        # An item that is itself an assignment belongs to its own name.
        while not (lead["dash"] and _ASSIGNMENT.match(self.text, at)):
            at = self._parts(value, at)
            more = following and following.match(self.text, at)
            if not more:
                break
            at = more.end()
        return value

    def _parts(self, value: Value, at: int) -> int:
        """Add the joined parts of the expression at ``at``; return its end."""
        text = self.text
        while True:
            if text.startswith(('"""', "'''"), at) and (triple := _TRIPLE.match(text, at)):
                value.spans.append(_trimmed(text, *triple.span(triple.lastindex)))
                at = triple.end()
            elif part := _PART.match(text, at):
                kind = part.lastindex
                if kind != 3:
                    value.spans.append(part.span(kind))
                elif part[3] in self.latest:
                    value.parts.append(self.latest[part[3]])
                else:
                    self.open.append((value, part[3], part.span(3)))
                at = part.end()
            else:
                return at
            joiner = _JOINER.match(text, at)
            if not joiner:
                return at
            at = joiner.end()


def named_spans(text: str) -> list[Span]:
    """Literals that reach a sensitive name, directly or through constants."""
    scores: dict[tuple[int, int], float] = {}
    for name, value in Reader(text).read():
        value.reach(name_score(name), scores)
    return [Span(a, b, NAMED) for (a, b), s in scores.items() if (r := randomness(text[a:b])) and s + r >= MIN_SCORE + 0.5]


def find_spans(text: str) -> list[Span]:
    """All spans by start, then kind.  A named literal is reported only where
    no pattern has found it already."""
    base = base_spans(text)
    named = named_spans(text) if any(c in text for c in "=:(<") else []
    if base and named:
        starts, ends = [], []  # of the parts that patterns cover
        for s in sorted(base):
            if not ends or s.start > ends[-1]:
                starts.append(s.start)
                ends.append(s.end)
            ends[-1] = max(ends[-1], s.end)
        named = [s for s in named if (i := bisect_left(starts, s.end)) == 0 or ends[i - 1] <= s.start]
    return sorted(base + named, key=lambda s: (s.start, KINDS.index(s.kind)))


def scan_documents(documents: DataFrame) -> DataFrame:
    """One row per row of ``documents`` (doc_id, text): doc_id, n_assign,
    n_access, n_hex, base_sha256 and spans.

    ``spans`` lists kind:start:end (code points, end exclusive), joined by
    commas; base_sha256 is the digest of the same list without the named
    literals.  A null text is an empty one.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                spans = find_spans(text.as_py() or "")
                written = [f"{s.kind}:{s.start}:{s.end}" for s in spans]
                base = ",".join(w for s, w in zip(spans, written) if s.kind != NAMED)
                n = Counter(s.kind for s in spans)
                rows.append((*(n[k] for k in BASE_KINDS), hashlib.sha256(base.encode()).hexdigest(), ",".join(written)))
            counts = [pa.array([r[i] for r in rows], pa.int64()) for i in range(3)]
            texts = [pa.array([r[i] for r in rows], pa.string()) for i in (3, 4)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *counts, *texts], ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return documents.select("doc_id", F.col("text").cast("string")).mapInArrow(
        scan, f"doc_id {kind}, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def document_secrets(spark, tables_dir: str) -> DataFrame:
    """Credentials found in every document."""
    return scan_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
