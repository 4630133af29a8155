"""Secrets in documents: fixed patterns plus assignments of literals to sensitive names.

Code and configuration in a text is read as tokens (strings, names, operators,
addresses). Comments are read like any other text. Assignments become name-literal pairs; a name assigned earlier stands
for its literal, so a password that travels through another variable is found
where it is written. A literal is reported when the name it ends up in is
sensitive and the literal itself looks like a value rather than a placeholder.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds of finding, in report order.
KINDS = ("assign", "access", "hex", "literal")

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")

#: How strongly a word in a name says that the name holds a secret.
SENSITIVE = {"password": 1.0, "passwd": 1.0, "pwd": 1.0, "passphrase": 1.0, "secret": 1.0, "token": 1.0,
             "apikey": 1.0, "privatekey": 1.0, "accesskey": 1.0, "credential": 0.9, "credentials": 0.9,
             "auth": 0.7, "bearer": 0.9, "key": 0.6}
PLACEHOLDER = re.compile(r"(?i)(none|null|true|false|undefined|changeme|example|your[-_ ].*|x{3,}|\*+|<.*>|\$?\{.*\}|%.*%)\Z")

#: Only texts with one of these can hold a finding; checked on a whole column at once.
_WORDS = r"(?i:pass|pwd|secret|token|key|cred|auth|bearer)"
_POSSIBLE = (_WORDS + r"[A-Za-z0-9_.\-]*(?:[\"'`\]]?|\[[^\[\]\n]*\])[ \t]*[:=]"
             r"|AKIA[A-Z0-9]{16}|[0-9a-f]{24}|://[^\s/:@]*:[^\s/@]+@|<[^<>]*" + _WORDS + r"[^<>]*>[^<>\s]+</")

#: An address's user and password, and a markup element that holds one word.
_LOGIN = re.compile(r"""://[^\s/:@"'`]*:([^\s/@"'`<>]+)@""")
_ELEMENT = re.compile(r"<([A-Za-z_][\w.-]*+)(?:\s[^<>]*+)?>([^<>\s]++)</")
#: What an unquoted value may go on with behind its first name.
_REST = re.compile(r"""[^\s"'`=:;,+()\[\]{}<>]*""")

_TOKEN = re.compile(r"""
      (?P<address>[A-Za-z][A-Za-z0-9+.-]*://[^\s"'`;,{}<>]+)
    | (?P<comment>\#|//|--\s)
    | (?P<string>"(?:\\.|[^"\\\n])*"|'(?:\\.|[^'\\\n])*'|`(?:\\.|[^`\\])*`)
    | (?P<assign>:=|=>|=(?![=~])|(?<!:):(?![:/]))
    | (?P<join>[+.](?=\s*["'`A-Za-z_]))
    | (?P<name>[A-Za-z_$][\w$]*(?:[.-][A-Za-z_][\w]*)*)
    | (?P<bare>[^\s"'`=:;,+()\[\]{}]+)
    | (?P<end>[\n;,{}])""", re.X)


def sensitivity(name: str) -> float:
    """0 to 1: how likely a variable or setting of this name holds a secret."""
    words = re.findall(r"[A-Z]?[a-z0-9]+|[A-Z0-9]+", name)
    words = [w.lower() for w in words]
    if len(words) > 1 and "pass" in words:  # DB_PASS, but not the word by itself
        return 1.0
    return max([SENSITIVE.get(w, 0.0) for w in [*words, *map("".join, zip(words, words[1:], strict=False))]], default=0.0)


def strength(literal: str) -> float:
    """0 to 1: how much the literal looks like a secret's value, by its information content."""
    if len(literal) < 6 or PLACEHOLDER.match(literal) or " " in literal.strip():
        return 0.0
    counts = Counter(literal).values()
    bits = -sum(n * math.log2(n / len(literal)) for n in counts)
    return min(1.0, bits / 24)


_LONG = 1 << 12  # characters of a joined value beyond which it is kept in short


def assignments(text: str) -> Iterator[tuple[str, str, list[tuple[int, int]]]]:
    """Name, value and the places of the value's literals, for each assignment.

    Passwords in addresses and words in markup elements come first, then all others in reading order. An indexed name is joined with its
    index. In an authorization header, the scheme names the value behind it.

    A value joined from many parts may be far longer than the text. Beyond a few thousand characters, its different literals
    stand for it, each written once and the whole repeated to that length, which keeps its mix of characters.
    """
    for found in _LOGIN.finditer(text):
        yield "password", found[1], [found.span(1)]
    for found in _ELEMENT.finditer(text):
        yield found[1], found[2], [found.span(2)]
    constants: dict[str, tuple[str, list[tuple[int, int]]]] = {}
    name, name_end, done = None, -1, 0  # the last name and its end, and the end of what was read ahead
    targets: list[str] = []
    value: list[str] = []
    places: dict[tuple[int, int], None] = {}  # in order, each once

    def close() -> Iterator[tuple[str, str, list[tuple[int, int]]]]:
        if targets and places:
            if sum(map(len, value)) > _LONG:
                whole = "".join(text[a:b] for a, b in places)
                whole *= max(1, _LONG // max(len(whole), 1))
            else:
                whole = "".join(value)
            for target in targets:
                constants[target] = whole, list(places)
                yield target, *constants[target]

    want = False  # an operand may follow: right after an assignment or a joining sign
    for token in _TOKEN.finditer(text):
        if token.start() < done:
            continue
        kind, said = token.lastgroup, token.group()
        if kind == "assign":
            if name:
                chained = value == [name]  # a = b = "literal"
                if not chained:
                    yield from close()
                targets, name, value, places, want = [*(targets if chained else ()), name], None, [], {}, True
            continue
        if kind == "join":
            want = bool(targets and places)
            continue
        if want and said.lower() in ("bearer", "basic") and any("authorization" in t.lower() for t in targets):
            targets.append("bearer")
            continue
        if want and kind in ("string", "name", "bare", "address"):
            want = False
            if kind == "string":
                value.append(said[1:-1])
                places[token.start() + 1, token.end() - 1] = None
            elif said in constants:
                value.append(constants[said][0])
                places.update(dict.fromkeys(constants[said][1]))
            else:
                done = _REST.match(text, token.end()).end()
                said = text[token.start():done]
                value.append(said)
                places[token.start(), done] = None
            name = said.strip("\"'`")
            continue
        if kind in ("string", "name"):
            index = name and token.start() == name_end + 1 and text[name_end] == "["
            name, name_end = (f"{name}." if index else "") + said.strip("\"'`"), token.end()
        elif kind in ("end", "comment"):
            name, want = None, False
        yield from close()
        targets, value, places = [], [], {}
    yield from close()


def find_spans(text: str, threshold: float = 0.5) -> list[tuple[str, int, int]]:
    """All findings in one text as (kind, start, end) in code points, by start, then kind.

    `assign`, `access` and `hex` are the leftmost non-overlapping matches of their
    patterns that are long enough (a value of 6, 20 and 24 characters). `literal` marks
    further literals that reach a sensitive name and that no pattern covers.
    """
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m.group(2)) >= 6]
    found += [("access", *m.span()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    extra = set()
    for name, value, places in assignments(text):
        if sensitivity(name) * strength(value) >= threshold:
            extra.update(places)
    found.sort(key=lambda x: x[1])
    starts, ends = [x[1] for x in found], list(accumulate((x[2] for x in found), max))

    def covered(a: int, b: int) -> bool:
        """Whether a pattern's finding holds all of this span."""
        before = bisect_right(starts, a)
        return before > 0 and ends[before - 1] >= b
    found += [("literal", a, b) for a, b in extra if b > a and not covered(a, b)]
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0]), x[2]))


def _possible(column: pa.Array) -> np.ndarray:
    hit = pc.match_substring_regex(column.cast(pa.large_string()), _POSSIBLE)
    return np.flatnonzero(pc.fill_null(hit, False).to_numpy(zero_copy_only=False))


def find_secrets(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Findings in each document: `key` and `spans`, an array of (kind, first, last) as `find_spans` gives them.

    `last` is exclusive. Null and empty texts have no findings. Rows come back as
    often as they come in; other columns are ignored.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, found = np.zeros(batch.num_rows, np.int32), []
            for row in _possible(batch.column(1)):
                spans = find_spans(batch.column(1)[int(row)].as_py())
                counts[row] = len(spans)
                found += spans
            flat = pa.StructArray.from_arrays([pa.array([s[0] for s in found], pa.string()),
                                               pa.array([s[1] for s in found], pa.int32()),
                                               pa.array([s[2] for s in found], pa.int32())], ["kind", "first", "last"])
            offsets = pa.array(np.concatenate(([0], np.cumsum(counts))).astype(np.int32))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(offsets, flat)], [key, "spans"])

    kind = documents.schema[key].dataType.simpleString()
    return documents.select(F.col(key), F.col(text)).mapInArrow(
        scan, f"`{key}` {kind}, spans array<struct<kind: string, first: int, last: int>>")


def mask(text: str, sign: str = "[secret]") -> str:
    """The text with every finding replaced by `sign`; findings that touch or overlap become one."""
    out, done = [], 0
    for _, a, b in find_spans(text):
        if a >= done:
            out += [text[done:a], sign]
        done = max(done, b)
    return "".join([*out, text[done:]])


def redact_secrets(documents: DataFrame, text: str = "text") -> DataFrame:
    """The documents with all findings masked; every other column and every row stays as it is."""
    at = documents.columns.index(text)

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(at)
            rows = _possible(column)
            if len(rows):
                chosen = np.zeros(len(column), bool)
                chosen[rows] = True
                masked = [mask(column[int(row)].as_py()) for row in rows]
                column = pc.replace_with_mask(column, pa.array(chosen), pa.array(masked, column.type))
            yield pa.RecordBatch.from_arrays([column if k == at else c for k, c in enumerate(batch.columns)],
                                             batch.schema.names)

    return documents.mapInArrow(rewrite, documents.schema)


def joined(spans: Column) -> Column:
    """Findings as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["first"], s["last"])), ",")


def secret_report(documents: DataFrame) -> DataFrame:
    """Per document: findings of each pattern, a digest of the pattern findings, and all findings as text."""
    base = F.filter("spans", lambda s: s["kind"] != "literal")
    count = [F.size(F.array_remove(F.transform("spans", lambda s: s["kind"] == kind), False)).cast("long").alias(f"n_{kind}")
             for kind in KINDS]
    return find_secrets(documents).select("doc_id", *count[:3], F.sha2(joined(base), 256).alias("base_sha256"),
                                          joined(F.col("spans")).alias("spans"), count[3])
