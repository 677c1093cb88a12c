"""Licence terms that documents state, and how freely these let their text be reused.

One Aho-Corasick automaton finds notice phrases and identifier tags in the words of a text.
What follows a tag is a licence expression such as ``MIT OR (GPL-2.0-only WITH
Classpath-exception-2.0)``; a shunting-yard parser puts it in postfix order and evaluates it.
"""

from __future__ import annotations

import re

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from .tables import documents, slices

# Notice phrases (words joined by one blank) and the labels of their licences.
BASE_PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
MORE_PHRASES = {
    "gnu lesser general public license": "lgpl", "gnu affero general public license": "agpl",
    "mozilla public license": "mpl", "eclipse public license": "epl", "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd", "permission is hereby granted free of charge": "mit",
    "creative commons attribution": "cc-by", "cc0": "cc0", "public domain": "public-domain",
    "released into the public domain": "public-domain", "all rights reserved": "all-rights-reserved",
}
TAG = "spdx license identifier"

# How freely text under a licence may be reused: 1 without conditions, 0 not at all.
FREEDOM = {"public-domain": 1.0, "cc0": 1.0, "mit": 0.9, "bsd": 0.9, "isc": 0.9, "apache": 0.9, "cc-by": 0.8, "mpl": 0.6,
           "epl": 0.6, "lgpl": 0.5, "gpl": 0.3, "agpl": 0.2, "all-rights-reserved": 0.0}
UNKNOWN = 0.1

_TO_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
_EXPRESSION = re.compile(r"spdx-license-identifier\s*:[ \t]*([^\n]*)", re.IGNORECASE)
_TOKEN = re.compile(r"\(|\)|[A-Za-z0-9][A-Za-z0-9.+-]*")
_PRECEDENCE = {"or": 1, "and": 2, "with": 3}


def family(identifier: str) -> str:
    """The label of a licence identifier: ``GPL-2.0-only`` -> ``gpl``, ``CC-BY-4.0`` -> ``cc-by``."""
    name = identifier.lower().rstrip("+")
    known = [label for label in FREEDOM if name == label or name.startswith(label + "-")]
    return max(known, key=len) if known else re.sub(r"-\d[\d.]*(-only|-or-later)?$", "", name)


def postfix(expression: str) -> list[str]:
    """A licence expression in postfix order; it ends at the first word that doesn't fit.

    Unmatched parentheses are ignored, and an operator without two operands is dropped.
    """
    output, operators, operand_next = [], [], True
    for token in _TOKEN.findall(expression):
        word = token.lower()
        if token == "(":
            if not operand_next:
                break
            operators.append(token)
        elif token == ")":
            if "(" not in operators or operand_next:
                break
            while operators[-1] != "(":
                output.append(operators.pop())
            operators.pop()
        elif word in _PRECEDENCE:
            if operand_next:
                break
            while operators and operators[-1] != "(" and _PRECEDENCE[operators[-1]] >= _PRECEDENCE[word]:
                output.append(operators.pop())
            operators.append(word)
            operand_next = True
        elif operand_next:
            output.append(token)
            operand_next = False
        else:
            break
    if operand_next and operators:  # the last operator waits for an operand that never came
        while operators and operators[-1] == "(":
            operators.pop()
        operators = operators[:-1]
    return output + [o for o in reversed(operators) if o != "("]


def evaluate(expression: str) -> tuple[set[str], float | None]:
    """Labels and freedom of an expression: the freer of ``or``, the stricter of ``and``.

    An exception (``with``) takes away a third of what a licence forbids.
    """
    stack: list[tuple[set[str], float]] = []
    for token in postfix(expression):
        if token not in _PRECEDENCE:
            label = family(token)
            stack.append(({label}, FREEDOM.get(label, UNKNOWN)))
        elif len(stack) > 1:
            (more, b), (labels, a) = stack.pop(), stack.pop()
            if token == "with":
                stack.append((labels, a + (1 - a) / 3))
            else:
                stack.append((labels | more, max(a, b) if token == "or" else min(a, b)))
    return stack[-1] if stack else (set(), None)


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase, label in [*MORE_PHRASES.items(), (TAG, None), *BASE_PHRASES.items()]:
        found.add_word(f" {phrase} ", (phrase, label, phrase in BASE_PHRASES))
    found.make_automaton()
    return found


_OUT = [("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()),
        ("last_word", pa.int64()), ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()),
        ("expressions", pa.list_(pa.string()))]


def scan_text(text: str, found: ahocorasick.Automaton) -> tuple:
    """What one whole text says about its licence; see ``scan_licences`` for the fields."""
    words = text.encode().translate(_TO_WORDS).split()
    plain = f" {b' '.join(words).decode()} "
    starts, base, labels, freedoms, expressions, seen, index = [], set(), set(), [], [], 0, 0
    for end, (phrase, label, is_base) in found.iter(plain):
        if is_base:
            begin = end - len(phrase) - 1
            index += plain.count(" ", seen, begin) if begin >= seen else -plain.count(" ", begin, seen)
            seen = begin
            starts.append(index)
            base.add(label)
        elif label is None:
            expressions = [e.strip() for e in _EXPRESSION.findall(text)]
            continue
        labels.add(label)
        freedoms.append(FREEDOM[label])
    for expression in expressions:
        more, freedom = evaluate(expression)
        labels |= more
        freedoms += [] if freedom is None else [freedom]
    return (len(words), len(starts), min(starts, default=None), max(starts, default=None), ",".join(sorted(base)),
            ",".join(sorted(labels)), min(freedoms, default=0.0), expressions)


def scan_licences(docs: DataFrame) -> DataFrame:
    """Licence statements in every document's whole text; null counts as empty.

    Returns one row per input row: ``doc_id, n_words``; ``n_base, first_word, last_word``
    (places of the base phrases: how many, and the smallest and largest word index, else
    null); ``base_labels`` and ``labels`` (distinct, sorted, joined by commas; empty if none);
    ``score`` (reuse the strictest term allows, 0 without any) and the tagged ``expressions``.
    """
    def run(batches):
        found = _automaton()
        for batch in slices(batches, 4 << 20):
            rows = [scan_text(text or "", found) for text in batch["text"].to_pylist()]
            columns = [batch["doc_id"], *(pa.array(c, t) for c, (_, t) in zip(zip(*rows), _OUT[1:]))]
            yield pa.RecordBatch.from_arrays(columns, names=[name for name, _ in _OUT])
    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, "
             "labels string, score double, expressions array<string>")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which licences does each document name, and how freely may it be reused?"""
    return scan_licences(documents(spark, data_dir))
