"""License scans: identifier tags and notice phrases, and the expressions after the tags.

One pass of an Aho-Corasick automaton over the words of a text finds every
phrase. A tag's expression (``MIT OR (Apache-2.0 AND BSD-3-Clause)``) is turned
into postfix order by a shunting-yard parser and evaluated.
"""

from __future__ import annotations

import re
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from paysift.llm.common import per_batch, texts_of, type_of

#: Phrase in lower-case words, the label it gives, and how sure it makes a licence notice.
PHRASES = [
    ("cc by", "cc-by", 0.8),
    ("general public license", "gpl", 0.9),
    ("all rights reserved", "reserved", 0.7),
    ("apache license version 2 0", "apache-2.0", 0.95),
    ("mit license", "mit", 0.9),
    ("mozilla public license", "mpl", 0.9),
    ("bsd license", "bsd", 0.8),
    ("cc by nc", "cc-by-nc", 0.9),
    ("cc by sa", "cc-by-sa", 0.9),
    ("lesser general public license", "lgpl", 0.95),
    ("affero general public license", "agpl", 0.95),
    ("public domain", "public-domain", 0.4),
    ("licensed under", "notice", 0.5),
    ("released under the", "notice", 0.3),
]
#: Phrases whose every place is counted and located.
COUNTED = ("cc by", "general public license", "all rights reserved")
TAG = "spdx license identifier"

#: Everything in ASCII but letters and digits parts words; A-Z is lower-cased. Other bytes stay.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))
EXPRESSION = re.compile(r"SPDX-License-Identifier:[ \t]*([^\n]*)", re.IGNORECASE)
TOKEN = re.compile(r"[()]|[A-Za-z0-9.+:-]+")
PRECEDENCE = {"or": 1, "and": 2, "with": 3}


def parse_expression(text: str) -> list[str]:
    """The leading licence expression of ``text`` in postfix order; empty if there is none.

    ``with`` binds tightest, then ``and``, then ``or``. The expression ends where
    the next token cannot continue it; open brackets are closed there.
    """
    out: list[str] = []
    waiting: list[str] = []
    operand_next = True
    for token in TOKEN.findall(text):
        word = token.lower()
        if operand_next:
            if token == "(":
                waiting.append(token)
            elif token == ")" or word in PRECEDENCE:
                break
            else:
                out.append(token)
                operand_next = False
        elif token == ")":
            if "(" not in waiting:
                break
            while waiting[-1] != "(":
                out.append(waiting.pop())
            waiting.pop()
        elif word in PRECEDENCE:
            while waiting and waiting[-1] != "(" and PRECEDENCE[waiting[-1]] >= PRECEDENCE[word]:
                out.append(waiting.pop())
            waiting.append(word)
            operand_next = True
        else:
            break
    if operand_next and waiting and waiting[-1] != "(":
        waiting.pop()
    return out + [x for x in reversed(waiting) if x != "("]


def evaluate(postfix: list[str], accepted: set[str] | None = None) -> tuple[set[str], bool]:
    """The licences named, and whether ``accepted`` ones satisfy the expression; ``with`` joins two names to one."""
    stack: list[tuple[set[str], bool]] = []
    for token in postfix:
        if token not in PRECEDENCE:
            stack.append(({token.lower()}, token.lower() in (accepted or ())))
            continue
        (right, right_ok), (left, left_ok) = stack.pop(), stack.pop()
        if token == "with":
            names = {f"{x} with {y}" for x in left for y in right}
            stack.append((names, names <= (accepted or set())))
        else:
            stack.append((left | right, left_ok or right_ok if token == "or" else left_ok and right_ok))
    return stack[-1] if stack else (set(), False)


@cache
def automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase, label, weight in [*PHRASES, (TAG, "", 1.0)]:
        found.add_word(f" {phrase} ", (phrase, label, weight))
    found.make_automaton()
    return found


def scan_licenses(text: bytes) -> dict[str, object]:
    """Words, counted places, labels, expression and certainty of one text."""
    words = text.translate(FOLD).split()
    line = b" ".join([b"", *words, b""]).decode("latin-1")
    places, counted, labels, doubt, expressions = [], set(), {}, 1.0, []
    seen, blanks = 0, 0
    for end, (phrase, label, weight) in automaton().iter(line):
        if phrase in COUNTED:
            blanks, seen = blanks + line.count(" ", seen, end), end
            places.append(blanks - phrase.count(" ") - 1)
            counted.add(label)
        if phrase == TAG:
            expressions = EXPRESSION.findall(text.decode("utf-8", "replace"))
        elif label not in labels:
            labels[label] = weight
    licences = sorted({x for e in expressions for x in evaluate(parse_expression(e))[0]})
    for weight in [*labels.values(), *[1.0] * bool(licences)]:
        doubt *= 1 - weight
    return {
        "n_words": len(words),
        "places": places,
        "counted_labels": sorted(counted),
        "labels": sorted({*labels, *licences} - {"notice"}),
        "expressions": [e.strip() for e in expressions],
        "score": 1 - doubt,
    }


def find_licenses(docs: DataFrame) -> DataFrame:
    """Per document its licence labels and where the counted phrases stand.

    Returns ``doc_id``, ``n_words``, ``places`` (word index of each place of a
    ``COUNTED`` phrase), ``counted_labels`` (those of these phrases alone), ``labels``, ``expressions`` (raw text after identifier
    tags) and ``score``, the certainty that the text states a licence. A null or
    empty text has none of these and scores 0. One row per row of ``docs``.
    """
    result = pa.schema([("n_words", pa.int64()), ("places", pa.list_(pa.int64())), ("counted_labels", pa.list_(pa.string())), ("labels", pa.list_(pa.string())), ("expressions", pa.list_(pa.string())), ("score", pa.float64())])

    def scan(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = pa.RecordBatch.from_pylist([scan_licenses(t) for t in texts_of(batch)], schema=result)
        return pa.RecordBatch.from_arrays([batch["doc_id"], *found.columns], ["doc_id", *result.names])

    schema = f"doc_id {type_of(docs, 'doc_id')}, n_words long, places array<long>, counted_labels array<string>, labels array<string>, expressions array<string>, score double"
    return docs.select("doc_id", "text").mapInArrow(per_batch(scan), schema)
