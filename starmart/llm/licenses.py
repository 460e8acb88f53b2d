"""Finding licence notices and evaluating licence expressions."""

from __future__ import annotations

import re

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from starmart.llm.arrow import map_batches, utf8

# Phrases (as words) that count as notices, and the label each stands for.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Further notices.
MORE_PHRASES = {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "permission is hereby granted free of charge": "mit",
    "creative commons attribution": "cc-by",
    "creative commons zero": "cc0",
    "all rights reserved": "all-rights-reserved",
}

TAG = "spdx license identifier"

# Identifier prefixes and their labels; the longest that fits decides.
IDENTIFIERS = {
    "gpl": "gpl", "lgpl": "lgpl", "agpl": "agpl", "apache": "apache", "mit": "mit", "bsd": "bsd", "mpl": "mpl",
    "epl": "epl", "cc-by": "cc-by", "cc0": "cc0", "isc": "isc", "unlicense": "unlicense", "0bsd": "bsd",
}
FREE = {"apache", "mit", "bsd", "mpl", "cc-by", "cc0", "isc", "unlicense"}

# A-Z become a-z, other ASCII characters that aren't letters or digits become spaces.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))
TOKEN = re.compile(r"[()]|[a-z0-9][a-z0-9.+-]*")
STRENGTH = {"or": 1, "and": 2, "with": 3}


def identifier_label(identifier: str) -> str:
    fits = [p for p in IDENTIFIERS if identifier.startswith(p)]
    return IDENTIFIERS[max(fits, key=len)] if fits else identifier


def to_postfix(expression: str) -> list[str]:
    """Shunting-yard: operands and operators in the order of evaluation.

    ``with`` binds before ``and``, ``and`` before ``or``.  Reading stops at the first token that
    can't continue the expression, as prose may follow it; open brackets close at the end.
    """
    out: list[str] = []
    waiting: list[str] = []
    operand_next = True
    for token in TOKEN.findall(expression.lower()):
        if operand_next and token == "(":
            waiting.append(token)
        elif operand_next and token not in STRENGTH and token != ")":
            out.append(token)
            operand_next = False
        elif not operand_next and token in STRENGTH:
            while waiting and waiting[-1] != "(" and STRENGTH[waiting[-1]] >= STRENGTH[token]:
                out.append(waiting.pop())
            waiting.append(token)
            operand_next = True
        elif not operand_next and token == ")" and "(" in waiting:
            while (top := waiting.pop()) != "(":
                out.append(top)
        else:
            break
    if operand_next and waiting and waiting[-1] != "(":
        waiting.pop()  # an operator without its second operand
    return out + [x for x in reversed(waiting) if x != "("]


def evaluate(expression: str) -> tuple[set[str], bool]:
    """Labels named in a licence expression, and whether it can be met by free licences alone.

    One free side suffices for ``or``, ``and`` needs both, and an exception after ``with`` leaves
    its licence as it is.
    """
    stack: list[tuple[set[str], bool]] = []
    for token in to_postfix(expression):
        if token in STRENGTH:
            if len(stack) < 2:
                break
            (right, right_free), (left, left_free) = stack.pop(), stack.pop()
            stack.append((left, left_free) if token == "with" else
                         (left | right, left_free or right_free if token == "or" else left_free and right_free))
        else:
            label = identifier_label(token)
            stack.append(({label}, label in FREE))
    return stack[-1] if stack else (set(), False)


def phrase_automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in (*BASE_PHRASES, *MORE_PHRASES, TAG):
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def scan(text: bytes | None, phrases: ahocorasick.Automaton) -> tuple:
    """What ``scanned`` returns for one text."""
    words = (text or b"").translate(FOLD).split()
    # One space between words and at both ends; one character per byte suffices to compare.
    line = f" {b' '.join(words).decode('latin-1')} "
    base, labels, weight, free, tagged = [], set(), 0.0, None, False
    word = at = 0  # how many words end before a place in the line
    for end, phrase in phrases.iter(line):
        if phrase in BASE_PHRASES:
            start = end - len(phrase) - 1
            word += line.count(" ", at, start) if start >= at else -line.count(" ", start, at)
            at = start
            base.append((word, BASE_PHRASES[phrase]))
            weight += 1.0
        elif phrase == TAG:
            tagged = True
        else:
            labels.add(MORE_PHRASES[phrase])
            weight += 0.5
    if tagged:
        for tag in re.finditer(rb"spdx[^0-9a-z\x80-\xff]+license[^0-9a-z\x80-\xff]+identifier[ \t]*:?([^\r\n]*)", text.lower()):
            named, meets = evaluate(tag[1].decode("utf-8", "replace"))
            labels |= named
            free = meets if free is None else free and meets
            weight += 2.0 * bool(named)
    starts, base_labels = [at for at, _ in base], {label for _, label in base}
    return (len(words), len(base), min(starts, default=None), max(starts, default=None), ",".join(sorted(base_labels)),
            ",".join(sorted(base_labels | labels)), 1 - 0.5 ** min(weight, 50), free)


def scanned(docs: DataFrame) -> DataFrame:
    """Licence notices and tags of every document.

    ``docs`` needs doc_id and text.  Words are runs of ASCII letters and digits and of anything
    beyond ASCII; case doesn't matter.  Returns doc_id, n_words, n_base (places of base phrases),
    first_word and last_word (where the first and last start), base_labels, labels, score (0 to 1,
    rising with the evidence) and free (whether tagged expressions can be met by free licences;
    null without a tag).  Null counts as empty; repeated rows are scanned each.
    """
    def rows(batch: pa.RecordBatch) -> list:
        phrases = phrase_automaton()
        return [batch.column(0), *zip(*(scan(text, phrases) for text in utf8(batch.column(1))))]

    fields = [("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()),
              ("last_word", pa.int64()), ("base_labels", pa.string()), ("labels", pa.string()),
              ("score", pa.float64()), ("free", pa.bool_())]
    return map_batches(docs.select("doc_id", "text"), "doc_id long, n_words long, n_base long, first_word long, last_word long, "
                       "base_labels string, labels string, score double, free boolean", pa.schema(fields), rows)
