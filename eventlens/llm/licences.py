"""Licence notices and identifier tags in texts.

An Aho-Corasick automaton finds notice phrases word by word and the tag that
announces a licence expression. The expression after a tag is read by a
shunting-yard parser, with ``and``, ``or``, ``with`` and parentheses, and its
licences join the labels of the phrases.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from eventlens.llm.blocks import doc_columns, kinds, with_doc

# Notice phrases, as words, and the labels they give.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# More phrases whose labels are this scanner's own.
MORE_PHRASES = {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "bsd license": "bsd",
    "isc license": "isc",
    "cc by nc": "cc-by-nc",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "all rights reserved": "all-rights-reserved",
    "public domain": "public-domain",
}
TAG = "spdx license identifier"
# The expression after a tag: names, operators and parentheses up to the end of the line or the next tag.
EXPRESSION = re.compile(r"(?i)spdx-license-identifier:[ \t]*([^\r\n]+?)(?=spdx-license-identifier:|[\r\n]|\Z)")
PART = re.compile(r"[()]|[A-Za-z0-9][A-Za-z0-9.+-]*")
BINDING = {"or": 1, "and": 2, "with": 3}
MADE = ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "expressions", "score")

# Words are runs of ASCII letters, digits and all other bytes above 127; A-Z becomes a-z.
BREAKS = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122 else 32
               for b in range(256))


def parse_expression(text: str) -> tuple[str, list[str]] | None:
    """A licence expression in prefix form, and its licences without exceptions; None if it isn't one.

    >>> parse_expression("MIT OR GPL-2.0-only WITH Classpath-exception-2.0")
    ('(or mit (with gpl-2.0-only classpath-exception-2.0))', ['gpl-2.0-only', 'mit'])
    """
    values: list[tuple[str, frozenset[str]]] = []
    waiting: list[str] = []

    def join() -> bool:
        if len(values) < 2:
            return False
        operator, (right, others), (left, found) = waiting.pop(), values.pop(), values.pop()
        values.append((f"({operator} {left} {right})", found if operator == "with" else found | others))
        return True

    wants_name = True
    for part in map(str.lower, PART.findall(text)):
        if part in BINDING and not wants_name:
            while waiting and BINDING.get(waiting[-1], 0) >= BINDING[part]:
                if not join():
                    return None
            waiting.append(part)
            wants_name = True
        elif part == "(" and wants_name:
            waiting.append(part)
        elif part == ")" and not wants_name:
            while waiting and waiting[-1] != "(":
                if not join():
                    return None
            if not waiting:
                return None
            waiting.pop()
        elif part not in BINDING and part not in "()" and wants_name:
            values.append((part, frozenset([part])))
            wants_name = False
        elif part not in BINDING and part not in "()" and "(" not in waiting:
            break  # prose after a whole expression
        else:
            return None
    while waiting and not wants_name:
        if waiting[-1] == "(" or not join():
            return None
    return (values[0][0], sorted(values[0][1])) if len(values) == 1 and not waiting else None


@lru_cache(maxsize=4)
def _automaton(phrases: tuple[str, ...]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in phrases:
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def scan_text(text: str, base: dict[str, str], more: dict[str, str]) -> tuple:
    """What :func:`scan` says about one text, in the order of ``MADE``."""
    words = text.encode("utf-8", "surrogatepass").translate(BREAKS).split()
    line = f" {b' '.join(words).decode('utf-8', 'surrogatepass')} "
    places, labels, own, tagged = [], set(), set(), False
    counted, at = 0, 0
    for end, phrase in _automaton((*base, *more, TAG)).iter(line):
        begin = end - len(phrase) - 1
        counted, at = counted + line.count(" ", at, begin), begin
        if phrase in base:
            places.append(counted)
            labels.add(base[phrase])
        elif phrase == TAG:
            tagged = True
        else:
            own.add(more[phrase])
    parsed = [p for x in EXPRESSION.findall(text) if (p := parse_expression(x))] if tagged else []
    own.update(name for _, names in parsed for name in names)
    score = 1.0 if parsed else 0.9 if labels else 0.6 if own else 0.0
    return (len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(labels)),
            ",".join(sorted(labels | own)), [tree for tree, _ in parsed], score)


def scan(docs: DataFrame, text: str = "text", base: dict[str, str] = PHRASES,
         more: dict[str, str] = MORE_PHRASES) -> DataFrame:
    """All columns of ``docs`` but the text, with the licences that each text names.

    ``n_words``; ``n_base``, the places where a phrase of ``base`` stands, with the first and last word at which one
    begins (null without any); ``base_labels`` and ``labels``, sorted and comma-joined; ``expressions``, the parsed
    ones in prefix form; ``score``, 1 for a readable expression, 0.9 for a phrase of ``base``, 0.6 for another one.
    Columns of these names are replaced. Null counts as empty; a tag with an unreadable expression adds nothing.
    """
    rows = with_doc(docs, text, MADE)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.list_(pa.string()), pa.float64()]
        for batch in batches:
            out = [scan_text(x.as_py(), base, more) for x in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), *(pa.array(x, t) for x, t in zip(zip(*out), types))], ["doc", *MADE])

    out = rows.mapInArrow(read, f"{kinds(rows.select('doc'))}, n_words long, n_base long, first_word long, "
                                "last_word long, base_labels string, labels string, expressions array<string>, "
                                "score double")
    return out.select(*doc_columns(docs, text, *MADE), *MADE)


def run_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that every document names."""
    return scan(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
