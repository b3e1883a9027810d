"""Licenses named or quoted in documents, by templates with optional and replaceable wording.

Templates use the markup of public license lists. ``<<beginOptional>>...<<endOptional>>`` encloses
words that may be missing, and ``<<var;name="...";original="...";match="...">>`` stands for words that may be replaced. All
templates together compile into one automaton over words. It reads each text once and accepts every place where the
mandatory wording stands word for word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.text import utf8

#: Short names by which texts mention a license.
PHRASES = {
    "gpl": ["gnu general public license"],
    "apache": ["apache license"],
    "cc-by": ["cc by"],
    "mit": ["mit license"],
}

_NO_WARRANTY = """
is provided <<var;name="by";original="by the copyright holders and contributors";match=".+">> as is and any express or implied
warranties including but not limited to the implied warranties of merchantability and fitness for a particular purpose are disclaimed
in no event shall <<var;name="holder";original="the copyright holder or contributors";match=".+">> be liable for any direct indirect
incidental special exemplary or consequential damages including but not limited to procurement of substitute goods or services loss
of use data or profits or business interruption however caused and on any theory of liability whether in contract strict liability
or tort including negligence or otherwise arising in any way out of the use of this software even if advised of the possibility of
such damage"""
_BSD = """
redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met
<<beginOptional>>1<<endOptional>> redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer
<<beginOptional>>2<<endOptional>> redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer
in the documentation and or other materials provided with the distribution"""

#: Notices and whole texts of common licenses.
TEMPLATES = {
    "apache-2.0": ["licensed under the apache license version 2.0", "spdx license identifier apache 2.0"],
    "bsd-2-clause": [f"{_BSD} this software {_NO_WARRANTY}", "spdx license identifier bsd 2 clause"],
    "bsd-3-clause": [f"""{_BSD} <<beginOptional>>3<<endOptional>> neither the name of <<var;name="holder";original="the copyright holder";match=".+">>
        nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior
        written permission this software {_NO_WARRANTY}""", "spdx license identifier bsd 3 clause"],
    "cc-by-4.0": ["cc by 4.0", "creative commons attribution 4.0 <<beginOptional>>international<<endOptional>> license"],
    "cc-by-nc-4.0": ["cc by nc 4.0", "creative commons attribution noncommercial 4.0 <<beginOptional>>international<<endOptional>> license"],
    "cc-by-sa-4.0": ["cc by sa 4.0", "creative commons attribution sharealike 4.0 <<beginOptional>>international<<endOptional>> license"],
    "gpl-2.0": ["gnu general public license <<beginOptional>>gpl<<endOptional>> version 2", "spdx license identifier gpl 2.0"],
    "gpl-3.0": ["gnu general public license <<beginOptional>>gpl<<endOptional>> version 3", "spdx license identifier gpl 3.0"],
    "gpl-or-later": ["""gnu general public license as published by the free software foundation either version
        <<var;name="version";original="3";match="2|3">> of the license or at your option any later version"""],
    "isc": ["""permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the
        above copyright notice and this permission notice appear in all copies the software is provided as is and
        <<var;name="holder";original="the author";match=".+">> disclaims all warranties with regard to this software""", "spdx license identifier isc"],
    "mit": ["""permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the
        software to deal in the software without restriction including without limitation the rights to use copy modify merge publish
        distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to
        the following conditions the above copyright notice and this permission notice <<beginOptional>>including the next paragraph<<endOptional>>
        shall be included in all copies or substantial portions of the software the software is provided as is without warranty of any kind
        express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement
        in no event shall <<var;name="holder";original="the authors or copyright holders";match=".+">> be liable for any claim damages or other
        liability whether in an action of contract tort or otherwise arising from out of or in connection with the software or the use or
        other dealings in the software""", "spdx license identifier mit"],
}

#: A replaceable region takes up to this many words.
REGION_WORDS = 40
# Lower-case letters, digits and everything beyond ASCII belong to words; the rest separates them.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
MATCH_FIELDS = [("template", pa.string()), ("label", pa.string()), ("start", pa.int64()), ("length", pa.int64())]
FOUND = "struct<n_words: bigint, licensed_words: bigint, matches: array<struct<template: string, label: string, start: bigint, length: bigint>>>"


def words_of(text: bytes) -> list[bytes]:
    """Words of a text: lower-cased runs of ASCII letters and digits and of characters beyond ASCII."""
    return text.translate(_WORD_BYTES).split()


def scan(docs: DataFrame, templates: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """Add to each document its number of words, those in license wording, and every place that matches a template.

    ``templates`` lists templates by license label; the default are the phrases and templates of this module. A match names
    the ``template``, its ``label``, the ``start`` as a word number from 0 and the ``length`` in words. Matches may overlap, and
    only the longest of a template's matches at one start is listed. A null or empty text has no words and no matches.
    Existing columns named ``n_words``, ``licensed_words`` or ``matches`` are replaced.
    """
    automaton = Automaton(templates or {label: [*PHRASES.get(label, []), *TEMPLATES.get(label, [])] for label in {**PHRASES, **TEMPLATES}})

    @F.arrow_udf(FOUND)
    def found(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            sizes, covered, matches = [], [], []
            for text in utf8(column):
                words = words_of(text)
                own = automaton.matches(words)
                sizes.append(len(words))
                covered.append(_covered(own))
                matches.append([dict(zip(("template", "label", "start", "length"), match)) for match in own])
            yield pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(covered, pa.int64()), pa.array(
                matches, pa.list_(pa.struct(MATCH_FIELDS)))], ["n_words", "licensed_words", "matches"])

    return docs.withColumn("matches", found(F.col("text").cast("string"))).withColumns(
        {name: F.col(f"matches.{name}") for name in ("n_words", "licensed_words", "matches")})


def _covered(matches: list[tuple[str, str, int, int]]) -> int:
    """Words that lie in any match."""
    total = reached = 0
    for start, length in sorted((start, length) for *_, start, length in matches):
        total += max(0, start + length - max(start, reached))
        reached = max(reached, start + length)
    return total


class Automaton:
    """Templates as states that wait for a word and lead on to others."""

    def __init__(self, templates: Mapping[str, Sequence[str]]):
        #: For each state the word it waits for (None: any) and the states after it. Accepting states hold a template instead.
        self._words: list[bytes | None] = []
        self._next: list[tuple[int, ...]] = []
        self._accepted: dict[int, tuple[str, str]] = {}
        self._first: dict[bytes, list[int]] = {}
        for label, texts in templates.items():
            for text in texts:
                end = self._state(None, ())
                self._accepted[end] = (" ".join(text.split()), label)
                parts = _parse(text)
                # A search may start anywhere, so wording that may be missing or replaced at either end decides nothing.
                while parts and not isinstance(parts[0], bytes):
                    parts.pop(0)
                while parts and not isinstance(parts[-1], bytes):
                    parts.pop()
                if not parts:
                    raise ValueError(f"a template of {label} has no mandatory wording at its ends")
                for state in self._chain(parts, (end,)):
                    self._first.setdefault(parts[0], []).append(state)

    def _state(self, word: bytes | None, after: tuple[int, ...]) -> int:
        self._words.append(word)
        self._next.append(after)
        return len(self._words) - 1

    def _chain(self, parts: list, after: tuple[int, ...]) -> tuple[int, ...]:
        """States that accept ``parts`` one after the other and then go on to ``after``."""
        for part in reversed(parts):
            if isinstance(part, bytes):
                after = (self._state(part, after),)
            elif isinstance(part, Region):
                waiting = after
                for _ in range(REGION_WORDS):
                    waiting = (self._state(None, waiting), *after)
                after = waiting if part.may_be_empty else waiting[:1]
            elif isinstance(part, Choice):
                after = tuple(state for option in part.options for state in self._chain(option, after))
            else:
                after = (*self._chain(part, after), *after)
        return after

    def matches(self, words: list[bytes]) -> list[tuple[str, str, int, int]]:
        """Template, label, start and length of every match, by start."""
        found: dict[tuple[str, str, int], int] = {}
        active: dict[int, int] = {}
        first, reached = self._first, 0
        for start in [i for i, word in enumerate(words) if word in first]:
            # Follow the texts begun earlier up to this start, then begin a new one.
            while active and reached < start:
                active = self._step(active, words[reached], reached, found)
                reached += 1
            reached = start
            for state in first[words[start]]:
                active.setdefault(state, start)
        while active and reached < len(words):
            active = self._step(active, words[reached], reached, found)
            reached += 1
        return [(*key, end - key[2]) for key, end in sorted(found.items(), key=lambda item: (item[0][2], item[0]))]

    def _step(self, active: dict[int, int], word: bytes, at: int, found: dict[tuple[str, str, int], int]) -> dict[int, int]:
        """Take in one word. Of two ways into one state, the one that began earlier goes on."""
        after: dict[int, int] = {}
        for state, start in active.items():
            if self._words[state] is None or self._words[state] == word:
                for following in self._next[state]:
                    if following in self._accepted:
                        found[(*self._accepted[following], start)] = at + 1
                    elif start < after.get(following, at + 1):
                        after[following] = start
        return after


class Region:
    """Words that may be replaced by any others."""

    def __init__(self, may_be_empty: bool):
        self.may_be_empty = may_be_empty


class Choice:
    """Words that may be replaced by given others."""

    def __init__(self, options: list[list[bytes]]):
        self.options = options


def _parse(template: str) -> list:
    """A template's parts: words, regions, choices and lists of parts that may be missing."""
    parts: list = []
    enclosing: list[list] = []
    for piece in re.split(r"(<<.*?>>)", template, flags=re.DOTALL):
        if piece == "<<beginOptional>>":
            enclosing.append(parts)
            parts = []
        elif piece == "<<endOptional>>":
            if not enclosing:
                raise ValueError("an optional part ends before it begins")
            enclosing[-1].append(parts)
            parts = enclosing.pop()
        elif piece.startswith("<<var"):
            pattern = re.search(r'match="(.*?)"', piece, re.DOTALL)[1]
            if re.fullmatch(r"\.([*+]|\{\d+,\d*\})", pattern):
                parts.append(Region(re.fullmatch(pattern, "") is not None))
            elif re.fullmatch(r"[\w\s|-]+", pattern):
                parts.append(Choice([words_of(option.encode()) for option in pattern.split("|")]))
            else:
                raise ValueError(f"a replaceable part has the unknown pattern {pattern!r}")
        elif piece.startswith("<<"):
            raise ValueError(f"unknown markup {piece!r}")
        else:
            parts += words_of(piece.encode())
    if enclosing:
        raise ValueError("an optional part does not end")
    return parts
