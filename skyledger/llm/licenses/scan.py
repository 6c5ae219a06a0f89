"""Finding license statements in texts.

A text is reduced to its words, so that case, punctuation, comment marks and line breaks do not
matter. One Aho-Corasick pass finds the keywords in it, and only the rules behind those keywords
run their regular expressions. Matches that overlap are then resolved: one that lies inside a
longer one is suppressed, and of the others that still overlap the higher priority wins, then the
earlier rule.
"""

import re
import string
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from skyledger.llm.licenses.rules import RULES, Rule
from skyledger.llm.support.runtime import prepare_workers, to_utf8_bytes

_DETECTION_TYPE = pa.struct(
    {
        "label": pa.string(),
        "kind": pa.string(),
        "rule": pa.int32(),
        "confidence": pa.float64(),
        "suppressed": pa.bool_(),
        "first_word": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)
_SCAN_RESULT_TYPE = pa.struct(
    {"n_words": pa.int64(), "detections": pa.list_(_DETECTION_TYPE)}
)

# Words are made of digits, letters and all characters beyond ASCII; the rest become spaces.
_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)


class _Match(NamedTuple):
    rule: int
    first_word: int
    last_word: int


class LicenseScanner:
    """A list of rules, compiled for use inside one task."""

    def __init__(self, rules: Sequence[Rule] = RULES):
        self._rules = rules
        self._patterns: dict[int, re.Pattern] = {}
        gated = defaultdict(list)
        for number, rule in enumerate(rules):
            gated[f" {rule.keyword}"].append(number)
        self._keywords = ahocorasick.Automaton()
        for keyword, numbers in gated.items():
            self._keywords.add_word(keyword, numbers)
        self._keywords.make_automaton()

    def scan(self, text: bytes) -> dict:
        """The number of words in a text and all its detections, in text order."""
        folded = text.translate(_NORMALIZATION_TABLE)
        words = folded.split()
        spaced = f" {b' '.join(words).decode(errors='replace')} "
        matches = sorted(
            self._matches(spaced), key=lambda m: (m.first_word, -m.last_word, m.rule)
        )
        return {
            "n_words": len(words),
            "detections": matches and self._describe(matches, folded),
        }

    def _matches(self, spaced: str) -> Iterator[_Match]:
        hits = self._keywords.iter(spaced) if self._rules else ()
        for number in {number for _, numbers in hits for number in numbers}:
            if number not in self._patterns:
                self._patterns[number] = re.compile(
                    f" (?:{self._rules[number].pattern})(?= )"
                )
            position = spaces = 0
            while found := self._patterns[number].search(spaced, position):
                spaces += spaced.count(" ", position, found.start())
                yield _Match(number, spaces, spaces + found[0].count(" ") - 1)
                position, spaces = found.start() + 1, spaces + 1

    def _survivors(self, matches: list[_Match]) -> set[_Match]:
        outermost: list[_Match] = []
        for match in matches:
            widest = outermost[-1] if outermost else match
            same_span = (match.first_word, match.last_word) == (
                widest.first_word,
                widest.last_word,
            )
            if same_span or match.last_word > widest.last_word:
                outermost.append(match)

        survivors, taken = set(), set()
        for match in sorted(
            outermost, key=lambda m: (-self._rules[m.rule].kind.priority, m)
        ):
            span = range(match.first_word, match.last_word + 1)
            if taken.isdisjoint(span):
                taken.update(span)
                survivors.add(match)
        return survivors

    def _describe(self, matches: list[_Match], folded: bytes) -> list[dict]:
        in_word = np.frombuffer(b" " + folded + b" ", np.uint8) != ord(" ")
        starts, ends = np.flatnonzero(np.diff(in_word)).reshape(-1, 2).T
        survivors = self._survivors(matches)
        return [
            {
                "label": self._rules[match.rule].label,
                "kind": self._rules[match.rule].kind.name,
                "rule": match.rule,
                "confidence": self._rules[match.rule].kind.confidence,
                "suppressed": match not in survivors,
                "first_word": match.first_word,
                "start": starts[match.first_word],
                "end": ends[match.last_word],
            }
            for match in matches
        ]


def scan_licenses(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    text: str = "text",
    output: str = "licenses",
) -> DataFrame:
    """Add the struct `output`: `n_words`, and the list `detections` in text order.

    A detection has the `label`, `kind`, number and `confidence` of its rule, the number of its
    `first_word`, its span `[start, end)` in the text's UTF-8 bytes, and whether it was
    `suppressed`. A rule that only rules out false alarms has a null label.

    Every row is scanned on its own and in full, so repeated rows stay and nothing is shuffled.
    A null or empty text has no words and no detections. A column named `output` is replaced.
    """
    prepare_workers(docs.sparkSession)

    @arrow_udf(from_arrow_type(_SCAN_RESULT_TYPE))
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = LicenseScanner(rules)
        for texts in batches:
            yield pa.array(
                [scanner.scan(text) for text in texts.to_pylist()], _SCAN_RESULT_TYPE
            )

    return docs.withColumn(output, scan(to_utf8_bytes(text)))
