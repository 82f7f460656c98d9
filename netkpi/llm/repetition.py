"""Quality rules on repetition: how much of a text repeats itself, from a suffix array over its words.

The suffixes of all texts of a block are sorted together by prefix doubling. Neighbours in that
order share their longest common prefix, so the larger of a suffix's two common prefixes is the
longest repeat that starts there. The spans of repeats of at least `min_words` words are united;
a text is rejected when they cover too much of it or when one repeat is too long.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from netkpi.llm.tables import add_columns, keep_rows
from netkpi.llm.words import LINES, Words, covered, find_words, mixed, per_row, text_bytes

#: Characters that count as symbols: # * $ % & | < >
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))


@dataclass(frozen=True)
class RepetitionRules:
    """Limits of the base rules and of the repetition rules.

    A text fails the base rules with fewer than `least_words` words, or when more than
    `most_repeated_percent` of them lie in three-word windows found twice or more. It fails the
    repetition rules when repeats of `min_words` words or more cover over the share `most_covered`
    of its words, or when one of them alone is longer than the share `longest_repeat`, as where a phrase
    follows itself over and over. 0.12 is the limit commonly set for repeated eight-word windows. Both shares
    must stay below `most_repeated_percent`: a long repeat is made of repeated three-word windows, so higher
    ones would only find texts that fail the base rules anyway.
    """

    least_words: int = 50
    most_repeated_percent: int = 50
    min_words: int = 8
    most_covered: float = 0.12
    longest_repeat: float = 0.1


def suffix_array(keys: np.ndarray, row_end: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Positions in the order of the runs of keys that start there, each run ending with its row; and each round's ranks.

    row_end: the end of each position's row. The ranks of round k tell runs apart by their first 2**k keys.
    """
    n = len(keys)
    order = np.argsort(keys, kind="stable")
    rank, levels = np.zeros(n, np.int64), []
    new = np.ones(n, bool)
    new[1:] = keys[order][1:] != keys[order][:-1]
    slots = np.arange(n)
    rank[order] = np.maximum.accumulate(np.where(new, slots, 0))
    suffixes, step = order.copy(), 1
    slots = slots[~(new & np.append(new[1:], True))]
    while len(slots):
        levels.append(rank.astype(np.int32))
        at = suffixes[slots]
        after = at + step
        follow = np.where(after < row_end[at], rank[np.minimum(after, n - 1)] + 1, 0)
        key = rank[at] * (n + 1) + follow
        by = np.argsort(key, kind="stable")
        at, key = at[by], key[by]
        suffixes[slots] = at
        new = np.ones(len(slots), bool)
        new[1:] = key[1:] != key[:-1]
        rank[at] = np.maximum.accumulate(np.where(new, slots, 0))
        slots = slots[~(new & np.append(new[1:], True))]
        step *= 2
    return suffixes, levels


def longest_repeats(words: Words) -> np.ndarray:
    """For each word of a block, the length in words of the longest run from it that starts anywhere else in its text."""
    if not len(words.hashes):
        return np.zeros(0, np.int64)
    row_of = words.row_of
    row_end = words.rows[1:][row_of]
    # Equal words of different texts must differ.
    keys = words.hashes ^ mixed(row_of.astype(np.uint64) + np.uint64(1))
    return _common_prefixes(*suffix_array(keys, row_end), row_end)


def _common_prefixes(suffixes: np.ndarray, levels: list[np.ndarray], row_end: np.ndarray) -> np.ndarray:
    """The larger of each suffix's common prefixes with its two neighbours; levels: ranks by the first 1, 2, 4 ... words."""
    n = len(suffixes)
    longest = np.zeros(n, np.int64)
    if not levels:
        return longest
    a, b = suffixes[:-1], suffixes[1:]
    same = levels[0][a] == levels[0][b]
    a, b = a[same], b[same]
    length = np.zeros(len(a), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        x, y = a + length, b + length
        ok = (x < row_end[a]) & (y < row_end[b])
        ok[ok] = levels[k][x[ok]] == levels[k][y[ok]]
        length[ok] += 1 << k
    np.maximum.at(longest, a, length)
    np.maximum.at(longest, b, length)
    return longest


def measure(texts: pa.Array, rules: RepetitionRules) -> dict[str, np.ndarray]:
    """The measures and verdicts of each text."""
    data, bounds = text_bytes(texts)
    words = find_words(data, bounds)
    n_words, size = words.counts, len(words.hashes)
    longest = longest_repeats(words)
    in_words = covered(words.starts, words.ends - words.starts, len(data))
    three = np.flatnonzero(longest >= 3)
    long = np.flatnonzero(longest >= rules.min_words)
    repeat_words = per_row(covered(three, 3, size), words.rows)
    covered_words = per_row(covered(long, longest[long], size), words.rows)
    longest_repeat = np.zeros(len(n_words), np.int64)
    np.maximum.at(longest_repeat, words.row_of, longest)

    lines = find_words(data, bounds, LINES)
    filled = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
    row_of = lines.row_of[filled]
    distinct = np.unique(np.stack([row_of.astype(np.uint64), lines.hashes[filled]]), axis=1)[0].astype(np.int64)
    duplicates = np.bincount(row_of, minlength=len(n_words)) - np.bincount(distinct, minlength=len(n_words))

    base_failed = (n_words < rules.least_words) | (100 * repeat_words > rules.most_repeated_percent * n_words)
    share = covered_words / np.maximum(n_words, 1)
    too_long = (longest_repeat >= rules.min_words) & (longest_repeat > rules.longest_repeat * n_words)
    return {
        "n_words": n_words,
        "word_chars": per_row(in_words & ((data & 0xC0) != 0x80), bounds),
        "n_symbols": per_row(SYMBOLS[data], bounds),
        "n_dup_lines": duplicates,
        "n_repeat_words": repeat_words,
        "covered_words": covered_words,
        "longest_repeat": longest_repeat,
        "base_failed": base_failed,
        "kept": ~(base_failed | (share > rules.most_covered) | too_long),
    }


def repetition_report(documents: DataFrame, rules: RepetitionRules = RepetitionRules()) -> DataFrame:
    """One row per document: doc_id, its measures, base_failed and kept.

    Every row of `documents` (doc_id, text) gives one row, repeated ids included. A null text counts as
    empty, has no words and fails the base rules.
    """
    fields = (
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, covered_words long, "
        "longest_repeat long, base_failed boolean, kept boolean"
    )
    return add_columns(documents.select("doc_id", "text"), fields, lambda texts: measure(texts, rules)).drop("text")


def keep_varied(documents: DataFrame, rules: RepetitionRules = RepetitionRules()) -> DataFrame:
    """The documents, with all their columns, that pass the base rules and the repetition rules."""
    return keep_rows(documents, lambda texts: measure(texts, rules)["kept"])
