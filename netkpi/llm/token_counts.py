"""Token counts without tokens: greedy longest-match pieces counted by an automaton in linear time.

The automaton is the trie of the vocabulary. Where a node has no child for the next byte, its
failure link leads to the node for what remains after the pieces that are then certain, and the
number of those pieces is stored beside the link. Each byte is so read once, and no piece is
built. All distinct words of a block go through the automaton together, byte by byte.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from netkpi.llm.tables import add_columns
from netkpi.llm.words import find_words, text_bytes

ROOT = 0


@dataclass(frozen=True)
class Automaton:
    """Trie edges as sorted keys (node * 256 + byte) with their target nodes, and each node's failure link and pieces."""

    edges: np.ndarray
    targets: np.ndarray
    failure: np.ndarray
    popped: np.ndarray

    def step(self, nodes: np.ndarray, values: np.ndarray) -> np.ndarray:
        """The child of each node for its byte, or -1."""
        keys = nodes * 256 + values
        at = np.minimum(np.searchsorted(self.edges, keys), len(self.edges) - 1)
        return np.where(self.edges[at] == keys, self.targets[at], -1)


def build(vocabulary: list[bytes]) -> Automaton:
    """The automaton of a vocabulary, which must hold every single byte, so that each text has pieces."""
    if missing := set(range(256)) - {token[0] for token in vocabulary if len(token) == 1}:
        raise ValueError(f"The vocabulary lacks {len(missing)} single bytes, such as {min(missing)}.")
    children: list[dict[int, int]] = [{}]
    whole = [False]
    for token in vocabulary:
        node = ROOT
        for value in token:
            if value not in children[node]:
                children[node][value] = len(children)
                children.append({})
                whole.append(False)
            node = children[node][value]
        whole[node] = node != ROOT
    failure, popped = [-1] * len(children), [0] * len(children)
    level = [ROOT]
    while level:
        following = []
        for parent in level:
            for value, node in children[parent].items():
                following.append(node)
                if whole[node]:
                    failure[node], popped[node] = ROOT, 1
                    continue
                back, pieces = failure[parent], popped[parent]
                while value not in children[back]:
                    pieces += popped[back]
                    back = failure[back]
                failure[node], popped[node] = children[back][value], pieces
        level = following
    keys = np.array([node * 256 + value for node, edges in enumerate(children) for value in sorted(edges)], np.int64)
    targets = np.array([edges[value] for edges in children for value in sorted(edges)], np.int64)
    return Automaton(keys, targets, np.array(failure, np.int64), np.array(popped, np.int64))


def count_pieces(automaton: Automaton, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lead: bytes = b"") -> np.ndarray:
    """The number of pieces of `lead` followed by each of the byte spans."""
    counts, nodes = np.zeros(len(starts), np.int64), np.full(len(starts), ROOT)
    lengths = ends - starts + len(lead)
    order = np.argsort(-lengths, kind="stable")
    live_at = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), "left")
    for k, live in enumerate(live_at):
        rows = order[:live]
        values = np.full(live, lead[k]) if k < len(lead) else data[starts[rows] + k - len(lead)].astype(np.int64)
        _advance(automaton, rows, values, nodes, counts)
    rest = np.flatnonzero(nodes != ROOT)
    while len(rest):
        counts[rest] += automaton.popped[nodes[rest]]
        nodes[rest] = automaton.failure[nodes[rest]]
        rest = rest[nodes[rest] != ROOT]
    return counts


def _advance(automaton: Automaton, rows: np.ndarray, values: np.ndarray, nodes: np.ndarray, counts: np.ndarray) -> None:
    """Read one byte in each of the rows, following failure links until some node has a child for it."""
    while len(rows):
        reached = automaton.step(nodes[rows], values)
        stuck = reached < 0
        nodes[rows[~stuck]] = reached[~stuck]
        rows, values = rows[stuck], values[stuck]
        counts[rows] += automaton.popped[nodes[rows]]
        nodes[rows] = automaton.failure[nodes[rows]]


def token_counts(documents: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """One row per document: doc_id, n_words, n_tokens, n_bytes.

    n_tokens is the number of greedy longest-match pieces of all words, each read with a blank before it, as
    byte-level vocabularies spell word starts. A null text counts as empty and has none.
    """
    shared = documents.sparkSession.sparkContext.broadcast(build(vocabulary))

    def count(texts: pa.Array) -> dict[str, np.ndarray]:
        data, bounds = text_bytes(texts)
        words = find_words(data, bounds)
        _, first, word = np.unique(words.hashes, return_index=True, return_inverse=True)
        pieces = count_pieces(shared.value, data, words.starts[first], words.ends[first], b" ")
        sums = np.concatenate([[0], np.cumsum(pieces[word])]) if len(word) else np.zeros(1, np.int64)
        return {"n_words": words.counts, "n_tokens": sums[words.rows[1:]] - sums[words.rows[:-1]], "n_bytes": np.diff(bounds)}

    return add_columns(documents.select("doc_id", "text"), "n_words long, n_tokens long, n_bytes long", count).drop("text")
