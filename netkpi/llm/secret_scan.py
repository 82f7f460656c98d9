"""Secrets in texts: by patterns, and by formats learnt from what the patterns find.

Patterns find credentials that stand where credentials are expected (after `password=`, say) or that have a
well-known shape. Their values teach a probabilistic automaton for each kind: a prefix tree of the values,
in which states are merged as long as the characters that follow them agree statistically. One more
automaton learns the other long words of the corpus. A long word that no pattern matches is reported too
when a credential's automaton finds it far likelier than the automaton of other words does.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netkpi.llm.tables import add_columns, stored

KINDS = ("assign", "access", "hex")
ORDINARY = "ordinary"
ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
#: Words that may be credentials of an unexpected place or length.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{12,}")
#: The candidates' characters and an end.
SYMBOLS = 68


@dataclass(frozen=True)
class ScanRules:
    """How formats are learnt and judged.

    Automata learn from at most `examples` distinct values of each kind, of at most `longest` characters each.
    States merge unless their frequencies differ by more than chance allows, at the level `doubt`. A word is
    reported when it is `odds` times likelier as a credential. `smoothing` is the weight of unseen characters.
    """

    examples: int = 3000
    longest: int = 256
    doubt: float = 0.01
    odds: float = 1000.0
    smoothing: float = 0.5


def paired(left: dict[str, int], right: dict[str, int]) -> Iterator[tuple[int, int]]:
    """Two states' counts of each character, and of digits, capitals and small letters as a whole.

    Few visits don't tell single characters apart, but they do tell digits from letters.
    """
    for symbol in left.keys() | right.keys():
        yield left.get(symbol, 0), right.get(symbol, 0)
    for group in (str.isdigit, str.isupper, str.islower):
        yield sum(n for s, n in left.items() if group(s)), sum(n for s, n in right.items() if group(s))


@dataclass
class Automaton:
    """States with counts of the characters that follow them ("" for the end) and the states these lead to; 0 is the start."""

    counts: list[dict[str, int]] = field(default_factory=lambda: [{}])
    moves: list[dict[str, int]] = field(default_factory=lambda: [{}])

    def add(self, word: str) -> None:
        at = 0
        for symbol in word:
            self.counts[at][symbol] = self.counts[at].get(symbol, 0) + 1
            if symbol not in self.moves[at]:
                self.moves[at][symbol] = len(self.moves)
                self.moves.append({})
                self.counts.append({})
            at = self.moves[at][symbol]
        self.counts[at][""] = self.counts[at].get("", 0) + 1

    def distance(self, one: int, other: int, spread: float) -> float:
        """How far apart the frequencies after two states are; infinite if chance can't explain it, or a difference further down."""
        waiting, first = [(one, other)], None
        while waiting:
            a, b = waiting.pop()
            left, right = self.counts[a], self.counts[b]
            n, m = max(1, sum(left.values())), max(1, sum(right.values()))
            apart = max(abs(x / n - y / m) for x, y in paired(left, right))
            if apart > spread * (1 / math.sqrt(n) + 1 / math.sqrt(m)):
                return math.inf
            first = apart if first is None else first
            waiting += [(self.moves[a][s], to) for s, to in self.moves[b].items() if s in self.moves[a]]
        return first

    def fold(self, into: int, state: int) -> None:
        """Add a state and the tree below it to another state."""
        waiting = [(into, state)]
        while waiting:
            a, b = waiting.pop()
            for symbol, count in self.counts[b].items():
                self.counts[a][symbol] = self.counts[a].get(symbol, 0) + count
            for symbol, to in self.moves[b].items():
                if symbol in self.moves[a]:
                    waiting.append((self.moves[a][symbol], to))
                else:
                    self.moves[a][symbol] = to


def infer(words: Iterable[str], rules: ScanRules) -> Automaton:
    """The automaton of some words; without words, one to which all characters are equally likely."""
    tree = Automaton()
    for word in sorted(words):
        tree.add(word)
    spread = math.sqrt(0.5 * math.log(2 / rules.doubt))
    kept = [0]
    while True:
        # The most frequent state below those kept is next: it joins the closest of them or is kept too.
        open_moves = [(tree.counts[a][s], a, s, to) for a in kept for s, to in tree.moves[a].items() if to not in kept]
        if not open_moves:
            break
        _, a, symbol, to = max(open_moves, key=lambda move: (move[0], -move[1], move[2]))
        apart, like = min((tree.distance(state, to, spread), state) for state in kept)
        if apart == math.inf:
            kept.append(to)
        else:
            tree.moves[a][symbol] = like
            tree.fold(like, to)
    place = {state: i for i, state in enumerate(kept)}
    return Automaton([tree.counts[s] for s in kept], [{x: place[to] for x, to in tree.moves[s].items()} for s in kept])


class Scorer:
    """Log probabilities of words under an automaton."""

    def __init__(self, automaton: Automaton, smoothing: float) -> None:
        self.states = []
        for counts, moves in zip(automaton.counts, automaton.moves):
            total = math.log(sum(counts.values()) + smoothing)
            known = {s: (math.log(n + smoothing / SYMBOLS) - total, moves.get(s, 0)) for s, n in counts.items()}
            # After a character that never followed here, the automaton starts anew.
            self.states.append((known, (math.log(smoothing / SYMBOLS) - total, 0)))

    def __call__(self, word: str) -> float:
        at, score = 0, 0.0
        for symbol in word:
            known, unseen = self.states[at]
            gain, at = known.get(symbol, unseen)
            score += gain
        known, unseen = self.states[at]
        return score + known.get("", unseen)[0]


def find(text: str) -> list[tuple[str, int, int, str]]:
    """The patterns' findings, then all other long words that touch none of them: kind, start, end and value."""
    found = [("assign", *m.span(), m[1]) for m in ASSIGN.finditer(text) if len(m[1]) >= 8]
    found += [("access", *m.span(), m[0]) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span(), m[0]) for m in HEX.finditer(text)]
    found.sort(key=lambda f: (f[1], KINDS.index(f[0])))
    spans, words, i, reach = [f[1:3] for f in found], [], 0, 0
    for m in CANDIDATE.finditer(text):
        while i < len(spans) and spans[i][0] < m.end():
            reach = max(reach, spans[i][1])
            i += 1
        if reach <= m.start():
            words.append((ORDINARY, *m.span(), m[0]))
    return found + words


def _findings(texts: pa.Array) -> dict[str, list]:
    rows = [find(text or "") for text in texts.to_pylist()]
    return {"found": [[dict(zip(("kind", "start", "end", "value"), f)) for f in row] for row in rows]}


def _examples(findings: DataFrame, rules: ScanRules) -> DataFrame:
    """A bounded choice of distinct values of each kind, by hash, so that it doesn't depend on partitions."""
    values = findings.select(F.inline("found")).filter(F.length("value") <= rules.longest).select("kind", "value").distinct()
    place = F.row_number().over(Window.partitionBy("kind").orderBy(F.xxhash64("value"), "value"))
    return values.withColumn("place", place).filter(F.col("place") <= rules.examples).select("kind", "value")


def _infer_each(examples: DataFrame, rules: ScanRules) -> dict[str, Automaton]:
    """The automaton of each kind; each is inferred in a task of its own, from a bounded number of values."""
    def work(values: pd.DataFrame) -> pd.DataFrame:
        automaton = infer(values["value"], rules)
        rows = [
            (values["kind"].iloc[0], state, symbol, count, automaton.moves[state].get(symbol, 0))
            for state, counts in enumerate(automaton.counts)
            for symbol, count in counts.items()
        ]
        return pd.DataFrame(rows, columns=["kind", "state", "symbol", "n", "next"])

    learnt = {}
    rows = examples.groupBy("kind").applyInPandas(work, "kind string, state int, symbol string, n long, next int").collect()
    for row in sorted(rows):
        automaton = learnt.setdefault(row.kind, Automaton())
        while len(automaton.counts) <= row.state:
            automaton.counts.append({})
            automaton.moves.append({})
        automaton.counts[row.state][row.symbol] = row.n
        automaton.moves[row.state][row.symbol] = row.next
    return learnt


def learn_formats(findings: DataFrame, rules: ScanRules) -> tuple[dict[str, Scorer], Scorer]:
    """Scorers of each kind of credential, and of other words.

    Other words are learnt twice: credentials that no pattern found are among them, so those that a credential's
    automaton finds likelier are left out the second time.
    """
    examples = stored(_examples(findings, rules), "examples")
    formats = {kind: Scorer(automaton, rules.smoothing) for kind, automaton in _infer_each(examples, rules).items()}
    first = formats.pop(ORDINARY, None)
    if first and formats:
        def ordinary(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                yield batch[[first(w) >= max(likely(w) for likely in formats.values()) for w in batch["value"]]]

        rest = examples.filter(F.col("kind") == ORDINARY).mapInPandas(ordinary, examples.schema)
        first = Scorer(_infer_each(rest, rules).get(ORDINARY, Automaton()), rules.smoothing)
    return formats, first or Scorer(Automaton(), rules.smoothing)


def _digest(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def secret_spans(documents: DataFrame, rules: ScanRules = ScanRules()) -> DataFrame:
    """Where secrets stand in each document: doc_id, n_assign, n_access, n_hex, base_sha256, spans.

    spans: `kind:start:end` in code points, comma-joined and ordered by start; kinds `like_assign`, `like_access` and
    `like_hex` are findings of the learnt formats. base_sha256 is a hash of the patterns' findings alone, written
    alike. Every row gives one row; a null text is empty and holds none. Only doc_id and text are read. Long
    texts are scanned whole, and long words judged whole. Without credentials to learn from, only patterns count.
    """
    fields = "found array<struct<kind: string, start: long, end: long, value: string>>"
    findings = stored(add_columns(documents.select("doc_id", "text"), fields, _findings).drop("text"), "findings")
    formats, ordinary = learn_formats(findings, rules)
    margin = math.log(rules.odds)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = {name: [] for name in ("n_assign", "n_access", "n_hex", "base_sha256", "spans")}
            for found in batch.column("found").to_pylist():
                base = [(f["kind"], f["start"], f["end"]) for f in found if f["kind"] != ORDINARY]
                more = []
                for f in found if formats else ():
                    if f["kind"] == ORDINARY:
                        score, kind = max((likely(f["value"]), kind) for kind, likely in formats.items())
                        if score - ordinary(f["value"]) >= margin:
                            more.append((f"like_{kind}", f["start"], f["end"]))
                for kind in KINDS:
                    columns[f"n_{kind}"].append(sum(b[0] == kind for b in base))
                columns["base_sha256"].append(hashlib.sha256(_digest(base).encode()).hexdigest())
                columns["spans"].append(_digest(sorted(base + more, key=lambda span: span[1])))
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), **columns})

    doc_id = documents.schema["doc_id"].dataType.simpleString()
    return findings.mapInArrow(
        judge, f"doc_id {doc_id}, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    )
