"""The search for secrets. All credentials here are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
from itertools import product

from netkpi.llm import secret_scan
from netkpi.llm.secret_scan import ScanRules, Scorer, infer, secret_spans

SCHEMA = "doc_id long, text string, kind string, found int"


def random_word(chance: random.Random, letters: str, size: int) -> str:
    return "".join(chance.choice(letters) for _ in range(size))


def plain_base(text: str) -> list[tuple]:
    """The patterns as runs that are matched first and measured afterwards."""
    assign = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [(m.start(), 0, m.end()) for m in re.finditer(assign, text, re.I | re.A) if len(m[2]) >= 8]
    spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return [(("assign", "access", "hex")[kind], start, end) for start, kind, end in sorted(spans)]


def test_patterns_equal_plain_ones(spark):
    chance = random.Random(3)
    pieces = ["password=", "Token: '", "apikey =", "API_KEY\":", "secret", " ", "é", "AKIA", "ſecret=abcdefgh1", "=", "0a1b2c3d", "ABCDEFGH1234", "f" * 31]
    texts = ["".join(chance.choice(pieces) for _ in range(chance.randrange(30))) for _ in range(400)]
    texts += [None, "", "x" * 300_000, "token=" * 20_000, "deadbeef" * 50_000]
    rows = [(i, text, "k", 1) for i, text in enumerate(texts)]
    found = {r.doc_id: r for r in secret_spans(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        base = plain_base(text or "")
        counts = [sum(b[0] == kind for b in base) for kind in secret_scan.KINDS]
        assert [found[i].n_assign, found[i].n_access, found[i].n_hex] == counts
        joined = ",".join(f"{kind}:{start}:{end}" for kind, start, end in base)
        assert found[i].base_sha256 == hashlib.sha256(joined.encode()).hexdigest()
        assert [s for s in found[i].spans.split(",") if s and not s.startswith("like_")] == joined.split(",") * bool(joined)


def test_formats_find_credentials_elsewhere(spark):
    chance = random.Random(5)
    syllables = ["ung", "heit", "ver", "ge", "schaft", "lich", "keit", "ter"]
    word = lambda: "".join(chance.choice(syllables) for _ in range(4)).capitalize()
    key = lambda: random_word(chance, "0123456789abcdef", 24)
    number = lambda: random_word(chance, "0123456789", 16)
    rows = [(i, f"{word()} {word()}, {number()} password={key()} {word()}.", "", 0) for i in range(400)]
    hidden = [(i, f"{word()} {word()} {key()} {number()}", "", 0) for i in range(1000, 1100)]
    found = {r.doc_id: r for r in secret_spans(spark.createDataFrame(rows + hidden, SCHEMA)).collect()}
    for i, text, _, _ in hidden:
        start = text.index(" ", text.index(" ") + 1) + 1
        assert found[i].spans == f"like_assign:{start}:{start + 24}"
    assert all(found[i].spans.count(":") == 2 for i, *_ in rows)


def test_automaton_follows_a_format():
    chance = random.Random(7)
    words = ["ab" + random_word(chance, "xy", chance.randrange(1, 9)) for _ in range(500)]
    automaton = infer(words, ScanRules())
    assert len(automaton.counts) <= 5
    score = Scorer(automaton, 0.5)
    assert score("abxyyx") > math.log(1e-4) > score("xyabab")
    # Probabilities of all words and their continuations don't exceed one.
    assert sum(math.exp(score(w)) for w in {"ab" + "".join(c) for n in range(1, 8) for c in product("xy", repeat=n)}) < 1


def test_empty_table(spark):
    assert secret_spans(spark.createDataFrame([], SCHEMA)).collect() == []
