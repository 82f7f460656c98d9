"""Contexts of preceding words against a plain model that keeps all counts in dictionaries."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from netkpi.llm import suffix_model, word_contexts
from netkpi.llm.words import all_restored, ranked, ranked_by_number, restored, sorted_pairs, squeezed


def plain_chances(texts, learnt, seen, chance, depth):
    """The chance of each word of each text, one context length after the other."""
    chances = [[chance[w] for w in text] for text in texts]
    kept = {()}
    for k in range(1, depth + 1):
        after, shorter = defaultdict(Counter), {}
        for text, learn, own in zip(texts, learnt, chances):
            for i in range(k, len(text)):
                context = text[i - k : i]
                after[context][text[i]] += learn
                shorter[context, text[i]] = own[i]
        now = set()
        for context, counts in after.items():
            total, many = sum(counts.values()), sum(n > 0 for n in counts.values())
            often = seen[context[0]] if k == 1 else before[context[:-1]][context[-1]]
            if often < word_contexts.LEAST or total < word_contexts.LEAST or context[1:] not in kept:
                continue
            gain = 0.0
            for word, n in counts.items():
                if n == 1:
                    gain += math.log(word_contexts.DISCOUNT * many / total)
                elif n:
                    gain += n * math.log((n - 1 - word_contexts.DISCOUNT) / total / shorter[context, word])
            if gain >= word_contexts.DIVERGENCE:
                now.add(context)
                for text, own in zip(texts, chances):
                    for i in range(k, len(text)):
                        if text[i - k : i] == context:
                            left = max(counts[text[i]] - word_contexts.DISCOUNT, 0)
                            own[i] = (left + word_contexts.DISCOUNT * many * own[i]) / total
        kept, before = now, after
    return chances, kept


@pytest.mark.parametrize("split", [1 << 20, 7])
def test_reader_equals_plain_model(monkeypatch, split):
    monkeypatch.setattr(word_contexts, "SPLIT", split)
    pick = random.Random(3)
    texts = []
    for _ in range(360):
        text = [pick.randrange(12)]
        while len(text) < 30:
            # Words often follow from the last one or the last two.
            last, chosen = text[-1] * 5 + 1, pick.random()
            text.append((last if chosen < 0.4 else last + sum(text[-2:-1]) if chosen < 0.8 else pick.randrange(12)) % 12)
        texts.append(tuple(text[: pick.randrange(1, 30)]))
    learnt = [i % 5 > 0 for i in range(len(texts))]
    seen = Counter(w for text, learn in zip(texts, learnt) if learn for w in text)
    chance = {w: (seen[w] + 0.5) / (sum(seen.values()) + 6) for w in range(12)}
    expected, kept = plain_chances(texts, learnt, seen, chance, 2)
    assert 0 < len(kept) < 144

    hashes = word_contexts.mixed(np.arange(1, 13, dtype=np.uint64))
    readers = []
    for part in range(3):
        own = range(part * 120, part * 120 + 120)
        words = np.concatenate([texts[i] for i in own]).astype(int)
        rows = np.cumsum([0, *(len(texts[i]) for i in own)])
        marks = np.repeat([int(learnt[i]) for i in own], np.diff(rows))
        readers.append((word_contexts.Reader(rows, hashes[words], np.array([seen[w] for w in words]), np.array([chance[w] for w in words])), marks))
    for _ in range(2):
        sent = pa.concat_tables([word_contexts.messages(part, reader, marks, 2) for part, (reader, marks) in enumerate(readers)])
        buckets = [sent.filter(pc.equal(sent["bucket"], b)) for b in range(2)]
        told = pa.concat_tables([word_contexts.count_followers(b) for b in buckets if b.num_rows])
        for part, (reader, _) in enumerate(readers):
            word_contexts.hear(reader, told.filter(pc.equal(told["part"], part)))
    found = np.concatenate([reader.chance for reader, _ in readers])
    assert found == pytest.approx([p for own in expected for p in own], rel=1e-5)


def test_word_order_and_spelling_matter(spark):
    pick = random.Random(5)
    nouns = ["river", "garden", "window", "letter", "market", "engine", "valley", "bridge"]
    line = lambda: f"the {pick.choice(nouns)} near the old {pick.choice(nouns)} was quiet again"
    learnt = [(i, " ".join(line() for _ in range(4))) for i in range(300)]
    text = learnt[0][1]
    shuffled = " ".join(pick.sample(text.split(), len(text.split())))
    # Documents that are not learnt from; of their made-up words, one is spelled like the others and two are not.
    unseen = [text, shuffled, text + " gardener", text + " xqzkvjwp", "z" * 5000, None, ""]
    more = list(zip([i for i in range(1000, 1100) if zlib.crc32(str(i).encode()) % 5 == 1], unseen))
    documents = spark.createDataFrame(learnt + more, "doc_id long, text string").selectExpr("*", "1 as part", "2 as bucket")
    rows = {r.doc_id: r for r in suffix_model.score_texts(documents).collect()}
    assert len(rows) == len(learnt) + len(more)
    found = [rows[i] for i, _ in more]
    assert all(r.held_out for r in found)
    assert found[0].base_score == pytest.approx(found[1].base_score)
    assert found[0].score > found[1].score + 5
    assert found[0].score > found[0].base_score
    assert found[2].score > found[3].score
    assert found[4].score < -1000 and math.isfinite(found[4].score)
    assert found[5].n_tokens == found[6].n_tokens == 1 and found[5].score == found[6].score


@pytest.mark.parametrize("kind", [np.uint8, np.float16, np.uint32, np.float32, np.uint64])
@pytest.mark.parametrize("size", [0, 1, 1000])
def test_squeezed_numbers_come_back(kind, size):
    values = (np.arange(size) * 7 % 251).astype(kind)
    assert restored(squeezed(values), kind).tobytes() == values.tobytes()


def test_sorted_pairs_equal_plain_order():
    pick = np.random.default_rng(5)
    major, minor = pick.integers(0, 2**64, 40, np.uint64)[pick.integers(0, 40, 500)], pick.integers(0, 2**32, 500, np.uint32)
    order = sorted_pairs(major, minor)
    assert list(zip(major[order], minor[order])) == sorted(zip(major, minor))
    small = minor % np.uint32(50)
    order = sorted_pairs(major, small)
    assert list(zip(major[order], small[order])) == sorted(zip(major, small))


def test_numbered_values_rank_like_any_others():
    pick = np.random.default_rng(5)
    values, numbers = pick.integers(0, 2**64, 60, np.uint64), pick.integers(0, 60, 500)
    for some in (numbers, numbers[:1], numbers[:0]):
        assert np.array_equal(ranked_by_number(values[some], some), ranked(values[some])[1])


def test_contexts_are_found_without_hashing_them_again(monkeypatch):
    words = np.random.default_rng(5).integers(0, 2**64, 30, np.uint64)[np.arange(3000) % 7 * np.arange(3000) % 30]
    reader = word_contexts.Reader(np.array([0, 3000]), words, np.full(3000, 100), np.full(3000, 0.01))
    monkeypatch.setattr(word_contexts, "ranked", None)
    asked = reader.ask()
    pairs = set(zip(words[:-1].tolist(), words[1:].tolist()))
    assert (len(asked.nodes), len(asked.followers)) == (len({before for before, _ in pairs}), len(pairs))


def test_answers_keep_counts_of_contexts_without_gain():
    # The second word after the context tells nothing new, but longer contexts need to know how often it came.
    words = np.array([11, 22] * 20, np.uint64) << np.uint64(32)
    reader = word_contexts.Reader(np.arange(0, 41, 2), words, np.full(40, 20), np.full(40, 0.99))
    sent = word_contexts.messages(1, reader, np.ones(40, np.int64), 1)
    told = word_contexts.count_followers(sent)
    assert all_restored(told.column("counts"), np.uint32)[0].tolist() == [20]
    assert not all_restored(told.column("totals"), np.float32)[0].any()


def test_ranked_values_are_those_that_sorting_finds():
    values = np.random.default_rng(5).integers(0, 2**64, 300, np.uint64)
    for some in (np.repeat(values, 4)[::-1], np.append(values, values[:9]), values[:1], values[:0]):
        distinct, place = np.unique(some, return_inverse=True)
        found = ranked(some)
        assert np.array_equal(found[0], distinct) and np.array_equal(found[1], place)
