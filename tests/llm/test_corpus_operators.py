"""Each corpus operator against a brute-force version, on small made-up texts with odd rows among them."""

import hashlib
import os
import random
import re
import time
from collections import Counter

import pytest

from netkpi.llm import byte_bpe, fm_index, near_duplicates, quality_classifier, repetition, substring_dedup, suffix_model, surrogates, token_counts, toxicity
from netkpi.llm.jobs import rank_file
from netkpi.llm.tables import add_columns

SCHEMA = "doc_id long, text string, n_words string, found string, n_chars long"


def texts():
    """Made-up prose, with copies, near copies, repeats, white space, blanks, nulls and one long text."""
    dice = random.Random(7)
    words = ["".join(dice.choices("abcdeéñ", k=dice.randint(1, 7))) for _ in range(400)]
    prose = [" ".join(dice.choices(words, k=dice.randint(60, 160))) + "." for _ in range(40)]
    near = prose[0].split()
    near[30] = "changed"
    odd = [None, "", " \n\t", "a", "a b c", "x " * 90, prose[1], prose[1], " ".join(near), prose[2] + "\n" + prose[3], prose[4] + "\n" + prose[4]]
    return [*prose, *odd, " ".join(dice.choices(words, k=6000)), "a" * 5000 + " b's"]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(k, t, "x", "y", None if t is None else len(t)) for k, t in enumerate(texts())]
    return spark.createDataFrame([*rows, rows[5], (None, "no id here", None, None, 10)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def rows(documents):
    return [(r.doc_id, (r.text or "")) for r in documents.collect()]


def ordered(found):
    return sorted(map(tuple, found), key=str)


def test_repeated_passages(documents, rows):
    split = [(k, t.encode().split()) for k, t in rows]
    seen = Counter(tuple(w[i : i + 35]) for _, w in split for i in range(len(w) - 34))
    expected = []
    for k, w in split:
        gone = {j for i in range(len(w) - 34) if seen[tuple(w[i : i + 35])] > 1 for j in range(i, i + 35)}
        rest = b" ".join(x for j, x in enumerate(w) if j not in gone)
        expected.append((k, len(w), len(gone), hashlib.sha256(rest).hexdigest()))
    assert ordered(substring_dedup.repeat_free_digests(documents).collect()) == ordered(expected)
    shifts = {(a - b) % substring_dedup.PERIOD for a in substring_dedup.COVER for b in substring_dedup.COVER}
    assert shifts == set(range(substring_dedup.PERIOD))


def test_benchmark_passages(spark, documents, rows):
    texts_ = dict(rows)
    items = [(1, " ".join(texts_[7].upper().split()[20:40])), (2, "a b c"), (3, None), (4, ""), (None, texts_[8]), (1, texts_[9])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = {}
    for name, t in items:
        w = words(t)
        for i in range(max(bool(w), len(w) - 9)):
            windows.setdefault(tuple(w[i : i + 10]), set()).add(name)
    expected = []
    for k, t in rows:
        w, hit, names = words(t), set(), set()
        for size in {len(x) for x in windows}:
            for i in range(len(w) - size + 1):
                if (own := tuple(w[i : i + size])) in windows:
                    hit |= set(range(i, i + size))
                    names |= windows[own]
        expected.append((k, len(w), len(hit), len(names - {None})))
    found = fm_index.contamination(documents, benchmark)
    assert ordered(found.select("doc_id", "n_words", "n_hit", "n_items").collect()) == ordered(expected)
    parts = fm_index.mark_passages(documents.select("doc_id", "text"), benchmark, "leak", part_bytes=100)
    assert ordered(parts.select("doc_id", "leak.n_words", "leak.n_hit").collect()) == ordered(x[:3] for x in expected)
    cut = fm_index.remove_passages(documents, benchmark)
    assert cut.columns == documents.columns and cut.count() == len(rows)


def test_repetition(documents, rows):
    found = {r.doc_id: r for r in repetition.repetition_report(documents).collect()}
    for k, t in rows:
        w = t.encode().split()
        seen = Counter(tuple(w[i : i + 3]) for i in range(len(w) - 2))
        hit = {j for i in range(len(w) - 2) if seen[tuple(w[i : i + 3])] > 1 for j in range(i, i + 3)}
        assert (found[k].n_words, found[k].n_repeat_words) == (len(w), len(hit))
        assert found[k].base_failed == (len(w) < 50 or 100 * len(hit) > 50 * len(w))
    assert found[7].kept and repetition.keep_varied(documents).columns == documents.columns


def test_long_repeats_are_rejected_where_the_base_rules_pass(spark):
    """Made-up texts of 120 words: few of their words repeat, but some repeats are long."""
    plain = [f"w{i}" for i in range(120)]
    made = {
        "plain": plain,
        "short repeats": plain[:90] + plain[:6] + plain[96:114] + plain[10:16],
        "long repeat": plain[:108] + plain[:12],
        "one word over and over": plain[:106] + ["so"] * 14,
    }
    rows = [(name, " ".join(words)) for name, words in made.items()]
    found = repetition.repetition_report(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert not any(r.base_failed for r in found)
    assert {r.doc_id for r in found if r.kept} == {"plain", "short repeats"}


def test_encoding_and_token_counts(documents, rows):
    ranks = byte_bpe.read_ranks(rank_file(os.environ["TOKENIZER_DIR"]))
    own = byte_bpe.encoder(ranks)
    encoded = byte_bpe.encode(documents, ranks, chunk_chars=300, overlap=40)
    assert ordered((r.doc_id, *r.tokens) for r in encoded.collect()) == ordered((k, *own.encode_ordinary(t)) for k, t in rows)
    decoded = byte_bpe.decode(encoded, ranks).select("doc_id", "decoded").collect()
    assert ordered((r.doc_id, bytes(r.decoded).decode()) for r in decoded) == ordered(rows)

    def greedy(word):
        pieces = 0
        while word:
            size = next(n for n in range(len(word), 0, -1) if word[:n] in ranks)
            word, pieces = word[size:], pieces + 1
        return pieces

    counts = token_counts.token_counts(documents, list(ranks)).select("doc_id", "n_tokens").collect()
    assert ordered(counts) == ordered((k, sum(greedy(b" " + w) for w in t.encode().split())) for k, t in rows)


def test_near_duplicates(documents):
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicates(documents).collect()}
    empty, copies = {40, 41}, {1, 46, 47}
    assert {found[k] for k in empty} == {40} and {found[k] for k in copies} == {1} and found[48] == 0
    assert found[42] == 42 and found[2] == 2 and found[3] == 3
    kept = near_duplicates.drop_duplicates(documents)
    assert kept.columns == documents.columns and kept.count() == len({x for x in found.values() if x is not None}) + 1


def test_repeated_lines_do_not_hide_near_duplicates(spark):
    dice = random.Random(11)
    made = []
    for k in range(12):
        words = ["".join(dice.choices("abcdefgh", k=6)) for _ in range(400)]
        line = " ".join(words[:14])
        made += [(2 * k, " ".join(words)), (2 * k + 1, " ".join([line] * 100 + words[14:]))]
    found = near_duplicates.near_duplicates(spark.createDataFrame(made, "doc_id long, text string")).collect()
    assert all(r.class_id == r.doc_id - r.doc_id % 2 and r.class_size == 2 for r in found)


def test_no_similar_pair_is_ruled_out(spark):
    dice = random.Random(5)
    pairs = []
    for k in range(3000):
        words = ["".join(dice.choices("abcdefgh", k=6)) for _ in range(94)]
        # 80 of 100 shingles are shared in even rows, 40 of 140 in odd ones.
        shared = 84 if k % 2 == 0 else 44
        pairs.append((k, " ".join(words), " ".join(words[:shared] + ["new"] * (k % 2) + [f"w{j}" for j in range(10 if k % 2 == 0 else 49)])))
    frame = spark.createDataFrame(pairs, "k long, x string, y string")
    sides = []
    for name in "xy":
        texts_ = frame.select("k", frame[name].alias("text"))
        signed = add_columns(texts_, "bands array<long>, parity array<long>", near_duplicates.describe)
        sides.append(add_columns(signed, "shingles array<int>", near_duplicates.shingle_sets).alias(name))
    exact = near_duplicates.similar("x.shingles", "y.shingles", 0.8)
    both = sides[0].join(sides[1], "k").select("k", exact.alias("exact"), near_duplicates.may_be_similar("x", "y", 0.8).alias("open"))
    found = both.collect()
    assert all(r.exact == (r.k % 2 == 0) for r in found)
    assert all(r.open for r in found if r.exact) and not any(r.open for r in found if not r.exact)


def test_surrogates_are_one_to_one(documents, rows):
    key = b"key of the test"
    for size in (1, 2, 10, 1000):
        assert {surrogates.moved(k, size, key) for k in range(size)} == set(range(size))
    # Made-up personal data.
    text = "Mrs. Maria Lopez, ana.1@mail.example.com, +1 (222) 555-0101 or 222-555-0101, 10.1.2.3, password=abcdefgh1"
    new, found = surrogates.replace(text, key)
    assert [e["kind"] for e in found] == ["name", "email", "phone", "phone", "address", "secret"]
    assert all(e["entity"] not in new for e in found) and surrogates.replace(text, key)[0] == new
    assert re.sub(r"\D", "", found[2]["surrogate"])[-10:] == re.sub(r"\D", "", found[3]["surrogate"])
    plain = surrogates.replace_personal_data(documents, key)
    assert ordered((r.doc_id, r.text or "") for r in plain.collect()) == ordered(rows)
    assert surrogates.surrogate_collisions(documents, key).count() == 0


def test_every_mention_of_a_name_is_replaced():
    # Made-up people, phone numbers and keys.
    key = b"key of the test"
    new, found = surrogates.replace("Smith was late.\nMr. John Smith called. Smith said: JOHN SMITH's car, not a Smithy.", key)
    first, last = next(e["surrogate"] for e in found if e["entity"] == "John Smith").split()
    assert new == f"{last} was late.\nMr. {first} {last} called. {last} said: {first.upper()} {last.upper()}'s car, not a Smithy."
    for text, names in {
        "My name is Ana Lopez and I sing. Ana": ["Ana", "Lopez"], "Dr. J. van Dyke, Dyke": ["Dyke"], "Mrs. O'Brien": ["Brien"],
        "Господин Иванов сказал. Иванов сказал": ["Иванов"],
    }.items():
        new, _ = surrogates.replace(text, key)
        assert not any(name in new for name in names) and len(new) == len(text)
    assert new.count("сказал") == 2


def test_local_phones_and_bare_keys_are_replaced():
    # Made-up phone numbers and keys.
    key = b"key of the test"
    body = "MIIEabcdefghijkl0123\nQRSTUVWXYZ+/abcd=="
    pem = f"-----BEGIN RSA PRIVATE KEY-----\n{body}\n-----END RSA PRIVATE KEY-----"
    for entity in ("06 12 34 56 78", "0612345678", "020 7946 0958", "0171/1234567", "(030) 1234567", "ghp_" + "aB3" * 12, "sk-" + "x9Y" * 10):
        new, found = surrogates.replace(f"see {entity}, now", key)
        assert [e["entity"] for e in found] == [entity] and entity not in new and new[:5] + new[-5:] == f"see {entity[0]}, now"[:5] + ", now"
    new, found = surrogates.replace(f"a\n{pem}\nb", key)
    assert len(found) == 1 and not any(line in new for line in body.split("\n"))
    assert new.startswith("a\n-----BEGIN RSA PRIVATE KEY-----\n") and new.endswith("\n-----END RSA PRIVATE KEY-----\nb")
    same = "on 01.02.2024 12:30, 01/02/2024 and 2024-01-02, version 0.12.34"
    assert surrogates.replace(same, key) == (same, [])


def test_names_of_every_script_are_replaced():
    # Made-up people.
    key = b"key of the test"
    for name in ("王伟", "שרה לוי", "محمد علي", "राम शर्मा", "Żaneta Łęcka", "Жанна Щукина", "Ñandú Ørsted"):
        new, found = surrogates.replace(f"Mr. {name} came. {name}!", key)
        assert len(found) == 2 and not any(part in new for part in name.split()) and len(new) == len(f"Mr. {name} came. {name}!")


def test_spellings_of_a_phone_number_agree():
    # Made-up phone numbers.
    new, found = surrogates.replace("06 12 34 56 78 or +33 6 12 34 56 78", b"key of the test")
    assert len(found) == 2 and new[3:14] == new[-11:] != "12 34 56 78"


def test_long_unbroken_lines_take_seconds():
    begin = time.monotonic()
    for text in ("a1" * 500_000, "a1" * 500_000 + "@", "password=" + "aB3" * 300_000, "ab" * 300_000 + "@mail.example.org", "a@" * 300_000):
        new, found = surrogates.replace(text, b"key of the test")
        assert len(new) == len(text) and len(found) == ("=" in text or "mail" in text)
    assert time.monotonic() - begin < 60


def test_collisions_are_looked_for_in_personal_data(spark):
    # Made-up people, addresses and numbers.
    texts = [f"Mr. A{a}b{b}ert wrote to {a}{b}{k}@mail.example.com, 020 7946 {k}{k + 1}{k}{k + 2}" for a in "aeiou" for b in "bdlmn" for k in range(8)]
    documents = spark.createDataFrame([(t,) for t in texts], "text string")
    assert surrogates.surrogate_collisions(documents, b"key of the test").count() == 0
    found = [e for t in texts for e in surrogates.replace(t, b"key of the test")[1]]
    assert len({e["surrogate"] for e in found}) == len({e["entity"] for e in found}) > 200


def test_toxicity_on_held_out_documents(spark):
    dice = random.Random(3)
    words = ["".join(dice.choices("abcde", k=6)) for _ in range(300)]
    made = []
    for k in range(600):
        w = dice.choices(words, k=40)
        if k % 4 == 0:
            w[dice.randrange(40)] = dice.choice(["nastyword", "vileword"])
        made.append((k, " ".join(w[:20]) + ". " + " ".join(w[20:]), int(k % 4 == 0)))
    frame = spark.createDataFrame([*made, (1000, None, None), (1001, "", 0)], "doc_id long, text string, toxic int")
    found = toxicity.held_out_toxicity(frame.select("doc_id", "text"), frame.select("doc_id", "toxic")).collect()
    assert len(found) == 602 and all(r.predicted == int(r.doc_id % 4 == 0) for r in found if r.held_out and r.doc_id < 1000)


def test_likelihood_and_quality(spark, documents, rows):
    found = suffix_model.score_texts(documents).collect()
    assert ordered((r.doc_id, r.n_tokens) for r in found) == ordered((k, len(t.encode().split()) + 1) for k, t in rows)
    assert all(r.score < 0 and r.base_score < 0 for r in found)
    assert quality_classifier.quality(documents).count() == len(rows)


@pytest.mark.parametrize(
    "work",
    [
        repetition.repetition_report, near_duplicates.near_duplicates, near_duplicates.drop_duplicates, suffix_model.score_texts,
        substring_dedup.remove_repeats, quality_classifier.quality, lambda d: surrogates.with_surrogates(d, b"k"),
    ],
)
def test_empty_table(spark, work):
    assert work(spark.createDataFrame([], SCHEMA)).count() == 0
