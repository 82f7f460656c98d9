"""Replace personal data and secrets by surrogates that keep their kind, script, format and gender.

A surrogate comes from a keyed one-to-one mapping of all strings of the same form onto each other:
a character becomes one of its own class (a digit, a letter of its script; in names a vowel or a
consonant, the last letter stays, as it often tells the gender). So equal entities get equal
surrogates in all documents, different ones different surrogates, none stays as it is (where it has
letters or digits to change), and no table of replacements has to be gathered. `surrogate_collisions` checks this on a corpus.

Names are found after titles and phrases that introduce them. Each word of a name has a surrogate of
its own, so all other mentions of the name in the text, whole or in part, get the same one. An ordinary word
that is spelled like a part of a name, capital included, changes with it. Long texts and long lines are read whole.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from collections.abc import Callable
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netkpi.llm.tables import add_columns, unused_name

DIGITS = "0123456789"
#: Letters of each script by their lower-case forms; vowels first, then consonants.
ALPHABETS = (
    ("aeiou", "bcdfghjklmnpqrstvwxyz"),
    ("àáâäåèéêëìíîïòóôöùúûü", "çñß"),
    ("αεηιουω", "βγδζθκλμνξπρστφχψ"),
    ("аеёиоуыэюя", "бвгджзйклмнпрстфхцчшщ"),
)
KNOWN_LETTERS = {letter for both in ALPHABETS for letters in both for letter in letters}
#: Letters of other scripts stand for one another within blocks of this many code points.
BLOCK = 128
#: Characters that are changed as one; longer strings are changed piece by piece.
PIECE = 512
#: A letter that can start a name: a capital, or one of a script without case.
START = rf"[^\W\d_{''.join(c for c in map(chr, range(0x530)) if c.islower())}]"
#: Signs that some scripts write vowels with.
MARKS = "".join(c for c in map(chr, range(0x300, 0x1100)) if unicodedata.category(c) in ("Mn", "Mc"))
LETTERS = rf"(?:[^\W\d_]|[{MARKS}])+"
NAME_WORD = rf"{START}(?:[^\W\d_]|[{MARKS}]|['’]{START})+"
#: What may stand before each word of a name: particles and initials.
LINKS = rf"(?:(?:van|von|der|den|de|la|di|da|del|bin) |{START}\. ?)*"
NAME = rf"{LINKS}{NAME_WORD}(?:[ -]{LINKS}{NAME_WORD}){{0,3}}"
TITLES = r"(?:Mr|Mrs|Ms|Miss|Herr|Frau|Monsieur|Madame|Señora?|Господин|Госпожа)\b\.?|(?:Dr|Prof)\."
INTRODUCTIONS = r"[Mm]y name is|[Jj]e m['’]appelle|[Mm]ein Name ist|[Mm]e llamo|[Мм]еня зовут|(?:(?:[Ff]ull|[Ff]irst|[Ll]ast|[Ff]amily|[Gg]iven) [Nn]ame|[Ss]urname):"
#: How well-known kinds of keys start; this part stays.
KEY_START = r"(?:AKIA|ASIA|gh[oprsu]_|github_pat_|glpat-|xox[abeprs]-|AIza|sk-|[rs]k_live_)"
#: The lines of a private key, after headers if it has any.
PRIVATE_KEY = re.compile(r"(-----BEGIN [A-Z ]*PRIVATE KEY(?: BLOCK)?-----\s*(?:[\w-]+: [^\n]*\n\s*)*)([A-Za-z0-9+/=\s\\]+)")
OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
#: What is looked for, the first match first; a group, if there is one, is the part to replace.
PATTERNS = {
    "secret": r"""(?i:\b(?:password|passwd|secret|token|api_?key)\b *[=:] *["']?)([^\s"']{8,})|\b(?:AKIA|ASIA)[0-9A-Z]{16}\b|(?<![\w-])(?!AKIA|ASIA)""" + KEY_START + r"[\w-]{20,}",
    # Runs without an @ are passed over at once.
    "email": r"(?<![\w.+-])[\w.+-]++@[\w-]+(?:\.[\w-]+)+",
    "address": rf"(?<![\w.]){OCTET}(?:\.{OCTET}){{3}}(?!\w|\.\d)",
    "phone": r"(?<![\w.])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\w)|(?<!\w)\+\d[\d -]{7,15}\d(?!\w)",
    # With the leading zero of calls within a country: pairs of digits, or an area code and a number.
    "local_phone": r"(?<![\w.])(?:0\d(?:(?: \d\d){4}|(?:\.\d\d){4}|(?:-\d\d){4}|\d{8}| \d{4} \d{4})|(?:\(0\d{1,4}\) ?|0\d{2,4}[ /-])\d{3,4}[ -]?\d{3,4})(?!\w|[ .-]\d)",
    "card": r"(?<![\w.])\d(?:[ -]?\d){12,18}(?!\w)",
    "identity": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])|\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
    "name": rf"\b(?:{TITLES}|{INTRODUCTIONS}) ({NAME})",
}
ANY = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in PATTERNS.items()))
#: A line with none of these characters or words has nothing to replace; words are searched for in the whole text first.
SIGNS = re.compile("[0-9@]")
WORDS = (
    "AKIA", "ASIA", "assw", "ASSW", "ecret", "ECRET", "oken", "OKEN", "key", "KEY", "Key", "Mr", "Ms", "Miss", "Herr", "Frau", "Monsieur", "Madame", "Señor", "Госп",
    "Dr.", "Prof.", "y name is", "appelle", "ein Name ist", "e llamo", "еня зовут", "ame:", "ghp_", "gho_", "ghr_", "ghs_", "ghu_", "github_pat_", "glpat-", "xox", "AIza", "sk-", "k_live_",
)


def permuted(value: int, size: int, key: bytes, back: bool = False) -> int:
    """A keyed one-to-one mapping of the numbers below `size`: a Feistel network, repeated while it leads beyond them."""
    half = max(1, (size - 1).bit_length() + 1 >> 1)
    mask = (1 << half) - 1
    while True:
        left, right = value >> half, value & mask
        for k in reversed(range(6)) if back else range(6):
            mixed_in = left if back else right
            digest = hashlib.blake2b(mixed_in.to_bytes(half // 8 + 1, "big"), key=key, salt=bytes([k]), digest_size=64).digest()
            change = int.from_bytes(digest * (half // 512 + 1), "big") & mask
            left, right = (right ^ change, left) if back else (right, left ^ change)
        value = left << half | right
        if value < size:
            return value


def moved(value: int, size: int, key: bytes) -> int:
    """A keyed one-to-one mapping that leaves no number as it is, if there are two."""
    return permuted((permuted(value, size, key) + 1) % size, size, key, back=True)


@lru_cache(maxsize=4096)
def _class_of(char: str, by_sound: bool) -> str:
    if char in DIGITS:
        return DIGITS
    for vowels, consonants in ALPHABETS:
        if char in vowels or char in consonants:
            return vowels + consonants if not by_sound else vowels if char in vowels else consonants
    if not char.isalpha():
        return ""
    start, kind = ord(char) // BLOCK * BLOCK, unicodedata.category(char)
    # Of letters with capitals, only pairs that change into each other.
    alike = [c for c in map(chr, range(start, start + BLOCK)) if unicodedata.category(c) == kind and c not in KNOWN_LETTERS and c.upper().lower() == c]
    return "".join(alike) if char in alike else ""


def same_form(text: str, key: bytes, by_sound: bool = False) -> str:
    """Another text of the same form: digits for digits, letters for letters of their script and case."""
    if len(text) > PIECE:
        keys = (hashlib.blake2b(b"piece %d" % i, key=key[:64], digest_size=32).digest() for i in range(0, len(text), PIECE))
        return "".join(same_form(text[i : i + PIECE], own, by_sound) for i, own in zip(range(0, len(text), PIECE), keys))
    low = [c.lower() if len(c.lower()) == 1 else c for c in text]
    classes = [_class_of(c, by_sound) for c in low]
    value, size = 0, 1
    for char, letters in zip(low, classes, strict=True):
        if letters:
            value, size = value * len(letters) + letters.index(char), size * len(letters)
    if size == 1:
        return text
    # Forms differ in what stays, so each has a mapping of its own.
    form = "".join(letters[:1] or char for char, letters in zip(low, classes, strict=True))
    value = moved(value, size, hashlib.blake2b(form.encode(), key=key, digest_size=32).digest())
    out = []
    for char, old, letters in reversed(list(zip(text, low, classes, strict=True))):
        if letters:
            value, at = divmod(value, len(letters))
            out.append(letters[at].upper() if char != old and len(letters[at].upper()) == 1 else letters[at])
        else:
            out.append(char)
    return "".join(reversed(out))


def luhn(digits: str) -> int:
    """The check digit that makes these digits a valid card number."""
    doubled = [int(d) * (2 - k % 2) for k, d in enumerate(reversed(digits))]
    return -sum(d // 10 + d % 10 for d in doubled) % 10


def _digits_in(form: str, digits: str) -> str:
    """The digits in the places that the form has for digits."""
    rest = iter(digits)
    return "".join(next(rest) if c.isdigit() else c for c in form)


def _name_word(word: str, key: bytes) -> str:
    """Another name; its last letter stays in scripts with capitals, where it often tells the gender."""
    end = len(word) - (word[-1].upper() != word[-1].lower())
    return same_form(word[:end], key, by_sound=True) + word[end:]


def surrogate(kind: str, entity: str, key: bytes) -> str:
    """The replacement of an entity; spellings of one number, or of one address in other case, stay alike."""
    key = hashlib.blake2b(kind.removeprefix("local_").encode(), key=key, digest_size=32).digest()
    digits = "".join(c for c in entity if c.isdigit())
    if kind in ("phone", "local_phone"):
        # Calls from abroad and from within the country share these digits.
        return _digits_in(entity, digits[:-8] + same_form(digits[-8:], key))
    if kind == "card":
        off = int(digits[-1]) - luhn(digits[:-1])
        body = same_form(digits[:-1], key)
        return _digits_in(entity, body + str((luhn(body) + off) % 10))
    if kind == "address":
        value = int.from_bytes(map(int, entity.split(".")), "big")
        return ".".join(map(str, moved(value, 2**32, key).to_bytes(4, "big")))
    if kind == "email":
        name, _, host = entity.rpartition("@")
        host, _, top = host.rpartition(".")
        return f"{same_form(name, key)}@{same_form(host, key)}.{top}"
    if kind == "name":
        return re.sub(START + LETTERS, lambda m: _name_word(m[0], key), entity)
    if start := re.match(KEY_START + "(?=.{4})", entity):
        return start[0] + same_form(entity[start.end() :], key)
    if re.fullmatch("[0-9a-f]{16,}", entity):
        return f"{moved(int(entity, 16), 16 ** len(entity), key):0{len(entity)}x}"
    return same_form(entity, key)


def mentions(names: list[str]) -> re.Pattern | None:
    """Finds these names and their parts, also in capitals."""
    words = {word for name in names for word in re.findall(START + LETTERS, name)}
    if not words:
        return None
    any_word = "|".join(map(re.escape, sorted(words | {w.upper() for w in words}, key=lambda w: (-len(w), w))))
    return re.compile(rf"(?<!\w)(?:{any_word})(?:[ -](?:{any_word}))*(?!\w)")


def replace(text: str, key: bytes) -> tuple[str, list[dict]]:
    """The text with surrogates, and what was replaced: kind, entity and surrogate. Only private keys span lines."""
    # Parts of the text in order: strings that stay, and what is replaced.
    parts: list[str | dict] = []

    def entity(kind: str, found: str) -> dict:
        return {"kind": kind, "entity": found, "surrogate": surrogate(kind, found, key)}

    def look(line: str) -> None:
        at = 0
        for match in ANY.finditer(line):
            kind = match.lastgroup if match.lastgroup in PATTERNS else next(k for k in PATTERNS if match[k] is not None)
            start, end = next((match.span(k) for k in range(1, ANY.groups + 1) if k not in NAMED and match[k] is not None), match.span())
            parts.extend((line[at:start], entity(kind, line[start:end])))
            at = end
        parts.append(line[at:])

    words = [word for word in WORDS if word in text]
    if not words and not SIGNS.search(text):
        return text, []
    # Every third piece is what stands before a private key's lines, and the next one is these lines.
    for k, piece in enumerate(PRIVATE_KEY.split(text) if "PRIVATE KEY" in text else [text]):
        if k % 3 == 1:
            parts.append(piece)
        elif k % 3 == 2:
            secret = [entity("secret", line)["surrogate"] if line else line for line in piece.split("\n")]
            parts.append({"kind": "secret", "entity": piece, "surrogate": "\n".join(secret)})
        else:
            for n, line in enumerate(piece.split("\n")):
                if n:
                    parts.append("\n")
                if SIGNS.search(line) or any(w in line for w in words):
                    look(line)
                else:
                    parts.append(line)
    again = mentions([x["entity"] for x in parts if isinstance(x, dict) and x["kind"] == "name"])
    if again:
        whole, parts = parts, []
        for part in whole:
            at = 0
            for match in again.finditer(part) if isinstance(part, str) else ():
                parts.extend((part[at : match.start()], entity("name", match[0])))
                at = match.end()
            parts.append(part[at:] if isinstance(part, str) else part)
    changed = [x for x in parts if isinstance(x, dict) and x["surrogate"] != x["entity"]]
    return "".join(x if isinstance(x, str) else x["surrogate"] for x in parts), changed


NAMED = set(ANY.groupindex.values())


def replaced_texts(key: bytes) -> Callable[[pa.Array], dict[str, list]]:
    def work(texts: pa.Array) -> dict[str, list]:
        pairs = [replace(t, key) if t else (t, []) for t in texts.to_pylist()]
        return {"replaced": [t for t, _ in pairs], "entities": [found for _, found in pairs]}

    return work


FIELDS = "replaced string, entities array<struct<kind: string, entity: string, surrogate: string>>"


def with_surrogates(documents: DataFrame, key: bytes) -> DataFrame:
    """One row per document: doc_id, text with surrogates, and n_replaced. A null text stays null."""
    found = add_columns(documents.select("doc_id", "text"), FIELDS, replaced_texts(key))
    return found.select("doc_id", F.col("replaced").alias("text"), F.size("entities").alias("n_replaced"))


def replace_personal_data(documents: DataFrame, key: bytes) -> DataFrame:
    """The documents with all their columns, surrogates in their texts; n_chars, if there, follows."""
    name = unused_name(documents, "replaced")
    work = replaced_texts(key)
    changed = add_columns(documents, f"`{name}` string", lambda texts: {name: work(texts)["replaced"]})
    columns: dict[str, Column] = {}
    if "n_chars" in documents.columns:
        length = F.char_length(name).cast(documents.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(F.col(name) != F.col("text"), length).otherwise(F.col("n_chars"))
    return changed.withColumns(columns | {"text": F.col(name)}).drop(name)


def surrogate_collisions(documents: DataFrame, key: bytes) -> DataFrame:
    """Surrogates that stand for more than one entity, spellings in other case or with other blanks aside; there are none."""
    found = add_columns(documents.select("text"), FIELDS, replaced_texts(key)).select(F.explode("entities").alias("e"))
    plain = [F.lower(F.regexp_replace(f"e.{name}", r"[ ()+-]", "")).alias(name) for name in ("entity", "surrogate")]
    pairs = found.select("e.kind", *plain).distinct()
    return pairs.groupBy("kind", "surrogate").agg(F.count("*").alias("entities")).filter("entities > 1")
