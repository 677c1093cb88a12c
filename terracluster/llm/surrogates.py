"""Personal data in documents replaced by keyed surrogates of the same type and format.

A surrogate looks like what it stands for: an e-mail address becomes an e-mail address, a
card number keeps its length and valid check digit, a name is replaced by one of the same
gender and script.  The same value gets the same surrogate in every document, so that who is
who stays clear; different values never share one, and none but a given name equals a value
of the corpus.
"""

from __future__ import annotations

import hashlib
import hmac
import re
import secrets
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .given_names import GIVEN_NAMES
from .tables import documents, free_names, slices, stored

# Titles that announce a surname, by the gender they tell.
TITLES = {"female": "Mrs. Mrs Ms. Ms Miss Frau Mme Madame Señora Sra. Госпожа".split(),
          "male": "Mr. Mr Sir Herr Monsieur Señor Sr. Господин".split()}

_WORD = r"[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]+|[А-ЯЁ][а-яё]+"
_SURNAME = re.compile(rf" ((?:{_WORD})(?:-(?:{_WORD}))?)(?!\w)")
_MENTION = re.compile(r"\b[^\W\d_a-z]\w+(?:-[^\W\d_a-z]\w+)?\b")
_PART = re.compile(r"\w+")
_GIVEN = {name: kind for kind, names in GIVEN_NAMES.items() for name in names}
_TITLE = {title: gender for gender, titles in TITLES.items() for title in titles}

# What the other kinds look like.  Group 1 is the value; what stands before it is kept.
PATTERNS = [
    ("email", "@", re.compile(r"(?<![\w.+-])([\w.+-]{1,64}@(?:[\w-]{1,63}\.)+[^\W\d_]{2,24})(?!\w)")),
    ("secret", "=", re.compile(r"""(?i:password|passwd|pwd|secret|token|api[_-]?key)\s{0,3}=\s{0,3}["']?([^\s"',;]{6,})""")),
    ("secret", ":", re.compile(r"""(?i:password|passwd|pwd|secret|token|api[_-]?key)\s{0,3}:\s{0,3}["']?([^\s"',;]{6,})""")),
    ("key", "AKIA", re.compile(r"(?<!\w)AKIA([0-9A-Z]{16})(?!\w)")),
    ("iban", "", re.compile(r"(?<!\w)([A-Z]{2}\d{2}(?: ?[0-9A-Z]{4}){3,7}(?: ?[0-9A-Z]{1,3})?)(?!\w)")),
    ("ip", ".", re.compile(r"(?<![\w.])((?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d))(?!\w|\.\d)")),
    ("ssn", "-", re.compile(r"(?<![\w-])(\d{3}-\d{2}-\d{4})(?![\w-])")),
    ("card", "", re.compile(r"(?<![\w.-])(\d{13,19}|\d{4}([ -])\d{4}\2\d{4}\2\d{1,7}|\d{4}([ -])\d{6}\3\d{4,5})(?![\w-])")),
    ("phone", "", re.compile(r"(?<![\w.+-])(\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}"
                             r"|\(\d{3}\) ?\d{3}-\d{4}|\d{3}[.-]\d{3}[.-]\d{4}|0\d{2,4}[ /-]\d{5,8})(?![\w-])")),
]
_DIGITS = re.compile(r"\d\D?\d\D?\d|\d\.\d")


def _name_marks() -> ahocorasick.Automaton:
    marks = ahocorasick.Automaton()
    for word in [*_GIVEN, *_TITLE]:
        marks.add_word(word + " ", word)
    marks.make_automaton()
    return marks


def find_entities(text: str, marks: ahocorasick.Automaton) -> Iterator[tuple[int, int, str]]:
    """Spans (begin, end, kind) of personal data in a text, in order and without overlaps.

    A name is recognized by a given name before a surname or by a title before a surname;
    each part of it then counts wherever else it stands in the text.  Where patterns
    overlap, the first in ``PATTERNS`` wins and the others see only what is left.
    """
    spans, rest = [], text
    numbers = _DIGITS.search(text) is not None
    for kind, mark, pattern in PATTERNS:
        if mark in text and (numbers or kind in ("email", "secret", "key")):
            found = [m.span(1) for m in pattern.finditer(rest)]
            if found:
                spans += [(begin, end, kind) for begin, end in found]
                rest = _blanked(rest, found)
    for end, word in marks.iter(text):
        begin = end - len(word)
        if begin and (text[begin - 1].isalnum() or text[begin - 1] == "-"):
            continue
        if surname := _SURNAME.match(text, end):
            if word in _GIVEN:
                spans.append((begin, end, _GIVEN[word]))
            if surname[1] not in _GIVEN or not _SURNAME.match(text, surname.end()):  # else a further given name
                spans.append((*surname.span(1), "surname"))
    taken, used = [], bytearray(len(text) if spans else 0)
    for begin, end, kind in spans:
        if used.find(1, begin, end) < 0:
            taken.append((begin, end, kind))
            used[begin:end] = b"\1" * (end - begin)
    taken.sort()
    return iter(sorted(taken + _lone_names(text, taken)))


def _blanked(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` with zero characters in the given spans, which ascend."""
    parts, at = [], 0
    for begin, end in spans:
        parts += [text[at:begin], "\0" * (end - begin)]
        at = end
    return "".join([*parts, text[at:]])


def _lone_names(text: str, taken: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """Where the names among the spans ``taken`` stand once more outside of these spans."""
    names: dict[str, str] = {}
    for begin, end, kind in taken:
        if kind == "surname" or kind in GIVEN_NAMES:
            names.setdefault(text[begin:end], kind)
    lone = []
    if names:
        for at, end in zip([0, *(e for _, e, _ in taken)], [*(b for b, _, _ in taken), len(text)]):
            for mention in _MENTION.finditer(text, at, end):
                parts = [mention] if mention[0] in names else _PART.finditer(text, *mention.span())
                lone += [(*part.span(), names[part[0]]) for part in parts if part[0] in names]
    return lone


def _stream(key: bytes, *parts: object) -> Iterator[int]:
    """Endless numbers that follow from the key and the parts."""
    block = 0
    while True:
        digest = hmac.new(key, repr((*parts, block)).encode(), hashlib.sha256).digest()
        yield from (int.from_bytes(digest[i:i + 4], "big") for i in range(0, 32, 4))
        block += 1


_ALPHABETS = ["0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
              "абвгдежзийклмнопрстуфхцчшщыэюя", "АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШЩЭЮЯ"]
_ALPHABET_OF = {c: a for a in _ALPHABETS for c in a} | {"ё": _ALPHABETS[3], "Ё": _ALPHABETS[4]}

# What surnames are made of, in Latin and Cyrillic letters: openings and vowels of syllables, and endings.
_SYLLABLES = {False: ("b br c d f g gr h k l m n p r s st t v w".split(), "aeiou", "n r s l m ck ld nd rt th".split()),
              True: ("б в г д ж з к л м н п р с т".split(), "аеиоу", "в н к р л й".split())}


def _surname(draw: Iterator[int], value: str, more: int) -> str:
    """A name that can be spoken, in the script of ``value`` and about as long, ``more`` syllables longer.

    Each part of a double name gets its own; a Russian name in -а keeps that ending.
    """
    def part(old: str) -> str:
        openings, vowels, endings = _SYLLABLES[_ALPHABET_OF.get(old[0]) == _ALPHABETS[4]]
        pick = lambda some: some[next(draw) % len(some)]
        syllables = [pick(openings) + pick(vowels) for _ in range(max(2, len(old) // 3) + more)]
        return ("".join(syllables) + pick(endings) + ("а" if old[-1] == "а" else "")).capitalize()
    return "-".join(map(part, value.split("-")))


def _alphabet(kind: str, value: str, c: str) -> str:
    """What may stand for a character: its like in script and case."""
    letters = _ALPHABET_OF.get(c) or _ALPHABETS[2 if c.isupper() else 1]
    if kind == "secret" and c in "abcdef" and re.fullmatch("[0-9a-f]+", value):
        return "abcdef"
    return letters


def _luhn(digits: list[int]) -> int:
    """The sum that is a multiple of ten for a valid card number."""
    return sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits)))


def surrogate(key: bytes, kind: str, value: str, attempt: int = 0) -> str:
    """A replacement for ``value``; another ``attempt`` gives another one.

    Names become names.  Elsewhere letters become letters of the same script and case, digits
    become digits, and all else stays.  Addresses keep their top-level domain, phone numbers their country code.  Where
    eight attempts fail, a format has too few free values, and every eighth one makes the
    surrogate a character or syllable longer.
    """
    draw = _stream(key, kind, value, attempt)
    if kind in GIVEN_NAMES:
        names = GIVEN_NAMES[kind]
        shift = 1 + next(_stream(key, kind)) % (len(names) - 1)
        return names[(names.index(value) + shift + attempt) % len(names)]
    if kind == "surname":
        return _surname(draw, value, attempt // 8)
    if kind == "ip":
        bounds = {1: (1, 9), 2: (10, 99), 3: (100, 255)} if attempt < 8 else dict.fromkeys((1, 2, 3), (0, 255))
        return ".".join(str(lo + next(draw) % (hi - lo + 1)) for lo, hi in (bounds[len(p)] for p in value.split(".")))
    begin, end = 0, len(value)
    if kind == "email":
        end = value.rindex(".")
    elif kind == "iban":
        begin = 2
    elif kind == "phone" and value[0] == "+":
        begin = re.match(r"\+\d{1,3}?(?=\D|\d{6})", value).end() if re.match(r"\+\d{1,3}?(?=\D|\d{6})", value) else 2
    value = value[:end] + (value[end - 1] if value[end - 1].isalnum() else "0") * (attempt // 8) + value[end:]
    end += attempt // 8
    out = [(a := _alphabet(kind, value, c))[next(draw) % len(a)] if begin <= i < end and c.isalnum() else c for i, c in enumerate(value)]
    if kind == "card":
        digits = [int(c) for c in value if c.isdigit()]
        if _luhn(digits) % 10 == 0:
            made = [int(c) for c in out if c.isdigit()]
            made[-1] = (made[-1] - _luhn(made)) % 10
            out[max(i for i, c in enumerate(out) if c.isdigit())] = str(made[-1])
    return "".join(out)


def _found(batches):
    marks = _name_marks()
    for batch in slices(batches, 4 << 20):
        rows = []
        for key, text in zip(batch["key"].to_pylist(), batch["text"].to_pylist()):
            rows += {(key, kind, text[b:e]) for b, e, kind in find_entities(text, marks)}
        columns = zip(*rows) if rows else ([], [], [])
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.string(), pa.string()))],
                                         names=["key", "kind", "value"])


def _drawn(key: bytes):
    def run(batches):
        for batch in batches:
            made = [surrogate(key, *row) for row in zip(*(batch[c].to_pylist() for c in ("kind", "value", "attempt")))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(made, pa.string())], names=[*batch.schema.names, "made"])
    return run


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """``kind, value, made``: a surrogate for each distinct entity, each used once.

    A surrogate that two values share, or that is itself a value of the corpus, is drawn
    again until none is left; the smallest value keeps a shared one.  Given names are
    shifted within the list that they are recognized by, which keeps different names apart
    by itself; a shorter list would give some of them the same surrogate.
    """
    schema = "kind string, value string, attempt int, made string"
    named = F.col("kind").isin(*GIVEN_NAMES)
    fresh = entities.select("kind", "value").distinct().withColumn("attempt", F.lit(0))
    settled = stored(fresh.mapInArrow(_drawn(key), schema), "surrogates")
    real = entities.select("kind", F.col("value").alias("made")).distinct()
    while True:
        turn = F.row_number().over(Window.partitionBy("kind", "made").orderBy("attempt", "value"))
        checked = (settled.filter(~named).withColumn("turn", turn)
                   .join(real.withColumn("real", F.lit(True)), ["kind", "made"], "left"))
        clash = stored(checked.filter("turn > 1 or real").select("kind", "value", (F.col("attempt") + 1).alias("attempt")), "clashes")
        if clash.isEmpty():
            return settled.select("kind", "value", "made")
        again = clash.mapInArrow(_drawn(key), schema)
        settled = stored(settled.join(clash.select("kind", "value"), ["kind", "value"], "left_anti").unionByName(again), "surrogates")


def replace_personal_data(docs: DataFrame, key: bytes, count: str | None = None) -> DataFrame:
    """``docs`` with surrogates in ``text``; all other columns and texts stay as they are.

    ``count`` names a further column for the number of replaced places; a column of that
    name gives way to it.  Null and empty
    texts stay; repeated rows are changed alike; a null ``doc_id`` is no obstacle.
    """
    docs = docs.drop(count) if count else docs
    names = docs.columns
    own, to_change, places = free_names(names, "key", "changes", "places")
    keyed = docs.withColumn(own, F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")))
    found = stored(keyed.filter("text is not null").select(F.col(own).alias("key"), "text")
                   .mapInArrow(_found, "key long, kind string, value string"), "entities")
    made = assign_surrogates(found, key)
    changes = (found.join(made, ["kind", "value"]).groupBy(F.col("key").alias(own))
               .agg(F.collect_set(F.struct("kind", "value", "made")).alias(to_change)))
    schema = docs.select("*", F.lit(0).cast("long").alias(places)).schema

    def run(batches):
        marks = _name_marks()
        for batch in slices(batches, 4 << 20):
            texts, counts = [], []
            for text, changes in zip(batch["text"].to_pylist(), batch[to_change].to_pylist()):
                n = 0
                if changes and text:
                    by = {(c["kind"], c["value"]): c["made"] for c in changes}
                    parts, at = [], 0
                    for begin, end, kind in find_entities(text, marks):
                        parts += [text[at:begin], by[kind, text[begin:end]]]
                        at, n = end, n + 1
                    text = "".join([*parts, text[at:]])
                texts.append(text)
                counts.append(n)
            columns = [pa.array(texts, pa.string()) if c == "text" else batch[c] for c in names]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(counts, pa.int64())], names=[*names, places])
    changed = keyed.join(changes, own, "left").select(*names, to_change).mapInArrow(run, schema)
    return changed.withColumnRenamed(places, count) if count else changed.drop(places)


KEY_SETTING = "spark.terracluster.surrogates.secret"  # Spark keeps settings named "secret" out of its logs


def surrogate_key(spark: SparkSession) -> bytes:
    """The key that the session's ``KEY_SETTING`` holds; without one, a new random key.

    Whoever knows the key can trace surrogates back, so the library has none of its own.  A
    random key is gone after the call: values keep their surrogates within it, not beyond.
    """
    given = spark.conf.get(KEY_SETTING, None)
    return given.encode() if given else secrets.token_bytes(32)


def documents_without_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """What does each document say once surrogates stand for all personal data?"""
    return replace_personal_data(documents(spark, data_dir), surrogate_key(spark), count="n_replaced")


def hide_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The same documents with surrogates for all personal data."""
    return replace_personal_data(docs, surrogate_key(spark))
