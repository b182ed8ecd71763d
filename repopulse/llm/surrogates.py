"""Replace personal data by surrogates that keep its kind, format, script and gender.

Found are e-mail addresses, phone and card numbers, IPv4 addresses, secrets
after a word such as ``token =``, long hexadecimal keys, and names after a
title, with all further mentions of their words in the same text.
A surrogate is drawn letter by letter with a key: digits become digits,
vowels vowels and consonants consonants of the same script and case.  Names
keep their last letters, which carry the gender; card numbers keep a valid
check digit; addresses keep octets below 256.

Equal entities get equal surrogates everywhere, so references stay together;
a name is replaced word by word, so a surname keeps pointing to the same
person.  Different entities get different surrogates: where two drew the same
one, or one drew what is itself an entity of the corpus, they draw again, and grow
longer after some draws, so that this ends.

Defined results: null texts stay null and texts without an entity stay as they
are; repeated rows are replaced alike; an empty table gives an empty result.
Other columns pass through, whatever their names.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repopulse.llm.text import free_name
from repopulse.session import cut_lineage, shared_root

# Titles that come before a name.
TITLES = ["Mr", "Mrs", "Ms", "Miss", "Dr", "Doctor", "Prof", "Professor", "Herr", "Frau", "Monsieur", "Madame", "Mme"]
TITLES += ["Señor", "Señora", "Sr", "Sra", "Dra", "господин", "госпожа", "доктор", "профессор"]
TITLE = rf"\b(?:{'|'.join(TITLES)})\b"
NAME = rf"(?!{TITLE})[^\W\d_a-zà-öø-ÿа-я][^\W\d_]+"
ENTITY = re.compile(
    rf"""(?P<email>[\w.+-]+@[\w-]+(?:\.[\w-]+)+)
    |(?P<ip>(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){{3}}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d.]*\d))
    |(?P<phone>\+\d{{1,3}}[ -]?(?:\(\d{{1,4}}\)|\d{{1,4}})(?:[ -]?\d{{2,4}}){{2,4}}|\(\d{{3}}\)[ ]?\d{{3}}-\d{{4}}|\b\d{{3}}-\d{{3}}-\d{{4}}\b)
    |(?P<number>(?<![\w.])\d(?:[ -]?\d){{12,18}}(?!\w))
    |(?:\b(?:token|password|passwd|secret|api_?key)\s*[=:]\s*["']?)(?P<secret>[\w+/-]{{8,}})
    |(?P<hex>\b(?=[0-9a-fA-F]*\d)(?:[0-9a-f]{{32,}}|[0-9A-F]{{32,}})\b)
    |(?:{TITLE}\.?[ ])+(?P<name>{NAME}(?:[ ]{NAME}){{0,2}})""",
    re.VERBOSE,
)
HINT = re.compile(f"[0-9]|[=:@]|{TITLE}")
WORD = re.compile(r"[^\W\d_]+")
#: Characters that may stand for each other.
CLASSES = [
    "0123456789",
    *(c for low in ("aeiou", "bcdfghjklmnpqrstvwxyz", "аеиоуыэюя", "бвгджзклмнпрстфхцчш", "αειου", "βγδζθκλμνπρστ") for c in (low, low.upper())),
]
CLASS_OF = {ord(c): group for group in CLASSES for c in group}


@lru_cache(maxsize=4096)
def alike(character: str) -> str:
    """Characters that may stand for this one: of its class, else letters of its kind that lie near it in its script."""
    if ord(character) in CLASS_OF or not character.isalnum():
        return CLASS_OF.get(ord(character), "")
    first, kind = ord(character) & ~63, unicodedata.category(character)
    return "".join(c for c in map(chr, range(first, first + 64)) if unicodedata.category(c) == kind)


HEX = {False: "0123456789abcdef", True: "0123456789ABCDEF"}


def entities(text: str | None) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every entity; a name counts word by word."""
    if not text or not HINT.search(text):
        return []
    found = []
    for m in ENTITY.finditer(text):
        kind = m.lastgroup
        if kind == "name":
            found += [(m.start(kind) + w.start(), m.start(kind) + w.end(), kind) for w in re.finditer(r"\S+", m[kind])]
        else:
            found.append((*m.span(kind), kind))
    names = {text[start:end].lower() for start, end, kind in found if kind == "name"}
    if names:
        # a mention inside another entity is replaced with it
        taken = [*found, (len(text), len(text), "")]
        at = 0
        for m in WORD.finditer(text):
            while taken[at][1] <= m.start():
                at += 1
            # a common word may be a name as well, but then it is not written in lower case
            if not m[0][0].islower() and m[0].lower() in names and m.end() <= taken[at][0]:
                found.append((*m.span(), "name"))
        found.sort()
    return found


def check_digit(digits: str) -> str:
    """The last digit that makes ``digits`` and it a valid card number."""
    doubled = [int(d) * (2 - i % 2) for i, d in enumerate(reversed(digits))]
    return str(-sum(d // 10 + d % 10 for d in doubled) % 10)


def surrogate(kind: str, value: str, key: bytes, attempt: int) -> str:
    """The ``attempt``-th replacement of an entity; later attempts grow longer, so there is always a new one."""
    draws = iter(())
    block = 0

    def draw(group: str) -> str:
        nonlocal draws, block
        byte = next(draws, None)
        if byte is None:
            draws = iter(blake2b(f"{kind}|{value}|{attempt}|{block}".encode(), key=key).digest())
            block, byte = block + 1, next(draws)
        return group[byte % len(group)]

    def redraw(text: str) -> str:
        return "".join(draw(alike(c)) if alike(c) else c for c in text)

    more = redraw(("a" if kind in ("name", "email", "secret") else "0") * (attempt // 8))
    if kind == "ip":
        return ".".join(str((ord(draw(BYTES)) * 256 + ord(draw(BYTES))) % 254 + 1) for _ in range(4))
    if kind == "email":
        local, _, domain = value.rpartition("@")
        return f"{redraw(local)}{more}@{redraw(domain.rpartition('.')[0])}.example"
    if kind == "name":
        # only scripts with cases write the gender in the last letters
        kept = 0 if len(value) < 3 or value.upper() == value.lower() else 2 if len(value) > 4 else 1
        return redraw(value[: len(value) - kept]) + more + value[len(value) - kept :]
    if kind == "hex" or kind == "secret" and re.fullmatch("[0-9a-f]+|[0-9A-F]+", value):
        return "".join(draw(HEX[value.isupper()]) for _ in value) + more
    # without a separator behind it, only the first digit surely belongs to the country
    country = re.match(r"\+\d{1,3}(?=\D)|\+\d|", value)[0]
    new = country + redraw(value[len(country) :])
    digits, plain = re.sub(r"\D", "", value), re.sub(r"\D", "", new)
    if kind == "number" and value[-1] == check_digit(digits[:-1]):
        new = new[:-1] + check_digit(plain[:-1])
    return new + more


BYTES = "".join(map(chr, range(256)))


def surrogate_table(found: DataFrame, key: str) -> DataFrame:
    """(kind, value, surrogate) for the distinct entities of ``found``, all surrogates different from each other and from every value."""
    secret = key.encode()

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield b.assign(surrogate=[surrogate(k, v, secret, a) for k, v, a in zip(b["kind"], b["value"], b["attempt"])])

    schema = "kind string, value string, attempt int, surrogate string"
    values = cut_lineage(found.select("kind", "value").distinct())
    drawn = cut_lineage(values.withColumn("attempt", F.lit(0)).mapInPandas(draw, schema))
    while True:
        first = drawn.groupBy("surrogate").agg(F.min(F.struct("attempt", "kind", "value")).alias("first"), F.count(F.lit(1)).alias("n"))
        doubled = drawn.join(first.where("n > 1"), "surrogate").where(F.struct("attempt", "kind", "value") != F.col("first"))
        known = drawn.join(values.select(F.col("value").alias("surrogate")).distinct(), "surrogate", "left_semi")
        again = cut_lineage(doubled.select("kind", "value").union(known.select("kind", "value")).distinct())
        if again.isEmpty():
            return drawn.select("kind", "value", "surrogate")
        redrawn = drawn.join(again, ["kind", "value"], "left_semi").withColumn("attempt", F.col("attempt") + 1)
        kept = drawn.join(again, ["kind", "value"], "left_anti")
        drawn = cut_lineage(kept.unionByName(redrawn.select("kind", "value", "attempt").mapInPandas(draw, schema)))


def with_surrogates(docs: DataFrame, key: str, replaced: str = "n_replaced") -> DataFrame:
    """``docs`` with every entity of its text replaced, and the number of entities.

    Only texts that hold an entity are moved between tasks.
    """
    shared_root(docs.sparkSession)
    spans, parts, of, new = (free_name(docs, name) for name in ("spans", "parts", "of", "new"))
    columns = docs.columns

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([(field, pa.string()) for field in ("kind", "value", "before", "written")]))
        for batch in batches:
            rows = []
            for text in batch.column(columns.index("text")).to_pylist():
                at, row = 0, []
                for start, end, what in entities(text):
                    value = text[start:end]
                    written = None if what != "name" else "upper" if value.isupper() and len(value) > 1 else "title"
                    row.append({"kind": what, "value": value.lower() if written else value, "before": text[at:start], "written": written})
                    at = end
                # the rest of the text stands behind the last entity
                rows.append([*row, {"kind": None, "value": None, "before": text[at:]}] if row else [])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rows, kind)], [*columns, spans])

    schema = docs.limit(0).withColumn(spans, F.lit(None).cast("array<struct<kind: string, value: string, before: string, written: string>>")).schema
    searched = docs.mapInArrow(find, schema)
    name = free_name(docs, replaced)
    clean = searched.where(F.size(spans) == 0).select(*(F.col(f"`{c}`") for c in columns), F.lit(0).alias(name))
    dirty = cut_lineage(searched.where(F.size(spans) > 0).withColumn(parts, F.xxhash64(spans)))
    found = dirty.select(F.col(parts).alias("of"), F.explode(spans).alias("e")).select("of", "e.kind", "e.value").where("kind is not null").distinct()
    table = surrogate_table(found, key)
    pair = F.struct(F.concat_ws(":", "kind", "value"), "surrogate")
    maps = found.join(table, ["kind", "value"]).groupBy(F.col("of").alias(of)).agg(F.map_from_entries(F.collect_list(pair)).alias(new))

    def piece(span: F.Column) -> F.Column:
        drawn = F.coalesce(F.col(new)[F.concat_ws(":", span["kind"], span["value"])], F.lit(""))
        written = F.when(span["written"] == "upper", F.upper(drawn)).when(span["written"] == "title", F.initcap(drawn))
        return F.concat(span["before"], F.coalesce(written, drawn))

    pieces = F.transform(F.col(spans), piece)
    joined = dirty.join(maps, dirty[parts] == maps[of])
    changed = joined.select(
        *(F.array_join(pieces, "").alias(c) if c == "text" else F.col(f"`{c}`") for c in columns), (F.size(spans) - 1).alias(name)
    )
    return clean.union(changed)
