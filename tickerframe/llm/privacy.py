"""Personal data and the words that give it away.

Addresses, card and phone numbers are found by their form. Removing them is
not enough where a name beside them stands in few other texts: who knows the
name then knows the address. So the corpus is counted. A word in ``n_t``
texts, ``n_et`` of them with the entity, leaves ``log2(n_t / n_et)`` bits to
find out: the entity's information content less the pointwise mutual
information of both, whatever the size of the corpus. Words that leave few
bits are replaced by their class, and words that leave next to none go,
wherever they stand in the corpus.

Any text has words found nowhere else, which tell nothing about an address in
it. A word counts as evidence only if the corpus shows it to be a name or a
number, or if it stands with the entity in different surroundings.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerframe.llm.corpus import byte_words, read_table, stored, stored_table

KINDS = ("email", "ip", "card", "phone")

# Spans of words that disclose an entity: replaced by their class, or taken out.
GENERALISED, REMOVED = "related", "revealing"
ORDER = {kind: place for place, kind in enumerate((*KINDS, GENERALISED, REMOVED))}

# Bits left of an entity up to which names and numbers, and other words, are generalised, and up to which either is removed.
NAME_BITS, OTHER_BITS = 2.0, 1.0
REMOVE_BITS = 0.5

# Further texts, without the entity, in which each word is taken to stand: what is seen once may be chance.
UNSEEN = 1

# A word stands in different surroundings if it has more of them than this share of its texts with the entity.
SPREAD = 0.5

# A capitalised word is a name unless its lower-case form stands in more than this share of its texts.
LOWER_SHARE = 0.1

PUNCTUATION = ".,;:!?()[]\"'"

# Bits for each word in the filter that texts are searched with, and the most bits it has.
WORD_BITS, MOST_BITS = 1024, 2**32

# The part of an address from its @ on; what stands before is read backwards.
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
LOCAL_CHARACTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
# What stands before a word that a sentence begins with, when read backwards.
SENTENCE_START = re.compile(r"[ \"'(\[]*(?:[.!?:;\n\r]|$)")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done = 0
    for match in DOMAIN.finditer(text):
        start = match.start()
        while start > done and text[start - 1] in LOCAL_CHARACTERS:
            start -= 1
        if start < match.start():
            done = match.end()
            yield start, done


def _is_ip(found: str) -> bool:
    parts = [part.lstrip("0") for part in found.split(".")]
    return all(len(part) <= 3 and int(part or 0) <= 255 for part in parts)


def _is_card(found: str) -> bool:
    digits = [int(c) for c in found if c.isdigit()]
    if not 16 <= len(digits) <= 19:
        return False
    doubled = [sum(divmod(2 * d, 10)) for d in digits[-2::-2]]
    return (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def _is_phone(found: str) -> bool:
    return 8 <= sum(map(str.isdigit, found)) <= 15


def personal_spans(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of all personal data in a text by kind, then start; ends are exclusive."""
    spans = [("email", *span) for span in _emails(text)]
    for kind, pattern, valid in (("ip", IP, _is_ip), ("card", CARD, _is_card), ("phone", PHONE, _is_phone)):
        spans += [(kind, *m.span()) for m in pattern.finditer(text) if valid(m[0])]
    return spans


def span_text(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def free_words(text: str, spans: list[tuple[str, int, int]]) -> Iterator[tuple[str, int, int]]:
    """``(term, start, end)`` of the words of a text, without outer punctuation, that touch no span."""
    taken = sorted((start, end) for _, start, end in spans)
    k = 0
    for match in WORD.finditer(text):
        term = match[0].strip(PUNCTUATION)
        if not term:
            continue
        start = text.index(term, match.start())
        end = start + len(term)
        while k < len(taken) and taken[k][1] <= start:
            k += 1
        if k == len(taken) or taken[k][0] >= end:
            yield term, start, end


def evidence(text: str, spans: list[tuple[str, int, int]]) -> list[dict]:
    """Each word of a text that touches no span, whether it may be a name or a number, and a hash of the words beside it."""
    words = list(free_words(text, spans))
    beside = [word for word, _, _ in words]
    found: dict[str, dict] = {}
    for k, (term, start, _) in enumerate(words):
        known = found.get(term)
        if known and known["named"]:
            continue
        inside = term[0].isupper() and not SENTENCE_START.match(text[max(start - 20, 0) : start][::-1])
        named = inside or any(c.isdigit() for c in term)
        if known:
            known["named"] = named
        else:
            context = zlib.crc32("\0".join(beside[max(k - 1, 0) : k] + beside[k + 1 : k + 2]).encode("utf-8", "surrogatepass"))
            found[term] = {"term": term, "named": named, "context": context}
    return list(found.values())


FOUND_SCHEMA = (
    "text_hash long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, base string, "
    "entities array<string>, terms array<struct<term:string,named:boolean,context:long>>"
)
FOUND = {f"n_{kind}": pa.int64() for kind in KINDS} | {
    "base_sha256": pa.string(), "base": pa.string(), "entities": pa.list_(pa.string()),
    "terms": pa.list_(pa.struct([("term", pa.string()), ("named", pa.bool_()), ("context", pa.int64())])),
}


def _detected(texts: DataFrame) -> DataFrame:
    """Counts, spans and entities of each row's personal data, and the other words of rows that have some."""

    def detect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text").to_pylist():
                spans = personal_spans(text)
                counts = [sum(s[0] == kind for s in spans) for kind in KINDS]
                base = span_text(spans)
                entities = sorted({f"{kind}:{text[start:end]}" for kind, start, end in spans})
                terms = evidence(text, spans) if spans else []
                rows.append((*counts, hashlib.sha256(base.encode()).hexdigest(), base, entities, terms))
            values = zip(*rows) if rows else [()] * len(FOUND)
            columns = [pa.array(v, kind) for v, kind in zip(values, FOUND.values())]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("text_hash"), *columns], ["id", "text_hash", *FOUND])

    id_type = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(detect, f"id {id_type}, {FOUND_SCHEMA}")


def disclosing_words(texts: DataFrame, found: DataFrame) -> DataFrame:
    """``(term, action)`` for words that disclose an entity, counted over all ``texts``.

    A term in ``n_t`` texts, ``n_et`` of them with the entity, leaves
    ``log2((n_t + UNSEEN) / n_et)`` bits of it. As ``n_et`` is at most the
    number of the entity's texts, frequent terms are never paired with rare
    entities. Entities of the same texts are weighed once.
    """
    personal = stored(
        found.where(F.size("entities") > 0)
        .groupBy("text_hash")
        .agg(F.count("*").alias("copies"), F.first("entities").alias("entities"), F.first("terms").alias("terms"))
    )
    mentions = personal.select("text_hash", "copies", F.explode("entities").alias("entity"))
    same_texts = F.xxhash64(F.count("*"), F.bit_xor(F.xxhash64("text_hash")), F.bit_xor(F.xxhash64("text_hash", F.lit(1))))
    entities = mentions.groupBy("entity").agg(F.sum("copies").alias("n_e"), same_texts.alias("group"))
    groups = stored(mentions.join(entities, "entity").select("text_hash", "group", (F.col("n_e") * 2**NAME_BITS).alias("most")).distinct())
    most = groups.agg(F.max("most")).first()[0] or 0.0

    words = F.transform(F.split("text", r"[\x20\x09-\x0D]+"), lambda w: F.btrim(w, F.lit(PUNCTUATION)))
    counts = texts.select(F.explode(F.array_distinct(words)).alias("term")).groupBy("term").agg(F.count("*").alias("n_t"))
    rare = personal.select("text_hash", "copies", F.inline("terms")).join(counts.where(F.col("n_t") + UNSEEN <= most), "term")
    near = rare.join(groups, "text_hash").where(F.col("n_t") + UNSEEN <= F.col("most"))
    pairs = near.groupBy("group", "term").agg(
        F.sum("copies").alias("n_et"), F.first("n_t").alias("n_t"), F.bool_or("named").alias("named"),
        F.count_distinct("context").alias("contexts"), F.count_distinct("text_hash").alias("texts"),
    )
    bits = F.log2((F.col("n_t") + UNSEEN) / F.col("n_et"))
    # Near copies repeat a word's surroundings but for a few edits.
    elsewhere = (F.col("contexts") > 1) & (F.col("contexts") > SPREAD * F.col("texts"))
    telling = pairs.withColumns({"bits": bits, "elsewhere": elsewhere}).where(
        (F.col("named") & (F.col("bits") <= NAME_BITS)) | (F.col("elsewhere") & (F.col("bits") <= OTHER_BITS))
    )
    terms = telling.groupBy("term").agg(
        F.min("bits").alias("bits"), F.first("n_t").alias("n_t"), F.min(F.when(F.col("elsewhere"), F.col("bits"))).alias("other_bits")
    )
    lower = counts.select(F.col("term").alias("lower"), F.col("n_t").alias("n_lower"))
    written_small = (F.col("term") != F.lower("term")) & (F.coalesce("n_lower", F.lit(0)) > LOWER_SHARE * F.col("n_t"))
    return (
        terms.join(lower, F.lower("term") == F.col("lower"), "left")
        .withColumn("bits", F.when(~written_small, F.col("bits")).when(F.col("other_bits") <= OTHER_BITS, F.col("other_bits")))
        .where("bits is not null")
        .select("term", F.when(F.col("bits") <= REMOVE_BITS, REMOVED).otherwise(GENERALISED).alias("action"))
    )


def _word_filter(words: DataFrame) -> bytes:
    """A bit for the checksum of each term; few other terms have theirs set."""
    bits = 2**16
    while bits < min(WORD_BITS * words.count(), MOST_BITS):
        bits *= 2
    place = F.crc32("term").bitwiseAND(F.lit(bits - 1))
    bit = F.expr("shiftleft(1L, cast(place & 63 as int))")
    blocks = words.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("block")).agg(F.bit_or(bit).alias("set")).toArrow()
    table = np.zeros(bits // 64, dtype="<i8")
    table[blocks["block"].to_numpy()] = blocks["set"].to_numpy()
    return table.tobytes()


def _occurrences(texts: DataFrame, words: DataFrame) -> DataFrame:
    """``(id, text_hash, action, start, end)`` for all places of ``words(term, action)`` in the texts."""
    known = _word_filter(words)
    last = 8 * len(known) - 1

    def maybe(word: bytes) -> int:
        place = zlib.crc32(word) & last
        return known[place >> 3] >> (place & 7) & 1

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        outer = PUNCTUATION.encode()
        for batch in batches:
            rows = []
            for k, text in enumerate(batch.column("text").to_pylist()):
                terms = {w.decode("utf-8", "surrogatepass") for word in set(byte_words(text)) if maybe(w := word.strip(outer))}
                if terms:
                    rows += [(k, *word) for word in free_words(text, personal_spans(text)) if word[0] in terms]
            place, *found = zip(*rows) if rows else [()] * 4
            at = pa.array(place, pa.int64())
            columns = [pa.array(c, t) for c, t in zip(found, (pa.string(), pa.int32(), pa.int32()))]
            kept = [batch.column("id").take(at), batch.column("text_hash").take(at)]
            yield pa.RecordBatch.from_arrays([*kept, *columns], ["id", "text_hash", "term", "start", "end"])

    id_type = texts.schema["id"].dataType.simpleString()
    places = texts.mapInArrow(search, f"id {id_type}, text_hash long, term string, start int, end int")
    return places.join(words, "term").select("id", "text_hash", "action", "start", "end")


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    return docs.select(F.col(id_col).alias("id"), text.alias("text"), F.xxhash64(text).alias("text_hash"))


def _found_and_added(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The personal data of each row, and each text's further spans ``(id, text_hash, added)``."""
    found = stored(_detected(texts))
    words = stored_table(disclosing_words(texts, found))
    span = F.struct("action", "start", "end")
    added = _occurrences(texts, words).groupBy("id", "text_hash").agg(F.sort_array(F.collect_set(span)).alias("added"))
    return found, added


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data of every row: counts by kind, a digest of its spans, and all spans with the disclosing words.

    Returns ``(id_col, n_email, n_ip, n_card, n_phone, base_sha256, spans)``.
    Spans are ``kind:start:end`` in code points, comma-joined by kind and
    start. An empty or NULL text has none. Repeated rows are returned as often
    as they occur, further columns are ignored, and an empty table gives an
    empty result.
    """
    found, added = _found_and_added(_texts(docs, id_col, text_col))
    found, added = found.drop("entities", "terms").alias("found"), added.alias("added_spans")
    same = F.col("found.id").eqNullSafe(F.col("added_spans.id")) & (F.col("found.text_hash") == F.col("added_spans.text_hash"))
    more = F.transform("added", lambda s: F.concat_ws(":", s["action"], s["start"], s["end"]))
    spans = F.concat_ws(",", F.nullif("base", F.lit("")), F.array_join(more, ","))
    return found.join(added, same, "left").select(
        F.col("found.id").alias(id_col), "n_email", "n_ip", "n_card", "n_phone", "base_sha256", spans.alias("spans")
    )


def sanitised(text: str, added: list[tuple[str, int, int]]) -> str:
    """The text with personal data and disclosing words replaced by their class, or removed."""
    spans = sorted([*personal_spans(text), *added], key=lambda s: (s[1], ORDER[s[0]]))
    parts, done = [], 0
    for kind, start, end in spans:
        if start >= done:
            parts += [text[done:start], "" if kind == REMOVED else _class_of(kind, text[start:end])]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def _class_of(kind: str, found: str) -> str:
    if kind != GENERALISED:
        return f"[{kind.upper()}]"
    return "[NUMBER]" if found.isdigit() else "[NAME]" if found[:1].isupper() else "[WORD]"


def sanitise_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with personal data and disclosing words taken out of ``text_col``.

    All columns and rows stay; a NULL text stays NULL. Disclosing words go from
    every text, also from those without personal data.
    """
    texts = _texts(docs, id_col, text_col)
    _, added = _found_and_added(texts)
    spans = stored_table(added.select("id", "text_hash", F.col("added.action"), F.col("added.start"), F.col("added.end")))

    @F.pandas_udf("string")
    def clean(text: pd.Series, action: pd.Series, start: pd.Series, end: pd.Series) -> pd.Series:
        rows = zip(text, action, start, end)
        return pd.Series([None if t is None else sanitised(t, [] if a is None else list(zip(a, s, e))) for t, a, s, e in rows], dtype=object)

    text = F.col(f"docs.{text_col}")
    same = F.col(f"docs.{id_col}").eqNullSafe(F.col("spans.id")) & (F.xxhash64(F.coalesce(text, F.lit(""))) == F.col("spans.text_hash"))
    cleaned = clean(text, "spans.action", "spans.start", "spans.end").alias(text_col)
    kept = [cleaned if c == text_col else F.col(f"docs.`{c}`") for c in docs.columns]
    return docs.alias("docs").join(spans.alias("spans"), same, "left").select(kept)


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data and disclosing words of every stored document."""
    return find_personal_data(read_table(spark, base_dir, "documents"))
