"""The corpus operators on small rows made here, checked against plain computations and with odd rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re

import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F

from tickerframe.llm import (
    article, chunks, licences, mixing, pieces, privacy, quality_classifier, quality_rules, sharding,
)

SCHEMA = "doc_id long, text string, source string, fingerprint string, size int, kept string"
WORDS = "river stone walks under bright morning while seven quiet boats drift past old mill gardens and nobody speaks".split()


def prose(draw: random.Random, words: int) -> str:
    return " ".join(draw.choice(WORDS) + draw.choice("abcdefgh") for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Made-up documents: prose, near and exact copies, odd and long ones, NULL and empty."""
    draw = random.Random(3)
    found: list[str | None] = [prose(draw, draw.randint(60, 400)) for _ in range(60)]
    found += [found[0]] * 5 + [found[1] + " end"] * 2 + [found[2].replace("river", "River")]
    return [*found, None, "", "   ", "one", "x" * 20_000, prose(draw, 30_000), "é 漢字 😀\n\n\tz"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The documents with further columns whose names clash with results."""
    rows = [(i, t, (None, "a", "b", "c")[i % 4], "own", 7, "no") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)
FILTERS = {"licences", "without near copies", "kept", "mixed"}


def simhash_by_definition(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_by_comparison(prints: dict[int, int]) -> dict[int, int]:
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3 and group[b] < group[a]:
                    group[a], changed = group[b], True
    return group


def test_rule_measures_and_verdicts(spark):
    draw = random.Random(1)
    good = prose(draw, 80)
    rows = [(1, good), (2, "a b c d a b c x"), (3, good + " ###" * 9), (4, "same line\n" * 3 + good), (5, None), (6, "go on " * 40)]
    found = {r.doc_id: r for r in quality_rules.judge_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[2].n_repeat_words == 6 and found[2].word_chars == 8 and found[2].base_failed
    assert found[4].n_dup_lines == 2 and found[3].n_symbols == 27
    assert {i for i, r in found.items() if r.kept} == {1, 4}
    assert {r.doc_id for r in quality_rules.keep_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()} == {1, 4}
    assert found[6].base_failed and not found[3].base_failed and found[5].n_words == 0


def test_rules_run_by_rejections_per_second(spark):
    texts = spark.range(200).select("id", F.lit("word " * 60).alias("text"))
    slow = quality_rules.Rule("slow", lambda text, m: sum(range(20_000)) > 0)
    never = quality_rules.Rule("never", lambda text, m: False)
    quick = quality_rules.Rule("quick", lambda text, m: True)
    assert [r.name for r in quality_rules.order_rules(texts, (slow, never, quick))] == ["quick", "slow", "never"]


# Personal data below is made up for the tests.
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def test_personal_spans_match_the_plain_patterns():
    draw = random.Random(4)
    valid = {"ip": privacy._is_ip, "card": privacy._is_card, "phone": privacy._is_phone, "email": lambda found: True}
    samples = ["".join(draw.choice("a1@.-+ (b29_%") for _ in range(draw.randint(0, 40))) for _ in range(5000)]
    samples += ["0" * 5000 + ".1.1.1", "4111 1111-1111 1111, 4111111111111112, a.b@c-d.org@x.y +49 (30) 1234-567 1.2.3.4.5.6.7.8 300.1.1.1", "a" * 99_999]
    for text in samples:
        plain = [(k, *m.span()) for k, p in PLAIN.items() for m in re.finditer(p, text) if valid[k](m[0])]
        assert privacy.personal_spans(text) == plain


def test_words_that_only_stand_beside_an_entity_are_taken_out(spark):
    draw = random.Random(6)
    rows = [(i, f"{prose(draw, 9)} write to Xavierus at x9@mail.example now {prose(draw, 9)}") for i in range(5)]
    rows += [(i, f"{prose(draw, 20)} write to someone at noon now") for i in range(5, 200)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in privacy.find_personal_data(table).collect()}
    start = rows[0][1].index("Xavierus")
    base = f"email:{rows[0][1].index('x9@')}:{rows[0][1].index(' now')}"
    assert found[0].spans == f"{base},revealing:{start}:{start + 8}"
    assert found[0].base_sha256 == hashlib.sha256(base.encode()).hexdigest() and found[9].spans == ""
    clean = {r.doc_id: r.text for r in privacy.sanitise_documents(table).collect()}
    assert "Xavierus" not in clean[0] and " write to  at [EMAIL] now " in clean[0] and clean[9] == rows[9][1]


def test_words_of_an_entity_in_one_document_are_taken_out(spark):
    draw = random.Random(7)
    rows = [(i, f"{prose(draw, 20)} write to someone at noon now") for i in range(2000)]
    # Made-up names and addresses.
    rows[3] = (3, "write to Xavierus at x9@mail.example now")
    rows[4], rows[5] = ((i, "write to Yolandor at y9@mail.example now") for i in (4, 5))
    clean = [r.text for r in privacy.sanitise_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    assert not [t for t in clean if "Xavierus" in t or "Yolandor" in t]
    assert "write to [NAME] at [EMAIL] now" in clean and rows[9][1] in clean


def test_disclosing_words_go_wherever_they_stand(spark):
    draw = random.Random(9)
    rows = [(i, f"{prose(draw, 20)} write to someone at noon now") for i in range(2000)]
    # Made-up names and addresses.
    rows[3] = (3, f"About Xavierus. {prose(draw, 40)} x9@mail.example")
    rows[4] = (4, f"{prose(draw, 40)} Xavierus, again")
    rows[5] = (None, "Xavierus")
    found = {r.doc_id: r.spans for r in privacy.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert "related:6:14" in found[3] and found[None] == "related:0:8" and found[9] == ""
    start = rows[4][1].index("Xavierus")
    assert f"related:{start}:{start + 8}" in found[4]


def disclosing_by_definition(texts: list[str]) -> dict[str, str]:
    """Words that disclose an entity, each entity compared with all words of all texts."""
    split = [{w.strip(privacy.PUNCTUATION) for w in re.findall(r"[^\x20\x09-\x0D]+", t)} for t in texts]
    spans = [privacy.personal_spans(t) for t in texts]
    least: dict[str, float] = {}
    for entity in {(k, t[a:b]) for t, found in zip(texts, spans) for k, a, b in found}:
        own = [i for i, t in enumerate(texts) if entity in {(k, t[a:b]) for k, a, b in spans[i]}]
        known = {i: {e["term"]: e for e in privacy.evidence(texts[i], spans[i])} for i in own}
        for term in {t for words in known.values() for t in words}:
            beside = [known[i][term] for i in own if term in known[i]]
            bits = math.log2((sum(term in words for words in split) + 1) / len(beside))
            small = sum(term.lower() in words for words in split) if term != term.lower() else 0
            named = any(e["named"] for e in beside) and small <= 0.1 * sum(term in words for words in split)
            contexts = {texts[i]: known[i][term]["context"] for i in own if term in known[i]}
            elsewhere = len(set(contexts.values())) > max(1, len(contexts) / 2)
            if named and bits <= 2 or elsewhere and bits <= 1:
                least[term] = min(bits, least.get(term, 9))
    return {term: "revealing" if bits <= 0.5 else "related" for term, bits in least.items()}


def test_near_copies_with_an_address_keep_their_words(spark):
    draw = random.Random(15)
    words = [f"{draw.choice(WORDS)}{k}x".translate(str.maketrans("0123456789", "abcdefghij")) for k in range(200)]
    rows = []
    for i in range(60):
        edited = [draw.choice(WORDS) if draw.random() < 0.05 else w for w in words]
        rows.append((i, " ".join([*edited, "near@copies.example"])))
    rows += [(i, " ".join(draw.choices(WORDS, k=40))) for i in range(60, 400)]
    found = privacy.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sum(r.spans.count("re") for r in found) == 0


def test_disclosing_words_match_the_definition(spark):
    # Made-up names, numbers and addresses.
    draw = random.Random(13)
    names = ["Xavierus", "Yolandor", "Zenobiax", "A-7781", "hotline", "Table", "4711"]
    lines = ["{0} asks {1} at {2} now.", "{1} is here, {2}", "write ({1}) to {0}: {2}", "Table is set. {0} eats", "on the table {1} lay", "the {0} office"]
    texts = []
    for _ in range(300):
        line = draw.choice(lines).format(draw.choice(names), draw.choice(names), f"{draw.choice('abcdefghijk')}@mail.example")
        texts.append(f"{prose(draw, 6)} {line} {prose(draw, 6)}")
    texts += [f"only {name} knows {k}@rare.example today" for k, name in enumerate(["Ursulina", "Vladimira", "table", "Quentinus"])] * 2
    texts += ["Ursulina again", "see vladimira", "meet Quentinus", "meet Quentinus there", "and ask quentinus"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    expected = disclosing_by_definition(texts)
    assert {"Ursulina", "A-7781"} & expected.keys() and "Vladimira" not in expected
    for row in privacy.find_personal_data(table).collect():
        text = texts[row.doc_id]
        base = privacy.personal_spans(text)
        added = sorted((expected[w], a, b) for w, a, b in privacy.free_words(text, base) if w in expected)
        assert row.spans == privacy.span_text([*base, *added])


def test_mix_meets_targets(spark):
    draw = random.Random(8)
    rows = [(i, " ".join("w" * draw.randint(1, 90)), "aab"[i % 3] if i % 7 else None) for i in range(3000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mix_documents(table, group_rows=400).toPandas()
    assert (found.taken <= 3 * found["size"]).all() and len(found) == 3000
    totals = found.groupby("source_size").agg(target=("target", "first"), taken=("taken", "sum"))
    assert ((totals.taken - totals.target).abs() < 0.02 * totals.target).all()
    assert math.isclose(totals.target.sum(), found["size"].sum())
    again = mixing.mix_documents(table.repartition(5), group_rows=400).toPandas()
    assert dict(zip(found.doc_id, found.taken)) == dict(zip(again.doc_id, again.taken))


def test_mixed_rows_keep_columns_of_any_name(spark):
    rows = [(i, "w " * (i % 9 + 1), "ab"[i % 2], 5, 6, 7) for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, mix_copies int, copies int, id int")
    copies = {r.doc_id: r.copies for r in mixing.mix_documents(table).collect()}
    found = mixing.mixed_documents(table)
    assert found.columns == table.columns
    expected = [row for row in rows for _ in range(copies[row[0]])]
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_long_documents_do_not_take_a_source_off_its_target(spark):
    draw = random.Random(10)
    sizes = [("a", 5000)] + [("a", draw.randint(1, 90)) for _ in range(3000)]
    sizes += [("b", 3000)] + [("b", draw.randint(1, 90)) for _ in range(300)] + [("c", 7000)] + [("c", draw.randint(1, 90)) for _ in range(2000)]
    rows = [(i, "w " * n, source) for i, (source, n) in enumerate(sizes)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mix_documents(table, weights=(5, 1, 4), group_rows=400).toPandas()
    totals = found.groupby("source_size").agg(target=("target", "first"), taken=("taken", "sum"))
    assert len(found) == len(rows) and ((totals.taken - totals.target).abs() < 1).all(), totals


def test_targets_stop_at_three_times_a_source(spark):
    rows = [("a", 1000), ("b", 10), (None, 190)]
    found = mixing.source_targets(spark.createDataFrame(rows, "source string, size long"))
    target = {r.source: r.target for r in found.collect()}
    # Shares by weight 1, 2, 3: b stops at 30 and the last at 570, so a takes the rest.
    assert target == {"a": pytest.approx(600), "b": 30.0, None: 570.0}


def test_tokens_equal_the_library_encoder(docs, texts):
    library = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())
    found = {r.doc_id: r for r in pieces.tokenise_documents(docs, pieces.default_model()).collect()}
    for i, text in enumerate(texts):
        assert found[i].token_ids == library.encode(text or "") and found[i].n_tokens == len(found[i].token_ids)
        assert found[i].decoded_equal
    words, draw = pieces.Vocabulary.load(pieces.default_model()), random.Random(9)
    odd = ["".join(draw.choice(["the", "ing", "  ", "s", "00", "\n", "==", " for", "ß", "漢", "\0"]) for _ in range(20)) for _ in range(500)]
    ids, counts = pieces.Encoder(words).encode(odd)
    assert ids.tolist() == [i for encoded in library.encode(odd) for i in encoded] and counts.sum() == len(ids)


@pytest.mark.parametrize("parts", ["a", "ACGT", "abcdefghijklmnopqrstuvwxyz", ["tion", "ing", "pre", "ß", "漢", "=="]])
def test_texts_without_spaces_equal_the_library_encoder(parts):
    library = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())
    draw = random.Random(10)
    long = "".join(draw.choice(parts) for _ in range(100_000))
    texts = [long, "a few words", None, long[:70_000] + " end", long[5:40]]
    ids, counts = pieces.Encoder(pieces.Vocabulary.load(pieces.default_model())).encode(texts)
    wanted = [library.encode(text or "") for text in texts]
    assert ids.tolist() == [i for encoded in wanted for i in encoded]
    assert counts.tolist() == [len(encoded) for encoded in wanted]


def test_shards_are_even_and_slots_gapless(docs, spark, monkeypatch):
    monkeypatch.setattr(sharding, "RANGE_ROWS", 200)
    draw = random.Random(2)
    rows = [(i, "copy " * 20 if i % 3 == 0 else prose(draw, draw.randint(1, 80))) for i in range(3000)]
    found = sharding.shard_documents(spark.createDataFrame(rows, "doc_id long, text string")).toPandas()
    size = found.groupby("shard")["size"].sum()
    assert len(found) == 3000 and size.max() - size.min() < 0.02 * size.mean()
    for _, shard in found.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))
    few = sharding.shard_documents(docs).toPandas()
    assert few["size"].sum() == docs.select(F.sum(F.octet_length(F.coalesce("text", F.lit(""))) + 1)).first()[0]


def test_ranges_of_empty_texts_are_cut_by_rows(spark, monkeypatch):
    monkeypatch.setattr(sharding, "RANGE_ROWS", 200)
    draw = random.Random(11)
    rows = [(i, None if i % 3 == 0 else prose(draw, 30)) for i in range(3000)]
    sized = sharding._sized(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id", "text")
    _, filled = sharding._cut_ranges(sized, sized.agg(F.sum("size")).first()[0], 3000)
    assert sum(r.n for r in filled) == 3000 and max(r.n for r in filled) <= 2 * 200


@pytest.mark.parametrize("header", ["", "The same long header of every document in this source. " * 40])
def test_classifier_tells_held_out_texts_apart(spark, header):
    draw = random.Random(5)
    good = [header + prose(draw, 100) for _ in range(80)]
    bad = [header + " ".join("".join(draw.choice("#$%xyz") for _ in range(6)) for _ in range(100)) for _ in range(80)]
    rows = [(i, t, int(i < 60), 7) for i, t in enumerate([*good[:60], *bad[:60]])] + [(500, None, 1, 7), (501, "", 0, 7), (None, "", 1, 7)]
    # Further columns with names that the operator might use itself.
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int, pick int")
    model = quality_classifier.fit_classifier(table.drop("quality").withColumn("half", F.lit(1)), table.select("doc_id", "quality"))
    scores = model.scores([*good[60:], *bad[60:], ""])
    assert (scores[:20] > 0.5).all() and (scores[20:40] < 0.5).all() and 0 <= scores[40] <= 1


def test_classifier_without_labels_gives_the_share_of_good_documents(spark, docs):
    labels = spark.createDataFrame([(1, 1), (2, 1), (3, 1), (4, None)], "doc_id long, quality int")
    assert quality_classifier.fit_classifier(docs, labels).scores(["any"])[0] == pytest.approx(3.5 / 4)
    assert quality_classifier.fit_classifier(docs, labels.where("false")).scores([""])[0] == 0.5


def test_passages_come_from_all_over_a_text(spark):
    text = "".join(chr(0x4E00 + k) for k in range(10_000))
    rows = spark.createDataFrame([(i, text) for i in range(50)], "id long, text string")
    found = rows.select(quality_classifier._passages(F.col("text"), F.col("id"), 512).alias("p")).collect()
    assert all(len(p) == 128 and p in text for r in found for p in r.p.split("\n"))
    quarters = [ord(p[0]) - 0x4E00 for r in found for p in r.p.split("\n")]
    assert all(abs(sum(q // 2500 == k for q in quarters) - 50) <= 5 for k in range(4))


def test_edited_texts_keep_most_of_their_chunks(docs, texts):
    found = {r.doc_id: r for r in chunks.compare_edited(docs).collect()}
    plain = [t or "" for t in texts]
    for i, text in enumerate(plain):
        cut, after = len(text) // 4, plain[(i + 1) % len(plain)]
        edited = text[: len(text) - cut] + after[:cut]
        assert found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and found[i].n_chars == len(text)
    assert found[0].fingerprint == found[60].fingerprint and found[60].near_next == 1.0
    assert all(found[i].near_edited > 0.5 > found[i].near_next for i in range(59))
    shifted = chunks.chunk_lengths("inserted " + plain[0])
    assert chunks.containment(chunks.chunk_lengths(plain[0]), shifted) > 0.8


def test_articles_without_the_rest_of_the_page():
    long = "A sentence that is long enough to be told from a menu, with a link and more words. " * 2
    page = f"""<html><head><title>t</title><style>p</style></head><body class="has-sidebar"><header><h1>Site</h1></header>
    <nav><a href="/">Home</a></nav><div class="cookie-notice">We use cookies</div>{{}}<h2>Fish &amp;
    chips</h2><p>{long}<br>And so on<p>Short.<script>var a = "</p>";</script><div class="ad">Buy</div><p>End.</p>{{}}
    <section id="comments"><p>{long}</p></section><form>Search</form><aside>{long}</aside><footer>&copy;</footer></body></html>"""
    expected = f"Fish & chips\n\n{long}And so on\n\nShort.\n\nEnd."
    assert article.main_text(page.format("<article>", "</article>")) == expected
    assert article.main_text(page.format("<div>", "</div>")) == expected
    assert article.main_text("") == article.main_text("<nav>Home</nav>") == ""


@pytest.mark.parametrize("page", [
    "<html><head><title>t</title><meta charset=utf-8><body><p>{0}<p>{0}</body></html>",
    "<head><title>t</title><script>var a;</script><p>{0}<p>{0}",
    "<head><title>t</title>{0}<p>{0}",
    "<body><p>{0}<p class=promo>Buy <b>now<p>{0}",
    "<body><p>{0}<div><p class=promo>Buy now</div>{0}",
    "<body><ul><li>{0}<li class=share>Share<ul><li>here<li>there</ul><li>{0}</ul>",
    "<body><p>{0}<ul><li class=share><p>Share</ul>{0}",
    "<body><table><tr><td>{0}<tr><td class=ad>Buy<tr><td>{0}</table>",
])
def test_left_out_parts_end_without_end_tags(page):
    long = "A sentence that is long enough to be told from a menu, with more words than one has. " * 2
    assert article.main_text(page.format(long)) == f"{long.strip()}\n\n{long.strip()}"


LONG = "A sentence that is long enough to be told from a menu, with more words than one has. " * 2
STORY = f"<h1>Fish</h1><p>{LONG}</p><p>Short.</p><p>{LONG}</p>"
STORY_TEXT = "\n\n".join(["Fish", LONG.strip(), "Short.", LONG.strip()])


@pytest.mark.parametrize("page", [
    "<body><form id=aspnet><div class=menu><ul><li><a href=/>Home</a></ul></div>{0}<footer>Imprint</footer></form></body>",
    "<body class=page><div class='sidebar-right wide'><nav>Home</nav><div>{0}</div></div></body>",
    "<body><div class=nav-fixed>{0}</div><footer>Imprint and some more words</footer></body>",
    "<body><div>{0}</div><article><p>Read this next, it is short</p></article></body>",
    "<body><div style='display: none'>{0}</div></body>",
    "<body><div>Buy boats now</div><div>{0}</div><div>All about boats since 1950</div></body>",
    "<body><ul><li><a>Home</a><li><a>Boats</a><li><a>Fish</a></ul>{0}<ul><li><a>Up</a><li><a>Next</a></ul></body>",
    "<body><article>{0}</article><section id=comments>" + f"<p>{LONG}</p>" * 9 + "</section></body>",
])
def test_articles_are_found_whatever_the_page_calls_them(page):
    assert article.main_text(page.format(STORY)) == STORY_TEXT


def test_linked_headlines_and_named_parts_of_an_article_stay():
    page = f"<body><h1><a href=/a>A linked headline</a></h1><p>{LONG}</p><p>{LONG}</p><p><a href=/b>A linked end</a></p></body>"
    assert article.main_text(page) == f"A linked headline\n\n{LONG.strip()}\n\n{LONG.strip()}\n\nA linked end"
    page = f"<article><h2 id=share-prices>Prices</h2><p>{LONG}</p><section id=search-engines><p>Engines.</p></section><p>{LONG}</p></article>"
    assert article.main_text(page) == f"Prices\n\n{LONG.strip()}\n\nEngines.\n\n{LONG.strip()}"


def test_surge_and_dive_points_match_the_definition():
    draw = random.Random(14)
    for _ in range(3000):
        lengths = [draw.choice([0, 0, 0, 1, 9, 30, 100]) for _ in range(draw.randint(0, 25))]
        sums = [sum(lengths[i : i + article.WINDOW]) for i in range(len(lengths))]
        runs, run = [], []
        for i, full in enumerate([*sums, 0]):
            if full:
                run.append(i)
            else:
                runs, run = runs + [run] * bool(run), []
        least = min(article.SURGE, max(sums, default=0) / 2)
        surging = [r for r in runs if max(sums[i] for i in r) >= least]
        begin, end = article.surge_and_dive(lengths)
        if not surging:
            assert begin == end
        else:
            assert begin == next(i for i in surging[0] if lengths[i]) and end == surging[-1][-1] + 1


def test_deep_and_broken_pages_end_soon():
    assert article.main_text("<div>" * 50_000 + LONG + "</p>" * 50_000) == LONG.strip()
    assert article.main_text("<p>" * 50_000 + LONG + "</div></li>" * 50_000) == LONG.strip()


def test_licences_by_similarity():
    finder = licences.LicenceFinder()
    text = "Intro about boats.\n" + licences.MIT.replace("any person", "anyone") + "\nReleased under the MIT license!\nmore text here"
    assert [(name, d < 1) for name, d, _, _ in finder.find(text)] == [("MIT", True), ("MIT", False)]
    _, _, start, end = finder.find(text)[1]
    assert text[start:end] == "Released under the MIT license!"
    assert finder.find("We walk along the river under the bridge.") == finder.find("") == []


def test_whole_licences_and_file_headers():
    finder = licences.LicenceFinder()
    for licence in licences.WHOLE:
        text = f"Intro about boats.\n\n{licences.whole_text(licence)}\n\nMore about boats."
        assert [m[0] for m in finder.find(text)] == [licence]
    for licence, named in licences.GNU.items():
        header = licences.GNU_HEADER.format(*named).replace("This program", "This library").replace("\n", "\n# ")
        assert [m[0] for m in finder.find(header + "\nimport boats")] == [licence]


def test_licences_within_a_line():
    finder = licences.LicenceFinder()
    flat = " ".join(licences.MIT.split())
    for name, notice in (("all rights reserved", "All rights reserved."), ("MIT", "Released under the MIT License."), ("MIT", flat)):
        text = f"Copyright 2020 Acme. {notice} We walk along the river under the bridge. " + "More about boats. " * 50
        [(found, alike, start, end)] = finder.find(text)
        assert (found, alike, text[start:end]) == (name, 1, notice)
    assert [m[0] for m in finder.find(f"{flat[:300]} {flat} {flat} {flat[-300:]}")] == ["MIT", "MIT"]


def test_pipeline_stages_keep_the_columns_of_documents(spark):
    import corpus_pipeline

    base = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(os.path.join(base, "documents.parquet"))
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored_table(stage(spark, docs, base))
        assert docs.columns == columns and docs.count() > 0
    assert not re.search(PLAIN["email"], " ".join(r.text for r in docs.select("text").collect()))
