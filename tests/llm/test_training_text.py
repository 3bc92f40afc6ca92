"""The training-text operators on small invented documents, against brute force where there is one."""

import itertools
import os
import random
import re
import textwrap
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from crease.llm import (
    components, fingerprints, html_text, language, licenses, line_rules, mixing, near_duplicates, packing, quality, sharding, skew,
)

SCHEMA = "doc_id long, text string, lang string, source string"
SYLLABLES = {"en": "the ing er on th an wh ly".split(), "fr": "eau oi les é ai que tion".split()}


def prose(numbers, lang="en", words=60):
    parts = SYLLABLES[lang]
    return " ".join("".join(numbers.choices(parts, k=numbers.randint(1, 4))) for _ in range(words)).capitalize() + "."


@pytest.fixture(scope="module")
def rows():
    """Invented documents: prose, copies, near copies, a long text, null, empty and wordless texts, a repeated row."""
    numbers = random.Random(4)
    texts = [prose(numbers, lang) for lang in ("en", "fr") for _ in range(12)]
    texts += [texts[0], texts[0].replace(" ", "  "), texts[1] + " Thing.", texts[1] + " More thing."]
    texts += ["Word " * 6000, None, "", " \n", "!?", "One two", "one two", "REİSİ.", "An end <|endoftext|> within."]
    out = [(i, t, "fr" if 12 <= i < 24 else "en", None if i == 3 else f"s{min(i, 20) // 5}") for i, t in enumerate(texts)]
    return [*out, out[2]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_packing_matches_the_tokenizer_and_fills_sequences(docs, rows, empty):
    from tokenizers import Tokenizer

    path = packing.tokenizer_path()
    got = packing.pack(packing.token_pieces(docs.withColumn("sequence_id", F.lit("x")), path, 256), 256).collect()
    tokenizer = Tokenizer.from_file(path)
    texts = {r[0]: r[1] or "" for r in rows}
    whole = {}
    for r in sorted(got, key=lambda r: (r.doc_id, r.start)):
        assert r.length == len(r.ids) <= 256 and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        whole.setdefault(r.doc_id, {})[r.start] = r.ids
    for doc, parts in whole.items():
        ids = [i for start in sorted(parts) for i in parts[start]]
        assert ids == tokenizer.encode(texts[doc], add_special_tokens=False).ids + [0]
    places = {}
    for r in got:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for own in places.values():
        assert [o for o, _ in sorted(own)] == [0, *itertools.accumulate(n for _, n in sorted(own))][:-1]
    assert len(got) == sum(len(p) for p in whole.values()) + 1  # the repeated row is packed twice
    assert packing.pack(packing.token_pieces(empty, path)).count() == 0


def test_words_have_the_ids_of_the_whole_text():
    from tokenizers import Tokenizer

    with open(packing.tokenizer_path(), encoding="utf-8") as f:
        definition = f.read()
    texts = ["REİSİ.", "Reis. REİS, İ!", "An end <|endoftext|> and more<|endoftext|>.", "<|startoftext|>It's\nfine..."]
    got = [np.frombuffer(ids, "<u4").tolist() for ids in packing.WordTokenizer(definition).encode(texts)]
    assert got == [Tokenizer.from_str(definition).encode(t, add_special_tokens=False).ids for t in texts]


def test_latin_words_need_only_the_model():
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(packing.tokenizer_path())
    latin = "".join(filter(str.isalpha, map(chr, range(0x250)))).replace("İ", "")
    texts = ["Élan GROẞ. straße, cœur", " ".join(latin), latin, latin[::-1], "ΟΔΟΣ. Слово, e\u0301t\u0331 \u212aelvin 漢字 İ"]
    with open(packing.tokenizer_path(), encoding="utf-8") as f:
        words = packing.WordTokenizer(f.read())
    got = [np.frombuffer(ids, "<u4").tolist() for ids in words.encode(texts)]
    assert got == [whole.encode(t, add_special_tokens=False).ids for t in texts]

    words.known.tokenizer = None  # only the model is left
    assert np.frombuffer(words.encode(["Cœurs élancés"])[0], "<u4").tolist() == whole.encode("Cœurs élancés").ids


def test_tasks_of_a_worker_share_the_words_they_learned():
    with open(packing.tokenizer_path(), encoding="utf-8") as f:
        definition = f.read()
    packing.word_tokenizer(definition).encode(["some uncommonly longish words"])
    assert "uncommonly" in packing.word_tokenizer("".join([definition[:9], definition[9:]])).known


def test_a_full_cache_of_words_keeps_the_first(monkeypatch):
    with open(packing.tokenizer_path(), encoding="utf-8") as f:
        tokenizer = packing.WordTokenizer(f.read())
    monkeypatch.setattr(packing, "CACHED_WORDS", 20)
    monkeypatch.setattr(packing, "KEPT_WORDS", 10)
    first = tokenizer.encode(["often used"])
    for i in range(10):
        tokenizer.encode([" ".join(f"w{i}x{j}" for j in range(8))])
        assert len(tokenizer.known) <= 20 + 8
    assert {"often", "used"} <= tokenizer.known.keys()
    assert tokenizer.encode(["often used"]) == first


def test_open_sequences_are_bounded_and_the_fullest_closes():
    bins = packing.OpenSequences(10, 2, 0)
    assert [bins.place(n) for n in (6, 7, 8, 4, 3)] == [(0, 0), (1, 0), (2, 0), (0, 6), (3, 0)]
    assert bins.count == 2


def test_near_duplicates_finds_every_link(docs, rows, empty):
    def shingles(text):
        words = re.findall(r"\w+", (text or "").lower())
        return {tuple(words)} if 0 < len(words) < 5 else set(zip(*(words[i:] for i in range(5))))

    sets = [shingles(r[1]) for r in rows]
    links = [0] * len(rows)
    for i, j in itertools.combinations(range(len(rows)), 2):
        if sets[i] and sets[j] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
            links[i] += 1
            links[j] += 1
    got = near_duplicates.near_duplicates(docs).collect()
    assert sorted((r.doc_id, r.n_links) for r in got) == sorted((r[0], n) for r, n in zip(rows, links))
    groups = {r.doc_id: r.class_id for r in got}
    assert groups[24] == groups[25] == 0 and groups[26] == groups[27] == 1 and groups[34] == 33 and groups[29] == 29
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 400)
    numbers = random.Random(9)
    words = prose(numbers, words=100).split()
    texts = []
    for _ in range(40):
        own = list(words)
        for _ in range(numbers.randint(0, 4)):
            own[numbers.randrange(100)] = "changed"
        texts.append(" ".join(own))
    sets = [near_duplicates.Shingles(5).of(t) for t in texts]
    linked = near_duplicates.similar(sets, sets, 0.8)
    np.fill_diagonal(linked, False)
    want = linked.sum(axis=1)
    got = near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.n_links for r in got.collect()} == dict(enumerate(want.tolist()))


def test_bands_reach_the_wanted_recall():
    bands, rows = near_duplicates.choose_bands(0.8, 0.995, 256)
    assert bands * rows <= 256 and 1 - (1 - 0.8**rows) ** bands >= 0.995
    with pytest.raises(ValueError):
        near_duplicates.choose_bands(0.1, 0.999999, 4)


def test_components_of_a_long_path(spark):
    edges = [(i, i + 1) for i in range(30)] + [(50, 40), (60, 60), (None, 7)]
    got = components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert dict(got) == {**dict.fromkeys(range(31), 0), 40: 40, 50: 40, 60: 60}


def test_fingerprints_tell_equality_and_place_edits(spark):
    texts = ["One.\nTwo.\n\nThree.", "One.\nTwo.\n\nThree.", "One.\nZwei.\n\nThree.", None, "", "One.\nTwo.\nThree."]
    marked = spark.createDataFrame(list(enumerate(texts)), "i int, text string").withColumn("spans", F.lit(1))
    roots = [r.fingerprint for r in fingerprints.fingerprints(marked).orderBy("i").collect()]
    assert roots[0] == roots[1] and roots[3] == roots[4] and len(set(roots)) == 4
    trees = [fingerprints.merkle_tree(F.lit(texts[i])) for i in (0, 2)]
    edited, same = spark.range(1).select(
        fingerprints.edited_paragraphs(*trees), fingerprints.likeness(*map(fingerprints.tree_spans, trees))
    ).first()
    assert [tuple(e) for e in edited] == [(0, 1)] and same == pytest.approx(2 / 3)


def test_mixing_meets_weights_and_loses_no_document(docs, rows, empty):
    got = mixing.mix(docs.withColumn("epoch", F.lit("x")), entropy=None, max_repeats=3.0, tokens=F.lit(10)).collect()
    uses = {}
    for r in got:
        uses.setdefault(r.source, []).append(r.doc_id)
        assert 0 <= r.position <= 1
    assert {r.doc_id for r in got} == {r[0] for r in rows}
    total = len(got)
    for r in got:
        assert abs(len(uses[r.source]) - r.weight * total) <= 1.5
    assert max(len(u) / len(set(u)) for u in uses.values()) <= 3.5
    few = mixing.mix(docs, budget=100, tokens=F.lit(10)).count()
    assert 5 <= few <= 15
    assert mixing.mix(empty).count() == 0


def test_small_sources_repeat_up_to_the_limit(spark):
    sources = ["large"] * 400 + ["middle"] * 80 + ["small"] * 40
    known = spark.createDataFrame([(i, "text", s) for i, s in enumerate(sources)], "doc_id long, text string, source string")
    got = mixing.mix(known, entropy=None, max_repeats=1.5, tokens=F.lit(10)).groupBy("source").count().collect()
    uses = {r.source: r["count"] / sources.count(r.source) for r in got}
    assert uses["large"] == 1 and 1 < uses["middle"] < uses["small"] == pytest.approx(1.5, abs=1 / 40)


def test_mixing_exponent_meets_the_entropy(spark):
    tokens = [1000, 100, 10, 10]
    exponent = mixing.mixing_exponent(spark.createDataFrame([(t,) for t in tokens], "tokens long"), entropy=0.8)
    part = np.array(tokens, float) ** exponent
    part /= part.sum()
    assert -(part * np.log(part)).sum() / np.log(4) == pytest.approx(0.8, abs=1e-4)


def test_shards_are_even_and_gapless(spark, docs, empty):
    sizes = spark.range(3000).select(F.col("id").alias("doc_id"), (F.col("id") % 97 + 1).alias("size"), F.lit(1).alias("slot"))
    # A third of the records belong to one group.
    group = F.when(F.col("doc_id") < 1000, F.lit(0)).otherwise(F.col("doc_id"))
    got = sharding.shard(sizes, 7, group=group).toPandas()
    sums = got.groupby("shard")["size"].sum()
    assert len(sums) == 7 and (sums - sums.mean()).abs().max() <= 97
    assert all(sorted(s) == list(range(len(s))) for _, s in got.groupby("shard").slot)
    assert sharding.shard(docs.withColumn("size", F.length("text")), 40).count() == docs.count()
    assert sharding.shard(empty.withColumn("size", F.lit(1)), 3).count() == 0


def test_repeated_words_match_brute_force():
    numbers = random.Random(1)
    for _ in range(200):
        words = numbers.choices("ab", k=numbers.randint(0, 30))
        places = {}
        for i in range(len(words) - 4):
            places.setdefault(tuple(words[i:i + 5]), []).append(i)
        want = {j for own in places.values() if len(own) > 1 for i in own for j in range(i, i + 5)}
        assert line_rules.repeated_words(words) == len(want)


def test_line_rules(spark, docs, empty):
    good = prose(random.Random(2))
    texts = [good, f"Home | News | About | Contact\n{good}\nWe use cookies.", "Home | News | About | More | Still more | Yet more",
             f"{good}\n{good}", None]
    got = line_rules.clean_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    got = [r for _, r in sorted((r.doc_id, r) for r in got)]
    assert [r.kept for r in got] == [True, True, False, False, False]
    assert got[1].clean_text == good and got[2].n_symbols == 5 and got[3].n_dup_lines == 1 and got[4].n_words == 0
    assert line_rules.clean_lines(docs).count() == docs.count() and line_rules.clean_lines(empty).count() == 0


@pytest.mark.parametrize("line", [
    "© 2020 Example. All rights reserved.", "© 2020 Exemple. Tous droits réservés.", "Alle Rechte vorbehalten.",
    "Todos los derechos reservados.", "Ce site utilise des cookies.", "Zum Inhalt springen", "Lea la política de privacidad.",
])
def test_boilerplate_in_four_languages(line):
    assert line_rules.line_fails(line, line.split())
    prose_about_it = f"{line} " + "word " * line_rules.BOILERPLATE_WORDS
    assert not line_rules.line_fails(prose_about_it, prose_about_it.split())


PAGE = """<html><head><title>T</title><style>p{}</style></head><body><header>Site</header><nav><a href=x>Home</a></nav>
<div class="cookie-notice">We use cookies, as every site does, and say so at great length in this notice.</div>
%s
<div class="comments"><p>A reader says that all of this is wrong, and goes on about it for a while.</p></div>
<form><p>Write to us</p></form><footer>&copy; Site\nAll rights</footer><script>var a="</p>";</script></body></html>"""


@pytest.mark.parametrize("around", ["<article>%s</article>", "<main>%s</main>", "<div id=content>%s</div>", "%s"])
def test_main_text_keeps_the_article_alone(around):
    body = "<h1>A title</h1><p>Fish &amp; <b>chips</b>\n are  eaten here by a great many people.<p>No.<br>Yes.</p><p>%s</p>" % ("Long text. " * 40)
    want = ["A title", "Fish & chips are eaten here by a great many people.", "No. Yes.", ("Long text. " * 40).strip()]
    assert html_text.main_text(PAGE % (around % body)).split("\n\n") == want


@pytest.mark.parametrize("inline", ['<span class="ad">x</span>', '<i class="search"></i>', "<span hidden>x<br></span>"])
def test_skipped_inline_elements_leave_their_paragraph_whole(inline):
    assert html_text.main_text(f"<p>Before {inline} after</p>") == "Before after"


LONG = ("Long text. " * 40).strip()


@pytest.mark.parametrize("name", ["content has-sidebar", "no-sidebar", "with-sidebar", "icon-search"])
def test_wrappers_named_after_furniture_are_read(name):
    assert html_text.main_text(f'<div class="{name}"><p>{LONG}</p></div>') == LONG


def test_furniture_around_the_article_is_read():
    comments = '<div class="comments-area"><article>A reader disagrees.</article></div>'
    for page in ("<div class=sidebar><article>%s</article></div>", "<form><div class=menu><main>%s</main></div></form>",
                 "<article>%s</article>" + comments, "<div>%s</div>" + comments, "<div>%s</div><p class=site-footer>Imprint"):
        assert html_text.main_text(page % f"<p>{LONG}</p>") == LONG


@pytest.mark.parametrize("around", ["<article>%s</article>", "<main><div class=entry-content>%s</div></main>", "<div id=content>%s</div>"])
def test_short_and_linked_blocks_beside_long_ones_stay(around):
    links = "<ul><li><a href=x>Source one</a></li><li><a href=y>Source two</a></li></ul>"
    body = f"<h1><a href=z>Title</a></h1><p>Lead</p><div><p>{LONG}</p><p>{LONG}</p></div>{links}"
    assert html_text.main_text(around % body).split("\n\n") == ["Title", "Lead", LONG, LONG, "Source one", "Source two"]


def test_unnamed_regions_grow_to_the_title_but_not_to_menus():
    menu = "<div><a href=x>Home</a></div><div><a href=y>News</a></div><div><a href=z>About us</a></div>"
    page = f"<body>{menu}<div><h1>Title</h1><h2><a href=x>Part</a></h2><div><p>{LONG}</p><p>{LONG}</p></div></div></body>"
    assert html_text.main_text(page).split("\n\n") == ["Title", "Part", LONG, LONG]
    assert html_text.main_text("<p>Before <span hidden>x<p>After") == "Before\n\nAfter"


def test_odd_pages(spark):
    pages = [(1, None), (2, ""), (3, "no tags"), (4, "<p>open <![CDATA[x]]> <b>end"), (5, "<nav>only</nav>"), (5, "<nav>only</nav>")]
    got = html_text.extract_pages(spark.createDataFrame(pages, "page_id long, html string")).collect()
    assert sorted((r.page_id, r.text) for r in got)[:3] == [(1, ""), (2, ""), (3, "no tags")]
    assert len(got) == 6 and all(r.n_chars == len(r.text) for r in got)


@pytest.fixture(scope="module")
def licence_model():
    numbers = random.Random(6)
    return licenses.fit([prose(numbers, words=12) for _ in range(300)])


def test_licences(docs, empty, licence_model):
    numbers, model = random.Random(7), licence_model
    for family, notices in licenses.NOTICES.items():
        for notice in notices:
            assert model.scan(notice)[0] == family
    assert not any(model.scan(prose(numbers)) for _ in range(100))
    assert model.scan("The general public asked for a version of the license.") is None
    noted = docs.withColumn("text", F.concat("text", F.lit("\nReleased under the MIT License.")))
    found = {r.doc_id: r.licenses for r in licenses.scan_licenses(noted, model).collect()}
    assert found[0] == ["MIT"] and found[29] == []
    assert licenses.sample_paragraphs(empty) == [] and licenses.fit([]).scan("Licensed under CC BY 4.0.")[0] == "CC-BY"


@pytest.mark.parametrize("text, family", [
    ("SPDX-License-Identifier: GPL-2.0-only", "GPL"),
    ("SPDX-License-Identifier: BSD-2-Clause", "BSD"),
    ("SPDX-License-Identifier: CC-BY-4.0", "CC-BY"),
    ("SPDX-License-Identifier: EPL-2.0", "other"),
    ("Licensed under the Eclipse Public License, version 2.0.", "other"),
    ("Licensed under the Apache License, Version 1.1.", "other"),
    ("You can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by "
     "the Free Software Foundation, either version 3 of the License, or any later version.", "AGPL"),
    ("This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
     "CC-BY-NC-SA"),
    ("Available under CC BY-NC-SA 4.0, licensed under CC BY-NC-SA 4.0.", "CC-BY-NC-SA"),
    ("She was licensed under the new law to drive.", None),
    ("Permission was granted to the company to use the software in the new building.", None),
    ("The conditions of the contract are met by the copyright holder.", None),
])
def test_licences_of_the_same_makers_and_outside_the_list(licence_model, text, family):
    """Neither family names nor other licences are mixed up, and prose in similar words is none."""
    seen = licence_model.scan(text)
    assert (seen and seen[0]) == family
    assert [n[1] for n in licence_model.scan_text(f"A line before.\n\n{text}\n\nAnother.")] == [family] * bool(family)


def test_other_licences_stand_only_alone(spark, licence_model):
    other = "Licensed under the Eclipse Public License, version 2.0."
    rows = [(1, other), (2, f"{other}\n\nLicensed under the MIT License."), (3, None), (4, "")]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"), licence_model)
    got = {r.doc_id: (r.licenses, [n.license for n in r.notices]) for r in found.collect()}
    assert got == {1: (["other"], ["other"]), 2: (["MIT"], ["other", "MIT"]), 3: ([], []), 4: ([], [])}


WRAPPED = {
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
           "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
           "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
           "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
           "the following conditions are met:",
    "GPL": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
           "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
           "option) any later version.",
    "LGPL": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
            "General Public License as published by the Free Software Foundation; either version 2.1 of the License, or "
            "(at your option) any later version.",
}


@pytest.mark.parametrize("mark", ["", "# ", " * ", "// ", "dnl "])
@pytest.mark.parametrize("width", [50, 78])
def test_wrapped_licences(licence_model, mark, width):
    model = licence_model
    lines = {f: [mark + line for line in textwrap.wrap(t, width)] for f, t in WRAPPED.items()}
    for family, own in lines.items():
        text = "\n".join([f"{mark}Copyright (c) 2020 The Authors", mark, *own, mark, "import os"])
        assert [n[:2] for n in model.scan_text(text)] == [(2, family)]
    both = model.scan_text("\n".join([*lines["MIT"], *lines["BSD"]]))
    assert [n[:2] for n in both] == [(0, "MIT"), (len(lines["MIT"]), "BSD")]


def test_languages(docs, rows, empty):
    got = {r.doc_id: r for r in language.identify(docs, language.language_profiles(docs)).collect()}
    assert all(got[i].lang_pred == rows[i][2] for i in range(24))
    assert all(got[i].lang_pred == "und" and got[i].score == 0 for i in (29, 30, 31, 32))
    assert language.language_profiles(empty) == {} and language.identify(docs, {}).where("lang_pred != 'und'").count() == 0


def test_quality(spark, docs, empty):
    numbers = random.Random(8)
    texts = [(i, prose(numbers) if i % 2 else " | ".join(prose(numbers).split()), i % 2) for i in range(80)]
    known = spark.createDataFrame(texts, "doc_id long, text string, quality int")
    model = quality.train(known.where("doc_id < 60"), known.select("doc_id", "quality"))
    for r in quality.score_quality(known.where("doc_id >= 60"), model).collect():
        assert (r.score >= 0.7) == bool(r.doc_id % 2)
    assert all(0 <= r.score <= 1 for r in quality.score_quality(docs, model).collect())
    nothing = quality.train(empty, known.select("doc_id", "quality").limit(0))
    assert nothing.score(np.empty(0, np.int64)) == pytest.approx(0.5)


def test_quality_reads_what_a_text_says(spark):
    """Invented adverts and plain sentences, alike in case and punctuation."""
    numbers = random.Random(9)
    parts = [("Buy Order Get Claim", "cheap free discount exclusive", "pills watches loans prizes", "online today now here"),
             ("Watch See Cross Follow", "small wide quiet northern", "river valley forest harbour", "south slowly again below")]
    texts = [(i, " ".join(" ".join(numbers.choice(p.split()) for p in parts[i % 2]) + "." for _ in range(5)), i % 2)
             for i in range(200)]
    known = spark.createDataFrame(texts, "doc_id long, text string, quality int")
    model = quality.train(known.where("doc_id < 150"), known.select("doc_id", "quality"))
    for r in quality.score_quality(known.where("doc_id >= 150"), model).collect():
        assert (r.score >= 0.7) == bool(r.doc_id % 2)


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_pipeline_stages_keep_the_columns(spark, table):
    pipeline = pytest.importorskip("corpus_pipeline")
    path = os.path.join(os.environ.get("TEST_DATA_DIR", ""), table, "documents.parquet")
    if not os.path.exists(path):
        pytest.skip(f"{path} does not exist")
    docs = spark.read.parquet(path)
    for name, stage in pipeline.STAGES:
        columns, docs = docs.columns, stage(spark, docs, os.path.dirname(path)).checkpoint()
        assert docs.count() > 0 and (name == "best-fit packing" or docs.columns == columns)


def test_pages_wrapped_in_a_form_and_articles_side_by_side():
    other = "Other text. " * 30
    assert html_text.main_text(f"<form id=all><div><p>{LONG}</p><p>{LONG}</p></div><select><option>x</select></form>") == f"{LONG}\n\n{LONG}"
    for first, second in ((LONG * 9, other), (other, LONG * 9)):
        page = f"<body><nav>Menu</nav><article><p>{first}</p></article><article><h2>B</h2><p>{second}</p></article></body>"
        assert html_text.main_text(page).split("\n\n") == [first.strip(), "B", second.strip()]
    marked = f'<article><p class="alert alert-info">Mind the gap.</p><p>{LONG}</p><p class="ad">Buy this.</p></article>'
    assert html_text.main_text(marked) == f"Mind the gap.\n\n{LONG}"


def test_large_groups_of_short_near_copies_are_compared_in_blocks(spark, monkeypatch):
    """Every pair of a group meets once, however its texts are dealt into blocks and strips."""
    numbers = random.Random(9)
    base = prose(numbers, words=60).split()
    texts = [" ".join([*base[:i % 9], str(i), *base[i % 9:]][3:]) for i in range(150)]
    docs = spark.createDataFrame(list(enumerate(texts + texts[:20])), "doc_id long, text string")
    whole = sorted(map(tuple, near_duplicates.near_duplicates(docs).collect()))
    assert max(r[3] for r in whole) > 20
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 40)
    monkeypatch.setattr(near_duplicates, "STRIP_TEXTS", 7)
    monkeypatch.setattr(skew, "HOT_ROWS", 10)
    assert sorted(map(tuple, near_duplicates.near_duplicates(docs).collect())) == whole


def test_pipeline_keeps_different_documents_without_an_id_of_their_own(spark):
    pipeline = pytest.importorskip("corpus_pipeline")
    numbers = random.Random(10)
    first, second, third, fourth = (prose(numbers) for _ in range(4))
    rows = [(1, first), (1, second), (None, third), (None, fourth), (None, fourth), (2, first), (3, first), (3, first)]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    kept = pipeline.one_of_each_group(spark, docs, "").collect()
    assert sorted(r.text for r in kept) == sorted([first, second, third, fourth])
    assert {r.doc_id for r in kept if r.text == first} == {1}
