"""The corpus operators against plain versions, on rows made up for these tests."""

import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from wardlens.llm.components import connected_components
from wardlens.llm.decontaminate import benchmark_matches, hit_words
from wardlens.llm.htmltext import extract_text, main_text
from wardlens.llm.licences import RULES, licence_sentences, match_rules, scan_licences
from wardlens.llm.linededup import remove_repeated_lines, split_lines
from wardlens.llm.neardup import drop_near_duplicates, near_duplicates
from wardlens.llm.packing import pack_documents, plan_slots, sequences
from wardlens.llm.qualityrules import quality_verdicts
from wardlens.llm.sharding import shard_records
from wardlens.llm.siteprior import site_quality
from wardlens.llm.tokencounts import count_tokens

SCHEMA = "doc_id long, text string, lang string, source string, n_words string, kept string"
ODD = [None, "", " ", "one", "\n\n", "Ä ä É", "a  b \n\tc ", "x\x00y", "▁▁ z", "<|endoftext|> <s> don't STOP 123", "word " * 30_000]


def made_up_words(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choice(["ka", "to", "mi", "re", "su", "Né"]) for _ in range(draw.randint(1, 4))) for _ in range(n)]


def documents() -> list[tuple]:
    """Odd texts, exact copies, copies with edits, and unlike texts; ids repeat once and are null once."""
    texts = list(ODD)
    for group in range(6):
        base = made_up_words(group, 150)
        texts += [" ".join(base)] * 3
        for copy in range(12):
            words = list(base)
            for place in random.Random(copy).sample(range(150), 1 + copy // 2):
                words[place] = f"edit{group}{copy}{place}"
            texts.append(" ".join(words))
    texts += [" ".join(made_up_words(100 + i, 40)) for i in range(20)]
    rows = [(i, text, "en", f"site{i % 3}", "clash", "clash") for i, text in enumerate(texts)]
    return rows + [rows[20], rows[1], (None, "a text without an id", None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(documents(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def ascii_lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def test_components_of_a_long_chain_and_loops(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 101), (101, 100), (7, 7), (200, 100)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(61)}, 100: 100, 101: 100, 200: 100}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_duplicates_equal_all_pairs(docs, none):
    rows = documents()
    sets = []
    for row in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(row[1]))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            common = len(a & sets[j])
            if common and 100 * common >= 75 * (len(a) + len(sets[j]) - common):
                group[max(top(i), top(j))] = min(top(i), top(j))
    smallest = {}
    for i, row in enumerate(rows):
        if row[0] is not None:
            smallest[top(i)] = min(smallest.get(top(i), row[0]), row[0])
    expected = Counter((row[0], len(sets[i]), smallest.get(top(i))) for i, row in enumerate(rows))
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in near_duplicates(docs).collect()) == expected
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len({top(i) for i in range(len(rows)) if sets[i]}) + len({(r[0], r[1]) for r, s in zip(rows, sets) if not s})
    assert near_duplicates(none).count() == 0


def test_token_counts_equal_the_library(docs, none, tokenizers):
    import sentencepiece

    model = os.path.join(tokenizers, "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    for row in count_tokens(docs, model).collect():
        assert row.n_tokens == len(library.encode(row.text or "")), row.text[:50]
    assert count_tokens(none, model).count() == 0


def test_shards_move_rows_only_into_the_new_one(docs, none):
    keys = docs.select("doc_id", "text")
    before, after = ({(r.doc_id, r.text): r.shard for r in shard_records(keys, "doc_id", [1.0] * n).collect()} for n in (5, 6))
    assert all(after[k] in (before[k], 5) for k in before)
    places = {}
    for row in shard_records(keys, "doc_id", [1.0] * 5, slot="slot").collect():
        places.setdefault(row.shard, []).append(row.slot)
    assert all(sorted(p) == list(range(len(p))) for p in places.values()) and sum(map(len, places.values())) == docs.count()
    assert shard_records(none, "doc_id", [1.0], slot="slot").count() == 0


def test_shard_weights(spark):
    counts = {r.shard: r["count"] for r in shard_records(spark.range(20_000), "id", [1.0, 3.0]).groupBy("shard").count().collect()}
    assert 0.23 < counts[0] / 20_000 < 0.27


def test_plan_places_every_piece_once():
    draw = random.Random(5)
    histogram = {length: draw.randint(1, 50) for length in draw.sample(range(1, 65), 40)}
    used, ranks = {}, Counter()
    for length, rank, count, each, first, offset in plan_slots(histogram, 64):
        assert rank == ranks[length]
        ranks[length] += count
        for i in range(count):
            used.setdefault(first + i // each, []).append((offset + i % each * length, length))
    assert ranks == histogram
    for places in used.values():
        places.sort()
        assert [p for p, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))] and sum(n for _, n in places) <= 64
    assert len(used) <= 1.05 * sum(n * c for n, c in histogram.items()) / 64 + 1


def test_packed_ids_equal_the_library(docs, none, tokenizers):
    from tokenizers import Tokenizer

    file = os.path.join(tokenizers, "word_bpe_49k.json")
    library = Tokenizer.from_file(file)
    packed = pack_documents(docs.select("doc_id", "text"), file, 512, 1, keep_ids=True).cache()
    expected = Counter()
    for row in docs.collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids + [1]
        for piece in range(0, len(ids), 512):
            part = np.array(ids[piece:piece + 512], dtype="<u4").tobytes()
            expected[row.doc_id, piece // 512, piece, len(part) // 4, zlib.crc32(part)] += 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in packed.collect()) == expected
    whole = sequences(packed).select(F.octet_length("ids").alias("n")).collect()
    assert sum(r.n for r in whole) == 4 * sum(n * k[3] for k, n in expected.items()) and max(r.n for r in whole) <= 2048
    assert pack_documents(none, file, 512).count() == 0


def test_benchmark_passages(spark, docs, none):
    words = made_up_words(2, 150)
    items = [(1, " ".join(words[20:45])), (1, "one"), (2, " ".join(words[100:108]).upper().replace("É", "é")), (3, None), (4, ""), (None, "Ä, ä"), (5, "not there at all")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    windows = {}
    for item, text in items:
        own = split(text)
        for i in range(len(own) - min(10, len(own)) + 1 if own else 0):
            windows.setdefault(tuple(own[i:i + 10]), set()).add(item)
    found = benchmark_matches(docs, benchmark)
    expected = Counter()
    for row in docs.collect():
        own, hit, named = split(row.text), set(), set()
        for window, of in windows.items():
            for i in range(len(own) - len(window) + 1):
                if tuple(own[i:i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    named |= of
        expected[row.doc_id, len(own), len(hit), len(named)] += 1
    got = found.select("doc_id", "n_words", hit_words(F.col("matches")).alias("hit"), F.size(F.array_distinct(F.transform("matches", lambda m: m["item"]))).alias("n"))
    assert Counter(tuple(r) for r in got.collect()) == expected
    assert benchmark_matches(none, benchmark).count() == 0
    assert benchmark_matches(docs, benchmark.limit(0)).where(F.size("matches") > 0).count() == 0


def test_words_of_a_passage_in_another_order_are_near(spark):
    docs = spark.createDataFrame([(1, "red blue green black white"), (2, "blue red and green black white too"), (3, "red")], "doc_id long, text string")
    item = spark.createDataFrame([(9, "red blue green black white")], "item_id long, text string")
    kinds = {r.doc_id: {m.kind for m in r.matches} for r in benchmark_matches(docs, item, slop=2).collect()}
    assert kinds == {1: {"phrase", "proximity"}, 2: {"proximity"}, 3: set()}


def test_text_statistics_and_outliers(spark, docs, none):
    for row in quality_verdicts(docs).join(docs.select("doc_id", "text").dropDuplicates(["doc_id"]), "doc_id").collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", row.text or "")
        seen = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        repeated = {i + k for i in range(len(words) - 7) if seen[tuple(words[i:i + 8])] > 1 for k in range(8)}
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert row.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        lines = [line for line in (row.text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (row.n_symbols, row.n_dup_lines) == (sum(c in "#*$%&|<>" for c in row.text or ""), len(lines) - len(set(lines)))
    assert quality_verdicts(none).count() == 0
    rows = [(i, " ".join(made_up_words(i, 60 + i % 90)), "en", "a") for i in range(300)]
    rows += [(1000 + i, " ".join(w + "%%%" for w in made_up_words(i, 80)), "en", "a") for i in range(40)]
    kept = {r.doc_id: r.kept for r in quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert all(kept[i] == (i < 1000) for i in kept)


def test_word_lists_are_rejected_and_rare_repeats_kept(spark):
    # Texts of words, lists of words between bars, texts with one line twice, and many copies of one text, all made up for this test.
    rows = [(i, " ".join(made_up_words(i, 60 + i % 90)), "en", "a") for i in range(300)]
    rows += [(1000 + i, " | ".join(made_up_words(5000 + i, 60 + i)), "en", "a") for i in range(40)]
    rows += [(300 + i, "\n".join([" ".join(made_up_words(6000 + i, 7)), " ".join(made_up_words(7000 + i, 90))] + [" ".join(made_up_words(6000 + i, 7))]), "en", "a") for i in range(10)]
    rows += [(400 + i, " ".join(made_up_words(1, 100)), "en", "a") for i in range(500)]
    kept = {r.doc_id: r.kept for r in quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert not any(kept[i] for i in kept if i >= 1000)
    assert sum(kept[i] for i in range(300)) >= 297 and all(kept[i] for i in kept if 300 <= i < 1000)


def test_verdicts_change_smoothly_with_the_size_of_a_group(spark):
    # A large source and one that grows, with longer words, all made up for this test.
    def distances(size):
        rows = [(i, " ".join(made_up_words(i, 60 + i % 90)), "en", "large") for i in range(400)]
        rows += [(1000 + i, " ".join(w + "kata" for w in made_up_words(9000 + i, 60 + i % 90)), "en", "small") for i in range(size)]
        found = quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).where("doc_id >= 1000").collect()
        assert all(r.kept for r in found)
        return {r.doc_id: r.distance for r in found}

    before, after = distances(199), distances(201)
    assert all(abs(before[i] - after[i]) < 0.5 + 0.1 * before[i] for i in before)
    few = spark.createDataFrame([(i, " ".join(made_up_words(i, 30 + 40 * i)), None, None) for i in range(3)], "doc_id long, text string, lang string, source string")
    assert quality_verdicts(few).where("kept").count() == 3


def test_repeated_passages_are_cut(spark, docs, none):
    assert all("".join(split_lines(text)) == (text or "") for text in ODD)
    # Six passages of 144 words, each between unlike lines in three documents.
    passages = ["\n".join(" ".join(made_up_words(900 + 20 * p + i, 12)) for i in range(12)) for p in range(6)]
    rows = [(3 * p + i, f"{' '.join(made_up_words(2000 + 3 * p + i, 30))}\n{passage}\n{' '.join(made_up_words(3000 + 3 * p + i, 30))}")
            for p, passage in enumerate(passages) for i in range(3)]
    rows += [(20, "A short line.\nAnother."), (21, "A short line.\nAnother."), (22, None)]
    left = {r.doc_id: r for r in remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    later = [i for i in range(18) if i % 3]
    assert all(left[i].text == text for i, text in rows if i not in later)
    assert all(left[i].removed_words for i in later) and sum(left[i].removed_words for i in later) == 144 * len(later)
    for i in later:  # what only this document has stays
        own = rows[i][1].split("\n")
        assert own[0] in left[i].text and own[-1] in left[i].text
    assert remove_repeated_lines(docs).count() == docs.count() and remove_repeated_lines(none).count() == 0


def test_passages_of_few_lines_are_cut_whole(spark):
    # Fifty passages of 60 words in five sentences or in one, inside the text of two documents each.
    def passage(p: int) -> str:
        return "".join(" ".join(made_up_words(9000 + 50 * p + i, 12)) + (". " if p % 2 else " ") for i in range(5)).strip() + ". "

    def own(i: int) -> str:
        return " ".join(made_up_words(7000 + i, 9)) + ". "

    rows = [(2 * p + i, own(4 * p + i) + passage(p) + own(4 * p + 2 + i)) for p in range(50) for i in range(2)]
    left = {r.doc_id: r for r in remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(left[i].text == text for i, text in rows if i % 2 == 0)
    whole = [i for i, _ in rows if i % 2 and left[i].removed_words == 60]
    assert len(whole) == 50 and all(left[i].text == own(2 * (i - 1) + 1) + own(2 * (i - 1) + 3) for i in whole)
    assert all(left[i].removed_words in (0, 60) for i, _ in rows)


def test_passages_are_cut_whole_whatever_their_lines(spark):
    # Passages made up for this test: lines of one, two or seventeen words, or a mix, each between other text in two documents.
    rows, own = [], {}
    for p in range(120):
        words, passage = made_up_words(20_000 + p, 200 if p % 4 == 0 else 60), ""
        draw = random.Random(p)
        while words:
            n = (1, 2, 17, draw.randint(1, 20))[p % 4]
            passage, words = passage + " ".join(words[:n]) + "\n" * draw.randint(1, 2), words[n:]
        for i in range(2):
            before, after = (" ".join(made_up_words(30_000 + 4 * p + 2 * i + k, 5 + p % 9)) for k in range(2))
            own[2 * p + i] = f"{before}\n{after}"
            rows.append((2 * p + i, f"{before}\n{passage}{after}"))
    left = {r.doc_id: r.text for r in remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(left[i] == (own[i] if i % 2 else text) for i, text in rows)


def test_a_passage_at_the_end_of_a_text_is_the_same_inside_another(spark):
    passage = " ".join(made_up_words(1, 30)) + "."
    rows = [(1, f"Made up for this test.\n{passage}"), (2, f"{passage} Other text follows.\n\nEnd."), (3, f"{passage}\n\nEnd.")]
    left = {r.doc_id: r.text for r in remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert left == {1: rows[0][1], 2: "Other text follows.\n\nEnd.", 3: "End."}


def test_licence_notices(docs, none):
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files. "
           "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software. "
           "THE SOFTWARE IS PROVIDED \"AS IS\".")
    cases = {mit: ["MIT"], "Some text.\nLicensed under the Apache License, Version 2.0.": ["Apache-2.0"], "Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
             "This work is licensed under the GNU General Public License, version 3.": ["GPL-3.0"], "Released under the MIT License.": ["MIT"],
             "She had a driving license.": [], "": []}
    assert {text: match_rules(licence_sentences(text)) for text in cases} == cases
    assert scan_licences(docs).count() == docs.count() and scan_licences(none).count() == 0


GNU = ("This program is free software{} you can redistribute it and/or modify\nit under the terms of the GNU {}General Public\nLicense as published by the Free Software "
       "Foundation{} either\nversion {} of the License, or (at your option) any later version.")
DISCLAIMER = "\n\nTHE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND."
BSD = ("Copyright (c) 2020, A. Name\n\nRedistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:\n"
       "{0} Redistributions of source code must retain the above copyright\n  notice, this list of conditions and the following disclaimer.\n"
       "{0} Redistributions in binary form must reproduce the above copyright\n  notice, this list of conditions and the following disclaimer.\n")
ENDORSE = "{0} Neither the name of the copyright holder nor the names of its\n  contributors may be used to endorse or promote products derived from\n  this software without permission.\n"
NOTICES = [
    ("MIT", "The MIT License (MIT)\nCopyright (c) 2020 A. Name\nPermission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files "
            "(the \"Software\"), to deal\nin the Software without restriction, subject to the following conditions:\n\nThe above copyright notice and this permission notice shall be included in\n"
            "all copies or substantial portions of the Software." + DISCLAIMER),
    ("BSD-2-Clause", BSD.format("1.") + DISCLAIMER), ("BSD-2-Clause", BSD.format("*") + DISCLAIMER),
    ("BSD-3-Clause", (BSD + ENDORSE).format("*") + DISCLAIMER), ("BSD-3-Clause", (BSD + ENDORSE).format("-") + DISCLAIMER),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that the above\ncopyright notice appears in all copies." + DISCLAIMER),
    ("Apache-2.0", "Copyright 2020 A. Name\nLicensed under the Apache License, Version 2.0 (the \"License\");\nyou may not use this file except in compliance with the License."),
    ("Apache-2.0", "The ASF licenses this file\nto you under the Apache License, Version 2.0 (the\n\"License\"); you may not use this file except in compliance\nwith the License."),
    ("GPL-3.0", GNU.format(":", "", ",", 3)), ("GPL-2.0", GNU.format(";", "", ";", 2)), ("LGPL", GNU.format(";", "Lesser ", ";", 2.1)), ("AGPL-3.0", GNU.format(":", "Affero ", ",", 3)),
    ("GPL", "You may copy it under the terms of the GNU General Public\nLicense."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not distributed with this\nfile, You can obtain one at https://mozilla.org/MPL/2.0/."),
    *[(f"CC-BY{short}-4.0", f"This work is licensed under a Creative Commons\nAttribution{long} 4.0 International License.") for short, long in
      {"": "", "-SA": "-ShareAlike", "-NC": "-NonCommercial", "-NC-SA": "-NonCommercial-ShareAlike", "-NC-ND": "-NonCommercial-NoDerivatives"}.items()],
    ("CC0-1.0", "This work is marked with CC0 1.0 Universal."), ("Unlicense", "This is free and unencumbered software released into\nthe public domain."),
    ("all rights reserved", "Copyright (c) 2020, A. Name\nAll rights reserved."),
]


@pytest.mark.parametrize("comment", ["", " * ", "// ", "# "])
def test_standard_notices_in_comments(comment):
    assert {name for name, _ in NOTICES} == {name for name, _ in RULES}
    for name, notice in NOTICES:
        text = "\n".join((comment + line).rstrip() for line in notice.split("\n"))
        assert match_rules(licence_sentences(text)) == [name], text


def test_licence_tags():
    for name in {name for name, _ in RULES} - {"GPL", "LGPL", "all rights reserved"}:
        assert match_rules(licence_sentences(f"// SPDX-License-Identifier: {name}\n// Copyright 2020 A. Name")) == [name]
    tags = {"GPL-2.0-or-later": ["GPL-2.0"], "LGPL-2.1-only": ["LGPL"], "GPL-1.0+": ["GPL"], "(MIT OR Apache-2.0)": ["MIT", "Apache-2.0"], "GPL-2.0 WITH Classpath-exception-2.0": ["GPL-2.0"]}
    assert {tag: match_rules(licence_sentences(f"/* SPDX-License-Identifier: {tag} */")) for tag in tags} == tags


def test_main_text_of_pages():
    long = "A paragraph that is long enough to count as text of the page. " * 4
    page = f"""<html><head><title>T</title><style>p {{}}</style></head><body><header><h1>Site</h1></header><nav><ul><li><a href=x>Home</a></ul></nav>
      <article><h1>Title &amp; more</h1><p>{long}<div class="ad">Buy!</div><p>Short.<br>Line&nbsp;two <script>var a = "</p>";</script></article>
      <aside>Related</aside><div id="comments"><p>{long}</p></div><footer>&copy;</footer></body></html>"""
    assert main_text(page) == f"Title & more\n\n{long.strip()}\n\nShort. Line two"
    assert main_text(f"<div class='menu'>Menu</div><div><p>{long}</p><p>End.</p></div><div class=footer>Foot</div>") == f"{long.strip()}\n\nEnd."
    assert main_text(None) == main_text("") == main_text("<nav>x</nav>") == ""


def test_short_text_between_adverts_without_article_markup():
    text, advert = "Text of a page made up for this test. " * 5, "<div class='ad'>Buy!</div>"
    parts = ["<h1>Title</h1>", f"<div>{text}</div>", "<div>A caption.</div>", f"<div>{text}</div>", "<div>The end.</div>"]
    page = f"<body><nav>Menu</nav><ul><li><a href=x>Home</a></ul>{advert.join(parts)}<div class='share'>Share</div></body>"
    assert main_text(page) == "\n\n".join(["Title", text.strip(), "A caption.", text.strip(), "The end."])


def test_pages_with_unclosed_elements():
    text = "Text of a page made up for this test. " * 5
    body = f"<p>{text}</p><p>End.</p>"
    for page in (f"<html><head><meta charset=utf-8><title>T</title><body>{body}", f"<head><title>T</title><script>'<p>'</script>{body}", f"<head><title>T</title></head>{body}",
                 f"<svg class='a'/>{body}<svg><text>Hidden</text></svg>", f"<svg/>{body}", f"<button>{body}", f"<select><option>Hidden</select>{body}"):
        assert main_text(page) == f"{text.strip()}\n\nEnd.", page


def test_text_that_looks_like_page_furniture():
    text = "Text of a page made up for this test. " * 5
    body, whole = f"<p>{text}</p>", text.strip()
    cases = {
        f"<h1><a href=x>A linked title</a></h1>{body}<p><a href=y>A linked end.</a></p>": f"A linked title\n\n{whole}\n\nA linked end.",
        f"<div>A title</div><div class='share'>Share</div><article>{body}</article>": f"A title\n\n{whole}",
        f"<body><nav><ul><li><a href=x>Home</a></ul><h1>Title</h1>{body}</body>": f"Title\n\n{whole}",
        f"<p class='ad'>Buy!{body}": whole,
        f"{body}<p class='share-price'>12.50</p><div class='share-buttons'>Share</div>": f"{whole}\n\n12.50",
        f"<article class='post'>{body}<article class='comment' id='comment-7'>First!</article></article><article class='comment'>{body}</article>": whole,
        f"{body}<aside>Related</aside><p>The end.</p><footer>Foot</footer>": f"{whole}\n\nThe end.",
        "<nav>Menu</nav><p>Short.</p><footer>Foot</footer>": "Short.",
    }
    for page, expected in cases.items():
        assert main_text(page) == expected, page


@pytest.mark.parametrize("piece", ["<svg ", "<svg>", "<a ", "<!", "<nav>", "<head><title>", "<a '", "<select></svg>", "<div class='", "</", "<p><a href=x>", "<!--"])
def test_time_for_odd_markup_follows_its_length(piece):
    begin = time.process_time()
    main_text(piece * (400_000 // len(piece)) + ">")
    assert time.process_time() - begin < 10


def test_pages_of_a_table(spark):
    pages = spark.createDataFrame([(1, None, "a"), (2, "", None), (3, "<p>One &amp; two", "b"), (3, "<p>One &amp; two", "b")], "page_id long, html string, text string")
    assert [tuple(r) for r in extract_text(pages).orderBy("page_id").collect()] == [(1, ""), (2, ""), (3, "One & two"), (3, "One & two")]
    assert extract_text(pages.limit(0)).count() == 0


def test_site_quality_on_held_out_documents(spark, docs, none):
    # Insults made up for this test.
    rows = [(i, " ".join(made_up_words(i, 60) + (["grobnik", "Flumpo!"] if i % 5 == 0 else [])), "en", f"site{i % 4}") for i in range(600)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([(i, i % 5 == 0) for i in range(400)] + [(None, True), (3, None)], "doc_id long, toxic boolean")
    kept = {r.doc_id: r.kept for r in site_quality(texts, labels, ["toxic"]).collect()}
    assert all(kept[i] == (i % 5 != 0) for i in range(600))
    assert site_quality(docs, labels, ["toxic"]).count() == docs.count() and site_quality(none, labels, ["toxic"]).count() == 0
    assert site_quality(texts, labels.limit(0), ["toxic"]).where("kept").count() == 600


def test_a_site_speaks_for_texts_without_evidence(spark):
    # Insults made up for this test: nearly all texts of one site have them, few of the others.
    def text(i):
        return " ".join(made_up_words(i, 60) + (["grobnik", "Flumpo!"] if i % 8 == 0 and i % 80 or i % 50 == 1 else []))

    rows = [(i, text(i), "en", f"site{i % 8}") for i in range(800)] + [(9000 + k, None, "en", f"site{k}") for k in range(8)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([(i, "grobnik" in text(i)) for i in range(600)], "doc_id long, toxic boolean")
    chance = {r.doc_id: r.probability_bad for r in site_quality(texts, labels, ["toxic"]).where("doc_id >= 9000").collect()}
    assert chance[9000] > 0.5 and all(chance[9000 + k] < 0.2 for k in range(1, 8))


def test_ids_of_odd_texts_equal_the_library(spark, tokenizers):
    from tokenizers import Tokenizer

    # Strings made up for this test from signs that tokenizers and Python part differently.
    draw, signs = random.Random(8), ["\x1c", "\x1d", "\x1e", "\x1f", "\x85", "\xa0", " ", "'", "'S", "'ll", "É", "ß", "×", "µ", "é", "œ", "9", "a", "Ab", "$", " ", "\n", "<|endoftext|>"]
    texts = ["".join(draw.choices(signs if i % 2 else signs[7:13] + signs[16:22], k=draw.randint(1, 30))) for i in range(2000)]
    file = os.path.join(tokenizers, "word_bpe_49k.json")
    packed = pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), file, 4096, 1, keep_ids=True)
    library = Tokenizer.from_file(file)
    for row in packed.collect():
        assert np.frombuffer(row.ids, dtype="<u4").tolist() == library.encode(texts[row.doc_id], add_special_tokens=False).ids + [1]
