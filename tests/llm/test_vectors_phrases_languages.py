"""Clusters, phrases and languages against plain versions, on rows made up for these tests."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from wardlens.llm import phrases as phrase_module
from wardlens.llm.centroids import cluster_vectors
from wardlens.llm.language import count_sequences, identify_languages, language_profiles
from wardlens.llm.phrases import Trie, top_phrases


def plain_clusters(rows, clusters, rounds, dimensions, scale=64):
    """(id, cluster, distance, centroid) of every usable row, by comparing each with each centroid."""
    usable = [(i, [math.floor(scale * x) for x in v]) for i, v in rows
              if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted(usable, key=lambda r: (hashlib.sha256(f"1:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in first[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        members = {}
        for _, v in usable:
            members.setdefault(nearest(v)[1], []).append(v)
        centroids = [[sum(column) // len(members[n]) for column in zip(*members[n])] if n in members else c for n, c in enumerate(centroids)]
    return [(i, n, distance, centroids[n]) for i, v in usable for distance, n in [nearest(v)]]


def test_clusters_equal_a_plain_version(spark):
    draw = random.Random(3)
    rows = [(i, [draw.gauss((i % 5) / 2, 0.4) for _ in range(6)]) for i in range(400)]
    rows += [(i, rows[7][1]) for i in range(400, 700)]  # one vector many times
    rows += [(700, None), (701, []), (702, [0.5] * 5), (703, [0.5] * 5 + [None]), (704, [math.nan] * 6), (705, [math.inf] + [0.0] * 5),
             (706, [-0.001] * 6), (707, [1e4] * 6), (None, [0.25] * 6), rows[3], rows[3]]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, cluster string").repartition(5)
    found = cluster_vectors(table, clusters=9, rounds=3, dimensions=6).collect()
    expected = plain_clusters(rows, 9, 3, 6)
    order = str
    assert sorted(map(order, [tuple(r) for r in found])) == sorted(map(order, expected))


def test_few_or_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    assert cluster_vectors(spark.createDataFrame([], schema), dimensions=2).collect() == []
    two = cluster_vectors(spark.createDataFrame([(1, [0.0, 1.0]), (2, [0.0, 1.0])], schema), dimensions=2).collect()
    assert [(r.cluster, r.distance) for r in two] == [(0, 0), (0, 0)]


def plain_phrases(rows, min_count, top, max_words=4, contained=80):
    """The ranking from counts of every phrase of every language."""
    counts, sizes = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            for size in range(1, max_words + 1):
                counts.update((lang, *words[i:i + size]) for i in range(len(words) - size + 1))
    frequent = {p: n for p, n in counts.items() if n >= min_count and len(p) > 2}
    ranked = []
    for (lang, *words), a in frequent.items():
        cuts = [(2000000 * a // (counts[(lang, *words[:k])] + counts[(lang, *words[k:])]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        inside = any(other[0] == lang and len(other) > len(words) + 1 and 100 * n >= contained * a
                     and any(list(other[i:i + len(words)]) == words for i in range(1, len(other) - len(words) + 1)) for other, n in frequent.items())
        if not inside:
            ranked.append((lang, -score, -a, " ".join(words).encode(), counts[(lang, *words[:k])], counts[(lang, *words[k:])]))
    out, place = [], Counter()
    for lang, score, a, phrase, left, right in sorted(ranked):
        place[lang] += 1
        if place[lang] <= top:
            out.append((lang, place[lang], phrase.decode(), -a, left, right, sizes[lang], -score))
    return out


@pytest.fixture(scope="module")
def phrase_rows():
    draw = random.Random(5)
    rows = []
    for i in range(300):
        words = [draw.choice(["no", "No", "ÉTÉ", "ka", "to", "mi", "re\x1csu", "a\xa0b", "su", f"rare{i}"]) for _ in range(draw.randint(0, 60))]
        signs = [draw.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\x0b", " ?"]) for _ in words]
        rows.append((draw.choice(["en", "fr", None, "und"]), "".join(map("".join, zip(words, signs)))))
    same = ("en", "one fixed passage that many texts share word for word " * 3)
    return rows + [same] * 40 + [("en", None), ("xx", None), ("en", ""), ("en", " ,, \t"), (None, "ka to " * 20_000)]


@pytest.mark.parametrize("part_rows", [500_000, 40])
def test_phrases_equal_a_plain_version(spark, phrase_rows, part_rows, monkeypatch):
    monkeypatch.setattr(phrase_module, "PART_ROWS", part_rows)
    docs = spark.createDataFrame([(lang, text, 1) for lang, text in phrase_rows], "lang string, text string, word0 int").repartition(4)
    found = sorted(tuple(r) for r in top_phrases(docs, min_count=5, top=150).collect())
    assert found == sorted(plain_phrases(phrase_rows, 5, 150))
    assert len(found) > 200


def test_no_phrases_in_an_empty_table(spark):
    assert top_phrases(spark.createDataFrame([], "lang string, text string")).collect() == []


def test_trie_finds_exactly_its_phrases():
    draw = np.random.default_rng(1)
    phrases = np.unique(np.concatenate([draw.integers(1, 300, (4000, 3)), np.column_stack([np.full(250, 7), np.arange(1, 251), np.zeros(250, int)])]), axis=0)
    trie = Trie(phrases.astype(np.int32))
    codes = draw.integers(0, 400, 50_000).astype(np.int32)
    codes[:3000] = phrases[:1000].ravel()
    found = {(int(at), int(state)) for level in trie.states(codes) for at, state in zip(*level)}
    known = {tuple(p[p > 0]): int(s) for p, s in zip(phrases, trie.accepting)}
    texts = codes.tolist()
    expected = {(i, known[p]) for i in range(len(texts)) for n in (2, 3) if (p := tuple(texts[i:i + n])) in known}
    accepting = set(trie.accepting.tolist())
    assert {x for x in found if x[1] in accepting} == expected


SYLLABLES = {"aa": ["ka", "to", "mi", "re"], "bb": ["sch", "ung", "ein", "ter"], "cc": ["eau", "tion", "ré", "que"]}


def made_up_text(lang: str, seed: int, words: int) -> str:
    draw = random.Random(f"{lang}{seed}")
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=draw.randint(1, 4))) for _ in range(words)).capitalize() + "."


def test_languages_of_unseen_texts(spark):
    rows = [(i, lang, made_up_text(lang, i, 5 + i)) for i in range(60) for lang in SYLLABLES]
    docs = spark.createDataFrame(rows + [(900, None, "noise"), (902, "aa", None)], "doc_id long, lang string, text string")
    profiles = language_profiles(docs.where("doc_id % 3 <> 1"))
    unseen = docs.where("doc_id % 3 = 1 and lang is not null").withColumn("score", docs.doc_id)
    found = identify_languages(unseen, profiles).collect()
    assert len(found) == 60 and all(r.lang == r.lang_pred and 0 < r.score <= 1 for r in found)


def test_texts_without_letters_have_no_language(spark):
    profiles = language_profiles(spark.createDataFrame([("aa", "some text")], "lang string, text string"))
    docs = spark.createDataFrame([(1, None), (2, ""), (3, " 12 $ \n"), (4, "zz"), (5, "some " * 300_000)], "doc_id long, text string")
    found = {r.doc_id: (r.lang_pred, r.score) for r in identify_languages(docs, profiles).collect()}
    assert [found[i] for i in (1, 2, 3)] == [("und", 0.0)] * 3
    assert found[4] == ("aa", 0.0) and found[5][0] == "aa"
    assert {r.lang_pred for r in identify_languages(docs, profiles.where("false")).collect()} == {"und"}


def test_long_texts_count_as_short_ones_do(monkeypatch):
    text = "Ein Éclair, 3 words " * 50
    keys, counts = count_sequences(text)
    monkeypatch.setattr("wardlens.llm.language.BLOCK", 100)
    in_blocks = count_sequences(text)
    assert keys.tolist() == in_blocks[0].tolist() and counts.tolist() == in_blocks[1].tolist()
