"""Quality rules, languages, passages, licences and fluency.  All texts are made up for the test."""

import math
import random
import re
from collections import Counter
from itertools import combinations

import corpus_pipeline
import numpy as np
import pyarrow as pa
import pytest
from perfledger.llm import decontaminate, fluency, language, licenses, rules


def prose(seed: int, words: int, syllables: str = "ka lo mi tu re sa no pi") -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(syllables.split(), k=draw.randint(1, 4))) for _ in range(words))


def documents(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string")


def test_statistics_of_odd_texts(spark):
    rows = [(1, "a b c a b c\n\nx# é\nx# é\n \n"), (2, None), (3, ""), (4, "a b c\na b c"), (None, "A")]
    found = {r["doc_id"]: tuple(r["statistics"]) for r in rules.text_statistics(documents(spark, rows)).collect()}
    # words, characters, symbols, repeated lines, words in repeated windows, lines, capitals
    assert found == {1: (10, 12, 2, 1, 6, 3, 0), 2: (0,) * 7, 3: (0,) * 7, 4: (6, 6, 0, 1, 6, 2, 0), None: (1, 1, 0, 0, 0, 1, 1)}


def test_decision_list_finds_a_planted_rule_and_nothing_in_noise():
    draw = np.random.default_rng(3)
    table = {"a": draw.random(3000), "b": draw.random(3000)}
    planted = (table["a"] > 0.8) & (table["b"] <= 0.5)
    learned = rules.learn_decision_list(table, planted)
    rejected = np.zeros(3000, bool)
    for rule in learned:
        rejected |= np.logical_and.reduce([c.holds(table) for c in rule])
    assert (rejected == planted).mean() > 0.98
    assert rules.learn_decision_list(table, draw.random(3000) < 0.3) == []
    assert rules.learn_decision_list({"a": np.zeros(0)}, np.zeros(0, bool)) == []


def test_learned_rules_reject_symbols_and_keep_prose(spark):
    rows = [(i, prose(i, 80) if i % 3 else prose(i, 80).replace(" ", "### ")) for i in range(240)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(0, 240, 2)] + [(1, None), (None, 0)], "doc_id long, quality int")
    docs = documents(spark, rows)
    learned = rules.learn_rules(docs, labels)
    found = rules.text_statistics(docs).select("doc_id", rules.verdict(learned, "statistics").alias("kept"))
    assert all(r["kept"] == (r["doc_id"] % 3 > 0) for r in found.collect())


def test_languages_of_held_out_texts(spark):
    kinds = {"aa": "ka lo mi tu re", "bb": "schu ver ung ein", "cc": "ño que ción ado"}
    rows = [(i, prose(i, 60, kinds[lang]), lang) for i, lang in enumerate(sorted(kinds) * 30)]
    docs = spark.createDataFrame([*rows, (500, None, "aa"), (501, "12 !?", None)], "doc_id long, text string, lang string")
    filters = language.learn_languages(docs.filter(~language.held_out()))
    found = language.identify_languages(docs, filters).collect()
    assert all(r["language"]["lang_pred"] == r["lang"] for r in found if r["doc_id"] < 500)
    assert [tuple(r["language"]) for r in found if r["doc_id"] >= 500] == [("und", 0.0)] * 2
    none = language.learn_languages(docs.limit(0))
    assert {r["language"]["lang_pred"] for r in language.identify_languages(docs, none).collect()} == {"und"}


def test_more_than_64_languages(spark):
    letters = "abcdefghijklmnopqrstuvwxyz"
    kinds = {f"x{i}": " ".join("".join(random.Random(i).choices(letters, k=3)) + "".join(random.Random(i + 500 + j).choices(letters, k=2)) for j in range(4)) for i in range(0, 1300, 10)}
    rows = [(i, prose(i, 60, kinds[lang]), lang) for i, lang in enumerate(sorted(kinds) * 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language.identify_languages(docs, language.learn_languages(docs)).collect()
    assert len(kinds) == 130 and all(r["language"]["lang_pred"] == r["lang"] for r in found)


def test_documents_in_an_unlearned_language_go(spark):
    kinds = {"en": "the and ing her was", "fr": "que les ait eux oui", "de": "the und ing ver war"}
    rows = [(i, prose(i, 80, kinds[lang]), None if lang == "de" else lang) for i, lang in enumerate(sorted(kinds) * 200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = [r["lang"] for r in corpus_pipeline.known_language(spark, docs, "").collect()]
    assert kept.count(None) == 0
    assert len(kept) >= 0.97 * 400


def test_passages_are_found_with_a_changed_word_and_by_blocks(spark):
    passage, short = prose(900, 30), "kalo mitu resa nopi lolo"
    changed = passage.split()
    changed[14] = "other"
    rows = [(1, f"{prose(1, 40)} {passage} {prose(2, 9)}"), (2, f"{prose(3, 9)} {' '.join(changed).upper()}."), (3, prose(4, 500)), (4, None), (5, ""), (6, f"{short}, {prose(5, 20)}"), (7, " ".join(passage.split()[:6]))]
    benchmark = spark.createDataFrame([(10, passage), (11, short), (12, None), (13, "ka lo")], "item_id long, text string")
    docs = documents(spark, rows)
    found = {(r["doc_id"], r["item_id"], r["first_word"]) for r in decontaminate.find_passages(docs, benchmark).collect()}
    assert found == {(1, 10, 40), (2, 10, 9), (6, 11, 0)}
    parts = decontaminate.passage_blocks(benchmark, block_words=10)
    assert len(parts) > 1 and sum(p.count() for p in parts) == 3
    clashing = docs.withColumnRenamed("doc_id", "found")
    assert sorted(r["found"] for r in decontaminate.drop_contaminated(clashing, benchmark).collect()) == [3, 4, 5, 7]


def test_every_overlap_that_agrees_enough_is_found():
    for length in range(5, 17):
        passage = [f"w{i}" for i in range(length)]
        stretch = min(length, decontaminate.STRETCH)
        differing = next(k for k in range(length, -1, -1) if (stretch - k) / stretch >= decontaminate.AGREEING)
        changed = [" ".join("other" if i in places else word for i, word in enumerate(passage)) for places in combinations(range(length), differing)]
        found = decontaminate.Passages.of([1], [" ".join(passage)]).find(pa.array([f"before {text} after" for text in changed]))
        assert all(found), length


def test_passages_equal_a_comparison_at_every_place(spark):
    """Made-up texts of few words, so that passages of 1 to 20 words agree in part at many places."""
    draw = random.Random(12)

    def some_words(n):
        return [draw.choice("abcdefgh") for _ in range(n)]

    items = {i: some_words(draw.choice([1, 2, 3, 4, 6, 9, 13, 20])) for i in range(24)}
    texts_ = {}
    for i in range(60):
        words = some_words(draw.choice([0, 3, 30, 80]))
        part = draw.choice(list(items.values()))
        part = [draw.choice("abxy") if draw.random() < 0.1 else w for w in part]
        place = draw.randint(0, len(words))
        texts_[i] = words[:place] + part + words[place:]
    expected = set()
    for i, words in texts_.items():
        for item, passage in items.items():
            stretch, best = min(len(passage), decontaminate.STRETCH), None
            for shift in range(-len(passage) + 1, len(words)):
                low, high = max(0, -shift), min(len(passage), len(words) - shift)
                same = [passage[k] == words[k + shift] for k in range(low, high)]
                share = max((sum(same[k : k + stretch]) / stretch for k in range(len(same) - stretch + 1)), default=0)
                if share >= decontaminate.AGREEING and (best is None or share > best[4]):
                    best = (i, item, low + shift, high - low, share)
            expected |= {best} - {None}
    docs = documents(spark, [(i, " ".join(words)) for i, words in texts_.items()])
    benchmark = spark.createDataFrame([(i, " ".join(words)) for i, words in items.items()], "item_id long, text string")
    for block_words in (decontaminate.BLOCK_WORDS, 100):
        found = decontaminate.find_passages(docs, benchmark, block_words)
        assert set(map(tuple, found.collect())) == expected
    clean = {i for i in texts_} - {found[0] for found in expected if len(items[found[1]]) >= 5}
    assert {r["doc_id"] for r in decontaminate.drop_contaminated(docs, benchmark, block_words=100).collect()} == clean
    nothing = benchmark.limit(0)
    assert decontaminate.find_passages(docs, nothing).count() == 0 and decontaminate.drop_contaminated(docs, nothing).count() == 60
    assert decontaminate.find_passages(docs.limit(0), benchmark).count() == 0


def test_passages_in_scripts_without_spaces():
    passages = decontaminate.Passages.of([1, 2], ["水在零度时会结成冰", "น้ำแข็งละลายเมื่อร้อน"])
    found = passages.find(pa.array(["我们知道，水在零度时会结成冰。", "เรารู้ว่าน้ำแข็งละลายเมื่อร้อนมาก", "今天天气很好", "水在零度时不会结冰"]))
    assert [[x["item_id"] for x in text] for text in found] == [[1], [2], [], []]


def test_licences_by_line_and_paragraph(spark):
    apache = next(t for n, t in licenses.TEMPLATES if n == "Apache-2.0" and len(t) > 100)
    wrapped = apache.replace(". ", ".\n").replace("; ", ";\n")
    rows = [(1, f"{prose(1, 50)}\nReleased under the MIT licence.\n{prose(2, 5)}"), (2, f"{prose(3, 9)}\n\n{wrapped}\n\n{prose(4, 9)}"), (3, "the licence of the school was under review"), (4, None), (5, "All rights reserved.")]
    found = {(r["doc_id"], r["license"]) for r in licenses.scan_licenses(documents(spark, rows), 0.7).collect()}
    assert found == {(1, "MIT"), (2, "Apache-2.0"), (5, "proprietary")}
    assert licenses.dice(Counter("aab"), Counter("ab")) == pytest.approx(0.8)


def test_licences_amid_other_words(spark):
    notices = {
        1: ("Copyright (c) 2019 Acme Inc. All rights reserved.", "proprietary"),
        2: ("Copyright 2020 The Authors. Licensed under the Apache License, Version 2.0.", "Apache-2.0"),
        3: (f"{prose(1, 50)} Released under the MIT License. {prose(2, 50)}", "MIT"),
    }
    rows = [(i, text) for i, (text, _) in notices.items()] + [(4, "All rights"), (5, "reserved. All"), (6, f"{notices[3][0]} {notices[3][0]}")]
    found = {(r["doc_id"], r["license"], r["similarity"], r["passages"]) for r in licenses.scan_licenses(documents(spark, rows)).collect()}
    assert found == {(i, name, 1.0, 1) for i, (_, name) in notices.items()} | {(6, "MIT", 1.0, 2)}


def test_neighbouring_licences_are_told_apart(spark):
    gnu = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."
    notices = [
        ("This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.", {"CC-BY-NC-4.0"}),
        ("This work is licensed under a Creative Commons Attribution 3.0 Unported License.", {"CC-BY-3.0"}),
        ("Licensed under CC BY-NC-SA 4.0.", {"CC-BY-NC-SA-4.0"}),
        (gnu.format(""), {"GPL-3.0"}),
        (gnu.format("").replace("version 3", "version 2"), {"GPL-2.0"}),
        (gnu.format("Lesser "), {"LGPL-3.0"}),
        (gnu.format("Affero "), {"AGPL-3.0"}),
        ("This work is licensed under the GNU General Public License.", {"GPL"}),
        ("Licensed under the Mozilla Public License 2.0", {"MPL-2.0"}),
        ("This module is not licensed under the MIT License.", set()),
        ("This work is not licensed under the GNU General Public License, version 2.", set()),
        ("This is free and unencumbered software released into the public domain.", {"Unlicense"}),
        ("# SPDX-License-Identifier: MIT", {"MIT"}),
        ("/* SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note) OR BSD-3-Clause */", {"GPL-2.0-only", "BSD-3-Clause"}),
        *((text, {name}) for name, text in licenses.TEMPLATES),
    ]
    found = [set() for _ in notices]
    for r in licenses.scan_licenses(documents(spark, [(i, text) for i, (text, _) in enumerate(notices)])).collect():
        found[r["doc_id"]].add(r["license"])
    assert found == [names for _, names in notices]


def test_licences_are_found_wherever_a_passage_is_alike_enough(spark):
    """Shuffled and edited template words against the coefficient of every passage."""
    draw = random.Random(12)
    known = {t: licenses_words(t) for _, t in licenses.TEMPLATES if len(t.split()) < 9}
    rows = []
    for i in range(150):
        words = [*draw.choice(list(known.values())), *draw.choice(list(known.values()))]
        for _ in range(draw.randint(0, 4)):
            at = draw.randrange(len(words))
            words[at : at + draw.randint(0, 1)] = draw.choices(["ka", "license", "the", "under", "licensed"], k=draw.randint(0, 2))
        rows.append((i, " ".join(words)))
    templates = [Counter(zip(t, t[1:])) for t in (licenses_words(t) for _, t in licenses.TEMPLATES)]
    want = set()
    for i, text in rows:
        words = text.split()
        passages = [Counter(zip(words[a:b], words[a + 1 : b])) for a in range(len(words)) for b in range(a + 2, len(words) + 1)]
        if any(licenses.dice(p, t) >= licenses.THRESHOLD for p in passages for t in templates):
            want.add(i)
    assert {r["doc_id"] for r in licenses.scan_licenses(documents(spark, rows)).collect()} == want and 20 < len(want) < 150


def licenses_words(text):
    return re.findall("[a-z0-9]+", text.lower())


def test_passages_equal_a_comparison_at_every_place(spark):
    draw = random.Random(4)
    items = [(i, [f"w{draw.randrange(60)}" for _ in range(draw.choice([1, 3, 5, 8, 13, 14, 30]))]) for i in range(25)]
    rows = [(900, []), (901, None)]
    for i in range(120):
        words = [f"w{draw.randrange(60)}" for _ in range(draw.randint(0, 30))]
        item = list(draw.choice(items)[1])
        for _ in range(draw.randint(0, 4)):
            item[draw.randrange(len(item))] = "changed"
        at = draw.randint(0, len(words))
        rows.append((i, [*words[:at], *item, *words[at:]]))
    want = {}
    for doc, text in ((i, t or []) for i, t in rows):
        for number, item in items:
            length, best = min(decontaminate.STRETCH, len(item)), (0, None)
            for shift in range(-len(item), len(text)):
                low, high = max(0, -shift), min(len(item), len(text) - shift)
                agree = [item[k] == text[k + shift] for k in range(low, high)]
                for k in range(len(agree) - length + 1):
                    share = sum(agree[k : k + length]) / length
                    if share > best[0]:
                        best = share, (low + shift, high - low)
            if best[0] >= decontaminate.AGREEING:
                want[doc, number] = (*best[1], best[0])
    docs = documents(spark, [(i, None if t is None else " ".join(t)) for i, t in rows])
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in items], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): (r["first_word"], r["n_words"], pytest.approx(r["share"])) for r in decontaminate.find_passages(docs, benchmark).collect()}
    assert found == want and len(want) > 60
    assert decontaminate.find_passages(docs, benchmark.limit(0)).count() == 0 == decontaminate.find_passages(docs.limit(0), benchmark).count()


def test_statistics_equal_a_count_word_by_word(spark):
    draw = random.Random(5)
    rows = [(i, "".join(draw.choices(["a", "b", "É", "#", "<", " ", "  ", "\n", "\t", "\u00a0", "a b a ", "\na b\n"], k=draw.randint(0, 60)))) for i in range(200)]
    want = {}
    for i, text in rows:
        words, seen, repeated_lines = re.findall("[^\x20\x09-\x0D]+", text), set(), 0
        for line in text.split("\n"):
            if re.search("[^\x20\x09-\x0D]", line):
                repeated_lines += line in seen
                seen.add(line)
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {k + j for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for j in range(3)}
        want[i] = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated_lines, len(covered))
    assert {r["doc_id"]: tuple(r["statistics"])[:5] for r in rules.text_statistics(documents(spark, rows)).collect()} == want


def test_fluency_equals_the_definition(spark):
    check_fluency(spark, [(i, prose(i % 25, 40, "ka lo")) for i in range(40)] + [(90, None), (91, " "), (92, "Ka")])


def test_fluency_counts_every_word_of_a_large_vocabulary(spark):
    draw = random.Random(6)
    rare = [(i, " ".join(f"x{j}" for j in range(i * 700, i * 700 + 1000))) for i in range(150)]
    mixed = [(200 + i, " ".join(draw.choice([f"x{draw.randrange(105_000)}", "ka", "lo", f"x{draw.randrange(300)}"]) for _ in range(300))) for i in range(50)]
    check_fluency(spark, [*rare, *mixed, (300, "never seen words never seen words"), (301, rare[7][1])])


def check_fluency(spark, rows):
    words = {i: (t or "").lower().split() for i, t in rows}
    single = Counter(w for t in words.values() for w in t)
    own = {i: Counter(zip(t, t[1:])) for i, t in words.items()}
    pairs, everything = Counter(), single.total()
    for counted in own.values():
        pairs.update(counted)
    found = {r["doc_id"]: r for r in fluency.score_fluency(documents(spark, rows)).collect()}
    assert len(found) == len(rows)
    for i, t in words.items():
        if not t:
            assert found[i]["score"] is None
            continue
        total = math.log(single[t[0]] / everything)
        for (v, w), n in own[i].items():
            others = pairs[v, w] - n
            total += n * math.log(others / single[v] if others else fluency.BACKOFF * single[w] / everything)
        assert found[i]["score"] == pytest.approx(total / len(t), abs=1e-5)
