"""Each corpus operator against a plain Python version of what it promises.

All rows are made up for these tests, also those that look like secrets.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from meterflow.llm import (
    components,
    decontamination,
    exact_dedup,
    language_id,
    license_scan,
    line_dedup,
    near_dedup,
    repeated_passages,
    secret_scan,
    source_mixing,
    url_filter,
)
from meterflow.llm.tables import stored

KIND = "doc_id long, text string, lang string, source string, kept string, size string"
WORDS = [a + b for a in "ba ce di fo gu ha je ki".split() for b in "lon mar tis ver zun".split()]


def _texts() -> list[str | None]:
    rng = random.Random(5)
    base = [" ".join(rng.choices(WORDS, k=n)) for n in (300, 180, 90, 12, 2, 1)]
    texts: list[str | None] = [None, "", " \n ", "é", *base, *base[:3], base[0].replace(" ", "\n", 3)]
    for text in base[:2] * 4:
        words = text.split()
        words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    texts.append(base[1] + " " + base[2])
    return texts


@pytest.fixture(scope="module")
def documents(spark):
    """Odd texts, copies and near copies, with columns named like results."""
    rows = [(i, t, "xx", None if i % 5 == 0 else f"s{i % 3}", "x", "y") for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, KIND)


def _space(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def test_exact_groups(documents):
    groups = defaultdict(list)
    for i, text in enumerate(_texts()):
        groups[_space(text)].append(i)
    expected = {i: (min(g), len(g), i == min(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    assert {r[0]: tuple(r[1:]) for r in exact_dedup.exact_groups(documents).collect()} == expected
    kept = exact_dedup.drop_exact_copies(documents)
    assert kept.columns == documents.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(min(g) for g in groups.values())


def test_only_equal_texts_are_dropped(spark):
    rows = [(None, "a"), (None, "b"), (None, "b"), (None, "c"), (1, "c"), (2, "c"), (3, "d"), (3, "e"), (3, "e"), (4, "d")]
    kept = exact_dedup.drop_exact_copies(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect()), key=lambda r: r[1]) == [(None, "a"), (None, "b"), (1, "c"), (3, "d"), (3, "e")]


def test_one_text_with_most_rows(spark):
    rows = spark.createDataFrame([(i, "same" if i % 4 else f"t{i}") for i in range(400)], "doc_id long, text string")
    result = exact_dedup.exact_groups(rows).where("kept").collect()
    assert {(r.keep_id, r.group_size) for r in result} == {(1, 300), *((i, 1) for i in range(0, 400, 4))}


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(1)
    rows = [(i, rng.choice(["a", "b", "c", None]), rng.randrange(0, 200)) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, words long")
    mix = [r.asDict(True) for r in source_mixing.mix_copies(docs, size=docs.words).collect()]
    assert max(r["copies"] for r in mix) <= 3 and len(mix) == len(rows)
    total = sum(r[2] for r in rows)
    targets = {r["row"]["source"]: r["target"] for r in mix}
    for source, weight in {"a": 5, "b": 2, "c": 1, None: 5}.items():
        taken = sum(r["copies"] * r["size"] for r in mix if r["row"]["source"] == source)
        assert targets[source] == pytest.approx(total * weight / 13) and taken == pytest.approx(targets[source], rel=0.02)


def test_a_full_source_passes_its_excess_on(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 500), ("c", 490), ("d", 0)], "source string, source_size long")
    got = {r.source: r.target for r in source_mixing.source_targets(sizes).collect()}
    assert got == pytest.approx({"a": 30, "b": 970 * 2 / 3, "c": 970 / 3, "d": 0})


def _components(texts, words, percent):
    sets = {}
    for i, text in enumerate(texts):
        w = _space(text).lower().split()
        n = min(words, len(w))
        sets[i] = {tuple(w[k : k + n]) for k in range(len(w) - n + 1)} if n else set()
    group = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]) > 0:
                low, high = sorted((group[i], group[j]))
                group = {k: low if v == high else v for k, v in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize("words, percent", [(3, 90), (5, 80)])
def test_similar_components(documents, words, percent):
    result = near_dedup.similar_components(documents, words, percent)
    assert {r[0]: (r[1], r[2]) for r in result.collect()} == _components(_texts(), words, percent)


def test_similar_components_of_groups_in_several_blocks(documents, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_SETS", 2)
    result = near_dedup.similar_components(documents, 3, 90)
    assert {r[0]: (r[1], r[2]) for r in result.collect()} == _components(_texts(), 3, 90)


def test_chains_of_near_copies(spark, monkeypatch):
    """Texts that drift away from a common start, so that many of a group are
    linked with one another but not with its leader."""
    monkeypatch.setattr(near_dedup, "BLOCK_SETS", 5)
    rng = random.Random(5)
    texts = []
    for _ in range(6):
        words = [f"w{i}" for i in range(40)]
        for step in range(18):
            words[rng.randrange(10, 40)] = f"x{rng.randrange(10**6)}"
            if step >= 6:
                texts.append(" ".join(words))
    rng.shuffle(texts)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    expected = _components(texts, 3, 75)
    assert 3 < len({c for _, c in expected.values()}) < 20
    assert {r[0]: (r[1], r[2]) for r in near_dedup.similar_components(docs, 3, 75).collect()} == expected


def test_blocks_of_small_groups(spark, documents, monkeypatch):
    monkeypatch.setattr(near_dedup, "LISTED_SETS", 2)
    test_similar_components_of_groups_in_several_blocks(documents, monkeypatch)
    test_chains_of_near_copies(spark, monkeypatch)


def test_small_groups_are_not_dealt_with_their_bits(spark, monkeypatch):
    """Different texts in groups of three that start with the same words."""
    texts = [f"start{i // 3} of a text " + " ".join(f"w{i}x{k}" for k in range(30)) for i in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    dealt, pairs_apart = [], near_dedup._pairs_apart

    def counted(entries, percent):
        dealt.append(entries.count())
        return pairs_apart(entries, percent)

    monkeypatch.setattr(near_dedup, "_pairs_apart", counted)
    assert {r[0]: (r[1], r[2]) for r in near_dedup.similar_components(docs, 3, 80).collect()} == _components(texts, 3, 80)
    assert dealt == [0]


def test_stars_are_components_at_once(spark, monkeypatch):
    written = []
    monkeypatch.setattr(components, "stored", lambda df, name: written.append(name) or stored(df, name))
    links = spark.createDataFrame([(1, 2), (3, 1), (1, 3), (7, 5), (6, 5), (4, 4)], "a long, b long")
    expected = {1: 1, 2: 1, 3: 1, 5: 5, 6: 5, 7: 5}
    assert sorted(map(tuple, components.connected_components(links).collect())) == sorted(expected.items())
    assert len(written) == 1
    chain = spark.createDataFrame([(i, i + 1) for i in range(9)] + [(20, 22), (21, 22)], "a long, b long")
    expected = dict.fromkeys(range(10), 0) | dict.fromkeys((20, 21, 22), 20)
    assert sorted(map(tuple, components.connected_components(chain).collect())) == sorted(expected.items())


def test_repeated_passages(documents):
    data = {i: (t or "").encode() for i, t in enumerate(_texts())}
    seen = Counter(b[i : i + 400] for b in data.values() for i in range(len(b) - 399))
    expected = {}
    for doc, b in data.items():
        gone = {k for i in range(len(b) - 399) if seen[b[i : i + 400]] > 1 for k in range(i, i + 400)}
        expected[doc] = bytes(x for i, x in enumerate(b) if i not in gone)
    assert any(len(expected[i]) < len(data[i]) for i in data)
    assert {r.doc_id: bytes(r.kept) for r in repeated_passages.remove_repeated_passages(documents).collect()} == expected


def test_passages_repeated_by_rows_without_an_id_of_their_own(spark):
    """Rows with the same id or none, in one batch and in several."""
    rng = random.Random(9)
    copied, shared, *own = (" ".join(rng.choices(WORDS, k=n)) for n in (150, 120, 60, 70, 80, 90))
    rows = [(1, copied), (1, copied), (2, own[0] + shared), (2, own[1]), (None, shared + own[2]), (None, own[3]), (3, None), (3, None)]
    seen = Counter(t.encode()[i : i + 400] for _, t in rows if t for i in range(len(t) - 399))
    expected = Counter()
    for doc, text in rows:
        data = (text or "").encode()
        gone = {k for i in range(len(data) - 399) if seen[data[i : i + 400]] > 1 for k in range(i, i + 400)}
        expected[doc, bytes(x for i, x in enumerate(data) if i not in gone)] += 1
    assert expected[1, b""] == 2 and (2, rows[2][1].encode()) not in expected
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    for parts in (documents.coalesce(1), documents.repartition(8)):
        kept = repeated_passages.remove_repeated_passages(parts).collect()
        assert Counter((r.doc_id, bytes(r.kept)) for r in kept) == expected


def test_a_passage_in_most_texts(monkeypatch):
    """Compared a few strings at a time, as a very large group would be."""
    rng = random.Random(8)
    passage = " ".join(rng.choices(WORDS, k=150))
    texts = ["".join(rng.choices("abc", k=210)) + passage + " ".join(rng.choices(WORDS, k=40 + i % 3)) for i in range(60)]
    members = [(t[300:640].encode(), t[200:300].encode(), i, 300) for i, t in enumerate(texts)]
    whole = repeated_passages.repeated_starts([members], 400)
    assert whole.shape[1] > 0
    covered = {(d, s) for d, a, b in whole.T.tolist() for s in range(a, b + 1)}
    monkeypatch.setattr(repeated_passages, "BLOCK_STRINGS", 60 * 7)
    parts = [repeated_passages.repeated_starts([part], 400) for part in repeated_passages.narrowed(members, 400)]
    assert len(parts) > 3
    assert {(d, s) for part in parts for d, a, b in part.T.tolist() for s in range(a, b + 1)} == covered


def test_benchmark_hits_in_several_blocks(spark, documents):
    items = [(1, " ".join(_texts()[4].split()[20:40])), (2, "é"), (3, None), (4, "not there at all"), (None, "é"), (2, "é")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block_bytes in (1 << 20, 60):
        hits = {r.doc_id: r for r in decontamination.benchmark_hits(documents, benchmark, block_bytes=block_bytes).collect()}
        assert hits[4].items == ["1"] and hits[4].n_hit == 20 and hits[3].items == ["2"] and hits[3].n_hit == 1
        assert hits[0].n_words == 0 and hits[5].n_hit == 0


def test_languages(spark):
    speech = {"a": "the thing with that other", "b": "der und nicht eine schöne", "c": "le une être avec pour"}
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choices(speech[k].split(), k=20)), k) for i, k in enumerate(list(speech) * 40)]
    model = language_id.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = ["nicht eine und der", "with the other thing", None, "", "12 !!", "пример текста на другом языке " * 20]
    docs = spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string")
    got = {r.doc_id: r for r in language_id.identify_languages(docs, model).collect()}
    assert [got[i].lang_pred for i in range(5)] == ["b", "a", "und", "und", "und"]
    assert not got[0].rejected and all(got[i].rejected for i in range(2, 6))


def test_languages_are_learned_one_at_a_time(spark, monkeypatch):
    rows = [(f"{lang * 3} {lang}{i} {lang * 2}", lang) for lang in ("ab", "kl", "xy") for i in range(10)]
    sizes, unit_vectors = [], language_id.unit_vectors
    monkeypatch.setattr(language_id, "unit_vectors", lambda counts, idf: sizes.append(len(counts)) or unit_vectors(counts, idf))
    model = language_id.fit_languages(spark.createDataFrame(rows, "text string, lang string"))
    assert sizes == [10, 10, 10]
    assert set(model.languages) == {"ab", "kl", "xy"}


def test_secrets():
    text = 'password = "hunter2hunter2" AKIA' + "A1B2" * 5 + " é token: abc bearer q8Zr4TnX0vLb7KcYw2Pd9HsJ5mEf3GuA end"
    known = secret_scan.known_secrets(text)
    assert [(secret_scan.KINDS[k], text[a:b]) for a, k, b in known] == [
        ("assign", 'password = "hunter2hunter2'),
        ("access", "AKIA" + "A1B2" * 5),
    ]
    novel = secret_scan.novel_secrets(text, known, secret_scan.Novelty())
    assert [text[a:b] for a, _, b in novel] == ["q8Zr4TnX0vLb7KcYw2Pd9HsJ5mEf3GuA"]


@pytest.mark.parametrize("length", [32, 190, 1600])
@pytest.mark.parametrize("form", ["the bearer {}", "bearer" + " of it" * 32 + " {} end", "{} is the bearer key", "{}" + " so it" * 32 + " bearer"])
def test_secrets_are_found_whole_on_both_sides_of_the_word(form, length):
    """The keys are random characters made up for this test."""
    key = "".join(random.Random(length).choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", k=length))
    text = form.format(key)
    assert [text[a:b] for a, _, b in secret_scan.novel_secrets(text, [], secret_scan.Novelty())] == [key]


def test_a_sensitive_word_inside_a_secret():
    """The key is made up for this test."""
    key = "q8Zr4TnX0vLb7KcYw2PdAuTh9HsJ5mEf3GuAx6Rk1Wq"
    assert secret_scan.novel_secrets(f"see {key} here", [], secret_scan.Novelty()) == [(4, 3, 4 + len(key))]


def test_licenses(spark):
    texts = [
        "Intro |\nReleased under the MIT License. More.",
        "Permission is hereby granted, free of charge, to any person obtaining\na copy of it. The software is provided \"as is\", without warranty of any kind.",
        "Licensed under the Apache License, Version 2.0. All rights reserved.",
        None,
        "No terms here.",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.licenses for r in license_scan.find_licenses(docs).collect()}
    assert got == {0: ["MIT"], 1: ["MIT"], 2: ["Apache-2.0", "All-Rights-Reserved"], 3: [], 4: []}


def test_each_license_sentence_alone(spark):
    alone = {
        "mit-permission": "Permission is hereby granted, free of charge, to any person obtaining a copy",
        "mit-notice": "The above copyright notice and this permission notice shall be included in all copies",
        "mit-warranty": "The software is provided as is, without warranty of any kind",
        "isc-permission": "Permission to use, copy, modify, and/or distribute this software for any purpose",
        "bsd-redistribution": "Redistribution and use in source and binary forms, with or without modification",
        "bsd-source": "Redistributions of source code must retain the above copyright notice",
        "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice",
        "bsd-endorse": "Names may be used to endorse or promote products derived from this software",
        "bsd-warranty": "This software is provided by the authors as is and any express or implied warranties",
        "agpl3": "GNU Affero General Public License, version 3",
        "lgpl2.1": "GNU Lesser General Public License, version 2.1",
        "lgpl3": "GNU Lesser General Public License, version 3",
        "gpl2": "GNU General Public License, version 2",
        "gpl3": "GNU General Public License, version 3",
        "gpl-any": "GNU General Public License",
        "gpl-hope": "This program is distributed in the hope that it will be useful",
        "gpl-copy": "You should have received a copy of the GNU terms",
        "apache2": "Licensed under the Apache License, Version 2.0",
        "apache2-compliance": "You may not use this file except in compliance with the License",
        "apache2-warranty": "Unless required by applicable law or agreed to in writing, software distributed under the License",
        "mpl2": "Subject to the terms of the Mozilla Public License, v. 2.0",
        "mpl2-name": "SPDX-License-Identifier: MPL-2.0",
        "epl2": "Made available under the Eclipse Public License v2.0",
        "epl1": "SPDX-License-Identifier: EPL-1.0",
        "cc0": "CC0 1.0 Universal",
        "cc-by-nc-sa": "CC BY-NC-SA 4.0",
        "cc-by-nc-nd": "Creative Commons Attribution-NonCommercial-NoDerivs 3.0",
        "cc-by-nc": "CC BY-NC 4.0",
        "cc-by-sa": "_CC BY-SA 4.0_",
        "cc-by-nd": "Creative Commons Attribution-NoDerivatives 4.0",
        "cc-by": "Available under Creative Commons Attribution 4.0",
        "mit-name": "Available under the MIT License",
        "isc-name": "SPDX-License-Identifier: ISC",
        "bsd3-name": "Licensed under the 3-Clause BSD License",
        "bsd2-name": "SPDX-License-Identifier: BSD-2-Clause",
        "bsd-name": "Available under the BSD License",
        "public-domain": "Placed in the public domain",
        "reserved": "All rights reserved",
        "some-license": "Released under GPL",
    }
    assert list(alone) == list(license_scan.SENTENCES)
    rows = [(name, text) for name, t in alone.items() for text in (t, t.replace(" ", "\n# "))]
    got = license_scan.find_licenses(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert [(r.doc_id, r.sentence_ids) for r in got if r.sentence_ids != [r.doc_id] or not r.licenses] == []


def test_license_names_alone_and_within_a_text(spark):
    names = {
        "CC BY-ND 4.0": "CC-BY-ND",
        "Creative Commons Attribution-NoDerivatives 4.0 International": "CC-BY-ND",
        "CC BY-NC-SA": "CC-BY-NC-SA",
        "CC-BY-NC-ND-4.0": "CC-BY-NC-ND",
        "CC0 1.0": "CC0-1.0",
        "SPDX-License-Identifier: Apache-2.0": "Apache-2.0",
        "SPDX-License-Identifier: MIT": "MIT",
        "SPDX-License-Identifier: GPL-2.0-only": "GPL-2.0",
        "SPDX-License-Identifier: Zlib": "Unknown",
        "Released under GPL-3.0-or-later": "GPL-3.0",
        "Licensed under the LGPLv3": "LGPL-3.0",
        "AGPL-3.0": "AGPL-3.0",
        "Eclipse Public License - v 2.0": "EPL-2.0",
    }
    around = "Notes on the tool. {}\n\nIt reads files and writes a table."
    rows = [(name, text) for name in names for text in (name, around.format(name + "."), f"# {name}\nimport os\n")]
    got = license_scan.find_licenses(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert [(r.doc_id, r.licenses) for r in got if r.licenses != [names[r.doc_id]]] == []


def test_site_lines_and_addresses(spark):
    rows = [(i, f"HTTP://Www.Site.com/a/{i}?x", f"<p>menu</p><p>text {i}</p>") for i in range(10)]
    rows += [(10, None, "<p>menu</p>"), (11, "http://x.org/es/1", None), (12, "no address", "a")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    text = {r.page_id: r.text for r in line_dedup.drop_repeated_lines(pages).collect()}
    assert text == {**{i: f"text {i}" for i in range(10)}, 10: "menu", 11: "", 12: "a"}
    outcomes = pages.where("page_id < 10").selectExpr("url", "true as bad").union(spark.sql("select 'http://fine.com/', false"))
    judged = {r.page_id: r for r in url_filter.judge_urls(pages, outcomes).collect()}
    assert (judged[3].host, judged[3].path, judged[3].verdict) == ("www.site.com", "/a/3", "block")
    assert (judged[11].rule, judged[11].verdict, judged[10].host) == ("org/", "allow", "")


def test_repeated_lines_of_small_sites(spark):
    rows = [(10 * n + i, f"http://site{n}.com/{i}", f"<p>text {i}</p><p>footer</p>") for n in range(1, 5) for i in range(n)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    text = {r.page_id: r.text for r in line_dedup.drop_repeated_lines(pages).collect()}
    assert text == {10: "text 0\nfooter", **{10 * n + i: f"text {i}" for n in range(2, 5) for i in range(n)}}


def test_empty_tables(spark):
    none = spark.createDataFrame([], KIND)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    model = language_id.fit_languages(none)
    for result in (
        exact_dedup.drop_exact_copies(none),
        source_mixing.mixed_documents(none),
        near_dedup.drop_near_copies(none),
        repeated_passages.remove_repeated_passages(none),
        decontamination.drop_contaminated(none, benchmark),
        language_id.drop_unidentified(none, model),
        secret_scan.find_secrets(none),
        license_scan.find_licenses(none),
    ):
        assert result.count() == 0


def test_a_frequent_ngram_is_dealt_to_several_tasks(spark):
    """Levels 16 and 28 in the top six bits: one part and eight."""
    few, many = 16 << 58, (28 << 58) + 5
    entries = spark.createDataFrame([(g, i) for g in (few, many, 3) for i in range(400)], "ngram long, id long")
    groups = spark.createDataFrame([(few, "few"), (many, "many")], "ngram long, name string")
    got = near_dedup.with_ngram_groups(entries, groups)
    assert Counter((r["name"], r["id"]) for r in got.collect()) == Counter((n, i) for n in ("few", "many") for i in range(400))


def test_names_of_sets_have_two_independent_halves(spark):
    texts = ["a b c d", "b c d a", "A  b c d", "", None, "c d"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rarity = near_dedup.ngram_rarity(docs, 2)
    names = {r.doc_id: bytes(r.set_id) for r in near_dedup.describe_sets(docs, 2, 80, rarity).collect()}
    assert names[0] == names[2] and names[3] == names[4] == bytes(16) and len(set(names.values())) == 4
    assert all(n[:8] != n[8:] for i, n in names.items() if i not in (3, 4))
