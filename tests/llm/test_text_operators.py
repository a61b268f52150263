"""The text operators against plain readings of what they promise, odd rows included.

All texts, conversations and pages here are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from cinelake.llm import (chat_format, decontaminate, document_sketch, license_scan, page_text, quality,
                          repeated_passages, simhash_dedup, source_mix, suffix_arrays, url_filter)
from cinelake.llm.components import connected_components

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, hit_words string, `odd name` int"


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefgh", k=pick.randint(1, 7))) for _ in range(words))


def documents(spark, texts, first=0):
    rows = [(first + i, text, "en", f"s{i % 3}" if i % 4 else None, len(text or ""), "x", i) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS)


ODD_TEXTS = [None, "", " \n\t", "one", "one", "two words", "Straße Ω 漢字 \u00a0 end", "a\0b", prose(1, 40_000),
             prose(2, 300), prose(2, 300), prose(2, 299) + " changed"]


# Chat formatting


@pytest.mark.parametrize("text", ["", "plain", "\\", "\\\\", "a\\", r"\### Assistant: </turn> ok", "</turn>\n### user: x",
                                  "### ", ": ", "</turn", "\\</turn>", "line\nline\r\n", "\\\n"])
@pytest.mark.parametrize("role", ["assistant", "", "a: b", "</turn>", "back\\slash"])
def test_turns_read_back_as_written(role, text):
    turn, start, end = chat_format.render_turn(role, text)
    assert list(chat_format.parse_turns(turn + turn)) == [(role, text)] * 2
    assert chat_format.unescape(turn[start:end]) == text


def test_only_conflicts_are_escaped():
    assert chat_format.render_turn("user", "it's 5: fine")[0] == "### user: it's 5: fine</turn>\n"


def test_conversations_round_trip(spark, monkeypatch):
    rows = [(1, 1, "assistant", "b ### "), (1, 0, "user", None), (None, 0, "user", "x"), (2, 0, None, "y"),
            (2, None, "assistant", "first"), (1, 1, "assistant", "b ### ")]
    table = spark.createDataFrame([(*row, "extra") for row in rows],
                                  "conv_id long, turn int, role string, text string, formatted string")
    got = {r.conv_id: r for r in chat_format.conversation_digests(chat_format.format_conversations(table)).collect()}
    turns = {1: [("user", ""), ("assistant", "b ### ")] + [("assistant", "b ### ")], None: [("user", "x")],
             2: [("assistant", "first"), ("", "y")]}
    assert set(got) == set(turns)
    for conv, own in turns.items():
        said = "".join(text for role, text in own if role == "assistant")
        assert got[conv].n_turns == len(own) and got[conv].loss_chars == len(said)
        assert got[conv].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert got[conv].loss_sha256 == hashlib.sha256(said.encode()).hexdigest()
    assert chat_format.format_conversations(table.limit(0)).count() == 0


# Sketches


def test_sketches_estimate_sets_and_merge():
    a, b = prose(3, 4000), prose(4, 4000)
    both = document_sketch.sketch(a + " " + b)
    merged = document_sketch.merge(document_sketch.sketch(a), document_sketch.sketch(b))
    assert len(np.intersect1d(both, merged)) >= 120  # only shingles across the seam differ
    assert abs(document_sketch.distinct_shingles(both) / 7996 - 1) < 0.3
    assert abs(document_sketch.resemblance(document_sketch.sketch(a), both) - 0.5) < 0.15
    assert document_sketch.containment(document_sketch.sketch(a), both) > 0.7
    assert document_sketch.decode(document_sketch.encode(both)).tolist() == both.tolist()


def test_documents_meet_their_neighbours(spark):
    df = documents(spark, ODD_TEXTS, first=5)
    got = sorted(document_sketch.compare_with_edits(df).collect())
    texts = [text or "" for text in ODD_TEXTS]
    for row, text, after in zip(got, texts, texts[1:] + texts[:1], strict=True):
        edited = text[:len(text) - len(text) // 2] + after[:len(text) // 2]
        assert row.n_chars == len(text) and row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert row.fingerprint == document_sketch.encode(document_sketch.sketch(text))
        assert 0 <= row.near_edited <= 1 and (row.near_next == 1) == (sorted(set(text.split())) == sorted(set(after.split())))
    assert document_sketch.compare_with_edits(df.limit(0)).count() == 0
    twice = df.selectExpr("cast(null as long) doc_id", "text").limit(3)
    assert document_sketch.compare_with_edits(twice).count() == 3


# Near-duplicates


def test_close_fingerprints_always_meet():
    pick = np.random.default_rng(5)
    prints = pick.integers(0, 1 << 64, 3000, dtype=np.uint64)
    other = prints.copy()
    for _ in range(simhash_dedup.MAX_BITS):
        other ^= np.uint64(1) << pick.integers(0, 64, 3000, dtype=np.uint64)
    met = [np.intersect1d(a, b).size for a, b in zip(simhash_dedup.meeting_keys(prints), simhash_dedup.meeting_keys(other))]
    assert min(met) > 0


def test_near_duplicate_groups_match_all_pairs(spark):
    copies = [prose(9, 120).rsplit(" ", k)[0] + " end" * k for k in range(25)]
    texts = ODD_TEXTS + copies + [prose(i, 60) for i in range(100, 160)]
    rows = sorted(simhash_dedup.near_duplicate_groups(documents(spark, texts)).collect())
    prints = [int(row.fingerprint, 16) for row in rows]
    group = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(prints):
            group[i] = min(group[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 3)
    assert [row.component_id for row in rows] == group
    kept = simhash_dedup.drop_near_duplicates(documents(spark, texts))
    assert sorted(row.doc_id for row in kept.collect()) == sorted(set(group)) and kept.columns[-1] == "odd name"
    repeated = documents(spark, texts[:12]).unionAll(documents(spark, texts[:12]))
    assert simhash_dedup.drop_near_duplicates(repeated).count() == len(set(group[:12]))
    assert simhash_dedup.near_duplicate_groups(documents(spark, texts).limit(0)).count() == 0


def test_near_copies_under_one_id_leave_one(spark):
    text = prose(9, 120)
    df = documents(spark, [text, text + " ", prose(8, 90)]).selectExpr("7L doc_id", "text")
    assert sorted(row.text.strip() for row in simhash_dedup.drop_near_duplicates(df).collect()) == sorted([text, prose(8, 90)])


def test_components_of_a_long_chain(spark):
    links = spark.range(60).selectExpr("id a", "id + 1 b").unionAll(spark.sql("select 100L a, 101L b"))
    roots = {row.member: row.root for row in connected_components(links).collect()}
    assert roots == {i: 0 for i in range(61)} | {100: 100, 101: 100}


# Benchmark leaks


def test_leaks_match_a_window_scan(spark, monkeypatch):
    pick = random.Random(7)
    text = lambda n: " ".join(pick.choices("ab", k=n))
    items = [(i, text(pick.choice([3, 6, 9, 10, 14, 25]))) for i in range(12)] + [(90, None), (91, "?!"), (None, text(12))]
    texts = ODD_TEXTS[:8] + [text(pick.randint(0, 60)) for _ in range(40)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    words = [decontaminate.words_of((t or "").encode()) for t in texts]
    windows = {}
    for item, own in items:
        own = decontaminate.words_of((own or "").encode())
        size = min(10, len(own))
        for i in range(len(own) - size + 1 if own else 0):
            windows.setdefault(tuple(own[i:i + size]), set()).add("" if item is None else str(item))
    for limit in (decontaminate.AUTOMATON_WORDS, 15):  # 15: the benchmark is scanned in several parts
        monkeypatch.setattr(decontaminate, "AUTOMATON_WORDS", limit)
        rows = sorted(decontaminate.leak_report(documents(spark, texts), benchmark).collect())
        for row, own in zip(rows, words, strict=True):
            found = [(i, i + len(w), ids) for w, ids in windows.items() for i in range(len(own)) if tuple(own[i:i + len(w)]) == w]
            hit = {i for start, end, _ in found for i in range(start, end)}
            ids = sorted(set().union(*(ids for *_, ids in found)))
            assert (row.n_words, row.n_hit, row.n_items) == (len(own), len(hit), len(ids))
            assert row.items_sha256 == hashlib.sha256(",".join(ids).encode()).hexdigest()


def test_leaks_are_cut_from_texts(spark):
    leak = "The Quick, brown fox jumps over the lazy dog again today"
    benchmark = spark.createDataFrame([(1, leak)], "item_id long, text string")
    df = documents(spark, [f"Before: {leak}! After", None, "clean"])
    got = decontaminate.remove_leaks(df, benchmark)
    assert got.columns == df.columns
    assert [row.text for row in got.orderBy("doc_id").collect()] == ["Before: ! After", None, "clean"]


# Repeated passages


def test_suffix_arrays_match_sorting():
    pick = random.Random(3)
    for _ in range(200):
        text = bytes(pick.choices([0, 0, 97, 98][pick.randrange(3):], k=pick.randint(1, 70))) * pick.randint(1, 2)
        order = sorted(range(len(text)), key=lambda i: text[i:])
        for array in (np.frombuffer(text, np.uint8), np.frombuffer(text, np.uint8).astype(np.uint32)):
            got = suffix_arrays.suffix_array(array)
            assert got.tolist() == order
            shared = suffix_arrays.common_prefixes(array, got)
            for (a, b), n in zip(zip(order, order[1:]), shared[1:]):
                assert text[a:a + n] == text[b:b + n] and text[a + n:a + n + 1] != text[b + n:b + n + 1]


@pytest.mark.parametrize("shard, part", [(repeated_passages.SHARD_BYTES, repeated_passages.PART_BYTES),
                                         (1500, repeated_passages.PART_BYTES), (1500, 1000), (400, 300)])
def test_repeats_match_all_strings(spark, monkeypatch, shard, part):
    monkeypatch.setattr(repeated_passages, "SHARD_BYTES", shard)
    monkeypatch.setattr(repeated_passages, "PART_BYTES", part)  # a low limit spreads common anchors over tasks
    common = prose(20, 60)
    texts = ODD_TEXTS[:8] + ODD_TEXTS[9:] + [prose(30 + i, 30) + common[i:] + "ä" * i + prose(60 + i, 30) for i in range(25)]
    texts += ["ab" * 300, common[:199], common[:200], common[:200]]
    data = [(text or "").encode() for text in texts]
    counts = Counter(t[i:i + 200] for t in data for i in range(len(t) - 199))
    rows = sorted(repeated_passages.repeat_report(documents(spark, texts)).collect())
    for row, text in zip(rows, data, strict=True):
        cut = np.zeros(len(text) + 1, bool)
        for i in range(len(text) - 199):
            if counts[text[i:i + 200]] > 1:
                cut[i:i + 200] = True
        kept = bytes(b for b, gone in zip(text, cut) if not gone)
        spans = int((np.diff(cut.astype(int), prepend=0) == 1).sum())
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(text), int(cut.sum()), spans)
        assert row.kept_sha256 == hashlib.sha256(kept).hexdigest()
    left = repeated_passages.remove_repeats(documents(spark, texts))
    assert left.columns == documents(spark, texts).columns and left.count() == len(texts)
    assert repeated_passages.repeat_report(left.limit(0)).count() == 0


# Mixing


def test_mix_meets_targets(spark):
    df = documents(spark, [prose(i, i % 50) for i in range(200)] + [None, ""])
    rows = source_mix.plan_mix(df).join(df.select("doc_id", "source"), "doc_id").collect()
    sizes, taken, targets = Counter(), Counter(), {}
    for row in rows:
        sizes[row.source] += row.size
        taken[row.source] += row.taken
        targets[row.source] = row.target
        assert 0 <= row.taken <= 3 * row.size
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = dict(zip(order, [5, 2, 1, 5]))
    left, open_, expected = sum(sizes.values()), set(order), {}
    while True:  # share by weight; what exceeds a cap goes round again
        level = left / sum(weights[s] for s in open_)
        over = [s for s in open_ if level * weights[s] > 3 * sizes[s]]
        if not over:
            break
        for s in over:
            expected[s] = 3 * sizes[s]
            left -= expected[s]
            open_.remove(s)
    expected |= {s: level * weights[s] for s in open_}
    for source in order:
        assert targets[source] == pytest.approx(expected[source]) and abs(taken[source] - targets[source]) < 1
    mixed = source_mix.mix_documents(df)
    assert mixed.columns == df.columns
    words = Counter()
    for row in mixed.collect():
        words[row.source] += len(row.text.split())
    assert words == +taken
    assert source_mix.plan_mix(df.limit(0)).count() == 0
    assert source_mix.plan_mix(df.where("source is null").limit(1)).count() == 1


# Pages


def test_main_text_of_odd_pages(spark):
    page = ("<html><head><title>T</title></head><body><nav>Home</nav><header>Head</header><div class='cookie-notice'>Agree</div>"
            "<article class='post'><h1>A &amp; B</h1><p>One <b>two</b>\n three<br>four<script>x</script><p>Five&nbsp;six</p>"
            "<aside>Side</aside><form>Send</form><div class=ad>Buy</div><section id=comments>Nice!</section></article>"
            "<footer>End</footer></body></html>")
    menu = "<div>Home News Sport Weather Contact About us</div>"
    rows = [(1, "http://a.example/1", page), (2, None, None), (3, "http://a.example/2", "<p>cut off <b"),
            (4, "http://b.example/1", f"{menu}<p>First page's own words</p>"),
            (5, "http://b.example/2", f"{menu}<p>Something else entirely</p>")]
    got = {r.page_id: r.text for r in page_text.extract_main_text(
        spark.createDataFrame([(*row, "x") for row in rows], "page_id long, url string, html string, article string")).collect()}
    assert got == {1: "A & B\nOne two three four\nFive six", 2: "", 3: "cut off", 4: "First page's own words",
                   5: "Something else entirely"}


@pytest.mark.parametrize("html, text", [
    ("<section id='related-work'><h2>Related work</h2><p>Others</p></section><h2 id=search>Search</h2><p>How</p>",
     ["Related work", "Others", "Search", "How"]),
    ("<section id=comments><h2>Comments</h2><p>start with #</section>", ["Comments", "start with #"]),
    ("<div class='notice-period'>A month</div><div class='wide share'>Send</div>", ["A month"]),
    ("<p class=ad>Buy<p>One<p>Two", ["One", "Two"]), ("<p class=ad><b>Buy<h2>Title</h2>Text", ["Title", "Text"]),
    ("<ul><li class=ad>Buy<ul><li>now</ul><li>One</ul>", ["One"]), ("<dl><dt class=ad>Buy<dd>One<dt>Two</dl>", ["One", "Two"])])
def test_articles_keep_their_text(html, text):
    assert page_text.read_page(f"<article>{html}</article>")[0] == text


@pytest.mark.parametrize("group", [page_text.HOST_PAGES, 3])
def test_boilerplate_is_found_in_the_whole_host(spark, monkeypatch, group):
    monkeypatch.setattr(page_text, "HOST_PAGES", group)  # a low limit cuts the host into groups
    menu = "<div>Home News Sport Weather Contact About us</div>"
    rows = [(i, f"http://a.example/{i}", f"{menu if i % 8 < 5 else ''}<p>{prose(i, 30)}</p>") for i in range(40)]
    got = page_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {row.page_id: row.text for row in got} == {i: prose(i, 30) for i in range(40)}
    assert all(row.n_chars == len(row.text) for row in got)


def test_quotations_and_copies_are_no_boilerplate(spark):
    menu, quotation = "<div>Home News Sport Weather Contact About us</div>", "to be or not to be that is the question"
    own = [f"{prose(i, 20)} {quotation if i < 2 else ''} {prose(50 + i, 20)}" for i in range(20)]
    rows = [(i, f"http://a.example/{i}", f"{menu}<p>{text}</p>") for i, text in enumerate(own)]
    rows += [(100 + i, f"http://a.example/copy/{i}", rows[3][2]) for i in range(30)]
    rows += [(200 + i, f"http://b.example/{i}", "<p>One page that is served under two addresses</p>") for i in range(2)]
    got = page_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    expected = {i: " ".join(text.split()) for i, text in enumerate(own)}
    assert {row.page_id: row.text for row in got} == expected | {100 + i: expected[3] for i in range(30)} | {
        200 + i: "One page that is served under two addresses" for i in range(2)}


def test_articles_are_compared_with_their_host(spark):
    call, passage = "Get our stories by mail every single week", "to be or not to be that is the question"
    own = [[prose(i, 20), *([passage] if i < 9 else []), prose(50 + i, 20)] for i in range(12)]
    rows = [(i, f"http://a.example/{i}", "<article>" + "".join(f"<p>{text}</p>" for text in (*texts, call)) + "</article>")
            for i, texts in enumerate(own)]
    # Copies of one article that differ in a line aren't boilerplate, and neither is what a small host repeats.
    copies = [[prose(100 + j, 20) for j in range(5)] + [f"Copy {i}"] for i in range(12)]
    rows += [(100 + i, f"http://b.example/{i}", f"<article><p>{'<p>'.join(texts)}</article>") for i, texts in enumerate(copies)]
    rows += [(200 + i, f"http://c.example/{i}", f"<article><p>{prose(i, 20)}<p>{call}</article>") for i in range(3)]
    got = page_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {row.page_id: row.text for row in got} == {i: "\n".join(texts) for i, texts in enumerate(own)} | {
        100 + i: "\n".join(texts) for i, texts in enumerate(copies)} | {200 + i: f"{prose(i, 20)}\n{call}" for i in range(3)}


def test_only_cut_off_tags_are_dropped():
    ends = {"under <5 euros a day": "under <5 euros a day", "a < b": "a < b", "cut <b": "cut", "cut </": "cut", "cut <!-- x": "cut"}
    assert {html: "\n".join(page_text.read_page(f"<p>{html}")[1]) for html in ends} == ends


def test_url_rules(spark):
    urls = {1: "http://www.EXAMPLE.com/en/x?y", 2: "https://sub.www.example.com/en/", 3: "ftp://notexample.com/en/a", 4: None,
            5: "no scheme/en/", 6: "http://example.com", 7: "http://m.example.com/en/#a", 8: "http://a.net/es/1", 9: "http://a.net/es"}
    pages = spark.createDataFrame([(i, u, 1) for i, u in urls.items()], "page_id long, url string, rule int")
    rules = spark.createDataFrame(url_filter.DEFAULT_RULES, "host string, path string, verdict string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules).collect()}
    assert got == {
        1: ("www.example.com", "/en/x", "www.example.com/en/", "allow"), 2: ("sub.www.example.com", "/en/", "www.example.com/en/", "allow"),
        3: ("notexample.com", "/en/a", "com/", "allow"), 4: ("", "", None, "allow"), 5: ("", "", None, "allow"),
        6: ("example.com", "", None, "allow"), 7: ("m.example.com", "/en/", "example.com/en/", "block"),
        8: ("a.net", "/es/1", "net/es/", "block"), 9: ("a.net", "/es", None, "allow")}
    assert {r.verdict for r in url_filter.judge_urls(pages, rules.limit(0)).collect()} == {"allow"}
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0


def test_cascade_never_errs(spark):
    universe = spark.range(20_000).selectExpr("concat('k', id) key")
    cascade = url_filter.BloomCascade(universe.where("hash(key) % 7 = 0"), universe)
    wrong = universe.where(cascade.lists(universe.key) != (universe.selectExpr("key").key.isNull()) | False)
    listed = {row.key for row in wrong.collect()}
    assert listed == {row.key for row in universe.where("hash(key) % 7 = 0").collect()}


# Licences and quality


def test_license_notices(spark):
    texts = ODD_TEXTS[:8] + [prose(1, 50) + ". Licensed under the Apache License, Version 2.0. " + prose(2, 50),
                             "released under the mit license", "Released under no licence"]
    long_notice = license_scan.TEMPLATES[1][1].replace("copy, modify, merge", "copy and merge")
    got = [row.license for row in license_scan.scan_licenses(documents(spark, texts + [long_notice])).orderBy("doc_id").collect()]
    assert got == [None] * 8 + ["Apache-2.0", "MIT", None, "MIT"]


@pytest.mark.parametrize("notice, license", [
    ("Released under the BSD License", "BSD"), ("Released under the MIT License", "MIT"), ("Distributed under MIT licence", "MIT"),
    ("This work is licensed under the GNU General Public License, version 2.", "GPL-2.0"),
    ("This work is licensed under the GNU Lesser General Public License, version 3.", "LGPL-3.0"),
    ("licensed under the GNU General Public License (GPL) v3", "GPL-3.0"), ("released under the GPL", "GPL"),
    ("Licensed under CC BY-ND 4.0", "CC-BY-ND-4.0"), ("Licensed under CC BY 4.0", "CC-BY-4.0"),
    ("Licensed under CC BY-NC-SA 3.0", "CC-BY-NC-SA-3.0"), ("Licensed under the Apache License, Version 1.1", "Apache-1.1"),
    ("This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.", "CC-BY-ND-4.0"),
    ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "MPL-2.0"),
    ("available under the ISC license", "ISC"),
    ("released under CC0 1.0 Universal", "CC0-1.0"), ("SPDX-License-Identifier: AGPL-3.0-or-later", "AGPL-3.0"),
    ("Released under the Imaginary License", None)])
def test_licenses_that_differ_in_a_word(notice, license):
    index = license_scan.LicenseIndex(license_scan.TEMPLATES)
    words = decontaminate.words_of(f"{prose(1, 20)}. {notice}. {prose(2, 20)}".encode())
    assert [match[0] for match in index.find(words)] == ([license] if license else [])


def test_quality_on_held_out_documents(spark):
    texts = [prose(i, 80) if i % 3 else prose(i, 40).replace(" ", "### ") for i in range(240)]
    df = documents(spark, texts + ODD_TEXTS[:3])
    labels = spark.createDataFrame([(i, int(i % 3 > 0), 0 if i % 2 else None) for i in range(120)] + [(500, 1, 1), (121, None, 1)],
                                   "doc_id long, quality long, toxic long")
    rows = quality.judge_quality(df, labels).where("doc_id between 120 and 239").collect()
    assert len(rows) == 120 and all(row.rejected == (row.doc_id % 3 == 0) for row in rows)
    kept = quality.keep_good(df, labels)
    assert kept.columns == df.columns and kept.where("doc_id < 240").count() == 160
    assert quality.judge_quality(df, labels.limit(0)).where("rejected").count() == 0
    assert quality.judge_quality(df.limit(0), labels).count() == 0


def test_texts_read_beforehand_fit_the_same_classifier():
    texts = [(prose(i, 60) + (" zorkel" if i % 4 == 0 else "")).encode() for i in range(100)]  # a made-up insult
    good = np.array([float(i % 4 > 0) for i in range(100)])
    read = quality.TextClassifier([(np.array(words, np.uint64), form) for words, form in map(quality.read_text, texts)], good)
    whole = quality.TextClassifier(texts, good)
    assert [read.score(text) for text in texts] == pytest.approx([whole.score(text) for text in texts])


def test_rare_forms_of_bad_words_count():
    """Made-up insults: each text holds forms of one stem that no other text has."""
    texts = [prose(i, 60) + (f" zorkel{i} zorkel{i}x" if i % 4 == 0 else "") for i in range(400)]
    good = np.array([float(i % 4 > 0) for i in range(400)])
    classifier = quality.TextClassifier([text.encode() for text in texts[:300]], good[:300])
    assert [classifier.score(text.encode()) > 1.1 for text in texts[300:]] == (good[300:] > 0).tolist()
