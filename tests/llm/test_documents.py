"""Training-data operators against plain Python on small tables with odd rows (all texts are made up)."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from math import log10

import pytest
from pyspark.sql import functions as F

from tidemark.llm import extraction, jobs, scoring
from tidemark.llm.components import connected_components
from tidemark.llm.decontaminate import contamination, drop_contaminated
from tidemark.llm.language import learn_languages, with_language
from tidemark.llm.licenses import file_licenses, license_texts
from tidemark.llm.mixing import mix_sources
from tidemark.llm.personal_data import KINDS, features, mask_personal_data, pattern_spans, train, with_personal_data
from tidemark.llm.repeats import remove_repeats
from tidemark.llm.simhash import drop_near_duplicates, simhash_groups
from tidemark.llm.spotsigs import near_duplicates, signatures
from tidemark.session import new_work_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, part string"


def prose(seed: int, n: int, stock: str = "the of and river stone lamp winter glass under paper moon field clay wire") -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(stock.split()) + rng.choice(["", "", "s", "ed"]) for _ in range(n))


def table(spark, texts: list):
    """Documents with ids in order, one repeated row, and columns named like the operators' own."""
    rows = [(i, t, "en", f"s{i % 3}" if i % 5 else None, len(t or ""), "mine", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[:1], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    base = [prose(i, 120) for i in range(12)]
    return [*base, base[0], base[1] + " tail", base[2][:400] + " new " + base[3][200:], None, "", "  \n", "12 34", "é" * 60, prose(50, 9000)]


def test_components_reach_over_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(30)] + [(50, 40), (40, 50), (7, 7), (None, 1)], "a long, b long")
    got = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert got == {**{i: 0 for i in range(31)}, 40: 40, 50: 40}


def test_simhash_groups_match_all_pairs(spark, texts):
    rows = simhash_groups(table(spark, texts)).collect()
    prints = {r["doc_id"]: int(r["fingerprint"], 16) for r in rows}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    group[a] = group[b] = min(group[a], group[b])
    assert {r["doc_id"]: r["component_id"] for r in rows} == group
    assert len(rows) == len(texts) + 1
    kept = drop_near_duplicates(table(spark, texts))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(group.values()))
    assert kept.columns == table(spark, texts).columns


def test_texts_without_a_key_of_their_own_are_kept(spark, texts):
    rows = [(7, texts[0]), (7, texts[1]), (7, texts[1]), (None, texts[2]), (None, texts[3]), (None, texts[0]), (3, texts[4]), (3, texts[0])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = sorted((tuple(r) for r in drop_near_duplicates(docs).collect()), key=str)
    assert kept == sorted([(7, texts[1]), (None, texts[2]), (None, texts[3]), (3, texts[4]), (3, texts[0])], key=str)
    bench = spark.createDataFrame([(1, texts[1])], "item_id long, text string")
    left = sorted((tuple(r) for r in drop_contaminated(docs, bench).collect()), key=str)
    assert left == sorted((r for r in rows if r[1] != texts[1]), key=str)


def test_rows_that_share_or_lack_a_key_are_judged_apart(spark, texts):
    rows = [(7, texts[0]), (7, "three clean words"), (None, texts[0]), (None, "river stone"), (7, None)]
    bench = spark.createDataFrame([(1, texts[0])], "item_id long, text string")
    found = contamination(spark.createDataFrame(rows, "doc_id long, text string"), bench).collect()
    n = len(texts[0].split())
    assert sorted((r["doc_id"] or 0, r["n_words"], r["n_hit"]) for r in found) == [(0, 2, 0), (0, n, n), (7, 0, 0), (7, 3, 0), (7, n, n)]


def test_columns_named_like_helpers_come_back_unchanged(spark, texts):
    names = ["_key", "_text", "_digest", "_row", "_start", "_source", "own", "row", "key", "digest", "_found", "found", "a.b"]
    docs = table(spark, texts).select("doc_id", "source", "text", *[F.lit(n).alias(n) for n in names])
    bench = spark.createDataFrame([(1, "lamp of")], "item_id long, text string")
    results = [drop_near_duplicates(docs), drop_contaminated(docs, bench), mix_sources(docs), mask_personal_data(docs)]
    for result in [*results, with_personal_data(docs, train(docs))]:
        kept = result.select(*[F.col(f"`{n}`") for n in names]).distinct().collect()
        assert [tuple(r) for r in kept] == [tuple(names)]


def test_names_of_found_mailboxes_are_personal_data_too(spark):
    # made-up addresses and sentences
    texts = [f"Write to sam.lee{i}@mail.example.com or info@example.com. For more info ask Sam Lee{i}; sam.lee{i} knows." for i in range(9)]
    # other texts show that "info" is a common word and no name
    others = [(20, "more info on lee and sam in 2024"), (21, None), (22, "For info see page 1200.")]
    docs = spark.createDataFrame([*enumerate(texts), *others], "doc_id long, text string")
    masked = {r["doc_id"]: r["text"] for r in mask_personal_data(docs).collect()}
    assert masked[3] == "Write to [EMAIL] or [EMAIL]. For more info ask [EMAIL]; [EMAIL] knows."
    assert masked[20] == others[0][1] and masked[21] is None


def test_contamination_matches_a_scan(spark, texts):
    items = [(1, texts[0][100:260]), (2, "Lamp of"), (10, texts[0][150:300]), (3, None), (4, "--")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    windows = defaultdict(set)
    for item, text in items:
        w = split(text)
        for k in range(max(1, len(w) - 12) if w else 0):
            windows[tuple(w[k : k + 13])].add(str(item))
    for r in contamination(table(spark, texts), bench).collect():
        w, hit, found = split(texts[r["doc_id"]]), set(), set()
        for window, ids in windows.items():
            for s in range(len(w) - len(window) + 1):
                if tuple(w[s : s + len(window)]) == window:
                    hit.update(range(s, s + len(window)))
                    found |= ids
        assert (r["n_words"], r["n_hit"], r["n_items"]) == (len(w), len(hit), len(found))
        assert r["contaminated"] == bool(hit and 20 * len(hit) >= len(w))
    assert drop_contaminated(table(spark, texts), bench.limit(0)).count() == len(texts) + 1


def test_repeats_match_a_scan(spark, texts):
    seen, want = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        own = {data[s : s + 50] for s in range(len(data) - 49)}
        gone = {p for s in range(len(data) - 49) if data[s : s + 50] in seen for p in range(s, s + 50)}
        want[i] = bytes(c for p, c in enumerate(data) if p not in gone)
        seen |= own
    got = remove_repeats(table(spark, texts)).collect()
    assert {r["doc_id"]: bytes(r["kept"]) for r in got} == want
    assert remove_repeats(table(spark, texts).limit(0)).count() == 0


def test_language_of_mixed_and_odd_texts(spark):
    english, german = "the of and that with river stone", "der die und nicht mit fluss stein"
    docs = spark.createDataFrame(
        [(i, prose(i, 80, (english, german)[i % 2]), ("en", "de")[i % 2]) for i in range(40)] + [(40, None, "en"), (41, "12 ½ --", "en"), (42, "", None)],
        "doc_id long, text string, lang string",
    )
    model = learn_languages(docs.filter("doc_id < 20"))
    got = {r["doc_id"]: r for r in with_language(docs, model).collect()}
    assert all(got[i]["lang_pred"] == ("en", "de")[i % 2] for i in range(20, 40))
    assert {got[i]["lang_pred"] for i in (40, 41, 42)} == {"und"}
    nothing = learn_languages(docs.limit(0))
    assert {r["lang_pred"] for r in with_language(docs, nothing).collect()} == {"und"}


def test_personal_data_is_found_and_masked(spark):
    # made-up addresses and numbers; 4111111111111111 is a well-known test card number
    lines = ["write to a.b@mail.example.com or +1 (375) 555-4393", "at 10.0.0.1 not 10.0.0.999", "card 4111111111111111", None, "", "1" * 5000, "a" * 5000 + "@"]
    docs = table(spark, lines)
    got = {r["doc_id"]: [tuple(s) for s in r["base_spans"]] for r in with_personal_data(docs, train(docs)).collect()}
    assert got == {0: [(0, 9, 29), (3, 33, 50)], 1: [(1, 3, 11)], 2: [(2, 5, 21)], 3: [], 4: [], 5: [], 6: []}
    assert pattern_spans("x@y@z.com") == [(0, 2, 9)]
    masked = {r["doc_id"]: r["text"] for r in mask_personal_data(docs).collect()}
    assert masked[0] == "write to [EMAIL] or [PHONE]" and masked[3] is None and masked[5] == lines[5]


def test_personal_data_is_counted_by_kind(spark):
    # made-up addresses and numbers
    lines = ["a.b@mail.example.com, c@mail.example.com and 10.0.0.1", "+1 (375) 555-4393 or 10.0.0.1, 10.0.0.2, 10.0.0.3", None]
    folder = new_work_dir(spark, "test-personal-data")
    table(spark, lines).write.parquet(f"{folder}/documents.parquet")
    rows = jobs.personal_data_spans(spark, folder).distinct().orderBy("doc_id").collect()
    assert [(r["n_email"], r["n_ip"], r["n_card"], r["n_phone"]) for r in rows] == [(2, 1, 0, 0), (0, 3, 0, 1), (0, 0, 0, 0)]


def test_personal_data_is_learned_from_every_text(spark):
    # made-up numbers; of all texts, the only one with a phone number has the highest hash
    codes = spark.range(3000).selectExpr("concat('code ', 1000000 + id, ' from 10.0.0.1') AS text")
    calls = spark.range(30000).selectExpr("concat('call +1 (375) 555-', 1000 + id % 9000, ' or ', id) AS text")
    phone = calls.orderBy(F.xxhash64("text").desc()).limit(1)
    learned = train(codes.union(phone))["unary"][features("+1 (375) 555-1000") > 0]
    assert (learned[1:, 1 + KINDS.index("phone")] > 0).all()


def test_long_runs_of_common_words_have_signatures(spark):
    text = "a storm " + "the of " * 40000 + "harbour"
    short = "a storm the harbour"
    rows = spark.createDataFrame([(text,), (short,)], "text string").select(signatures("text").alias("s")).collect()
    assert rows[0]["s"] == rows[1]["s"]


def test_mixture_keeps_every_document_and_its_weights(spark, texts):
    docs = table(spark, texts)
    rows = mix_sources(docs, max_repeats=3.0).collect()
    assert {r["doc_id"] for r in rows} == set(range(len(texts)))
    assert max(r["mix_pass"] for r in rows) <= 3
    assert mix_sources(docs.limit(0)).count() == 0
    half = mix_sources(docs, budget=2000).agg(F.sum("n_tokens")).first()[0]
    assert half < 2000 + 9100


def test_scores_cover_every_token(spark, texts):
    docs = table(spark, texts)
    scored = {r["doc_id"]: r for r in scoring.with_scores(docs.drop("score"), scoring.train(docs)).collect()}
    assert scored[15]["n_tokens"] == scored[16]["n_tokens"] == 1
    assert all(r["n_known"] == r["n_tokens"] and r["score"] <= 0 for r in scored.values())
    assert scored[20]["score"] > scored[20]["base_score"] - 1e-6


def test_successors_of_a_frequent_word_spread_over_files(spark, monkeypatch):
    monkeypatch.setattr(scoring, "SHARD_BYTES", 1000)
    docs = spark.createDataFrame([(i, " ".join(f"the w{i}x{k}" for k in range(200))) for i in range(10)], "doc_id long, text string")
    files, tokens, distinct = scoring.train(docs)
    assert (tokens, distinct) == (4010, 2002)
    trie = scoring.Trie(*files, tokens, distinct)
    the = next(scoring.token_blocks([b"the"]))[0][:1]
    assert sum(scoring.find(levels, "word", the)[0] >= 0 for levels in trie.pairs.values()) > 8


def test_scores_match_plain_counts(spark, monkeypatch):
    monkeypatch.setattr(scoring, "SHARD_BYTES", 500)
    texts = [prose(i, 60) for i in range(20)] + ["", "rare words once"]
    unseen = ["rare words once", "words once rare unknown", "", "lamp of the river"]
    triples, pairs, singles = Counter(), Counter(), Counter()
    for text in texts:
        run = ["<end>", "<start>", *text.split(), "<end>", "<start>"]
        triples.update(zip(run, run[1:], run[2:]))
    for (t, u, w), n in triples.items():
        pairs[t, u] += n
        singles[t] += n
    total, distinct = sum(singles.values()) - singles["<start>"], len(singles) - 1

    def mixed(counts, context, word, lower):
        after = [n for key, n in counts.items() if key[:-1] == context]
        if not after:
            return lower
        own = counts.get((*context, word), 0)
        return (max(own - 0.75, 0) + 0.75 * len(after) * lower) / sum(after)

    def plain(text):
        run, out = ["<end>", "<start>", *text.split(), "<end>"], 0.0
        for t, u, w in zip(run, run[1:], run[2:]):
            lower = mixed(pairs, (u,), w, (singles[w] + 0.5) / (total + 0.5 * (distinct + 1)))
            out += log10(mixed(triples, (t, u), w, lower))
        return out

    model = scoring.train(spark.createDataFrame([(t,) for t in texts], "text string"))
    assert model[1:] == (total, distinct)
    for row in scoring.with_scores(spark.createDataFrame([(t,) for t in unseen + texts], "text string"), model).collect():
        # stored probabilities are rounded by up to half a step of a tenth in their logarithm
        assert abs(row["score"] - plain(row["text"])) <= 0.025 * row["n_tokens"]


def test_signature_pairs_match_all_pairs(spark, texts):
    docs = table(spark, texts)
    sets = {r["doc_id"]: frozenset(r["s"]) for r in docs.select("doc_id", signatures("text").alias("s")).collect()}
    first = {}
    for i in sorted(sets):
        first.setdefault(sets[i], i)
    want = {(i, j) for a, i in first.items() for b, j in first.items() if i < j and len(a & b) >= 0.8 * len(a | b)}
    assert {(r["a"], r["b"]) for r in near_duplicates(docs).collect()} == want


def test_licenses_are_found_and_inherited(spark):
    files = [
        ("a/LICENSE", "Released under the MIT License."),
        ("a/b/x.txt", "nothing"),
        ("a/b/y.txt", "text\nLicensed under the Apache License, Version 2.0.\ntext"),
        ("c/z.txt", None),
        (None, "All rights reserved."),
    ]
    got = {r["path"]: (r["license"], r["origin"]) for r in file_licenses(spark.createDataFrame(files, "path string, text string")).collect()}
    assert got["a/b/x.txt"] == ("MIT", "inherited") and got["a/b/y.txt"] == ("Apache-2.0", "own")
    assert got["a/LICENSE"] == ("MIT", "own") and got["c/z.txt"] == (None, None)


def test_full_licenses_headers_and_tags_are_found(spark):
    full = dict(license_texts())
    comment = lambda text: "".join(f" * {line}\n" for line in text.splitlines())
    gpl = "Copyright (C) 2020 A. Person\n\nThis program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General Public License as published by\nthe Free Software Foundation, either version 3 of the License, or\n(at your option) any later version."
    files = {f"{name}/LICENSE": (text, name) for name, text in full.items()} | {
        "a.c": ("/*\n" + comment(gpl) + " */\nint main() {}", "GPL-3.0"),
        "b.c": ("// SPDX-License-Identifier: MIT\nint x;", "MIT"),
        "c.c": ("# SPDX-License-Identifier: Apache-2.0 OR MIT\nx = 1", "Apache-2.0 OR MIT"),
        "d.c": ("/*\n" + comment("Copyright (c) 2020 A. Person\n\n" + full["ISC"]) + " */\nint y;", "ISC"),
        "e.txt": ("Some words.\nAll rights reserved.", "LicenseRef-Proprietary"),
        "f.txt": ("Mozilla Public License Version 2.0\n\nand more", "MPL-2.0"),
        "g.txt": ("We spoke about the license and the copyright of the song.", None),
    }
    docs = spark.createDataFrame([(path, text) for path, (text, _) in files.items()], "path string, text string")
    got = {r["path"]: r["license"] for r in file_licenses(docs).collect()}
    assert got == {path: name for path, (_, name) in files.items()}


def test_main_text_leaves_surroundings_out(spark):
    page = '<body><nav><a href="/">Home</a></nav><div class="ad">Buy, now.</div><article><h1>Title %d</h1><p>One &amp; <b>two<br>three, four.<p>Five. Six, seven.</article><footer>me</footer>'
    pages = spark.createDataFrame([(i, page % i) for i in range(8)] + [(8, None), (9, ""), (10, "<p>")], "page_id long, html string")
    got = {r["page_id"]: r["text"] for r in extraction.extract_text(pages, extraction.train(pages)).collect()}
    assert got[3] == "Title 3\n\nOne & two three, four.\n\nFive. Six, seven."
    assert got[8] == got[9] == got[10] == ""


def test_short_blocks_stay_with_their_article_and_comments_go():
    long = "A long paragraph about rivers, stones and winter light. It has sentences, and commas. " * 6
    side = '<nav><a href="x">Home</a></nav><div class="sidebar"><a href="y">See also</a></div>'
    page = "<body>%s<%s><h1>Ice</h1><p>One.</p><p>%s</p><ul><li>Two</li></ul>%s<p>End.</p></%s><footer>Imprint</footer></body>"
    comments = ['<div class="comments"><p>Nice one, truly.</p></div>', '<section id="disqus_thread"><p>Thanks for it. Really.</p></section>']
    trees = extraction.learn_trees([page % (side, "article", long * n, "", "article") for n in range(1, 30)])
    for tag in ("article", 'div id="x1"'):
        for comment in comments:
            got = extraction.main_text(page % (side, tag, long, comment, tag.split()[0]), trees).split("\n\n")
            assert got == ["Ice", "One.", long.strip(), "Two", "End."]
