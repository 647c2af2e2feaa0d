"""Corpus operators against brute force, round trips and held-out labels, on
small rows built here.  All texts are made up for the tests."""

from __future__ import annotations

import base64
import collections
import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pricewatch.llm import (decontamination, language, line_dedup, mixing, quality_rules, queries, similarity, threads,
                            toxicity, url_filter, web_archive, words)
from pricewatch.llm.graph import connected_components, forest_roots
from tests.conftest import data_dir

WORD = re.compile("[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, n: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choice("abcdefghijklmnoprstu") for _ in range(pick.randint(2, 9))) for _ in range(n)]


def sentences(seed: int, n: int) -> str:
    text = prose(seed, n)
    return " ".join(w + ("." if i % 9 == 8 else "") for i, w in enumerate(text))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, ties, nulls, empty and long texts, a clashing column."""
    base = prose(1, 300)
    near = base[:150] + ["changed"] + base[151:]
    rows = [(1, " ".join(base)), (2, " ".join(near)), (3, " ".join(base)), (3, " ".join(base)), (4, None), (5, ""),
            (6, " \n\t "), (7, "Two words"), (8, "two WORDS"), (None, " ".join(base).upper()), (9, " ".join(prose(2, 20_000))),
            (10, "same same same same " * 40), (None, None)] + [(20 + i, " ".join(prose(20 + i, 60 + i))) for i in range(20)]
    rows = [(i, t, "en" if (i or 0) % 3 else None, f"s{(i or 0) % 4}" if i != 7 else None, len(t or "")) for i, t in rows]
    return spark.createDataFrame(rows, DOCS).withColumn("score", F.lit("mine"))


def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_words_are_hashed_alike_wherever_they_stand():
    texts = ["Ab cd x\n\ncd", None, "", "ab", " cd ", "é" * 5 + " ab"]
    found = words.hash_words(pa.array(texts), lower=True)
    expected = [w.lower() for t in texts for w in WORD.findall(t or "")]
    assert np.diff(found.first).tolist() == [len(WORD.findall(t or "")) for t in texts]
    same = {w: h for w, h in zip(expected, found.hashes.tolist())}
    assert [same[w] for w in expected] == found.hashes.tolist() and len(set(same.values())) == len(same)


def shingles(text, n):
    found = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]
    return {tuple(found[i:i + n]) for i in range(max(1, len(found) - n + 1))} if found else set()


def test_copies_add_no_near_duplicate_keys():
    batches = [pa.record_batch({"text": ["a b c d e f", "A b c  d e f", "", None]}), pa.record_batch({"text": ["a b c d e f", "g h i j k l"]})]
    first, second = similarity._keys(batches, 5, 80)
    assert (first.num_rows, second.num_rows) == (1, 1)
    assert first.column("keys") != second.column("keys")


@pytest.mark.parametrize("n, percent", [(3, 90), (5, 80)])
def test_near_duplicates_match_brute_force(spark, docs, n, percent):
    rows = docs.select("doc_id", "text").collect()
    sets = [shingles(r.text, n) for r in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                group = [group[j] if g == group[i] else g for g in group]
    smallest = {g: min((r.doc_id for r, h in zip(rows, group) if h == g and r.doc_id is not None), default=None) for g in group}
    found = similarity.near_duplicates(docs, n, percent, tile_sets=4).select("doc_id", "n_shingles", "component_id").collect()
    expected = [(r.doc_id, len(s), smallest[g]) for r, s, g in zip(rows, sets, group)]
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))
    assert similarity.near_duplicates(empty(spark)).count() == 0


@pytest.mark.parametrize("percent", [75, 80, 90])
def test_similar_sets_share_a_key(percent):
    pick = np.random.default_rng(percent)
    for size in [*range(1, 60), 78, 99, 160, 395, 790, 985, 1240, 6000]:
        for _ in range(4):
            # Of both sets, as many elements as the limit allows are their own.
            own = int(size * (100 - percent) / percent)
            pool = pick.integers(0, 1 << 64, size + own, np.uint64)
            cut = pick.integers(0, own + 1)
            a, b = np.unique(pool[: size + cut]), np.unique(np.concatenate([pool[:size], pool[size + cut :]]))
            assert 100 * size >= percent * (size + own)
            assert np.isin(similarity.part_keys(a, percent), similarity.part_keys(b, percent)).any(), (size, cut)
            assert similarity.bits_apart(similarity.by_length([similarity.bitmap(s) for s in sorted([a, b], key=len)]), 1, 0)[0] <= own


@pytest.mark.parametrize("size", [800, 6000])
def test_unrelated_long_texts_are_not_compared(size):
    pick = np.random.default_rng(size)
    sets = [np.unique(pick.integers(0, 1 << 64, size + i % 7, np.uint64)) for i in range(2000)]
    keys = np.concatenate([similarity.part_keys(s, 80) for s in sets])
    assert len(np.unique(keys)) == len(keys)
    # Even if a common passage brings them together, bitmaps tell them apart.
    sets, compared = sorted(sets[:400], key=len), []
    similarity.spanning_links(np.array([len(s) for s in sets]), [similarity.bitmap(s) for s in sets], 80,
                              lambda i, j: compared.append((i, j)))
    assert not compared


def test_one_row_of_each_group_stays(docs):
    kept = similarity.one_per_group(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert ids.count(1) == 1 and not {2, 3} & set(ids) and {4, 5, 6, 9, 10} <= set(ids)


def test_components_and_roots(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7), (None, 3)], "a long, b long")
    assert {(r.node, r.component) for r in connected_components(chain).collect()} == {(i, 0) for i in range(41)} | {(100, 100), (101, 100)}
    parents = spark.createDataFrame([(i + 1, i) for i in range(40)], "node long, parent long")
    assert {(r.node, r.root) for r in forest_roots(parents).collect()} == {(i + 1, 0) for i in range(40)}


def test_measures_match_brute_force(docs):
    found = quality_rules.judged(docs)
    assert found.columns[:len(docs.columns)] == docs.columns
    for row in found.collect():
        text = row.text or ""
        all_words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
        windows = collections.Counter(tuple(all_words[i:i + 3]) for i in range(len(all_words) - 2))
        repeated = {i + k for i in range(len(all_words) - 2) if windows[tuple(all_words[i:i + 3])] > 1 for k in range(3)}
        assert tuple(row.measures)[:5] == (len(all_words), sum(map(len, all_words)), len(re.findall("[#*$%&|<>]", text)),
                                           len(lines) - len(set(lines)), len(repeated))
        assert row.base_failed == (len(all_words) < 50 or 100 * len(repeated) > 50 * len(all_words))
        assert not (row.kept and row.base_failed)


def test_quality_verdicts_agree_with_labels(spark):
    found = queries.document_quality(spark, data_dir("sf0.01")).where("not base_failed")
    labels = spark.read.parquet(f"{data_dir('sf0.01')}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    right = found.join(labels, "doc_id").select(F.avg((F.col("kept").cast("int") == F.col("label")).cast("int"))).first()[0]
    assert right > 0.95


def test_later_copies_of_a_passage_are_cut(spark):
    passage = sentences(5, 70)
    rows = [(i, f"{sentences(50 + i, 80)} {passage} {sentences(90 + i, 80)}") for i in range(4)]
    rows += [(9, sentences(7, 200)), (10, None), (11, ""), (None, passage), (12, f"{passage}\n{passage}")]
    found = {r.doc_id: r for r in line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    given = dict(rows)
    for same in (0, 9, 10, 11):
        assert found[same].text == given[same] and found[same].words_removed == 0
    for later in (1, 2, 3):
        kept = found[later].text
        assert 35 <= found[later].words_removed <= 70 and len(kept.split()) == 230 - found[later].words_removed
        assert kept.startswith(given[later][:300]) and kept.endswith(given[later][-300:])
    assert found[None].words_removed >= 60 and found[12].words_removed >= 120
    assert line_dedup.remove_repeated_lines(empty(spark)).count() == 0


def test_cuts_match_brute_force(spark):
    """Passages that begin and end inside sentences, around a sentence that
    several older documents have."""
    common, n = sentences(600, 20).split(), 32
    texts = [sentences(610 + i, 40).split() + common + sentences(620 + i, 40).split() for i in range(5)]
    for i in range(12):
        passage = sentences(630 + i, 6 + i).split() + common[: 20 - i % 3] + sentences(650 + i, 5 + i).split()
        texts += [sentences(700 + 2 * i + k, 47 + i).split() + passage + sentences(750 + 2 * i + k, 45).split() for k in range(2)]
    texts += [["again"] * 100, texts[0][:31], texts[6][20:90] + texts[8]]
    seen, expected = set(), []
    for text in texts:
        windows = [tuple(text[i:i + n]) for i in range(len(text) - n + 1)]
        cut = {i + k for i, w in enumerate(windows) if w in seen or w in windows[:max(0, i - n + 1)] for k in range(n)}
        seen.update(windows)
        expected.append([w for i, w in enumerate(text) if i not in cut])
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert [found[i].text.split() for i in range(len(texts))] == expected
    assert [found[i].words_removed for i in range(len(texts))] == [len(t) - len(e) for t, e in zip(texts, expected)]


def test_edited_benchmark_copies_are_found(spark):
    item = prose(3, 40)
    edited = [w if i % 7 else "other" for i, w in enumerate(item)]
    rows = [(1, " ".join(prose(4, 500) + item + prose(5, 90))), (2, " ".join(prose(6, 99) + edited)),
            (3, " ".join(prose(7, 400))), (4, None), (5, ""), (6, " ".join(item[:9] + prose(8, 60))), (1, " ".join(item).upper())]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(item)), (8, " ".join(prose(9, 30))), (9, "two words"), (10, None)], "item_id long, text string")
    found = [(r.doc_id, r.item_id) for r in decontamination.benchmark_copies(docs, items, block_chars=100).collect()]
    assert sorted(found) == [(1, 7), (1, 7), (2, 7)]
    assert {r.doc_id for r in decontamination.without_benchmark_copies(docs, items).collect()} == {3, 4, 5, 6}
    assert decontamination.benchmark_copies(docs, items.limit(0)).count() == 0


@pytest.mark.parametrize("every", [3, 4, 5, 6])
def test_lone_benchmark_copies_with_regular_edits_are_found(spark, every):
    items = [prose(200 + i, 24 + i) for i in range(20)]
    rows = [(i, " ".join(prose(300 + i, 50) + ["other" if k % every == every - 1 else w for k, w in enumerate(item)] + prose(400 + i, 50)))
            for i, item in enumerate(items)]
    found = decontamination.benchmark_copies(spark.createDataFrame(rows, "doc_id long, text string"),
                                             spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(i, i) for i in range(20)]


def edit_score(item, text):
    best, above = 0.0, [0.0] * (len(text) + 1)
    for a in item:
        row = [0.0]
        for j, b in enumerate(text, 1):
            row.append(max(0, above[j - 1] + (1 if a == b else -0.5), above[j] - 0.5, row[-1] - 0.5))
        best, above = max(best, *row), row
    return best / len(item)


def test_copies_match_brute_force(spark):
    """Words replaced, added and left out at random, in texts of few words."""
    pick, common = random.Random(4), prose(500, 12)
    items = [[pick.choice(common) if pick.random() < 0.4 else w for w in prose(510 + i, 3 + 2 * i)] for i in range(16)]
    texts = []
    for i in range(160):
        copy, edits = [], pick.uniform(0, 0.7)
        for w in items[i % 16]:
            kind = pick.choice("ral") if pick.random() < edits else ""
            copy += {"": [w], "r": ["other"], "a": [w, "more"], "l": []}[kind]
        texts.append([pick.choice(common) for _ in range(30)] + copy + prose(600 + i, 20))
    # A word added after each word leaves no two neighbours.
    texts.append([x for w in items[9] for x in (w, "more")])
    expected = {(i, j) for i, text in enumerate(texts) for j, item in enumerate(items) if edit_score(item, text) >= 0.4}
    found = decontamination.benchmark_copies(spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string"),
                                             spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected and 60 < len(expected)


def test_alignment_matches_the_plain_recurrence():
    pick = np.random.default_rng(1)
    pairs = [(pick.integers(2, 6, n).astype(np.uint64), pick.integers(2, 6, m).astype(np.uint64)) for n, m in [(5, 9), (12, 7), (3, 30), (8, 8)]]
    found = decontamination.alignment_scores([a for a, _ in pairs], [b for _, b in pairs])
    assert found == pytest.approx([edit_score(a, b) for a, b in pairs])


def test_permutations_and_targets(spark):
    for n in (1, 2, 7, 64, 1000):
        keys = F.array(*[F.lit(k) for k in mixing.permutation(n, 3)])
        got = spark.range(n).select(mixing.permuted(F.col("id"), F.lit(n).cast("long"), keys)).collect()
        assert sorted(r[0] for r in got) == list(range(n))
    assert mixing.targets([100, 100, 100], [5, 2, 1], 1.5, 2) == pytest.approx([200, 500 / 3, 250 / 3])
    assert mixing.targets([0, 0], [5, 2], 1.5, 2) == [0, 0]


def test_mix_meets_targets_and_repeats(spark, docs):
    mix = mixing.Mix(docs, block_words=8)
    rows = mix.taken().collect()
    assert sorted(map(tuple, rows), key=repr) == sorted(map(tuple, mixing.Mix(docs, block_words=8).taken().collect()), key=repr)
    assert sorted(r.size for r in rows) == sorted(len(WORD.findall(r.text or "")) for r in docs.collect())
    taken = collections.Counter()
    for r in rows:
        assert 0 <= r.taken <= 2 * r.size
        taken[r.source_size, r.target] += r.taken
    assert all(abs(n - target) <= 16 for (_, target), n in taken.items())
    blocks = mix.blocks().collect()
    assert sum(b.n_words for b in blocks) == sum(taken.values()) and all(len(b.text.split()) == b.n_words for b in blocks)
    assert mixing.Mix(empty(spark)).taken().count() == 0


def test_mix_shuffles_texts_not_lists_of_words(spark, docs):
    plan = mixing.Mix(docs).blocks()._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"\btext#", plan) and not re.search(r"\bwords#", plan)


def test_languages_of_held_out_documents(spark, docs):
    root = data_dir("sf0.01")
    labels = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang")
    right = queries.document_languages(spark, root).where("held_out").join(labels, "doc_id").select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] > 0.97
    found = language.identify_language(docs, docs)
    assert {r.lang_pred for r in found.where("text is null or trim(text) = ''").collect()} == {"und"}
    assert language.identify_language(docs, docs.limit(0)).select("lang_pred").distinct().count() == 1


def test_phrases_match_greedy_parsing():
    reference, text = "abracadabra alakazam", "abrakadabra zamala ccc"
    languages = language.Languages({"x": reference})
    phrases, start = 0, 0
    for end in range(1, len(text) + 1):
        if text[start:end] not in reference:
            phrases, start = phrases + 1, end - 1
    assert languages.phrase_counts(pa.array([text]))[0, 0] == phrases


def test_toxicity_of_held_out_documents(spark, docs):
    root = data_dir("sf0.1")
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "toxic")
    found = queries.toxicity_scores(spark, root).where("held_out").join(labels, "doc_id").where("toxic is not null")
    assert found.select(F.avg((F.col("predicted") == F.col("toxic")).cast("int"))).first()[0] > 0.95
    assert toxicity.score_toxicity(docs, labels.limit(0)).where("score = 0").count() == docs.count()


def test_index_returns_the_exact_nearest():
    pick = np.random.default_rng(2)
    vectors = pick.random((300, 40)).astype(np.float32) * (pick.random((300, 40)) < 0.2)
    index = toxicity.BlockMaxIndex(vectors)
    for row in vectors[:20]:
        terms = np.flatnonzero(row)
        _, scores = index.nearest(terms, row[terms], 10)
        assert scores == pytest.approx(np.sort(vectors @ row)[::-1][:10], rel=1e-4)


def test_archives_round_trip(spark):
    rows = [(1, "http://a", "same"), (2, "http://b c", "same"), (3, None, None), (4, "u", ""), (5, "u", "é" * 300_000), (None, "u", "same")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    archives = web_archive.write_archives(pages)
    found = {r.page_id: r for r in web_archive.read_archives(archives).collect()}
    originals = {1: 2, None: 2, 3: 4}
    for page, _, html in rows:
        payload = (html or "").encode()
        assert found[page].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (found[page].payload_bytes, found[page].refers_to) == (len(payload), originals.get(page))
        assert found[page].record_type == ("revisit" if page in originals else "response")
    for row in archives.collect():
        for record in row.records:
            head, _, _ = web_archive.read_record(web_archive.read_frame(bytes(row.content), record.frame), record.offset)
            assert head["WARC-Record-ID"] == record.record_id
    assert web_archive.read_archives(web_archive.write_archives(pages.limit(0))).count() == 0


def test_url_rules_and_model(spark):
    urls = ["http://A.Example.net/en/1", "https://x.net/a?b=1", "http://x.net", "no url", None, "http://q.org/fr/2#x", "http://notexample.com/de/",
            "http://example.com/de/3"] + [f"http://s{i}.example.com/en/{i}" for i in range(30)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: r for r in url_filter.judge_urls(pages, queries.URL_RULES).collect()}
    assert (found[0].host, found[0].path, found[0].rule, found[0].verdict) == ("a.example.net", "/en/1", "example.net/en/", "allow")
    assert [found[i].rule for i in range(1, 8)] == ["net/", None, None, None, "org/fr/", None, "example.com/de/"]
    assert (found[3].host, found[4].path) == ("", "") and {r.verdict for r in found.values()} <= {"allow", "block"}
    assert url_filter.judge_urls(pages.limit(0), queries.URL_RULES).count() == 0


def test_model_judges_held_out_urls_by_more_than_their_domain(spark):
    """Made-up URLs: trackers have long numbers and parameters, on all domains;
    some sites only have trackers."""
    pick, rows = random.Random(8), []
    for i in range(1500):
        blocked = pick.random() < 0.5
        site = f"{'bad' if blocked and i % 3 == 0 else 'site'}{pick.randint(1, 40)}.{pick.choice(['com', 'org', 'net'])}"
        numbers = "&".join(f"k{k}={pick.randint(10**6, 10**9)}" for k in range(pick.randint(2, 4)))
        path = "/".join(prose(2000 + i, pick.randint(1, 4)))
        rows.append((i, f"https://{site}/{path}" + (f"?{numbers}" if blocked else ""), int(blocked), "mine", "mine"))
    urls = spark.createDataFrame(rows, "page_id long, url string, blocked int, host string, suffix string")
    labelled, held_out = urls.where("page_id % 3 > 0"), urls.where("page_id % 3 = 0")
    judged = url_filter.judge_urls(held_out.unionByName(held_out.limit(5)), [], labelled).cache()
    assert judged.count() == 505 and {r.suffix for r in judged.select("suffix").distinct().collect()} == {"mine"}
    assert judged.where("(verdict = 'block') = (blocked = 1)").count() > 0.95 * 505
    long_url = spark.createDataFrame([(1, "http://a.org/" + "x/" * 100_000)], "page_id long, url string")
    assert url_filter.judge_urls(long_url, [], labelled).count() == 1


def test_replies_are_linked_by_their_quotes(spark):
    rows = [(1, 1, "Shall we meet on Monday?\nOr on Tuesday"), (2, 2, "Monday is fine.\n\nOn Sunday, A wrote:\n> Shall we meet on Monday?"),
            (3, 3, "Good!\n> Monday is fine.\n> > Shall we meet on Monday?"), (4, 4, "Unrelated"), (5, 5, None), (6, 6, "> never written"),
            (None, 7, "> Unrelated"), (8, 8, "Late\n> > Or on Tuesday")]
    found = {r.message_id: r for r in threads.link_conversations(spark.createDataFrame(rows, "message_id long, sent_at long, text string")).collect()}
    assert {k: (r.conversation_id, r.parent_id) for k, r in found.items()} == {
        1: (1, None), 2: (1, 1), 3: (1, 2), 4: (4, None), 5: (5, None), 6: (6, None), None: (None, None), 8: (1, 1)}
    assert (found[2].text, found[3].text, found[5].text) == ("Monday is fine.", "Good!", None)


def test_common_lines_do_not_link(spark):
    """Made-up mail with greetings, short answers and interleaved threads."""
    rows = [(1, 1, "Hi Anna,\nthe red boxes are late.\nBest, Tom"), (2, 2, "Hi Anna,\nwho has the key?"),
            (3, 3, "Hi Anna,\nlunch at noon?"), (4, 4, "Why?\n> Hi Anna,\n> the red boxes are late."),
            (5, 5, "Thanks!\n\nOn Monday, A wrote:\n> Hi Anna,\n> who has the key?"),
            (6, 6, "Thanks!\n\nOn Monday, A wrote:\n> Hi Anna,\n> lunch at noon?"),
            (7, 7, "Welcome\n> Thanks!\n>\n> On Monday, A wrote:\n> > Hi Anna,\n> > who has the key?"),
            (8, 8, "x " * 200_000 + "\n" + "> " * 3000 + "Thanks!"), (9, 8, "> Thanks!")]
    messages = spark.createDataFrame(rows, "message_id long, sent_at long, text string").withColumn("level", F.lit("mine"))
    found = {r.message_id: r for r in threads.link_conversations(messages).collect()}
    assert {k: r.parent_id for k, r in found.items()} == {1: None, 2: None, 3: None, 4: 1, 5: 2, 6: 3, 7: 5, 8: 6, 9: 6}
    assert found[7].conversation_id == 2 and found[9].conversation_id == 3
    repeated = threads.link_conversations(messages.unionByName(messages)).collect()
    assert {(r.message_id, r.parent_id) for r in repeated} == {(k, r.parent_id) for k, r in found.items()}
    assert threads.link_conversations(messages.limit(0)).count() == 0


def test_pipeline_stages_take_odd_tables(spark, docs):
    root, stage_docs = data_dir("odd"), docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, stage_docs, root)
        assert out.columns == docs.columns and stage(spark, empty(spark), root).count() == 0, name
    assert corpus_pipeline.run(spark, root).count() > 0


def test_stage_results_outlive_later_stages(spark, docs):
    root = data_dir("odd")
    results = [stage(spark, docs, root) for _, stage in corpus_pipeline.STAGES]
    assert all(r.count() > 0 for r in results[1:])


def test_a_stopped_run_skips_finished_stages(spark, tmp_path, monkeypatch):
    calls = []

    def counted(name, stage, fails=False):
        def call(*args):
            calls.append(name)
            if fails:
                raise RuntimeError("stopped")
            return stage(*args)
        return name, call

    stages = corpus_pipeline.STAGES
    monkeypatch.setattr(corpus_pipeline, "STAGES", [counted(n, s, n == "near duplicates") for n, s in stages])
    with pytest.raises(RuntimeError, match="stopped"):
        corpus_pipeline.run(spark, data_dir("odd"), str(tmp_path))
    monkeypatch.setattr(corpus_pipeline, "STAGES", [counted(n, s) for n, s in stages])
    assert corpus_pipeline.run(spark, data_dir("odd"), str(tmp_path)).count() > 0
    assert calls == ["quality rules", "line dedup", "near duplicates", "near duplicates", "benchmark decontamination", "source mix"]
