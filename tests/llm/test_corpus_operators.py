"""Corpus operators against plain versions of the same rules, on small rows with
nulls, empty and long texts, ties, repeated rows and extra columns."""

from __future__ import annotations

import base64
import gc
import os
import hashlib
import random
import re
import weakref

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from llm_texts import prose
from marqlake.llm import bpe, fingerprints, language, mixing, personal_data, quality_model, quality_rules, queries
from marqlake.llm.cuckoo import CuckooFilter
from marqlake.llm.line_dedup import LineIndex, drop_repeated_lines
from marqlake.llm.near_duplicates import near_duplicates
from marqlake.llm.passages import drop_repeated_passages
from marqlake.llm.suffix_array import sort_suffixes, suffix_array

LONG = prose(1, 30_000)


def by_id(df, *columns):
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in df.select("doc_id", *columns).collect()}


def test_fingerprints_tell_edits_from_other_texts(corpus):
    texts = [prose(k, 300) for k in range(20)]
    docs = corpus([*texts, texts[0], None, "", LONG]).withColumn("fp", fingerprints.fingerprint(F.col("text")))
    found = by_id(docs, "fp")
    assert found[0] == found[20] and found[21] == found[22]
    following = fingerprints.with_next(docs, "doc_id", {"next_text": "text"}, ranges=5)
    assert by_id(following, "next_text") == {k: t for k, t in zip(range(24), [LONG, *texts, texts[0], None, ""])}
    edited = F.concat(F.substring("text", 1, 900), F.lit(prose(99, 200)))
    near = docs.where("doc_id < 20").select("doc_id", fingerprints.likeness(F.col("fp"), fingerprints.fingerprint(edited)).alias("near"))
    other = fingerprints.likeness(F.col("fp"), fingerprints.fingerprint(F.lit(prose(99, 300))))
    far = by_id(docs.where("doc_id < 20").select("doc_id", other.alias("far")), "far")
    assert all(1 >= x > far[k] >= 0 for k, x in by_id(near, "near").items())


def test_rewritten_copies_end_with_the_next_text(spark, corpus, folder):
    texts = ["", None, "odd", "\u00e9" * 9, prose(1, 50), LONG, "same", "same"]
    corpus(texts).write.parquet(f"{folder}/documents.parquet")
    found = by_id(queries.fingerprint_stability(spark, folder), "n_chars", "edited_sha256", "near_edited")
    for k, text in enumerate(t or "" for t in texts):
        half = len(text) // 2
        edited = text[: len(text) - half] + (texts[k - 1] or "")[:half]
        assert found[k][:2] == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert edited != text or found[k][2] == 1


def test_tasks_hold_one_python_worker_at_a_time(spark, corpus, folder, new_plans):
    corpus([prose(1, 90), prose(1, 90), prose(1, 88), prose(2, 90), None]).write.parquet(f"{folder}/docs")
    docs = spark.read.parquet(f"{folder}/docs")
    near_duplicates(docs, f"{folder}/near").collect()
    LineIndex(spark, f"{folder}/lines", 1).insert(docs)
    mixing.mix(docs, [F.col("lang")], F.col("n_chars"), {}).collect()
    steps = [re.findall("InArrow|ArrowEvalPython", plan) for plan in new_plans()]
    assert max(map(len, steps)) == 1
    # rows given as a list are read by workers of another kind; here these are the documents only
    assert sum("ExistingRDD" in plan for plan in new_plans()) == 1


def test_near_duplicates_equal_brute_force(corpus, folder):
    rng = random.Random(5)
    texts = [prose(k, 120) for k in range(12)]
    for k in range(60):  # copies with a few words changed, so that some are like each other only over a third
        words = texts[k % 3].split()
        for _ in range(rng.randint(0, 9)):
            words[rng.randrange(len(words))] = "changed" + str(rng.randint(0, 99))
        texts.append(" ".join(words).upper() if k % 5 == 0 else " ".join(words))
    texts += [None, "", " \n", "one", "ONE", "two words", LONG, LONG]
    split = [re.findall(r"[^ \t-\r]+", (t or "").lower()) for t in texts]
    sets = [{tuple(w[i : i + 2]) for i in range(len(w) - 1)} or ({tuple(w)} if w else set()) for w in split]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    docs = corpus([*texts, (None, "no id")]).withColumn("bucket", F.lit("an extra column"))
    found = by_id(near_duplicates(docs, folder, words=2), "n_shingles", "component_id")
    assert found.pop(None) == (1, None)
    assert found == {k: (len(s), g) for k, (s, g) in enumerate(zip(sets, group))}
    assert near_duplicates(corpus([]), folder + "-empty").count() == 0


def test_mix_fills_siblings_before_other_branches(spark):
    limits = {("a", "x"): 10, ("a", "y"): 1000, ("b", "x"): 1000}
    assert mixing.leaf_budgets(limits, 200, {}) == {("a", "x"): 10, ("a", "y"): 90, ("b", "x"): 100}
    assert mixing.leaf_budgets(limits, 2010, {("b",): 9}) == {("a", "x"): 10, ("a", "y"): 1000, ("b", "x"): 1000}
    rows = [(k, f"t{k}", "ab"[k % 2], None if k % 3 else "x", 1 + k % 7) for k in range(500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string, source string, n int").withColumn("epoch", F.lit("old"))
    mixed = mixing.mix(docs, [F.col("domain"), F.col("source")], F.col("n"), {("a",): 3.0}, budget=1800)
    taken = {r[0]: r[1] for r in mixed.groupBy("domain").agg(F.sum("taken_tokens")).collect()}
    assert taken == {"a": 1350, "b": 450}
    assert mixed.groupBy("doc_id", "epoch").count().where("count > 1").count() == 0
    assert mixing.mix(docs.limit(0), [F.col("domain")], F.col("n"), {}).count() == 0


def test_budgets_of_many_leaves():
    limits = {(str(k % 7), str(k)): 1 + k % 50 for k in range(100_000)}
    given = mixing.leaf_budgets(limits, 1_000_000, {("3",): 2.0, ("4", "11"): 0.0})
    assert sum(given.values()) == 1_000_000 and given["4", "11"] == 0
    assert all(given[leaf] <= n for leaf, n in limits.items())


def test_quality_model_on_held_out_rows(corpus):
    good = [prose(k, 80) for k in range(120)]
    bad = [" ".join(w.upper() + "!!" for w in prose(k, 80).split()) for k in range(200, 320)]
    docs = corpus([t for pair in zip(good, bad) for t in pair]).withColumn("label", 1 - F.col("doc_id") % 2)
    weights = quality_model.train(docs.where("doc_id < 160").union(docs.limit(1).withColumn("label", F.lit(None).cast("long"))))
    scores = by_id(docs.where("doc_id >= 160").select("doc_id", quality_model.score(F.col("text"), weights).alias("s")), "s")
    assert sum((s > 0.5) == (k % 2 == 0) for k, s in scores.items()) >= 0.95 * len(scores)
    odd = by_id(corpus([None, "", LONG]).select("doc_id", quality_model.score(F.col("text"), weights).alias("s")), "s")
    assert odd[0] == odd[1] and all(0 <= s <= 1 for s in odd.values())
    assert not quality_model.train(docs.limit(0)).any()


def test_cuckoo_filter_holds_and_forgets():
    import numpy as np

    keys = np.arange(1, 50_001, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    held = CuckooFilter.from_bytes(CuckooFilter.of(keys[:40_000]).to_bytes())
    assert held.contains(keys[:40_000]).all() and held.contains(keys[40_000:]).mean() < 0.002
    held.remove(keys[:1000])
    assert held.contains(keys[1000:40_000]).all() and held.contains(keys[:1000]).mean() < 0.01
    assert not CuckooFilter.of(keys[:0]).contains(keys).any()


def test_small_cuckoo_filters_take_keys_that_share_their_places():
    import numpy as np

    for seed in range(1000):
        keys = np.random.default_rng(seed).integers(1, 2**63, 6).astype(np.uint64)
        assert CuckooFilter.of(keys).contains(keys).all()


def test_line_dedup_is_reversible(spark, corpus, folder):
    shared = "a line that several documents hold"
    first = corpus([f"{shared}\nown line number one\nshort", f"  {shared.upper()} \t\nshort\n", None, ""])
    second = corpus([(10, f"own line number ten\n{shared}\n{shared}"), (None, shared), (11, "own line number ten")])
    index = LineIndex(spark, folder, shards=3)
    index.insert(first)
    index.insert(second)
    texts = lambda: by_id(drop_repeated_lines(first.union(second), index), "text", "n_dropped")
    assert texts() == {
        0: (f"{shared}\nown line number one\nshort", 0), 1: ("short\n", 1), 2: ("", 0), 3: ("", 0),
        10: ("own line number ten", 2), None: (shared, 0), 11: ("", 1),
    }
    index.remove(first.where("doc_id < 2"))
    assert texts()[10] == (f"own line number ten\n{shared}\n{shared}", 0)
    index.insert(first.where("doc_id = 1"))
    assert texts()[10] == ("own line number ten", 2)


def test_removed_lines_leave_the_others_known(spark, corpus, folder):
    from marqlake.llm import line_dedup

    lines = lambda name: "\n".join(f"line {name} number {k}" for k in range(60_000))
    first, second = corpus([(1, lines("one"))]), corpus([(2, lines("two"))])
    index = LineIndex(spark, folder, shards=1)
    index.insert(first)
    index.insert(second)  # some of these lines look known to the first filter
    index.remove(second)
    filters = spark.read.parquet(f"{folder}/state/{index.version}").where("filter is not null and batch = 1").collect()
    keys = line_dedup._keys_of(first, 1).select("key").toArrow()["key"]
    assert CuckooFilter.from_bytes(filters[0]["filter"]).contains(line_dedup._first_half(keys)).all()


def test_byte_bpe_equals_the_library(spark, corpus):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    library = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(3)
    parts = ["a", "the", "ing", "日本", "é", " ", "  ", "\n", "12", "!!", "ция", "\x00", "😀", "aaaa", "abab", "<|endoftext|>"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(300)] + [None, "", "ab" * 20_000, LONG]
    shared = bpe.load_ranks(spark, path)
    docs = corpus(texts).withColumn("ids", bpe.encode(F.col("text"), shared)).withColumn("trip", bpe.round_trip(F.col("text"), shared))
    docs = docs.withColumn("checked", bpe.checked_ids(F.col("text"), shared))
    assert docs.where("trip.ids != ids or checked.ids != ids or not checked.exact").count() == 0
    found = by_id(docs.withColumn("back", bpe.decode(F.col("ids"), shared)).where(F.col("back") == F.col("trip.decoded")), "ids", "back")
    assert all((library.encode_ordinary(t or ""), (t or "").encode()) == (ids, bytes(back)) for t, (ids, back) in zip(texts, map(found.get, range(len(texts)))))


def test_token_codec_keeps_little_memory():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as f:
        codec = bpe.ByteBpe(f.read())
    list(codec.encode(LONG))
    gc.disable()
    try:
        left = weakref.ref(codec)
        del codec
        assert left() is None
    finally:
        gc.enable()
    texts = pa.array([LONG, None, ""] * 100)
    parts = list(bpe._portions(iter([texts, texts[:0]])))
    assert pa.concat_arrays(parts) == texts and max(part.nbytes for part in parts) < 1 << 21


def test_personal_data_spans(corpus):
    # all addresses and numbers are made up for this test
    texts = ["mail é me.x@mail.example.com, or a@b", "at 10.0.0.255 not 10.0.0.256 or 1.2.3", "card 4111 1111 1111 1111, not 4111111111111112", "call +1 (555) 010-9999 now", None, "", LONG]
    docs = corpus(texts * 3 + ["a.b@c." * 3000])
    found = by_id(personal_data.find(docs, personal_data.SpanScorer(docs)), "strict", "added")
    spans = lambda k: [(kind, s.start, s.end) for kind in personal_data.STRICT for s in found[k][0][kind]]
    assert [spans(k) for k in range(7)] == [[("email", 7, 28)], [("ip", 3, 13)], [("card", 5, 24)], [("phone", 5, 22)], [], [], []]


def test_personal_data_in_looser_forms_is_added(corpus):
    # all addresses and numbers are made up for this test
    rng = random.Random(4)
    digits = lambda n: "".join(rng.choices("0123456789", k=n))
    phone = lambda: f"1 ({digits(3)}) 555-{digits(4)}"
    texts = [f"{prose(k, 9)} +{phone()} {prose(k, 5)} me{k}@mail.example.com {prose(k, 5)} {digits(9)} or 2024-01-{digits(2)}" for k in range(150)]
    texts += [f"{prose(k, 9)} {phone()} {prose(k, 5)} you{k} (at) mail (dot) example (dot) com" for k in range(150, 450)]
    docs = corpus(texts)
    found = by_id(personal_data.find(docs, personal_data.SpanScorer(docs)), "added")
    for k, text in enumerate(texts):
        want = [] if k < 150 else [("email", text.index(f"you{k}"), len(text)), ("phone", text.index("1 ("), text.index("1 (") + 16)]
        assert sorted(map(tuple, found[k])) == want


def test_personal_data_is_learnt_from_all_documents(spark, corpus):
    # all addresses and numbers are made up for this test
    texts = [f"write to me{k}@mail.example.com or see 123456{k:03}" for k in range(40)]
    many = corpus(texts).select("text").union(spark.range(200_000).selectExpr("cast(null as string)"))
    few, all_docs = (personal_data.examples(docs).groupBy("label").agg(F.sum("n")).collect() for docs in (corpus(texts), many))
    assert sorted(few) == sorted(all_docs) == [(0.0, 40), (1.0, 80)]
    scorer = personal_data.SpanScorer(many)
    assert scorer.trees and scorer.threshold < 1


def test_quality_rules(corpus):
    clean, line = prose(4, 60), "one line of text that comes twice\n"
    texts = [clean, clean.upper(), " ".join(w + "***" for w in clean.split()), line * 2 + clean, "too short", None, "", LONG, "same words again " * 30]
    orders = quality_rules.RULES, quality_rules.best_order(corpus(texts)), quality_rules.RULES[::-1]
    for rules in orders:
        found = by_id(corpus(texts).select("doc_id", quality_rules.judge(F.col("text"), rules).alias("v")).select("doc_id", "v.*"), "n_words", "n_dup_lines", "base_failed", "kept")
        assert [found[k][3] for k in range(9)] == [True, False, False, True, False, False, False, True, False]
        assert found[3][:3] == (74, 1, False) and found[5] == (0, 0, True, False) and found[8][2]


def test_suffix_array_equals_sorting():
    rng = random.Random(2)
    for _ in range(2000):
        text = [rng.randint(0, rng.choice([0, 1, 4])) for _ in range(rng.randint(0, 15))]
        assert suffix_array(text) == sorted(range(len(text)), key=lambda k: text[k:])


def test_suffixes_sorted_to_a_depth_stand_together():
    rng = random.Random(3)
    for depth in (1, 5, 50):
        text = [rng.choice([1, 2, 300]) for _ in range(400)] * 3
        order = sort_suffixes(np.array(text), depth).tolist()
        starts = [text[k : k + depth] for k in order]
        assert sorted(order) == list(range(len(text))) and starts == sorted(starts)


def without_repeats(texts):
    """What is left of each text, how many bytes are gone, and in how many runs."""
    seen, want = set(), {}
    for k, data in enumerate((t or "").encode() for t in texts):
        strings = [data[i : i + 50] for i in range(len(data) - 49)]
        gone = {i + j for i, s in enumerate(strings) if s in seen for j in range(50)}
        seen.update(strings)
        want[k] = bytes(b for i, b in enumerate(data) if i not in gone), len(gone), len([i for i in gone if i - 1 not in gone])
    return want


def left_of(docs):
    return {k: (bytes(v[0]), *v[1:]) for k, v in by_id(docs, "kept", "n_removed", "n_spans").items()}


def test_passages_equal_brute_force(corpus, folder):
    rng = random.Random(8)
    shared = [prose(k, 12) for k in range(100, 104)]
    texts = [prose(k, 30) + rng.choice(shared)[rng.randint(0, 20) :] + prose(k + 50, 9) for k in range(30)]
    texts += [texts[3], "é" * 60, "é" * 70, None, "", "z" * 49, "z" * 50, "x" + "z" * 50, "ab" * 100, "ab" * 90]
    docs = corpus([*texts, (None, texts[0])]).withColumn("start", F.lit("an extra column"))
    found = left_of(drop_repeated_passages(docs, folder))
    assert found.pop(None)[1:] == (0, 0)
    assert found == without_repeats(texts)


def test_passages_that_one_document_holds_twice(corpus, folder):
    texts = []
    for k in range(20):
        passage = prose(k, 40)[: 55 + 3 * k]
        twice = prose(k + 200, 9) + passage + prose(k + 300, 9)
        texts += [prose(k + 400, 9) + passage + prose(k + 500, 9), twice + prose(k + 600, 9) + twice]
    assert left_of(drop_repeated_passages(corpus(texts), folder)) == without_repeats(texts)


def test_a_passage_that_many_documents_quote_is_never_sorted_at_once(spark, corpus, folder):
    passage = prose(1, 20)
    texts = [prose(k, 12) + (passage if k % 3 else "") + prose(k + 200, 12) for k in range(10, 100)]
    assert left_of(drop_repeated_passages(corpus(texts), folder, crowd=12)) == without_repeats(texts)
    pieces = spark.read.parquet(f"{folder}/pieces").groupBy("anchor", "crowded").count()
    assert pieces.where("crowded and count > 12").count() > 0
    assert pieces.where("not crowded and count >= 12").count() == 0


def test_languages(spark, corpus):
    forms = {"aa": "la ciu dor mente que", "bb": "der sch ung keit ver"}
    words = {name: [a + b for a in form.split() for b in form.split()] for name, form in forms.items()}
    rows = [(k, " ".join(random.Random(k).choices(words[name], k=40)), name) for k in range(60) for name in [sorted(words)[k % 2]]]
    docs = spark.createDataFrame(rows + [(60, None, "aa"), (61, "lacidor", None)], "doc_id long, text string, lang string")
    profiles = language.learn_profiles(docs.where("doc_id < 40 or doc_id >= 60"))
    found = by_id(docs.where("doc_id >= 40").select("doc_id", language.predict(F.col("text"), profiles).alias("p")), "p")
    assert all(found[k].lang == rows[k][2] and 0 < found[k].score <= 1 for k in range(40, 60))
    odd = corpus([None, "", "123 !?", LONG]).select("doc_id", language.predict(F.col("text"), profiles).alias("p"))
    assert [by_id(odd, "p")[k].lang in ("aa", "bb") for k in range(4)] == [False, False, False, True]
    assert corpus(["abc"]).select(language.predict(F.col("text"), profiles.limit(0))["lang"]).first()[0] == "und"


def test_pipeline_keeps_documents_without_labels(spark, corpus):
    import corpus_pipeline

    docs = corpus([(1, prose(1, 9)), (2, "12 !"), (3, None), (4, "é")]).withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert sorted((row.doc_id, row.lang) for row in kept.collect()) == [(1, None), (4, None)]


@pytest.mark.parametrize("rows", [[], [(1, None), (None, "text of no one"), (2, prose(7, 50)), (2, prose(7, 50)), (3, "12")]])
def test_pipeline_stages_take_odd_rows(spark, corpus, folder, rows):
    import corpus_pipeline

    docs = corpus(rows)
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, "").write.parquet(f"{folder}/{k}")
        after = spark.read.parquet(f"{folder}/{k}")
        assert k == len(corpus_pipeline.STAGES) - 1 or after.columns == docs.columns
        docs = after
    assert docs.where("not exact").count() == 0
