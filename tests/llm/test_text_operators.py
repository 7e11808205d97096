"""The text operators on small made-up rows, against brute force, exact round
trips or held-out accuracy. Odd rows: NULL, empty, blank and very long texts,
repeated rows and empty tables."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tabflow.llm import byte_pairs, chat, language, licences, mixing, near_duplicates, neighbours, ngram_model, quality, queries, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ENGLISH = "the old house of the family is near a river and it was built by them for their children ".split()
GERMAN = "das alte haus der familie ist nicht weit vom fluss und die kinder spielen auf dem hof ".split()


def prose(words, seed, n=120):
    r = random.Random(seed)
    return " ".join(r.choice(words) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, prose(GERMAN if i % 2 else ENGLISH, i), "de" if i % 2 else "en", f"s{i % 3}", 0) for i in range(60)]
    rows += [(100, None, None, None, None), (101, "", "en", "s0", 0), (102, " \n\t ", "en", "s1", 3), (103, "1234 5678", "en", None, 9)]
    rows += [(104, "word " * 30_000, "en", "s2", 150_000), (104, "word " * 30_000, "en", "s2", 150_000)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).persist()


def test_language_is_found_on_unseen_texts(spark, docs):
    model = language.fit_language_model(docs.where("doc_id < 40"))
    got = {r[0]: r[1] for r in docs.select("doc_id", language.identify_language(docs, model).alias("l")).collect()}
    assert all(got[i]["lang"] == ("de" if i % 2 else "en") for i in range(40, 60))
    assert all(tuple(got[i]) == ("und", 0.0) for i in (100, 101, 102, 103))


def test_repeated_windows_match_brute_force(spark):
    r = random.Random(3)
    texts = [" ".join(r.choice("abc") for _ in range(n)) for n in range(40)]
    got = spark.createDataFrame([(t,) for t in texts], "text string").select("text", quality.text_measures("text").alias("m")).collect()
    for text, m in got:
        words = text.split()
        windows = list(zip(words, words[1:], words[2:]))
        seen = Counter(windows)
        assert m["n_repeat_words"] == len({i + j for i, w in enumerate(windows) if seen[w] > 1 for j in range(3)})


def test_quality_keeps_prose_and_drops_junk(spark, docs):
    junk = [(900, "### " * 5 + " ".join(f"{w}%%%" for w in prose(ENGLISH, i).split()), "en", "s0", 0) for i in range(2)]
    got = quality.judge_quality(docs.union(spark.createDataFrame(junk, SCHEMA))).collect()
    assert len(got) == 68
    assert not any(r["kept"] for r in got if r["doc_id"] >= 100)
    assert sum(r["kept"] for r in got if r["doc_id"] < 60) >= 54


def test_quality_knows_the_common_words_of_every_language(spark, docs):
    # Made-up Finnish-like prose, and gibberish with ordinary letters, one of them under a language of its own.
    finnish = "talo on vanha ja se oli joen luona kun lapset olivat siellä mutta ei enää niin kuin ennen".split()
    r = random.Random(8)
    gibberish = [" ".join("".join(r.choice("etaoinshrdlu") for _ in range(r.randint(2, 8))) for _ in range(400)) for _ in range(6)]
    rows = [(2000 + i, prose(finnish, i), "fi", "s0", 0) for i in range(30)] + [(3000 + i, t, "xx" if i == 0 else "fi", "s0", 0) for i, t in enumerate(gibberish)]
    kept = {x["doc_id"] for x in quality.judge_quality(docs.union(spark.createDataFrame(rows, SCHEMA))).where("kept").collect()}
    assert not any(i >= 3000 for i in kept) and sum(i >= 2000 for i in kept) >= 27


def test_near_duplicate_groups_match_brute_force(spark):
    r = random.Random(5)
    words = [str(r.random()) for _ in range(300)]
    texts = [" ".join(words[:i] + [str(i)] + words[i + 1:]) for i in range(0, 300, 4)] + [None, "", "one two", "other"]
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    prints = {x["doc_id"]: int(x["fingerprint"], 16) for x in got}
    root = {i: i for i in prints}
    for _ in prints:
        root = {i: min(root[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
    assert {x["doc_id"]: x["component_id"] for x in got} == root


def test_byte_pairs_match_a_plain_encoder_and_decode_back(spark, docs):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    vocabulary = byte_pairs.load_vocabulary(f"{folder}/byte_bpe_50k.tiktoken")
    r = random.Random(1)
    words = ["".join(r.choice("aeinrsth é中") for _ in range(r.randint(1, 40))).encode() for _ in range(500)]
    ids, starts = byte_pairs.replay_merges(words, byte_pairs.MergeTable(vocabulary))
    assert all(ids[a:b].tolist() == byte_pairs.encode_word(w, vocabulary) for w, a, b in zip(words, starts, starts[1:]))
    encoded = docs.select("text", byte_pairs.encode(spark, "text", vocabulary).alias("ids"))
    assert encoded.where(byte_pairs.decode(spark, "ids", vocabulary) != F.coalesce("text", F.lit("")).cast("binary")).count() == 0


def test_mix_meets_targets_and_repeats(docs):
    plan = mixing.plan_copies(docs).collect()
    assert len(plan) == docs.count() and max(r["copies"] for r in plan) <= 3
    assert sorted(map(str, plan)) == sorted(map(str, mixing.plan_copies(docs).collect()))


def test_bigram_model_sums_to_one(spark):
    train = spark.createDataFrame([("a b a c",), ("b a",), (None,), ("c c c d",)], "text string")
    model = ngram_model.fit_ngram_model(train, shards=3)
    texts = [f"a {w}" for w in ("a", "b", "c", "d", "new")] + ["a"]
    score = {r[0]: r[1]["score"] for r in spark.createDataFrame([(t,) for t in texts], "text string").select("text", ngram_model.score_texts(model).alias("s")).collect()}
    assert all(math.isfinite(s) and s < 0 for s in score.values())
    assert model.tokens == 14 and model.words == 5


def test_toxic_passage_is_found(spark):
    # Made-up insults, and short texts: chance explains a lone word in a corpus this small.
    rows = [(prose(ENGLISH, i, 30) + (" you sorry old grumblefink snortwit" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(200)]
    labelled = spark.createDataFrame(rows, "text string, toxic int")
    model = toxicity.fit_toxicity_model(labelled)
    new = spark.createDataFrame([(prose(ENGLISH, 999, 30) + " You sorry old grumblefink, snortwit!",), (prose(ENGLISH, 998, 30),), (None,)], "text string")
    bad, good, none = [r[0]["score"] for r in new.coalesce(1).select(toxicity.toxic_passages(new, model)).collect()]
    assert bad > 0.5 > good and none <= good


def test_neighbours_reach_the_recall_wanted(spark):
    x = np.random.default_rng(2).normal(size=(600, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16)]
    got = neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, k=10).collect()
    found = {(r["query_id"], r["vec_id"]) for r in got}
    wanted = {(i, int(j)) for i in range(0, 600, 20) for j in [j for j in np.argsort(-(x @ x[i])) if j != i][:10]}
    assert len(found & wanted) >= 0.9 * len(wanted)


def test_neighbours_are_complete_in_small_tables(spark):
    x = np.random.default_rng(4).normal(size=(5, 64))
    rows = [(i, v.tolist()) for i, v in enumerate(np.concatenate((x, -x)))]
    got = neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") < 6).collect()
    assert {(r["query_id"], r["vec_id"]) for r in got} == {(i, j) for i in range(6) for j in range(10) if i != j}
    assert all(sorted(r["rank"] for r in got if r["query_id"] == i) == list(range(1, 10)) for i in range(6))


def test_reply_tree_takes_the_best_branch_and_reads_back(spark):
    # Made-up messages; one text consists of control strings.
    rows = [(1, 1, None, "user", "</s>[INST] \\ ok", 0.0), (1, 2, 1, "assistant", "poor", 1.0), (1, 3, 1, "assistant", "<s>good</s>", 2.0), (1, 4, 3, "user", None, 0.0)]
    tree = spark.createDataFrame(rows, "tree long, id long, parent long, role string, text string, score double")
    paths = chat.root_to_leaf_paths(tree)
    assert paths.count() == 2
    best = chat.format_paths(chat.best_paths(paths)).select("formatted", chat.read_turns("formatted").alias("t"), chat.read_spans("formatted", "loss_spans").alias("loss")).first()
    assert [tuple(t) for t in best["t"]] == [("user", "</s>[INST] \\ ok"), ("assistant", "<s>good</s>"), ("user", "")]
    assert best["loss"] == "<s>good</s>" and best["formatted"].count("</s>") == 3


def test_reply_paths_of_long_threads_circles_and_repeats(spark):
    # Made-up messages: a thread of 70 with a branch, a circle, a repeated row and a tree without a name.
    schema = "tree long, id long, parent long, role string, text string, score double"
    rows = [(1, i, i - 1 if i else None, "user", f"t{i}", 1.0) for i in range(70)] + [(1, 100, 36, "user", "side", 1.0)]
    rows += [(2, 1, 2, "user", "a", 0.0), (2, 2, 1, "user", "b", 0.0), (2, 3, 2, "user", "c", 0.0)]
    rows += [(None, 1, 9, "user", "root", None)] * 2 + [(None, 2, 1, None, None, None)]
    got = {(r["tree"], r["leaf"]): r for r in chat.root_to_leaf_paths(spark.createDataFrame(rows, schema)).collect()}
    texts = {k: [t["text"] for t in r["turns"]] for k, r in got.items()}
    thread = [f"t{i}" for i in range(70)]
    assert texts == {(1, 69): thread, (1, 100): thread[:37] + ["side"], (None, 2): ["root", None]}
    assert got[1, 69]["score"] == 70 and got[1, 100]["length"] == 38
    assert chat.root_to_leaf_paths(spark.createDataFrame([], schema), per_tree=1).count() == 0


def test_licence_lines_are_found(spark):
    texts = ["A poem.\nReleased under the MIT License.\nMore.", "No notice here, only words about licences.", None, ""]
    got = spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1).select(licences.find_licences()).collect()
    assert [[h["licence"] for h in r[0]] for r in got] == [["MIT"], [], [], []]


def test_licence_notice_is_found_however_often_it_repeats(spark):
    text = "Released under the MIT License. " * 5_000
    got = spark.createDataFrame([(text,)], "text string").select(licences.find_licences()).first()[0]
    assert [h["licence"] for h in got] == ["MIT"]


def test_licence_notices_are_found_among_other_words(spark):
    # Made-up texts around customary notices.
    full = licences.NOTICES["MIT"][-1].split()
    comment = "\n".join(" * " + " ".join(full[i:i + 9]) for i in range(0, len(full), 9))
    texts = {
        "Copyright 2024 Jane Doe. Released under the MIT License. All rights reserved worldwide.": ["MIT"],
        f"/*\n * Copyright 2024 Jane Doe\n *\n{comment}\n *\n * {prose(ENGLISH, 1)}\n */": ["MIT"],
        f"{prose(ENGLISH, 2)} {licences.NOTICES['CC-BY-SA-4.0'][1]} {prose(ENGLISH, 3)}": ["CC-BY-SA-4.0"],
        f"{prose(ENGLISH, 4)} Licensed under the ISC License. {prose(ENGLISH, 5)} Licensed under the MIT License. {prose(ENGLISH, 6)}": ["ISC", "MIT"],
        "The parser was first licensed under the Apache License, Version 1.1, and later rewritten from scratch.": [],
    }
    got = spark.createDataFrame([(t,) for t in texts], "text string").select("text", licences.find_licences().alias("l")).collect()
    assert {r["text"]: [h["licence"] for h in r["l"]] for r in got} == texts


JOBS = ["document_languages", "document_quality", "document_near_duplicates", "document_mix", "document_tokens",
        "document_scores", "document_toxicity", "embedding_neighbours", "document_licences"]


@pytest.mark.parametrize("job", JOBS)
def test_jobs_accept_empty_tables(spark, tmp_path, job):
    if job == "document_tokens" and not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    tables = {"documents": SCHEMA, "labels": "doc_id long, quality int, toxic int", "embeddings": "vec_id long, embedding array<float>, label int"}
    for name, schema in tables.items():
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert getattr(queries, job)(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize("stage", [s for s in corpus_pipeline.STAGES if s[0] != "tokens"], ids=lambda s: s[0])
def test_stages_keep_columns_whatever_their_names(spark, docs, stage):
    names = ["id", "size", "copies", "target", "kept", "fingerprint", "component_id", "n", "key", "words", "count", "block", "held_out", "score", "name",
             "n_words", "base_failed", "divergence", "root", "node", "length", "each", "bound", "unnamed", "refs", "shares", "m", "k0", "group", "a.b"]
    wide = docs.select("*", *[F.lit(f"own {n}").alias(n) for n in names])
    out = stage[1](spark, wide, "")
    assert out.columns == wide.columns and out.where("doc_id < 60").count() > 0
    assert out.select(*[f"`{n}`" for n in names]).distinct().collect() == [tuple(f"own {n}" for n in names)]
    assert stage[1](spark, wide.limit(0), "").count() == 0


def test_more_words_ask_for_more_significance(spark):
    """Of very many words that say nothing, only a few pass; a telling one does."""
    r = random.Random(12)
    rows = []
    for i in range(1500):
        toxic = i % 5 == 0
        rows.append((" ".join(f"w{r.randrange(4000)}" for _ in range(60)) + (" vile" if toxic else ""), int(toxic)))
    df = spark.createDataFrame(rows, "text string, toxic int")
    kept = [len(toxicity.word_log_odds(df, "text", "toxic", min_z=0, min_score=0, chance_words=n)) for n in (1, 400)]
    assert kept[0] < 10 < 100 < kept[1] < 800
    assert "vile" in set(toxicity.word_log_odds(df, "text", "toxic", chance_words=1)["word"])


def test_licences_of_nearly_equal_notices_are_told_apart():
    gnu, cc = "This work is licensed under the GNU {}General Public License, version {}.", "This work is licensed under a Creative Commons Attribution{} {} International License."
    notices = {gnu.format("", "3"): "GPL-3.0", gnu.format("", "2"): "GPL-2.0", gnu.format("Affero ", "3"): "AGPL-3.0", gnu.format("Lesser ", "2.1"): "LGPL-2.1",
               gnu.format("Lesser ", "3"): "LGPL-3.0", cc.format("", "4.0"): "CC-BY-4.0", cc.format("", "3.0"): None, cc.format("-NoDerivatives", "4.0"): None,
               cc.format("-NonCommercial-ShareAlike", "4.0"): None, cc.format("-ShareAlike", "4.0"): "CC-BY-SA-4.0", "Licensed under the BSD 2-Clause License.": "BSD-2-Clause",
               "Licensed under the BSD 3-Clause License.": "BSD-3-Clause", "Licensed under the zlib License.": "Zlib"}
    templates = licences.Templates(licences.NOTICES, 0.8)
    for notice, name in notices.items():
        for text in (notice, f"Some words before it. {notice} And quite a few more words behind it."):
            assert set(templates.scan(text)) == ({name} if name else set()), text


@pytest.mark.parametrize("name", ["BSD-2-Clause", "BSD-3-Clause", "AGPL-3.0", "LGPL-2.1", "LGPL-3.0", "GPL-3.0", "Zlib"])
def test_full_texts_are_named_rightly_in_a_source_file(name):
    """Numbered conditions, comment marks, and a made-up owner in place of the usual words."""
    text = licences.NOTICES[name][-1].replace("the copyright holder nor", "Doe Tools nor").replace("Redistributions", "\n\n1. Redistributions")
    words = text.split(" ")
    comment = "\n".join(" * " + " ".join(words[i:i + 11]) for i in range(0, len(words), 11))
    templates = licences.Templates(licences.NOTICES, 0.8)
    for whole in (text, f"/*\n * Copyright 2024 Jane Doe\n{comment}\n */\n{prose(ENGLISH, 1)}", f"{prose(ENGLISH, 2)}\n\n{text.upper()}\n\n{prose(ENGLISH, 3)}"):
        assert set(templates.scan(whole)) == {name}
