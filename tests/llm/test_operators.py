"""Corpus operators against brute force, round trips and odd rows (all texts are made up)."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2
from tokenizers import Tokenizer, models

import corpus_pipeline
from crawlframe.llm import (components, decontamination, license_scan, near_duplicates, packing, piece_encoding,
                            quality_classifier, quality_rules, sharding, suffix_tree, token_counts)

SCHEMA = "doc_id long, text string, lang string, source string"
RNG = random.Random(7)
VOCABULARY = ["river", "stone", "café", "Blue", "run", "of", "the", "und", "x1", "Straße", "a", "b"]


def _text(n: int) -> str:
    return " ".join(RNG.choices(VOCABULARY, k=n))


BASE = _text(60).split()
NEAR = [*BASE[:30], "other", *BASE[31:]]
ODD = [(1, None, "en", "s"), (2, "", "en", None), (3, " \t\n", None, "s"), (4, "word", "en", "s"), (5, "the of \x00 ▁ é　", "en", "s")]
ROWS = [*ODD, (10, " ".join(BASE), "en", "s"), (10, " ".join(BASE), "en", "s"), (11, " ".join(w.upper() if w.isascii() else w for w in NEAR), "en", "s"),
        (12, _text(4000), "en", "s"), (13, "x" * 70_000, "de", "s"), *[(20 + i, _text(30 + i), "fr", f"s{i % 3}") for i in range(12)]]
TEXTS = {row[0]: row[1] or "" for row in ROWS}


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def _lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def test_quality_rules(docs, none):
    clashing = docs.withColumn("n_words", F.lit("own"))
    found = quality_rules.judge(clashing).collect()
    assert len(found) == len(ROWS) and quality_rules.judge(none).count() == 0
    for r in found:
        words = re.findall(r"[^\x20\x09-\x0D]+", TEXTS[r.doc_id])
        runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        often = Counter(runs)
        repeated = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(8)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))


def test_outliers_are_rejected_and_ordinary_documents_kept(spark):
    rows = [(i, _text(50 + i % 9), "en", "s") for i in range(80)]
    rows += [(100 + i, " | ".join(_text(40).split()), "en", "s") for i in range(5)]
    kept = {r.doc_id for r in quality_rules.judge(spark.createDataFrame(rows, SCHEMA)).where("kept").collect()}
    assert kept == set(range(80))


def test_moderate_outliers_are_rejected(spark):
    rng = random.Random(5)
    texts = [rng.choices(VOCABULARY, k=50 + i % 9) for i in range(80)]
    rows = [(i, " ".join(words), "en", "s") for i, words in enumerate(texts)]
    rows.append((100, " ".join(w + "#" * (k < 22) for k, w in enumerate(texts[0])), "en", "s"))
    found = {r.doc_id: r for r in quality_rules.judge(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert 35 < found[100].distance < 60 and not found[100].kept
    assert all(found[i].kept for i in range(80))


def test_outliers_of_small_groups_are_rejected(spark):
    rows = [(i, _text(50 + i % 9), "en", "s") for i in range(80)]
    small = [("en", "few"), ("de", "few"), (None, None)]
    rows += [(100 + 10 * g + i, _text(50 + i), *group) for g, group in enumerate(small) for i in range(3)]
    rows += [(200 + g, " | ".join(_text(40).split()), *group) for g, group in enumerate(small)]
    kept = {r.doc_id for r in quality_rules.judge(spark.createDataFrame(rows, SCHEMA)).where("kept").collect()}
    assert kept == {row[0] for row in rows if row[0] < 200}


def test_shards_match_the_mixture(spark, docs, none):
    rows = spark.range(1003).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, "hot").alias("source"), F.lit(1).alias("slot"))
    found = sharding.interleaved_shards(rows, 8).toPandas()
    sizes = found.groupby("shard").slot.agg(["size", "min", "max", "nunique"])
    assert sizes["size"].max() - sizes["size"].min() <= 1 and (sizes["min"] == 0).all()
    assert (sizes["max"] + 1 == sizes["size"]).all() and (sizes["nunique"] == sizes["size"]).all()
    hot = found[found.source == "hot"].groupby("shard").size()
    assert hot.max() - hot.min() <= 1
    assert sharding.interleaved_shards(docs.drop("text"), 4).count() == len(ROWS)
    assert sharding.interleaved_shards(none.drop("text"), 4).count() == 0


def test_near_duplicates(docs, none):
    found = {r.doc_id: r for r in near_duplicates.near_duplicates(docs).collect()}
    sets = {}
    for i, text in TEXTS.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", _lower(text))
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    assert {i: r.n_shingles for i, r in found.items()} == {i: len(s) for i, s in sets.items()}
    assert {i for i, r in found.items() if not r.kept} == {11} and found[11].component_id == 10
    assert near_duplicates.near_duplicates(none).count() == 0


def test_repeated_rows_are_dropped_with_near_duplicates(spark, docs):
    left = [r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(left) == sorted(TEXTS.keys() - {11})


def test_edited_copies_are_grouped_as_by_comparing_all_pairs(spark):
    rng, texts = random.Random(3), []
    for _ in range(150):
        words = [f"w{k}" for k in range(70)]
        for at in rng.sample(range(70), rng.randint(1, 7)):
            words[at] = rng.choice(["north", "south"])
        texts.append(words)
    sets = [{tuple(words[k:k + 5]) for k in range(66)} for words in texts]
    links = [(i, j) for i in range(150) for j in range(i) if 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])]
    group = list(range(150))
    for _ in group:
        for i, j in links:
            group[i] = group[j] = min(group[i], group[j])
    # Every third text is stored two to four times.
    rows = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(texts) for _ in range(1 if i % 3 else 2 + i % 9 // 3)],
                                 "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(rows).collect()}
    assert len(set(group)) > 10 and found == dict(enumerate(group))


def test_repeated_rows_rule_no_pair_out(spark):
    # 88 of 100 shingles are shared, which is enough, and common, as four larger texts have them too.
    sizes = {1: 100, 2: 100, 3: 300, 4: 300, 5: 300, 6: 300}
    sets = {i: [*range(88), *range(1000 * i, 1000 * i + n - 88)] for i, n in sizes.items()}
    rest = spark.createDataFrame([(7, i, n, i) for i, n in sizes.items()], "band long, node long, size long, component long")
    near_duplicates.work_dir(spark)

    def table(rows):
        sketched = [(i, items, near_duplicates.odd_sketch(np.array(items, np.uint64)).tolist()) for i, items in rows]
        return spark.createDataFrame(sketched, "node long, items array<long>, odd array<long>")

    for stored in ([1], [1, 1], [1, 1, 2, 2, 2, 2]):
        rows = [(i, sets[i]) for i in (*stored, *sizes)]
        pairs = near_duplicates._possible_pairs(rest, table(rows))
        assert (1, 2) in {(r.a, r.b) for r in pairs.collect()}
    # A text of the same id and size, but with other shingles.
    rows = [(1, list(range(5000, 5100))), *sets.items()]
    pairs = near_duplicates._possible_pairs(rest, table(rows))
    assert (1, 2) in {(r.a, r.b) for r in pairs.collect()}


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(5, 60)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in components.connected_components(links).collect()}
    assert found == {**dict.fromkeys(range(5, 61), 5), 100: 100, 101: 100}


def test_benchmark_passages_are_found_and_cut(spark, docs, none):
    items = spark.createDataFrame([(7, " ".join(BASE[5:25])), (8, "never seen words"), (9, None), (6, "Word!")], "item_id long, text string")
    for block_chars in (10 ** 6, 60):
        found = {r.doc_id: r.hits for r in decontamination.find_passages(docs, items, block_chars=block_chars).collect()}
        assert found[10].n_hit == 20 and found[10]["items"] == ["7"] and found[4]["items"] == ["6"] and found[1].n_words == 0
    marked = decontamination.find_passages(docs, items)
    clean = {r.doc_id: r.text for r in decontamination.remove_passages(marked).collect()}
    assert clean[10].split() == BASE[:5] + BASE[25:] and 4 not in clean and clean[1] is None and clean[12] == TEXTS[12]
    assert decontamination.find_passages(none, items).count() == 0
    assert decontamination.find_passages(docs, items.limit(0)).where("hits.n_hit > 0").count() == 0


def test_piece_encoding_round_trip_and_spans(docs, none):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoder = piece_encoding.Encoder(open(model, "rb").read())
    encoded = piece_encoding.encode(docs, model)
    for r in piece_encoding.decode(encoded.select("doc_id", "pieces.*"), model).collect():
        text = TEXTS[r.doc_id]
        assert r.ids == encoder.processor.encode(text, add_eos=True)
        assert r.decoded == encoder.processor.decode(r.ids)
        assert b"".join(text.encode()[a:b] for a, b in zip(r.starts, r.ends, strict=True)) == text.encode()
    assert piece_encoding.encode(none, model).count() == 0


def test_counts_agree_with_a_unigram_tokenizer():
    for _ in range(60):
        pieces = {"".join(RNG.choices("abcé", k=RNG.randint(1, 4))) for _ in range(12)} | {"▁", "▁a", "▁▁"}
        vocabulary = [(p, -float(RNG.randint(1, 4))) for p in sorted(pieces)]
        exact = Tokenizer(models.Unigram([*vocabulary, ("<unk>", -4.0)], unk_id=len(vocabulary), byte_fallback=False))
        texts = ["".join(RNG.choices("abcdé  x", k=RNG.randint(1, 14))) for _ in range(20)]
        counted = token_counts.PieceCounter(vocabulary).count([*texts, ""])
        assert counted == [len(exact.encode("▁" + t.replace(" ", "▁")).ids) for t in texts] + [0]


def test_unknown_characters_count_by_byte_with_byte_pieces():
    vocabulary = [("▁", -1.0), ("▁a", -1.0), ("é", -2.0), ("ab", -2.0)]
    spelled = [(f"<0x{i:02X}>", -2.0) for i in range(256)]
    exact = Tokenizer(models.Unigram([("<unk>", -2.0), *vocabulary, *spelled], unk_id=0, byte_fallback=True))
    texts = ["日本語" * 50, "a日é𝒳", "ж a ñab", "abz", "xyz"]
    counted = token_counts.PieceCounter(vocabulary, byte_pieces=True).count([*texts, ""])
    assert counted == [len(exact.encode("▁" + t.replace(" ", "▁")).ids) for t in texts] + [0] and counted[0] == 451


def test_packed_rows_hold_every_token(docs, none):
    ranks = packing.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    parts = {}
    for r in packing.pack(docs.dropDuplicates(["doc_id"]), ranks, row_tokens=256, pool_tokens=3000).collect():
        ids, positions = np.frombuffer(r.ids, np.uint16), np.frombuffer(r.positions, np.uint16)
        assert len(ids) == 256
        for doc, part, a, b in zip(r.doc_ids, r.parts, r.bounds[:-1], r.bounds[1:], strict=True):
            parts[doc, part] = ids[a:b]
            assert (positions[a:b] == np.arange(b - a)).all()
    pieces = {rank: piece for piece, rank in ranks.items()} | {len(ranks): b""}
    joined = Counter()
    texts = {i: b"" for i in TEXTS}
    for (doc, _), ids in sorted(parts.items()):
        texts[doc] += b"".join(pieces[int(i)] for i in ids)
        joined[doc] += int((ids == len(ranks)).sum())
    assert {i: t.decode() for i, t in texts.items()} == TEXTS and set(joined.values()) == {1}
    assert packing.pack(none, ranks).count() == 0


def test_best_fit_takes_the_fullest_row():
    assert sorted(map(sorted, packing.best_fit(np.array([6, 4, 7, 3, 10]), 10))) == [[0, 1], [2, 3], [4]]


def test_suffix_tree_is_a_distribution_and_beats_frequencies(spark, docs, none):
    # "blue river" always follows "the", which frequencies alone can't know.
    texts = [(i, " ".join(RNG.choice(["the blue river", "stone", "of"]) for _ in range(40)), "en", "s") for i in range(60)]
    frame = spark.createDataFrame(texts, SCHEMA)
    tree, counts = suffix_tree.learn(frame)
    scored = suffix_tree.score(frame, tree, counts).agg(F.sum("score"), F.sum("base_score")).first()
    assert scored[0] > 0.8 * scored[1]
    words = tree.words[tree.words != suffix_tree.START]
    for before in words[:3]:
        total = sum(10 ** (tree.gains(np.array([before, w]), np.array([0]))[1]) * (tree.counts[tree.find(np.array([w]))[0]] + 1)
                    for w in words) / (tree.tokens + tree.types + 1)
        assert total <= 1 + 1e-9
    assert suffix_tree.score(docs, tree, counts).count() == len(ROWS)
    assert {r.n_known for r in suffix_tree.score(docs, *suffix_tree.learn(none)).collect()} == {0}


def test_suffix_tree_keeps_rare_contexts_of_a_large_corpus(spark):
    texts = spark.range(1000).select(F.repeat(F.lit("of "), 1000).alias("text")).union(
        spark.range(3).select(F.lit("stone Blue river").alias("text")))
    asked = spark.createDataFrame([(1, "stone Blue river")], "doc_id long, text string")
    found = suffix_tree.score(asked, *suffix_tree.learn(texts)).first()
    assert found.score > found.base_score + 8


def test_suffix_tree_scores_alike_in_memory_and_by_join(spark, docs):
    found = []
    for most in (0, 40, 1 << 20):
        tree, others = suffix_tree.learn(docs, in_memory=most)
        found.append({(r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 6), round(r.score, 6))
                      for r in suffix_tree.score(docs, tree, others).collect()})
    assert found[0] == found[1] == found[2]


def test_suffix_tree_scores_repeated_rows_each(spark):
    # Made-up rows: some alike in id and text, some without one of them.
    rows = [(1, "a b a b"), (1, "a b a b"), (None, "a b a b"), (None, "a b a b"), (2, None), (None, None), (2, ""), (3, "a b a b")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    for most in (0, 1 << 20):
        found = suffix_tree.score(frame, *suffix_tree.learn(frame, in_memory=most)).collect()
        assert Counter((r.doc_id, r.n_tokens, r.n_known) for r in found) == Counter((i, *[5 if text else 1] * 2) for i, text in rows)
        assert len({round(r.score, 9) for r in found}) == 2


def test_suffix_tree_works_on_small_blocks_of_texts():
    texts = pa.array(["word " * 200_000] * 5)
    assert [(i, j) for i, j, *_ in suffix_tree._tokens(texts, suffix_tree.SCORED_BYTES)] == [(i, i + 1) for i in range(5)]
    assert len([*suffix_tree._tokens(texts)]) == 2


def test_suffix_tree_looks_runs_up_in_packed_groups():
    numbers = np.random.default_rng(5)
    keys = numbers.integers(0, 1 << 64, 3000, dtype=np.uint64)
    # Some runs have two rows of the table, which add up, and some have none.
    table, of = np.concatenate((keys[:2000], keys[:500])), numbers.random((2500, 2))
    asked, rows = numbers.choice(3000, 40_000), numbers.integers(0, 90, 40_000)
    packed = pa.Table.from_batches([
        *suffix_tree._packed_groups(iter([(table[:900], of[:900]), (table[900:], of[900:])]), 7, 0),
        *suffix_tree._packed_groups(iter([(keys[asked], rows)]), 7, 1)]).sort_by("place")
    assert packed.num_rows == 2 * 7
    found = pa.Table.from_batches(suffix_tree._looked_up(iter(packed.to_batches(max_chunksize=3))))
    adds = np.zeros((3000, 2))
    adds[:2000] = of[:2000]
    adds[:500] += of[2000:]
    assert found.num_rows == (asked < 2000).sum()
    for column, name in enumerate(("base", "gain")):
        assert np.allclose(np.bincount(found["row"], found[name], 90), np.bincount(rows, adds[asked, column], 90))


def test_frequency_scores_against_plain_counts(spark, docs):
    def tokens(text):
        return [*re.findall(r"[^\x20\x09-\x0D]+", _lower(text or "")), None]

    learned = [row for row in ROWS if row[0] % 2]
    counts = Counter(t for row in learned for t in tokens(row[1]))
    tree, others = suffix_tree.learn(docs.where("doc_id % 2 = 1"), in_memory=30)
    assert (tree.tokens, tree.types) == (sum(counts.values()), len(counts))
    for r in suffix_tree.score(docs, tree, others).collect():
        mine = tokens(TEXTS[r.doc_id])
        base = sum(math.log10((counts[t] + 1) / (tree.tokens + tree.types + 1)) for t in mine)
        assert (r.n_tokens, r.n_known) == (len(mine), sum(t in counts for t in mine)) and abs(r.base_score - base) < 1e-6 * len(mine)


def test_odd_sketches_differ_by_no_more_than_sets():
    numbers = np.random.default_rng(2)
    for size in (0, 5, 80, 900):
        both, one, other = (numbers.integers(0, 1 << 63, n).astype(np.uint64) for n in (size, size // 4, size // 3))
        a, b = (near_duplicates.odd_sketch(np.concatenate((both, own))) for own in (one, other))
        differing = sum(int(x).bit_count() for x in (a ^ b).view(np.uint64))
        real = len(one) + len(other)
        # Elements that meet in a bin hide each other.
        assert 0.85 * 512 * (1 - math.exp(-real / 512)) <= differing <= real


def test_quality_classifier_on_held_out_documents(spark, docs, none):
    rows = [(i, _text(40) if i % 2 else " ".join(f"{w}###" for w in _text(40).split()), "en", "s") for i in range(200)]
    frame = spark.createDataFrame(rows, SCHEMA)
    labels = spark.range(150).select(F.col("id").alias("doc_id"), (F.col("id") % 2).alias("quality"))
    forest = quality_classifier.fit_quality(frame, labels)
    held_out = quality_classifier.score(frame, forest).where("doc_id >= 150").collect()
    assert all((r.score >= 0.5) == (r.doc_id % 2 == 1) for r in held_out)
    assert all(0 <= r.score <= 1 for r in quality_classifier.score(docs, forest).collect())
    blank = quality_classifier.fit_quality(none, labels.limit(0))
    assert {r.score for r in quality_classifier.score(docs, blank).collect()} == {0.5}
    assert quality_classifier.text_statistics(pa.array([None, ""])).sum() == 0


def test_licenses_come_from_the_file_or_the_nearest_directory(spark):
    files = [("r", "LICENSE", "MIT License"), ("r", "a/COPYING", (license_scan.TEXTS / "Apache-2.0.txt").read_text()),
             ("r", "a/b/x.py", "code"), ("r", "a/b/x.py", "code"), ("r", "y.py", None), ("r", "a/z.py", "# Licensed under CC BY-NC 4.0."),
             ("q", "a/b.py", ""), (None, "LICENSE", "MIT License"), (None, "b.py", "x"), ("r", None, "x"),
             ("r", "a/long.py", "x = 1\n" * 50_000 + "# This is distributed under the GNU GPL, version 2.\n")]
    frame = spark.createDataFrame(files, "repo string, path string, text string")
    clashing = frame.select("*", *[F.lit(7).alias(c) for c in ("own", "given", "dir", "above", "near", "cosine", "stated")])
    rows = license_scan.scan(clashing).collect()
    assert len(rows) == len(files) and all(r.own == r.given == r.dir == r.near == 7 for r in rows)
    found = {(r.repo, r.path): (r.license, r.found_in) for r in rows}
    assert found == {("r", "LICENSE"): ("MIT", "file"), ("r", "a/COPYING"): ("Apache-2.0", "file"), ("r", "a/b/x.py"): ("Apache-2.0", "a"),
                     ("r", "y.py"): ("MIT", ""), ("r", "a/z.py"): ("CC-BY-NC-4.0", "file"), ("q", "a/b.py"): (None, None),
                     (None, "LICENSE"): ("MIT", "file"), (None, "b.py"): (None, None), ("r", None): (None, None),
                     ("r", "a/long.py"): ("GPL-2.0", "file")}
    assert license_scan.scan(frame.limit(0)).count() == 0


def test_license_versions_and_plain_prose_are_told_apart():
    index = license_scan.TemplateIndex(license_scan.licence_templates())
    # Licence files with a holder's name, and statements, all made up for the test.
    for path in license_scan.TEXTS.glob("*.txt"):
        assert index.match(f"Some project\n\nCopyright (c) 2021 A. Holder\n{path.read_text()}", 0.65)[0] == path.stem
    notice = ("# Copyright 2020 A. Holder\n#\n# This program is free software; you can redistribute it and/or modify\n"
              "# it under the terms of the GNU General Public License as published by\n# the Free Software Foundation; version 2.\nimport os")
    stated = {"GNU Lesser General Public License, version 2.1": "LGPL-2.1", "GNU General Public License version 2": "GPL-2.0",
              "CC BY-SA 4.0": "CC-BY-SA-4.0", "SPDX-License-Identifier: GPL-3.0-or-later": "GPL-3.0", notice: "GPL-2.0",
              "This project is distributed under the terms of the GNU General Public License v3.": "GPL-3.0",
              "You may not use your driving license": None, "The campus of MIT issues a parking license": None,
              "Licensed under the Nobody License 1.0": None, "the license": None, "": None}
    assert {text: index.match(text, 0.65)[0] for text in stated} == stated


def test_closest_license_template_equals_dense_cosines():
    templates = [(f"L{i}", _text(30 + i)) for i in range(6)] + [("short", "river stone")]
    index = license_scan.TemplateIndex(templates)
    words = sorted({w for _, t in templates for w in license_scan.words_of(t)} | set(license_scan.words_of("unseen word " + _text(50))))

    def dense(text: str) -> np.ndarray:
        counts = license_scan.words_of(text)
        x = np.array([(1 + math.log(counts[w])) * index.idf.get(w, index.unknown) if counts[w] else 0.0 for w in words])
        return x / np.linalg.norm(x)

    for text in ("river stone unseen", _text(9), "unseen word " + _text(20)):
        name, cosine = index.closest(text)
        cosines = [dense(text) @ dense(t) for _, t in templates]
        assert abs(max(cosines) - cosine) < 1e-9 and name == templates[int(np.argmax(cosines))][0]


def test_pipeline_stages_keep_good_documents_and_any_columns(spark, docs, tmp_path):
    # Texts, labels and benchmark are made up for the test.
    good = [(100 + i, _text(60), "en", "s") for i in range(40)]
    junk = [(200 + i, "### $$$ " * 30, "en", "s") for i in range(20)]
    passage = " ".join(f"question{i}" for i in range(12))
    rows = [*ROWS, *good, *junk, (300, f"{_text(50)} {passage} {_text(50)}", "en", "s"), (None, _text(40), "en", "s"), (301, passage, "en", "s")]
    names = ("score", "given", "hits", "kept", "_words", "_n", "cut", "row", "component_id")
    frame = spark.createDataFrame(rows, SCHEMA).select("*", F.length("text").alias("n_chars"), *[F.lit(7).alias(c) for c in names])
    folder = str(tmp_path)
    labels = [(i, 1) for i, *_ in good] + [(i, 0) for i, *_ in junk]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("q", passage)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    wanted = {i for i, *_ in good}
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, frame, folder)
        assert left.columns == frame.columns
        found = left.collect()
        assert all(r[name] == 7 for r in found for name in names) and wanted <= {r.doc_id for r in found}
        assert None in {r.doc_id for r in found}
        assert stage(spark, frame.limit(0), folder).count() == 0
        if stage is corpus_pipeline.accept_quality:
            assert not {r.doc_id for r in found} & {i for i, *_ in junk}
        if stage is corpus_pipeline.accept_rules:
            assert not {r.doc_id for r in found} & {1, 2, 3, 4, 5, *(i for i, *_ in junk)}
        if stage is corpus_pipeline.cut_benchmark_passages:
            cut = {r.doc_id: r for r in found}
            assert 301 not in cut and "question" not in cut[300].text and cut[300].n_chars == len(cut[300].text)
            assert all(cut[i].text == text for i, text, *_ in good) and cut[1].text is None
    encoded = corpus_pipeline.encode_pieces(spark, frame, folder).collect()
    assert len(encoded) == len(rows) and all(len(r.ids) == len(r.starts) == len(r.ends) > 0 for r in encoded)


def test_spans_of_a_model_with_a_character_map():
    normalizer = sentencepiece.SentencePieceNormalizer(rule_name="nfkc", add_dummy_prefix=True, escape_whitespaces=True, remove_extra_whitespaces=True)
    model = sentencepiece_model_pb2.ModelProto()
    model.normalizer_spec.CopyFrom(sentencepiece_model_pb2.ModelProto.FromString(normalizer.serialized_model_proto()).normalizer_spec)
    model.trainer_spec.model_type = 1
    kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
    for piece, score, kind in [("<unk>", 0, kinds.UNKNOWN), ("<s>", 0, kinds.CONTROL), ("</s>", 0, kinds.CONTROL),
                               *[(p, -float(i), kinds.NORMAL) for i, p in enumerate(["▁fi", "ne", "▁", "A", "f", "i", "n", "e", "1", "/", "2"], 1)]]:
        model.pieces.add(piece=piece, score=score, type=kind)
    encoder = piece_encoding.Encoder(model.SerializeToString())
    assert not encoder.plain
    # A ligature stands for two characters, a wide letter for a narrow one; of two spaces one stays.
    texts = ["ﬁne  Ａ", "fine ", "", "Ａﬁ"]
    ids, starts, ends, counts = encoder.encode(texts)
    assert ids.tolist() == [i for t in texts for i in encoder.processor.encode(t)] and counts[2] == 0
    first = texts[0].encode()
    spans = [first[a:b].decode() for a, b in zip(starts[:counts[0]], ends[:counts[0]], strict=True)]
    assert [encoder.processor.id_to_piece(int(i)) for i in ids[:counts[0]]] == ["▁fi", "ne", "▁", "A"]
    assert spans == ["ﬁ", "ne", "  ", "Ａ"]
