"""Conversation repair, vector clusters and repeated passages against plain versions (all inputs are made up)."""

from __future__ import annotations

import hashlib
import math
import random
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from crawlframe.llm import conversation_repair, repeated_passages, vector_clusters

RNG = random.Random(11)
ROLES = ["system", "user", "assistant", "tool", "", "User"]


def _conversation(n: int) -> list[tuple[str, str]]:
    turns = [("user", "assistant")[i % 2] if RNG.random() < 0.6 else RNG.choice(ROLES) for i in range(n)]
    return [(role, RNG.choice(["", " \n", "Cut off", "Yes!", *[f"Turn {i}."] * 4])) for i, role in enumerate(turns)]


def _cheapest(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """Cost and least audit by trying all edits, turn by turn."""
    seen, codes = set(), []
    for role, text in turns:
        words = text.rstrip(" \t\n\x0b\x0c\r")
        codes.append((role[:1], not words or (role, text) in seen, bool(words) and words[-1] not in ".!?"))
        seen.add((role, text))

    def follows(role: str, last: str) -> bool:
        return {"u": last != "u", "a": last == "u", "s": last == ""}.get(role, False)

    @cache
    def best(i: int, last: str, inserted: int) -> tuple[int, str]:
        ways = [(0, "")] if i == len(codes) and last in ("", "a") else []
        def go(edit: str, cost: int, *state) -> None:
            rest, audit = best(*state)
            ways.append((cost + rest, edit + audit))
        for role in "ua":
            if inserted < 3 and follows(role, last):
                go("I", 3, i, role, inserted + 1)
        if i < len(codes):
            initial, gone, cut = codes[i]
            go("D", 4, i + 1, last, 0)
            if not gone and follows(initial, last):
                go("K", 3 * cut, i + 1, initial, 0)
            for role in "ua":
                if not gone and role != initial and follows(role, last):
                    go("R", 3 + 3 * cut, i + 1, role, 0)
        return min(ways, default=(1 << 40, ""))

    return best(0, "", 0)


def test_conversation_repair(spark):
    cases = {i: _conversation(n) for i, n in enumerate([1, 2, 2, 3, 3, 4, 5, 5, 6, 7, 8, 15, 16, 17, 33, 60] * 3)}
    rows = [(i, turn, role, text, "x") for i, turns in cases.items() for turn, (role, text) in enumerate(turns)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string").repartition(5, "text")
    found = {r.conv_id: r for r in conversation_repair.audit_conversations(table).collect()}
    repaired: dict = {}
    for r in sorted(conversation_repair.repair_conversations(table).collect()):
        repaired.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert set(found) == set(cases)
    for i, turns in cases.items():
        assert (found[i].cost, found[i].audit) == _cheapest(turns), turns
        lines = repaired.get(i, [])
        initials = "".join(line[0] for line in lines)
        assert initials.removeprefix("s") == "ua" * (len(initials) // 2) and initials != "s"
        assert found[i].repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_conversation_faults(spark):
    rows = [(1, None, "user", None), (1, 2, "user", "Hello."), (1, 2, "user", "Hello."), (1, 5, "assistant", "I was"), (None, None, None, "Hm."),
            (2, 0, "user", "Hi."), (2, 1, "assistant", "Hi.")]
    schema = "conv_id long, turn int, role string, text string"
    found = {r.conv_id: r for r in conversation_repair.audit_conversations(spark.createDataFrame(rows, schema)).collect()}
    one = found[1]
    assert (one.n_turns, one.gaps, one.blank, one.duplicate, one.truncated, one.illegal) == (4, 2, 1, 1, 1, 2)
    assert (one.cost, one.audit) == (11, "DKDK") and (found[2].cost, found[2].audit) == (0, "KK")
    assert (found[None].gaps, found[None].cost, found[None].audit) == (0, 4, "D")
    assert conversation_repair.audit_conversations(spark.createDataFrame([], schema)).count() == 0


def _plain_clusters(vectors: dict[int, list[int]], k: int, rounds: int) -> tuple[dict, list]:
    first = sorted(vectors, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:k]
    centroids = [vectors[i] for i in first]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        groups: dict = {}
        for v in vectors.values():
            groups.setdefault(nearest(v)[1], []).append(v)
        centroids = [[sum(part) // len(groups[n]) for part in zip(*groups[n])] if n in groups else c for n, c in enumerate(centroids)]
    return {i: nearest(v)[::-1] for i, v in vectors.items()}, centroids


def test_vector_clusters(spark):
    numbers = np.random.default_rng(4)
    rows = [(i, [float(x) for x in numbers.normal(i % 3, 0.4, 4)]) for i in range(80)]
    rows += [(100 + i, [0.5, -0.25, 0.0, 1.0]) for i in range(5)]
    odd = [(200, None), (201, [1.0, 2.0]), (202, [1.0, None, 0.0, 0.0]), (203, [math.nan, 0.0, 0.0, 0.0]), (204, [0.0, math.inf, 0.0, 0.0])]
    table = spark.createDataFrame([(*r, "own") for r in rows + odd], "vec_id long, embedding array<double>, cluster string").repartition(6)
    assigned, centroids = vector_clusters.cluster_vectors(table, clusters=7, rounds=3, dimensions=4, seed=3)
    expected, plain = _plain_clusters({i: [math.floor(256 * x) for x in v] for i, v in rows}, 7, 3)
    found = vector_clusters.with_inertia(assigned, centroids).collect()
    assert {r.vec_id: (r.cluster, r.distance) for r in found} == expected and centroids.tolist() == plain
    total = sum(d for _, d in expected.values())
    for r in found:
        assert r.inertia == total and r.cluster_inertia == sum(d for c, d in expected.values() if c == r.cluster)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, plain[r.cluster])).encode()).hexdigest()


@pytest.mark.parametrize("rows, n", [([], 0), ([(1, [3e38, -3e38])], 1), ([(1, [0.1, 0.2])] * 3, 3)])
def test_few_vectors(spark, rows, n):
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assigned, centroids = vector_clusters.cluster_vectors(table, clusters=5, rounds=2, dimensions=2)
    found = vector_clusters.with_inertia(assigned, centroids).collect()
    assert len(found) == n and all(r.distance == 0 for r in found)


WORDS = ["river", "stone", "café", "Blue", "run", "of", "the", "und"]


def _prose(n: int) -> str:
    return " ".join(RNG.choices(WORDS, k=n))


def test_repeated_passages(spark):
    shared = [_prose(40) for _ in range(3)]
    rows = [(i, _prose(RNG.randint(0, 50)) + RNG.choice(shared)[RNG.randint(0, 60):RNG.randint(80, 260)] + _prose(RNG.randint(0, 40))) for i in range(50)]
    rows += [(100, "x" * 5000), (101, None), (102, ""), (103, shared[0] * 2), (None, shared[1]), (104, "x" * 99), (105, "x" * 100), (106, "é" * 3000)]
    table = spark.createDataFrame([(*r, 1) for r in [*rows, rows[7]]], "doc_id long, text string, begin int").repartition(5)
    found = repeated_passages.cut_repeats(table).collect()
    assert len(found) == len(rows) + 1 and {r.doc_id for r in found} == {i for i, _ in rows}
    found = {r.doc_id: r for r in found}
    seen: set[bytes] = set()
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is None, r[0])):
        whole = (text or "").encode()
        removed = bytearray(len(whole))
        for i in range(len(whole) - 99):
            if whole[i:i + 100] in seen:
                removed[i:i + 100] = b"x" * 100
            seen.add(whole[i:i + 100])
        r = found[doc_id]
        assert r.kept == bytes(c for c, gone in zip(whole, removed) if not gone) and r.n_bytes == len(whole)
        assert len(r.repeats) == len(bytes(removed).replace(b"\0", b" ").split())
    assert repeated_passages.cut_repeats(table.where(F.lit(False))).count() == 0


def test_passages_that_repeat_within_themselves(spark):
    """A text whose only repeats overlap each other."""
    rows = [(1, "x" * 150), (2, "Ab. " * 30 + "end"), (3, "start" + "0123456789" * 11), (4, "y" * 100)]
    found = repeated_passages.cut_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (bytes(r.kept), [tuple(run) for run in r.repeats]) for r in found} == {
        1: (b"x", [(1, 150)]), 2: (b"Ab. end", [(4, 120)]), 3: (b"start0123456789", [(15, 115)]), 4: (b"y" * 100, [])}


def test_suffix_arrays_find_what_was_seen():
    family, seen = repeated_passages.SuffixArrays(), set()
    for size in [5, 0, 400, 1, 90, 90, 300, 7]:
        batch = [RNG.randrange(600) for _ in range(size)]
        expected = [value in seen or value in batch[:i] for i, value in enumerate(batch)]
        assert family.add(np.array(batch, np.uint64)).tolist() == expected
        seen.update(batch)
    assert all(2 * len(b) <= len(a) for a, b in zip(family.arrays, family.arrays[1:]))
