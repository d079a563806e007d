"""Exact copies, near copies and their groups, against brute force. All texts are made up for the tests."""

import hashlib
import random
import re

import numpy as np
import xxhash

from landfall.llm.components import connected_components
from landfall.llm.exact_dedup import drop_copies, mark_copies
from landfall.llm.simhash import drop_near_copies, fuzzy_keys, link_runs, near_copies

ROWS = [(1, "a b"), (2, "a b"), (5, "a  b"), (3, None), (4, ""), (None, "a b"), (7, "long " * 40_000), (8, "long " * 40_000), (8, "long " * 40_000)]
# The extra columns bear names that the operators use themselves.
SCHEMA = "doc_id long, text string, keep_id string, run int, digest string"


def documents(spark, rows=ROWS):
    return spark.createDataFrame([(*r, "x", 1, None) for r in rows], SCHEMA)


def test_exact_copies(spark):
    found = {(r.doc_id, r.text_sha256): (r.keep_id, r.group_size, r.kept) for r in mark_copies(documents(spark)).collect()}
    sha = {t: hashlib.sha256((t or "").encode()).hexdigest() for _, t in ROWS}
    assert found[1, sha["a b"]] == (2, 3, False) and found[2, sha["a b"]] == (2, 3, True)
    assert found[None, sha["a b"]] == (2, 3, False)
    assert found[3, sha[None]] == (4, 2, False) and found[4, sha[""]] == (4, 2, True)
    assert found[5, sha["a  b"]] == (5, 1, True)
    assert found[8, sha[ROWS[-1][1]]] == (8, 3, True)
    assert mark_copies(documents(spark)).count() == len(ROWS)


def test_copies_equal_plain_grouping_and_are_found_in_sorted_runs(spark):
    rng = random.Random(9)
    rows = [(i, rng.choice(["same", "x" * rng.randrange(40), f"text {rng.randrange(900)}"])) for i in range(4000)]
    groups = {}
    for i, text in rows:
        groups.setdefault(text, []).append(i)
    marked = mark_copies(documents(spark, rows))
    found = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in marked.collect()}
    assert found == {i: (max(groups[t]), len(groups[t]), i == max(groups[t]), hashlib.sha256(t.encode()).hexdigest()) for i, t in rows}
    plan = marked._jdf.queryExecution().executedPlan().toString()
    assert plan.count("SortAggregate") >= 8 and "HashAggregate" not in plan
    assert "Python" not in plan and "Arrow" not in plan and "Pandas" not in plan


def test_dropping_copies_keeps_columns_and_one_row_for_each_text(spark):
    left = drop_copies(documents(spark))
    assert left.columns == ["doc_id", "text", "keep_id", "run", "digest"]
    assert sorted(r.doc_id for r in left.collect()) == [2, 4, 5, 8]
    assert drop_copies(documents(spark, [])).count() == 0


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copies_match_all_pairs(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)] + ["É", "ÀB", "\u00a0"]
    rows = [(0, None), (1, " \t"), (2, "one"), (3, "One")]
    for group in range(12):
        text = [rng.choice(words) for _ in range(400)]
        for copy in range(5):
            changed = text.copy()
            for _ in range(copy):
                changed[rng.randrange(400)] = "new"
            rows.append((10 + group * 5 + copy, " ".join(changed)))
    prints = {i: plain_fingerprint(t) for i, t in rows}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4:
                    group[a] = group[b] = min(group[a], group[b])
    found = near_copies(documents(spark, rows)).collect()
    assert {r.doc_id: r.fingerprint for r in found} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {r.doc_id: r.component_id for r in found} == group
    assert sum(len([1 for g in group.values() if g == k]) > 1 for k in set(group.values())) > 5
    named_alike = documents(spark, [*rows, (None, "one")]).toDF("doc_id", "text", "component_id", "kept_id", "fingerprint")
    left = drop_near_copies(named_alike)
    assert left.columns == named_alike.columns
    assert sorted((r.doc_id for r in left.collect()), key=str) == sorted([*set(group.values()), None], key=str)


def test_different_texts_with_one_id_stay_for_their_groups(spark):
    rng = random.Random(8)
    a, b, c = (" ".join(rng.choice("abcdefghijkl") * 3 for _ in range(300)) for _ in range(3))
    rows = [(1, a), (1, b), (1, b), (1, b.upper()), (2, a), (2, c), (3, b), (0, c)]
    left = [(r.doc_id, r.text.lower()) for r in drop_near_copies(documents(spark, rows)).collect()]
    assert sorted(left) == sorted([(1, a), (1, b), (0, c)])


def test_close_fingerprints_share_a_key():
    rng = random.Random(4)
    for _ in range(300):
        a = rng.getrandbits(64)
        b = a
        for bit in rng.sample(range(64), 4):
            b ^= 1 << bit
        keys = [{int(k) for _, ks in fuzzy_keys(np.array([v], np.uint64)) for k in ks} for v in (a, b)]
        assert keys[0] & keys[1]


def test_a_long_run_is_linked_without_all_pairs():
    prints = np.array([1 << b for b in range(64)] + [(1 << 63) | (0x3FF << 20)], np.uint64)
    a, _ = link_runs(np.zeros(len(prints), np.int64), prints, 4)
    assert len(a) == 63


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 150)] + [(7, 7), (None, 3)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    groups = {}
    for r in found:
        groups.setdefault(r.root, set()).add(r.node)
    assert sorted(map(sorted, groups.values())) == [list(range(41)), list(range(100, 150))]
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
