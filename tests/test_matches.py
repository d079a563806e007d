"""Similar names against a comparison of every pair, over whole small stores and made-up names."""

import random
import re

from landfall.operators.matches import similar_names
from landfall.plans import jobs


def plain_matches(rows):
    named = {(i, re.sub("[\x00-\x20]+", " ", name.lower())) for i, name in rows if i is not None and name is not None}
    cut = [(i, name, {name[k : k + 3] for k in range(len(name) - 2)}) for i, name in named if len(name) >= 3]
    found = {}
    for i, a, first in cut:
        for j, b, second in cut:
            if i < j and 5 * len(first & second) >= 4 * len(first | second):
                found[i, j, a, b] = len(first & second) / len(first | second)
    return found


def as_dict(frame):
    rows = frame.collect()
    found = {(r.id_a, r.id_b, r.name_a, r.name_b): r.similarity for r in rows}
    assert len(found) == len(rows)
    return found


def test_made_up_names(spark):
    rng, words = random.Random(4), ["hôpital", "Clinique", "du", "LAC", "nord", "😀", "saint-jean", "a", "ab", "aaaaaa", "", "\t"]
    rows = [(rng.choice([None, *range(60)]), " ".join(rng.choices(words, k=rng.randrange(1, 9)))) for _ in range(500)]
    rows += [(1, None), (2, "ab"), (3, "ab"), (4, "abc"), (5, "ABC"), (5, "ABC"), (6, "abcdefg"), (7, "abcdef")]
    found = as_dict(similar_names(spark.createDataFrame(rows, "id long, name string")))
    assert found == plain_matches(rows) and len(found) > 100
    # Four of five pieces are just enough.
    assert found[6, 7, "abcdefg", "abcdef"] == 0.8


def test_no_names(spark):
    assert similar_names(spark.createDataFrame([], "id long, name string")).count() == 0


def test_establishments_of_a_store(spark, any_store):
    rows = jobs.typed_records(jobs.landing_store(spark, any_store), "vETAB", ["id_rp_ej", "raison_sociale"]).collect()
    assert as_dict(jobs.establishment_matches(spark, any_store)) == plain_matches((r.id_rp_ej, r.raison_sociale) for r in rows)
