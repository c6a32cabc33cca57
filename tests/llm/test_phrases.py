"""Phrase mining against counts made in plain Python."""

import random
import re
from collections import Counter

import pytest

from opsfold.llm.phrases import collocations

SCHEMA = "doc_id long, text string, lang string, phrase string"


def expected(rows, least, longest, best, absorbed=80):
    counts, words = {}, Counter()
    for _, text, lang, _ in rows:
        own = counts.setdefault(lang or "und", Counter())
        lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            found = re.findall("[^ \t]+", piece)
            words[lang or "und"] += len(found)
            for size in range(1, longest + 1):
                own.update(tuple(found[i : i + size]) for i in range(len(found) - size + 1))
    out = []
    for lang, own in counts.items():
        frequent = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        ranked = []
        for p, a in frequent.items():
            holders = (b for q, b in frequent.items() if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q))))
            if any(100 * b >= absorbed * a for b in holders):
                continue
            score, cut = min((2000000 * a // (own[p[:k]] + own[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), own[p[:cut]], own[p[cut:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:best], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, words[lang], -score))
    return sorted(out)


def found(spark, rows, least, longest=4, best=2000):
    return sorted(map(tuple, collocations(spark.createDataFrame(rows, SCHEMA), least, longest, best).collect()))


@pytest.mark.parametrize("best", [7, 2000])
def test_phrases_equal_plain_counts(spark, best):
    draw = random.Random(5)
    words = ["New", "new", "YORK", "york", "city", "É", "é", "a b", "x-y"]
    marks = [" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\x0b", "?!", " ; "]
    rows = [(i, "".join(draw.choice(words) + draw.choice(marks) for _ in range(draw.randrange(60))), draw.choice(["en", "fr", None]), "x") for i in range(80)]
    rows += [(None, None, "en", None), (3, "", None, None), (3, " .,. ", "de", "y")] + [(7, "one two three four five", "en", "x")] * 6
    rows.append((9, "very long text " * 4000, "fr", "x"))
    want = expected(rows, 5, 4, best)
    assert len(want) > 10
    assert found(spark, rows, 5, best=best) == want


def test_overlapping_occurrences_count(spark):
    assert found(spark, [(1, "ha ha ha ha", "en", "x")], 2, longest=2) == [("en", 1, "ha ha", 3, 4, 4, 4, 750000)]


def test_no_frequent_phrases(spark):
    assert found(spark, [(1, "one two", "en", "x")], 2) == []
    assert found(spark, [], 2) == []
