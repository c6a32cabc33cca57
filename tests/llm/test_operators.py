"""Corpus operators on small made-up texts, against brute force or hand-worked results."""

import itertools
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import opsfold.llm.near_duplicates as near_duplicates_module
from corpus_pipeline import keep_one_of_near_duplicates, mix_to_weights
from opsfold.llm.components import connected_components
from opsfold.llm.decontamination import benchmark_leaks
from opsfold.llm.language import accepted, identify, train_language_model
from opsfold.llm.lines import deduplicate_lines
from opsfold.llm.mixing import mix_schedule, mix_sources, share_out
from opsfold.llm.near_duplicates import near_duplicates
from opsfold.llm.neighbours import nearest_neighbours
from opsfold.llm.pages import extract_pages
from opsfold.llm.personal_data import find_spans, personal_data, train_tagger
from opsfold.llm.queries import document_personal_data, document_shards
from opsfold.llm.scoring import HiddenMarkovModel, score_texts
from opsfold.llm.sharding import assign_shards, lookup_table
from opsfold.llm.tagging import Tagger

WORDS = [a + b for a in "ba de fi go ku la mo ne".split() for b in "ran tel vis mop dun".split()]


def sentence(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def frame(spark, rows, schema="doc_id long, text string"):
    return spark.createDataFrame(rows, schema)


def test_components(spark):
    links = frame(spark, [(1, 2), (3, 2), (3, 4), (9, 8), (5, 5), (None, 1), (8, 9)] + [(i, i + 1) for i in range(20, 50)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(links, "a", "b").collect()}
    assert found == {1: 1, 2: 1, 3: 1, 4: 1, 8: 8, 9: 8, **dict.fromkeys(range(20, 51), 20)}
    assert connected_components(links.where("a > 99"), "a", "b").collect() == []


def test_components_of_links_in_several_tasks(spark):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(300)] + [(rng.randrange(1000, 1900), rng.randrange(1000, 1900)) for _ in range(700)] + [(5000, i) for i in range(4000, 4400)]
    rng.shuffle(links)
    root = {}

    def find(node):
        while root.setdefault(node, node) != node:
            node = root[node]
        return node

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    linked = {node for link in links if link[0] != link[1] for node in link}
    spread = frame(spark, links, "a long, b long").repartition(8)
    found = connected_components(spread, "a", "b", links_per_task=300).collect()
    assert sorted(map(tuple, found)) == sorted((node, find(node)) for node in linked)


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(1)
    texts = [sentence(rng, rng.randint(1, 80)) for _ in range(40)]
    for t in texts[:25]:
        words = t.split()
        for _ in range(3):
            words[rng.randrange(len(words))] = rng.choice(WORDS)
            texts.append(" ".join(words).upper() if rng.random() < 0.3 else " ".join(words))
    texts += ["", None, " \t\n", texts[0], texts[0], "one two", "ONE\ttwo"]
    rows = [(i * 3, t, "x") for i, t in enumerate(texts)]
    got = near_duplicates(frame(spark, rows + [(None, texts[0], "x")], "doc_id long, text string, kept string")).collect()
    sets = {}
    for i, t, _ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets[i] = {tuple(w[j : j + 5]) for j in range(max(len(w) - 4, 1))} if w else set()
    root = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and root[a] < root[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    root[b], changed = root[a], True
                elif sets[b] and root[b] < root[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    root[a], changed = root[b], True
    assert {(r["doc_id"], r["n_shingles"], r["component_id"], r["kept"]) for r in got if r["doc_id"] is not None} == {
        (i, len(s), root[i], root[i] == i) for i, s in sets.items()
    }
    assert [(r["component_id"], r["kept"]) for r in got if r["doc_id"] is None] == [(None, True)]


def test_languages(spark):
    rng = random.Random(2)
    kinds = {"aa": ["lopar", "mirel", "tosan", "perol"], "bb": ["zukh", "wexk", "qubz", "yvhak"]}
    rows = [(" ".join(rng.choice(kinds[k]) for _ in range(30)), k) for k in kinds for _ in range(60)] + [(None, "aa"), ("lopar", None)]
    model = train_language_model(frame(spark, rows, "text string, language string"))
    texts = frame(spark, [(1, "tosan lopar mirel"), (2, "wexk qubz"), (3, None), (4, "12 !?"), (5, ""), (6, "ñññ ççç þþþ æææ øøø " * 20)])
    found = texts.select("doc_id", identify(model, F.col("text")).alias("p")).select("doc_id", "p.*", accepted(F.col("p")).alias("ok"))
    found = {r["doc_id"]: r for r in found.collect()}
    assert [found[i]["language"] for i in (1, 2, 3, 4, 5)] == ["aa", "bb", "und", "und", "und"]
    assert [found[i]["ok"] for i in (1, 2, 3, 6)] == [True, True, False, False]
    assert all(0 <= r["score"] <= 1 for r in found.values())
    empty = train_language_model(frame(spark, [], "text string, language string"))
    assert empty.predict(["lopar"])["language"].tolist() == ["und"]


def test_neighbours(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(20, 24))
    points = [(centres[i % 20] + 0.3 * rng.normal(size=24)).tolist() for i in range(600)]
    points[7] = points[5]
    rows = [(i, p) for i, p in enumerate(points)] + [(700, None), (701, [0.0] * 24), (702, [float("nan")] * 24), (703, [None] * 24)]
    table = frame(spark, rows, "vec_id long, embedding array<double>")
    got = nearest_neighbours(table.where("vec_id % 20 = 5 or vec_id > 690"), table, 10).collect()
    hits, there = 0, np.array(points)
    for q in range(5, 600, 20):
        exact = np.sqrt(((there - there[q]) ** 2).sum(axis=1))
        best = [i for i in np.lexsort((np.arange(600), exact)) if i != q][:10]
        own = sorted((r["rank"], r["vec_id"], r["score"]) for r in got if r["query_id"] == q)
        assert [r[0] for r in own] == list(range(1, 11)) and all(abs(s - exact[v]) < 1e-12 for _, v, s in own)
        hits += len({v for _, v, _ in own} & set(best))
    assert hits >= 0.9 * 300 and {r["query_id"] for r in got} == set(range(5, 600, 20))
    few = nearest_neighbours(table.where("vec_id = 5"), table.where("vec_id < 8"), 10).collect()
    assert len(few) == 7 and few[0]["score"] >= 0


def test_scores(spark):
    rng = random.Random(4)
    rows = [(i, sentence(rng, 20), i % 5 != 0) for i in range(100)] + [(100, None, True), (101, "", None), (102, "Baran xyzzy", False)]
    got = {r["doc_id"]: r for r in score_texts(frame(spark, rows, "doc_id long, text string, train boolean"), "train", 2, 2).collect()}
    counts: dict = {}
    for _, t, train in rows:
        for w in [*(t or "").lower().split(), None] if train else []:
            counts[w] = counts.get(w, 0) + 1
    total = sum(counts.values())
    for i, t, _ in rows:
        own = [*(t or "").lower().split(), None]
        assert (got[i]["n_tokens"], got[i]["n_known"], got[i]["train_tokens"]) == (len(own), sum(w in counts for w in own), total)
        assert got[i]["base_score"] == pytest.approx(sum(math.log10((counts.get(w, 0) + 1) / (total + len(counts) + 1)) for w in own))
        assert got[i]["score"] < 0


def test_forward_recursion_sums_over_all_paths():
    model = HiddenMarkovModel(np.array([0.6, 0.4]), np.array([[0.7, 0.3], [0.2, 0.8]]), np.array([[0.5, 0.1], [0.3, 0.2], [0.2, 0.7]]))
    for seen in ([0], [2, 1], [0, 1, 2, 2]):
        total = 0.0
        for path in np.ndindex(*[2] * len(seen)):
            p = model.start[path[0]] * model.emit[seen[0], path[0]]
            for a, b, s in zip(path, path[1:], seen[1:]):
                p *= model.step[a, b] * model.emit[s, b]
            total += p
        assert model.log10_likelihoods([np.array(seen), np.array([1])])[0] == pytest.approx(math.log10(total))


def test_shards(spark):
    table = lookup_table(["a", "b", "c"], 101)
    assert sorted(table.count(i) for i in range(3)) == [33, 34, 34]
    more = lookup_table(["a", "b", "c", "d"], 101)
    assert sum(x != y and y != 3 for x, y in zip(table, more)) < 25
    docs = frame(spark, [(1, "a", "old"), (1, "b", "old"), (None, None, None), (None, "c", None)], "doc_id long, text string, shard string")
    rows = assign_shards(docs, ["a", "b", "c"], slots=101).collect()
    assert len(rows) == 4 and all(r["shard"] in "abc" for r in rows)
    assert len({r["shard"] for r in rows if r["doc_id"] == 1}) == len({r["shard"] for r in rows if r["doc_id"] is None}) == 1
    with pytest.raises(ValueError):
        lookup_table(["a"], 100)


def test_pages(spark):
    page = (
        '<html><head><title>T</title><script>"<p>x</p>"</script></head><body><nav><a href="/">Home</a></nav><div class="ad-7">Buy now</div>'
        '<div class="post-{n}"><h1>Fish &amp; chips</h1><p>One,\n two <b>three<p>Four &#233;</div><div class="comments"><p>Nice, nice, nice, nice</p></div><footer>End</footer>'
    )
    rows = [(i, f"http://a.example/{i}", page.replace("{n}", str(i))) for i in range(3)]
    rows += [(3, None, None), (4, "http://a.example/4", ""), (5, "x", "plain  text")]
    found = {r["page_id"]: r["text"] for r in extract_pages(frame(spark, rows, "page_id long, url string, html string")).collect()}
    assert found == {**dict.fromkeys(range(3), "Fish & chips\nOne, two three\nFour é"), 3: "", 4: "", 5: "plain text"}


def test_pages_keep_headline_lead_and_ordinary_class_names(spark):
    page = (
        '<body><div class="site-header">Menu</div><article><h1>Title</h1><div class="lead">A lead.</div><div class="body"><p>{}</p>'
        '<div class="share-price">Price 5</div><section class="search-history">History</section></div></article><div class="cookie-notice">Ok</div></body>'
    )
    rows = [(i, f"http://b.example/{i}", page.format("Long text. " * 30)) for i in range(3)]
    found = {r["text"] for r in extract_pages(frame(spark, rows, "page_id long, url string, html string")).collect()}
    assert found == {"\n".join(["Title", "A lead.", ("Long text. " * 30).strip(), "Price 5", "History"])}


def test_mix_schedule_equals_points_placed_one_by_one(spark):
    slots = {0: 1, 1: 40, 2: 0, 3: 217}
    got = sorted((r["slot"], r["place"], r["rank"]) for r in mix_schedule(spark, slots).collect())
    total, want, ranks = sum(slots.values()), [], dict.fromkeys(slots, 0)
    for slot in range(total):
        point = int(f"{slot:09b}"[::-1], 2) / 512
        edge = 0
        for place, own in slots.items():
            if edge / total <= point < (edge + own) / total:
                if ranks[place] < own:
                    want.append((slot, place, ranks[place]))
                ranks[place] += 1
            edge += own
    assert [x for x in got if x[0] < total] == want and len(want) > total - 10
    assert {p: sorted(r for _, q, r in got if q == p) for p in slots} == {p: list(range(n)) for p, n in slots.items()}


def test_equally_near_vectors_come_by_id(spark):
    rows = [(0, [1.0] + [0.0] * 63)] + [(i, [1.0] + [float(j == i) for j in range(1, 64)]) for i in range(1, 64)]
    vectors = frame(spark, rows, "vec_id long, embedding array<double>")
    found = nearest_neighbours(vectors.where("vec_id = 0"), vectors, 10, tables=1, probes=1 << 20).collect()
    assert sorted((r["rank"], r["vec_id"], r["score"]) for r in found) == [(i, i, 1.0) for i in range(1, 11)]


def test_benchmark_leaks(spark):
    item = "At noon the farmer Anna sells 12 kg of apples to Boris and then Anna keeps 5 kg for the winter market"
    other = item.replace("Anna", "Clara").replace("Boris", "David").replace("12", "30").replace("5", "8")
    mixed = "At noon the farmer Clara sells 30 kg of apples to David and then Emil keeps 8 kg for the winter market"
    longer = other.replace("30", "1,500").replace("David", "David Horn")
    rows = [(8, f"Once more {longer} there"), (1, f"Before it. {item} After."), (2, f"Something {other} more"), (3, "A farmer sells apples"), (4, None), (5, ""), (6, mixed)]
    items = frame(spark, [(7, item), (8, None), (9, "")], "item_id long, text string")
    found = benchmark_leaks(frame(spark, rows), items).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(1, 7), (2, 7), (8, 7)}
    assert benchmark_leaks(frame(spark, rows), items.limit(0)).count() == 0


def test_benchmark_leaks_beside_long_runs_of_names_and_numbers(spark):
    item = "At noon the farmer sells twelve sacks of apples to a friend and keeps the rest for winter"
    rows = [(1, "the " + "Orre " * 50_000 + item), (2, "the " + "1," * 50_000 + "1 " + item), (3, "the " + "Orre " * 50_000)]
    found = benchmark_leaks(frame(spark, rows), frame(spark, [(7, item)], "item_id long, text string")).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(1, 7), (2, 7)}


def test_tagger_gradient():
    tagger, rng = Tagger(3, hidden=4), np.random.default_rng(5)
    symbols, tags = rng.integers(0, 130, (3, 6)), rng.integers(0, 3, (3, 6))
    _, slopes = tagger.gradients(symbols, tags)
    for name, at in (("out", (1, 2)), ("step", (0, 1)), ("left_back", (1, 3)), ("right_in", (symbols[0, 0], 5))):
        tagger.weights[name][at] += 1e-5
        above = tagger.gradients(symbols, tags)[0]
        tagger.weights[name][at] -= 2e-5
        below = tagger.gradients(symbols, tags)[0]
        tagger.weights[name][at] += 1e-5
        assert slopes[name][at] == pytest.approx((above - below) / 2e-5, abs=1e-6)


def test_personal_data(spark):
    # The address, numbers and phones are made up for the test.
    text = "ä bob@mail.example.com, 10.0.0.300 10.0.0.30, 4111 1111 1111 1111 and +1 (555) 010-9999."
    [(base, every)] = find_spans([text], None)
    assert [text[s:e] for s, _, e in base] == ["bob@mail.example.com", "10.0.0.30", "4111 1111 1111 1111", "+1 (555) 010-9999"]
    assert [k for _, k, _ in base] == [0, 1, 2, 3]
    assert base == every
    docs = frame(spark, [(1, text), (2, None), (3, ""), (4, "@" * 5000 + "1" * 5000)])
    tagger = train_tagger(docs, steps=3)
    found = {r["doc_id"]: r["p"] for r in docs.select("doc_id", personal_data(F.col("text"), tagger).alias("p")).collect()}
    assert len(found[1]["base"]) == len(base) and not found[2]["spans"] and not found[3]["spans"]
    assert train_tagger(docs.where("doc_id = 3")) is None


def test_tagger_decodes_the_best_path():
    tagger, rng = Tagger(5, hidden=4), np.random.default_rng(8)
    tagger.weights["step"] = rng.normal(0, 1, (5, 5))
    for plain in (0, 2, 4):
        scores = rng.normal(0, 1.5, (5, 5, 60)).astype(np.float32)
        scores[:, 0] += plain
        found = tagger._best_paths(scores.copy())
        for w in range(60):
            def total(path):
                return sum(scores[t, tag, w] for t, tag in enumerate(path)) + sum(tagger.weights["step"][a, b] for a, b in zip(path, path[1:]))

            assert total(found[w]) == pytest.approx(max(map(total, itertools.product(range(5), repeat=5))), abs=1e-4)


def test_tagger_finds_what_no_pattern_finds(spark):
    # Names and addresses are made up for the test.
    rng = random.Random(9)

    def text(sign, dot, long=0):
        address = f"{rng.choice(WORDS)}.{rng.choice(WORDS)}{sign}{rng.choice(WORDS)}{dot}{rng.choice(['com', 'org', 'net'])}"
        before = sentence(rng, rng.randint(5, 15) + long) + " "
        return f"{before}{address} {sentence(rng, 12)}", (len(before), 0, len(before) + len(address))

    tagger = train_tagger(frame(spark, [(i, text("@", ".")[0]) for i in range(600)]), steps=250)
    hidden = [text(*signs, long) for signs in ((" at ", " dot "), (" (at) ", "."), ("[at]", "[dot]")) for long in range(0, 400, 20)]
    found = find_spans([t for t, _ in hidden], tagger)
    assert not any(base for base, _ in found)
    assert sum(every == [span] for (_, span), (_, every) in zip(hidden, found)) >= 0.8 * len(hidden)
    assert all(not every for _, every in find_spans([sentence(rng, 300) for _ in range(20)], tagger))


def test_personal_data_of_a_table(spark, tmp_path):
    # Addresses made up for the test.
    rows = [(1, "write to ann@example.org or bob@example.org from 10.0.0.1"), (2, None), (3, "nothing here")]
    frame(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r["doc_id"]: r for r in document_personal_data(spark, str(tmp_path)).collect()}
    assert [(found[i]["n_email"], found[i]["n_ip"], found[i]["n_card"], found[i]["n_phone"]) for i in (1, 2, 3)] == [(2, 1, 0, 0), (0, 0, 0, 0), (0, 0, 0, 0)]
    assert found[1]["spans"] == "email:9:24,email:28:43,ip:49:57"


def test_near_duplicates_among_documents_that_quote_one_passage(spark):
    rng = random.Random(4)
    passage = sentence(rng, 60)
    rows = [(i, f"{passage} {sentence(rng, 25)}") for i in range(60)]
    rows += [(100 + i, f"{t} end") for i, t in rows[:5]]
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates(frame(spark, rows)).collect()}
    assert found == {i: i % 100 for i, _ in rows}


def test_near_duplicates_compare_few_pairs_of_a_large_group_of_variants(spark, monkeypatch):
    rng, compared = random.Random(8), []
    base = sentence(rng, 150).split()
    texts = [[rng.choice(WORDS) if rng.random() < 0.02 * (i % 4) else w for w in base] for i in range(400)]
    confirmed = near_duplicates_module._confirmed

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return confirmed(pairs, *rest)

    monkeypatch.setattr(near_duplicates_module, "_confirmed", counted)
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates(frame(spark, [(i, " ".join(t)) for i, t in enumerate(texts)])).collect()}
    sets = [{tuple(t[j : j + 5]) for j in range(len(t) - 4)} for t in texts]
    links = [(i, j) for i in range(400) for j in range(i) if 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])]
    assert all(found[i] == found[j] for i, j in links)
    assert {i for i, c in found.items() if c != i} <= {i for pair in links for i in pair}
    assert sum(compared) < 5 * len(texts)


def test_pairs_keep_their_other_columns_when_they_are_confirmed(spark):
    sets = frame(spark, [(1, [1, 2, 3, 4]), (2, [1, 2, 3, 4, 5]), (3, [7, 8])], "doc_id long, shingles array<long>")
    pairs = frame(spark, [(1, 2, 10, 20), (1, 3, 10, 30)], "a long, b long, left long, right long")
    assert [tuple(r) for r in near_duplicates_module._confirmed(pairs, sets, 75).collect()] == [(1, 2, 10, 20)]


def test_mix(spark):
    assert share_out([100, 100, 0], [1, 9, 5], 3) == [20.0, 180.0, 0.0]
    assert share_out([10, 190], [5, 1], 3) == [30.0, 170.0]
    rng = random.Random(6)
    rows = [(i, sentence(rng, rng.randint(1, 60)), rng.choice(["a", "b", "c", None])) for i in range(2000)] + [(None, None, "a"), (3000, "", None)]
    docs = frame(spark, rows, "doc_id long, text string, source string")
    first, again = (sorted(map(str, mix_sources(docs, block=50).collect())) for _ in range(2))
    assert first == again and len(first) == 2002
    found = mix_sources(docs, block=50).join(docs.select("doc_id", "source"), "doc_id")
    for r in found.groupBy("source").agg(F.sum("taken").alias("taken"), F.max("target").alias("target")).collect():
        assert abs(r["taken"] - r["target"]) < 0.03 * r["target"] + 100
    assert found.where("taken > 3 * size").count() == 0
    assert mix_sources(docs.limit(0)).count() == 0


def test_repeated_lines(spark):
    rng = random.Random(7)
    line = sentence(rng, 25)
    near = line.replace(line.split()[12], "x", 1)
    rows = [(1, f"{line}\nfirst one of its own\n\nab"), (2, f"second words here\n {line} \n\nab\ncd"), (3, near.upper()), (4, None), (5, "")]
    found = {r["doc_id"]: (r["text"], r["n_lines"], r["n_removed"]) for r in deduplicate_lines(frame(spark, rows).coalesce(1)).collect()}
    assert found == {1: (rows[0][1], 4, 0), 2: ("second words here\n\ncd", 5, 2), 3: ("", 1, 1), 4: (None, 0, 0), 5: ("", 1, 0)}


def test_repeated_lines_among_many_of_one_template(spark):
    rng = random.Random(8)
    template, rows = sentence(rng, 30).split(), []
    for i in range(60):
        line = " ".join([*template[:15], f"{rng.choice(WORDS)}{100 + i}{rng.choice(WORDS)}", *template[15:]])
        rows += [(i, line), (1000 + i, f"{line} end")]
    found = {r["doc_id"]: r["n_removed"] for r in deduplicate_lines(frame(spark, sorted(rows)).coalesce(1), 95).collect()}
    assert found == {i: int(i >= 1000) for i, _ in rows}


def test_mix_meets_the_targets_of_small_sources(spark):
    rng = random.Random(9)
    sizes = {"a": 30_000, "b": 2_100, "c": 500}
    rows = [(i, sentence(rng, 50), s) for s, n in sizes.items() for i in range(n // 50)]
    found = mix_sources(frame(spark, rows, "doc_id long, text string, source string"), cycle=(1, 5, 9), keep=("source",))
    sums = found.groupBy("source").agg(F.sum("taken").alias("taken"), F.max("target").alias("target")).collect()
    assert len(sums) == 3 and all(abs(r["taken"] - r["target"]) <= 0.5 for r in sums)


def test_pipeline_keeps_documents_without_an_id_and_other_texts_of_one_id(spark):
    rng = random.Random(10)
    texts = [sentence(rng, 30) for _ in range(6)]
    rows = [(None, texts[0], "a"), (None, texts[1], "a"), (1, texts[2], "a"), (1, texts[3], "a"), (1, texts[3], "a"), (2, texts[4], "a"), (3, texts[4], "a"), (4, "", "a"), (4, None, "a")]
    docs = frame(spark, rows, "doc_id long, text string, source string")
    kept = keep_one_of_near_duplicates(spark, docs, "")
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept.where("text <> ''").collect()) == sorted([(0, texts[0]), (0, texts[1]), (1, texts[2]), (1, texts[3]), (2, texts[4])])
    assert kept.where("doc_id = 4").count() == 1
    mixed = mix_to_weights(spark, docs.where("text <> ''"), "")
    assert sorted(r["text"] for r in mixed.collect()) == sorted(t for _, t, _ in rows if t)


def test_pipeline_keeps_the_least_id_wherever_it_stands_and_leaves_the_texts_in_place(spark):
    rng = random.Random(12)
    texts = [sentence(rng, 30) for _ in range(3)]
    docs = frame(spark, [(9, texts[0]), (7, texts[1]), (8, texts[2]), (4, texts[0]), (5, texts[1]), (6, texts[0])]).coalesce(1)
    assert [r["doc_id"] for r in keep_one_of_near_duplicates(spark, docs, "").collect()] == [8, 4, 5]


def test_shards_hold_whole_documents(spark, tmp_path):
    frame(spark, [(1, "some text", "en")], "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    [row] = document_shards(spark, str(tmp_path)).collect()
    assert row[:3] == (1, "some text", "en") and row["shard"].startswith("shard-")
