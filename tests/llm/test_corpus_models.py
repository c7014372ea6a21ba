"""Learned corpus operators: surrogates, toxicity, languages and neighbours, on small rows made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
from pyspark.sql import functions as F

from brevity.llm import language, neighbours, surrogates, toxicity

DOCS = "doc_id long, text string, lang string"


def test_surrogates_keep_type_and_identity(spark):
    # People, numbers and addresses are made up for the test.
    texts = [
        "Ms Ada Berg (ada.berg@firm.test) called +1 (555) 555-0101 from 192.0.2.7.",
        "Ms Berg wrote to ADA.BERG@firm.test; card 4111 1111 1111 1111, Mr Ada.",
        "nothing here", None, "", "Госпожа Иванова",
    ]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], DOCS)
    rows = {r["doc_id"]: r for r in surrogates.replace_personal_data(docs, "key").collect()}
    assert {i: r["n_replaced"] for i, r in rows.items()} == {0: 4, 1: 4, 2: 0, 3: 0, 4: 0, 5: 1}
    assert [rows[i]["text"] for i in (2, 3, 4)] == ["nothing here", None, ""]
    one = re.fullmatch(r"Ms (\w+na) (\w+) \((\S+@example\.org)\) called \+1 \(\d{3}\) \d{3}-\d{4} from 10\.\d+\.\d+\.\d+\.", rows[0]["text"])
    two = re.fullmatch(r"Ms (\w+) wrote to (\S+); card (4\d{3} \d{4} \d{4} \d{4}), Mr \w+\.", rows[1]["text"])
    assert one and two and one[2] == two[1] and one[3] == two[2]
    digits = [int(d) for d in two[3].replace(" ", "")][::-1]
    assert sum(sum(divmod(d * 2, 10)) if i % 2 else d for i, d in enumerate(digits)) % 10 == 0
    assert re.fullmatch(r"Госпожа [А-Я][а-я]+", rows[5]["text"])
    assert surrogates.replace_personal_data(docs.limit(0), "key").collect() == []


def test_names_are_replaced_without_their_title_too(spark):
    # People are made up for the test.
    texts = ["Ms Ada Berg came. Then Berg left and Ada Berg wrote. Bergen is a town.", "Prof. Dr. Ada Berg spoke, Berg's talk.", "Berg is a hill."]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], DOCS)
    rows = {r["doc_id"]: r for r in surrogates.replace_personal_data(docs, "key").collect()}
    assert re.fullmatch(r"Ms (\w+) (\w+) came\. Then \2 left and \1 \2 wrote\. Bergen is a town\.", rows[0]["text"]), rows[0]
    assert re.fullmatch(r"Prof\. Dr\. (\w+) (\w+) spoke, \2's talk\.", rows[1]["text"]), rows[1]
    assert not re.search(r"Ada|Berg\b", rows[0]["text"] + rows[1]["text"])
    assert [rows[i]["n_replaced"] for i in range(3)] == [3, 2, 0] and rows[2]["text"] == texts[2]


def test_numbers_and_addresses_in_other_forms(spark):
    # Numbers and addresses are made up for the test.
    forms = {
        "415-555-0134": r"4\d\d-\d{3}-\d{4}", "415.555.0134": r"4\d\d\.\d{3}\.\d{4}", "030 5550134": r"0\d\d \d{7}",
        "3782 822463 10005": r"3\d{3} \d{6} \d{5}", "2001:db8::8a2e:370:7334": r"fd00(:[0-9a-f]{4}){7}",
        "2001:db8:0:0:1:0:0:1": r"fd00(:[0-9a-f]{4}){7}", "::ffff:192.0.2.7": r"fd00(:[0-9a-f]{4}){7}",
    }
    plain = "On 01-2024 at 12:30:45 std::vector 3.141.592 was 2024-01-15."
    docs = spark.createDataFrame([(i, f"It is {t}.", None) for i, t in enumerate(forms)] + [(99, plain, None)], DOCS)
    rows = {r["doc_id"]: r["text"] for r in surrogates.replace_personal_data(docs, "key").collect()}
    for i, (value, form) in enumerate(forms.items()):
        assert re.fullmatch(rf"It is {form}\.", rows[i]) and value not in rows[i], (value, rows[i])
    assert rows[99] == plain


def test_texts_without_personal_data_are_passed_over_cheaply(spark):
    # Personal data made up for the test: every kind, also inside a text and next to what only looks like it.
    found = [
        "ada@example.org", "x 10.20.30.40.", "::1", "fe80::12ab", "1:2:3:4:5:6:7:8", "a:b:c:d:e:f:a:b", "+49 30 1234 5678", "(212) 555-0142",
        "call 212-555-0142", "030 1234567", "123-45-6789", "4111 1111 1111 1111", "3782-822463-10005", "Frau Berg", "so Dr. Ada Berg", "Госпожа Иванова",
    ]
    passed = ["", "@", "a@b", "12:30:45", "::", "a::b", "1234", "v1.2.3", "(a) 2+2", "Mr", "Drum Solo", "xMr Berg", "plain\nwords", None]
    texts = spark.createDataFrame([(t, t in found) for t in found + passed + found[:1]], "text string, personal boolean")
    whole = F.coalesce(F.col("text").rlike(surrogates.ANY), F.lit(False))
    rows = texts.select("text", "personal", surrogates._has_any(F.col("text")).alias("any"), whole.alias("whole")).collect()
    assert [r["text"] for r in rows if not r["any"] == r["whole"] == r["personal"]] == []
    replaced = surrogates.replace_personal_data(texts.withColumn("doc_id", F.lit(None).cast("string")), "key")
    # The whole pattern is for the few texts that have something to replace.
    assert surrogates.ANY not in replaced._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(r["text"] for r in replaced.where("n_replaced = 0 and text is not null").collect()) == sorted(passed[:-1])
    assert replaced.where("text is null").count() == 1 and replaced.where("n_replaced > 0").count() == len(found) + 1


def test_surrogates_never_collide(spark):
    # Numbers keep their leading digit, so ten surrogates exist for four values, which are no candidates themselves.
    keys = spark.createDataFrame([(f"phone|{a}{b}",) for a in (1, 2, 3) for b in range(4)], "key string")
    found = surrogates.assign_surrogates(keys, "key").collect()
    assert len({r["surrogate"] for r in found}) == len(found) == 12
    assert not {r["surrogate"] for r in found} & {r["key"].split("|")[1] for r in found}


def test_no_part_of_a_name_stays(spark):
    # People and numbers are made up for the test.
    texts = [
        "Ms Lee-Smith met Mr. Jean van Dyk and Mr O'Neil's aunt.", "Then van Dyk called +44 20 7946 0958.", "Mr van Dyk left; Jean van Dyk came back.",
    ]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], DOCS)
    rows = {r["doc_id"]: r["text"] for r in surrogates.replace_personal_data(docs, "key").collect()}
    first = re.fullmatch(r"Ms (\w+) met Mr\. (\w+) (\w+) and Mr (\w+)'s aunt\.", rows[0])
    assert first and not re.search("Lee|Smith|Jean|van|Dyk|Neil", rows[0])
    assert re.fullmatch(r"Then van Dyk called \+44 \d\d \d{4} \d{4}\.", rows[1])
    assert re.fullmatch(rf"Mr {first[3]} left; \w+ {first[3]} came back\.", rows[2]), rows[2]


def test_more_values_than_surrogates_of_their_format(spark):
    # All numbers of two digits that begin with 1 are taken, so each surrogate needs a third digit.
    keys = spark.createDataFrame([(f"phone|1{b}",) for b in range(10)], "key string")
    found = [r["surrogate"] for r in surrogates.assign_surrogates(keys, "key").collect()]
    assert len(set(found)) == 10 and all(re.fullmatch(r"1\d{2,}", s) for s in found)


def test_languages_and_mixtures(spark):
    rng = random.Random(2)
    words = {"xx": ["kala", "mora", "tiku", "sano"], "yy": ["brend", "strug", "plomt", "gwerd"]}
    rows = [(i, " ".join(rng.choices(words[k], k=60)), k) for i, k in enumerate(["xx", "yy"] * 20)]
    model = language.learn_languages(spark.createDataFrame(rows + [(99, None, "xx"), (98, "kala", None)], DOCS))
    both = " ".join(rng.choices(words["xx"], k=200) + rng.choices(words["yy"], k=80))
    texts = [(1, "Kala mora tiku sano kala mora", None), (2, both, None), (3, None, None), (4, "12 !?", None), (5, "", None)]
    got = {r["doc_id"]: r for r in language.identify(spark.createDataFrame(texts, DOCS), model).collect()}
    assert [got[i]["lang_pred"] for i in range(1, 6)] == ["xx", "xx", "und", "und", "und"]
    assert set(got[2]["languages"]) == {"xx", "yy"} and 0.5 < got[2]["score"] < 0.8


def test_toxicity_chain_on_unseen_documents(spark):
    # "grumf" and the family "zorb..." stand for toxic words.
    rng = random.Random(3)
    rows = []
    for i in range(400):
        text = rng.choices(["alpha", "beta", "gamma", "delta", "omega"], k=20)
        bad = i % 4 == 0
        text += [rng.choice(["grumf", "zorbal", "zorbik", "zorbun"])] if bad else []
        rows.append((i, " ".join(text), None, int(i % 5 == 0), int(bad)))
    known = spark.createDataFrame(rows, DOCS + ", junk int, toxic int")
    chain = toxicity.fit_chain(known, ["junk", "toxic"])
    new = spark.createDataFrame([(1, "alpha Grumf beta", "x"), (2, "beta gamma", "x"), (3, None, None), (4, "a zorbel", "x")], DOCS)
    got = {r["document"]["doc_id"]: r["toxic"] >= toxicity.REJECTED for r in chain.score(new).collect()}
    assert got == {1: True, 2: False, 3: False, 4: True}
    assert toxicity.fit_chain(known.limit(0), ["toxic"]).score(new).where("toxic > 0").count() == 0


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(4)
    points = rng.standard_normal((600, 8)).astype(np.float32)
    points[100:130] = points[7]
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(900, None), (901, []), (902, [0.0] * 8), (903, [float("nan")] * 8), (904, [None] * 8), (905, [1.0])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = {}
    for r in neighbours.nearest_neighbours(vectors, F.col("id") % 100 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    right = 0
    for i in range(0, 600, 100):
        apart = np.sqrt(((points.astype(float) - points[i].astype(float)) ** 2).sum(axis=1))
        apart[i] = np.inf
        right += len(set(np.lexsort((np.arange(600), apart))[:10]) & set(got[i]))
    assert right >= 54 and got[100] == [7, *range(101, 110)]


def test_the_beam_widens_until_neighbours_are_found(spark):
    """Vectors without any structure are the hardest: a narrow beam alone finds few of their neighbours."""
    points = np.random.default_rng(5).standard_normal((1500, 48)).astype(np.float32)
    nodes = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "id long, vector array<float>")
    wanted = np.random.default_rng(6).standard_normal((30, 48)).astype(np.float32)
    queries = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(wanted)], "query long, vector array<float>")
    found = {}
    for r in neighbours.search(neighbours.build_graph(nodes), nodes, queries, beam=12).collect():
        found.setdefault(r["query"], set()).add(r["near"])
    right = 0
    for i, point in enumerate(wanted):
        apart = ((points - point) ** 2).sum(axis=1)
        right += len(set(np.argsort(apart)[:10].tolist()) & found[i])
    assert right >= 0.9 * 300


def test_neighbours_are_found_across_blocks(spark, monkeypatch):
    """No graph outgrows a block, every vector lies in one, and queries meet the blocks in several parties."""
    monkeypatch.setattr(neighbours, "BLOCK", 400)
    points = np.random.default_rng(7).standard_normal((2000, 16)).astype(np.float32)
    nodes = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "id long, vector array<float>")
    queries = nodes.where("id < 500").withColumnRenamed("id", "query")
    graph = neighbours.build_graph(nodes)
    sizes = [r["count"] for r in graph.groupBy("block").count().collect()]
    assert len(sizes) > 4 and max(sizes) <= 400 and sum(sizes) == 2000
    found = {}
    for r in neighbours.search(graph, nodes, queries).collect():
        found.setdefault(r["query"], []).append(r["near"])
    assert all(len(near) == len(set(near)) == 11 for near in found.values())
    right = 0
    for i in range(500):
        apart = ((points - points[i]) ** 2).sum(axis=1)
        right += len(set(np.argsort(apart)[:11].tolist()) & set(found[i]))
    assert right >= 0.9 * 5500


def test_no_vectors_have_no_neighbours(spark):
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    found = neighbours.nearest_neighbours(vectors, F.col("id") % 100 == 0)
    assert found.columns == ["query_id", "rank", "vec_id", "score"] and found.count() == 0
