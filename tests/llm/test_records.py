"""Chat formatting, neighbour search and revisit resolution on small made-up records."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from bazaar.llm.chat import escape, format_reply_trees, format_turns, read_learned, read_turns, unescape
from bazaar.llm.neighbours import chi_square_quantile, nearest_neighbours, search_block
from bazaar.llm.revisits import canonical_url, resolve_revisits


@pytest.mark.parametrize("text", ["", "<|im_end|>", "<\\|im_start|>", "a<", "<\\\\|\\|", "%0A", "<<||>>"])
def test_control_strings_are_escaped_reversibly(text):
    assert unescape(escape(text)) == text and "<|" not in escape(text)
    turns = [("user\n%", text), ("assistant", text), ("assistant", "b")]
    formatted, spans = format_turns(turns)
    assert read_turns(formatted) == turns and read_learned(formatted, spans) == text + "b"


def test_best_branch_of_each_tree(spark):
    deep = [(2, i, i - 1 if i else None, "user", str(i), 0.0) for i in range(37)]
    rows = [
        (1, 1, None, "user", "root", 1.0),
        (1, 2, 1, "assistant", "poor", 0.0),
        (1, 3, 1, "assistant", "good", 5.0),
        (1, 4, 3, "user", None, None),
        (3, 1, 9, None, "orphan", 1.0),
        (4, 1, 2, "user", "ring", 1.0),
        (4, 2, 1, "user", "ring", 1.0),
        (None, 1, None, "user", "no tree", 1.0),
        *deep,
    ]
    messages = spark.createDataFrame(rows, "tree long, node long, parent long, role string, text string, score double")
    found = {r["tree"]: r for r in format_reply_trees(messages).collect()}
    assert set(found) == {1, 2, 3}
    assert read_turns(found[1]["formatted"]) == [("user", "root"), ("assistant", "good"), ("user", "")]
    assert [t for _, t in read_turns(found[2]["formatted"])] == [str(i) for i in range(37)]
    assert format_reply_trees(messages, branches=5).where("tree = 1").count() == 2
    assert format_reply_trees(messages.where("false")).count() == 0


def test_neighbours_reach_the_exact_ones(spark):
    random = np.random.default_rng(5)
    vectors = random.standard_normal((1500, 16)) * random.uniform(0.5, 2, (1500, 1))
    vectors[100:160] = vectors[20]  # copies tie
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5020, [0.0] * 16), (5040, [float("nan")] * 16), (5060, [None] * 16), (None, [1.0] * 16)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found: dict = {}
    for r in nearest_neighbours(table, F.col("vec_id") % 20 == 0, k=10).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    hits = 0
    for q in range(0, 1500, 20):
        scores = (vectors * vectors[q]).sum(axis=1)
        scores[q] = -np.inf
        hits += len(set(np.lexsort((np.arange(1500), -scores))[:10].tolist()) & set(found[q]))
    assert len(found) == 75 and hits >= 0.9 * 750
    few = nearest_neighbours(table.where("vec_id < 5"), F.col("vec_id") == 0)
    assert few.count() == 4 and nearest_neighbours(table.where("false"), F.lit(True)).count() == 0
    assert abs(chi_square_quantile(0.95, 8) - 15.507) < 0.001


@pytest.mark.parametrize("lengths", [(1.0, 1.0), (0.2, 3.0)])
def test_neighbour_search_measures_a_part_of_clustered_vectors(lengths):
    random = np.random.default_rng(6)
    centres = random.standard_normal((50, 32))
    vectors = centres[random.integers(50, size=4000)] + 0.3 * random.standard_normal((4000, 32))
    vectors *= random.uniform(*lengths, (4000, 1))
    ids = np.arange(4000)
    found = search_block(ids, vectors, ids[::40], vectors[::40], k=10)
    hits = 0
    for near in found:
        scores = (vectors * near.query).sum(axis=1)
        scores[near.query_id] = -np.inf
        hits += len(set(np.argsort(-scores)[:10].tolist()) & set(near.ids.tolist()))
    assert hits >= 0.95 * 10 * len(found)
    assert sum(near.measured for near in found) < 0.35 * len(found) * len(ids)


def test_canonical_urls(spark):
    same = ["HTTP://www.Site.example:80/a/?b=2&utm_source=x&a=1#top", "https://site.example/a?a=1&b=2"]
    urls = spark.createDataFrame([(u,) for u in [*same, None]], "u string").select(canonical_url(F.col("u"))).collect()
    assert [r[0] for r in urls] == ["site.example/a?a=1&b=2"] * 2 + [None]


def test_revisits_take_the_latest_earlier_response(spark):
    day = [dt.datetime(2024, 1, 1) + dt.timedelta(days=n) for n in range(10)]
    rows = [
        ("r1", "http://a.example/", day[0], "response", 200, {"ETag": '"1"', "Content-Length": "9"}, "d1"),
        ("r2", "http://a.example/", day[5], "response", 200, {"ETag": '"2"', "Age": "1"}, "d2"),
        ("r3", "http://a.example/", day[6], "response", 500, {"ETag": '"3"'}, "d3"),
        ("v0", "http://a.example/", dt.datetime(2023, 12, 31), "revisit", 304, {"ETag": '"1"'}, None),
        ("v1", "https://a.example", day[3], "revisit", 304, {"etag": 'W/"1"', "Content-Length": "0", "Expires": "x"}, None),
        ("v2", "http://a.example/", day[9], "revisit", 304, {"ETag": '"1"'}, None),
        ("v3", "http://a.example/", day[9], "revisit", 304, None, None),
        ("v4", None, None, "revisit", 304, {"ETag": '"1"'}, None),
    ]
    schema = "record_id string, url string, captured_at timestamp, kind string, status int, headers map<string,string>, payload_digest string"
    found = {r["record_id"]: r for r in resolve_revisits(spark.createDataFrame(rows, schema)).collect()}
    assert {k: r["outcome"] for k, r in found.items()} == {
        "v0": "missing", "v1": "resolved", "v2": "changed", "v3": "unchecked", "v4": "missing"}
    assert (found["v1"]["refers_to"], found["v1"]["payload_digest"]) == ("r1", "d1")
    assert found["v1"]["headers"] == {"etag": 'W/"1"', "content-length": "9", "expires": "x"}


def test_revisits_equal_a_plain_search(spark):
    random = np.random.default_rng(7)
    start = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(600):
        url = None if i % 50 == 0 else f"http://{'busy' if random.random() < 0.4 else random.integers(30)}.example/"
        time = None if i % 70 == 0 else start + dt.timedelta(hours=int(random.integers(200)))
        kind = "revisit" if random.random() < 0.5 else "response"
        rows.append((f"r{i:03}", url, time, kind, 304 if kind == "revisit" else int(random.choice([200, 200, 404])), {"ETag": f'"{random.integers(2)}"'}, f"d{i}"))
    schema = "record_id string, url string, captured_at timestamp, kind string, status int, headers map<string,string>, payload_digest string"
    found = {r["record_id"]: (r["outcome"], r["refers_to"]) for r in resolve_revisits(spark.createDataFrame(rows, schema)).collect()}
    expected = {}
    for record, url, time, kind, _, headers, _ in rows:
        if kind == "revisit":
            full = [r for r in rows if r[3] == "response" and r[4] == 200 and url and time and r[1] == url and r[2] and r[2] <= time]
            last = max(full, key=lambda r: (r[2], r[0]), default=None)
            same = last and last[5] == headers
            expected[record] = ("missing" if not last else "resolved" if same else "changed", last[0] if same else None)
    assert found == expected
