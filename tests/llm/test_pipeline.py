"""The whole pipeline on odd rows, and partial names and numbers written in several ways."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline
from bazaar.llm.private_data import find_entities, replace_private_data
from bazaar.llm.tokens import decode_tokens

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_all_stages_on_odd_rows(spark, tmp_path):
    pick = random.Random(3)
    kinds = {"en": "the of and with from into over".split(), "de": "der und von mit nach über aus".split()}
    texts = {i: " ".join(pick.choices(kinds["en" if i % 2 else "de"], k=90)) for i in range(40)}
    rows = [(i, t, "en" if i % 2 else "de", f"s{i % 3}", len(t)) for i, t in texts.items()]
    rows += [(100, texts[1], "en", "s1", 1), (101, None, "en", "s1", 0), (102, "1 2 3", "en", None, 5), (103, texts[2] + " x", None, "s1", 1)]
    rows += [(104, " ".join(pick.choices(kinds["de"], k=90)), "en", "s2", None), (105, "", None, None, None), (5, texts[5], "en", "s2", 9)]
    docs = spark.createDataFrame(rows, SCHEMA)
    clashing = ["score", "lang_pred", "number", "row", "_text", "_id", "_digest", "_entities", "_source", "factor", "draw", "entities", "id"]
    docs = docs.withColumns({name: F.lit("mine") for name in clashing})
    kept = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, ""), "stage")
        kept.append({r["doc_id"]: r for r in docs.collect()})
        assert docs.columns[:5] == [f.split()[0] for f in SCHEMA.split(", ")] and docs.where("number = 'mine'").count() == docs.count(), name
    assert set(kept[0]) == {*range(40), 100, 103, 104} and kept[0][104]["lang"] == "de" and kept[0][103]["lang"] == "de"
    assert set(kept[1]) == {*range(40), 104}
    assert set(kept[2]) == set(kept[1]) and all(kept[2][i]["text"] == texts[i] for i in range(40))
    assert set(kept[3]) <= set(kept[2])

    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    tokens = corpus_pipeline.run(spark, str(tmp_path))
    decoded = {r["doc_id"]: r["text"] for r in decode_tokens(tokens.drop("text")).collect()}
    assert decoded and all(texts.get(i, t) == t for i, t in decoded.items())


def test_a_person_stays_the_same_in_part(spark):
    # Made-up persons and numbers.
    text = "Anna Berg met Peter Holm. Mrs. Berg left; Holm and Anna stayed. Mr. Berg rang +1 523 555 1055, not 523-555-1055."
    entities = [(text[s:e], value) for s, e, _, value in find_entities(text)]
    assert entities == [("Anna Berg", "Anna Berg"), ("Peter Holm", "Peter Holm"), ("Berg", "Anna Berg"), ("Holm", "Peter Holm"),
                        ("Anna", "Anna Berg"), ("Berg", "Berg"), ("+1 523 555 1055", "5235551055"), ("523-555-1055", "5235551055")]
    docs = spark.createDataFrame([(1, text, 0)], "doc_id long, text string, n_replaced int")
    out = replace_private_data(docs, key="k").first()["text"]
    found = out.replace(";", "").replace(".", "").replace(",", "").split()
    given, family = found[0], found[1]
    assert found[6] == family and found[10] == given and found[8] == found[4] and "Berg" not in out
    assert out.split("+1 ")[1][:12].replace(" ", "-") == out[-13:-1]


def test_a_long_number_is_a_card_only_with_its_check_digit():
    assert find_entities("after 1700000000000 ms") == []
    assert [e[2] for e in find_entities("card 4111 1111 1111 1111 or 4111111111111111")] == ["card", "card"]
