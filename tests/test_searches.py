"""Word index, brace text, keyword rules and stock functions on small invented rows."""

from __future__ import annotations

import random
import tempfile
from datetime import date

import pytest
from pyspark.sql import functions as F

from starlathe.functions.text import from_brace_text, override_by_keyword, search_tokens, to_brace_text
from starlathe.plans import locations, rental, reviews
from starlathe.sources.tables import Tables
from starlathe.sources.text_index import search_text_index, store_text_index


def words_of(text: str) -> set[str]:
    import unicodedata
    spaced = "".join(c if unicodedata.category(c)[0] in "LM" or unicodedata.category(c) == "Nd" else " " for c in text)
    return {w.lower() for w in spaced.split()}


def test_index_finds_what_reading_all_titles_finds(spark):
    rng = random.Random(4)
    vocabulary = ["River", "long", "LONG", "mar", "étude", "étude", "12", "٣٤", "o'clock", "a-b", "½", "line\nsecond", "_x_", "Σίσυφος"]
    titles = [None, "", "?!", *[" ".join(rng.choices(vocabulary, k=rng.randrange(1, 6))) for _ in range(300)]]
    rows = [(i, f"p{i % 9}", rng.choice(titles)) for i in range(900)]
    path = tempfile.mkdtemp(prefix="index-", dir=spark.conf.get("spark.checkpoint.dir"))
    store_text_index(spark.createDataFrame(rows, "review_id long, product_id string, product_title string"), "product_title", path)
    searches = ["river long", "Long, LONG river!", "o clock", "étude", "3٤", "٣٤ 12", "line second", "x", "", "--", "absent long", "river long"]
    got = [tuple(r) for r in search_text_index(spark, path, searches).select("search", "review_id", "product_id", "product_title").collect()]
    want = [(s, *r) for s in dict.fromkeys(searches) for r in rows if r[2] and words_of(s) and words_of(s) <= words_of(r[2])]
    assert sorted(got) == sorted(want) and len(want) > 100


def test_index_of_no_rows_and_no_searches(spark):
    path = tempfile.mkdtemp(prefix="index-", dir=spark.conf.get("spark.checkpoint.dir"))
    none = spark.createDataFrame([], "review_id long, product_id string, product_title string")
    assert reviews.title_search(none, ["a"], f"{path}/a").count() == 0
    one = spark.createDataFrame([(1, "p", "a b"), (1, "p", "a b")], none.schema)
    assert reviews.title_search(one, [], f"{path}/b").count() == 0
    assert reviews.title_search(one, ["B", "B"], f"{path}/c").count() == 1
    assert one.select(search_tokens("product_title")).first()[0] == ["a", "b"]


def test_brace_text_keeps_every_item(spark):
    rng = random.Random(2)
    pieces = ["a", ",", "{", "}", '"', "\\", " ", "\n", "\r", "\t", "\x0b", "null", "NULL", "é", "\\n", '\\"']
    lists = [None, [], [None], [""], [None, "null", "NuLL", "nullx"], ["a", "b,c"], ['"\\' * 20_000, "x" * 50_000]]
    lists += [["".join(rng.choices(pieces, k=rng.randrange(5))) for _ in range(rng.randrange(6))] for _ in range(500)]
    df = spark.createDataFrame([(i, x) for i, x in enumerate(lists)], "i int, items array<string>").withColumn("t", to_brace_text("items"))
    got = {r.i: (r.t, r.back) for r in df.withColumn("back", from_brace_text("t")).collect()}
    assert [got[i][1] for i in range(len(lists))] == lists
    assert [got[i][0] for i in range(6)] == [None, "{}", "{NULL}", '{""}', '{NULL,"null","NuLL",nullx}', '{a,"b,c"}']


def test_last_matching_rule_wins(spark):
    df = spark.createDataFrame([("x.y a",), ("xay",), ("",), (None,), ("b a",)], "t string")
    rules = [("a", "first"), ("x.y", "dot"), ("b", "")]
    assert [r[0] for r in df.select(override_by_keyword("t", rules)).collect()] == ["dot", "first", "", None, ""]
    assert [r[0] for r in df.select(override_by_keyword("t", [])).collect()] == ["x.y a", "xay", "", None, "b a"]


def test_cut_off_names_are_completed_only_when_one_fits(spark):
    artists = [(1, "Memphis, Te"), (2, "Austin, Texas"), (3, "Nashville, Tennessee"), (4, "Leeds, En"), (5, "York, England"),
               (6, "Bamako, Mal"), (7, "Ubud, Mali"), (8, "Rom, Italy"), (9, "Memphis, Tenn…")]
    places = [(1, "Bali", "BA", "Indonesia"), (2, "Rome", "RM", "Italy"), (3, "York", "YK", "England")]
    gazetteer = spark.createDataFrame(places, "place_id long, city string, state string, country string")
    got = {r.artist_id: r.normalized for r in locations.normalize_artist_locations(
        spark.createDataFrame(artists, "artist_id long, location string"), gazetteer).collect()}
    assert got == {1: "Memphis, Te", 2: "Austin, Texas", 3: "Nashville, Tennessee", 4: "Leeds, England", 5: "York, England",
                   6: "Bamako, Mal", 7: "Ubud, Mali", 8: "Rome, Italy", 9: "Memphis, Tennessee"}


@pytest.mark.parametrize("stocked", [True, False])
def test_copies_of_many_items_in_one_join(spark, sf_small, stocked):
    t = Tables(spark, sf_small)
    copies = rental.register_film_copies(t, date(2000, 6, 15))
    wanted = copies.select("item_id", "store_id").distinct().filter("item_id % 3 = 0")
    wanted.createOrReplaceTempView("wanted_copies")
    found = spark.sql("SELECT f.* FROM wanted_copies w, LATERAL film_copies(w.item_id, w.store_id, :stocked) f", {"stocked": stocked})
    assert found.count() == copies.filter((F.col("item_id") % 3 == 0) & (F.col("in_stock") == stocked)).count() > 0
    assert "NestedLoop" not in found._jdf.queryExecution().toString()
