import re

from shopscope.llm.secrets import find_secrets

# All credentials here are made up for the tests.
KEY = "AKIA" + "QX7T" * 4
HEX = "0123456789abcdef" * 2


def stated_rules(text):
    """The named kinds, found by the patterns as they are stated, sorted by start and then kind."""
    assign = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = [(m.start(), 0, "assign", m.end()) for m in re.finditer(assign, text) if len(m[2]) >= 8]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def named(row):
    return [(s["kind"], s["start"], s["end"]) for s in row["secrets"] if s["kind"] != "random"]


def test_named_kinds_follow_the_stated_patterns(spark, data_root):
    texts = [
        "", None, "password=short token=secret: abcdefgh12", f"ü字😀 Api_Key : '{KEY}' and {HEX}", f"PASSWORD=\"{HEX}\"", f"{HEX}g{HEX}{KEY}",
        "token==abcdefgh passwd:secret=12345678", "AKIASHORT AKIAAKIAAKIAAKIA", "secret = \nabcdefgh1", f"x{KEY}",
    ]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    docs = docs.unionAll(spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").selectExpr("doc_id + 1000", "text", "source"))
    expected = {r["doc_id"]: stated_rules(r["text"] or "") for r in docs.collect()}
    rows = find_secrets(docs).collect()
    assert len(rows) == len(expected)
    for row in rows:
        assert named(row) == expected[row["doc_id"]]


def test_owners_decide_between_examples_and_live_keys(spark):
    loose = "zq8Xw3Lr9Tk2Vn5Bm7Hd4Js6"
    rows = [(i, f"manual says {KEY} and {loose}x", f"owner{i}") for i in range(4)] + [(9, f"mine is {KEY[:-1]}Z or {loose}", "owner1")]
    found = {r["doc_id"]: r["secrets"] for r in find_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert [(s["kind"], s["owners"], s["documents"], s["live"]) for s in found[0]] == [("access", 4, 4, False)]
    assert [(s["kind"], s["owners"], s["live"]) for s in found[9]] == [("access", 1, True), ("random", 1, True)]


def test_a_key_in_many_documents_of_one_owner_is_copied(spark):
    rows = [(i, f"see {KEY}", "manuals") for i in range(30)] + [(40 + i, f"see {KEY[:-1]}Y", "manuals") for i in range(5)]
    found = {r["doc_id"]: r["secrets"][0] for r in find_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert (found[0]["documents"], found[0]["live"]) == (30, False) and (found[40]["documents"], found[40]["live"]) == (5, True)


def test_odd_rows(odd_docs):
    assert sorted(len(r["secrets"]) for r in find_secrets(odd_docs).collect()) == [0] * odd_docs.count()
    assert find_secrets(odd_docs.limit(0)).count() == 0
