import re

from shopscope.llm.personal_data import KINDS, find_personal_data, personal_data


def stated_rules(text):
    """The plain identifiers, found by the patterns as they are stated, without any short cut."""
    digits = lambda s: re.sub(r"[^0-9]", "", s)

    def luhn(s):
        total = 0
        for i, c in enumerate(reversed(s)):
            n = int(c) * (1 + i % 2)
            total += n - 9 if n > 9 else n
        return total % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    return [(k, m.start(), m.end()) for k in KINDS for m in re.finditer(rules[k][0], text) if rules[k][1](m[0])]


# All identifiers here are made up for the tests.
PLAIN = [
    "", "a@b", "a@b.c@d.e x@@y.z .@-.-", "me@mail.example.com, you+1%@x-y.org.", "@start.com a@b..c a@b.c.",
    "1.2.3.4 1.2.3.4.5.6.7.8 256.1.1.1 001.002.003.004 1.2.3 9999999999.1.1.1", "4337166598464399 4337-1665 9846 4399 4337  166598464399",
    "+1 (988) 555-2485 +1 555 +12 ++49 30 1234567- +1.2.3.4.5.6.7.8.9", "79927398713 0000000000000 00000000000000000000",
]


def test_plain_identifiers_follow_the_stated_patterns():
    for text in PLAIN:
        assert [s[:3] for s in personal_data(text) if not s[3]] == stated_rules(text), text


def test_corpus_texts_follow_the_stated_patterns(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    for row in find_personal_data(docs).collect():
        assert [(s["kind"], s["start"], s["end"]) for s in row["spans"] if not s["disguised"]] == stated_rules(texts[row["doc_id"]])


def test_disguises_map_back_to_the_source():
    cases = {
        "write to jane.roe [at] mail (dot) example (dot) org today": ("email", "jane.roe [at] mail (dot) example (dot) org"),
        "mail bob at example dot com now": ("email", "bob at example dot com"),
        "зна jаne@exаmple.com": ("email", "jаne@exаmple.com"),  # Cyrillic letters among Latin ones
        "call +1 five five five two four eight five nine nine, ok": ("phone", "+1 five five five two four eight five nine nine"),
        "ip １０.０.０.１ here": ("ip", "１０.０.０.１"),
        "at one nine two dot one six eight dot zero dot one, port two": ("ip", "one nine two dot one six eight dot zero dot one"),
        "room 3 one nine two dot 168 dot zero dot 1": ("ip", "one nine two dot 168 dot zero dot 1"),
        "1 nine two (dot) 168 (dot) 0 (dot) one": ("ip", "1 nine two (dot) 168 (dot) 0 (dot) one"),
        "call +1 nine eight eight 555 2485 now": ("phone", "+1 nine eight eight 555 2485"),
        "card ４337 1665 9846 4399 one time": ("card", "４337 1665 9846 4399"),
        "to JANE@ЕХАМРLЕ.COM or": ("email", "JANE@ЕХАМРLЕ.COM"),  # Cyrillic capitals
        "to кате.м@example.com or": ("email", "кате.м@example.com"),  # Cyrillic small letters only
        "to 𝐣𝐚𝐧𝐞@𝘦𝘹𝘢𝘮𝘱𝘭𝘦.com or": ("email", "𝐣𝐚𝐧𝐞@𝘦𝘹𝘢𝘮𝘱𝘭𝘦.com"),  # mathematical letters
        "ip 𝟏𝟎.𝟎.𝟎.𝟏 here": ("ip", "𝟏𝟎.𝟎.𝟎.𝟏"),
        "to ΖΟΕ@EXAMPLE.COM or": ("email", "ΖΟΕ@EXAMPLE.COM"),  # Greek capitals
        "ca​rd 4337​1665​98464399 end": ("card", "4337​1665​98464399"),
    }
    for text, (kind, source) in cases.items():
        found = [(k, text[a:b]) for k, a, b, hidden in personal_data(text) if hidden]
        assert (kind, source) in found, (text, found)


def test_disguised_addresses_are_whole_beside_their_plain_fragments():
    # Made-up addresses with one Cyrillic letter each.
    for text, fragment in (("jаne.roe@example.com", "ne.roe@example.com"), ("jane@example.cоm", "jane@example.c")):
        found = [(k, text[a:b], hidden) for k, a, b, hidden in personal_data(text)]
        assert sorted(found) == sorted([("email", fragment, False), ("email", text, True)])
    assert personal_data("а jane@example.com") == [("email", 2, 18, False)]


def test_prose_has_no_disguised_identifiers():
    for text in ("Meet me at the corner. The red dot on the map is one of two or three places at most.", "one two, three", "at dot at dot"):
        assert personal_data(text) == []


def test_long_runs_stay_linear():
    for text in ("a" * 300_000, "1" * 300_000, "1." * 150_000, "a@" * 100_000, "+1" * 100_000, "one " * 50_000):
        personal_data(text)


def test_odd_rows(spark, odd_docs):
    assert find_personal_data(odd_docs).count() == odd_docs.count()
    assert all(r["spans"] == [] for r in find_personal_data(odd_docs).collect())
    assert find_personal_data(odd_docs.limit(0)).count() == 0
