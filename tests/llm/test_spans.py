"""Personal data and secrets: the written patterns against plain regular expressions, and what the models add.

All addresses, numbers and credentials here are made up for the tests.
"""

from __future__ import annotations

import random
import re
import string

from pyspark.sql import functions as F

from pricelens.llm import personal_data as personal
from pricelens.llm import secret_scan as secrets
from pricelens.llm.texts import overlap_test

EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
IP = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
CARD = r"[0-9]([\x20-]?[0-9])+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
ASSIGN = r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def digits(text: str) -> str:
    return "".join(c for c in text if c in string.digits)


def test_personal_patterns_equal_plain_expressions():
    rng = random.Random(7)
    parts = ["a", "b.c", "@", "@", ".", "..", "-", "+", " ", "(", ")", "1", "25", "256", "10.0.0.1", "4111 1111 1111 1111",
             "+44 20 7946", "0958", "é", "٣", "x@y.zz", "\n", "00"]
    for _ in range(20000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 14)))
        want = [("email", *m.span()) for m in re.finditer(EMAIL, text)]
        want += [("ip", *m.span()) for m in re.finditer(IP, text) if all(int(p) <= 255 for p in m[0].split("."))]
        want += [("card", *m.span()) for m in re.finditer(CARD, text)
                 if 13 <= len(digits(m[0])) <= 19 and personal.luhn(digits(m[0]))]
        want += [("phone", *m.span()) for m in re.finditer(PHONE, text) if 9 <= len(digits(m[0])) <= 15]
        assert personal.written_patterns(text) == want, repr(text)
    assert personal.luhn("4111111111111111") and not personal.luhn("4111111111111112")


def test_secret_patterns_equal_plain_expressions():
    rng = random.Random(8)
    parts = ["password", "PassWord", "toKen", "api_key", "apikey", "=", ":", " ", '"', "'", "AKIA", "Z9", "ABCDEFGH01234567",
             "deadbeef", "0123456789abcdef", "x/+_.-", "ſ", "K", "é", "\n"]
    for _ in range(20000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 12)))
        want = [(m.start(), 0, m.end()) for m in re.finditer(ASSIGN, text) if len(m[2]) >= 12]
        want += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
        want += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
        assert secrets.written_patterns(text) == [(secrets.KINDS[k], s, e) for s, k, e in sorted(want)], repr(text)


def test_tagger_finds_unlabelled_forms(spark):
    """Trained on numbers with a country code, it also finds the same numbers written without one."""
    rng = random.Random(9)

    def phone() -> str:
        return "".join(rng.choices("23456789", k=10))

    rows = [(i, f"please call +1 {p[:3]} {p[3:6]} {p[6:]} today about order {i}") for i in range(400) for p in [phone()]]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    tagger = personal.learn_personal_data(docs, sample=1500, passes=8)
    new = [(i, f"please call ({p[:3]}) {p[3:6]}-{p[6:]} today about order {i}") for i in range(100) for p in [phone()]]
    found = personal.find_personal_data(spark.createDataFrame(new, "doc_id long, text string"), tagger).collect()
    hits = [r for r in found if any(s.learned and s.kind == "phone" for s in r.personal.spans)]
    assert len(hits) >= 80


def test_automaton_tells_a_format_from_words(spark):
    """Keys of one format are found without their label; long ordinary words are not."""
    rng = random.Random(10)

    def key() -> str:
        return "sk_live_" + "".join(rng.choices(string.digits + "ABCDEF", k=24))

    words = ["".join(rng.choices(["tion", "ment", "able", "ness", "ing"], k=6)) for _ in range(200)]
    rows = [(i, f"token = {key()} and {words[i % 200]}") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = secrets.learn_secrets(docs)
    new = [(i, f"we saw {key()} near {rng.choice(words)}") for i in range(100)]
    found = secrets.scan_secrets(spark.createDataFrame(new, "doc_id long, text string"), model).collect()
    assert sum(len(r.secrets.spans) == 1 and r.secrets.spans[0].start == 7 for r in found) >= 90
    assert sum(len(r.secrets.spans) > 1 for r in found) <= 5


def test_odd_rows_and_no_rows(odd_docs, no_docs):
    for docs in (odd_docs, no_docs):
        tagger, model = personal.learn_personal_data(docs, sample=50, passes=1), secrets.learn_secrets(docs)
        found = secrets.scan_secrets(personal.find_personal_data(docs, tagger), model)
        assert found.columns == [*docs.columns, "personal", "secrets"]
        assert found.count() == docs.count()
        assert found.where("text is null or text = ''").where(F.size("personal.spans") + F.size("secrets.spans") > 0).count() == 0


def test_masking(spark):
    docs = spark.createDataFrame([(1, "write to ann@example.org or 10.0.0.1 é"), (2, None), (3, "nothing")], "doc_id long, text string")
    found = personal.find_personal_data(docs, None)
    texts = {r.doc_id: r.t for r in found.select("doc_id", personal.masked(F.col("text"), F.col("personal.spans")).alias("t")).collect()}
    assert texts == {1: "write to <email> or <ip> é", 2: None, 3: "nothing"}


def test_copies_fill_one_place_of_the_training_sample(spark):
    """Made up: one text many times over, and a few others."""
    texts = ["call 555 now"] * 300 + [f"room {i} is free" for i in range(20)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    assert sorted(text for text, _ in personal.training_windows(docs, 21)) == sorted(set(texts))


def test_overlaps_equal_comparing_all():
    rng = random.Random(4)
    for n in (0, 1, 2, 30):
        spans = [(s, s + rng.randint(1, 20)) for s in (rng.randrange(100) for _ in range(n))]
        overlaps = overlap_test(spans)
        for start in range(125):
            for end in (start + 1, start + 9):
                assert overlaps(start, end) == any(s < end and start < e for s, e in spans)


def test_a_text_of_very_many_credentials(spark):
    """Made up: 200,000 hashes in one text. Comparing each with all others would take the better part of an hour."""
    rng = random.Random(5)
    text = " ".join(f"{rng.getrandbits(64):016x}" for _ in range(200_000))
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    found = secrets.scan_secrets(docs, secrets.SecretModel()).select(F.size("secrets.spans").alias("n")).first()
    assert found.n == 200_000
