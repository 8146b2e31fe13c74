"""Credentials are found and masked; look-alikes stay.  All values are made up for the test."""

import hashlib

from pyspark.sql import functions as F

from ledgerspan.llm.secret_scan import MASK, find_candidates, label_known_formats, redact_secrets, scan_secrets


def _rows():
    rows = []
    for i in range(60):
        digest = hashlib.sha1(str(i).encode()).hexdigest()
        number = str(int(digest, 16))[:16]
        rows.append((i, f'so it was token = "{digest}" and then', "src", digest))
        rows.append((100 + i, f"the order {number} was sent", "src", None))
    return rows


def test_secrets_are_told_from_look_alikes(spark):
    docs = spark.createDataFrame(_rows(), "doc_id long, text string, source string, secret string")
    words = spark.createDataFrame([("order",), ("token",)], "word string")
    found = scan_secrets(docs, words).collect()
    assert len(found) == 120
    assert {(r.doc_id, r.value) for r in found if r.is_secret} == {(i, s) for i, _, _, s in _rows() if s}
    masked = {r.doc_id: r for r in redact_secrets(docs, words).collect()}
    for i, text, _, secret in _rows():
        assert masked[i].text == (text.replace(secret, MASK) if secret else text)


def test_odd_rows(spark):
    rows = [(1, None, None), (2, "", "s"), (None, "password=abcdef0123456789ab", "s"), (3, "plain words", "s"), (3, "plain words", "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    words = spark.createDataFrame([("plain",)], "word string")
    texts = sorted("-" if r.text is None else r.text for r in redact_secrets(docs, words).collect())
    assert texts == sorted(["-", "", f"password={MASK}", "plain words", "plain words"])
    assert scan_secrets(docs.limit(0), words).collect() == []


def test_assigned_passwords_of_any_form(spark):
    # Made up for the test.
    passwords = {
        200: ('password = "hunter2secret!"', "hunter2secret!"),
        201: ("password=Tr0ub4dor3horse", "Tr0ub4dor3horse"),
        202: ("secret: correcthorsebatterystaple", "correcthorsebatterystaple"),
        203: ("first {'pwd': 'four words\\' with  spaces'}, then", "four words\\' with  spaces"),
        204: ("?token=ab12cd34&page=2", "ab12cd34"),
        205: ("Password:  p@ss;w0rd, and so on", "p@ss;w0rd"),
    }
    rows = [r[:3] for r in _rows()] + [(i, text, "src") for i, (text, _) in passwords.items()]
    rows.append((206, "pass=abc\\Ed1 but not xabc\\Ed1x \uffff", "src"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    words = spark.createDataFrame([("order",), ("token",)], "word string")
    found = {r.doc_id: r for r in scan_secrets(docs, words).where("doc_id >= 200").collect()}
    assert {i: r.value for i, r in found.items() if r.is_secret} == {i: s for i, (_, s) in passwords.items()} | {206: "abc\\Ed1"}
    assert [(found[i].before, found[i].after) for i in (200, 201, 203, 205)] == [
        ('password = "', ""), ("password=", ""), ("first {'pwd': '", "then"), ("Password:  ", "and")
    ]
    masked = {r.doc_id: r.text for r in redact_secrets(docs, words).collect()}
    assert all(masked[i] == text.replace(secret, MASK) for i, (text, secret) in passwords.items())
    assert masked[206] == f"pass={MASK} but not xabc\\Ed1x \uffff"


def test_passwords_in_addresses(spark):
    # Made up for the test.
    addresses = [
        (300, "see postgres://svc:9f8e7d6c5b4a39281706@db.example.com/main", "9f8e7d6c5b4a39281706", 1.0),
        (301, "redis://:pa55w@rd-x1y2@cache:6379", "pa55w@rd-x1y2", 1.0),
        (302, "amqp://visitor:visitor@queue", "visitor", None),
        (303, "http://example.com:8080/9f8e7d6c5b4a39281706", "/9f8e7d6c5b4a39281706", 0.0),
    ]
    docs = spark.createDataFrame([r[:3] for r in _rows()] + [(i, text, "src") for i, text, _, _ in addresses], "doc_id long, text string, source string")
    labelled = label_known_formats(find_candidates(docs.where("doc_id >= 300"))).collect()
    assert {(r.doc_id, r.value.lstrip("8080"), r.label) for r in labelled} == {(i, value, label) for i, _, value, label in addresses}
    words = spark.createDataFrame([("order",), ("token",)], "word string")
    masked = {r.doc_id: r.text for r in redact_secrets(docs, words).collect()}
    assert [masked[i] for i in range(300, 302)] == [text.replace(value, MASK) for _, text, value, _ in addresses[:2]]
    assert masked[303] == addresses[3][1]


def test_values_of_any_length_behind_any_lead(spark):
    # Made up for the test.
    phrase = "an orchid, 7 lamps and 12 quiet rivers; " * 6 + "x9"
    user = "a-very-long-service-user-name" * 4
    secrets = {
        400: (f'password = "{phrase}"', phrase),
        401: (f"see mysql://{user}:Zx8-pq41@db/main", "Zx8-pq41"),
        402: ("pwd: q7x1", "q7x1"),
        403: ("token" + " " * 20 + "= " + " " * 20 + "k3y!pass9Word", "k3y!pass9Word"),
        404: ("password=q7x1z and later q7x1z and q7x1zz password=q7x1z", "q7x1z"),
    }
    docs = spark.createDataFrame([(i, text, "src") for i, (text, _) in secrets.items()], "doc_id long, text string, source string")
    found = find_candidates(docs).collect()
    assert {(i, s) for i, (_, s) in secrets.items()} <= {(r.doc_id, r.value) for r in found}
    # Reviewed findings, made up for the test, say what is a secret; columns of any name stay.
    words = spark.createDataFrame([("orchid",)], "word string")
    wanted = {s for _, s in secrets.values()}
    findings = find_candidates(docs).withColumn("label", F.when(F.col("value").isin(wanted), 1.0).otherwise(0.0))
    named = docs.select("*", *[F.lit(i).alias(c) for i, c in enumerate(("id", "_id", "row", "secrets", "values", "marked"))])
    masked = redact_secrets(named, words, findings)
    assert masked.columns == named.columns
    texts = {r.doc_id: r.text for r in masked.collect()}
    assert {i: texts[i] for i in range(400, 404)} == {i: secrets[i][0].replace(secrets[i][1], MASK) for i in range(400, 404)}
    assert texts[404] == f"password={MASK} and later q7x1z and q7x1zz password={MASK}"


def test_very_long_text(spark):
    """Thousands of candidates in one text, made up for the test."""
    text = " ".join(f"token={hashlib.sha1(str(i).encode()).hexdigest()} word" for i in range(5000))
    docs = spark.createDataFrame([(1, text, None)], "doc_id long, text string, source string")
    words = spark.createDataFrame([("order",)], "word string")
    assert redact_secrets(docs, words).first().text == " ".join(f"token={MASK} word" for _ in range(5000))
