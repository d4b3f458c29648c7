import random
import re
import string

from pyspark.sql import functions as F

from glint.llm import secrets
from glint.llm.secrets import RandomStringModel, find_secrets, label_strings, mask_secrets, train_random_string_model

HEX = "0123456789abcdef" * 2
# All credentials below are made up for the test.
TEXTS = {
    0: (None, []),
    1: ("", []),
    2: (f'é Token = "{HEX}z" {HEX[:31]} {HEX}', [("assign", 2, 44), ("hex", 11, 43), ("hex", 78, 110)]),
    3: ("token=token:abcdefgh", []),
    4: ("PASSWD='12345678 api_key:  x.y-z=/+ apikey==1234567", [("assign", 0, 16), ("assign", 17, 35), ("assign", 36, 51)]),
    5: ("AKIAABCDEFGH1234 AKIA123 xAKIAABCDEFGH12345", [("access", 0, 16), ("access", 26, 43)]),
    6: ("ſecret=abcdefgh toKen=abcdefgh", []),
}


def test_fixed_formats(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, (t, _) in TEXTS.items()], "doc_id long, text string, secrets string")
    rows = find_secrets(docs, RandomStringModel([], [])).collect()
    assert {r.doc_id: [tuple(s) for s in r.secrets] for r in rows} == {i: found for i, (_, found) in TEXTS.items()}


def test_model_tells_random_strings_from_identifiers(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    pick = random.Random(1)
    letters = string.ascii_letters + string.digits
    made = ["".join(pick.choices(letters, k=pick.randint(20, 44))) for _ in range(600)]
    samples = label_strings(docs).union(spark.createDataFrame([(m, True) for m in made[:300]], "value string, secret boolean"))
    model = train_random_string_model(samples)
    words = {w for r in docs.where("lang = 'en'").select("text").collect() for w in re.findall("[A-Za-z]{4,}", r.text)}
    names = [f"{a}_{b}_{pick.randint(1, 99)}" for a, b in zip(sorted(words), sorted(words)[::-1])]
    assert sum(model.score(m) >= secrets.MIN_RATIO for m in made[300:]) >= 0.95 * 300
    assert sum(model.score(n) >= secrets.MIN_RATIO for n in names) <= 0.02 * len(names)


def test_short_random_tokens_are_found_and_words_are_not(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    model = train_random_string_model(label_strings(docs))
    pick = random.Random(2)
    letters = string.ascii_letters + string.digits
    for length, share in ((8, 0.7), (10, 0.85), (14, 0.95), (20, 0.99)):
        made = ["".join(pick.choices(letters, k=length)) for _ in range(400)]
        assert sum(map(model.is_random, made)) >= share * 400
    words = [w for r in docs.collect() for w in secrets.CANDIDATE.findall(r.text or "") if not re.search("[0-9]", w)]
    assert len(words) > 10_000 and sum(map(model.is_random, words)) <= 0.001 * len(words)


def test_texts_with_very_many_secrets(spark):
    # Made-up credentials, 50,000 in one text.
    text = " ".join(f"token={n:08d} x" for n in range(50_000))
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert find_secrets(docs, RandomStringModel([], [])).select(F.size("secrets")).first()[0] == 50_000
    assert mask_secrets(spark, docs, "").first().text == " ".join(["[secret] x"] * 50_000)


def test_masked_texts_hold_no_secret(spark):
    docs = spark.createDataFrame([(i, t, 1) for i, (t, _) in TEXTS.items()] * 2, "doc_id long, text string, n int")
    masked = mask_secrets(spark, docs, "")
    assert masked.columns == docs.columns and masked.count() == docs.count()
    assert masked.where(F.col("text").contains(HEX)).count() == 0
    assert masked.where("doc_id = 2").first().text == 'é [secret]" [secret] [secret]'
    assert masked.where("doc_id = 0").first().text is None
    assert mask_secrets(spark, docs.limit(0), "").count() == 0
