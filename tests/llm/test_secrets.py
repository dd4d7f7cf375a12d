"""The secret scan against a plain reading of its shapes, and on made-up random keys."""

from __future__ import annotations

import random
import re
import string

from platewise.llm import jobs
from platewise.llm.secrets import SHAPES, encoding, find_secrets, looks_random

# All credentials here are made up for the tests.
PATTERNS = {
    "assign": r"""(?ai:password|passwd|secret|token|api_?key)["']?[ ]*[:=][ ]*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"(AKIA[A-Z0-9]+)",
    "hex": r"([0-9a-f]+)",
}
LEAST = {"assign": 8, "access": 16, "hex": 32}


def brute(text: str | None) -> list[tuple[str, int, int]]:
    found = []
    for kind, pattern in PATTERNS.items():
        found += [(kind, *m.span()) for m in re.finditer(pattern, text or "") if len(m[1]) >= LEAST[kind]]
    return sorted(found, key=lambda x: (x[1], list(PATTERNS).index(x[0])))


TEXTS = [
    None, "", "é\U0001f600 Token = \"0123456789abcdef0123456789abcdef01\" end", "password: short", "passwd='longenough1'",
    "AKIA0123456789AB AKIA012", "secret==== api_key:=x APIKEY = a.b-c_d/e+f=", "token=token=abcdefgh", "f" * 31 + " " + "0" * 32, "toKen=abcdefgh1",
]


def test_known_shapes_equal_a_plain_search(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS * 2)), "doc_id long, text string").withColumnRenamed("doc_id", "Secrets_of")
    for row in find_secrets(docs).collect():
        assert [tuple(x) for x in row["secrets"] if x["kind"] in SHAPES] == brute(row["text"])


def test_random_strings_are_found_among_words(spark):
    rng = random.Random(7)
    words = ["".join(rng.choices(["th", "en", "er", "tion", "ing", "le"], k=9)) for _ in range(400)]
    letters = string.ascii_letters + string.digits
    keys = ["".join(rng.choices(letters, k=40)) for _ in range(60)]
    plain = ["z" * 40, string.ascii_letters, "0123456789" * 3, "some-page/of_the-site/with_words-in_it"]
    rows = [(i, f"it said {w} then {k} so") for i, (w, k) in enumerate(zip(words, keys + plain + words[64:]))]
    found = find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    caught = {r["text"][x["start"] : x["end"]] for r in found for x in r["secrets"]}
    assert len(caught & set(keys)) >= 55
    assert len(caught - set(keys)) <= 3 and not caught & set(plain)


def test_random_strings_pass_the_tests_at_the_stated_rate():
    import numpy as np

    codes = np.random.default_rng(3).integers(0, 16, (20_000, 64))
    assert 0.97 < looks_random(codes, 16).mean() < 0.995
    assert encoding("0123") is None and encoding("ab01") == 0 and encoding("zz-Z") is not None and encoding("a.b") is None


def test_job_on_every_document(spark, data_root):
    folder = f"{data_root}/sf0.001"
    texts = {r.doc_id: r.text for r in jobs.table(spark, folder, "documents").collect()}
    found = jobs.secret_documents(spark, folder).collect()
    assert sorted(r.doc_id for r in found) == sorted(texts)
    for r in found:
        spans = brute(texts[r.doc_id])
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(k == kind for k, *_ in spans) for kind in PATTERNS)
        assert [x for x in r.spans.split(",") if x and not x.startswith("random")] == [f"{k}:{a}:{b}" for k, a, b in spans]
