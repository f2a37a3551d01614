"""Random tokens in the URL-safe alphabet."""

import base64
import random

from sensor_warehouse.llm import secrets


def test_url_safe_tokens_are_found_whole(spark):
    rng = random.Random(11)  # tokens made up for the test
    tokens = [base64.urlsafe_b64encode(rng.randbytes(24)).decode() for _ in range(60)]
    words = ["some-long-name-of-a-page-from-2024-and-on-and-on", "a_a_a_a_a_a_a_a_a_a_a_a_a_a_a_1"] * 5
    docs = spark.createDataFrame([(i, f"see {t} here") for i, t in enumerate(tokens + words)], "doc_id long, text string")
    found = {r.doc_id: [(s.start, s.end) for s in r.spans] for r in secrets.find_secrets(docs).collect()}
    assert all(found[i] in ([], [(4, 36)]) for i in range(60))
    assert sum(found[i] == [(4, 36)] for i in range(60)) >= 54
