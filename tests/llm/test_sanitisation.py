"""All names, addresses and numbers in these tests are synthetic."""

import random
import re
from hashlib import sha256
from math import log

from pyspark.sql.functions import col

from rental_lake.llm import queries
from rental_lake.llm.identifiers import find_identifiers
from tests.llm.corpus import documents, read_sample_table
from tests.support import collect_tuples


def digits(value):
    return [int(character) for character in value if character.isdigit()]


def is_card(value):
    products = (
        digit << position % 2 for position, digit in enumerate(reversed(digits(value)))
    )
    return (
        14 <= len(digits(value)) <= 19
        and sum(sum(divmod(p, 10)) for p in products) % 10 == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 10 <= len(digits(value)) <= 15),
}


def expected_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_identifiers_match_reference_patterns(spark):
    rng = random.Random(1)
    fragments = [
        *"a@.+- ()_%😀\n",
        "b.cc",
        "x@y.z",
        "1",
        "255",
        "0256",
        "10.0.0",
        "+1 555",
        "4111 1111",
    ]
    fragments += ["4242424242424242", "0100-199", "٣"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(3000)]
    result = documents(spark, texts).select(
        "doc_id", find_identifiers(col("text")).alias("found")
    )
    detected_kinds = set()
    for doc_id, spans in collect_tuples(result):
        assert [(s["kind"], s["start"], s["end"]) for s in spans] == expected_spans(
            texts[doc_id]
        )
        detected_kinds.update(span["kind"] for span in spans)
    assert detected_kinds == set(REFERENCE_RULES)
