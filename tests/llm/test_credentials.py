"""Tests for secret detection. All keys, passwords, accounts and hosts here are fake."""

from __future__ import annotations

import hashlib
import random

import pytest

from footfall.llm import queries
from footfall.llm.credentials import find_secrets
from tests.llm import brute_force
from tests.llm.building import collect_by_doc_id, documents, read_texts

FAKE_AWS_ACCESS_KEY = "AKIA" + "MADEUP00" * 2
FAKE_SECRET_KEY = "Made/Up+" * 5
CREDENTIAL_PAIR_CASES = {
    "a weak part alone": (f"{FAKE_SECRET_KEY} pwd=open", []),
    "two parts that are no secret": ("user=ann host=db.example", []),
    "a secret beside a certain identifier": (
        f"{FAKE_AWS_ACCESS_KEY} {FAKE_SECRET_KEY}",
        [FAKE_AWS_ACCESS_KEY, FAKE_SECRET_KEY],
    ),
    "three weak parts": (
        "😀 user: ann\npwd='open'\nredis://db.example:6379/0",
        ["user: ann", "pwd='open", "redis://db.example:6379"],
    ),
    "an identifier beside a certain secret": (
        "token=abcdef, login=ann",
        ["token=abcdef", "login=ann"],
    ),
    "another paragraph": (
        f"{FAKE_AWS_ACCESS_KEY}\n \n{FAKE_SECRET_KEY}",
        [FAKE_AWS_ACCESS_KEY],
    ),
    "the end of the reach": (
        f"{'.' * 190}user=ann{' ' * 200}pwd=open",
        ["user=ann", "pwd=open"],
    ),
    "beyond the reach": (f"{'.' * 190}user=ann{' ' * 201}pwd=open", []),
    "overlapping parts": (f"user={'MadeUp' * 6}", []),
    "a secret that is too short": ("token=abcde, login=ann", []),
}


@pytest.fixture(scope="module")
def linked(spark):
    texts = enumerate(text for text, _ in CREDENTIAL_PAIR_CASES.values())
    secrets_by_doc_id = collect_by_doc_id(
        find_secrets(documents(spark, texts)), "secrets"
    )
    return {
        name: secrets_by_doc_id[doc_id]
        for doc_id, name in enumerate(CREDENTIAL_PAIR_CASES)
    }


@pytest.mark.parametrize("name", CREDENTIAL_PAIR_CASES)
def test_weak_matches_require_paired_credential(linked, name):
    text, expected = CREDENTIAL_PAIR_CASES[name]
    assert [text[span["start"] : span["end"]] for span in linked[name]] == expected


def test_standalone_secrets_match_brute_force(spark):
    fragments = [
        "token",
        "PassWd",
        "api_key",
        "apiKey",
        "ſecret",
        "=",
        "=",
        ": ",
        " ",
        "'",
        '"',
        "\n",
    ]
    fragments += ["AKIA", "MADEUP00", "0123456789ab", "abcde", "f", "😀", "é"]
    rng = random.Random(2)
    texts = {index: "".join(rng.choices(fragments, k=400)) for index in range(40)}
    texts |= {
        40: "token=token = abcdefg",
        41: f"{FAKE_AWS_ACCESS_KEY[:-1]} {'f' * 23} {'f' * 24} " * 3000,
    }
    actual = collect_by_doc_id(
        find_secrets(documents(spark, texts)), "filter(secrets, span -> NOT span.weak)"
    )
    for doc_id, text in texts.items():
        spans = [(span["kind"], span["start"], span["end"]) for span in actual[doc_id]]
        assert spans == brute_force.find_standalone_secrets(text)


def test_query_counts_and_hashes_standalone_secret_spans(spark, data_dir):
    def count_and_hash_spans(text):
        spans = brute_force.find_standalone_secrets(text)
        serialised = ",".join(":".join(map(str, span)) for span in spans)
        return len(spans), hashlib.sha256(serialised.encode()).hexdigest()

    actual = collect_by_doc_id(
        queries.secret_scan(spark, data_dir),
        "n_assign + n_access + n_hex",
        "base_sha256",
    )
    assert actual == {
        doc_id: count_and_hash_spans(text)
        for doc_id, text in read_texts(data_dir).items()
    }
    assert any(count for count, _ in actual.values())
