"""Extracting records from pages must match parsing the JSON, modifying the dicts and serializing them again."""

import json
import os
import random
import subprocess
import sys
from pathlib import Path

import cardshelf
from cardshelf.operators.records import drop_nested, explode_children, extract_records
from tests.samples import german, page

# Adversarial inputs that resemble the dropped keys, at every nesting level and inside strings.
KEYS = ["foreignNames", "cardid", "id", 'x"foreignNames', 'x,"cardid', "größe", ""]
SCALARS = [
    None,
    True,
    1,
    12,
    0.5,
    10**50,
    "",
    "}",
    "é🕯\n",
    "\\",
    'a,"foreignNames":null',
    ',"cardid":1',
    "null",
]


def random_json_value(rng, depth):
    type_selector = rng.random() if depth else 0
    if type_selector < 0.5:
        return rng.choice(SCALARS)
    if type_selector < 0.7:
        return [random_json_value(rng, depth - 1) for _ in range(rng.randint(0, 2))]
    return random_json_object(rng, depth - 1)


def random_json_object(rng, depth=2):
    return {
        key: random_json_value(rng, depth)
        for key in rng.sample(KEYS, rng.randint(0, 4))
    }


def random_card(rng):
    card = random_json_object(rng)
    if "id" in card:
        card["id"] = rng.choice([None, "a", 'quote"}'])
    if "foreignNames" in card:
        card["foreignNames"] = rng.choice(
            [None, [random_json_object(rng) for _ in range(rng.randint(0, 3))]]
        )
    return card


def members(json_strings):
    """Return a canonical representation of each JSON string's key-value pairs, preserving duplicate keys."""
    return sorted(
        repr(json.loads(text, object_pairs_hook=lambda pairs: sorted(pairs, key=repr)))
        for text in json_strings
    )


def test_unicode_is_preserved_when_jvm_default_charset_is_ascii(tmp_path):
    card = {"id": "é", "name": "火" * 60, "größe": {"ø": ["🕯"]}}
    (tmp_path / "1.json").write_text(page(card | {"foreignNames": [german("ä")]}))
    service_args = [
        "--url-template",
        f"{tmp_path.as_uri()}/{{page}}.json",
        "--last-page",
        "1",
        "--concurrency",
        "1",
    ]
    target_args = [
        "--root",
        str(tmp_path),
        "--date",
        "2022-01-03",
        "--jdbc-url",
        "jdbc:derby:memory:ascii;create=true",
    ]
    environment = os.environ | {
        "LC_ALL": "C",
        "PYTHONPATH": str(Path(cardshelf.__file__).parents[1]),
    }
    command = [
        sys.executable,
        "-m",
        "cardshelf",
        "--master",
        "local[2]",
        "refresh",
        *service_args,
        *target_args,
    ]
    subprocess.run(command, cwd=tmp_path, env=environment, check=True, timeout=300)

    def read_landed_records(table_name):
        return [
            json.loads(line)
            for file in tmp_path.glob(f"{table_name}/*/*/*/part-*")
            for line in file.open("rb")
        ]

    assert read_landed_records("cards") == [card]
    assert read_landed_records("translations") == [german("ä") | {"cardid": "é"}]
