"""Generators for small edge-case tables. All data, including the malformed JSON, is synthetic.

Values are drawn from small pools to produce duplicate keys, conflicting records and skew toward a pool's first ID.
"""

import json
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardshelf.functions.dates import partition_values
from cardshelf.schemas import to_api_key
from cardshelf.sources.tables import TABLE_SCHEMAS

DAYS = [
    date(2021, 12, 30),
    date(2021, 12, 31),
    date(2022, 1, 2),
    date(2022, 1, 3),
    date(2022, 2, 1),
]

IDS = ["hot"] * 8 + [None, "", " ", "Hot"] + [f"c{i}" for i in range(22)]
NAMES = [
    None,
    "",
    " ",
    "Kate",
    "KATE",
    "Kate ",
    "kath",
    "Katharine",
    "Katharina",
    " Kate",
    "Séance",
    "SEANCE",
    "12 Bells",
    'Ash, the "Grey"',
    "two\nlines",
    "two\r\nlines\r",
    "back\\slash\\",
    "\\N",
    "\ufeffmark",
    "#hash",
    "100%_sure",
    "🕯" * 60,
    "￮ wide",
    "火の鳥",
    "Ærø",
    "null",
]
NUMBERS = [None, "", " ", "12", "012", "120", "1207", "-12", "26", "0", "NaN", "9" * 10]
IMAGES = [None, "", " ", "img/1", "img/2", "IMG/2", "img/3,b", "i" * 150]
LANGUAGES = ["German"] * 6 + [
    None,
    "",
    "german",
    " German ",
    "French",
    "日本語",
    "a/b=c",
    "__HIVE_DEFAULT_PARTITION__",
]
TEXTS = [
    None,
    "",
    "?!",
    "Draw a card.",
    "draw a CARD, draw two",
    "Draw a card. Then rest.",
    "Größe 12 wächst\nüber Nacht",
    "Kate draws a card",
    "rest " * 40,
    "rest " * 40 + "now",
    "one two three four five six seven",
    "one two three four five six seven eight",
    "one two three four five six seven eight nine ten",
]
COSTS = [
    None,
    0.0,
    -0.0,
    0.5,
    1.0,
    2.0,
    2.0,
    2.0000002,
    3.0,
    -1.0,
    1e6,
    1e-40,
    float("nan"),
    float("inf"),
]
LEGALITIES = [
    {"format": name, "legality": status}
    for name in ("Open", "Vault", None)
    for status in ("Legal", "Ban", None)
]
TERMS = [
    None,
    "",
    " ",
    "\u00a0",
    "k",
    "K",
    "ka",
    "kat",
    "kate",
    "kate ",
    "Kath",
    "kathe",
    "ktha",
    "xate",
    "kaate",
    "katharin",
    "katharinx",
    "séa",
    "seanse",
    "🕯",
    "🕯🕯🕯x",
    "two\n",
    "%",
    "100%",
    "12",
    " 12\n",
    "012.9",
    "+1e5",
    "-12",
    "-0",
    "0x1A",
    "0xFFFFFFFFFFFFFFFFF",
    "0b11",
    ".5",
    "Infinity",
    "1d",
    "12 b",
    "draw card",
    "REST now",
    "größe",
    "l",
    "lo",
    "lost",
    "Lost T",
    "lost w",
    "n" * 300,
]
UNSERVED_NAMES = ["Lost Tower", "Lost Well", "lost tower", "Lone Oak"]
INVALID_BODIES = [
    None,
    "",
    " ",
    "<html>",
    "null",
    "[]",
    '[{"cards":[]}]',
    '{"Cards":[]}',
    '{"cards":null}',
    '{"cards":{}}',
    '{"cards":"none"}',
    '{"cards":[{"id":"c1"}',
    '{"cards":[]} tail',
    '{"cards":[]}{"cards":[]}',
    '{"cards":[]}]',
    "{'cards':[]}",
    '{"cards":[],"more":tru}',
    '{"cards":[]},{"cards":[]}',
]
MALFORMED_LINES = [
    "\t",
    ",",
    "null",
    "[{}]",
    '{"id": "c1"',
    '{"id": "c1"},,',
    '{"id": "c1"} tail',
    "{'id': 'c1'}",
]
KEYSTROKE_GAPS = [
    timedelta(seconds=seconds)
    for seconds in (0, 0, 1, 1, 2, 5, 5, 5.000001, 1800, 1800.000001)
]


def write_tables(output_dir: Path, rows_by_table: dict[str, list[dict]]) -> str:
    """Write all tables to ``output_dir``; tables without rows are written empty. Requires an active SparkSession."""
    for name, schema in TABLE_SCHEMAS.items():
        table = pa.Table.from_pylist(
            rows_by_table.get(name, []), to_arrow_schema(StructType.fromDDL(schema))
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def generate_edge_case_rows(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every table, keyed by table name."""
    rng = random.Random(seed)
    return {
        "cards": _generate_cards(rng),
        "translations": _generate_translations(rng),
        "api_pages": _generate_responses(rng),
        "landed_lines": _generate_json_lines(rng),
        "serving_cards": [
            {
                "name": rng.choice(NAMES),
                "multiverseid": rng.choice(NUMBERS),
                "imageurl": rng.choice(IMAGES),
            }
            for _ in range(400)
        ],
        "search_terms": [
            {"term_id": term_id, "term": term}
            for term_id, term in enumerate([*TERMS, "ka"])
        ],
        "keystrokes": _generate_keystrokes(rng),
    }


def _random_list(rng: random.Random, pool: list, most: int = 3) -> list | None:
    return None if rng.random() < 0.15 else rng.choices(pool, k=rng.randint(0, most))


def _random_card(rng: random.Random) -> dict:
    return {
        "id": rng.choice(IDS),
        "name": rng.choice(NAMES + UNSERVED_NAMES),
        "cmc": rng.choice(COSTS),
        "colors": _random_list(rng, ["A", "B", "", None]),
        "types": _random_list(rng, ["Unit", "Unit", "Relic", None]),
        "subtypes": _random_list(rng, ["Owl", "Eel"]),
        "rarity": rng.choice([None, "", "Common", "Rare"]),
        "setname": rng.choice([None, "", "First", "Second"]),
        "text": rng.choice(TEXTS),
        "originaltext": rng.choice(TEXTS),
        "artist": rng.choice([None, "Ann", "Bo"]),
        "power": rng.choice([None, "2", "*", "NaN", "1e999"]),
        "multiverseid": rng.choice(NUMBERS),
        "imageurl": rng.choice(IMAGES),
        "variations": _random_list(rng, [*IDS[7:], "gone"], most=1),
        "printings": _random_list(rng, ["AAA", "BBB", "CCC", "aaa", "", None], most=5),
        "legalities": _random_list(rng, [None, *LEGALITIES], most=4),
    }


def _random_translation(rng: random.Random) -> dict:
    return {
        "name": rng.choice(NAMES),
        "text": rng.choice(TEXTS),
        "imageurl": rng.choice(IMAGES),
        "language": rng.choice(LANGUAGES),
        "multiverseid": rng.choice(NUMBERS),
    }


def _generate_cards(rng: random.Random) -> list[dict]:
    """Generate daily snapshots, each with some cards missing, duplicated or updated. One day has oversized values."""
    base_cards = [_random_card(rng) for _ in range(60)]
    rows = []
    for day in DAYS:
        for card in rng.choices(base_cards, k=70):
            update = (
                dict([rng.choice(list(_random_card(rng).items()))])
                if rng.random() < 0.15
                else {}
            )
            rows.append(card | update | partition_values(day))
    return [
        *rows,
        {"id": "hot", "name": "n" * 60 + " ", "multiverseid": "1" * 11}
        | partition_values(DAYS[2]),
    ]


def _generate_translations(rng: random.Random) -> list[dict]:
    """Generate translation snapshots that skip one day with cards and include a later day without cards."""
    base_translations = [
        _random_translation(rng) | {"cardid": rng.choice([*IDS, "gone"])}
        for _ in range(70)
    ]
    days = [DAYS[0], *DAYS[2:], date(2022, 2, 2)]
    rows = [
        row | partition_values(day)
        for day in days
        for row in rng.choices(base_translations, k=90)
    ]
    return [
        *rows,
        {"cardid": "hot", "language": "German", "imageurl": "i" * 151}
        | partition_values(DAYS[0]),
    ]


def _to_api_record(rng: random.Random, row: dict) -> dict:
    """Convert a row to an API record that may have missing, miscased or unknown keys, or numbers in string fields."""
    record = {
        to_api_key(key): value
        for key, value in row.items()
        if key != "cmc" and rng.random() < 0.9
    }
    extras = {
        "imageurl": "miscased",
        "multiverseid": 1207,
        "cmc": 3.0,
        "extra": {"deep": [1, None]},
        "foil": False,
    }
    return record | {key: value for key, value in extras.items() if rng.random() < 0.2}


def _random_page_body(rng: random.Random, extra_cards: tuple = ()) -> str:
    cards = [_to_api_record(rng, _random_card(rng)) for _ in range(rng.randint(0, 4))]
    for card in cards[1:]:
        card["foreignNames"] = _random_list(
            rng,
            [_to_api_record(rng, _random_translation(rng)) for _ in range(4)] + [{}],
            most=4,
        )
    return json.dumps(
        {"cards": [*cards, *extra_cards]},
        indent=rng.choice([None, 1]),
        ensure_ascii=False,
    )


def _generate_responses(rng: random.Random) -> list[dict]:
    """Generate API responses for two valid runs, one with an oversized name and one with invalid final responses."""
    oversized_card = {
        "id": "w",
        "name": "w" * 61,
        "foreignNames": [{"language": "German", "imageUrl": "w"}],
    }
    responses = []
    for run_date in DAYS[:3]:
        for page in (-1, 0, 2, 3, 4, 7, 9):
            prior_bodies = [
                rng.choice([*INVALID_BODIES, _random_page_body(rng)])
                for _ in range(rng.choice([0, 0, 1, 4]))
            ]
            responses += [
                (run_date, page, body)
                for body in [*prior_bodies, _random_page_body(rng, ({},))]
            ]
    responses.append((DAYS[2], 10**15, _random_page_body(rng, (oversized_card,))))
    last_bodies = rng.sample(
        [*INVALID_BODIES, *(_random_page_body(rng) for _ in range(8))],
        k=len(INVALID_BODIES) + 8,
    )
    for page, body in zip(
        rng.sample(range(1, 40), k=len(last_bodies)), last_bodies, strict=True
    ):
        responses += [(DAYS[3], page, _random_page_body(rng)), (DAYS[3], page, body)]
    rows = [
        {"request_id": request_id, "run_date": run_date, "page": page, "body": body}
        | {
            "fetched_at": datetime(2022, 1, 1, tzinfo=UTC),
            "http_status": rng.choice([200, 200, 502, None]),
        }
        for request_id, (run_date, page, body) in enumerate(responses)
    ]
    return rng.sample(rows, k=len(rows))


def _generate_json_lines(rng: random.Random) -> list[dict]:
    """Generate three days of JSON lines per record kind, with malformed lines on the last day."""
    factories = {
        "cards": lambda: _random_card(rng),
        "translations": lambda: _random_translation(rng) | {"cardid": rng.choice(IDS)},
    }
    rows = []
    for kind, factory in factories.items():
        for day in DAYS[:3]:
            lines = [
                json.dumps(_to_api_record(rng, factory()))
                + rng.choice([",", ",", "", " , "])
                for _ in range(25)
            ]
            lines += [
                lines[0],
                "",
                "  ",
                "{}",
                *(MALFORMED_LINES if day == DAYS[2] else []),
            ]
            rows += [
                {"run_date": day, "kind": kind, "line_text": line} for line in lines
            ]
    return [row | {"line_id": line_id} for line_id, row in enumerate(rows)]


def _generate_keystrokes(rng: random.Random) -> list[dict]:
    """Generate sessions starting at a refresh boundary, before midnight and before 1970, with gaps at the thresholds."""
    sessions = [
        (1, 200, datetime(2021, 12, 30, 18, 55, 59, tzinfo=UTC)),
        (2, 60, datetime(2022, 1, 2, 18, 56, tzinfo=UTC)),
        (3, 60, datetime(2022, 1, 2, 23, 59, 58, tzinfo=UTC)),
        (4, 40, datetime(1969, 12, 31, 23, 10, tzinfo=UTC)),
        (5, 40, datetime(2030, 1, 1, tzinfo=UTC)),
        (None, 40, datetime(2022, 1, 3, tzinfo=UTC)),
    ]
    rows = []
    for session_id, count, typed_at in sessions:
        for _ in range(count):
            received_at = typed_at + timedelta(
                seconds=rng.choice([-5, 1, 600, 600.000001, 90_000])
            )
            term = rng.choice(TERMS)
            rows.append(
                {
                    "session_id": session_id,
                    "typed_at": typed_at,
                    "received_at": received_at,
                    "term": term,
                }
            )
            typed_at += rng.choice(KEYSTROKE_GAPS)
    rows = [
        row | {"keystroke_id": keystroke_id}
        for keystroke_id, row in enumerate(rng.sample(rows, k=len(rows)))
    ]
    return rows + rng.choices(rows, k=80)
