"""A small hospital dataset covering edge cases.

All names, ids and registry responses are synthetic, including the malformed ones.
"""

from __future__ import annotations

import json
import math
import random
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from staffcast.functions.periods import Calendar
from staffcast.plans.intake.productivity import COUNTERS
from staffcast.sources.tables import SCHEMAS

MONTHS = Calendar(201611, 201912).periods
FIRST_NPI = 1_000_000_000

# Maps each department to its providers and their reporting months.
_DEPARTMENT_STAFF = {
    "Hot": (range(0, 9), MONTHS),
    "hot": ([9], MONTHS),
    "": ([10, 11], MONTHS[::3]),
    ' Padded, "quoted"\r\n\\ ': ([12, 0], MONTHS[8:30]),
    "Café": ([13, 14], MONTHS),
    "Cafe\u0301": ([15], [201806]),
    "\U0001f3e5 late": ([16, 17], MONTHS[28:]),
    "Extra": ([18], MONTHS),
    "Excluded": ([19], MONTHS),
    "Never asks": ([20], MONTHS),
    None: ([21], MONTHS[:4]),
    "Bad months": ([22], [0, 2018, 201713, 201800, 20180301, -201801, None]),
}
_EDGE_CASE_COUNTERS = [
    *(
        None,
        "",
        " ",
        "n/a",
        "1,200",
        "NaN",
        "inf",
        "1e999",
        "1d",
        "0x1p3",
        "1_000",
        "\u0661",
        ".",
    ),
    *(" 12 ", "\t7\n", "1.20e+02", "-3", "+4", ".5", "5.", "0", "-0"),
]
_EDGE_CASE_AMOUNTS = [None, math.nan, math.inf, -math.inf, -0.0, -17.5, 90_000.0]
_PROVIDER_TYPES = [
    *["Physician"] * 3,
    *["physician"] * 2,
    *["it's a.`b`\\"] * 2,
    None,
    None,
    "",
]
_PROVIDER_NAMES = [
    "Doe, Jo",
    'Roe, "Al"',
    " spaced ",
    "two\nlines",
    "cr\rlf\r\n",
    "#x",
    "\\",
    '"',
    "",
    None,
]
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_input_table(data_dir: Path, name: str, rows: list[dict]) -> None:
    """Write rows as an input table, filling missing columns with nulls."""
    columns = [column.split() for column in SCHEMAS[name].split(",")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")


def write_edge_case_tables(data_dir: Path) -> None:
    rng = random.Random(7)
    list_entries = [("Extra", "extra"), ("Hot", "extra"), ("Idle extra", "extra")]
    list_entries += [
        ("Excluded", "extra"),
        ("Excluded", "excluded"),
        ("Unheard of", "excluded"),
    ]
    tables = {
        "provider_productivity": _make_productivity_rows(rng),
        "hiring_requests": _make_request_rows(rng),
        "registry_responses": _make_response_rows(),
        "registry_cache_lines": _make_cache_line_rows(),
        "department_lists": [
            {"dept": dept, "list_name": name} for dept, name in list_entries
        ],
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        write_input_table(data_dir, name, rows)


def _make_productivity_rows(rng: random.Random) -> list[dict]:
    def sample_counter() -> str | None:
        return (
            rng.choice(_EDGE_CASE_COUNTERS)
            if rng.random() < 0.3
            else str(rng.randrange(200))
        )

    def sample_amount() -> float | None:
        return (
            rng.choice(_EDGE_CASE_AMOUNTS)
            if rng.random() < 0.1
            else rng.randrange(40_000) / 100
        )

    edge_case_npis = {1: None, 2: 0, 3: 99_999_999, 4: 9_999_999_999, 5: 9_999_999_999}
    rows = [
        {
            "provider_number": None if provider == 6 else provider,
            "post_pd": month,
            "dept_name": dept,
            "provider_npi": edge_case_npis.get(provider, FIRST_NPI + provider),
            "provider_name": rng.choice(_PROVIDER_NAMES),
            "gender": rng.choice(["M", "F", "m", "M ", None]),
            "provider_type": (
                "New in 2019" if provider == 16 else rng.choice(_PROVIDER_TYPES)
            ),
            "provider_specialty": rng.choice(["Eyes", "Ears", None]),
            "provider_clinical_fte": (
                0.1 if provider == 9 else rng.choice([0.3, 0.8, 1.0, None])
            ),
            "wrvus": sample_amount(),
            "uhcwrvus": None if provider in (13, 14) else float(rng.randrange(300)),
            **{name: sample_counter() for name in COUNTERS},
            "loaded_at": rng.choice([None, datetime(2019, 3, 31, 2, 30, 1, 123456)]),
        }
        for dept, (providers, months) in _DEPARTMENT_STAFF.items()
        for provider in providers
        for month in months
    ]
    return rows + rows[::17] + [rows[20]] * 30


def _make_request_rows(rng: random.Random) -> list[dict]:
    requesting_depts = [
        *(dept for dept in _DEPARTMENT_STAFF if dept not in ("Extra", "Never asks")),
        "No productivity",
    ]
    requests = [
        (dept, datetime(month // 100, month % 100, rng.randint(1, 2)))
        for dept in requesting_depts
        for month in MONTHS * 2
        if rng.random() < 0.2
    ]
    requests += [("hot", None), ("Undated", None), ("Long ago", datetime(1970, 1, 1))]
    requests += [
        ("hot", datetime(2018, 12, 31, 23, 59, 59, 999_999)),
        ("", datetime(2099, 12, 31)),
    ]
    rows = [
        {
            "request_id": index % 150,
            "date_created": created_at,
            "dept": dept,
            "replacement": rng.choice(["Yes", "", None]),
        }
        for index, (dept, created_at) in enumerate(requests)
    ]
    return rows + rows[::5]


def _make_response_rows() -> list[dict]:
    def make_body(provider: int, count: int = 1, **overrides) -> str:
        result = {
            "number": FIRST_NPI + provider,
            "basic": {"enumeration_date": "2010-01-31", "sole_proprietor": "YES"},
            "taxonomies": [{"desc": 'A, "b"\né', "primary": provider % 2 == 0}, {}],
        }
        return json.dumps(
            {"result_count": count, "results": [result | overrides] * max(count, 1)}
        )

    invalid_fields = {
        "enumeration_date": "2019-02-30",
        "last_updated": "2019-1-1",
        "sole_proprietor": "",
    }
    # Each entry is (requested provider, day fetched, response body).
    responses = [
        *(
            (0, 1, make_body(0, taxonomies=[])),
            (0, 2, make_body(0)),
            (0, 3, make_body(0)[:-1]),
        ),
        *((7, 1, make_body(7)), (7, 1, make_body(7, basic={"sole_proprietor": "yes"}))),
        *(
            (8, 1, make_body(9)),
            (10, 1, make_body(10, 2, basic=invalid_fields)),
            (11, 1, make_body(11, 0)),
        ),
        *((12, 1, None), (12, 2, ""), (12, 3, "<html>"), (12, 4, '{"Errors": [{}]}')),
        *(
            (13, 1, make_body(13) + " x"),
            (13, 2, make_body(13).replace('"', "'")),
            (13, 3, "[1]"),
        ),
        *(
            (14, 1, make_body(14, number=1.5)),
            (15, 1, make_body(15, basic=None, taxonomies=None)),
        ),
        *(
            (16, 1, '{"result_count": 0, "results": []}'),
            (500, 9, make_body(0, basic={})),
        ),
        *(
            (18, 1, make_body(18).replace(', "', ',\n"', 1)),
            (99_999_999 - FIRST_NPI, 1, make_body(17)),
        ),
    ]
    return [
        {
            "response_id": response_id,
            "requested_npi": FIRST_NPI + provider,
            "fetched_at": datetime(2019, 1, day),
            "body": body,
        }
        for response_id, (provider, day, body) in enumerate(responses)
    ]


def _make_cache_line_rows() -> list[dict]:
    header = "npi,enumeration_date,last_updated,sole_proprietor,specialty_desc,primary"
    valid_lines = [
        '1000000000,2010-01-01,,NO," a, ""b"" ",TRUE',
        '"5","","2012-02-29","", x ,false',
        "6,,,,,",
        '7,,,,"' + 'long ""text"", ' * 5000 + '",',
    ]
    invalid_lines = [
        *(
            "",
            "8,,,,",
            "8,,,,,,",
            '8,,,,"open,true',
            '8,,,,"a"b,true',
            " 8,,,,,",
            "-8,,,,,",
        ),
        *(
            ",,,,,",
            "1" * 19 + ",,,,,",
            "8,2011-02-29,,,,",
            "8,,2011-1-1,,,",
            "8,,,,,yes",
            header,
        ),
    ]
    files = {
        "a.csv": [header, *valid_lines, *invalid_lines],
        "b.csv": [header, "6,,,old,,", "6,,,new,,"],
    }
    return [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]
