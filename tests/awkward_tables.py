"""Seeded test tables with low-cardinality values, so collisions and edge cases occur often.

All patients, facilities, requests and responses are synthetic, and much of the data is
deliberately malformed.
"""

from __future__ import annotations

import json
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from random import Random

from tests.building import HOME_FACILITY_CODE, TODAY
from visitflow.reports import REPEAT_COUNT, VISIT_TYPE_COUNTS
from visitflow.sources.schemas import SCHEMAS

FACILITIES = [
    None,
    "",
    HOME_FACILITY_CODE,
    "10001",
    "10001",
    "10002",
    "10003",
    " ",
    "42",
    "ก๑",
]
LOCAL_CODES = [None, "", "01", "02", "02", "03", "05", "05", "06", "07", "5", "05 "]
DRUGS = ["A", "A1", "B", "b", "C|D:1.0000", "ยา", ""]
CHRONIC_CODES = ["I10", "I10", "I159", "E119", "E1490"]
NEAR_MISS_CODES = [
    "i10",
    "I10 ",
    " e11.9",
    "I10\n",
    "I16",
    "E11901",
    "I10, J00",
    "",
    ".",
    None,
]
VISIT_GAP_DAYS = [0, 1, 13, 14, 19, 20, 20, 21, 27, 28, 30, 30, 60, 61, 100, 101, 180]
QUANTITIES = [None, *map(Decimal, ["30", "30", "10", "0", "-0.5", "0.0001", "1000"])]
BOUNDARY_TIMES = [
    time(0),
    time(7, 30),
    time(7, 30, 0, 1),
    time(16),
    time(16, 0, 0, 1),
    time(23, 59, 59),
]
TEXT_COUNTS = [
    None,
    "",
    "0",
    "7",
    "007",
    " 12 ",
    "2.9",
    "-0.5",
    "-3",
    "999999999999.99",
]
INVALID_TEXT_COUNTS = [
    " ",
    "+1",
    "2.",
    ".5",
    "1e3",
    "1,000",
    "๓",
    "7\n",
    "1000000000000",
]
JSON_COUNTS = [
    "0",
    "1",
    "1",
    "2",
    "2",
    "3",
    "null",
    "2.9",
    "-0.5",
    "1e2",
    "999999999999",
]
BAD_JSON_COUNTS = [
    '"3"',
    '""',
    "true",
    "[1]",
    "{}",
    "1000000000000",
    "-1e12",
    "1" + "0" * 25,
]
BAD_JSON_KEYS = [
    "null",
    '""',
    '" "',
    "10001",
    '["10001"]',
    '"2026-02-30"',
    '"2026-4-1"',
    "false",
]
BAD_BODIES = [
    None,
    "",
    " ",
    "[]",
    "null",
    "7",
    '"x"',
    "[[]]",
    "[1]",
    "{}",
    "{'a': 1}",
    "[NaN]",
]
RESPONSE_BODIES = [
    None,
    "",
    " ",
    "null",
    "<html>busy</html>",
    '{"code": 200, "status": "success", "data": {"affectedRows": 2, "recordsProcessed": 1}}',
    '{"code": "200", "status": "error", "message": "a \\"b\\" \\u0e01", "data": null}',
    '{"code": 2.0, "Status": "error", "message": 5, "data": {"affectedRows": 9223372036854775808}}',
    '{"status": ["error"], "data": [{"affectedRows": 1}]}',
    '[{"code": 200, "status": "error"}]',
    '{"code": 200} trailing',
    '{"code": 200, "status": "succ',
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    tables = _generate_clinical_tables(rng)
    tables["ovst_edits"] = _generate_edits(rng, visits=len(tables["ovst"]))
    tables["post_receipts"] = _generate_receipts(rng)
    for name, rows in tables.items():
        with_ids = [
            {next(iter(SCHEMAS[name])): n, **row} for n, row in enumerate(rows, 1)
        ]
        with_duplicates = with_ids + rng.choices(with_ids, k=len(rows) // 25)
        tables[name] = rng.sample(with_duplicates, len(with_duplicates))
    api_tables = {
        "report_rows": _generate_report_rows(rng),
        "api_requests": _generate_requests(rng),
    }
    return tables | api_tables | _build_lookup_tables()


def _choose_default_or_rare(
    rng: Random, default, rare_values: list, rare_probability: float = 0.1
):
    return rng.choice(rare_values) if rng.random() < rare_probability else default


def _random_timestamp(rng: Random, day: date, day_offsets=(0,)) -> datetime:
    return datetime.combine(
        day + timedelta(rng.choice(day_offsets)), rng.choice(BOUNDARY_TIMES)
    )


def _generate_clinical_tables(rng: Random) -> dict[str, list[dict]]:
    tables = {"ovst": [], "opitemrece": [], "ovstdiag": [], "doctor_operation": []}
    visit_numbers = [None, ""]
    for hn in [None, "", *["walk-in"] * 25, *(f"P{i}" for i in range(90))]:
        regimen = {drug: rng.choice(QUANTITIES) for drug in rng.sample(DRUGS, 2)}
        diagnosis_codes = [
            rng.choice(CHRONIC_CODES),
            *rng.sample(["J00", "E785"], rng.randrange(2)),
        ]
        facility = rng.choice(FACILITIES)
        day = TODAY - timedelta(rng.randint(-2, 17))
        for _ in range(rng.randint(1, 7)):
            reused_numbers = [
                None,
                visit_numbers[-1],
                visit_numbers[-1],
                rng.choice(visit_numbers),
            ]
            visit_numbers.append(
                _choose_default_or_rare(
                    rng, f"V{rng.randrange(10**6)}", reused_numbers, 0.2
                )
            )
            visit = {"hcode": facility, "hn": hn, "vn": visit_numbers[-1]}
            _add_visit_rows(rng, tables, visit, day, regimen, diagnosis_codes)
            day -= timedelta(rng.choice(VISIT_GAP_DAYS))
    return tables


def _add_visit_rows(
    rng: Random,
    tables: dict,
    visit: dict,
    day: date,
    regimen: dict,
    diagnosis_codes: list,
) -> None:
    def add_row(table: str, **values) -> None:
        loaded_at = _random_timestamp(rng, day, (0,) * 12 + (-1, 1, 1, 2, 14, 15, 25))
        hcode = _choose_default_or_rare(rng, visit["hcode"], FACILITIES, 0.04)
        tables[table].append(
            {**visit, "hcode": hcode, "loaded_at": loaded_at, **values}
        )

    for _ in range(rng.choice([0, 1, 1, 1, 1, 2])):
        visited_at = _choose_default_or_rare(
            rng, _random_timestamp(rng, day), [None, datetime(2569, 5, 1)], 0.05
        )
        add_row("ovst", vstdate=visited_at, ovstist=rng.choice(LOCAL_CODES))
    for billing_date in _choose_default_or_rare(
        rng, [day], [[None], [day, day + timedelta(1)]], 0.2
    ):
        for drug, default_qty in [
            *regimen.items(),
            (rng.choice(["fee", "A ", None]), Decimal(1)),
        ]:
            qty = _choose_default_or_rare(rng, default_qty, QUANTITIES)
            for line_qty in _choose_default_or_rare(
                rng, [qty], [[qty, None], [qty, Decimal(5), Decimal(-5)], []]
            ):
                price = rng.choice([None, Decimal("0.25"), Decimal(100)])
                add_row(
                    "opitemrece",
                    vstdate=billing_date,
                    icode=drug,
                    qty=line_qty,
                    unitprice=price,
                )
    for code in _choose_default_or_rare(
        rng, diagnosis_codes, [[], diagnosis_codes * 2, diagnosis_codes[1:]], 0.15
    ):
        add_row(
            "ovstdiag",
            icd10=_choose_default_or_rare(
                rng, code, [code.lower(), f"{code}.", *NEAR_MISS_CODES]
            ),
        )
    for _ in range(_choose_default_or_rare(rng, 0, [1, 2])):
        add_row("doctor_operation")


def _generate_edits(rng: Random, visits: int) -> list[dict]:
    return [
        {
            "visit_id": rng.randrange(1, visits + 40, 4),
            "edit_kind": rng.choice(["update", "update", "delete", "DELETE"]),
            "hcode": rng.choice(FACILITIES),
            "vstdate": _choose_default_or_rare(
                rng, _random_timestamp(rng, TODAY, (-41, -40, -3, -1, 0, 1)), [None]
            ),
            "ovstist": rng.choice(LOCAL_CODES),
            "edited_at": datetime(2026, 4, rng.randint(28, 30)),
            "loaded_at": _random_timestamp(rng, TODAY, (-2, -1, 0, 1)),
        }
        for _ in range(200)
    ]


def _generate_receipts(rng: Random) -> list[dict]:
    offsets = [timedelta(hours=hours) for hours in (0, 0, 0, 0.5, 1, 18)]
    return [
        {
            "sender_id": rng.choice([1, 1, 1, 2, 3]),
            "hoscode": rng.choice([None, HOME_FACILITY_CODE, "10001"]),
            "report_name": rng.choice(["visit_type", "visit_type", "remed", "Remed"]),
            "sent_at": _random_timestamp(rng, TODAY, range(-15, 2))
            + rng.choice(offsets),
            "status_code": rng.choice([None, 199, 200, 200, 299, 300, 500]),
            "response_body": rng.choice(RESPONSE_BODIES),
        }
        for _ in range(500)
    ]


def _generate_report_rows(rng: Random) -> list[dict]:
    return [
        {
            "row_id": row_id,
            "batch_id": rng.randrange(-3, 60),
            "hoscode": _choose_default_or_rare(
                rng,
                rng.choice([HOME_FACILITY_CODE, " ", 'a"b\\\n/ก']),
                [None, ""],
                0.02,
            ),
            "visit_date": _choose_default_or_rare(
                rng,
                rng.choice(["2026-03-31", "2026-04-01", "1/4", "2000000"]),
                [""],
                0.02,
            ),
            "remark": "made up",
        }
        | {
            name: _choose_default_or_rare(
                rng, rng.choice(TEXT_COUNTS), INVALID_TEXT_COUNTS, 0.03
            )
            for name in VISIT_TYPE_COUNTS
        }
        for row_id in rng.sample(range(-10_000, 10_000), 250)
    ]


def _generate_json_record(rng: Random) -> str:
    day = TODAY - timedelta(rng.choice([-1, 40, 41, *range(20)]))
    fields = {
        "hoscode": _choose_default_or_rare(
            rng, json.dumps(rng.choice(FACILITIES[2:6])), BAD_JSON_KEYS, 0.05
        ),
        "visit_date": _choose_default_or_rare(rng, f'"{day}"', BAD_JSON_KEYS, 0.05),
        "note": '{"hoscode": "}, {"}',
    }
    for name in rng.sample([*VISIT_TYPE_COUNTS, REPEAT_COUNT], 3):
        fields[name] = _choose_default_or_rare(
            rng, rng.choice(JSON_COUNTS), BAD_JSON_COUNTS, 0.05
        )
    serialized_fields = (
        f'"{_choose_default_or_rare(rng, k, [k.upper()], 0.01)}": {v}'
        for k, v in fields.items()
    )
    return "{" + ", ".join(serialized_fields) + "}"


def _generate_requests(rng: Random) -> list[dict]:
    def generate_body() -> str | None:
        records = ", ".join(
            _generate_json_record(rng) for _ in range(rng.randint(1, 6))
        )
        body = _choose_default_or_rare(
            rng, f"[{records}]", [f" \n{_generate_json_record(rng)}\n"], 0.2
        )
        malformed_bodies = [
            body[:-2],
            f"{body} x",
            f"{body},{body}",
            f"[{records},]",
            f"[{records}, 1]",
        ]
        return _choose_default_or_rare(rng, body, BAD_BODIES + malformed_bodies, 0.2)

    return [
        {
            "request_id": request_id,
            "report_name": rng.choice(["visit_type", "visit_type", "remed", "trial"]),
            "received_at": _random_timestamp(rng, TODAY, (-5, -1, 0)),
            "request_body": generate_body(),
        }
        for request_id in rng.sample(range(1000), 400)
    ]


def _build_lookup_tables() -> dict[str, list[dict]]:
    code_mappings = [
        ("01", "1"),
        ("02", "2"),
        ("03", "3"),
        ("03", "3"),
        ("05", "5"),
        ("06", "5"),
    ]
    code_mappings += [("06", "2"), ("07", None), ("", "5 "), (None, "2")]
    hospital_rows = [
        (HOME_FACILITY_CODE, "hospital", "P1", "D1", HOME_FACILITY_CODE),
        ("10001", "post", "P1", "D1", "10002"),
        ("10002", "post", "P1", None, "10003"),
        ("10003", None, None, None, "10001"),
        ("10004", None, "P2", "D1", "10003"),
        ("10005", "post", "P2", "D1", "gone"),
        ("10006", "clinic", None, "D2", None),
    ]
    columns = ("hospcode", "hosptype", "province", "district", "parent_hospcode")
    return {
        "ovstist": [
            {"ovstist": local, "export_code": export} for local, export in code_mappings
        ],
        "drugitems": [{"icode": icode} for icode in [*DRUGS, "A", "unused", None]],
        "opdconfig": [
            {"hospitalcode": code} for code in ["99999", HOME_FACILITY_CODE, None]
        ],
        "hospital": [dict(zip(columns, row)) for row in hospital_rows],
    }
