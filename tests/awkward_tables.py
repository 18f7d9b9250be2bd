"""Small edge-case input tables with nulls, ties, duplicates, orphaned keys and boundary values.

All data is synthetic, including the names, addresses and deliberately malformed text.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tallyhouse.plans.service.protocol import (
    CREATED_KEYS,
    DIETICIAN_REQUIRED,
    PATIENT_BODY,
)


def _parse_decimals(text: str) -> list[Decimal | None]:
    return [None, *map(Decimal, text.split())]


NAMES = [
    None,
    "",
    " ",
    "Ann",
    "ann",
    " Ann Lee",
    "A  B",
    "Ann Lee Ray",
    "Žofia 🙂",
    "ｱ",
    "🙂",
]
LONG_NAMES = ["x" * 20, "x" * 21, "é" * 31, "🙂" * 50, "A" * 51]
COUNTRIES = [
    None,
    "",
    "USA",
    "USA",
    "usa",
    "France",
    "France",
    "France ",
    "Germany",
    "Spain",
]
TITLES = [
    None,
    "",
    "Owner",
    "owner",
    "Sales Representative",
    "Sales Representative",
    "T" * 51,
]
FLAGS = [None, 0, 0, 0, 1, 1, 2]
PRICES = _parse_decimals(
    "0 -0.05 0.05 10.10 15 19.99 20 30 30.01 45.45 45.46 50 100 100.01 99999999.99"
)
LEVELS = _parse_decimals("0 -4 -1.9 -2 5 49.9 50 100 9999.9")
CUSTOMER_CODES = [
    "AAAAA",
    "BBBBB",
    "CCCCC",
    "aaaaa",
    "AB",
    "AB   ",
    "TOOLONG",
    "",
    "🙂🙂🙂🙂🙂",
]
DATES = [None, date(1, 1, 1), date(2013, 1, 1), date(2013, 12, 31), date(2014, 3, 31)]
DATES += [
    date(2014, 4, 1),
    date(2015, 1, 1),
    date(2015, 1, 3),
    date(2015, 1, 4),
    date(2015, 12, 31),
]
DATE_STRINGS = ["2016-07-01"] * 40 + [
    None,
    "",
    "  ",
    " 2016-02-29 ",
    "0001-01-01",
    "1582-10-10",
]
DATE_STRINGS += [
    "2015-02-29",
    "0000-01-01",
    "2016-7-1",
    "2016-07-01\n",
    "2016-07-01 10:00",
]
AMOUNT_STRINGS = ["1.5"] * 9 + [
    None,
    "",
    " 007 ",
    "-0.005",
    "1.005",
    "99999999.994",
    "99999999.995",
]
AMOUNT_STRINGS += [
    "-100000000",
    "9" * 45,
    "0." + "4" * 45,
    "1e3",
    "1.",
    ".5",
    "+1",
    "5\n",
    "٥",
]
FIELD_VALUES = ["ok"] * 60 + [
    None,
    "",
    " \t",
    "\xa0",
    "\u2003\u3000",
    "\r\n",
    "0",
    'a,"b"\\\nc',
]
EMAILS = ["a@b.example"] * 6 + [None, "", ".@", "a@b", "a.b", "a＠b.example"]
STATUSES = (
    ["201"] * 4 + ["400"] * 4 + [None, "", " 201", "201.0", "tbd", "-201", "0000000201"]
)
PATIENT = dict.fromkeys(CREATED_KEYS["create_patient"])
JSON_DOCUMENTS = [
    None,
    "",
    "null",
    "7",
    "{}",
    "<html>",
    '{"id": 1',
    "{'name': 'x'}",
    '[{"id": 1}]',
]
JSON_DOCUMENTS += [
    '{"id": 1} x',
    ' {"name": "a\\"b\\u00e9"}\n',
    '{"name": 12}',
    '{"name": null}',
]
BODIES = JSON_DOCUMENTS + [
    json.dumps(body)
    for body in [
        *(
            {"id": value}
            for value in (1, 1, 1, 1, 2, 0, -3, "1", "0", "", None, 1.5, True)
        ),
        {"id": 1, "Email": "", "email": "low@b.example"},
        {"id": 2, "Email": "é@b.example", "email": "low@b.example"},
        {"id": 3, "Email": 5},
        {"data": {"id": 1, "message": "nested"}},
        {"message": "Name is BAD"},
        {"message": "", "error": " ", "errorMessage": "bad"},
        {"message": 5, "error": None, "errorMessage": "name is bad"},
        PATIENT,
        PATIENT | {"patientId": 4},
        {key.lower(): 1 for key in PATIENT},
    ]
]
VITALS = JSON_DOCUMENTS[:6] + [
    '{"Weight": 70.5, "Height": 1.7e2, "SP": 120}',
    '{"DP": "80", "SP": -1}',
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, honoring only the guarantees on keys and duplicates."""
    rng = random.Random(seed)
    timestamps = [
        datetime(2016, 7, 31, 23) + timedelta(hours=n * n) for n in range(0, 40, 3)
    ]
    timestamps.append(timestamps[0] + timedelta(microseconds=1))

    def generate_rows(key: str, ids, **domains) -> list[dict]:
        return [
            {key: i} | {name: rng.choice(pool) for name, pool in domains.items()}
            for i in ids
        ]

    def add_duplicates(rows: list[dict]) -> list[dict]:
        rows = rows + rng.sample(rows, len(rows) // 5) + [rng.choice(rows)] * 30
        return rng.sample(rows, len(rows))

    category_ids = [None, 1, 1, 2, 3, 3, 4, 101, 999, 1001]
    product_ids = [*range(-1, 70), *[2] * 25]
    employee_ids = [None, *range(45), *[5] * 15]
    customer_ids = [None, "NONE", *CUSTOMER_CODES]
    shipper_ids = [None, 1, 101, 101, 102, 999]
    order_ids = [10248 + n * n * n for n in range(120)]
    lookup_kinds = {
        1: "category",
        2: "category",
        3: "category",
        4: "category",
        5: "category",
    }
    lookup_kinds |= {
        101: "shipper",
        102: "shipper",
        103: "shipper",
        201: "region",
        202: "region",
    }
    product_columns = {
        "product_name": NAMES + LONG_NAMES,
        "quantity_per_unit": NAMES + LONG_NAMES,
        "unit_price": PRICES,
        "discontinued": FLAGS,
        "category_id": category_ids,
    }
    record_fields = dict.fromkeys(
        [*DIETICIAN_REQUIRED, *PATIENT_BODY.values()], FIELD_VALUES
    )
    return {
        "lookups": [
            {
                "lookup_id": i,
                "kind": kind,
                "name": "Beverages" if i == 1 else rng.choice(NAMES),
            }
            for i, kind in lookup_kinds.items()
        ]
        + generate_rows(
            "lookup_id",
            range(301, 311),
            kind=["territory"],
            name=NAMES,
            territory_id=[None, "00001", "00002", "1"],
            region_id=[None, 201, 202, 101],
        ),
        "products": generate_rows(
            "product_id",
            range(50),
            units_in_stock=[None, -1, 0, 9, 10, 20],
            **product_columns,
        ),
        "product_updates": add_duplicates(
            generate_rows(
                "update_id",
                range(260),
                staged_at=timestamps,
                product_id=[None, None, *product_ids],
                **product_columns,
            )
        ),
        "trade_customers": generate_rows(
            "customer_id",
            [*CUSTOMER_CODES, *(f"ID{n:03d}" for n in range(20))],
            company_name=NAMES + LONG_NAMES,
            contact_name=NAMES,
            contact_title=TITLES,
            city=NAMES + LONG_NAMES,
            country=COUNTRIES,
        ),
        "employees": generate_rows(
            "employee_id",
            range(40),
            first_name=NAMES,
            last_name=NAMES,
            title=TITLES,
            city=NAMES + LONG_NAMES,
            country=COUNTRIES + LONG_NAMES[:2],
            reports_to=[None] * 4 + list(range(43)),
            territory_ids=[
                None,
                [],
                [None],
                ["00001", "00001"],
                ["00002", " 00002", "1", "9"],
            ],
        ),
        "trade_orders": generate_rows(
            "order_id",
            order_ids,
            customer_id=customer_ids,
            employee_id=employee_ids,
            order_date=DATES,
            required_date=DATES,
            shipped_date=DATES,
            ship_via=shipper_ids,
            freight=PRICES,
            ship_region=NAMES + LONG_NAMES,
            ship_country=COUNTRIES,
        ),
        "order_details": add_duplicates(
            generate_rows(
                "order_id",
                rng.choices([7, *order_ids[:100], *order_ids[:1] * 40], k=300),
                product_id=product_ids[10:],
                unit_price=PRICES,
                quantity=[None, -2, 0, 1, 30],
                discount=_parse_decimals("0 0 -0.1 0.05 0.25"),
            )
        ),
        "order_feed": add_duplicates(
            generate_rows(
                "feed_id",
                range(300),
                received_at=timestamps,
                order_id=[None] * 6 + [5, 10248, 10249, 3_000_000, 3_000_001],
                customer_id=[*customer_ids, " ABCD ", "ABCDE  ", "ABCDE\t", "       "],
                employee_id=employee_ids,
                order_date=DATE_STRINGS,
                required_date=DATE_STRINGS,
                shipped_date=DATE_STRINGS,
                ship_via=[*shipper_ids, 101, 102, 103],
                freight=AMOUNT_STRINGS,
            )
        ),
        "study_enrolment": generate_rows(
            "participant_id",
            range(-2, 450, 2),
            ethnicity=[None, "", "White", "White", "white", "Asian"],
            family_history=FLAGS,
            previous_gdm=FLAGS,
            ghp=FLAGS,
            us_edd=DATES,
        ),
        "study_results": add_duplicates(
            generate_rows(
                "participant_id",
                rng.choices(range(-2, 120), k=300),
                diagnosed_gdm=FLAGS,
                insulin_metformin=[
                    None,
                    "",
                    " ",
                    "Insulin",
                    "MetforminInsulin",
                    "No",
                    "İ🙂N",
                ],
                ogtt_high_10=FLAGS,
                hba1c_v3=LEVELS,
                hb_change_percent=LEVELS,
                ohd25_v1=LEVELS,
                ohd25_v3=LEVELS,
                edd_v1=DATES,
                edd_consistent_with_lmp=FLAGS,
                still_birth=[None, "", "0", "1", "%s"],
                pre_eclampsia=FLAGS,
                birth_weight=_parse_decimals("3.52 3.52 3.5 0 -0.05"),
                apgar_1_min=[None, 0, 9],
                birth_injury_fracture=FLAGS,
                sample_data=JSON_DOCUMENTS,
            )
        ),
        "intake_records": add_duplicates(
            generate_rows(
                "record_id",
                range(60),
                received_at=timestamps,
                record_type=["dietician"] * 4 + ["patient"] * 4 + [None, "Patient"],
                expected_status=STATUSES,
                expected_message=[None, "", "bad", "NAME", "other"],
                **record_fields | {"email": EMAILS},
            )
        ),
        "api_calls": add_duplicates(
            generate_rows(
                "call_id",
                range(2000),
                record_id=[*range(65), *[1] * 30],
                called_at=timestamps,
                request_name=[
                    f"{verb}_{resource}"
                    for verb in (
                        "create",
                        "create",
                        "get",
                        "update",
                        "update",
                        "delete",
                    )
                    for resource in ("dietician", "patient")
                ],
                vitals=VITALS,
                status=[None, 200, 200, 200, 201, 201, 201, 400, 503],
                status_text=[None, "Created", "Bad Request", "created"],
                content_type=[
                    None,
                    "application/json",
                    "application/json; x=1",
                    "text/html",
                ],
                body=BODIES,
            )
        ),
    }
