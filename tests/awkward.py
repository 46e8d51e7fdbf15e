"""Generate small extracts dominated by edge-case values and duplicate keys.

All names, numbers and malformed strings are synthetic. Each column is sampled from a short list of values,
so nulls, duplicates and edge cases occur together far more often than in real extracts.
"""

from datetime import date
from decimal import Decimal
from random import Random

from claimloom.sources.reports import DELIVERED_REPORTS

TEXTS = [
    None,
    "",
    "NA",
    " ",
    "plain",
    " padded\t",
    'say "so", twice',
    "two\nlines",
    "crlf\r\nhere",
    "lone\rreturn",
    "back\\slash\\",
    '\\"',
    "Émile 😀",
    "#hash",
    '"',
    "007",
    "\ufeffmark",
    "nul\0byte",
    "long " * 3000,
]
MEMBERS = [None, "", "NA", "0", *map(str, range(1, 40))]
RAW_MEMBER_NUMBERS = [
    *MEMBERS[:16],
    "001",
    " 2 ",
    "3.0",
    "04.75",
    "5.",
    ".5",
    "-6",
    "six",
    "000",
    "7\n",
    "9" * 25,
]
SCHEMES = [
    None,
    "",
    "NA",
    "S1",
    "S1",
    "S2",
    "s2",
    "007",
    "7",
    "a/b=c%",
    "Süd",
    "x" * 300,
]
STANDARD_TYPES = [
    None,
    "",
    "DII",
    "DII",
    "DII",
    "TPD",
    "Death with TI",
    "Death",
    "TI",
    "Trauma",
]
RAW_TYPES = [
    None,
    "",
    "Income",
    "Income",
    "Income",
    "Twice",
    "Split",
    "TPD",
    "Death",
    "Terminal",
    "Unknown",
]
FIRST_NAMES = [
    None,
    "",
    "NA",
    "Ann",
    "ANN",
    "Anne",
    "Änne",
    "ÄNNE",
    "Jo",
    "J",
    "Anna😀",
    "DO NOT",
    " bulk",
]
LAST_NAMES = [None, "", "Lee", "Lee", "LEE", "Léa", "Li", "Leeds", "Member"]
GENDERS = [None, "", "NA", "M", "F", "U", "m", "Male", "Female"]
AMOUNTS = [
    None,
    *map(
        Decimal,
        [
            "0",
            "1",
            "1",
            "-5.50",
            "0.01",
            "100",
            "100",
            "101",
            "101.01",
            "98.99",
            "2640",
            "2640.01",
            "1234567890123.45",
        ],
    ),
]
MOSTLY_NON_NULL_AMOUNTS = [None, *AMOUNTS[1:] * 4]

UNPARSEABLE_DATES = [
    None,
    "",
    " ",
    "NA",
    "2019-06-07",
    "31/02/2019",
    "0/01/2019",
    "1/13/2019",
    "1/00/2019",
    "7/06/0000",
    "7/06/019",
    "7/06/2019\n",
    "\t7/06/2019",
    "7  Jun 2019",
    "7 Sept 2019",
    "٧/06/2019",
    "07062019",
]
EDGE_CASE_DATES = [
    "1/01/0001",
    "31/12/9999",
    "10/10/1582",
    "1/01/1900",
    "29 FEBRUARY 00",
    "1.may-69",
    " 1-1-68 ",
]
LEGACY_DAYS = [
    "6/06/2019",
    "7/06/2019",
    "8 Jun 2019",
    "9/6/19",
    "1/01/2014",
    "31/12/2013",
    "15/03/2016",
    "1/05/2019",
    "31/05/2019",
    "30.04.2019",
    "1/06/2019",
]
CURRENT_DAYS = [
    "7/06/2019",
    "8/06/2019",
    "30/06/2019",
    "1/07/2019",
    "30/09/2019",
    "1/10/2019",
    "13/11/2019",
    "14/11/2019",
    "1/12/2019",
    "20/05/2019",
]
LEGACY_DATES = [*LEGACY_DAYS * 8, *EDGE_CASE_DATES, *UNPARSEABLE_DATES]
CURRENT_DATES = [*CURRENT_DAYS * 6, *[None] * 20, *EDGE_CASE_DATES, *UNPARSEABLE_DATES]
SHEET_DATES = [
    *CURRENT_DATES[::3],
    "43623",
    " 043623 ",
    "0",
    "2958465",
    "2958466",
    "9" * 30,
    "43623.5",
    "-1",
]
PERSONAL_DATES = [
    None,
    "",
    "1/02/1980",
    "1/02/1980",
    "01 feb 80",
    "1/02/1980",
    "5/05/2016",
]
ISO_DATES = [
    None,
    "",
    "2016-05-05",
    " 1980-2-1 ",
    "0000-01-01",
    "2019-02-29",
    "2019-06",
    "2019-06-07 1",
    "1/02/1980",
]
DAYS = [
    None,
    date(2016, 2, 29),
    date(2015, 1, 31),
    date(2014, 11, 12),
    date(2014, 11, 13),
    date(2017, 6, 30),
    date(2017, 7, 1),
    date(2019, 12, 31),
    date(2020, 1, 1),
    date(1989, 12, 31),
    date(1990, 1, 1),
    date(1960, 2, 29),
    date(1955, 3, 30),
    date.min,
    date.max,
    date(1582, 10, 10),
]

BENEFIT_IDS = [f"B{number}" for number in range(400)]
BENEFIT_REFERENCES = [
    None,
    "",
    "NA",
    "N/A",
    "B999",
    "b1",
    " B1",
    "B\u00a02",
    "B3\n",
    " \t",
    *BENEFIT_IDS[:120],
]
CASES = [f"{number:03}" for number in range(45)] + ["", "É", "😀", "\uffee"]
POLICIES = [None, "", *(f"P{number}" for number in range(40))]
EXTERNAL_CLAIMS = [None, None, "", *(f"X{number}" for number in range(150))]
BENEFIT_NAMES = [
    None,
    "",
    "NA",
    *["Income Protection", "Additional Income Protection"] * 4,
    "Super Contribution",
    "Super Contribution Benefit",
    "Additional Super Contribution",
    "Super Contribution, Additional",
    "Employer Super Contribution",
    "super contribution",
    "Accidental Death Benefit",
    "ACCIDENTAL DEATH",
    "additional life cover",
    "Income  Protection",
]
OUTCOMES = [
    None,
    "",
    "0",
    "Admit",
    "Admit",
    "Decline",
    "Decline",
    "Withdraw",
    "Ex-Gratia",
    "Open",
    "Pending",
    "Under Assessment",
    "Needs Investigation",
    "CHECK RULE 4",
    "check",
    "Contradictory Outcome",
    "admitted",
]
STATUSES = [
    None,
    "",
    "NA",
    "Undetermined",
    "undetermined, declined",
    "SETTLED",
    "Withdrawn",
    "withdrawal",
    "Admitted",
    "admitted (excluding ex gratia)",
    "Admitted (excluding ex gratia)",
    "Open",
    "Contradictory Outcome",
]
NOTES = [
    None,
    "",
    "",
    "",
    "Note - ",
    "Note - Note - ",
    " - ",
    "open end",
    "dash - - ",
    "Missing Claim Type - ",
    "NA",
]
FIELDS = [
    "",
    "NA",
    " NA\t",
    '""',
    "plain",
    " 007 ",
    '"a, ""b"""',
    '""""',
    "ÉMILE",
    "7/06/2019",
    '"1 jan 69"',
    "12.345",
    "-0.005",
    "1.",
    "2147483648",
    "-2147483648.9",
    "9" * 15 + ".995",
    "9" * 16,
    "0." + "4" * 60,
    '"$1,250.00"',
    "1e3",
    "\u00a0x",
]
MALFORMED_FIELDS = ['a"b', '"open', '"a"b', ' "a"', '"a" ']


def _generate_rows(rng: Random, count: int, **choices: list) -> list[dict]:
    return [
        {column: rng.choice(values) for column, values in choices.items()}
        for _ in range(count)
    ]


def _generate_lookup_sheets(rng: Random) -> list[dict]:
    type_mappings = [
        ("Income", "DII"),
        ("Twice", "DII"),
        ("Twice", "DII"),
        ("Split", "TPD"),
        ("Split", "Trauma"),
        ("TPD", "TPD"),
        ("Death", "Death with TI"),
        ("Terminal", "TI"),
        (None, "Death"),
        ("", None),
    ]
    return [
        *(
            {"sheet": "claim_type", "raw_type": raw, "claim_type": standard}
            for raw, standard in type_mappings
        ),
        *_generate_rows(
            rng,
            120,
            sheet=["outcome"],
            claim_type=STANDARD_TYPES,
            decision=[None, "", "NA", "Yes", "No"],
            closed_reason=[None, "", "Paid", "Set up in error"],
            outcome=[*OUTCOMES, "Exclude", "Admitted", "NA"],
        ),
        *_generate_rows(
            rng, 14, sheet=["scheme"], scheme_number=SCHEMES, scheme_name=TEXTS
        ),
        *_generate_rows(
            rng,
            16,
            sheet=["scheme_list"],
            scheme_number=SCHEMES,
            list_name=["trustee_review", "other"],
        ),
    ]


def _generate_legacy_tables(rng: Random) -> dict[str, list[dict]]:
    claim_choices = {
        "scheme_number": SCHEMES,
        "scheme_name": TEXTS,
        "member_number": MEMBERS,
        "gender": GENDERS,
        "cause": TEXTS,
    }
    open_claim_choices = {
        **claim_choices,
        "first_name": FIRST_NAMES,
        "last_name": LAST_NAMES,
        "waiting_period": [None, 0, 30, -1],
        "benefit_period": [None, "", "NA", "2", "to age 65"],
        **dict.fromkeys(
            ["occupation_class", "hazardous", "indexation", "reopened"], TEXTS[:6]
        ),
        **dict.fromkeys(
            ["joined_date", "benefit_end_date", "expected_closure_date", "run_date"],
            LEGACY_DATES,
        ),
        **dict.fromkeys(["income_sum", "death_sum", "tpd_sum", "trauma_sum"], AMOUNTS),
    }
    date_columns = ["birth_date", "event_date", "notified_date"]
    payments = _generate_rows(
        rng,
        500,
        scheme_number=SCHEMES,
        member_number=RAW_MEMBER_NUMBERS,
        payment_type=RAW_TYPES,
        gross_amount=MOSTLY_NON_NULL_AMOUNTS,
        **dict.fromkeys(["processed_date", "start_date", "end_date"], LEGACY_DATES),
    )
    return {
        "open_claims": [
            *_generate_rows(
                rng,
                260,
                **open_claim_choices,
                layout=["current"],
                claim_type=RAW_TYPES,
                **dict.fromkeys(date_columns, PERSONAL_DATES),
            ),
            *_generate_rows(
                rng,
                120,
                **open_claim_choices,
                layout=["old", "old", "other"],
                claim_type=STANDARD_TYPES,
                **dict.fromkeys(date_columns, ISO_DATES),
            ),
        ],
        "closed_claims": _generate_rows(
            rng,
            260,
            **claim_choices,
            customer_name=TEXTS,
            claim_type=RAW_TYPES,
            insured_amount=AMOUNTS,
            amount_paid=AMOUNTS,
            closed_reason=[None, "", "NA", "Paid", "Set up in error"],
            decision=[None, "", "Yes", "No"],
            **dict.fromkeys(
                [*date_columns, "decision_date", "finalised_date"], LEGACY_DATES
            ),
        ),
        "legacy_payments": [*payments, *rng.sample(payments, 60)],
        "claim_returns": _generate_rows(
            rng,
            400,
            member_number=MEMBERS,
            source=["database", "regulator1", "regulator2", "other"],
            claim_type=[
                *STANDARD_TYPES,
                "TPD-Any",
                "Death-Own-Other",
                "TPD-any",
                "TPD-A-Ownny",
            ],
            status=[*STATUSES * 2, *TEXTS],
            amount_paid=AMOUNTS,
            sum_insured=AMOUNTS,
            event_date=DAYS[:-1],
            notified_date=DAYS[:-1],
            decision_date=DAYS[:-1],
        ),
    }


def _generate_current_tables(rng: Random) -> dict[str, list[dict]]:
    benefits = _generate_rows(
        rng,
        len(BENEFIT_IDS) + 2,
        business_type=[None, "Retail", *["Group"] * 14],
        case_number=CASES,
        policy_number=POLICIES,
        benefit_name=BENEFIT_NAMES,
        category=[None, *["Group GSC"] * 3],
        status=[
            None,
            "Odd",
            "Pending",
            "Denied",
            "Closed",
            "Closed",
            *["Approved"] * 5,
        ],
        closed_reason=[None, "", "NA", "Paid", "Not a Legitimate Benefit"],
        closed_category=[None, "", "None", "Approved", "Approved", "Denied", "Open"],
        benefit_amount=AMOUNTS,
        sum_insured=AMOUNTS,
        event_date=PERSONAL_DATES,
        decision_date=[
            None,
            None,
            None,
            "",
            "1/07/2019",
            "1/07/2019",
            "1/10/2019",
            "14/11/2019",
        ],
        notified_date=[*CURRENT_DAYS, None],
        benefit_end_date=CURRENT_DATES,
        closed_date=CURRENT_DATES,
        benefit_period=[None, "", "2", "to age 65"],
        waiting_period=[None, 0, 3],
        waiting_units=[None, "", "Months"],
        case_type=[None, "Enquiry", *["Claim"] * 12],
        case_status=[None, "Incomplete", "", *["Open"] * 12],
        external_claim=EXTERNAL_CLAIMS,
    )
    payment_names = ["", *(f"PAY{number}" for number in range(80))]
    headers = _generate_rows(
        rng,
        70,
        status=[None, "Draft", "processed", *["Processed", "Approved", "Released"] * 3],
        processed_date=CURRENT_DATES,
        from_date=LEGACY_DATES,
        to_date=CURRENT_DATES,
    )
    line_choices = {
        "benefit_id": BENEFIT_REFERENCES,
        "amount": MOSTLY_NON_NULL_AMOUNTS,
        "payment_name": [None, *payment_names[3:]],
    }
    return {
        "benefits": [
            {**row, "benefit_id": benefit_id}
            for row, benefit_id in zip(benefits, ["NA", "", *BENEFIT_IDS])
        ],
        "case_records": _generate_rows(
            rng,
            260,
            kind=["claimant", "policy", "diagnosis", "membership", "other"],
            case_number=[None, *CASES],
            policy_number=POLICIES,
            first_name=FIRST_NAMES,
            last_name=LAST_NAMES,
            birth_date=PERSONAL_DATES,
            gender=GENDERS,
            scheme_number=SCHEMES,
            legacy_claim_number=MEMBERS,
            joined_date=LEGACY_DATES,
            diagnosis_type=[None, "Secondary", "Primary", "Primary", "Cause of Death"],
            start_date=PERSONAL_DATES,
            created_date=PERSONAL_DATES,
            medical_code=TEXTS[:5],
            medical_description=TEXTS,
            occupation_class=TEXTS[:5],
        ),
        "payment_headers": [
            {**row, "payment_name": name} for row, name in zip(headers, payment_names)
        ],
        "payment_lines": [
            *_generate_rows(
                rng,
                700,
                **line_choices,
                source=["system"],
                start_date=[*LEGACY_DATES, *[None] * 30],
                end_date=CURRENT_DATES,
                processed_date=[*CURRENT_DATES, *[None] * 60],
            ),
            *_generate_rows(
                rng,
                200,
                **line_choices,
                source=["sheet"],
                sheet_name=[None, "", "July & Aug", "a/b"],
                start_date=SHEET_DATES,
                end_date=SHEET_DATES,
            ),
            *_generate_rows(
                rng,
                500,
                source=["external"],
                external_claim=EXTERNAL_CLAIMS,
                amount=AMOUNTS,
                tax=AMOUNTS,
                status=[None, "paid", *["PAID"] * 6],
                **dict.fromkeys(
                    ["start_date", "end_date", "processed_date"], CURRENT_DATES
                ),
            ),
        ],
    }


def _generate_claim_links(rng: Random) -> list[dict]:
    legacy_keys = [
        f"{member or ''},{claim_type}"
        for member in MEMBERS[:24]
        for claim_type in ["SC/IP", "DII", "DTH", "TPD", "", "TI,x"]
    ]
    chain_ids = [f"C{number}" for number in range(70)]
    rng.shuffle(chain_ids)
    edges = [
        *zip(chain_ids, chain_ids[1:]),
        ("L1", "L2"),
        ("L2", "L3"),
        ("L3", "L1"),
        ("L0", "L1"),
        ("S", "S"),
        ("", "É"),
    ]
    links = _generate_rows(
        rng,
        130,
        legacy_key=[*legacy_keys, None, None, "", "7", " 8,DII"],
        benefit_id=BENEFIT_REFERENCES[:90],
        new_benefit_id=[*[None] * 100, *BENEFIT_IDS[:40]],
    )
    return [
        *links,
        *links[:10],
        *(
            {"legacy_key": "x", "benefit_id": old, "new_benefit_id": new}
            for old, new in edges
        ),
    ]


def _generate_claim_register(rng: Random) -> list[dict]:
    date_columns = [
        "birth_date",
        "event_date",
        "notified_date",
        "reported_date",
        "decision_date",
        "closed_date",
        "benefit_end_date",
        "joined_date",
        "first_paid",
        "last_paid",
        "processed_date",
        "run_date",
    ]
    return _generate_rows(
        rng,
        1500,
        scheme_number=SCHEMES,
        scheme_name=TEXTS[:-1],
        member_number=MEMBERS[:14],
        benefit_id=[None, None, "", "B1", "B2"],
        legacy_claim_number=MEMBERS,
        name=TEXTS[:-1],
        gender=GENDERS,
        claim_type=STANDARD_TYPES,
        waiting_period=[None, 0, 0, 1, 1, 12, 30, -13, 2**31 - 1, -(2**31)],
        waiting_units=[
            None,
            "",
            "Days",
            "Week",
            "Weeks",
            "Month",
            "Months",
            "Year",
            "Years",
            "months",
        ],
        benefit_amount=AMOUNTS,
        amount_paid=AMOUNTS,
        outcome=OUTCOMES,
        closed_reason=TEXTS[:-1],
        cause=TEXTS,
        benefit_period=[
            None,
            "",
            "0",
            "2",
            "2",
            "02",
            "4",
            "2\n",
            " 2",
            "9999",
            "9" * 20,
            "to age 65",
            "To Age 65",
            "up to age, to age 60 or to age 70",
            "to age 64",
            "to age 99999999999",
        ],
        rollup_notes=NOTES,
        **dict.fromkeys(date_columns, DAYS),
    )


def _generate_report_lines(rng: Random) -> list[dict]:
    rows = []
    for file_index in range(90):
        report_dir = rng.choice(
            [*DELIVERED_REPORTS, *DELIVERED_REPORTS, "policies", "opened"]
        )
        report = DELIVERED_REPORTS.get(report_dir, DELIVERED_REPORTS["diagnosis"])
        columns = [name for name in report.columns if rng.random() < 0.85]
        columns += rng.choices(["", "team_code", *report.columns], k=rng.randrange(3))
        rng.shuffle(columns)
        header_names = [
            name.replace("_", rng.choice([" ", "", "\u00a0", "\t "])).title()
            for name in columns
        ]
        header = ",".join(
            rng.choice([name] * 8 + [f'"{name}"', name.upper()])
            for name in header_names
        )
        lines = rng.choices(["", "Title", '"open'], k=report.preamble) + [
            ""
        ] * rng.randrange(2)
        lines.append(header + rng.choice([""] * 12 + ['"']))
        for _ in range(rng.choice([0, 1, 3, 12, 12, 25])):
            fields = rng.choices(
                FIELDS, k=max(1, len(columns) + rng.choice([0] * 10 + [-1, 1]))
            )
            if rng.random() < 0.1:
                fields[rng.randrange(len(fields))] = rng.choice(MALFORMED_FIELDS)
            lines += [",".join(fields), *rng.choice([[], [], [], [""], [" "]])]
        run_date_line = rng.choice(
            [
                '"on 1/02/2019, 16/12/2019 9:02"',
                "on 1/2/19 31/02/2019",
                "16/12/2019",
                "x 1/2/20199",
            ]
        )
        lines += (
            ["a", "b", "c", run_date_line, "end", ""]
            if report.footer and rng.random() < 0.8
            else []
        )
        file_name = (
            report_dir
            if file_index == 0
            else f"{report_dir}/{rng.choice(['', 'old/'])}{file_index}.csv"
        )
        file_lines = lines[: rng.choice([len(lines)] * 9 + [2])]
        rows += [
            {"file_name": file_name, "line_no": line_no, "line": line}
            for line_no, line in enumerate(file_lines, 1)
        ]
    return rows


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every extract table, shuffled so their physical order differs from ``row_no`` order."""
    rng = Random(seed)
    tables = {
        "lookup_sheets": _generate_lookup_sheets(rng),
        **_generate_legacy_tables(rng),
        **_generate_current_tables(rng),
        "claim_links": _generate_claim_links(rng),
        "claim_register": _generate_claim_register(rng),
        "report_lines": _generate_report_lines(rng),
    }
    for table_name, rows in tables.items():
        row_numbers = rng.sample(range(3 * len(rows)), len(rows))
        tables[table_name] = rng.sample(
            [{**row, "row_no": row_no} for row, row_no in zip(rows, row_numbers)],
            len(rows),
        )
    return tables
