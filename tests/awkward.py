"""Small synthetic test tables with nulls, non-finite numbers, ties, duplicates and malformed text."""

import random
from datetime import UTC, date, datetime, timedelta
from math import inf, nan

from ratelane.schemas import LOADS, RATE_FILE, SCENARIO_FILE, SCORES
from tests.support import load, write_table

# The same name in two Unicode normalization forms, and two letters that sort differently in UTF-16 and by code point.
UNICODE_NAMES = ["\u00c9ze", "E\u0301ze", "\uff21", "\U0001d400"]
CITIES = [
    "Ashby",
    "Ashby",
    "ashby",
    " Ashby",
    "",
    "nan",
    'Brent, "Upper"',
    *UNICODE_NAMES,
    None,
]
EQUIPMENT = ["Dry Van", "Dry Van", "Reefer", "reefer ", "", None]
NUMBER_FIELDS = [
    "12",
    " 1.5e3 ",
    "+.5",
    "7.",
    "0",
    "-3",
    "",
    "NaN",
    "inf",
    "1e999",
    "880d",
    "$9",
    "0x1p3",
    "1_0",
]
NUMBER_TEXTS = [*NUMBER_FIELDS, "\t4", "4\n", None]
DAY_FIELDS = ["2025-02-30", "2025-1-5", "2024-02-29", "0000-01-01", "2025-12-01 "]
DAY_TEXTS = [*DAY_FIELDS, "2025-12-01\n", "2025-12-05", "", None]
EDGE_CASE_RATES = [nan, inf, -1.0, -5.0, 0.0, 90_000.0]
HEADER = ",".join(LOADS.names)


def write_all_tables(directory):
    """Write every input table to the directory and return its path."""
    rng = random.Random(7)
    loads = [_random_load(rng, f"TR-{i:09d}") for i in range(300)]
    loads += [{**loads[i % 3], "load_id": f"copy-{i}"} for i in range(21)]
    id_numbers = [*range(3, 40), 65_535, 65_536, 65_538, 300_000]
    open_loads = [_random_load(rng, f"TE-{i:09d}") for i in id_numbers]
    open_loads += [
        _random_load(rng, load_id) for load_id in ("TE-41", "TE-000000041\n")
    ]
    open_loads[0]["pickup"] = "Only here"
    template = [
        {"load_id": f"TE-{i:09d}", "batch_id": i // 10, "line_no": 10 - i % 10}
        for i in range(1, 40)
    ]
    tables = {
        "loads": loads,
        "open_loads": open_loads,
        "rate_template": template,
        "scenarios": [
            {
                **_random_load(rng, None),
                "scenario_id": i // 2,
                "date": date(2025, 12, 28 + i % 2),
            }
            for i in range(60)
        ],
        "load_lines": _lines(rng),
        "load_updates": _with_duplicates([_random_update(rng, i) for i in range(200)]),
        "rate_quotes": _with_duplicates([_random_quote(rng) for _ in range(400)]),
        "past_runs": [_run(rng, i) for i in range(120)],
        **_random_submissions(rng, template),
    }
    tables["scenarios"] += [
        load(
            None,
            scenario_id=100 + i,
            date=date(2025, 12, day),
            distance=360.0,
            weight=weight,
        )
        for i, weight in enumerate([32_000.0, nan])
        for day in range(1, 32)
    ]
    tables |= {
        "plain_files": _random_plain_files(random.Random(8)),
        "prediction_files": _build_submission_pairs(random.Random(9), tables),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        write_table(directory, name, rows[::2], "even")
        write_table(directory, name, rows[1::2], "odd")
    return str(directory)


def _random_number(rng, low, high, *edge_cases):
    return (
        rng.choice([None, nan, inf, -inf, *edge_cases])
        if rng.random() < 0.25
        else round(rng.uniform(low, high), 3)
    )


def _with_duplicates(rows):
    return rows + rows[::7]


def _random_load(rng, load_id):
    return load(
        load_id,
        pickup=rng.choice(CITIES),
        delivery=rng.choice(CITIES),
        equipment=rng.choice(EQUIPMENT),
        pickup_lat=_random_number(rng, 30, 45),
        pickup_lon=_random_number(rng, -120, -70),
        delivery_lat=rng.choice([40.1, 40.1, None]),
        delivery_lon=_random_number(rng, -120, -70),
        distance=_random_number(rng, 50, 3000, 0.0, -0.0),
        weight=_random_number(rng, 0, 46_000, 10_000.0, 40_000.0, 40_000.0, -9000.0),
        date=date(2024, 12, 1) + timedelta(rng.choice([45, 45, rng.randrange(100)])),
        market_index=_random_number(rng, 0.8, 1.3),
        quote_signal=_random_number(rng, 1, 3, 40.0),
        posted_rate=(
            rng.choice(EDGE_CASE_RATES)
            if rng.random() < 0.1
            else rng.randrange(300, 4000, 10)
        ),
    )


def _random_timestamp(rng):
    return datetime(2024, 12, 31, 23, 30, tzinfo=UTC) + timedelta(
        hours=rng.choice([0, 1, 12, 2200])
    )


def _random_update(rng, update_id):
    load_id = rng.choice(
        [None, "placeholder", f"new-{rng.randrange(20)}", f"TR-{rng.randrange(30):09d}"]
    )
    message = {
        **_random_load(rng, load_id),
        "update_id": update_id,
        "received_at": _random_timestamp(rng),
    }
    return message | rng.choice([{}, {}, {}, {"date": None}, {"posted_rate": None}])


def _random_quote(rng):
    known_ids = [f"TR-{rng.randrange(300):09d}" for _ in range(4)]
    return {
        "load_id": rng.choice([None, "tr-000000001", "TR-000000002", *known_ids]),
        "pricer": rng.choice(["desk", "Desk", ""]),
        "quoted_rate": _random_number(rng, 300, 4000, 0.0, -20.0),
        "quoted_at": _random_timestamp(rng),
    }


def _run(rng, line_no):
    return {
        "experiment_id": rng.choice([0, 0, rng.randrange(25)]),
        "line_no": line_no,
        "family": rng.choice(["Linear", "Tree", "Boosting", "linear"]),
        "model": rng.choice(["ridge", "Ridge", "forest"]),
        "split": rng.choice(["80_20", "80_20", "70_30", "60_40"]),
        "best_params": rng.choice([None, "", '{"alpha": 1, "b": "x"}']),
        **{name: _random_number(rng, -1, 1, 0.0, 0.5, 0.5) for name in SCORES.names},
    }


def _lines(rng):
    def random_line():
        fields = [str(value) for value in load(f"TR-{rng.randrange(50)}").values()]
        mutations = [
            (1, '"a,""b"""'),
            (1, 'a"b'),
            (2, '"open'),
            (2, '"x"y'),
            (0, ""),
            (0, '""'),
            (7, '"12"'),
        ]
        mutations += [(13, "NaN"), (8, "a,b"), (10, rng.choice(DAY_FIELDS))]
        mutations += [
            (9, rng.choice(NUMBER_FIELDS)),
            (11, rng.choice(NUMBER_FIELDS)),
            (12, "\t4"),
        ]
        for index, text in rng.sample(mutations, rng.randrange(3)):
            fields[index] = text
        if rng.random() < 0.1:
            return rng.choice([None, "", "\r", HEADER])
        return ",".join(fields) + rng.choice(["", "", "\r", "\r\r"])

    headers = [
        HEADER,
        HEADER,
        HEADER + "\r",
        HEADER.upper(),
        "",
        None,
        'a,"b',
        '"x, y",z',
    ]
    rows = [
        {"file_id": file_id, "line_no": 1, "line": header}
        for file_id, header in enumerate(headers)
    ]
    for line_no in range(2, 500):
        rows.append(
            {
                "file_id": rng.choice([0, 0, 2, rng.randrange(2, 10)]),
                "line_no": line_no,
                "line": random_line(),
            }
        )
    rows.append(
        {
            "file_id": 0,
            "line_no": 999,
            "line": '"' + 'very "" long,' * 20_000 + '",' * 2,
        }
    )
    return _with_duplicates(rows)


def _random_submissions(rng, template):
    lane = {"pickup": "Ashby", "delivery": "Brent", "equipment": "Dry Van"}
    submissions, all_rates, all_days = [], [], []
    for submission_id in range(150):
        key = {"submission_id": submission_id}
        submission = {
            **key,
            **lane,
            "batch_id": rng.randrange(5),
            "distance": 360.0,
            "weight": 32_000.0,
        }
        submission |= {
            "rate_header": RATE_FILE.names,
            "day_header": SCENARIO_FILE.names,
        }
        rates = [
            {**key, **line, "predicted_rate": "900"}
            for line in template
            if line["batch_id"] == submission["batch_id"]
        ]
        shared_fields = {**key, **lane, "distance": "360", "weight": "3.2e4"}
        days = [
            {
                **shared_fields,
                "date": f"2025-12-{day:02d}",
                "predicted_rate": str(day * submission_id * 9 + 1),
            }
            for day in range(1, 32)
        ]
        mutations = [
            (
                submission,
                "rate_header",
                rng.choice(
                    [None, [], ["predicted_rate", "load_id"], ["load_id", None]]
                ),
            ),
            (submission, "day_header", rng.choice([None, SCENARIO_FILE.names[::-1]])),
            (submission, "weight", rng.choice([nan, 32_000.1, 32_001.0])),
            (days[0], "date", rng.choice(DAY_TEXTS)),
            (days[1], "date", rng.choice(DAY_TEXTS)),
            *((days[2], name, rng.choice(CITIES)) for name in lane),
            *(
                (days[3], name, rng.choice(NUMBER_TEXTS))
                for name in ("distance", "weight", "predicted_rate")
            ),
            *(
                (row, "load_id", rng.choice([None, "TE-000000011", "stranger"]))
                for row in rates[:2]
            ),
            *((row, "predicted_rate", rng.choice(NUMBER_TEXTS)) for row in rates[:1]),
            *((row, "submission_id", 999) for row in rates[:1] + days[:1]),
        ]
        for row, column, value in rng.sample(mutations, rng.randrange(3)):
            row[column] = value
        submissions.append(submission)
        all_rates += rates if submission_id % 50 else []
        all_days += days if submission_id % 40 else []
    return {
        "submissions": submissions,
        "submission_rates": all_rates,
        "submission_days": all_days,
    }


def _random_csv_text(rng, rows):
    """Serialize rows as CSV in a randomly chosen common dialect, occasionally corrupting the output."""
    quote = rng.choice(["", "", '"'])
    line_ending = rng.choice(["\n", "\r\n"])
    lines = [
        ",".join(f"{quote}{field or ''}{quote}" for field in fields) for fields in rows
    ]
    if rng.random() < 0.25:
        lines.insert(
            rng.randrange(len(lines) + 1),
            rng.choice(["", "", "", '"open', "a,b,c,d,e,f,g,h", "short"]),
        )
    text = (
        rng.choice(["", "\N{BYTE ORDER MARK}"])
        + line_ending.join(lines)
        + rng.choice(["", line_ending])
    )
    return (
        rng.choice([None, "", "\n", "\N{BYTE ORDER MARK}"])
        if rng.random() < 0.05
        else text
    )


def _random_plain_files(rng):
    def random_row(header):
        edge_cases = {
            "distance": NUMBER_FIELDS,
            "weight": NUMBER_FIELDS,
            "date": [*DAY_FIELDS, ""],
            "load_id": ["", " a"],
        }
        values = load("TE-1") | {
            name: rng.choice(texts)
            for name, texts in edge_cases.items()
            if rng.random() < 0.3
        }
        return [str(values.get(name, "ignored")) for name in header]

    files = []
    for file_id in range(120):
        kind = rng.choice(["delivery", "form", "form", "what_if", "what_if", "Form"])
        names = {"delivery": LOADS, "what_if": SCENARIO_FILE}.get(kind, RATE_FILE).names
        header = rng.choice(
            [
                names,
                names,
                names[::-1],
                names[1:],
                names + names[:1],
                ["", "load_id", "date", *names],
            ]
        )
        rows = [header, *(random_row(header) for _ in range(rng.randrange(8)))]
        files.append(
            {"file_id": file_id, "kind": kind, "content": _random_csv_text(rng, rows)}
        )
    return files


def _build_submission_pairs(rng, tables):
    """Serialize each submission as a pair of CSV files."""

    def to_csv(submission, header_key, table, columns):
        rows = (
            row
            for row in tables[table]
            if row["submission_id"] == submission["submission_id"]
        )
        return submission[header_key] and _random_csv_text(
            rng,
            [
                submission[header_key],
                *([row[name] for name in columns] for row in rows),
            ],
        )

    return [
        {
            "pair_id": submission["submission_id"],
            "batch_id": submission["batch_id"],
            "scenario_id": rng.choice([100] * 9 + [101, 0, 999]),
            "rates_text": to_csv(
                submission, "rate_header", "submission_rates", RATE_FILE.names
            )
            or rng.choice([None, ""]),
            "days_text": to_csv(
                submission, "day_header", "submission_days", SCENARIO_FILE.names
            ),
        }
        for submission in tables["submissions"]
    ]
