"""Test extract generators. All names, diagnoses and malformed values are synthetic."""

import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from wardhouse.feeds import FEEDS, Feed
from wardhouse.tables import DIM_DIAGNOSIS, DIM_DOCTOR, DIM_PATIENT

COLUMNS = {
    **{f"raw_{feed.name}": feed.raw_table.columns for feed in FEEDS},
    **{
        f"{table.name}_prior": table.columns
        for table in (DIM_PATIENT, DIM_DOCTOR, DIM_DIAGNOSIS)
    },
    "staged_files": {"path": "string", "modified_at": "timestamp", "content": "string"},
}

_ARROW_TYPES = {
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "boolean": pa.bool_(),
}

_PATIENT_IDS = [
    "P1",
    "P1",
    "P1",
    "P1",
    "p1",
    " P1",
    "",
    *[f"P{n}" for n in range(2, 12)],
]
_DOCTOR_IDS = ["D1", "D1", "D1", "D2", "D2", "D3", "D4", "d1", "Ｄ", "\U0001d403"]
_DAYS = [
    *["2025-03-07"] * 4,
    *["2025-3-7", "2025-03-21", "2025-03-22", "2025-04-06", "2025-05-07", "2026-02-02"],
    *[
        "2023-12-31",
        "2024-01-01",
        "2024-02-29",
        "2026-09-26",
        "2026-09-27",
        "1500-01-01",
    ],
    *["2025-02-30", "0000-01-01", "2026", " 2025-03-07", "2025-03-07T10", "7.3.2025"],
]
_VALUES = {
    "patient_id": _PATIENT_IDS,
    "doctor_id": _DOCTOR_IDS,
    "appointment_id": ["A0"] * 150 + [f"A{n}" for n in range(1, 500)],
    "billing_id": ["B0"] * 80 + [f"B{n}" for n in range(1, 250)],
    "record_id": [f"R{n}" for n in range(30)],
    "name": [
        "Ána Vell",
        " ÁNA VELL",
        "Bo O'Tarn",
        'Cy "Red", jr',
        "Newborn",
        "",
        "要確認",
        "x" * 4000,
    ],
    "gender": ["F", "f", "M", "X"],
    "age": [
        "47.0",
        "47",
        "46.5",
        "-2.5",
        "4.7e1",
        " 48 ",
        "1e30",
        "NaN",
        "forty",
        'a"\\é',
        "9" * 39,
    ],
    "city": [
        "Velmora",
        "Velmora",
        "T\u00f3l, Upper",
        "To\u0301l, Upper",
        "UNKNOWN",
        " ",
    ],
    "doctor_name": ["Dr Orn", "Dr Orn", "DR ORN", "Dr Pell"],
    "specialization": ["Urology", "Urology", "urology", "GENERAL"],
    "appointment_date": _DAYS,
    "billing_date": _DAYS,
    "status": [
        "COMPLETED",
        "COMPLETED",
        "COMPLETED",
        "NO_SHOW",
        "no_show",
        "SCHEDULED",
    ],
    "visit_type": ["INPATIENT", "OUTPATIENT"],
    "amount": [
        *["100", "100.4", "99.5", "1e2", "-700.505", "0"] * 3,
        *["5000", "5001", "10000.49", "10000.50"] * 3,
        *["9999999999.994", "9999999999.995", "1,000", "Infinity", "1" * 41],
    ],
    "disease": [
        "Asthma",
        "Asthma",
        "asthma",
        "Gout",
        "Flu",
        "UNKNOWN",
        "Ａ",
        "\U0001d400",
    ],
    "severity": ["LOW", "HIGH", "high"],
    "chronic_flag": ["YES", "NO", "yes"],
}
_LOAD_TIMES = [
    datetime(*date_parts, tzinfo=UTC) + timedelta(seconds=seconds)
    for date_parts in [
        (2024, 2, 29),
        (2025, 3, 7),
        (2026, 1, 1),
        (2026, 9, 1),
        (2026, 9, 27),
    ]
    for seconds in (-0.000001, 0, 30, 59.999999, 60)
]


def write(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write an extract as one Parquet file per table. Omitted tables are written empty."""
    for name, columns in COLUMNS.items():
        schema = pa.schema(
            {column: _ARROW_TYPES[dtype] for column, dtype in columns.items()}
        )
        records = [dict(zip(columns, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate random tables of edge cases.

    IDs and load times have low cardinality so duplicates, ties, nulls and boundary values co-occur.
    """
    rng = random.Random(seed)
    row_counts = {
        "patients": 70,
        "doctors": 16,
        "appointments": 700,
        "billing": 300,
        "medical": 40,
    }
    tables = {}
    for feed in FEEDS:
        raw_rows = [
            (*_random_business_values(rng, feed), *_random_load_metadata(rng, feed))
            for _ in range(row_counts[feed.name])
        ]
        tables[f"raw_{feed.name}"] = raw_rows + rng.sample(
            raw_rows, len(raw_rows) // 10
        )
    tables["dim_patient_prior"] = [
        (
            3 * n,
            rng.choice([*_PATIENT_IDS, "P99"]),
            "Old Name",
            None,
            rng.choice([0, 47]),
            "Velmora",
        )
        + _random_scd_validity(rng)
        for n in range(40)
    ]
    tables["dim_doctor_prior"] = [
        (
            5 * n,
            rng.choice([*_DOCTOR_IDS, "D99"]),
            "Dr Old",
            rng.choice(_VALUES["specialization"]),
        )
        + _random_scd_validity(rng)
        for n in range(12)
    ]
    tables["dim_diagnosis_prior"] = [
        (1, "Asthma", "YES"),
        (4, "Asthma", "NO"),
        (9, "Mumps", "NO"),
    ]
    tables["staged_files"] = _random_landing_files(rng)
    return tables


def _random_business_values(rng: random.Random, feed: Feed) -> list[str | None]:
    def random_value(column: str) -> str | None:
        if (
            column in ("patient_id", "doctor_id")
            and column != feed.key
            and rng.random() < 0.05
        ):
            return f"{column[0].upper()}99"
        return None if rng.random() < 0.1 else rng.choice(_VALUES[column])

    return [random_value(column) for column in feed.columns]


def _random_load_metadata(rng: random.Random, feed: Feed) -> tuple[datetime, str]:
    time_index = rng.randrange(len(_LOAD_TIMES))
    return _LOAD_TIMES[time_index], f"{feed.name}/{time_index // 2}.csv"


def _random_scd_validity(rng: random.Random) -> tuple[date, date | None, bool]:
    dates = [date(2023, month, 1) for month in (1, 2, 3)]
    return rng.choice(dates), rng.choice([*dates, None]), rng.random() < 0.5


def _random_landing_files(rng: random.Random) -> list[tuple[str, datetime, str]]:
    def format_csv_field(value: str | None) -> str:
        if value is None:
            return rng.choice(["", "NULL", "null", '""', '"NULL"'])
        should_quote = "," in value or rng.random() < 0.3
        return '"' + value.replace('"', '""') + '"' if should_quote else value

    def generate_csv(feed: Feed, header: str, line_ending: str) -> str:
        lines = [
            ",".join(
                map(
                    format_csv_field,
                    [
                        *_random_business_values(rng, feed),
                        *["CASH"] * len(feed.discarded),
                    ],
                )
            )
            for _ in range(25)
        ]
        malformed_lines = [
            "",
            " ",
            "END",
            f'"{lines[0]}',
            f'"a"b{lines[1]}',
            f"{lines[2]},",
            f"a\rb{lines[3]}",
        ]
        lines += [*malformed_lines, ",".join([*feed.columns, *feed.discarded])]
        rng.shuffle(lines)
        return line_ending.join([header, *lines]) + rng.choice(["", line_ending])

    files = {"Patients/wrong_case.csv": "h\n1,2,3,4,5\n", "top_level.csv": "h\n"}
    for feed in FEEDS:
        header = ",".join([*feed.columns, *feed.discarded])
        files |= {
            f"{feed.name}/plain.csv": generate_csv(feed, header, "\n"),
            f"{feed.name}/resent/again/windows.csv": generate_csv(
                feed, f"\ufeff{header.upper()}", "\r\n"
            ),
            f"{feed.name}/blank_first_line.csv": generate_csv(feed, "", "\n"),
            f"{feed.name}/_odd name: 100% [é]+.gz": generate_csv(feed, header, "\n"),
            f"{feed.name}/header_only.csv": header,
            f"{feed.name}/3.csv": "",
            f"{feed.name}_old/copy.csv": generate_csv(feed, header, "\n"),
        }
    return [(path, rng.choice(_LOAD_TIMES), text) for path, text in files.items()]
