"""Generate small synthetic card tables that cover edge cases.

Each table is split across several files and is skewed: one key or one group of duplicates
accounts for about a third of its rows.
"""

import shutil
from datetime import date, datetime, timedelta, timezone
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from spendscape.schema import (
    COUNT_FEATURES,
    FEATURES,
    HOLDER_COLUMNS,
    HOLDER_SCHEMA,
    LEDGER_SCHEMA,
    SNAPSHOT_SCHEMA,
)

NAN, INFINITY = float("nan"), float("inf")
HEADER = ",".join(HOLDER_COLUMNS).upper()
PERIODS = [date(2023, 12, 31), date(2024, 1, 31), date(2024, 2, 29), date(2024, 5, 31)]
NEW_YEAR = datetime(2024, 1, 1, tzinfo=timezone.utc)


def make_holder(rng: Random, cust_id: str | None, habit: int | None = None) -> dict:
    """Generate a cardholder row: inactive (``habit`` 0), shopper (1) or cash advance user (2)."""
    habit = rng.randrange(3) if habit is None else habit
    row = {"cust_id": cust_id}
    for name in FEATURES:
        is_typical = habit == (1 if "purchases" in name else 2) or (
            habit and name == "payments"
        )
        level = rng.lognormvariate(0, 0.4) * (4 if is_typical else 0.5)
        if "cash" in name and not is_typical and rng.random() < 0.8:
            level = 0
        if name in COUNT_FEATURES:
            row[name] = round(5 * level)
        elif "frequency" in name or name == "prc_full_payment":
            row[name] = min(round(level * 1.3), 6) / 6
        else:
            row[name] = round(900.0 * level, -2 if name == "credit_limit" else 2)
    return row


def to_csv_line(row: dict, quote: str = "") -> str:
    """Format a cardholder row as a line of the CSV export."""
    return ",".join(
        f"{quote}{'' if value is None else value}{quote}" for value in row.values()
    )


def write_edge_case_tables(output_dir: Path, settings_from: Path) -> None:
    """Write all tables to ``output_dir``, copying the manually maintained settings tables."""
    rng = Random(7)
    for name in ("feature_specs", "preset_centers", "preset_gaussians"):
        shutil.copyfile(
            settings_from / f"{name}.parquet", output_dir / f"{name}.parquet"
        )
    tables = {
        "card_holders": (_make_holders(rng), to_arrow_schema(HOLDER_SCHEMA)),
        "card_snapshots": (_make_snapshots(rng), to_arrow_schema(SNAPSHOT_SCHEMA)),
        "card_ledger": (_make_ledger(rng), to_arrow_schema(LEDGER_SCHEMA)),
        "card_accounts": (_make_accounts(rng), None),
        "card_programs": (_make_programs(), None),
        "card_csv_lines": (_make_csv_lines(rng), None),
        "embeddings": (_make_embeddings(rng), None),
    }
    for name, (rows, schema) in tables.items():
        rng.shuffle(rows)
        table = pa.Table.from_pylist(rows, schema)
        (output_dir / f"{name}.parquet").mkdir()
        for part in range(3):
            part_table = table.take(list(range(part, len(rows), 3)))
            pq.write_table(
                part_table, output_dir / f"{name}.parquet" / f"part-{part}.parquet"
            )


def _inject_bad_values(rng: Random, rows: list[dict]) -> list[dict]:
    for row in rng.sample(rows, len(rows) // 8):
        for name in rng.sample(FEATURES, rng.choice([1, 1, 3])):
            bad_doubles = [None, NAN, INFINITY, -INFINITY, -0.5, -0.0, 1.5]
            row[name] = rng.choice(
                [None, -1] if name in COUNT_FEATURES else bad_doubles
            )
    return rows


def _make_holders(rng: Random) -> list[dict]:
    edge_case_ids = [
        None,
        None,
        "",
        " ",
        "h1",
        " H1 ",
        "H1\t",
        "Ｈ１",
        "ｈ１",
        "é",
        "É",
        "H" * 3000,
    ]
    ids = [f"H{i}" for i in range(300)] + edge_case_ids + ["H2"] * 80
    rows = _inject_bad_values(rng, [make_holder(rng, cust_id) for cust_id in ids])
    outlier = {**make_holder(rng, "DISTANT"), "purchases": 4e6, "cash_advance": 9e5}
    # Evenly spaced cardholders between the inactive and cash advance clusters.
    inactive_holder = make_holder(rng, "BETWEEN", habit=0)
    intermediate_rows = [
        inactive_holder | {"cash_advance": 500.0 * step} for step in range(25)
    ]
    duplicates = [make_holder(rng, "H2", habit=1)] * 100
    return [
        *rows,
        outlier,
        *intermediate_rows,
        dict.fromkeys(HOLDER_COLUMNS),
        *duplicates,
    ]


def _make_snapshots(rng: Random) -> list[dict]:
    rows = []
    for cust_id in (
        [f"H{i}" for i in range(200, 330)] + [None, "h201", "H201 ", ""] + ["H2"] * 40
    ):
        habit = rng.randrange(3)
        for period in PERIODS:
            for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 2])):
                metadata = {
                    "program_id": rng.choice(
                        [None, 1, 1, 1, 2, 3, 4, 2**60 + 1, 2**60 + 2]
                    ),
                    "period_end": period,
                    "issued_at": NEW_YEAR + timedelta(days=rng.choice([160, 160, 200])),
                }
                resample_habit = rng.random() < 0.2
                rows.append(
                    metadata
                    | make_holder(rng, cust_id, None if resample_habit else habit)
                )
                if habit == 2 and not resample_habit:
                    rows[-1]["purchases"] = 0.0
    rng.shuffle(rows)
    rows = [
        {"snapshot_id": i, **row} for i, row in enumerate(_inject_bad_values(rng, rows))
    ]
    sole_holder_row = {
        **rows[0],
        **make_holder(rng, "LONE"),
        "snapshot_id": -1,
        "program_id": 5,
    }
    return rows + rows[:30] + [sole_holder_row] * 300


def _make_ledger(rng: Random) -> list[dict]:
    kinds = ["oneoff", "installment", "cash", "payment", "full_payment"]
    rows = []
    for entry_id in range(1500):
        occurred_at = NEW_YEAR + rng.choice(
            [timedelta(days=rng.uniform(-40, 400))] * 8
            + [timedelta(days=182), timedelta(days=182, microseconds=-1)]
        )
        week = timedelta(hours=168)
        booking_delay = rng.choice([week / 9, week, week + timedelta.resolution])
        cust_id = rng.choice(
            [f"H{rng.randrange(40)}"] * 9 + ["H2"] * 6 + [None, "h3", "NEW"]
        )
        rows.append(
            {
                "entry_id": entry_id,
                "cust_id": cust_id,
                "occurred_at": occurred_at,
                "booked_at": occurred_at + booking_delay,
                "kind": rng.choice(kinds * 4 + ["fee", "ONEOFF", "cash ", None]),
                "amount_cents": rng.choice(
                    [rng.randrange(-9000, 90000)] * 20 + [None, 0]
                ),
                "memo": rng.choice([None, "", "x" * 50]),
            }
        )
    refund = {"entry_id": -1, "cust_id": "H41", "kind": "oneoff", "amount_cents": -500}
    return rows + rows[:50] + [rows[0] | refund] * 700


def _make_accounts(rng: Random) -> list[dict]:
    return [
        {
            "cust_id": f"H{i}",
            "opened_on": rng.choice([date(2015 + i % 9, 1 + i % 12, 28)] * 9 + [None]),
            "credit_limit": rng.choice([500.0 * (i + 1)] * 9 + [None, NAN]),
            "opening_balance": rng.choice(
                [round(rng.uniform(0, 9e3), 2)] * 9 + [None, NAN]
            ),
        }
        for i in range(1, 45)
    ]


def _make_programs() -> list[dict]:
    tiers = {
        1: "basic",
        2: "Basic",
        3: None,
        5: "unknown",
        6: "travel",
        2**60 + 1: "basic",
    }
    return [
        {"program_id": i, "program_name": f"P{i}", "tier": tier}
        for i, tier in tiers.items()
    ]


def _make_csv_lines(rng: Random) -> list[dict]:
    def make_line(**overrides) -> str:
        return to_csv_line(make_holder(rng, f"C{rng.randrange(10**6)}") | overrides)

    # Synthetic malformed and edge-case field values.
    bad_doubles = ["", "NaN", "nan", "n/a", "$3.10", '"1,204.50"']
    bad_doubles += ["1e999", "9" * 400, "1.2.3", ".", "Infinity", "1d", " 1", "0x1"]
    valid_doubles = ["+1.5", "-2", "1.5E2", "2e-3", ".5", "7.", '"8.25"']
    edge_case_counts = ["", "2.0", "1e1", "NaN", "2147483648", "+3", "007", "３"]
    edge_case_lines = [
        *(make_line(purchases=text) for text in bad_doubles + valid_doubles),
        *(make_line(tenure=text) for text in edge_case_counts),
        *(
            make_line(cust_id=text)
            for text in ["", '""', " c1 ", '"a,b"', "#1", "NaN", '"x\\"', "Ｃ１"]
        ),
        make_line(balance="", payments="?"),
        make_line() + ",",
        make_line() + ",a note, with commas" * 40,
        *("", "   ", HEADER, "short,1,2", "," * 17),
    ]
    lines_by_file = {
        "damaged.csv": edge_case_lines + [make_line() for _ in range(90)],
        "quoted 100%+.csv": [
            to_csv_line(make_holder(rng, f"Q{i}"), '"') for i in range(80)
        ],
        "copies.csv": [make_line()] * 100,
        "wide_counts.csv": [
            make_line(tenure=2**40, purchases_trx=2**70, balance=""),
            "12,,1",
        ],
        "header_only.csv": [],
    }
    return [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, lines in lines_by_file.items()
        for line_no, text in enumerate([HEADER, *lines], start=1)
    ]


def _make_embeddings(rng: Random) -> list[dict]:
    vectors = [
        [rng.gauss(i % 3 == j % 4, 0.5) for j in range(63)] + [0.1] for i in range(90)
    ]
    invalid = [
        None,
        [],
        [1.0] * 63,
        [1.0] * 65,
        *([x] + [1.0] * 63 for x in (None, NAN, INFINITY)),
    ]
    vectors += invalid + vectors[:1] * 45
    return [
        {"vec_id": i, "embedding": vector, "label": 0}
        for i, vector in enumerate(vectors)
    ]
