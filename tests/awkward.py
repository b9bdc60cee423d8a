"""A small synthetic dataset with deliberate ties, duplicates, nulls and malformed text.

Values are drawn from low-cardinality lists so that every tie-breaker is exercised.
"""

import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from indexfeed import schemas
from tests.builders import (
    HEADER,
    TOTAL_LABEL,
    make_arrow_table,
    make_file_bytes,
    make_raw_row,
)

SCHEMAS = {
    "raw_holdings": schemas.RAW_SCHEMA,
    "landing_files": schemas.LANDING_SCHEMA,
    "index_definitions": schemas.INDEX_DEFINITIONS_SCHEMA,
    "listings": schemas.LISTINGS_SCHEMA,
    "ticker_changes": schemas.TICKER_CHANGES_SCHEMA,
    "trading_days": schemas.TRADING_DAYS_SCHEMA,
    "closing_prices": schemas.CLOSING_PRICES_SCHEMA,
    "share_splits": schemas.SHARE_SPLITS_SCHEMA,
}

SYMBOLS = [f"S{number:02}" for number in range(24)]
EDGE_CASE_SYMBOLS = [
    "0012",
    "NA",
    "s01",
    "S02 ",
    " s03",
    "",
    "Ção",
    "Ａ",
    "\U0001f4c8",
    f"{TOTAL_LABEL} ",
    "a/b=c%20",
]
MAX_BIGINT_TEXT = "9.223.372.036.854.775.807"
EDGE_CASE_QUANTITIES = [
    None,
    "",
    "0",
    "-5",
    "+7",
    " 12 ",
    "\t12",
    "1.5",
    "1.234,56",
    "1 2",
    "٣",
    MAX_BIGINT_TEXT,
    MAX_BIGINT_TEXT + "0",
    ".",
]
EDGE_CASE_WEIGHTS = [
    None,
    "",
    "0",
    "-0,000",
    "-1,5",
    "+2",
    " 2,5 ",
    "2.5",
    ",5",
    "5,",
    "1.234,5",
    "5%",
    "1e3",
    "NaN",
    "3d",
]
EDGE_CASE_DATES = [
    "31-02-24",
    "00-00-00",
    "1-3-24",
    "01-03-2024",
    "01/03/24",
    " 01-03-24",
]
SHARE_CLASSES = ["ON", "ON  S1", " PN", "PNA  XD", "UNT", "UNTX", "on", "", None]

# Every other day over about four months, including weekends, with a one-month gap.
DAYS = [
    date(2024, 1, 2) + timedelta(days=offset)
    for offset in range(0, 130, 2)
    if not 32 <= offset < 60
]
DAYS += [date(2024, 3, 5), date(2024, 3, 7), date(2024, 3, 31)]


def write_empty_dataset(folder: Path) -> str:
    return _write_tables(folder, {name: [] for name in SCHEMAS})


def write_edge_case_dataset(folder: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    raw_rows = _make_raw_rows(rng)
    return _write_tables(
        folder,
        {
            "raw_holdings": raw_rows,
            "landing_files": _make_deliveries(rng, raw_rows),
            "index_definitions": _make_definitions(),
            "listings": _make_listings(rng),
            "ticker_changes": _make_ticker_changes(rng),
            "trading_days": _make_trading_days(rng),
            "closing_prices": _make_prices(rng),
            "share_splits": _make_splits(rng),
        },
    )


def _write_tables(folder: Path, tables: dict[str, list[dict]]) -> str:
    for name, rows in tables.items():
        table = make_arrow_table(rows, SCHEMAS[name])
        if name == "raw_holdings":
            table = table.drop_columns("file_id")
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def _make_raw_rows(rng: random.Random) -> list[dict]:
    # K0 to K3 form a chain of near-duplicates in which K0 and K3 are not similar; TWIN has the same constituents as K0.
    constituents = {f"K{offset}": SYMBOLS[offset : offset + 9] for offset in range(4)}
    constituents |= {
        "TWIN": SYMBOLS[:9],
        "FIVE": SYMBOLS[15:20],
        "FOUR": SYMBOLS[15:19],
        "ONE": SYMBOLS[:1],
    }
    constituents |= {"WIDE": SYMBOLS + EDGE_CASE_SYMBOLS, "OLD": SYMBOLS[5:12]}
    rows = []
    for index_code, symbols in constituents.items():
        days = sorted(
            day
            for day in DAYS
            if rng.random() < 0.9 and (index_code != "OLD" or day.month == 1)
        )
        quantities = {
            symbol: rng.choice([100, 200, 300, 400, 1000]) for symbol in symbols
        }
        holdings = []
        for day in days:
            is_last_day = day == days[-1]
            if rng.random() < 0.3:
                for symbol in rng.sample(symbols, rng.randint(1, len(symbols))):
                    quantities[symbol] = rng.choice([55, 100, 190, 200, 300, 400, 1000])
            if is_last_day or not holdings or rng.random() > 0.15:
                held_symbols = [
                    symbol for symbol in symbols if is_last_day or rng.random() < 0.88
                ]
                holdings = [
                    _make_holding(rng, symbol, quantities[symbol], is_last_day)
                    for symbol in held_symbols
                ]
            rows += _make_file_rows(rng, index_code, day, holdings)
    for date_token in EDGE_CASE_DATES:
        rows += [
            make_raw_row(
                symbol,
                date_token,
                index_code="K0",
                loaded_at=_make_load_timestamp(rng, DAYS[3]),
            )
            for symbol in SYMBOLS[:3]
        ]
    rows += [
        make_raw_row("HUGE", day, quantity=MAX_BIGINT_TEXT, index_code=index_code)
        for day in DAYS[:2]
        for index_code in ("OLD", "ONE")
    ]
    rows += [
        make_raw_row("HUGE", DAYS[2], quantity=f"-{MAX_BIGINT_TEXT}", index_code="OLD")
    ]
    rows += [
        make_raw_row(TOTAL_LABEL, DAYS[0], index_code="BARE"),
        make_raw_row("NEG", DAYS[0], "-1", index_code="SHORT"),
    ]
    rows += [
        make_raw_row("S00", DAYS[4], index_code="K1", file_name="K1Dia_01-06-24.csv")
    ]
    rows += [make_raw_row(None, DAYS[5], None, index_code="BARE", quantity=None)]
    rng.shuffle(rows)
    undated_rows = [
        make_raw_row(symbol, "", index_code="K0")
        for symbol in (SYMBOLS[0], SYMBOLS[0], SYMBOLS[1])
    ]
    return rows + _make_misplaced_comma_rows() + undated_rows


def _make_misplaced_comma_rows() -> list[dict]:
    """Build rows for files that reconcile except for one weight. In the last file, either of two rows could be wrong."""
    rows = []
    for day, weights in zip(
        DAYS, [("600,000", "35", "5"), ("60", "35,001", "50,0"), ("50", "45", "50")]
    ):
        rows += [
            make_raw_row(symbol, day, weight, index_code="COMMA")
            for symbol, weight in zip(SYMBOLS, weights)
        ]
        rows += [
            make_raw_row(
                TOTAL_LABEL, day, "100,000", index_code="COMMA", quantity="300"
            )
        ]
    return rows


def _make_holding(
    rng: random.Random, symbol: str, quantity: int, force_valid_weight: bool
) -> dict:
    valid_weight = (
        "2,000"
        if symbol == "S04"
        else rng.choice(["1,000", "1,100", "1,1", "1,250", "1,375", "1,000", "11,0"])
    )
    return {
        "code": symbol,
        "name": rng.choice([f"{symbol} SA"] * 6 + [f"{symbol} S/A", "Água", None]),
        "share_class": rng.choice(SHARE_CLASSES[:2] * 4 + SHARE_CLASSES),
        "quantity": (
            rng.choice(EDGE_CASE_QUANTITIES) if rng.random() < 0.08 else str(quantity)
        ),
        "weight": (
            rng.choice(EDGE_CASE_WEIGHTS)
            if not force_valid_weight and rng.random() < 0.08
            else valid_weight
        ),
    }


def _make_file_rows(
    rng: random.Random, index_code: str, day: date, holdings: list[dict]
) -> list[dict]:
    loaded_at = _make_load_timestamp(rng, day)
    rows = [
        {
            **make_raw_row(None, day, index_code=index_code, loaded_at=loaded_at),
            **holding,
        }
        for holding in holdings
    ]
    for row in rng.sample(rows, min(len(rows), rng.choice([0, 0, 0, 1, 3]))):
        revision = rng.choice(
            [
                {},
                {"weight": "1,250"},
                {"quantity": None},
                {"share_class": "UNT"},
                {"name": None},
            ]
        )
        redelivery = rng.choice(
            [
                {},
                {
                    "file_name": f"rev_{row['file_name']}",
                    "loaded_at": _make_load_timestamp(rng, day),
                },
            ]
        )
        rows += [{**row, **revision, **redelivery}] * rng.choice([1, 2])
    numeric_rows = [
        row
        for row in rows
        if (row["quantity"] or "").isascii() and (row["quantity"] or "").isdigit()
    ]
    total_columns = {
        "quantity": str(sum(int(row["quantity"]) for row in numeric_rows)),
        "loaded_at": loaded_at,
    }
    total_row = make_raw_row(
        TOTAL_LABEL,
        day,
        rng.choice(["1,000", "1,100", "1,0005", None]),
        index_code=index_code,
        **total_columns,
    )
    return rows + [total_row] * rng.choice([1, 1, 1, 1, 0, 2])


def _make_load_timestamp(rng: random.Random, day: date) -> datetime:
    base_time = datetime(day.year, day.month, day.day, 20, tzinfo=UTC)
    delay_hours = rng.choice([0, 0, 0, 0, 0, 4, 4, 5, 52, -30, 2000])
    return base_time + timedelta(
        hours=delay_hours, microseconds=rng.choice([0, 0, 0, 1, -1])
    )


def _make_deliveries(rng: random.Random, raw_rows: list[dict]) -> list[dict]:
    lines = [
        "S00;PLAIN;ON;1.000;1,5",
        "S01;TRAILING;ON;1.000;1,5;;;",
        'S02;"A;B ""X""";ON;2.000;2,5;',
        '"S03";"";"ON";"3";"3,5";""',
        'S04;MID"QUOTE;ON;4;4,5',
        "S05;SHORT",
        "S06;LONG;ON;6;6,5;;extra",
        'S07;LONG;ON;7;7,5;";"',
        ";NO CODE;ON;8;8,5",
        ";",
        "NA;N/A;null;None;nan",
        '"NULL"; NA;#;\\;\x85\xa0',
        f'S08;"{"x;" * 4000}";ON;9;9,5',
        "S09;CARRIAGE\rRETURN;ON;1;1",
        "\t",
        "",
        "   ",
        f"{TOTAL_LABEL};;;21.030;100,000",
        f'"{TOTAL_LABEL}";;;1;1',
    ]
    ingested_names = sorted(
        {row["file_name"] for row in raw_rows if row["index_code"] == "ONE"}
    )[:3]
    names = [
        f"K{number}Dia_0{day}-06-24.csv" for number in range(2) for day in (1, 3)
    ] + ingested_names
    names += [
        "rev_K0Dia_03-06-24.csv",
        "xK9Dia_31-02-24.csv.csv",
        "_ADia_04-06-24.csv_BDia_05-06-24.csv",
    ]
    names += [
        "Dia_03-06-24.csv",
        "K0Dia_03-06-24 (1).csv",
        "K0Dia_03-06-2024.csv",
        "K0Dia_03-06-24.CSV",
        "_notas.txt",
    ]
    contents = [
        b"",
        b"only a title",
        make_file_bytes([]),
        b"<html>error</html>\n\n",
        b"\n\n\n\nS00;LATE START;ON;1;1\r",
    ]
    contents += [b"\xef\xbb\xbf" + f"03/06/24\n{HEADER}\nS00;AÇÃO;ON;1;1".encode()]
    contents += [
        f"1/06/24 03/06/24\r\n{HEADER};;\r\n{TOTAL_LABEL}".encode("iso-8859-1")
    ]
    files = []
    for name in names:
        for _ in range(rng.choice([1, 2, 3])):
            body = make_file_bytes(
                rng.choices(lines, k=12),
                rng.choice(["\n", "\r\n"]),
                "Carteira 03/06/24",
            )
            files.append(
                (
                    name,
                    rng.choice([None] * 7 + ["old"]),
                    rng.choice([body] * 3 + contents[:3]),
                )
            )
    files += [
        (f"ODD{number}Dia_03-06-24.csv", None, content)
        for number, content in enumerate(contents)
    ]
    files += [
        ("ALLDia_03-06-24.csv", None, make_file_bytes(lines)),
        ("copy.csv", "", make_file_bytes(lines)),
    ]
    files += [("K0Dia_00-00-00.csv", None, b"")]
    timestamps = [datetime(2024, 6, day, tzinfo=UTC) for day in (14, 15, 15, 16)]
    file_ids = rng.sample(range(-5, 1000), len(files))
    return [
        {
            "file_id": file_id,
            "file_name": name,
            "folder": folder,
            "landed_at": rng.choice(timestamps),
            "content": content,
        }
        for file_id, (name, folder, content) in zip(file_ids, files, strict=True)
    ]


def _make_definitions() -> list[dict]:
    rows = [
        ("WIDE", "Wide", None, 5, None, None),
        ("K0", "Chain", "WIDE", 12, date(2024, 1, 10), None),
        ("K1", None, "K0", 0, date(1990, 1, 1), date(2024, 3, 15)),
        ("K2", "Own parent", "K2", -3, None, date(2030, 1, 1)),
        ("TWIN", "Orphan", "GONE", 100, date(2024, 4, 1), date(2024, 3, 1)),
        ("FIVE", "Tight", "FOUR", 20, date(2024, 3, 9), date(2024, 3, 10)),
        ("FOUR", "Loose", "OLD", 26, None, None),
        ("ONE", "Single", "SHORT", 1, date(2031, 1, 1), None),
        ("SILENT", "Never delivered", "WIDE", None, date(2023, 12, 30), None),
        ("BARE", "Only totals", None, None, None, None),
    ]
    return [
        dict(zip(schemas.INDEX_DEFINITIONS_SCHEMA.names, row, strict=True))
        for row in rows
    ]


def _make_listings(rng: random.Random) -> list[dict]:
    sectors = ["Bancos", "Bancos", "bancos", "Água", "Energia", "?", "", None]
    codes = SYMBOLS[:20] + ["0012", "ÇãO", "UNUSED"]
    return [
        {"code": code, "issuer_id": rng.randint(1, 8), "sector": rng.choice(sectors)}
        for code in codes
    ]


def _make_ticker_changes(rng: random.Random) -> list[dict]:
    chained_changes = [
        (f"C{step}", f"C{step + 1}", date(2024, 4, 1) + timedelta(days=step))
        for step in range(37)
    ]
    codes = SYMBOLS[:8] + SYMBOLS[20:]
    random_changes = [
        (rng.choice(codes), rng.choice([*codes, None]), rng.choice(DAYS[::6]))
        for _ in range(40)
    ]
    changes = [
        *chained_changes,
        *random_changes,
        *random_changes[:5],
        ("S10", "C0", date(2024, 3, 5)),
        ("S11", "S11", date(1999, 1, 1)),
    ]
    change_ids = rng.sample(range(1000), len(changes))
    return [
        dict(
            zip(schemas.TICKER_CHANGES_SCHEMA.names, (change_id, *change), strict=True)
        )
        for change_id, change in zip(change_ids, changes, strict=True)
    ]


def _make_trading_days(rng: random.Random) -> list[dict]:
    days = [
        date(2023, 12, 27) + timedelta(days=offset)
        for offset in range(160)
        if rng.random() < 0.97
    ]
    return [
        {"trade_date": day, "is_open": day.weekday() < 5 and rng.random() < 0.95}
        for day in [date(1999, 3, 1), *days]
    ]


def _make_prices(rng: random.Random) -> list[dict]:
    timestamps = [datetime(2024, 6, day, tzinfo=UTC) for day in (1, 1, 2)]
    closing_prices = [None, 0, -5, 90, 100, 110, 120]
    rows = [
        (
            rng.choice(SYMBOLS + EDGE_CASE_SYMBOLS),
            rng.choice(DAYS),
            rng.choice(closing_prices),
        )
        for _ in range(1500)
    ]
    return [
        dict(
            zip(
                schemas.CLOSING_PRICES_SCHEMA.names,
                (*row, rng.choice(timestamps)),
                strict=True,
            )
        )
        for row in rows
    ]


def _make_splits(rng: random.Random) -> list[dict]:
    share_counts = [None, 0, 1, 1, 2, 2, 10]
    splits = [
        (
            rng.choice([*SYMBOLS, "UNUSED"]),
            rng.choice(DAYS[::4]),
            *rng.choices(share_counts, k=2),
        )
        for _ in range(120)
    ]
    split_ids = rng.sample(range(1000), len(splits))
    return [
        dict(zip(schemas.SHARE_SPLITS_SCHEMA.names, (split_id, *split), strict=True))
        for split_id, split in zip(split_ids, splits, strict=True)
    ]
