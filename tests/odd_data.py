"""Generate small fuzz tables full of edge cases. All names, amounts and corruption are synthetic.

Values are drawn from short lists, so ties, duplicates, refunds and overlaps occur naturally.
"""

import random
from datetime import timedelta

from spendsift.schema import CELL_COLUMNS
from tests.helpers import GROUP_RULES, KEYWORD_RULES, NOON

DESCRIPTIONS = [
    "Hill Roastery #12",
    " HILL  ROASTERY #12 ",
    "HILL ROASTERS",
    "hill roaster",
    "Whole Foods Mkt",
    "RIDE EATS",
    "RIDE  EATS",
    "ESPRESSO BAR",
    "GRAND HOTEL",
    "GRAND HOTEL COFFEE",
    "epay order",
    "BUS TO AIRLINE",
    "SPA TREATMENT",
    "BATTERY AA",
    "AA 0012",
    "Café Crêpes",
    "ЛАВКА 7",
    'The "Old" Mill, Ltd',
    "two\nlines",
    "cr\rand\r\ncrlf",
    "back\\slash\\",
    "#1 SHOP",
    "1234 / 56",
    "🛒 MART",
    "ｚ WIDE",
    "__TOTAL__",
    "NA ",
    "N/A",
    "  ",
    "",
    None,
    "CORNER FLORIST SHOP",
]
LABELS = [
    None,
    None,
    None,
    "",
    " ",
    "Pharmacy",
    " GROCERY ",
    "grocery",
    "A/B",
    "A B",
    "a/b",
    "???",
    "007",
    "month",
    "Gifts, Donations",
    "Épicerie",
    "Lodging",
    "__ALL__",
    "__GROUP_SUBTOTAL__",
    "x.y`z",
    "Long " + "é" * 300,
]
MONEY_COLUMNS = [
    ["debit", "credit"],
    ["debit", "amount"],
    *[["amount"]] * 5,
    ["credit"],
    [],
]
AMOUNTS = ["5", "5.00", "$5", "12,50", "1e1", ".00005", "99.99", "$1,200.10", " 7.5\t"]
INVALID_AMOUNTS = [
    "0",
    "-0.00",
    "N/A",
    "",
    " ",
    "12-",
    "(-5)",
    "€5",
    "1e14",
    "0.00004",
    None,
]
INVALID_DATES = ["pending", "02/30/2024", "0001-01-01", "", " ", "NULL", None]
DATE_FORMATS = [
    "%Y-%m-%d",
    "%m/%d/%Y",
    "%d-%m-%Y",
    "%b %d, %Y",
    "%d %b %Y",
    "%Y-%m-%dT%H:%M:%S",
]
FOLDERS = [
    "a/h1/checking",
    "a/h1/card",
    "a/h1/card 2",
    "a/h2/card",
    "a/H2/card",
    "alone",
    "",
]
FILE_NAMES = ["jan.csv", "Jan.csv", "feb.csv", "é,1.csv", ""]

FUZZ_KEYWORD_RULES = [
    *KEYWORD_RULES,
    *KEYWORD_RULES[:2],
    (0, "Never", ""),
    (3, "Bakery", "foods"),
    (3, " Dining", "crêpes"),
    (5, "Coffee", "MILL, "),
    (7, "Marks", "#1"),
    (7, "Marks", "\\"),
    (9, "Airfare", "BUS TO"),
]
FUZZ_DRAFT_RULES = [
    (10 - priority, *rest) for priority, *rest in FUZZ_KEYWORD_RULES[3:]
]
FUZZ_GROUP_RULES = [
    (9, "pharmacy|x.y`z", "Late"),
    *GROUP_RULES,
    (5, "éPICERIE", "Household"),
]


def generate_fuzz_tables(seed, num_rows=1500):
    """Return the rows of each table in a fuzz dataset, keyed by table name."""
    rng = random.Random(seed)
    sources = [(folder, name) for folder in FOLDERS for name in FILE_NAMES]
    statement_rows = _rows(rng, sources[:-3], num_rows)
    row_ids = rng.sample(range(-num_rows, 5 * num_rows), len(statement_rows))
    statement_rows = [
        {**row, "row_id": row_id} for row, row_id in zip(statement_rows, row_ids)
    ]
    reexports = [
        {**row, "exported_at": NOON + timedelta(days=version)}
        for version in range(3)
        for row in _rows(rng, rng.sample(sources, 8), num_rows // 10)
    ]
    files = generate_fuzz_files(rng)
    paths = [
        "in",
        "in/a/",
        "in/a//",
        "in/b",
        "in/saved.csv",
        "in/none.csv",
        "in/none.csv/",
        "top.CSV",
        "top.CSV",
        "other/f1",
        "notes.txt",
        "",
        "IN",
    ]
    return {
        "statement_rows": statement_rows,
        "reexport_rows": reexports + rng.sample(reexports, len(reexports) // 5),
        "reviewed_labels": [
            (
                rng.choice([row["row_id"]] * 9 + [10**9]),
                NOON + timedelta(days=rng.randrange(2)),
                rng.choice(
                    [(row["description"] or "x")[0].upper()] * 12 + ["Other", None]
                ),
            )
            for row in rng.choices(statement_rows, k=num_rows)
        ],
        "statement_files": [
            (path, NOON + timedelta(days=rng.randrange(9)), data)
            for path, data in files.items()
        ],
        "input_paths": [(path,) for path in paths[seed % 2 :]],
        "enriched_files": [
            (f"kept/{n}.csv", _random_enriched_file(rng)) for n in range(40)
        ],
        "keyword_rules": FUZZ_KEYWORD_RULES,
        "draft_rules": FUZZ_DRAFT_RULES,
        "group_rules": FUZZ_GROUP_RULES,
    }


def generate_fuzz_files(rng, count=120):
    """Generate statement exports in mixed CSV dialects and an equal number of CSV noise files."""
    folders = ["in/a", "in/a/deep", "in/b", "in/bb", "in/saved.csv", "other"]
    suffixes = [".csv", ".csv", ".CSV", ".csv ", ".txt", " [1]+%20.csv"]
    contents = [_random_statement_file(rng) for _ in range(count)] + [
        _random_csv_noise(rng) for _ in range(count)
    ]
    contents += [
        None,
        b"",
        b"\xef\xbb\xbf",
        b"Table 1\n,,\n",
        *contents[:6],
        contents[0],
    ]
    files = {
        f"{rng.choice(folders)}/{rng.choice(['', '_', '.'])}f{index}{rng.choice(suffixes)}": data
        for index, data in enumerate(contents)
    }
    files_without_records = {
        "in/b/gone.csv": None,
        "in/b/zero.csv": b"",
        "in/b/quotes.csv": b"'',''",
    }
    return {**files, "top.CSV": contents[1], **files_without_records}


def _random_date(rng):
    if rng.random() < 0.1:
        return rng.choice(INVALID_DATES)
    days = rng.choice([rng.randrange(5), rng.randrange(5), 30 * rng.randrange(-14, 5)])
    return (NOON + timedelta(days=days + 14)).strftime(rng.choice(DATE_FORMATS))


def _random_amount(rng, negative_rate):
    if rng.random() < 0.12:
        return rng.choice(INVALID_AMOUNTS)
    amount = rng.choice(AMOUNTS)
    return (
        rng.choice(["-{}", "({})"]).format(amount)
        if rng.random() < negative_rate
        else amount
    )


def _rows(rng, sources, count):
    source_profiles = {
        source: (rng.choice(MONEY_COLUMNS), rng.choice([0.05, 0.16, 0.16, 0.9]))
        for source in sources
    }
    rows = []
    for source_row in rng.sample(range(-5, 4 * count), count):
        folder, name = source = rng.choice(sources)
        amount_columns, negative_rate = source_profiles[source]
        cells = {
            "posted_date": _random_date(rng),
            "transaction_date": rng.choice([None, _random_date(rng)]),
            "entry_date": rng.choice([None, _random_date(rng)]),
            "description": rng.choice(rng.choice([DESCRIPTIONS, DESCRIPTIONS[7:10]])),
            "memo": rng.choice([None, " note ", " ", "nan"]),
            "category": rng.choice(LABELS),
            "txn_type": rng.choice([None, "Sale"]),
            **{column: _random_amount(rng, negative_rate) for column in amount_columns},
        }
        if rng.random() < 0.02:
            cells = dict.fromkeys(CELL_COLUMNS, rng.choice([None, "", "N/A"]))
        loaded_at = NOON + timedelta(hours=6 * rng.randrange(12))
        source_metadata = {
            "source_dir": folder,
            "source_file": name,
            "source_row": source_row,
        }
        rows.append({**source_metadata, "loaded_at": loaded_at, **cells})
    return rows


def _random_csv_line(rng, cells, delimiter, quote, quote_all):
    def format_cell(cell):
        cell = cell or ""
        if quote_all or set(cell) & {delimiter, quote, "\r", "\n"}:
            return quote + cell.replace(quote, quote * 2) + quote
        return cell

    ragged_cells = rng.choice(
        [cells] * 8 + [cells[:-1], [*cells, "extra"], [*cells, ""], [], [""] * 3]
    )
    return delimiter.join(map(format_cell, ragged_cells))


def _random_statement_file(rng):
    column_specs = [
        (
            ["Posted Date", " POSTED  DATE ", "Date", "transaction_date"],
            lambda: _random_date(rng),
        ),
        (
            ["Description", "PAYEE", "Memo", "Narrative"],
            lambda: rng.choice(DESCRIPTIONS),
        ),
        (["Amount", "Amt", "Debit", "Amount ($)"], lambda: _random_amount(rng, 0.3)),
        (["aMOUNT", "Credit", "Ref"], lambda: _random_amount(rng, 0.3)),
        (["Category", "Type", "Details"], lambda: rng.choice(LABELS)),
    ]
    cell_factories = {rng.choice(names): make_cell for names, make_cell in column_specs}
    header = rng.sample(list(cell_factories), len(cell_factories))
    records = [
        [cell_factories[name]() for name in header] for _ in range(rng.randrange(25))
    ]
    if rng.random() < 0.85:
        records = [header, *records[:5], *[header] * (rng.random() < 0.2), *records[5:]]
    dialect = rng.choice(",;\t|"), rng.choice('""\''), rng.random() < 0.3
    preamble = rng.choice([[], [], [], ["Table 1;;"], ["", '"tABLE 2', " , "]])
    line_ending = rng.choice(["\n", "\r\n", "\r"])
    text = line_ending.join(
        preamble + [_random_csv_line(rng, cells, *dialect) for cells in records] + [""]
    )
    encoding = rng.choice(["utf-8", "utf-8", "utf-8-sig", "mac_roman", "latin-1"])
    return text.encode(encoding, "replace")[: rng.choice([None, None, None, -1, -9])]


def _random_csv_noise(rng):
    fragments = [
        ",",
        ",",
        ";",
        "\t",
        "|",
        '"',
        '"',
        "'",
        "\n",
        "\r",
        "\r\n",
        " ",
        "x",
        "5",
        "NA",
        "é",
    ]
    fragments += ["table ", "memo", "\x00", "\x85", " "]
    header = rng.choice(["", "memo,amt\n", "'Memo';'Value'\r", '"pa\nyee",memo\r\n'])
    return (header + "".join(rng.choices(fragments, k=rng.randrange(60)))).encode()


def _random_enriched_file(rng):
    values_by_column = {
        "Category": LABELS,
        "CategoryOriginal": LABELS,
        "CategoryGroup": LABELS,
        "_description_clean": DESCRIPTIONS,
        "_signed_amount": ["-5", "-5.00", "7", " -1e1 ", "$5", "(5)", "1,000", "", "x"],
        "posted_date": ["2024-01-05", "2/3/2024", "soon", ""],
        "category": ["ignored"],
        "memo": ["note", ""],
    }
    header = rng.choices(list(values_by_column), k=3) + [
        "_description_clean",
        "_signed_amount",
        "Category",
    ]
    rng.shuffle(header)
    records = [
        [rng.choice(values_by_column[name]) for name in header]
        for _ in range(rng.randrange(20))
    ]
    lines = [",".join(header)] + [
        _random_csv_line(rng, cells, ",", '"', False) for cells in records
    ]
    return rng.choice(["", "", "\n"]) + rng.choice(["\n", "\r\n", "\r"]).join(lines)
