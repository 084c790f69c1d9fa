"""Pure-Python reference implementations of the library's logic, used as test oracles."""

import re
from collections import Counter, defaultdict
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from itertools import combinations

NULL_VALUES = {None, "", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan"}
WHITESPACE = "".join(
    chr(c) for c in range(0x3001) if chr(c).isspace() and not 0x1C <= c <= 0x1F
)
MONTHS = "jan feb mar apr may jun jul aug sep oct nov dec".split()
ROLE_ALIASES = {
    "description": ["description", "details", "payee", "memo"],
    "debit": ["debit", "withdrawal", "outflow"],
    "credit": ["credit", "deposit", "inflow"],
    "amount": ["amount", "amt", "value", "transaction_amount"],
}


def normalize_null(cell):
    return None if cell in NULL_VALUES else cell


def money(cell):
    text = (cell or "").strip(WHITESPACE).replace("$", "").replace(",", "")
    if text.startswith("(") and text.endswith(")"):
        text = "-" + text[1:-1]
    text = text.strip(WHITESPACE)
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, re.ASCII):
        return None
    if abs(float(text)) < 1e-9:
        return Decimal(0)
    if abs(float(text)) > 1e20:
        return None
    value = Decimal(text).quantize(Decimal("0.0001"), ROUND_HALF_UP)
    return value if abs(value) < 10**14 else None


def day(cell):
    text = (cell or "").strip(WHITESPACE)
    candidates = []
    if m := re.fullmatch(
        r"(\d{4})-(\d\d)-(\d\d)(?:[ T](\d\d):(\d\d):(\d\d))?", text, re.ASCII
    ):
        if not m[4] or (int(m[4]) < 24 and int(m[5]) < 60 and int(m[6]) < 60):
            candidates.append((m[1], m[2], m[3]))
    if m := re.fullmatch(r"(\d\d?)([/-])(\d\d?)\2(\d{4})", text, re.ASCII):
        candidates += [(m[4], m[1], m[3]), (m[4], m[3], m[1])]
    for pattern in (r"(?P<m>\w{3}) (?P<d>\d\d?),", r"(?P<d>\d\d?) (?P<m>\w{3})"):
        m = re.fullmatch(pattern + r" (?P<y>\d{4})", text, re.ASCII)
        if m and m["m"].lower() in MONTHS:
            candidates.append((m["y"], MONTHS.index(m["m"].lower()) + 1, m["d"]))
    for candidate in candidates:
        try:
            parsed = date(*map(int, candidate))
        except ValueError:
            continue
        return parsed if 1678 <= parsed.year <= 2261 else None
    return None


def slugify(name):
    return re.sub(r"[^\w.-]", "_", name).strip("_") or "uncategorized"


def records(text, delimiter, quote):
    """Parse delimited text into records, character by character. An empty line is an empty record."""
    parsed, cells, cell, pos = [], [], None, 0
    while pos < len(text):
        char = text[pos]
        pos += 1
        if char == quote and cell is None:
            cell = ""
            while pos < len(text) and (
                text[pos] != quote or text[pos + 1 : pos + 2] == quote
            ):
                cell += text[pos]
                pos += 2 if text[pos] == quote else 1
            pos += 1
        elif char == delimiter:
            cells, cell = [*cells, cell or ""], None
        elif char in "\r\n":
            pos += text[pos - 1 : pos + 1] == "\r\n"
            parsed.append([*cells, cell or ""] if cells or cell is not None else [])
            cells, cell = [], None
        else:
            cell = (cell or "") + char
    if cells or cell is not None:
        parsed.append([*cells, cell or ""])
    return parsed


class Statement:
    """Reference parser for a raw statement export, including encoding and dialect detection."""

    def __init__(self, content):
        try:
            self.encoding, text = "utf-8-sig", content.decode("utf-8-sig")
        except UnicodeDecodeError:
            self.encoding, text = "mac_roman", content.decode("mac_roman")
        newline_match = re.search("\r\n|\n|\r", text)
        self.line_ending = (
            newline_match and {"\r\n": "CRLF", "\n": "LF", "\r": "CR"}[newline_match[0]]
        )
        self.delimiter = ","
        self.quote = '"'
        self.has_header = True
        self.status = "empty"
        self.records = []
        self.names = None
        self.kept = []

        lines = re.findall("[^\r\n]*(?:\r\n|\n|\r)|[^\r\n]+", text)
        normalized_lines = [
            re.sub("[,;\t|\"']", "", line).strip(WHITESPACE).lower() for line in lines
        ]
        content_indices = [
            i
            for i, line in enumerate(normalized_lines)
            if line and not line.startswith("table ")
        ]
        if content_indices:
            self.lines_skipped = content_indices[0]
            self._read(
                text,
                lines[content_indices[0]].rstrip("\r\n"),
                "".join(lines[content_indices[0] :]),
            )

    def _read(self, text, first_line, body):
        self.delimiter = max(",;\t|", key=first_line.count)
        sample = text[:4096]
        first_char_counts = Counter(
            char
            for prev, char in zip("\n" + sample, sample)
            if prev in "\r\n" + self.delimiter
        )
        self.quote = "'" if first_char_counts["'"] > first_char_counts['"'] else '"'
        (first_record,) = records(first_line, self.delimiter, self.quote)
        self.has_header = all(
            money(cell) is None and day(cell) is None for cell in first_record
        )
        self.records = records(body, self.delimiter, self.quote)
        if not self.has_header:
            self.status = "no_header"
            self.kept = [record for record in self.records if set(record) - NULL_VALUES]
            return
        self.header, *self.records = self.records
        self.names = [
            re.sub(f"[{WHITESPACE}]+", "_", cell.strip(WHITESPACE).lower())
            for cell in self.header
        ]
        self.roles = {
            role: next((name for name in aliases if name in self.names), None)
            for role, aliases in ROLE_ALIASES.items()
        }
        self.status = "loaded" if self.roles["description"] else "no_description"
        num_columns = len(self.header)
        self.kept = [
            record
            for record in self.records
            if record[:num_columns] != self.header
            and set(record[:num_columns]) - NULL_VALUES
        ]

    def named_cells(self):
        """Yield each data record as a dict keyed by normalized header, using the first of any duplicates."""
        for record in self.kept if self.status == "loaded" else []:
            cells = {}
            for name, cell in zip(self.names, [*record, *[None] * len(self.names)]):
                cells.setdefault(name, normalize_null(cell))
            yield cells

    def rows(self):
        """Yield tuples of row number, three dates, description, bank label, debit, credit and amount."""
        for row_number, cells in enumerate(self.named_cells(), start=1):
            labels = (
                cells.get(name) for name in ("category", "categories", "cat", "type")
            )
            description, *money_cells = (
                cells.get(name) for name in self.roles.values()
            )
            dates = map(cells.get, ("transaction_date", "posted_date", "date"))
            yield (
                row_number,
                *dates,
                description,
                next(filter(None, labels), None),
                *money_cells,
            )


def parse_enriched_rows(text):
    """Yield each record of a categorized file as a dict keyed by header name."""
    header, *data = [record for record in records(text, ",", '"') if record] or [[]]
    for record in data:
        padded = [*record, *[None] * len(header)]
        yield {name: normalize_null(padded[header.index(name)]) for name in header}


def are_linked(left, right):
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) >= 12 and longer.startswith(shorter):
        return True
    if len(shorter) < 8 or len(longer) > len(shorter) + 1:
        return False
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def build_adjacency(names):
    """Map each name to its linked names, blocking on the first or last three characters.

    Linked names always share one of these blocking keys.
    """
    blocks = defaultdict(list)
    adjacency = {name: set() for name in names}
    for name in names:
        blocks["start", name[:3]].append(name)
        blocks["end", name[-3:]].append(name)
    for block in blocks.values():
        for left, right in combinations(block, 2):
            if are_linked(left, right):
                adjacency[left].add(right)
                adjacency[right].add(left)
    return adjacency


def bfs_levels(start, adjacency):
    """Yield the sets of nodes at distance 0, 1, 2, ... from ``start``."""
    frontier, visited = {start}, {start}
    while frontier:
        yield frontier
        frontier = {
            neighbor for node in frontier for neighbor in adjacency[node]
        } - visited
        visited |= frontier


def trigrams(name):
    return {name[i : i + 3] for i in range(len(name) - 2)}
