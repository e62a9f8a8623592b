"""A plain-Python, file-by-file reading of the JSON inbox lines, used as the expected result."""

from __future__ import annotations

import fnmatch
import json
import os
import re
from decimal import Decimal
from collections import defaultdict

import pandas as pd

from menuflow.layout import LISTING_FIELDS

NUMERIC = re.compile(r"^([+-]?[0-9]+)(\.[0-9]*)?$")
RANGES = {"int": 2**31, "bigint": 2**63}


def files(folder: str) -> dict[str, list[tuple[int, str]]]:
    df = pd.read_parquet(os.path.join(folder, "feed_lines.parquet")).sort_values(["file_name", "line_no", "line_id"])
    out = defaultdict(list)
    for f, n, line in zip(df.file_name, df.line_no, df.line):
        out[f].append((int(n), line))
    return dict(out)


def is_pretty(name: str) -> bool:
    return "pretty_" in name.rsplit("/", 1)[-1]


def decode(text: str):
    """The one JSON value that ``text`` is, with decimals as written, or raise ValueError."""
    return json.loads(text, parse_float=Decimal)


def get(obj, key):
    if not isinstance(obj, dict):
        return None
    if obj.get(key) is not None:
        return obj[key]
    for k, v in obj.items():
        if k.lower() == key.lower():
            return v
    return None


def as_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float, Decimal)):
        return str(v)
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def typed(text, typ):
    if typ == "string" or text is None:
        return text
    m = NUMERIC.match(text)
    if not m:
        return None
    if typ == "double":
        return float(text)
    v = int(m.group(1))
    return v if -RANGES[typ] <= v < RANGES[typ] else None


def one_line_records(lines):
    """(line_no, element_index, corrupt, record) for one file."""
    out = []
    for n, line in lines:
        if not line.strip():
            continue
        try:
            v = decode(line)
        except ValueError:
            out.append((n, 0, True, None))
            continue
        if isinstance(v, dict):
            out.append((n, 0, False, v))
        elif isinstance(v, list) and all(isinstance(x, dict) for x in v):
            out.extend((n, i, False, x) for i, x in enumerate(v))
        else:
            out.append((n, 0, True, None))
    return out


def pretty_records(lines):
    text = "\n".join(line for _, line in lines)
    out, pos, dec = [], 0, json.JSONDecoder()
    while True:
        while pos < len(text) and text[pos].isspace():
            pos += 1
        if pos >= len(text):
            return out
        v, pos = dec.raw_decode(text, pos)
        out.append(v if isinstance(v, dict) else None)


def records(folder):
    """source_file -> list of parsed non-corrupt records."""
    out = {}
    for f, lines in files(folder).items():
        if is_pretty(f):
            out[f] = [r for r in pretty_records(lines) if r is not None]
        else:
            out[f] = [r for _, _, c, r in one_line_records(lines) if not c]
    return out


def flat(rec):
    rs = get(rec, "restaurants")
    if not isinstance(rs, list):
        return []
    rows = []
    for e in rs:
        r = get(e, "restaurant") if isinstance(e, dict) else None
        row = {}
        for name, path, _ in LISTING_FIELDS:
            v = r
            for k in path:
                v = get(v, k) if isinstance(v, dict) else None
            row[name] = as_text(v)
        rows.append(row)
    return rows


def kind(rec_restaurant, path):
    v = rec_restaurant
    for k in path:
        v = get(v, k) if isinstance(v, dict) else None
    if v is None:
        return None
    return "quoted" if isinstance(v, str) else "bare"


def glob(name: str, pattern: str) -> bool:
    return fnmatch.fnmatchcase(name.rsplit("/", 1)[-1], pattern)
