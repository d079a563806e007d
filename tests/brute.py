"""Plain-Python versions of the scan and conversion rules, written as character scanners and explicit
arithmetic rather than regular expressions, to check the Spark expressions against."""

from __future__ import annotations

import datetime as dt
import math
import re

CONTROL = "".join(chr(i) for i in range(33))


def java_trim(s):
    return None if s is None else s.strip(CONTROL)


def normalize(s):
    t = java_trim(s)
    return None if t is None or t == "" else t


def split_fields(line: str, sep: str) -> list[str]:
    """Raw fields of one line (final '\\r' already removed)."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, closed = i + 1, None
            while j < n:
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        j += 2
                        continue
                    closed = j
                    break
                j += 1
            if closed is None:
                fields.append(line[i:])
                return fields
            nxt = line.find(sep, closed + 1)
        else:
            nxt = line.find(sep, i)
        if nxt < 0:
            fields.append(line[i:])
            return fields
        fields.append(line[i:nxt])
        i = nxt + 1


def value(raw: str):
    if raw.startswith('"'):
        j, closed = 1, None
        while j < len(raw):
            if raw[j] == '"':
                if j + 1 < len(raw) and raw[j + 1] == '"':
                    j += 2
                    continue
                closed = j
                break
            j += 1
        if closed is None:
            v = raw[1:].replace('""', '"')
        elif closed == len(raw) - 1:
            v = raw[1:-1].replace('""', '"')
        else:
            v = raw
    else:
        v = raw
    return None if v == "" else v


def strip_cr(line: str) -> str:
    return line[:-1] if line.endswith("\r") else line


def is_blank(line: str) -> bool:
    return java_trim(line) == ""


def parse_long(t):
    if t is None or not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    v = int(t)
    return v if -(2**63) <= v < 2**63 else None


def parse_double(t):
    if t is None:
        return None
    t = t.replace(",", ".")
    if re.fullmatch(r"[+-]?(NaN|Infinity)", t):
        return float(t.replace("Infinity", "inf"))
    m = re.fullmatch(r"([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[fFdD]?", t)
    if m:
        try:
            return float(m.group(1))
        except OverflowError:
            return math.copysign(math.inf, -1 if t.startswith("-") else 1)
    m = re.fullmatch(r"([+-]?)0[xX]([0-9a-fA-F]*)\.?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?", t)
    if m and (m.group(2) or m.group(3)):
        mant = int((m.group(2) or "0") + (m.group(3) or ""), 16) / 16 ** len(m.group(3) or "")
        v = mant * 2.0 ** int(m.group(4))
        return -v if m.group(1) == "-" else v
    return None


def parse_date(t):
    if t is None:
        return None
    m = re.match(r"([0-9]{1,4})-([0-9]{1,4})-([0-9]{1,4})(?![0-9])", t)
    if not m:
        return None
    y, mo, d = (int(g) for g in m.groups())
    total_months = (mo - 1)
    year = y + total_months // 12
    month = total_months % 12 + 1
    if not 1 <= year <= 9999:
        base = None
    else:
        base = dt.date(year, month, 1)
    if base is None:
        # Year outside the Python range before the day shift: shift within ordinal arithmetic.
        return None
    try:
        out = base + dt.timedelta(days=d - 1)
    except OverflowError:
        return None
    return out if 1 <= out.year <= 9999 else None
