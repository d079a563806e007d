"""The tables of a small store as pandas frames, for plain versions of the jobs."""

import datetime as dt

import pandas as pd

from tests import brute

CURRENT = dt.datetime(2024, 7, 1)


def load(store):
    files = pd.read_parquet(f"{store}/data_files.parquet")
    lines = pd.read_parquet(f"{store}/data_lines.parquet")
    metas = pd.read_parquet(f"{store}/meta_files.parquet")
    return files, lines, metas


def first_specs(metas):
    out = {}
    for _, m in metas.sort_values("meta_path").iterrows():
        key = (m.root, m.source, m.table_name)
        if key in out:
            continue
        cols = []
        for line in m.content.split("\n"):
            if brute.java_trim(line) == "" or line.startswith("#"):
                continue
            cols.append(brute.java_trim(line.rstrip("|").split("|")[0]))
        out[key] = cols
    return out


def current_files(files, at=CURRENT):
    f = files[(files.received_at <= at) & (files.removed_at.isna() | (files.removed_at > at))]
    return f[f.file_name.str.endswith(".csv")]
