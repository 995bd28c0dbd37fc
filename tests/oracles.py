"""Plain-Python versions of the jobs, used as brute-force references in tests.

They read the parquet tables with pyarrow and parse CSV with the standard
``csv`` module, row by row, so they share no code with the Spark jobs.
"""

from __future__ import annotations

import csv
import datetime as dt
import fnmatch
import json
import math
import re
from collections import defaultdict

import pyarrow.parquet as pq

NULL_TOKENS = {
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
}


def rows(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def layouts(tables_dir: str) -> dict[str, list[tuple[str, str]]]:
    seen = {}
    for r in rows(tables_dir, "field_layouts"):
        seen[(r["layout"], r["position"])] = (r["field"], r["spark_type"])
    out = defaultdict(list)
    for (layout, _pos), cell in sorted(seen.items()):
        out[layout].append(cell)
    return dict(out)


def parse_record(text: str) -> list[str]:
    return next(csv.reader([text])) if text != "" else []


def dedupe(names: list[str]) -> list[str]:
    out, seen = [], defaultdict(int)
    for n in names:
        k = seen[n]
        out.append(n if k == 0 else f"{n}.{k}")
        seen[n] += 1
    return out


def files(tables_dir: str) -> dict[str, list[tuple[int, str]]]:
    """file_path -> [(record_no, text)] sorted, copies of a record counted once."""
    recs = {}
    for r in rows(tables_dir, "snapshot_rows"):
        recs[(r["file_path"], r["record_no"])] = r["text"]
    out = defaultdict(list)
    for (path, no), text in recs.items():
        out[path].append((no, text))
    for v in out.values():
        v.sort()
    return dict(out)


def folder(path: str) -> str:
    return path.rsplit("/", 1)[0] if "/" in path else ""


def base(path: str) -> str:
    return path.rsplit("/", 1)[-1]


def board_folder(f: str) -> bool:
    return f != "" and "/" not in f and not f.endswith("_rejects")


def parse_typed(cell, spark_type):
    if cell is None:
        return None
    if spark_type == "bigint":
        m = re.fullmatch(r"([+-]?[0-9]+)(\.0+)?", cell)
        if not m:
            return None
        v = int(m.group(1))
        return v if -(2**63) <= v < 2**63 else None
    if spark_type == "double":
        if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", cell):
            return None
        return float(cell)
    if spark_type == "boolean":
        return {"True": True, "False": False}.get(cell)
    if spark_type == "date":
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", cell):
            return None
        try:
            return dt.date.fromisoformat(cell)
        except ValueError:
            return None
    return cell


def render(value, spark_type):
    if value is None:
        return None
    if spark_type == "double":
        if math.isnan(value) or math.isinf(value):
            return None
        import decimal
        s = format(decimal.Decimal(repr(value)), "f")
        return s if "." in s else s + ".0"
    if spark_type == "boolean":
        return "True" if value else "False"
    if spark_type == "date":
        return value.isoformat()
    return str(value)


def combine(tables_dir: str, pattern: str, layout: str, category: str = "Residential"):
    lay = layouts(tables_dir)
    types = {}
    for f, t in lay[layout]:
        types.setdefault(f, t)
    by_folder = defaultdict(list)
    for path, recs in files(tables_dir).items():
        f = folder(path)
        if board_folder(f) and fnmatch.fnmatchcase(base(path), pattern) and "_filled" not in path:
            by_folder[f].append((path, recs))
    out = []
    for f, fl in by_folder.items():
        fl.sort()
        names_all = []
        parsed = []
        for path, recs in fl:
            header = dedupe(parse_record(recs[0][1]))
            for n in header:
                if n not in names_all:
                    names_all.append(n)
            for no, text in recs[1:]:
                if text == "":
                    continue
                cells = parse_record(text)
                if len(cells) > len(header):
                    raise ValueError("long record")
                cells += [None] * (len(header) - len(cells))
                parsed.append((path, no, dict(zip(header, cells))))
        for path, no, m in parsed:
            if m.get("PropertyType") != category:
                continue
            for n in names_all:
                cell = m.get(n)
                if cell in NULL_TOKENS:
                    cell = None
                t = types.get(re.sub(r"\.[0-9]+$", "", n), "string")
                out.append((f, path, no, n, render(parse_typed(cell, t), t)))
    return out


def page_body(body):
    try:
        return json.loads(body)
    except (TypeError, ValueError):
        return None


NEXT = "@odata.nextLink"


def chains(tables_dir: str, pick=max):
    """Follow every slice's links one hop at a time, through the latest (or earliest) fetch of each URL.

    Returns {(source, feed, slice): (fetches, failed, [page rows on chain], complete)}.
    """
    pages = rows(tables_dir, "feed_pages")
    by_slice = defaultdict(list)
    for p in pages:
        by_slice[(p["source"], p["feed"], p["slice"])].append(p)
    out = {}
    for key, ps in by_slice.items():
        best = {}
        for p in ps:
            if p["status"] != 200:
                continue
            cur = best.get(p["request_url"])
            best[p["request_url"]] = pick((q for q in (cur, p) if q), key=lambda q: (q["fetched_at"], q["page_id"]))
        firsts = [p for p in ps if p["page_no"] == 1]
        start = pick(firsts, key=lambda p: (p["fetched_at"], p["page_id"]))["request_url"] if firsts else None
        chain, seen, complete, url = [], set(), False, start
        while url is not None and url in best and url not in seen:
            seen.add(url)
            page = best[url]
            chain.append(page)
            body = page_body(page["body"]) or {}
            if NEXT not in body:
                complete = True
                break
            url = body[NEXT]
        failed = sum(1 for p in ps if p["status"] != 200)
        out[key] = (len(ps), failed, chain, complete)
    return out


def page_values(page) -> list[dict]:
    body = page_body(page["body"]) or {}
    v = body.get("value")
    return v if isinstance(v, list) else []


def json_text(value, spark_type):
    """A JSON field value as the text of its declared type (null for the wrong kind)."""
    if value is None:
        return None
    if spark_type == "string":
        return value if isinstance(value, str) else None
    if spark_type == "boolean":
        return ("True" if value else "False") if isinstance(value, bool) else None
    if spark_type == "bigint":
        return str(value) if isinstance(value, int) and not isinstance(value, bool) else None
    if spark_type == "double":
        if isinstance(value, bool) or not isinstance(value, (int, float)):
            return None
        return render(float(value), "double")
    if spark_type == "date":
        try:
            return dt.date.fromisoformat(value).isoformat() if isinstance(value, str) else None
        except ValueError:
            return None
    return None


def parsed_files(tables_dir: str, keep=lambda path: True):
    """{path: (header_cells, names, [(record_no, cells)])} for non-empty data records."""
    out = {}
    for path, recs in files(tables_dir).items():
        if not keep(path):
            continue
        header = parse_record(recs[0][1]) if recs and recs[0][0] == 0 else []
        data = [(no, parse_record(t)) for no, t in recs if no > 0 and t != ""]
        out[path] = (header, dedupe(header), data)
    return out


def outside_rejects(path: str) -> bool:
    return not folder(path).split("/")[-1].endswith("_rejects")


def inferred(names, data):
    out = {}
    for i, n in enumerate(names):
        vals = []
        for _no, cells in data:
            c = cells[i] if i < len(cells) else None
            vals.append(None if c in NULL_TOKENS else c)
        if not data:
            out[n] = "string"
            continue
        present = [v for v in vals if v is not None]
        ints = all(re.fullmatch(r"[+-]?[0-9]+", v) and -(2**63) <= int(v) < 2**63 for v in present)
        nums = all(re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", v) for v in present)
        if len(present) == len(vals) and ints:
            out[n] = "bigint"
        elif not present:
            out[n] = "double"
        elif nums and (len(present) < len(vals) or any(re.search(r"[.eE]", v) for v in present)):
            out[n] = "double"
        elif len(present) == len(vals) and all(v in ("True", "False") for v in present):
            out[n] = "boolean"
        else:
            out[n] = "string"
    return out
