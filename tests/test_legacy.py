import io
import warnings
import os
from collections import defaultdict

import pandas as pd
import pytest

from lotline.jobs import combine as jobs

from tests import oracles


def pandas_legacy(d):
    """Rebuild the files, read each with pandas' whole-file inference, stack, filter, write."""
    by_folder = defaultdict(list)
    for path, recs in sorted(oracles.files(d).items()):
        f = oracles.folder(path)
        if oracles.board_folder(f) and oracles.base(path).startswith("Sold") and path.endswith(".csv") \
                and "_filled" not in path:
            by_folder[f].append((path, "".join(t + "\r\n" for _no, t in recs)))
    out = {}
    for f, files in by_folder.items():
        frames = [pd.read_csv(io.StringIO(text, newline=""), low_memory=False) for _p, text in files]
        with warnings.catch_warnings():
            warnings.simplefilter("ignore", FutureWarning)
            stacked = pd.concat(frames, ignore_index=True)
        kept = stacked[stacked["PropertyType"] == "Residential"]
        out[f] = kept.to_csv(index=False)
    return out


@pytest.mark.parametrize("tables_name", ["sf0.001", "sf0.01", "odd"])
def test_legacy_text_matches_pandas(spark, data_root, tables_name):
    d = os.path.join(data_root, tables_name)
    got = jobs.combine_sold_legacy_text(spark, d).collect()
    want = pandas_legacy(d)
    for folder, text in want.items():
        frame = pd.read_csv(io.StringIO(text), dtype=str, keep_default_na=False)
        rows = [r for r in got if r.folder == folder]
        names = list(frame.columns)
        by_record = defaultdict(dict)
        for r in rows:
            by_record[(r.file_path, r.record_no)][r.field] = r.value
        ordered = [by_record[k] for k in sorted(by_record)]
        assert len(ordered) == len(frame)
        mine = sorted(tuple(rec[n] for n in names) for rec in ordered)
        theirs = sorted(tuple(row) for row in frame.itertuples(index=False))
        assert mine == theirs
