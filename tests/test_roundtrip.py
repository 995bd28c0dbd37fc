import datetime as dt

from lotline.jobs import records as record_jobs

from tests import oracles


def table_values(d, layout, keep):
    lay = oracles.layouts(d)
    fields = []
    for f, t in lay[layout]:
        if f not in dict(fields):
            fields.append((f, t))
    out = set()
    for r in oracles.rows(d, "property_records"):
        if not keep(r):
            continue
        for f, t in fields:
            out.add((r["record_id"], f, oracles.render(r[f], t)))
    return out


def closed_in(r, first, last):
    d = r["CloseDate"]
    return r["MlsStatus"] == "Closed" and d is not None and first <= d < last


def test_extract_closed_sales_values(spark, small):
    want = {("202602",) + v for v in table_values(
        small, "sold", lambda r: closed_in(r, dt.date(2026, 2, 1), dt.date(2026, 3, 1)))}
    got = {tuple(r) for r in record_jobs.extract_closed_sales(spark, small).collect()}
    assert got == want
