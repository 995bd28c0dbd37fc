"""Reading the live paged ``Property`` feed with a Python data source.

``spark.read.format("property_feed")`` fetches one extract window from an
OData service.  The window is cut into date slices (four per month, as the
landed pages are); each (board, slice) is one input partition, so every
executor task follows one slice's chain of next links while the slices run
in parallel.  The query parameters (``$filter``, ``$top``, optional
``$select``) go on a slice's first request only; every request carries the
bearer token and a timeout.  A next link to another origin is not followed
(the token must not leave the service), nor is a link seen before.

Each fetch becomes one row shaped like a landed page (source, feed, slice,
page_no, request_url, status, fetched_at, body), so the extract on landed
pages runs unchanged on the result: a slice that ends on a failed fetch, a
null link or a refused link is reported incomplete and its month is not
written.  Land the rows first (``land_feed``): a network read is not
repeatable, and the chain resolution reads the pages more than once.

Options: ``url`` (the entity set), ``token``, ``feed`` (``listing`` or
``sold``), ``month`` (``yyyy-mm``) or ``start``/``end`` dates,
``boards`` (comma list, sent as ``board=``), ``page_size`` (``$top``; empty
to omit), ``select`` (comma list for ``$select``), ``timeout`` (seconds),
``transport`` (``module:factory`` building the fetch function from the
options; default HTTP).
"""

from __future__ import annotations

import datetime as dt
import importlib
import json
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

PAGE_SCHEMA = (
    "source string, feed string, slice string, page_no int, request_url string, "
    "status int, fetched_at timestamp, body string"
)
NEXT_LINK = "@odata.nextLink"
SLICE_STARTS = (1, 8, 15, 22)

Fetch = Callable[[str, dict, float], tuple[int | None, str | None]]


class _NoRedirect(urllib.request.HTTPRedirectHandler):
    """Leaves redirects unfollowed, since the token would go along; the fetch then has the redirect's status."""

    def redirect_request(self, req, fp, code, msg, headers, newurl):
        return None


def http_transport(options: dict) -> Fetch:
    """GET with the given headers and timeout; (status, text), or (None, None) without a response."""

    opener = urllib.request.build_opener(_NoRedirect)

    def fetch(url: str, headers: dict, timeout: float):
        req = urllib.request.Request(url, headers=headers, method="GET")
        try:
            with opener.open(req, timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8")
        except urllib.error.HTTPError as e:
            return e.code, e.read().decode("utf-8", "replace")
        except (urllib.error.URLError, TimeoutError, OSError):
            return None, None

    return fetch


def load_transport(spec: str | None, options: dict) -> Fetch:
    if not spec:
        return http_transport(options)
    module, _, name = spec.partition(":")
    return getattr(importlib.import_module(module), name)(options)


def origin(url: str) -> tuple[str, str, int] | None:
    """(scheme, host, port) of an absolute http(s) URL, else None."""
    p = urllib.parse.urlsplit(url)
    if p.scheme.lower() not in ("http", "https") or not p.hostname:
        return None
    try:
        port = p.port
    except ValueError:
        return None
    return p.scheme.lower(), p.hostname.lower(), port or (443 if p.scheme.lower() == "https" else 80)


def date_slices(start: dt.date, end: dt.date) -> list[tuple[dt.date, dt.date]]:
    """Half-open slices of ``[start, end)`` cut on the 1st, 8th, 15th and 22nd of each month."""
    cuts = set()
    d = dt.date(start.year, start.month, 1)
    while d < end:
        for day in SLICE_STARTS:
            c = d.replace(day=day)
            if start < c < end:
                cuts.add(c)
        d = dt.date(d.year + (d.month == 12), d.month % 12 + 1, 1)
    edges = [start, *sorted(cuts), end]
    return list(zip(edges[:-1], edges[1:]))


def window_filter(feed: str, lo: dt.date, hi: dt.date) -> str:
    """The OData ``$filter`` of a slice: half-open on the feed's date field."""
    def ts(d):
        return dt.datetime(d.year, d.month, d.day).isoformat(timespec="milliseconds") + "Z"
    if feed == "sold":
        return f"MlsStatus eq 'Closed' and CloseDate ge {ts(lo)} and CloseDate lt {ts(hi)}"
    return f"ListingContractDate ge {ts(lo)} and ListingContractDate lt {ts(hi)}"


def first_request(base: str, board: str, feed: str, lo: dt.date, hi: dt.date,
                  page_size: str | None, select: str | None) -> str:
    params = []
    if board:
        params.append("board=" + urllib.parse.quote(board, safe=""))
    params.append("$filter=" + urllib.parse.quote(window_filter(feed, lo, hi), safe="':"))
    if select:
        fields = ",".join(f.strip() for f in select.split(",") if f.strip())
        params.append("$select=" + urllib.parse.quote(fields, safe=","))
    if page_size:
        params.append(f"$top={int(page_size)}")
    return base + ("&" if "?" in base else "?") + "&".join(params)


class SlicePartition(InputPartition):
    def __init__(self, board: str, lo: str, hi: str):
        super().__init__((board, lo, hi))
        self.board, self.lo, self.hi = board, lo, hi


class PropertyFeedReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = dict(options)
        self.url = options["url"]
        self.feed = options.get("feed", "sold")
        if "month" in options:
            y, m = (int(x) for x in options["month"].split("-"))
            self.start = dt.date(y, m, 1)
            self.end = dt.date(y + (m == 12), m % 12 + 1, 1)
        else:
            self.start = dt.date.fromisoformat(options["start"])
            self.end = dt.date.fromisoformat(options["end"])
        self.boards = [b.strip() for b in options.get("boards", "").split(",")] or [""]
        self.page_size = options.get("page_size", "1000") or None
        self.select = options.get("select") or None
        self.timeout = float(options.get("timeout", "30"))

    def partitions(self):
        return [SlicePartition(b, lo.isoformat(), hi.isoformat())
                for b in self.boards for lo, hi in date_slices(self.start, self.end)]

    def read(self, partition: SlicePartition) -> Iterator[tuple]:
        fetch = load_transport(self.options.get("transport"), self.options)
        headers = {"Accept": "application/json"}
        if self.options.get("token"):
            headers["Authorization"] = f"Bearer {self.options['token']}"
        lo, hi = dt.date.fromisoformat(partition.lo), dt.date.fromisoformat(partition.hi)
        slice_name = f"{partition.lo}/{partition.hi}"
        url = first_request(self.url, partition.board, self.feed, lo, hi, self.page_size, self.select)
        home = origin(url)
        seen, page_no = set(), 1
        while url is not None:
            seen.add(url)
            status, body = fetch(url, headers, self.timeout)
            yield (partition.board, self.feed, slice_name, page_no, url, status,
                   dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), body)
            if status != 200:
                return
            try:
                page = json.loads(body)
            except (TypeError, ValueError):
                return
            nxt = page.get(NEXT_LINK) if isinstance(page, dict) else None
            if nxt is None or origin(nxt) != home or nxt in seen:
                return
            url, page_no = nxt, page_no + 1


class PropertyFeed(DataSource):
    """The ``property_feed`` data source: one row per page fetch of the live feed."""

    @classmethod
    def name(cls) -> str:
        return "property_feed"

    def schema(self) -> str:
        return PAGE_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return PropertyFeedReader(self.options)


def read_feed(spark: SparkSession, **options: str) -> DataFrame:
    """Fetch the live feed: one row per page fetch, slices read in parallel."""
    from lotline.session import ship_package

    ship_package(spark, "lotline")
    spark.dataSource.register(PropertyFeed)
    return spark.read.format("property_feed").options(**options).load()


def land_feed(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Fetch once and keep the pages as a table, with a ``page_id`` in fetch order per task."""
    pages = read_feed(spark, **options).withColumn("page_id", F.monotonically_increasing_id())
    pages.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
