"""Jobs that follow properties and their sales through the received records (``property_records``).

Each function takes a Spark session and the folder holding the landed tables
and returns the job's result rows.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotline import tables
from lotline.functions.period import period_label
from lotline.layouts import SOLD_REQUEST
from lotline.operators.filters import CLOSED
from lotline.operators.layout import rendered, to_long
from lotline.operators.ranks import counted, latest, medians
from lotline.plans.combine import RESIDENTIAL
from lotline.session import stored

RECEIVED = ["received_at", "record_id"]


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.table(spark, tables_dir, tables.PROPERTY_RECORDS)


def versions(records: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """The records that begin a new state of their ``key``: record_id, version, valid_from, valid_to.

    A record that equals the one received before it in all ``fields``, nulls
    included, begins none.  Only digests of the fields are compared and moved.
    A key's records are ordered day by day and the days then joined, so that
    a key with very many records is spread over many tasks.
    """
    state = F.sha2(F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}), 256)
    keyed = records.where(F.col(key).isNotNull()).withColumns({"key": F.col(key), "day": F.to_date("received_at"), "state": state})
    rows = stored(keyed.select("key", *RECEIVED, "day", "state"), "record-states")
    day, days = Window.partitionBy("key", "day").orderBy(*RECEIVED), Window.partitionBy("key").orderBy("day")
    last = rows.groupBy("key", "day").agg(F.max_by("state", F.struct(*RECEIVED)).alias("state"))
    last = last.select("key", "day", F.lag("state").over(days).alias("day_before"))
    before = F.coalesce(F.lag("state").over(day), F.col("day_before"))
    begun = stored(
        rows.join(last, ["key", "day"]).withColumn("before", before)
        .where(~F.col("state").eqNullSafe(F.col("before"))).select("key", "day", *RECEIVED), "record-versions")
    of_day = begun.groupBy("key", "day").agg(F.count(F.lit(1)).alias("n"), F.min("received_at").alias("first"))
    earlier = days.rowsBetween(Window.unboundedPreceding, -1)
    of_day = of_day.select(
        "key", "day",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"),
        F.lead("first").over(days).alias("next_day"),
    )
    return begun.join(of_day, ["key", "day"]).select(
        "record_id",
        (F.col("offset") + F.row_number().over(day)).cast("bigint").alias("version"),
        F.col("received_at").alias("valid_from"),
        F.coalesce(F.lead("received_at").over(day), F.col("next_day")).alias("valid_to"),
    )


def listing_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every state that each property has had, field by field, with the time it held.

    A property is one ListingKey.  The state without ``valid_to`` is the current one.
    """
    records, layouts = _records(spark, tables_dir), tables.layouts(spark, tables_dir)
    fields, types = layouts.fields(SOLD_REQUEST), layouts.types(SOLD_REQUEST)
    ids = ["record_id", "version", "valid_from", "valid_to"]
    found = records.join(versions(records, "ListingKey", fields), "record_id")
    return to_long(rendered(found, fields, types, keep=ids), ids, fields)


def closed_sales(records: DataFrame, columns: list[str]) -> DataFrame:
    """Residential sales with a closing date, each property once: the record received last."""
    sold = records.where((F.col("MlsStatus") == CLOSED) & (F.col("PropertyType") == RESIDENTIAL) & F.col("CloseDate").isNotNull())
    return latest(sold, "ListingKey", RECEIVED, columns)


def place_name(name: str) -> Column:
    """A name without outer spaces, in lower case."""
    return F.lower(F.trim(name))


def monthly_market_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Residential sales per closing month and city: number, volume, median price and median days on market."""
    sales = stored(
        closed_sales(_records(spark, tables_dir), ["CloseDate", "City", "ClosePrice", "DaysOnMarket"]).select(
            period_label(F.col("CloseDate")).alias("period"), place_name("City").alias("city"), "ClosePrice", "DaysOnMarket"),
        "closed-sales")
    groups = ["period", "city"]
    report = sales.groupBy(*groups).agg(F.count(F.lit(1)).alias("sales"), F.sum("ClosePrice").alias("volume"))
    for column, name in (("ClosePrice", "median_price"), ("DaysOnMarket", "median_days")):
        found = medians(counted(sales, groups, column), groups, column, name)
        same = report["period"].eqNullSafe(found["period"]) & report["city"].eqNullSafe(found["city"])
        report = report.join(found, same, "left").drop(*[found[g] for g in groups])
    return report


def office_market_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The offices of each quarter and county, ranked by their part in residential sales.

    A sale has a listing and a buying side; sides without an office count in
    the whole but have no row.
    """
    columns = ["CloseDate", "CountyOrParish", "ListOfficeName", "BuyerOfficeName", "ClosePrice"]
    sales = closed_sales(_records(spark, tables_dir), columns)
    quarter = F.concat(F.year("CloseDate"), F.lit("Q"), F.quarter("CloseDate"))
    side = F.explode(F.array(place_name("ListOfficeName"), place_name("BuyerOfficeName"))).alias("office")
    sides = sales.select(quarter.alias("quarter"), place_name("CountyOrParish").alias("county"), side, "ClosePrice")
    offices = sides.groupBy("quarter", "county", "office").agg(
        F.count(F.lit(1)).alias("sides"), F.sum("ClosePrice").alias("volume"))
    whole = Window.partitionBy("quarter", "county")
    named = F.coalesce(F.col("office"), F.lit("")) != ""
    return (
        offices.withColumn("share", F.col("sides") / F.sum("sides").over(whole)).where(named)
        .withColumn("office_rank", F.rank().over(whole.orderBy(F.desc("sides"))))
    )


def monthly_housing_supply(spark: SparkSession, tables_dir: str, first: str = "2025-01", last: str = "2026-06") -> DataFrame:
    """Per month and city: homes newly listed, for sale at the month's end and sold, and how long the supply would last.

    A home counts in its current state.  Instead of a row for every month that
    it is for sale, a home gives the months in which that begins and ends;
    running totals over the months do the rest.
    """
    ends = ["PurchaseContractDate", "ContractStatusChangeDate", "CloseDate"]
    columns = ["PropertyType", "City", "MlsStatus", "ListingContractDate", *ends]
    current = latest(_records(spark, tables_dir), "ListingKey", RECEIVED, columns)
    homes = current.where((F.col("PropertyType") == RESIDENTIAL) & F.col("ListingContractDate").isNotNull())
    listed, active = F.col("ListingContractDate"), F.coalesce(F.col("MlsStatus") == "Active", F.lit(False))
    gone = F.least(*ends)
    month = lambda d: F.trunc(d, "month")
    # For sale at a month's end from the month of the listing until before the month in which it ends.
    offered = active | F.coalesce(month(gone) > month(listed), F.lit(False))
    event = lambda d, new, change, sold: F.struct(
        month(d).alias("month"), F.lit(new).alias("new"), F.lit(change).cast("int").alias("change"), F.lit(sold).alias("sold"))
    changes = F.array(
        event(listed, 1, offered, 0),
        event(F.when(~active & offered, gone), 0, -1, 0),
        event(F.when(F.col("MlsStatus") == CLOSED, F.col("CloseDate")), 0, 0, 1),
    )
    start, end = F.to_date(F.lit(f"{first}-01")), F.to_date(F.lit(f"{last}-01"))
    sums = [F.sum(c).alias(c) for c in ("new", "change", "sold")]
    rows = homes.select(place_name("City").alias("city"), F.inline(changes)).where(F.col("month") <= end)
    # What happened before the first month only matters for the homes on sale.
    rows = rows.withColumn("month", F.when(F.col("month") >= start, F.col("month"))).groupBy("city", "month").agg(*sums)
    months = F.concat(F.array(F.lit(None).cast("date")), F.sequence(start, end, F.expr("interval 1 month")))
    grid = homes.select(place_name("City").alias("city")).distinct().withColumn("month", F.explode(months))
    same = grid["city"].eqNullSafe(rows["city"]) & grid["month"].eqNullSafe(rows["month"])
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("new", "change", "sold")]
    whole = grid.join(rows, same, "left").select(grid["city"], grid["month"], *counts)
    upto = Window.partitionBy("city").orderBy(F.asc_nulls_first("month")).rowsBetween(Window.unboundedPreceding, 0)
    return whole.withColumn("for_sale", F.sum("change").over(upto)).where(F.col("month").isNotNull()).select(
        period_label(F.col("month")).alias("period"), "city",
        F.col("new").alias("new_listings"), "for_sale", F.col("sold").alias("sales"),
        F.when(F.col("sold") > 0, F.col("for_sale") / F.col("sold")).alias("months_of_supply"))


EARTH_RADIUS = 6_371_000.0


def comparable_sales(spark: SparkSession, tables_dir: str, first: str = "2026-01-01", end: str = "2026-07-01",
                     count: int = 5) -> DataFrame:
    """For every home on the market, the ``count`` nearest similar homes sold in [first, end), with distance and price.

    Similar homes are of the same subtype, with a living area within a fifth
    of the home's.  Homes and sales are points in space, joined by cubes: a
    home's nearest sales are complete once so many lie within a cube's width.
    The other homes are joined again with cubes four times as wide, so a home
    meets few sales where there are many, and far ones only where there are few.
    """
    columns = ["record_id", "PropertyType", "PropertySubType", "MlsStatus", "LivingArea", "Latitude", "Longitude",
               "CloseDate", "ClosePrice"]
    current = latest(_records(spark, tables_dir), "ListingKey", RECEIVED, columns)
    lat, lon, area = F.col("Latitude"), F.col("Longitude"), F.col("LivingArea")
    usable = current.where(
        (F.col("PropertyType") == RESIDENTIAL) & F.col("PropertySubType").isNotNull() & (area > 0) & (area < float("inf"))
        & (F.abs(lat) <= 90) & (F.abs(lon) <= 180) & (lat != 0) & (lon != 0))
    lat, lon = F.radians(lat), F.radians(lon)
    points = stored(usable.select(
        "record_id", F.col("PropertySubType").alias("kind"), "MlsStatus", area.alias("area"), "CloseDate", "ClosePrice",
        lat.alias("lat"), lon.alias("lon"),
        F.array(F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)).alias("at"),
    ), "homes")
    sold = (F.col("MlsStatus") == CLOSED) & F.col("ClosePrice").isNotNull()
    sold &= (F.col("CloseDate") >= first) & (F.col("CloseDate") < end)
    sales = points.where(sold).select(
        "kind", "at", F.col("record_id").alias("sale_id"), F.col("area").alias("sale_area"), F.col("lat").alias("sale_lat"),
        F.col("lon").alias("sale_lon"), F.col("CloseDate").alias("closed"), F.col("ClosePrice").alias("close_price"))
    left = points.where(F.col("MlsStatus") == "Active").select("record_id", "kind", "area", "lat", "lon", "at")
    half = lambda a, b: F.pow(F.sin((F.col(a) - F.col(b)) / 2), 2)
    angle = half("lat", "sale_lat") + F.cos("lat") * F.cos("sale_lat") * half("lon", "sale_lon")
    distance = F.round(2 * EARTH_RADIUS * F.asin(F.sqrt(F.least(angle, F.lit(1.0))))).cast("long")
    nearest = Window.partitionBy("record_id").orderBy("distance_m", F.desc("closed"), "sale_id")
    steps = F.array(*map(F.lit, (-1, 0, 1)))
    found, width = None, 250.0
    while True:
        whole = width > 2 * EARTH_RADIUS  # the cubes around any point hold the earth
        cube = F.transform("at", lambda x: F.floor(x * EARTH_RADIUS / width))
        homes = left.withColumn("cube", cube)
        for k in range(3):
            homes = homes.withColumn(f"c{k}", F.explode(F.transform(steps, lambda s: F.col("cube")[k] + s)))
        there = sales.withColumns({f"c{k}": cube[k] for k in range(3)}).drop("at")
        similar = 5 * F.abs(F.col("area") - F.col("sale_area")) <= F.col("area")
        pairs = homes.join(there, ["kind", "c0", "c1", "c2"]).where(similar).withColumn("distance_m", distance)
        ranked = pairs.withColumn("sale_rank", F.row_number().over(nearest)).where(F.col("sale_rank") <= count)
        ranked = stored(ranked.select("record_id", "sale_rank", "sale_id", "distance_m", "close_price"), "near-sales")
        if not whole:
            done = ranked.where((F.col("sale_rank") == count) & (F.col("distance_m") < width - 1)).select("record_id")
            left = stored(left.join(done, "record_id", "left_anti"), "homes-left")
            ranked = ranked.join(done, "record_id", "left_semi")
        found = ranked if found is None else found.unionByName(ranked)
        if whole or left.isEmpty():
            return found
        width *= 4


#: What a sale fetched or was offered for, which no estimate may know.
PRICES = ["ClosePrice", "ListPrice", "OriginalListPrice"]


def estimate_sale_prices(spark: SparkSession, tables_dir: str, first: str = "2026-04-01", end: str = "2026-07-01") -> DataFrame:
    """Estimates for the residential sales closed in [first, end), learned from those closed before.

    A linear regression of the price's logarithm on those of the numbers that
    describe a home; a missing number counts as zero and has a weight of its
    own.  No estimate goes beyond what has been paid before.  Without earlier
    sales there is nothing to learn, and every estimate is 1.
    """
    records = _records(spark, tables_dir)
    numbers = [f for f, kind in records.dtypes if kind in ("double", "bigint") and f not in ("record_id", *PRICES)]
    sales = closed_sales(records.where(F.col("ClosePrice") > 0), ["record_id", "CloseDate", "ClosePrice", *numbers])
    known = {f: F.coalesce(F.abs(f) < float("inf"), F.lit(False)) for f in numbers}
    size = [F.when(known[f], F.signum(f) * F.log1p(F.abs(f))).otherwise(0.0) for f in numbers]
    features = array_to_vector(F.array(*size, *[known[f].cast("double") for f in numbers])).alias("features")
    price = F.col("ClosePrice").alias("close_price")
    rows = stored(sales.select("record_id", "CloseDate", price, F.log("ClosePrice").alias("label"), features), "sale-features")
    learned = rows.where((F.col("CloseDate") < first) & (F.col("label") < float("inf")))
    asked = rows.where((F.col("CloseDate") >= first) & (F.col("CloseDate") < end))
    low, high = learned.agg(F.min("label"), F.max("label")).first()
    if low is None:
        return asked.select("record_id", "close_price", F.lit(1.0).alias("estimate"))
    model = LinearRegression(regParam=1e-3).fit(learned)
    estimate = F.exp(F.greatest(F.lit(low), F.least(F.lit(high), F.col("prediction"))))
    return model.transform(asked).select("record_id", "close_price", estimate.alias("estimate"))
