"""Near duplicates: an exact Jaccard join of word shingles, rarest first.

Two sets can only reach the threshold if they share one of each other's
rarest shingles (the prefix).  A shingle that one text alone has comes before
all others in that order, so most texts have nothing but such shingles in
their prefix and drop out as soon as shingles are counted.

1. Every text becomes a set of hashed shingles.  Texts with equal sets form a
   class and take part once.
2. Shingles are dealt out by value, in packed blocks, and counted.  Those that
   many documents have are known beforehand and need no dealing, so no task
   gathers the holders of a common shingle.
3. The few classes that are left are joined on prefix shingles.  Each is first
   compared with a few pivots for each shingle; then only pairs that are still
   in different components are, so a group of copies costs no more than its size.
   Length, place in the prefix, a sketch and halves of the sets rule out pairs
   before the sets are intersected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from lotline.llm.components import connected_components
from lotline.llm.tables import saved
from lotline.llm.words import SPACED, chunks, mixed, words
from lotline.session import ship_package

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
#: Shingles that this share of the documents have are ranked before the others are dealt out.
COMMON_SHARE = 0.001
SHINGLES_PER_PART = 1_000_000
#: Bytes of text whose shingles are dealt at a time; a task's memory follows from it.
DEALT_BYTES = 1 << 22
#: Holders of a shingle that all its other holders are compared with first.
PIVOTS = 8
#: A pair is joined at the first shingle that both prefixes have; it is looked for among so many.
HEAD = 16
#: 64-bit words of a set's sketch.
SKETCH_WORDS = 8
_PLACES = np.random.default_rng(5).integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

_BLOCKS = pa.schema(
    [("part", pa.int32()), ("ranked", pa.bool_())]
    + [(name, pa.binary()) for name in ("nodes", "counts", "shingles", "ranks")]
)
_PREFIX = pa.list_(pa.struct([("shingle", pa.int64()), ("place", pa.int32())]))
_CLASSES = pa.schema([("node", pa.int64()), ("n", pa.int32()), ("shingles", pa.binary()), ("shared", pa.int32()), ("sketch", pa.list_(pa.int64())), ("prefix", _PREFIX)])
_LINKS = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def shingle_sets(column: pa.Array, size: int = SHINGLE_WORDS) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For runs of texts: the first row, the distinct shingles in text order, and their number for each text."""
    for start, stop in chunks(column):
        found = words(column.slice(start, stop - start), SPACED)
        owners, n = found.owners, found.counts
        padded = np.concatenate([found.hashes, np.zeros(size - 1, np.uint64)])
        whole = np.zeros(len(owners), np.uint64)
        place = np.arange(len(owners)) - found.first[owners]
        for k in range(size):
            # A shorter text is a single shingle of all its words.
            whole += np.where(place + k < n[owners], padded[k : len(owners) + k] * _PLACES[k], np.uint64(0))
        kept = place <= np.maximum(n[owners] - size, 0)
        shingles, owners = mixed(whole[kept]), owners[kept]
        order = np.lexsort((shingles, owners))
        shingles, owners = shingles[order], owners[order]
        new = np.ones(len(order), bool)
        new[1:] = (shingles[1:] != shingles[:-1]) | (owners[1:] != owners[:-1])
        yield start, shingles[new], np.bincount(owners[new], minlength=stop - start)


def set_keys(shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A hash of each set."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mixed(shingles ^ _PLACES[9]))])
    ends = np.cumsum(counts)
    return mixed(sums[ends] - sums[ends - counts] + counts.astype(np.uint64)).view(np.int64)


def _census(docs: DataFrame, size: int) -> DataFrame:
    """A row (id, node, n) for each document, and rows (shingle, holders) for what many in a batch share."""
    schema = StructType([StructField("id", docs.schema["id"].dataType), *StructType.fromDDL("node long, n int, shingle long, holders long")])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            sets = list(shingle_sets(batch.column(1), size))
            n = np.concatenate([counts for _, _, counts in sets])
            keys = np.concatenate([set_keys(s, counts) for _, s, counts in sets])
            rows = len(n)
            nothing = pa.nulls(rows, pa.int64())
            ids = batch.column(0).cast(arrow.field(0).type)
            yield pa.RecordBatch.from_arrays([ids, pa.array(keys), pa.array(n.astype(np.int32)), nothing, nothing], schema=arrow)
            shingles = np.concatenate([s for _, s, _ in sets])
            del sets
            shingles.sort()
            ends = np.append(np.flatnonzero(shingles[1:] != shingles[:-1]) + 1, len(shingles)) if len(shingles) else np.zeros(0, np.int64)
            shingles, holders = shingles[ends - 1], np.diff(ends, prepend=0)
            common = holders >= max(2, rows * COMMON_SHARE / 2)
            k = int(common.sum())
            columns = [pa.nulls(k, arrow.field(0).type), pa.nulls(k, pa.int64()), pa.nulls(k, pa.int32())]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(shingles[common].view(np.int64)), pa.array(holders[common])], schema=arrow
            )

    return docs.mapInArrow(run, schema)


def _packed(values: np.ndarray) -> np.ndarray:
    """The six upper bytes of each value; with the part it is dealt to, they name a shingle."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8)[:, 2:]


def _unpacked(data: bytes) -> np.ndarray:
    whole = np.zeros((len(data) // 6, 8), np.uint8)
    whole[:, 2:] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return whole.reshape(-1).view(np.uint64)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def _deal(docs: DataFrame, size: int, parts: int, common: np.ndarray, ranks: np.ndarray) -> DataFrame:
    """Blocks of shingles by part. Those with a known rank go to the part of their class at once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(0, np.int64)
        texts = (batch.column(0) for batch in batches if batch.num_rows)
        for column in (c.slice(start, stop - start) for c in texts for start, stop in chunks(c, DEALT_BYTES)):
            rows = []
            sets = list(shingle_sets(column, size))
            shingles = np.concatenate([s for _, s, _ in sets])
            counts = np.concatenate([c for _, _, c in sets])
            keys = np.concatenate([set_keys(s, c) for _, s, c in sets])
            del sets
            first = np.zeros(len(keys), bool)
            first[np.unique(keys, return_index=True)[1]] = True
            first &= ~np.isin(keys, seen)
            seen = np.concatenate([seen, keys[first]])  # a key for each class of the task
            owners = np.repeat(np.arange(len(keys)), counts)
            new = first[owners]
            shingles, owners = shingles[new], owners[new]
            if len(common):
                at = np.minimum(np.searchsorted(common, shingles), len(common) - 1)
                known = common[at] == shingles
                rows += _ranked_rows(keys[owners[known]], shingles[known], ranks[at[known]], parts)
                shingles, owners = shingles[~known], owners[~known]
            part = (shingles % np.uint64(parts)).astype(np.uint32 if parts > 65535 else np.uint16)
            order = np.argsort(part, kind="stable")
            edges = np.searchsorted(part[order], np.arange(parts + 1))
            for k in np.flatnonzero(np.diff(edges)).tolist():
                mine = order[edges[k] : edges[k + 1]]
                who, held = np.unique(owners[mine], return_counts=True)
                rows.append((k, False, keys[who].tobytes(), held.astype(np.int32).tobytes(), _packed(shingles[mine]).tobytes(), None))
            if rows:
                yield _batch(rows, _BLOCKS)

    return docs.select("text").mapInArrow(run, from_arrow_schema(_BLOCKS))


def _ranked_rows(nodes: np.ndarray, shingles: np.ndarray, ranks: np.ndarray, parts: int) -> list[tuple]:
    """Blocks of shingles whose rank is known, by the part of their class."""
    part = nodes.view(np.uint64) % np.uint64(parts)
    order = np.argsort(part, kind="stable")
    edges = np.searchsorted(part[order], np.arange(parts + 1))
    return [
        (k, True, nodes[mine].tobytes(), None, np.ascontiguousarray(shingles[mine]).tobytes(), ranks[mine].astype(np.uint8).tobytes())
        for k in np.flatnonzero(np.diff(edges)).tolist()
        for mine in [order[edges[k] : edges[k + 1]]]
    ]


def _by_part(blocks: DataFrame, parts: int) -> DataFrame:
    return blocks.repartitionById(min(parts, 100_000), F.col("part")).sortWithinPartitions("part")


def _grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[dict]]]:
    """The rows of each part, one part at a time."""
    part, rows = None, []
    for batch in batches:
        for row in batch.to_pylist():
            if rows and row["part"] != part:
                yield part, rows
                rows = []
            part = row["part"]
            rows.append(row)
    if rows:
        yield part, rows


def _rank(blocks: DataFrame, parts: int) -> DataFrame:
    """Count each shingle's classes and pass on those with two at least, by the part of their class."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, rows in _grouped(batches):
            out = [tuple(r.values()) for r in rows if r["ranked"]]
            if rows := [r for r in rows if not r["ranked"]]:
                shingles = np.concatenate([_unpacked(r["shingles"]) for r in rows])
                nodes = np.concatenate(
                    [np.repeat(np.frombuffer(r["nodes"], np.int64), np.frombuffer(r["counts"], np.int32)) for r in rows]
                )
                order = np.argsort(shingles)
                s = shingles[order]
                again = np.zeros(len(s), bool)
                again[1:] = s[1:] == s[:-1]
                again[:-1] |= again[1:]
                shingles, nodes = s[again], nodes[order[again]]
                order = np.lexsort((nodes, shingles))
                shingles, nodes = shingles[order], nodes[order]
                new = np.ones(len(order), bool)
                new[1:] = (shingles[1:] != shingles[:-1]) | (nodes[1:] != nodes[:-1])
                shingles, nodes = shingles[new], nodes[new]
                _, inverse, held = np.unique(shingles, return_inverse=True, return_counts=True)
                held = held[inverse]
                more = held > 1
                # The part completes the six bytes to a value that no other part has.
                names = shingles[more] + np.uint64(part % 65536)
                out += _ranked_rows(nodes[more], names, _rank_of(held[more]), parts)
            if out:
                yield _batch(out, _BLOCKS)

    return _by_part(blocks, parts).mapInArrow(run, from_arrow_schema(_BLOCKS))


def _rank_of(holders: np.ndarray) -> np.ndarray:
    """A byte that grows with the number of holders."""
    return np.minimum(np.log2(holders) * 4, 127).astype(np.uint8)


def _least_overlap(n: np.ndarray | int, percent: int) -> np.ndarray | int:
    """How many of its n shingles a set shares with any that it is linked with."""
    return -(-n * percent // 100)


def _prefixes(blocks: DataFrame, census: DataFrame, parts: int, percent: int) -> DataFrame:
    """Classes that may have a partner: their shared shingles, and those of the prefix with their place."""

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, n = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            part = nodes.view(np.uint64) % np.uint64(parts)
            order = np.argsort(part, kind="stable")
            edges = np.searchsorted(part[order], np.arange(parts + 1))
            rows = [
                (k, False, nodes[mine].tobytes(), n[mine].astype(np.int32).tobytes(), None, None)
                for k in np.flatnonzero(np.diff(edges)).tolist()
                for mine in [order[edges[k] : edges[k + 1]]]
            ]
            if rows:
                yield _batch(rows, _BLOCKS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in _grouped(batches):
            sets = [r for r in rows if not r["ranked"]]
            held = [r for r in rows if r["ranked"]]
            if not sets or not held:
                continue
            known, at = np.unique(np.concatenate([np.frombuffer(r["nodes"], np.int64) for r in sets]), return_index=True)
            n = np.concatenate([np.frombuffer(r["counts"], np.int32) for r in sets])[at].astype(np.int64)
            nodes = np.searchsorted(known, np.concatenate([np.frombuffer(r["nodes"], np.int64) for r in held]))
            shingles = np.concatenate([np.frombuffer(r["shingles"], np.uint64) for r in held])
            ranks = np.concatenate([np.frombuffer(r["ranks"], np.uint8) for r in held])
            order = np.lexsort((shingles, ranks, nodes))
            nodes, shingles, ranks = nodes[order], shingles[order], ranks[order]
            new = np.ones(len(order), bool)
            new[1:] = (shingles[1:] != shingles[:-1]) | (nodes[1:] != nodes[:-1])
            nodes, shingles = nodes[new], shingles[new]
            shared = np.bincount(nodes, minlength=len(known))
            alone = n - shared
            prefix = n - _least_overlap(n, percent) + 1
            begins = np.concatenate([[0], np.cumsum(shared)])
            out = []
            for k in np.flatnonzero((alone < prefix) & (n > 0)).tolist():
                mine = shingles[begins[k] : begins[k + 1]]
                first = mine[: prefix[k] - alone[k]].view(np.int64).tolist()
                places = [{"shingle": s, "place": int(alone[k]) + i} for i, s in enumerate(first)]
                out.append((int(known[k]), int(n[k]), np.sort(mine).tobytes(), len(mine), sketch(mine), places))
                if len(out) == 500:
                    yield _batch(out, _CLASSES)
                    out = []
            if out:
                yield _batch(out, _CLASSES)

    rows = census.where("n > 0").select("node", "n").distinct().mapInArrow(sizes, from_arrow_schema(_BLOCKS))
    return _by_part(blocks.unionByName(rows), parts).mapInArrow(run, from_arrow_schema(_CLASSES))


def sketch(shingles: np.ndarray) -> list[int]:
    """One bit for each of 512 buckets of shingles: whether the set has an odd number of them.

    Two sketches differ in no more bits than the sets have shingles apart.
    """
    odd = np.bincount((shingles >> np.uint64(20)).astype(np.int64) % (64 * SKETCH_WORDS), minlength=64 * SKETCH_WORDS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64).tolist()


def _alike(percent: int) -> Column:
    """Whether the sketches of a pair a, b allow for as many common shingles as a link needs."""
    least = F.ceil((F.col("n_a") + F.col("n_b")) * percent / F.lit(100 + percent) - 1e-9)
    apart = sum((F.bit_count(F.col("sketch_a")[k].bitwiseXOR(F.col("sketch_b")[k])) for k in range(SKETCH_WORDS)), F.lit(0))
    return apart <= F.col("shared_a") + F.col("shared_b") - 2 * least


def _possible(percent: int) -> Column:
    """Length and positional filters on a pair a, b that shares a shingle at place_a and place_b."""
    both = F.col("n_a") + F.col("n_b")
    least = F.ceil(both * percent / F.lit(100 + percent) - 1e-9)
    most = 1 + F.least(F.col("n_a") - F.col("place_a"), F.col("n_b") - F.col("place_b")) - 1
    return (F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent) & (most >= least)


def _first_met() -> Column:
    """Whether a pair has met at none of the shingles before this one, as far as the heads of the prefixes tell."""
    before = lambda side: F.slice(f"head_{side}", 1, F.col(f"at_{side}"))
    return ~F.arrays_overlap(before("a"), before("b"))


def _verified(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets reach the threshold."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for r in batch.to_pylist():
                a, b = (np.frombuffer(r[k], np.uint64) for k in ("set_a", "set_b"))
                least = -(-(r["n_a"] + r["n_b"]) * percent // (100 + percent))
                # Suffix filter: what the halves around one value can share at most.
                cut = a[len(a) // 2]
                low_a, low_b = len(a) // 2, int(np.searchsorted(b, cut))
                if min(low_a, low_b) + min(len(a) - low_a, len(b) - low_b) < least:
                    continue
                place = np.minimum(np.searchsorted(b, a), len(b) - 1)
                if int((b[place] == a).sum()) >= least:
                    linked.append((r["a"], r["b"]))
            if linked:
                yield _batch(linked, _LINKS)

    of = lambda side: classes.select(F.col("node").alias(side), F.col("n").alias(f"n_{side}"), F.col("shingles").alias(f"set_{side}"))
    return pairs.join(of("a"), "a").join(of("b"), "b").mapInArrow(run, from_arrow_schema(_LINKS))


def _links(classes: DataFrame, percent: int) -> DataFrame:
    """Links that leave each class in its right component."""
    head = F.transform(F.slice("prefix", 1, HEAD), lambda p: p["shingle"]).alias("head")
    holders = saved(classes.select("node", "n", head, F.posexplode("prefix").alias("at", "p")).select("node", "n", "head", "at", "p.*"), "prefix-shingles")
    side = lambda rows, name: rows.select(
        "shingle", F.col("node").alias(name), *[F.col(c).alias(f"{c}_{name}") for c in rows.columns if c not in ("shingle", "node", "largest")]
    )
    # In each of several random orders of the classes, a shingle's first holder is a pivot.
    firsts = [F.min(F.struct(F.xxhash64("node", F.lit(k)).alias("order"), "node", "n", "place", "at", "head")) for k in range(PIVOTS)]
    pivots = holders.groupBy("shingle").agg(F.array(*firsts).alias("firsts")).select("shingle", F.explode("firsts").alias("p"))
    pivots = pivots.select("shingle", "p.node", "p.n", "p.place", "p.at", "p.head").distinct()
    stars = side(holders, "a").join(side(pivots, "b"), "shingle").where("a <> b").where(_possible(percent))
    tried = saved(stars.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "pivot-pairs")
    links = saved(_verified(tried, classes, percent), "pivot-links")

    # What is left: pairs that share a shingle, in different components so far. All but the largest component of each
    # shingle are compared with its other holders.
    components = connected_components(links)
    placed = saved(
        holders.join(components, "node", "left").withColumn("component", F.coalesce("component", "node")), "placed-shingles"
    )
    largest = (
        placed.groupBy("shingle", "component")
        .agg(F.count(F.lit(1)).alias("size"))
        .groupBy("shingle")
        .agg(F.max(F.struct("size", "component"))["component"].alias("largest"), F.count(F.lit(1)).alias("parts"))
        .where("parts > 1")
    )
    sketches = classes.select("node", "shared", "sketch")
    split = saved(placed.join(largest.select("shingle", "largest"), "shingle").join(sketches, "node"), "split-shingles")
    rest = (
        side(split.where("component <> largest"), "a")
        .join(side(split, "b"), "shingle")
        .where("component_a <> component_b")
        .where(_possible(percent) & _alike(percent) & _first_met())
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
        .join(tried, ["a", "b"], "left_anti")
    )
    return links.union(_verified(rest, classes, percent))


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
    common_share: float = COMMON_SHARE,
) -> DataFrame:
    """One row per document: its number of shingles and its group of near duplicates.

    Two documents are linked when their shingle sets' intersection is at least
    ``percent`` % of their union.  Returns ``id_column``, ``n_shingles`` and
    ``component_id``: the smallest identifier that links reach, its own included.

    A text with fewer words than a shingle is one shingle.  A text that is
    null or has no words has no shingles and no links.  Repeated rows give
    repeated results.  Further columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark, "lotline")
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    rows = saved(_census(docs, shingle_words), "shingle-census")
    census = rows.where("n is not null").select("id", "node", "n")
    total, shingles = census.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    # At most as many as 1 / common_share documents have shingles.
    known = (
        rows.where("shingle is not null").groupBy("shingle").agg(F.sum("holders").alias("holders"))
        .where(F.col("holders") >= max(2, total * common_share)).toArrow()
    )
    common = known["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(common)
    ranks = np.uint8(128) + _rank_of(known["holders"].to_numpy()[order])
    # Blocks go from every part to every other, so there are no more parts than needed.
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), shingles // SHINGLES_PER_PART)

    blocks = _rank(_deal(docs, shingle_words, parts, common[order], ranks), parts)
    classes = saved(_prefixes(blocks, census, parts, percent), "shingle-classes")
    components = connected_components(_links(classes, percent))
    smallest = census.where("n > 0").groupBy("node").agg(F.min("id").alias("id"))
    joined = smallest.join(components, "node")
    groups = joined.groupBy("component").agg(F.min("id").alias("group_id")).join(components, "component")
    named = saved(
        smallest.join(groups.select("node", "group_id"), "node", "left").select("node", F.coalesce("group_id", "id").alias("component_id")),
        "near-duplicate-groups",
    )
    linked = census.where("n > 0").join(named, "node").select("id", "n", "component_id")
    alone = census.where("n = 0").select("id", "n", F.col("id").alias("component_id"))
    return linked.union(alone).select(F.col("id").alias(id_column), F.col("n").cast("long").alias("n_shingles"), "component_id")
