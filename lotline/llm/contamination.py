"""Benchmark passages inside documents, by a prefix-filtered set join.

An item is cut into windows of ten words.  A document that contains a window
contains every word of it, so for full containment a window's prefix is one
word, and its rarest word is the best choice.  Documents are joined with the
windows on that word alone; its place in the window and the document's length
rule out starts that cannot fit; what remains is compared word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.llm.tables import saved, small

WINDOW_WORDS = 10
#: Words are runs of digits, ASCII letters and characters beyond ASCII; this is what stands between them.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """The words of a text as they are written; null has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BETWEEN_WORDS), "")


def folded(word: Column) -> Column:
    """A word with A-Z in lower case and other letters as they are."""
    ascii_only = F.octet_length(word) == F.char_length(word)
    return F.when(ascii_only, F.lower(word)).otherwise(
        F.translate(word, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    )


def _windows(items: DataFrame, item_column: str, text_column: str, size: int) -> DataFrame:
    """Each distinct window (an array of words) with the items that have it."""
    words = items.select(
        F.col(item_column).cast("string").alias("item_id"), F.transform(words_of(F.col(text_column)), folded).alias("words")
    )
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    return (
        words.where(F.size("words") > 0)
        .select("item_id", "words", F.explode(starts).alias("start"))
        .groupBy(F.slice("words", F.col("start"), size).alias("window"))
        .agg(F.collect_set("item_id").alias("items"))
    )


def contaminated_documents(
    docs: DataFrame,
    items: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    window_words: int = WINDOW_WORDS,
) -> DataFrame:
    """One row per document: how many of its words lie inside benchmark windows.

    Returns ``id_column``, ``n_words``, ``n_hit``, ``n_items``,
    ``items_sha256`` (of the sorted item identifiers, comma-joined) and
    ``contaminated``.

    An item with fewer words than a window is one window; an item without
    words has none.  A null or empty text has no words and is clean.  Equal
    items each count.  Rows that repeat an identifier are judged each by its
    own text.  Further columns of either table are ignored.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    windows = saved(_windows(items, item_column, item_text_column, window_words), "benchmark-windows")
    tokens = windows.select(F.explode("window").alias("word")).distinct()
    counts = (
        docs.select(F.explode(words_of(F.col("text"))).alias("word"))
        .select(folded(F.col("word")).alias("word"))
        .join(small(tokens), "word")
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    rarest = (
        windows.select("window", F.posexplode("window").alias("offset", "word"))
        .join(counts, "word", "left")
        .groupBy("window")
        .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "offset", "word")).alias("rare"))
    )
    window_no = F.monotonically_increasing_id().alias("window_no")
    numbered = saved(rarest.join(windows, "window").select(window_no, "window", "items", "rare.offset", "rare.word"), "window-prefixes")
    # The empty word stands at the head of every document, so that each keeps one row with its number of words.
    head = docs.sparkSession.range(1).select(F.lit("").alias("word"), F.lit(0).alias("offset"), F.lit(0).alias("size"), F.lit(None).cast("long").alias("window_no"))
    probes = numbered.select("word", "offset", F.size("window").alias("size"), "window_no").unionByName(head)

    start = F.col("place") - 1 - F.col("offset")
    found = F.when(F.col("window_no").isNotNull(), F.struct(start.alias("start"), "window_no"))
    rows = docs.select("id", F.xxhash64("text").alias("digest"), words_of(F.col("text")).alias("words"))
    candidates = saved(
        rows.select("id", "digest", F.size("words").alias("n_words"), F.concat(F.array(F.lit("")), "words").alias("words"))
        .select("id", "digest", "n_words", F.posexplode_outer("words").alias("place", "word"))
        .withColumn("word", folded(F.col("word")))
        .join(small(probes), "word")
        .where(F.col("window_no").isNull() | (start >= 0) & (start + F.col("size") <= F.col("n_words")))
        .select("id", "digest", "n_words", found.alias("found")),
        "window-candidates",
    )
    starts = (
        candidates.where(F.col("found").isNotNull())
        .select("id", "digest", "found.*")
        .join(small(numbered.select("window_no", "window", "items")), "window_no")
        .groupBy("id", "digest")
        .agg(F.collect_set(F.struct("start", "window", "items")).alias("starts"))
    )
    # The words are bound to a variable, and so made once for all starts of a document.
    occurring = F.transform(
        F.array(F.transform(words_of(F.col("text")), folded)),
        lambda words: F.filter(
            "starts", lambda s: F.slice(words, s["start"] + 1, F.size(s["window"])) == s["window"]
        ),
    )
    texts = docs.select("id", F.xxhash64("text").alias("digest"), "text")
    found = (
        texts.join(starts.select(F.col("id").alias("of"), F.col("digest").alias("of_digest"), "starts"), _same_row())
        .select(F.col("id").alias("of"), F.col("digest").alias("of_digest"), F.explode_outer(occurring).alias("found"))
        .where(F.size("found") > 0)
        .dropDuplicates(["of", "of_digest"])
    )
    covered = F.flatten(
        F.transform("found", lambda s: F.sequence(s["start"], s["start"] + F.size(s["window"]) - 1))
    )
    item_ids = F.array_sort(F.array_distinct(F.flatten("found.items")))
    hits = found.select(
        "of", "of_digest", F.size(F.array_distinct(covered)).alias("n_hit"), item_ids.alias("item_ids")
    )
    return (
        candidates.where(F.col("found").isNull())
        .join(hits, _same_row(), "left")
        .withColumn("item_ids", F.coalesce("item_ids", F.array().cast("array<string>")))
        .select(
            F.col("id").alias(id_column),
            F.col("n_words").cast("long").alias("n_words"),
            F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
            F.size("item_ids").cast("long").alias("n_items"),
            F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
            F.col("n_hit").isNotNull().alias("contaminated"),
        )
    )


def _same_row() -> Column:
    """The identifier alone may repeat; with the text's digest, it names rows that are judged alike."""
    return F.col("of").eqNullSafe(F.col("id")) & (F.col("of_digest") == F.col("digest"))
