"""Exact duplicate documents, found by naming their blocks with integers.

Texts are cut into blocks of a fixed size.  Sorting gives equal blocks equal
integer names; then neighbouring names are paired and the pairs named in the
same way, until each document has one name.  Names come from comparing the
contents themselves, so two documents with equally many pairings share one
only if they are equal.
Everything is built-in SQL functions, and the text moves once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import cut_lineage

BLOCK_BYTES = 32768
#: A value held by more than this share of the rows is sorted in several pieces.
HOT_SHARE = 1 / 1000
#: A name is a range number, a piece number and a rank, in so many bits.
RANGE_BITS, PIECE_BITS, RANK_BITS = 26, 6, 31


def integer_names(rows: DataFrame, value: str, spread: Column, count: int) -> DataFrame:
    """Replace ``value`` by ``name``, a long that is equal for equal values only.

    Values are ranked within ranges of their hash.  Rows with a very frequent
    value are spread over pieces by ``spread``; one row of each piece then
    settles which name they share.  No more than 1 / HOT_SHARE values can be
    that frequent, so the two tables about them are small enough to broadcast.
    """
    hashed = rows.withColumn("_hash", F.xxhash64(value))
    frequent = hashed.groupBy("_hash").count().where(F.col("count") > max(1000, int(count * HOT_SHARE)))
    dealt = hashed.join(F.broadcast(frequent.select("_hash", F.lit(True).alias("_frequent"))), "_hash", "left").select(
        *rows.columns,
        F.col("_frequent").isNotNull().alias("_hot"),
        F.pmod("_hash", F.lit(1 << RANGE_BITS)).alias("_range"),
        F.when(F.col("_frequent"), F.pmod(F.xxhash64(spread), F.lit((1 << PIECE_BITS) - 1)) + 1).otherwise(0).alias("_piece"),
    )
    rank = F.dense_rank().over(Window.partitionBy("_hot", "_range", "_piece").orderBy(value))
    own = F.shiftleft(F.shiftleft("_range", PIECE_BITS) + F.col("_piece"), RANK_BITS) + rank
    ranked = dealt.withColumn("_own", own)
    agreed = (
        ranked.where("_hot")
        .select("_own", value)
        .distinct()
        .select("_own", F.min("_own").over(Window.partitionBy(value)).alias("_shared"))
    )
    named = ranked.join(F.broadcast(agreed), "_own", "left")
    return named.select(*[c for c in rows.columns if c != value], F.coalesce("_shared", "_own").alias("name"))


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row, which row of its group of equal texts stays.

    Texts are equal when all their bytes are; null counts as empty.  Of equal
    texts the row with the largest id stays, of several with that id any one,
    and a null id is smaller than all others.  Columns: the id, ``keep_id``,
    ``group_size``, ``kept`` and ``text_sha256``.

    Texts can be of any length: names are stored after every pairing, so the
    plan is no larger for long texts, and a text leaves as soon as it has one
    name.  Texts of one block, which most are, are named once.
    """
    data = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = docs.select(F.col(id_col).alias("id"), data.alias("data"))
    last = F.greatest(F.ceil(F.length("data") / BLOCK_BYTES), F.lit(1)) - 1
    count = rows.agg(F.sum(last + 1)).first()[0] or 0
    blocks = F.transform(F.sequence(F.lit(0), last.cast("int")), lambda i: F.substring("data", i * BLOCK_BYTES + 1, F.lit(BLOCK_BYTES)))
    numbered = rows.select("id", "data", last.alias("last"), F.monotonically_increasing_id().alias("row"), F.unhex(F.sha2("data", 256)).alias("sha"))
    # Stored: row numbers must stay the same however often a task is repeated.
    level = cut_lineage(integer_names(numbered.select("id", "row", "sha", "last", F.posexplode(blocks).alias("at", "block")), "block", F.col("row"), count))
    depth = 0
    settled = [level.where("last = 0").select("id", "row", "sha", F.lit(depth).alias("depth"), "name")]
    while not (open_texts := level.where("last > 0")).isEmpty():
        half = lambda side: F.max(F.when(F.col("at") % 2 == side, F.col("name")))
        up = [F.floor(F.col(c) / 2).cast("int").alias(c) for c in ("last", "at")]
        pairs = open_texts.groupBy("id", "row", "sha", *up).agg(F.struct(half(0), half(1)).alias("pair"))
        level, depth = cut_lineage(integer_names(pairs, "pair", F.col("row"), open_texts.count())), depth + 1
        settled.append(level.where("last = 0").select("id", "row", "sha", F.lit(depth).alias("depth"), "name"))
    named = reduce(DataFrame.unionByName, settled)
    # Stored too, so that the rows of a very common text can be split over several tasks of the join.
    groups = cut_lineage(named.groupBy("depth", "name").agg(F.max(F.struct("id", "row")).alias("keep"), F.count(F.lit(1)).alias("group_size")))
    return named.join(groups, ["depth", "name"]).select(
        F.col("id").alias(id_col),
        F.col("keep.id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"),
    )


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each group of equal texts (see ``exact_groups``), with all its columns."""
    kept = exact_groups(docs, id_col, text_col).where("kept").select(F.col(id_col).alias("_id"), F.col("text_sha256").alias("_kept_sha"))
    marked = docs.withColumn("_sha", F.sha2(F.coalesce(F.col(text_col), F.lit("")).cast("binary"), 256))
    same = (F.col("_kept_sha") == F.col("_sha")) & F.col("_id").eqNullSafe(F.col(id_col))
    # Rows repeated with their id match alike; the first of them is enough.
    first = F.row_number().over(Window.partitionBy("_kept_sha", "_id").orderBy("_sha"))
    return marked.join(kept, same).withColumn("_first", first).where("_first = 1").select(*[F.col(f"`{c}`") for c in docs.columns])
