"""Fuzzy line deduplication by MinHash, in DataFrame operations alone."""

from __future__ import annotations

from functools import reduce
from math import log
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakestrata.operators.components import connected_components
from lakestrata.operators.joins import join_small
from lakestrata.session import stage_parquet

# At a similarity of 0.8, two lines agree in one of 8 bands of 3 minima with odds of 99.7 %.
BANDS = 8
MINIMA = 3
# Factors of the minima's hashes, odd and below 2**31.
FACTORS = [pow(48271, 7 * n + 5, (1 << 31) - 1) | 1 for n in range(BANDS * MINIMA)]
# Most lines in a bucket that are all compared with each other at once.
CROWD = 16
# Lines of a larger bucket with which its others are compared first.
CENTRES = 3
# Bytes of a shingle of 8 characters, 4 for each.
SHINGLE = 32
# Shingles that one row holds while minima are taken.
ROW_SHINGLES = 8
# Pairs of lines compared in a task.
PAIRS_PER_TASK = 10_000
# Set sizes of one class differ by less than this factor.
CLASS = 1.05
# White space around a line that doesn't count.
SPACES = " \t\r\f\x0b"


def _wide(line: Column) -> Column:
    """The line with 4 bytes for each character, so that any position is found at once."""
    return F.encode(line, "UTF-32")


def _last_start(wide: Column) -> Column:
    return F.greatest(F.octet_length(wide) - (SHINGLE - 1), F.lit(1))


def _starts(wide: Column) -> Column:
    return F.sequence(F.lit(1), _last_start(wide), F.lit(4))


def _runs(line: Column) -> Column:
    """Hashes of the runs of 8 characters at all positions; a shorter line is one run."""
    # The outer lambda keeps the line from being encoded again for every run.
    return F.flatten(F.transform(F.array(_wide(line)), lambda w: F.transform(
        _starts(w), lambda at: F.xxhash64(F.substring(w, at, F.lit(SHINGLE))))))


def line_shingles(line: Column) -> Column:
    """Hashes of the distinct runs of 8 characters at all positions; a shorter line is one run."""
    return F.array_distinct(_runs(line))


def _buckets(lines: DataFrame) -> DataFrame:
    """(hash, bucket): one bucket in each band for every distinct line.

    Shingles are exploded and reduced by an aggregate, which Spark compiles and combines
    map-side. Updating its minima costs more than finding a shingle, so a row holds several
    shingles; the last row of a line repeats the last one. Each minimum orders the shingles anew:
    their 32-bit hashes are multiplied by an odd factor of its own, modulo 2**32."""
    wide, at, last = F.col("wide"), F.col("at"), F.col("last")
    values = (lines.select("hash", _wide(F.col("line")).alias("wide"))
              .select("hash", "wide", _last_start(wide).alias("last"))
              .select("hash", "wide", "last", F.explode(F.sequence(F.lit(1), last, F.lit(4 * ROW_SHINGLES))).alias("at"))
              .select("hash", *[F.hash(F.substring(wide, F.least(at + 4 * i, last), F.lit(SHINGLE))).cast("long").alias(f"v{i}")
                                for i in range(ROW_SHINGLES)]))
    minima = [F.min(F.least(*[(F.col(f"v{i}") * F.lit(f)).bitwiseAND(F.lit(0xFFFFFFFF)) for i in range(ROW_SHINGLES)]))
              .alias(f"m{n}") for n, f in enumerate(FACTORS)]
    bands = [F.xxhash64(F.lit(b), *[f"m{b * MINIMA + i}" for i in range(MINIMA)]) for b in range(BANDS)]
    return values.groupBy("hash").agg(*minima).select("hash", F.explode(F.array(*bands)).alias("bucket"))


def _lines(docs: DataFrame, key: str, text: str) -> DataFrame:
    """(at, line, hash) of all lines that aren't blank; ``at`` is (key, number from 0)."""
    split = docs.select(F.col(key).alias("key"), F.posexplode(F.split(F.col(text), "\n")).alias("n", "line"))
    # Trimming looks at every character, so only lines that need it are trimmed.
    line = F.col("line")
    padded = reduce(or_, [line.startswith(c) | line.endswith(c) for c in SPACES])
    trimmed = F.when(padded, F.btrim(line, F.lit(SPACES))).otherwise(line)
    return split.select(F.struct("key", "n").alias("at"), trimmed.alias("line")).where("line <> ''").select(
        "at", "line", F.xxhash64("line").alias("hash"))


def _texts(lines: DataFrame, wanted: DataFrame) -> DataFrame:
    """(hash, line) of the wanted hashes, each once."""
    return stage_parquet(
        join_small(lines.select("hash", "line"), wanted, "hash", "left_semi").dropDuplicates(["hash"]), "line-texts")


def _alike(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs (a, b) of line hashes whose lines share at least 0.8 of their joint shingles."""
    pairs = stage_parquet(pairs.distinct(), "line-pairs")
    # A pair is a few bytes but takes long to compare, so tasks are dealt by number.
    pairs = pairs.repartition(pairs.count() // PAIRS_PER_TASK + 1, "a", "b")
    both = (pairs.join(texts.select(F.col("hash").alias("a"), F.col("line").alias("one")), "a")
            .join(texts.select(F.col("hash").alias("b"), F.col("line").alias("two")), "b"))
    # Inlined arrays are made once, however often they are used, and Spark compiles what follows.
    runs = both.select("a", "b", F.inline(F.array(F.struct(_runs(F.col("one")).alias("x"), _runs(F.col("two")).alias("y")))))
    sized = runs.select("a", "b", "x", "y", F.explode(F.array(F.size(F.array_union("x", "y")))).alias("all"))
    # Alike: shared >= 4/5 of all, where shared is |x| + |y| less all. Repeated runs only add to the
    # sizes, so most pairs fail before their sets are built.
    return stage_parquet(
        sized.where(5 * (F.size("x") + F.size("y")) >= 9 * F.col("all"))
        .where(5 * (F.size(F.array_distinct("x")) + F.size(F.array_distinct("y"))) >= 9 * F.col("all")).select("a", "b"),
        "line-links")


def _size_class(size: Column) -> Column:
    return F.floor(F.log(size) / F.lit(log(CLASS))).cast("int")


def _rare_runs(lines: DataFrame, crowded: DataFrame) -> DataFrame:
    """(run, at, size, hash): the shingles by which a line can meet any other.

    Of two lines that are alike, with x and y shingles, at least 4/9 (x + y) are shared. So if
    each line's shingles are put in one order, the rarest first, the first that both have stands
    at x - 4/9 (x + y) at most in the one and at y - 4/9 (x + y) in the other, counted from 0.
    ``at`` is that place; as y is 4/5 x at least, the first fifth of a line is enough."""
    # Half of a shingle's hash is enough here: shingles that clash only add pairs to compare.
    runs = stage_parquet(
        join_small(lines.select("hash", "line"), crowded, "hash", "left_semi").dropDuplicates(["hash"])
        .select("hash", F.explode(line_shingles(F.col("line"))).alias("run"))
        .select("hash", F.col("run").bitwiseAND(F.lit(0xFFFFFFFF)).alias("run")), "line-runs")
    often = runs.groupBy("run").agg(F.least(F.count(F.lit(1)), F.lit((1 << 31) - 1)).alias("n"))
    # One number holds how often a run occurs, in its upper half, and the run.
    sets = (runs.join(often, "run").select("hash", F.shiftleft("n", 32).bitwiseOR(F.col("run")).alias("run"))
            .groupBy("hash").agg(F.sort_array(F.collect_list("run")).alias("runs")).withColumn("size", F.size("runs")))
    least = F.ceil(F.col("size") * 4 / 5)
    return (sets.select("hash", "size", F.posexplode(F.slice("runs", F.lit(1), _reach(F.col("size"), least))).alias("at", "run"))
            .where(F.col("run") >= F.lit(2 << 32)).select("run", "at", "size", "hash"))


def _reach(size: Column, other: Column) -> Column:
    """How many of a line's rarest shingles may be the first that it shares with one of size ``other``."""
    return F.greatest(size + 1 - F.ceil((size + other) * 4 / 9), F.lit(0)).cast("int")


def _crowded_pairs(lines: DataFrame, crowded: DataFrame, groups: DataFrame) -> DataFrame:
    """All pairs (a, b) of crowded lines that may be alike and aren't in one group yet.

    Where lines meet, those of the largest group needn't be compared with each other, so only
    the rest look for partners: in every class of sizes that a partner may have."""
    met = stage_parquet(
        _rare_runs(lines, crowded).join(groups.withColumnRenamed("node", "hash"), "hash", "left")
        .withColumn("group", F.coalesce("component", "hash")).drop("component"), "line-meetings")
    largest = (met.groupBy("run", "group").agg(F.count(F.lit(1)).alias("n"))
               .groupBy("run").agg(F.max(F.struct("n", "group"))["group"].alias("largest"), F.count(F.lit(1)).alias("groups"))
               .where("groups > 1").drop("groups"))
    size = F.col("size")
    least, most = F.ceil(size * 4 / 5), F.floor(size * 5 / 4)
    seekers = (met.join(largest, "run").where("group <> largest")
               .withColumn("class", F.explode(F.sequence(_size_class(least), _size_class(most))))
               .where(F.col("at") < _reach(size, F.greatest(least, F.ceil(F.pow(F.lit(CLASS), F.col("class"))))))
               .select("run", "class", F.col("at").alias("seeker_at"), size.alias("seeker_size"),
                       F.col("hash").alias("seeker"), F.col("group").alias("seeker_group")))
    both = seekers.join(met.withColumn("class", _size_class(size)), ["run", "class"])
    return both.where((F.col("group") != F.col("seeker_group")) & (F.col("at") < _reach(size, F.col("seeker_size")))
                      & (F.col("seeker_at") < _reach(F.col("seeker_size"), size))).select(
        F.least("hash", "seeker").alias("a"), F.greatest("hash", "seeker").alias("b"))


def _links(lines: DataFrame) -> DataFrame:
    """Links (a, b) that connect all lines that are alike and share a bucket."""
    bucket = Window.partitionBy("bucket")
    shared = stage_parquet(_buckets(lines).withColumn("n", F.count(F.lit(1)).over(bucket)).where("n > 1"), "line-buckets")
    small = shared.where(F.col("n") <= CROWD).groupBy("bucket").agg(F.collect_list("hash").alias("all"))
    near = small.select("all", F.explode("all").alias("a")).select("a", F.explode("all").alias("b"))
    large = shared.where(F.col("n") > CROWD)
    centres = F.array(*[F.min(F.struct(F.xxhash64("hash", "bucket", F.lit(c)), "hash")).over(bucket)["hash"]
                        for c in range(CENTRES)])
    central = large.withColumn("centres", centres).select("hash", F.explode("centres").alias("centre")).select(
        F.least("hash", "centre").alias("a"), F.greatest("hash", "centre").alias("b"))
    texts = _texts(lines, shared.select("hash").distinct())
    links = _alike(texts, near.union(central).where("a < b"))
    crowded = large.select("hash").distinct()
    if crowded.isEmpty():
        return links
    return links.union(_alike(texts, _crowded_pairs(texts, crowded, connected_components(links))))


def repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n, first_key, first_n): every line that repeats an earlier one, and which.

    Lines are compared without the white space around them. Two are alike if at least 0.8 of
    their joint shingles are shared; groups of lines linked in this way keep the one with the
    smallest key and number. Blank lines never repeat. Null texts have no lines, and rows with
    equal keys, null included, count as one document.

    Equal lines are merged before anything is compared. The lines of a small bucket are all
    compared with each other. Those of larger ones are first compared with a few centres, which
    joins large groups of copies, and then with every line outside their group that shares one
    of their rarest shingles. Links of any length are followed."""
    lines = _lines(docs, key, text)
    groups = connected_components(_links(lines))
    places = stage_parquet(
        join_small(lines.select("at", "hash"), groups.withColumnRenamed("node", "hash"), "hash", "left")
        .select("at", F.coalesce("component", "hash").alias("group")), "line-places")
    first = places.groupBy("group").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return places.join(first, "group").where("at <> first").select(
        F.col("at.key").alias(key), "at.n", F.col("first.key").alias("first_key"), F.col("first.n").alias("first_n"))


def drop_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without lines that repeat an earlier one; all columns and blank lines stay."""
    gone = repeated_lines(docs, key, text).groupBy(F.col(key).alias("_key")).agg(F.collect_set("n").alias("_gone"))
    kept = F.array_join(F.filter(F.split(F.col(text), "\n"), lambda _, i: ~F.array_contains("_gone", i)), "\n")
    return docs.join(gone, F.col(key).eqNullSafe(F.col("_key")), "left").withColumn(
        text, F.when(F.col("_gone").isNull(), F.col(text)).otherwise(kept)).select(*docs.columns)
