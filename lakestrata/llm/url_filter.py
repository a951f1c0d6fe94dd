"""Verdicts on URLs from many rules, of which each URL tries only those that share a rare word with it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakestrata.operators.joins import checked_small

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Words in a host name that mark sites a text corpus does without: adult content, gambling, medicine sellers,
# link farms, advertising and tracking, pirated and harmful software.
UNWANTED_HOST_WORDS = [
    "adult", "porn", "sex", "xxx", "escort", "casino", "betting", "gambling", "pills", "viagra", "cialis", "spam",
    "backlinks", "ads", "adserver", "tracker", "warez", "torrent", "keygen", "malware", "phishing",
]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host: after the first ``://`` up to ``/``, ``?`` or ``#``, A-Z in lower case. Path: from there up to ``?`` or ``#``.

    Both are empty for null and for a text without ``://``."""
    def part(n: int) -> Column:
        return F.coalesce(F.regexp_extract(url, "://([^/?#]*)([^?#]*)", n), F.lit(""))

    return F.translate(part(1), CAPITALS, SMALL), part(2)


def words(text: Column) -> Column:
    """The distinct runs of a-z and 0-9 in a text, A-Z in lower case."""
    return F.array_distinct(F.regexp_extract_all(F.translate(text, CAPITALS, SMALL), F.lit("[a-z0-9]+"), F.lit(0)))


def rule_words(rule: Column) -> Column:
    """Words that every URL must hold for a rule to fit: those next to no wildcard and not cut off at its end."""
    whole = F.when(rule.contains("/"), rule).otherwise(F.concat(rule, F.lit("/")))
    return F.array_distinct(F.regexp_extract_all(
        F.translate(whole, CAPITALS, SMALL), F.lit("(?<![a-z0-9*])[a-z0-9]+(?![a-z0-9*]|$)"), F.lit(0)))


def rule_pattern(rule: Column) -> Column:
    """A rule as a regular expression over host and path.

    ``host/path`` fits the host and its subdomains where the path starts with the rule's; without a
    slash any path fits, without a host any host. ``*`` stands for any text (within the host, if it is there), and ``^`` for the edge of a word."""
    def pattern(text: Column, any_text: str) -> Column:
        literal = F.regexp_replace(text, r"([\\.\[\]{}()+?$|-])", r"\\$1")
        return F.replace(F.replace(literal, F.lit("^"), F.lit(r"\b")), F.lit("*"), F.lit(any_text))

    slash = F.instr(rule, "/")
    host = F.when(slash == 1, "*").when(slash > 0, F.substring_index(rule, "/", 1)).otherwise(rule)
    path = F.when(slash > 0, pattern(rule.substr(slash, F.length(rule)), ".*")).otherwise(F.lit(r"(?=/|\z)"))
    return F.concat(F.lit(r"(?s)^(?:[^/]*\.)?"), pattern(F.translate(host, CAPITALS, SMALL), "[^/]*"), path)


def rule_table(df: DataFrame, rules: dict[str, str], listed: bool = True) -> DataFrame:
    """Rules (rule, verdict, listed) as a table in the session of ``df``."""
    entries = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(v).alias("verdict")) for r, v in rules.items()])
    return df.sparkSession.range(1).select(F.inline(entries)).withColumn("listed", F.lit(listed))


def unwanted_sites(df: DataFrame) -> DataFrame:
    """Rules that block hosts with a word of UNWANTED_HOST_WORDS."""
    return rule_table(df, {f"*^{word}^*": "block" for word in UNWANTED_HOST_WORDS}, listed=False)


def judge_urls(rows: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Every row as ``row`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``rule`` (see ``rule_pattern``), ``verdict`` and ``listed``. Of the rules that fit a URL a listed
    one goes before others, then the longest, then the last in text order. ``rule`` names it if
    it is listed. Where none fits, the verdict is ``default``.

    Every rule is filed under the one of its words that the fewest URLs hold, and a URL tries the rules filed under
    its own words. Rules without a word are tried on every URL. Equal URLs are judged once. Null and blank rules
    are left out; of equal rules the last verdict in text order counts."""
    host, path = host_and_path(F.col(f"row.`{url}`"))
    split = rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row")).select(
        "row", host.alias("host"), path.alias("path"))
    targets = split.select(F.concat("host", "path").alias("target"))
    held = F.explode(F.array_append(words(F.col("target")), F.lit(""))).alias("word")

    order = Window.orderBy("listed", F.length("rule"), "rule")
    known = (rules.where(F.trim("rule") != "").groupBy("rule").agg(F.max(F.struct("listed", "verdict")).alias("r"))
             .select("rule", "r.*").withColumn("number", F.row_number().over(order)))
    known = checked_small(known.withColumn("pattern", rule_pattern(F.col("rule"))))
    choice = checked_small(known.select("number", F.explode(F.array_append(rule_words(F.col("rule")), F.lit(""))).alias("word")))
    asked = checked_small(choice.select("word").distinct(), materialized=False)
    counts = targets.select(held).join(asked, "word", "left_semi").groupBy("word").count()
    rarity = F.struct(F.col("word") == "", F.coalesce("count", F.lit(0)), "word")
    rarest = choice.join(counts, "word", "left").groupBy("number").agg(F.min_by("word", rarity).alias("word"))
    index = checked_small(known.join(rarest, "number").select("word", "number", "pattern"))

    fitting = (targets.select("target", held).join(index, "word")
               .where(F.regexp_like("target", F.col("pattern")))
               .groupBy("target").agg(F.max("number").alias("number")))
    judged = split.join(fitting, F.concat("host", "path") == F.col("target"), "left").join(known, "number", "left")
    return judged.select("row", "host", "path", F.when(F.col("listed"), F.col("rule")).alias("rule"),
                         F.coalesce("verdict", F.lit(default)).alias("verdict"))
