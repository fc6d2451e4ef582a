"""URL filtering by rules that are looked up by their rarest word."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SITE_RULES = [  # action, host, path prefix
    ("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"), ("allow", "com", "/fr/"), ("block", "com", "/de/"),
]
# Words, or words next to each other, in addresses of gambling, adult, advertising, spam and piracy sites.
BLOCKED_WORDS = [
    "casino", "poker", "betting", "free bets", "jackpot", "slots", "bingo", "porn", "xxx", "adult", "escorts", "camgirls", "ads", "adserver",
    "spam", "cheap pills", "viagra", "cialis", "replica watches", "payday loans", "buy followers", "warez", "torrents", "keygen",
]
RULE = "rule string, action string, pattern string, length int, words array<string>"


def site_rule(action: str, host: str, path: str) -> tuple:
    """Fits ``host`` and its subdomains where the path starts with ``path``."""
    words = re.findall("[a-z0-9]+", host.lower()) + re.findall("[a-z0-9]+(?=[^a-z0-9])", path.lower())
    return host + path, action, rf"^(?:[^/]*\.)?\Q{host}{path}\E", len(host + path), words


def word_rule(phrase: str) -> tuple:
    """Blocks addresses with these words next to each other, in any case."""
    words = phrase.lower().split()
    return None, "block", f"(?i)(?<![a-z0-9]){'[^a-z0-9]+'.join(words)}(?![a-z0-9])", 0, words


def words_in(address: Column) -> Column:
    return F.array_distinct(F.filter(F.split(F.lower(address), "[^a-z0-9]+"), lambda word: word != ""))


def judge_urls(pages: DataFrame, rules: list[tuple], url: str = "url") -> DataFrame:
    """Add host, path, rule and verdict to each row.

    Every rule is filed under the one of its words that is rarest in the given addresses. The words of an
    address fetch the rules filed under them, and only these run their regular expression. Of the site
    rules that fit the longest wins; if none fits, a word rule blocks, and all else is allowed. The rule
    is null where no site rule fits. A null url or one without ``://`` has an empty host and path and is
    allowed. Equal addresses are judged once. Columns of ``pages`` named like new ones are replaced.
    """
    if wordless := [rule for rule in rules if not rule[4]]:
        raise ValueError(f"rules without a whole word cannot be looked up: {wordless}")
    rest = F.when(F.instr(url, "://") > 0, F.expr(f"substring(`{url}`, instr(`{url}`, '://') + 3)")).otherwise("")
    judged = pages.drop("rule", "verdict").withColumn("path", rest).withColumn("host", F.regexp_extract("path", "^[^/?#]*", 0)).withColumns({
        "path": F.regexp_extract(F.expr("substring(path, length(host) + 1)"), "^[^?#]*", 0),
        "host": F.translate("host", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")})
    address = F.concat("host", "path")
    fetched = judged.select("host", "path").distinct().select("host", "path", F.explode(words_in(address)).alias("word"))

    known = pages.sparkSession.createDataFrame(rules, RULE)
    filed = known.select("*", F.explode("words").alias("word"))
    seen = fetched.join(filed.select("word").distinct(), "word").groupBy("word").count()
    filed = filed.join(seen, "word", "left").groupBy("pattern", "rule", "action", "length").agg(
        F.min_by("word", F.struct(F.coalesce("count", F.lit(0)), "word")).alias("word"))

    fits = fetched.join(filed, "word").where(F.regexp_like(address, F.col("pattern")))
    best = fits.groupBy("host", "path").agg(F.max(F.struct("length", "rule", "action")).alias("best"))
    return judged.join(best, ["host", "path"], "left").withColumns(
        {"rule": F.col("best.rule"), "verdict": F.coalesce("best.action", F.lit("allow"))}).drop("best")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages to crawl or keep, by site rules and by words in their address."""
    rules = [site_rule(*rule) for rule in SITE_RULES] + [word_rule(phrase) for phrase in BLOCKED_WORDS]
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")
