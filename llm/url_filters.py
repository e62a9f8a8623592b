"""URL filtering with a cascade of Bloom filters instead of joins.

The first filter encodes the listed keys; the second encodes the keys of the
corpus that the first wrongly accepts; the third the listed keys that the
second wrongly accepts, and so on until a level makes no mistake.  As the
levels are checked against every key the corpus holds, membership is exact for
each of them, and a lookup reads a few bits of a constant.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.stages import settle

#: Rules as (verdict, host, path): they fit the host and its subdomains where the path starts so.
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
#: Hosts with one of these words in their name are listed as unwanted.
UNWANTED_WORDS = ("casino", "porn", "spam", "torrent", "viagra", "warez", "xxx")
MAX_FILTER_BYTES = 64 << 20
MAX_LEVELS = 40


@dataclass(frozen=True)
class Level:
    """One Bloom filter: ``hashes`` bits of ``bits`` are set for each encoded key."""

    bitmap: bytes
    bits: int
    hashes: int
    seed: int

    def positions(self, key: Column) -> list[Column]:
        return [F.pmod(F.xxhash64(key, F.lit(self.seed), F.lit(k)), F.lit(self.bits)) for k in range(self.hashes)]

    def accepts(self, key: Column) -> Column:
        bitmap, found = F.lit(self.bitmap), F.lit(True)
        for at in self.positions(key):
            byte = F.ascii(F.decode(F.substring(bitmap, (F.floor(at / 8) + 1).cast("int"), F.lit(1)), "ISO-8859-1"))
            found = found & (F.getbit(byte, (at % 8).cast("int")) == 1)
        return found


def make_level(keys: DataFrame, present: int, absent: int, seed: int) -> Level:
    """Filter of the ``present`` rows of ``keys``, to be asked about ``absent`` others."""
    hashes = max(4, math.ceil(math.log2(max(1, absent / present))))
    bits = 32768 * math.ceil(hashes * present / math.log(2) / 32768)
    if bits > 8 * MAX_FILTER_BYTES:
        raise ValueError(f"{present} keys need a filter of {bits // 8} bytes; at most {MAX_FILTER_BYTES} are sent to every task")
    level = Level(b"", bits, hashes, seed)
    at = F.explode(F.array(*[p + 1 for p in level.positions(F.col("key"))]))
    parts = (
        keys.select(at.alias("at"))
        .groupBy(F.bitmap_bucket_number("at").alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("bitmap"))
        .collect()
    )
    bitmap = bytearray(bits // 8)
    for bucket, part in parts:
        bitmap[(bucket - 1) * 4096 : bucket * 4096] = part
    return Level(bytes(bitmap), bits, hashes, seed)


def make_cascade(keys: DataFrame) -> list[Level]:
    """Cascade for ``keys``: every distinct ``key`` of the corpus and whether it is ``listed``."""
    levels: list[Level] = []
    encoded, others = keys.where("listed"), keys.where("NOT listed")
    n, m = encoded.count(), others.count()
    while n:
        if len(levels) == MAX_LEVELS:
            raise RuntimeError("the filters do not converge")
        level = make_level(encoded, n, m, len(levels))
        levels.append(level)
        encoded, others = others.where(level.accepts(F.col("key"))), encoded
        n, m = encoded.count(), n
    return levels


def listed(levels: list[Level], key: Column) -> Column:
    """Whether ``key``, one of the keys that the cascade was built over, is listed."""
    found = F.lit(len(levels) % 2 == 1)
    for k, level in reversed(list(enumerate(levels))):
        found = F.when(level.accepts(key), found).otherwise(F.lit(k % 2 == 1))
    return found


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (ASCII letters in lower case) and path; both empty without ``://`` and for null."""
    part = lambda k: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    return F.translate(part(1), string.ascii_uppercase, string.ascii_lowercase), part(2)


def judge(pages: DataFrame, rules=RULES, unwanted_words=UNWANTED_WORDS) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for every row of ``pages``.

    The longest rule that fits decides.  Without one, a page is blocked when
    its host is listed as unwanted, else allowed; so null and odd urls, which
    have an empty host, are allowed.  Repeated rows are judged each.
    """
    host, path = url_parts(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    hosts = F.expr(
        "transform(sequence(1, size(split(host, '[.]'))), i -> array_join(slice(split(host, '[.]'), i, size(split(host, '[.]'))), '.'))"
    )
    heads = F.array(*[F.substring("path", 1, n) for n in sorted({len(p) for _, _, p in rules})] or [F.lit("")])
    spots = F.array_distinct(F.flatten(F.transform(hosts, lambda h: F.transform(heads, lambda p: F.concat(h, p)))))
    tagged = lambda tag, keys: F.transform(keys, lambda k: F.concat(F.lit(tag), k))

    # Keys carry what they would be listed as, so that one cascade serves all lists.
    corpus = urls.select("host", F.explode(F.concat(tagged("allow ", spots), tagged("block ", spots), F.array(F.concat(F.lit("host "), "host")))).alias("key"))
    rule_keys = [f"{verdict} {host}{path}" for verdict, host, path in rules]
    unwanted = F.col("key").rlike(rf"^host (.*[.-])?({'|'.join(unwanted_words)})([.-].*)?$") if unwanted_words else F.lit(False)
    keys = settle(corpus.select("key").distinct().withColumn("listed", F.col("key").isin(rule_keys) | unwanted), "url-keys")
    levels = make_cascade(keys)

    is_listed = lambda tag: lambda key: listed(levels, F.concat(F.lit(tag), key))
    allowed, blocked = F.filter(spots, is_listed("allow ")), F.filter(spots, is_listed("block "))
    longest = lambda found: F.array_max(F.transform(found, lambda k: F.struct(F.length(k).alias("n"), k.alias("rule"))))
    return (
        urls.withColumn("_allow", longest(allowed)).withColumn("_block", longest(blocked))
        .withColumn("_blocks", F.col("_block").isNotNull() & (F.col("_allow").isNull() | (F.col("_block.n") >= F.col("_allow.n"))))
        .select(
            "page_id", "host", "path",
            F.when(F.col("_blocks"), F.col("_block.rule")).otherwise(F.col("_allow.rule")).alias("rule"),
            F.when(F.col("_blocks"), "block").when(F.col("_allow").isNotNull(), "allow")
            .when(listed(levels, F.concat(F.lit("host "), "host")), "block").otherwise("allow").alias("verdict"),
        )
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the url of every page."""
    return judge(spark.read.parquet(f"{folder.rstrip('/')}/pages.parquet"))
