"""URL filter: allow and block rules first, then exact membership in a list of domains.

The list is compiled into Bloom filter cascades. The first level holds the listed
names; of all other names in the corpus, the few that pass it by mistake are held
by the second level; listed names that pass that one by mistake by the third, and
so on until no mistakes are left. For every name in the corpus the first level
that says no gives the right answer, so no join with the list is needed and
nothing is approximate.

Names are dealt into shards by hash, and each shard's cascade is built in one
task. Cascades are broadcast in portions of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmeter.llm.tables import stored
from cellmeter.llm.text import lower_ascii

#: Names of one shard, about.
SHARD_NAMES = 200_000
BITS_PER_NAME = 10
PROBES = 4
#: Bytes of filters that one broadcast may hold.
BROADCAST_BYTES = 64 << 20

Rule = tuple[str, str, str]  # verdict, host, path


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, lower-cased, and path; both empty for null and for text without ``://``."""
    pattern = r"^[\s\S]*?://([^/?#]*)([^?#]*)"
    known = F.coalesce(url, F.lit(""))
    return lower_ascii(F.regexp_extract(known, pattern, 1)), F.regexp_extract(known, pattern, 2)


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> tuple[Column, Column]:
    """The rule that fits best, as ``host + path``, and its verdict; null if none fits.

    A rule fits its host and all subdomains if the path starts with its own. The
    longest host wins, then the longest path.
    """
    name = verdict = F.lit(None).cast("string")
    for says, domain, start in sorted(rules, key=lambda r: (len(r[1]), len(r[2]))):
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(start)
        name = F.when(fits, F.lit(domain + start)).otherwise(name)
        verdict = F.when(fits, F.lit(says)).otherwise(verdict)
    return name, verdict


def domains(host: Column) -> Column:
    """The host and all its parent domains."""
    labels = F.split(host, r"\.")
    return F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))


def _bits(names: np.ndarray, level: int, size: int) -> np.ndarray:
    """``PROBES`` bit positions per name, different for each level."""
    x = names.astype(np.uint64) + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    step = (x >> np.uint64(32)) | np.uint64(1)
    return (x[:, None] + np.arange(PROBES, dtype=np.uint64) * step[:, None]) % np.uint64(size)


def _passes(names: np.ndarray, level: int, bits: np.ndarray) -> np.ndarray:
    at = _bits(names, level, 8 * len(bits))
    return ((bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1).all(axis=1)


def build_levels(listed: np.ndarray, others: np.ndarray) -> list[bytes]:
    """The cascade that tells the hashes of listed names from those of all others."""
    levels, inside, outside = [], listed, others
    while len(inside):
        bits = np.zeros(-(-len(inside) * BITS_PER_NAME // 8) + 8, np.uint8)
        at = _bits(inside, len(levels), 8 * len(bits)).ravel()
        np.bitwise_or.at(bits, at >> np.uint64(3), np.left_shift(np.uint8(1), (at & np.uint64(7)).astype(np.uint8)))
        inside, outside = outside[_passes(outside, len(levels), bits)] if len(outside) else outside, inside
        levels.append(bits.tobytes())
    return levels


def contains(names: np.ndarray, levels: list[bytes]) -> np.ndarray:
    """Whether each name is listed; exact for the names that the cascade was built from."""
    listed, open_ = np.zeros(len(names), bool), np.arange(len(names))
    for level, bits in enumerate(levels):
        passed = _passes(names[open_], level, np.frombuffer(bits, np.uint8))
        listed[open_] = passed == (level % 2 == 0)
        open_ = open_[passed]
    return listed


def build_cascades(names: DataFrame, blocklist: DataFrame) -> tuple[DataFrame, int, int]:
    """``(shard, levels)`` for all ``name`` values of the corpus, the hash seed, and the number of shards."""
    listed = blocklist.select("name", F.lit(True).alias("listed")).distinct()
    known = stored(names.select("name").distinct().join(listed, "name", "left"), "corpus-names")
    count = known.count()
    seed = 0  # another seed, if two names should share a hash
    while known.select(F.xxhash64("name", F.lit(seed))).distinct().count() < count:
        seed += 1
    shards = -(-count // SHARD_NAMES) or 1

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        hashes, chosen = rows["hash"].to_numpy(np.int64), rows["listed"].to_numpy(bool)
        return pd.DataFrame({"shard": rows["shard"].iloc[:1], "levels": [build_levels(hashes[chosen], hashes[~chosen])]})

    hashed = known.select(F.xxhash64("name", F.lit(seed)).alias("hash"), F.coalesce("listed", F.lit(False)).alias("listed"))
    return (hashed.withColumn("shard", F.pmod("hash", F.lit(shards)).cast("int"))
            .groupBy("shard").applyInPandas(build, "shard int, levels array<binary>"), seed, shards)


def _portions(cascades: DataFrame) -> Iterator[dict[int, list[bytes]]]:
    portion, size = {}, 0
    for row in cascades.toLocalIterator():
        own = sum(map(len, row.levels))
        if portion and size + own > BROADCAST_BYTES:
            yield portion
            portion, size = {}, 0
        portion[row.shard] = [bytes(level) for level in row.levels]
        size += own
    if portion:
        yield portion


def listed_host(pages: DataFrame, host: Column, blocklist: DataFrame) -> Column:
    """A column for ``pages``: whether ``host`` or a parent domain is in ``blocklist`` (column ``name``)."""
    names = pages.select(host.alias("host")).distinct().select(F.explode(domains(F.col("host"))).alias("name"))
    cascades, seed, shards = build_cascades(names, blocklist)

    def lookup(portion: dict[int, list[bytes]]) -> Column:
        shared = pages.sparkSession.sparkContext.broadcast(portion)

        @F.pandas_udf("boolean")
        def listed(hashes: pd.Series) -> pd.Series:
            sizes = hashes.map(len).to_numpy()
            names = np.concatenate([*hashes, np.empty(0, np.int64)]).astype(np.int64)
            found = np.zeros(len(names), bool)
            for shard in np.unique(names % shards):
                own = np.flatnonzero(names % shards == shard)
                found[own] = contains(names[own], shared.value.get(int(shard), []))
            row = np.repeat(np.arange(len(sizes)), sizes)
            return pd.Series(np.bincount(row[found], minlength=len(sizes)) > 0)

        return listed(F.transform(domains(host), lambda name: F.xxhash64(name, F.lit(seed))))

    return reduce(lambda a, b: a | b, map(lookup, _portions(cascades)), F.lit(False))


def judge_urls(pages: DataFrame, rules: list[Rule], blocklist: DataFrame) -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for every page; verdicts are ``allow`` and ``block``.

    A fitting rule decides; otherwise pages of listed domains and their subdomains
    are blocked. Null urls and text that is no url have no host and are allowed.
    Repeated rows are judged alike.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule, says = matching_rule(F.col("host"), F.col("path"), rules)
    listed = listed_host(parts, F.col("host"), blocklist)
    return parts.select("page_id", "host", "path", rule.alias("rule"),
                        F.coalesce(says, F.when(listed, "block").otherwise("allow")).alias("verdict"))
