"""URL filtering: a blocked Bloom filter of listed URLs in front of an exact hash join.

A list entry names a host and a path. An open entry fits that host and its subdomains where
the URL's path starts with the entry's; an exact entry fits one canonical URL. Each URL is
asked under every key an entry could fit it by. The filter answers from one 256-bit block per
key; only its few possible hits are joined to the list, which removes false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballotbox.llm.bloom import build_filter, possible_hits

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty if it is null or has no ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), CAPITALS, SMALL)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def canonical(host: Column, path: Column) -> tuple[Column, Column]:
    """Without a leading ``www.`` or ``m.``, and without ``.html`` or ``/`` at the end."""
    return F.regexp_replace(host, r"^(www|m)\.", ""), F.regexp_replace(path, r"(\.html|/)++$", "")


def _key(host: Column, path: Column, exact: bool) -> Column:
    return F.xxhash64(host, path, F.lit(exact))


def judge_urls(pages: DataFrame, entries: DataFrame) -> DataFrame:
    """Judge the ``url`` of each page by ``entries`` (``host``, ``path``, ``exact``, ``verdict``).

    Returns ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``. The open entry with the
    most characters decides, and ``rule`` shows it; without one, an exact entry decides; a URL
    that nothing lists is allowed. Repeated pages each get a row; null or odd URLs have an
    empty host and path, which only an entry that is empty too could fit. Null entries and
    other columns are ignored.
    """
    entries = (entries.select("host", "path", "exact", "verdict").dropna()
               .groupBy("host", "path", "exact").agg(F.min("verdict").alias("verdict")))
    key = F.when(F.col("exact"), _key(F.col("host"), F.col("path"), True)) \
        .otherwise(_key(F.col("host"), F.col("path"), False))
    entries = entries.withColumn("key", key)
    # Lengths of listed paths; as paths they are few and short.
    lengths = [r[0] for r in entries.where("not exact").select(F.length("path")).distinct().collect()]
    host, path = url_parts(F.col("url"))
    rows = (pages.select(F.monotonically_increasing_id().alias("row"), "page_id", "url")
            .select("row", "page_id", host.alias("host"), path.alias("path")))
    labels = F.split("host", r"\.")
    upper = F.transform(F.sequence(F.lit(1), F.size(labels)),
                        lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    fitting = F.filter(F.array(*map(F.lit, lengths)).cast("array<int>"),
                       lambda n: n <= F.length("path"))
    open_keys = F.flatten(F.transform(upper, lambda h: F.transform(
        fitting, lambda n: _key(h, F.substring(F.col("path"), F.lit(1), n), False))))
    exact_key = F.array(_key(*canonical(F.col("host"), F.col("path")), True))
    asked = possible_hits(rows.withColumn("keys", F.concat(open_keys, exact_key)),
                          build_filter(entries))
    listed = entries.select("key", F.col("host").alias("in_host"), F.col("path").alias("in_path"),
                            "exact", "verdict")
    plain_host, plain_path = canonical(F.col("host"), F.col("path"))
    under = (F.col("host") == F.col("in_host")) | F.col("host").endswith(
        F.concat(F.lit("."), F.col("in_host")))
    fits = F.when(F.col("exact"), (plain_host == F.col("in_host")) & (plain_path == F.col("in_path"))) \
        .otherwise(under & F.col("path").startswith(F.col("in_path")))
    found = (asked.where(F.size("keys") > 0).withColumn("key", F.explode("keys")).join(listed, "key")
             .where(fits).groupBy("row").agg(F.max(F.struct(
                 ~F.col("exact"), F.length("in_host") + F.length("in_path"),
                 F.when(~F.col("exact"), F.concat("in_host", "in_path")).alias("rule"),
                 "verdict")).alias("best")))
    return (asked.drop("keys").join(found, "row", "left")
            .select("page_id", "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit("allow")).alias("verdict")))
