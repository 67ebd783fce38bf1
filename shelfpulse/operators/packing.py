"""Work tables for a rate-limited count service: pack, unpack, prune.

Greedy packing is sequential by nature, so queries are cut into blocks of
bounded size, and each block is folded into requests by one SQL aggregate.
The cost of working in blocks is at most one part-filled request per block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfpulse import config
from shelfpulse.functions import text
from shelfpulse.operators import skew
from shelfpulse.session import cut_lineage

BLOCK = 500  # queries folded together: about 50 requests


def _greedy_requests(queries: Column, limit: int, separator: str) -> Column:
    """Fold an array of queries, in order, into an array of (payload, n_queries).

    A query joins the open request while the joined text stays under ``limit``.
    """
    def request(payload: Column, n: Column) -> Column:
        return F.struct(payload.alias("payload"), n.cast("int").alias("n_queries"))

    def add(acc: Column, query: Column) -> Column:
        joined = F.concat(acc["open"]["payload"], F.lit(separator), query)
        fits = F.length(joined) < limit
        return F.struct(
            F.when(fits, acc["full"]).otherwise(F.array_append(acc["full"], acc["open"])).alias("full"),
            F.when(fits, request(joined, acc["open"]["n_queries"] + 1))
            .otherwise(request(query, F.lit(1))).alias("open"))

    start = F.struct(
        F.array().cast("array<struct<payload:string,n_queries:int>>").alias("full"),
        request(F.element_at(queries, 1), F.lit(1)).alias("open"))
    return F.aggregate(F.slice(queries, 2, F.size(queries)), start, add,
                       lambda acc: F.array_append(acc["full"], acc["open"]))


def query_pack(catalog: DataFrame, limit: int = config.PACK_LIMIT,
               prefix: str = config.COUNT_PREFIX, separator: str = config.PACK_SEPARATOR,
               partitions: int | None = None) -> DataFrame:
    """Pack queries into requests joined by ``separator``, each shorter than ``limit``.

    Queries of ``limit`` characters or more are left out; every other query
    is in exactly one pack.
    """
    spark = catalog.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    place = F.row_number().over(Window.partitionBy("part").orderBy("query"))
    # Blocks lie inside a part, so grouping by both needs no further shuffle.
    blocks = (catalog.select("query").where(F.length("query") < limit)
              .withColumn("part", F.pmod(F.xxhash64("query"), F.lit(parts)))
              .withColumn("block", F.floor((place - 1) / BLOCK))
              .groupBy("part", "block").agg(F.array_sort(F.collect_list("query")).alias("queries")))
    return (blocks.select(F.explode(_greedy_requests(F.col("queries"), limit, separator)).alias("r"))
            .select(F.concat(F.lit(prefix), "r.payload").alias("request_url"), "r.n_queries"))


def query_unpack(urls: DataFrame, separator: str = config.PACK_SEPARATOR) -> DataFrame:
    """Split packed request URLs into one request URL per member query.

    base is the text before the first '=', the payload the text after it;
    each member becomes base + '=' + member.  An unpacked URL yields itself.
    """
    url = F.col("pack_url")
    has_eq = F.instr(url, "=") > 0
    base = F.substring_index(url, "=", 1)
    payload = F.expr("substr(pack_url, instr(pack_url, '=') + 1)")
    member = F.explode(F.split(payload, separator)).alias("m")
    single = urls.select(F.col("request_url").alias("pack_url")).distinct()
    return (single.where(has_eq)
            .select("pack_url", base.alias("base"), member)
            .select("pack_url", F.concat("base", F.lit("="), "m").alias("request_url"))
            .unionByName(single.where(~has_eq).select("pack_url", url.alias("request_url")))
            .distinct())


def pack_members(packs: DataFrame, prefix: str = config.COUNT_PREFIX,
                 separator: str = config.PACK_SEPARATOR) -> DataFrame:
    """(request_url, query) for each member query of each pack."""
    payload = text.query_of_url("request_url", prefix)
    return packs.select("request_url", F.explode(F.split(payload, separator)).alias("query"))


def pack_counts(packs: DataFrame, matches: DataFrame, prefix: str = config.COUNT_PREFIX,
                separator: str = config.PACK_SEPARATOR) -> DataFrame:
    """Distinct posts per pack: a post counts once when it mentions any member."""
    members = pack_members(packs, prefix, separator)
    # One member row per query; the matches of a very popular book are salted.
    pairs = cut_lineage(matches.select("post_id", "query"))
    hits = (skew.split_join(pairs, members, "query", "inner")
            .groupBy("request_url").agg(F.count_distinct("post_id").alias("n_posts")))
    return (packs.select("request_url").join(hits, "request_url", "left")
            .select("request_url", F.coalesce("n_posts", F.lit(0)).cast("bigint").alias("n_posts")))


def pack_prune(counts: DataFrame, top_n: int = config.TOP_PACKS,
               separator: str = config.PACK_SEPARATOR) -> DataFrame:
    """Drop empty packs; expand the ``top_n`` busiest packs to single requests."""
    top = (counts.where(F.col("n_posts") > 0)
           .orderBy(F.desc("n_posts"), F.asc("request_url")).limit(top_n))
    expanded = query_unpack(top.select("request_url"), separator)
    return (expanded.join(F.broadcast(top.withColumnRenamed("request_url", "pack_url")), "pack_url")
            .select("pack_url", "request_url", F.col("n_posts").alias("pack_posts")))
