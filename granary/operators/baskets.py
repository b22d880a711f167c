"""Articles bought together on one receipt."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from granary.functions.joins import broadcast_if_small


def receipt_baskets(bills_item: DataFrame) -> DataFrame:
    """``(billnum, articles)``: the distinct articles that a receipt has on a line with units sold.

    Returns, lines without a quantity, and NULL receipts or articles do not count.
    """
    sold = bills_item.where("qty > 0 AND billnum IS NOT NULL AND material IS NOT NULL")
    return sold.groupBy("billnum").agg(F.collect_set("material").alias("articles"))


def frequent_article_pairs(baskets: DataFrame, min_support: str | Decimal = "0.001") -> DataFrame:
    """Ordered pairs of articles found together on at least ``min_support`` of all receipts.

    ``baskets`` is read several times, so store it first. ``confidence`` is the
    share of the article's receipts that hold the other one too; ``lift``
    compares it with the other article's share of all receipts.

    A frequent pair has two frequent articles, so all others leave the baskets
    before pairs are formed; each then has few articles to pair, since supports
    sum to the mean basket size. Equal baskets are paired once, with their
    number. Pairs are summed within each task first, which spreads an article
    that is on very many receipts.
    """
    total = baskets.count()
    least = math.ceil(Decimal(min_support) * total)
    articles = (baskets.select(F.explode("articles").alias("material")).groupBy("material")
                .agg(F.count(F.lit(1)).alias("found")).where(F.col("found") >= least))
    frequent = broadcast_if_small(articles)

    kept = (baskets.select("billnum", F.explode("articles").alias("material")).join(frequent, "material")
            .groupBy("billnum").agg(F.array_sort(F.collect_list("material")).alias("articles"))
            .where(F.size("articles") > 1).groupBy("articles").agg(F.count(F.lit(1)).alias("n")))
    pairs = (kept.select("n", "articles", F.posexplode("articles").alias("i", "a"))
             .select("n", "a", F.explode(F.slice("articles", F.col("i") + 2, F.size("articles"))).alias("b"))
             .groupBy("a", "b").agg(F.sum("n").alias("receipts")).where(F.col("receipts") >= least))

    counted = (pairs.join(frequent.select(F.col("material").alias("a"), F.col("found").alias("with_a")), "a")
               .join(frequent.select(F.col("material").alias("b"), F.col("found").alias("with_b")), "b"))
    lift = F.col("receipts").cast("double") * total / (F.col("with_a").cast("double") * F.col("with_b"))

    def direction(one, other):
        return F.struct(F.col(one).alias("material"), F.col(other).alias("other_material"), "receipts",
                        (F.col("receipts") / F.col(f"with_{one}")).alias("confidence"), lift.alias("lift"))
    return counted.select(F.inline(F.array(direction("a", "b"), direction("b", "a"))))
