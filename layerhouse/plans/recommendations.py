"""Ten products for every buying customer that it has not bought yet.

The model gives the chance that a customer's next product is p: the chance of p's
category for this customer, times p's share of that category's buyers.  A
customer's category chances are its own purchases blended with those of everybody;
``blend_weight`` learns from all purchases how many purchases everybody's taste is
worth.  Where tastes don't differ, the weight is high and the list turns into one of
the most bought products.

No customer is paired with the whole catalog.  Someone with k purchases in a category
finds its ten best unbought products among the category's first k + 10, and the best
from categories never bought in are among the first of the whole catalog.  The rows
to score thus grow with purchases, not with customers times products.  The catalog is
joined in blocks of consecutive places, and the first blocks, which every customer needs,
are sent to all tasks; so only scored products are shuffled, once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layerhouse.functions.cleansing import category_id, product_number, text_key
from layerhouse.operators.keys import assign_surrogate_keys
from layerhouse.session import freeze
from layerhouse.sources.extracts import read_source

LIST_LENGTH = 10
# Weights to choose from, in purchases.
BLEND_WEIGHTS = tuple(4.0 ** i for i in range(10))
PLACES_IN_BLOCK = 32


def purchases_of(sales: DataFrame) -> DataFrame:
    """Distinct customer and product pairs; lines without either don't count."""
    return (sales.select("sls_cust_id", text_key("sls_prd_key").alias("product"))
            .dropna().distinct())


def products_of(crm_prd_info: DataFrame) -> DataFrame:
    """Product numbers with one category each: the first if a product had several."""
    return (crm_prd_info.select(text_key(product_number("prd_key")).alias("product"),
                                F.coalesce(category_id("prd_key"), F.lit("")).alias("category"))
            .where("product IS NOT NULL").groupBy("product").agg(F.min("category").alias("category")))


def ranked_catalog(bought: DataFrame) -> DataFrame:
    """Products of ``bought`` with their buyers, their place among all products and
    in their category, and the category's share of all purchases."""
    buyers = bought.where("category IS NOT NULL").groupBy("category", "product").agg(F.count(F.lit(1)).alias("buyers"))
    ranked = assign_surrogate_keys(buyers, [F.col("buyers").desc(), F.col("product").asc()], "place")
    ranked = assign_surrogate_keys(ranked, [F.col("category").asc(), F.col("place").asc()], "position")
    categories = ranked.groupBy("category").agg(F.min("position").alias("first"), F.sum("buyers").alias("category_buyers"))
    total = F.sum("category_buyers").over(Window.partitionBy())  # one row per category
    categories = categories.withColumn("category_share", F.col("category_buyers") / total)
    return (ranked.join(categories, "category")
            .select("category", "product", "place", (F.col("position") - F.col("first") + 1).alias("category_place"),
                    "category_share", (F.col("buyers") / F.col("category_buyers")).alias("product_share")))


def blend_weight(tastes: DataFrame) -> float:
    """The weight under which each purchase is likeliest, given the customer's other ones."""
    def fit(weight: float):
        chance = ((F.col("in_category") - 1 + weight * F.col("category_share"))
                  / (F.col("purchases") - 1 + weight))
        return F.sum(F.col("in_category") * F.log(chance))

    fits = tastes.agg(*[fit(w) for w in BLEND_WEIGHTS]).first()
    return max(zip(BLEND_WEIGHTS, fits), key=lambda f: f[1] if f[1] is not None else 0.0)[0]


def with_first_places(customers: DataFrame, catalog: DataFrame, place: str, last: Column,
                      keys: Sequence[str] = ()) -> DataFrame:
    """``customers`` with each product of ``catalog`` up to the place ``last``, among
    those with the same ``keys``."""
    def block(of: Column) -> Column:
        return F.floor((of - 1) / PLACES_IN_BLOCK)

    blocks = (catalog.groupBy(*keys, block(F.col(place)).alias("block"))
              .agg(F.collect_list(F.struct(F.col(place).alias("listed_place"), "product", "category_share",
                                           "product_share")).alias("listed")))
    wanted = customers.withColumn("last_place", last)
    on = [*keys, "block"]
    # One row per category at most.
    first = wanted.withColumn("block", F.lit(0).cast("bigint")).join(F.broadcast(blocks.where("block = 0")), on)
    later = (wanted.where(block(F.col("last_place")) > 0)
             .withColumn("block", F.explode(F.sequence(F.lit(1).cast("bigint"), block(F.col("last_place")))))
             .join(blocks, on))
    return (first.unionByName(later).select(*customers.columns, "last_place", F.inline("listed"))
            .where("listed_place <= last_place"))


def recommend(purchases: DataFrame, products: DataFrame, length: int = LIST_LENGTH) -> DataFrame:
    """The ``length`` best products for each customer of ``purchases``, or all if fewer
    remain.  Recommended are purchased products that ``products`` lists."""
    bought = freeze(purchases.join(products, "product", "left"))
    catalog = freeze(ranked_catalog(bought))
    customers = bought.groupBy("sls_cust_id").agg(F.count("category").alias("purchases"))
    shares = catalog.select("category", "category_share").distinct()
    tastes = freeze(bought.where("category IS NOT NULL").groupBy("sls_cust_id", "category")
                    .agg(F.count(F.lit(1)).alias("in_category"))
                    .join(customers, "sls_cust_id").join(shares, "category"))
    weight = blend_weight(tastes)

    def score(own):
        return ((own + weight * F.col("category_share")) / (F.col("purchases") + weight)
                * F.col("product_share")).alias("score")

    near = (with_first_places(tastes.drop("category_share"), catalog, "category_place",
                              F.col("in_category") + length, ["category"])
            .select("sls_cust_id", "product", score(F.col("in_category"))))
    anywhere = (with_first_places(customers, catalog, "place", F.col("purchases") + length)
                .select("sls_cust_id", "product", score(F.lit(0))))
    owned = bought.select("sls_cust_id", "product", F.lit(True).alias("owned"))
    # A product found both ways keeps the score that knows the customer's taste.  Dealt by
    # customer, the rows serve both the grouping and the ranking.
    options = (near.unionByName(anywhere).unionByName(owned, allowMissingColumns=True).repartition("sls_cust_id")
               .groupBy("sls_cust_id", "product").agg(F.max("score").alias("score"), F.max("owned").alias("owned"))
               .where("owned IS NULL"))
    best_first = Window.partitionBy("sls_cust_id").orderBy(F.col("score").desc(), "product")
    return (options.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= length)
            .select("sls_cust_id", "rank", "product", "score"))


def product_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten products for each customer of the sales extract."""
    return recommend(purchases_of(read_source(spark, source_dir, "crm_sales_details")),
                     products_of(read_source(spark, source_dir, "crm_prd_info")))
