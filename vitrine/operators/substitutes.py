"""Look-alikes in stock for products that are out of stock.

Only products of one type are compared. A large type is dealt into blocks by product, so
all photos of a product lie in one block and each block gives complete product scores.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.columns import image_name, product_id_from_name
from vitrine.operators.vectors import _matrix, _select_top_k, _unit
from vitrine.storage import checkpointed

SUBSTITUTES = "ProductId long, substitute long, score double"


def _most_alike(sought: pd.DataFrame, offered: pd.DataFrame, k: int) -> pd.DataFrame:
    if len(sought) == 0 or len(offered) == 0:
        return pd.DataFrame({"ProductId": [], "substitute": [], "score": []})
    sought, offered = sought.sort_values("ProductId"), offered.sort_values("ProductId")
    ids, rows = np.unique(sought["ProductId"], return_index=True)
    others, columns = np.unique(offered["ProductId"], return_index=True)
    scores = _unit(_matrix(sought["embedding"])) @ _unit(_matrix(offered["embedding"])).T
    # The best pair of photos counts for two products.
    best = np.maximum.reduceat(np.maximum.reduceat(scores, columns, axis=1), rows, axis=0)
    r, c, score, _ = _select_top_k(np.round(best, 6), others, k)
    return pd.DataFrame({"ProductId": ids[r], "substitute": others[c], "score": score})


def out_of_stock_substitutes(
    index: DataFrame, products: DataFrame, stock: DataFrame, k: int = 3, sought_block: int = 1000, offered_block: int = 4000
) -> DataFrame:
    """(ProductId, hit_rank, substitute, score): the ``k`` products in stock that look most like each missing one.

    ``index`` has one row a photo (Path, embedding), ``products`` one a product (ProductId,
    ProductType), ``stock`` each product's latest OOS flag. The score is the highest cosine between
    their photos, rounded to 6 places; ties go to the smaller product id. Products without
    photos, type or a flag of 0 or 1 are neither sought nor offered.
    """
    photos = index.select(product_id_from_name(image_name("Path")).alias("ProductId"), "embedding")
    known = products.where(F.col("ProductType").isNotNull()).select("ProductId", "ProductType")
    photos = photos.join(known, "ProductId").join(stock.where(F.col("OOS").isin(0, 1)).select("ProductId", "OOS"), "ProductId")
    photos = checkpointed(photos)
    sizes = photos.groupBy("ProductType").agg(*(F.count_distinct(F.when(F.col("OOS") == o, F.col("ProductId"))).alias(f"n{o}") for o in (0, 1)))
    sizes = sizes.where("n0 > 0 and n1 > 0").select(
        "ProductType", F.ceil(F.col("n1") / sought_block).alias("sought_blocks"), F.ceil(F.col("n0") / offered_block).alias("offered_blocks")
    )

    def dealt(out_of_stock: int, own: str, other: str) -> DataFrame:
        some = photos.where(F.col("OOS") == out_of_stock).join(sizes, "ProductType")
        block = F.pmod(F.xxhash64("ProductId"), f"{own}_blocks").alias(own)
        # New names for the columns, as both sides of the groups come from one table.
        columns = (F.col(c).alias(c) for c in ("ProductType", "ProductId", "embedding"))
        return some.select(*columns, block, F.explode(F.sequence(F.lit(0), F.col(f"{other}_blocks") - 1)).alias(other))

    keys = ["ProductType", "sought", "offered"]
    groups = dealt(1, "sought", "offered").groupBy(*keys).cogroup(dealt(0, "offered", "sought").groupBy(*keys))
    found = groups.applyInPandas(lambda a, b: _most_alike(a, b, k), SUBSTITUTES)
    best = Window.partitionBy("ProductId").orderBy(F.desc("score"), "substitute")
    ranked = found.withColumn("hit_rank", F.row_number().over(best)).where(F.col("hit_rank") <= k)
    return ranked.select("ProductId", "hit_rank", "substitute", "score")
