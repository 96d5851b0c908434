"""Product families: the connected components of products that share a page URL or an image URL."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfrank.functions.sql import to_columns
from shelfrank.operators.components import connected_components
from shelfrank.operators.joins import skew_safe_join
from shelfrank.session import checkpoint_reliably


def product_families(listings: DataFrame) -> DataFrame:
    """Return each product's family ID (the smallest member ID), family size and lowest historical family price."""
    product_urls = checkpoint_reliably(
        listings.groupBy("product_id", "url", "image_url").agg(
            expr("min(IF(price > 0, price, NULL)) AS low")
        )
    )
    urls = product_urls.selectExpr(
        "product_id", "posexplode(array(url, image_url)) AS (kind, address)"
    )
    non_empty_urls = urls.filter("address <> ''")
    # Linking all products that share a URL to one hub gives the same components as linking every pair.
    hubs = non_empty_urls.groupBy("kind", "address").agg(
        *to_columns("min(product_id) AS hub", "max(product_id) AS other")
    )
    edges = (
        skew_safe_join(
            non_empty_urls,
            hubs.filter("hub <> other").drop("other"),
            ["kind", "address"],
            "inner",
        )
        .filter("product_id <> hub")
        .selectExpr("hub AS a", "product_id AS b")
        .distinct()
    )
    members = checkpoint_reliably(
        product_urls.groupBy("product_id")
        .agg(expr("min(low) AS low"))
        .join(
            connected_components(edges).toDF("product_id", "root"), "product_id", "left"
        )
        .selectExpr("product_id", "low", "coalesce(root, product_id) AS root")
    )
    families = members.groupBy("root").agg(
        *to_columns(
            "min(product_id) AS family_id",
            "count(*) AS family_size",
            "min(low) AS family_low",
        )
    )
    return skew_safe_join(members, families, "root").drop("root", "low")
