"""Reconcile the image folder with the listing. A product's image is stored as `<product_id>.jpg`."""

from pyspark.sql import DataFrame

_IMAGE_EXTENSION = ".jpg"


def missing_images(listing: DataFrame, files: DataFrame) -> DataFrame:
    """Return the products that have an image URL but no matching file."""
    expected_files = listing.filter("image_url <> ''").selectExpr(
        "*", f"product_id || '{_IMAGE_EXTENSION}' AS file_name"
    )
    return expected_files.join(files, "file_name", "left_anti").selectExpr(
        "product_id", "image_url", "file_name"
    )


def find_invalid_files(files: DataFrame, listing: DataFrame) -> DataFrame:
    """Return the files that are 'stray' (wrong extension), 'orphan' (product not listed) or 'empty'."""
    # Files with the wrong extension use their full name as the join key to avoid null-key skew.
    files_with_stem = files.selectExpr(
        "*",
        f"endswith(file_name, '{_IMAGE_EXTENSION}') AS is_photo",
        f"IF(is_photo, left(file_name, length(file_name) - {len(_IMAGE_EXTENSION)}), file_name) AS stem",
    )
    return (
        files_with_stem.join(
            listing.selectExpr("product_id AS stem", "TRUE AS listed"), "stem", "left"
        )
        .selectExpr(
            "file_name",
            "IF(is_photo, stem, NULL) AS product_id",
            """CASE WHEN NOT is_photo THEN 'stray'
                    WHEN listed IS NULL THEN 'orphan'
                    WHEN size_bytes = 0 THEN 'empty' END AS problem""",
            "size_bytes",
        )
        .filter("problem IS NOT NULL")
    )
