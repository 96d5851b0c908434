"""Schema definitions for the input tables and the feature table."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)
from pyspark.sql.pandas.types import to_arrow_schema

TEXT = StringType()
TEXT_ARRAY = ArrayType(TEXT)
TEXT_MAP = MapType(TEXT, TEXT)
BINARY = BinaryType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DOUBLE_ARRAY = ArrayType(DOUBLE)
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in keyword argument order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Maps each spec table column to its source label on the product page.
SPEC_LABELS = {
    "marque": "marque",
    "reference": "référence",
    "prix_public": "prix_public",
    "processeur": "processeur",
    "frequence": "fréquence",
    "pdt_max": "pdt_max",
    "memoire_ram": "mémoire_ram",
    "puce_graphique_dediee": "puce_graphique_dédiée",
    "stockage": "stockage",
    "resolution": "résolution",
    "taille": "taille",
    "dimensions": "dimensions",
    "poids": "poids",
    "usb": "usb",
    "composition": "composition",
    "date_sortie": "date",
    "type_de_dalle": "type_de_dalle",
    "anti_reflets": "anti-reflets",
}

INPUT_SCHEMAS = {
    "listing_pages": schema(
        fetch_id=LONG,
        url=TEXT,
        catalog_url=TEXT,
        page_no=INT,
        crawl_ts=LONG,
        fetched_at=TIMESTAMP_NTZ,
        html=TEXT,
    ),
    "detail_pages": schema(
        fetch_id=LONG, url=TEXT, fetched_at=TIMESTAMP_NTZ, html=TEXT
    ),
    "chip_pages": schema(fetch_id=LONG, url=TEXT, fetched_at=TIMESTAMP_NTZ, html=TEXT),
    "listing_history": schema(
        seen_id=LONG,
        product_id=TEXT,
        url=TEXT,
        image_url=TEXT,
        price=DOUBLE,
        snapshot_ts=LONG,
        stored_at=TIMESTAMP_NTZ,
    ),
    "current_listing": schema(
        product_id=TEXT, url=TEXT, image_url=TEXT, price=DOUBLE, snapshot_ts=LONG
    ),
    "spec_sheets": schema(
        product_id=TEXT, **dict.fromkeys(SPEC_LABELS, TEXT), remarques=TEXT
    ),
    "cpu_scores": schema(cpu_name=TEXT, cpu_benchmark=LONG),
    "gpu_scores": schema(gpu_name=TEXT, gpu_benchmark=LONG),
    "image_files": schema(file_name=TEXT, size_bytes=LONG, modified_at=TIMESTAMP_NTZ),
    "backup_files": schema(file_path=TEXT, csv_text=TEXT),
    "buyer_profiles": schema(
        profile_id=LONG,
        price_basis=TEXT,
        cpu_above=LONG,
        gpu_above=LONG,
        screen_from=DOUBLE,
        screen_to=DOUBLE,
        res_from=LONG,
        type_c_pattern=TEXT,
        brand_is=TEXT,
        brand_not=TEXT,
        model_has=TEXT,
        url_lacks=TEXT,
        page_start=INT,
    ),
    "scoring_rules": schema(
        rule_id=LONG,
        profile_id=LONG,
        feature=TEXT,
        kind=TEXT,
        scaled=BOOLEAN,
        weight=DOUBLE,
        threshold=DOUBLE,
        terms=TEXT_ARRAY,
    ),
}

SNAPSHOT_SCHEMA = schema(
    snapshot_ts=LONG, product_id=TEXT, url=TEXT, image_url=TEXT, price=DOUBLE
)
LABEL_USAGE_SCHEMA = schema(kind=TEXT, feature=TEXT, label=TEXT)

CATALOG_SCHEMA = schema(
    **dict.fromkeys(["product_id", "url", "image_url"], TEXT),
    **dict.fromkeys(["price", "price_min", "list_price"], DOUBLE),
    **dict.fromkeys(
        ["brand", "model", "resolution", "panel", "anti_glare", "material"], TEXT
    ),
    **dict.fromkeys(["day", "month", "year"], INT),
    **dict.fromkeys(["cpu_label", "gpu_label"], TEXT),
    **dict.fromkeys(["cpu_benchmark", "gpu_benchmark"], LONG),
    **dict.fromkeys(
        ["cores", "min_freq", "max_freq", "single_core_benchmark", "tdp_w", "ram_gb"],
        DOUBLE,
    ),
    storage=TEXT,
    sshd=BOOLEAN,
    **dict.fromkeys(["hdd_size", "hdd_speed", "ssd_size"], INT),
    type_c=TEXT,
    **dict.fromkeys(["res_width", "screen_in", "width", "depth", "height"], DOUBLE),
    **dict.fromkeys(
        ["screen_size_h", "screen_size_v", "screen_to_body", "weight_kg"], DOUBLE
    ),
)


class SchemaError(ValueError):
    """Raised when a declared column is missing from an input table or has the wrong type."""


def check_schema(table_name: str, actual_schema: StructType) -> None:
    """Raise `SchemaError` if a declared column is missing or has the wrong type. Extra columns are allowed."""
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in INPUT_SCHEMAS[table_name]
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaError(f"{table_name}: {'; '.join(mismatches)}")


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], row_schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as model weights, without requiring a Python worker."""
    records = [dict(zip(row_schema.names, row)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(row_schema))
    return spark.createDataFrame(arrow_table, row_schema).coalesce(1)
