"""Schemas and loaders for the raw warehouse tables."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    # Crawled item sales: a union of many source tables, identified by source_table.
    "sales_detail": """
        detail_id bigint, source_table string, channel string, industry_id bigint, category_id bigint,
        item_id string, item_name string, seller_id string, shop string, add_date timestamp,
        price decimal(12,2), qty int, amount decimal(16,2), zk_price string, vol2 string,
        grand string, grand_new string""",
    # Warehouse replica of sales_detail, partitioned by month.
    "detail_replica": """
        detail_id bigint, source_table string, channel string, industry_id bigint, item_id string,
        add_date timestamp, price decimal(12,2), qty int, pt_ym string""",
    # Industries, sub-industries with their sales weights, and categories.
    "category_tree": """
        node_id bigint, node_level string, node_name string, industry_id bigint, sub_id bigint,
        coefficients array<struct<grade: int, month_key: string, site: string, coef: string>>""",
    # Monthly shop listings from the delivery platforms; mark identifies the platform.
    "o2o_listings": """
        listing_id bigint, mark string, pt_ym string, province string, city string, shop_id string,
        shop_name string, category_first string, goods_id string, goods_name string, price double,
        original_price double, promotion_price double, month_qty double, update_time timestamp""",
    # Keyword rules that map listing names to categories.
    "keyword_rules": "category string, keyword1 string, keyword2 string",
    # Third-party feed of monthly item sales, with numeric values stored as strings.
    "item_feed": """
        goods_id string, pt_ym string, pt_channel string, title string, shop_name string,
        brand_name string, root_category string, mid_category string, sub_category string,
        sales_amount string, sell_count string, price_text string, images string,
        crawl_time timestamp""",
    # Monthly item table labeled by analysts; the a_, b_ and c_ columns hold the original names from the three feeds.
    "market_summary": """
        item_id string, pt_ym string, pt_channel string, channel string, shop string, item_name string,
        a_brand string, b_brand string, c_brand string, a_root string, a_mid string, a_sub string,
        b_category1 string, b_category2 string, c_category string, c_subname string,
        category_1 string, category_2 string, category_3 string,
        brand_cnen string, brand_cn string, brand_en string, value_rmb double, volume double""",
    # Full version history of the label dictionaries.
    "mapping_history": """
        dict_name string, channel string, key1 string, key2 string, key3 string,
        value1 string, value2 string, value3 string, create_time timestamp""",
    # Economic time series in long format, and the factor formulas computed from them.
    "indicator_series": "ymd string, indicator_name string, obs_value double",
    "factor_defs": "title_en string, formula string",
    # Exported document collections, one JSON document per row.
    "crawl_documents": "doc_no bigint, collection_name string, body string",
    # Landing files for the loaders, one row per line.
    "landing_lines": "folder string, file_path string, line_no int, line_text string",
    # Saved queries that select the rows for each delivery.
    "delivery_queries": "query_id bigint, query_name string, query_text string",
}


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{table_name}.parquet"


def load_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        get_table_path(data_dir, table_name)
    )


def load_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read several tables and return them in the order given."""
    return [load_table(spark, data_dir, name) for name in table_names]
