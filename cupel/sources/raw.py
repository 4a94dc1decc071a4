"""Readers for raw tables, each stored as a `<table>.parquet` file or folder in a source folder."""

from pyspark.sql import DataFrame, SparkSession

from cupel.paths import StoragePath
from cupel.sources.literals import create_literal_df

# Schemas that the pipelines expect. Other tables have their schema inferred from their files,
# including `crypto_markets`, whose extra columns are passed through to silver.
SCHEMAS = {
    "barrios": """
        barrio_id bigint, nombre string, comuna int, ring array<struct<x double, y double>>""",
    "bike_networks": """
        network_id string, name string, city string, country string, latitude string,
        longitude string, href string, ts timestamp_ntz""",
    "bike_responses": """
        response_id bigint, endpoint string, network_id string, status_code int,
        response_json string, ts timestamp_ntz""",
    "clientes_raw": """
        change_id bigint, cliente_id bigint, nombre string, edad int, ciudad string, pais string,
        segmento string, updated_at timestamp_ntz""",
    "fx_responses": "response_id bigint, raw_json string, ingested_at timestamp_ntz",
    "global_market": """
        active_cryptocurrencies bigint, markets bigint, total_market_cap_usd double,
        total_volume_usd double, btc_dominance double, eth_dominance double,
        market_cap_change_pct_24h double, ingested_at string, snapshot_ts string""",
    "landing_files": "file_id bigint, file_name string, ds date, content binary",
    "market_responses": """
        response_id bigint, endpoint string, status_code int, body string,
        fetched_at timestamp_ntz""",
    "station_snapshots": """
        ingestion_id bigint, network_id string, network_name string, city string, country string,
        station_id string, station_payload string, ingested_at timestamp_ntz""",
    "ventas_raw": """
        venta_id bigint, cliente_id bigint, producto string, sucursal string, precio string,
        cantidad string, total string, fecha string, cliente_email string,
        ingested_at timestamp_ntz""",
    "weather_raw": """
        raw_id bigint, city string, latitude double, longitude double, payload string,
        ingested_at timestamp_ntz""",
}

# Default Parquet row group size.
ROW_GROUP_BYTES = 128 << 20

# Hidden metadata columns that identify a raw row's file and its position in that file.
ROW_POSITION_COLUMNS = ("_metadata.file_name", "_metadata.row_index")


def _table_path(source_dir: str, table: str) -> str:
    return f"{str(source_dir).rstrip('/')}/{table}.parquet"


def read_raw(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.load(
        _table_path(source_dir, table), "parquet", SCHEMAS.get(table)
    )


def read_raw_if_exists(
    spark: SparkSession, source_dir: str, table: str
) -> DataFrame | None:
    exists = StoragePath(spark, _table_path(source_dir, table)).exists()
    return read_raw(spark, source_dir, table) if exists else None


def read_raw_or_empty(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read a table listed in `SCHEMAS`, or return an empty DataFrame if it does not exist yet."""
    df = read_raw_if_exists(spark, source_dir, table)
    return create_literal_df(spark, [], SCHEMAS[table]) if df is None else df


def spread(documents: DataFrame) -> DataFrame:
    """Repartition documents by their first column, a unique id, to parse them on every core.

    Documents compress so well that Spark may assign minutes of parsing to one or two tasks. Only
    such inputs are repartitioned; those that already have enough partitions are not shuffled.
    """
    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    if documents.rdd.getNumPartitions() * 2 > parallelism:
        return documents
    return documents.repartition(parallelism, documents.columns[0])


def read_payloads(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spread(read_raw(spark, source_dir, table))


def read_text_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read a table whose first column is a unique id and whose rows are expensive to process.

    A row group is read by one task regardless of how Spark splits the file. A table stored as a
    single small file is therefore repartitioned across all cores; other tables are not shuffled.
    """
    df = read_raw(spark, source_dir, table)
    file_size = StoragePath(spark, _table_path(source_dir, table)).file_size()
    if file_size is None or file_size > ROW_GROUP_BYTES:
        return df
    return df.repartition(spark.sparkContext.defaultParallelism, df[0])
