"""Parse raw market API responses into bronze rows.

Bronze has two timestamp columns, both strings that sort chronologically: `ingested_at` is the
load time and `snapshot_ts` is the snapshot time, truncated to the minute.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.contracts import Contract, bundled_contract
from cupel.functions.columns import alias_columns, or_else
from cupel.functions.dates import format_to_microsecond, format_to_minute
from cupel.functions.labels import first_match
from cupel.functions.numbers import read_double, read_integer
from cupel.functions.payloads import parse_json_strict
from cupel.operators.reshape import with_columns_no_pushdown

CONTRACT = bundled_contract("crypto_markets")

# Use maps rather than structs to distinguish a null value from a missing key.
MARKETS_SCHEMA = "array<map<string, string>>"
GLOBAL_SCHEMA = """
    data struct<
        active_cryptocurrencies string,
        markets string,
        total_market_cap struct<usd string>,
        total_volume struct<usd string>,
        market_cap_percentage struct<btc string, eth string>,
        market_cap_change_percentage_24h_usd string
    >
"""


def _timestamp_columns() -> list[Column]:
    return alias_columns(
        {
            "ingested_at": format_to_microsecond("fetched_at"),
            "snapshot_ts": format_to_minute("fetched_at"),
        }
    )


def validate_responses(
    responses: DataFrame, contract: Contract = CONTRACT
) -> DataFrame:
    """Parse each `markets` response into `coins`; set `cause` if the whole response is rejected."""
    parsed = with_columns_no_pushdown(
        responses.filter(F.col("endpoint") == "markets"),
        {"coins": parse_json_strict("body", MARKETS_SCHEMA)},
    )

    def is_missing_from_all_coins(key: str) -> Column:
        return ~F.exists("coins", lambda coin: F.map_contains_key(coin, key))

    rejection_reason = first_match(
        [
            (or_else("status_code", 0) != 200, "status_not_200"),
            (
                F.col("coins").isNull() | F.exists("coins", F.isnull),
                "not_a_list_of_objects",
            ),
            (F.size("coins") == 0, "no_coins"),
            *[
                (is_missing_from_all_coins(key), f"missing_{key}")
                for key in contract.required
            ],
        ]
    )
    return parsed.select(
        "response_id",
        "status_code",
        "fetched_at",
        "coins",
        rejection_reason.alias("cause"),
    )


def extract_coin_rows(
    validated_responses: DataFrame, contract: Contract = CONTRACT
) -> DataFrame:
    """Explode accepted responses into coin rows with the contract's columns; strings stay raw."""
    raw_columns = {
        name: F.try_element_at("coin", F.lit(name)) for name in contract.names
    }
    double_columns = [
        field.name for field in contract.columns if field.type == "double"
    ]
    return (
        validated_responses.filter(F.col("cause").isNull())
        .select(
            "response_id",
            *_timestamp_columns(),
            F.posexplode("coins").alias("position", "coin"),
        )
        .select(
            "response_id",
            "position",
            *alias_columns(raw_columns),
            "ingested_at",
            "snapshot_ts",
        )
        .withColumns({name: read_double(name) for name in double_columns})
    )


def extract_global_rows(responses: DataFrame) -> DataFrame:
    """Flatten each `global` response into one row; a key missing at any depth yields null."""
    parsed = with_columns_no_pushdown(
        responses.filter(
            (F.col("endpoint") == "global") & (F.col("status_code") == 200)
        ),
        {"data": parse_json_strict("body", GLOBAL_SCHEMA)["data"]},
    )
    measures = {
        "active_cryptocurrencies": read_integer(
            "data.active_cryptocurrencies", "bigint"
        ),
        "markets": read_integer("data.markets", "bigint"),
        "total_market_cap_usd": read_double("data.total_market_cap.usd"),
        "total_volume_usd": read_double("data.total_volume.usd"),
        "btc_dominance": read_double("data.market_cap_percentage.btc"),
        "eth_dominance": read_double("data.market_cap_percentage.eth"),
        "market_cap_change_pct_24h": read_double(
            "data.market_cap_change_percentage_24h_usd"
        ),
    }
    return parsed.dropna(subset=["data"]).select(
        "response_id", *alias_columns(measures), *_timestamp_columns()
    )
