"""Parse raw network directory pages and join polls to the directory as of each poll time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.functions.columns import or_else
from cupel.functions.dates import date_of
from cupel.operators.asof import asof_join
from cupel.operators.ranking import latest_per_key
from cupel.sources.files import flatten_json_objects

# Maps each directory column to its JSON key in an entry. Unmapped keys are kept in `extra`.
COLUMNS = {
    "name": "name",
    **{
        name: f"location.{name}"
        for name in ("city", "country", "latitude", "longitude")
    },
    "href": "href",
    "company": "company",
}


def filter_successful_pages(responses: DataFrame) -> DataFrame:
    return responses.filter(
        (F.col("endpoint") == "networks") & (F.col("status_code") == 200)
    )


def parse_networks(responses: DataFrame) -> DataFrame:
    """Return the latest entry per network and run as raw strings; nested values remain JSON."""
    page = flatten_json_objects(
        "response_json", listed_under="networks", unfolded="location"
    )
    entry = F.col("entry")
    entries = (
        filter_successful_pages(responses)
        .select(
            "response_id", "ts", F.posexplode_outer(page).alias("position", "entry")
        )
        .withColumn("network_id", entry["id"])
        .dropna(subset=["network_id"])
    )
    return latest_per_key(
        entries, ["network_id", "ts"], "response_id", "position"
    ).select(
        "network_id",
        "ts",
        date_of("ts").alias("ds"),
        *[entry[F.lit(key)].alias(name) for name, key in COLUMNS.items()],
        F.map_filter(entry, lambda key, _: ~key.isin("id", *COLUMNS.values())).alias(
            "extra"
        ),
    )


def join_polls_to_directory_asof(
    snapshots: DataFrame, directory: DataFrame
) -> DataFrame:
    """Join each network poll to its entry in the latest directory snapshot as of the poll time.

    Polls before the first snapshot are dropped. If the matched snapshot lacks the network, there
    is no fallback to an older one.
    """
    polls = snapshots.groupBy("network_id", F.col("ingested_at").alias("run_ts")).agg(
        F.count("*").alias("readings")
    )
    entries = directory.withColumnRenamed("ts", "snapshot_ts").withColumn(
        "listed", F.lit(True)
    )
    return (
        asof_join(
            polls, entries.select("snapshot_ts").distinct(), "run_ts", "snapshot_ts"
        )
        .dropna(subset=["snapshot_ts"])
        .join(entries, ["network_id", "snapshot_ts"], "left")
        .select(
            "network_id",
            "run_ts",
            "snapshot_ts",
            or_else("listed", False).alias("listed"),
            "name",
            "city",
            "country",
            "readings",
        )
    )
