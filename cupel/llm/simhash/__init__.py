"""Near-duplicate detection with SimHash.

`fingerprints` hashes each text to 64 bits. `search` runs an exact Hamming distance search over the
distinct fingerprints, planned by `pigeonhole` using the generalised pigeonhole principle. Each
connected component of matching documents is a duplicate group, identified by its minimum id.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.llm.columns import unique_column_name
from cupel.llm.components import connected_components
from cupel.llm.simhash.fingerprints import fingerprint_column
from cupel.llm.simhash.search import TILE_ROWS, find_hamming_edges
from cupel.llm.skew import skew_aware_lookup
from cupel.operators.ranking import top_per_group
from cupel.scratch import stage

SHINGLE_WORDS = 4
MAX_DISTANCE = 4


def _with_group_min_id(
    fingerprints: DataFrame, max_distance: int, tile_rows: int
) -> DataFrame:
    """Add `least`, the minimum id of each row's group, to staged (`id`, `fingerprint`) rows.

    Fingerprints are deduplicated first, so exact duplicates do not add to the search cost.
    """
    distinct = stage(
        fingerprints.groupBy("fingerprint").agg(
            F.min("id").alias("id"), F.count("*").alias("documents")
        )
    )
    edges = find_hamming_edges(distinct, max_distance, tile_rows=tile_rows)
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    duplicates = stage(
        distinct.join(components, "fingerprint", "left")
        .filter(F.col("component").isNotNull() | (F.col("documents") > 1))
        .withColumn("component", F.coalesce("component", "fingerprint"))
    )
    groups = (
        duplicates.groupBy("component")
        .agg(F.count("*"), F.min("id"))
        .toDF("key", "load", "value")
    )
    min_ids = skew_aware_lookup(
        duplicates, "component", stage(groups), "least", spread_by="fingerprint"
    )
    min_ids = min_ids.select("fingerprint", "documents", "least").toDF(
        "key", "load", "value"
    )
    joined = skew_aware_lookup(
        fingerprints, "fingerprint", stage(min_ids), "least", spread_by="id"
    )
    return joined.withColumn("least", F.coalesce("least", "id"))


def group_near_duplicates(
    documents: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return each row's id, its `fingerprint`, and its group's minimum id as `component_id`.

    Two fingerprints match if they differ in at most `max_distance` bits. Null or blank texts have
    fingerprint 0 and are matched like any other. Duplicate rows get identical results, and
    `component_id` is null only if every id in the group is null. Texts are never shuffled or
    truncated, other columns are ignored, and empty input produces empty output.
    """
    fingerprint = fingerprint_column(documents, text_column, shingle_words)
    fingerprints = stage(
        documents.select(id_column, fingerprint).toDF("id", "fingerprint")
    )
    grouped = _with_group_min_id(fingerprints, max_distance, tile_rows)
    return grouped.toDF(id_column, "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Keep exactly one row per `group_near_duplicates` group: the one with the minimum id.

    Ids may be duplicated or null. Ties on id are broken by a hash of the text, and any remaining
    ties are broken arbitrarily. All input columns are preserved regardless of their names, and
    empty input produces empty output.
    """
    row_key = F.struct(
        F.col(id_column).isNull().alias("unnamed"),
        F.col(id_column).alias("id"),
        F.xxhash64(text_column).alias("text"),
    )
    fingerprint = fingerprint_column(documents, text_column, shingle_words)
    fingerprints = stage(
        documents.select(row_key, fingerprint).toDF("id", "fingerprint")
    )
    grouped = _with_group_min_id(fingerprints, max_distance, tile_rows)

    key_column = unique_column_name(documents, "key")
    rank_column = unique_column_name(documents, "position")
    duplicate_keys = stage(
        grouped.filter(F.col("id") != F.col("least"))
        .select("id")
        .distinct()
        .toDF(key_column)
    )
    retained = documents.withColumn(key_column, row_key).join(
        duplicate_keys, key_column, "left_anti"
    )
    return top_per_group(retained, [key_column], [id_column], 1, rank_column).drop(
        key_column, rank_column
    )
