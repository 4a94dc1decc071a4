"""Load landing files into a bronze table of raw strings, deduplicated by content hash.

Each bronze row stores its record in `cells`, a map from column name to string, and the ledger lists
each file's column names. A file can therefore add any number of columns, with any names, without
affecting other files; `LandingDataset.records` projects the requested ones, null where missing.
"""

import logging
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.contracts import Contract
from cupel.operators.ranking import latest_per_key
from cupel.scratch import stage
from cupel.session import run_concurrently
from cupel.sources.decoders import FileSpec
from cupel.sources.files import (
    FILE_IDENTITY_COLUMNS,
    decode_files,
    read_landing_folder,
    with_file_hash,
)
from cupel.warehouse import Table, Warehouse, insert_new, replace_matching, with_lineage
from cupel.warehouse.merges import build_partition_filter, null_safe_filter_join

log = logging.getLogger(__name__)

AUDIT_COLUMNS = ("ds", "source_file", "file_hash", "file_format", "contract_version")


@dataclass(frozen=True)
class LandingDataset:
    """A dataset's bronze, ledger and quarantine tables, with an optional contract for its files."""

    dataset: str
    contract: Contract | None = None
    # Case-insensitive file name prefix; defaults to the contract's prefix.
    prefix: str = ""

    @property
    def bronze(self) -> Table:
        return Table(f"bronze.{self.dataset}", partition_by=("ds",))

    @property
    def ledger(self) -> Table:
        """The table with one row per processed file, including rejected files."""
        return Table(f"bronze.{self.dataset}_files", FILE_IDENTITY_COLUMNS)

    @property
    def quarantine(self) -> Table:
        return Table(
            f"bronze.{self.dataset}_quarantine", FILE_IDENTITY_COLUMNS, ("ds",)
        )

    def load(self, warehouse: Warehouse, files: DataFrame) -> None:
        """Load the files that are not yet in the ledger, and quarantine those that fail.

        Among valid files with identical content, bronze keeps the records of the one with the
        greatest `(ds, file_name, file_id)`, regardless of arrival order. The ledger is written
        last, so an interrupted run can safely be retried.
        """
        files = with_file_hash(files.filter(self.owns_file()))
        ledger = warehouse.read_if_exists(self.ledger)
        if ledger is not None:
            files = null_safe_filter_join(
                files, ledger, FILE_IDENTITY_COLUMNS, "left_anti"
            )
        decoded = stage(decode_files(files, self._shape())).withColumn(
            "contract_version",
            F.lit(self.contract and self.contract.version).cast("string"),
        )
        file_summaries = decoded.drop("cells").dropna("all", subset=["records", "rule"])
        rejected = file_summaries.filter(F.col("rule").isNotNull()).select(
            *FILE_IDENTITY_COLUMNS,
            F.lit((self.contract or self).dataset).alias("dataset"),
            "contract_version",
            "rule",
            "details",
        )
        _, num_quarantined = run_concurrently(
            warehouse.spark,
            lambda: self._load_records(warehouse, decoded, file_summaries, ledger),
            lambda: insert_new(warehouse, self.quarantine, with_lineage(rejected)),
        )
        num_processed = warehouse.append(self.ledger, with_lineage(file_summaries))
        log.info(
            "%s: %d new files, %d quarantined",
            self.dataset,
            num_processed,
            num_quarantined,
        )

    def load_folder(self, warehouse: Warehouse, folder: str) -> None:
        """Load new files from a landing folder without modifying the folder."""
        self.load(warehouse, self.new_files(warehouse, folder))

    def new_files(self, warehouse: Warehouse, folder: str) -> DataFrame:
        ledger = warehouse.read_if_exists(self.ledger)
        file_filter = self.owns_file()
        return read_landing_folder(
            warehouse.spark, folder, processed=ledger, wanted=file_filter
        )

    def records(self, warehouse: Warehouse, column_names: Iterable[str]) -> DataFrame:
        """Return the audit columns and the requested payload columns, null where missing."""
        payload_columns = [
            F.col("cells")[F.lit(name)].alias(name) for name in column_names
        ]
        return warehouse.read(self.bronze).select(*AUDIT_COLUMNS, *payload_columns)

    def owns_file(self) -> Column:
        """Return a predicate matching this dataset's `file_name` prefix; other files are ignored."""
        prefix = self.prefix or (self.contract.format.prefix if self.contract else "")
        return F.lower("file_name").startswith(prefix.lower())

    def _shape(self) -> FileSpec | None:
        if self.contract is None:
            return None
        contract = self.contract
        expected = self.contract.format
        allowed_columns = None if contract.allow_new_columns else contract.names
        return FileSpec(
            expected.type,
            expected.encoding,
            expected.delimiter,
            contract.required,
            allowed_columns,
        )

    def _load_records(
        self,
        warehouse: Warehouse,
        decoded: DataFrame,
        file_summaries: DataFrame,
        ledger: DataFrame | None,
    ) -> None:
        partition_filter = None
        if ledger is not None:
            duplicates = null_safe_filter_join(
                ledger, file_summaries, ["file_hash"], "left_semi"
            )
            file_summaries = file_summaries.unionByName(
                duplicates.select(*file_summaries.columns)
            )
            partition_filter = build_partition_filter(file_summaries, ["ds"])
        latest_files = loaded_files(file_summaries)
        records = (
            null_safe_filter_join(
                decoded, latest_files, FILE_IDENTITY_COLUMNS, "left_semi"
            )
            .withColumnRenamed("file_name", "source_file")
            .select(*AUDIT_COLUMNS, F.explode("cells").alias("cells"))
        )
        replace_matching(
            warehouse, self.bronze, records, ["file_hash"], within=partition_filter
        )


def loaded_files(ledger: DataFrame) -> DataFrame:
    """Return the ledger rows of the files in bronze: the latest valid file per content hash."""
    valid_files = ledger.filter(F.col("rule").isNull())
    return latest_per_key(valid_files, ["file_hash"], "ds", "file_name", "file_id")
