"""Back up a table to CSV files and verify the backup by restoring it into another table."""

from typing import NamedTuple

from pyspark.sql import SparkSession

from signalflow.bulk.dialect import Dialect
from signalflow.bulk.exporting import export_csv
from signalflow.bulk.importing import create_table, import_csv
from signalflow.sources.tables import read_table

BACKUP_DIALECT = Dialect(null_elements=True)


class RestoreReport(NamedTuple):
    """Exported, imported and rejected record counts, and the quarantine directory."""

    exported: int
    imported: int
    rejected: int
    error_folder: str


def restore_table(
    spark: SparkSession,
    source: str,
    folder: str,
    target: str,
    keys: list[str],
    schema: str | None = None,
    max_records_per_file: int = 10_000,
) -> RestoreReport:
    """Export a full table to CSV under `folder`, then restore a keyed table from only those files.

    Nested columns are serialized as JSON, and line breaks in strings are preserved. Timestamps
    are truncated to the second, and empty strings are restored as null. The target uses `schema`,
    which defaults to the source schema.
    """
    csv_dir = f"{folder}/records"
    error_dir = f"{folder}/errors"
    exported = export_csv(
        spark, source, csv_dir, (), max_records_per_file, BACKUP_DIALECT
    )
    create_table(
        spark, target, schema or read_table(spark, source).schema.toDDL(), keys
    )
    return RestoreReport(
        exported, *import_csv(spark, target, [csv_dir], error_dir, BACKUP_DIALECT)
    )
