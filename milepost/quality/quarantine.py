"""Quarantine malformed input so that it can be repaired rather than silently dropped."""

import logging

from pyspark.sql import DataFrame

from milepost.sources.csv_records import rejected_records
from milepost.sources.json_lines import get_malformed_lines
from milepost.sources.storage import Location
from milepost.sources.table import save_table

log = logging.getLogger(__name__)


def quarantine_csv(parsed_records: DataFrame, folder: Location) -> DataFrame:
    """Write the rejected CSV records with their rejection reasons to ``csv_records``, and return them."""
    return _write_quarantine(rejected_records(parsed_records), folder, "csv_records")


def quarantine_json(parsed_lines: DataFrame, folder: Location) -> DataFrame:
    """Write the malformed JSON lines to ``json_lines``, and return them."""
    return _write_quarantine(get_malformed_lines(parsed_lines), folder, "json_lines")


def _write_quarantine(
    rejects: DataFrame, folder: Location, table_name: str
) -> DataFrame:
    table = save_table(rejects, folder, table_name)
    quarantined = table.read()
    if count := quarantined.count():
        log.warning(
            "Set aside %d unreadable %s in %s", count, table_name, table.folder.path
        )
    return quarantined
