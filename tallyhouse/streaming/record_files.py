"""Incremental, exactly-once ingestion of record files."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.plans.service import protocol
from tallyhouse.plans.service.intake import (
    split_unreadable_records,
    stage_new_dieticians,
    stage_new_patients,
)
from tallyhouse.sources.record_files import parse_records, stream_record_files
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.sink import BatchChanges, start_stream

# Maps each record type to the fields required in its files and the function that stages it.
RECORD_LOADERS = {
    "dietician": (protocol.DIETICIAN_REQUIRED, stage_new_dieticians),
    "patient": (tuple(protocol.PATIENT_BODY.values()), stage_new_patients),
}


def start_record_loading(
    warehouse: Warehouse,
    path: str,
    file_format: str,
    record_type: str,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Load the ``dietician`` or ``patient`` records from each new file in a folder.

    Writes to the same tables as ``load_dieticians`` and ``load_patients``. The checkpoint tracks
    processed files, so later runs read only new ones. Deliver each file atomically, under a new
    name. A file with a missing column does not fail the stream: its rows are marked unreadable.
    """
    if record_type not in RECORD_LOADERS:
        raise ValueError(f"the record type must be one of {', '.join(RECORD_LOADERS)}")
    fields, stage_new_records = RECORD_LOADERS[record_type]

    def load_batch(snapshot: Warehouse, batch: DataFrame) -> BatchChanges:
        parsed_df = parse_records(batch, file_format, fields, strict=False)
        records_df, unreadable = split_unreadable_records(
            snapshot, parsed_df, file_format
        )
        return BatchChanges(append=stage_new_records(snapshot, records_df) | unreadable)

    stream_df = stream_record_files(
        warehouse.spark, path, file_format, fields, files_per_batch
    )
    return start_stream(
        warehouse, f"{record_type}_{file_format}_files", stream_df, load_batch, every
    )
