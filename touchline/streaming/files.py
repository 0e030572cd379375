"""Streaming conversion of landed JSON files into raw tables."""

from functools import reduce

from pyspark.sql import DataFrame

from touchline.raw.convert import decode_files, file_count_exprs, build_raw_table_spec
from touchline.raw.formats import FORMATS, JSON_FOLDERS
from touchline.session import get_task_count
from touchline.sources.landing import is_json_in_folders, top_folder
from touchline.sources.scratch import cached
from touchline.sources.table import MicroBatch
from touchline.sources.text_files import with_file_text
from touchline.streaming.arrivals import read_arrival_stream, log_arrivals
from touchline.streaming.runner import StreamSpec, TriggerConfig, run_streams
from touchline.workspace import JobResult, Workspace, job


@job
def convert_arriving_files(
    workspace: Workspace, pace: TriggerConfig = TriggerConfig()
) -> JobResult:
    """Convert each new file once into the `live/raw` table for its kind; return per-folder totals.

    Micro-batches need no deduplication against existing rows: the checkpoint tracks the stream's
    offset in the `raw_files` table or, if a landing folder is configured, in its arrival log.
    """
    tables = {
        kind: workspace.table(build_raw_table_spec(kind, "live/raw"))
        for kind in FORMATS
    }

    def convert_batch(batch_df: DataFrame, batch: MicroBatch | None) -> int:
        if workspace.landing:
            repartitioned = batch_df.repartition(
                get_task_count(batch_df.sparkSession), "file_path"
            )
            batch_df = with_file_text(repartitioned, workspace.landing)
        with cached(batch_df) as files:
            return sum(
                tables[kind].append(decode_files(files, kind), batch)
                for kind in FORMATS
            )

    file_stream, polling_streams = _build_file_stream(workspace, pace)
    counts = run_streams(
        workspace,
        pace,
        StreamSpec("files", file_stream, convert_batch, "append"),
        *polling_streams
    )
    metric_columns = ("file_path", "outcome", "item_index")
    outputs = (table.read().select(*metric_columns) for table in tables.values())
    by_folder = reduce(DataFrame.union, outputs).groupBy(top_folder().alias("folder"))
    return JobResult(by_folder.agg(*file_count_exprs()), counts)


def _build_file_stream(
    workspace: Workspace, pace: TriggerConfig
) -> tuple[DataFrame, list[StreamSpec]]:
    """Build the file stream and, if needed, a stream that polls the landing folder."""
    if not workspace.landing:
        files = workspace.input_stream("raw_files", pace.files_per_batch)
        return files.filter(is_json_in_folders(*JSON_FOLDERS)), []

    def poll_landing_folder(*_: object) -> int:
        return log_arrivals(workspace, JSON_FOLDERS, pace.files_per_batch)["arrived"]

    poll_landing_folder()
    ticks = workspace.spark.readStream.load(format="rate-micro-batch", rowsPerBatch=1)
    polling_streams = (
        [StreamSpec("arrivals", ticks, poll_landing_folder, "append")]
        if pace.interval
        else []
    )
    return (
        read_arrival_stream(workspace, entry_by_entry=bool(pace.files_per_batch)),
        polling_streams,
    )
