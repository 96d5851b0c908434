"""Run streaming jobs on the input tables, read as file streams in micro-batches of bounded size."""

from collections.abc import Mapping, Sequence
from itertools import pairwise
from math import ceil
from typing import ClassVar, Protocol

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from shelfrank.functions.sql import array, literal
from shelfrank.session import materialize_as_parquet
from shelfrank.sources.files import Files
from shelfrank.sources.schemas import INPUT_SCHEMAS
from shelfrank.sources.workspace import Workspace

MAX_BATCH_BYTES = 256 * 2**30

# Batches contain whole files only, so an exact split by bytes would leave a small trailing batch.
_BATCH_HEADROOM_FACTOR = 1.2


class StreamJob(Protocol):
    """Interface for streaming jobs. `READS` maps each input table to its required columns, row ID first."""

    READS: ClassVar[Mapping[str, Sequence[str]]]

    def __init__(self, workspace: Workspace): ...

    def connect(self, *streams: DataFrame) -> DataStreamWriter:
        """Return a writer that updates the job's tables from the input streams."""

    def read(self) -> DataFrame:
        """Read the job's current result."""


def batch_label(batch_id: int) -> str:
    """Return the version label for a micro-batch, which lets a replay find its earlier writes."""
    return f"batch{batch_id}"


def _split_file(
    workspace: Workspace,
    name: str,
    schema: StructType,
    staging_dir: str,
    num_files: int,
) -> None:
    """Append the unstaged rows of a single-file table to `staging_dir`, targeting `num_files` files for the table."""
    fs = Files(workspace.spark, staging_dir)
    marker_path = f"{staging_dir}/_complete/{workspace.stamp(name)}"
    if fs.exists(marker_path):
        return
    df = workspace.source(name).select(schema.names)
    rows_per_file = ceil(df.count() / num_files)
    if fs.exists(staging_dir):
        df = df.join(
            workspace.spark.read.schema(schema).parquet(staging_dir),
            schema.names[0],
            "left_anti",
        )
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(staging_dir, "append")
    fs.mark(marker_path)


def _get_declared_schema(name: str, columns: Sequence[str]) -> StructType:
    return StructType([INPUT_SCHEMAS[name][column] for column in columns])


def _read_file_stream(
    workspace: Workspace,
    name: str,
    columns: Sequence[str],
    staging_dir: str,
    num_batches: int,
) -> DataFrame:
    spark = workspace.spark
    path = workspace.source_path(name)
    schema = _get_declared_schema(name, columns)
    if not Files(spark, path).is_folder(path):
        # HTML is expensive to parse, so each batch of pages gets one file per core.
        files_per_batch = (
            spark.sparkContext.defaultParallelism if "html" in columns else 1
        )
        _split_file(workspace, name, schema, staging_dir, num_batches * files_per_batch)
        path = staging_dir
    batch_bytes = min(
        int(_BATCH_HEADROOM_FACTOR * Files(spark, path).size(path) / num_batches) + 1,
        MAX_BATCH_BYTES,
    )
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(path)
    )


def _prepare_job(
    workspace: Workspace, job_type: type[StreamJob], num_batches: int
) -> tuple[StreamJob, str]:
    """Validate the inputs and return the job with the directory for its staged files and checkpoint."""
    if num_batches < 1:
        raise ValueError(f"A table cannot be read in {num_batches} batches.")
    workspace.check(*job_type.READS)
    return job_type(workspace), workspace.path(f"streams/{job_type.__name__}")


def _run_available_now(writer: DataStreamWriter, folder: str) -> None:
    writer.option("checkpointLocation", f"{folder}/progress").trigger(
        availableNow=True
    ).start().awaitTermination()


def feed(
    workspace: Workspace, job_type: type[StreamJob], num_batches: int
) -> DataFrame:
    """Resume a job from its checkpoint, process new input data and return the result.

    A directory is streamed in place, each file once. A batch holds about 1/`num_batches` of the table,
    capped at `MAX_BATCH_BYTES`, but at least one file. Spark cannot stream part of a file, so the new
    rows and required columns of a single-file table are first staged as multiple files.
    """
    job, job_dir = _prepare_job(workspace, job_type, num_batches)
    streams = (
        _read_file_stream(
            workspace, name, columns, f"{job_dir}/inbox/{name}", num_batches
        )
        for name, columns in job.READS.items()
    )
    _run_available_now(job.connect(*streams), job_dir)
    return job.read()


def feed_in_order(
    workspace: Workspace, job_type: type[StreamJob], num_batches: int
) -> DataFrame:
    """Run a single-input job like `feed`, with batches in row ID order regardless of file layout.

    Unstaged rows are split into ID ranges. Each range is staged and processed as one batch before the
    next. The first range extends at least to the highest ID staged so far, so it includes all
    late-arriving rows and completes any range left partially written by an interrupted run.
    """
    job, job_dir = _prepare_job(workspace, job_type, num_batches)
    [(name, columns)] = job.READS.items()
    spark = workspace.spark
    id_col = columns[0]
    staging_dir = f"{job_dir}/inbox/{name}"
    schema = _get_declared_schema(name, columns)
    pending_df = workspace.source(name).select(*columns)
    source_path = workspace.source_path(name)
    on_time_df = pending_df
    if Files(spark, staging_dir).exists(staging_dir):
        staged_df = spark.read.schema(schema).parquet(staging_dir)
        pending_df = materialize_as_parquet(
            pending_df.join(staged_df, id_col, "left_anti")
        )
        on_time_df = pending_df.filter(
            f"({id_col} <= {literal(staged_df.selectExpr(f'max({id_col})').first()[0])}) IS NOT TRUE"
        )
    num_ranges = max(
        num_batches, ceil(Files(spark, source_path).size(source_path) / MAX_BATCH_BYTES)
    )
    percentiles = array(literal((i + 1) / num_ranges) for i in range(num_ranges))
    upper_bounds = (
        on_time_df.selectExpr(f"approx_percentile({id_col}, {percentiles})").first()[0]
        or []
    )
    boundaries = [-(2**63), *sorted(set(upper_bounds[:-1])), 2**63]
    for low, high in pairwise(boundaries):
        pending_df.filter(f"{id_col} BETWEEN {low} AND {high - 1}").write.parquet(
            staging_dir, "append"
        )
        _run_available_now(
            job.connect(spark.readStream.schema(schema).parquet(staging_dir)), job_dir
        )
    return job.read()
