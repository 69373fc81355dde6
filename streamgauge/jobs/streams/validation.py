"""Check which streaming queries each output mode supports by running them."""

from __future__ import annotations

from itertools import product

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from streamgauge.operators.windows import count_per_window, with_watermark
from streamgauge.session import run_concurrently
from streamgauge.sources.schemas import ERROR_TABLES
from streamgauge.sources.tables import create_small_df, stream_tables
from streamgauge.sources.workspace import new_unique_folder
from streamgauge.streaming.runner import Stream
from streamgauge.streaming.settings import DEFAULT_SETTINGS, StreamSettings

OUTPUT_MODES = ("append", "complete")

_OUTPUT_MODE_ERROR = "STREAMING_OUTPUT_MODE"
_RESULT_SCHEMA = "definition string, output_mode string, accepted boolean, result_rows bigint, reason string"


def try_run_stream(stream: Stream) -> tuple[int | None, str | None]:
    """Run a stream and return (row count, None), or (None, reason) for an unsupported output mode.

    Any other exception propagates, because it is unrelated to the output mode.
    """
    try:
        return stream.drain_to_table().count(), None
    except AnalysisException as error:
        if not (error.getCondition() or "").startswith(_OUTPUT_MODE_ERROR):
            raise
        return None, error.getMessage().splitlines()[0]


def output_mode_validation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Try a passthrough, a count and a watermarked count of errors in append and complete mode.

    Complete mode requires an aggregation, and an aggregation in append mode requires a watermark.
    Rejected queries are reported with Spark's error message; the others process the whole input
    in one micro-batch.
    """
    errors_df = stream_tables(spark, data_dir, ERROR_TABLES, paced=False)
    streaming_dfs = {
        "passthrough": errors_df,
        "count": count_per_window(errors_df),
        "watermarked_count": count_per_window(with_watermark(errors_df)),
    }
    folder = new_unique_folder(spark, "output_mode_validation", output_dir)

    def run_case(case: tuple[str, str]) -> dict:
        definition, mode = case
        name = f"{definition}_{mode}"
        stream = Stream(
            name,
            streaming_dfs[definition],
            folder / name,
            mode,
            settings,
            count_keys=False,
        )
        row_count, reason = try_run_stream(stream)
        return {
            "definition": definition,
            "output_mode": mode,
            "accepted": reason is None,
            "result_rows": row_count,
            "reason": reason,
        }

    results = run_concurrently(spark, run_case, product(streaming_dfs, OUTPUT_MODES))
    return create_small_df(spark, results, _RESULT_SCHEMA)
