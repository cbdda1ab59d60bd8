"""Parse training logs, in which each block of example lines ends with an accuracy line."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, nanvl, regexp_replace, struct, when

from roadpulse.functions import example_lines
from roadpulse.operators.columns import with_columns_no_pushdown
from roadpulse.operators.ordered import with_running_aggregates

LINES_PER_CHUNK = 10_000


def parse_logs(logs: DataFrame) -> DataFrame:
    """Parse each complete example line into typed columns, with its block's number and accuracy."""
    line = col("line")
    lines = logs.withColumn("line", regexp_replace("line_text", r"\r\z", ""))
    accuracy = nanvl(line.try_cast("double"), lit(None))
    result = when(
        example_lines.is_result(line), struct("line_no", accuracy.alias("accuracy"))
    )
    annotated_lines = with_running_aggregates(
        with_columns_no_pushdown(lines, result=result),
        ["log_id"],
        floor(col("line_no") / LINES_PER_CHUNK),
        ["line_no"],
        before={"n_results": (F.sum, col("result").isNotNull().cast("int"))},
        after={"next_result": (F.min, col("result"))},
    )
    return annotated_lines.filter(example_lines.is_example(line)).select(
        "log_id",
        "line_no",
        (col("n_results") + 1).cast("int").alias("block_no"),
        example_lines.parse_label(line).alias("label"),
        example_lines.parse_features(line).alias("features"),
        "next_result.accuracy",
    )
