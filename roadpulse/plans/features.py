"""Jobs that write examples to a feature table or export them as text for external tools."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    split,
    timestamp_seconds,
    unix_seconds,
    url_decode,
    url_encode,
)

from roadpulse.functions import example_lines
from roadpulse.operators.columns import with_columns_no_pushdown
from roadpulse.operators.frames import count_missing_features
from roadpulse.sources import folders, layouts
from roadpulse.sources.tables import Table
from roadpulse.sources.warehouse import Warehouse

_CURRENT_DIR = "current"


def store_examples(examples: DataFrame, warehouse: Warehouse) -> Table:
    """Write examples to the feature table, overwriting the daily partitions they cover."""
    table = warehouse.table(layouts.EXAMPLES)
    table.replace(
        examples.withColumn("n_missing", count_missing_features(col("features")))
    )
    return table


def export_lines(examples: DataFrame, export_dir: str) -> str:
    """Replace the text export in ``<export_dir>/current`` and return that path.

    Each line has three tab-separated fields: the URL-encoded target ID, the label timestamp in
    epoch seconds and the example. The export is staged and moved into place once complete. The
    previous export is archived in ``_previous``, which tools reading the whole directory skip.
    """
    spark = examples.sparkSession
    current_dir = f"{export_dir}/{_CURRENT_DIR}"
    line = example_lines.format_example(col("label"), col("features"))
    keyed_line = concat_ws(
        "\t", url_encode("target_id"), unix_seconds("label_ts"), line
    )
    with folders.staging(spark, export_dir) as staging_dir:
        examples.select(keyed_line).write.text(f"{staging_dir}/lines")
        if folders.exists(spark, current_dir):
            folders.move(
                spark,
                current_dir,
                f"{export_dir}/_previous/{datetime.now(UTC):%Y%m%dT%H%M%S%f}",
            )
        folders.move(spark, f"{staging_dir}/lines", current_dir)
    return current_dir


def read_export(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read the current export and parse the label and features from each line."""
    lines = spark.read.text(f"{export_dir}/{_CURRENT_DIR}")
    parts = col("parts")
    return with_columns_no_pushdown(lines, parts=split("value", "\t")).select(
        url_decode(parts[0]).alias("target_id"),
        timestamp_seconds(parts[1].cast("long")).alias("label_ts"),
        parts[2].alias("line_text"),
        example_lines.parse_label(parts[2]).cast("int").alias("label"),
        example_lines.parse_features(parts[2]).alias("features"),
    )
