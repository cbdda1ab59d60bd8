"""Save and load classifiers as one small JSON file each, in a user-specified directory.

Each file is self-contained, so a model can be loaded from its path alone. Tasks read and write
the files through PyArrow's file systems: a shared mount, HDFS or an object store.
"""

import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    concat,
    count,
    from_json,
    lit,
    lower,
    sha2,
    struct,
    substring_index,
    to_json,
    when,
)

from roadpulse.functions.models import FRAME_SCHEMA
from roadpulse.session import materialize
from roadpulse.sources import folders

MODEL_FIELD_TYPES = {
    "input_ids": "array<string>",
    "weights": "array<array<double>>",
    "intercepts": "array<double>",
    "frame": FRAME_SCHEMA,
}
_PORTABLE_NAME_PATTERN = r"\Amodel[A-Za-z0-9_]{0,100}\z"


def save_models(models_df: DataFrame, output_dir: str) -> DataFrame:
    """Write each model to a file and return the input rows with a ``file_path`` column.

    The file name is the basename of ``model_path``, or a hash of the path if the basename is not
    portable or has a case-insensitive collision. Each write is atomic and idempotent. Saving a
    different model under an existing name raises an error.
    """
    basename = substring_index("model_path", "/", -1)
    is_portable = basename.rlike(_PORTABLE_NAME_PATTERN)
    is_unique = count("*").over(Window.partitionBy(lower(basename))) == 1
    hashed_name = concat(lit("model-"), sha2("model_path", 224))
    prefix = lit(f"{folders.qualify_path(models_df.sparkSession, output_dir)}/")
    path = concat(
        prefix, when(is_portable & is_unique, basename).otherwise(hashed_name)
    )
    contents = to_json(
        struct(*(name for name in MODEL_FIELD_TYPES if name in models_df.columns))
    )
    write_udf = arrow_udf(_write_files, "string").asNondeterministic()
    return materialize(models_df.withColumn("file_path", write_udf(path, contents)))


def load_models(paths_df: DataFrame) -> DataFrame:
    """Add the ``MODEL_FIELD_TYPES`` columns from each ``model_path`` file; null if it's missing."""
    model_json = arrow_udf(_read_files, "string").asNondeterministic()("model_path")
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in MODEL_FIELD_TYPES.items()
    )
    loaded_df = paths_df.withColumn("model", from_json(model_json, schema))
    return loaded_df.select(*paths_df.columns, "model.*")


def _write_files(paths: pa.Array, contents: pa.Array) -> pa.Array:
    for (file_system, path), text in zip(_resolve_uris(paths), contents.to_pylist()):
        existing_text = _read_text(file_system, path)
        if existing_text is None:
            parent_dir = path.rpartition("/")[0]
            temp_path = f"{parent_dir}/.{uuid.uuid4().hex}"
            file_system.create_dir(parent_dir)
            with file_system.open_output_stream(temp_path) as file:
                file.write(text.encode())
            file_system.move(temp_path, path)
        elif existing_text != text:
            raise FileExistsError(f"{path} already holds another model")
    return paths


def _read_files(paths: pa.Array) -> pa.Array:
    return pa.array(
        [_read_text(file_system, path) for file_system, path in _resolve_uris(paths)],
        pa.string(),
    )


def _resolve_uris(uris: pa.Array) -> Iterator[tuple]:
    """Yield the file system and path for each URI, connecting once per directory."""
    fs_cache = {}
    for uri in uris.to_pylist():
        parent_dir, _, basename = uri.rpartition("/")
        if parent_dir not in fs_cache:
            dir_uri = quote(parent_dir.replace("s3a:", "s3:", 1), safe=":/@")
            fs_cache[parent_dir] = fs.FileSystem.from_uri(dir_uri)
        file_system, path = fs_cache[parent_dir]
        yield file_system, f"{path}/{basename}"


def _read_text(file_system, path: str) -> str | None:
    if file_system.get_file_info(path).type != fs.FileType.File:
        return None
    with file_system.open_input_stream(path) as file:
        return file.read().decode()
