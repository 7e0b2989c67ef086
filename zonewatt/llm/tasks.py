"""Helpers for running Python code in Spark tasks on chunks of bounded size."""

import tempfile
import zipfile
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

CHUNK_BYTES = 512 << 10
_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_ARCHIVE_NAME = f"{_PACKAGE_DIR.name}.zip"


def ship_package_to_workers(spark: SparkSession) -> None:
    """Make this package importable on local-mode workers. On a cluster, use ``--py-files``."""
    sc = spark.sparkContext
    is_local = sc.master.partition("[")[0] == "local"
    is_shipped = any(Path(path).name == _ARCHIVE_NAME for path in sc.listFiles)
    if is_local and not is_shipped and _PACKAGE_DIR.is_dir():
        archive_path = Path(tempfile.mkdtemp(prefix="zonewatt-"), _ARCHIVE_NAME)
        with zipfile.ZipFile(archive_path, "w") as archive:
            for source in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    str(source.relative_to(_PACKAGE_DIR.parent)), source.read_bytes()
                )
        sc.addPyFile(str(archive_path))


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[list[bytes]]:
    """Yield whole texts in order, in chunks of about ``chunk_bytes``. Nulls become empty bytes."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    boundaries = np.flatnonzero(np.diff(np.cumsum(sizes) // chunk_bytes)) + 1
    for start, stop in pairwise([0, *boundaries, len(texts)]):
        yield [
            text or b""
            for text in texts[start:stop].cast(pa.large_binary()).to_pylist()
        ]


def decode_texts(texts: list[bytes]) -> list[str]:
    """Decode texts as UTF-8, replacing invalid byte sequences with U+FFFD."""
    return [text.decode(errors="replace") for text in texts]


def apply_text_udf(
    spark: SparkSession,
    chunk_fn: Callable[[list[bytes]], list],
    return_type: str,
    text_col: Column,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``chunk_fn`` to text chunks as an Arrow UDF. It must return one result per text."""
    ship_package_to_workers(spark)
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(texts: pa.Array) -> pa.Array:
        chunks = iter_text_chunks(texts, chunk_bytes)
        return pa.concat_arrays(
            [pa.array(chunk_fn(chunk), arrow_type) for chunk in chunks]
        )

    return arrow_udf(process_batch, spark_type)(text_col.cast("binary"))
