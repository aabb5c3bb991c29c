"""Count tokens per document in flat, unindexed token files.

Each file contains only fixed-width token IDs, with an end-of-document ID after each document. Files are split into
blocks that tasks scan for this separator. A prefix scan then gives each block the number of preceding documents and
the start offset of the document that continues into it. One large file parallelises as well as many small files.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.runtime import get_shared_dir

END_OF_DOCUMENT = 50256
TASK_BYTES = 128 << 20


def count_folder_tokens(
    spark: SparkSession, folder: str, name_pattern: str = "*.bin", **kwargs
) -> DataFrame:
    """Run :func:`count_document_tokens` on all matching token files under ``folder``, recursively.

    File listing reads only paths and lengths, not contents.
    """
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=name_pattern, recursiveFileLookup=True
    )
    files_df = reader.load(folder).select(
        F.col("_metadata.file_path").alias("path"), "length"
    )
    return count_document_tokens(files_df, **kwargs)


def count_document_tokens(
    files_df: DataFrame,
    separator: int = END_OF_DOCUMENT,
    dtype: str = "<u2",
    block_tokens: int = 1 << 22,
) -> DataFrame:
    """Count tokens per document for the files in ``files_df`` (``path``: URI or absolute path, ``length``: bytes).

    Returns one row per document with ``path``, ``doc_index`` and ``first_token`` (both zero-based within the file),
    ``n_tokens`` (excluding the separator), and ``terminated``. Consecutive separators produce an empty document.
    Tokens after a file's last separator form an unterminated document, and a truncated final token is ignored. A
    document may span any number of blocks. Empty input, empty files and rows with a null path or length produce no
    rows. Files are deduplicated by path, and other columns are ignored. ``dtype`` is the NumPy dtype of a token, such
    as ``<u2``.
    """
    spark = files_df.sparkSession
    get_shared_dir(spark)
    itemsize = np.dtype(dtype).itemsize

    valid_files_df = (
        files_df.groupBy("path")
        .agg(F.floor(F.max("length") / itemsize).alias("file_tokens"))
        .filter(F.col("path").isNotNull() & (F.col("file_tokens") > 0))
        .checkpoint()
    )
    total_bytes = itemsize * (valid_files_df.agg(F.sum("file_tokens")).first()[0] or 0)
    block_starts = F.sequence(
        F.lit(0).cast("long"), F.col("file_tokens") - 1, F.lit(block_tokens)
    )
    blocks_df = valid_files_df.select(
        "path", "file_tokens", F.explode(block_starts).alias("block_start")
    ).repartition(max(spark.sparkContext.defaultParallelism, total_bytes // TASK_BYTES))

    @F.arrow_udf("array<long>")
    def find_separators(
        paths: pa.Array, starts: pa.Array, counts: pa.Array
    ) -> pa.Array:
        def scan_blocks() -> Iterator[np.ndarray]:
            for path, start, count in zip(
                paths.to_pylist(), starts.to_pylist(), counts.to_pylist()
            ):
                filesystem, fs_path = FileSystem.from_uri(
                    re.sub(r"^s3[an]:", "s3:", path)
                )
                with filesystem.open_input_file(fs_path) as file:
                    tokens = np.frombuffer(
                        file.read_at(count * itemsize, start * itemsize), dtype, count
                    )
                yield start + np.flatnonzero(tokens == separator)

        return pa.array(list(scan_blocks()), pa.list_(pa.int64()))

    remaining_tokens = F.col("file_tokens") - F.col("block_start")
    separators_df = blocks_df.withColumn(
        "separators",
        find_separators(
            "path", "block_start", F.least(remaining_tokens, F.lit(block_tokens))
        ),
    ).checkpoint()

    # The window processes only one narrow row per block, about 130,000 rows for a 1 TB file.
    preceding_window = (
        Window.partitionBy("path")
        .orderBy("block_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets_df = separators_df.select(
        "path",
        "block_start",
        F.size("separators").alias("found"),
        F.array_max("separators").alias("last"),
    ).select(
        "path",
        "block_start",
        F.coalesce(F.sum("found").over(preceding_window), F.lit(0)).alias(
            "documents_before"
        ),
        F.coalesce(F.max("last").over(preceding_window), F.lit(-1)).alias(
            "separator_before"
        ),
    )

    # Treat EOF as a final document boundary. The trailing document is dropped if it is empty.
    document_ends = F.when(
        remaining_tokens > block_tokens, F.col("separators")
    ).otherwise(F.array_append("separators", F.col("file_tokens")))
    first_token = (
        F.coalesce(F.get("separators", F.col("number") - 1), "separator_before") + 1
    )
    return (
        separators_df.join(block_offsets_df, ["path", "block_start"])
        .select("*", F.posexplode(document_ends).alias("number", "end"))
        .select(
            "path",
            (F.col("documents_before") + F.col("number")).alias("doc_index"),
            first_token.alias("first_token"),
            (F.col("end") - first_token).alias("n_tokens"),
            (F.col("end") < F.col("file_tokens")).alias("terminated"),
        )
        .filter(F.col("terminated") | (F.col("n_tokens") > 0))
    )
