"""Binary storage for a tokenised corpus, with random access to individual tokens.

``<path>/ids/part-*.dac`` store the token ids in ascending ``doc_id`` order, as segments of directly
addressable codes. ``<path>/index`` is a Parquet table with each document's global token offset
(``start``), its ``n_tokens``, its ``file``, the byte offset of its ``segment`` and its ``position``
within that segment.

Each task attempt writes to a unique file name, and the index is committed last. A lost executor
can therefore leave an orphaned file, but the index never references it.
"""

import uuid
from collections.abc import Iterator
from contextlib import ExitStack
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, least, lit, xxhash64

from aftergale.llm import arrays
from aftergale.llm.direct_codes import SegmentReader, encode_segment
from aftergale.llm.tokens import encode_batches
from aftergale.llm.words import map_texts, total_text_bytes
from aftergale.operators.numbering import sort_into_partitions, with_partition_offsets
from aftergale.operators.tables import repartition_for_fanout
from aftergale.storage import filesystem
from aftergale.storage.scratch import staged

TEXT_BYTES_PER_FILE = 128 << 20

_LOCATION_SCHEMA = "n_tokens bigint, file string, segment bigint, position bigint"
_INDEX_SCHEMA = f"doc_id bigint, start bigint, {_LOCATION_SCHEMA}"


class TokenFiles:
    """Reads and writes a tokenised corpus in a directory accessible to all executors."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = filesystem.qualify_path(spark, path)

    def write(self, documents: DataFrame, tokenizer_json: str, end_id: int) -> None:
        """Tokenise each text in full, append ``end_id`` and write it. The directory must be new.

        A null or empty text is stored as just ``end_id``, and a text never spans multiple segments.
        A null ``doc_id`` sorts first. Rows with duplicate ids are all stored, ordered by text hash.
        Other columns are ignored. Empty input produces an empty index and no token files.
        """
        if filesystem.list_names(self.spark, self.path):
            raise FileExistsError(f"{self.path} is not empty")
        texts = documents.select(
            col("doc_id").cast("bigint"), col("text").cast("string")
        )
        parallelism = self.spark.sparkContext.defaultParallelism
        n_files = max(total_text_bytes(texts) // TEXT_BYTES_PER_FILE, parallelism)
        partitioned_df = sort_into_partitions(
            texts, col("doc_id"), xxhash64("text"), count=n_files
        )
        sorted_df = partitioned_df.select("row.*", "part")
        write_part = partial(_write_part, f"{self.path}/ids", tokenizer_json, end_id)
        with staged(
            map_texts(sorted_df, write_part, f"part int, {_INDEX_SCHEMA}")
        ) as local_index_df:
            with_offsets_df = with_partition_offsets(local_index_df, col("n_tokens"))
            index_df = with_offsets_df.withColumn("start", col("before") + col("start"))
            index_df.drop("part", "before").write.parquet(f"{self.path}/index")

    @property
    def index(self) -> DataFrame:
        """The index table, with each document's storage location."""
        return self.spark.read.schema(_INDEX_SCHEMA).parquet(f"{self.path}/index")

    def read_documents(self) -> DataFrame:
        """Read each ``doc_id``, ``start``, ``n_tokens`` and ``token_ids`` (little-endian uint32)."""
        return self._read(self.index)

    def read_slices(self, requests_df: DataFrame) -> DataFrame:
        """Like ``read_documents``, but read ``length`` ids at ``offset`` per requested ``doc_id``.

        Only the requested ids are decoded. Slices are clamped to the bounds of their document.
        Requests with a null value or an unknown ``doc_id`` are dropped.
        """
        slices = (
            requests_df.select("doc_id", "offset", "length")
            .dropna()
            .join(self.index, "doc_id")
        )
        start = least(greatest("offset", lit(0)), "n_tokens")
        end = least(greatest(col("offset") + col("length"), start), "n_tokens")
        shifted_columns = {name: col(name) + start for name in ("start", "position")}
        return self._read(
            slices.withColumns(shifted_columns | {"n_tokens": end - start})
        )

    def _read(self, index_df: DataFrame) -> DataFrame:
        partitioned_df = repartition_for_fanout(index_df, "file", "segment")
        return partitioned_df.sortWithinPartitions(
            "file", "segment", "position"
        ).mapInArrow(
            partial(_read_token_ids, f"{self.path}/ids"),
            "doc_id bigint, start bigint, n_tokens bigint, token_ids binary",
        )


def _write_part(
    folder: str, tokenizer_json: str, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write one task's part file and yield its index rows, with ``start`` relative to that file."""
    fs, dir_path = filesystem.resolve_arrow_path(folder)
    file, tokens_written = None, 0
    with ExitStack() as stack:
        for chunk, ids, counts in encode_batches(tokenizer_json, end_id, batches):
            if file is None:
                file_name = (
                    f"part-{chunk['part'][0].as_py():07d}-{uuid.uuid4().hex}.dac"
                )
                fs.create_dir(dir_path)
                file = stack.enter_context(
                    fs.open_output_stream(f"{dir_path}/{file_name}")
                )
            positions = arrays.lengths_to_offsets(counts)[:-1]
            index_columns = {
                "part": chunk["part"],
                "doc_id": chunk["doc_id"],
                "start": tokens_written + positions,
                "n_tokens": counts,
                "file": pa.repeat(file_name, len(chunk)),
                "segment": np.full(len(chunk), file.tell()),
                "position": positions,
            }
            file.write(encode_segment(ids))
            tokens_written += len(ids)
            yield pa.record_batch(index_columns)


def _read_token_ids(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Read the token ids for each index row, coalescing contiguous reads within a segment."""
    fs, dir_path = filesystem.resolve_arrow_path(folder)
    for batch in batches:
        offsets = arrays.lengths_to_offsets(batch["n_tokens"].to_numpy())
        positions = batch["position"].to_numpy()
        segments = batch["segment"].to_numpy()
        files = batch["file"].to_numpy(zero_copy_only=False)
        for start, end in pairwise(
            arrays.run_offsets(files, segments, positions - offsets[:-1])
        ):
            local_offsets = offsets[start : end + 1] - offsets[start]
            with fs.open_input_file(f"{dir_path}/{files[start]}") as file:
                reader = SegmentReader(file, int(segments[start]))
                ids = reader.read(int(positions[start]), int(local_offsets[-1]))
            rows = batch[start:end].select(["doc_id", "start", "n_tokens"])
            yield rows.append_column(
                "token_ids", arrays.to_binary_array(ids, local_offsets)
            )
