"""Documents materialized in blocks of a few megabytes, for multi-pass operators.

A block is one compressed row. It requests the corpus-wide counts of all its n-grams or lines in one
batch (see `counting`), and results for its documents are joined back to it by block ID.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lendwright.llm.arrays import mix64
from lendwright.llm.counting import QUESTIONS, ShuffleStage
from lendwright.llm.frames import text_slices
from lendwright.session import materialize, ship_package

# A task needs about fifty times this much memory, or fifty times its longest text.
BLOCK_BYTES = 4 << 20

_KNOWN_COLUMNS = ("doc_id", "text")


@dataclass(frozen=True)
class DocumentBlocks:
    """Documents in shared storage, each addressed by its `block` and position within that block."""

    table: DataFrame
    count: int
    schema: StructType
    names: list[str]

    @classmethod
    def of(cls, docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DocumentBlocks:
        """Materialize `docs` as blocks, naming all columns but `doc_id` and `text` by position."""

        def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            block_ids = itertools.count(TaskContext.get().partitionId() << 32)
            for batch in batches:
                for chunk in text_slices(batch["text"], block_bytes):
                    yield pa.record_batch(
                        {
                            "block": [next(block_ids)],
                            "docs": [_serialize_block(batch[chunk])],
                        }
                    )

        ship_package(docs.sparkSession)
        names = docs.columns
        internal_names = [
            name if name in _KNOWN_COLUMNS else f"_{i}" for i, name in enumerate(names)
        ]
        docs = docs.toDF(*internal_names).withColumn(
            "text", F.col("text").cast("string")
        )
        observation = Observation()
        packed = docs.mapInArrow(pack_blocks, "block long, docs binary")
        table = materialize(packed.observe(observation, F.count("*").alias("blocks")))
        return cls(table, observation.get["blocks"], docs.schema, names)

    def count_keys(
        self, count_block_keys: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]
    ) -> DataFrame:
        """Sum key counts across blocks; `counting.unpack_totals` decodes one block's responses.

        `count_block_keys` returns a block's distinct 64-bit hashes in ascending order and their
        counts.
        """
        stage = ShuffleStage.of(self.count)

        def build_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                block_ids = batch["block"].to_numpy()
                groups = mix64(block_ids.view(np.uint64)).tolist()
                for block_id, group, docs in zip(block_ids, groups, batch["docs"]):
                    yield from stage.ask(
                        block_id, group, *count_block_keys(_deserialize_block(docs))
                    ).to_batches()

        return stage.answer(self.table.mapInArrow(build_requests, QUESTIONS))

    def apply(
        self,
        side_input: DataFrame,
        func: Callable[[int, pa.Table, pa.Table], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        """Call `func` with each block's ID, its documents and its matching `side_input` rows."""

        def process_block(block: pa.Table, side_rows: pa.Table) -> pa.Table:
            return func(
                block["block"][0].as_py(),
                _deserialize_block(block["docs"][0]),
                side_rows,
            )

        cogrouped = self.table.groupBy("block").cogroup(side_input.groupBy("block"))
        return cogrouped.applyInArrow(process_block, schema)

    def rewrite(
        self,
        side_input: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        added_ddl: str | None = None,
    ) -> DataFrame:
        """Transform documents using `func` and `side_input`, adding the columns in `added_ddl`."""
        added_schema = StructType.fromDDL(added_ddl) if added_ddl else StructType()
        schema = StructType([*self.schema, *added_schema])
        transformed = self.apply(
            side_input, lambda _, docs, side_rows: func(docs, side_rows), schema
        )
        name_pairs = zip(self.schema.names, self.names)
        columns = [
            F.col(old).alias(name)
            for old, name in name_pairs
            if name.lower() not in added_schema.names
        ]
        return transformed.select(*columns, *added_schema.names)


def _serialize_block(docs: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, docs.schema, options=options) as writer:
        writer.write_batch(docs)
    return sink.getvalue().to_pybytes()


def _deserialize_block(serialized: pa.BinaryScalar) -> pa.Table:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(serialized.as_buffer(), options=options).read_all()
