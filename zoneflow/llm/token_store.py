"""Binary storage for a tokenized corpus, with random access to any token without decoding its neighbours.

A store consists of a ``tokens`` directory of ``.dac`` files and a Parquet ``manifest`` that records each file's offset
in the corpus. The manifest is written last, so a store without one is incomplete.

A file contains ``MAGIC`` followed by little-endian sections: the document ids (int64), the documents' token offsets
(int64), and the sections of ``Codes``. Each section is prefixed with its size in bytes (uint64) and padded to a
multiple of 8 bytes.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from zoneflow.llm.addressable_codes import Codes
from zoneflow.llm.arrays import MIB, rebatch_by_bytes, to_binary
from zoneflow.llm.files import write_part
from zoneflow.llm.frames import shuffles_released, select_texts
from zoneflow.llm.tokenizing import Vocabulary
from zoneflow.operators.running import running_total
from zoneflow.scratch import store
from zoneflow.sources.listing import SharedFolder
from zoneflow.sources.paths import LakePath
from zoneflow.workers import map_batches

MAGIC = b"TOKDAC01"

MANIFEST_SCHEMA = pa.schema(
    {
        "partition": pa.int32(),
        "file": pa.string(),
        "n_documents": pa.int64(),
        "n_tokens": pa.int64(),
    }
)
DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)
TOKEN_SCHEMA = pa.schema(
    {"position": pa.int64(), "doc_id": pa.int64(), "token_id": pa.int64()}
)

# Positions are matched to files with an equi-join on chunks of this many tokens.
_CHUNK_SIZE = 1 << 20


@dataclass(frozen=True)
class TokenFile:
    doc_ids: np.ndarray
    offsets: np.ndarray
    codes: Codes

    def blocks(self) -> Iterator[bytes]:
        yield MAGIC
        for section in (
            self.doc_ids.astype("<i8"),
            self.offsets.astype("<i8"),
            *self.codes.sections(),
        ):
            yield section.nbytes.to_bytes(8, "little") + section.tobytes() + bytes(
                -section.nbytes % 8
            )

    def ids(self) -> np.ndarray:
        """Decode all token ids, validating the rank directories with a random-access read of each document's first id."""
        ids = self.codes.decode()
        doc_starts = self.offsets[:-1]
        if (
            len(ids) != self.offsets[-1]
            or (self.codes.take(doc_starts) != ids[doc_starts]).any()
        ):
            raise ValueError("The sections of this token file do not agree.")
        return ids

    @classmethod
    def open(cls, content: pa.Buffer | bytes) -> "TokenFile":
        """Locate the sections of a file without reading their contents."""
        data = np.frombuffer(content, np.uint8)
        sections, offset = [], len(MAGIC)
        while offset < len(data):
            size = int.from_bytes(data[offset : offset + 8], "little")
            sections.append(data[offset + 8 : offset + 8 + size])
            offset += 8 + size + -size % 8
        if (
            data[: len(MAGIC)].tobytes() != MAGIC
            or offset != len(data)
            or len(sections) < 3
        ):
            raise ValueError("This is not a complete token file.")
        return cls(
            sections[0].view("<i8"),
            sections[1].view("<i8"),
            Codes.from_sections(sections[2:]),
        )


@dataclass(frozen=True)
class TokenStore:
    folder: LakePath

    def write(
        self,
        documents: DataFrame,
        vocabulary: Vocabulary,
        file_text_bytes: int = 16 * MIB,
    ) -> None:
        """Tokenize and write ``(doc_id, text)`` rows in ascending ``doc_id`` order, appending ``end_id`` to each.

        Each task writes a range of documents, one file per roughly ``file_text_bytes`` of text, and keeps one file in
        memory at a time. Documents are never split across files. Null or empty text produces only ``end_id``. Rows
        with a null id are dropped, rows with duplicate ids are all stored, ordered by text, and other columns are
        ignored. Empty input produces an empty store.
        """
        if (self.folder / "manifest").exists():
            raise FileExistsError(f"{self.folder} already holds a token store.")
        (self.folder / "tokens").make()
        files = self._files

        def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
            for file_index, texts in enumerate(
                rebatch_by_bytes(batches, "text", file_text_bytes)
            ):
                ids, offsets = vocabulary.encode(texts["text"])
                token_file = TokenFile(
                    texts["doc_id"].to_numpy(), offsets, Codes.encode(ids)
                )
                name = write_part(files, file_index, ".dac", token_file.blocks())
                yield pa.table(
                    [
                        [TaskContext.get().partitionId()],
                        [name],
                        [len(texts)],
                        [len(ids)],
                    ],
                    schema=MANIFEST_SCHEMA,
                )

        sorted_texts = (
            select_texts(documents)
            .repartitionByRange("doc_id")
            .sortWithinPartitions("doc_id", "text")
        )
        with shuffles_released(self.folder.spark):
            file_stats = store(
                map_batches(sorted_texts, write_files, MANIFEST_SCHEMA), "token-files"
            )
        file_offsets = running_total(
            file_stats, "end", col("n_tokens"), [], ["partition"], "file"
        )
        manifest = file_offsets.selectExpr(
            "file", "end - n_tokens AS start", "n_tokens", "n_documents"
        )
        manifest.write.parquet(str(self.folder / "manifest"))

    def manifest(self) -> DataFrame:
        """Read ``(file, start, n_tokens, n_documents)``, where ``start`` is the file's token offset in the corpus."""
        return self.folder.spark.read.parquet((self.folder / "manifest").literal)

    def documents(self) -> DataFrame:
        """Read all documents as ``DOCUMENT_SCHEMA`` rows; ``ids`` holds little-endian 32-bit token ids."""
        files = self._files

        def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
            for entry in (entry for batch in batches for entry in batch.to_pylist()):
                file = TokenFile.open(files.mapped(entry["file"]))
                starts = entry["start"] + file.offsets[:-1]
                ids = to_binary(file.ids(), file.offsets)
                yield pa.table(
                    [file.doc_ids, starts, np.diff(file.offsets), ids],
                    schema=DOCUMENT_SCHEMA,
                )

        # The manifest's size does not reflect the work per row, so set the task count explicitly.
        manifest = self.manifest()
        n_tasks = max(
            manifest.count() // 16, self.folder.spark.sparkContext.defaultParallelism
        )
        return map_batches(manifest.repartition(n_tasks), read_files, DOCUMENT_SCHEMA)

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Return a ``TOKEN_SCHEMA`` row for each ``position`` within the corpus, using random access."""
        files = self._files

        def lookup_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
            for batch in batches:
                by_file = (
                    pa.table(batch)
                    .group_by(["file", "start"])
                    .aggregate([("position", "list")])
                )
                for name, start, global_positions in zip(
                    by_file["file"], by_file["start"], by_file["position_list"]
                ):
                    file = TokenFile.open(files.mapped(name.as_py()))
                    local_positions = global_positions.values.to_numpy() - start.as_py()
                    doc_ids = file.doc_ids[
                        np.searchsorted(file.offsets, local_positions, "right") - 1
                    ]
                    yield pa.table(
                        [
                            global_positions.values,
                            doc_ids,
                            file.codes.take(local_positions),
                        ],
                        schema=TOKEN_SCHEMA,
                    )

        file_chunks = self.manifest().selectExpr(
            "*",
            f"explode(sequence(start div {_CHUNK_SIZE}, (start + n_tokens - 1) div {_CHUNK_SIZE})) AS stretch",
        )
        matched = (
            positions.selectExpr(
                "bigint(position) AS position", f"position div {_CHUNK_SIZE} AS stretch"
            )
            .join(file_chunks, "stretch")
            .filter("position >= start AND position < start + n_tokens")
        )
        return map_batches(
            matched.select("file", "start", "position").sortWithinPartitions("file"),
            lookup_tokens,
            TOKEN_SCHEMA,
        )

    @property
    def _files(self) -> SharedFolder:
        return SharedFolder.at(self.folder / "tokens")
