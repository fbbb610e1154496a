"""Token ids of a corpus in compact files.

The files are Parquet tables of blocks, so Spark commits them whole, reads them from any store and
retries a lost task. A block holds consecutive documents. Its ids are replaced by their frequency
rank within the block, most ranks fit in one byte, and each takes one to four. Two bits per id in
separate control bytes say how many; one control byte thus places four ids, which makes decoding a
lookup in a table of 256 entries.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tunestar.llm.bpe import WORDS, byte_letters, vocabulary_file
from tunestar.llm.pieces import PieceEncoder, bounded
from tunestar.session import fresh_path
from tunestar.sources.tables import read_input

END_ID = 0
BLOCK_IDS = 2_000_000

# ``part`` numbers the writing tasks in the order of their documents; ``before`` counts the ids in
# earlier blocks of the part.
BLOCK = pa.schema(
    {
        "part": pa.int32(),
        "before": pa.int64(),
        "n_ids": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "n_tokens": pa.list_(pa.int64()),
        "ranked": pa.binary(),
        "control": pa.binary(),
        "data": pa.binary(),
    }
)

# For each control byte, which of the 16 bytes of four 32-bit ids are stored.
STORED = np.arange(4) <= (np.arange(256)[:, None, None] >> np.array([0, 2, 4, 6])[:, None] & 3)


def pack(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """The block's ids by falling frequency, then control bytes and data bytes of their ranks."""
    counts = np.bincount(ids)
    ranked = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)].astype("<u4")
    rank_of = np.empty(len(counts), "<u4")
    rank_of[ranked] = np.arange(len(ranked), dtype="<u4")
    ranks = np.zeros(-(-len(ids) // 4) * 4, "<u4")
    ranks[: len(ids)] = rank_of[ids]
    further = ((ranks >= 1 << 8).astype(np.uint8) + (ranks >= 1 << 16) + (ranks >= 1 << 24)).reshape(-1, 4)
    control = further[:, 0] | further[:, 1] << 2 | further[:, 2] << 4 | further[:, 3] << 6
    data = ranks.view(np.uint8)[STORED[control].ravel()]
    return ranked.tobytes(), control.tobytes(), data.tobytes()


def unpack(ranked: bytes, control: bytes, data: bytes, n_ids: int) -> np.ndarray:
    """The ids that ``pack`` took."""
    stored = STORED[np.frombuffer(control, np.uint8)].ravel()
    ranks = np.zeros(len(stored), np.uint8)
    ranks[stored] = np.frombuffer(data, np.uint8)
    return np.frombuffer(ranked, "<u4")[ranks.view("<u4")[:n_ids]]


@lru_cache(maxsize=2)
def _encoder(vocabulary: str) -> PieceEncoder:
    """Kept by each Python worker across its batches and tasks.

    The library's model encodes the words itself, since the library's encoding of a whole text also
    tracks where each token came from, which costs more than the encoding.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(vocabulary)
    library.no_truncation()
    library.no_padding()
    tokens_of = library.model.tokenize
    special = [token.content for token in library.get_added_tokens_decoder().values()]
    letters = {byte: letter for letter, byte in byte_letters().items()}

    def encode(piece: str) -> list[int]:
        if any(token in piece for token in special):
            return library.encode(piece, add_special_tokens=False).ids
        one_word = piece[1:].isalpha() and (piece[0] == " " or piece[0].isalpha())
        words = [piece] if one_word else WORDS.findall(piece)
        return [t.id for word in words for t in tokens_of(word.encode().decode("latin-1").translate(letters))]

    return PieceEncoder(lambda pieces: map(encode, pieces))


def write_token_files(documents: DataFrame, path: str, vocabulary: str, end_id: int = END_ID) -> None:
    """Write the token ids of ``documents`` (doc_id, text) in ascending order of doc_id to the new folder ``path``.

    ``end_id`` follows each document. Null texts count as empty and hold just that; documents
    without an id come first and repeated rows are all written.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        doc_ids, held, size = [], [], 0

        def whole() -> pa.RecordBatch:
            ids = np.concatenate(held)
            row = (part, before, len(ids), doc_ids, [len(x) for x in held], *pack(ids))
            return pa.RecordBatch.from_pylist([dict(zip(BLOCK.names, row, strict=True))], BLOCK)

        for batch in batches:
            own = iter(batch["doc_id"].to_pylist())
            for some in bounded(batch["text"].to_pylist()):
                for ids in _encoder(vocabulary)(some):
                    doc_ids.append(next(own))
                    held.append(np.append(ids, np.uint32(end_id)))
                    size += len(held[-1])
                    if size >= BLOCK_IDS:
                        yield whole()
                        before += size
                        doc_ids, held, size = [], [], 0
        if held:
            yield whole()

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(blocks, from_arrow_schema(BLOCK)).write.option("compression", "none").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) per document; ``start`` counts the ids of all documents before it.

    ``ids`` are packed as little-endian unsigned 32-bit integers.
    """
    blocks = spark.read.parquet(path)

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for b in batch.itertuples():
                ids = unpack(b.ranked, b.control, b.data, b.n_ids).astype("<u4")
                ends = np.cumsum(b.n_tokens)
                starts = ends - b.n_tokens
                yield pd.DataFrame(
                    {
                        "part": b.part,
                        "doc_id": pd.array(b.doc_ids, dtype="Int64"),
                        "inside": b.before + starts,
                        "n_tokens": b.n_tokens,
                        "ids": [ids[s:e].tobytes() for s, e in zip(starts, ends, strict=True)],
                    }
                )

    # One row per writing task, of which there are no more than shuffle partitions.
    earlier = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n")).select("part", F.coalesce(earlier, F.lit(0)).alias("earlier"))
    found = blocks.mapInPandas(documents, "part int, doc_id bigint, inside bigint, n_tokens bigint, ids binary")
    start = (F.col("earlier") + F.col("inside")).alias("start")
    return found.join(F.broadcast(parts), "part").select("doc_id", start, "n_tokens", "ids")


def store_tokens(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write every document's token ids to files and report what the files hold."""
    path = fresh_path(spark, "tokens")
    write_token_files(read_input(spark, input_dir, "documents"), path, vocabulary_file())
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))

