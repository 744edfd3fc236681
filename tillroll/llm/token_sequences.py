"""Cut documents into token sequences of one length, with as few sequences as can be.

Tasks encode their own texts and pack them at once (see ``best_fit``), so no ids travel.
What each task leaves in its emptiest sequences is packed once more across tasks, by
lengths alone, and only the ids of those documents move.
"""

from __future__ import annotations

import json
import os
import re
import uuid
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.best_fit import pack
from tillroll.llm.terms import text_chunks
from tillroll.session import checkpoint_root

#: How byte-level tokenizers cut a text into words.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
LONG_BLANK = re.compile(r"\s{5000}")
#: Sequences of each 16 MB of text that are packed again with those of other tasks, if they have room.
LOOSE = 16


def _encoder(definition: str) -> Callable[[str], np.ndarray]:
    """Encodes a text to the ids that the tokenizer file defines.

    The same merges run several times faster in ``tiktoken``.  Texts with special tokens go to ``tokenizers``
    itself, and so do those with very long blanks, at which the other one gives up.
    """
    plain = tokenizers.Tokenizer.from_str(definition)
    model, added = json.loads(definition)["model"], plain.get_added_tokens_decoder()
    special = re.compile("|".join(re.escape(t.content) for t in added.values()) or r"(?!)")
    # Bytes are written as printable characters: those that are printable as themselves, the others from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    ranks = {bytes(byte[c] for c in token): i for token, i in model["vocab"].items() if i not in added}
    merged = [model["vocab"]["".join(pair if isinstance(pair, list) else pair.split(" "))] for pair in model["merges"]]
    if merged != sorted(merged):
        raise ValueError("the tokenizer's ids don't follow its merges")
    fast = tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})

    def encode(text: str) -> np.ndarray:
        if special.search(text) or len(text) >= 5000 and LONG_BLANK.search(text):
            return np.array(plain.encode(text, add_special_tokens=False).ids, np.int32)
        return np.array(fast.encode_ordinary(text), np.int32)

    return encode


def _cut(sizes: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(document, piece, start, length) of all pieces; only the first of several may be shorter than ``most``."""
    pieces = -(-sizes // most)
    first = sizes - (pieces - 1) * most
    document = np.repeat(np.arange(len(sizes)), pieces)
    piece = np.arange(len(document)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    start = np.where(piece > 0, first[document] + (piece - 1) * most, 0)
    return document, piece, start, np.where(piece > 0, most, first[document])


def packed_sequences(documents: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 0, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """(id, piece, start, length, ids, sequence_id, offset) for every piece of every document.

    A document's ids are those of its text by the byte-level ``tokenizer`` file, then ``end_id``; a null or empty text
    has only that.  Longer ones than ``length`` are cut, all others stay whole.  A sequence holds its pieces from
    offset 0 on without gaps.  Repeated rows are packed each; other columns are ignored.
    """
    spark = documents.sparkSession
    with open(tokenizer, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(definition.value)
        sequences = TaskContext.get().partitionId() << 32
        for table in text_chunks(batches):
            end = np.array([end_id], np.int32)
            ids = [part for text in table["text"] for part in (encode(text.as_py() or ""), end)]
            sizes = np.fromiter(map(len, ids), np.int64, len(ids)).reshape(-1, 2).sum(axis=1)
            document, piece, start, size = _cut(sizes, length)
            bins, offset, fills = pack(size, length)
            loose = np.zeros(len(fills), bool)
            loose[np.argsort(fills)[:LOOSE]] = True
            ends = pa.array(np.concatenate([[0], np.cumsum(size)]), pa.int32())
            yield pa.record_batch({
                "id": table["id"].combine_chunks().take(pa.array(document)), "piece": pa.array(piece, pa.int32()), "start": start, "length": size,
                "ids": pa.ListArray.from_arrays(ends, pa.array(np.concatenate(ids), pa.int32())),
                "sequence_id": sequences + bins, "offset": offset, "loose": (loose & (fills < length))[bins]})
            sequences += len(fills)

    def fill_again(rows: pd.DataFrame) -> pd.DataFrame:
        bins, offset, _ = pack(rows["length"], length)
        group = int(rows["group"].iloc[0])
        return rows[["sequence_id", "offset"]].assign(new_id=-1 - ((group << 32) + bins), new_offset=offset)

    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = documents.schema[id_col].dataType.simpleString()
    folder = f"{checkpoint_root(spark)}/sequences-{uuid.uuid4().hex[:12]}"
    texts.mapInArrow(fill, f"id {id_type}, piece int, start long, length long, ids array<int>, sequence_id long, offset long, loose boolean").write.parquet(folder)
    filled = spark.read.parquet(folder)
    loose = filled.where("loose")
    groups = 1 + loose.count() // 50_000
    again = loose.select("sequence_id", "offset", "length", F.pmod(F.xxhash64("sequence_id"), F.lit(groups)).alias("group")).groupBy("group").applyInPandas(
        fill_again, "sequence_id long, offset long, new_id long, new_offset long")
    moved = loose.join(again, ["sequence_id", "offset"]).withColumns({"sequence_id": F.col("new_id"), "offset": F.col("new_offset")})
    return filled.where("not loose").drop("loose").unionByName(moved.drop("loose", "new_id", "new_offset")).withColumnRenamed("id", id_col)


def document_sequences(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of the corpus lies in its training sequence, with a checksum of its ids."""

    @F.arrow_udf("long")
    def checksum(column: pa.Array) -> pa.Array:
        return pa.array([zlib.crc32(ids.values.to_numpy().astype("<u4").tobytes()) for ids in column], pa.int64())

    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packed_sequences(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer)
    return pieces.select("doc_id", "piece", "start", "length", checksum("ids").alias("ids_crc32"), "sequence_id", "offset")
