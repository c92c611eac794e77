"""Write a corpus as flat files of token ids that training jobs can map into memory.

A folder holds, for each part in ascending document order:

* ``part-NNNNN.tokens``: all ids, little-endian unsigned integers of 16 bits if
  the vocabulary allows, else of 32 bits,
* ``part-NNNNN.offsets``: where each document starts, then the part's length,
  as little-endian unsigned 64-bit counts of ids before it in the whole corpus,
* ``part-NNNNN.docs``: the documents' ids, little-endian signed 64-bit.

The offsets of a part start at its base, the number of ids in all parts before.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wardrobe.llm.encoding import encoded, encoder
from wardrobe.llm.storage import file_system, published_file, read_table
from wardrobe.session import fresh_work_dir, ship_package

PARTS_SCHEMA = "part long, n_docs long, n_tokens long"
TOKEN_SCHEMA = "doc_id long, start long, n_tokens long, ids_crc32 long"
NO_ID = np.iinfo(np.int64).min


def _write_part(folder: str, tokenizer_path: str, end_id: int, words_apart: bool, id_type: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        doc_ids, sizes = [], []
        with published_file(f"{folder}/part-{part:05d}.tokens") as out:
            for batch in batches:
                doc_ids.append(pc.fill_null(batch.column("doc_id"), NO_ID).to_numpy())
                for _, tokens, counts in encoded(batch.column("text"), encoder(tokenizer_path, words_apart)):
                    out.write(np.insert(tokens, np.cumsum(counts), end_id).astype(id_type).tobytes())
                    sizes.append(counts + 1)
        sizes = np.concatenate([np.zeros(0, np.int64), *sizes])
        with published_file(f"{folder}/part-{part:05d}.docs") as out:
            out.write(np.concatenate([np.zeros(0, np.int64), *doc_ids]).astype("<i8").tobytes())
        with published_file(f"{folder}/part-{part:05d}.sizes") as out:
            out.write(sizes.astype("<u8").tobytes())
        yield pa.RecordBatch.from_pydict({"part": [part], "n_docs": [len(sizes)], "n_tokens": [int(sizes.sum())]})

    return write


def _read(path: str, dtype: str) -> np.ndarray:
    """The file's values, mapped into memory where its store is a local disk."""
    store, target = file_system(path)
    if store.get_file_info(target).size == 0:
        return np.zeros(0, dtype)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(target, dtype, "r")
    with store.open_input_file(target) as file:
        return np.frombuffer(file.read_buffer(), dtype)


def _write_offsets(folder: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, base in zip(batch.column("part").to_pylist(), batch.column("base").to_pylist(), strict=True):
                sizes = _read(f"{folder}/part-{part:05d}.sizes", "<u8")
                with published_file(f"{folder}/part-{part:05d}.offsets") as out:
                    out.write((np.concatenate([[0], np.cumsum(sizes)]) + base).astype("<u8").tobytes())
            yield batch

    return write


def write_tokens(
    documents: DataFrame, folder: str, tokenizer_path: str, end_id: int = 2, words_apart: bool = False
) -> DataFrame:
    """Encode every whole text, end it with ``end_id`` and write the files to ``folder``.

    Documents are written in ascending ``doc_id``, null ids first and repeated
    ids in order of their texts. A null or empty text gives the end id alone.
    Set ``words_apart`` for a tokenizer that drops white space and encodes each
    word by itself; every distinct word is then encoded only once. ``tokenizer_path`` names a file of the tokenizers library that every
    worker can read. Returns ``part, base, n_docs, n_tokens, id_bytes`` for each part.
    """
    spark = documents.sparkSession
    ship_package(spark)
    id_bytes = 2 if max(Tokenizer.from_file(tokenizer_path).get_vocab_size(), end_id + 1) <= 1 << 16 else 4
    placed = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    placed = placed.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    written = placed.mapInArrow(_write_part(folder, tokenizer_path, end_id, words_apart, f"<u{id_bytes}"), PARTS_SCHEMA).collect()
    rows, base = [], 0
    for part in sorted(written):  # one row for each file, not for each document
        rows.append((part.part, base, part.n_docs, part.n_tokens, id_bytes))
        base += part.n_tokens
    schema = "part long, base long, n_docs long, n_tokens long, id_bytes int"
    parts = spark.createDataFrame(rows, schema)
    if rows:
        parts = parts.repartition(len(rows), "part")
        parts.mapInArrow(_write_offsets(folder), schema).count()
    return parts


def _read_part(folder: str):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, id_bytes in zip(*(batch.column(n).to_pylist() for n in ("part", "id_bytes")), strict=True):
                name = f"{folder}/part-{part:05d}"
                doc_ids, offsets, tokens = (
                    _read(f"{name}.{kind}", dtype) for kind, dtype in (("docs", "<i8"), ("offsets", "<u8"), ("tokens", f"<u{id_bytes}"))
                )
                for i in range(0, len(doc_ids), 10_000):
                    at = offsets[i : i + 10_001].astype(np.int64)
                    local = at - int(offsets[0])
                    crc = [zlib.crc32(tokens[a:b].astype("<u4").tobytes()) for a, b in zip(local, local[1:], strict=False)]
                    ids = np.array(doc_ids[i : i + 10_000])
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(ids, pa.int64(), mask=ids == NO_ID),
                            pa.array(at[:-1]),
                            pa.array(np.diff(at)),
                            pa.array(crc, pa.int64()),
                        ],
                        names=["doc_id", "start", "n_tokens", "ids_crc32"],
                    )

    return read


def read_token_index(parts: DataFrame, folder: str) -> DataFrame:
    """Per document: where its ids start in the corpus, how many, and their checksum."""
    return parts.select("part", "id_bytes").mapInArrow(_read_part(folder), TOKEN_SCHEMA)


def tokenised_documents(documents: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Write ``documents`` as token files in a new work folder and report what they hold.

    The tokenizer, one that encodes words by themselves, defaults to
    ``word_bpe_49k.json`` in ``TOKENIZER_DIR``.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = fresh_work_dir(documents.sparkSession, "tokens")
    return read_token_index(write_tokens(documents, folder, path, words_apart=True), folder)


def token_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place, length and checksum of every document's token ids, read from the written files."""
    return tokenised_documents(read_table(spark, tables_dir, "documents"))
