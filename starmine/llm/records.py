"""Token ids of documents in sharded binary files, with an index for reads in any order.

File format. A shard ``<name>.tokens`` is a run of records, one for each document:

    length of the data (uint64) | checksum of the length (uint32) | data | checksum of the data (uint32)

all little-endian. Data is the doc_id as int64 (the lowest value stands for null), then the
document's token ids as uint16 (vocabularies up to 65,536) or uint32.
A checksum is the CRC-32 of its bytes, turned right by 15 bits and raised by a constant, so
that a checksum stored within data does not check itself. Beside it, ``<name>.index`` holds the
offset of each record as uint64. A table of shards, ordered by their first document, says which
files belong together; files that a failed attempt left behind are not in it.
"""

from __future__ import annotations

import io
import json
import os
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmine.llm.files import full_uri, open_store
from starmine.llm.texts import byte_values
from starmine.session import Materialiser, new_run_dir

_MASK = 0xA282EAD8
NO_ID = -(2**63)


def masked_checksum(data: bytes) -> int:
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + _MASK) & 0xFFFFFFFF


def frame(data: bytes) -> bytes:
    length = struct.pack("<Q", len(data))
    return length + struct.pack("<I", masked_checksum(length)) + data + struct.pack("<I", masked_checksum(data))


def read_record(file, offset: int) -> bytes:
    """The data of the record at ``offset``; raises ValueError if a checksum is wrong."""
    file.seek(offset)
    head = file.read(12)
    length, check = struct.unpack("<QI", head)
    if masked_checksum(head[:8]) != check:
        raise ValueError(f"damaged record length at {offset}")
    data = file.read(length)
    if masked_checksum(data) != struct.unpack("<I", file.read(4))[0]:
        raise ValueError(f"damaged record at {offset}")
    return data


class WordIds(dict):
    """Token ids by word, as bytes; words seen before are not tokenized again.

    For tokenizers that split at white space and drop it, so that a text's ids are those of
    its words in turn. Pieces of plain Latin words go straight to the tokenizer's model, all
    others through the whole tokenizer. With any other tokenizer texts are encoded whole.

    About ``MOST`` words are kept, some 50 MB, and none of more than ``LONGEST`` characters.
    """

    MOST, LONGEST, BLOCK = 250_000, 64, 10_000
    _PLAIN = regex.compile(r"[!-~À-ÖØ-öø-ÿ]+")
    _PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")

    def __init__(self, path: str, dtype: type):
        from tokenizers import Tokenizer

        self.tokenizer, self.pieces = Tokenizer.from_file(path), {}
        self.by_word = self._splits_as_expected(json.loads(self.tokenizer.to_str()))
        self.bytes_of = [dtype(i).tobytes() for i in range(self.tokenizer.get_vocab_size())]
        # Byte-level models write each byte as a printable character: the printable ones as
        # themselves, the others in turn from 256 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        self.letters = {b: chr(b) for b in printable} | {b: chr(256 + k) for k, b in enumerate(others)}

    @classmethod
    def _splits_as_expected(cls, rules: dict) -> bool:
        """Whether the tokenizer lower-cases, splits by the pattern above and does nothing else to a text."""
        spaces = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
        split = {"type": "Split", "pattern": {"Regex": cls._PIECES.pattern}, "behavior": "Removed", "invert": True}
        letters = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}
        return (
            (rules["normalizer"] or {}).get("normalizers") == [{"type": "NFC"}, spaces, {"type": "Lowercase"}]
            and (rules["pre_tokenizer"] or {}).get("pretokenizers") == [split, letters]
            and all(t["content"].startswith("<|") for t in rules["added_tokens"])
            and not rules["post_processor"] and not rules["truncation"] and not rules["padding"]
        )

    def __missing__(self, word: str) -> bytes:
        if self._PLAIN.fullmatch(word) and "<|" not in word:
            ids = b"".join([self.pieces.get(p) or self._piece(p) for p in self._PIECES.findall(word.lower())])
        else:
            ids = self._whole(word)
        if len(word) <= self.LONGEST:
            self[word] = ids
        return ids

    def _whole(self, text: str) -> bytes:
        return b"".join([self.bytes_of[i] for i in self.tokenizer.encode(text, add_special_tokens=False).ids])

    def _piece(self, piece: str) -> bytes:
        written = piece if piece.isascii() else "".join([self.letters[b] for b in piece.encode()])
        ids = b"".join([self.bytes_of[t.id] for t in self.tokenizer.model.tokenize(written)])
        if len(piece) <= self.LONGEST:
            self.pieces[piece] = ids
        return ids

    def forget(self) -> None:
        self.clear()
        self.pieces.clear()

    def encode(self, text: str) -> bytes:
        if not self.by_word:
            return self._whole(text)
        words, found = text.replace("\n", " ").split(" "), []
        for at in range(0, len(words), self.BLOCK):
            found += map(self.__getitem__, words[at : at + self.BLOCK])
            if len(self) > self.MOST or len(self.pieces) > self.MOST:
                self.forget()
        return b"".join(found)


_encoders: dict[str, WordIds] = {}


def word_encoder(path: str, dtype: type) -> WordIds:
    """The encoder of this Python worker, loaded once; tasks let go of its words when they end."""
    return _encoders.get(path) or _encoders.setdefault(path, WordIds(path, dtype))


def id_type(tokenizer_path: str) -> type:
    from tokenizers import Tokenizer

    return np.uint16 if Tokenizer.from_file(tokenizer_path).get_vocab_size() <= 2**16 else np.uint32


def write_token_files(docs: DataFrame, tokenizer_path: str, end_id: int, root: str) -> DataFrame:
    """Write every text of ``docs`` (doc_id, text) in ascending doc_id order; returns the table of shards.

    ``root`` is a folder or URI that all executors reach. Each task writes one shard under a
    name of its own, so a repeated or lost attempt never touches another's files.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    dtype, root = id_type(tokenizer_path), full_uri(docs.sparkSession, root)
    end = np.array([end_id], dtype=dtype).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_path, dtype)
        store, folder = open_store(root)
        store.create_dir(folder, recursive=True)
        shard, name = TaskContext.get().partitionId(), uuid.uuid4().hex
        offsets, tokens, at = [], 0, 0
        with store.open_output_stream(f"{folder}/{name}.tokens") as out:
            for batch in batches:
                ids = pc.fill_null(batch.column(0).cast(pa.int64()), NO_ID).to_pylist()
                for doc_id, raw in zip(ids, byte_values(batch.column(1)), strict=True):
                    data = encoder.encode(raw.decode()) + end
                    offsets.append(at)
                    at += out.write(frame(struct.pack("<q", doc_id) + data))
                    tokens += len(data) // len(end)
        encoder.forget()
        with store.open_output_stream(f"{folder}/{name}.index") as out:
            out.write(np.array(offsets, dtype="<u8").tobytes())
        if offsets:
            yield pa.RecordBatch.from_arrays(
                [pa.array([shard]), pa.array([f"{root}/{name}"]), pa.array([len(offsets)]), pa.array([tokens])],
                ["shard", "file", "records", "tokens"],
            )

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select("doc_id", "text").repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")
    return ordered.mapInArrow(run, "shard long, file string, records long, tokens long")


def read_token_files(shards: DataFrame, dtype: type) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every record, read from the files of ``shards``.

    ``start`` counts the ids of all records before it. ``ids_crc32`` is the CRC-32 of the
    record's ids as little-endian uint32.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                yield _digests(shard["file"], shard["start"])

    def _digests(name: str, start: int) -> pa.RecordBatch:
        store, path = open_store(name)
        with store.open_input_file(f"{path}.index") as file:
            offsets = np.frombuffer(file.read(), dtype="<u8").tolist()
        ids, sizes, sums = [], [], []
        with store.open_input_file(f"{path}.tokens") as raw, io.BufferedReader(raw, 2**20) as file:
            for offset in offsets:
                data = read_record(file, offset)
                tokens = np.frombuffer(data, dtype=dtype, offset=8)
                ids.append(struct.unpack("<q", data[:8])[0])
                sizes.append(len(tokens))
                sums.append(zlib.crc32(tokens.astype("<u4").tobytes()))
        starts = start + np.cumsum(sizes) - sizes
        doc_ids = pa.array([None if i == NO_ID else i for i in ids], pa.int64())
        columns = [doc_ids, pa.array(starts, pa.int64()), pa.array(sizes, pa.int64()), pa.array(sums, pa.int64())]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])

    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    placed = shards.select("file", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))
    parts = int(shards.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return placed.repartition(parts, "file").mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_files(docs: DataFrame, tokenizer_path: str, end_id: int, root: str | None = None) -> DataFrame:
    """Write the token ids of every text of ``docs`` (doc_id, text) and read them back.

    Documents stand in ascending doc_id order (null first), repeated rows one after the other,
    each followed by ``end_id``; a null or empty text has that id only. Returns what
    ``read_token_files`` finds in the files; no documents give no rows. ``root`` defaults to a
    new folder under the session's shared one.
    """
    spark = docs.sparkSession
    save = Materialiser(spark, "token_shards")
    shards = save(write_token_files(docs, tokenizer_path, end_id, root or new_run_dir(spark, "tokens")))
    return read_token_files(shards, id_type(tokenizer_path))
