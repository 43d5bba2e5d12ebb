"""Token ids of a corpus as binary record files with an offset index.

A record file is a row of frames: the payload's length (8 bytes), the masked CRC-32C of
those 8 bytes, the payload, and its masked CRC-32C, all little-endian. That is the TFRecord
framing, so its readers take the files too. A payload holds one document's ids, 2 or 4 bytes each.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.llm.ragged import spans

FRAME = 16  # bytes of a frame besides the payload
HEADER = 12  # of which stand before the payload
LANE = 256  # bytes that a checksum takes in at once
READ = 64 << 20  # bytes that a reader holds at once, unless one record is longer
BATCH = 32 << 20  # bytes of text that are cut into words at once, unless one text is longer
AT_ONCE = 1_000_000  # characters that the tokenizer gets at once, unless one text is longer
WORDS_KEPT = 1_000_000
CHARS_KEPT = 40_000_000
TOGETHER = 50  # new words that are encoded as one text, which the tokenizer does fastest
SPACE = "\u0120"  # how byte-level vocabularies write the space


def _byte_table() -> np.ndarray:
    """CRC-32C (reflected polynomial 0x82F63B78) of every single byte."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, table >> 1 ^ np.uint32(0x82F63B78), table >> 1)
    return table


BYTE = _byte_table()
PAIR = BYTE[(first := BYTE[np.arange(65536) & 255] ^ np.arange(65536, dtype=np.uint32) >> 8) & 255] ^ first >> 8


def _advance(state: np.ndarray, pairs: Sequence) -> np.ndarray:
    for pair in pairs:
        state = PAIR[(state ^ pair) & 0xFFFF] ^ state >> 16
    return state


#: What LANE zero bytes make of each byte of a state.
SKIP = [_advance(np.arange(256, dtype=np.uint32) << 8 * k, [np.uint32(0)] * (LANE // 2)) for k in range(4)]


def crc32c(payloads: Sequence[bytes]) -> np.ndarray:
    """CRC-32C of each payload. All are cut into lanes, which advance side by side; a
    payload's lanes are then joined. Zeros in front don't change a state of zero, so they fill
    the first lane; the usual start of all ones is put into the first four bytes instead."""
    sizes = np.array([max(4, len(p)) for p in payloads], dtype=np.int64)
    lanes = -(-sizes // LANE)
    ends = np.cumsum(lanes)
    data = np.frombuffer(bytearray().join(part for p, size, n in zip(payloads, sizes.tolist(), lanes.tolist())
                                          for part in (bytes(n * LANE - size), p, bytes(size - len(p)))), dtype=np.uint8)
    data[(ends * LANE - sizes)[:, None] + np.arange(4)] ^= 255
    state = _advance(np.zeros(len(data) // LANE, dtype=np.uint32), np.ascontiguousarray(data.view("<u2").reshape(-1, LANE // 2).T))
    order = np.argsort(-lanes, kind="stable")
    starts, counts, joined = (ends - lanes)[order], -lanes[order], np.zeros(len(lanes), dtype=np.uint32)
    for k in range(int(lanes.max(initial=0))):
        n = np.searchsorted(counts, -k)  # payloads with more than k lanes
        last = joined[:n]
        joined[:n] = SKIP[0][last & 255] ^ SKIP[1][last >> 8 & 255] ^ SKIP[2][last >> 16 & 255] ^ SKIP[3][last >> 24] ^ state[starts[:n] + k]
    out = np.empty_like(joined)
    out[order] = ~joined
    for k, p in enumerate(payloads):
        if len(p) < 4:
            rest = 0xFFFFFFFF
            for b in p:
                rest = int(BYTE[(rest ^ b) & 255]) ^ rest >> 8
            out[k] = rest ^ 0xFFFFFFFF
    return out


def masked(crc: np.ndarray) -> np.ndarray:
    """A stored checksum is rotated and shifted, so that checksums of data holding checksums stay sound."""
    return (crc >> 15 | crc << 17) + np.uint32(0xA282EAD8)


def framed(payloads: Sequence[bytes]) -> bytes:
    lengths = [len(p).to_bytes(8, "little") for p in payloads]
    heads, tails = masked(crc32c(lengths)).astype("<u4"), masked(crc32c(payloads)).astype("<u4")
    return b"".join(part for row in zip(lengths, map(bytes, heads[:, None]), payloads, map(bytes, tails[:, None])) for part in row)


def unframed(data: bytes, offsets: np.ndarray, lengths: np.ndarray, source: str = "records") -> list[bytes]:
    """The payloads of the frames at ``offsets``; a damaged frame is an error."""
    view = memoryview(data)
    payloads, heads, checks = [], [], []
    for at, length in zip(offsets.tolist(), lengths.tolist()):
        heads.append(bytes(view[at:at + 8]))
        payloads.append(bytes(view[at + HEADER:at + HEADER + length]))
        checks.append(bytes(view[at + 8:at + HEADER]) + bytes(view[at + HEADER + length:at + FRAME + length]))
    stored = np.frombuffer(b"".join(checks), dtype="<u4").reshape(-1, 2)
    sound = [int.from_bytes(h, "little") for h in heads] == lengths.tolist() and (stored[:, 0] == masked(crc32c(heads))).all()
    if not (sound and (stored[:, 1] == masked(crc32c(payloads))).all()):
        raise ValueError(f"damaged record in {source}")
    return payloads


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI as tasks and Spark alike see it, and the path in it."""
    path = re.sub(r"^file:/+", "/", path)
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), os.path.abspath(path))


class WordEncoder:
    """Token ids as bytes. Byte-level tokenizers never join text across a single space before
    something else, so texts are cut there and every different word is encoded only once."""

    def __init__(self, definition: str, end_id: int):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.after_space = np.zeros(1 + max(vocabulary.values()), dtype=bool)
        self.after_space[[i for token, i in vocabulary.items() if token[0] == SPACE]] = True
        self.width = 2 if max(len(self.after_space), end_id + 1) <= 1 << 16 else 4
        self.end = end_id.to_bytes(self.width, "little")
        self.forget()

    def forget(self) -> None:
        """Words behind a space, without it, by number; ``bounds`` says where each one's ids begin and end in ``ids``."""
        self.known: dict[str, int] = {}
        self.ids, self.bounds, self.chars = np.empty(0, dtype=f"<u{self.width}"), np.zeros(2, dtype=np.int64), 0

    def encode_texts(self, texts: list[str]) -> list[np.ndarray]:
        """The tokenizer's results take many times the memory of their ids, so it gets few texts at once."""
        part = iter((np.cumsum([len(t) for t in texts]) // AT_ONCE).tolist())
        return [np.array(e.ids, dtype=self.ids.dtype) for _, some in groupby(texts, lambda _: next(part))
                for e in self.tokenizer.encode_batch(list(some), add_special_tokens=False)]

    def numbers(self, words: list[str]) -> np.ndarray:
        """The numbers of different words that don't start with white space."""
        if len(self.known) > WORDS_KEPT or self.chars > CHARS_KEPT:
            self.forget()
        found = np.array([-1 if k is None else k for k in map(self.known.get, words)], dtype=np.int64)
        unknown = np.flatnonzero(found < 0)
        if len(unknown):
            new = [words[k] for k in unknown.tolist()]
            ids = np.concatenate(self.encode_texts([" " + " ".join(new[k:k + TOGETHER]) for k in range(0, len(new), TOGETHER)]))
            found[unknown] = len(self.known) + np.arange(len(new))
            self.bounds = np.concatenate([self.bounds[:len(self.known)], len(self.ids) + np.flatnonzero(self.after_space[ids]), [len(self.ids) + len(ids)]])
            self.known.update(zip(new, found[unknown].tolist()))
            self.ids, self.chars = np.concatenate([self.ids, ids]), self.chars + sum(map(len, new))
        return found

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text and the end id. A null text is empty."""
        rows = pc.split_pattern(texts.cast(pa.large_string()).fill_null(""), " ")
        edges, coded = rows.offsets.to_numpy(), rows.flatten().dictionary_encode()
        which, start = coded.indices.to_numpy(), pc.utf8_slice_codeunits(coded.dictionary, 0, 1)
        # Texts with other white space behind a space are encoded as a whole.
        odd = pc.or_(pc.equal(start, ""), pc.utf8_is_space(start)).to_numpy(zero_copy_only=False)
        number = np.zeros(len(odd), dtype=np.int64)
        number[~odd] = self.numbers(coded.dictionary.filter(pa.array(~odd)).to_pylist())
        starts, sizes = self.bounds[number], self.bounds[number + 1] - self.bounds[number]
        uncut = odd[which]
        uncut[edges[:-1]] = False  # the first word of a text has no space before it
        whole = set((np.searchsorted(edges, np.flatnonzero(uncut), side="right") - 1).tolist())
        firsts = [texts[k].as_py() if k in whole else word for k, word in enumerate(pc.list_element(rows, 0).to_pylist())]
        out = []
        for k, (first, a, b) in enumerate(zip(self.encode_texts(firsts), (edges[:-1] + 1).tolist(), edges[1:].tolist())):
            rest = which[a:b] if k not in whole else which[:0]
            out.append(first.tobytes() + self.ids[spans(starts[rest], sizes[rest])].tobytes() + self.end)
        return out


def by_bytes(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Cuts an array of texts into slices (start, length) of about BATCH bytes."""
    total = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(total, (total[first - 1] if first else 0) + BATCH, side="right")))
        yield first, last - first
        first = last


def write_token_records(docs: DataFrame, path: str, definition: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every document, write record files in the order of the ids below ``path``, and
    return the index, stored as the Parquet table ``path``/index: the id (under its own name),
    ``part`` (files in order), ``file``, ``offset`` of the frame, ``length`` of the payload in
    bytes, ``width`` of an id in bytes and ``start``, the number of ids before it in its file.

    ``definition`` is the JSON text of a byte-level tokenizer without prefix space. The ids are
    those of its own encoder, followed by ``end_id``. A null text counts as empty, a null id
    sorts first, repeated ids stay beside each other in any order. Other columns are ignored.

    Every task attempt writes a file of its own. The index names only files of attempts that
    succeeded, so a lost executor or a repeated task leaves no wrong record.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast({"definition": definition})
    id_type = docs.schema[id_col].dataType
    ranged = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"), F.rand(11).alias("tie"))
    ranged = ranged.repartitionByRange("id", "tie").sortWithinPartitions("id", "tie").select("id", "text")
    folder = f"{path}/records"
    schema = T.StructType([T.StructField("id", id_type)]).add("part", "integer").add("file", "string").add("offset", "long").add("length", "long").add("width", "integer").add("start", "long")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here = shared.value
        if here.get("end_id") != end_id:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
            here |= {"end_id": end_id, "encoder": WordEncoder(here["definition"], end_id)}
        encoder, part = here["encoder"], TaskContext.get().partitionId()
        system, root = file_system(folder)
        system.create_dir(root, recursive=True)
        name = f"{part:06d}-{uuid.uuid4().hex[:12]}.tfrecord"
        offset = start = 0
        with system.open_output_stream(f"{root}/{name}") as out:
            for batch in batches:
                for at, size in by_bytes(batch.column("text")):
                    rows = batch.slice(at, size)
                    payloads = encoder.encode(rows.column("text"))
                    out.write(framed(payloads))
                    lengths = np.array([len(p) for p in payloads], dtype=np.int64)
                    ends = np.cumsum(lengths)
                    before = ends - lengths
                    yield pa.RecordBatch.from_arrays([
                        rows.column("id"), pa.array([part] * len(payloads), pa.int32()), pa.array([f"{folder}/{name}"] * len(payloads)),
                        pa.array(offset + before + FRAME * np.arange(len(payloads))), pa.array(lengths),
                        pa.array([encoder.width] * len(payloads), pa.int32()), pa.array(start + before // encoder.width)], schema.names)
                    offset, start = offset + int(ends[-1]) + FRAME * len(payloads), start + int(ends[-1]) // encoder.width

    index = ranged.mapInArrow(write, schema).withColumnRenamed("id", id_col)
    index.write.parquet(f"{path}/index")
    return spark.read.parquet(f"{path}/index")


def read_token_records(index: DataFrame, summary=None, columns: str = "ids array<long>") -> DataFrame:
    """The rows of an index with their ids, read from the record files and checked.

    The index can be filtered, sorted or shuffled first: only the frames it lists are read,
    neighbouring ones together. ``summary``, a function of a document's ids (a NumPy array)
    that returns a tuple, makes other ``columns`` of them within the task.
    """
    summary = summary or (lambda ids: (ids.tolist(),))
    schema = T.StructType([*index.schema.fields, *T.StructType.fromDDL(columns).fields])
    made = T.StructType.fromDDL(columns)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        types = to_arrow_schema(made)
        for batch in batches:
            files, widths = batch.column("file").to_pylist(), batch.column("width").to_pylist()
            offsets, lengths = batch.column("offset").to_numpy(), batch.column("length").to_numpy()
            first = 0
            while first < len(files):
                last = first + 1
                while (last < len(files) and files[last] == files[first] and offsets[last] == offsets[last - 1] + lengths[last - 1] + FRAME
                       and offsets[last] + lengths[last] - offsets[first] < READ):
                    last += 1
                system, path = file_system(files[first])
                with system.open_input_file(path) as source:
                    data = source.read_at(int(offsets[last - 1] + lengths[last - 1] + FRAME - offsets[first]), int(offsets[first]))
                payloads = unframed(data, offsets[first:last] - offsets[first], lengths[first:last], files[first])
                rows = [summary(np.frombuffer(p, dtype=f"<u{width}")) for p, width in zip(payloads, widths[first:last])]
                yield pa.RecordBatch.from_arrays(batch.slice(first, last - first).columns + [pa.array(c, f.type) for c, f in zip(zip(*rows), types)], schema.names)
                first = last

    return index.mapInArrow(read, schema)


def with_global_start(records: DataFrame) -> DataFrame:
    """``start`` counted over all files. Only one row for each file meets in one task."""
    totals = records.groupBy("part").agg(F.max(F.col("start") + F.floor(F.col("length") / F.col("width"))).alias("ids"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("part", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("ids_before"))
    return records.join(offsets, "part").withColumn("start", F.col("start") + F.col("ids_before")).drop("ids_before")
