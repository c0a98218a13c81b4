"""Token ids as Parquet files, in order of doc_id.

Each file has one row per document: ``tokens`` is a list column with
dictionary-encoded values in pages and row groups of set size, ``n_tokens``
and ``offset`` say where the document lies in its file.  Files carry page
indexes, so a reader can fetch the lengths alone, or the tokens of a few
documents, without reading the rest.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fencewatch.llm.text import read_documents, rows, texts, word_blocks
from fencewatch.sources.tables import run_folder

END_ID = 2
ROW_GROUP_BYTES = 32 << 20
PAGE_BYTES = 256 << 10


# The rules that let a text be encoded word by word: white space is dropped, and
# letters, single digits and everything else are cut apart.
WORD_RULES = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": "\\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {"Regex": "'s|'t|'re|'ve|'m|'ll|'d|[\\p{L}]+|[\\p{N}]|[^\\s\\p{L}\\p{N}]+"},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False},
        ],
    },
}
# ASCII and the Latin letters that are one character in composed form, lower case and upper case alike.
_PLAIN = re.compile("[\x00-\x7fÀ-ÖØ-öø-įı-ſ]*")
_PARTS = re.compile(r"[^\W\d_]+|[\W\d_]+")
# The UTF-8 bytes of all characters below U+0300, the first that combines with letters.
_UNCOMBINED = bytes(range(0xCC))
# The characters that stand for bytes in a byte-level vocabulary: printable
# Latin-1 characters for themselves, the others in order from U+0100 on.
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_BYTE_CHARS = {byte: 256 + i for i, byte in enumerate(b for b in range(256) if b not in _PRINTABLE)}


class TextEncoder:
    """Token ids of texts, always those that the tokenizer gives for the whole text.

    Under ``WORD_RULES`` the ids of a text are those of its words in a row, so
    each distinct word is encoded once.  The ids of a word of plain Latin
    letters, digits and signs are in turn those of its parts.  Any other word
    goes to the tokenizer as it is, and so does any text when the tokenizer has
    other rules.  The memory of known words is emptied when it reaches
    ``max_words``, which changes nothing but speed.
    """

    def __init__(self, path: str, max_words: int = 350_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        with open(path, encoding="utf-8") as file:
            rules = json.load(file)
        special = all("<|" in token["content"] and not token["normalized"] for token in rules["added_tokens"])
        self.by_word = special and all(rules[name] == rule for name, rule in WORD_RULES.items())
        self.max_words = max_words
        self.known: dict[bytes, bytes] = {}

    def _encode_whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _encode_part(self, part: str) -> bytes:
        if not part.isalpha():
            return self._encode_whole(part)
        if not part.isascii():
            part = part.encode().decode("latin-1").translate(_BYTE_CHARS)
        return array("I", [token.id for token in self.model.tokenize(part)]).tobytes()

    def _encode_word(self, word: bytes) -> bytes:
        text = word.decode(errors="replace")
        if b"'" in word or b"<|" in word or not (word.isascii() or _PLAIN.fullmatch(text)):
            return self._encode_whole(text)
        text = text.lower()
        if text.isalpha():
            return self._encode_part(text)
        out = []
        for part in _PARTS.findall(text):
            key = part.encode()
            if key not in self.known:
                self.known[key] = self._encode_part(part)
            out.append(self.known[key])
        return b"".join(out)

    def encode(self, raw: bytes) -> bytes:
        """The ids of a text as 32-bit integers."""
        if not self.by_word:
            return self._encode_whole(raw.decode(errors="replace"))
        ids, known = [], self.known
        # Lower-casing first saves words, but can change how letters combine and make special tokens.
        keep_case = b"<|" in raw or not raw.isascii() and raw.translate(None, _UNCOMBINED)
        for words in word_blocks(raw if keep_case else raw.lower()):
            distinct = set(words)
            if len(known) + len(distinct) > self.max_words:
                known.clear()
            for word in distinct.difference(known):
                known[word] = self._encode_word(word)
            ids += map(known.__getitem__, words)
        return b"".join(ids)


_ENCODERS: dict[str, TextEncoder] = {}


def _encoder(path: str) -> TextEncoder:
    """One encoder per Python worker, so that later tasks find the words known."""
    if path not in _ENCODERS:
        _ENCODERS[path] = TextEncoder(path)
    return _ENCODERS[path]


def write_tokens(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = END_ID) -> None:
    """Write the token ids of every whole text, each followed by ``end_id``, in order of doc_id.

    A NULL or empty text has the end id alone.  Repeated rows are written each;
    rows without doc_id are left out.  The tokenizer file must be readable at
    the same path on every executor.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end, offset = _encoder(tokenizer_file), np.array([end_id], "<u4").tobytes(), 0
        for batch in batches:
            ids = [encoder.encode(text or b"") + end for (text,) in rows([batch], "text")]
            lengths = np.array([len(x) // 4 for x in ids], np.int64)
            ends = np.cumsum(lengths)
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id"),
                    "offset": offset + ends - lengths,
                    "n_tokens": lengths,
                    "tokens": pa.ListArray.from_arrays(
                        pa.array(np.concatenate([[0], ends]).astype(np.int32)),
                        pa.array(np.frombuffer(b"".join(ids), "<i4")),
                    ),
                }
            )
            offset += int(lengths.sum())

    (
        texts(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(run, "doc_id long, offset long, n_tokens long, tokens array<int>")
        .withColumn("file_no", F.spark_partition_id())
        .write.option("compression", "zstd")
        .option("parquet.block.size", ROW_GROUP_BYTES)
        .option("parquet.page.size", PAGE_BYTES)
        .option("parquet.enable.dictionary", "true")
        .option("parquet.writer.version", "v2")
        .parquet(folder)
    )


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, tokens) of written token files; start counts the ids of all documents before.

    The starts come from the length columns alone, summed per file.  The list
    of files is as long as the writer had partitions.
    """
    stored = spark.read.schema(
        "doc_id long, offset long, n_tokens long, tokens array<int>, file_no int"
    ).parquet(folder)
    files = stored.groupBy("file_no").agg(F.sum("n_tokens").alias("size"))
    before = F.sum("size").over(Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1))
    starts = files.select("file_no", F.coalesce(before, F.lit(0)).alias("file_start"))
    return stored.join(F.broadcast(starts), "file_no").select(
        "doc_id", (F.col("file_start") + F.col("offset")).alias("start"), "n_tokens", "tokens"
    )


def token_checksums(tokens: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32): CRC-32 of each row's ids as little-endian unsigned 32-bit integers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("tokens")
            ids, ends = lists.values.to_numpy().astype("<u4", copy=False), lists.offsets.to_numpy()
            sums = [zlib.crc32(ids[start:end]) for start, end in zip(ends[:-1], ends[1:])]
            yield pa.record_batch(
                {name: batch.column(name) for name in ("doc_id", "start", "n_tokens")}
                | {"ids_crc32": pa.array(sums, pa.int64())}
            )

    return tokens.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encode_documents(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Write the tokens of all documents and read back start, length and checksum of each."""
    folder = run_folder(docs.sparkSession, "tokens")
    write_tokens(docs, folder, tokenizer_file or default_tokenizer())
    return token_checksums(read_tokens(docs.sparkSession, folder))


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Start, length and checksum of every document in the token files of the stored documents."""
    return encode_documents(read_documents(spark, root))
