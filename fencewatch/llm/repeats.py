"""Removal of long strings that occur more than once, by a depth-limited radix sort of suffixes.

Sorting all suffixes by their first ``length`` bytes would put equal strings
of that length side by side, and nothing beyond that depth matters.  The sort
goes digit by digit from the front and drops every suffix that is alone in its
group, so most are never moved:

1. The leading digit of a suffix is the smallest hash among the half-length
   strings that its first ``length`` bytes hold.  Equal strings have equal
   leading digits, and neighbouring suffixes mostly share theirs, so a whole
   stretch of suffixes travels as one entry, without its text.
2. Stretches alone with their digit are done: nothing in them repeats.
   Stretches whose whole text occurs again are done too: everything does.
3. The text of the others is sent to the task of their leading digit, which
   sorts the suffixes by further digits of ``length / 4`` bytes.  Groups that
   are left after the last digit are exactly the repeated strings.
4. A line that many documents hold between different neighbours gives one
   digit too many texts for a task.  Suffixes with such a digit are spread by
   the hash of their first ``length`` bytes and counted, without their text.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fencewatch.llm.packing import distinct, few_rows_at_once, pack, pack_sorted, shard_of, unpack, unpack_sorted
from fencewatch.llm.text import read_documents, rows, texts
from fencewatch.sources.tables import run_folder, write_version

LENGTH = 200
DIGITS = 4
SORT_SHARDS = 16  # for each shard of entries, as their texts are far larger
MANY_VARIANTS = 4096  # different stretches with one leading digit that a task still sorts
CHUNK_BYTES = 4 << 20
SHARD_BYTES = 16 << 20  # text whose entries one task judges together
BLOCK = 1 << 17
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTES = np.random.default_rng(0).integers(0, 2**64, 256, np.uint64)
_LOW = np.uint64((1 << 20) - 1)
_powers: dict[np.uint64, np.ndarray] = {}


def _power(base: np.uint64, n: int) -> np.ndarray:
    if len(_powers.get(base, ())) < n:
        steps = np.full(max(n, 2 * BLOCK), base)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base][:n]


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


class Hashes:
    """Hashes of any substrings of a text from running sums."""

    def __init__(self, text: np.ndarray):
        self.sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(_BYTES[text] * _power(_BASE, len(text)), out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mix((self.sums[end] - self.sums[start]) * _power(_INVERSE, len(self.sums))[start] + end.astype(np.uint64) - start.astype(np.uint64))

    def all(self, size: int) -> np.ndarray:
        n = max(len(self.sums) - size, 0)
        return _mix((self.sums[size:] - self.sums[:n]) * _power(_INVERSE, n))


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbours."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


class Stretches:
    """Stretches of neighbouring suffixes that share their leading digit; suffixes shorter than ``length`` are left out."""

    def __init__(self, text: np.ndarray, sizes: np.ndarray, length: int):
        self.length = length
        half, found = length // 2, []
        whole = np.zeros(len(text) + 1, np.int8)
        ends = np.cumsum(sizes)
        np.add.at(whole, (ends - sizes)[sizes >= length], 1)
        np.add.at(whole, (ends - length + 1)[sizes >= length], -1)
        whole = np.cumsum(whole, dtype=np.int8)[:-1] > 0
        for at in range(0, len(text) - length + 1, BLOCK):
            block = text[at : at + BLOCK + length - 1]
            hashes = Hashes(block)
            pieces = hashes.all(half)
            place = _smallest((pieces & ~_LOW) | np.arange(len(pieces), dtype=np.uint64), length - half + 1) & _LOW
            place = np.where(whole[at : at + len(place)], place.astype(np.int64), -1)
            first = np.flatnonzero(np.diff(place, prepend=-2))
            last = np.append(first[1:], len(place)) - 1
            kept = place[first] >= 0
            first, last = first[kept], last[kept]
            # The smallest hashes lie close together; mixed again, they spread evenly over the shards.
            found.append((first + at, last + at, _mix(pieces[place[first]]), hashes.of(first, last + length)))
        self.first, self.last, self.digit, self.content = (
            np.concatenate(x) if found else np.zeros(0, kind)
            for x, kind in zip(zip(*found) if found else [()] * 4, (np.int64, np.int64, np.uint64, np.uint64))
        )
        # Equal stretches of this chunk are one entry.
        order = np.lexsort((self.content, self.digit))
        same = (np.diff(self.digit[order]) == 0) & (np.diff(self.content[order]) == 0)
        self.heads = np.flatnonzero(np.concatenate([[True], ~same]))[: len(order)]
        self.entry = np.empty(len(order), np.int64)
        self.entry[order] = np.cumsum(np.concatenate([[1], ~same]))[: len(order)] - 1
        self.one = order[self.heads]
        self.copies = np.diff(np.append(self.heads, len(order)))


def _pack_chunk(number: int, ids: list[int], parts: list[bytes]) -> pa.RecordBatch:
    values = {
        "doc_ids": np.array(ids, np.int64).tobytes(),
        "sizes": np.array([len(x) for x in parts], np.int64).tobytes(),
        "text": b"".join(parts),
    }
    return pa.record_batch({"chunk": [number]} | {name: pa.array([raw], pa.binary()) for name, raw in values.items()})


def _chunks(chunk_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, ids, parts, size = TaskContext.get().partitionId() << 32, [], [], 0
        for doc_id, text in rows(batches, "doc_id", "text"):
            ids.append(doc_id)
            parts.append(text or b"")
            size += len(parts[-1])
            if size >= chunk_bytes:
                yield _pack_chunk(number, ids, parts)
                number, ids, parts, size = number + 1, [], [], 0
        if ids:
            yield _pack_chunk(number, ids, parts)

    return run


def _open(row: dict, length: int) -> tuple[np.ndarray, np.ndarray, Stretches]:
    text, sizes = np.frombuffer(row["text"], np.uint8), np.frombuffer(row["sizes"], np.int64)
    return text, sizes, Stretches(text, sizes, length)


def _ask(length: int, shards: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, sizes, text in rows(batches, "chunk", "sizes", "text"):
            _, _, own = _open({"text": text, "sizes": sizes}, length)
            digit, content, copies = own.digit[own.one], own.content[own.one], np.minimum(own.copies, 2).astype(np.uint8)
            shard = shard_of(digit, shards)
            cuts = np.concatenate([[0], np.flatnonzero(np.diff(shard)) + 1, [len(shard)]]) if len(shard) else [0]
            parts = list(zip(cuts[:-1], cuts[1:]))
            yield pa.record_batch(
                {
                    "chunk": pa.array([chunk] * len(parts), pa.int64()),
                    "shard": pa.array([int(shard[a]) for a, _ in parts], pa.int32()),
                    "digits": pa.array([pack_sorted(digit[a:b]) for a, b in parts], pa.binary()),
                    "contents": pa.array([pack(content[a:b]) for a, b in parts], pa.binary()),
                    "copies": pa.array([copies[a:b].tobytes() for a, b in parts], pa.binary()),
                }
            )

    return run


REPEATED, SEND, SPREAD = 1, 2, 4


def _judge(many_variants: int):
    """For each entry, whether its whole text repeats and whether its text must be sent on or its suffixes spread."""

    def run(asked: pa.Table) -> pa.Table:
        digits = [unpack_sorted(raw) for raw in asked["digits"].to_pylist()]
        sizes = [len(x) for x in digits]
        digit, content = np.concatenate(digits), np.concatenate([unpack(raw) for raw in asked["contents"].to_pylist()])
        copies = np.concatenate([np.frombuffer(raw, np.uint8) for raw in asked["copies"].to_pylist()]).astype(np.int64)
        order = np.lexsort((content, digit))
        digit, content = digit[order], content[order]
        new_digit = np.diff(digit, prepend=~digit[:1]) != 0
        new_text = new_digit | (np.diff(content, prepend=~content[:1]) != 0)
        heads = np.flatnonzero(new_text)
        total = np.add.reduceat(copies[order], heads)[np.cumsum(new_text) - 1]
        variants = np.add.reduceat(new_text.astype(np.int64), np.flatnonzero(new_digit))[np.cumsum(new_digit) - 1]
        verdict = np.empty(len(order), np.uint8)
        verdict[order] = REPEATED * (total > 1) + np.where(variants > many_variants, SPREAD, SEND) * (new_text & (variants > 1))
        verdicts = np.split(verdict, np.cumsum(sizes)[:-1])
        return pa.table(
            {"chunk": asked["chunk"], "shard": asked["shard"], "verdicts": pa.array([x.tobytes() for x in verdicts], pa.binary())}
        )

    return run


def _verdicts(answers: pa.Table) -> np.ndarray:
    parts = sorted((shard, raw) for shard, raw in zip(answers["shard"].to_pylist(), answers["verdicts"].to_pylist()) if shard >= 0)
    return np.frombuffer(b"".join(raw for _, raw in parts), np.uint8)


def _spread(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """first, first + 1, ... for ``count`` numbers from each first."""
    return np.arange(count.sum()) + np.repeat(first - np.cumsum(count) + count, count)


def _spread_suffixes(text: np.ndarray, own: Stretches, verdict: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the suffixes to spread start, and the hash of the first ``length`` bytes of each."""
    stretch = own.one[np.flatnonzero(verdict & SPREAD)]
    if not len(stretch):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    first, count = own.first[stretch], own.last[stretch] - own.first[stretch] + 1
    size = count + own.length - 1
    place = _spread(np.cumsum(size) - size, count)
    return _spread(first, count), Hashes(text[_spread(first, size)]).of(place, place + own.length)


def _count_suffixes(sent: pa.Table) -> pa.Table:
    """For each hash of a chunk, whether it occurs more than once in all."""
    hashes = [unpack_sorted(raw) for raw in sent["digits"].to_pylist()]
    copies = np.concatenate([np.frombuffer(raw, np.uint8) for raw in sent["sizes"].to_pylist()]).astype(np.int64)
    place = distinct(np.concatenate(hashes))[1]
    repeated = (np.bincount(place, copies)[place] > 1).astype(np.uint8)
    parts = np.split(repeated, np.cumsum([len(x) for x in hashes])[:-1])
    return pa.table({"chunk": sent["chunk"], "shard": sent["shard"], "verdicts": pa.array([x.tobytes() for x in parts], pa.binary())})


def _send(length: int, shards: int):
    def run(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        row = chunk.to_pylist()[0]
        text, _, own = _open(row, length)
        verdict = _verdicts(answers)
        entries = np.flatnonzero(verdict & SEND)
        stretch = own.one[entries]
        shard, size = shard_of(own.digit[stretch], shards), own.last[stretch] - own.first[stretch] + length
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(shard)) + 1, [len(shard)]]) if len(shard) else [0]
        parts = list(zip(cuts[:-1], cuts[1:]))
        texts_sent = pa.table(
            {
                "chunk": pa.array([row["chunk"]] * len(parts), pa.int64()),
                "shard": pa.array([int(shard[a]) for a, _ in parts], pa.int32()),
                "entries": pa.array([pack_sorted(entries[a:b].astype(np.uint64)) for a, b in parts], pa.binary()),
                "digits": pa.array([pack_sorted(own.digit[stretch[a:b]]) for a, b in parts], pa.binary()),
                "sizes": pa.array([pack(size[a:b]) for a, b in parts], pa.binary()),
                "texts": pa.array([text[_spread(own.first[stretch[a:b]], size[a:b])].tobytes() for a, b in parts], pa.binary()),
            }
        )
        hashes, place = distinct(_spread_suffixes(text, own, verdict)[1])
        if not len(hashes):
            return texts_sent
        copies, shard = np.minimum(np.bincount(place), 2).astype(np.uint8), shard_of(hashes, shards)
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(shard)) + 1, [len(shard)]])
        parts = list(zip(cuts[:-1], cuts[1:]))
        hashes_sent = {
            "chunk": [row["chunk"]] * len(parts),
            "shard": [-2 - int(shard[a]) for a, _ in parts],
            "entries": [b""] * len(parts),
            "digits": [pack_sorted(hashes[a:b]) for a, b in parts],
            "sizes": [copies[a:b].tobytes() for a, b in parts],
            "texts": [b""] * len(parts),
        }
        return pa.concat_tables([texts_sent, pa.table(hashes_sent, schema=texts_sent.schema)])

    return run


def repeated_suffixes(text: np.ndarray, start: np.ndarray, group: np.ndarray, length: int, digits: int = DIGITS) -> np.ndarray:
    """Which of the suffixes at ``start`` share their first ``length`` bytes with another of the same group.

    Sorts by one digit after the other and goes on with groups of two or more.
    """
    hashes, alive = Hashes(text), np.arange(len(start), dtype=np.int32)
    cuts = [length * i // digits for i in range(digits + 1)]
    for a, b in zip(cuts[:-1], cuts[1:]):
        if not len(alive):
            break
        digit = hashes.of(start[alive] + a, start[alive] + b)
        order = np.lexsort((digit, group[alive]))
        alive, digit = alive[order], digit[order]
        new = np.concatenate([[True], (np.diff(digit) != 0) | (np.diff(group[alive]) != 0), [True]])
        several = ~(new[:-1] & new[1:])
        group = group.copy()
        group[alive] = np.cumsum(new[:-1])
        alive = alive[several]
    return np.sort(alive)


def _sort(length: int):
    def run(sent: pa.Table) -> pa.Table:
        if sent["shard"][0].as_py() < 0:
            return _count_suffixes(sent)
        sizes = [unpack(raw).astype(np.int64) for raw in sent["sizes"].to_pylist()]
        digit = np.concatenate([unpack_sorted(raw) for raw in sent["digits"].to_pylist()])
        entry = np.concatenate([unpack_sorted(raw) for raw in sent["entries"].to_pylist()]).astype(np.int64)
        owner = np.repeat(np.arange(len(sizes)), [len(x) for x in sizes])
        size = np.concatenate(sizes)
        begin, count = np.cumsum(size) - size, size - length + 1
        # One value holds less than 2 GB, so places in the texts fit 32 bits.
        start = _spread(begin, count).astype(np.int32)
        stretch = np.repeat(np.arange(len(size), dtype=np.int32), count)
        alive = repeated_suffixes(
            np.frombuffer(b"".join(sent["texts"].to_pylist()), np.uint8), start, distinct(digit)[1].astype(np.int32)[stretch], length
        )
        owners, cuts = np.unique(owner[stretch[alive]], return_index=True)
        cuts = np.append(cuts, len(alive))
        chunk = sent["chunk"].to_numpy()
        found = [alive[a:b] for a, b in zip(cuts[:-1], cuts[1:])]
        return pa.table(
            {
                "chunk": pa.array(chunk[owners], pa.int64()),
                "shard": pa.array([-1] * len(found), pa.int32()),
                "verdicts": pa.array(
                    [pack(entry[stretch[x]]) + pack(start[x] - begin[stretch[x]]) for x in found], pa.binary()
                ),
            }
        )

    return run


def _remove(length: int):
    def run(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        row = chunk.to_pylist()[0]
        text, sizes, own = _open(row, length)
        verdict = _verdicts(answers)
        whole = np.flatnonzero(verdict[own.entry] & REPEATED) if len(verdict) else np.zeros(0, np.int64)
        change = np.zeros(len(text) + 1, np.int32)
        np.add.at(change, own.first[whole], 1)
        np.add.at(change, own.last[whole] + length, -1)
        for shard, raw in zip(answers["shard"].to_pylist(), answers["verdicts"].to_pylist()):
            if shard == -1:
                entry, offset = unpack(raw[: len(raw) // 2]).astype(np.int64), unpack(raw[len(raw) // 2 :]).astype(np.int64)
                start = own.first[own.one[entry]] + offset
                np.add.at(change, start, 1)
                np.add.at(change, start + length, -1)
        start, hashes = _spread_suffixes(text, own, verdict)
        if len(start):
            counted = sorted((-shard, raw) for shard, raw in zip(answers["shard"].to_pylist(), answers["verdicts"].to_pylist()) if shard < -1)
            repeated = np.frombuffer(b"".join(raw for _, raw in counted), np.uint8)
            start = start[repeated[distinct(hashes)[1]] > 0]
            np.add.at(change, start, 1)
            np.add.at(change, start + length, -1)
        gone = np.cumsum(change[:-1], dtype=np.int32) > 0
        ends = np.cumsum(sizes)
        begins = ends - sizes
        opens = gone & ~np.concatenate([[False], gone[:-1]])[: len(gone)]
        opens[begins[sizes > 0]] = gone[begins[sizes > 0]]
        removed, spans = (np.concatenate([[0], np.cumsum(x, dtype=np.int32)]) for x in (gone, opens))
        return pa.table(
            {
                "doc_id": np.frombuffer(row["doc_ids"], np.int64),
                "kept": pa.array([text[a:b][~gone[a:b]].tobytes() for a, b in zip(begins, ends)], pa.binary()),
                "n_bytes": sizes,
                "n_removed": (removed[ends] - removed[begins]).astype(np.int64),
                "n_spans": (spans[ends] - spans[begins]).astype(np.int64),
            }
        )

    return run


def shard_count(chunks: int, chunk_bytes: int, at_least: int) -> int:
    """Shards for so many chunks of text, so that a shard needs no more memory when the input grows."""
    return max(at_least, -(-chunks * chunk_bytes // SHARD_BYTES))


def remove_repeats(
    docs: DataFrame, length: int = LENGTH, chunk_bytes: int = CHUNK_BYTES, many_variants: int = MANY_VARIANTS
) -> DataFrame:
    """(doc_id, kept, n_bytes, n_removed, n_spans): texts without the strings of ``length`` bytes that occur twice.

    A byte goes if any string of ``length`` bytes around it also starts
    somewhere else, in another document or the same one; every occurrence goes.
    ``kept`` holds the remaining UTF-8 bytes, which may cut a character.  Texts
    that are NULL, empty or shorter than ``length`` stay.  Repeated rows of a
    document are copies of each other.
    """
    spark = docs.sparkSession
    table = f"document_chunks_{uuid.uuid4().hex}"
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (
        texts(docs).mapInArrow(_chunks(chunk_bytes), "chunk long, doc_ids binary, sizes binary, text binary")
        .write.bucketBy(partitions, "chunk").option("path", run_folder(spark, "document_chunks")).option("compression", "zstd")
        .saveAsTable(table)
    )
    answer = "chunk long, shard int, verdicts binary"
    try:
        with few_rows_at_once(spark):
            chunks = spark.table(table)
            by_chunk = chunks.groupBy("chunk")
            shards = shard_count(chunks.count(), chunk_bytes, partitions)
            asked = chunks.mapInArrow(_ask(length, shards), "chunk long, shard int, digits binary, contents binary, copies binary")
            judged = write_version(asked.groupBy("shard").applyInArrow(_judge(many_variants), answer), run_folder(spark, "stretch_verdicts"))
            sent = by_chunk.cogroup(judged.groupBy("chunk")).applyInArrow(
                _send(length, shards * SORT_SHARDS), "chunk long, shard int, entries binary, digits binary, sizes binary, texts binary"
            )
            found = write_version(sent.groupBy("shard").applyInArrow(_sort(length), answer), run_folder(spark, "repeated_suffixes"))
            return write_version(
                by_chunk.cogroup(judged.unionByName(found).groupBy("chunk")).applyInArrow(
                    _remove(length), "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long"
                ),
                run_folder(spark, "texts_without_repeats"),
            )
    finally:
        spark.sql(f"DROP TABLE {table}")


def repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """What removing all repeated 200-byte strings takes from every document, and a digest of the rest."""
    return remove_repeats(read_documents(spark, root)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
