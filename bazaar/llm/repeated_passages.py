"""Removal of passages that an earlier document already has, by relative Lempel-Ziv parsing.

Anchors are word sequences chosen by their hash alone, such that every passage of
``window`` words holds one, and equal passages hold the same. The earliest document with
an anchor gives the reference block for it. Every other document's stretch around that
anchor is parsed against the block: a factor starts where the block has the next window
of words and goes on, word by word in both, as far as they agree. What lies between
factors is not in the block; those windows are looked up among all other documents'
remainders before they count as new.

A document is its id and its text, so rows that repeat an id with another text are
judged apart.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.llm.storage import stored, use_small_batches
from bazaar.llm.words import sequence_hashes, sliding_min, word_hashes


def _anchored(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window of one document, the hash of its anchor and of the window."""
    anchor = window // 2
    anchors = sliding_min(sequence_hashes(words, anchor), window - anchor + 1)
    return anchors, sequence_hashes(words, window)


def _runs(anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the runs of windows that share an anchor."""
    starts = np.flatnonzero(np.diff(anchors, prepend=anchors[:1] + np.uint64(1)))
    return starts, np.append(starts[1:], len(anchors))


def _index(window: int):
    """The anchors of each document: (anchor, id, key, body), where equal words have equal bodies."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, first = word_hashes(batch.column("text"), fold_case=False)
            found: list[list[np.ndarray]] = [[], [], [], []]
            docs = zip(batch.column("id").to_pylist(), batch.column("key").to_pylist(), first[:-1], first[1:], strict=True)
            for doc, key, start, end in docs:
                if end - start < window:
                    continue
                own = np.unique(_anchored(words[start:end], window)[0])
                body = int.from_bytes(hashlib.blake2b(words[start:end].tobytes(), digest_size=8).digest(), "little", signed=True)
                found[0].append(own.view(np.int64))
                for column, value in zip(found[1:], (doc, key, body), strict=True):
                    column.append(np.full(len(own), value, dtype=np.int64))
            if found[0]:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in found], ["anchor", "id", "key", "body"])

    return run


STRETCHES = "anchor long, id long, key long, start int, hashes binary"


def _stretches(window: int):
    """The windows at the anchors in question, as 64-bit hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, first = word_hashes(batch.column("text"), fold_case=False)
            out: list[tuple] = []
            for i, (doc, key) in enumerate(zip(batch.column("id").to_pylist(), batch.column("key").to_pylist(), strict=True)):
                anchors, hashes = _anchored(words[first[i] : first[i + 1]], window)
                wanted = np.sort(batch.column("anchors")[i].values.to_numpy(zero_copy_only=False).view(np.uint64))
                starts, ends = _runs(anchors)
                for start, end in zip(starts, ends, strict=True):
                    at = np.searchsorted(wanted, anchors[start])
                    if at < len(wanted) and wanted[at] == anchors[start]:
                        out.append((int(anchors[start : start + 1].view(np.int64)[0]), doc, key, int(start), hashes[start:end].tobytes()))
            columns = list(zip(*out, strict=True)) or [[]] * 5
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["anchor", "id", "key", "start", "hashes"]
            )

    return run


def factorise(own: np.ndarray, block: np.ndarray) -> list[tuple[int, int, int]]:
    """Greedy parse of one sequence against another: (start, end, place in the block).

    Stretches that the block lacks have place -1.
    """
    order = np.argsort(block, kind="stable")
    at = order[np.minimum(np.searchsorted(block[order], own), len(block) - 1)]
    place = np.where(block[at] == own, at, -1)
    known = np.append(np.flatnonzero(place >= 0), len(own))
    found, start = [], 0
    while start < len(own):
        if place[start] < 0:
            end = int(known[np.searchsorted(known, start)])
        else:
            length = min(len(own) - start, len(block) - place[start])
            differs = own[start : start + length] != block[place[start] : place[start] + length]
            end = start + (int(differs.argmax()) if differs.any() else length)
        found.append((start, int(end), int(place[start])))
        start = end
    return found


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Factors of each stretch against the reference block of its anchor.

    Rows: (id, key, start, end) of windows that the block has, with null ``rest``; or the
    windows between factors, with their hashes in ``rest``.
    """
    for batch in batches:
        out: list[tuple] = []
        for anchor, doc, key, start, own, reference in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            windows = np.frombuffer(own, dtype=np.int64)
            for lo, hi, place in factorise(windows, np.frombuffer(b"".join(reference), dtype=np.int64)):
                out.append((anchor, doc, key, start + lo, start + hi, windows[lo:hi].tolist() if place < 0 else None))
        columns = list(zip(*out, strict=True)) or [[]] * 6
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["anchor", "id", "key", "start", "end", "rest"]
        )


def _remove(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, kept = [], [], []
            for text, copy, spans in zip(*batch.columns[1:], strict=True):
                words = (text.as_py() or "").encode().split()
                cover = np.zeros(len(words) + 1, dtype=np.int32)
                if copy.as_py() and len(words) >= window:
                    cover[0], cover[-1] = 1, -1
                for span in spans.as_py() or ():
                    cover[span["start"]] += 1
                    cover[span["end"] + window - 1] -= 1
                gone = np.cumsum(cover[:-1]) > 0
                counts.append(len(words))
                removed.append(int(gone.sum()))
                left = [w for w, g in zip(words, gone.tolist(), strict=True) if not g] if removed[-1] else words
                kept.append(b" ".join(left).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                ["id", "n_words", "n_removed", "kept_text"],
            )

    return run


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 50) -> DataFrame:
    """Drop every word inside a passage that starts in a document with a smaller id too.

    A passage is ``window`` consecutive words (runs of anything but ASCII white
    space, case as it stands); all passages are judged on the input texts. Returns
    (id, n_words, n_removed, kept_text) for each row; the kept words are joined by
    single spaces. A null, empty or short text keeps all its words. Rows that repeat
    an id count as one document for each other: they remove nothing from one
    another. A row without an id keeps its words and is no one's reference.
    """
    use_small_batches(docs.sparkSession)
    text = F.col(f"`{text_col}`")
    # Rows that repeat an id are told apart by their text.
    source = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.xxhash64(text).alias("key"), text.alias("text"))
    index = source.where("id IS NOT NULL").mapInArrow(_index(window), "anchor long, id long, key long, body long")
    index = stored(index, "anchors")
    # Of documents with the same words only the first is parsed; the others go as a whole.
    documents = index.select("id", "key", "body").distinct()
    firsts = documents.groupBy("body").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = documents.join(firsts, "body").where("id != first").select("id", "key").distinct()
    blocks = index.groupBy("anchor").agg(F.min("body").alias("a"), F.max("body").alias("b"))
    blocks = blocks.where("a != b").select("anchor")
    shared = index.join(blocks, "anchor").groupBy("id", "key").agg(F.collect_set("anchor").alias("anchors"))
    shared = shared.join(copies, ["id", "key"], "left_anti")

    windows = source.join(shared, ["id", "key"]).select("id", "key", "text", "anchors")
    windows = stored(windows.mapInArrow(_stretches(window), STRETCHES), "windows")
    holders = windows.groupBy("anchor").agg(F.min("id").alias("first"))
    reference = windows.join(holders, "anchor").where("id = first").groupBy("anchor", "first")
    reference = reference.agg(F.collect_set("hashes").alias("reference"))
    parsed = windows.join(reference, "anchor").where("id > first").select("anchor", "id", "key", "start", "hashes", "reference")
    kinds = "anchor long, id long, key long, start int, end int, rest array<long>"
    parsed = stored(parsed.mapInArrow(_parse, kinds), "factors")
    rest = parsed.where("rest IS NOT NULL").select("anchor", "id", "key", "start", F.posexplode("rest").alias("offset", "hash"))
    earliest = rest.groupBy("anchor", "hash").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    more = rest.join(earliest.drop("last"), ["anchor", "hash"]).where("id > first")
    more = more.select("id", "key", (F.col("start") + F.col("offset")).alias("start")).withColumn("end", F.col("start") + 1)
    spans = parsed.where("rest IS NULL").select("id", "key", "start", "end").unionAll(more)
    spans = spans.groupBy("id", "key").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    marks = spans.withColumn("copy", F.lit(False)).unionByName(copies.withColumn("copy", F.lit(True)), allowMissingColumns=True)
    return (
        source.join(marks, ["id", "key"], "left")
        .select("id", "text", "copy", "spans")
        .mapInArrow(_remove(window), "id long, n_words long, n_removed long, kept_text string")
        .withColumnRenamed("id", id_col)
    )
