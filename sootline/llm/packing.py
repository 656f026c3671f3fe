"""Packing documents into fixed-length training sequences, in order, with few cuts and little padding."""

from __future__ import annotations

import os
import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from .encoder import text_encoder, text_slices

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
#: A cut inside a sentence costs as much as this many padding tokens; one between sentences, this many.
BREAK_COST, SENTENCE_COST = 64, 2
#: Without a boundary for so many tokens, a sentence may be cut at every such step.
STEP = 128


def cut_points(ids: np.ndarray, doc_ends: np.ndarray, ends_sentence: np.ndarray, step: int = STEP) -> tuple[np.ndarray, np.ndarray]:
    """Positions where a sequence may end, ascending, and what a cut at each costs."""
    cost = np.full(len(ids) + 1, -1, "int32")
    cost[np.flatnonzero(ends_sentence[ids]) + 1] = SENTENCE_COST
    cost[doc_ends] = 0
    at = np.flatnonzero(cost >= 0)
    gaps = np.diff(at, prepend=0)
    for end, gap in zip(at[gaps > step].tolist(), gaps[gaps > step].tolist()):
        cost[np.arange(end - gap + step, end, step)] = BREAK_COST
    at = np.flatnonzero(cost >= 0)
    at = at[at > 0]
    return at, cost[at]


def _unpadded(points: np.ndarray, window: int) -> dict[int, list[int]]:
    """For each point that ends a sequence shorter than ``window`` and a power of two long, where those begin."""
    found: dict[int, list[int]] = {}
    size = 1
    while size < window:
        begins = np.searchsorted(points, points - size)
        for k in np.flatnonzero(points[begins] == points - size).tolist():
            found.setdefault(k, []).append(int(begins[k]))
        size *= 2
    return found


def best_cuts(at: np.ndarray, cost: np.ndarray, window: int) -> list[int]:
    """The cuts with the least padding plus cut costs, the last position among them.

    Ending a sequence at ``j`` that began at ``i`` pads it by ``window - (j - i)``. So the best
    start of a sequence ending at ``j`` has the least ``total(i) + i`` among the last ``window``
    positions. A queue of rising values holds the candidates; each enters and leaves it once.
    A sequence whose length is a power of two needs no padding, so such starts are tried too.
    """
    points, costs = [0, *at.tolist()], [0, *cost.tolist()]
    unpadded = _unpadded(np.array(points), window)
    total, came = [0] * len(points), [0] * len(points)
    queue = deque([(0, 0, 0)])  # total + position, position, index
    for k in range(1, len(points)):
        j = points[k]
        while queue[0][1] < j - window:
            queue.popleft()
        least, _, came[k] = queue[0]
        least += window - j
        for i in unpadded.get(k, ()):
            if total[i] < least:
                least, came[k] = total[i], i
        total[k] = least + costs[k]
        value = total[k] + j
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, j, k))
    cuts, k = [], len(points) - 1
    while k:
        cuts.append(points[k])
        k = came[k]
    return cuts[::-1]


def _pieces(ids, doc_starts, docs, skipped, totals, cuts, first_sequence) -> pa.RecordBatch:
    """The parts of documents between cuts; ``skipped`` tokens of the first document were packed before."""
    end = cuts[-1]
    starts = np.unique(np.concatenate([[0], cuts[:-1], doc_starts[doc_starts < end]])).astype("int64")
    sizes = np.diff(starts, append=end)
    doc = np.searchsorted(doc_starts, starts, side="right") - 1
    sequence = np.searchsorted(cuts, starts, side="right")
    opened = np.concatenate([[0], cuts])[sequence]
    raw = memoryview(ids.astype("<u4").tobytes())
    sums = [zlib.crc32(raw[4 * a : 4 * (a + n)]) for a, n in zip(starts.tolist(), sizes.tolist())]
    into = starts - doc_starts[doc] + np.where(doc == 0, skipped, 0)
    columns = [docs.take(pa.array(doc)), into, sizes, np.array(sums, "int64"), totals[doc], first_sequence + sequence, starts - opened]
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) if isinstance(c, np.ndarray) else c for c in columns], names)


def pack(docs: DataFrame, tokenizer: str | None = None, window: int = 1024, end_id: int = 0) -> DataFrame:
    """Cuts the token stream of ``docs`` into sequences of at most ``window`` tokens.

    Each document's text becomes ids followed by ``end_id``; a null text has the end id only.
    Rows are packed in the order in which they are stored: each task packs the rows that it
    reads, so no text is shuffled, and only a task's last sequence is padded for lack of text.
    Within a task, dynamic programming over document and sentence ends picks the cuts; a
    sentence is cut only where that saves more padding than ``BREAK_COST``. Memory holds one
    Arrow batch of rows, however many the task has.

    Returns one row per piece of a document: its place in the document (``start``, ``length``),
    the CRC-32 of its ids, the document's token count, and its place in a sequence. Repeated
    documents and null ids are packed like others; an empty table gives no rows. Sequence ids
    are unique and rise within a task, with gaps between tasks. ``tokenizer`` defaults to
    ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(path)
        vocabulary = encoder.tokenizer.get_vocab(with_added_tokens=True)
        ends_sentence = np.zeros(max([*vocabulary.values(), end_id]) + 1, bool)
        ends_sentence[[i for w, i in vocabulary.items() if w[-1:] in (".", "!", "?", "Ċ")]] = True
        sequence = TaskContext.get().partitionId() << 33
        ids, docs_open, starts = np.zeros(0, "uint32"), pa.array([], pa.int64()), np.zeros(0, "int64")
        totals, skipped = np.zeros(0, "int64"), 0  # what the last batch left unpacked
        for batch in (part for whole in batches for part in text_slices(whole)):
            new, bounds = encoder.encode(batch["text"])
            new = np.insert(new, bounds[1:], end_id)
            begins = bounds[:-1] + np.arange(batch.num_rows)
            starts = np.concatenate([starts, begins + len(ids)])
            totals = np.concatenate([totals, np.diff(begins, append=len(new))])
            docs_open = pa.concat_arrays([docs_open, batch["doc_id"]])
            ids = np.concatenate([ids, new])
            cuts = np.array(best_cuts(*cut_points(ids, np.append(starts[1:], len(ids)), ends_sentence, min(STEP, window)), window)[:-1], "int64")
            if not len(cuts):
                continue
            yield _pieces(ids, starts, docs_open, skipped, totals, cuts, sequence)
            sequence += len(cuts)
            done = int(cuts[-1])
            first = int(np.searchsorted(starts, done, side="right")) - 1
            skipped = done - int(starts[first]) + (skipped if first == 0 else 0)
            starts = np.maximum(starts[first:] - done, 0)
            ids, docs_open, totals = ids[done:], docs_open[first:], totals[first:]
        if len(ids):
            yield _pieces(ids, starts, docs_open, skipped, totals, np.array([len(ids)]), sequence)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, PIECES)
