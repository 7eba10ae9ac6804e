"""Documents packed into token sequences of a fixed length.

Only the number of pieces of each length matters for the plan, and lengths are
bounded by the sequence length, so the plan is made from a histogram and then
applied to the pieces where they are.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.numbering import numbered
from tidemark.llm.staging import written
from tidemark.llm.token_ids import WordEncoder

#: texts encoded at once by a worker
_TEXTS = 500


def _complement(left: np.ndarray, gap: int) -> list[int]:
    """One, two or three available lengths that add up to ``gap``, or none.

    ``left`` counts the pieces of each length. Longer parts go first, as short
    pieces are easier to place later.
    """
    if gap < len(left) and left[gap]:
        return [gap]

    def pair(total: int) -> list[int]:
        a = np.arange((total + 1) // 2, total)
        found = a[(left[a] > 0) & (left[total - a] > (a * 2 == total))]
        return [int(found[-1]), total - int(found[-1])] if len(found) else []

    if two := pair(gap):
        return two
    for a in np.flatnonzero(left[: max(gap - 1, 0)])[::-1]:
        left[a] -= 1
        rest = pair(gap - int(a))
        left[a] += 1
        if rest:
            return [int(a), *rest]
    return []


def plan(counts: np.ndarray, size: int) -> np.ndarray:
    """Places for ``counts[n]`` pieces of each length ``n`` (0 to ``size``).

    Rows are ``(length, first rank, sequence of that rank, offset)``: pieces of
    a length take their places by rank, each in the next sequence. First,
    lengths are joined with complements that fill a sequence exactly, as often
    as all parts are available; what remains goes where it leaves the least
    room.
    """
    left, used, rows, sequences = counts.copy(), np.zeros(size + 1, np.int64), [], 0

    def place(length: int, times: int, sequence: int, offset: int) -> None:
        rows.append((length, used[length], sequence, offset))
        used[length] += times
        left[length] -= times

    for length in range(size, 0, -1):
        while left[length]:
            left[length] -= 1
            parts = [length] + (_complement(left, size - length) if length < size else [])
            left[length] += 1
            if sum(parts) < size:
                break
            times = min(int(left[p]) // parts.count(p) for p in parts)
            offset = 0
            for part in parts:
                place(part, times, sequences, offset)
                offset += part
            sequences += times
    room: dict[int, list[tuple[int, int]]] = {}
    for length in range(size, 0, -1):
        while left[length]:
            fits = [g for g in room if g >= length]
            if fits:
                gap = min(fits)
                begin, n = room[gap].pop()
                if not room[gap]:
                    del room[gap]
            else:
                gap, begin, n = size, sequences, -(-int(left[length]) // (size // length))
                sequences += n
            times = min(n, int(left[length]))
            place(length, times, begin, size - gap)
            if times < n:
                room.setdefault(gap, []).append((begin + times, n - times))
            if gap > length:
                room.setdefault(gap - length, []).append((begin, times))
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def pieces(docs: DataFrame, tokenizer: str, size: int, end_id: int, with_ids: bool = False) -> DataFrame:
    """Documents as token pieces: ``doc_id, piece, start, length, ids_crc32``,
    and ``ids`` if asked for. Only documents above ``size`` tokens are cut."""

    def run(batches):
        encoder, end = WordEncoder.of_worker(tokenizer), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for at in range(0, len(batch), _TEXTS):
                part = batch.slice(at, _TEXTS)
                rows = []
                for i, ids in enumerate(encoder.encode(part.column(1))):
                    ids += end
                    for n, start in enumerate(range(0, len(ids), 4 * size)):
                        cut = ids[start : start + 4 * size]
                        rows.append((i, n, start // 4, len(cut) // 4, zlib.crc32(cut), cut))
                which, *columns, cuts = zip(*rows)
                kinds = (pa.int32(), pa.int64(), pa.int64(), pa.int64())
                arrays = [part.column(0).take(pa.array(which)), *map(pa.array, columns, kinds)]
                names = ["doc_id", "piece", "start", "length", "ids_crc32"]
                if with_ids:
                    offsets = np.concatenate(([0], np.cumsum(columns[2]))).astype(np.int32)
                    arrays.append(pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(cuts), "<u4").astype(np.int32)))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(arrays, names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint"
    return docs.select("doc_id", "text").mapInArrow(run, schema + ", ids array<int>" * with_ids)


def pack(docs: DataFrame, tokenizer: str, size: int = 2048, end_id: int = 0, with_ids: bool = False) -> DataFrame:
    """Every document's pieces with their ``sequence_id`` and ``offset``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Each
    document is its token ids and ``end_id``; a NULL or empty text is
    ``end_id`` alone. Sequences hold at most ``size`` tokens without gaps.
    With ``with_ids`` the ids of each piece come along, ready to be written.
    Repeated rows are packed as often as given; an empty table gives no rows.
    """
    cut = written(pieces(docs, tokenizer, size, end_id, with_ids), "token-pieces")
    counts = np.zeros(size + 1, np.int64)
    for row in cut.groupBy("length").count().collect():  # at most `size` rows
        counts[row["length"]] = row["count"]
    places = plan(counts, size)
    firsts = places[:, 0] << 44 | places[:, 1]

    def run(batches):
        for batch in batches:
            length, rank = (batch.column(n).to_numpy() for n in ("length", "rank"))
            at = np.searchsorted(firsts, length << 44 | rank, side="right") - 1
            found = [pa.array(places[at, 2] + rank - places[at, 1]), pa.array(places[at, 3])]
            keep = batch.drop_columns(["rank"])
            yield pa.RecordBatch.from_arrays([*keep.columns, *found], [*keep.schema.names, "sequence_id", "offset"])

    ranked = numbered(cut, "length", F.struct("doc_id", "piece"), ["doc_id", "piece", "ids_crc32"], "rank")
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ranked.drop("rank").schema)
    return ranked.mapInArrow(run, f"{fields}, sequence_id bigint, offset bigint")
