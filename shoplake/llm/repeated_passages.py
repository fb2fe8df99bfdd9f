"""Remove passages that occur before: exact repeats of ``min_bytes`` bytes or more.

A byte goes if it lies in a string of ``min_bytes`` bytes that also starts
earlier, in a document before this one or in this one. Strings are judged on
the input, not on what is left, and never cross documents.

Sorting the suffixes of a whole corpus is not needed. Each string of
``min_bytes`` bytes contains short runs of bytes, and the one with the least
hash is its anchor: equal strings have equal anchors at the same place. So only
suffixes at anchors (about one in forty bytes) are compared:

1. Each task finds the anchors of its texts, with a hash of their surroundings
   (all bytes of the strings that contain the anchor). Where surroundings occur
   twice in a task, all but the first are removed at once, so that few rows are
   left of a passage that many documents share.
2. Rows meet by anchor. Surroundings that occurred before are removed. Where an
   anchor stands in different surroundings, the strings around it may still
   agree in part, and those texts are fetched.
3. Suffixes from such anchors are put in order by a merge sort. Prefix
   polynomial hashes and binary search give the common extension of two
   suffixes in a logarithmic number of steps, so comparisons are cheap; the
   bytes themselves then confirm all common extensions that count. The same
   sort backwards orders what stands before the anchors. Two strings are equal
   if they agree on both sides.

Null and empty texts have no bytes. Rows with a repeated or null id are
documents of their own, ordered by id and text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.text import Powers, mix, prefix_hashes, read_documents, slices, stored, text_buffer, with_row_key

MIN_BYTES = 100
#: Bytes of an anchor.
ANCHOR_BYTES = 24
#: Bytes of text searched at once, and anchors compared within a task.
SEARCH_BYTES = 1 << 20
TASK_ANCHORS = 1 << 20
#: Suffixes sorted at once, except where one anchor has more.
SORT_ROWS = 20_000

_U64 = np.uint64


def sliding(best: np.ufunc, x: np.ndarray, width: int) -> np.ndarray:
    """``best`` of each run of ``width`` values, by doubling."""
    span = 1
    while 2 * span <= width:
        x, span = best(x[:-span], x[span:]), 2 * span
    return best(x[: len(x) - (width - span)], x[width - span:]) if span < width else x


def find_anchors(data: np.ndarray, starts: np.ndarray, min_bytes: int, powers: Powers) -> tuple[np.ndarray, ...]:
    """Row, place, anchor hash and hash of the surroundings of all anchors in the texts."""
    none = np.zeros(0, np.int64)
    if len(data) < min_bytes:
        return none, none, none, none
    sums, (_, down) = prefix_hashes(data, powers), powers.upto(len(data) + 1)
    anchor = mix((sums[ANCHOR_BYTES:] - sums[:-ANCHOR_BYTES]) * down[: len(data) - ANCHOR_BYTES + 1])
    rank = (anchor >> _U64(32)).astype(np.uint32) | np.uint32(1)
    span = min_bytes - ANCHOR_BYTES + 1
    least = sliding(np.minimum, rank, span)
    for end in starts[1:-1].tolist():  # strings across two texts do not count
        least[max(0, end - min_bytes + 1): end] = 0
    chosen = sliding(np.maximum, np.pad(least, span - 1), span)
    at = np.flatnonzero(rank == chosen)
    row = np.searchsorted(starts, at, side="right") - 1
    low, high = np.maximum(at - span + 1, starts[row]), np.minimum(at + min_bytes, starts[row + 1])
    around = mix((sums[high] - sums[low]) * down[low] + (at - low).astype(_U64) * _U64(0x9E3779B97F4A7C15) + (high - low).astype(_U64))
    return row, at - starts[row], anchor[at].view(np.int64), around.view(np.int64)


def text_anchors(column: pa.Array, min_bytes: int, powers: Powers) -> Iterator[tuple[np.ndarray, ...]]:
    """find_anchors, with very long texts searched piece by piece."""
    data, starts = text_buffer(column)
    if len(data) <= 4 * SEARCH_BYTES:
        yield find_anchors(data, starts, min_bytes, powers)
        return
    margin = 2 * min_bytes
    for k, (a, b) in enumerate(zip(starts.tolist(), starts[1:].tolist())):
        for begin in range(a, b, SEARCH_BYTES):
            low, high = max(a, begin - margin), min(b, begin + SEARCH_BYTES + margin)
            _, at, anchor, around = find_anchors(data[low:high], np.array([0, high - low]), min_bytes, powers)
            mine = (at + low >= begin) & (at + low < begin + SEARCH_BYTES)
            yield np.full(mine.sum(), k), at[mine] + low - a, anchor[mine], around[mine]


def _first_of_each(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order by the keys, the last ones first, and which rows differ from the one before in the last two."""
    order = np.lexsort(keys)
    new = np.ones(len(order), bool)
    a, b = keys[-1][order], keys[-2][order]
    new[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
    return order, new


_ANCHORS = "anchor long, around long, row_key long, start long, end long"
_SPANS = "row_key long, start long, end long, anchor long"


def anchors_of(docs: DataFrame, min_bytes: int) -> DataFrame:
    """Anchors (end is 0), and spans known to repeat within a task (end > 0)."""
    names = [f.split()[0] for f in _ANCHORS.split(", ")]

    def reduced(held: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
        key, at, anchor, around = (np.concatenate(x) for x in zip(*held))
        order, new = _first_of_each(at, key, around, anchor)
        first, again = order[new], order[~new]
        zero = np.zeros(len(first), np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (anchor[first], around[first], key[first], at[first], zero)], names=names)
        if len(again):
            again = again[np.lexsort((at[again], key[again]))]
            k, low, high = key[again], np.maximum(at[again] - (min_bytes - ANCHOR_BYTES), 0), at[again] + min_bytes
            begins = np.flatnonzero(np.append(True, (k[1:] != k[:-1]) | (low[1:] > high[:-1])))
            ends = np.append(begins[1:], len(k)) - 1
            spread = mix(k[begins].view(_U64)).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (spread, spread, k[begins], low[begins], high[ends])], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers, held, n = Powers(), [], 0
        for part in slices(batches, limit=SEARCH_BYTES):
            keys = part.column("row_key").to_numpy()
            for row, at, anchor, around in text_anchors(part.column("text"), min_bytes, powers):
                held.append((keys[row], at, anchor, around))
                n += len(at)
            if n >= TASK_ANCHORS:
                yield from reduced(held)
                held, n = [], 0
        if held:
            yield from reduced(held)

    return docs.select("row_key", "text").mapInArrow(run, _ANCHORS)


def repeated_surroundings(anchors: DataFrame, min_bytes: int) -> DataFrame:
    """Spans whose surroundings occurred before (anchor is null), and anchors in different surroundings (end is 0)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("row_key", pa.int64()), ("start", pa.int64()), ("end", pa.int64()), ("anchor", pa.int64())])
        held = np.zeros((5, 0), np.int64)  # the first rows of the last anchor's surroundings

        def differing(first: np.ndarray) -> pa.RecordBatch:
            anchor = first[0]
            same = np.zeros(len(anchor) + 1, bool)
            same[1:-1] = anchor[1:] == anchor[:-1]
            several = same[1:] | same[:-1]
            return pa.RecordBatch.from_arrays([pa.array(first[i][several]) for i in (2, 3, 4, 0)], schema=schema)

        for batch in batches:
            rows = np.stack([c.to_numpy() for c in batch.columns])
            done = rows[:, rows[4] > 0]
            rows = np.concatenate([held, rows[:, rows[4] == 0]], axis=1)
            anchor, around, key, at, _ = rows
            new = np.ones(len(anchor), bool)
            new[1:] = (anchor[1:] != anchor[:-1]) | (around[1:] != around[:-1])
            low, high = np.maximum(at[~new] - (min_bytes - ANCHOR_BYTES), 0), at[~new] + min_bytes
            spans = [np.concatenate(x) for x in ((key[~new], done[2]), (low, done[3]), (high, done[4]))]
            yield pa.RecordBatch.from_arrays([*map(pa.array, spans), pa.nulls(len(spans[0]), pa.int64())], schema=schema)
            first = rows[:, new]
            last = first[0] == first[0][-1] if first.shape[1] else np.zeros(0, bool)
            yield differing(first[:, ~last])
            held = first[:, last]
        yield differing(held)

    ordered = anchors.repartition("anchor").sortWithinPartitions("anchor", "around", "row_key", "start")
    return ordered.mapInArrow(run, _SPANS)


class Suffixes:
    """Texts on both sides of anchors, compared by prefix hashes."""

    def __init__(self, texts: list[bytes], before: np.ndarray, powers: Powers):
        """``before``: how many bytes of each text stand before its anchor."""
        size = np.array([len(t) for t in texts], np.int64)
        self.data = np.frombuffer(b"".join(texts), np.uint8)
        self.at = np.cumsum(size) - size + before
        self.room = {1: size - before, -1: before}
        self.sums, (_, self.down) = prefix_hashes(self.data, powers), powers.upto(len(self.data) + 1)

    def _equal(self, x: np.ndarray, y: np.ndarray, n: np.ndarray, way: int) -> np.ndarray:
        """Whether n bytes after (way 1) or before (-1) two anchors have equal hashes."""
        a, b = (self.at[x], self.at[y]) if way > 0 else (self.at[x] - n, self.at[y] - n)
        return (self.sums[a + n] - self.sums[a]) * self.down[a] == (self.sums[b + n] - self.sums[b]) * self.down[b]

    def common(self, x: np.ndarray, y: np.ndarray, way: int) -> np.ndarray:
        """Length of the common extension of each pair, by binary search over hashes."""
        low, high = np.zeros(len(x), np.int64), np.minimum(self.room[way][x], self.room[way][y])
        while len(x) and (low < high).any():
            middle = (low + high + 1) // 2
            equal = self._equal(x, y, middle, way)
            low, high = np.where(equal, middle, low), np.where(equal, high, middle - 1)
        return low

    def _less(self, x: np.ndarray, y: np.ndarray, way: int) -> np.ndarray:
        """Whether x comes before y; equal suffixes keep the order of their rows."""
        n = self.common(x, y, way)
        ends_x, ends_y = n == self.room[way][x], n == self.room[way][y]
        step = n if way > 0 else -n - 1
        last = len(self.data) - 1
        byte = lambda i: self.data[np.clip(self.at[i] + step, 0, last)]
        return np.where(ends_x & ends_y, x < y, np.where(ends_x | ends_y, ends_x, byte(x) < byte(y)))

    def sort(self, group: np.ndarray, way: int) -> np.ndarray:
        """Rows in order of their suffixes within each group; groups stand together already."""
        order = np.arange(len(group))
        begin = np.searchsorted(group, group)
        end = np.searchsorted(group, group, side="right")
        width = 1
        while len(order) and width < (end - begin).max():
            # Merge runs two by two: each row finds its place in the other run.
            place = np.flatnonzero(end - begin > width)
            run = (place - begin[place]) // width
            own = begin[place] + run * width
            low = np.minimum(begin[place] + (run ^ 1) * width, end[place])
            other, high = low.copy(), np.minimum(low + width, end[place])
            while (searching := low < high).any():
                middle = (low + high) // 2
                s = np.flatnonzero(searching)
                before = self._less(order[middle[s]], order[place[s]], way)
                low[s], high[s] = np.where(before, middle[s] + 1, low[s]), np.where(before, high[s], middle[s])
            merged = order.copy()
            merged[np.minimum(own, other) + (place - own) + (low - other)] = order[place]
            order, width = merged, 2 * width
        return order

    def confirmed(self, order: np.ndarray, way: int) -> np.ndarray:
        """Common extension of each row in order with the one before, checked byte by byte."""
        n = np.append(0, self.common(order[1:], order[:-1], way))
        for i in range(int(n.max(initial=0))):
            rows = np.flatnonzero(n > i)
            step = i if way > 0 else -i - 1
            differs = self.data[self.at[order[rows]] + step] != self.data[self.at[order[rows - 1]] + step]
            n[rows[differs]] = i
        return n


def repeated_around(anchor: np.ndarray, before: np.ndarray, texts: list[bytes], min_bytes: int, powers: Powers) -> tuple[np.ndarray, ...]:
    """Rows with a string around their anchor that an earlier row of the same anchor has, too.

    Rows are sorted by anchor and place in the corpus. Returns the rows, and the
    ends of what repeats as distances from their anchors. Strings that contain
    the anchor overlap, so what repeats is one span.
    """
    s, n = Suffixes(texts, before, powers), len(anchor)
    sides = []
    for way in (1, -1):
        order = s.sort(anchor, way)
        new = np.ones(n, bool)
        new[1:] = anchor[order[1:]] != anchor[order[:-1]]
        sides.append((order, new, s.confirmed(order, way)))
    first, last = np.full(n, -1), np.full(n, -1)
    for left in range(min_bytes - ANCHOR_BYTES + 1):
        fits = np.flatnonzero((s.room[-1] >= left) & (s.room[1] >= min_bytes - left))
        classes = []
        for (order, new, common), least in zip(sides, (min_bytes - left, left)):
            number = np.empty(n, np.int64)
            number[order] = np.cumsum(new | (common < least))
            classes.append(number[fits])
        both = classes[0] * (n + 1) + classes[1]
        order = np.argsort(both, kind="stable")
        again = fits[order[1:][both[order[1:]] == both[order[:-1]]]]
        last[again] = left
        first[again] = np.where(first[again] < 0, left, first[again])
    rows = np.flatnonzero(last >= 0)
    return rows, -last[rows], min_bytes - first[rows]


def partly_repeated(spans: DataFrame, docs: DataFrame, min_bytes: int) -> DataFrame:
    """Spans around anchors that stand in different surroundings."""
    fields = "anchor long, row_key long, at long, before long, around binary"
    names = [f.split()[0] for f in fields.split(", ")]

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            out = []
            for key, text, found in zip(part.column("row_key").to_pylist(), part.column("text").to_pylist(), part.column("found").to_pylist()):
                raw = text.encode()
                for f in found:
                    low = max(0, f["start"] - (min_bytes - ANCHOR_BYTES))
                    out.append((f["anchor"], key, f["start"], f["start"] - low, raw[low: f["start"] + min_bytes]))
            for i in range(0, len(out), 10_000):
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*out[i: i + 10_000])], names=names)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers, held = Powers(), None

        def spans_of(rows: pa.Table) -> pa.RecordBatch:
            rows = rows.combine_chunks()
            col = lambda c: rows.column(c).to_numpy()
            found, low, high = repeated_around(col("anchor"), col("before"), rows.column("around").to_pylist(), min_bytes, powers)
            key, at = col("row_key")[found], col("at")[found]
            return pa.RecordBatch.from_arrays([pa.array(key), pa.array(at + low), pa.array(at + high)], names=["row_key", "start", "end"])

        for batch in batches:
            held = pa.concat_tables([t for t in (held, pa.Table.from_batches([batch])) if t is not None])
            if held.num_rows >= SORT_ROWS:
                anchor = held.column("anchor").to_numpy()
                whole = int(np.searchsorted(anchor, anchor[-1]))  # the last anchor may go on
                if whole:
                    yield spans_of(held.slice(0, whole))
                    held = held.slice(whole)
        if held is not None and held.num_rows:
            yield spans_of(held)

    wanted = spans.filter("anchor is not null").groupBy("row_key").agg(F.collect_list(F.struct("start", "anchor")).alias("found"))
    around = docs.select("row_key", "text").join(wanted, "row_key").mapInArrow(fetch, fields)
    ordered = around.repartition("anchor").sortWithinPartitions("anchor", "row_key", "at")
    return ordered.mapInArrow(compare, "row_key long, start long, end long")


def repeated_spans(spark: SparkSession, docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """(row_key, start, end) in bytes of what occurred before; spans may overlap and pass the end of a text."""
    spans = stored(spark, repeated_surroundings(anchors_of(docs, min_bytes), min_bytes), "repeats")
    return spans.filter("anchor is null").drop("anchor").union(partly_repeated(spans, docs, min_bytes))


def cut_spans(raw: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, int]:
    """What is left of the bytes, and the number of runs cut out."""
    kept, done, runs = [], 0, 0
    for start, end in sorted(spans):
        if start > done or not runs:
            kept.append(raw[done:start])
            runs += 1
        done = max(done, end)
    return b"".join([*kept, raw[done:]]), runs


def whole_characters(raw: bytes, start: int, end: int) -> tuple[int, int]:
    """The span widened to the borders of the UTF-8 characters that it cuts."""
    inside = lambda i: 0 < i < len(raw) and raw[i] & 0xC0 == 0x80
    while inside(start):
        start -= 1
    while inside(end):
        end += 1
    return start, end


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, min_bytes: int = MIN_BYTES,
                             characters: bool = False) -> DataFrame:
    """Add ``kept`` (the bytes that stay), ``n_bytes`` and ``n_spans`` to ``docs``, which needs ``row_key`` and ``text``.

    With ``characters``, a character of which a part is repeated goes as a whole, so that ``kept`` is text.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    new = StructType.fromDDL("kept binary, n_bytes long, n_spans long")
    docs = docs.drop(*new.names, "spans")
    schema = StructType(docs.schema.fields + new.fields)
    arrow, old = to_arrow_schema(schema), docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            raw = [(t or "").encode() for t in part.column("text").to_pylist()]
            border = whole_characters if characters else lambda _, start, end: (start, end)
            cut = [cut_spans(r, [border(r, s["start"], s["end"]) for s in found or ()])
                   for r, found in zip(raw, part.column("spans").to_pylist())]
            added = [pa.array([k for k, _ in cut], pa.binary()), pa.array([len(r) for r in raw], pa.int64()), pa.array([n for _, n in cut], pa.int64())]
            yield pa.RecordBatch.from_arrays([part.column(f).cast(arrow.field(f).type) for f in old] + added, schema=arrow)

    spans = repeated_spans(spark, docs, min_bytes).groupBy("row_key").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    return docs.join(spans, "row_key", "left").mapInArrow(run, schema)


def repeated_passage_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: its bytes, those removed, the runs they form, and a digest of the rest."""
    docs = with_row_key(spark, read_documents(spark, source_dir).select("doc_id", "text"))
    cut = remove_repeated_passages(spark, docs)
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"), "n_spans",
                      F.sha2("kept", 256).alias("kept_sha256"))
