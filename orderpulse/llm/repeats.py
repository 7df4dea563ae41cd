"""Remove passages that repeat text of earlier documents, byte for byte.

A byte goes if a span of 50 bytes over it also starts in a document with a smaller doc_id. Suffixes of
the whole corpus are too many to shuffle, so only those around anchors are: places that equal spans
choose alike. One pass finds the anchors that several documents share. A second one sends the text
around these to where it meets its copies. There the distinct surroundings' suffixes are sorted,
deep-shallow: a sort by eight bytes at a time orders them by their first bytes, and blind tries order the groups
that are still equal. Equal neighbours tell which spans have an earlier copy.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.llm.text import Block, blocks, mix, runs, window_hashes

SPAN = 50
KEY = 20
#: Bytes before an anchor that a span with this anchor may have.
BEFORE = SPAN - KEY
AROUND = BEFORE + SPAN
SHALLOW = 32
ROWS_AT_ONCE = 10_000


def anchors(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Places that every repeated span shares with its copies, and a hash of the KEY bytes there.

    In each span of SPAN bytes, the place whose KEY bytes have the least hash is an anchor (the first
    of equal ones). Equal spans therefore have their anchors at equal places.
    """
    if len(block.data) < SPAN:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    keys = window_hashes(block.data, KEY)
    least = (keys & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(keys), dtype=np.uint64)
    width = 1
    while 2 * width <= BEFORE + 1:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[: len(least) - (BEFORE + 1 - width)], least[BEFORE + 1 - width :])
    inside = np.ones(len(least), bool)
    for end in block.offsets[1:-1]:
        inside[max(0, end - SPAN + 1) : end] = False
    places = (least[inside] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    places = places[np.append(True, places[1:] != places[:-1])[: len(places)]]
    return places, mix(keys[places])


def by_group(groups: np.ndarray, **columns: np.ndarray) -> Iterator[dict]:
    """For each group number its rows of all columns, as bytes."""
    order = np.argsort(groups, kind="stable")
    starts = np.flatnonzero(np.diff(groups[order], prepend=-1))
    columns = {name: values[order] for name, values in columns.items()}
    for start, stop in zip(starts, np.append(starts[1:], len(order))):
        yield {"group": int(groups[order[start]])} | {name: values[start:stop].tobytes() for name, values in columns.items()}


def joined(column: pa.ChunkedArray, dtype: str) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


class BlindTrie:
    """Sorts strings of equal length; inner nodes know only the place where their branches differ."""

    def __init__(self) -> None:
        self.root: list | bytes | None = None

    def add(self, text: bytes) -> None:
        if self.root is None:
            self.root = text
            return
        node = self.root
        while isinstance(node, list):
            node = node[1].get(text[node[0]]) or next(iter(node[1].values()))
        if node == text:
            return
        at = next(k for k, (x, y) in enumerate(zip(node, text)) if x != y)
        other, parent, node = node[at], None, self.root
        while isinstance(node, list) and node[0] < at:
            parent, node = node, node[1][text[node[0]]]
        if isinstance(node, list) and node[0] == at:
            node[1][text[at]] = text
            return
        split = [at, {other: node, text[at]: text}]
        if parent is None:
            self.root = split
        else:
            parent[1][text[parent[0]]] = split

    def ordered(self) -> Iterator[bytes]:
        stack = [self.root] if self.root is not None else []
        while stack:
            node = stack.pop()
            if isinstance(node, list):
                stack += [node[1][k] for k in sorted(node[1], reverse=True)]
            else:
                yield node


def sorted_ranks(rows: np.ndarray) -> np.ndarray:
    """The rank of each row of bytes among the distinct rows, in order of the bytes."""
    order, group = np.arange(len(rows)), np.zeros(len(rows), np.int64)
    for at in range(0, SHALLOW, 8):
        piece = np.ascontiguousarray(rows[:, at : at + 8]).view(">u8").ravel().astype(np.uint64)
        order = order[np.lexsort((piece[order], group[order]))]
        new = np.append(True, (piece[order][1:] != piece[order][:-1]) | (group[order][1:] != group[order][:-1]))[: len(order)]
        group[order] = np.cumsum(new)
    # What is equal so far is mostly equal to the end; the tries get the groups with several endings.
    starts = np.flatnonzero(np.diff(group[order], prepend=0))
    first = np.repeat(order[starts], np.diff(starts, append=len(order)))
    differs = (rows[order, SHALLOW:] != rows[first, SHALLOW:]).any(1)
    ranks = group.astype(np.float64)
    for number in np.unique(group[order[differs]]):
        low, high = starts[number - 1], starts[number] if number < len(starts) else len(order)
        members = order[low:high]
        endings = [x.tobytes() for x in rows[members, SHALLOW:]]
        trie = BlindTrie()
        for ending in endings:
            trie.add(ending)
        place = {ending: k for k, ending in enumerate(trie.ordered())}
        ranks[members] += np.array([place[x] for x in endings]) / len(place)
    return np.unique(ranks, return_inverse=True)[1]


def row_hashes(rows: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each row of bytes."""
    hashes = np.zeros(len(rows), np.uint64)
    for at in range(0, rows.shape[1], 4):
        hashes = mix(hashes * np.uint64(3) + np.ascontiguousarray(rows[:, at : at + 4]).view(np.uint32).ravel())
    return hashes


def shared_keys(table: pa.Table, parts: int) -> pa.Table:
    """Of one part of all anchors: the keys that several documents have, for each bucket of documents."""
    ids = np.concatenate([np.cumsum(np.frombuffer(x, np.int64)) for x in table["ids"].to_pylist()])
    keys = joined(table["keys"], "u4")
    order = np.lexsort((ids, keys))
    ids, keys = ids[order], keys[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    sizes = np.diff(starts, append=len(keys))
    shared = np.repeat(ids[starts] != ids[starts + sizes - 1], sizes)
    pairs = np.unique(np.stack([ids[shared] % parts, keys[shared].astype(np.int64)]), axis=1)
    rows = list(by_group(pairs[0], keys=pairs[1].astype(np.uint32)))
    return pa.table({"bucket": pa.array([r["group"] for r in rows], pa.int32()), "part": pa.array([table["part"][0].as_py()] * len(rows), pa.int32()),
                     "keys": pa.array([r["keys"] for r in rows], pa.binary())})


def span_shares(around: np.ndarray, left: np.ndarray, right: np.ndarray, some: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The spans of some surroundings, as row and offset, in shares of about ROWS_AT_ONCE surroundings' spans.

    Equal spans are in the same share, so each can be sorted by itself. That keeps the memory for a line
    that very many documents have, with other text around it, to a share's spans.
    """
    shares = -(-len(some) // ROWS_AT_ONCE)
    offsets = np.arange(BEFORE + 1)
    share = np.full((len(some), BEFORE + 1), shares, np.uint32 if shares > 65_000 else np.uint16)
    for low in range(0, len(some), ROWS_AT_ONCE):
        part = some[low : low + ROWS_AT_ONCE]
        inside = (offsets >= BEFORE - left[part].astype(int)[:, None]) & (offsets + SPAN <= BEFORE + right[part].astype(int)[:, None])
        if shares > 1:
            hashes = window_hashes(around[part].ravel(), SPAN)[np.arange(len(part))[:, None] * AROUND + offsets]
            share[low : low + len(part)][inside] = hashes[inside] % np.uint64(shares)
        else:
            share[inside] = 0
    for number in range(shares):
        row, offset = np.nonzero(share == number)
        yield some[row], offset


def earlier_copies(table: pa.Table, parts: int) -> pa.Table:
    """Of all surroundings in one part: the spans that also start in an earlier document."""
    around = joined(table["around"], "u1").reshape(-1, AROUND)
    ids, texts, at, left, right = (joined(table[x], t) for x, t in (("ids", "i8"), ("texts", "i8"), ("at", "i4"), ("left", "u1"), ("right", "u1")))
    # Surroundings that are equal, ends of texts included, count as one, owned by the first document.
    hashes = mix(row_hashes(around) + left.astype(np.uint64) * np.uint64(256) + right)
    order = np.lexsort((ids, hashes))
    first = np.flatnonzero(np.append(True, hashes[order][1:] != hashes[order][:-1])[: len(order)])
    owner = np.repeat(order[first], np.diff(first, append=len(order)))
    covered = (ids[order] > ids[owner]) & (left[order] == left[owner]) & (right[order] == right[owner])
    for low in range(0, len(order), ROWS_AT_ONCE):
        some = slice(low, low + ROWS_AT_ONCE)
        covered[some] &= (around[order[some]] == around[owner[some]]).all(1)
    repeated = order[covered]
    starts, stops, rows = [at[repeated] - left[repeated]], [at[repeated] + right[repeated]], [repeated]
    # All others may still share spans with surroundings that differ elsewhere.
    others = order[~covered]
    _, group, size = np.unique(row_hashes(around[others, BEFORE : BEFORE + KEY]), return_inverse=True, return_counts=True)
    several = size[group] > 1
    others, group = others[several], group[several]
    by_key = np.argsort(group, kind="stable")
    others, borders = others[by_key], np.flatnonzero(np.diff(group[by_key], prepend=-1, append=len(size)))
    low = 0
    while low < len(others):
        high = int(borders[min(np.searchsorted(borders, low + ROWS_AT_ONCE), len(borders) - 1)])
        some = others[low:high]
        low = high
        for row, offset in span_shares(around, left, right, some):
            rank = sorted_ranks(np.lib.stride_tricks.sliding_window_view(around, SPAN, axis=1)[row, offset])
            earliest = np.full(rank.max(initial=-1) + 1, np.iinfo(np.int64).max)
            np.minimum.at(earliest, rank, ids[row])
            later = earliest[rank] < ids[row]
            starts.append(at[row[later]] + offset[later] - BEFORE)
            stops.append(starts[-1] + SPAN)
            rows.append(row[later])
    row, start, stop = np.concatenate(rows), np.concatenate(starts).astype(np.int32), np.concatenate(stops).astype(np.int32)
    # Spans of a text lie side by side, joined where they touch: fewer rows, which also compress better.
    order = np.lexsort((stop, start, texts[row]))
    row, start, stop = row[order], start[order], stop[order]
    apart = np.flatnonzero(np.append(True, (texts[row][1:] != texts[row][:-1]) | (start[1:] > stop[:-1]))[: len(row)])
    stop = np.maximum.reduceat(stop, apart) if len(apart) else stop
    row, start = row[apart], start[apart]
    found = list(by_group(ids[row] % parts, texts=texts[row], starts=start, stops=stop))
    return pa.table({"bucket": pa.array([r["group"] for r in found], pa.int32())} | {x: pa.array([r[x] for r in found], pa.binary()) for x in ("texts", "starts", "stops")})


def document_frame(docs: DataFrame, parts: int) -> DataFrame:
    """docs with numbered column names, the bucket of each row, and a digest that tells rows apart."""
    texts, ids = F.col(f"c{docs.columns.index('text')}"), F.col(f"c{docs.columns.index('doc_id')}").cast("long")
    numbered = docs.toDF(*(f"c{k}" for k in range(len(docs.columns))))
    return numbered.withColumns({"bucket": F.pmod(ids, F.lit(parts)).cast("int"), "id": ids, "row": F.xxhash64(ids, texts)})


def remove_repeats(spark: SparkSession, docs: DataFrame, report: bool = False) -> DataFrame:
    """The rows of docs without the spans of 50 bytes that also start in a document with a smaller doc_id.

    Spans are judged on the texts as they come; matches never cross texts. A character of which only
    some bytes go is dropped whole from the text. Rows that share a doc_id are not compared with each
    other; rows without one keep all their text and take none away. Null texts stay null.

    report returns doc_id, n_bytes, n_removed, n_spans (longest removed runs) and kept_sha256 (of the
    bytes left) instead; a null text has no bytes.
    """
    # An odd number deals out ids with a common factor, too.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions")) | 1
    names = [f"c{k}" for k in range(len(docs.columns))]
    text, doc_id = names[docs.columns.index("text")], names[docs.columns.index("doc_id")]
    frame = document_frame(docs, parts)

    def deal_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"]):
                places, keys = anchors(block)
                ids = batch["id"].to_numpy()[block.first : block.last][np.searchsorted(block.offsets, places, "right") - 1]
                rows = list(by_group((keys % np.uint64(parts)).astype(np.int64), ids=ids, keys=(keys >> np.uint64(32)).astype(np.uint32)))
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([r["group"] for r in rows], pa.int32()), "keys": pa.array([r["keys"] for r in rows], pa.binary()),
                    "ids": pa.array([np.diff(np.frombuffer(r["ids"], np.int64), prepend=0).tobytes() for r in rows], pa.binary())})

    def find_surroundings(documents: pa.Table, shared: pa.Table) -> pa.Table:
        """The bytes around every shared anchor of a bucket of documents, for each part."""
        found = [np.frombuffer(k, np.uint32).astype(np.uint64) | np.uint64(p << 32) for p, k in zip(shared["part"].to_pylist(), shared["keys"].to_pylist())]
        known, rows = np.sort(np.concatenate(found)) if found else np.zeros(0, np.uint64), []
        for chunk in documents.to_batches() if len(known) else ():
            for block in blocks(chunk[text]):
                places, keys = anchors(block)
                part = keys % np.uint64(parts)
                full = part << np.uint64(32) | keys >> np.uint64(32)
                here = known[np.minimum(np.searchsorted(known, full), len(known) - 1)] == full
                places, part = places[here], part[here].astype(np.int64)
                owner = np.searchsorted(block.offsets, places, "right") - 1
                left, right = np.minimum(places - block.offsets[owner], BEFORE), np.minimum(block.offsets[owner + 1] - places, SPAN)
                reach = np.arange(-BEFORE, SPAN)
                inside = (reach >= -left[:, None]) & (reach < right[:, None])
                around = np.where(inside, block.data[np.clip(places[:, None] + reach, 0, len(block.data) - 1)], np.uint8(0))
                rows += by_group(part, around=around, ids=chunk["id"].to_numpy()[block.first + owner], texts=chunk["row"].to_numpy()[block.first + owner],
                                 at=(places - block.offsets[owner]).astype(np.int32), left=left.astype(np.uint8), right=right.astype(np.uint8))
        return pa.table({"part": pa.array([r["group"] for r in rows], pa.int32())}
                        | {x: pa.array([r[x] for r in rows], pa.binary()) for x in ("around", "ids", "texts", "at", "left", "right")})

    def cut(documents: pa.Table, found: pa.Table) -> pa.Table:
        """A bucket of documents without the spans found in them, or the figures of each."""
        owners, starts, stops = (joined(found[x], t) for x, t in (("texts", "i8"), ("starts", "i4"), ("stops", "i4")))
        order = np.argsort(owners, kind="stable")
        owners, starts, stops = owners[order], starts[order], stops[order]
        figures, texts = [], []
        for chunk in documents.to_batches():
            for block in blocks(chunk[text]):
                own = chunk["row"].to_numpy()[block.first : block.last]
                low, high = np.searchsorted(owners, own), np.searchsorted(owners, own, "right")
                doc, place = runs(high - low)
                span = low[doc] + place
                change = np.zeros(len(block.data) + 1, np.int32)
                np.add.at(change, block.offsets[doc] + starts[span], 1)
                np.add.at(change, block.offsets[doc] + stops[span], -1)
                gone = np.cumsum(change)[:-1] > 0
                for k, (start, stop) in enumerate(zip(block.offsets[:-1], block.offsets[1:])):
                    off, data = gone[start:stop], block.data[start:stop]
                    kept = data[~off].tobytes() if high[k] > low[k] else data.tobytes()
                    if report:
                        figures.append((len(off), int(off.sum()), int((np.diff(off.astype(np.int8), prepend=0) == 1).sum()), hashlib.sha256(kept).hexdigest()))
                    else:
                        texts.append(kept.decode(errors="ignore") if chunk[text][block.first + k].is_valid else None)
        if report:
            return pa.table([documents[doc_id], *map(list, zip(*figures))] if figures else [[]] * 5, names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])
        return documents.select(names).set_column(names.index(text), text, pa.array(texts, pa.string()))

    dealt = frame.where("id is not null").select("id", F.col(text).alias("text")).mapInArrow(deal_anchors, "part int, keys binary, ids binary")
    shared = dealt.groupBy("part").applyInArrow(lambda table: shared_keys(table, parts), "bucket int, part int, keys binary")
    around = frame.groupBy("bucket").cogroup(shared.groupBy("bucket")).applyInArrow(
        find_surroundings, "part int, around binary, ids binary, texts binary, at binary, left binary, right binary")
    found = around.groupBy("part").applyInArrow(lambda table: earlier_copies(table, parts), "bucket int, texts binary, starts binary, stops binary")
    if report:
        kind = docs.schema["doc_id"].dataType.simpleString()
        result = f"doc_id {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"
    else:
        result = ", ".join(f"c{k} {field.dataType.simpleString()}" for k, field in enumerate(docs.schema))
    kept = frame.groupBy("bucket").cogroup(found.groupBy("bucket")).applyInArrow(cut, result)
    return kept if report else kept.toDF(*docs.columns)


def document_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """For every document, how much of it repeats earlier documents, and a digest of the rest."""
    return remove_repeats(spark, spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text"), report=True)
