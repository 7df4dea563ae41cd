"""Group documents whose SimHash fingerprints differ in few bits, by joining a binary trie with itself.

A fingerprint has a bit where over half the hashes of the text's three-word shingles have it. Equal
fingerprints are one node. The join walks down the trie in pairs of subtrees, adds up the bits in
which the two differ, and leaves a pair as soon as these are too many, or when all leaves of both
are linked already.

One trie of everything does not fit into a task, and near its root nearly all pairs are alive. So the
64 bits are cut into six blocks: two fingerprints that differ in three bits at most are equal in
three blocks at least. For each of the twenty choices of three blocks there is a trie that starts with
these; the pair meets in one subtree below them, and every such subtree is joined by itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.llm.graph import connected, in_blocks, stored, united
from orderpulse.sources.tables import new_run_dir

MOST_BITS = 3
SHINGLE_WORDS = 3
SEED = 42
#: First bit and width of the blocks of a fingerprint.
BIT_BLOCKS = [(0, 11), (11, 11), (22, 11), (33, 11), (44, 10), (54, 10)]
#: A subtree with more leaves than this is joined in several tasks.
MOST_LEAVES = 50_000
PAIRS_AT_ONCE = 1 << 14


def fingerprint(text: bytes) -> int:
    """The 64-bit SimHash of a text's shingles, each as often as it occurs; 0 without words.

    Words are what white space separates, with A-Z in lower case. Fewer than three words are one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    shingles = zip(*(words[k:] for k in range(SHINGLE_WORDS))) if len(words) >= SHINGLE_WORDS else [words]
    bits, n = np.zeros(64, np.int64), 0
    for some in batched(shingles, 100_000):
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(x), SEED) for x in some], "<u8")
        bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        n += len(hashes)
    return int(np.packbits(2 * bits > n, bitorder="little").view("<u8")[0])


def add_fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """doc_id and node: the fingerprint as a signed 64-bit integer."""
    for batch in batches:
        texts = batch["text"].cast(pa.large_binary())
        codes = np.array([fingerprint(x.as_py() or b"") for x in texts], np.uint64)
        yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "node": codes.view(np.int64)})


def in_tries(node: Column) -> Column:
    """For each choice of three blocks: the subtree (choice and the blocks' bits) and the other bits."""
    def packed(chosen: tuple[tuple[int, int], ...], start: int) -> Column:
        value = F.lit(start).cast("bigint")
        for first, width in chosen:
            value = F.shiftleft(value, width).bitwiseOR(F.shiftrightunsigned(node, first).bitwiseAND(F.lit((1 << width) - 1).cast("bigint")))
        return value

    return F.array(*(F.struct(packed(chosen, k + 1).alias("bucket"), packed(tuple(x for x in BIT_BLOCKS if x not in chosen), 0).alias("rest"))
                     for k, chosen in enumerate(combinations(BIT_BLOCKS, 3))))


def join_tries(bucket: np.ndarray, rest: np.ndarray, leaf: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """The classes of leaves after all links within the subtrees (buckets).

    Place i of a subtree holds the bits rest[i] and leaf[i]; classes[leaf] is what is linked so far.
    A trie node is a range of places in the order of their bits. Pairs wait on a stack, those with
    fewer differing bits above the others, so that most pairs of a dense group are found linked.
    """
    _, tree = np.unique(bucket, return_inverse=True)
    codes = tree.astype(np.uint64) << np.uint64(33) | rest.astype(np.uint64)
    codes, first = np.unique(codes, return_index=True)
    leaf, tree = leaf[first], tree[first]
    starts = np.flatnonzero(np.append(True, tree[1:] != tree[:-1]))
    stops = np.append(starts[1:], len(codes))
    waiting = [np.stack([starts, stops, starts, stops, np.full(len(starts), 32), np.zeros(len(starts), np.int64)])]
    own = classes[leaf]
    changes = np.append(0, np.cumsum(own[1:] != own[:-1]))
    while waiting:
        pairs = waiting.pop()
        if pairs.shape[1] > PAIRS_AT_ONCE:
            waiting.append(pairs[:, :-PAIRS_AT_ONCE])
            pairs = pairs[:, -PAIRS_AT_ONCE:]
        a, a_end, b, b_end, bit, differing = pairs
        linked = (own[a] == own[b]) & (changes[a] == changes[a_end - 1]) & (changes[b] == changes[b_end - 1])
        single = (a_end - a == 1) & (b_end - b == 1)
        at = np.flatnonzero(single & ~linked)
        near = at[np.bitwise_count(codes[a[at]] ^ codes[b[at]]) <= MOST_BITS]
        if len(near):
            classes = united(classes, leaf[a[near]], leaf[b[near]])
            own = classes[leaf]
            changes = np.append(0, np.cumsum(own[1:] != own[:-1]))
        a, a_end, b, b_end, bit, differing = pairs[:, ~single & ~linked & (bit >= 0)]
        if not len(a):
            continue
        place = bit.astype(np.uint64)
        one = np.uint64(1)
        a_cut, b_cut = (np.clip(np.searchsorted(codes, (codes[x] >> place | one) << place), x, end) for x, end in ((a, a_end), (b, b_end)))
        same = a == b
        crossed = [np.stack([a, a_cut, b_cut, b_end, bit - 1, differing + 1]), np.stack([a_cut, a_end, b, b_cut, bit - 1, differing + 1])[:, ~same]]
        straight = [np.stack([a, a_cut, b, b_cut, bit - 1, differing]), np.stack([a_cut, a_end, b_cut, b_end, bit - 1, differing])]
        for found in (np.concatenate(crossed, axis=1), np.concatenate(straight, axis=1)):
            found = found[:, (found[0] < found[1]) & (found[2] < found[3]) & (found[5] <= MOST_BITS)]
            if found.shape[1]:
                waiting.append(found)
    return classes


def new_links(table: pa.Table) -> pa.Table:
    """Links a, b that join all classes of nodes which the table's subtrees link."""
    nodes, leaf = np.unique(table["node"].to_numpy(), return_inverse=True)
    classes = np.arange(len(nodes))
    if "class" in table.column_names:
        first = np.unique(table["class"].to_numpy(), return_index=True, return_inverse=True)
        classes = united(classes, leaf, leaf[first[1]][first[2]])
    joined = join_tries(table["bucket"].to_numpy(), table["rest"].to_numpy(), leaf, classes)
    moved = np.flatnonzero((classes == np.arange(len(nodes))) & (joined != classes))
    return pa.table({"a": nodes[moved], "b": nodes[joined[moved]]})


def group_by_fingerprint(spark: SparkSession, docs: DataFrame, most_leaves: int = MOST_LEAVES) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id of every row.

    Rows are linked if their fingerprints differ in three bits or fewer; component_id is the smallest
    doc_id that links lead to. Null and empty texts have the fingerprint zero and are linked like any
    other. Repeated rows have one component. In a component whose rows all lack a doc_id,
    component_id is null. Writes its steps below spark.checkpoint.dir. No join is a broadcast join, so
    the driver's memory does not grow with the rows.
    """
    folder = new_run_dir(spark, "simhash")
    kind = docs.schema["doc_id"].dataType.simpleString()
    signed = stored(docs.select("doc_id", "text").mapInArrow(add_fingerprints, f"doc_id {kind}, node bigint"), folder, "signed")
    nodes = signed.groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    places = nodes.select("node", F.inline(in_tries(F.col("node"))))
    shared = places.groupBy("bucket").agg(F.count("*").alias("leaves")).where("leaves > 1")
    members = stored(places.join(shared.hint("merge"), "bucket"), folder, "members")
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), members.count() // most_leaves + 1)
    # A subtree of many leaves is dealt to several tasks here; what they cannot see is joined below.
    part = F.pmod(F.xxhash64("bucket", F.pmod(F.xxhash64("node"), F.ceil(F.col("leaves") / most_leaves))), F.lit(tasks))
    links = stored(members.groupBy(part.alias("part")).applyInArrow(new_links, "a bigint, b bigint"), folder, "links")
    classes = connected(links, folder, "classes")
    large = members.where(F.col("leaves") > most_leaves)
    if not large.isEmpty():
        large = large.join(classes.hint("merge"), "node", "left").withColumn("class", F.coalesce("class", "node")).withColumn("weight", F.lit(1))
        more = in_blocks(large, most_leaves).groupBy("bucket", "block", "seekers").applyInArrow(new_links, "a bigint, b bigint")
        classes = connected(links.unionByName(stored(more, folder, "more-links")), folder, "all-classes")
    grouped = nodes.join(classes.hint("merge"), "node", "left").withColumn("class", F.coalesce("class", "node"))
    names = grouped.groupBy("class").agg(F.min("doc_id").alias("component_id"))
    named = grouped.select("node", "class").join(names.hint("merge"), "class").select("node", "component_id")
    return signed.join(named.hint("merge"), "node").select("doc_id", F.lower(F.lpad(F.hex("node"), 16, "0")).alias("fingerprint"), "component_id")


def document_components(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint and component of every document."""
    return group_by_fingerprint(spark, spark.read.parquet(f"{tables}/documents.parquet"))
