"""Near-duplicate documents by a chosen-path join of their word shingles.

Each distinct set of shingles gets a signature of minwise values. In each of several independent
trees, a document follows a path chosen by a few of these values, and documents that end in the
same node are likely to be similar. A node that is still large branches again by a further value,
until all nodes are small. These are compared exhaustively on the signatures; every pair found is
confirmed on the full sets. Wherever a node then still holds several groups, all members that may
link them are compared on their full sets in that node. Large nodes are compared like that as well,
part by part, so that no pair is lost because its node had to branch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.llm.components import components
from gridlake.llm.text import LOWER, U64, Texts, by_id, byte_hashes, materialize, mix, run_hashes, slices, split_words
from gridlake.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.75
VALUES = 128
#: Independent trees. Two texts of exactly the wanted similarity share a node in one of them but for 2 cases in a million.
TREES = 16
#: Trees whose pairs are confirmed one by one; the others only link the groups that these leave apart.
FIRST_TREES = 4
#: Nodes up to this size are compared exhaustively.
NODE_SIZE = 2048
#: How often a node branches before the rest, mostly nearly equal documents, is dealt out around a few members.
LEVELS = 8
PIVOTS = 8
#: Shares of equal signature values: below the first, a pair isn't checked; from the second, it is surely linked.
MAYBE, SURELY = 0.60, 0.88

_draw = np.random.default_rng(5)
_FACTORS = _draw.integers(1, 1 << 63, VALUES, dtype=np.uint64) * U64(2) + U64(1)
#: The two values that start the path of each tree.
_ROOTS = [tuple(_draw.choice(VALUES, 2, replace=False).tolist()) for _ in range(TREES)]


def shingle_sets(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct shingles, ascending, and where each text's begin (one more than texts)."""
    words = split_words(texts)
    hashes = byte_hashes(LOWER[texts.data], words.start, words.end)
    count = np.diff(words.first)
    shingles = np.where(count >= SHINGLE_WORDS, count - SHINGLE_WORDS + 1, np.minimum(count, 1))
    row = np.repeat(np.arange(len(texts)), shingles)
    start = words.first[row] + np.arange(len(row)) - np.repeat(np.cumsum(shingles) - shingles, shingles)
    found = run_hashes(hashes, start, np.minimum(start + SHINGLE_WORDS, words.first[row + 1]))
    order = np.lexsort((found, row))
    found, row = found[order], row[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (row[1:] != row[:-1])
    return found[new], np.searchsorted(row[new], np.arange(len(texts) + 1))


def sketch(docs: DataFrame) -> DataFrame:
    """Per row: size and digest of the shingle set, its signature, and its first node in each tree."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches, "text"):
            sets, first = shingle_sets(texts)
            size = np.diff(first)
            full = np.flatnonzero(size)
            signature = np.zeros((len(texts), VALUES), np.uint8)
            nodes = np.zeros((len(texts), TREES), U64)
            low = np.zeros((2, len(texts)), U64)
            if len(full):
                low[0, full] = np.add.reduceat(mix(sets), first[full])
                low[1, full] = np.bitwise_xor.reduceat(mix(sets + U64(1)), first[full])
                for k, factor in enumerate(_FACTORS):
                    value = mix(np.minimum.reduceat(sets * factor, first[full]))
                    signature[full, k] = value & U64(255)
                    for tree, chosen in enumerate(_ROOTS):
                        if k in chosen:
                            nodes[full, tree] += mix(value + U64(tree * VALUES + k))
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch.column("doc_id").cast(pa.int64()),
                    "n_shingles": size,
                    "set_a": low[0].view(np.int64),
                    "set_b": low[1].view(np.int64),
                    "signature": pa.array([s.tobytes() for s in signature], pa.binary()),
                    "nodes": pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1) * TREES, pa.int32()), pa.array(nodes.view(np.int64).ravel())),
                }
            )

    schema = "doc_id long, n_shingles long, set_a long, set_b long, signature binary, nodes array<long>"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def compare_node(ids: np.ndarray, signatures: np.ndarray) -> list[tuple[int, int]]:
    """Pairs of a node that are probably linked, enough to connect most of its groups.

    Of the pairs that surely are linked, a spanning forest is enough; of its other partners, a document
    is paired with the most similar one.
    """
    group = np.arange(len(ids))
    pairs: list[tuple[int, int]] = []
    for i in range(len(ids) - 1):
        others = np.flatnonzero(group[i + 1 :] != group[i]) + i + 1
        equal = agreement(signatures, others, i)
        for j in others[equal >= SURELY].tolist():
            if group[i] != group[j]:
                pairs.append((int(ids[i]), int(ids[j])))
                group[group == group[j]] = group[i]
        maybe = (equal >= MAYBE) & (group[others] != group[i])
        if maybe.any():
            pairs.append((int(ids[i]), int(ids[others[np.where(maybe, equal, 0).argmax()]])))
    return pairs


def agreement(signatures: np.ndarray, others: np.ndarray, i: int) -> np.ndarray:
    """Shares of equal values between the signature ``i`` and those of ``others``."""
    return np.count_nonzero(signatures[others] == signatures[i], axis=1) / VALUES


def similar(x: np.ndarray, y: np.ndarray, similarity: float = SIMILARITY) -> bool:
    """Whether two sets of distinct hashes reach ``similarity``."""
    if min(len(x), len(y)) < similarity * max(len(x), len(y)) - 1e-9:
        return False
    both = len(np.intersect1d(x, y, assume_unique=True))
    return both >= similarity * (len(x) + len(y) - both) - 1e-9


def connect_node(ids: np.ndarray, signatures: np.ndarray, group: np.ndarray, sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links between the groups of a node, confirmed on the full sets; one link is enough to join two groups."""
    group = np.unique(group, return_inverse=True)[1]
    links: list[tuple[int, int]] = []
    for i in range(len(ids) - 1):
        others = np.flatnonzero(group[i + 1 :] != group[i]) + i + 1
        equal = agreement(signatures, others, i)
        order = np.argsort(-equal, kind="stable")
        for j in others[order[equal[order] >= MAYBE]].tolist():
            if group[i] != group[j] and similar(sets[i], sets[j]):
                links.append((int(ids[i]), int(ids[j])))
                group[group == group[j]] = group[i]
    return links


def open_members(signatures: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Which members of a node may be linked to a member of another group."""
    found = np.zeros(len(group), bool)
    for i in range(len(group) - 1):
        others = np.flatnonzero(group[i + 1 :] != group[i]) + i + 1
        others = others[agreement(signatures, others, i) >= MAYBE]
        found[others] = True
        found[i] |= len(others) > 0
    return found


def visit_nodes(rows: DataFrame, task: str) -> DataFrame:
    """Go through all nodes in ``rows`` (``node``, ``id``, ``signature``); each node is one task's work.

    Task ``pair`` gives likely links as ``a``, ``b``. With a ``component`` for each row, ``open`` gives the
    members that may be linked to another one, as node ``a`` and id ``b``. With ``shingles`` too, ``connect``
    gives confirmed links between components.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: pa.Table | None = None
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([rest, table]) if rest is not None else table
            node = table["node"].to_numpy()
            cut = int(np.searchsorted(node, node[-1]))
            rest = table.slice(cut)
            yield from compare(table.slice(0, cut))
        if rest is not None:
            yield from compare(rest)

    def compare(table: pa.Table) -> Iterator[pa.RecordBatch]:
        if not table.num_rows:
            return
        node, ids = table["node"].to_numpy(), table["id"].to_numpy()
        signatures = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint8).reshape(-1, VALUES)
        first = np.append(np.flatnonzero(np.append(True, node[1:] != node[:-1])), len(node))
        pairs: list[tuple[int, int]] = []
        if task == "open":
            group = table["component"].to_numpy()
            keep = np.concatenate([open_members(signatures[a:b], group[a:b]) for a, b in zip(first, first[1:])])
            yield pa.RecordBatch.from_pydict({"a": node[keep], "b": ids[keep]})
            return
        if task == "connect":
            group, sets = table["component"].to_numpy(), [np.frombuffer(x.as_buffer(), U64) for x in table["shingles"]]
            for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
                pairs += connect_node(ids[a:b], signatures[a:b], group[a:b], sets[a:b])
        else:
            size = np.diff(first)
            two = first[:-1][size == 2]
            alike = two[(signatures[two] == signatures[two + 1]).mean(axis=1) >= MAYBE]
            pairs += zip(ids[alike].tolist(), ids[alike + 1].tolist())
            for a, b in zip(first[:-1][size > 2].tolist(), first[1:][size > 2].tolist()):
                pairs += compare_node(ids[a:b], signatures[a:b])
        yield pa.RecordBatch.from_pydict({"a": pa.array([min(p) for p in pairs], pa.int64()), "b": pa.array([max(p) for p in pairs], pa.int64())})

    return rows.repartition("node").sortWithinPartitions("node", "id").mapInArrow(run, "a long, b long").distinct()


def part_pairs(large: DataFrame, groups: DataFrame) -> DataFrame:
    """The ``large`` nodes (``node``, ``id``) that hold several ``groups``, as nodes of bounded size: ``node``, ``id``.

    Each node is dealt out over parts, and every two of its parts form a node, in which all their members meet.
    """
    rows = large.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed = rows.groupBy("node").agg(F.min("component").alias("x"), F.max("component").alias("y"), F.count("*").alias("size"))
    parts = mixed.where("x < y").select("node", F.ceil(F.col("size") * 2 / NODE_SIZE).alias("parts"))
    dealt = large.join(parts, "node").withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
    dealt = dealt.select("node", "id", "part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("other"))
    # Of a part's own pairs, those with other parts are enough: there are at least two.
    return dealt.where("part != other").select(F.xxhash64("node", F.least("part", "other"), F.greatest("part", "other")).alias("node"), "id")


def connect_groups(docs: DataFrame, members: DataFrame, sets: DataFrame, groups: DataFrame) -> DataFrame:
    """Links between different ``groups`` (``id``, ``component``) that meet in a node."""
    rows = members.select("node", "id").join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed = rows.groupBy("node").agg(F.min("component").alias("x"), F.max("component").alias("y"), F.count("*").alias("n"))
    signed = sets.select("id", "signature")
    rows = materialize(rows.join(mixed.where("x < y").select("node"), "node"), "mixed-nodes")
    # Only members with a likely partner in another group need their full sets.
    wanted = visit_nodes(rows.join(signed, "id"), "open").toDF("node", "id")
    rows = materialize(rows.join(wanted, ["node", "id"]), "open-members")
    full = full_sets(docs, rows.select(F.col("id").alias("doc_id")).distinct())
    return visit_nodes(rows.join(signed.join(full, "id"), "id"), "connect")


def grow_trees(sets: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """The nodes in which ``sets`` (``id``, ``signature``, ``nodes``) meet: ``node``, ``id`` and ``tree``.

    A document's path depends on its own signature and the sizes of the nodes on it alone. No node
    has many more than ``NODE_SIZE`` members. Not all pairs of a larger node meet again in the nodes
    that it branches into, so the trees' first nodes (``node``, ``id``) that were larger come second.
    """
    rows = sets.select("id", F.posexplode("nodes").alias("tree", "node"))
    members = branched = None
    for level in range(LEVELS + 1):
        sizes = rows.groupBy("node").agg(F.count("*").alias("size")).where("size > 1")
        met = materialize(rows.join(sizes, "node"), "nodes")
        large = met.where(F.col("size") > NODE_SIZE)
        last = not large.head(1)
        small = met.where(F.col("size") <= NODE_SIZE).select("node", "id", "tree")
        members = small if members is None else members.union(small)
        if last:
            return members, branched
        if branched is None:
            branched = large.select("node", "id")
        if level < LEVELS:
            # A further value leads on from each node, and two of them from every third node.
            value = "unhex(substring(hex(signature), 1 + 2 * pmod(xxhash64(node, {0}), %d), 2))" % VALUES
            path = "xxhash64(node, {0}, " + value + ")"
            paths = f"IF(pmod(node, 3) = 0, array({path.format(0)}, {path.format(1)}), array({path.format(0)}))"
            rows = large.join(sets.select("id", "signature"), "id").select("id", "tree", F.explode(F.expr(paths)).alias("node"))
    # Most documents that agree in so many values are linked to a few drawn ones, which join every part of the node.
    blocks = F.ceil(F.col("size") / NODE_SIZE)
    drawn = [F.min(F.struct(F.xxhash64("id", F.lit(k)), "id"))["id"] for k in range(PIVOTS)]
    pivots = large.groupBy("node", "tree", "size").agg(F.array_distinct(F.array(*drawn)).alias("ids"))
    pivots = pivots.select("node", "tree", "size", F.explode("ids").alias("id"))
    everywhere = pivots.select("node", "id", "tree", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("block"))
    dealt = large.select("node", "id", "tree", F.pmod(F.xxhash64("id"), blocks).alias("block")).union(everywhere).distinct()
    return members.union(dealt.select(F.xxhash64("node", "block").alias("node"), "id", "tree")), branched


def full_sets(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``id`` and ``shingles``, the full set, of the documents in ``ids`` (``doc_id``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches, "text"):
            sets, first = shingle_sets(texts)
            values = [sets[a:b].tobytes() for a, b in zip(first, first[1:])]
            yield pa.RecordBatch.from_pydict({"id": batch.column("doc_id").cast(pa.int64()), "shingles": pa.array(values, pa.binary())})

    chosen = by_id(docs.select("doc_id", "text"), materialize(ids, "compared"), "left_semi")
    return materialize(chosen.mapInArrow(run, "id long, shingles binary"), "shingles")


def confirm(docs: DataFrame, pairs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The ``pairs`` whose full shingle sets reach ``similarity``."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = zip(batch.column("x"), batch.column("y"))
            keep = [similar(np.frombuffer(x.as_buffer(), U64), np.frombuffer(y.as_buffer(), U64), similarity) for x, y in both]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    sets = full_sets(docs, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
    x = sets.select(F.col("id").alias("a"), F.col("shingles").alias("x"))
    y = sets.select(F.col("id").alias("b"), F.col("shingles").alias("y"))
    return pairs.join(x, "a").join(y, "b").select("a", "b", "x", "y").mapInArrow(check, "a long, b long")


def group_near_duplicates(docs: DataFrame) -> DataFrame:
    """The group of each row of ``docs`` (``doc_id``, unique; ``text``).

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ``doc_id`` reachable over links)
    and ``kept`` (whether that is the document itself). Texts without words have no shingles and no
    links; shorter texts than a shingle count as one.
    """
    rows = materialize(sketch(docs), "sketches")
    key = ["n_shingles", "set_a", "set_b"]
    sets = rows.where("n_shingles > 0").groupBy(*key).agg(F.min("doc_id").alias("id"), F.min_by(F.struct("signature", "nodes"), "doc_id").alias("s"))
    sets = materialize(sets.select(*key, "id", "s.*"), "sets")
    members, branched = grow_trees(sets)
    first = members.where(F.col("tree") < FIRST_TREES)
    pairs = visit_nodes(first.join(sets.select("id", "signature"), "id"), "pair")
    links = materialize(confirm(docs, materialize(pairs, "pairs")), "links")
    groups = components(links)
    further = materialize(connect_groups(docs, members, sets, groups), "links")
    if further.head(1):
        links = links.union(further)
        groups = components(links)
    if branched is not None:
        apart = materialize(part_pairs(branched, groups), "parts")
        further = materialize(connect_groups(docs, apart, sets, groups), "links") if apart.head(1) else apart
        if further.head(1):
            groups = components(links.union(further))
    named = sets.select(*key, "id").join(groups, "id", "left").select(*key, F.coalesce("component", "id").alias("component"))
    found = rows.select("doc_id", *key).join(named, key, "left")
    found = found.select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return group_near_duplicates(read_table(spark, tables_dir, "documents"))
