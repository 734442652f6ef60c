"""The trie of all openings that conversations share.

A turn becomes an id of fixed width, big-endian: its length and a digest of its role
and text. A conversation is then a string of bytes, and equal openings are equal
prefixes. Spark sorts the distinct strings over the cluster; each task builds adaptive
radix trees over its stretch of them and emits a node at every depth that is a whole
number of turns. What the trees tell of a node adds up, so openings that lie in several
stretches need one small sum, however many conversations share them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ..session import run_folder, ship_package
from .radix_tree import Node, common_bytes

LENGTH_BYTES, DIGEST_BYTES = 4, 16
TURN_BYTES = LENGTH_BYTES + DIGEST_BYTES
ROOT = bytes(DIGEST_BYTES)
# Conversations whose strings one tree holds at a time, and their bytes.
TREE_KEYS, TREE_BYTES = 50_000, 64 << 20
# Conversation ids hashed at once, and rows handed to Spark at once.
BLOCK_IDS, BATCH_ROWS = 8192, 256

SUMS = "n_convs long, chars long, distinct_chars long, n_children long, n_leaves long"
NODES = f"node binary, parent binary, depth long, conv_id long, {SUMS}"
STRETCHES = "first binary, last binary"


def _names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for at in range(0, batch.num_rows, BATCH_ROWS):
            yield from zip(*(c.to_pylist() for c in batch.slice(at, BATCH_ROWS).columns))


def _batches(rows: Iterable[tuple], schema: str) -> Iterator[pa.RecordBatch]:
    kinds = [pa.binary() if field.endswith("binary") else pa.int64() for field in schema.split(", ")]
    for part in batched(rows, BATCH_ROWS):
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part), kinds)], _names(schema))


def node_ids(key: bytes) -> list[bytes]:
    """Ids of the nodes that a conversation's string leads through, the root first."""
    ids = [ROOT]
    for at in range(0, len(key), TURN_BYTES):
        ids.append(hashlib.blake2b(ids[-1] + key[at : at + TURN_BYTES], digest_size=DIGEST_BYTES).digest())
    return ids


def _turn_chars(key: bytes, depth: int) -> int:
    """Characters in the text of the turn that ends at ``depth``."""
    at = (depth - 1) * TURN_BYTES
    return int.from_bytes(key[at : at + LENGTH_BYTES]) if depth else 0


def tree_nodes(root: Node) -> Iterator[tuple]:
    """A row of ``NODES`` for every opening in a tree whose values are (conversations, smallest id).

    ``chars`` adds up, over the subtree, each node's last text for every conversation,
    ``distinct_chars`` once.
    """
    key, ids = bytearray(), [ROOT]
    # Each entry: the tree's node, its children yet to visit, and the sums below it.
    stack = [(root, iter(root.children), [0, None, 0, 0, 0, 0])]
    while stack:
        node, children, below = stack[-1]
        if (entry := next(children, None)) is not None:
            child = entry[1]
            key += child.path
            for depth in range(len(ids), len(key) // TURN_BYTES + 1):
                turn = bytes(key[(depth - 1) * TURN_BYTES : depth * TURN_BYTES])
                ids.append(hashlib.blake2b(ids[-1] + turn, digest_size=DIGEST_BYTES).digest())
            stack.append((child, iter(child.children), [0, None, 0, 0, 0, 0]))
            continue
        stack.pop()
        n, least, chars, distinct, heads, leaves = below
        if node.value is not None:
            n += node.value[0]
            least = node.value[1] if least is None else min(least, node.value[1])
        above = len(key) - len(node.path)
        # Whole turns end on this path at these depths; the root is one as well.
        while len(ids) - 1 > above // TURN_BYTES or (not stack and ids):
            depth = len(ids) - 1
            own = _turn_chars(key, depth)
            chars, distinct, leaves = chars + n * own, distinct + own, leaves if heads else 1
            yield ids.pop(), ids[-1] if ids else None, depth, least, n, chars, distinct, heads, leaves
            heads = 1
        del key[above:]
        if stack:
            sums = stack[-1][2]
            sums[0] += n
            sums[1] = least if sums[1] is None else sums[1] if least is None else min(sums[1], least)
            for i, more in enumerate((chars, distinct, heads, leaves), 2):
                sums[i] += more


def seam_corrections(before: bytes, after: bytes) -> Iterator[tuple]:
    """Rows of ``NODES`` that take back what two neighbouring trees both counted.

    ``before`` is the last string of one tree, ``after`` the first of the next.
    """
    shared = common_bytes(before, after) // TURN_BYTES
    ids = node_ids(after[: shared * TURN_BYTES])
    continued = shared * TURN_BYTES == len(before)  # then it isn't a leaf after all
    twice = 0
    for depth in range(shared, -1, -1):
        twice += _turn_chars(after, depth)
        yield ids[depth], ids[depth - 1] if depth else None, depth, None, 0, 0, -twice, -int(depth < shared), -int(continued)


def _conversation_strings(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """``conv_id``, its string of turn ids (``key``) and the node where it ends."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    # The role's length keeps role and text apart.
    digest = F.sha2(F.concat_ws(":", F.length(role), F.concat(role, text)), 256)
    turn_id = F.concat(F.lpad(F.hex(F.length(text)), 2 * LENGTH_BYTES, "0"), F.substring(digest, 1, 2 * DIGEST_BYTES))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), F.unhex(turn_id).alias("id"))
    if conversations is not None:
        rows = rows.union(conversations.select(F.col("conv_id").cast("long"), F.lit(None).cast("long"), F.lit(None).cast("binary")))

    def run(batches):
        def strings():
            for conv_id, group in groupby(_rows(batches), itemgetter(0)):
                key = b"".join(turn[2] for turn in group if turn[2] is not None)
                yield conv_id, key, node_ids(key)[-1]

        yield from _batches(strings(), "conv_id long, key binary, node binary")

    ordered = rows.where("conv_id is not null").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "id")
    return ordered.mapInArrow(run, "conv_id long, key binary, node binary")


def _tree_rows(strings: DataFrame) -> DataFrame:
    """Nodes of the trees over sorted stretches of distinct strings, and the stretches' ends."""

    def run(batches):
        def rows():
            tree, first, last, keys, size = Node(), None, None, 0, 0
            for key, n, least in _rows(batches):
                if keys == TREE_KEYS or size > TREE_BYTES:
                    yield from ((*node, None, None) for node in tree_nodes(tree))
                    yield (*[None] * 9, first, last)
                    tree, first, keys, size = Node(), None, 0, 0
                tree.insert(key, (n, least))
                first, last, keys, size = key if first is None else first, key, keys + 1, size + len(key)
            if keys:
                yield from ((*node, None, None) for node in tree_nodes(tree))
                yield (*[None] * 9, first, last)

        yield from _batches(rows(), f"{NODES}, {STRETCHES}")

    distinct = strings.groupBy("key").agg(F.count("*").alias("n"), F.min("conv_id").alias("least"))
    return distinct.repartitionByRange("key").sortWithinPartitions("key").mapInArrow(run, f"{NODES}, {STRETCHES}")


def _seams(stretches: DataFrame) -> DataFrame:
    """Corrections for all neighbouring stretches; there are about as many as tasks."""

    def run(batches):
        def rows():
            before = None
            for first, last in _rows(batches):
                if before is not None:
                    yield from seam_corrections(before, first)
                before = last

        yield from _batches(rows(), NODES)

    return stretches.repartition(1).sortWithinPartitions("first").mapInArrow(run, NODES)


def _ends(strings: DataFrame) -> DataFrame:
    """``ends_sha256`` of every ``node`` where conversations end.

    Ids are sorted over the cluster and joined into blocks of text, so that only these
    pass through the task that hashes a node with very many of them.
    """

    def join(batches):
        def blocks():
            for node, group in groupby(_rows(batches), itemgetter(0)):
                for ids in batched((conv_id for _, conv_id in group), BLOCK_IDS):
                    yield node, ids[0], ",".join(map(str, ids)).encode()

        yield from _batches(blocks(), "node binary, first long, ids binary")

    def digest(batches):
        def hashes():
            for node, group in groupby(_rows(batches), itemgetter(0)):
                found = hashlib.sha256(next(group)[2])
                for _, _, ids in group:
                    found.update(b"," + ids)
                yield node, found.hexdigest().encode()

        yield from _batches(hashes(), "node binary, digest binary")

    blocks = (
        strings.select("node", "conv_id").repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
        .mapInArrow(join, "node binary, first long, ids binary")
    )
    hashed = blocks.repartition("node").sortWithinPartitions("node", "first").mapInArrow(digest, "node binary, digest binary")
    return hashed.select("node", F.col("digest").cast("string").alias("ends_sha256"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for every distinct opening of the conversations in ``turns``, the empty one included.

    Turns are ordered by ``turn``, null first, and those of equal number by their length
    and digest; repeated rows are turns of their own. A null ``role`` or ``text`` is an
    empty one. Turns without a ``conv_id`` belong to no conversation and are left out.
    ``conversations`` may name more ``conv_id`` values, for conversations without turns.
    Without any conversation there are no rows. Other columns are ignored. The ids of one
    conversation, 20 bytes a turn, are held as one value.

    An opening is named by ``conv_id``, the smallest of the ``n_convs`` conversations that
    start with it, and its ``depth`` in turns; ``parent_conv_id`` names the opening one turn
    shorter. ``n_children`` counts those one turn longer and ``n_leaves`` the ones under it
    that none continues. ``saved_tokens`` are the characters that needn't be repeated when
    each turn of the subtree is stored once. ``ends_sha256`` is the digest of the ids of the
    conversations that end here, ascending and joined by commas.
    """
    spark = turns.sparkSession
    ship_package(spark)
    folder = run_folder(spark, "prefix-trie")
    _conversation_strings(turns, conversations).write.parquet(f"{folder}/strings")
    strings = spark.read.parquet(f"{folder}/strings")
    _tree_rows(strings).write.parquet(f"{folder}/trees")
    trees = spark.read.parquet(f"{folder}/trees")
    parts = trees.where("first is null").select(*_names(NODES)).union(_seams(trees.where("first is not null").select("first", "last")))
    nodes = parts.groupBy("node", "parent", "depth").agg(
        F.min("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in _names(SUMS))
    )
    nodes.write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")
    parents = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(parents, "parent", "left").join(_ends(strings), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
        (F.col("chars") - F.col("distinct_chars")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )
