"""Documents that share most of their word shingles, joined through prefix trees.

Two documents link when the Jaccard similarity of their sets of five-word shingles
reaches the threshold.  Shingles have one global order, rare ones first, and linked
sets have one of their first few shingles in common; only sets that meet in such a
shingle are compared.  In a group of sets that meet, one leader is compared with all
others first, which joins most groups of copies at a cost linear in their size;
only sets that are then still apart are compared with each other.  A comparison
stores the sets to check in a trie and walks it with the leader's set: the overlap of
a common beginning is counted once, and a subtree is left as soon as the shingles
that remain cannot reach the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.rolling import LOWER, Chunk, PrefixHash, scramble, split_words, text_chunks, word_hashes
from eventide.operators.components import connected_components
from eventide.session import stored

SHINGLE = 5
# Jaccard similarity of at least 4/5: 5 * shared >= 4 * union, that is 9 * shared >= 4 * (size + size).
CELL_BITS = 18
MEMBERS = 500
ROUNDS = 1


def shingle_sets(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of every text in ascending order, and each text's first one.

    A text of fewer than SHINGLE words has its whole word sequence as only shingle.
    """
    words = split_words(chunk)
    sums = PrefixHash(word_hashes(chunk.data, words, LOWER))
    counts = np.diff(words.bounds)
    row = words.rows()
    at = np.flatnonzero(words.bounds[row + 1] - np.arange(len(row)) >= SHINGLE)
    short = (counts > 0) & (counts < SHINGLE)
    start = np.concatenate([at, words.bounds[:-1][short]])
    length = np.concatenate([np.full(len(at), SHINGLE), counts[short]])
    owner = np.concatenate([row[at], np.flatnonzero(short)])
    value = scramble(sums.of(start, start + length) + length.astype(np.uint64))
    order = np.lexsort((value, owner))
    value, owner = value[order], owner[order]
    new = np.append(True, (value[1:] != value[:-1]) | (owner[1:] != owner[:-1]))[: len(value)]
    value, owner = value[new], owner[new]
    return value, np.searchsorted(owner, np.arange(chunk.rows + 1))


def _set_names(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A 64-bit name of every set; equal sets have equal names."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(scramble(values ^ np.uint64(0x5851F42D4C957F2D)))])
    return scramble(sums[bounds[1:]] - sums[bounds[:-1]] + np.diff(bounds).astype(np.uint64)).view(np.int64)


def named_sets(docs: DataFrame) -> DataFrame:
    """Size and name of every document's set, beside its id and ``copy``; the name is NULL for an empty one."""

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch.column(1)):
                values, bounds = shingle_sets(chunk)
                size = np.diff(bounds)
                ids = batch.column(0).slice(chunk.first, chunk.rows)
                yield pa.RecordBatch.from_arrays([ids, pa.array(size), pa.array(_set_names(values, bounds), mask=size == 0), batch.column(2).slice(chunk.first, chunk.rows)], ["doc_id", "n_shingles", "node", "copy"])

    return docs.mapInArrow(named, "doc_id long, n_shingles long, node long, copy long")


def _cells(values: np.ndarray) -> np.ndarray:
    return (values >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def shingle_frequencies(docs: DataFrame) -> np.ndarray:
    """How many documents have a shingle of each of 2**CELL_BITS hash cells: a table of fixed size."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << CELL_BITS, dtype=np.int64)
        for batch in batches:
            for chunk in text_chunks(batch.column(1)):
                total += np.bincount(_cells(shingle_sets(chunk)[0]), minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(total[used])], ["cell", "n"])

    cells = docs.mapInArrow(counted, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(1 << CELL_BITS, dtype=np.int64)
    out[cells.column("cell").to_numpy()] = cells.column("n").to_numpy()
    return out


def _meeting_points(docs: DataFrame) -> DataFrame:
    """(shingle, node, size, place): the shingles of each set of which a linked set must have one.

    ``place`` is the shingle's place in the set's global order.
    """
    frequency = docs.sparkSession.sparkContext.broadcast(shingle_frequencies(docs))

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch.column(1)):
                values, bounds = shingle_sets(chunk)
                size = np.diff(bounds)
                owner = np.repeat(np.arange(chunk.rows), size)
                order = np.lexsort((values, frequency.value[_cells(values)], owner))
                place = np.arange(len(values)) - bounds[owner]
                needed = size - (4 * size + 4) // 5 + 1
                some = np.flatnonzero(place < needed[owner])
                owner = owner[some]
                arrays = [values[order[some]].view(np.int64), _set_names(values, bounds)[owner], size[owner].astype(np.int32), place[some].astype(np.int32)]
                yield pa.RecordBatch.from_arrays([*map(pa.array, arrays)], ["shingle", "node", "size", "place"])

    return docs.mapInArrow(listed, "shingle long, node long, size int, place int")


def overlaps(probe: np.ndarray, sets: list[np.ndarray]) -> list[int]:
    """Numbers of the sets whose similarity with ``probe`` reaches the threshold.

    The sets, sorted, are the depth-first order of their trie; ``path`` holds the
    overlap at every depth of the current branch.
    """
    keys = [s.astype(">u8").tobytes() for s in sets]
    found, path, previous, dead = [], np.zeros(1, dtype=np.int64), np.zeros(0, dtype=np.uint64), -1
    for k in sorted(range(len(sets)), key=keys.__getitem__):
        own = sets[k]
        most = min(len(own), len(previous))
        differ = np.flatnonzero(own[:most] != previous[:most])
        shared = int(differ[0]) if len(differ) else most
        needed = -(-4 * (len(probe) + len(own)) // 9)
        if 0 <= dead <= shared and len(own) == len(previous):
            continue  # the branch was given up above the place where this set leaves it
        depth, path, dead, previous = min(shared, len(path) - 1), path[: shared + 1], -1, own
        while depth < len(own):
            ahead = own[depth : depth + 64]
            at = np.minimum(np.searchsorted(probe, ahead), len(probe) - 1)
            path = np.concatenate([path, path[-1] + np.cumsum(probe[at] == ahead)])
            depth += len(ahead)
            left = len(probe) - int(np.searchsorted(probe, ahead[-1], side="right"))
            if path[-1] + min(len(own) - depth, left) < needed:
                dead = depth
                break
        if dead < 0 and path[-1] >= needed:
            found.append(k)
    return found


def _linked(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (leader, node) that reach the threshold, as links (a, b).

    The sets of a leader are compared in groups of about MEMBERS, so that a leader of
    many is shared by many tasks.
    """
    pairs = stored(pairs.distinct(), "pairs")
    sizes = pairs.groupBy("leader").agg((F.count("*") / MEMBERS).cast("int").alias("groups"))
    dealt = pairs.join(sizes, "leader").withColumn("part", F.pmod(F.xxhash64("node"), F.col("groups") + 1).cast("int"))
    leaders = sizes.select("leader", F.col("leader").alias("node"), F.explode(F.sequence(F.lit(0), F.col("groups"))).alias("part"))
    members = dealt.select("leader", "node", "part").unionAll(leaders).join(texts, "node")
    shards = pairs.count() // (4 * MEMBERS) + 1
    members = members.withColumn("shard", F.pmod(F.xxhash64("leader", "part"), F.lit(shards)))

    def compared(shard: pa.Table) -> pa.Table:
        leader, node, part = (shard.column(c).to_numpy() for c in ("leader", "node", "part"))
        sets: list[np.ndarray] = []
        for chunk in text_chunks(shard.column("text")):
            values, bounds = shingle_sets(chunk)
            sets += np.split(values, bounds[1:-1])
        order = np.lexsort((node != leader, part, leader))
        heads = np.flatnonzero(node[order] == leader[order])
        a, b = [], []
        for head, end in zip(heads, np.append(heads[1:], len(order))):
            own = order[head + 1 : end]
            hits = [own[k] for k in overlaps(sets[order[head]], [sets[k] for k in own])]
            a += [leader[order[head]]] * len(hits)
            b += [node[k] for k in hits]
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return members.groupBy("shard").applyInArrow(compared, "a long, b long")


def _possible(a: str, b: str):
    """Whether sizes, and places in the global order, leave room for the threshold.

    Linked sets have nothing in common before their first common shingle, so there
    the rest of either set must be large enough.
    """
    size = lambda x: F.col(f"{x}size")
    rest = lambda x: F.col(f"{x}size") - F.col(f"{x}place")
    fitting = 5 * F.least(size(a), size(b)) >= 4 * F.greatest(size(a), size(b))
    return fitting & (9 * F.least(rest(a), rest(b)) >= 4 * (size(a) + size(b)))


def similar_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs``.

    ``component_id`` is the smallest id reachable by links.  Texts without words and
    NULL texts link with nothing; so do rows without an id, whose component is NULL.
    Rows that repeat an id are judged one by one.
    """
    return _grouped(docs).select("doc_id", "n_shingles", "component_id")


def _grouped(docs: DataFrame) -> DataFrame:
    """The groups with the set's name and ``copy``, a hash of the text that tells rows with the same id apart."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("copy"))
    named = stored(named_sets(texts), "shingle-sets")
    firsts = named.where("node is not null and doc_id is not null").groupBy("node").agg(F.min(F.struct("doc_id", "copy")).alias("first"))
    places, firsts = firsts.select("node", "first.*"), firsts.select("node", "first.doc_id")
    texts = texts.where("doc_id is not null")
    points = _meeting_points(texts)
    repeated = points.groupBy("shingle").count().where("count > 1").select("shingle")
    shared = points.join(repeated, "shingle", "left_semi").distinct()
    shared = stored(shared, "meeting-points")
    meeting = shared.groupBy("shingle").agg(F.min("node").alias("a"), F.max("node").alias("b")).where("a < b").select("shingle")
    shared = stored(shared.join(meeting, "shingle", "left_semi"), "meeting-points")
    wanted = shared.select("node").distinct().join(places, "node")
    sample = stored(texts.join(wanted, ["doc_id", "copy"]).dropDuplicates(["node"]).select("node", "text"), "shingle-texts")

    links = None
    for turn in range(ROUNDS + 1):
        apart = shared.withColumn("component", F.col("node"))
        if links is not None:
            labels = stored(connected_components(links), "labels")
            apart = shared.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
        # The set with the fewest rarer shingles is the least edited copy; later turns try others like it.
        by_turn = F.struct((F.col("place") / (1 + 4 * turn)).cast("int").alias("place"), F.xxhash64("node", F.lit(turn)).alias("tie"))
        groups = apart.groupBy("shingle").agg(
            F.min_by(F.struct("node", "size", "place", "component"), by_turn).alias("l"), F.min("component").alias("_a"), F.max("component").alias("_b")
        )
        groups = groups.where("_a < _b").drop("_a", "_b")
        if turn < ROUNDS:
            met = apart.join(groups, "shingle").where("component != l.component")
        else:  # what is still apart is compared with each other
            other = apart.select("shingle", F.struct("node", "size", "place", "component").alias("l"))
            met = apart.join(groups.select("shingle"), "shingle").join(other, "shingle").where("component < l.component")
        pairs = met.where(_possible("", "l.")).select(F.col("l.node").alias("leader"), "node")
        new = stored(_linked(pairs, sample), "links")
        links = new if links is None else links.unionAll(new)
    labels = connected_components(links).join(firsts, "node")
    least = labels.groupBy("component").agg(F.min("doc_id").alias("least"))
    reached = labels.join(least, "component").select("node", "least")
    own = named.join(firsts.withColumnRenamed("doc_id", "copy_of"), "node", "left").join(reached, "node", "left")
    found = F.when(F.col("doc_id").isNull(), None).otherwise(F.coalesce("least", "copy_of", "doc_id"))
    return own.select("doc_id", "n_shingles", found.alias("component_id"), "node", "copy")


def one_of_each(docs: DataFrame) -> DataFrame:
    """Keep the document with the smallest id of every group; rows without an id stay.

    Of rows with the same id and the same shingles one stays; different texts with
    the same id are judged one by one.
    """
    names = docs.columns
    groups = stored(_grouped(docs).where("doc_id is not null"), "groups")
    kept_copy = groups.groupBy("doc_id", "node").agg(F.min("copy").alias("least"), F.collect_set("copy").alias("copies")).where(F.size("copies") > 1)
    respelled = kept_copy.select("doc_id", F.explode("copies").alias("_copy"), "least").where("_copy != least").drop("least")
    gone = groups.where("doc_id != component_id").select("doc_id", F.col("copy").alias("_copy")).unionAll(respelled).distinct()
    kept = docs.withColumn("_copy", F.xxhash64("text")).join(gone, ["doc_id", "_copy"], "left_anti")
    once = kept.where("doc_id is not null").dropDuplicates(["doc_id", "_copy"])
    return once.unionAll(kept.where("doc_id is null")).select(names)
