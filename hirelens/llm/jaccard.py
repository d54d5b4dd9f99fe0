"""Joins texts whose sets of word n-grams overlap, exactly, through prefix trees.

1. Each text becomes a sorted set of n-gram hashes; equal sets are one node.
2. Two sets that overlap enough differ in few members. The hash range is cut
   into half as many slices again, so several slices of theirs are identical,
   and one of those is left when each set gives up its commonest slices. Texts
   that share a slice left form blocks; no similar pair spans two blocks.
3. Within a block, the sets are stored in a prefix tree in hash order. Each set
   walks the tree once, sharing the overlap counted so far between all sets
   below a branch, and leaves a branch when the members left cannot reach the
   required overlap.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelens.llm.graph import components, kept, runs_of
from hirelens.llm.words import WordHasher, mix, shingles
from hirelens.session import ship_package

WHITE_SPACE = b" \t\n\x0b\x0c\r"
# Members that one task may hold, with each set counted as SET_COST more.
BLOCK = 8_000_000
SET_COST = 200


def ngram_set(hasher: WordHasher, text: bytes, n: int) -> np.ndarray:
    """Distinct n-gram hashes in ascending order."""
    return np.unique(shingles(hasher(text)[0], n))


def set_key(members: np.ndarray) -> int:
    """One 64-bit number for a whole set."""
    return int(mix(np.sum(mix(members), keepdims=True, dtype=np.uint64)).view(np.int64)[0])


def size_bands(percent: int, largest: int) -> list[int]:
    """Upper sizes of bands, so that sets similar enough lie in one band or in neighbours."""
    bands = [1]
    while bands[-1] < largest:
        bands.append(max(bands[-1] + 1, bands[-1] * 100 // percent))
    return bands


def in_band(key: int, band: int) -> int:
    """A set's name among the partners of one size band."""
    return int(mix(np.array([key], np.int64).view(np.uint64) + np.uint64(band)).view(np.int64)[0])


def slices(members: np.ndarray, percent: int, bands: list[int]) -> list[tuple[int, np.ndarray, int]]:
    """Slices of a set for partners in its own size band and in the next: band, keys, and how many to give up.

    Of ``differ + 1 + spare`` slices, similar sets share more than ``spare``. So
    they still share one if each gives up its ``spare`` commonest, as long as all
    sets rank slices alike. Empty slices rank as the commonest.
    """
    out = []
    own = int(np.searchsorted(bands, len(members)))
    for band in (own, own + 1):
        differ = 2 * (100 - percent) * bands[band] // (100 + percent)
        if not differ:
            continue
        spare = 1 + differ // 2
        count = differ + 1 + spare
        place = ((members >> np.uint64(32)) * np.uint64(count)) >> np.uint64(32)
        first = np.flatnonzero(np.diff(place, prepend=np.uint64(count)))
        salt = np.uint64(band) << np.uint64(40)
        keys = mix(np.add.reduceat(mix(members), first) + mix(place[first] + salt))
        empty = count - len(first)
        if empty > spare:
            gaps = np.setdiff1d(np.arange(count, dtype=np.uint64), place[first])
            keys = np.concatenate([keys, np.sort(mix(mix(gaps + salt)))[spare:]])
        out.append((band, keys, max(0, spare - empty)))
    return out


class PrefixTree:
    """Sorted sets by their leading members; a branch knows the sizes of the sets below it."""

    def __init__(self, percent: int):
        self.percent = percent
        self.root = None

    def needed(self, a: int, b: int) -> int:
        """Least overlap of two sets of these sizes that makes them similar."""
        return -(-self.percent * (a + b) // (100 + self.percent))

    def allowed(self, size: int) -> int:
        """Members of a set of this size that may be missing from a similar one."""
        return size - self.needed(size, size * self.percent // 100)

    def leaf(self, rest: np.ndarray, node: int, size: int) -> list:
        """A branch: members, branches after it, sets ending here, least and largest size, first members."""
        return [rest, {}, [(node, size)], size, size, rest[: 2 * self.allowed(size) + 1].tolist()]

    def add(self, members: np.ndarray, node: int) -> None:
        size, rest, branch = len(members), members, self.root
        if branch is None:
            self.root = self.leaf(members, node, size)
            return
        while True:
            run = branch[0]
            n = min(len(run), len(rest))
            differ = np.flatnonzero(run[:n] != rest[:n])
            at = int(differ[0]) if len(differ) else n
            if at < len(run):
                tail = branch[:]
                if not tail[1] and len(tail[2]) == 1:
                    tail = self.leaf(run[at:], *tail[2][0])
                tail[0] = run[at:]
                branch[:3] = run[:at], {int(run[at]): tail}, []
            branch[3:] = min(branch[3], size), max(branch[4], size), None
            rest = rest[at:]
            if not len(rest):
                branch[2].append((node, size))
                return
            below = branch[1].get(int(rest[0]))
            if below is None:
                branch[1][int(rest[0])] = self.leaf(rest, node, size)
                return
            branch = below

    def similar(self, members: np.ndarray, same) -> Iterator[int]:
        """Stored sets similar to ``members``, one by one, without those that ``same`` rules out by then."""
        size, own = len(members), set(members.tolist())
        stack = [(self.root, 0, 0)] if self.root else []
        while stack:
            (run, after, here, least, most, first), overlap, depth = stack.pop()
            if most * 100 < size * self.percent or size * 100 < least * self.percent:
                continue
            if first is not None:
                if same(here[0][0]):
                    continue
                if len(first) - len(own.intersection(first)) > self.allowed(most):
                    continue
            left = size
            if len(run):
                at = np.searchsorted(members, run)
                left = size - int(at[-1])
                at[at == size] = size - 1
                overlap += int(np.count_nonzero(members[at] == run))
                depth += len(run)
            for node, other in here:
                if overlap >= self.needed(size, other) and not same(node):
                    yield node
            if after and overlap + min(left, most - depth) >= self.needed(size, max(least, depth)):
                stack.extend((b, overlap, depth) for b in after.values())


def linked_sets(blocks: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect the similar sets of each block; ``known`` marks those connected before.

    ``blocks`` has columns ``block``, ``node``, ``known`` and ``members``. Pairs
    that are connected through others already are not compared again, so a
    block of near copies takes about one comparison for each.
    """
    ship_package()

    def run(batches):
        for table in runs_of(batches, ["block"]):
            nodes = table["node"].to_pylist()
            known = table["known"].to_pylist()
            sets = [np.array(s.values.to_numpy(), np.int64).view(np.uint64) for s in table["members"]]
            tree, links = PrefixTree(percent), []
            order = sorted(range(len(nodes)), key=lambda i: (len(sets[i]), nodes[i]))
            sizes = np.array([len(sets[i]) for i in order])
            group = np.unique([known[i] for i in order], return_inverse=True)[1]
            # Members by range of hashes: two sets share no more than the lesser count of each range.
            width = 6 + int(np.median(sizes) // 64).bit_length()
            spread = np.stack(
                [np.bincount((sets[i] >> np.uint64(64 - width)).view(np.int64), minlength=1 << width) for i in order]
            ).astype(np.uint16)
            for at, i in enumerate(order):
                mine = nodes[i]
                most = np.minimum(spread[:at], spread[at]).sum(axis=1, dtype=np.int64)
                enough = most * (100 + percent) >= percent * (sizes[:at] + sizes[at])
                close = np.flatnonzero(enough & (group[:at] != group[at]))
                place = {nodes[order[j]]: j for j in close.tolist()}
                skip = lambda o: o not in place or group[place[o]] == group[at]
                for other in tree.similar(sets[i], skip) if place else ():
                    group[group == group[place[other]]] = group[at]
                    links.append((other, mine))
                    if (group[close] == group[at]).all():
                        break
                tree.add(sets[i], mine)
            if links:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x[j] for x in links], pa.int64()) for j in (0, 1)], ["a", "b"]
                )

    dealt = blocks.repartition("block").sortWithinPartitions("block")
    return dealt.select("block", "node", "known", "members").mapInArrow(run, "a long, b long")


def similar_texts(documents: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """For each document, the size of its n-gram set and the least document it is linked with.

    Words are separated by ASCII white space, with A-Z read as a-z; a text of
    fewer than ``n`` words is one n-gram. Two documents link when 100 * shared
    >= ``percent`` * distinct n-grams of both. Null, empty and blank texts have
    no n-grams and link with nothing. Rows with a null ``doc_id`` are left out.
    Returns ``doc_id``, ``n_shingles`` and ``component_id``.
    """
    ship_package()
    texts = documents.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")

    bands = size_bands(percent, 1 << 31)

    def measure(batches):
        hasher = WordHasher(WHITE_SPACE)
        for batch in batches:
            sets = [ngram_set(hasher, t.as_py() or b"", n) for t in batch.column("text").cast(pa.binary())]
            keys, sizes = [set_key(s) for s in sets], list(map(len, sets))
            own = np.searchsorted(bands, sizes).tolist()
            names = [[in_band(k, b), in_band(k, b + 1)] for k, b in zip(keys, own)]
            columns = [batch.column("doc_id"), pa.array(keys, pa.int64()), pa.array(sizes, pa.int64())]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(names, pa.list_(pa.int64()))], ["doc_id", "node", "n_shingles", "names"]
            )

    def cut(batches):
        hasher = WordHasher(WHITE_SPACE)
        for batch in batches:
            found = {}
            for text in batch.column("text").cast(pa.binary()):
                members = ngram_set(hasher, text.as_py(), n)
                key = set_key(members)
                if len(members) and key not in found:
                    found[key] = slices(members, percent, bands)
            rows = [(in_band(key, band), keys, spare) for key, own in found.items() for band, keys, spare in own]
            if rows:
                nodes, keys, spare = zip(*rows)
                counts = list(map(len, keys))
                columns = np.concatenate(keys).view(np.int64), np.repeat(nodes, counts), np.repeat(spare, counts)
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["slice", "node", "spare"])

    measured = kept(texts.mapInArrow(measure, "doc_id long, node long, n_shingles long, names array<long>"))
    cuts = texts.where("text is not null").mapInArrow(cut, "slice long, node long, spare long")
    alike, commonest = Window.partitionBy("slice"), Window.partitionBy("node").orderBy(F.desc("n"), "slice")
    # A slice that only one set has ranks behind all that it shares, so it can go first.
    shared = kept(
        cuts.select("*", F.count("node").over(alike).alias("n"), F.min("node").over(alike).alias("lo"), F.max("node").over(alike).alias("hi"))
        .where("lo < hi")
        .withColumn("place", F.dense_rank().over(commonest))
        .where("place > spare")
        .select("slice", "node")
        .distinct()
    )
    heads = shared.groupBy("slice").agg(F.min("node").alias("b"))
    candidates = shared.join(heads, "slice").select(F.col("node").alias("a"), "b")
    blocks = components(candidates)

    one_each = measured.groupBy("node").agg(F.min("doc_id").alias("_doc"), F.first("names").alias("names"))
    chosen = (
        one_each.select("node", "_doc", F.explode("names").alias("name"))
        .join(blocks.withColumnRenamed("node", "name"), "name")
        .groupBy("_doc", "node")
        .agg(F.collect_list("component").alias("blocks"))
    )

    def collect(batches):
        hasher = WordHasher(WHITE_SPACE)
        for batch in batches:
            sets = [ngram_set(hasher, t.as_py(), n).view(np.int64) for t in batch.column("text").cast(pa.binary())]
            ends = pa.array(np.cumsum([0, *map(len, sets)]).astype(np.int32))
            members = pa.ListArray.from_arrays(ends, pa.array(np.concatenate([np.empty(0, np.int64), *sets])))
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), batch.column("blocks"), members], ["node", "blocks", "members"]
            )

    sets = (
        texts.join(chosen, F.col("doc_id") == F.col("_doc"))
        .select("node", "blocks", "text")
        .mapInArrow(collect, "node long, blocks array<long>, members array<long>")
    )
    links = link_blocks(sets, percent)
    linked = components(links)
    # Names a component by its least document rather than by its least set.
    named = (
        measured.where("n_shingles > 0")
        .join(linked, "node", "left")
        .withColumn("_group", F.coalesce("component", "node"))
    )
    least = named.groupBy("_group").agg(F.min("doc_id").alias("component_id"))
    return (
        named.join(least, "_group")
        .select("doc_id", "n_shingles", "component_id")
        .union(measured.where("n_shingles = 0").select("doc_id", "n_shingles", "doc_id"))
    )


def link_blocks(sets: DataFrame, percent: int, most: int = BLOCK) -> DataFrame:
    """Links between similar sets of each block, with no task holding more than about 2 * ``most`` members.

    A larger block is first dealt into parts. If the links within its parts,
    and then between one set of each component found, do not connect all of
    it, every pair of parts is compared, leaving out what is connected.
    """
    sets = kept(sets)
    members = sets.select("node", "members")
    sets = sets.select("node", F.explode("blocks").alias("block"), "members")
    sizes = sets.groupBy("block").agg(F.sum(F.size("members") + SET_COST).alias("size"))
    parts = F.ceil(F.col("size") / most)
    large = kept(sizes.where(F.col("size") > most).select("block", parts.alias("parts")))
    if large.isEmpty():
        return linked_sets(sets.withColumn("known", F.col("node")), percent)
    dealt = kept(
        sets.select("block", "node").join(large, "block", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
        .withColumn("part", F.pmod(F.xxhash64("node"), "parts"))
    )

    def compare(groups):
        return linked_sets(groups.join(members, "node"), percent)

    links = kept(compare(dealt.select(F.xxhash64("block", "part").alias("block"), "node", F.col("node").alias("known"))))
    for across in (False, True):
        found = components(links) if not links.isEmpty() else links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        labelled = kept(
            dealt.where("parts > 1").join(found, "node", "left").withColumn("known", F.coalesce("component", "node"))
        )
        open_blocks = labelled.groupBy("block").agg(F.min("known").alias("lo"), F.max("known").alias("hi")).where("lo < hi")
        left = labelled.join(open_blocks.select("block"), "block", "left_semi")
        if across:
            other = F.explode(F.expr("transform(sequence(0L, parts - 1), i -> struct(least(i, part) as i, greatest(i, part) as j))"))
            groups = left.withColumn("pair", other).where("pair.i < pair.j").select(
                F.xxhash64("block", "pair.i", "pair.j").alias("block"), "node", "known"
            )
        else:
            heads = left.where("node = known")
            count = heads.groupBy("block").agg(F.ceil(F.count(F.lit(1)) * 5 * SET_COST / most).alias("n"))
            groups = heads.join(count, "block").select(
                F.xxhash64("block", F.pmod(F.xxhash64("node", F.lit(7)), "n")).alias("block"), "node", "known"
            )
        links = kept(links.union(compare(groups)))
    return links


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups all documents that share at least 85 % of their distinct four-word runs."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return similar_texts(documents, n=4, percent=85)
