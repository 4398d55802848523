"""N-gram Jaccard join by T-occurrence search.

Two documents link when their sets of word n-grams overlap enough. Equal sets
collapse to one node first. Sets that link share several of their rarest
n-grams, with enough others behind them in both for the required overlap, so
nodes meet on those only. In the first turns each node meets one hub, the node chosen on
most of its lists, which joins most groups at once at the cost of one
comparison a node. A last turn compares all pairs that can link and are still
in different groups, so no link is lost.
Candidates of a node are checked together by DivideSkip: short inverted lists
are merged by heap, long ones are probed by bisection, and the required
overlap decides. Before that, a short parity bitmap of each set rules out most
pairs: where two bitmaps differ, the sets do.
"""

from __future__ import annotations

import heapq
from bisect import bisect_left
from itertools import groupby

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from groundtrack.llm.common import blank_words, hash_words, read_table, stored

#: Counters of the n-gram frequency sketch: its size does not depend on the corpus.
SKETCH_BITS = 18
#: Bits of the bitmap that chooses texts by their ids: 2 MB.
BITMAP_BITS = 24
#: 64-bit words of a set's parity bitmap.
PARITY_WORDS = 8
BATCH = 256
#: Partners that one group of the check holds on average; a node with more is dealt over several groups.
PARTNERS = 2048
#: Turns in which nodes meet hubs before the last turn compares what is left.
HUB_TURNS = 3


def shingle_set(words: list[bytes], size: int, known: dict[bytes, int]) -> np.ndarray:
    """Sorted hashes of the distinct n-grams; fewer words count as one n-gram, none as none."""
    if not words:
        return np.zeros(0, np.int64)
    hashed = hash_words(words, known)
    size = min(size, len(words))
    grams = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        grams = (grams ^ hashed[i: len(words) - size + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        grams ^= grams >> np.uint64(29)
    return np.unique(grams.view(np.int64))


def required_overlap(n: int, m: int, percent: int) -> int:
    """Least shared n-grams with 100 * shared >= percent * union."""
    return -(-percent * (n + m) // (100 + percent))


def rarest_kept(n: int, percent: int) -> int:
    """How many of its rarest n-grams a set of ``n`` meets others on.

    Any linked partner has at least ``percent`` of the set, so it shares 1 + n // 20 of these or more.
    """
    return min(n, n - -(-percent * n // 100) + 1 + n // 20)


def parity_bitmap(grams: np.ndarray) -> np.ndarray:
    """Whether an odd number of n-grams falls on each bit: two sets differ in at least as many n-grams as bits."""
    places = grams.view(np.uint64) >> np.uint64(40) & np.uint64(64 * PARITY_WORDS - 1)
    odd = np.bincount(places.astype(np.int64), minlength=64 * PARITY_WORDS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def divide_skip(query: np.ndarray, sets: list[np.ndarray], percent: int) -> list[int]:
    """Numbers of the sets that overlap enough with ``query``."""
    if not len(query) or not sets:
        return []
    every = np.concatenate(sets)
    at = np.minimum(np.searchsorted(query, every), len(query) - 1)
    hit = query[at] == every
    order = np.argsort(at[hit], kind="stable")
    numbers, ends = np.repeat(np.arange(len(sets)), [len(x) for x in sets])[hit][order], np.cumsum(np.bincount(at[hit]))
    lists = [x.tolist() for x in np.split(numbers, ends[:-1]) if len(x)]
    needed = [required_overlap(len(query), len(x), percent) for x in sets]
    least = min(needed, default=1)
    ordered = sorted(lists, key=len, reverse=True)
    # At most least - 1 lists may be left to probing, else a partner could stand in those alone.
    long, short = ordered[: least - 1], ordered[least - 1:]
    found = []
    for number, places in groupby(heapq.merge(*short)):
        count = sum(1 for _ in places)
        for position, members in enumerate(long):
            if count >= needed[number] or count + len(long) - position < needed[number]:
                break
            at = bisect_left(members, number)
            count += at < len(members) and members[at] == number
        if count >= needed[number]:
            found.append(number)
    return found


def _distinct_sets(frames, size: int):
    """(rows, sets, nodes, fresh) per 1,000 rows; ``fresh`` numbers the rows whose set this task meets first."""
    known: dict[bytes, int] = {}
    seen: set[int] = set()
    for frame in frames:
        for at in range(0, len(frame), 1000):
            part = frame.iloc[at: at + 1000]
            sets = [shingle_set(blank_words(x), size, known) for x in part["text"]]
            nodes = [xxhash.xxh3_64_intdigest(x.tobytes()) - 2**63 for x in sets]
            fresh = []
            for i, node in enumerate(nodes):
                if node not in seen and len(sets[i]):
                    seen.add(node)
                    fresh.append(i)
            yield part, sets, nodes, fresh


def _measured(texts: DataFrame, size: int) -> DataFrame:
    """(doc_id, n, node, bits) per row: its set's size, hash and parity bitmap. Rows with a ``piece`` hold each task's n-gram counts instead."""
    slots, pieces = 1 << SKETCH_BITS, 64

    def run(frames):
        total = np.zeros(slots, np.int64)
        for part, sets, nodes, fresh in _distinct_sets(frames, size):
            if fresh:
                total += np.bincount(np.concatenate([sets[i] for i in fresh]) & (slots - 1), minlength=slots)
            yield pd.DataFrame({"doc_id": part["doc_id"].array, "n": [len(x) for x in sets], "node": nodes,
                                "bits": [parity_bitmap(x) for x in sets], "piece": None, "counts": None})
        yield pd.DataFrame({"doc_id": None, "n": None, "node": None, "bits": None, "piece": range(pieces), "counts": [x.tobytes() for x in total.reshape(pieces, -1)]})

    return texts.mapInPandas(run, "doc_id long, n long, node long, bits array<long>, piece int, counts binary")


def _frequencies(measured: DataFrame) -> np.ndarray:
    """How often n-grams of each hash slot occur, over the distinct sets of each task."""
    def add(key, frame):
        return pd.DataFrame({"piece": [key[0]], "counts": [sum(np.frombuffer(x, np.int64) for x in frame["counts"]).tobytes()]})

    rows = measured.where("piece is not null").select("piece", "counts").groupBy("piece").applyInPandas(add, "piece int, counts binary").collect()
    return np.concatenate([np.frombuffer(row["counts"], np.int64) for row in sorted(rows)] or [np.zeros(1 << SKETCH_BITS, np.int64)])


def _rarest(texts: DataFrame, size: int, percent: int, frequencies: np.ndarray) -> DataFrame:
    """(gram, node, n, behind): each set's rarest n-grams, of which linked sets share several.

    All sets have one common order, rarest first. ``behind`` counts the set's
    n-grams from this one on: all that two sets share stand there, if it is the
    first. Copies of a text that lie in different tasks repeat its rows.
    """
    shared = texts.sparkSession.sparkContext.broadcast(frequencies)

    def run(frames):
        mask = (1 << SKETCH_BITS) - 1
        for _, sets, nodes, fresh in _distinct_sets(frames, size):
            chosen = []
            for i in fresh:
                grams = sets[i]
                chosen.append(grams[np.lexsort((grams, shared.value[grams & mask]))[: rarest_kept(len(grams), percent)]])
            kept, n = [len(x) for x in chosen], np.array([len(sets[i]) for i in fresh], np.int32)
            yield pd.DataFrame({"gram": np.concatenate(chosen or [np.zeros(0, np.int64)]),
                                "node": np.repeat(np.array([nodes[i] for i in fresh], np.int64), kept), "n": np.repeat(n, kept),
                                "behind": np.concatenate([np.arange(m, m - k, -1, np.int32) for m, k in zip(n, kept)] or [n])})

    return texts.select("text").mapInPandas(run, "gram long, node long, n int, behind int")


def _needed(a: str, b: str, percent: int) -> str:
    """SQL text: half of the kept n-grams that two linked sets share at least, rounded up.

    A set misses at most its size less the required overlap; ``rarest_kept`` keeps more than that.
    """
    overlap, larger, smaller = f"ceil({percent}L * ({a}n + {b}n) / {100 + percent})", f"greatest({a}n, {b}n)", f"least({a}n, {b}n)"
    return f"ceil(least({overlap}, {overlap} - ceil({percent}L * {larger} / 100) + 1 + floor({smaller} / 20)) / 2)"


def _can_link(a: str, b: str, percent: int):
    """Whether a shared n-gram can be among the first ``_needed`` ones of two linked sets: enough others stand behind it in both."""
    return F.expr(f"(least({a}behind, {b}behind) + {_needed(a, b, percent)} - 1) * {100 + percent}L >= {percent}L * ({a}n + {b}n)")


def _alike(a: str, b: str, percent: int):
    """Whether two sets' bitmaps differ in no more bits than linked sets differ in n-grams."""
    differ = " + ".join(f"bit_count({a}bits[{i}] ^ {b}bits[{i}])" for i in range(PARITY_WORDS))
    return F.expr(f"{differ} <= {a}n + {b}n - 2 * ceil({percent}L * ({a}n + {b}n) / {100 + percent})")


def _enough(met: DataFrame, percent: int) -> DataFrame:
    """(a, b, shared) of the pairs that share enough of their kept n-grams, given one row per pair and n-gram."""
    shared = met.where(_can_link("a_", "b_", percent)).groupBy("a_node", "b_node", "a_n", "b_n").agg(F.count("*").alias("shared"))
    return shared.where(F.expr(f"shared >= {_needed('a_', 'b_', percent)}")).select(F.col("a_node").alias("a"), F.col("b_node").alias("b"), "shared")


def _named(placed: DataFrame, prefix: str) -> DataFrame:
    """The columns of ``placed`` but ``gram`` with a prefix."""
    return placed.select("gram", *[F.col(x).alias(prefix + x) for x in placed.columns if x != "gram"])


def _meeting(rarest: DataFrame, bitmaps: DataFrame, percent: int) -> DataFrame:
    """The rows of ``rarest`` on whose n-gram some other node can link, of nodes with enough of them, with their bitmaps."""
    on_list = Window.partitionBy("gram")
    several = rarest.withColumn("low", F.min("node").over(on_list)).withColumn("high", F.max("node").over(on_list)).where("low < high")
    shared = stored(several.drop("low", "high").distinct(), "shared-grams")
    # A partner's set may be smaller, and then fewer shared n-grams do.
    smallest = F.ceil(F.col("n") * percent / 100)
    able = shared.groupBy("node", "n").count().where(F.col("count") >= F.least(smallest, 1 + F.floor(smallest / 20))).select("node")
    shared = stored(shared.join(able.join(bitmaps, "node"), "node"), "able-grams")
    other = _named(shared, "b_").withColumnRenamed("gram", "b_gram")
    return shared.join(other, (F.col("gram") == F.col("b_gram")) & (F.col("node") != F.col("b_node")) & _can_link("", "b_", percent)
                       & _alike("", "b_", percent), "left_semi")


def _sets_of(texts: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """(node, grams) of the nodes of the ``wanted`` documents, built anew from their texts.

    A bitmap of hashed ids chooses the texts, so that they stay where they are.
    Ids that meet in one bit bring a few sets more, which no pair asks for.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(1 << BITMAP_BITS)) + 1
    parts = wanted.select(slot.alias("slot")).groupBy(F.expr("bitmap_bucket_number(slot)").alias("part")).agg(
        F.expr("bitmap_construct_agg(bitmap_bit_position(slot))").alias("bits")).collect()
    bitmap = np.zeros((1 << BITMAP_BITS) // 8, np.uint8)
    for row in parts:
        at = (row["part"] - 1) * len(row["bits"])
        bitmap[at: at + len(row["bits"])] = np.frombuffer(row["bits"], np.uint8)
    shared = texts.sparkSession.sparkContext.broadcast(bitmap)

    def chosen(frames):
        for frame in frames:
            place = frame["slot"].to_numpy() - 1
            yield frame[(shared.value[place >> 3] >> (place & 7) & 1).astype(bool)]

    def run(frames):
        for _, sets, nodes, fresh in _distinct_sets(chosen(frames), size):
            yield pd.DataFrame({"node": pd.Series([nodes[i] for i in fresh], dtype="int64"), "grams": [sets[i].tobytes() for i in fresh]})

    return texts.select("text", slot.alias("slot")).mapInPandas(run, "node long, grams binary")


def _hub_pairs(placed: DataFrame, turn: int, percent: int) -> DataFrame:
    """(a, b): each node b with the hub a of another group that stands on most of its lists."""
    # A text that others vary has few n-grams rarer than those it shares with them; later turns try others.
    order = F.col("behind") - F.col("n") if turn == 0 else F.xxhash64("node", F.lit(turn))
    hubs = placed.groupBy("gram").agg(F.max(F.struct(order.alias("place"), "node", "n", "behind", "root")).alias("a")).select("gram", "a.*")
    met = _named(placed, "b_").join(_named(hubs, "a_"), "gram").where("a_root <> b_root")
    return _enough(met, percent).groupBy("b").agg(F.max(F.struct("shared", "a")).alias("best")).select(F.col("best.a").alias("a"), "b")


def _left_pairs(placed: DataFrame, percent: int) -> DataFrame:
    """(a, b): all nodes of different groups that can link."""
    # Lists whose nodes have all come together need no comparison.
    apart = placed.groupBy("gram").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("gram")
    left = placed.join(apart, "gram")
    met = _named(left, "a_").join(_named(left, "b_"), "gram").where("a_root < b_root").where(_alike("a_", "b_", percent))
    return _enough(met, percent).select("a", "b")


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The (a, b) of ``pairs`` whose sets overlap enough."""
    # Written first, so that Spark knows the pairs' size and need not move all sets to meet a few.
    met = stored(pairs, "pairs")
    batches = met.groupBy("a").agg((1 + F.floor(F.count("*") / PARTNERS)).alias("batches"))
    dealt = met.join(batches, "a").select("a", "b", F.expr("pmod(xxhash64(b), batches)").alias("batch"))
    candidates = dealt.join(sets.withColumnRenamed("node", "b"), "b").select(
        "a", "batch", "b", F.lit(False).alias("own"), "grams")
    queries = dealt.select("a", "batch").distinct().join(sets.withColumnRenamed("node", "a"), "a").select(
        "a", "batch", F.col("a").alias("b"), F.lit(True).alias("own"), "grams")

    def check(frame):
        a, found = [], []
        for _, part in frame.groupby(["a", "batch"], sort=False):
            own = part["own"].to_numpy()
            query = np.frombuffer(part["grams"].array[own.argmax()], np.int64)
            ids, others = part["b"].to_numpy()[~own], part["grams"].to_numpy()[~own]
            for at in range(0, len(ids), BATCH):
                sets = [np.frombuffer(x, np.int64) for x in others[at: at + BATCH]]
                linked = divide_skip(query, sets, percent)
                found += [ids[at + i] for i in linked]
                a += [part["a"].iat[0]] * len(linked)
        return pd.DataFrame({"a": pd.Series(a, dtype="int64"), "b": pd.Series(found, dtype="int64")})

    # Nodes with few partners are checked together: a group of its own costs more than their comparison.
    together = F.pmod(F.xxhash64("a", "batch"), F.lit(1 + met.count() // BATCH))
    return candidates.unionByName(queries).groupBy(together).applyInPandas(check, "a long, b long")


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node has one edge to a smaller node, which has none itself."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        edges.select("b", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up > 1 or up > 0 and down > 0").isEmpty()


def connected(edges: DataFrame) -> DataFrame:
    """(node, root) for every node on an edge: alternate stars until each group is one star."""
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while not _are_stars(edges):
        both = edges.union(edges.select(F.col("b"), F.col("a")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        # Each node's larger neighbours move to its smallest one, then each node's smaller ones do.
        down = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = down.groupBy("a").agg(F.min("b").alias("low"))
        small = down.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).union(low.select("a", "low"))
        edges = stored(small.where("a <> b").distinct(), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())


def _merged(groups: DataFrame | None, links: DataFrame) -> DataFrame:
    """``groups`` after new links: only the groups' roots and single nodes are connected anew."""
    if groups is None:
        return stored(connected(links), "groups")
    for end in ("a", "b"):
        root = groups.select(F.col("node").alias(end), "root")
        links = links.join(root, end, "left").withColumn(end, F.coalesce("root", end)).drop("root")
    joined = stored(connected(links), "joined-groups")
    moved = groups.join(joined.select(F.col("node").alias("root"), F.col("root").alias("new")), "root", "left")
    single = joined.join(groups, "node", "left_anti").select("node", "root")
    return stored(moved.select("node", F.coalesce("new", "root").alias("root")).union(single), "groups")


def link_near_copies(documents: DataFrame, size: int = 3, percent: int = 90) -> DataFrame:
    """(doc_id, n_shingles, component_id) per row: the smallest doc_id reachable by links.

    Null, empty and blank texts hold no n-gram and link with nothing.
    """
    texts = documents.select("doc_id", "text")
    measured = stored(_measured(texts, size), "shingle-hashes")
    rows = measured.where("piece is null")
    nodes = stored(rows.where("n > 0").groupBy("node").agg(
        F.min(F.struct("doc_id", "bits")).alias("first")), "shingle-nodes")
    meeting = stored(_meeting(
        _rarest(texts, size, percent, _frequencies(measured)), nodes.select("node", "first.bits"), percent), "meeting-grams")
    # Whole sets are kept only of nodes that can link.
    wanted = nodes.join(meeting.select("node").distinct(), "node").select("first.doc_id")
    sets = stored(_sets_of(texts, wanted, size), "shingle-sets")

    groups, turn = None, 0
    while turn <= HUB_TURNS:
        placed = meeting.withColumn("root", F.col("node")) if groups is None else (
            meeting.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node")))
        pairs = _hub_pairs(placed, turn, percent) if turn < HUB_TURNS else _left_pairs(placed, percent)
        found = stored(_linked(pairs, sets, percent), "found-links")
        if not found.isEmpty():
            groups = _merged(groups, found)
            turn += 1
        else:
            # Hubs join nothing more: compare what is left.
            turn = HUB_TURNS if turn < HUB_TURNS else turn + 1
    if groups is None:
        groups = nodes.select("node", F.col("node").alias("root")).limit(0)

    labelled = rows.select("doc_id", "n", "node").join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = labelled.where("n > 0").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return labelled.join(smallest, "root", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near copies over all documents."""
    return link_near_copies(read_table(spark, tables_dir, "documents"))
