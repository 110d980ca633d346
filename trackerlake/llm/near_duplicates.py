"""Documents that share at least 75% of their word n-grams, joined exactly.

A document is the set of its distinct five-word shingles. Two documents link when
the Jaccard similarity of their sets is 0.75 or more, and components join all
documents that links connect. The join works on groups of similar documents:

1. Equal sets are one node from the start, however many copies there are.
2. Shingles have one order for all documents, common ones last. If two sets link,
   the first quarter of one meets the first quarter of the other, so only those
   shingles are posted, and only the ones that two nodes share go on.
   Nodes that share too few of them with all nodes of a similar size link with none.
3. Each shared shingle names one of its nodes as hub. Nodes are compared with
   their hubs, and those that link form groups.
4. The token-group matrix holds the union of each group's posted shingles. How many
   of a node's shingles lie in a union bounds its overlap with any member. The nodes
   of the smaller of two groups are held against the larger one, never the reverse,
   and only groups whose bound allows a link are opened. Members of a small group are
   bounded one by one before texts are compared. A large group is opened in blocks of
   whole sets, each compared with a block of the nodes that ask, and one link is enough.
   Members of a node's own group are left alone: they are connected already.

No pair of different texts is given up: hubs and the order of shingles decide only
how much is compared. A task holds single rows or running minima, never a whole
group. Shingles and sets are told apart by 64-bit hashes.

A text with fewer than five words is one shingle. A null text, or one without
words, has no shingles and is linked with nothing.
"""

from __future__ import annotations

from functools import lru_cache, reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trackerlake.llm.storage import share, store

SHINGLE = 5
# Common shingles are those met COMMON_HITS times in a sample of documents; they only affect the order.
SAMPLE = 1 / 16
COMMON_HITS = 4
MOST_COMMON = 500_000
HUBS = 8
SIZE_STEP = 1.05
# A node is compared with a hub that this part of its posted shingles names; a close one is named by about a fifth of them.
HUB_SHARE = 10
# Nodes to fetch texts of: up to this many are broadcast, more are joined by shuffle.
BROADCAST_NODES = 1_000_000
# Groups with more members are opened in blocks of sets of about so many shingles.
FEW_MEMBERS = 16
BLOCK_SHINGLES = 1 << 16
MOST_SEEN = 1_000_000

_random = np.random.default_rng(20)
_BYTES = _random.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BYTES[[32, 9, 10, 11, 12, 13]] = 0
_PLACES = _random.integers(1, 2**63, 1 << 12, dtype=np.uint64) | np.uint64(1)
_WORDS = _random.integers(1, 2**63, SHINGLE, dtype=np.uint64) | np.uint64(1)
_LOWER = bytes(b + 32 if 65 <= b <= 90 else 32 if 9 <= b <= 13 else b for b in range(256))


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ (hashes >> np.uint64(29))


def shingles(text: bytes) -> np.ndarray:
    """The sorted hashes of the distinct shingles of a UTF-8 text."""
    data = np.frombuffer(text.translate(_LOWER), dtype=np.uint8)
    filled = data != 32
    starts = np.flatnonzero(filled & np.append(True, ~filled[:-1]))
    if not len(starts):
        return np.empty(0, dtype=np.int64)
    lengths = np.diff(starts, append=len(data))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    # A byte's number depends on its place in the word; long words use the places again with another factor.
    numbers = _BYTES[data[starts[0] :]]
    if lengths.max() > len(_PLACES):
        numbers *= (place // len(_PLACES)).astype(np.uint64) * np.uint64(2) + np.uint64(1)
        place %= len(_PLACES)
    numbers *= _PLACES[place]
    words = _mixed(np.add.reduceat(numbers, starts - starts[0]))
    count = max(1, len(words) - SHINGLE + 1)
    runs = (words[k : k + count] * _WORDS[k] for k in range(min(SHINGLE, len(words))))
    return np.unique(_mixed(reduce(np.add, runs)).view(np.int64))


def _node(tokens: np.ndarray) -> int | None:
    """A hash of the whole set; None for the empty set."""
    if not len(tokens):
        return None
    places = np.arange(1, 2 * len(tokens), 2, dtype=np.uint64)
    return int(_mixed(np.array([(_mixed(tokens.view(np.uint64)) * places).sum()], dtype=np.uint64)).view(np.int64)[0])


# Plain functions get a hundred rows at a time, which keeps few long texts in memory.
@F.udf(T.LongType())
def _set_node(text: bytes) -> int | None:
    return _node(shingles(text))


@F.udf(T.ArrayType(T.LongType()))
def _tokens(text: bytes) -> list[int]:
    return shingles(text).tolist()


@lru_cache(maxsize=1)
def _shingles_again(text: bytes) -> np.ndarray:
    """Shingles of a text that comes many times in a row, as the second one of joined pairs does."""
    return shingles(text)


@F.udf(T.BooleanType())
def _linked(a: bytes, b: bytes) -> bool:
    x, y = shingles(a), _shingles_again(b)
    common = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * common >= 75 * (len(x) + len(y) - common)


@F.udf(T.BinaryType())
def _packed_set(text: bytes) -> bytes:
    return shingles(text).tobytes()


@F.udf(T.ArrayType(T.StructType().add("a", "long").add("b", "long")))
def _links_between(asked: list, members: list) -> list[tuple[int, int]]:
    """For each asked set, the first member whose set is similar enough."""
    tokens = np.concatenate([np.frombuffer(m["set"], dtype=np.int64) for m in members])
    sizes = np.array([len(m["set"]) // 8 for m in members])
    starts = np.cumsum(sizes) - sizes
    found = []
    for row in asked:
        own = np.frombuffer(row["set"], dtype=np.int64)
        at = np.minimum(np.searchsorted(own, tokens), len(own) - 1)
        common = np.add.reduceat((own[at] == tokens).astype(np.int64), starts)
        linked = np.flatnonzero(100 * common >= 75 * (len(own) + sizes - common))
        if len(linked):
            found.append((row["node"], members[linked[0]]["node"]))
    return found


def _sets(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key``, ``node``, ``n_shingles`` and ``posted`` of each document.

    ``posted`` holds the first floor(n / 4) + 1 shingles, the most common ones last. It is
    null for sets that the task has met before; each set has it at least once.
    """
    spark = documents.sparkSession
    sample = documents.sample(SAMPLE, seed=7).select(F.explode(_tokens(_text())).alias("token"))
    hits = sample.groupBy("token").count().where(F.col("count") >= COMMON_HITS)
    frequent = hits.orderBy(F.desc("count"), "token").limit(MOST_COMMON).select("token").toPandas()["token"]
    frequent = frequent.to_numpy(dtype=np.int64)
    by_value = np.argsort(frequent)
    common = share(spark, (frequent[by_value], by_value))

    seen: set[int] = set()

    @F.udf("node bigint, n_shingles bigint, posted array<bigint>")
    def sketch(text: bytes) -> tuple[int | None, int, list[int] | None]:
        tokens, (last, place) = shingles(text), common()
        node = _node(tokens)
        if node is None or node in seen:
            return node, len(tokens), None
        if len(seen) >= MOST_SEEN:
            seen.clear()
        seen.add(node)
        first = tokens
        if len(last):
            at = np.minimum(np.searchsorted(last, tokens), len(last) - 1)
            late = last[at] == tokens
            first = np.concatenate([tokens[~late], tokens[late][np.argsort(-place[at[late]])]])
        return node, len(tokens), first[: len(tokens) // 4 + 1].tolist()

    rows = documents.select("doc_id", F.xxhash64(_text()).alias("text_key"), sketch(_text()).alias("s"))
    return store(rows.select("doc_id", "text_key", "s.*"), "sets")


def _texts(documents: DataFrame, sets: DataFrame, nodes: DataFrame) -> DataFrame:
    """(node, text) of the given nodes, one text each."""
    keys = sets.join(nodes.distinct(), "node", "left_semi").groupBy("node").agg(F.min("text_key").alias("text_key"))
    keys = store(keys, "text-keys")
    if keys.count() <= BROADCAST_NODES:
        keys = F.broadcast(keys)
    rows = documents.select(_text().alias("text")).withColumn("text_key", F.xxhash64("text"))
    return store(rows.join(keys, "text_key").groupBy("node").agg(F.first("text").alias("text")), "texts")


def _links(pairs: DataFrame, documents: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) of nodes whose sets are similar enough."""
    pairs = store(pairs.distinct(), "pairs")
    texts = _texts(documents, sets, pairs.select(F.explode(F.array("a", "b")).alias("node")))
    a = texts.select(F.col("node").alias("a"), F.col("text").alias("text_a"))
    b = texts.select(F.col("node").alias("b"), F.col("text").alias("text_b"))
    return store(pairs.join(a, "a").join(b, "b").where(_linked("text_a", "text_b")).select("a", "b"), "links")


def components(links: DataFrame) -> DataFrame:
    """(node, group): one node that stands for all those that links (a, b) connect, for every node with a link.

    Each round, a node joins the least of its neighbours or itself, in an order
    that changes with the round. Links then go between the joined nodes, and
    those inside one disappear, so that each round has far fewer than the last.
    """
    steps: list[DataFrame] = []
    masks = np.random.default_rng(5)
    while not steps or not links.isEmpty():
        mask = F.lit(int(masks.integers(0, 2**62)))
        ends = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = ends.groupBy("a").agg(F.min(F.col("b").bitwiseXOR(mask)).alias("least"))
        joined = F.least("least", F.col("a").bitwiseXOR(mask)).bitwiseXOR(mask)
        step = store(least.select(F.col("a").alias("node"), joined.alias("group")), "joined")
        steps.append(step)
        from_, to = (step.select(F.col("node").alias(end), F.col("group").alias(f"{end}_group")) for end in "ab")
        links = links.join(from_, "a").join(to, "b").where("a_group <> b_group")
        links = links.select(F.least("a_group", "b_group").alias("a"), F.greatest("a_group", "b_group").alias("b"))
        links = store(links.distinct(), "links-between")
    groups = steps.pop()
    while steps:
        last = groups.select(F.col("node").alias("group"), F.col("group").alias("last"))
        groups = steps.pop().join(last, "group", "left").select("node", F.coalesce("last", "group").alias("group"))
    return store(groups, "groups")


def _enough(shared: Column, n: Column, other: Column) -> Column:
    """Whether a set of n shingles can link with one of ``other`` (not more) when it shares so many posted ones.

    Linked sets share at least 3/7 of the sum of their sizes, and all but the posted shingles may be shared unseen.
    """
    return shared >= F.ceil(3 * (n + other) / 7) - (n - F.floor(n / 4) - 1)


def _may_link(shared: Column, n: Column, least: Column, most: Column) -> Column:
    """Whether a set of n shingles can link with any of ``least`` to ``most`` that together hold so many of its posted ones."""
    smaller, larger = F.greatest(least, F.ceil(3 * n / 4)), F.least(most, F.floor(4 * n / 3))
    # Rounding can make a size in between need one shingle less than the largest does.
    return ((smaller <= n) & _enough(shared, n, smaller)) | ((larger > n) & _enough(shared + 1, larger, n))


def _able_to_link(posts: DataFrame) -> DataFrame:
    """The posts of nodes that may link with any other, with ``central``: the percentage that other nodes have too.

    Partners are taken together by size class. The posted shingles that a node shares with a whole class bound its
    overlap with each member, so nodes that are merely similar to many others go before any pair is formed.
    """
    shared = posts.groupBy("token").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low <> high")
    posts = store(posts.join(store(shared.select("token"), "shared"), "token"), "posts")
    size_class = F.floor(F.log("n") / F.log(F.lit(SIZE_STEP)))
    classes = posts.groupBy("token", size_class.alias("class")).agg(
        F.min("node").alias("low"), F.max("node").alias("high"), F.min("n").alias("least"), F.max("n").alias("most")
    )
    met = posts.join(store(classes, "classes"), "token").where("4 * most >= 3 * n and 3 * least <= 4 * n")
    met = met.where("low <> node or high <> node").groupBy("node", "n", "class")
    met = met.agg(F.count("*").alias("shared"), F.min("least").alias("least"), F.max("most").alias("most"))
    may = _may_link(F.col("shared"), F.col("n"), F.col("least"), F.col("most"))
    central = F.least(F.lit(100), F.floor(100 * F.max("shared") / (F.floor(F.first("n") / 4) + 1)))
    nodes = store(met.where(may).groupBy("node").agg(central.alias("central")), "able")
    return store(posts.join(nodes, "node"), "able-posts")


def _links_across(posts: DataFrame, groups: DataFrame, documents: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (a, b) between nodes of different groups, enough to join all groups that links join."""
    posts = posts.join(groups, "node", "left").withColumn("group", F.coalesce("group", "node"))
    posts = store(posts.select("node", "n", "token", "group"), "grouped-posts")
    split = posts.groupBy("token").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low <> high")
    shared = posts.join(store(split.select("token"), "split"), "token")
    nodes = store(posts.select("node", "n", "group").distinct(), "grouped-nodes")
    sizes = store(nodes.groupBy("group").agg(F.count("*").alias("members")), "group-sizes")
    posts = store(shared.join(sizes, "group"), "split-posts")
    matrix = posts.groupBy("token", "group").agg(
        F.min("n").alias("least"), F.max("n").alias("most"), F.first("members").alias("members")
    )
    queries = posts.select(
        "token", F.col("node").alias("a"), F.col("n").alias("n_a"), F.col("group").alias("own"), F.col("members").alias("own_members")
    )
    larger = "(own_members < members or own_members = members and own < group)"
    opened = (
        queries.join(store(matrix, "matrix"), "token")
        .where(f"{larger} and 4 * most >= 3 * n_a and 3 * least <= 4 * n_a")
        .groupBy("a", "n_a", "group")
        .agg(F.count("*").alias("shared"), F.min("least").alias("least"), F.max("most").alias("most"))
        .where(_may_link(F.col("shared"), F.col("n_a"), F.col("least"), F.col("most")))
    )
    opened = store(opened.join(sizes, "group").select("a", "group", "members"), "opened")
    large = _links_in_blocks(opened.where(F.col("members") > FEW_MEMBERS).select("a", "group"), nodes, documents, sets)
    members = posts.select("token", "group", F.col("node").alias("b"), F.col("n").alias("n_b"))
    few = opened.where(F.col("members") <= FEW_MEMBERS).select("a", "group")
    pairs = queries.join(few, "a").join(members, ["token", "group"]).groupBy("a", "n_a", "b", "n_b").agg(F.count("*").alias("shared"))
    larger, smaller = F.greatest("n_a", "n_b"), F.least("n_a", "n_b")
    pairs = pairs.where((4 * smaller >= 3 * larger) & _enough(F.col("shared"), larger, smaller))
    pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    return _links(pairs, documents, sets).unionByName(large)


def _links_in_blocks(opened: DataFrame, nodes: DataFrame, documents: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (a, b) from nodes to members of large groups: one for each node and block of members, if there is any."""
    members = nodes.join(opened.select("group").distinct(), "group").select("group", "node", "n")
    asked = opened.join(nodes.select(F.col("node").alias("a"), "n"), "a").select("group", F.col("a").alias("node"), "n")
    texts = _texts(documents, sets, members.select("node").unionByName(asked.select("node")))
    whole = store(texts.select("node", _packed_set("text").alias("set")), "whole-sets")

    def blocks(rows: DataFrame, name: str) -> DataFrame:
        """Sets of a group, dealt into blocks of about BLOCK_SHINGLES shingles."""
        number = rows.groupBy("group").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).alias("blocks"))
        dealt = rows.join(number, "group").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
        dealt = dealt.join(whole, "node").groupBy("group", "block")
        return dealt.agg(F.collect_list(F.struct("node", "set")).alias(name)).drop("block")

    both = blocks(asked, "asked").join(blocks(members, "members"), "group")
    return store(both.select(F.inline(_links_between("asked", "members"))), "links-in-blocks")


def _text() -> Column:
    return F.coalesce("text", F.lit("")).cast("binary")


def near_duplicates(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``node`` (a hash of the set), ``n_shingles`` and ``component_id`` (the smallest id that
    links lead to) of each document."""
    sets = _sets(documents)
    posts = sets.select("node", F.col("n_shingles").alias("n"), F.explode("posted").alias("token"))
    posts = _able_to_link(posts)
    # Of the nodes with a shingle, the hub has most shingles in common with others; a hash of few values settles ties.
    turn = F.pmod(F.xxhash64("node", F.pmod("token", F.lit(HUBS))), F.lit(1000)) / 1000
    hubs = posts.groupBy("token").agg(F.max_by("node", F.col("central") + turn).alias("hub"))
    hubs = posts.join(store(hubs, "hubs"), "token").where("node <> hub").groupBy("node", "n", "hub").agg(F.count("*").alias("shared"))
    hubs = hubs.where(F.col("shared") * HUB_SHARE >= F.col("n") / 4)
    links = _links(hubs.select(F.col("node").alias("a"), F.col("hub").alias("b")), documents, sets)
    groups = components(links)
    more = _links_across(posts.drop("central"), groups, documents, sets)
    if not more.isEmpty():
        groups = components(groups.select(F.col("node").alias("a"), F.col("group").alias("b")).unionByName(more))

    nodes = sets.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("first")).join(groups, "node", "left")
    nodes = store(nodes.select("node", "first", F.coalesce("group", "node").alias("group")), "node-groups")
    firsts = store(nodes.groupBy("group").agg(F.min("first").alias("component_id")), "firsts")
    named = store(nodes.join(firsts, "group").select("node", "component_id"), "named")
    return sets.join(named, "node", "left").select(
        "doc_id", "node", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """One document of each component, with all its columns: the one whose id names the component.

    Documents without words all stay. Rows that repeat an id and its words count once.
    """
    found = near_duplicates(documents).where("node is not null")
    named = F.col("doc_id").eqNullSafe(F.col("component_id"))
    first = found.where(named).groupBy("component_id").agg(F.min("node").alias("first"))
    keys = found.groupBy("doc_id", "node", "component_id").agg(F.count("*").alias("n"))
    keys = keys.alias("k").join(first.alias("f"), F.col("k.component_id").eqNullSafe(F.col("f.component_id")))
    stays = F.col("doc_id").eqNullSafe(F.col("k.component_id")) & (F.col("node") == F.col("first"))
    odd = store(keys.select("doc_id", "node", stays.alias("stays"), "n").where("not stays or n > 1"), "odd-keys")
    if odd.count() <= BROADCAST_NODES:
        odd = F.broadcast(odd)

    rows = documents.select(F.struct("*").alias("row"), _set_node(_text()).alias("own")).alias("d")
    same = F.col("d.row.doc_id").eqNullSafe(F.col("o.doc_id")) & (F.col("d.own") == F.col("o.node"))
    rows = rows.join(odd.alias("o"), same, "left")
    once = rows.where("o.stays").groupBy("o.doc_id", "o.node").agg(F.first("row").alias("row")).select("row.*")
    return rows.where("o.node is null").select("row.*").unionByName(once)
