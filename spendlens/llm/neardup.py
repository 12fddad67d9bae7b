"""Near-duplicate documents by order MinHash and banded alignment.

A document is a sequence of lower-case words and is described by its runs of
five words, a run that returns being told apart by its occurrence number.  Each
sketch hashes the runs and keeps the three with the smallest values; any two of
them, in the order in which the text has them, are a key.  Two texts share a key
the more often, the fewer edits lie between them.

Texts that share a key form a bucket, and an alignment within a band
confirms which of them are alike.  What is linked, over any number of steps, is
one class.  All are first compared with one text of their bucket, then with the
one that agrees with most others, which links most of what is alike.  Members
that these links have not joined are then compared with each other, so every
pair that shares a bucket is either linked or refuted.  Texts that resemble each other
a little share many buckets, so buckets around one text are searched as one crowd.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.llm.components import connected_components
from spendlens.llm.hashing import PLACES, WordHashes, mixed, run_hashes
from spendlens.llm.store import settle, shuffled

RUN = 5
SKETCHES = 20
#: Runs that a sketch keeps.
KEPT = 3
SIMILARITY = 0.8

_words = re.compile(r"[^\W_]+").findall
#: Odd multipliers, one per sketch: each orders the runs in its own way.
_SHUFFLES = np.random.default_rng(1).integers(1, 2**63, SKETCHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Sketch values held at a time, which bounds the memory for very long texts.
_AT_ONCE = 4_000_000
#: Texts, and words of all texts, on either side of one comparison within a crowd.
BLOCK = 1024
BLOCK_WORDS = 2_000_000
#: Counters that a text's words are dealt over.
COUNTERS = 4096
#: Texts that are compared with all others of their crowd at a time.
STRIP = 256


def normal_words(text: str) -> list[str]:
    """Runs of letters and digits, in lower case."""
    return _words(text.lower())


def numbered(hashes: np.ndarray) -> np.ndarray:
    """The hashes with equal ones told apart by their occurrence numbers."""
    order = np.argsort(hashes, kind="stable")
    at = np.arange(len(hashes))
    again = np.concatenate([[False], hashes[order][1:] == hashes[order][:-1]])
    occurrence = np.empty(len(hashes), np.uint64)
    occurrence[order] = at - np.maximum.accumulate(np.where(again, 0, at))
    return mixed(hashes + occurrence)


def sketch_keys(hashes: np.ndarray) -> np.ndarray:
    """The keys of a text given by its words' hashes, those of each sketch together.

    A text of fewer than five words counts as one run.
    """
    runs = run_hashes(hashes, min(RUN, len(hashes)))
    n = len(runs)
    at = np.arange(n)
    runs = numbered(runs)
    deep = min(KEPT, n)
    chosen = list(combinations(range(deep), min(2, deep)))
    keys = []
    few = max(1, _AT_ONCE // n)
    for low in range(0, SKETCHES, few):
        values = runs * _SHUFFLES[low : low + few, None]
        least = np.argpartition(values, deep - 1, axis=1)[:, :deep] if deep < n else np.tile(at, (len(values), 1))
        kept = runs[np.sort(least, axis=1)]
        salt = mixed(np.arange(low + 1, low + len(values) + 1, dtype=np.uint64))
        keys += [mixed((kept[:, pair] * PLACES[: len(pair)]).sum(axis=1, dtype=np.uint64) + salt) for pair in map(list, chosen)]
    return np.unique(np.concatenate(keys)).view(np.int64)


def banded_distance(a: list[str], b: list[str], band: int) -> int | None:
    """Words to insert, delete or replace to turn ``a`` into ``b``; None if over ``band``.

    The alignment table is computed column by column, each column being the
    bits of two numbers that say where its values rise and fall.  Only cells
    at most ``band`` off the diagonal are held.
    """
    m, n = len(a), len(b)
    if abs(m - n) > band:
        return None
    where: defaultdict[str, int] = defaultdict(int)
    for i, word in enumerate(a):
        where[word] |= 1 << i
    full = (1 << (2 * band + 1)) - 1
    # Bit i of column j stands for row j - band + i.
    rises, falls = full ^ ((1 << band) - 1), 0
    distance = min(band, m)
    for j, word in enumerate(b, 1):
        equal = where.get(word, 0)
        low = j - band - 1
        equal = (equal >> low if low >= 0 else equal << -low) & full
        kept = ((((equal & rises) + rises) ^ rises) | equal | falls) & full
        right_rises, right_falls = falls | (full ^ (kept | rises)), kept & rises
        if j + band <= m:
            distance += not kept >> (2 * band)
            if distance > 2 * band + n - m:
                return None
        else:
            last = m - low - 1
            distance += (right_rises >> last & 1) - (right_falls >> last & 1)
        down = kept >> 1
        rises, falls = right_falls | (full ^ (down | right_rises)), down & right_rises
    return distance if distance <= band else None


def alike(a: list[str], b: list[str], similarity: float = SIMILARITY) -> bool:
    """Whether at most 1 - ``similarity`` of the longer text's words differ in an alignment."""
    longer = max(len(a), len(b))
    limit = int((1 - similarity) * longer + 1e-9)
    lacking = longer - (Counter(a) & Counter(b)).total()
    if lacking > limit:
        return False
    # No alignment differs in fewer words than the texts lack.
    band = min(limit, max(8, 2 * lacking))
    while True:
        if banded_distance(a, b, band) is not None:
            return True
        if band == limit:
            return False
        band = min(limit, band * 4)


def most_shared(counts: np.ndarray) -> np.ndarray:
    """For every two rows, at least the sum of their columns' smaller counts; exactly that for counts up to three.

    Two counts have their smaller one in common: one for each level that both
    reach.  Above the second level their product stands in, which is no less.
    """
    shared = np.zeros((len(counts), len(counts)), np.float32)
    # One level at a time is held, as each is as large as the counts.
    for low, high in ((0, 1), (1, 2), (2, None)):
        level = np.clip(counts, low, high)
        level -= low
        if level.any():
            shared += level @ level.T
    # Large products are rounded.
    shared *= np.float32(1.0001)
    return shared


def link_members(crowd: pd.DataFrame, similarity: float = SIMILARITY, hashes: WordHashes | None = None) -> pd.DataFrame:
    """Edges ``a, b`` between components that join all alike texts of one crowd, or of two blocks of it.

    ``crowd`` has row, col, block, own, here, node, component, keys and text.  Texts
    of one component are joined already, and two that are not its own meet elsewhere.
    ``keys`` are those of its buckets that are undecided, ``here`` those of them that belong to the crowd.  A pair that
    shares several buckets is compared for the one of the smallest key, a pair that shares none not at all.

    Word counts refute most pairs: dealing words over few counters can only
    make texts more similar.  The words that two texts have in common are
    counted for all pairs at once, by matrix products.  The rest are aligned,
    the most similar first, so that a text which many resemble joins them
    before they meet each other.

    ``hashes`` remembers words from one call to the next.
    """
    component, block, own = (crowd[c].to_numpy() for c in ("component", "block", "own"))
    one_block = crowd["row"].iat[0] == crowd["col"].iat[0]
    keys, here = ([frozenset(k.tolist()) for k in crowd[c]] for c in ("keys", "here"))
    _, group = np.unique(component, return_inverse=True)
    if group.max() == 0:
        return pd.DataFrame({"a": [], "b": []}, dtype="int64")
    words = [normal_words(text) for text in crowd["text"]]
    hashes = WordHashes() if hashes is None else hashes
    dealt = (numbered(hashes.of(w)) % np.uint64(COUNTERS) for w in words)
    shared = most_shared(np.stack([np.bincount(d.astype(np.int64), minlength=COUNTERS) for d in dealt]).astype(np.float32))
    lengths = np.array([len(w) for w in words])

    found = []
    for low in range(0, len(component), STRIP):
        i, j = np.arange(low, min(low + STRIP, len(component)))[:, None], np.arange(len(component))
        longer = np.maximum(lengths[i], lengths[j])
        lacking = longer - np.minimum(shared[low : low + STRIP], np.minimum(lengths[i], lengths[j]))
        near = (j > i) & (own[i] | own[j]) & (group[i] != group[j]) & (one_block | (block[i] != block[j]))
        near &= lacking <= np.floor((1 - similarity) * longer + 1e-9)
        one, other = np.nonzero(near)
        found.append(np.stack([lacking[near].astype(np.int64), low + one, other]))
    _, left, right = (pairs := np.concatenate(found, axis=1))[:, np.argsort(pairs[0], kind="stable")]
    edges = []
    for i, j in zip(left.tolist(), right.tolist()):
        if group[i] != group[j] and min(keys[i] & keys[j], default=None) in here[i] and alike(words[i], words[j], similarity):
            edges.append((component[i], component[j]))
            group[group == group[j]] = group[i]
    return pd.DataFrame(edges, columns=["a", "b"], dtype="int64")


def group_near_duplicates(
    documents: DataFrame, similarity: float = SIMILARITY, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The class of near-duplicates that each row belongs to.

    Returns id, class_id (the smallest id in the class), kept (whether the row
    stands for its class) and row_key (a hash of id and text).

    Texts without words, null ones included, are like nothing else and are
    kept.  Rows equal in id and text share a row_key and a verdict.  Other
    columns play no part.  An empty table gives an empty result.
    """
    rows = documents.select(
        F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.xxhash64(id_col, text_col).alias("row_key")
    )
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            contents, keys, sizes = [], [], []
            for text in batch["text"]:
                words = normal_words(text or "")
                contents.append(hashlib.md5(" ".join(words).encode("utf-8", "surrogatepass")).hexdigest() if words else None)
                keys.append(sketch_keys(hashes.of(words)) if words else None)
                sizes.append(len(words))
            yield pd.DataFrame(
                {"doc_id": batch["doc_id"], "row_key": batch["row_key"], "content": contents, "keys": keys, "n_words": sizes}
            )

    sketched = settle(rows.mapInPandas(sketch, f"doc_id {id_type}, row_key long, content string, keys array<long>, n_words long"))

    # Equal texts are one node from here on.
    nodes = settle(
        sketched.dropna(subset=["content"])
        .groupBy("content")
        .agg(F.min(F.struct("row_key", "keys", "n_words")).alias("first"), F.min(F.struct("doc_id", "row_key")).alias("stands"))
        .select("content", "first.*", "stands")
    )
    buckets = nodes.select(F.col("row_key").alias("node"), "n_words", F.explode("keys").alias("key"))
    leaders = settle(
        buckets.groupBy("key")
        .agg(F.min(F.struct("node", "n_words")).alias("leader"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
    )
    shared = settle(buckets.join(shuffled(leaders), "key"))
    texts = rows.select("row_key", "text")

    def confirm(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            same = [alike(normal_words(a), normal_words(b), similarity) for a, b in zip(batch["one"], batch["other"])]
            yield batch.loc[same, ["a", "b"]]

    def confirmed(pairs: DataFrame) -> DataFrame:
        left = texts.withColumnsRenamed({"row_key": "node", "text": "one"})
        right = texts.withColumnsRenamed({"row_key": "leader", "text": "other"})
        both = shuffled(shuffled(settle(pairs.distinct())).join(left, "node")).join(right, "leader")
        return both.select("a", "b", "one", "other").mapInPandas(confirm, "a long, b long")

    def undecided(groups: DataFrame) -> DataFrame:
        """Members of buckets that hold several groups; buckets of two are decided by their first comparison."""
        placed = shared.where("n > 2").join(shuffled(groups), "node", "left")
        placed = placed.select("key", "node", "n_words", "n", F.coalesce("component", "node").alias("component"))
        several = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
        return settle(placed.join(shuffled(several.select("key")), "key"))

    leader = F.col("leader.node")
    first = shared.where((F.col("node") != leader) & _near_in_length("leader.n_words", similarity))
    first = first.select("node", leader.alias("leader"), F.col("node").alias("a"), leader.alias("b"))
    links = settle(confirmed(first))
    links = links.union(_with_best_known(confirmed, similarity, undecided(_joined(links))))
    groups = settle(connected_components(links))
    # Texts go to every bucket they share here, so only those in different components may.
    members = undecided(groups)
    if not members.isEmpty():
        groups = _merged(groups, _with_each_other(texts, similarity, members))

    placed = settle(
        nodes.join(shuffled(groups), nodes["row_key"] == groups["node"], "left").select(
            "content", "stands", F.coalesce("component", "row_key").alias("component")
        )
    )
    chosen = settle(placed.groupBy("component").agg(F.min("stands").alias("keeper")))
    classes = settle(placed.join(shuffled(chosen), "component").select("content", "keeper"))
    return sketched.join(shuffled(classes), "content", "left").select(
        "doc_id",
        F.coalesce("keeper.doc_id", "doc_id").alias("class_id"),
        F.coalesce(F.col("keeper.row_key") == F.col("row_key"), F.lit(True)).alias("kept"),
        "row_key",
    )


def _joined(links: DataFrame) -> DataFrame:
    """``node, component``: nodes that ``links`` join in a step or two share a component.

    Longer chains may keep several; what matters is that none is too large.
    """
    both = links.select(F.col("a").alias("node"), F.col("b").alias("to")).union(links.select("b", "a"))
    nearest = settle(both.groupBy("node").agg(F.min("to").alias("to")).select("node", F.least("node", "to").alias("to")))
    next_ = nearest.select(F.col("node").alias("to"), F.col("to").alias("component"))
    return nearest.join(shuffled(next_), "to").select("node", "component")


def _merged(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` (node, component) after ``links`` between components; a node not in it is its own component."""
    moves = settle(connected_components(links).toDF("old", "new"))
    moved = groups.join(shuffled(moves), groups["component"] == moves["old"], "left")
    alone = moves.join(shuffled(groups), moves["old"] == groups["node"], "left_anti")
    return settle(moved.select("node", F.coalesce("new", "component").alias("component")).union(alone))


def _near_in_length(other: str, similarity: float) -> Column:
    """Whether ``n_words`` and ``other`` are so close that the texts can be alike; no text is needed to tell."""
    longer, shorter = F.greatest("n_words", other), F.least("n_words", other)
    return longer - shorter <= longer * (1 - similarity) + 1e-6


def _best_known(members: DataFrame) -> DataFrame:
    """``key, best``: the member of each bucket that shares buckets with most others."""
    # A text has few keys, so they are kept with it while it is counted.
    known = members.groupBy("node", "component", "n_words").agg(F.sum("n").alias("known"), F.collect_list("key").alias("keys"))
    best = F.max(F.struct("known", "node", "component", "n_words")).alias("best")
    return known.withColumn("key", F.explode("keys")).groupBy("key").agg(best)


def _with_best_known(confirmed: Callable[[DataFrame], DataFrame], similarity: float, members: DataFrame) -> DataFrame:
    """Links of bucket members to the best known of their bucket."""
    pairs = members.join(shuffled(_best_known(members)), "key").where("component <> best.component").where(_near_in_length("best.n_words", similarity))
    ends = [F.col("component").alias("a"), F.col("best.component").alias("b")]
    return confirmed(pairs.select("node", F.col("best.node").alias("leader"), *ends))


def _with_each_other(texts: DataFrame, similarity: float, members: DataFrame) -> DataFrame:
    """Links between all bucket members.

    Buckets with the same best known member form a crowd, in which a text occurs
    once however many of them it is in.  Each block of a large crowd meets every other.
    """
    # Other keys of a text play no part any more, so they don't travel with it.
    keys = members.groupBy(F.col("node").alias("row_key")).agg(F.collect_set("key").alias("keys"))
    told = settle(texts.join(shuffled(keys), "row_key").dropDuplicates(["row_key"]).withColumnRenamed("row_key", "node"))

    def blocks_of(rows: DataFrame, *keys: str) -> DataFrame:
        most = F.greatest(F.count(F.lit(1)) / BLOCK, F.sum("n_words") / BLOCK_WORDS)
        return shuffled(settle(rows.groupBy(*keys).agg(F.ceil(most).alias("blocks"))))

    around = members.join(shuffled(_best_known(members)), "key").groupBy(F.col("best.node").alias("crowd"), "node", "component", "n_words")
    crowds = settle(around.agg(F.collect_set("key").alias("here")))
    # Alike texts differ little in length: in a large crowd a text meets those of its own band and the next.
    sized = crowds.join(blocks_of(crowds, "crowd"), "crowd")
    band = F.floor(F.log("n_words") / float(np.log(1.01 / similarity)))
    bands = F.when(F.col("blocks") > 1, F.array(band, band + 1)).otherwise(F.array(F.lit(0).cast("long")))
    banded = sized.select("crowd", "node", "component", "n_words", "here", F.posexplode(bands).alias("up", "band")).withColumn("own", F.col("up") == 0)
    dealt = banded.join(blocks_of(banded, "crowd", "band"), ["crowd", "band"]).withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    met = dealt.withColumn("met", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    row, col = F.least("block", "met").alias("row"), F.greatest("block", "met").alias("col")
    hashes = WordHashes()
    return (
        met.select("crowd", "band", row, col, "block", "own", "here", "node", "component")
        .join(shuffled(told), "node")
        .groupBy("crowd", "band", "row", "col")
        .applyInPandas(lambda crowd: link_members(crowd, similarity, hashes), "a long, b long")
    )


def keep_one_of_each(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """One row of each class of :func:`group_near_duplicates`, with all its columns.

    Of rows equal in id and text one stays.
    """
    kept = group_near_duplicates(documents, id_col=id_col, text_col=text_col, **options).where("kept").select("row_key")
    packed = documents.select(F.struct("*").alias("row"), F.xxhash64(id_col, text_col).alias("row_key"))
    return packed.join(shuffled(kept), "row_key", "left_semi").dropDuplicates(["row_key"]).select("row.*")
