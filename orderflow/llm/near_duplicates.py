"""Near-duplicate documents: a Jaccard join on word shingles by chosen paths.

Texts with the same shingles are one set. A set is sketched by the least hashes of its shingles, its tokens.
A path is a sequence of tokens; at every step each token is chosen with a probability that leaves a set about
1/threshold paths, so two sets at the threshold share one path per step on average. Sets that share a path
meet in a bucket. Small buckets are compared all against all by sketch. In a large one every set is first compared
with one of them, the hub. Sets much like the hub are settled there: whatever is linked to them is similar enough to
the hub to be found through it. The others are split again by the next token. Independent runs repeat the search
until pairs at the threshold are found as often as asked, at the depth of the large buckets too.

The sketches only say which sets may belong together. Links are exact. To count them all, every two blocks of such a
cluster are compared. Where only the groups are asked for, each block is compared for itself, then a few sets of every
linked group with those of other blocks, and at last all sets outside the largest group with the whole cluster. So every
link between groups is found, but a group of many near copies is not compared pair by pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.corpus import documents, staged
from orderflow.llm.groups import connected_groups
from orderflow.llm.passages import NO_ID, keyed_texts
from orderflow.llm.rolling import Spans, mixed
from orderflow.llm.words import word_bounds, word_hashes

SHINGLE_WORDS = 5
THRESHOLD = 0.8
RECALL = 0.999
TOKENS = 128
# A bucket beyond this size is split by STEPS further tokens; after MOST_STEPS its sets go to one cluster as they are.
BUCKET_SETS = 1_000
STEPS = 2
MOST_STEPS = 6
# Estimated similarity from which a set counts as settled by the hub of a large bucket. What is linked to such a set has
# an estimate of at least NEAR_HUB, four standard errors included.
LIKE_HUB, NEAR_HUB = 0.9, 0.42
# Sets compared exactly in one go; larger clusters are compared block by block.
BLOCK_SETS = 1_500
# So many sets stand for each linked group of a block.
SPEAKERS = 8
SETS_PER_TASK = 1_000
_random = np.random.default_rng(41)
FACTORS = _random.integers(0, 2**63, TOKENS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
MASKS = _random.integers(0, 2**63, TOKENS, dtype=np.uint64)


def shingles(raw: bytes) -> np.ndarray:
    """Hashes of the different five-word shingles, sorted. A shorter text is one shingle; one without words has none."""
    words = word_hashes(raw, *word_bounds(raw))
    if not len(words):
        return words
    length = min(SHINGLE_WORDS, len(words))
    return np.unique(mixed(Spans(words).hash_all(length) + np.uint64(length)))


def sketch(tokens: np.ndarray) -> bytes:
    """Two bytes per hash function from its least hash over all shingles: all first bytes, then all second ones.

    Paths use both, so that unlike sets rarely meet; the first bytes alone suffice to compare two sets.
    """
    least = np.full(TOKENS, np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(tokens), 2_000):
        np.minimum(least, ((tokens[i:i + 2_000, None] ^ MASKS) * FACTORS).min(axis=0), out=least)
    least = mixed(least)
    return least.astype(np.uint8).tobytes() + (least >> np.uint64(8)).astype(np.uint8).tobytes()


def runs_needed(threshold: float, recall: float, steps: int) -> int:
    """Independent runs until a pair at the threshold shares a path of so many steps with the wanted probability."""
    found = 1.0
    for _ in range(steps):
        found = 1 - math.exp(-found)
    return math.ceil(math.log(1 - recall) / math.log(1 - found)) + 4


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingles(raw) for raw in batch.column(2).to_pylist()]
        digest = [int(np.bitwise_xor.reduce(mixed(s))) ^ len(s) if len(s) else None for s in sets]
        other = [int(mixed(np.add.reduce(s, keepdims=True))[0]) if len(s) else None for s in sets]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), *(pa.array([None if x is None else x - (x >> 63 << 64) for x in c], pa.int64()) for c in (digest, other)),
             pa.array([sketch(s) if len(s) else None for s in sets], pa.binary())], names=["doc", "text_hash", "digest", "digest2", "sketch"])


def _extend(runs: range, threshold: float, steps: int):
    chance = np.uint64(int(2**64 / (threshold * TOKENS)))

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            values = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint8).reshape(-1, 2, TOKENS).astype(np.uint64)
            tokens = mixed(values[:, 0] + values[:, 1] * np.uint64(256) + np.arange(TOKENS, dtype=np.uint64) * np.uint64(65_536))
            if runs:
                starts = [(np.arange(len(tokens)), np.full(len(tokens), mixed(np.array([r + 1], np.uint64))[0])) for r in runs]
            else:
                starts = [(np.arange(len(tokens)), batch.column(2).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64))]
            for owner, path in starts:
                for _ in range(steps):
                    longer = mixed(tokens[owner] ^ path[:, None])
                    row, column = np.nonzero(longer < chance)
                    owner, path = owner[row], mixed(longer[row, column] + np.uint64(1))
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owner)), pa.array(path.view(np.int64))], names=["id", "path"])
    return extend


def _pairs_in_buckets(least: float):
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["path", "id"])
        ids = rows["id"].to_numpy()
        values = np.frombuffer(b"".join(rows["sketch"]), np.uint8).reshape(-1, TOKENS)
        edges = np.flatnonzero(np.diff(rows["path"].to_numpy())) + 1
        found = []
        for a, b in zip([0, *edges], [*edges, len(rows)]):
            alike = np.stack([(values[a:b] == v).mean(axis=1) >= least for v in values[a:b]])
            found.append(np.column_stack([ids[a:b], ids[a:b][components(alike)]]))
        pairs = np.unique(np.concatenate(found), axis=0)
        return pd.DataFrame(pairs[pairs[:, 0] != pairs[:, 1]], columns=["a", "b"])
    return compare


def components(linked: np.ndarray) -> np.ndarray:
    """Per row of a symmetric boolean matrix, the first row it is connected to."""
    return spanning_links(linked)[0]


def spanning_links(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per row, the first row it is connected to, and a row it is linked to on the way there (itself if it is the first)."""
    label, towards = np.full(len(linked), -1), np.arange(len(linked))
    for i in range(len(linked)):
        if label[i] < 0:
            label[i], ahead = i, np.array([i])
            while len(ahead):
                reached = linked[ahead]
                new = np.flatnonzero(reached.any(axis=0) & (label < 0))
                towards[new] = ahead[reached[:, new].argmax(axis=0)]
                label[new], ahead = i, new
    return label, towards


def _likeness(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        one, other = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint8).reshape(-1, TOKENS) for i in (2, 3))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array((one == other).mean(axis=1), pa.float64())], names=["id", "hub", "alike"])


def likeness_to_hubs(large: DataFrame, sets: DataFrame) -> DataFrame:
    """``id, hub, alike``: how similar every set of a large bucket is to the bucket's hub, by sketch. Each pair comes once."""
    brief = sets.select("id", F.substring("sketch", 1, TOKENS).alias("sketch"))
    pairs = large.where("id != hub").select("id", "hub").distinct()
    return (pairs.join(brief, "id").join(brief.select(F.col("id").alias("hub"), F.col("sketch").alias("hub_sketch")), "hub")
            .select("id", "hub", "sketch", "hub_sketch").mapInArrow(_likeness, "id long, hub long, alike double"))


def candidate_edges(sets: DataFrame, threshold: float, recall: float) -> DataFrame:
    """Edges ``a, b`` that connect every two sets which may reach the threshold. ``sets`` has ``id, sketch``."""
    least = threshold - 4 * math.sqrt(threshold * (1 - threshold) / TOKENS)
    first, all_ = runs_needed(threshold, recall, STEPS), runs_needed(threshold, recall, MOST_STEPS)
    paths = sets.select("id", "sketch").mapInArrow(_extend(range(first), threshold, STEPS), "id long, path long").distinct()
    found = []
    for step in range(STEPS, MOST_STEPS + 1, STEPS):
        sizes = staged(paths.groupBy("path").agg(F.count(F.lit(1)).alias("size"), F.min("id").alias("hub")).where("size > 1"), "path-sizes")
        small = paths.join(sizes.where(F.col("size") <= BUCKET_SETS).select("path"), "path").join(sets, "id")
        tasks = max(1, (sizes.where(F.col("size") <= BUCKET_SETS).agg(F.sum("size")).first()[0] or 0) // 20_000)
        found.append(staged(small.select("path", "id", F.substring("sketch", 1, TOKENS).alias("sketch")).groupBy(F.pmod(F.xxhash64("path"), F.lit(tasks)).alias("task"))
                            .applyInPandas(_pairs_in_buckets(least), "a long, b long"), "bucket-links"))
        large = paths.join(sizes.where(F.col("size") > BUCKET_SETS), "path")
        if step == MOST_STEPS:
            found.append(large.select(F.col("id").alias("a"), F.col("hub").alias("b")))
            break
        large = staged(large.select("id", "path", "hub"), "large-buckets")
        if large.isEmpty():
            break
        likeness = staged(likeness_to_hubs(large, sets), "likeness-to-hubs")
        found.append(likeness.where(F.col("alike") >= NEAR_HUB).select(F.col("id").alias("a"), F.col("hub").alias("b")))
        large = large.join(likeness.where(F.col("alike") >= LIKE_HUB), ["id", "hub"], "left_anti")
        paths = large.join(sets, "id").select("id", "sketch", "path").mapInArrow(_extend(range(0), threshold, STEPS), "id long, path long")
        if step == STEPS:
            # Two sets share long paths less often than short ones, so those in large buckets get more runs.
            again = sets.join(large.select("id").distinct(), "id").select("id", "sketch")
            paths = paths.unionByName(again.mapInArrow(_extend(range(first, all_), threshold, 2 * STEPS), "id long, path long"))
        paths = paths.distinct()
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def _shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(0, batch.num_rows, 500):
            part = batch.slice(i, 500)
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array([shingles(raw).tobytes() for raw in part.column(part.num_columns - 1).to_pylist()], pa.binary())],
                                             names=[*part.schema.names[:-1], "tokens"])


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many tokens each two sets share, from products of the tokens that several sets have."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[column] > 1
    owner, column = owner[shared], np.cumsum(count > 1)[column[shared]] - 1
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    out = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int((count > 1).sum()), 4_096):
        a, b = np.searchsorted(column, [low, low + 4_096])
        part = np.zeros((len(sets), 4_096), np.float32)
        part[owner[a:b], column[a:b] - low] = 1
        out += part @ part.T
    return out


LINKS = "cluster long, id long, label long, towards long, speaks boolean, n_links long"


def _exact_links(threshold: float, across: bool = False):
    """Compare all sets of a cluster in the group. ``n_links`` counts linked documents: with ``across``, only those of another block."""
    def link(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for number, cluster in rows.drop_duplicates(["cluster", "id"]).sort_values("id").groupby("cluster", sort=False):
            sets = [np.frombuffer(t, np.uint64) for t in cluster["tokens"]]
            sizes, ids = np.array([len(s) for s in sets]), cluster["id"].to_numpy()
            both = overlaps(sets)
            linked = both >= threshold * (sizes[:, None] + sizes - both) - 1e-3
            np.fill_diagonal(linked, False)
            label, towards = spanning_links(linked)
            counted = linked & (cluster["block"].to_numpy()[:, None] != cluster["block"].to_numpy()) if across else linked
            order = np.lexsort((-linked.sum(axis=1), label))
            place = np.empty(len(ids), np.int64)
            place[order] = np.arange(len(ids)) - np.searchsorted(label[order], label[order])
            out.append(pd.DataFrame({"cluster": number, "id": ids, "label": ids[label], "towards": ids[towards], "speaks": place < SPEAKERS,
                                     "n_links": counted @ cluster["copies"].to_numpy()}))
        return pd.concat(out)
    return link


def _blocks(sets: DataFrame) -> DataFrame:
    """Deal each cluster's sets into blocks of about ``BLOCK_SETS``: adds ``block`` and ``blocks``."""
    sizes = sets.groupBy("cluster").agg(F.ceil(F.count(F.lit(1)) / BLOCK_SETS).cast("int").alias("blocks"))
    return sets.join(sizes, "cluster").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))


def _links_in_blocks(blocked: DataFrame, threshold: float) -> DataFrame:
    """Every block compared for itself. Clusters of one block share tasks."""
    tasks = max(1, blocked.count() // SETS_PER_TASK)
    task = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("cluster"), F.lit(tasks))).otherwise(F.xxhash64("cluster", "block"))
    return staged(blocked.groupBy(task.alias("task")).applyInPandas(_exact_links(threshold), LINKS), "links")


def _edges(links: DataFrame) -> DataFrame:
    return links.where("id != towards").select(F.col("id").alias("a"), F.col("towards").alias("b"))


def counted_links(members: DataFrame, threshold: float) -> tuple[DataFrame, DataFrame]:
    """Links ``a, b`` that connect all linked sets, and ``id, n_links``: to how many documents of other sets each set is linked.

    ``members`` has ``cluster, id, copies, tokens``. Every two sets of a cluster are compared, two blocks in a task.
    """
    blocked = staged(_blocks(members), "cluster-blocks")
    links = _links_in_blocks(blocked, threshold)
    large = blocked.where("blocks > 1")
    if not large.isEmpty():
        facing = (large.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).where("other != block")
                  .withColumns({"first": F.least("block", "other"), "second": F.greatest("block", "other")}))
        links = links.unionByName(staged(facing.groupBy("cluster", "first", "second").applyInPandas(_exact_links(threshold, across=True), LINKS), "links-across-blocks"))
    return _edges(links), links.groupBy("id").agg(F.sum("n_links").alias("n_links"))


def exact_links(members: DataFrame, threshold: float) -> DataFrame:
    """Links ``a, b`` between sets of at least the threshold that connect all sets connected by any such links.

    ``members`` has ``cluster, id, copies, tokens``. A cluster of one block is compared all against all. In a larger one the
    blocks are compared each for itself, then the sets that speak for the groups found. Everything outside the
    cluster's largest group is compared with the whole cluster in the end.
    """
    compare, key = _exact_links(threshold), ["cluster", "id"]
    blocked = staged(_blocks(members), "cluster-blocks")
    links = _links_in_blocks(blocked, threshold)
    found = _edges(links)
    large = blocked.where("blocks > 1")
    if large.isEmpty():
        return found
    speakers = _blocks(large.drop("block", "blocks").join(links.where("speaks").select(*key), key))
    spoken = staged(speakers.groupBy("cluster", "block").applyInPandas(compare, LINKS), "links-of-speakers")
    found = found.unionByName(_edges(spoken))
    groups = connected_groups(found).withColumnRenamed("node", "id")
    grouped = large.select(*key).join(groups, "id", "left").withColumn("group", F.coalesce("group", "id"))
    largest = grouped.groupBy("cluster", "group").agg(F.count(F.lit(1)).alias("size")).groupBy("cluster").agg(F.max_by("group", F.struct("size", "group")).alias("group"))
    outside = staged(grouped.join(largest, ["cluster", "group"], "left_anti").select(*key), "outside-largest-groups")
    if outside.isEmpty():
        return found
    asking = _blocks(large.drop("block", "blocks").join(outside, key))
    asked = asking.select("cluster", F.col("blocks").alias("asking")).distinct()
    # Every block of those outside meets every block of the cluster.
    everywhere = asking.join(large.select("cluster", F.col("blocks").alias("all")).distinct(), "cluster").select(
        *key, "copies", "tokens", F.col("block").alias("part"), F.explode(F.sequence(F.lit(0), F.col("all") - 1)).alias("block"))
    others = large.join(asked, "cluster").select(*key, "copies", "tokens", F.explode(F.sequence(F.lit(0), F.col("asking") - 1)).alias("part"), "block")
    last = staged(everywhere.unionByName(others).groupBy("cluster", "part", "block").applyInPandas(compare, LINKS), "links-outside-largest-groups")
    return found.unionByName(_edges(last))


def near_duplicate_classes(docs: DataFrame, threshold: float = THRESHOLD, recall: float = RECALL, count_links: bool = True) -> DataFrame:
    """``doc, text_hash, group, class_id, copy_of, n_links, linked_to`` for every row of ``docs``.

    Documents whose shingles have a Jaccard similarity of ``threshold`` or more are linked, and ``group`` tells the
    groups connected by such links apart. ``class_id`` is the smallest document id in one; where ids repeat, groups
    may share it. Documents with the same shingles share ``copy_of``, the smallest id among them. ``n_links`` counts all
    other documents that this one is linked to, copies included; without ``count_links``, which takes less work in groups
    of very many near copies, it is NULL. ``linked_to`` names, by ``copy_of``, some of the linked texts: enough to connect
    the group. Texts without words are linked to none and have no group. A NULL id ranks below all others and gives its
    class a NULL id.
    """
    texts = keyed_texts(docs)
    sketched = staged(texts.mapInArrow(_sketches, "doc long, text_hash int, digest long, digest2 long, sketch binary"), "sketches")
    same = staged(sketched.where("sketch is not null").groupBy("digest", "digest2").agg(
        F.min("doc").alias("doc"), F.min_by("text_hash", "doc").alias("text_hash"), F.first("sketch").alias("sketch"), F.count(F.lit(1)).alias("copies"))
        .withColumn("id", F.monotonically_increasing_id()), "shingle-sets")
    clusters = staged(connected_groups(candidate_edges(same.select("id", "sketch"), threshold, recall)), "clusters")
    chosen = clusters.join(same.select("id", "doc", "text_hash", "copies"), clusters["node"] == same["id"]).select(
        "doc", "text_hash", F.col("group").alias("cluster"), "id", "copies")
    members = (texts.join(chosen, ["doc", "text_hash"]).select("cluster", "id", "copies", "raw").mapInArrow(_shingled, "cluster long, id long, copies long, tokens binary")
               .dropDuplicates(["cluster", "id"]))
    links, counts = counted_links(members, threshold) if count_links else (exact_links(members, threshold), None)
    links = staged(links.distinct(), "exact-links")
    partners = (links.join(same.select(F.col("id").alias("b"), F.col("doc").alias("partner")), "b").groupBy(F.col("a").alias("id"))
                .agg(F.array_sort(F.collect_set("partner")).alias("linked_to")))
    named = (same.select("id", "digest", "digest2", "doc", "copies").join(connected_groups(links).withColumnRenamed("node", "id"), "id", "left")
             .withColumn("group", F.coalesce("group", "id")).join(partners, "id", "left"))
    if counts is None:
        named = named.withColumn("n_links", F.lit(None).cast("long"))
    else:
        named = named.join(counts, "id", "left").withColumn("n_links", F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1)
    lowest = named.groupBy("group").agg(F.min("doc").alias("class_id"))
    named = staged(named.join(lowest, "group").select("digest", "digest2", "group", "class_id", F.col("doc").alias("copy_of"), "n_links", "linked_to"), "classes")
    return (sketched.drop("sketch").join(named, ["digest", "digest2"], "left")
            .select("doc", "text_hash", "group", F.coalesce("class_id", "doc").alias("class_id"), F.coalesce("copy_of", "doc").alias("copy_of"),
                    F.coalesce("n_links", F.lit(0 if count_links else None)).cast("long").alias("n_links"),
                    F.coalesce("linked_to", F.array().cast("array<long>")).alias("linked_to")))


def one_of_each_class(docs: DataFrame) -> DataFrame:
    """``docs`` without near duplicates: of every group the document with the smallest id stays."""
    classes = near_duplicate_classes(docs, count_links=False)
    kept = classes.where(F.col("group").isNotNull()).groupBy("group").agg(F.min(F.struct("doc", "text_hash")).alias("kept")).select("kept.*")
    alone = classes.where(F.col("group").isNull()).select("doc", "text_hash")
    rows = keyed_texts(docs, F.struct(*docs.columns).alias("document")).drop("raw")
    return rows.join(kept.unionByName(alone).distinct(), ["doc", "text_hash"]).dropDuplicates(["doc", "text_hash"]).select("document.*")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its class of near duplicates, the text it copies, the number of its links, and texts that link it to its class."""
    found = near_duplicate_classes(documents(spark, data_dir))
    known = [F.nullif(c, F.lit(NO_ID)).alias(name) for c, name in (("doc", "doc_id"), ("class_id", "class_id"), ("copy_of", "copy_of"))]
    return found.select(*known, "n_links", F.transform("linked_to", lambda d: F.nullif(d, F.lit(NO_ID))).alias("linked_to"))
