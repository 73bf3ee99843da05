"""Packing documents into shards of near equal bytes, with copies of a text kept together.

Groups of equal texts are the items. Best-fit decreasing places them: largest first, each into the shard
with the least room that still fits. The items that reach the packer are bounded in number whatever the
corpus size: groups above a fixed fraction of a shard are few by arithmetic, and smaller groups are first
combined into a fixed number of parcels. A text whose copies exceed a whole shard is the one case that no
shard can hold; its copies are spread in pieces.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.corpus import documents, running_totals, staged

# Groups above 1/FINENESS of a shard are packed on their own: at most FINENESS x shards of them exist.
FINENESS = 256
PARCELS = 8_192
PIECES = 64


@dataclass
class _Node:
    room: tuple[int, int]
    rank: int
    left: "_Node | None" = None
    right: "_Node | None" = None


class RoomTree:
    """The free room of every shard in a treap: a search tree that stays balanced by hashed ranks."""

    def __init__(self) -> None:
        self.root: _Node | None = None

    def _split(self, node: _Node | None, room: tuple[int, int]) -> tuple[_Node | None, _Node | None]:
        if node is None:
            return None, None
        if node.room < room:
            node.right, rest = self._split(node.right, room)
            return node, rest
        rest, node.left = self._split(node.left, room)
        return rest, node

    def _merge(self, a: _Node | None, b: _Node | None) -> _Node | None:
        if a is None or b is None:
            return a or b
        if a.rank > b.rank:
            a.right = self._merge(a.right, b)
            return a
        b.left = self._merge(a, b.left)
        return b

    def add(self, room: int, shard: int) -> None:
        below, above = self._split(self.root, (room, shard))
        node = _Node((room, shard), hash((room, shard, 0x9E3779B9)))
        self.root = self._merge(self._merge(below, node), above)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the shard with the least room that fits ``size``."""
        node, parent = self.root, None
        best, above = None, None
        while node:
            if node.room >= (size, -1):
                best, above = node, parent
                parent, node = node, node.left
            else:
                parent, node = node, node.right
        if best is None:
            return None
        rest = self._merge(best.left, best.right)
        if above is None:
            self.root = rest
        elif above.left is best:
            above.left = rest
        else:
            above.right = rest
        return best.room


def best_fit_decreasing(sizes: list[int], capacity: int, limit: int | None = None) -> list[int] | None:
    """The shard of each item, in as few shards of ``capacity`` as this rule finds; None beyond ``limit`` shards.

    ``sizes`` come in falling order, none above ``capacity``.
    """
    tree, used, placed = RoomTree(), 0, []
    for size in sizes:
        room, shard = tree.take_tightest(size) or (capacity, used)
        if shard == used:
            used += 1
            if limit is not None and used > limit:
                return None
        placed.append(shard)
        tree.add(room - size, shard)
    return placed


def pack_evenly(sizes: list[int], shards: int) -> list[int]:
    """The shard of each item, for ``shards`` shards of near equal size.

    Items above an even share get a shard each. The rest is packed under the least capacity that suffices.
    """
    order = sorted(range(len(sizes)), key=lambda i: (-sizes[i], i))
    out, first, left = [0] * len(sizes), 0, sum(sizes)
    while order and shards - first > 1 and sizes[order[0]] * (shards - first) >= left:
        item = order.pop(0)
        out[item], left = first, left - sizes[item]
        first += 1
    if order:
        falling, bins = [sizes[i] for i in order], shards - first
        low = max(falling[0], -(-left // bins))
        high = low + falling[0]
        best = best_fit_decreasing(falling, high, bins)
        while high - low > max(1, low // 20_000):
            middle = (low + high) // 2
            found = best_fit_decreasing(falling, middle, bins)
            low, high, best = (low, middle, found) if found is not None else (middle + 1, high, best)
        for item, shard in zip(order, best):
            out[item] = first + shard
    return out


@dataclass(frozen=True)
class ShardPlan:
    """Where texts go. Both tables are bounded by the number of shards, so they are broadcast."""

    large: DataFrame
    places: DataFrame

    def place(self, docs: DataFrame, digest: Column) -> DataFrame:
        """``docs`` with the column ``shard``, found without moving the rows; ``docs`` has a ``doc_id``."""
        keyed = docs.withColumn("_digest", digest).join(F.broadcast(self.large), F.col("_digest") == F.col("_large"), "left")
        return (keyed.join(F.broadcast(self.places), _item(F.col("_digest"), F.col("_pieces")) == F.col("_item"))
                .drop("_digest", "_large", "_pieces", "_item"))


def text_digest() -> Column:
    return F.unhex(F.sha2(F.coalesce(F.col("text"), F.lit("")).cast("binary"), 256))


def _item(digest: Column, pieces: Column) -> Column:
    """What is packed as one: a parcel of small groups, a large group, or a piece of one too large for a shard."""
    return (F.when(pieces.isNull(), F.concat(F.lit("parcel "), F.pmod(F.xxhash64(digest), F.lit(PARCELS))))
            .otherwise(F.concat(F.hex(digest), F.lit(" "), F.pmod(F.xxhash64("doc_id"), pieces))))


def plan_shards(sized: DataFrame, shards: int) -> ShardPlan:
    """Pack the groups of equal ``digest`` by their ``size``; ``sized`` has ``doc_id, digest, size``."""
    spark = sized.sparkSession
    total = sized.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    share = max(1, total // shards)
    groups = sized.groupBy("digest").agg(F.sum("size").alias("bytes")).where(F.col("bytes") * FINENESS > share)
    pieces = F.when(F.col("bytes") > share, F.ceil(F.col("bytes") * PIECES / share)).otherwise(1).cast("long")
    # At most FINENESS x shards groups can be this large.
    large = staged(groups.select(F.col("digest").alias("_large"), pieces.alias("_pieces")), "large-groups")
    items = (sized.join(F.broadcast(large), F.col("digest") == F.col("_large"), "left")
             .groupBy(_item(F.col("digest"), F.col("_pieces")).alias("item")).agg(F.sum("size").alias("bytes")).orderBy("item").collect())
    placed = pack_evenly([r["bytes"] for r in items], shards)
    return ShardPlan(large, spark.createDataFrame([(r["item"], s) for r, s in zip(items, placed)], "_item string, shard int"))


def document_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id, size, text_crc32, digest``; ``size`` is the text's UTF-8 bytes plus 8, and 8 for a NULL text."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + F.lit(8)).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"), text_digest().alias("digest"))


def assign_shards(docs: DataFrame, shards: int) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every row; ``slot`` numbers the rows of a shard from 0.

    A NULL text is grouped with empty texts. Repeated rows are separate rows of one group.
    """
    sized = staged(document_sizes(docs).withColumn("row", F.monotonically_increasing_id()), "document-sizes")
    packed = plan_shards(sized, shards).place(sized, F.col("digest")).select("doc_id", "size", "text_crc32", "shard", "row")
    return running_totals(packed, ["shard"], ["row"], F.lit(1), "slot", sized.count()).drop("row")


def sharded_documents(docs: DataFrame, shards: int) -> DataFrame:
    """``docs`` with the column ``shard``, ready to be written partitioned by it."""
    plan = plan_shards(staged(document_sizes(docs), "document-sizes"), shards)
    return plan.place(docs.drop("shard"), text_digest())


def documents_in_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of near equal bytes."""
    placed = assign_shards(documents(spark, data_dir), 24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
