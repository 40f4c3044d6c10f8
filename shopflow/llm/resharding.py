"""Evening out the shards of a corpus by moving as few bytes as possible.

Which shard gives how much to which other is a minimum-cost flow from the
present sizes to the new capacities, where bytes that stay cost nothing. The
flow is carried out in blocks of documents, and only the shards that give or
take blocks are written anew.
"""

from __future__ import annotations

from collections import defaultdict, deque

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.llm.frames import text_or_empty
from shopflow.scratch import new_work_dir

#: Blocks of documents per present shard; the plan's tables have shards x blocks rows, whatever the corpus holds.
BLOCKS = 256
ROW_BYTES = 16


def cheapest_flow(sizes: dict[int, int], capacities: dict[int, int]) -> dict[tuple[int, int], int]:
    """Bytes from each present shard to each new one, so that the fewest change their shard.

    Sends flow along cheapest paths until all bytes have a place. The
    capacities must suffice for the sizes.
    """
    flow: dict[tuple[int, int], int] = defaultdict(int)
    supply, room = dict(sizes), dict(capacities)
    while any(supply.values()):
        cost = {("old", i): 0 for i, s in supply.items() if s}
        came: dict = {}
        queue = deque(cost)
        while queue:
            side, at = node = queue.popleft()
            steps = ([(("new", j), int(j != at)) for j in room] if side == "old"
                     else [(("old", i), -int(i != at)) for i in supply if flow[i, at]])
            for to, price in steps:
                if cost[node] + price < cost.get(to, float("inf")):
                    cost[to], came[to] = cost[node] + price, node
                    queue.append(to)
        end = min((("new", j) for j, r in room.items() if r), key=cost.__getitem__)
        path = [end]
        while path[-1] in came:
            path.append(came[path[-1]])
        path.reverse()
        hops = list(zip(path, path[1:], strict=False))
        amount = min([supply[path[0][1]], room[end[1]], *(flow[b[1], a[1]] for a, b in hops if a[0] == "new")])
        for a, b in hops:
            if a[0] == "old":
                flow[a[1], b[1]] += amount
            else:
                flow[b[1], a[1]] -= amount
        supply[path[0][1]] -= amount
        room[end[1]] -= amount
    return {k: v for k, v in flow.items() if v}


def assign_blocks(blocks: dict[tuple[int, int], int], shards: int) -> dict[tuple[int, int], int]:
    """The new shard of each block (present shard, number), given the blocks' bytes."""
    total = sum(blocks.values())
    capacities = {j: (total + j) // shards for j in range(shards)}  # add up to the total
    sizes: dict[int, int] = defaultdict(int)
    for (old, _), size in blocks.items():
        sizes[old] += size
    left: dict[int, dict[int, int]] = defaultdict(dict)
    for (old, new), amount in cheapest_flow(sizes, capacities).items():
        left[old][new] = amount
    placed, filled = {}, dict.fromkeys(range(shards), 0)
    held: dict[int, list] = defaultdict(list)
    for (old, number), size in sorted(blocks.items(), key=lambda b: (-b[1], b[0])):
        new = max(left[old] or {old % shards: 0}, key=lambda j: (left[old].get(j, 0), j == old))
        left[old][new] = left[old].get(new, 0) - size
        placed[old, number] = new
        filled[new] += size
        held[new].append((size, (old, number)))
    # Whole blocks don't meet the amounts exactly: even out the rest while a block helps.
    while True:
        most, least = max(filled, key=filled.__getitem__), min(filled, key=filled.__getitem__)
        gap = filled[most] - filled[least]
        fits = [b for b in held[most] if 0 < b[0] < gap]
        if not fits:
            return placed
        block = min(fits, key=lambda b: (abs(2 * b[0] - gap), b[1]))
        held[most].remove(block)
        held[least].append(block)
        placed[block[1]] = least
        filled[most] -= block[0]
        filled[least] += block[0]


def reshard(docs: DataFrame, shard: str, shards: int = 40) -> DataFrame:
    """Move documents from their present shards into shards 0 to `shards` - 1 of nearly equal size.

    Args:
        docs: has doc_id, text and the number of the present shard.
        shard: name of that column; a missing number is shard 0.

    Returns doc_id, text, size (bytes of the text in UTF-8 plus 16 for the row),
    old_shard, shard and slot (the place in the shard, from 0 without gaps).
    Shards that gain or lose documents are written as folders of Parquet
    files in the shared working folder and read from there; the others are
    left where they are.

    A missing text has size 16. Repeated rows and rows without a doc_id move
    like any other. An empty table gives an empty result. Further columns are
    not carried along.
    """
    spark = docs.sparkSession
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
        (F.octet_length(text_or_empty()) + ROW_BYTES).cast("long").alias("size"),
        F.coalesce(F.col(shard), F.lit(0)).cast("int").alias("old_shard"),
        F.pmod(F.xxhash64("doc_id"), F.lit(BLOCKS)).cast("int").alias("block"))
    counted = rows.groupBy("old_shard", "block").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).collect()
    placed = assign_blocks({(r["old_shard"], r["block"]): r["size"] for r in counted}, shards)

    first_slots, next_slot, changed = [], [0] * shards, set()
    for r in sorted(counted, key=lambda r: (r["old_shard"], r["block"])):
        old, new = r["old_shard"], placed[r["old_shard"], r["block"]]
        first_slots.append((old, r["block"], new, next_slot[new]))
        next_slot[new] += r["n"]
        changed |= {old, new} if old != new else set()
    plan = spark.createDataFrame(first_slots, "old_shard int, block int, shard int, first_slot long")

    in_block = Window.partitionBy("shard", "old_shard", "block").orderBy("doc_id")
    moved = (rows.join(F.broadcast(plan), ["old_shard", "block"])
             .repartitionByRange("shard", "old_shard", "block")
             .withColumn("slot", F.col("first_slot") + F.row_number().over(in_block) - 1)
             .select("doc_id", "text", "size", "old_shard", "slot", "shard"))
    folder = new_work_dir(spark, "shards")
    affected = F.col("shard").isin(sorted(changed))
    moved.filter(affected).write.partitionBy("shard").parquet(folder)
    written = spark.read.schema(moved.schema).parquet(folder)
    return written if set(range(shards)) <= changed else written.unionByName(moved.filter(~affected))
