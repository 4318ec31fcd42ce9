"""Draws a training mix whose tokens follow target weights along a tree of groups.

The levels (say domain, language, source) form a tree; its leaves hold documents. A token
budget is shared out from the root by weight. A group that can't use its share, its
documents being repeated ``max_epochs`` times at most, leaves the rest to its siblings;
only what all of them together can't use goes to their parent's siblings. Each leaf then
takes whole epochs of its documents, and of one more epoch, in seeded order, those that
come before the budget is used up.

Null levels are a group of their own. Null and empty texts have one token. Rows alike in id
and text come at the same place in an epoch and are taken or left together.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmograph.session import fresh_dir

GROUP_ROWS = 512


def estimated_tokens(text: str) -> Column:
    """A token for every four bytes, one at least."""
    return F.greatest(F.lit(1), F.ceil(F.octet_length(F.coalesce(F.col(text).cast("string"), F.lit(""))) / 4)).cast("long")


def share(total: float, weights: list[float], room: list[float]) -> list[float]:
    """``total`` by weight, no part above its room; what one can't take goes to the others."""
    got, open_ = [0.0] * len(room), [i for i, w in enumerate(weights) if w > 0 and room[i] > 0]
    while open_:
        unit = total / sum(weights[i] for i in open_)
        full = [i for i in open_ if room[i] <= unit * weights[i]]
        for i in full or open_:
            got[i] = room[i] if full else unit * weights[i]
        if not full:
            break
        total -= sum(room[i] for i in full)
        open_ = [i for i in open_ if i not in full]
    return got


def leaf_budgets(sizes: dict[tuple, int], weight: Callable[[tuple, int], float], total: float,
                 max_epochs: float) -> dict[tuple, float]:
    """Tokens for each leaf; ``weight`` gets a node's path from the root and its tokens."""
    if not sizes:
        return {}
    tokens: dict[tuple, int] = {}
    for path, n in sizes.items():
        for depth in range(len(path) + 1):
            tokens[path[:depth]] = tokens.get(path[:depth], 0) + n
    children: dict[tuple, list[tuple]] = {}
    for path in sorted(tokens, key=repr):
        if path:
            children.setdefault(path[:-1], []).append(path)
    room: dict[tuple, float] = {}
    for path in sorted(tokens, key=len, reverse=True):
        below = children.get(path)
        usable = not path or weight(path, tokens[path]) > 0
        room[path] = usable * (sum(room[x] for x in below) if below else tokens[path] * max_epochs)
    budget = {(): min(total, room[()])}
    for path in sorted(children, key=len):
        below = children[path]
        budget |= dict(zip(below, share(budget[path], [weight(x, tokens[x]) for x in below], [room[x] for x in below]), strict=True))
    return {path: budget[path] for path in sizes}


def mix(documents: DataFrame, levels: dict[str, Column], weight: Callable[[tuple, int], float],
        total: Callable[[dict[tuple, int]], float], max_epochs: float = 4, seed: int = 0, tokens: Column | None = None,
        text: str = "text", key: str = "doc_id", max_leaves: int = 100_000, name: str = "epoch") -> DataFrame:
    """Every chosen document once for each epoch it appears in, with that epoch as column ``name``.

    ``total`` turns the leaves' token counts into the budget. Only leaves (not documents)
    reach the driver; more than ``max_leaves`` of them is an error, as the tree is then
    keyed on something that grows with the data.
    """
    spark, names = documents.sparkSession, [f"__level{i}" for i in range(len(levels))]
    own = [c for c in documents.columns if c != name]
    rows = documents.select("*", *[c.cast("string").alias(n) for n, c in zip(names, levels.values(), strict=True)],
                            (estimated_tokens(text) if tokens is None else tokens).alias("__tokens"),
                            F.xxhash64(F.lit(seed), F.col(key), F.col(text)).alias("__place"))
    path = f"{fresh_dir(spark, 'mix')}/sizes"
    rows.select(*names, "__tokens", "__place").write.parquet(path)
    sizes = spark.read.parquet(path)

    leaves = sizes.groupBy(*names).agg(F.sum("__tokens").alias("tokens"), F.count("*").alias("n")).limit(max_leaves + 1).collect()
    if len(leaves) > max_leaves:
        raise ValueError(f"the levels make more than {max_leaves} leaves")
    held = {tuple(r[n] for n in names): r["tokens"] for r in leaves}
    budgets = leaf_budgets(held, weight, total(held), max_epochs)
    plan = [(*path, int(budgets[path] // held[path]), int(budgets[path] % held[path]), r["n"] // GROUP_ROWS + 1)
            for r in leaves for path in [tuple(r[n] for n in names)]]
    plan = spark.createDataFrame(plan, ", ".join([*[f"{n} string" for n in names], "epochs long", "rest long", "parts long"]))
    plan = plan.select(F.xxhash64(*[F.coalesce(F.col(n), F.lit("\0")) for n in names]).alias("leaf"), "epochs", "rest", "parts")

    # The last epoch's order is by place. Sums over ranges of places find the range in which
    # a leaf's rest is used up; only that range's rows are then summed one by one.
    leaf = F.xxhash64(*[F.coalesce(F.col(n), F.lit("\0")) for n in names])
    unit = (F.col("__place") / F.lit(2.0**64) + 0.5) * F.col("parts")
    placed = sizes.select(leaf.alias("leaf"), "__tokens", "__place").join(F.broadcast(plan), "leaf").withColumn("part", F.floor(unit))
    so_far = Window.partitionBy("leaf").orderBy("part")
    edge = (placed.groupBy("leaf", "part", "rest").agg(F.sum("__tokens").alias("inside"))
            .withColumn("upto", F.sum("inside").over(so_far)).where("upto > rest and upto - inside <= rest")
            .select("leaf", "part", (F.col("upto") - F.col("inside")).alias("before")))
    last = Window.partitionBy("leaf").orderBy("__place")
    cuts = (placed.join(F.broadcast(edge), ["leaf", "part"]).withColumn("upto", F.col("before") + F.sum("__tokens").over(last))
            .where("upto > rest").groupBy("leaf").agg(F.min("__place").alias("cut")).collect())
    cuts = spark.createDataFrame([(r["leaf"], r["cut"]) for r in cuts], "leaf long, cut long")
    plan = plan.join(cuts, "leaf", "left").select(*[F.col(c).alias(f"__{c}") for c in ("leaf", "epochs", "cut")])

    times = F.col("__epochs") + F.when(F.col("__place") < F.col("__cut"), 1).otherwise(0)
    chosen = rows.withColumn("__leaf", leaf).join(F.broadcast(plan), "__leaf").withColumn("__times", times).where("__times > 0")
    return chosen.select(*own, F.explode(F.sequence(F.lit(0).cast("long"), F.col("__times") - 1)).alias(name))
