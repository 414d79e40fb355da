"""Mixing overlapping sources to target weights by min-cost flow over membership patterns."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import kept, read_table, words

# Hash bits by which each pass over the documents narrows the cut between taken and left ones.
_BITS = 12
_PASSES = 4
# Documents of mean size that are chosen by size in the end, so that a source meets its target.
_LAST = 16
_ANY_SIZE = (1 << 63) - 1
_STEPS = "array<struct<low:long,high:long,largest:long>>"


@dataclass(frozen=True)
class MixPlan:
    """How much to take: sources in the order of their names, null last, weigh
    ``weights`` in turn and share ``share`` times all words; none gets more
    than ``repeats`` times its own words. ``seed`` picks the documents."""

    weights: Sequence[float] = (3, 1, 2)
    share: float = 1.5
    repeats: int = 2
    seed: int = 20


def source_targets(sizes: dict[str | None, int], total: int, plan: MixPlan) -> dict[str | None, float]:
    """Words to take of each source, of ``total`` words in all documents. What a source can't fill is shared again
    by weight among those below their limit."""
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = {name: plan.weights[i % len(plan.weights)] for i, name in enumerate(names)}
    targets: dict[str | None, float] = {}
    rest, open_ = plan.share * total, set(names)
    while open_:
        unit = rest / sum(weight[name] for name in open_)
        full = {name for name in open_ if unit * weight[name] > plan.repeats * sizes[name]}
        if not full:
            return targets | {name: unit * weight[name] for name in open_}
        targets |= {name: float(plan.repeats * sizes[name]) for name in full}
        rest -= sum(targets[name] for name in full)
        open_ -= full
    return targets


def pattern_flows(patterns: dict[str, tuple[int, list]], targets: dict[str | None, float], repeats: int) -> dict[str, int]:
    """Words to take of each membership pattern (words, sources), so that the
    sources' targets are filled at least cost. The n-th use of a document costs
    n, so no text is repeated while another that serves the source is unused.

    Successive cheapest paths from the patterns to the sources; both are few,
    however many documents there are."""
    arcs: list[list] = []  # from, to, room, cost; an arc's reverse stands beside it
    leaving: dict = {}

    def connect(a, b, room: int, cost: int) -> None:
        for start, end, free, price in ((a, b, room, cost), (b, a, 0, -cost)):
            leaving.setdefault(start, []).append(len(arcs))
            arcs.append([start, end, free, price])

    for pattern, (size, sources) in patterns.items():
        for use in range(1, repeats + 1):
            connect("all", ("pattern", pattern), size, use)
        for source in sources:
            connect(("pattern", pattern), ("source", source), repeats * size, 0)
    for source, target in targets.items():
        connect(("source", source), "mix", round(target), 0)

    while True:
        cost, by, queue = {"all": 0}, {}, ["all"]
        for node in queue:
            for i in leaving.get(node, ()):
                _, end, room, price = arcs[i]
                if room and cost[node] + price < cost.get(end, float("inf")):
                    cost[end], by[end] = cost[node] + price, i
                    queue.append(end)
        if "mix" not in by:
            break
        path, node = [], "mix"
        while node != "all":
            path.append(by[node])
            node = arcs[by[node]][0]
        flow = min(arcs[i][2] for i in path)
        for i in path:
            arcs[i][2] -= flow
            arcs[i ^ 1][2] += flow
    taken = dict.fromkeys(patterns, 0)
    for start, end, room, _ in arcs[1::2]:
        if end == "all":
            taken[start[1]] += room
    return taken


def _small(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A table with a row for each membership pattern, few enough to send to every task."""
    return F.broadcast(spark.createDataFrame(rows, schema))


def _top(bits: int) -> Column:
    return F.shiftrightunsigned("draw", 64 - bits)


def _cuts(members: DataFrame, rests: dict[str, int]) -> dict[str, tuple[int, int]]:
    """For each pattern the cut (in the first bits of ``draw``) below which
    documents hold about ``rests`` words, with the words still missing.

    Every pass sums words by the next bits inside the bucket that holds the
    cut, so no task or driver ever sees more than a histogram of a pattern."""
    spark = members.sparkSession
    cuts, missing, bits = dict.fromkeys(rests, 0), dict(rests), 0
    for _ in range(_PASSES):
        bits += _BITS
        inside = members.join(_small(spark, list(cuts.items()), "pattern string, cut long"), "pattern")
        if bits > _BITS:
            inside = inside.where(_top(bits - _BITS) == F.col("cut"))
        counted = inside.groupBy("pattern", _top(bits).alias("bucket")).agg(F.sum("size").alias("size"))
        buckets: dict[str, list] = {}
        for row in counted.collect():
            buckets.setdefault(row["pattern"], []).append((row["bucket"], row["size"]))
        for pattern in cuts:
            cut = cuts[pattern] << _BITS
            for bucket, size in sorted(buckets.get(pattern, ())):
                cut = bucket
                if size > missing[pattern]:
                    break
                missing[pattern] -= size
                cut = bucket + 1
            cuts[pattern] = cut
    return {pattern: (cuts[pattern], missing[pattern]) for pattern in rests}


def _fill(missing: int, documents: list[tuple[int, int]]) -> list[int]:
    """Draws of the (size, draw) documents whose sizes add up closest to ``missing``."""
    reached = [1]  # bit n: some of the documents so far have n words together
    for size, _ in documents:
        reached.append(reached[-1] | reached[-1] << size & (1 << 2 * missing + 1) - 1)
    total = next((n for gap in range(missing + 1) for n in (missing - gap, missing + gap) if reached[-1] >> n & 1), 0)
    chosen = []
    for (size, draw), before in zip(reversed(documents), reversed(reached[:-1])):
        if not before >> total & 1:
            total -= size
            chosen.append(draw)
    return chosen


def _taken(draw: str, size: str, steps: Column) -> Column:
    """Whether a document lies within one of ``steps``: from one cut to the next, up to a size."""
    top = F.shiftrightunsigned(draw, 64 - _BITS * _PASSES)
    return F.exists(steps, lambda s: (top >= s["low"]) & (top < s["high"]) & (F.col(size) <= s["largest"]))


def _offered(members: DataFrame, steps: dict[str, list[tuple]]) -> dict[str, list[tuple[int, int]]]:
    """(size, draw) of documents outside ``steps``, up to 32 for each doubling of size."""
    left = members.join(_small(members.sparkSession, list(steps.items()), f"pattern string, steps {_STEPS}"), "pattern")
    some = (left.where(~_taken("draw", "size", F.col("steps")))
            .groupBy("pattern", F.floor(F.log2("size")).alias("doubling"), F.pmod("draw", F.lit(32)).alias("part"))
            .agg(F.min(F.struct("draw", "size")).alias("one")).select("pattern", "one.draw", "one.size"))
    offered: dict[str, list] = {pattern: [] for pattern in steps}
    for row in some.collect():
        offered[row["pattern"]].append((row["size"], row["draw"]))
    return offered


def _chosen(members: DataFrame, rests: dict[str, int], last: dict[str, int]) -> tuple[dict[str, list[tuple]], dict[str, list[int]]]:
    """The steps and single draws by which each pattern's documents add up to ``rests`` words.

    All but the ``last`` words are cut by draw. Where a long document stops the
    cut so early that a choice by size can't fill the gap, it is passed over
    and the cut goes on among documents that are short beside the gap."""
    cuts = _cuts(members, {p: rests[p] - last[p] for p in rests})
    steps = {p: [(0, cut, _ANY_SIZE)] for p, (cut, _) in cuts.items()}
    gaps = {p: missing + last[p] for p, (_, missing) in cuts.items()}
    members, open_ = members.where("size > 0"), set(rests)
    offered = _offered(members, steps)
    while True:
        open_ = {p for p in open_ if sum(size for size, _ in offered[p] if size <= gaps[p]) < gaps[p]}
        if not open_:
            return steps, {p: _fill(gaps[p], sorted(offered[p])) for p in rests}
        bounds = [(p, steps[p][-1][1] + 1, gaps[p] // 8) for p in open_]
        short = (members.join(_small(members.sparkSession, bounds, "pattern string, low long, largest long"), "pattern")
                 .where((_top(_BITS * _PASSES) >= F.col("low")) & (F.col("size") <= F.col("largest"))))
        sums = {row["pattern"]: row for row in short.groupBy("pattern").agg(F.sum("size").alias("size"), F.avg("size").alias("mean")).collect()}
        open_ = {p for p in open_ if p in sums and sums[p]["size"] >= gaps[p]}
        kept_back = {p: min(gaps[p] // 2, round(_LAST * sums[p]["mean"])) for p in open_}
        further = _cuts(short.select("pattern", "size", "draw"), {p: gaps[p] - kept_back[p] for p in open_}) if open_ else {}
        for p, low, largest in bounds:
            if p in further:
                cut, missing = further[p]
                steps[p].append((low, cut, largest))
                if missing + kept_back[p] >= gaps[p]:  # only rows that repeat an id are left, which are drawn together
                    open_.discard(p)
                gaps[p] = missing + kept_back[p]
        if further:
            offered = _offered(members, steps)


def mixed(docs: DataFrame, sources: Column, plan: MixPlan = MixPlan()) -> DataFrame:
    """``docs`` with the columns mix_pattern, mix_size (words), mix_source_size,
    mix_target and mix_copies: how often the mix takes the document whole.

    ``sources`` is an array with the names of all sources that hold a document.
    Every document of a pattern is taken equally often, and a seeded draw
    by doc_id adds one more use for as many as the flow asks for; a few more are
    chosen by size to close the gap. mix_source_size and mix_target belong to
    the document's first source. Null and blank texts have no words; a null
    source is a source of its own, and an empty or null array one with null.
    Rows that repeat a doc_id are drawn together, rows without one by their text. The same input and seed give
    the same mix; no rows give none.
    """
    spark = docs.sparkSession
    sources = F.when(F.size(F.coalesce(sources, F.array())) > 0, F.sort_array(sources, asc=True)).otherwise(F.array(F.lit(None).cast("string")))
    # Null sources are kept in the pattern's text.
    pattern = F.to_json(F.struct(sources.alias("in")), {"ignoreNullFields": "false"})
    draw = F.xxhash64(F.lit(plan.seed), "doc_id", F.when(F.col("doc_id").isNull(), F.col("text")))
    marked = docs.withColumns({"mix_pattern": pattern, "mix_size": F.size(words(F.col("text"))).cast("long"), "mix_draw": draw})
    members = kept(marked.select(F.col("mix_pattern").alias("pattern"), F.col("mix_size").alias("size"), F.col("mix_draw").alias("draw")))
    totals = members.groupBy("pattern").agg(F.sum("size").alias("size"), F.avg("size").alias("mean")).collect()
    patterns = {row["pattern"]: (row["size"], json.loads(row["pattern"])["in"]) for row in totals}
    sizes: dict[str | None, int] = {}
    for size, names in patterns.values():
        for name in names:
            sizes[name] = sizes.get(name, 0) + size
    targets = source_targets(sizes, sum(size for size, _ in patterns.values()), plan)
    flows = pattern_flows(patterns, targets, plan.repeats)
    uses = {p: divmod(flows[p], size) if size else (1, 0) for p, (size, _) in patterns.items()}
    # The words of the last few documents are left to a choice by size.
    last = {row["pattern"]: min(uses[row["pattern"]][1], round(_LAST * row["mean"])) for row in totals}
    steps, closing = _chosen(members, {p: uses[p][1] for p in uses}, last)
    rows = [(p, sizes[names[0]], float(targets[names[0]]), uses[p][0], steps[p], closing[p]) for p, (_, names) in patterns.items()]
    table = _small(spark, rows, f"mix_pattern string, mix_source_size long, mix_target double, mix_uses int, mix_steps {_STEPS}, mix_closing array<long>")
    once_more = _taken("mix_draw", "mix_size", F.col("mix_steps")) | F.array_contains("mix_closing", F.col("mix_draw"))
    return (marked.join(table, "mix_pattern").withColumn("mix_copies", F.col("mix_uses") + once_more.cast("int"))
            .drop("mix_uses", "mix_steps", "mix_closing", "mix_draw"))


def repeated(docs: DataFrame, sources: Column, plan: MixPlan = MixPlan()) -> DataFrame:
    """The mix itself: each document of ``docs`` as often as it is taken, with its own columns."""
    each = F.explode(F.array_repeat(F.lit(0), F.col("mix_copies"))).alias("mix_copy")
    return mixed(docs, sources, plan).select(*(F.col(f"`{c}`") for c in docs.columns), each).drop("mix_copy")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the default mix takes of each row of the documents table."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    return mixed(docs, F.array("source")).select(
        "doc_id", F.col("mix_size").alias("size"), F.col("mix_source_size").alias("source_size"),
        F.col("mix_target").alias("target"), (F.col("mix_size") * F.col("mix_copies")).alias("taken"))
