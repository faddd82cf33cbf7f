"""Mixing overlapping sources to target weights by min-cost flow.

A document can belong to several sources. Documents with the same memberships are
interchangeable for the mix, so they are first added up to one pattern each. A flow then
routes the words of the patterns to the sources' quotas: the first use of a pattern's words is
free and each further repetition costs more, so text is repeated only where a quota can't be
met without. Last, each pattern's documents are taken in the order of a seeded hash up to the
routed number of words. That order's cut points are found from totals by hash range, so texts
are never moved or sorted.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditrisk.llm.text import documents, free_name
from creditrisk.sources.sinks import materialise

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)
TOTAL_SHARE = Fraction(3, 2)
MAX_REPEATS = 2
SEED = 20
#: Hash ranges per pattern in which words are added up.
RANGE_BITS = 12
HASH_BITS = 63

Pattern = tuple[str | None, ...]


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def weighted_targets(sizes: Mapping[str | None, int], weights: Sequence[int] = WEIGHTS, share: Fraction = TOTAL_SHARE, repeats: int = MAX_REPEATS) -> dict[str | None, float]:
    """Words wanted from each source.

    Sources in code point order, null last, take the weights in turn and share ``share`` of
    all words by them. None gets more than ``repeats`` times its size; what it can't take goes
    to the others by weight.
    """
    ordered = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(ordered)}
    left, open_sources, targets = share * sum(sizes.values()), set(ordered), {}
    while open_sources:
        each = left / sum(weight[s] for s in open_sources)
        above = {s for s in open_sources if each * weight[s] > repeats * sizes[s]}
        targets |= {s: Fraction(repeats * sizes[s]) if s in above else each * weight[s] for s in above or open_sources}
        if not above:
            break
        left -= sum(targets[s] for s in above)
        open_sources -= above
    return {s: float(t) for s, t in targets.items()}


def linked_patterns(patterns: Mapping[Pattern, int]) -> list[dict[Pattern, int]]:
    """Patterns in groups that share no source with each other."""
    parent: dict[str | None, str | None] = {}

    def top(source: str | None) -> str | None:
        parent.setdefault(source, source)
        while parent[source] != source:
            parent[source] = source = parent[parent[source]]
        return source

    for pattern in patterns:
        for source in pattern:
            parent[top(source)] = top(pattern[0])
    groups: dict[str | None, dict[Pattern, int]] = defaultdict(dict)
    for pattern, words in patterns.items():
        if pattern:
            groups[top(pattern[0])][pattern] = words
    return list(groups.values())


def route_words(patterns: Mapping[Pattern, int], quotas: Mapping[str | None, int], repeats: int = MAX_REPEATS) -> dict[tuple[Pattern, int, str | None], int]:
    """Min-cost flow of words: ``(pattern, use, source) -> words``.

    Each group of linked patterns has a flow of its own, so many sources that don't overlap cost
    time in proportion to their number.
    """
    flows = {}
    for group in linked_patterns(patterns):
        flows |= _cheapest_flow(group, {s: quotas[s] for pattern in group for s in pattern if s in quotas}, repeats)
    return flows


def _cheapest_flow(patterns: Mapping[Pattern, int], quotas: Mapping[str | None, int], repeats: int) -> dict[tuple[Pattern, int, str | None], int]:
    """The flow through one network.

    Use 0 is a pattern's first use and costs nothing, use k costs k a word. Each round
    augments a cheapest path in the residual graph, found by Bellman-Ford with a queue.
    """
    graph: dict[object, dict[object, list]] = defaultdict(dict)

    def arc(a: object, b: object, capacity: int, cost: int) -> None:
        graph[a][b], graph[b][a] = [capacity, cost], [0, -cost]

    for pattern, words in patterns.items():
        for use in range(repeats):
            arc("in", (pattern, use), words, use)
            for source in pattern:
                arc((pattern, use), ("source", source), words, 0)
    for source, quota in quotas.items():
        arc(("source", source), "out", quota, 0)
    while True:
        cost, before, queue = {"in": 0}, {}, deque(["in"])
        while queue:
            a = queue.popleft()
            for b, (capacity, price) in graph[a].items():
                if capacity and cost[a] + price < cost.get(b, float("inf")):
                    cost[b], before[b] = cost[a] + price, a
                    queue.append(b)
        if "out" not in before:
            break
        path, b = [], "out"
        while b != "in":
            path.append((before[b], b))
            b = before[b]
        words = min(graph[a][b][0] for a, b in path)
        for a, b in path:
            graph[a][b][0] -= words
            graph[b][a][0] += words
    return {(p, use, s): flow for p in patterns for use in range(repeats) for s in p if (flow := graph["source", s][p, use][0])}


def _hash(seed: int) -> Column:
    """Seeded order of documents. Only rows alike in id and text tie, and those are taken or left together."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - HASH_BITS)


def _cuts(sized: DataFrame, wanted: DataFrame) -> dict[tuple[str, int], int]:
    """For each ``pattern`` and number of words ``upto``, the hash below which its documents hold about as many."""
    span = 1 << (HASH_BITS - RANGE_BITS)
    ranged = sized.withColumn("range", F.shiftright("hash", HASH_BITS - RANGE_BITS))
    totals = ranged.groupBy("pattern", "range").agg(F.sum("size").alias("words"))
    running = totals.withColumn("below", F.sum("words").over(Window.partitionBy("pattern").orderBy("range")) - F.col("words"))
    # One range for each cut: the one in which the words run out.
    hit = running.join(F.broadcast(wanted), "pattern").where("below <= upto and upto < below + words").drop("words")
    inside = ranged.join(F.broadcast(hit), ["pattern", "range"])
    order = Window.partitionBy("pattern", "upto").orderBy("hash", "size").rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("below") + F.sum("size").over(order) - F.col("size") / 2
    found = inside.withColumn("past", F.when(middle >= F.col("upto"), F.col("hash"))).groupBy("pattern", "upto", "range").agg(F.min("past").alias("cut"))
    return {(r["pattern"], r["upto"]): r["cut"] if r["cut"] is not None else (r["range"] + 1) * span for r in found.collect()}


def plan_draws(sized: DataFrame, quotas: Mapping[str | None, float], repeats: int = MAX_REPEATS) -> DataFrame:
    """Which documents each source's quota draws on: one row per membership pattern.

    ``sized`` holds ``pattern`` (the sources as JSON), ``sources``, ``hash`` and ``size``.
    The result has ``pattern`` and ``draws``: source, and the hash range it takes. Patterns
    and sources are configuration in size and meet on the driver; documents don't.
    """
    spark = sized.sparkSession
    rows = sized.groupBy("pattern").agg(F.first("sources").alias("sources"), F.sum("size").alias("words")).collect()
    names = {tuple(r["sources"]): r["pattern"] for r in rows}
    flows = route_words({tuple(r["sources"]): r["words"] for r in rows}, {s: round(q) for s, q in quotas.items()}, repeats)
    ends: dict[tuple[Pattern, int], int] = defaultdict(int)
    spans = []
    for (pattern, use, source), words in flows.items():
        start = ends[pattern, use]
        ends[pattern, use] += words
        spans.append((names[pattern], source, start, start + words))
    sizes = {r["pattern"]: r["words"] for r in rows}
    inner = sorted({(p, at) for p, _, a, b in spans for at in (a, b) if 0 < at < sizes[p]})
    cuts = _cuts(sized, spark.createDataFrame(inner, "pattern string, upto long")) if inner else {}
    cut = lambda p, at: 0 if at == 0 else cuts.get((p, at), (1 << HASH_BITS) - 1)
    draws: dict[str, list] = {name: [] for name in sizes}
    for p, source, a, b in spans:
        draws[p].append((source, cut(p, a), cut(p, b)))
    return spark.createDataFrame(list(draws.items()), "pattern string, draws array<struct<source:string,low:long,high:long>>")


def _sized(docs: DataFrame, sources: Column, seed: int) -> DataFrame:
    members = F.array_sort(F.array_distinct(sources))
    return docs.select("doc_id", members.alias("sources"), F.to_json(members).alias("pattern"), word_count(F.col("text")).alias("size"), _hash(seed).alias("hash"))


def _drawn(hashed: str, draws: str) -> Column:
    """The sources that draw a document, one entry for each use."""
    h = F.col(hashed)
    return F.transform(F.filter(draws, lambda d: (d["low"] <= h) & (h < d["high"])), lambda d: d["source"])


def source_sizes(sized: DataFrame) -> dict[str | None, int]:
    """Words of each source; a document counts for each source that has it."""
    return {r["source"]: r["words"] for r in sized.select(F.explode("sources").alias("source"), "size").groupBy("source").agg(F.sum("size").alias("words")).collect()}


def mix_documents(docs: DataFrame, sources: Column | None = None, quotas: Mapping[str | None, float] | None = None, seed: int = SEED) -> DataFrame:
    """The mix itself: every document drawn, once for each use, with its columns as they were.

    ``sources`` gives a document's sources as an array, by default its ``source`` alone; null
    is a source of its own. Without ``quotas``, ``weighted_targets`` sets them. Texts without
    words fill no quota; they come along with the documents around them in the seeded order.
    """
    sources = F.array("source") if sources is None else sources
    sized = materialise(_sized(docs, sources, seed), "document-sizes")
    draws = plan_draws(sized, weighted_targets(source_sizes(sized)) if quotas is None else quotas)
    pattern, hashed, drawn = (free_name(docs, f"mix_{x}") for x in ("pattern", "hash", "draws"))
    marked = docs.withColumns({pattern: F.to_json(F.array_sort(F.array_distinct(sources))), hashed: _hash(seed)})
    planned = marked.join(F.broadcast(draws.toDF(pattern, drawn)), pattern)
    return planned.withColumn(pattern, F.explode(_drawn(hashed, drawn))).select(*docs.columns)


def document_mixture(spark: SparkSession, table_dir: str, seed: int = SEED) -> DataFrame:
    """How many words a mix to weighted targets takes from every document, repeats counted."""
    sized = materialise(_sized(documents(spark, table_dir), F.array("source"), seed), "document-sizes")
    sizes = source_sizes(sized)
    targets = weighted_targets(sizes)
    names = spark.createDataFrame([(s, sizes[s], targets[s]) for s in sizes], "source string, source_size long, target double")
    figures = names.select(F.to_json(F.array("source")).alias("pattern"), "source_size", "target")
    small = plan_draws(sized, targets).join(figures, "pattern")
    taken = F.col("size") * F.size(_drawn("hash", "draws"))
    return sized.join(F.broadcast(small), "pattern").select("doc_id", "size", "source_size", "target", taken.alias("taken"))
