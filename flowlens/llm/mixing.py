"""Mix overlapping sources to target weights.

A document may belong to several sources. Documents are added up by their set of sources, and a
min-cost flow sends the sets' words to the sources' quotas. The first pass over a set costs least and
each repetition costs more, so text repeats only where a quota cannot be met otherwise. The flow says
how often each set is taken; documents of a partly taken set are selected by a seeded hash.

Defined cases: a null source is a source of its own; a document without words is never repeated and
takes no words; repeated rows with one key, and rows with equal hashes, are taken together; an empty table gives an empty mix.
Columns the mix adds get a longer name where a row has one of that name.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.llm.common import fresh_name, saved

MAX_REPEATS = 3
CELLS = 256
"""Hash cells per set and size class; what reaches the driver is bounded by sets x 63 x CELLS rows."""


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sizes: dict, weights: dict, most: float = MAX_REPEATS) -> dict:
    """Share all words by weight; a source stops at `most` times its size and the rest is shared again."""
    out, left, open_ = {}, float(sum(sizes.values())), set(sizes)
    while open_:
        total = sum(weights[s] for s in open_)
        full = {s for s in open_ if left * weights[s] / total > most * sizes[s]}
        if not full:
            return out | {s: left * weights[s] / total for s in open_}
        out |= {s: float(most * sizes[s]) for s in full}
        left -= sum(most * sizes[s] for s in full)
        open_ -= full
    return out


def min_cost_flow(supply: dict[tuple, int], demand: dict, repeats: int = MAX_REPEATS) -> dict[tuple, int]:
    """Words to take from each set of sources so that demands are met at the least repetition cost.

    Each further pass over a set costs one more a word. Paths of least cost are filled one after another.
    """
    edges: list[list] = []  # to, room, cost; the reverse edge is the neighbour with the last bit flipped
    out = defaultdict(list)

    def link(a, b, room: int, cost: int) -> None:
        for x, y, r, c in ((a, b, room, cost), (b, a, 0, -cost)):
            out[x].append(len(edges))
            edges.append([y, r, c])

    total = sum(demand.values())
    for group, words in supply.items():
        for pass_ in range(repeats):
            link("from", ("set", group), words, pass_ + 1)
        for source in group:
            link(("set", group), ("source", source), total, 0)
    for source, words in demand.items():
        link(("source", source), "to", words, 0)
    while True:
        cost, via, queue = {"from": 0}, {}, ["from"]
        for node in queue:
            for e in out[node]:
                to, room, c = edges[e]
                if room > 0 and cost[node] + c < cost.get(to, 1 << 60):
                    cost[to], via[to] = cost[node] + c, e
                    queue.append(to)
        if "to" not in via:
            break
        path, node = [], "to"
        while node != "from":
            path.append(via[node])
            node = edges[via[node] ^ 1][0]
        room = min(edges[e][1] for e in path)
        for e in path:
            edges[e][1] -= room
            edges[e ^ 1][1] += room
    return {group: sum(edges[e ^ 1][1] for e in out["from"] if edges[e][0] == ("set", group)) for group in supply}


def _cuts(cells: dict[int, list[int]], want: int) -> dict[int, int]:
    """Per size class, how many hash cells to take so that the whole comes as near to `want` as it can.

    Classes go from long to short documents and each makes up for the rounding of those before it.
    """
    total, seen, taken, out = sum(map(sum, cells.values())), 0, 0, {}
    for size_class in sorted(cells, reverse=True):
        seen += sum(cells[size_class])
        goal, got, best = want * seen / max(total, 1) - taken, 0, (0, 0)
        for n, words in enumerate(cells[size_class], 1):
            got += words
            if abs(got - goal) < abs(best[1] - goal):
                best = (n, got)
        out[size_class] = best[0]
        taken += best[1]
    return out


def mix(docs: DataFrame, size: str, sources: str, wanted: dict, key: str = "doc_id", seed: int = 0) -> DataFrame:
    """`docs` with `repeats` (see `fresh_name`), how often the mix takes each row (0 to MAX_REPEATS).

    `sources` is an array column with the sources of each row; `wanted` maps sources to words.
    """
    spark = docs.sparkSession
    group, size_class, cell, times, cut = (fresh_name(docs, c) for c in ("source_set", "size_class", "cell", "whole", "cut"))
    rows = docs.withColumns({
        group: F.array_sort(F.array_distinct(sources)),
        size_class: F.floor(F.log2(F.greatest(F.col(size), F.lit(1)).cast("double"))).cast("int"),
        cell: F.pmod(F.xxhash64(F.lit(seed), F.col(f"`{key}`")), F.lit(CELLS)).cast("int"),
    })
    held = defaultdict(lambda: defaultdict(lambda: [0] * CELLS))
    for r in rows.groupBy(group, size_class, cell).agg(F.sum(size).alias("words")).collect():
        held[tuple(r[0])][r[1]][r[2]] = r[3]
    supply = {g: sum(map(sum, classes.values())) for g, classes in held.items()}
    flow = min_cost_flow(supply, {s: round(w) for s, w in wanted.items()})
    plan = []
    for g, classes in held.items():
        whole, rest = divmod(flow[g], supply[g]) if supply[g] else (0, 0)
        plan += [(list(g), c, whole, cells) for c, cells in _cuts(classes, rest).items()]
    schema = f"`{group}` array<string>, `{size_class}` int, `{times}` int, `{cut}` int"
    planned = spark.createDataFrame(plan, schema)
    same = (rows[group] == planned[group]) & (rows[size_class] == planned[size_class])
    repeats = (F.col(times) + (F.col(cell) < F.col(cut)).cast("int")).alias(fresh_name(docs, "repeats"))
    return rows.join(F.broadcast(planned), same).select(*(rows[f"`{c}`"] for c in docs.columns), repeats)


def by_rank(sources: list, weights: tuple[int, ...] = (5, 2, 1)) -> dict:
    """Repeat `weights` over the sources in code-point order, null last."""
    ordered = sorted((s for s in sources if s is not None)) + [None] * (None in sources)
    return {s: weights[i % len(weights)] for i, s in enumerate(ordered)}


def source_targets(rows: DataFrame, size: str = "size", source: str = "source") -> tuple[dict, dict]:
    """Words each source has, and the words it should have in the mix."""
    sizes = {r[0]: r[1] for r in rows.groupBy(source).agg(F.sum(size)).collect()}
    return sizes, targets(sizes, by_rank(list(sizes)))


def mix_documents(docs: DataFrame, text: str = "text", source: str = "source", key: str = "doc_id", seed: int = 0) -> DataFrame:
    """`docs` mixed to the standard weights: each row as often as the mix takes it, left out at 0."""
    size, member, times = fresh_name(docs, "size"), fresh_name(docs, "member_of"), fresh_name(docs, "times")
    sized = docs.withColumns({size: word_count(F.col(text)), member: F.array(source)})
    small = saved(sized.select(F.col(source).alias("source"), F.col(size).alias("size")).groupBy("source").agg(F.sum("size").alias("size")), "source-sizes")
    _, wanted = source_targets(small)
    mixed = mix(sized, size, member, wanted, key, seed)
    copies = F.explode(F.array_repeat(F.lit(0), F.col(fresh_name(sized, "repeats")))).alias(times)
    return mixed.select(*(F.col(f"`{c}`") for c in docs.columns), copies).drop(times)
