"""Near-duplicate embeddings, found in a robust-pruned graph over overlapping cluster shards.

Vectors are clustered again and again until every shard is small. A vector *visits* its nearest
shards in order of ``rank``: the first is its home, it is a node of the first two, and it searches
all of them. Visits and edges are kept as ids, and get their vectors only on the way into a task.
Links leave a search as bits, one for each ``seat`` in a home, so a crowd is never listed as pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sproutline.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    flatten,
    owners,
    mix_hash64,
)
from sproutline.llm.corpus import (
    assign_component_ids,
    deduplicate_by_id,
    seeded_uniform,
)
from sproutline.llm.vector_graph import (
    build_graph,
    spherical_kmeans,
    range_search,
    greedy_search,
    find_medoids,
    to_adjacency_lists,
    pair_cosines,
    unit_vectors,
)
from sproutline.operators.components import star_edges
from sproutline.operators.joins import explode_salts, look_up, assign_salt, salt_count
from sproutline.sources.storage import (
    keeps_only_its_result,
    materialize,
    materialize_bucketed,
)

_IS_NODE = "rank < 2"
_MAX_CHILDREN = 64
_MAX_LEVELS = 30
_MOST_ATTEMPTS = 5
_ROWS_PER_TASK = 2_000
_NUM_MEDOIDS = 4

_VISITS_SCHEMA = (
    "vec_id bigint, copies bigint, shard string, detour double, close boolean"
)


@dataclass(frozen=True)
class GraphIndexConfig:
    """The shape of the index, and the recall that it has to show.

    A shard has at most ``shard_size`` nodes, and a larger one is split by centres that are fitted
    on about ``sample_rows`` of them. A node keeps ``degree`` edges in each of its shards, pruned
    with the slack ``alpha``. A vector searches its ``probes`` nearest shards, and all whose centre
    is close to it, with a list of ``beam`` nodes. Brute force checks an ``audit_share`` of the
    vectors, or about ``audit_rows`` of them if that is more.
    """

    shard_size: int = 1_024
    sample_rows: int = 4_096
    degree: int = 16
    alpha: float = 1.2
    beam: int = 24
    probes: int = 4
    audit_rows: int = 2_000
    least_recall: float = 0.95
    seed: int = 0
    audit_share: float = 0.05

    def doubled(self) -> GraphIndexConfig:
        return replace(
            self, degree=2 * self.degree, beam=2 * self.beam, probes=2 * self.probes
        )


def _relax_threshold(threshold: float) -> float:
    """A cosine somewhat below the threshold, so that near misses lead on to further links."""
    return 1 - 1.5 * (1 - threshold) - 1e-5


def _join_vectors(rows: DataFrame, points: DataFrame) -> DataFrame:
    """Add each row's ``vector``. The points are bucketed by id, so only the rows are shuffled."""
    joined = rows.join(points.select("vec_id", "vector"), "vec_id")
    # Named anew, so that two such frames can be grouped together.
    return joined.toDF(*joined.columns)


def _salt_shards(visits: DataFrame, side: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each shard's visits in bounded slices, and the shard's ``side`` once for every slice."""
    slices = visits.groupBy("shard").agg(
        salt_count(F.count("*"), _ROWS_PER_TASK).alias("slice")
    )
    # Saved, the slices have a known size, and a few of them are joined without a shuffle.
    slices = materialize(slices)
    cut = visits.join(slices, "shard").withColumn(
        "slice", assign_salt(F.col("slice"), "vec_id")
    )
    copied = materialize(side.join(slices, "shard"))
    return cut, copied.withColumn("slice", explode_salts(F.col("slice")))


def _apply_per_slice(
    cut: DataFrame, copied: DataFrame, work: Callable, schema: str
) -> DataFrame:
    groups = cut.groupBy("shard", "slice").cogroup(copied.groupBy("shard", "slice"))
    return groups.applyInArrow(
        lambda some, own: work(some, own) if len(some) and len(own) else pa.table({}),
        schema,
    )


def _split_oversized_shards(
    visits: DataFrame,
    vectors: DataFrame,
    threshold: float,
    index: GraphIndexConfig,
    seed: int,
) -> DataFrame:
    """Send the visits of shards with too many ``nodes`` on to the nearest of their children."""

    def fit(sample: pa.Table) -> pa.Table:
        children = min(
            math.ceil(4 * sample["nodes"][0].as_py() / index.shard_size), _MAX_CHILDREN
        )
        points = unit_vectors(sample.sort_by("vec_id")["vector"])
        centres = spherical_kmeans(points, children, np.random.default_rng(seed))
        return pa.table({"shard": sample["shard"][:1], "centres": [centres.ravel()]})

    def route(some: pa.Table, parent: pa.Table) -> pa.Table:
        points = unit_vectors(some["vector"])
        cosines = points @ flatten(parent["centres"])[0].reshape(-1, points.shape[1]).T
        own = mix_hash64(some["vec_id"].to_numpy().astype(np.uint64))[:, None]
        numbers = np.arange(cosines.shape[1], dtype=np.uint64) + np.uint64(
            seed * _MAX_CHILDREN
        )
        cosines += mix_hash64(own + numbers) / 2.0**64 * 1e-12
        is_close = cosines >= _relax_threshold(threshold)
        is_near = np.argsort(np.argsort(-cosines, axis=1), axis=1) < index.probes
        row, child = np.nonzero(is_close | is_near)
        moved = some.drop_columns("vector").take(row)
        names = [
            f"{parent['shard'][0].as_py()}/{number}"
            for number in range(cosines.shape[1])
        ]
        detour = (
            moved["detour"].to_numpy() + cosines.max(axis=1)[row] - cosines[row, child]
        )
        return pa.table(
            {name: moved[name] for name in ("vec_id", "copies")}
            | {"shard": pa.array(names).take(child), "detour": detour}
            | {"close": is_close[row, child]}
        )

    is_drawn = seeded_uniform("vec_id", seed) * F.col("nodes") < index.sample_rows
    sample = _join_vectors(visits.filter(_IS_NODE).filter(is_drawn), vectors).groupBy(
        "shard"
    )
    centres = sample.applyInArrow(fit, "shard string, centres array<double>")
    cut, copied = _salt_shards(visits, centres)
    return _apply_per_slice(_join_vectors(cut, vectors), copied, route, _VISITS_SCHEMA)


def _visits(points: DataFrame, threshold: float, index: GraphIndexConfig) -> DataFrame:
    """The shards that each vector visits, ranked by the cosine given up on the way to them."""
    visits = points.drop("vector").selectExpr(
        "*", "0D AS detour", "false AS close", "0 AS rank"
    )
    rank = (
        F.row_number().over(Window.partitionBy("vec_id").orderBy("detour", "shard")) - 1
    )
    for level in range(_MAX_LEVELS):
        sizes = (
            visits.filter(_IS_NODE).groupBy("shard").agg(F.count("*").alias("nodes"))
        )
        crowded = materialize(sizes.filter(F.col("nodes") > index.shard_size))
        if crowded.isEmpty():
            return visits
        moved = _split_oversized_shards(
            visits.join(crowded, "shard"), points, threshold, index, index.seed + level
        )
        visits = (
            visits.join(crowded, "shard", "left_anti").drop("rank").unionByName(moved)
        )
        visits = visits.withColumn("rank", rank).filter(
            f"close OR rank < {index.probes}"
        )
        visits = materialize(visits)
    raise RuntimeError(f"Some shards are still too large after {_MAX_LEVELS} splits.")


def _build_shard_nodes(
    visits: DataFrame, vectors: DataFrame, index: GraphIndexConfig
) -> DataFrame:
    """The nodes of each shard, with the union of the ``neighbours`` from both of their shards."""

    def build(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("vec_id")
        points = unit_vectors(shard["vector"]).astype(np.float32)
        random = np.random.default_rng(index.seed)
        graph = build_graph(points, index.degree, index.beam, index.alpha, random)
        ids = shard["vec_id"].to_numpy()
        lists = to_list_array(
            ids[graph[graph >= 0]], lengths_to_offsets((graph >= 0).sum(axis=1))
        )
        return pa.table({"vec_id": ids, "neighbours": lists})

    nodes = visits.filter(_IS_NODE).select("shard", "vec_id", "copies", "rank")
    shards = _join_vectors(nodes, vectors).groupBy("shard")
    lists = shards.applyInArrow(build, "vec_id bigint, neighbours array<bigint>")
    union = F.array_distinct(F.flatten(F.collect_list("neighbours")))
    return nodes.join(lists.groupBy("vec_id").agg(union.alias("neighbours")), "vec_id")


def _marks(ends: pa.Table, left: np.ndarray, right: np.ndarray) -> pa.Table:
    """Links between rows of ``ends``, as the ``seats`` of larger ids by smaller id and home."""
    ids, homes, seats = (ends[name].to_numpy() for name in ("vec_id", "home", "seat"))
    _, first, same = np.unique(ids, return_index=True, return_inverse=True)
    low, high = (
        first[pick(same[left], same[right])] for pick in (np.minimum, np.maximum)
    )
    names, home = np.unique(homes, return_inverse=True)
    keys, row = np.unique(low * len(names) + home[high], return_inverse=True)
    bits = np.zeros((len(keys), seats.max() // 8 + 1), np.uint8)
    np.bitwise_or.at(
        bits, (row, seats[high] // 8), (128 >> seats[high] % 8).astype(np.uint8)
    )
    packed = pa.array([one.tobytes().rstrip(b"\0") for one in bits], pa.binary())
    marks = ends.select(["vec_id", "copies"]).take(keys // len(names))
    return marks.append_column("shard", [names[keys % len(names)]]).append_column(
        "seats", packed
    )


def _search_shard(
    visitors: pa.Table, nodes: pa.Table, threshold: float, index: GraphIndexConfig
) -> pa.Table:
    """The ``_marks`` of all links found among one shard and some of its visitors.

    Visitors that are nodes of the shard come without their vector. An edge that leaves the shard
    is followed in the shard where it was built, of which both its ends are nodes.
    """
    nodes = nodes.sort_by("vec_id")
    at_hand = nodes["vector"].take(pc.index_in(visitors["vec_id"], nodes["vec_id"]))
    exact_queries = unit_vectors(pc.coalesce(visitors["vector"], at_hand))
    exact_points = unit_vectors(nodes["vector"])
    queries = exact_queries.astype(np.float32)
    points = exact_points.astype(np.float32)

    def place(ids) -> np.ndarray:
        return pc.index_in(ids, nodes["vec_id"]).fill_null(-1).to_numpy()

    neighbours, bounds = flatten(nodes["neighbours"])
    edges = np.zeros((len(nodes), len(nodes) + 1), bool)
    edges[owners(bounds), place(neighbours)] = True
    edges = edges[:, :-1]
    medoids = find_medoids(points, _NUM_MEDOIDS, np.random.default_rng(index.seed))
    starts = np.column_stack(
        [np.tile(medoids, (len(queries), 1)), place(visitors["vec_id"])]
    )
    graph = to_adjacency_lists(edges, edges.sum(axis=1).max())
    reached = greedy_search(points, graph, queries, starts, index.beam)
    pairs = range_search(points, edges, queries, reached, _relax_threshold(threshold))

    query, node = pairs[pair_cosines(exact_queries, exact_points, pairs) >= threshold].T
    differ = visitors["vec_id"].to_numpy()[query] != nodes["vec_id"].to_numpy()[node]
    sides = [
        side.select(["vec_id", "copies", "home", "seat"]) for side in (visitors, nodes)
    ]
    ends = pa.concat_tables(sides, promote_options="default")
    return _marks(ends, query[differ], len(visitors) + node[differ])


def _count_links(marks: pa.Table, nodes: pa.Table) -> pa.Table:
    """``(vec_id, links, root)`` from the marks on the ``nodes`` of one home, each link once."""
    nodes, node_ids = nodes.sort_by("vec_id"), np.sort(nodes["vec_id"].to_numpy())
    marked = marks["vec_id"].to_numpy()
    query_ids, first, row = np.unique(marked, return_index=True, return_inverse=True)
    bits = np.zeros((len(query_ids), len(nodes) // 8 + 1), np.uint8)
    padded = b"".join(
        one.ljust(bits.shape[1], b"\0") for one in marks["seats"].to_pylist()
    )
    np.bitwise_or.at(bits, row, np.frombuffer(padded, np.uint8).reshape(len(marks), -1))
    query, node = np.nonzero(np.unpackbits(bits, axis=1))
    ids, end = np.unique(
        np.concatenate([query_ids[query], node_ids[node]]), return_inverse=True
    )
    partners = [
        nodes["copies"].to_numpy()[node],
        marks["copies"].to_numpy()[first][query],
    ]
    links = np.bincount(end, np.concatenate(partners)).astype(np.int64)
    roots = ids.copy()
    moved, to = star_edges(*end.reshape(2, -1))
    roots[moved] = ids[to]
    return pa.table({"vec_id": ids, "links": links, "root": roots})


def _find_links(
    points: DataFrame, threshold: float, index: GraphIndexConfig
) -> DataFrame:
    visits = _visits(points, threshold, index)
    # A home goes by its smallest id, and its vectors are seated in order of id.
    in_home = Window.partitionBy("shard").orderBy("vec_id")
    home = F.min("vec_id").over(in_home)
    seat = F.row_number().over(in_home) - 1
    seats = visits.filter("rank = 0").withColumns({"home": home, "seat": seat})
    seats = materialize(seats.select("vec_id", "copies", "home", "seat"))
    sides = _salt_shards(
        visits.drop("detour", "close"), _build_shard_nodes(visits, points, index)
    )
    visitors, nodes = (side.join(seats.drop("copies"), "vec_id") for side in sides)
    brought = F.when(~F.expr(_IS_NODE), F.col("vector"))
    marks = _apply_per_slice(
        _join_vectors(visitors, points).withColumn("vector", brought),
        _join_vectors(nodes, points),
        lambda visitors, nodes: _search_shard(visitors, nodes, threshold, index),
        "vec_id bigint, copies bigint, shard bigint, seats binary",
    )
    sides = _salt_shards(
        materialize(marks), seats.selectExpr("home AS shard", "vec_id", "copies")
    )
    return materialize(
        _apply_per_slice(
            *sides, _count_links, "vec_id bigint, links bigint, root bigint"
        )
    )


def _compute_ground_truth(
    points: DataFrame, threshold: float, index: GraphIndexConfig
) -> DataFrame:
    """``(vec_id, expected, partners)`` for the linked ones of a sample, by brute force in blocks.

    ``expected`` counts a vector's links, and ``partners`` the distinct vectors that they lead to.
    """

    def compare(other: pa.Table, own: pa.Table) -> pa.Table:
        linked = (
            unit_vectors(own["vector"]) @ unit_vectors(other["vector"]).T >= threshold
        )
        ids = own["vec_id"].to_numpy()
        linked &= ids[:, None] != other["vec_id"].to_numpy()
        expected = linked @ other["copies"].to_numpy()
        return pa.table(
            {"vec_id": ids, "expected": expected, "partners": linked.sum(axis=1)}
        )

    share = min(max(index.audit_share, index.audit_rows / max(points.count(), 1)), 1.0)
    sizes = points.groupBy("shard").agg(
        salt_count(F.count("*"), _ROWS_PER_TASK).alias("across"),
        salt_count(F.count("*") * share, _ROWS_PER_TASK).alias("down"),
    )
    sized = points.join(materialize(sizes), "shard")

    def in_blocks(rows: DataFrame, cut: str, copied: str) -> DataFrame:
        rows = rows.withColumn(cut, assign_salt(F.col(cut), "vec_id"))
        rows = rows.withColumn(copied, explode_salts(F.col(copied)))
        rows = rows.withColumn("slice", F.expr("shiftleft(down, 32) + across"))
        return rows.toDF(*rows.columns).drop("down", "across")

    drawn = sized.filter(seeded_uniform("vec_id", index.seed) < share)
    sides = in_blocks(sized, "across", "down"), in_blocks(drawn, "down", "across")
    counts = _apply_per_slice(
        *sides, compare, "vec_id bigint, expected bigint, partners bigint"
    )
    sums = [F.sum(name).alias(name) for name in ("expected", "partners")]
    return materialize(counts.filter("partners > 0").groupBy("vec_id").agg(*sums))


def _measure_recall(counts: DataFrame, truth: DataFrame) -> float | None:
    """The lowest share of links found, in all or per vector; None if no link was audited.

    Vectors with 1 to 9 partners, 10 to 99 and so on are measured apart, so no crowd hides a miss.
    """
    audited = truth.join(counts, "vec_id", "left").fillna({"links": 0})
    lower = F.expr("least(sum(links) / sum(expected), avg(links / expected))").alias(
        "recall"
    )
    return (
        audited.groupBy(F.floor(F.log10("partners")))
        .agg(lower)
        .agg(F.min("recall"))
        .first()[0]
    )


@keeps_only_its_result
def near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.98,
    index: GraphIndexConfig = GraphIndexConfig(),
) -> DataFrame:
    """Link the rows of ``(vec_id, embedding, label)`` that share a label and are close in cosine.

    Returns ``(vec_id, n_links, component_id, kept, recall)``; the smallest id of each linked group
    is kept. Every link is verified in double precision to reach ``threshold``. ``recall`` is what
    the audit measured among distinct vectors, or null if no audited vector has a link. While it is
    too low the search is repeated with twice the effort, and RuntimeError is raised if that does
    not help.

    Equal vectors are indexed once. Rows with a null label, and vectors that are null, empty, zero
    or hold a null or non-finite value, link with nothing; nor do vectors of different lengths.
    Rows without an id are left out, rows that share one count once, and other columns are ignored.
    """
    rows = deduplicate_by_id(vectors, "vec_id", "embedding", "label")
    usable = rows.filter("""label IS NOT NULL AND exists(embedding, x -> x != 0)
        AND forall(embedding, x -> abs(x) < double('inf'))""").selectExpr(
        "vec_id",
        "to_json(struct(label, size(embedding))) AS shard",
        "embedding AS vector",
    )
    points = usable.groupBy("shard", "vector")
    points = points.agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    points = materialize_bucketed(points.repartition("vec_id"), "vec_id")

    truth = _compute_ground_truth(points, threshold, index)
    for _ in range(_MOST_ATTEMPTS):
        found = _find_links(points, threshold, index)
        counts = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
        if (
            recall := _measure_recall(counts, truth)
        ) is None or recall >= index.least_recall:
            break
        index = index.doubled()
    else:
        raise RuntimeError(f"The index reached a recall of only {recall:.3f}.")

    groups = assign_component_ids(found.select("vec_id", "root"), "first")
    repeated = materialize(
        points.filter("copies > 1").withColumnRenamed("vec_id", "first")
    )
    copies = usable.join(repeated, ["shard", "vector"])
    listed = rows.select("vec_id").join(
        copies.drop("shard", "vector"), "vec_id", "left"
    )
    listed = listed.withColumn("first", F.coalesce("first", "vec_id"))
    linked = counts.withColumnRenamed("vec_id", "first").join(groups, "first", "left")
    return (
        look_up(listed, linked, "first")
        .selectExpr(
            "vec_id",
            "coalesce(copies - 1, 0) + coalesce(links, 0) AS n_links",
            "coalesce(component_id, first) AS component_id",
        )
        .withColumn("kept", F.expr("vec_id = component_id"))
        .withColumn("recall", F.lit(recall).cast("double"))
    )
