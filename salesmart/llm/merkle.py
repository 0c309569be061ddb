"""Merkle manifest of a dataset: one hash that stands for all rows, and a proof for each row.

Rows are the leaves of one tree for each group, ordered by id; the roots of the
groups are the leaves of a last tree. Every run of eight neighbouring nodes has
the hash of its digests as its parent. The levels are stored as rows that name
their parent, and a recursive query climbs them from the leaves: it hashes what
a leaf claims to be together with its stored siblings, up to the root. A row
that was changed since gives another root.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.staging import Staged
from salesmart.operators.keys import dense_keys, short_lived_keys

#: Nodes that share a parent.
RUN = 8
#: Bytes of a digest.
DIGEST = 32
#: The last tree's levels are numbered from here, so that node names never clash.
LAST_TREE = 32

# Leaves of one run share their way up, so they climb in one row. The digests
# above them are gathered once for the run, and each leaf is folded by itself.
CLIMB_SQL = """
WITH RECURSIVE climb MAX RECURSION LEVEL 64 AS (
  SELECT node, parent, slot, folded, CAST('' AS BINARY) AS siblings FROM {runs}
  UNION ALL
  SELECT c.node, n.parent, n.slot,
         transform(c.folded, f -> unhex(sha2(lower(hex(concat(
           substring(n.children, 1, 32 * c.slot), f, substring(n.children, 32 * c.slot + 33)))), 256))),
         concat(c.siblings, substring(n.children, 1, 32 * c.slot), substring(n.children, 32 * c.slot + 33))
  FROM climb c JOIN {nodes} n ON c.parent = n.node
)
SELECT node, folded, siblings FROM climb WHERE parent IS NULL
"""


def leaf_hash(*fields: Column | str) -> Column:
    """SHA-256 in hex of a row's fields, each as its number of UTF-8 bytes, a colon and the value; ``-`` for null."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def _parent_digest(children: Column) -> Column:
    """The digest above digests that follow each other in one binary value."""
    return F.unhex(F.sha2(F.lower(F.hex(children)), 256))


def _joined(digests: Column) -> Column:
    return F.reduce(digests, F.lit(b""), lambda all_, one: F.concat(all_, one))


def _name(level: int, first: Column, place: Column, base: int) -> Column:
    """A number for each node: its level, and the number of the first leaf below it."""
    return (first + place * RUN**level) * 64 + base + level


def _node(level: int, base: int = 0) -> list[Column]:
    """``node``, ``parent`` and ``slot`` of the nodes of one level, given ``first``, ``size`` and ``place``."""
    above = _name(level + 1, F.col("first"), F.floor(F.col("place") / RUN), base)
    return [
        _name(level, F.col("first"), F.col("place"), base).alias("node"),
        F.when(F.col("size") > 1, above).alias("parent"),
        F.when(F.col("size") > 1, F.col("place") % RUN).cast("int").alias("slot"),
    ]


def _levels(stage: Staged, nodes: DataFrame, widest: int, level: int, base: int = 0) -> list[DataFrame]:
    """All levels above ``nodes`` (``first``, ``size``, ``place``, ``digest``), of trees with up to ``widest`` of them."""
    found = []
    while widest > 1:
        widest, level = -(-widest // RUN), level + 1
        runs = nodes.where("size > 1").groupBy(
            "first", F.ceil(F.col("size") / RUN).alias("size"), F.floor(F.col("place") / RUN).alias("place")
        )
        below = F.array_sort(F.collect_list(F.struct(F.col("place").alias("at"), "digest")))
        joined = runs.agg(below.alias("below")).withColumn("children", _joined(F.col("below.digest")))
        nodes = stage.write(
            joined.select(
                "first", "size", "place", "children", _parent_digest(F.col("children")).alias("digest"),
                *_node(level, base),
            )
        )
        found.append(nodes)
    return found


@contextmanager
def _any_number_of_rows(spark: SparkSession) -> Iterator[None]:
    """Recursive queries stop at a million rows by default."""
    name = "spark.sql.cteRecursionRowLimit"
    before = spark.conf.get(name)
    spark.conf.set(name, -1)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def verify_rows(
    df: DataFrame, leaf: Column, claimed: Column, group_col: str = "lang", id_col: str = "doc_id"
) -> DataFrame:
    """Build the manifest of all rows by ``leaf`` and check what each row is ``claimed`` to be against it.

    Both are hashes in hex, see ``leaf_hash``. Gives ``id_col``, ``leaf``,
    ``subroot`` (of the row's group), ``root``, ``proof_sha256`` (of the stored
    siblings on the way up), ``folded_root`` (the root that follows from the
    claimed hash) and ``verified``, one row per input row.

    Null groups form a group that comes first; null ids come first in their
    group. Rows that repeat an id are leaves of their own, ordered by hash. An
    empty table gives an empty result. Other columns are ignored.
    """
    spark = df.sparkSession
    stage = Staged(spark, "manifest")
    hashed = stage.write(
        df.select(
            F.col(group_col).alias("group"),
            F.col(id_col).alias("id"),
            F.unhex(leaf).alias("leaf"),
            F.unhex(claimed).alias("claimed"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    with short_lived_keys(spark):
        runs, widest = _leaf_runs(stage, hashed)
        if not widest:
            return _no_rows(hashed, id_col)
        levels = [runs, *_levels(stage, runs, -(-widest // RUN), 1)]
        tops = [level.where("size = 1").select("first", "digest") for level in levels]
        ranked = dense_keys(reduce(DataFrame.unionByName, tops), "rank", order=["first"])
        last = F.lit(0).cast("long").alias("first")
        groups = ranked.count()
        subroots = stage.write(
            ranked.select(
                F.col("first").alias("tree"), last, F.lit(groups).alias("size"),
                (F.col("rank") - 1).alias("place"), "digest", "first",
            ).toDF("tree", "first", "size", "place", "digest", "_").drop("_")
        )
    above = _levels(stage, subroots, groups, 0, LAST_TREE)
    root = (above[-1] if above else subroots).select(F.lower(F.hex("digest"))).first()[0]

    # The top of a group's tree has its parent in the last tree.
    links = subroots.select(F.col("tree").alias("first"), *_node(0, LAST_TREE)[1:])

    def linked(level: DataFrame) -> DataFrame:
        top = level.where("size = 1").drop("parent", "slot").join(links, "first")
        return level.where("size > 1").unionByName(top)

    names = ["node", "parent", "slot", "children"]
    inner = [linked(level).select(names) for level in levels[1:]] + [level.select(names) for level in above]
    empty = spark.createDataFrame([], "node long, parent long, slot int, children binary")
    nodes = stage.write(reduce(DataFrame.unionByName, inner, empty))
    runs = linked(runs)
    with _any_number_of_rows(spark):
        climbed = stage.write(spark.sql(CLIMB_SQL, runs=runs, nodes=nodes))
    return _proofs(climbed, runs, subroots, root, id_col)


def _leaf_runs(stage: Staged, hashed: DataFrame) -> tuple[DataFrame, int]:
    """The lowest level above the leaves, with the leaves in it, and the size of the largest group."""
    placed = dense_keys(hashed, "number", order=["group", "id", "leaf", "claimed", "row"])
    sizes = placed.groupBy("group").agg(F.min("number").alias("first"), F.count("*").alias("leaves"))
    place = F.col("number") - F.col("first")
    leaves = placed.join(sizes, placed["group"].eqNullSafe(sizes["group"])).select(
        "first", "leaves", F.floor(place / RUN).alias("place"), F.struct(place.alias("at"), "id", "leaf", "claimed").alias("m")
    )
    runs = leaves.groupBy("first", "leaves", "place").agg(F.array_sort(F.collect_list("m")).alias("members"))
    alone = F.col("leaves") == 1
    children = F.col("children")

    def folded(member: Column, at: Column) -> Column:
        start = at * DIGEST
        whole = F.concat(F.substring(children, F.lit(1), start), member["claimed"], F.substring(children, start + DIGEST + 1, F.length(children)))
        return F.when(alone, member["claimed"]).otherwise(_parent_digest(whole))

    stored = stage.write(
        runs.withColumn("children", _joined(F.col("members.leaf")))
        .withColumn("size", F.ceil(F.col("leaves") / RUN))
        .select(
            "first", "size", "place", "members", "children",
            F.when(alone, children).otherwise(_parent_digest(children)).alias("digest"),
            F.transform("members", folded).alias("folded"),
            *_node(1),
        )
    )
    return stored, sizes.agg(F.max("leaves")).first()[0] or 0


def _proofs(climbed: DataFrame, runs: DataFrame, subroots: DataFrame, root: str, id_col: str) -> DataFrame:
    """One row for each leaf of the runs that have climbed to the root."""
    tops = subroots.select(F.col("tree").alias("first"), F.lower(F.hex("digest")).alias("subroot"))
    found = climbed.join(runs.drop("folded", "parent", "slot", "size", "digest"), "node").join(tops, "first")
    children = F.col("children")

    def proof(member: Column, at: Column) -> Column:
        start = at * DIGEST
        siblings = F.concat(
            F.substring(children, F.lit(1), start), F.substring(children, start + DIGEST + 1, F.length(children)), F.col("siblings")
        )
        return F.struct(
            member["id"].alias(id_col),
            F.lower(F.hex(member["leaf"])).alias("leaf"),
            F.sha2(F.lower(F.hex(siblings)), 256).alias("proof_sha256"),
            F.lower(F.hex(F.get("folded", at))).alias("folded_root"),
        )

    rows = found.select("subroot", F.inline(F.transform("members", proof)))
    return rows.select(
        id_col, "leaf", "subroot", F.lit(root).alias("root"), "proof_sha256", "folded_root",
        (F.col("folded_root") == root).alias("verified"),
    )


def _no_rows(hashed: DataFrame, id_col: str) -> DataFrame:
    text = F.lit(None).cast("string")
    names = ["leaf", "subroot", "root", "proof_sha256", "folded_root"]
    return hashed.select(F.col("id").alias(id_col), *[text.alias(n) for n in names], F.lit(None).cast("boolean").alias("verified"))
