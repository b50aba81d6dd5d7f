"""Merkle manifest of a dataset, with few of its levels stored.

Every row is a leaf; each group of the table has a tree over its leaves and
one more tree joins the groups' roots.  Only every third level is written.  A
proof needs the levels between: each aligned subtree is folded again from
its stored nodes, gives its siblings and is thrown away.  All work is done
by DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, functions as F

from sortfloor.llm.common import stored

#: Nodes under one parent.
FAN = 8

#: One level in so many is stored; an aligned subtree between two of them has FAN ** EVERY stored nodes.
EVERY = 3

#: The siblings before and after a node, in hexadecimal, from its own level up.
PATH = "array<struct<before: string, after: string>>"


def field_digest(columns: Sequence[str]) -> Column:
    """SHA-256 of a row's columns, each as ``-`` if null, else its length in UTF-8, ``:`` and its text."""
    text = lambda c: F.col(c).cast("string")
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(text(c)).cast("string"), F.lit(":"), text(c)), F.lit("-")) for c in columns)), 256)


def parents(nodes: Column) -> Column:
    """The digests of each ``FAN`` neighbours of an array; the last run may be shorter."""
    runs = F.sequence(F.lit(0), ((F.size(nodes) - 1) / FAN).cast("int"))
    return F.transform(runs, lambda i: F.sha2(F.array_join(F.slice(nodes, i * FAN + 1, FAN), ""), 256))


def siblings(nodes: Column, place: Column) -> Column:
    """What stands before and after the node at ``place`` under the same parent."""
    first = place - place % FAN
    return F.struct(F.array_join(F.slice(nodes, first + 1, place - first), "").alias("before"),
                    F.array_join(F.slice(nodes, place + 2, first + FAN - 1 - place), "").alias("after"))


def numbered(nodes: DataFrame, order: Sequence[str]) -> DataFrame:
    """``nodes`` with ``place``, from 0 in each ``tree`` by ``order``, and ``n``, the tree's nodes.

    Rows are sorted over many tasks, however many a tree has; the places
    then come from one count for each tree and task.
    """
    dealt = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    rows = stored(dealt.withColumn("row", F.monotonically_increasing_id()), "sorted-nodes").withColumn("task", F.shiftright("row", 33))
    counts = rows.groupBy("tree", "task").agg(F.min("row").alias("first"), F.count("*").alias("rows"))
    whole = Window.partitionBy("tree")
    before = F.sum("rows").over(whole.orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    starts = stored(counts.select("tree", "task", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.sum("rows").over(whole).alias("n")), "tree-starts")
    return rows.join(starts, ["tree", "task"]).withColumn("place", F.col("row") + F.col("shift")).drop("row", "shift", "task")


def subtrees(level: DataFrame, *extra: str) -> DataFrame:
    """The aligned runs of a stored level: ``tree``, ``run``, the stored nodes as ``members``, and all ``levels`` of digests from theirs up.

    A tree needs only as many levels as lead to one node, so there may be
    fewer than ``EVERY`` above its stored one.
    """
    member = F.struct("place", "digest", *extra)
    runs = level.groupBy("tree", "n", F.floor(F.col("place") / FAN**EVERY).alias("run")).agg(F.array_sort(F.collect_list(member)).alias("members"))
    height = sum((F.when(F.col("n") > FAN**i, 1).otherwise(0) for i in range(EVERY)), F.lit(0))
    levels = F.aggregate(F.slice(F.array(*map(F.lit, range(EVERY))), F.lit(1), height), F.array("members.digest"),
                         lambda below, _: F.concat(below, F.array(parents(F.element_at(below, -1)))))
    return runs.select("tree", "run", "n", "members", levels.alias("levels"))


class Forest:
    """A tree of digests for each value of ``tree``, a string that is never null.

    ``leaves`` has ``tree``, ``digest`` (hexadecimal) and the columns of
    ``order``, by which the leaves of a tree stand; equal ones stand by digest.
    """

    def __init__(self, leaves: DataFrame, order: Sequence[str]):
        leaves = stored(numbered(leaves, [*order, "digest"]), "manifest-leaves")
        self.levels = [leaves]
        most = leaves.agg(F.max("n")).first()[0] or 0
        while most > 1:
            above = subtrees(self.levels[-1]).select("tree", F.col("run").alias("place"), F.element_at(F.element_at("levels", -1), 1).alias("digest"),
                                                     F.ceil(F.col("n") / FAN**EVERY).alias("n"))
            self.levels.append(stored(above, "manifest-level"))
            most = -(-most // FAN**EVERY)

    def roots(self) -> DataFrame:
        """``tree`` and the ``digest`` of its root."""
        return self.levels[-1].select("tree", "digest")

    def paths(self, leaves: DataFrame, above: DataFrame, *extra: str) -> DataFrame:
        """The way up from each of ``leaves``: ``tree``, ``place``, ``digest``, ``extra``, and ``above`` with a longer ``path``.

        ``leaves`` are those of ``levels[0]``, to which columns may have been
        added.  ``above`` has a row for each ``tree`` with the ``path`` from
        its root on, and any other columns.
        """
        kept = [c for c in above.columns if c not in ("tree", "path")]
        above = self.levels[-1].select("tree", "place").join(above, "tree")
        if len(self.levels) == 1:  # every tree is a single leaf
            return leaves.join(above, ["tree", "place"]).select("tree", "place", "digest", *extra, *kept, "path")
        for level in reversed(range(len(self.levels) - 1)):
            own = extra if level == 0 else ()
            runs = subtrees(leaves if level == 0 else self.levels[level], *own)

            def member(m: Column, levels: Column) -> Column:
                at = (m["place"] - F.col("run") * FAN**EVERY).cast("int")
                steps = F.transform(F.slice(levels, 1, F.size(levels) - 1), lambda nodes, i: siblings(nodes, F.floor(at / F.pow(F.lit(FAN), i)).cast("int")))
                return F.struct(*(m[c].alias(c) for c in ("place", "digest", *own)), steps.alias("steps"))

            # The levels are bound to a name, so they are computed once for a run and not for each of its members.
            found = runs.select("tree", "run", F.element_at(F.transform(F.array("levels"), lambda levels: F.transform("members", lambda m: member(m, levels))), 1).alias("members"))
            above = (found.join(above.withColumnRenamed("place", "run"), ["tree", "run"])
                     .select("tree", *kept, "path", F.explode_outer("members").alias("m"))
                     .select("tree", "m.place", *(["m.digest"] if level == 0 else []), *(f"m.{c}" for c in own), *kept, F.concat("m.steps", "path").alias("path")))
        return above


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and the siblings on its path lead to."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


@dataclass
class Manifest:
    """Digests of a table's rows, of its groups and of the whole.

    ``build`` takes the columns that count, the one that names a row and the
    one that groups rows.  Rows stand by ``key`` inside their group, groups
    by the bytes of their name, null first in both.  Rows that are repeated
    are leaves of their own.  An empty table has no root.
    """

    columns: Sequence[str]
    key: str
    groups: Forest
    top: Forest

    @classmethod
    def build(cls, rows: DataFrame, columns: Sequence[str], key: str, group: str) -> Manifest:
        # A null group is the empty string here; others begin with a letter, so they come after it in their own order.
        tree = F.coalesce(F.concat(F.lit("g"), F.col(group).cast("string")), F.lit("")).alias("tree")
        leaves = stored(rows.select(tree, F.col(key).alias("key"), field_digest(columns).alias("digest")), "leaf-digests")
        groups = Forest(leaves, ["key"])
        roots = groups.roots().select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
        return cls(columns, key, groups, Forest(roots, ["name"]))

    def proofs(self, leaves: DataFrame | None = None, *extra: str) -> DataFrame:
        """``key``, ``leaf``, ``subroot``, ``root`` and the ``path`` of each row, from its leaf to the root of the whole."""
        root = self.top.roots().select("digest").scalar()
        end = self.top.roots().select("tree", F.expr(f"cast(array() AS {PATH})").alias("path"))
        trees = self.top.paths(self.top.levels[0], end, "name").select(F.col("name").alias("tree"), F.col("digest").alias("subroot"), "path")
        found = self.groups.paths(self.groups.levels[0] if leaves is None else leaves, trees, "key", *extra)
        return found.select("key", F.col("digest").alias("leaf"), *extra, "subroot", root.alias("root"), "path")

    def verify(self, rows: DataFrame) -> DataFrame:
        """Check a copy of the table's rows against the manifest.

        Returns for each row of the manifest ``key``, ``leaf``, ``subroot``,
        ``root``, ``path``, the ``folded_root`` to which the copy's row leads
        on that path, and whether it is ``verified``.  A row that the copy
        lacks is not verified.  Rows that share a key are checked by the
        least of their leaves in the copy, so they are all verified only if
        they are equal.
        """
        copy = rows.select(F.col(self.key).alias("its_key"), field_digest(self.columns).alias("found")).groupBy("its_key").agg(F.min("found").alias("found"))
        leaves = self.groups.levels[0].join(copy, F.col("key").eqNullSafe(F.col("its_key")), "left").drop("its_key")
        found = self.proofs(leaves, "found").withColumn("folded_root", folded(F.col("found"), F.col("path")))
        return found.drop("found").withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))


def proof_digest(path: Column) -> Column:
    """SHA-256 of all siblings on a path, one after another."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)
