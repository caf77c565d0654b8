"""Referential integrity: find, drop and flag orphans and childless parents.

Everything here is a join of child rows to a parent's distinct keys on
exact key text; a NULL key never matches, so a child with a NULL key is an
orphan.

Rows with a NULL key never match, so they bypass the join altogether: in a
shuffle they would all hash to one task.

A child key can be hot: the best-selling product may sit on a third of all
item lines, and a shuffle join would send all of them to one task.  With
``hot_split`` the children are split first: rows of the most frequent keys
(at most ``HOT_KEYS`` of them, found by an aggregate with a map-side
combine and a distributed top-k) are matched against those few parent keys
by broadcast, where every task handles its own share; the other rows take
the shuffle join, where no key dominates.  Callers ask for it on keys that
concentrate rows (products on items, customers on orders).  On other keys
adaptive execution still splits a partition it finds skewed, and may
broadcast a parent side it measures small.

Wherever a function takes the parents or their keys, it also takes a boolean column
of the child rows: true where the parent is there.  A pass of many steps finds out
once per row what became of its parents, and no step joins or copies the rows again.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.values import key_text
from ..session import materialize
from .rules import Result, findings


Keys = DataFrame | Column


def key_set(df: Keys, key: str, alias: str = "_key") -> Keys:
    """The distinct non-NULL values of a key column."""
    if isinstance(df, Column):
        return df
    return df.select(F.col(key).alias(alias)).where(F.col(alias).isNotNull()).distinct()


# How many of the most frequent child keys are matched by broadcast.  Any key
# holding 1% of the rows or more is among them; the broadcast side is at most
# this many parent keys, whatever the data.
HOT_KEYS = 100


def hot_keys(child: DataFrame, child_key: str, k: int = HOT_KEYS) -> DataFrame:
    """The ``k`` most frequent non-NULL keys of ``child`` as a ``_hot`` column.

    Counting is an aggregate with a map-side combine, so a hot key costs one
    row per task; the top ``k`` is a distributed take-ordered.
    """
    counts = (child.where(F.col(child_key).isNotNull())
              .groupBy(F.col(child_key).alias("_hot")).agg(F.count(F.lit(1)).alias("_n")))
    return counts.orderBy(F.desc("_n"), F.asc("_hot")).limit(k).select("_hot")


def mark_matched(child: DataFrame, keys: Keys, child_key: str,
                 hot_split: bool = False, stored: bool = False) -> DataFrame:
    """Child rows with ``_found`` true when their key is in ``keys``, else NULL.

    ``keys`` is a distinct one-column ``_key`` frame, so no row is
    multiplied.  NULL keys skip the join.  With ``hot_split`` rows of hot
    keys join a broadcast of the matching parent keys (at most ``HOT_KEYS``
    rows) and the other rows take a shuffle join.  The split reads the child rows several
    times, so they are written first unless they are ``stored`` already.
    """
    if isinstance(keys, Column):
        return child.withColumn("_found", F.when(keys, F.lit(True)))
    if hot_split and not stored:
        child = materialize(child, "split-rows")
    flagged = keys.withColumn("_found", F.lit(True))
    nulls = (child.where(F.col(child_key).isNull())
             .withColumn("_found", F.lit(None).cast("boolean")))
    present = child.where(F.col(child_key).isNotNull())
    if not hot_split:
        marked = present.join(flagged, present[child_key] == flagged["_key"], "left")
        return marked.drop("_key").unionByName(nulls)
    hot = F.broadcast(hot_keys(present, child_key))
    on_hot = present[child_key] == hot["_hot"]
    hot_rows = present.join(hot, on_hot, "left_semi")
    cold_rows = present.join(hot, on_hot, "left_anti")
    hot_parents = F.broadcast(flagged.join(hot, flagged["_key"] == hot["_hot"], "left_semi"))
    marked_hot = hot_rows.join(hot_parents, hot_rows[child_key] == hot_parents["_key"], "left")
    marked_cold = cold_rows.join(flagged, cold_rows[child_key] == flagged["_key"], "left")
    return marked_hot.unionByName(marked_cold).drop("_key").unionByName(nulls)


def keep_matched(child: DataFrame, keys: Keys, child_key: str,
                 hot_split: bool = False, stored: bool = False) -> DataFrame:
    """Child rows whose key is in ``keys`` (a one-column ``_key`` frame)."""
    if isinstance(keys, Column):
        return child.where(keys)
    if not hot_split:
        present = child.where(F.col(child_key).isNotNull())
        return present.join(keys, present[child_key] == keys["_key"], "left_semi")
    return (mark_matched(child, keys, child_key, hot_split, stored).where(F.col("_found"))
            .drop("_found"))


def drop_matched(child: DataFrame, keys: Keys, child_key: str,
                 hot_split: bool = False) -> DataFrame:
    """Child rows whose key is not in ``keys``; NULL keys are kept."""
    return (mark_matched(child, keys, child_key, hot_split).where(F.col("_found").isNull())
            .drop("_found"))


def split_matched(child: DataFrame, keys: Keys, child_key: str,
                  hot_split: bool = False) -> tuple[DataFrame, DataFrame]:
    """Child rows whose key is in ``keys``, and the rest (NULL keys included).

    The marked rows are written once and both sides filter them, so the join
    runs once however many outputs are taken from either side.
    """
    if isinstance(keys, Column):
        return child.where(keys), child.where(~F.coalesce(keys, F.lit(False)))
    marked = materialize(mark_matched(child, keys, child_key, hot_split), "marked-rows")
    kept = marked.where(F.col("_found").isNotNull()).drop("_found")
    rest = marked.where(F.col("_found").isNull()).drop("_found")
    return kept, rest


def orphan_findings(rows: DataFrame, record_id: str, child_key: str, child_table: str,
                    parent_table: str, parent_column: str, issue_id: str = "I011",
                    status: str = "RESOLVED") -> tuple[DataFrame, DataFrame]:
    """Issue-log findings and registry findings for orphan rows."""
    issues = findings(rows, issue_id, child_table, child_key, key_text(record_id),
                      key_text(child_key), status)
    orphans = rows.select(
        F.lit(parent_table).alias("parent_table"), F.lit(parent_column).alias("parent_column"),
        F.lit(child_table).alias("child_table"), F.lit(child_key).alias("child_column"),
        key_text(record_id).alias("child_record_id"),
        key_text(child_key).alias("missing_parent_id"), F.lit(status).alias("status"),
        "source_file", "source_line")
    return issues, orphans


def drop_orphans(child: DataFrame, parent: Keys, child_key: str, parent_key: str,
                 record_id: str, child_table: str, parent_table: str,
                 spare: Keys | None = None, report_spared: bool = True,
                 hot_split: bool = False) -> Result:
    """Remove children whose key has no parent; log and register each, resolved.

    ``spare`` holds keys (column ``_key``) of parents removed earlier in the
    run.  Their children are induced orphans: they are neither deleted nor
    resolved here, and are logged and registered as OPEN unless
    ``report_spared`` is false (when an earlier step already flagged them).
    ``hot_split`` matches the most frequent child keys by broadcast.
    """
    parents = key_set(parent, parent_key)
    if spare is None:
        kept, missing = split_matched(child, parents, child_key, hot_split)
        issues, orphans = orphan_findings(missing, record_id, child_key, child_table,
                                          parent_table, parent_key)
        return Result(data=kept, issues=issues, orphans=orphans, changes=missing)
    kept, missing = split_matched(child, parents, child_key, hot_split)
    induced, technical = split_matched(missing, spare, child_key, hot_split)
    t_issues, t_orphans = orphan_findings(technical, record_id, child_key, child_table,
                                          parent_table, parent_key)
    i_issues, i_orphans = orphan_findings(induced, record_id, child_key, child_table,
                                          parent_table, parent_key, status="OPEN")
    data = kept.unionByName(induced)
    if not report_spared:
        return Result(data=data, issues=t_issues, orphans=t_orphans, changes=technical)
    return Result(data=data, issues=t_issues.unionByName(i_issues),
                  orphans=t_orphans.unionByName(i_orphans), changes=technical)


def removed_keys(before: DataFrame, after: Keys, key: str) -> DataFrame:
    """Keys present before a step and absent after it, as a ``_key`` frame.

    Where no key repeats, ``after`` may be the column that is true for rows that stay.
    """
    if isinstance(after, Column):
        return key_set(before.where(~F.coalesce(after, F.lit(False))), key)
    return key_set(before, key).join(key_set(after, key), "_key", "left_anti")


def flag_orphans(child: DataFrame, removed: Keys, child_key: str, record_id: str,
                 child_table: str, parent_table: str, parent_column: str) -> Result:
    """Log and register as OPEN the children of removed parents; delete nothing."""
    induced = keep_matched(child, removed, child_key)
    if not isinstance(removed, Column):
        induced = materialize(induced, "induced-orphans")
    issues, orphans = orphan_findings(induced, record_id, child_key, child_table,
                                      parent_table, parent_column, status="OPEN")
    return Result(data=child, issues=issues, orphans=orphans, changes=induced)


def childless_parents(parent: DataFrame, child: Keys, key: str) -> DataFrame:
    """Distinct parent keys (NULL as one) that no child row names.

    A column given as ``child`` is one of the parent rows: true where a child names the row.
    """
    if isinstance(child, Column):
        return (parent.where(~F.coalesce(child, F.lit(False)))
                .select(F.col(key).alias("_key")).distinct())
    ids = parent.select(F.col(key).alias("_key")).distinct()
    return ids.join(key_set(child, key), "_key", "left_anti")


def flag_childless(parent: DataFrame, child: Keys, key: str, table: str,
                   issue_id: str = "I017", all_children: DataFrame | None = None) -> Result:
    """Log each parent key without children as an OPEN issue.

    ``changes`` lists the keys, with ``had_items`` telling whether any row of
    ``all_children`` (the children before an earlier removal) named it.
    """
    lonely = childless_parents(parent, child, key)
    if all_children is not None:
        had = key_set(all_children, key).withColumn("had_items", F.lit(True))
        lonely = lonely.join(had, "_key", "left").withColumn(
            "had_items", F.coalesce(F.col("had_items"), F.lit(False)))
    rows = lonely.select(key_text("_key").alias("_id"), *lonely.columns)
    issues = rows.select(F.lit(issue_id).alias("issue_id"), F.lit(table).alias("table_name"),
                         F.lit(key).alias("column_name"), F.col("_id").alias("record_id"),
                         F.col("_id").alias("detected_value"), F.lit("OPEN").alias("status"),
                         F.lit(None).cast("string").alias("source_file"),
                         F.lit(None).cast("long").alias("source_line"))
    changes = rows.select(F.col("_id").alias(key),
                          *(["had_items"] if all_children is not None else []))
    return Result(data=parent, issues=issues, changes=changes)


def drop_childless(parent: DataFrame, child: Keys, key: str) -> DataFrame:
    """Parent rows that some child row names; NULL keys are dropped."""
    return keep_matched(parent, key_set(child, key), key)


def flag_unreferenced(df: DataFrame, references: Sequence[Keys], key: str,
                      table: str, issue_id: str = "I020",
                      within: DataFrame | None = None) -> Result:
    """Log rows whose key appears in none of ``references``, as OPEN.

    With ``within``, only rows whose key is in ``within`` are considered, so
    rows that are orphans of another kind are left to their own rule.
    """
    rows = df if within is None else keep_matched(df, key_set(within, key), key)
    for ref in references:
        rows = drop_matched(rows, key_set(ref, key), key)
    issues = findings(rows, issue_id, table, key, key_text(key), key_text(key), "OPEN")
    return Result(data=df, issues=issues, changes=rows)


def cascade(parent: Keys, children: dict[str, DataFrame], key: str) -> dict[str, Result]:
    """Delete child rows whose key names no parent row (NULL keys included)."""
    keys = key_set(parent, key)
    out = {}
    for name, child in children.items():
        kept, gone = split_matched(child, keys, key)
        out[name] = Result(data=kept, changes=gone)
    return out


Link = tuple[str, str, str, str]        # child, its key, parent, its key


def surviving_keys(frames: dict[str, DataFrame], links: Sequence[Link]) -> dict[str, DataFrame]:
    """The distinct keys of each frame that are left once no row lacks a parent.

    The first round looks for children without a parent.  Each later one looks only at
    the keys that the round before removed, and only these are written.  A NULL child
    key has no parent.
    """
    columns = {name: sorted({ck for child, ck, _, _ in links if child == name}
                            | {pk for _, _, parent, pk in links if parent == name})
               for name in frames}
    first, removed = {}, {name: [] for name in frames}
    for name, frame in frames.items():
        present = reduce(Column.__and__, [F.col(ck).isNotNull() for child, ck, _, _ in links
                                          if child == name], F.lit(True))
        first[name] = materialize(frame.select(*columns[name])
                                  .where(present).distinct(), f"fixpoint-keys-{name}")
    alive, lost = dict(first), None
    while lost is None or lost:              # keys only ever go, so this ends
        found: dict[str, list[DataFrame]] = {}
        for child, ck, parent, pk in links:
            if lost is None:
                gone = key_set(alive[child], ck).join(key_set(alive[parent], pk), "_key", "left_anti")
            elif parent not in lost:
                continue
            else:
                gone = key_set(lost[parent], pk)
                if len(columns[parent]) > 1:     # another row may still hold the key
                    gone = gone.join(key_set(alive[parent], pk), "_key", "left_anti")
            found.setdefault(child, []).append(keep_matched(alive[child], gone, ck))
        lost = {}
        for child, parts in found.items():
            rows = materialize(reduce(DataFrame.unionByName, parts).distinct(),
                               f"fixpoint-removed-{child}")
            if not rows.isEmpty():
                lost[child] = rows
                removed[child].append(rows)
        for child in lost:
            alive[child] = first[child].subtract(reduce(DataFrame.unionByName, removed[child]))
    return alive


def prune_to_fixpoint(frames: dict[str, DataFrame], links: Sequence[Link],
                      hot_split_keys: Sequence[str] = ()) -> dict[str, DataFrame]:
    """Remove rows that lack a parent in any of ``links`` until none does.

    Parents that are no children never change, so their links are applied once, first.
    What then depends on each other is settled on distinct keys alone.  Whole rows are
    joined to the keys that are left once, at the end.
    """
    children, parents = {link[0] for link in links}, {link[2] for link in links}
    left = dict(frames)

    def prune(chosen: list[Link], by: dict[str, DataFrame]) -> None:
        for child, ck, parent, pk in chosen:
            left[child] = keep_matched(left[child], key_set(by[parent], pk), ck,
                                       hot_split=ck in hot_split_keys)

    prune([link for link in links if link[2] not in children], frames)
    mutual = [link for link in links if link[0] in parents and link[2] in children]
    names = {name for link in mutual for name in (link[0], link[2])}
    for name in names:
        left[name] = materialize(left[name], f"fixpoint-{name}")
    keys = surviving_keys({name: left[name] for name in names}, mutual)
    prune([link for link in links if link[2] in children], {**left, **keys})
    return left
