"""Guarded upsert of a keyed source into a keyed target, as a join.

Parquet tables have no MERGE, so an upsert is a full outer join on the key that
picks one side per key:

* key only in the target: kept; nothing is ever deleted;
* key only in the source: inserted without consulting the guard;
* key in both, guard true: the whole source row, its NULLs included;
* key in both, guard false or NULL: the target row.

Presence is marked with a literal flag, not with the key, so a NULL key cannot
be mistaken for a missing side. Two source rows for one key would multiply the
target row, so the source is checked and the job fails instead.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _side(df: DataFrame, prefix: str, columns: Sequence[str]) -> DataFrame:
    # Column lists are passed as SQL text: one call per projection keeps plan
    # building cheap when a job merges many small batches.
    return df.selectExpr(*[f"`{c}` AS `{prefix}{c}`" for c in list(columns) + ["_present"]])


def _present(source: DataFrame, keys: Sequence[str], check_unique: bool) -> DataFrame:
    """``source`` with a presence flag that raises an error where a key repeats.

    The check rides on the flag rather than on the key, so the source keeps
    the hash partitioning of an upstream window and the join shuffles it once.
    """
    if not check_unique:
        return source.selectExpr("*", "true AS _present")
    repeated = f"count(1) OVER (PARTITION BY {', '.join(keys)}) > 1"
    message = f"concat('merge source has several rows for key ', coalesce(string({keys[0]}), 'NULL'))"
    return source.selectExpr("*", f"CASE WHEN {repeated} THEN raise_error({message}) ELSE true END AS _present")


def merge_plan(target: DataFrame, source: DataFrame, keys: Sequence[str],
               columns: Sequence[str], guard: str, check_unique: bool = True,
               how: str = "full_outer") -> DataFrame:
    """The joined sides with an ``_action`` per key.

    Reports that only need the source's keys join ``right_outer``.

    ``_action`` is ``insert`` (source only), ``update`` (both, guard true),
    ``keep`` (both, guard false or NULL) or ``absent`` (target only). Columns
    of the two sides are prefixed ``t_`` and ``s_``.
    """
    t = _side(target.selectExpr("*", "true AS _present"), "t_", columns)
    s = _side(_present(source, keys, check_unique), "s_", columns)
    joined = t.join(s, F.expr(" AND ".join(f"t_{k} = s_{k}" for k in keys)), how)
    # The source flag is tested first so that its duplicate check always runs.
    return joined.selectExpr("*", f"""CASE WHEN s__present IS NULL THEN 'absent'
        WHEN t__present IS NULL THEN 'insert'
        WHEN coalesce({guard}, false) THEN 'update' ELSE 'keep' END AS _action""")


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str],
           columns: Sequence[str], guard: str, check_unique: bool = True,
           inserted: str | None = None) -> DataFrame:
    """One row per key: the source row where inserted or updated, else the target row.

    ``inserted`` names an extra column that marks the rows new to the target.
    """
    plan = merge_plan(target, source, keys, columns, guard, check_unique)
    take = "_action IN ('insert', 'update')"
    marks = [f"_action = 'insert' AS `{inserted}`"] if inserted else []
    return plan.selectExpr(*[f"CASE WHEN {take} THEN `s_{c}` ELSE `t_{c}` END AS `{c}`"
                             for c in columns], *marks)


def upsert_in_place(target: DataFrame, source: DataFrame, keys: Sequence[str], columns: Sequence[str], guard: str,
                    within: Sequence[str], inserted: str | None = None) -> DataFrame:
    """The rows of :func:`upsert` for sides that are both dealt to tasks by the columns ``within``.

    These columns depend on the keys alone and stay in the result. Rows with equal
    keys already share a task, so the sides are put one after the other instead
    of being joined, which would shuffle them again, and the result is still dealt
    out the same way.
    """
    source_row = f"struct({', '.join(f'`{c}` AS `s_{c}`' for c in columns)})"
    both = target.selectExpr(*within, *columns, "false AS _new").unionByName(
        source.selectExpr(*within, *columns, "true AS _new"))
    group = f"OVER (PARTITION BY {', '.join([*within, *keys])})"
    repeated = f"concat('merge source has several rows for key ', coalesce(string({keys[0]}), 'NULL'))"
    known = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    found = both.selectExpr(
        "*", f"max(CASE WHEN _new THEN {source_row} END) {group} AS _source",
        f"count_if(_new) {group} AS _sources", f"count_if(NOT _new) {group} > 0 AND {known} AS _stored").selectExpr(
        "*", f"CASE WHEN _sources > 1 THEN raise_error({repeated}) ELSE true END AS _unique")
    kept = found.where("_unique AND NOT (_new AND _stored)")
    take = re.sub(r"\bs_(?=\w)", "_source.s_", re.sub(r"\bt_(?=\w)", "", guard))
    rows = kept.selectExpr("*", f"NOT _new AND {known} AND _source IS NOT NULL AND coalesce({take}, false) AS _take")
    marks = [f"_new AS `{inserted}`"] if inserted else []
    return rows.selectExpr(*within, *[f"CASE WHEN _take THEN _source.`s_{c}` ELSE `{c}` END AS `{c}`" for c in columns], *marks)


def _few_sides(target: DataFrame, source: DataFrame, keys: Sequence[str], columns: Sequence[str]):
    t, s = (side.selectExpr(*[f"`{c}` AS `{prefix}{c}`" for c in columns])
            for side, prefix in ((target, "t_"), (source, "s_")))
    return t, F.broadcast(s), " AND ".join(f"t_{k} = s_{k}" for k in keys)


def written_by_few(target: DataFrame, source: DataFrame, keys: Sequence[str],
                   columns: Sequence[str], guard: str, inserted: str) -> DataFrame:
    """The rows of :func:`upsert` that come from ``source``, which must fit in every task's memory.

    Together with :func:`kept_from_few` they are all rows of the upsert. Each task
    looks up its own target rows, so a table isn't shuffled for a few changes.
    ``inserted`` marks the rows new to the target.
    """
    t, s, matches = _few_sides(target, source, keys, columns)
    known = t.join(s, F.expr(matches), "left_semi").select(*[f"t_{k}" for k in keys])
    updates = t.join(s, F.expr(f"{matches} AND coalesce({guard}, false)"))
    inserts = s.join(F.broadcast(known), F.expr(matches), "left_anti")
    from_source = [f"`s_{c}` AS `{c}`" for c in columns]
    return updates.selectExpr(*from_source, f"false AS `{inserted}`").unionByName(
        inserts.selectExpr(*from_source, f"true AS `{inserted}`"))


def kept_from_few(target: DataFrame, source: DataFrame, keys: Sequence[str],
                  columns: Sequence[str], guard: str) -> DataFrame:
    """The target rows that :func:`upsert` keeps beside a source that fits in every task's memory."""
    t, s, matches = _few_sides(target, source, keys, columns)
    return t.join(s, F.expr(f"{matches} AND coalesce({guard}, false)"), "left_anti").selectExpr(
        *[f"`t_{c}` AS `{c}`" for c in columns])


def unique_source(source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``source`` with a column that raises an error where a key repeats, once its rows are stored."""
    return _present(source, keys, True)


def differs(a: Column, b: Column) -> Column:
    """True when two values differ, NULL equal to NULL and NaN equal to NaN."""
    return ~a.eqNullSafe(b)


def changed_columns(left: Callable[[str], Column], right: Callable[[str], Column],
                    columns: Sequence[str]) -> Column:
    """Names of the columns whose values differ between two sides, in order."""
    names = F.array(*[F.when(differs(left(c), right(c)), F.lit(c)) for c in columns])
    return F.filter(names, lambda x: x.isNotNull())


# Guards of the two silver merges, over a target row (t_) and a source row (s_).

# Events: the source wins when its load time is not older than the target's.
NEWER_OR_SAME_LOAD = "s_ingestion_ts >= t_ingestion_ts"
# State: a newer version, or the same version loaded strictly later; NULL keeps the target.
NEWER_VERSION = ("s_updated_at > t_updated_at "
                 "OR (s_updated_at = t_updated_at AND s_ingestion_ts > t_ingestion_ts)")
# The same with a NULL version counted as older than any other.
NEWER_VERSION_NULL_OLDEST = ("coalesce(s_updated_at > t_updated_at, s_updated_at IS NOT NULL AND t_updated_at IS NULL) "
                             "OR (s_updated_at <=> t_updated_at AND s_ingestion_ts > t_ingestion_ts)")
