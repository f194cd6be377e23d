"""Left equi-joins on text keys that compare ignoring case and trailing
spaces, and the star-schema joins built on them.

Only a side with a proven size bound is broadcast explicitly: the category
lookup, a fixed list of a few dozen rows, and tables that were counted
before.  Every other join is left to the planner: adaptive execution measures both sides at run time, broadcasts a
side only when it is under ``spark.sql.autoBroadcastJoinThreshold`` and
otherwise sort-merge joins, splitting skewed keys.

Adaptive execution sees a skewed key only once its compressed rows pass 256 MB,
when sorting them already takes over a gigabyte in one task.  Where single keys
are known to hold a large share of the rows, ``left_join_spread`` deals them over
tasks before that.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layerhouse.functions.cleansing import text_key


def left_join_text(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                   broadcast_right: bool = False) -> DataFrame:
    """``left`` LEFT JOIN ``right`` where the keys are equal ignoring case
    and trailing spaces.  Unmatched left rows stay; a left row matching k
    right rows gives k rows; NULL keys match nothing."""
    lk, rk = "_jk_l", "_jk_r"
    r = right.withColumn(rk, text_key(right_key))
    if broadcast_right:
        r = F.broadcast(r)
    joined = left.withColumn(lk, text_key(left_key)).join(r, F.col(lk) == F.col(rk), "left")
    return joined.drop(lk, rk)


# What every executor can hold of one table besides its other work.
MOST_BROADCAST_BYTES = 400_000_000


def few_enough_to_broadcast(df: DataFrame) -> bool:
    """Whether a table of a text key and a number can go to every executor.

    The planner doesn't know the size of frozen rows, so it would shuffle the other
    side of their join, however large, before it finds that they are few."""
    return 100 * df.count() <= MOST_BROADCAST_BYTES


def ids_lie_close(members: DataFrame, member_id: str) -> bool:
    """Whether ``look_up_number`` can send ``members`` to every executor."""
    n, blocks = members.agg(F.count(member_id), F.approx_count_distinct(F.shiftright(member_id, 6))).first()
    return 9 * n + 200 * blocks <= MOST_BROADCAST_BYTES


def look_up_number(left: DataFrame, members: DataFrame, left_id: str, member_id: str, number: str) -> DataFrame:
    """``left`` LEFT JOIN the ids and numbers (never NULL) of ``members`` on equal ids,
    which are whole numbers; adds ``number``.

    64 neighbouring ids form one row with a map from id to number, about nine bytes a
    member.  Tens of millions of members can so be broadcast, and ``left`` isn't
    shuffled, however many rows an id has there.  Further members with the same id
    go to rows of their own."""
    def place(of: str) -> Column:
        return F.col(of).bitwiseAND(F.lit(63)).cast("tinyint")

    same_id = Window.partitionBy("_block", member_id).orderBy(number)
    blocks = (members.where(F.col(member_id).isNotNull())
              .select(F.shiftright(member_id, 6).alias("_block"), member_id, number)
              .repartition("_block").withColumn("_nth", F.row_number().over(same_id))
              .groupBy("_block", "_nth")
              .agg(F.map_from_entries(F.collect_list(F.struct(place(member_id), number))).alias("_numbers")).drop("_nth"))
    found = F.element_at("_numbers", place(left_id))
    on = (F.shiftright(left_id, 6) == F.col("_block")) & found.isNotNull()
    return left.join(F.broadcast(blocks), on, "left").withColumn(number, found).drop("_block", "_numbers")


def enrich(master: DataFrame, sources: Sequence[tuple[DataFrame, str, str]]) -> DataFrame:
    """Chain of left joins on text keys: ``sources`` are
    (source, master_key, source_key)."""
    out = master
    for source, mkey, skey in sources:
        out = left_join_text(out, source, mkey, skey)
    return out


# Rows of one key that a task may get; beyond them the key is spread.
ROWS_PER_PART = 500_000
# Any other key holds less than about a thousandth of the rows.
MOST_BUSY_KEYS = 1_000


class BusyKeys(NamedTuple):
    """Key values with very many rows, and over how many parts to spread each."""
    values: list
    parts: int


def busy_keys(df: DataFrame, *keys: Column) -> list[BusyKeys]:
    """The busy values of each of ``keys``, from one scan of all rows of ``df``.

    Each task sends a small sketch of its counts.  The counts are estimates, which
    is enough: they decide which task joins a row, never what it is joined with."""
    top = df.agg(*[F.call_function("approx_top_k", k, F.lit(MOST_BUSY_KEYS), F.lit(10 * MOST_BUSY_KEYS)) for k in keys]).first()
    out = []
    for counted in top:
        busy = [r for r in counted if r["count"] > ROWS_PER_PART]
        parts = -(-max((r["count"] for r in busy), default=1) // ROWS_PER_PART)
        out.append(BusyKeys([r["item"] for r in busy if r["item"] is not None], parts))
    return out


def left_join_spread(left: DataFrame, right: DataFrame, left_key: Column, right_key: Column, busy: BusyKeys,
                     deal_by: Sequence[str], condition: Column | None = None, nulls_match: bool = False) -> DataFrame:
    """``left`` LEFT JOIN ``right`` on equal keys, and on ``condition`` if given.
    With ``nulls_match``, NULL equals NULL.

    Left rows of a busy key, or without a key, are dealt over ``busy.parts`` parts by a
    hash of the columns ``deal_by``; the few right rows of these keys are repeated for
    each part.  Choose columns with many values that are read later anyway."""
    left, right = left.withColumn("_jk_l", left_key), right.withColumn("_jk_r", right_key)
    on = F.col("_jk_l").eqNullSafe(F.col("_jk_r")) if nulls_match else F.col("_jk_l") == F.col("_jk_r")
    if busy.parts > 1:
        def spread(key: str) -> Column:
            return F.col(key).isNull() | F.col(key).isin(busy.values)

        dealt = F.pmod(F.xxhash64(*deal_by), F.lit(busy.parts)).cast("int")
        left = left.withColumn("_jp_l", F.when(spread("_jk_l"), dealt).otherwise(0))
        right = right.withColumn("_jp_r", F.explode(
            F.when(spread("_jk_r"), F.sequence(F.lit(0), F.lit(busy.parts - 1))).otherwise(F.array(F.lit(0)))))
        on = on & (F.col("_jp_l") == F.col("_jp_r"))
    if condition is not None:
        on = on & condition
    return left.join(right, on, "left").drop("_jk_l", "_jk_r", "_jp_l", "_jp_r")


def anti_join_text(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Rows of ``left`` whose key equals no ``right`` key, ignoring case and
    trailing spaces; a NULL key matches nothing, so it is kept."""
    lk, rk = "_jk_l", "_jk_r"
    # Distinct keys: the right side of an anti join can't be split where a key is hot.
    r = right.select(text_key(right_key).alias(rk)).where(F.col(rk).isNotNull()).distinct()
    return (left.withColumn(lk, text_key(left_key))
            .join(r, F.col(lk) == F.col(rk), "left_anti").drop(lk))
