"""Type 2 (versioned) dimension merges as one set-based plan.

A merge of batch after batch is a fold per natural key, but its state is just
the current fingerprint: an incoming row is *changed* exactly when its
fingerprint differs from the previous accepted row of the same key (or, for
the first one, from the dimension's current version). So the whole replay is a
``lag`` over each key's incoming rows instead of one merge per batch, and the
plan depth does not grow with the number of batches.

Rules, per natural key, in processing order (``seq``) with non-decreasing
effective dates:

* no current version: the row opens a version (*new*);
* equal fingerprint: nothing changes (*unchanged*);
* otherwise the current version closes the day before the effective date and a
  new one opens; if the current version starts on that date it is amended in
  place instead, and if it starts later the change is rejected (back-dated).

Closed versions never change. Output versions carry ``first_seq``: the
position of the incoming row that created them (0 for versions that existed
before), so facts can find the version current after any given batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.operators.ranking import new_keys

FROM, TO, CURRENT, HASH = "effective_from", "effective_to", "is_current", "row_hash"


def classify_changes(staged: DataFrame, versions: DataFrame, nk: str, key: str) -> DataFrame:
    """Label staged rows new, changed or unchanged against the current versions.

    ``current_key`` is the matching current version's key (the one with an equal
    fingerprint when unchanged), largest key if several, NULL for new rows.
    """
    cur = versions.where(F.col(CURRENT) == 1)
    any_cur = cur.groupBy(nk).agg(F.max(key).alias("_cur_key"))
    same = cur.groupBy(nk, HASH).agg(F.max(key).alias("_same_key"))
    joined = staged.join(any_cur, nk, "left").join(same, [nk, HASH], "left")
    change = (F.when(F.col("_cur_key").isNull(), "new")
              .when(F.col("_same_key").isNotNull(), "unchanged").otherwise("changed"))
    return joined.withColumns({
        "change": change,
        "current_key": F.when(F.col("_same_key").isNotNull(), F.col("_same_key")).otherwise(F.col("_cur_key")),
    }).drop("_cur_key", "_same_key")


def _current_state(initial: DataFrame, nk: str, key: str) -> DataFrame:
    """Key and start of each member's current version (largest key if several)."""
    return initial.where(F.col(CURRENT) == 1).groupBy(nk).agg(
        F.max_by(F.col(FROM), F.col(key)).alias("_f0"), F.max(key).alias("_cur_key"))


def _judged(initial: DataFrame, incoming: DataFrame, nk: str, key: str) -> DataFrame:
    """Incoming rows with ``_accepted`` (not back-dated) and ``_changed`` (differs from the state before it)."""
    cur_hashes = initial.where(F.col(CURRENT) == 1).select(nk, HASH).distinct().withColumn("_match", F.lit(True))
    ev = incoming.join(_current_state(initial, nk, key), nk, "left").join(cur_hashes, [nk, HASH], "left")
    has_initial = F.col("_cur_key").isNotNull()
    # Back-dated rows are either unchanged or rejected: both leave the state as is.
    ev = ev.withColumn("_accepted", F.coalesce(~has_initial | (F.col("eff_date") >= F.col("_f0")), F.lit(False)))
    # Until the first change the state is the set of current versions: a row is
    # unchanged when it matches any of them. From the first change on, the state
    # is the fingerprint of the previous accepted row.
    by_key = Window.partitionBy(nk, "_accepted")
    differs = ~has_initial | F.col("_match").isNull()
    first_change = F.min(F.when(differs, F.col("seq"))).over(by_key)
    prev = F.lag(HASH).over(by_key.orderBy("seq"))
    changed = (F.when(first_change.isNull() | (F.col("seq") < first_change), F.lit(False))
               .when(F.col("seq") == first_change, F.lit(True)).otherwise(F.col(HASH) != prev))
    return ev.withColumn("_changed", F.when(F.col("_accepted"), changed).otherwise(F.col("_match").isNull()))


def merge_outcomes(initial: DataFrame, incoming: DataFrame, nk: str, key: str) -> DataFrame:
    """What each incoming row of a replay did to the dimension: ``seq``, ``outcome``.

    ``inserted_new`` opened a member's first current version, ``closed_old`` replaced the
    current one, ``amended`` overwrote one that started the same day, ``rejected`` came
    before its start, and ``unchanged`` rows carry its values.
    """
    before = Window.partitionBy(nk, "_accepted").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.last(F.when(F.col("_changed"), F.col("eff_date")), ignorenulls=True).over(before), F.col("_f0"))
    return _judged(initial, incoming, nk, key).withColumn("_start", start).select("seq", F.when(~F.col("_changed"), "unchanged").when(
        ~F.col("_accepted"), "rejected").when(F.col("_start").isNull(), "inserted_new").when(
        F.col("_start") == F.col("eff_date"), "amended").otherwise("closed_old").alias("outcome"))


def replay(initial: DataFrame, incoming: DataFrame, nk: str, key: str, attrs: Sequence[str]) -> DataFrame:
    """Apply ``incoming`` rows (``nk, seq, eff_date, *attrs, row_hash``) to ``initial`` versions.

    Returns every version (``key, nk, *attrs, effective_from, effective_to,
    is_current, row_hash, first_seq, was_current``).
    """
    attrs = list(attrs)
    events = _judged(initial, incoming, nk, key)
    points = events.where("_accepted AND _changed")
    cur_state = _current_state(initial, nk, key)

    # Several changes on one date amend the same version: the last one wins.
    per_day = points.groupBy(nk, "eff_date").agg(
        F.min("seq").alias("first_seq"),
        F.max_by(F.struct(*[F.col(a) for a in attrs], F.col(HASH)), F.col("seq")).alias("_last"),
        F.first("_f0").alias("_f0"), F.first("_cur_key").alias("_cur_key"))
    per_day = per_day.withColumn("_next", F.lead("eff_date").over(
        Window.partitionBy(nk).orderBy("eff_date")))
    amend_initial = F.col("_cur_key").isNotNull() & (F.col("eff_date") == F.col("_f0"))

    # Versions opened by the incoming rows.
    opened = per_day.where(~amend_initial)
    start = initial.agg(F.coalesce(F.max(key), F.lit(0)).cast("long")).scalar() if initial.columns else 0
    opened = new_keys(opened, [F.col("first_seq"), F.col(nk), F.col("eff_date")], start, key)
    opened = opened.select(
        F.col(key), F.col(nk), *[F.col(f"_last.{a}").alias(a) for a in attrs],
        F.col("eff_date").alias(FROM), F.date_sub(F.col("_next"), 1).alias(TO),
        F.when(F.col("_next").isNull(), 1).otherwise(0).alias(CURRENT),
        F.col(f"_last.{HASH}").alias(HASH), F.col("first_seq").cast("long").alias("first_seq"),
        F.lit(False).alias("was_current"))

    # Effects on the versions that were current before the replay.
    amend = per_day.where(amend_initial).select(
        nk, F.col("_last").alias("_amend"), F.col("_next").alias("_amend_next"))
    first_later = per_day.where(F.col("_cur_key").isNull() | (F.col("eff_date") > F.col("_f0"))).groupBy(
        nk).agg(F.min("eff_date").alias("_close_on"))
    before = initial.join(cur_state.select(nk, "_cur_key"), nk, "left").join(amend, nk, "left").join(
        first_later, nk, "left")
    is_cur = F.col(CURRENT) == 1
    do_amend = is_cur & (F.col(key) == F.col("_cur_key")) & F.col("_amend").isNotNull()
    closes = is_cur & F.col("_close_on").isNotNull()
    kept = before.select(
        F.col(key), F.col(nk),
        *[F.when(do_amend, F.col(f"_amend.{a}")).otherwise(F.col(a)).alias(a) for a in attrs],
        F.col(FROM),
        F.when(closes, F.date_sub(F.col("_close_on"), 1)).otherwise(F.col(TO)).alias(TO),
        F.when(closes, 0).otherwise(F.col(CURRENT)).alias(CURRENT),
        F.when(do_amend, F.col(f"_amend.{HASH}")).otherwise(F.col(HASH)).alias(HASH),
        F.lit(0).cast("long").alias("first_seq"),
        is_cur.alias("was_current"))
    return kept.unionByName(opened)


def key_after(versions: DataFrame, wanted: DataFrame, nk: str, key: str, seq: str = "seq") -> DataFrame:
    """For each distinct ``(nk, seq)`` in ``wanted``: the key of the version current after ``seq``.

    That is the version created last by an incoming row at or before ``seq``,
    else the version that was current before the replay. Versions and wanted
    positions are merged into one ordered list per key and the last version
    seen is carried forward, so the work is linear in versions plus positions.
    """
    pairs = wanted.select(nk, seq).distinct().select(
        nk, F.col(seq).alias("_pos"), F.lit(1).alias("_kind"), F.lit(None).cast("long").alias("_key"))
    created = versions.where((F.col("first_seq") > 0) | F.col("was_current")).select(
        nk, F.col("first_seq").alias("_pos"), F.lit(0).alias("_kind"), F.col(key).cast("long").alias("_key"))
    w = Window.partitionBy(nk).orderBy("_pos", "_kind", "_key").rowsBetween(Window.unboundedPreceding, 0)
    merged = created.unionByName(pairs).withColumn("_carried", F.last("_key", ignorenulls=True).over(w))
    return merged.where(F.col("_kind") == 1).select(nk, F.col("_pos").alias(seq), F.col("_carried").alias(key))
