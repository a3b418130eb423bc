"""Bronze load: gate batches, shape leaderboards and player stats, check, append.

Flow of one run over a table of landed responses::

    payloads --meta--> usable flags --+--> chosen row per document
                                      +--> batch gate (both kinds usable)
    chosen leaderboards of admitted batches --> categories --> candidates
        --> key / length / cast / required checks --> three board tables
    chosen player stats of admitted batches --> one row per mode
        --> serial ids --> kue_daily, kue_rapid, kue_blitz

The metadata pass parses every body once to decide usability, keeps only
small columns, and is checkpointed; the chosen-row sets are checkpointed and
broadcast only when their count is under a limit.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rookery import contracts as C
from rookery.functions import json as jf
from rookery.functions.time import ntz_literal
from rookery.operators import leaderboards as lb
from rookery.operators import payloads as pl
from rookery.operators.joins import checked_broadcast, materialize, null_safe_join
from rookery.operators.keys import dense_ids
from rookery.sinks.warehouse import Warehouse, gathered, run_concurrently

BRONZE = "bronze"


class NoBatchAdmitted(RuntimeError):
    """Raised when a load run finds no batch with both document kinds usable."""


def default_as_of(payloads: DataFrame) -> dt.datetime:
    """Load time of a run over landed rows: when the last row landed."""
    value = payloads.agg(F.max("landed_at")).first()[0]
    return value or dt.datetime(1970, 1, 1)


def as_of_columns(as_of: dt.datetime, date_name: str = "created_date",
                  time_name: str = "created_time") -> list[Column]:
    ts = ntz_literal(as_of)
    return [F.to_date(ts).alias(date_name), ts.alias(time_name)]


def load_meta(payloads: DataFrame) -> DataFrame:
    """Checkpointed per-row metadata with usability (one pass over the bodies)."""
    return materialize(pl.payload_meta(payloads))


# ---------------------------------------------------------------------------
# Leaderboards
# ---------------------------------------------------------------------------


def chosen_board_documents(payloads: DataFrame, meta: DataFrame, admitted: DataFrame | None = None) -> DataFrame:
    """Parsed chosen leaderboard rows of admitted batches: fetch_id, batch_id, batch_time, doc.

    ``admitted`` holds the admitted choices of leaderboards, for callers that have them already.
    """
    # Chosen rows come from the small, already materialized metadata: counted, then broadcast if small.
    admitted = pl.admitted_choices(meta, pl.LEADERBOARDS) if admitted is None else admitted
    chosen = checked_broadcast(admitted.select("fetch_id", "batch_id", "batch_time", "relanded"))
    docs = pl.chosen_bodies(payloads.where(F.col("kind") == pl.LEADERBOARDS), chosen)
    # Copies go before the parse; only documents that may have landed more than once are shuffled for it.
    once = docs.where(~F.col("relanded")).unionByName(docs.where("relanded").dropDuplicates(["fetch_id"]))
    return pl.with_usable_document(once.drop("relanded"))


def routed_categories(docs: DataFrame) -> DataFrame:
    """Routed categories of chosen documents, with their outcome and target table."""
    cats = lb.board_categories(docs, categories=list(C.BOARD_ROUTES))
    return cats.withColumn("target_table", lb.route_column(F.col("category")))


def board_candidates(cats: DataFrame) -> DataFrame:
    """Candidate rows: elements of accepted routed categories, identical elements once.

    Adds player_id and ``_key_count``: how many distinct candidates of the same
    board share the player_id.  One shuffle on (batch_id, target_table, player_id)
    serves both the removal of identical elements and the key count; such a
    group is bounded by one category array, as each document comes once.
    """
    elems = lb.accepted_elements(cats).drop("elem")
    elems = elems.withColumn("player_id", F.try_variant_get(F.col("r.player_id"), "$", "bigint"))
    elems = elems.repartition("batch_id", "target_table", "player_id")
    same = Window.partitionBy("batch_id", "target_table", "player_id", "elem_json").orderBy("position")
    cands = elems.withColumn("_rn", F.row_number().over(same)).where(F.col("_rn") == 1).drop("_rn")
    key = Window.partitionBy("batch_id", "target_table", "player_id")
    return cands.withColumn("_key_count", F.count(F.lit(1)).over(key))


def stored_board_keys(wh: Warehouse | None) -> DataFrame | None:
    """(target_table, batch_id, player_id) of rows already in the three board tables."""
    if wh is None:
        return None
    parts = []
    for table in C.BOARD_TABLES:
        df = wh.read(BRONZE, table)
        if df is not None:
            parts.append(df.select(F.lit(table).alias("target_table"), "batch_id", "player_id"))
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def with_key_reason(cands: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Adds key_reason: null_key, already_stored or duplicate_in_batch (first that applies)."""
    pid_raw = F.col("r.player_id")
    null_key = pid_raw.isNull() | jf.is_json_null(pid_raw)
    if stored is not None:
        marks = stored.select("target_table", "batch_id", "player_id").distinct() \
            .withColumn("_stored", F.lit(True))
        cands = cands.join(marks, ["batch_id", "target_table", "player_id"], "left")
        is_stored = F.coalesce(F.col("_stored"), F.lit(False))
    else:
        is_stored = F.lit(False)
    reason = (F.when(null_key, "null_key")
              .when(is_stored, "already_stored")
              .when(F.col("_key_count") > 1, "duplicate_in_batch"))
    out = cands.withColumn("key_reason", reason)
    return out.drop("_stored") if stored is not None else out


def with_contract_checks(cands: DataFrame) -> DataFrame:
    """Adds the contract findings of each candidate and the overall ``quarantined`` flag."""
    r = F.col("r")
    out = cands.select(
        "*",
        lb.varchar_violations(r).alias("varchar_violations"),
        lb.cast_violations(r).alias("cast_violations"),
        lb.required_missing(r).alias("required_missing"),
    )
    quarantined = (
        F.col("key_reason").isNotNull()
        | (F.size("varchar_violations") > 0)
        | (F.size("cast_violations") > 0)
        | (F.size("required_missing") > 0)
    )
    return out.withColumn("quarantined", quarantined)


def quarantine_reasons(checked: DataFrame) -> Column:
    """All reasons a candidate is held back, as text."""
    return F.concat(
        F.when(F.col("key_reason").isNotNull(), F.array(F.col("key_reason")))
        .otherwise(F.array().cast("array<string>")),
        F.transform("varchar_violations", lambda x: F.concat(F.lit("too_long:"), x["column_name"])),
        F.transform("cast_violations", lambda x: F.concat(F.lit("out_of_range:"), x["column_name"])),
        F.transform("required_missing", lambda x: F.concat(F.lit("missing:"), x)),
    )


def board_rows(checked: DataFrame, as_of: dt.datetime, with_batch_time: bool = False) -> DataFrame:
    """Rows that pass every check, in the leaderboard table contract."""
    ok = checked.where(~F.col("quarantined"))
    extra = ["batch_time"] if with_batch_time else []
    return ok.select(
        "batch_id", "target_table", *lb.contract_columns(F.col("r")), *as_of_columns(as_of), *extra,
    )


@dataclass
class BoardLoad:
    """Everything one leaderboard load produces; ``checked`` and ``categories`` are materialized."""

    checked: DataFrame
    categories: DataFrame
    as_of: dt.datetime

    @property
    def rows(self) -> DataFrame:
        return board_rows(self.checked, self.as_of)


def stored_in_batches(stored: DataFrame | None, batches: DataFrame) -> DataFrame | None:
    """Stored keys of the given batches only.

    Keys of other batches can never collide with this run's rows, so the
    stored history is filtered map-side against the run's batch ids (a small
    set, broadcast when counted small) before any shuffle.
    """
    if stored is None:
        return None
    ids = checked_broadcast(materialize(batches.select("batch_id").distinct()))
    return stored.join(ids, "batch_id", "left_semi")


def append_once(df: DataFrame, wh: Warehouse, layer: str, table: str, keys: list[str]) -> int:
    """Append the rows whose ``keys`` (batch_id among them) the table does not hold yet.

    NULL keys match NULL.  Running it again with the same rows adds nothing.
    """
    stored = stored_in_batches(wh.read(layer, table), df)
    if stored is not None:
        df = null_safe_join(df, stored.select(*keys), keys, "left_anti")
    return wh.append(df, layer, table)


def plan_board_load(payloads: DataFrame, meta: DataFrame, as_of: dt.datetime,
                    stored: DataFrame | None = None, admitted: DataFrame | None = None) -> BoardLoad:
    """Parse the chosen documents once, check every candidate, keep both for the writers."""
    cats = materialize(routed_categories(chosen_board_documents(payloads, meta, admitted)))
    stored = stored_in_batches(stored, cats)
    checked = materialize(with_contract_checks(with_key_reason(board_candidates(cats), stored)))
    return BoardLoad(checked=checked, categories=cats, as_of=as_of)


def finding_writes(load: BoardLoad, wh: Warehouse) -> dict[str, Callable[[], int]]:
    """The jobs that add what a load held back and rejected to the two side tables, each finding once."""
    held_back = load.checked.where("quarantined and not key_reason <=> 'already_stored'")
    quarantine = held_back.select(
        "fetch_id", "batch_id", "category", "target_table", "position", "player_id",
        quarantine_reasons(held_back).alias("reasons"), "elem_json")
    rejected = load.categories.where(F.col("reason").isNotNull()).select(
        "fetch_id", "batch_id", "category", "reason").dropDuplicates(["fetch_id", "category"])
    return {
        "board_quarantine": lambda: append_once(
            quarantine, wh, BRONZE, "board_quarantine", ["batch_id", "fetch_id", "category", "position"]),
        "board_rejected_categories": lambda: append_once(
            rejected, wh, BRONZE, "board_rejected_categories", ["batch_id", "fetch_id", "category"]),
    }


def board_part(rows: DataFrame, table: str) -> DataFrame:
    """The rows of one board table, with its own stamp names."""
    d, t = C.board_stamp_names(table)
    return (rows.where(F.col("target_table") == table).drop("target_table")
            .withColumnRenamed("created_date", d).withColumnRenamed("created_time", t))


def write_board_tables(load: BoardLoad, wh: Warehouse, partition_by: str | None = None) -> dict[str, int]:
    """Append loaded rows to the three board tables; quarantine and rejected categories aside.

    The tables are partitioned by load date, so time-bounded reads prune and
    history grows in new folders, or by the column ``partition_by``.

    Rows that an earlier run stored are neither loaded nor held back again, and
    a finding is written once however often the load runs.  The five writes
    read the same materialized frames and run as concurrent jobs.
    """
    rows = load.rows

    def write(table: str) -> int:
        part = board_part(rows, table)
        if partition_by:
            return wh.append(gathered(part, partition_by), BRONZE, table, partition_by=[partition_by])
        return wh.append(part, BRONZE, table, partition_by=[C.board_stamp_names(table)[0]])

    written = run_concurrently({t: (lambda t=t: write(t)) for t in C.BOARD_TABLES} | finding_writes(load, wh))
    return {t: written[t] for t in C.BOARD_TABLES}


def read_board_tables(wh: Warehouse) -> DataFrame:
    """The three board tables as one frame with target_table and unprefixed stamps."""
    parts = []
    for table in C.BOARD_TABLES:
        df = wh.read(BRONZE, table)
        if df is None:
            continue
        d, t = C.board_stamp_names(table)
        parts.append(df.withColumnRenamed(d, "created_date").withColumnRenamed(t, "created_time")
                     .select("batch_id", F.lit(table).alias("target_table"),
                             *[c for c, _ in C.BOARD_COLUMNS], "created_date", "created_time"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------------------
# Player stats
# ---------------------------------------------------------------------------


def mode_values(doc: Column, mode: str) -> Column:
    """Struct of one mode's contract fields from a stats document."""
    fields = []
    for path, col, kind in C.STATS_FIELDS:
        v = F.try_variant_get(doc, f"$.chess_{mode}.{path}", "variant")
        if col in C.STATS_DAILY_ONLY and mode != "daily":
            value = F.lit(None).cast("int")
        elif kind == "int":
            value = jf.whole_number_as_int(v)
        elif kind == "date_text":
            value = jf.date_text(v)
        else:
            value = jf.string_value(v)
        fields.append(value.alias(col))
    return F.struct(F.lit(C.STATS_TABLES[mode]).alias("target_table"), *fields)


STATS_VALUE_COLUMNS = [col for _, col, _ in C.STATS_FIELDS]


def chosen_stats_rows(payloads: DataFrame, meta: DataFrame, admitted: DataFrame | None = None) -> DataFrame:
    """One row per chosen stats document of an admitted batch and per mode (no ids yet).

    ``admitted`` holds the admitted choices of player stats, for callers that have them already.
    """
    admitted = pl.admitted_choices(meta, pl.PLAYER_STATS) if admitted is None else admitted
    chosen = admitted.select("fetch_id", "batch_id", F.col("entity_key").alias("entity"), "batch_time")
    docs = pl.chosen_bodies(payloads.where(F.col("kind") == pl.PLAYER_STATS), checked_broadcast(chosen))
    docs = pl.with_usable_document(docs)
    modes = F.array(*[mode_values(F.col("doc"), m) for m in C.STATS_MODES])
    per_doc = docs.select("fetch_id", "batch_id", "entity", "batch_time", modes.alias("modes"))
    # Re-landed copies share a fetch_id and are identical: keep one.
    per_doc = per_doc.dropDuplicates(["fetch_id"])
    return per_doc.select("fetch_id", "batch_id", "entity", "batch_time",
                          F.inline("modes"))


def stats_table_columns(mode: str) -> list[str]:
    return ["batch_id", "entity"] + [f"{mode}_{c}" for c in
                                     ["id"] + STATS_VALUE_COLUMNS + ["created_date", "created_time"]]


def stored_stats(wh: Warehouse | None) -> tuple[dict[str, int], DataFrame | None]:
    """Current maximum id per stats table and the stored (target_table, batch_id, entity) keys."""
    maxima: dict[str, int] = {}
    keys = []
    if wh is None:
        return maxima, None
    for mode, table in C.STATS_TABLES.items():
        df = wh.read(BRONZE, table)
        if df is None:
            continue
        maxima[table] = int(df.agg(F.max(f"{mode}_id")).first()[0] or 0)
        keys.append(df.select(F.lit(table).alias("target_table"), "batch_id", "entity"))
    if not keys:
        return maxima, None
    out = keys[0]
    for k in keys[1:]:
        out = out.unionByName(k)
    return maxima, out


def plan_stats_load(rows: DataFrame, as_of: dt.datetime, maxima: dict[str, int],
                    stored: DataFrame | None = None) -> DataFrame:
    """Stats rows not yet stored, with serial ids continuing from each table's maximum."""
    rows = materialize(rows)  # read several times below; the documents are parsed once
    if stored is not None:
        stored = stored_in_batches(stored, rows)
        # NULL-safe: a stats row whose handle is missing is still one stored key.
        rows = null_safe_join(rows, stored, ["target_table", "batch_id", "entity"], "left_anti")
    start = {t: maxima.get(t, 0) + 1 for t in C.STATS_TABLES.values()}
    with_ids = dense_ids(rows, "id", ["target_table"], ["batch_id", "entity"], start)
    return with_ids.select("target_table", "id", "batch_id", "entity", *STATS_VALUE_COLUMNS,
                           *as_of_columns(as_of))


def stats_part(loaded: DataFrame, mode: str, extra: list[str] = ()) -> DataFrame:
    """The rows of one stats table; contract columns carry the mode prefix."""
    return loaded.where(F.col("target_table") == C.STATS_TABLES[mode]).select(
        "batch_id", "entity", *extra,
        *[F.col(c).alias(f"{mode}_{c}") for c in ["id"] + STATS_VALUE_COLUMNS + ["created_date", "created_time"]])


def write_stats_tables(loaded: DataFrame, wh: Warehouse, extra: list[str] = (),
                       partition_by: str | None = None, append: Callable[..., int] | None = None) -> dict[str, int]:
    """Append to kue_<mode>, partitioned by load date or by ``partition_by``, with ``wh.append`` or ``append``."""
    append = append or wh.append

    def write(mode: str, table: str) -> int:
        part = stats_part(loaded, mode, extra)
        if partition_by:
            return append(gathered(part, partition_by), BRONZE, table, partition_by=[partition_by])
        return append(part, BRONZE, table, partition_by=[f"{mode}_created_date"])

    return run_concurrently({t: (lambda m=m, t=t: write(m, t)) for m, t in C.STATS_TABLES.items()})


def read_stats_tables(wh: Warehouse, extra: list[str] = ()) -> DataFrame:
    """The three stats tables as one frame with target_table and unprefixed names."""
    parts = []
    for mode, table in C.STATS_TABLES.items():
        df = wh.read(BRONZE, table)
        if df is None:
            continue
        parts.append(df.select(
            F.lit(table).alias("target_table"), F.col(f"{mode}_id").alias("id"), "batch_id", "entity", *extra,
            *[F.col(f"{mode}_{c}").alias(c) for c in STATS_VALUE_COLUMNS + ["created_date", "created_time"]]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------------------
# Whole run
# ---------------------------------------------------------------------------


@dataclass
class IngestReport:
    rows_written: dict[str, int] = field(default_factory=dict)
    withheld_batches: int = 0
    gate: DataFrame | None = None  # the batches of the run, admitted or not; materialized


ALL_TABLES = list(C.STATS_TABLES.values()) + C.BOARD_TABLES


def touched_batches(payloads: DataFrame, since: dt.datetime) -> DataFrame:
    """Landed rows of the batches that received any landing after ``since``.

    The filter on landed_at reaches the Parquet scan (row-group statistics skip
    old data); the whole of each touched batch is then read back, because its
    gate and document choice depend on all of its rows.
    """
    recent = payloads.where(F.col("landed_at") > ntz_literal(since)).select("batch_id").distinct()
    return payloads.join(checked_broadcast(materialize(recent)), "batch_id", "left_semi")


def bronze_ingest(payloads: DataFrame, wh: Warehouse, as_of: dt.datetime | None = None,
                  since: dt.datetime | None = None, partition_by: str | None = None) -> IngestReport:
    """One load run: gate, shape, check and append all six bronze tables.

    ``as_of`` is the load time, by default when the last of the rows landed.
    ``partition_by`` names the column that new tables are partitioned by
    instead of the load date; with ``batch_id`` a batch can be corrected alone.

    Rows whose key is already stored are skipped, so rerunning after a partial
    or complete run only adds what is missing.  With ``since``, only batches
    with landings after that time are processed (an incremental run).  Raises
    NoBatchAdmitted, before writing anything, when no batch is admitted.
    """
    if since is not None:
        payloads = touched_batches(payloads, since)
    meta = load_meta(payloads)
    as_of = as_of or default_as_of(meta)
    gate = materialize(pl.gate_batches(meta))
    counts = gate.agg(F.count_if("admitted").alias("a"), F.count_if(~F.col("admitted")).alias("w")).first()
    if not counts["a"]:
        raise NoBatchAdmitted("no load batch has both document kinds usable")
    append_once(gate.where(~F.col("admitted")), wh, BRONZE, "withheld_batches", ["batch_id"])

    report = IngestReport(withheld_batches=int(counts["w"]), gate=gate)

    def admitted(kind: str) -> DataFrame:
        return materialize(pl.admitted_choices(meta, kind, gate))  # counted, then joined with the bodies

    def load_stats() -> dict[str, int]:
        maxima, stored_keys = stored_stats(wh)
        stats = plan_stats_load(chosen_stats_rows(payloads, meta, admitted(pl.PLAYER_STATS)), as_of, maxima, stored_keys)
        return write_stats_tables(stats, wh, partition_by=partition_by)

    def load_boards() -> dict[str, int]:
        board = plan_board_load(payloads, meta, as_of, stored_board_keys(wh), admitted(pl.LEADERBOARDS))
        return write_board_tables(board, wh, partition_by)

    # The two loads share only the metadata; they run as concurrent Spark jobs.
    for written in run_concurrently({"stats": load_stats, "boards": load_boards}).values():
        report.rows_written.update(written)
    return report


def report_frame(spark, report: IngestReport) -> DataFrame:
    rows = [(t, int(report.rows_written.get(t, 0))) for t in ALL_TABLES]
    return spark.createDataFrame(rows, "table_name string, rows_written bigint")
