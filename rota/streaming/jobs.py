"""Structured Streaming forms of the incremental jobs.

Each ``start_*`` function starts a query over a file stream and returns it;
each ``*_result`` function reads the final table from the query's output
folder. The batch operators define what the streams converge to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rota.operators import items as items_ops
from rota.operators import logins as login_ops
from rota.operators import replay as replay_ops
from rota.operators import requests as request_ops
from rota.operators import sessions as session_ops
from rota.sources.schemas import SCHEMAS
from rota.streaming import common as S

# --------------------------------------------------------------------------- task state

ITEM_STATE_SINK = "id bigint, account_id bigint, op string, day date, last struct<seq:bigint,due_date:date>"


def start_item_state(spark: SparkSession, source: str, out: str, checkpoint: str,
                     max_files: int | None = None, available_now: bool = True):
    """Keep, per task key, what the replay needs: deletes, the latest reschedule, and the latest
    complete of each day.

    That state is everything :func:`rota.operators.items.command_effects` reads,
    so the stream never joins the task table per trigger; the result joins it
    once. State rows hold seqs and dates only: no labels, which would change at
    midnight without any event. The aggregate is idempotent and order-free, so
    late and repeated commands need no watermark.
    """
    cmds = items_ops.valid_commands(S.read_feed(spark, source, "item_commands", max_files))
    day = F.when(F.col("op") == "complete", F.to_date("ts"))
    state = (cmds.groupBy("id", "account_id", "op", day.alias("day"))
             .agg(F.max(F.struct("seq", "due_date")).alias("last")))
    return S.start(state, "update", S.epoch_writer(out), checkpoint, available_now)


def item_state_result(spark: SparkSession, out: str, items: DataFrame) -> DataFrame:
    """Each task row named by a valid command, with its deleted flag and replayed due day."""
    state = (S.read_epochs(spark, out, ITEM_STATE_SINK)
             .groupBy("id", "account_id", "op", "day").agg(F.max("last").alias("last")))
    commands = state.select(F.col("last.seq").alias("seq"), F.col("day").cast("timestamp_ntz").alias("ts"),
                            "id", "account_id", "op", F.col("last.due_date").alias("due_date"))
    eff = items_ops.command_effects(items_ops.distinct_rows(items), commands).filter("matched")
    return eff.select("id", "account_id", "cooldown_days", "deleted",
                      F.when(~F.col("deleted"), F.coalesce("new_due", "due")).alias("due"))


# --------------------------------------------------------------------------- task creation

CREATE_SINK = ("seq bigint, outcome string, id bigint, account_id bigint, description string, "
               "cooldown_days int, due date")


def start_item_creates(spark: SparkSession, source: str, accounts: DataFrame, items: DataFrame,
                       out: str, checkpoint: str, max_files: int | None = None,
                       available_now: bool = True):
    """Accept create commands per micro-batch with ids above every id used before.

    Seqs already seen in an earlier batch are dropped by streaming
    deduplication. A batch's first id follows the highest id of the stored
    table and of all earlier batches, read from the output, so a replayed
    batch reassigns the same ids.
    """
    creates = S.read_feed(spark, source, "item_creates", max_files).dropDuplicates(["seq"])
    stored_max = items.agg(F.max("id")).first()[0] or 0
    by_id = S.pinned(accounts.select("id", "created_at"), "id")

    def write(batch: DataFrame, epoch_id: int) -> None:
        last = max(stored_max, S.last_id_before(spark, out, epoch_id) or 0)
        result = items_ops.create_items(items, by_id, batch, F.lit(last))
        result.write.mode("overwrite").parquet(f"{out}/outcomes/epoch={epoch_id}")
        written = spark.read.parquet(f"{out}/outcomes/epoch={epoch_id}")
        (written.filter(F.col("outcome") == "ok").select(*items_ops.ITEM_COLUMNS)
         .write.mode("overwrite").parquet(f"{out}/tasks/epoch={epoch_id}"))
        S.record_last_id(spark, out, epoch_id, written.agg(F.max("id")).first()[0] or last)

    return S.start(creates, "append", S.evaluated_once(write), checkpoint, available_now, (by_id,))


def item_creates_result(spark: SparkSession, out: str) -> DataFrame:
    return S.read_epochs(spark, f"{out}/outcomes", CREATE_SINK).drop("epoch")


# --------------------------------------------------------------------------- passwords

PASSWORD_SINK = "account_id bigint, winner struct<seq:bigint,new_password_hash:string>"


def start_password_changes(spark: SparkSession, source: str, out: str, checkpoint: str,
                           max_files: int | None = None, available_now: bool = True):
    """Keep, per account, the accepted change with the highest seq (an upsert by account).

    Each micro-batch writes the accounts whose winning change moved; the login
    table is the snapshot with those hashes applied (:func:`password_changes_result`).

    A change is accepted when confirmed, verified and within the hash limit;
    whether the account has a login is settled when the result is joined to
    the login table, so no trigger reads that table.
    """
    changes = S.read_feed(spark, source, "password_changes", max_files)
    ok = changes.filter(F.col("confirm_ok") & F.col("password_ok")
                        & (F.length("new_password_hash") <= login_ops.HASH_LIMIT))
    winners = ok.groupBy("account_id").agg(F.max(F.struct("seq", "new_password_hash")).alias("winner"))
    return S.start(winners, "update", S.epoch_writer(out), checkpoint, available_now)


def password_changes_result(spark: SparkSession, out: str, logins: DataFrame) -> DataFrame:
    winners = (S.read_epochs(spark, out, PASSWORD_SINK).groupBy("account_id")
               .agg(F.max("winner").alias("w")))
    return (logins.select(*login_ops.LOGIN_COLUMNS).dropDuplicates().join(winners, "account_id", "left")
            .select("account_id", "email",
                    F.coalesce(F.col("w.new_password_hash"), F.col("password_hash")).alias("password_hash")))


# --------------------------------------------------------------------------- logouts

LOGOUT_SINK = "seq bigint, outcome string, session_id bigint, account_id bigint"


def start_logouts(spark: SparkSession, source: str, sessions: DataFrame, out: str, checkpoint: str,
                  max_files: int | None = None, available_now: bool = True):
    """Resolve each batch's logouts against the starting session snapshot; record what closes.

    Each micro-batch appends the session ids it closes (with every logout's
    outcome) to a delete log; the current session table is the snapshot minus
    that log (:func:`logouts_result`), so no trigger rewrites the table.
    """
    log = S.read_feed(spark, source, "request_log", max_files)
    by_token = S.pinned(sessions, "session_token")

    def write(batch: DataFrame, epoch_id: int) -> None:
        _, outcomes = session_ops.close_sessions(by_token, request_ops.logout_requests(batch))
        outcomes.write.mode("overwrite").parquet(f"{out}/epoch={epoch_id}")

    return S.start(log, "append", S.evaluated_once(write), checkpoint, available_now, (by_token,))


def logouts_result(spark: SparkSession, out: str, sessions: DataFrame) -> DataFrame:
    closed = (S.read_epochs(spark, out, LOGOUT_SINK).filter(F.col("outcome") == "ok")
              .select(F.col("session_id").alias("id")).distinct())
    return sessions.join(closed, "id", "left_anti").select(*session_ops.SESSION_COLUMNS)


# --------------------------------------------------------------------------- request outcomes

OUTCOME_SINK = "seq bigint, op string, authenticated boolean, account_id bigint, outcome string"


def start_request_outcomes(spark: SparkSession, source: str, sessions: DataFrame, out: str,
                           checkpoint: str, max_files: int | None = None, available_now: bool = True):
    """Label arriving requests against the session snapshot and append them to the output.

    No state is kept per request: a request delivered again in a later batch is
    labelled again, and :func:`request_outcomes_result` reads its first label.
    """
    log = S.read_feed(spark, source, "request_log", max_files)
    by_token = S.pinned(sessions, "session_token")
    write = S.epoch_writer(out, lambda batch: request_ops.authorize(batch, by_token).select(
        "seq", "op", "authenticated", "account_id", "outcome"))
    return S.start(log, "append", write, checkpoint, available_now, (by_token,))


def request_outcomes_result(spark: SparkSession, out: str) -> DataFrame:
    """One row per request, however often it was delivered."""
    labels = S.read_epochs(spark, out, OUTCOME_SINK)
    first = F.min_by(F.struct("op", "authenticated", "account_id", "outcome"), "epoch").alias("first")
    return labels.groupBy("seq").agg(first).select("seq", "first.*")


# --------------------------------------------------------------------------- visits

def start_visits(spark: SparkSession, source: str, out: str, checkpoint: str, max_files: int | None = None,
                 available_now: bool = True):
    """Decode arriving requests once and keep what the replay reads of them.

    A session opened in one batch serves requests of later ones, and files may
    hold requests in any order. So batches only add to the decoded log, without
    state, and :func:`visits_result` judges it by ``seq``.
    """
    log = replay_ops.decoded_log(S.read_feed(spark, source, "replay_log", max_files))
    return S.start(log, "append", S.epoch_writer(out), checkpoint, available_now)


def visits_result(spark: SparkSession, out: str, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per session opened so far; see :func:`rota.operators.replay.visits`."""
    empty = replay_ops.decoded_log(spark.createDataFrame([], SCHEMAS["replay_log"]))
    schema = ", ".join(f"{name} {kind}" for name, kind in empty.dtypes)
    return replay_ops.visits(tables, S.read_epochs(spark, out, schema).drop("epoch"))


# --------------------------------------------------------------------------- login sessions

SESSION_SINK = ("id bigint, seq bigint, account_id bigint, session_token string, "
                "created_at timestamp_ntz, expires_at timestamp_ntz, csrf_token string")


def start_login_sessions(spark: SparkSession, source: str, logins: DataFrame, sessions: DataFrame,
                         out: str, checkpoint: str, max_files: int | None = None,
                         available_now: bool = True):
    """Classify arriving login attempts and append a session for each success."""
    attempts = S.read_feed(spark, source, "login_attempts", max_files).dropDuplicates(["seq"])
    stored_max = sessions.agg(F.max("id")).first()[0] or 0
    by_email = S.pinned(logins, "email")

    def write(batch: DataFrame, epoch_id: int) -> None:
        last = max(stored_max, S.last_id_before(spark, out, epoch_id) or 0)
        judged = login_ops.login_outcomes(batch, by_email).filter(F.col("outcome") == "ok")
        rows, _ = session_ops.open_sessions(sessions, judged, F.lit(last))
        rows.write.mode("overwrite").parquet(f"{out}/epoch={epoch_id}")
        written = spark.read.parquet(f"{out}/epoch={epoch_id}")
        S.record_last_id(spark, out, epoch_id, written.agg(F.max("id")).first()[0] or last)

    return S.start(attempts, "append", S.evaluated_once(write), checkpoint, available_now, (by_email,))


def login_sessions_result(spark: SparkSession, out: str) -> DataFrame:
    return S.read_epochs(spark, out, SESSION_SINK).drop("epoch")


# --------------------------------------------------------------------------- failed-login alerts

ALERT_SINK = "email string, window_start timestamp_ntz, window_end timestamp_ntz, failures bigint"


_EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"


def _instant(clock: Column) -> Column:
    """The instant at which a clock on UTC shows ``clock``."""
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", F.expr(_EPOCH), clock))


def _clock(instant: Column) -> Column:
    """What a clock on UTC shows at ``instant``, a whole minute."""
    return F.timestamp_add("MINUTE", F.floor(F.unix_seconds(instant) / 60).cast("int"), F.expr(_EPOCH))


def _alerts(windows: DataFrame, known: DataFrame, threshold: int) -> DataFrame:
    """Windows with enough failures: every attempt on an unknown email is one, on a known email those with a wrong password."""
    failures = F.when(F.col("_known"), F.col("wrong")).otherwise(F.col("attempts"))
    return (windows.filter(F.col("attempts") >= threshold).join(known, "email", "left")
            .select("email", "window_start", "window_end", F.coalesce(failures, F.lit(0)).alias("failures"))
            .filter(F.col("failures") >= threshold))


def _known_emails(logins: DataFrame) -> DataFrame:
    return logins.select("email").distinct().withColumn("_known", F.lit(True))


def start_failed_login_windows(spark: SparkSession, source: str, logins: DataFrame, out: str,
                               checkpoint: str, lateness: str = "3 days", threshold: int = 5,
                               max_files: int | None = None, available_now: bool = True):
    """Count failed logins per typed email in tumbling ten-minute windows of event time.

    Attempts are counted before emails are looked up, so an email under attack
    sends one row per task and window through the shuffle. Windows are emitted
    once the watermark (latest event time minus ``lateness``) has passed them,
    so each alert is written once and is final. Event times are wall-clock and
    read as UTC, whatever the session's time zone.
    """
    attempts = S.read_feed(spark, source, "login_attempts", max_files)
    known = S.pinned(_known_emails(logins), "email")
    counts = (attempts.withColumn("_t", _instant(F.col("ts"))).withWatermark("_t", lateness)
              .groupBy("email", F.window("_t", "10 minutes").alias("w"))
              .agg(F.count(F.lit(1)).alias("attempts"), F.sum(F.when(~F.col("password_ok"), 1).otherwise(0)).alias("wrong"))
              .select("email", _clock(F.col("w.start")).alias("window_start"),
                      _clock(F.col("w.end")).alias("window_end"), "attempts", "wrong"))
    write = S.epoch_writer(out, lambda closed: _alerts(closed, known, threshold))
    return S.start(counts, "append", write, checkpoint, available_now, (known,))


def failed_login_windows_result(spark: SparkSession, out: str, checkpoint: str, logins: DataFrame,
                                threshold: int = 5) -> DataFrame:
    """Emitted alerts plus those of windows still open in state once the input has ended."""
    emitted = S.read_epochs(spark, out, ALERT_SINK).drop("epoch")
    state = spark.read.format("statestore").load(checkpoint).select(
        "key", F.col("value").cast("struct<attempts:bigint,wrong:bigint>").alias("value"))
    windows = state.select(
        F.col("key.email").alias("email"), _clock(F.col("key.window.start")).alias("window_start"),
        _clock(F.col("key.window.end")).alias("window_end"), "value.attempts", "value.wrong")
    still_open = _alerts(windows, _known_emails(logins), threshold)
    return emitted.unionByName(still_open.join(emitted.select("email", "window_start"),
                                               ["email", "window_start"], "left_anti"))
