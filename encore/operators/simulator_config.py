"""Settings with which a simulator of users behaves like recorded traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.operators import ordered, sessions
from encore.operators.totals import with_shares
from encore.session import cut_lineage

STATE = sessions.STATE
#: Rows that agree in session order are told apart by the rest of their state first.
ORDER = ["t", "itemInSession", "page", "status", "level", "auth", "partition", "offset"]
SETTING = ["setting", *STATE, *(f"to_{c}" for c in STATE), "value"]


def simulator_settings(page_views: DataFrame) -> DataFrame:
    """One row per setting; columns that a setting doesn't use are NULL.

    ``alpha`` is the mean time between a user's events and ``beta`` between their
    sessions, in seconds.  ``transition`` is the chance that a state is followed by
    another; what is missing to 1 is the chance that the session ends.  ``new-session``
    and ``new-user`` are the shares of the states in which sessions, and users' first
    sessions, begin.
    """
    rows = cut_lineage(sessions.session_rows(page_views).select("sessionId", "userId", *ORDER))
    linked = cut_lineage(ordered.with_neighbors(rows, ["sessionId"], ORDER, ordered.hour_bucket("t"), carry=STATE))

    def setting(name: str, table: DataFrame) -> DataFrame:
        kinds = {c: rows.schema[c.removeprefix("to_")].dataType for c in SETTING[1:-1]}
        unused = [F.lit(None).cast(kinds[c]).alias(c) for c in kinds if c not in table.columns]
        return table.select(F.lit(name).alias("setting"), *table.columns, *unused).select(SETTING)

    gaps = {"alpha": sessions.event_gaps(rows), "beta": sessions.session_gaps(sessions.session_summary(rows))}
    means = [setting(name, table.agg(F.avg("mean_gap").alias("value"))) for name, table in gaps.items()]

    states = linked.groupBy(*STATE).agg(F.count("*").alias("all"))
    pairs = linked.where("has_next").groupBy(*STATE, *[F.col(f"next_{c}").alias(f"to_{c}") for c in STATE]).agg(F.count("*").alias("n"))
    both = pairs.join(states.withColumnsRenamed({c: f"_{c}" for c in STATE}), [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in STATE])
    moves = both.select(*STATE, *[f"to_{c}" for c in STATE], (F.col("n") / F.col("all")).alias("value"))

    starts = linked.where(~F.col("has_prev"))
    users = linked.groupBy("sessionId").agg(F.min("userId").alias("_user")).where("_user is not null")
    first = starts.join(users, "sessionId").groupBy("_user").agg(F.min_by(F.struct(*STATE), F.struct("t", "sessionId")).alias("state")).select("state.*")
    shares = [setting(name, with_shares(table.groupBy(*STATE).agg(F.count("*").alias("n")), "n").select(*STATE, F.col("share").alias("value")))
              for name, table in (("new-session", starts), ("new-user", first))]
    out = setting("transition", moves)
    for part in means + shares:
        out = out.unionByName(part)
    return out


def write_config(settings: DataFrame, path: str) -> None:
    """Write the settings as one JSON object, which lists the entries of each setting.

    There is one entry per pair of states at most, however much traffic there was.
    """
    entries = settings.groupBy("setting").agg(F.sort_array(F.collect_list(F.struct(*SETTING[1:]))).alias("entries"))
    config = entries.agg(F.map_from_entries(F.sort_array(F.collect_list(F.struct("setting", "entries")))).alias("config"))
    config.select(F.to_json("config").alias("value")).coalesce(1).write.mode("overwrite").text(path)
