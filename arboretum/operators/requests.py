"""Score requests and their observed outcomes.

Requests can arrive more than once (retries, re-sends); every summary here
first reduces them to one row per request_id, its earliest received copy.
The reductions are min/max/count aggregates, associative and idempotent,
so they give the same answer whatever the arrival order or batching.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arboretum.schema import FEATURES, NOMINAL

REQUEST_FIELDS = ["sent_at", "channel"] + FEATURES
_EPOCH = "1970-01-01 00:00:00"


def earliest_copy() -> Column:
    """Struct ordered by received_at whose minimum is a request's earliest copy."""
    return F.struct(F.col("received_at"), *[F.col(c) for c in REQUEST_FIELDS]).alias("first")


def request_partials(requests: DataFrame) -> DataFrame:
    """Per request_id: earliest copy, latest arrival and number of copies (combinable)."""
    return requests.groupBy("request_id").agg(
        F.min(earliest_copy()).alias("first"), F.max("received_at").alias("last_received_at"),
        F.count(F.lit(1)).alias("n_copies"))


def combine_request_partials(partials: DataFrame) -> DataFrame:
    return partials.groupBy("request_id").agg(
        F.min("first").alias("first"), F.max("last_received_at").alias("last_received_at"),
        F.sum("n_copies").alias("n_copies"))


def dedupe_summary(partials: DataFrame) -> DataFrame:
    """request_id, sent_at, channel, first_received_at, last_received_at, n_copies."""
    return partials.select("request_id", F.col("first.sent_at").alias("sent_at"),
                           F.col("first.channel").alias("channel"),
                           F.col("first.received_at").alias("first_received_at"),
                           "last_received_at", F.col("n_copies").cast("bigint").alias("n_copies"))


def unique_requests(requests: DataFrame) -> DataFrame:
    """One row per request: its earliest received copy, all request columns."""
    return request_partials(requests).select("request_id", "first.*")


def resolve_outcomes(outcomes: DataFrame, requests: DataFrame) -> DataFrame:
    """Per request with outcomes: settled income (latest observation, ties to the smaller
    income), number of outcomes, whether it was corrected, and whether the request is known."""
    micros = F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), F.col("observed_at"))
    per = outcomes.groupBy("request_id").agg(
        F.min(F.struct((-micros).alias("k"), F.col("income"))).alias("settled"),
        F.count(F.lit(1)).alias("n_outcomes"),
        (F.min("income") != F.max("income")).alias("corrected"),
        F.max("observed_at").alias("last_observed_at"))
    known = requests.select("request_id").distinct().withColumn("known_request", F.lit(True))
    return (per.join(known, "request_id", "left")
            .select("request_id", F.col("settled.income").alias("income"), "n_outcomes", "corrected",
                    "last_observed_at", F.coalesce("known_request", F.lit(False)).alias("known_request")))


def request_value_counts(requests: DataFrame) -> DataFrame:
    """(attribute, value, n) over unique requests; values trimmed, NULL and ``?`` left out."""
    from arboretum.operators.profile import nominal_counts
    return nominal_counts(unique_requests(requests), NOMINAL, clean_values=True)


def week_start(ts: Column) -> Column:
    """Midnight of the Monday of the week containing ``ts``."""
    return F.date_trunc("week", ts).cast("timestamp_ntz")


def live_error_by_week(scored: DataFrame, resolved: DataFrame) -> DataFrame:
    """Per week of sent_at: requests, scored requests, those with an outcome, and their error.

    ``scored`` has one row per request (request_id, sent_at, prediction);
    ``resolved`` is the output of :func:`resolve_outcomes`. Outcomes of unknown requests never match a
    scored request, so they drop out of the join.
    """
    outcome = resolved.select("request_id", F.col("income").alias("observed_income"))
    rows = scored.select("request_id", "sent_at", "prediction").join(outcome, "request_id", "left")
    has_pred = F.col("prediction").isNotNull()
    observed = has_pred & F.col("observed_income").isNotNull()
    return rows.groupBy(week_start(F.col("sent_at")).alias("week_start")).agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_if(has_pred).alias("n_scored"),
        F.count_if(observed).alias("n_with_outcome"),
        (F.count_if(observed & (F.col("prediction") != F.col("observed_income")))
         / F.nullif(F.count_if(observed), F.lit(0))).alias("error"))
