"""Upsert customers, treating a duplicate sign-up as an update instead of rejecting it."""

from __future__ import annotations

from pyspark.sql import functions as F

from motorpool.admission.batch import Batch, AdmissionResult
from motorpool.admission.screening import join_lookup, validate_values
from motorpool.operators.joins import union_by_name
from motorpool.schema import CUSTOMERS
from motorpool.scratch import materialize
from motorpool.sources import Tables


def decide_customer_upserts(batch: Batch, tables: Tables) -> AdmissionResult:
    """Upsert the valid request with the highest ``seq`` for each email.

    Its ``outcome`` is ``inserted`` or ``updated``; other valid requests are ``superseded``. The
    journal is included, so a late-arriving request cannot overwrite a newer one.
    """
    requests = validate_values(batch.rows("customers"), CUSTOMERS, batch.policy.today)
    prior_requests = tables.journal.where("kind = 'customers'").select(
        "seq", "email", "reason"
    )
    all_requests = union_by_name([requests, prior_requests])
    latest = (
        all_requests.where("reason IS NULL")
        .groupBy("email")
        .agg(F.max("seq").alias("seq"))
    )
    latest = join_lookup(
        latest, tables.customers.select("email"), CUSTOMERS.key, "stored"
    )
    actions = latest.selectExpr(
        "seq", "IF(stored_email IS NULL, 'inserted', 'updated') AS action"
    )
    outcome = F.expr("IF(reason IS NULL, coalesce(action, 'superseded'), NULL)")
    verdicts = materialize(
        requests.join(actions, "seq", "left").withColumn("outcome", outcome)
    )

    upserts = verdicts.where("action IS NOT NULL")
    existing = tables.customers.join(
        upserts.selectExpr("email", "seq AS until"), "email", "left"
    )
    history = union_by_name(
        [existing, upserts.selectExpr(*CUSTOMERS.columns, "seq AS since")]
    )
    return AdmissionResult(
        verdicts.select("seq", "reason", "outcome"), histories={"customers": history}
    )
