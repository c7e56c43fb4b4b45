"""Payment analytics on order events.

An order's events are sorted by event time, then by arrival order. Each ``create`` is matched to the next ``pay``, so
one payment may match several create events, and a payment with no preceding create event is unmatched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.functions.predicates import all_not_null
from clicktide.functions.time import HOUR_S, MINUTE_S, SHOP_ZONE, local_day
from clicktide.operators.filters import filter_events
from clicktide.operators.joins import salted_lookup_join
from clicktide.operators.patterns import with_next_match
from clicktide.operators.windows import tumbling_end_ms

PAY_WITHIN_S = 15 * MINUTE_S

_LATENCY_QUANTILES = {"p50_s": 0.5, "p90_s": 0.9, "p99_s": 0.99}


def filter_create_and_pay_events(events: DataFrame) -> DataFrame:
    """Keep create and pay events with a non-null order ID and timestamp."""
    return filter_events(
        events.filter(all_not_null("order_id", "epoch_s")),
        "event_type",
        "create",
        "pay",
    )


def payment_latencies(events: DataFrame) -> DataFrame:
    """Return create events with their ``pay`` (``epoch_s``, ``seq``, ``tx_id``) and ``wait_s``, both null if unpaid."""
    is_pay = F.col("event_type") == "pay"
    create_events = with_next_match(
        filter_create_and_pay_events(events), ["order_id"], "pay", is_pay, ["tx_id"]
    ).filter(~is_pay)
    return create_events.selectExpr(
        "seq",
        "order_id",
        "epoch_s AS create_s",
        "pay",
        "pay.epoch_s - epoch_s AS wait_s",
    )


def orders_paid(events: DataFrame, within_s: int = PAY_WITHIN_S) -> DataFrame:
    """Return create events paid in less than ``within_s`` seconds, with their payment details."""
    paid_orders = payment_latencies(events).filter(F.col("wait_s") < within_s)
    return paid_orders.selectExpr(
        "seq AS create_seq",
        "order_id",
        "create_s",
        "pay.seq AS pay_seq",
        "pay.epoch_s AS pay_s",
        "pay.tx_id",
    )


def order_pay_status(events: DataFrame, within_s: int = PAY_WITHIN_S) -> DataFrame:
    """Label each create event as ``paid`` (with the payment time and transaction ID) or ``timeout``."""
    create_events = payment_latencies(events).withColumn(
        "pay", F.when(F.col("wait_s") < within_s, F.col("pay"))
    )
    return create_events.selectExpr(
        "seq",
        "order_id",
        "create_s",
        "if(pay IS NULL, 'timeout', 'paid') AS result_state",
        "pay.epoch_s AS pay_s",
        "pay.tx_id",
    )


def payment_summary(events: DataFrame, within_s: int = PAY_WITHIN_S) -> DataFrame:
    """Summarize create events by hour: paid and timeout counts, timeout rate and mean latency of on-time payments."""
    wait_if_paid = F.when(F.col("wait_s") < within_s, F.col("wait_s"))
    create_count = F.count("*")
    paid_count = F.count(wait_if_paid)
    return (
        payment_latencies(events)
        .groupBy(tumbling_end_ms(HOUR_S, "create_s"))
        .agg(
            create_count.alias("creates"),
            paid_count.alias("paid"),
            (create_count - paid_count).alias("timeouts"),
            ((create_count - paid_count) / create_count).alias("timeout_rate"),
            F.avg(wait_if_paid).alias("mean_wait_s"),
        )
    )


def payment_latency_quantiles(
    events: DataFrame, accuracy: int = 10_000, time_zone: str = SHOP_ZONE
) -> DataFrame:
    """Estimate daily latency quantiles, including late payments. Relative rank error is at most ``1 / accuracy``."""
    latencies_by_day = (
        payment_latencies(events)
        .filter(all_not_null("wait_s"))
        .groupBy(local_day("create_s", time_zone).alias("create_day"))
    )
    quantiles = F.percentile_approx(
        "wait_s", list(_LATENCY_QUANTILES.values()), accuracy
    )
    quantile_cols = [
        quantiles[i].alias(name) for i, name in enumerate(_LATENCY_QUANTILES)
    ]
    return latencies_by_day.agg(F.count("*").alias("waits"), *quantile_cols)


def payment_exceptions(events: DataFrame, within_s: int = PAY_WITHIN_S) -> DataFrame:
    """Return one row per order and reconciliation ``issue``. A transaction is a payment's non-empty ``tx_id``."""
    order_events = filter_create_and_pay_events(events).withColumn(
        "tx", F.expr("if(event_type = 'pay', nullif(tx_id, ''), NULL)")
    )
    per_transaction = order_events.groupBy("order_id", "tx").agg(
        F.expr("min(if(event_type = 'create', epoch_s, NULL)) AS create_s"),
        F.expr("min(if(event_type = 'pay', epoch_s, NULL)) AS pay_s"),
    )
    orders = per_transaction.groupBy("order_id").agg(
        F.min("create_s").alias("create_s"),
        F.min("pay_s").alias("pay_s"),
        F.count("tx").alias("transactions"),
    )
    issue_conditions = {
        "pay_without_create": F.expr("pay_s IS NOT NULL AND create_s IS NULL"),
        "pay_before_create": F.expr("pay_s < create_s"),
        "paid_late": F.expr("pay_s - create_s") >= within_s,
        "paid_twice": F.expr("transactions > 1"),
    }
    issue_labels = F.array(
        *(F.when(condition, issue) for issue, condition in issue_conditions.items())
    )
    order_issues = orders.select(
        "order_id", F.explode(issue_labels).alias("issue")
    ).filter(all_not_null("issue"))

    payments = (
        order_events.filter(all_not_null("tx")).select("order_id", "tx").distinct()
    )
    shared_txs = (
        payments.groupBy("tx")
        .agg(F.expr("min(order_id) < max(order_id) AS shared"))
        .filter("shared")
    )
    shared_tx_orders = (
        salted_lookup_join(payments, shared_txs, ["tx"], "left_semi")
        .select("order_id")
        .distinct()
    )
    return order_issues.unionByName(
        shared_tx_orders.withColumn("issue", F.lit("shared_tx"))
    )


def order_states(
    events: DataFrame, previous_states: DataFrame | None = None
) -> DataFrame:
    """Return each order's first create, first payment, last event and event count, merged with ``previous_states``.

    ``pay_seq`` and ``last_seq`` break timestamp ties, so events can be merged in any order.
    """
    states = events.filter(all_not_null("order_id", "epoch_s")).selectExpr(
        "order_id",
        "if(event_type = 'create', epoch_s, NULL) AS create_s",
        "if(event_type = 'pay', epoch_s, NULL) AS pay_s",
        "tx_id",
        "event_type AS last_event_type",
        "epoch_s AS last_event_s",
        "1L AS events",
        "seq AS pay_seq",
        "seq AS last_seq",
    )
    states_by_order = (
        states if previous_states is None else states.unionByName(previous_states)
    ).groupBy("order_id")
    merged = states_by_order.agg(
        F.expr("min(create_s) AS create_s"),
        F.expr("min(if(pay_s IS NULL, NULL, struct(pay_s, pay_seq, tx_id))) AS pay"),
        F.expr("max(struct(last_event_s, last_seq, last_event_type)) AS last"),
        F.expr("sum(events) AS events"),
    )
    return merged.select("*", "pay.*", "last.*").select(*states.columns)
