"""Continuous fraud alerts, fed by the new Silver rows of each payment micro-batch.

Big amounts are judged row by row. A burst can only start qualifying when a
new payment joins it, and every payment sharing a 120-second interval with a
new payment q lies within 240 seconds of q. So each micro-batch loads, from
Silver, the payments of its customers on the touched days and their
neighbours (event-day partitions are pruned), recomputes burst sizes there,
and appends alerts not raised before. A late payment thereby joins the burst
of its own time, however late it lands, and a replayed batch replaces its own
alerts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.operators.fraud import ALERT_COLUMNS, BIG_AMOUNT, BURST, burst_sizes
from paysift.sources.tables import read_stored, write_partitions
from paysift.streaming.payments import SILVER_STORE_SCHEMA

ALERT_OUTPUT = ("transaction_id", "rule", "customer_id", "merchant_id", "event_ts", "event_date", "amount", "currency")
ALERT_STORE_SCHEMA = (
    "transaction_id string, rule string, customer_id string, merchant_id string, event_ts timestamp, "
    "event_date date, amount decimal(12,2), currency string, _batch int"
)


class FraudUpkeep:
    def __init__(self, alerts: str, min_amount=2000, seconds: int = 120, min_count: int = 10):
        self.alerts = alerts
        self.min_amount = min_amount
        self.seconds = seconds
        self.min_count = min_count

    def __call__(self, new: DataFrame, batch_id: int, silver: str) -> None:
        spark = new.sparkSession
        days = sorted(r["event_date"] for r in new.select("event_date").distinct().collect())
        if not days:
            return
        around = sorted({d + dt.timedelta(days=k) for d in days for k in (-1, 0, 1)})
        customers = new.select("customer_id").distinct()
        context = (
            read_stored(spark, silver, SILVER_STORE_SCHEMA)
            .filter(F.col("event_date").isin(around))
            .join(customers, on="customer_id", how="left_semi")
        )
        sized = burst_sizes(context, self.seconds)
        bursts = sized.filter(F.col("burst_size") >= self.min_count).withColumn("rule", F.lit(BURST))
        big = new.filter(F.col("amount") >= F.lit(self.min_amount)).withColumn("rule", F.lit(BIG_AMOUNT))
        raised = bursts.select(*ALERT_COLUMNS).unionByName(big.select(*ALERT_COLUMNS))
        before = read_stored(spark, self.alerts, ALERT_STORE_SCHEMA)
        before = before.filter(F.col("_batch") != batch_id).select("transaction_id", "rule")
        raised = raised.join(before, on=["transaction_id", "rule"], how="left_anti")
        out = raised.withColumn("event_date", F.to_date("event_ts")).select(*ALERT_OUTPUT)
        write_partitions(out.withColumn("_batch", F.lit(batch_id)), self.alerts, ["_batch"])


def read_alerts(spark, alerts: str) -> DataFrame:
    return read_stored(spark, alerts, ALERT_STORE_SCHEMA).select(*ALERT_OUTPUT)
