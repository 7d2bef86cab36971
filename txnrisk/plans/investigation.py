"""Jobs for investigators: who is close to fraud, and which simple rules single it out."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.hashing import is_train
from txnrisk.plans.common import current_txns
from txnrisk.plans.features import usable_rows
from txnrisk.sources import sinks
from txnrisk.sources.tables import read_txn_merchants

#: Largest change of a risk in the last sweep.  The error left is then below a third of it.
SETTLED = 1e-7

RULE_COLUMNS = {
    "hour_of_day": "int", "day_of_week": "int", "amount_band": "int", "merchant_category": "string", "location": "string", "device_type": "string",
}
LONGEST_RULE = 3


def _stored(df: DataFrame, name: str) -> DataFrame:
    spark = df.sparkSession
    return spark.read.parquet(sinks.write_parquet_version(df, spark, "investigation", name))


# ---------------------------------------------------------------- payment network
def network_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per card holder and merchant: half its own fraud lift, and half the mean risk of those it deals with.

    Risks are found by sweeps over the network, each of which leaves a quarter of the error.
    Their joins merge: copies of the parties for every sweep would all pass through Spark's driver.
    """
    merchants = read_txn_merchants(spark, data_dir).where("merchant_id is not null").dropDuplicates(["transaction_id"])
    paid = current_txns(spark, data_dir, ["user_id", "is_fraud"]).where("user_id is not null and is_fraud in (0, 1)").join(merchants, "transaction_id")
    links = _stored(
        paid.groupBy(F.col("user_id").alias("holder"), F.col("merchant_id").alias("merchant")).agg(F.count(F.lit(1)).alias("n"), F.sum("is_fraud").alias("frauds")),
        "payment_links",
    )
    payments, frauds = links.agg(F.sum("n"), F.sum("frauds")).first()
    rate = frauds / payments if frauds else 1.0

    def parties(kind: str) -> DataFrame:
        totals = links.groupBy(kind).agg(F.sum("n").alias("payments"), F.sum("frauds").alias("frauds"))
        return _stored(totals.withColumn("lift", F.col("frauds") / F.col("payments") / F.lit(rate)), f"{kind}s")

    known = {kind: parties(kind) for kind in ("holder", "merchant")}

    def sweep(kind: str, others: DataFrame, other: str) -> DataFrame:
        near = links.join(others.select(other, "risk").hint("merge"), other).groupBy(kind).agg(F.sum(F.col("n") * F.col("risk")).alias("_near"))
        return known[kind].join(near.hint("merge"), kind).withColumn("risk", 0.5 * F.col("lift") + 0.5 * F.col("_near") / F.col("payments")).drop("_near")

    merchant = known["merchant"].withColumn("risk", F.col("lift"))
    while frauds:
        holder = _stored(sweep("holder", merchant, "merchant"), "holder_risk")
        new = _stored(sweep("merchant", holder, "holder"), "merchant_risk")
        change = new.join(merchant.select("merchant", F.col("risk").alias("_old")).hint("merge"), "merchant").agg(F.max(F.abs(F.col("risk") - F.col("_old")))).first()[0]
        merchant = new
        if change < SETTLED:
            break
    else:
        return spark.createDataFrame([], "kind string, id long, payments long, frauds long, lift double, risk double")
    columns = ["payments", "frauds", "lift", "risk"]
    found = [df.select(F.lit(kind).alias("kind"), F.col(kind).alias("id"), *columns) for kind, df in (("holder", holder), ("merchant", merchant))]
    return found[0].unionByName(found[1])


# ---------------------------------------------------------------- rules
def _rule(columns: tuple[str, ...]) -> Column:
    """The values of some columns as a rule; the others are null."""
    return F.struct(*[(F.col(c) if c in columns else F.lit(None)).cast(kind).alias(c) for c, kind in RULE_COLUMNS.items()])


def mine_fraud_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules of one to three column values with at least twice the fraud rate, found on the training side and counted on the test side.

    A rule has at least 1 % of all frauds, so there are at most 100 for each choice of columns.
    """
    rows = usable_rows(spark, data_dir).withColumn("amount_band", F.floor("amount_log").cast("int")).withColumn("_train", is_train("transaction_id"))
    fraud, train = F.col("is_fraud") == 1, F.col("_train")
    counts = {"transactions": train, "frauds": train & fraud, "test_transactions": ~train, "test_frauds": ~train & fraud}
    cells = _stored(rows.groupBy(*RULE_COLUMNS).agg(*[F.count_if(of).alias(name) for name, of in counts.items()]), "rule_cells")
    everything, frauds = cells.agg(F.sum("transactions"), F.sum("frauds")).first()
    choices = [c for n in range(1, LONGEST_RULE + 1) for c in combinations(RULE_COLUMNS, n)]
    filled = [F.when(F.greatest(*[F.col(c).isNull() for c in columns], F.lit(False)), None).otherwise(_rule(columns)) for columns in choices]
    rules = cells.select(F.explode(F.array_compact(F.array(*filled))).alias("rule"), *counts).groupBy("rule").agg(*[F.sum(c).alias(c) for c in counts])
    frequent = _stored(rules.where((F.col("frauds") > 0) & (F.col("frauds") * 100 >= F.lit(frauds or 0))), "frequent_rules").select("rule.*", *counts)

    # A shorter rule has at least as many frauds, so it is among the frequent ones too.
    key = F.to_json(F.struct(*RULE_COLUMNS))
    used = F.array_compact(F.array(*[F.when(F.col(c).isNotNull(), F.lit(c)) for c in RULE_COLUMNS]))
    shorter = [
        F.when(F.forall(F.array(*[F.lit(c) for c in columns]), lambda c: F.array_contains("_used", c)) & (F.size("_used") > len(columns)), F.to_json(_rule(columns)))
        for columns in choices if len(columns) < LONGEST_RULE
    ]
    named = frequent.withColumn("_key", key).withColumn("_used", used)
    parts = named.select("_key", "transactions", "frauds", F.explode(F.array_compact(F.array(*shorter))).alias("_part"))
    of_part = named.select(F.col("_key").alias("_part"), F.col("transactions").alias("_n"), F.col("frauds").alias("_k"))
    no_better = parts.join(of_part, "_part").where(F.col("frauds") * F.col("_n") <= F.col("_k") * F.col("transactions")).select("_key").distinct()
    strong = named.where(F.col("frauds") * F.lit(everything or 0) >= 2 * F.lit(frauds or 0) * F.col("transactions")).join(no_better, "_key", "left_anti")
    lift = F.col("frauds") / F.col("transactions") / F.lit((frauds or 1) / (everything or 1))
    return strong.select(*RULE_COLUMNS, "transactions", "frauds", lift.alias("lift"), "test_transactions", "test_frauds")
