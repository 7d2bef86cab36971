"""Feature-table, split, fold and rebalancing jobs.

Input rows are the usable current transactions: valid time, amount not
null and above -1, label 0 or 1.  Splits and folds hash the transaction id
(first 32 bits of md5 of ``salt:id``), so they are repeatable and keep all
copies of a transaction together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.hashing import fold_of, is_train
from txnrisk.operators import features as fx
from txnrisk.operators import sampling
from txnrisk.operators.versions import current_versions
from txnrisk.plans.quality import CURRENT_CTE, EVENT_TIME_SQL
from txnrisk.sources import sinks
from txnrisk.sources.tables import read_card_txns

RATIO = 0.3

# ---------------------------------------------------------------- reference SQL
_HASH = "CAST(('0x' || substr(md5({salt} || ':' || CAST({key} AS VARCHAR)), 1, 8)) AS BIGINT)"


def _hash_sql(salt: str, key: str = "transaction_id") -> str:
    return _HASH.format(salt=f"'{salt}'", key=key)


_KEPT = f"""{CURRENT_CTE},
t AS (SELECT *, {EVENT_TIME_SQL} AS event_time FROM cur),
kept AS (SELECT transaction_id, event_time, amount,
           nullif(lower(trim(merchant_category)), '') AS merchant_category,
           nullif(lower(trim(location)), '') AS location,
           nullif(lower(trim(device_type)), '') AS device_type, is_fraud
         FROM t WHERE event_time IS NOT NULL AND amount IS NOT NULL AND amount > -1 AND is_fraud IN (0, 1))"""

CATEGORY_INDEX_FIT_SQL = f"""WITH {_KEPT},
u AS (SELECT 'merchant_category' AS column_name, merchant_category AS value FROM kept
      UNION ALL SELECT 'location', location FROM kept UNION ALL SELECT 'device_type', device_type FROM kept),
c AS (SELECT column_name, value, count(*)::BIGINT AS row_count FROM u GROUP BY ALL)
SELECT column_name, value, row_count,
  (row_number() OVER (PARTITION BY column_name ORDER BY row_count DESC, value ASC) - 1)::DOUBLE AS index
FROM c WHERE value IS NOT NULL
UNION ALL
SELECT column_name, NULL, coalesce(sum(row_count) FILTER (WHERE value IS NULL), 0)::BIGINT,
  (count(*) FILTER (WHERE value IS NOT NULL))::DOUBLE
FROM c GROUP BY column_name"""

_INDEXED = f"""WITH {_KEPT},
u AS (SELECT 'merchant_category' AS column_name, merchant_category AS value FROM kept
      UNION ALL SELECT 'location', location FROM kept UNION ALL SELECT 'device_type', device_type FROM kept),
c AS (SELECT column_name, value, count(*) AS row_count FROM u WHERE value IS NOT NULL GROUP BY ALL),
m AS (SELECT column_name, value,
        (row_number() OVER (PARTITION BY column_name ORDER BY row_count DESC, value ASC) - 1)::DOUBLE AS idx FROM c),
k AS (SELECT column_name, count(*)::DOUBLE AS k FROM c GROUP BY column_name),
feat AS (SELECT kept.transaction_id, hour(event_time)::INT AS hour_of_day, (dayofweek(event_time) + 1)::INT AS day_of_week,
  ln(1 + amount) AS amount_log,
  coalesce(m1.idx, (SELECT k FROM k WHERE column_name = 'merchant_category')) AS merchant_category_index,
  coalesce(m2.idx, (SELECT k FROM k WHERE column_name = 'location')) AS location_index,
  coalesce(m3.idx, (SELECT k FROM k WHERE column_name = 'device_type')) AS device_type_index, is_fraud
FROM kept
LEFT JOIN m m1 ON m1.column_name = 'merchant_category' AND m1.value = kept.merchant_category
LEFT JOIN m m2 ON m2.column_name = 'location' AND m2.value = kept.location
LEFT JOIN m m3 ON m3.column_name = 'device_type' AND m3.value = kept.device_type)"""

BUILD_FEATURE_TABLE_SQL = f"""{_INDEXED}
SELECT transaction_id, hour_of_day, day_of_week, amount_log, merchant_category_index,
  location_index, device_type_index, is_fraud FROM feat"""

FEATURE_SUMMARY_STATS_SQL = f"""{_INDEXED},
uf AS (SELECT 'hour_of_day' AS feature, hour_of_day::DOUBLE AS v FROM feat
      UNION ALL SELECT 'day_of_week', day_of_week::DOUBLE FROM feat
      UNION ALL SELECT 'amount_log', amount_log FROM feat
      UNION ALL SELECT 'merchant_category_index', merchant_category_index FROM feat
      UNION ALL SELECT 'location_index', location_index FROM feat
      UNION ALL SELECT 'device_type_index', device_type_index FROM feat)
SELECT feature, count(*)::BIGINT AS rows, min(v) AS min_value, max(v) AS max_value, avg(v) AS mean_value,
  count(DISTINCT v)::BIGINT AS distinct_values
FROM uf GROUP BY feature"""

TRAIN_TEST_SPLIT_SQL = f"""WITH {_KEPT}
SELECT transaction_id, CASE WHEN {_hash_sql('split42')} % 100 < 80 THEN 'train' ELSE 'test' END AS split, is_fraud
FROM kept"""

CV_FOLD_ASSIGNMENT_SQL = f"""WITH {_KEPT}
SELECT transaction_id, ({_hash_sql('fold42')} % 3)::INT AS fold, is_fraud
FROM kept WHERE {_hash_sql('split42')} % 100 < 80"""

SPLIT_CLASS_BALANCE_SQL = f"""WITH {_KEPT},
p AS (SELECT CASE WHEN {_hash_sql('split42')} % 100 < 80 THEN 'train' ELSE 'test' END AS split,
        CASE WHEN {_hash_sql('split42')} % 100 < 80 THEN ({_hash_sql('fold42')} % 3)::INT END AS fold, is_fraud FROM kept),
parts AS (SELECT 'test' AS split, NULL::INT AS fold UNION ALL SELECT 'train', 0 UNION ALL SELECT 'train', 1
          UNION ALL SELECT 'train', 2),
g AS (SELECT parts.split, parts.fold, count(p.is_fraud)::BIGINT AS rows,
        count(*) FILTER (WHERE p.is_fraud = 1)::BIGINT AS frauds
      FROM parts LEFT JOIN p ON p.split = parts.split AND p.fold IS NOT DISTINCT FROM parts.fold GROUP BY ALL)
SELECT split, fold, rows, frauds, CASE WHEN rows > 0 THEN frauds::DOUBLE / rows END AS fraud_share FROM g"""

CLASS_WEIGHTS_SQL = f"""WITH {_KEPT},
tr AS (SELECT * FROM kept WHERE {_hash_sql('split42')} % 100 < 80),
c AS (SELECT is_fraud, count(*) AS n_c FROM tr GROUP BY is_fraud)
SELECT is_fraud, n_c::BIGINT AS rows, (SELECT count(*) FROM tr)::DOUBLE / (2 * n_c) AS weight FROM c"""

OVERSAMPLE_PLAN_SQL = f"""WITH {_KEPT},
c AS (SELECT count(*) FILTER (WHERE is_fraud = 0)::BIGINT AS n0, count(*) FILTER (WHERE is_fraud = 1)::BIGINT AS n1
      FROM kept),
d AS (SELECT n0, n1, trunc(0.3::DOUBLE * (n0 + n1) / (1 - 0.3::DOUBLE))::BIGINT AS target FROM c)
SELECT n0, n1, target, greatest(1, target // n1)::BIGINT AS copies,
  (CASE WHEN target > n1 THEN target % n1 ELSE 0 END)::BIGINT AS remainder,
  greatest(target, n1)::BIGINT AS positives_out, greatest(target, n1)::DOUBLE / (n0 + greatest(target, n1)) AS fraud_share_out
FROM d"""


def _oversample_sql(rows_cte: str) -> str:
    return f"""c AS (SELECT count(*) FILTER (WHERE is_fraud = 0) AS n0, count(*) FILTER (WHERE is_fraud = 1) AS n1
      FROM {rows_cte}),
d AS (SELECT n0, n1, trunc(0.3::DOUBLE * (n0 + n1) / (1 - 0.3::DOUBLE))::BIGINT AS target FROM c),
pl AS (SELECT n1, target, greatest(1, target // n1) AS copies, CASE WHEN target > n1 THEN target % n1 ELSE 0 END AS rem FROM d),
pos AS (SELECT transaction_id, is_fraud,
          row_number() OVER (ORDER BY {_hash_sql('extra42')}, transaction_id) AS rk FROM {rows_cte} WHERE is_fraud = 1),
reps AS (SELECT pos.transaction_id, pos.is_fraud, pl.copies + CASE WHEN pos.rk <= pl.rem THEN 1 ELSE 0 END AS n
         FROM pos, pl),
out AS (SELECT transaction_id, 1 AS copy_no, is_fraud FROM {rows_cte} WHERE is_fraud = 0
        UNION ALL SELECT transaction_id, unnest(range(1, n + 1)) AS copy_no, is_fraud FROM reps)"""


OVERSAMPLE_MINORITY_SQL = f"""WITH {_KEPT}, {_oversample_sql('kept')}
SELECT transaction_id, copy_no::INT AS copy_no, is_fraud FROM out"""

REBALANCE_TRAINING_SET_SQL = f"""WITH {_KEPT}, tr AS (SELECT * FROM kept WHERE {_hash_sql('split42')} % 100 < 80),
{_oversample_sql('tr')}
SELECT transaction_id, copy_no::INT AS copy_no, is_fraud FROM out"""

SHUFFLE_TRANSACTIONS_SQL = f"""WITH ids AS (SELECT DISTINCT transaction_id FROM card_txns),
k AS (SELECT transaction_id, {_hash_sql('shuffle42')} AS sort_key FROM ids)
SELECT transaction_id, sort_key, row_number() OVER (ORDER BY sort_key, transaction_id)::BIGINT AS position FROM k"""

SPLIT_LEAKAGE_REPORT_SQL = f"""WITH {_KEPT}, {_oversample_sql('kept')},
s AS (SELECT *, CAST(('0x' || substr(md5('split42:' || CAST(transaction_id AS VARCHAR) || ':' || CAST(copy_no AS VARCHAR)), 1, 8)) AS BIGINT) % 100 >= 80 AS is_test FROM out),
p AS (SELECT transaction_id, bool_or(is_test) AS any_test, bool_or(NOT is_test) AS any_train FROM s WHERE is_fraud = 1 GROUP BY 1)
SELECT (SELECT count(*) FROM p)::BIGINT AS positives,
  (SELECT count(*) FROM p WHERE any_test AND any_train)::BIGINT AS leaked,
  (SELECT count(*) FROM s WHERE is_test)::BIGINT AS test_rows,
  (SELECT (count(*) FILTER (WHERE is_fraud = 1))::DOUBLE / nullif(count(*), 0) FROM s WHERE is_test) AS test_fraud_share"""


# ---------------------------------------------------------------- shared inputs
def usable_rows(spark: SparkSession, data_dir: str, require_label: bool = True) -> DataFrame:
    """Usable current transactions with un-encoded features (categories normalised)."""
    cur = current_versions(read_card_txns(spark, data_dir), fx.RAW_FEATURE_INPUTS)
    return fx.feature_rows(cur, require_label=require_label)


def feature_table(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(feature table, fitted mapping), indexes fitted on all usable rows.

    The usable rows are written once, so the feed is read and de-duplicated
    once for both the fit and the encoding.
    """
    return encoded_features(spark.read.parquet(sinks.write_parquet_version(usable_rows(spark, data_dir), spark, "features", "usable_rows")))


def encoded_features(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(feature table, fitted mapping) of stored usable rows."""
    spark = rows.sparkSession
    mapping = spark.read.parquet(sinks.write_parquet_version(fx.fit_category_index(rows), spark, "features", "category_index"))
    return fx.encode_categories(rows, mapping).select("transaction_id", *fx.FEATURE_COLUMNS, "is_fraud"), mapping


# ---------------------------------------------------------------- jobs
def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six model features plus label per usable transaction; writes the table and its mapping."""
    feats, _ = feature_table(spark, data_dir)
    path = sinks.write_parquet_version(feats, spark, "features", "table")
    return spark.read.parquet(path)


def category_index_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted frequency ranking of the three category columns, with the null/unseen slot."""
    return fx.fit_category_index(usable_rows(spark, data_dir))


def assemble_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six features of each usable transaction as one ordered numeric array."""
    feats, _ = feature_table(spark, data_dir)
    return fx.feature_array(feats).select("transaction_id", "features", "is_fraud")


def feature_summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range, mean and distinct count of each model feature.

    Two-level aggregation: first to (feature, value) counts, then per
    feature, so distinct counting never holds all values of a feature in
    one task's memory at once.
    """
    feats, _ = feature_table(spark, data_dir)
    cells = F.explode(
        F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("v")) for c in fx.FEATURE_COLUMNS])
    )
    per_value = (
        feats.select(cells.alias("_c"))
        .groupBy(F.col("_c.feature").alias("feature"), F.col("_c.v").alias("v"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return per_value.groupBy("feature").agg(
        F.sum("_n").alias("rows"),
        F.min("v").alias("min_value"),
        F.max("v").alias("max_value"),
        (F.sum(F.col("v") * F.col("_n")) / F.sum("_n")).alias("mean_value"),
        F.count(F.lit(1)).alias("distinct_values"),
    )


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train/test side of every usable transaction by id hash (about 80/20)."""
    rows = usable_rows(spark, data_dir)
    return sampling.with_split(rows).select("transaction_id", "split", "is_fraud")


def cv_fold_assignment(spark: SparkSession, data_dir: str, folds: int = 3) -> DataFrame:
    """Cross-validation fold of every training transaction by id hash."""
    rows = sampling.train_rows(usable_rows(spark, data_dir))
    return sampling.with_fold(rows, folds).select("transaction_id", "fold", "is_fraud")


def split_class_balance(spark: SparkSession, data_dir: str, folds: int = 3) -> DataFrame:
    """Rows and fraud share of the test side and of each training fold (empty parts included)."""
    rows = usable_rows(spark, data_dir)
    train = is_train("transaction_id")
    fold = fold_of("transaction_id", folds)
    y = F.col("is_fraud") == 1
    parts = [("test", None, ~train)] + [("train", f, train & (fold == f)) for f in range(folds)]
    aggs = []
    for i, (_, _, cond) in enumerate(parts):
        aggs += [F.count_if(cond).alias(f"_r{i}"), F.count_if(cond & y).alias(f"_f{i}")]
    g = rows.agg(*aggs)
    cells = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(s).alias("split"),
                    F.lit(f).cast("int").alias("fold"),
                    F.col(f"_r{i}").alias("rows"),
                    F.col(f"_f{i}").alias("frauds"),
                )
                for i, (s, f, _) in enumerate(parts)
            ]
        )
    )
    out = g.select(cells.alias("_p")).select("_p.*")
    return out.withColumn("fraud_share", F.when(F.col("rows") > 0, F.col("frauds") / F.col("rows")))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balancing weight n / (2 * n_c) of each class present among training transactions."""
    train = sampling.train_rows(usable_rows(spark, data_dir))
    g = train.agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("is_fraud") == 0).alias("_n0"),
        F.count_if(F.col("is_fraud") == 1).alias("_n1"),
    )
    cells = F.explode(
        F.array(
            F.struct(F.lit(0).alias("is_fraud"), F.col("_n0").alias("rows"), F.col("_n").alias("_n")),
            F.struct(F.lit(1).alias("is_fraud"), F.col("_n1").alias("rows"), F.col("_n").alias("_n")),
        )
    )
    out = g.select(cells.alias("_c")).select("_c.*").where(F.col("rows") > 0)
    return out.select("is_fraud", "rows", (F.col("_n") / (2.0 * F.col("rows"))).alias("weight"))


def oversample_plan(spark: SparkSession, data_dir: str, ratio: float = RATIO) -> DataFrame:
    """Target count, copies, remainder and resulting share of oversampling all usable rows."""
    n0, n1 = sampling.class_sizes(usable_rows(spark, data_dir))
    p = sampling.plan_oversampling(n0, n1, ratio)
    return spark.createDataFrame(
        [(p.n0, p.n1, p.target, p.copies, p.remainder, p.positives_out, float(p.fraud_share_out))],
        "n0 bigint, n1 bigint, target bigint, copies bigint, remainder bigint, positives_out bigint, "
        "fraud_share_out double",
    )


def oversample_minority(spark: SparkSession, data_dir: str, ratio: float = RATIO) -> DataFrame:
    """All usable rows with fraud copied towards the target share (oversample-before-split protocol)."""
    rows = usable_rows(spark, data_dir).select("transaction_id", "is_fraud")
    rows = spark.read.parquet(sinks.write_parquet_version(rows, spark, "training", "labels"))
    n0, n1 = sampling.class_sizes(rows)
    return sampling.oversample(rows, sampling.plan_oversampling(n0, n1, ratio)).select("transaction_id", "copy_no", "is_fraud")


def rebalance_training_set(spark: SparkSession, data_dir: str, ratio: float = RATIO) -> DataFrame:
    """Split first, then oversample fraud among training rows only; written."""
    train = sampling.train_rows(usable_rows(spark, data_dir).select("transaction_id", "is_fraud")).persist()
    n0, n1 = sampling.class_sizes(train)
    out = sampling.oversample(train, sampling.plan_oversampling(n0, n1, ratio))
    path = sinks.write_parquet_version(out.select("transaction_id", "copy_no", "is_fraud"), spark, "training", "balanced")
    train.unpersist()
    return spark.read.parquet(path)


def shuffle_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """A seeded, repeatable order of all distinct transaction ids (positions 1..n)."""
    ids = read_card_txns(spark, data_dir).select("transaction_id").distinct()
    # Ranking and counting both read the ids: written once, the feed is scanned once.
    ids = spark.read.parquet(sinks.write_parquet_version(ids, spark, "training", "ids"))
    return sampling.shuffled(ids).select("transaction_id", "sort_key", "position")


def split_leakage_report(spark: SparkSession, data_dir: str, ratio: float = RATIO) -> DataFrame:
    """How oversampling before splitting puts copies of one fraud on both sides."""
    over = oversample_minority(spark, data_dir, ratio).withColumn("_test", sampling.copy_is_test().cast("int"))
    per_txn = over.groupBy("transaction_id").agg(
        F.max("is_fraud").alias("_fraud"),
        F.sum("_test").alias("_test_copies"),
        F.count(F.lit(1)).alias("_copies"),
    )
    fraud = F.col("_fraud") == 1
    g = per_txn.agg(
        F.count_if(fraud).alias("positives"),
        F.count_if(fraud & (F.col("_test_copies") > 0) & (F.col("_test_copies") < F.col("_copies"))).alias("leaked"),
        F.sum("_test_copies").cast("bigint").alias("test_rows"),
        F.sum(F.when(fraud, F.col("_test_copies")).otherwise(F.lit(0))).alias("_tf"),
    )
    return g.select(
        "positives",
        "leaked",
        F.coalesce(F.col("test_rows"), F.lit(0)).cast("bigint").alias("test_rows"),
        F.when(F.col("test_rows") > 0, F.col("_tf") / F.col("test_rows")).alias("test_fraud_share"),
    )
