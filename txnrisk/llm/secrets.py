"""Secret scan with corpus-wide ownership frequency, in built-in Spark functions only.

Every candidate secret of every text is hashed, and the corpus is asked how
many distinct repositories and owners hold it.  A value that many owners
share was copied from some tutorial; a random-looking value of a single owner
may well be a live credential.

Null texts count as empty.  Rows that share a doc_id share one set of spans.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from txnrisk.llm.common import read_table, stored


@dataclass(frozen=True)
class SecretKind:
    name: str
    pattern: str
    value_group: int = 0  # what is compared across the corpus
    min_length: int = 1  # of that group; shorter matches are dropped, not tried again
    base: bool = True


#: In this order, spans with equal starts are listed.
KINDS = (
    SecretKind(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        value_group=2,
        min_length=6,
    ),
    SecretKind("access", r"AKIA[A-Z0-9]+", min_length=20),
    SecretKind("hex", r"(?<![0-9a-f])[0-9a-f]{24,}"),
    SecretKind("github", r"(?<![A-Za-z0-9_])gh[pousr]_[A-Za-z0-9]{36,}", base=False),
    SecretKind("slack", r"(?<![A-Za-z0-9_])xox[abprs]-[A-Za-z0-9-]{10,}", base=False),
    SecretKind("jwt", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}", base=False),
    SecretKind("pem", r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----", base=False),
)
#: From so many owners on, a value counts as a copied example.
EXAMPLE_OWNERS = 3
#: A random value of 16 or more characters seldom has fewer different ones.
RANDOM_LENGTH, RANDOM_CHARACTERS = 16, 8


def _found(kind: SecretKind, order: int) -> Column:
    """Matches of a text as an array of (order, nth, gap before it, length, value)."""
    pattern = F.lit(kind.pattern)
    gaps = F.transform(F.split("text", kind.pattern), F.length)
    whole = F.regexp_extract_all("text", pattern, F.lit(0))
    value = F.regexp_extract_all("text", pattern, F.lit(kind.value_group)) if kind.value_group else whole
    found = F.transform(
        F.arrays_zip(whole.alias("whole"), value.alias("value")),
        lambda m, i: F.struct(
            F.lit(order).alias("order"),
            i.alias("nth"),
            F.get(gaps, i).alias("gap"),
            F.length(m["whole"]).alias("length"),
            m["value"].alias("value"),
        ),
    )
    # Most texts hold no match: one search settles that.
    return F.when(F.col("text").rlike(kind.pattern), found).otherwise(F.array().cast("array<struct<order:int,nth:int,gap:int,length:int,value:string>>"))


def secret_spans(docs: DataFrame, repository: str, owner: str) -> DataFrame:
    """One row per candidate: doc_id, order, start, end (code points), value_hash, looks_random, repository, owner."""
    rows = docs.select(
        "doc_id", F.col(repository).alias("repository"), F.col(owner).alias("owner"), F.monotonically_increasing_id().alias("_row"),
        F.concat(*[_found(kind, i) for i, kind in enumerate(KINDS)]).alias("_found"),
    )
    spans = rows.select("doc_id", "repository", "owner", "_row", F.inline("_found"))
    upto = W.partitionBy("doc_id", "_row", "order").orderBy("nth")
    end = F.sum(F.col("gap") + F.col("length")).over(upto)
    random = (F.length("value") >= RANDOM_LENGTH) & (F.size(F.array_distinct(F.split("value", ""))) >= RANDOM_CHARACTERS)
    least = F.element_at(F.array(*[F.lit(k.min_length) for k in KINDS]), F.col("order") + 1)
    return (
        spans.withColumn("end", end)
        .where(F.length("value") >= least)
        .select(
            "doc_id", "order", (F.col("end") - F.col("length")).alias("start"), "end",
            F.sha2("value", 256).alias("value_hash"), random.alias("looks_random"), "repository", "owner",
        )
        .distinct()
    )


def ownership(spans: DataFrame) -> DataFrame:
    """Distinct repositories and owners of each candidate value: value_hash, repositories, owners.

    Rows shrink at each step before they are shuffled, so a value that is
    everywhere costs a row per task.
    """
    return (
        spans.select("value_hash", "owner", "repository").distinct()
        .groupBy("value_hash", "owner").agg(F.count("*").alias("repositories"))
        .groupBy("value_hash").agg(F.sum("repositories").alias("repositories"), F.count("*").alias("owners"))
    )


def scan_secrets(docs: DataFrame, repository: str, owner: str) -> DataFrame:
    """Per candidate span its ``verdict``: ``example`` (many owners), ``live`` (random, one owner) or ``unclear``."""
    spans = stored(secret_spans(docs, repository, owner), "secret_spans")
    verdict = (
        F.when(F.col("owners") >= EXAMPLE_OWNERS, "example")
        .when((F.col("owners") == 1) & F.col("looks_random"), "live")
        .otherwise("unclear")
    )
    return spans.join(ownership(spans), "value_hash").withColumn("verdict", verdict)


def _listed(keep) -> Column:
    """Spans as kind:start:end, by start and then by kind, joined with commas."""
    names = F.array(*[F.lit(k.name) for k in KINDS])
    text = F.transform(F.filter("_spans", keep), lambda s: F.concat_ws(":", F.get(names, s["order"]), s["start"], s["end"]))
    return F.array_join(text, ",")


def _count(order: int) -> Column:
    return F.size(F.filter("_spans", lambda s: s["order"] == order)).cast("long")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document, with how many look live and how many are copied examples.

    A source owns its documents, and those in one language stand for a repository.
    """
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"), "source", F.concat_ws("/", "source", "lang").alias("repository")
    )
    spans = scan_secrets(docs, "repository", "source")
    found = spans.groupBy("doc_id").agg(
        F.sort_array(F.collect_set(F.struct("start", "order", "end", "verdict"))).alias("_spans")
    )
    base = [i for i, k in enumerate(KINDS) if k.base]
    joined = docs.select("doc_id").join(found, "doc_id", "left").withColumn("_spans", F.coalesce("_spans", F.array().cast(found.schema["_spans"].dataType)))
    return joined.select(
        "doc_id",
        *[_count(i).alias(f"n_{KINDS[i].name}") for i in base],
        F.sha2(_listed(lambda s: s["order"] < len(base)), 256).alias("base_sha256"),
        _listed(lambda s: F.lit(True)).alias("spans"),
        _listed(lambda s: s["verdict"] == "live").alias("live_spans"),
        _listed(lambda s: s["verdict"] == "example").alias("example_spans"),
    )
