"""How likely each current dues payer is to stop paying soon, learnt from past pay cycles."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from unionframe.operators.joins import small_side
from unionframe.plans.dues.ingest import ingest_rows
from unionframe.sources.tables import read_table
from unionframe.staging import Scratch, without_summary

# A member has left a cycle if none of these later cycles holds a row of theirs.
GONE = (4, 6)
# Cycles looked back on, and how many tell a new member from an old one.
RECENT, TENURE = 6, 12
FEATURES = ["seen_last", "seen_recent", "tenure", "off_pay", "short_paid", "unit_seen"]


def member_cycles(rows: DataFrame) -> DataFrame:
    """One row per member and pay cycle with what was known then, and whether they had left.

    ``nr`` numbers the pay cycles.  ``has_left`` is NULL where the cycles that
    decide it are not all loaded yet.  Everything else looks at the member's own
    and earlier cycles only.  Windows hold one row per pay cycle at most.
    """
    cycles = rows.select("time_period", "cycle").distinct().select(  # two a month
        "*", F.row_number().over(W.partitionBy().orderBy("time_period", "cycle")).alias("nr"), F.count("*").over(W.partitionBy()).alias("last_nr")
    )
    seen = rows.groupBy("uuid", "time_period", "cycle").agg(
        F.max("pu").alias("pu"), F.max((F.col("not_in_pay_status") != "").cast("double")).alias("off_pay"),
        F.max((F.col("paid_dues") < F.col("dues_rate")).cast("double")).alias("short_paid"),
    ).join(small_side(cycles), ["time_period", "cycle"])
    units = seen.select("pu", "nr").distinct()
    by_unit = W.partitionBy("pu").orderBy("nr")
    units = units.withColumn("unit_cycles", F.count("*").over(by_unit.rangeBetween(-RECENT, -1)))

    member = W.partitionBy("uuid").orderBy("nr")
    before = F.least(F.col("nr") - 1, F.lit(RECENT))
    share = lambda n: F.when(before > 0, n / before).otherwise(1.0)
    known = seen.join(small_side(units), ["pu", "nr"]).select(
        "*", F.count("*").over(member.rangeBetween(-RECENT, -1)).alias("recent"), F.min("nr").over(member).alias("first_nr"),
        F.lag("nr").over(member).alias("previous_nr"), F.count("*").over(member.rangeBetween(*GONE)).alias("later"),
    )
    return known.select(
        "uuid", "time_period", "cycle", "nr", "last_nr",
        F.coalesce((F.col("previous_nr") == F.col("nr") - 1).cast("double"), F.lit(0.0)).alias("seen_last"),
        F.round(share(F.col("recent")), 3).alias("seen_recent"),
        (F.least(F.col("nr") - F.col("first_nr"), F.lit(TENURE)) / TENURE).alias("tenure"),
        F.coalesce("off_pay", F.lit(0.0)).alias("off_pay"), F.coalesce("short_paid", F.lit(0.0)).alias("short_paid"),
        F.round(share(F.col("unit_cycles")), 3).alias("unit_seen"),
        F.when(F.col("nr") + GONE[1] <= F.col("last_nr"), F.col("later") == 0).alias("has_left"),
    )


def _risk(history: DataFrame, scored: DataFrame) -> DataFrame:
    """Score members by a logistic regression over counts of equal ones in ``history``."""
    counts = history.groupBy(*FEATURES, F.col("has_left").cast("double").alias("left")).agg(F.count("*").cast("double").alias("n"))
    # One made-up member of each outcome keeps the chances off 0 and 1, and gives even ones without any history.
    average = [F.coalesce(F.avg(c), F.lit(0.0)).alias(c) for c in FEATURES]
    prior = history.agg(*average).select(*FEATURES, F.explode(F.array(F.lit(0.0), F.lit(1.0))).alias("left"), F.lit(1.0).alias("n"))
    vector = VectorAssembler(inputCols=FEATURES, outputCol="features")
    model = LogisticRegression(labelCol="left", weightCol="n", regParam=1e-4, maxIter=50).fit(vector.transform(counts.unionByName(prior)))
    return without_summary(model).transform(vector.transform(scored)).withColumn("risk", vector_to_array("probability")[1])


def dues_leaver_risk(rows: DataFrame) -> DataFrame:
    """Each dues payer's chance of having left soon, at the last pay cycle and six cycles before it.

    The earlier cycle's outcome is known by now, so it shows how far the scores
    can be trusted.  A cycle's scores are learnt from outcomes that were complete
    at that cycle.
    """
    cycles = Scratch(rows.sparkSession, "leaver-risk").write(member_cycles(rows), "member-cycles")
    last = cycles.agg(F.max("nr")).first()[0] or 0
    scores = [
        _risk(cycles.where(F.col("nr") <= at - GONE[1]), cycles.where(F.col("nr") == at))
        for at in (last, last - GONE[1]) if at > 0 or at == last  # without any rows, an empty result
    ]
    result = scores[0] if len(scores) == 1 else scores[0].unionByName(scores[1])
    return result.select("time_period", "cycle", "uuid", "risk", "has_left")


def run_dues_leaver_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dues_leaver_risk(ingest_rows(read_table(spark, tables_dir, "dues_lines")))
