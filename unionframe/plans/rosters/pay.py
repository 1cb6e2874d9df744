"""Pay per job title at one employer beside that of all other employers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from unionframe.plans.rosters.employer import roster_employment_history
from unionframe.sources.tables import read_table

MEDIAN = "decimal(12,3)"


def _middle(low: Column, high: Column) -> Column:
    return ((low + high) / 2).cast(MEDIAN)


def roster_pay_comparison(history: DataFrame) -> DataFrame:
    """Median pay per employer and job title, beside the median at all other employers.

    ``history`` holds employment spells; those still open with a title and a pay
    rate count.  Medians are exact.  People are counted per employer, title and
    rate first, and everything after works on those counts: the others' median
    is the title's rate at a rank that leaves out the employer's own people, so
    no employer's people are compared with all others.
    """
    title = F.trim(F.regexp_replace(F.lower("job_title"), r"(?U)\s+", " "))
    people = history.where("valid_to IS NULL AND job_title IS NOT NULL AND rate_of_pay IS NOT NULL")
    own = people.groupBy("employer_code", title.alias("job_title"), F.col("rate_of_pay").alias("pay")).agg(F.count("*").alias("n"))

    # Up to which rank of the title each of its rates reaches.
    by_pay = W.partitionBy("job_title").orderBy("pay")
    rates = own.groupBy("job_title", "pay").agg(F.sum("n").alias("n")).select(
        "job_title", "pay", F.sum("n").over(by_pay).alias("reach")
    )
    titles = own.groupBy("job_title").agg(F.sum("n").alias("all_people"), F.count_distinct("employer_code").alias("employers"))

    group = W.partitionBy("employer_code", "job_title")
    ranked = own.join(rates, ["job_title", "pay"]).join(titles, "job_title").select(
        "*", F.sum("n").over(group.orderBy("pay")).alias("own_reach"), F.sum("n").over(group).alias("people")
    )
    others = F.col("all_people") - F.col("people")
    others_reach = F.col("reach") - F.col("own_reach")
    aggregates = []
    for name, up in (("low", 1), ("high", 2)):
        own_rank, rank = F.floor((F.col("people") + up) / 2), F.floor((others + up) / 2)
        aggregates += [
            F.min(F.when(F.col("own_reach") >= own_rank, F.col("pay"))).alias(f"own_{name}"),
            # The others' middle rank within the title, moved up by the employer's own people below it.
            (F.first(rank) + F.coalesce(F.sum(F.when(others_reach < rank, F.col("n"))), F.lit(0))).alias(f"rank_{name}"),
        ]
    groups = ranked.groupBy("employer_code", "job_title").agg(
        F.first("people").alias("people"), (F.first("employers") - 1).alias("other_employers"), F.first(others).alias("other_people"), *aggregates
    )

    # Look ranks up by merging them with the title's rates, highest rank first.
    asked = groups.where("other_people > 0").select(
        "job_title", "employer_code", F.explode(F.array(
            F.struct(F.col("rank_low").alias("reach"), F.lit("low").alias("which")),
            F.struct(F.col("rank_high").alias("reach"), F.lit("high").alias("which")),
        )).alias("q"),
    ).select("job_title", "employer_code", "q.*")
    downwards = W.partitionBy("job_title").orderBy(F.desc("reach"), F.col("which").isNotNull()).rowsBetween(W.unboundedPreceding, 0)
    found = rates.unionByName(asked, allowMissingColumns=True).select(
        "*", F.last("pay", ignorenulls=True).over(downwards).alias("at_rank")
    ).where("which IS NOT NULL")
    medians = found.groupBy("employer_code", "job_title").agg(_middle(F.min("at_rank"), F.max("at_rank")).alias("other_median_pay"))
    return groups.join(medians, ["employer_code", "job_title"], "left").select(
        "employer_code", "job_title", "people", _middle(F.col("own_low"), F.col("own_high")).alias("median_pay"),
        "other_employers", "other_people", "other_median_pay",
    ).withColumn("pay_gap", (F.col("median_pay") - F.col("other_median_pay")).cast(MEDIAN))


def run_roster_pay_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return roster_pay_comparison(roster_employment_history(read_table(spark, tables_dir, "employer_roster")))
