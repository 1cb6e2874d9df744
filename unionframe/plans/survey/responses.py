"""Member survey: cleaning, the weighted crosstab, response rates and
weight adjustments.

Responses exported twice share a ``response_id`` and are copies, so every
job first keeps one row per response id.  Answers are matched to the scale
ignoring case and surrounding whitespace.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from unionframe.functions.dates import format_percent
from unionframe.functions.text import canonical_value
from unionframe.operators.joins import left_join_nonnull, small_side
from unionframe.sources.tables import read_table
from unionframe.staging import without_summary

# The satisfaction scale, in the order reports show it.
SCALE = ["Very satisfied", "Satisfied", "Neutral", "Dissatisfied", "Very dissatisfied", "Not sure"]
GRAND_TOTAL = "Grand Total"
# Crosstab columns, in display order.
CROSSTAB_COLUMNS = ["Reported", "(blank)", GRAND_TOTAL]
BINS = ["age_bin", "race_bin", "sex_bin"]


def unique_responses(responses: DataFrame) -> DataFrame:
    return responses.dropDuplicates(["response_id"])


def survey_clean_responses(responses: DataFrame) -> DataFrame:
    """One row per response, answers in scale spelling, latest per member marked.

    The latest submission per member comes from a grouped ``max_by``;
    responses without a member id skip the join entirely and are always
    the latest of their own.
    """
    r = unique_responses(responses).withColumn("satisfaction", canonical_value("satisfaction", SCALE))
    latest = (
        r.where(F.col("affiliate_id").isNotNull())
        .groupBy("affiliate_id")
        .agg(F.max_by("response_id", F.struct("submitted_at", "response_id")).alias("__latest"))
    )
    joined = left_join_nonnull(r, latest, ["affiliate_id"])
    is_latest = F.col("affiliate_id").isNull() | (F.col("response_id") == F.col("__latest"))
    return joined.select(
        "response_id", "affiliate_id", "submitted_at", "satisfaction", "reported",
        "age_bin", "race_bin", "sex_bin", "weight", is_latest.alias("is_latest"),
    )


def weighted_crosstab(responses: DataFrame) -> DataFrame:
    """Satisfaction by whether harassment was reported, as weighted column
    percentages with a total row and a pooled total column.

    ``cube`` computes every cell and both margins from unrounded weights in
    one aggregate; the result is laid onto the fixed 7 x 3 grid of labels so
    empty cells show as zero.  Rows are in scale order, Grand Total last.
    """
    spark = responses.sparkSession
    col_label = F.when(F.col("reported") == "Reported", F.lit("Reported")).when(
        F.col("reported").isNull(), F.lit("(blank)")
    )
    r = (
        unique_responses(responses)
        .select(canonical_value("satisfaction", SCALE).alias("answer"), col_label.alias("column_label"), "weight")
        .where(F.col("answer").isNotNull() & F.col("weight").isNotNull() & F.col("column_label").isNotNull())
    )
    cube = r.cube("answer", "column_label").agg(
        F.sum("weight").alias("w"), F.grouping("answer").alias("ga"), F.grouping("column_label").alias("gc")
    ).select(
        F.when(F.col("ga") == 1, F.lit(GRAND_TOTAL)).otherwise(F.col("answer")).alias("answer"),
        F.when(F.col("gc") == 1, F.lit(GRAND_TOTAL)).otherwise(F.col("column_label")).alias("column_label"),
        "w",
    )
    rows = SCALE + [GRAND_TOTAL]
    grid = spark.createDataFrame(
        [(a, i, c, j) for i, a in enumerate(rows) for j, c in enumerate(CROSSTAB_COLUMNS)],
        "answer string, row_order int, column_label string, column_order int",
    )
    cells = F.broadcast(grid).join(cube, ["answer", "column_label"], "left").withColumn(
        "weight_sum", F.coalesce(F.col("w"), F.lit(0.0))
    )
    column_total = F.max(F.when(F.col("answer") == GRAND_TOTAL, F.col("weight_sum"))).over(W.partitionBy("column_label"))
    percent = F.when(column_total > 0, F.col("weight_sum") / column_total * F.lit(100.0))
    return (
        cells.withColumn("percent", percent)
        .orderBy("row_order", "column_order")
        .select("answer", "column_label", "weight_sum", "percent", format_percent("percent").alias("percent_text"))
    )


def respondent_ids(responses: DataFrame) -> DataFrame:
    return responses.select("affiliate_id").where(F.col("affiliate_id").isNotNull()).distinct()


def sample_response_rates(frame: DataFrame, responses: DataFrame) -> DataFrame:
    """Per frame stratum: distinct members, how many responded, and the rate."""
    units = frame.select("strata_id", "strata", "affiliate_id").distinct()
    flagged = units.join(respondent_ids(responses).withColumn("__r", F.lit(1)), "affiliate_id", "left")
    return (
        flagged.groupBy("strata_id", "strata")
        .agg(F.count(F.lit(1)).alias("units"), F.count("__r").alias("respondents"))
        .withColumn("response_rate", F.col("respondents") / F.col("units"))
    )


def weighting_units(frame: DataFrame) -> DataFrame:
    """Distinct frame rows with a stratum and a weight; ids on several such rows are left out."""
    rows = frame.where(F.col("strata_id").isNotNull() & F.col("samp_weight").isNotNull()).distinct()
    return (
        rows.groupBy("affiliate_id")
        .agg(F.count(F.lit(1)).alias("__n"), F.min("strata_id").alias("strata_id"), F.min("samp_weight").alias("samp_weight"))
        .where(F.col("__n") == 1)
        .drop("__n")
    )


def nonresponse_weight_adjustment(frame: DataFrame, responses: DataFrame) -> DataFrame:
    """Respondents' weights scaled so each stratum's respondents carry the
    weight of all its units."""
    units = weighting_units(frame).join(respondent_ids(responses).withColumn("__r", F.lit(True)), "affiliate_id", "left")
    responded = F.coalesce(F.col("__r"), F.lit(False))
    totals = units.groupBy("strata_id").agg(
        F.sum("samp_weight").alias("__all"),
        F.sum(F.when(responded, F.col("samp_weight"))).alias("__resp"),
    )
    return (
        units.where(responded)
        .join(small_side(totals), "strata_id")
        .select(
            "affiliate_id", "strata_id",
            F.col("samp_weight").alias("base_weight"),
            (F.col("samp_weight") * (F.col("__all") / F.col("__resp"))).alias("adjusted_weight"),
        )
    )


def survey_weighted_estimates(frame: DataFrame, responses: DataFrame) -> DataFrame:
    """Weighted share of every answer per stratum, with its standard error.

    Respondents' latest answers carry their nonresponse-adjusted weights.  One
    aggregate gives each answer's count, weight and squared weight; shares and
    errors follow from those few rows, answers that nobody gave included.
    """
    latest = survey_clean_responses(responses).where("is_latest").select("affiliate_id", "satisfaction", "reported")
    reported = F.when(F.col("reported").isNull(), "(blank)").when(F.col("reported") == "Reported", "Reported")
    given = (
        nonresponse_weight_adjustment(frame, responses).join(latest, "affiliate_id")
        .select("strata_id", F.col("adjusted_weight").alias("w"), F.explode(F.create_map(
            F.lit("satisfaction"), F.col("satisfaction"), F.lit("reported"), reported,
        )).alias("question", "answer"))
        .where(F.col("answer").isNotNull())
        .groupBy("strata_id", "question", "answer")
        .agg(F.count("*").alias("n"), F.sum("w").alias("w"), F.sum(F.col("w") * F.col("w")).alias("w2"))
    )
    totals = given.groupBy("strata_id", "question").agg(
        F.sum("n").alias("respondents"), F.sum("w").alias("all_w"),
        F.map_from_entries(F.collect_list(F.struct("answer", F.struct("w", "w2")))).alias("by_answer"), F.sum("w2").alias("all_w2"),
    )
    possible = F.when(F.col("question") == "satisfaction", F.array(*map(F.lit, SCALE))).otherwise(F.array(*map(F.lit, CROSSTAB_COLUMNS[:2])))
    cells = totals.withColumn("answer", F.explode(possible)).withColumn("cell", F.try_element_at("by_answer", F.col("answer")))
    w, w2 = (F.coalesce(f"cell.{c}", F.lit(0.0)) for c in ("w", "w2"))
    share = w / F.nullif("all_w", F.lit(0.0))
    n = F.col("respondents")
    spread = w2 * (1 - F.col("share")) ** 2 + F.greatest(F.col("all_w2") - w2, F.lit(0.0)) * F.col("share") ** 2
    error = F.sqrt(n / F.nullif(n - 1, F.lit(0)) * spread) / F.nullif("all_w", F.lit(0.0))
    return cells.withColumn("share", share).select(
        "strata_id", "question", "answer", "respondents", "share", error.alias("standard_error")
    )


def run_survey_weighted_estimates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return survey_weighted_estimates(read_table(spark, tables_dir, "sample_frame"), read_table(spark, tables_dir, "survey_responses"))


def _rake(cells: np.ndarray, weights: np.ndarray, margins: list[np.ndarray], tol: float = 1e-14, max_iter: int = 10_000):
    """Iterative proportional fitting on an aggregated table.

    ``cells[:, k]`` is the value index of bin k for each cell, ``weights``
    the cell's base weight total, ``margins[k][v]`` the target for value v.
    Returns one factor array per bin.  Raises if the margins cannot be met to
    a relative 1e-6, so weights that miss them are never returned.
    """
    factors = [np.ones(len(m)) for m in margins]
    for _ in range(max_iter):
        worst = 0.0
        for k, target in enumerate(margins):
            current = weights * np.prod([factors[j][cells[:, j]] for j in range(len(margins))], axis=0)
            sums = np.bincount(cells[:, k], weights=current, minlength=len(target))
            ratio = np.where(sums > 0, target / np.where(sums > 0, sums, 1.0), 1.0)
            worst = max(worst, float(np.max(np.abs(ratio - 1.0))))
            factors[k] = factors[k] * ratio
        if worst < tol:
            break
    reached = weights * np.prod([factors[j][cells[:, j]] for j in range(len(margins))], axis=0)
    for k, target in enumerate(margins):
        off = np.abs(np.bincount(cells[:, k], weights=reached, minlength=len(target)) - target)
        if (off > 1e-6 * np.abs(target)).any():
            raise ValueError(f"raking did not converge: margin {k} is off by up to {off.max():g}")
    return factors


def rake_survey_weights(responses: DataFrame, frame: DataFrame) -> DataFrame:
    """Raked weights whose totals per age, race and sex value match the frame.

    Only aggregates reach the driver: base weight per (age, race, sex) cell
    and the frame's weight per bin value, both bounded by the number of bin
    values, not by rows.  The fitted factors go back as three small lookup
    tables joined onto the respondents.
    """
    spark = responses.sparkSession
    resp = unique_responses(responses).where(
        F.col("weight").isNotNull() & F.col("age_bin").isNotNull() & F.col("race_bin").isNotNull() & F.col("sex_bin").isNotNull()
    )
    units = frame.distinct().where(
        F.col("samp_weight").isNotNull() & F.col("age_bin").isNotNull() & F.col("race_bin").isNotNull() & F.col("sex_bin").isNotNull()
    )
    cell_rows = resp.groupBy(*BINS).agg(F.sum("weight").alias("w")).collect()
    frame_total = units.agg(F.sum("samp_weight")).first()[0]
    values = [sorted({r[b] for r in cell_rows}) for b in BINS]
    margins = []
    for b, vals in zip(BINS, values):
        totals = {r[b]: r["t"] for r in units.groupBy(b).agg(F.sum("samp_weight").alias("t")).collect()}
        t = np.array([totals.get(v, 0.0) or 0.0 for v in vals])
        margins.append(t / t.sum() * frame_total)
    index = [{v: i for i, v in enumerate(vals)} for vals in values]
    cells = np.array([[index[k][r[b]] for k, b in enumerate(BINS)] for r in cell_rows], dtype=np.int64).reshape(-1, 3)
    weights = np.array([r["w"] for r in cell_rows], dtype=float)
    factors = _rake(cells, weights, margins) if len(cell_rows) else [np.ones(0)] * 3
    out = resp.select("response_id", "weight", *BINS)
    for k, b in enumerate(BINS):
        lookup = spark.createDataFrame(
            [(v, float(f)) for v, f in zip(values[k], factors[k])], f"{b} string, __f{k} double"
        )
        out = out.join(F.broadcast(lookup), b, "left")
    return out.select("response_id", (F.col("weight") * F.col("__f0") * F.col("__f1") * F.col("__f2")).alias("raked_weight"))


def response_propensity_model(frame: DataFrame, responses: DataFrame, seed: int = 42) -> DataFrame:
    """Each frame member's estimated probability of responding, from their bins.

    A logistic regression (Spark ML, trained distributed) on one-hot bins,
    with a NULL bin as a category of its own.  Returns the member, bins,
    whether they responded, and the fitted propensity.
    """
    from pyspark.ml import Pipeline, PipelineModel
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    members = frame.groupBy("affiliate_id").agg(F.min(F.struct(*BINS)).alias("b")).select(
        "affiliate_id", *[F.col(f"b.{c}").alias(c) for c in BINS]
    )
    data = members.join(respondent_ids(responses).withColumn("__r", F.lit(1.0)), "affiliate_id", "left").select(
        "affiliate_id", *BINS,
        *[F.coalesce(F.col(c), F.lit("(missing)")).alias(f"{c}__v") for c in BINS],
        F.coalesce(F.col("__r"), F.lit(0.0)).alias("label"),
    )
    stages = [StringIndexer(inputCol=f"{c}__v", outputCol=f"{c}__i", handleInvalid="keep") for c in BINS]
    stages.append(OneHotEncoder(inputCols=[f"{c}__i" for c in BINS], outputCols=[f"{c}__o" for c in BINS], handleInvalid="keep"))
    stages.append(VectorAssembler(inputCols=[f"{c}__o" for c in BINS], outputCol="features"))
    stages.append(LogisticRegression(featuresCol="features", labelCol="label", regParam=1e-4, maxIter=100))
    *encoders, regression = Pipeline(stages=stages).fit(data).stages
    scored = PipelineModel([*encoders, without_summary(regression)]).transform(data)
    return scored.select(
        "affiliate_id", *BINS,
        (F.col("label") == 1.0).alias("responded"),
        vector_to_array("probability")[1].alias("propensity"),
    )


def run_survey_clean_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return survey_clean_responses(read_table(spark, tables_dir, "survey_responses"))


def run_weighted_crosstab_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weighted_crosstab(read_table(spark, tables_dir, "survey_responses"))


def run_sample_response_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sample_response_rates(read_table(spark, tables_dir, "sample_frame"), read_table(spark, tables_dir, "survey_responses"))


def run_nonresponse_weight_adjustment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nonresponse_weight_adjustment(read_table(spark, tables_dir, "sample_frame"), read_table(spark, tables_dir, "survey_responses"))


def run_rake_survey_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rake_survey_weights(read_table(spark, tables_dir, "survey_responses"), read_table(spark, tables_dir, "sample_frame"))


def run_response_propensity_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return response_propensity_model(read_table(spark, tables_dir, "sample_frame"), read_table(spark, tables_dir, "survey_responses"))
