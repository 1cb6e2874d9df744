import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tests.compare import assert_same, duck
from unionframe.plans.sqlfiles import reference_sql
from unionframe.plans.survey import responses

PKG = "unionframe.plans.survey"

JOBS = [
    ("survey_clean_responses", responses.run_survey_clean_responses),
    ("weighted_crosstab_report", responses.run_weighted_crosstab_report),
    ("sample_response_rates", responses.run_sample_response_rates),
    ("nonresponse_weight_adjustment", responses.run_nonresponse_weight_adjustment),
]


@pytest.mark.parametrize("name,job", JOBS, ids=[j[0] for j in JOBS])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, job, scale, sf001, odd):
    tables = sf001 if scale == "sf0.01" else odd
    assert_same(job(spark, tables), reference_sql(PKG, name), tables, ordered=(name == "weighted_crosstab_report"))


def test_crosstab_margins_example(spark):
    # Invented responses: (answer, reported, weight).
    rows = [(1, "Satisfied", "Reported", 1.0), (2, "Neutral", "Reported", 3.0), (3, "Satisfied", None, 4.0), (4, "Neutral", None, 2.0)]
    df = spark.createDataFrame(rows, "response_id long, satisfaction string, reported string, weight double")
    out = {(r.answer, r.column_label): r for r in responses.weighted_crosstab(df).collect()}
    assert out[("Satisfied", "Reported")].percent_text == "25.00%"
    assert out[("Satisfied", "(blank)")].percent_text == "66.67%"
    assert out[("Satisfied", "Grand Total")].percent_text == "50.00%"
    assert out[("Grand Total", "Grand Total")].percent == 100.0
    assert out[("Very satisfied", "Reported")].weight_sum == 0.0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_raked_margins_match_frame(spark, scale, sf001, odd):
    tables = sf001 if scale == "sf0.01" else odd
    raked = responses.run_rake_survey_weights(spark, tables)
    con = duck(tables)
    con.register("raked", raked.toPandas())
    # Respondents and frame targets, restated independently.
    base = """
        WITH r AS (SELECT * FROM survey_responses QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY submitted_at) = 1),
        resp AS (SELECT r.*, k.raked_weight FROM r JOIN raked k USING (response_id)
                 WHERE weight IS NOT NULL AND age_bin IS NOT NULL AND race_bin IS NOT NULL AND sex_bin IS NOT NULL),
        fr AS (SELECT DISTINCT * FROM sample_frame WHERE samp_weight IS NOT NULL AND age_bin IS NOT NULL AND race_bin IS NOT NULL AND sex_bin IS NOT NULL),
        tot AS (SELECT sum(samp_weight) AS t FROM fr)
    """
    n_resp = con.sql(base + "SELECT count(*) FROM resp").fetchall()[0][0]
    assert n_resp == raked.count() and n_resp > 0
    for b in ["age_bin", "race_bin", "sex_bin"]:
        rows = con.sql(base + f"""
            , tv AS (SELECT {b} AS v, sum(samp_weight) AS t FROM fr WHERE {b} IN (SELECT {b} FROM resp) GROUP BY 1),
            target AS (SELECT v, t / (SELECT sum(t) FROM tv) * (SELECT t FROM tot) AS target FROM tv),
            got AS (SELECT {b} AS v, sum(raked_weight) AS got FROM resp GROUP BY 1)
            SELECT target, got FROM target JOIN got USING (v)
        """).fetchall()
        assert rows
        for target, got in rows:
            assert abs(got - target) <= 1e-6 * abs(target)


def test_propensity_beats_constant_on_held_out(spark, sf001):
    scored = responses.run_response_propensity_model(spark, sf001)
    assert scored.where(F.col("propensity").isNull() | (F.col("propensity") <= 0) | (F.col("propensity") >= 1)).count() == 0
    assert scored.count() == scored.select("affiliate_id").distinct().count()
    # Fit on part of the frame and score the rest against a constant rate.
    frame = spark.read.parquet(f"{sf001}/sample_frame.parquet")
    resp = spark.read.parquet(f"{sf001}/survey_responses.parquet")
    train = frame.where(F.xxhash64("affiliate_id") % 4 != 0)
    test_ids = frame.where(F.xxhash64("affiliate_id") % 4 == 0).select("affiliate_id").distinct()
    fitted = responses.response_propensity_model(train, resp)
    assert fitted.count() > 0
    held = responses.response_propensity_model(frame, resp).join(test_ids, "affiliate_id")
    rate = fitted.agg(F.avg(F.col("responded").cast("double"))).first()[0]
    eps = 1e-9
    y = F.col("responded").cast("double")
    ll = lambda p: -(y * F.log(p + eps) + (1 - y) * F.log(1 - p + eps))
    model_ll, const_ll = held.agg(F.avg(ll(F.col("propensity"))), F.avg(ll(F.lit(rate)))).first()
    assert model_ll <= const_ll + 1e-3


def test_propensity_in_a_session_that_observed_metrics(spark):
    seen = Observation()
    spark.range(3).observe(seen, F.count("*").alias("n")).collect()
    assert seen.get == {"n": 3}
    frame = spark.createDataFrame([(i, "18-29" if i % 2 else None, "x", "y") for i in range(8)], "affiliate_id long, age_bin string, race_bin string, sex_bin string")
    answered = frame.where("affiliate_id in (1, 2, 3)").select("affiliate_id")
    out = {r.affiliate_id: r.propensity for r in responses.response_propensity_model(frame, answered).collect()}
    assert out.keys() == set(range(8)) and out[1] > out[2]


def test_raking_that_cannot_converge_raises():
    import numpy as np

    # Two cells cannot meet margins that contradict each other.
    cells, weights = np.array([[0, 0, 0], [1, 1, 0]]), np.array([1.0, 1.0])
    margins = [np.array([1.0, 3.0]), np.array([3.0, 1.0]), np.array([4.0])]
    with pytest.raises(ValueError, match="did not converge"):
        responses._rake(cells, weights, margins, max_iter=50)
