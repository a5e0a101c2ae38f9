"""Learned alternatives to the rule-based score, with Spark ML.

Training runs as distributed Spark jobs (logistic regression by L-BFGS over
tree-aggregated gradients), so it scales with the cluster like any other
aggregate. Borrowers are assigned to training or held-out evaluation by a hash
of their key, so no borrower is on both sides. Every input row is scored; the
split only decides which rows the model learns from.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.functions.points import CODED_POLICY, DOCUMENTED_POLICY, ScorePolicy
from loanlens.functions.values import (
    digits_to_int,
    has_values,
    is_charged_off,
    money,
    term_years,
    truncated_count,
)
from loanlens.operators import scoring
from loanlens.operators.cleaning import LOAN_REQUIRED, normalize_purpose

HELD_OUT_FRACTION = 0.2  # share of finished loans kept out of training for evaluation
SEED = 17

CATEGORICAL = ["grade", "home_ownership", "loan_purpose", "verification_status", "application_type"]
NUMERIC = [
    "loan_amount", "interest_rate", "installment", "term_years", "annual_income_log",
    "emp_length", "delinq_2yrs", "pub_rec", "pub_rec_bankruptcies", "inq_last_6mths",
    "credit_limit_log", "income_missing", "credit_limit_missing",
]


def outcome_label(status_col: str = "loan_status"):
    """1.0 for a charged-off loan, 0.0 for a fully paid one, NULL while still open."""
    s = F.lower(F.col(status_col))
    return (
        F.when(is_charged_off(status_col), F.lit(1.0))
        .when(s.contains("fully paid"), F.lit(0.0))
    )


def held_out():
    """True for the borrowers kept out of training, chosen by a hash of their key."""
    return F.pmod(F.xxhash64("member_id", F.lit(SEED)), F.lit(1000)) < int(1000 * HELD_OUT_FRACTION)


def loan_features(keyed: DataFrame) -> DataFrame:
    """One row per complete loan listing with borrower, loan and credit-history features,
    all known when the loan was made; repayment columns would give the outcome away."""
    complete = keyed.where(has_values(keyed, LOAN_REQUIRED))
    income = money("annual_inc").cast("double")
    limit = money("tot_hi_cred_lim").cast("double")
    return complete.select(
        F.col("id").alias("loan_id"),
        "member_id",
        outcome_label().alias("label"),
        F.coalesce(F.col("grade"), F.lit("?")).alias("grade"),
        F.coalesce(F.col("home_ownership"), F.lit("?")).alias("home_ownership"),
        normalize_purpose("purpose").alias("loan_purpose"),
        F.coalesce(F.col("verification_status"), F.lit("?")).alias("verification_status"),
        F.coalesce(F.col("application_type"), F.lit("?")).alias("application_type"),
        F.col("loan_amnt").alias("loan_amount"),
        F.col("int_rate").alias("interest_rate"),
        F.col("installment"),
        F.coalesce(term_years("term"), F.lit(0)).cast("double").alias("term_years"),
        F.coalesce(F.log1p(F.greatest(income, F.lit(0.0))), F.lit(0.0)).alias("annual_income_log"),
        F.coalesce(digits_to_int("emp_length"), F.lit(0)).cast("double").alias("emp_length"),
        truncated_count("delinq_2yrs", True).cast("double").alias("delinq_2yrs"),
        truncated_count("pub_rec", True).cast("double").alias("pub_rec"),
        truncated_count("pub_rec_bankruptcies", True).cast("double").alias("pub_rec_bankruptcies"),
        truncated_count("inq_last_6mths", True).cast("double").alias("inq_last_6mths"),
        F.coalesce(F.log1p(F.greatest(limit, F.lit(0.0))), F.lit(0.0)).alias("credit_limit_log"),
        income.isNull().cast("double").alias("income_missing"),
        limit.isNull().cast("double").alias("credit_limit_missing"),
    ).withColumn("held_out", held_out())


def default_risk_model(features: DataFrame) -> tuple[DataFrame, float]:
    """Fit a charge-off model on finished training loans; score every loan.

    Returns (per-loan probabilities, area under ROC on the held-out finished loans).
    An area near one half means that nothing known at origination tells the outcomes apart.
    """
    indexers = [
        StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL
    ]
    encoder = OneHotEncoder(
        inputCols=[f"{c}_idx" for c in CATEGORICAL], outputCols=[f"{c}_vec" for c in CATEGORICAL],
        handleInvalid="keep",
    )
    assembler = VectorAssembler(
        inputCols=NUMERIC + [f"{c}_vec" for c in CATEGORICAL], outputCol="features", handleInvalid="keep",
    )
    model_def = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001)
    pipeline = Pipeline(stages=[*indexers, encoder, assembler, model_def])
    train = features.where(F.col("label").isNotNull() & ~F.col("held_out"))
    model = pipeline.fit(train)
    scored = model.transform(features)
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction")
    test = scored.where(F.col("label").isNotNull() & F.col("held_out"))
    auc = evaluator.evaluate(test)
    out = scored.select(
        "loan_id", "member_id",
        F.when(F.col("held_out"), "held_out").otherwise("train").alias("split"),
        "label",
        F.get(vector_to_array("probability"), 1).alias("charge_off_probability"),
    )
    return out, auc


def component_sums(inputs: DataFrame, status: str = "loan_status") -> DataFrame:
    """Unweighted point sums of the three components per scored borrower, with the outcome."""
    p = CODED_POLICY.terms()
    pay = scoring.payment_points(p, named=False)
    hist = scoring.history_points(p, named=False)
    health = scoring.health_points(p, named=False)

    def total(cols):
        out = cols[0]
        for c in cols[1:]:
            out = out + c
        return out.cast("double")

    return inputs.select(
        "member_id",
        outcome_label(status).alias("label"),
        total(pay).alias("payment_sum"),
        total(hist).alias("default_sum"),
        total(health).alias("financial_sum"),
    )


def _auc(df: DataFrame, weights: tuple) -> float:
    wp, wd, wf = (float(w) for w in weights)
    scored = df.withColumn(
        "score", F.col("payment_sum") * wp + F.col("default_sum") * wd + F.col("financial_sum") * wf
    )
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="score")
    return evaluator.evaluate(scored)


def fit_component_weights(sums: DataFrame, policies: tuple[ScorePolicy, ...] = (CODED_POLICY, DOCUMENTED_POLICY)):
    """Fit the three component weights so the score best separates charged-off
    from fully paid borrowers.

    A logistic regression on the three unweighted sums (charged off as the
    positive class) gives the direction that separates the outcomes; a good
    score grows away from charge-off, so the weights are the negated
    coefficients, clipped at zero and scaled to sum to one. The fitted and the
    stored weights are compared, on borrowers the fit has not seen, by area under
    ROC of the resulting score for predicting "fully paid". The financial-health component holds the
    loan-status points, which already reflect the outcome, so the fit leans on
    that component; it measures how weights rank finished loans.
    """
    finished = sums.where(
        F.col("label").isNotNull() & F.col("payment_sum").isNotNull()
        & F.col("default_sum").isNotNull() & F.col("financial_sum").isNotNull()
    )
    assembled = VectorAssembler(
        inputCols=["payment_sum", "default_sum", "financial_sum"], outputCol="features"
    ).transform(finished)
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100).fit(
        assembled.where(~held_out())
    )
    raw = [max(-float(c), 0.0) for c in model.coefficients.toArray()]
    total = sum(raw) or 1.0
    fitted = tuple(round(c / total, 4) for c in raw)
    # Area under ROC for predicting "fully paid": flip the label so a higher score is better.
    flipped = finished.where(held_out()).withColumn("label", 1.0 - F.col("label"))
    members = flipped.count()
    rows = []
    for policy in policies:
        weights = (policy.weight_payment, policy.weight_default, policy.weight_financial)
        rows.append((policy.policy_name, *[float(w) for w in weights], float(_auc(flipped, weights)), members))
    rows.append(("fitted", *[float(w) for w in fitted], float(_auc(flipped, fitted)), members))
    return rows
