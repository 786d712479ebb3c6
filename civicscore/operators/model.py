"""A turnout model: predict whether a voter turns out in the next general election.

Features come from the voter's file record only, built with Spark expressions and
assembled into a vector: per election, whether the cell shows a vote and whether it is
present at all; counts of votes, of recent votes and of elections the voter could have
voted in, and the share voted; age and years since registration with their squares
(and flags for missing values); party and status indicators. A logistic regression (Spark ML, trained with distributed
tree-aggregated gradients) gives calibrated probabilities.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicscore.functions.dates import parse_text_date
from civicscore.functions.votes import is_voted, present
from civicscore.operators.history import effective_reg_date_expr, registration_date_expr
from civicscore.operators.quality import KNOWN_PARTIES
from civicscore.sources.voter_file import _q
from civicscore.spec import VoterSpec

RECENT_ELECTIONS = 4


def turnout_features(voters: DataFrame, spec: VoterSpec) -> tuple[DataFrame, list[str]]:
    """Add numeric feature columns to voter-file rows; return the frame and the feature names."""
    as_of = F.lit(spec.as_of).cast("date")
    dob = parse_text_date(F.col(_q(spec.dob_col)), spec.date_format, spec.date_shape)
    reg = registration_date_expr(spec)
    cols: dict = {}
    voted_flags = []
    for i, e in enumerate(spec.elections):
        cell = F.col(_q(e.code))
        v = is_voted(cell, spec.voted_values).cast("double")
        cols[f"f_voted_{i}"] = v
        cols[f"f_present_{i}"] = present(cell, spec.missing_text).cast("double")
        voted_flags.append(v)
    cols["f_n_voted"] = sum(voted_flags, F.lit(0.0))
    cols["f_n_recent"] = sum(voted_flags[-RECENT_ELECTIONS:], F.lit(0.0))
    # Elections the voter could have voted in (registered by then), and the share voted.
    eligible_from = F.least(reg, effective_reg_date_expr(spec))
    eligible = [F.coalesce((eligible_from <= F.lit(e.date)).cast("double"), F.lit(0.0)) for e in spec.elections]
    cols["f_n_eligible"] = sum(eligible, F.lit(0.0))
    cols["f_vote_rate"] = F.coalesce(F.try_divide(cols["f_n_voted"], cols["f_n_eligible"]), F.lit(0.0))
    age = F.coalesce(F.datediff(as_of, dob) / 365.25, F.lit(0.0))
    cols["f_age"] = age
    cols["f_age_sq"] = age * age / 100.0
    cols["f_age_missing"] = dob.isNull().cast("double")
    reg_years = F.coalesce(F.datediff(as_of, reg) / 365.25, F.lit(0.0))
    cols["f_reg_years"] = reg_years
    cols["f_reg_years_sq"] = reg_years * reg_years / 100.0
    cols["f_reg_missing"] = reg.isNull().cast("double")
    cols["f_first_years"] = F.datediff(as_of, effective_reg_date_expr(spec)) / 365.25
    party = F.col(_q(spec.party_col))
    for p in KNOWN_PARTIES:
        cols["f_party_" + p] = F.coalesce((F.upper(F.trim(party)) == F.lit(p)).cast("double"), F.lit(0.0))
    cols["f_active"] = F.coalesce((F.col("status") == F.lit("ACTIVE")).cast("double"), F.lit(0.0))
    return voters.withColumns(cols), list(cols)


def train_turnout_model(examples: DataFrame, features: list[str], label: str = "voted") -> PipelineModel:
    """Fit the assembler and a logistic regression on labeled rows."""
    assembler = VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep")
    lr = LogisticRegression(
        featuresCol="features", labelCol=label, maxIter=30, tol=1e-6, regParam=1e-4, standardization=True
    )
    return Pipeline(stages=[assembler, lr]).fit(examples.withColumn(label, F.col(label).cast("double")))


def predict_turnout(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add ``p_vote``, the predicted probability of turning out."""
    scored = model.transform(rows)
    return scored.withColumn("p_vote", vector_to_array("probability")[1]).drop(
        "features", "rawPrediction", "probability", "prediction"
    )
