"""Predictive jobs: readmission risk, claim denial, length of stay and admission volume.

Features are built with DataFrame joins and aggregates; models are Spark ML
estimators, whose training passes run over the partitions (L-BFGS for the
logistic and linear models), so no training set is gathered on the driver.
Each job holds out a deterministic fifth of its labelled rows (by hashing the
row id) and reports the held-out score beside its predictions.
"""

from __future__ import annotations

from pyspark.ml import Estimator, Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carestar.functions import completed_years, normalized_status
from carestar.operators.bands import returns_per_stay
from carestar.plans.common import encounter_children, encounters
from carestar.plans.warehouse import latest_patients
from carestar.session import fresh_dir
from carestar.sources.store import write_table
from carestar.sources.tables import distinct_rows, load_sources


def _held_out(id_col: str) -> F.Column:
    """True for a stable fifth of rows, chosen by the row id's hash."""
    return F.pmod(F.xxhash64(F.col(id_col)), F.lit(5)) == 0


def _encounter_features(src: dict[str, DataFrame]) -> DataFrame:
    """Per encounter: patient age and gender, diagnosis and procedure counts, primary code."""
    enc = encounters(src)
    pat = latest_patients(src).select("patient_id", "date_of_birth", "gender")
    # Distinct counts and a minimum: copies of a row change neither.
    first = F.when(F.col("diagnosis_sequence") == 1, F.col("diagnosis_id"))
    rows = (src["encounter_diagnoses"].select("encounter_id", F.col("diagnosis_id").alias("_dx"), F.lit(None).cast("long").alias("_px"), first.alias("_first"))
            .union(src["encounter_procedures"].select("encounter_id", F.lit(None), "procedure_id", F.lit(None))))
    # One aggregate for both tables, so that a task holds the codes of its encounters once.
    codes_of = (rows.where("encounter_id is not null").repartition("encounter_id").groupBy("encounter_id")
                .agg(F.size(F.collect_set("_dx")).alias("n_dx"), F.size(F.collect_set("_px")).alias("n_px"), F.min("_first").alias("primary_dx")))
    codes = distinct_rows(src["diagnoses"], "diagnoses").select(F.col("diagnosis_id").alias("primary_dx"),
                                                                F.substring("icd10_code", 1, 1).alias("dx_chapter"))
    return (enc.join(pat, "patient_id", "left").join(codes_of, "encounter_id", "left")
            .join(F.broadcast(codes), "primary_dx", "left")
            .select("encounter_id", "patient_id", "provider_id", "department_id", "encounter_type",
                    "encounter_date", "discharge_date",
                    F.coalesce(completed_years("date_of_birth", "encounter_date"), F.lit(-1)).cast("double")
                    .alias("age"),
                    F.coalesce("gender", F.lit("unknown")).alias("gender"),
                    F.coalesce("n_dx", F.lit(0)).cast("double").alias("n_dx"),
                    F.coalesce("n_px", F.lit(0)).cast("double").alias("n_px"),
                    F.coalesce("dx_chapter", F.lit("none")).alias("dx_chapter")))


def _stored(rows: DataFrame, purpose: str) -> DataFrame:
    """Rows written once, as encoders, fit, evaluation and scoring each read them."""
    folder = fresh_dir(rows.sparkSession, purpose)
    write_table(rows, folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def _pipeline(categorical: list[str], numeric: list[str], estimator: Estimator) -> Pipeline:
    codes, flags = [f"{c}_i" for c in categorical], [f"{c}_v" for c in categorical]
    return Pipeline(stages=[StringIndexer(inputCols=categorical, outputCols=codes, handleInvalid="keep"),
                            OneHotEncoder(inputCols=codes, outputCols=flags, handleInvalid="keep"),
                            VectorAssembler(inputCols=numeric + flags, outputCol="features", handleInvalid="keep"), estimator])


def _classifier(categorical: list[str], numeric: list[str], label: str) -> Pipeline:
    return _pipeline(categorical, numeric, LogisticRegression(labelCol=label, maxIter=50, regParam=0.01))


def _regressor(categorical: list[str], numeric: list[str], label: str) -> Pipeline:
    return _pipeline(categorical, numeric, LinearRegression(labelCol=label, maxIter=50, regParam=0.01))


def earlier_visits(enc: DataFrame, days: int) -> DataFrame:
    """(patient_id, ``_day``, ``visits_before``): visits in the ``days`` days before each admission day of a patient."""
    daily = (enc.where(F.col("patient_id").isNotNull() & F.col("encounter_date").isNotNull())
             .groupBy("patient_id", F.to_date("encounter_date").alias("_day")).agg(F.count("*").alias("_n")))
    before = Window.partitionBy("patient_id").orderBy(F.datediff("_day", F.lit("1970-01-01"))).rangeBetween(-days, -1)
    return daily.select("patient_id", "_day", F.coalesce(F.sum("_n").over(before), F.lit(0)).cast("double").alias("visits_before"))


def readmission_risk_model(src: dict[str, DataFrame], days: int = 30) -> DataFrame:
    """Chance that an inpatient stay is followed by a return within ``days`` days.

    Trained on discharged stays at least ``days`` days before the latest
    admission seen (so their label is settled); scores every open stay. It uses
    what is known while a patient is still in: who they are, where they lie, why,
    and how often they came in the year before. Length of stay, procedures and
    bills are not complete by then.
    Returns (encounter_id, patient_id, readmission_risk, holdout_auc).
    """
    feats = _encounter_features(src).where(F.col("encounter_type") == "Inpatient") \
        .withColumn("_day", F.to_date("encounter_date")) \
        .join(earlier_visits(encounters(src), 365), ["patient_id", "_day"], "left").fillna(0.0, ["visits_before"]) \
        .withColumn("department", F.coalesce(F.col("department_id").cast("string"), F.lit("none")))
    enc = encounters(src)
    horizon = enc.select(F.max("encounter_date")).scalar()
    stays = enc.where((F.col("encounter_type") == "Inpatient") & F.col("discharge_date").isNotNull()
                      & F.col("patient_id").isNotNull())
    ret = returns_per_stay(stays, enc, "patient_id", "encounter_id", "discharge_date", "encounter_id",
                           "encounter_date", days).select("encounter_id", (F.col("returns") > 0).cast("double")
                                                          .alias("label"))
    settled_by = F.col("discharge_date") <= horizon - F.expr(f"INTERVAL {days} DAYS")
    feats = _stored(feats.join(ret, "encounter_id", "left").withColumn("_settled", settled_by), "readmission-features")
    settled = feats.where(F.col("_settled") & F.col("label").isNotNull())
    model_spec = _classifier(["gender", "dx_chapter", "department"], ["age", "n_dx", "visits_before"], "label")
    train, test = settled.where(~_held_out("encounter_id")), settled.where(_held_out("encounter_id"))
    model = model_spec.fit(train)
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(test))
    open_stays = feats.where(F.col("discharge_date").isNull())
    scored = model.transform(open_stays)
    return scored.select("encounter_id", "patient_id",
                         vector_to_array("probability")[1].alias("readmission_risk"),
                         F.lit(float(auc)).alias("holdout_auc"))


FINAL_STATUSES = ["paid", "denied", "partially paid", "adjusted"]


def claim_denial_model(src: dict[str, DataFrame]) -> DataFrame:
    """Chance that a claim is denied; trained on claims with a final status, scoring pending ones.

    Returns (billing_id, encounter_id, denial_probability, holdout_auc).
    """
    bill = encounter_children(src, "billing").withColumn("_status", normalized_status("claim_status"))
    enc = encounters(src).select("encounter_id", "provider_id", "encounter_type", "discharge_date", "encounter_date")
    prov = distinct_rows(src["providers"], "providers").select(
        "provider_id", F.upper(F.regexp_replace("credential", r"[^A-Za-z]", "")).alias("credential"))
    px = encounter_children(src, "encounter_procedures").groupBy("encounter_id").agg(
        F.countDistinct("procedure_id").alias("n_px"))
    rows = (bill.join(enc, "encounter_id").join(prov, "provider_id", "left").join(px, "encounter_id", "left")
            .select("billing_id", "encounter_id", "_status",
                    F.log1p(F.greatest(F.coalesce(F.col("claim_amount").cast("double"), F.lit(0.0)), F.lit(0.0)))
                    .alias("log_claim"),
                    F.coalesce(F.datediff("claim_date", F.to_date(F.coalesce("discharge_date", "encounter_date"))),
                               F.lit(0)).cast("double").alias("lag"),
                    F.coalesce("n_px", F.lit(0)).cast("double").alias("n_px"),
                    F.coalesce("encounter_type", F.lit("none")).alias("encounter_type"),
                    F.coalesce("credential", F.lit("none")).alias("credential")))
    rows = _stored(rows, "claim-features")
    labelled = rows.where(F.col("_status").isin(*FINAL_STATUSES)) \
        .withColumn("label", (F.col("_status") == "denied").cast("double"))
    spec = _classifier(["encounter_type", "credential"], ["log_claim", "lag", "n_px"], "label")
    train, test = labelled.where(~_held_out("billing_id")), labelled.where(_held_out("billing_id"))
    model = spec.fit(train)
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(test))
    pending = rows.where(F.col("_status") == "pending")
    return model.transform(pending).select("billing_id", "encounter_id",
                                           vector_to_array("probability")[1].alias("denial_probability"),
                                           F.lit(float(auc)).alias("holdout_auc"))


def length_of_stay_forecast(src: dict[str, DataFrame]) -> DataFrame:
    """Predicted stay (days) of every inpatient admission from diagnoses, procedures, age and department.

    Trained on discharged stays with a non-negative stay. Returns
    (encounter_id, predicted_stay_days, actual_stay_days, holdout_rmse).
    """
    feats = _encounter_features(src).where(F.col("encounter_type") == "Inpatient") \
        .withColumn("department", F.coalesce(F.col("department_id").cast("string"), F.lit("none"))) \
        .withColumn("actual", F.datediff(F.to_date("discharge_date"), F.to_date("encounter_date")))
    feats = _stored(feats, "stay-features")
    labelled = feats.where(F.col("actual") >= 0).withColumn("label", F.col("actual").cast("double"))
    spec = _regressor(["department", "dx_chapter"], ["age", "n_dx", "n_px"], "label")
    train, test = labelled.where(~_held_out("encounter_id")), labelled.where(_held_out("encounter_id"))
    model = spec.fit(train)
    rmse = RegressionEvaluator(labelCol="label", metricName="rmse").evaluate(model.transform(test))
    return model.transform(feats).select("encounter_id",
                                         F.greatest(F.col("prediction"), F.lit(0.0)).alias("predicted_stay_days"),
                                         F.col("actual").alias("actual_stay_days"),
                                         F.lit(float(rmse)).alias("holdout_rmse"))


def encounter_volume_forecast(src: dict[str, DataFrame], horizon: int = 30, half_life: int = 8) -> DataFrame:
    """Daily admissions per department and type for the ``horizon`` days after the data ends.

    Each weekday's mean over the whole history, where a week counts half as much
    as one ``half_life`` weeks later and days without admissions count zero. So
    every department and type that ever had an admission has a forecast, and
    quiet ones fade. Returns (department_id, encounter_type, forecast_date,
    expected_admissions).
    """
    enc = encounters(src).where(F.col("encounter_date").isNotNull())
    day = F.to_date("encounter_date")
    first, last = enc.select(F.min(day), F.max(day)).first()
    week = F.floor(F.datediff(F.lit(last), day) / 7)
    weeks = (last - first).days // 7 + 1 if last else 1
    total = sum(0.5 ** (w / half_life) for w in range(weeks))
    daily = enc.groupBy("department_id", "encounter_type", F.dayofweek("encounter_date").alias("dow")) \
        .agg((F.sum(F.pow(F.lit(0.5), week / half_life)) / total).alias("_n"))
    next_days = F.sequence(F.date_add(F.lit(last), 1), F.date_add(F.lit(last), horizon))
    grid = daily.select("department_id", "encounter_type").distinct() \
        .select("department_id", "encounter_type", F.explode(next_days).alias("forecast_date"))
    same = [F.col(f"g.{c}").eqNullSafe(F.col(f"d.{c}")) for c in ("department_id", "encounter_type", "dow")]
    return (grid.withColumn("dow", F.dayofweek("forecast_date")).alias("g").join(daily.alias("d"), same, "left")
            .select("g.department_id", "g.encounter_type", "g.forecast_date",
                    F.coalesce("d._n", F.lit(0.0)).alias("expected_admissions")))


def _job(report):
    def job(spark: SparkSession, location: str) -> DataFrame:
        return report(load_sources(spark, location))
    job.__name__ = f"{report.__name__}_job"
    job.__doc__ = report.__doc__
    return job


readmission_risk_model_job = _job(readmission_risk_model)
claim_denial_model_job = _job(claim_denial_model)
length_of_stay_forecast_job = _job(length_of_stay_forecast)
encounter_volume_forecast_job = _job(encounter_volume_forecast)
